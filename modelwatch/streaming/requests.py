"""Streaming jobs that score incoming requests and monitor them for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import DriftRules, StreamSettings
from modelwatch.functions.times import epoch_micros, utc_now, window_start
from modelwatch.operators import drift
from modelwatch.operators.classifiers import ChurnModel, TrainingSet
from modelwatch.operators.cleaning import parse_numeric_columns
from modelwatch.operators.scoring import risk_response_columns
from modelwatch.runtime import materialize
from modelwatch.schemas import CONTINUOUS_FEATURES, FEATURES
from modelwatch.sources.examples import read_examples
from modelwatch.sources.inputs import read_customers, stream_table
from modelwatch.sources.model_store import MODEL_NAME, ModelStore
from modelwatch.storage.tables import OutputFolder
from modelwatch.streaming.runner import run_stream, read_affected_windows

_REPORT_SCHEMA = (
    "window_start timestamp_ntz, request_count bigint, drifted_features array<string>, drift_share double, "
    "severity string"
)
_SCORING_EXPERIMENT = "stream_realtime_scoring"


def stream_realtime_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_name: str = MODEL_NAME,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score incoming requests with the stored production model, writing one row per request to ``request_scores``.

    If the store has no such model, the job trains a logistic regression on the customer data and reuses it across
    restarts. This fallback model is logged as a run but never registered, so no other job serves it.
    """
    out = OutputFolder(spark, output)
    model = _load_production_model(data_dir, model_name, out)
    requests_df = stream_table(spark, data_dir, "scoring_requests", pace)
    scores_table = out.timed_table("request_scores", "requested_at").create(
        "request_id bigint, customer_ref string, probability_churn double, prediction int, churn_risk string, "
        "confidence double, requested_at timestamp_ntz"
    )

    def score_batch(batch_df: DataFrame) -> None:
        scores_table.insert_new(
            model.score(batch_df).select(
                "request_id", "requested_at", *risk_response_columns()
            ),
            ["request_id"],
        )

    run_stream(requests_df, score_batch, [scores_table], out / "scoring_progress", pace)
    return scores_table.read().drop("requested_at")


def _load_production_model(
    data_dir: str, model_name: str, out: OutputFolder
) -> ChurnModel:
    store = ModelStore(out)
    if deployed_model := store.find(model_name):
        return deployed_model
    run = (
        store.runs.read()
        .filter(F.col("experiment_name") == _SCORING_EXPERIMENT)
        .first()
    )
    if run is None:
        started_at = utc_now()
        model = TrainingSet.prepare(
            materialize(read_examples(out.spark, data_dir))
        ).fit("logistic_regression")
        run = store.save_run(_SCORING_EXPERIMENT, started_at, model, {})
        store.log_runs(run)
    return store.load(run["artifact_uri"])


def stream_drift_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    minutes: int = 60,
    rules: DriftRules = DriftRules(continuous=CONTINUOUS_FEATURES),
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Test each window of incoming requests (hourly by default) for drift against the customer data.

    ``window_reports`` has one report per window, recomputed when late rows arrive. ``drift_history`` holds the
    most recent reports.
    """
    out = OutputFolder(spark, output)
    reference = drift.ReferenceDistribution.prepare(
        parse_numeric_columns(read_customers(spark, data_dir)), FEATURES, rules
    )
    stream_df = parse_numeric_columns(
        stream_table(spark, data_dir, "scoring_requests", pace)
    ).select(
        "request_id",
        window_start("requested_at", minutes).alias("window_start"),
        *FEATURES,
    )
    seen_table = out.timed_table(
        "seen_requests", "window_start", wide_rows=True
    ).create(stream_df.schema.toDDL())
    reports_table = out.timed_table("window_reports", "window_start").create(
        _REPORT_SCHEMA
    )
    history_table = out.table("drift_history").create(_REPORT_SCHEMA)
    keys = ["window_start"]

    def process_batch(batch_df: DataFrame) -> None:
        seen_table.insert_new(batch_df, ["request_id"])
        requests_df = read_affected_windows(seen_table, batch_df)
        drift_df = reference.check_groups(requests_df, keys, rules.significance)
        counts_df = requests_df.groupBy(keys).agg(F.count("*").alias("request_count"))
        combined_df = drift_df.select(*keys, "feature", "drifted").unionByName(
            counts_df, allowMissingColumns=True
        )
        request_count = F.max("request_count").alias("request_count")
        reports_table.upsert(
            drift.summarise_dataset_drift(
                combined_df, keys, len(FEATURES), rules, request_count
            ),
            keys,
        )
        history_count, oldest_micros = (
            history_table.read()
            .agg(F.count("*"), F.min(epoch_micros("window_start")))
            .first()
        )
        recent_df = (
            reports_table.read_around(reports_table.reach_from(oldest_micros))
            if history_count >= rules.history_length
            else reports_table.read()
        )
        history_table.replace(
            recent_df.orderBy(F.desc("window_start")).limit(rules.history_length)
        )

    run_stream(
        stream_df,
        process_batch,
        [seen_table, reports_table, history_table],
        out / "drift_progress",
        pace,
    )
    history_start = history_table.read().agg(F.min("window_start")).scalar()
    return reports_table.read().withColumn(
        "in_history", F.col("window_start") >= history_start
    )
