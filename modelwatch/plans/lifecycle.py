"""End-to-end model lifecycle jobs, from training to serving, that run in a single output folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import (
    DEPLOYMENT_THRESHOLDS,
    SEED,
    MetricThresholds,
    ValidationRules,
)
from modelwatch.functions.columns import collection_literal, map_lookup
from modelwatch.operators.classifiers import MODEL_KINDS, TrainingSet
from modelwatch.operators.evaluation import meets_thresholds
from modelwatch.plans.inference import answer_requests, batch_inference
from modelwatch.plans.quality import gate_request_batches
from modelwatch.plans.training import fit_and_log, train_models_concurrently
from modelwatch.runtime import run_concurrently, materialize
from modelwatch.sources.examples import read_examples
from modelwatch.sources.inputs import read_table
from modelwatch.sources.model_store import MODEL_NAME, ModelStore
from modelwatch.storage.tables import OutputFolder


def retrain_release_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_types: Sequence[str] = (
        "boosted_trees",
        "leafwise_boosting",
        "random_forest",
    ),
    params: Mapping[str, Mapping[str, Any]] | None = None,
    floors: MetricThresholds = DEPLOYMENT_THRESHOLDS,
    rules: ValidationRules = ValidationRules(),
    seed: int = SEED,
) -> DataFrame:
    """Train and stage several models, promote the best if it meets the thresholds, and use it to score valid batches.

    The best model is the logged run with the highest F1 score, with ties broken by list order. Returns every request
    with the release metadata. Predictions are null if the batch was ``held_back`` or no model was promoted.
    """
    output_folder = OutputFolder(spark, output)
    store = ModelStore(output_folder)
    store.adopt_versions(read_table(spark, data_dir, "model_versions"))
    runs, _ = run_concurrently(
        spark,
        lambda: train_models_concurrently(
            data_dir,
            output_folder,
            "retrain_release_and_score",
            model_types,
            params,
            seed,
        ),
        lambda: gate_request_batches(spark, data_dir, output_folder.path, rules=rules),
    )
    run_position = F.array_position(
        F.lit([run["run_id"] for run in runs]), F.col("run_id")
    )
    finished_runs = store.runs.read().filter(
        (run_position > 0) & (F.col("run_status") == "FINISHED")
    )
    best_run = finished_runs.orderBy(F.desc("metrics.f1_score"), run_position).first()
    if best_run is None:
        raise RuntimeError("every kind of model failed to train")

    valid_requests = (
        output_folder.table("requests_to_score").read().select("request_id", "batch_id")
    )
    if should_promote := meets_thresholds(best_run.metrics.asDict(), floors):
        registry_entry = (
            store.registry.read()
            .filter(F.col("artifact_uri") == best_run.artifact_uri)
            .first()
        )
        store.move(registry_entry.model_id, "production")
    if should_promote and not valid_requests.isEmpty():
        valid_requests = batch_inference(
            spark, data_dir, output_folder.path, model_name=MODEL_NAME, gated=True
        )

    unscored_exprs = (
        "request_id",
        "batch_id",
        "true as held_back",
        "double(null) as probability",
        "int(null) as prediction",
    )
    quarantined_requests = (
        output_folder.table("held_requests").read().selectExpr(*unscored_exprs)
    )
    valid_requests = valid_requests.withColumnRenamed(
        "probability_class_1", "probability"
    ).withColumn("held_back", F.lit(False))
    return quarantined_requests.unionByName(
        valid_requests, allowMissingColumns=True
    ).select(
        *quarantined_requests.columns,
        F.lit(best_run.model_type).alias("model_type"),
        F.lit("production" if should_promote else "staging").alias("stage"),
        F.lit(best_run.metrics.accuracy).alias("accuracy"),
        collection_literal(
            [run.get("f1_score") for run in runs], "array<double>"
        ).alias("f1_scores"),
        F.lit(store.registry.read().count()).cast("bigint").alias("registered_models"),
    )


def serve_saved_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_types: Sequence[str] = tuple(MODEL_KINDS),
    params: Mapping[str, Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Score each request with the saved artifact of its requested version or the latest production version.

    Versions imported from ``model_versions`` have no artifact. For these, one fallback model per model type is
    trained on all customers and recorded in the persisted registry. Later runs reuse it without retraining.
    """
    store = ModelStore(OutputFolder(spark, output))
    store.adopt_versions(read_table(spark, data_dir, "model_versions"))
    versions_without_artifact = store.registry.read().filter(
        F.isnull("artifact_uri") & F.col("model_type").isin(*model_types)
    )
    types_to_train = sorted(
        row.model_type
        for row in versions_without_artifact.select("model_type").distinct().collect()
    )
    if (
        types_to_train
        and not (examples := materialize(read_examples(spark, data_dir))).isEmpty()
    ):
        runs = fit_and_log(
            store,
            "serve_saved_models",
            TrainingSet.prepare(examples),
            types_to_train,
            params,
        )
        fallback_uri = map_lookup(
            {run["model_type"]: run.get("artifact_uri") for run in runs},
            "model_type",
            "string",
        )
        store.registry.replace(
            store.registry.read().withColumn(
                "artifact_uri", F.coalesce("artifact_uri", fallback_uri)
            )
        )
    # Null out the stored weights before routing so only saved artifacts are used for scoring.
    versions = store.registry.read()
    versions = versions.withColumn(
        "weights", F.lit(None).cast(versions.schema["weights"].dataType)
    )
    return answer_requests(
        read_table(spark, data_dir, "scoring_requests"), versions, versions
    )
