"""Release jobs for the file-based model registry: deployment status, quality checks, promotion and rollback."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import (
    DEPLOYMENT_THRESHOLDS,
    RETRAINING_THRESHOLDS,
    MetricThresholds,
)
from modelwatch.functions.columns import all_of
from modelwatch.functions.times import utc_now
from modelwatch.operators.ordering import add_row_number, top_rows
from modelwatch.operators.registry import metric_columns
from modelwatch.runtime import checkpoint, run_concurrently, materialize
from modelwatch.schemas import METRICS, STAGES
from modelwatch.sources import model_folders
from modelwatch.sources.inputs import read_table, read_whole_files
from modelwatch.sources.model_store import TRACKED_ORIGIN, ModelStore
from modelwatch.storage.tables import OutputFolder

_DEPLOYED_STAGES = ("staging", "production")


def _read_model_metadata(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    """Read model metadata for the given stages, skipping unreadable files."""
    metadata_df = model_folders.scan_documents(
        read_table(spark, data_dir, "model_files"), stages
    )
    return metadata_df.filter("readable").fillna("unknown", "model_type")


def scan_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry's JSON metadata into a typed DataFrame, flagging unreadable files and path mismatches."""
    return _build_metadata_overview(read_table(spark, data_dir, "model_files"))


def scan_model_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``scan_model_files``, but read the registry from the ``models`` folder in ``data_dir``."""
    files_df = read_whole_files(spark, f"{data_dir}/models", "metadata.json")
    return _build_metadata_overview(files_df.withColumnRenamed("text", "json_text"))


def _build_metadata_overview(files_df: DataFrame) -> DataFrame:
    return model_folders.scan_documents(files_df).select(
        "stage",
        "folder",
        "readable",
        "model_id",
        "model_type",
        "promoted_from",
        model_folders.registration_time().alias("registered_at"),
        *METRICS,
        "feature_count",
        model_folders.has_path_mismatch().alias("misfiled"),
    )


def model_deployment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model ID, report the stages whose metadata declares it and the stage a folder lookup resolves to."""
    references_df = _read_model_metadata(spark, data_dir, *STAGES).selectExpr(
        "stage", "stack(2, model_id, true, folder, false) as (id, claimed)"
    )
    stage_matches = (
        F.when(F.expr(f"bool_or(not claimed and stage = '{stage}')"), stage)
        for stage in STAGES
    )
    return (
        references_df.filter("id is not null")
        .groupBy(F.col("id").alias("model_id"))
        .agg(
            F.expr("bool_or(claimed and stage = 'staging') as in_staging"),
            F.expr("bool_or(claimed and stage = 'production') as in_production"),
            F.coalesce(*stage_matches).alias("found_in"),
        )
    )


def rollback_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging or production model's rollback target: the latest other model in the same stage."""
    metadata_df = _read_model_metadata(spark, data_dir, *_DEPLOYED_STAGES).select(
        "stage", "model_id", "registered_at", "folder"
    )
    sort_order = model_folders.newest_first()
    models_df = checkpoint(
        top_rows(
            metadata_df.filter("model_id is not null"),
            ["stage", "model_id"],
            sort_order,
            1,
        )
    )
    # Only a stage's two latest models can be rollback targets, so this lookup has one row per stage.
    candidates_df = (
        top_rows(models_df, ["stage"], sort_order, 2, place="place")
        .groupBy("stage")
        .agg(
            F.min_by("model_id", "place").alias("first"),
            F.expr("max(model_id) filter (where place = 2) as second"),
        )
    )
    return models_df.join(F.broadcast(candidates_df), "stage").selectExpr(
        "stage", "model_id", "if(model_id = first, second, first) as rollback_to"
    )


def promote_best_staging_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    promoted_at: datetime | None = None,
) -> DataFrame:
    """Rank staging models by F1 within each model type and promote the best overall.

    Inserts its production metadata into ``promoted_files`` if absent and leaves its staging metadata in place.
    """
    sort_order = [F.desc("f1_score"), F.desc_nulls_last("registered_at"), "folder"]
    staging_df = materialize(_read_model_metadata(spark, data_dir, "staging"))
    metrics_df = staging_df.select(
        "folder", "model_type", "f1_score", "accuracy", "registered_at"
    ).fillna(0.0)
    best_model = metrics_df.orderBy(sort_order).first()
    is_best = F.col("folder").eqNullSafe(best_model and best_model.folder)
    promoted_df = model_folders.promoted_files(
        staging_df.filter(is_best), "production", promoted_at or utc_now()
    )
    OutputFolder(spark, output).table("promoted_files").insert_new(
        promoted_df, ["file_path"]
    )
    ranked_df = add_row_number(metrics_df, ["model_type"], sort_order, "rank_in_type")
    return ranked_df.drop("registered_at").withColumn("promoted", is_best)


def staging_quality_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    min_accuracy: float = DEPLOYMENT_THRESHOLDS.accuracy,
    retraining_floors: MetricThresholds = RETRAINING_THRESHOLDS,
) -> DataFrame:
    """Check that all staging models meet ``min_accuracy`` and that the latest meets the retraining thresholds.

    An accuracy of 0 means none was recorded, so the accuracy check skips that model. Writes both overall
    results to ``release_check``.
    """
    staging_df = checkpoint(
        _read_model_metadata(spark, data_dir, "staging")
        .select("folder", "registered_at", *METRICS)
        .fillna(0.0)
    )
    results_df = staging_df.withColumns(
        {
            "verdict": F.when(F.col("accuracy") == 0, "skipped")
            .when(F.col("accuracy") < min_accuracy, "failed")
            .otherwise("passed"),
            "acceptable": all_of(
                F.col(metric) >= threshold
                for metric, threshold in retraining_floors.checked().items()
            ),
        }
    )
    latest_model = results_df.orderBy(model_folders.newest_first()).first()
    status_counts = dict(results_df.groupBy("verdict").count().collect())
    OutputFolder(spark, output).document("release_check").write(
        {
            "quality_passed": "failed" not in status_counts,
            "verdicts": status_counts,
            "retraining_passed": bool(latest_model and latest_model.acceptable),
            "newest_model": latest_model and latest_model.folder,
        }
    )
    retrain_accepted = F.when(
        F.col("folder") == (latest_model and latest_model.folder), F.col("acceptable")
    )
    return results_df.select(
        "folder",
        "accuracy",
        "f1_score",
        "verdict",
        retrain_accepted.alias("retrain_accepted"),
    )


def migrate_models_to_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the staging models and the latest production model into the runs table, along with the tracked runs.

    Unreadable metadata files are listed in ``unreadable_documents``. The migration is idempotent.
    """
    out = OutputFolder(spark, output)
    store = ModelStore(out)
    metadata_df = checkpoint(
        model_folders.scan_documents(
            read_table(spark, data_dir, "model_files"), _DEPLOYED_STAGES
        )
    )
    production_df = metadata_df.filter("readable and stage = 'production'").orderBy(
        F.desc("modified_at"), F.desc("file_path")
    )
    run_name = F.expr(
        "concat(if(stage = 'staging', 'migrated_', 'production_'), folder)"
    )
    migrated_runs_df = (
        metadata_df.filter("readable and stage = 'staging'")
        .union(production_df.limit(1))
        .select(
            F.md5(run_name).alias("run_id"),
            run_name.alias("run_name"),
            F.concat(F.lit("local_"), "stage").alias("origin"),
            F.coalesce("model_id", "folder").alias("original_model_id"),
            F.lit("migrated_models").alias("experiment_name"),
            F.lit("FINISHED").alias("run_status"),
            F.coalesce(model_folders.registration_time(), "modified_at").alias(
                "started_at"
            ),
            F.concat_ws("/", F.lit("models"), "stage", "folder").alias("artifact_uri"),
            F.struct(*METRICS).alias("metrics"),
            F.coalesce("model_type", F.lit("unknown")).alias("model_type"),
        )
    )
    tracked_runs_df = read_table(spark, data_dir, "tracking_runs").selectExpr(
        "*", f"'{TRACKED_ORIGIN}' as origin", "run_id as run_name"
    )
    unreadable_df = metadata_df.filter("not readable").select(
        "file_path", "modified_at"
    )
    run_concurrently(
        spark,
        lambda: store.merge_runs(
            tracked_runs_df.unionByName(migrated_runs_df, allowMissingColumns=True)
        ),
        lambda: out.table("unreadable_documents").replace(unreadable_df),
    )
    return store.runs.read().select(
        "origin", "run_name", "model_type", *metric_columns(["accuracy", "f1_score"])
    )
