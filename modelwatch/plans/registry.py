"""Jobs that query, update and deploy from the indexed model registry.

Updates apply to the copy in the output folder's ``ModelStore``, which is seeded from
``model_versions`` on first use. Reports read that copy when given the output folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.config import (
    DEPLOYMENT_THRESHOLDS,
    REGISTRATION_THRESHOLDS,
    SERVED_MODEL,
    MetricThresholds,
    require_one_of,
)
from modelwatch.functions.columns import matching
from modelwatch.functions.times import utc_now
from modelwatch.operators import registry
from modelwatch.operators.classifiers import measure
from modelwatch.operators.evaluation import failing_metrics, meets_thresholds
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import add_row_number
from modelwatch.operators.scoring import has_valid_weights
from modelwatch.runtime import records_to_dataframe, materialize
from modelwatch.schemas import FEATURES
from modelwatch.sources.inputs import read_table
from modelwatch.sources.model_store import REGISTRY_SCHEMA, ModelStore, load_artifacts
from modelwatch.sources.workspace import read_registry
from modelwatch.storage.tables import OutputFolder, Table

_DEPLOYMENT_SCHEMA = (
    "model_id string, row_count bigint, accuracy double, f1_score double, roc_auc double, stage string, "
    "target_stage string, passed boolean, validated_at timestamp_ntz"
)


def _open_store(data_dir: str, out: OutputFolder) -> ModelStore:
    store = ModelStore(out)
    store.adopt_versions(read_table(out.spark, data_dir, "model_versions"))
    return store


def list_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    stage: str | None = None,
    model_type: str | None = None,
) -> DataFrame:
    """List registered versions, newest first, optionally filtered by stage or model type."""
    return (
        read_registry(spark, data_dir, output)
        .filter(matching(stage=stage, model_type=model_type))
        .select(
            "model_id",
            "model_name",
            "model_type",
            "stage",
            "trained_at",
            "created_by",
            "description",
        )
        .orderBy(*map(F.desc, registry.VERSION_ORDER))
    )


def latest_model_per_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest version for each model name and stage."""
    detail_columns = ("model_id", "model_version", "model_type", "trained_at")
    return registry.get_latest_per_group(
        read_registry(spark, data_dir, output), ["model_name", "stage"], detail_columns
    )


def model_version_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    model_name: str | None = None,
    stage: str | None = None,
    model_type: str | None = None,
    model_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return versions matching the optional filters, with metrics, numbered in training order per model name."""
    predicate = matching(
        model_name=model_name, stage=stage, model_type=model_type, model_id=model_ids
    )
    detail_columns = ("model_version", "model_type", "stage", "trained_at")
    versions_df = read_registry(spark, data_dir, output).select(
        "model_id", "model_name", *detail_columns, "metrics"
    )
    return add_row_number(
        versions_df.filter(predicate),
        ["model_name"],
        registry.VERSION_ORDER,
        "history_position",
    ).select(
        "model_id",
        "model_name",
        "history_position",
        *detail_columns,
        *registry.metric_columns(),
    )


def registry_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count registered models in total and by stage, type and name."""
    return registry.count_versions(
        read_registry(spark, data_dir, output), ["stage", "model_type", "model_name"]
    )


def auto_promotion_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    min_gain: float = 0.02,
) -> DataFrame:
    """For each model name, check whether the best staging version outperforms production by ``min_gain``."""
    return registry.compare_staging_to_production(
        read_registry(spark, data_dir, output), min_gain
    )


def check_production_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    floors: MetricThresholds = REGISTRATION_THRESHOLDS,
) -> DataFrame:
    """Check that each production version has a valid artifact, known features and metrics that meet the thresholds.

    ``artifact`` is ``weights`` if weights are present and all finite, ``saved`` if the saved model loads,
    ``absent`` if there are no weights and no artifact URI, and ``broken`` otherwise. ``verdict`` is ``unfit``
    if any check fails. Otherwise it is ``healthy``, or ``unverified`` if there is no artifact to check.
    """
    production_df = read_registry(spark, data_dir, output).filter(
        matching(stage="production")
    )
    loadable_uris = [
        uri for uri, model in load_artifacts(production_df).items() if model
    ]
    artifact_status = (
        F.when(has_valid_weights(), "weights")
        .when(F.isnull("weights") & F.col("artifact_uri").isin(loadable_uris), "saved")
        .when(F.isnull("weights") & F.isnull("artifact_uri"), "absent")
        .otherwise("broken")
    )
    # Skip the feature check for saved models, which compute their own derived features.
    required_features = F.coalesce(
        F.when(artifact_status != "saved", F.col("feature_columns")), F.array()
    )
    failure_condition = (
        "artifact = 'broken' or size(unknown_features) + size(failing_metrics) > 0"
    )
    return (
        production_df.select("*", *registry.metric_columns())
        .select(
            "model_id",
            "model_name",
            artifact_status.alias("artifact"),
            F.sort_array(
                F.array_compact(
                    F.array_except(required_features, F.lit(list(FEATURES)))
                )
            ).alias("unknown_features"),
            failing_metrics(floors).alias("failing_metrics"),
        )
        .withColumn(
            "verdict",
            F.expr(
                f"if({failure_condition}, 'unfit', if(artifact = 'absent', 'unverified', 'healthy'))"
            ),
        )
    )


def cleanup_old_models(
    spark: SparkSession, data_dir: str, output: str | None = None, *, keep: int = 5
) -> DataFrame:
    """Deregister old non-production versions, retaining the latest ``keep`` for each model name.

    Writes ``cleanup_decisions`` and a ``cleanup_report`` with the number of deleted versions.
    """
    out = OutputFolder(spark, output)
    registry_table = _open_store(data_dir, out).registry
    decisions_df = out.table("cleanup_decisions").replace(
        registry.apply_retention_policy(registry_table.read(), keep)
    )
    expired_df = decisions_df.filter("deleted")
    if deleted_count := expired_df.count():
        registry_table.replace(
            registry_table.read().join(expired_df, "model_id", "left_anti")
        )
    out.document("cleanup_report").write(
        {"deleted": deleted_count, "kept_per_name": keep}
    )
    return decisions_df


def apply_registry_commands(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply register, promote, archive and delete commands in order, rejecting invalid ones.

    ``command_log`` is a write-ahead log: each command is recorded with its effect or rejection reason before
    the registry is updated, so reruns and restarts are idempotent. When a command arrives late, that model's
    commands are replayed from its state before the first one. The updated registry is also written to
    ``registry_export`` as JSON.
    """
    out = OutputFolder(spark, output)
    registry_table = _open_store(data_dir, out).registry
    command_log = out.table("command_log", partition_by="portion")
    initial_states = out.table("command_openings").create(REGISTRY_SCHEMA)
    commands_df = read_table(spark, data_dir, "registry_commands").distinct()
    base_state_df = registry_table.read()
    commands_df = commands_df.withColumn("replayed", F.lit(False))
    affected_partitions, unchanged_dfs = [], []
    if command_log.partitions():
        _apply_pending_commands(registry_table, command_log, initial_states)
        commands_df = materialize(
            commands_df.join(command_log.read(), "command_id", "left_anti")
        )
        replay_models_df = materialize(
            registry.find_models_with_late_commands(command_log.read(), commands_df)
        )
        replay_commands_df = join_lookup(
            command_log.read(), replay_models_df, "model_id", "left_semi"
        )
        affected_partitions = list(command_log.reach_of(replay_commands_df))
        unchanged_dfs = [
            join_lookup(
                command_log.read(affected_partitions),
                replay_models_df,
                "model_id",
                "left_anti",
            )
        ]
        commands_df = commands_df.union(
            replay_commands_df.withColumn("replayed", F.lit(True)).select(
                commands_df.columns
            )
        )
        base_state_df = registry.restore_initial_states(
            registry_table.read(), initial_states.read(), replay_models_df
        )
    initial_states.insert_new(
        commands_df.select("model_id")
        .distinct()
        .join(base_state_df, "model_id", "left"),
        ["model_id"],
    )
    log_entries_df = registry.replay_commands(base_state_df, commands_df).withColumn(
        "portion", F.lit(command_log.version() + 1)
    )
    command_log.replace(
        reduce(DataFrame.unionByName, unchanged_dfs, log_entries_df),
        affected_partitions,
    )
    _apply_pending_commands(registry_table, command_log, initial_states)
    out.table("registry_export", file_format="json").replace(registry_table.read())

    agg_exprs = (
        F.count_if(F.isnull("refusal")).alias("applied"),
        F.count("refusal").alias("refused"),
    )
    return (
        registry_table.read()
        .join(
            command_log.read().groupBy("model_id").agg(*agg_exprs), "model_id", "full"
        )
        .fillna(0, ["applied", "refused"])
        .selectExpr(
            "model_id",
            "stage is not null as is_present",
            "stage",
            "promoted_from",
            "applied",
            "refused",
        )
    )


def _apply_pending_commands(
    registry_table: Table, command_log: Table, initial_states: Table
) -> None:
    """Apply the latest command log partition to the registry, unless it is empty or already applied."""
    log_version = command_log.version()
    if (
        str(log_version) in command_log.partitions()
        and registry_table.note().get("applied_portion") != log_version
    ):
        log_entries_df = command_log.read([str(log_version)])
        base_state_df = registry.restore_initial_states(
            registry_table.read(),
            initial_states.read(),
            log_entries_df.filter("replayed").select("model_id").distinct(),
        )
        registry_table.replace(
            registry.apply_commands(base_state_df, log_entries_df),
            note={"applied_portion": log_version},
        )
