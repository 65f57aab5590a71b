"""Queries and lifecycle commands for the model registry table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import collection_literal, holds, matching
from modelwatch.functions.numbers import finite, settled
from modelwatch.operators.ordering import add_row_number
from modelwatch.operators.state_changes import with_state_before
from modelwatch.schemas import METRICS, STAGES

VERSION_ORDER = ("trained_at", "model_id")
COMMAND_ORDER = ("issued_at", "command_id")

# A model is either unregistered, in a known stage, or stored with an unrecognized stage.
_ABSENT, _OTHER = "absent", "other"
_STATES = [_ABSENT, *STAGES, _OTHER]


def metric_columns(names: Sequence[str] = METRICS) -> list[Column]:
    """Return fields of the ``metrics`` struct as columns, with non-finite values set to null."""
    return [finite(f"metrics.{name}").alias(name) for name in names]


def get_latest_version(
    versions: DataFrame, model_name: str, stage: str | None, version: str | None = None
) -> DataFrame:
    """Return at most one row: the given ``version`` of the model, or else its latest version in ``stage``."""
    condition = matching(
        model_name=model_name, stage=None if version else stage, model_version=version
    )
    return versions.filter(condition).orderBy(*map(F.desc, VERSION_ORDER)).limit(1)


def get_latest_per_group(
    versions: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's version count (``versions``) and the given columns of its latest version."""
    latest = F.max_by(F.struct(*columns), F.struct(*VERSION_ORDER))
    grouped = versions.groupBy(*group_cols).agg(
        F.count("*").alias("versions"), latest.alias("newest")
    )
    return grouped.select(*group_cols, "versions", "newest.*")


def apply_retention_policy(versions: DataFrame, max_versions: int) -> DataFrame:
    """Rank each model's non-production versions, newest first, and mark those past ``max_versions`` as ``deleted``.

    Unnamed models (those registered by commands) are not versions of the same model and are always retained.
    """
    is_protected = F.expr("stage = 'production' or model_name is null as protected")
    ranked = add_row_number(
        versions.select("model_name", "stage", *VERSION_ORDER, is_protected),
        ["model_name", "protected"],
        list(map(F.desc, VERSION_ORDER)),
        "age_rank",
    )
    return ranked.selectExpr(
        "model_id",
        "model_name",
        "stage",
        "if(protected, null, age_rank) as age_rank",
        f"not protected and age_rank > {int(max_versions)} as deleted",
    )


def count_versions(versions: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return ``model_count`` per ``dimension`` and ``member``, plus a grand total even if the registry is empty."""
    unpivoted = versions.unpivot([], list(dimensions), "dimension", "member")
    grand_total = versions.selectExpr(
        "'all' as dimension", "'all' as member", "count(*) as model_count"
    )
    return grand_total.unionByName(
        unpivoted.groupBy("dimension", "member").agg(F.count("*").alias("model_count"))
    )


def compare_staging_to_production(versions: DataFrame, min_gain: float) -> DataFrame:
    """Compare each model's best staging version with its latest production version by relative F1 gain."""
    challenger_sql = "max(struct(f1, trained_at, model_id)) filter (where stage = 'staging' and f1 is not null)"
    champion_sql = (
        "max(struct(trained_at, model_id, f1)) filter (where stage = 'production')"
    )
    decision = (
        F.when(F.isnull("gain"), "no_baseline")
        .when(settled("gain") >= min_gain, "promote")
        .otherwise("keep")
    )
    return (
        versions.filter(matching(stage=("staging", "production")))
        .withColumn("f1", finite("metrics.f1_score"))
        .groupBy("model_name")
        .agg(
            F.expr(challenger_sql).alias("challenger"),
            F.expr(champion_sql).alias("champion"),
        )
        .filter("challenger is not null")
        .selectExpr(
            "model_name",
            "challenger.model_id as challenger_id",
            "challenger.f1 as challenger_f1",
            "champion.model_id as champion_id",
            "champion.f1 as champion_f1",
            "if(champion.f1 > 0, (challenger.f1 - champion.f1) / champion.f1, null) as gain",
        )
        .withColumn("decision", decision)
    )


def _rejection_reason(state: Column) -> Column:
    """Return the reason the command is rejected for a model in ``state``, or null if it is valid."""
    command = F.col("command")
    is_forced = holds(F.col("forced"))
    return (
        F.when(
            ~command.isin("register", "promote", "archive", "delete"), "unknown_command"
        )
        .when(
            command.isin("register", "promote")
            & ~holds(F.col("target_stage").isin(*STAGES)),
            "invalid_stage",
        )
        .when((command != "register") & (state == _ABSENT), "not_registered")
        .when(
            (command == "register") & (state != _ABSENT) & ~is_forced,
            "already_registered",
        )
        .when(
            (command == "delete") & (state == "production") & ~is_forced,
            "in_production",
        )
    )


def _next_state(state: Column) -> Column:
    return (
        F.when(_rejection_reason(state).isNotNull(), state)
        .when(F.col("command") == "delete", _ABSENT)
        .when(F.col("command") == "archive", "archived")
        .otherwise(F.col("target_stage"))
    )


def replay_commands(registry: DataFrame, commands: DataFrame) -> DataFrame:
    """Replay already deduplicated commands in order, adding ``stage_before``, ``stage_after`` and any ``refusal``."""
    states = collection_literal(_STATES, "array<string>")
    stored_state = (
        F.when(F.isnull("stage"), _ABSENT)
        .when(matching(stage=STAGES), F.col("stage"))
        .otherwise(_OTHER)
    )
    # Seed each model's history with a row that sets the stored state. Its null timestamp sorts first.
    initial_states = (
        commands.select("model_id")
        .distinct()
        .join(registry.select("model_id", "stage"), "model_id", "left")
        .select("model_id", stored_state.alias("opening"))
    )
    transition = F.transform(
        states,
        lambda state: (
            F.array_position(states, F.coalesce("opening", _next_state(state))) - 1
        ).cast("int"),
    )
    history = commands.unionByName(initial_states, allowMissingColumns=True)
    stage_before = F.col("stage_before")
    return (
        with_state_before(history, ["model_id"], COMMAND_ORDER, transition)
        .filter("opening is null")
        .select(*commands.columns, F.get(states, "state_before").alias("stage_before"))
        .withColumns(
            {
                "stage_after": _next_state(stage_before),
                "refusal": _rejection_reason(stage_before),
            }
        )
    )


def apply_commands(registry: DataFrame, replayed_commands: DataFrame) -> DataFrame:
    """Apply commands that were replayed against this registry. A model keeps its metadata unless deleted."""
    latest_changes = (
        replayed_commands.filter(
            "refusal is null and (command = 'register' or stage_before != stage_after)"
        )
        .groupBy("model_id")
        .agg(
            F.max(
                F.struct(*COMMAND_ORDER, "command", "stage_before", "stage_after")
            ).alias("last"),
            F.expr("bool_or(command = 'delete') as wiped"),
        )
    )
    stage_before = F.expr(
        f"if(last.stage_before = '{_OTHER}', stage, last.stage_before)"
    )
    promoted_from = F.when(F.col("last.command") != "register", stage_before)
    updates = {
        name: F.when(~holds(F.col("wiped")), F.col(name))
        for name in registry.columns
        if name != "model_id"
    }
    updates["stage"] = F.coalesce("last.stage_after", "stage")
    updates["promoted_from"] = F.when(
        F.isnull("last"), F.col("promoted_from")
    ).otherwise(promoted_from)
    return (
        registry.join(latest_changes, "model_id", "full")
        .filter(~F.col("last.stage_after").eqNullSafe(_ABSENT))
        .withColumns(updates)
        .select(registry.columns)
    )


def find_models_with_late_commands(
    command_log: DataFrame, new_commands: DataFrame
) -> DataFrame:
    """Return the ``model_id`` of each model with a new command issued before its latest logged command."""
    earliest_new = new_commands.groupBy("model_id").agg(
        F.min(F.struct(*COMMAND_ORDER)).alias("first_new")
    )
    latest_logged = command_log.groupBy("model_id").agg(
        F.max(F.struct(*COMMAND_ORDER)).alias("last_logged")
    )
    return (
        earliest_new.join(latest_logged, "model_id")
        .filter("first_new < last_logged")
        .select("model_id")
    )


def restore_initial_states(
    registry: DataFrame, initial_states: DataFrame, model_ids: DataFrame
) -> DataFrame:
    """Reset the given models to their ``initial_states``, where a null stage means the model was not registered."""
    restored = initial_states.filter("stage is not null").join(
        model_ids, "model_id", "left_semi"
    )
    return registry.join(model_ids, "model_id", "left_anti").unionByName(restored)
