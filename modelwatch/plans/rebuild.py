"""Five-stage pipeline from raw data to an evaluated model. Each stage is persisted and reruns only when stale."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelwatch.config import SEED, FeatureSettings, require_one_of
from modelwatch.operators import evaluation
from modelwatch.operators.classifiers import ChurnModel, TrainingSet, measure
from modelwatch.operators.cleaning import select_labelled_rows
from modelwatch.operators.feature_chain import FeaturePipeline
from modelwatch.operators.splitting import split_rows
from modelwatch.runtime import records_to_dataframe, materialize
from modelwatch.schemas import ID_COLUMN, LABEL_COLUMN, TARGET_COLUMN
from modelwatch.sources.inputs import compute_extract_fingerprint, read_customers
from modelwatch.storage import files
from modelwatch.storage.tables import OutputFolder, Table

_PROGRESS_SCHEMA = (
    "round_number int, stage string, executed boolean, row_count bigint, roc_auc double"
)


@dataclass(frozen=True)
class BuildConfig:
    """Stage parameters for one pipeline run, and the stage to stop after."""

    stop_after: str = "evaluation"
    target: str = TARGET_COLUMN
    features: FeatureSettings = FeatureSettings()
    model_type: str = "boosted_trees"
    params: Mapping[str, Any] = field(default_factory=dict)
    test_share: float = 0.2
    seed: int = SEED
    cut_off: float = 0.5


@dataclass(frozen=True)
class _StageOutput:
    """A stage's output DataFrame (``rows``) and the metadata stored with it (``facts``)."""

    rows: DataFrame
    facts: Mapping[str, Any] = field(default_factory=dict)


def _ingest(
    raw: _StageOutput, build: BuildConfig, folder: OutputFolder
) -> _StageOutput:
    return _StageOutput(raw.rows.distinct())


def _validate(
    ingested: _StageOutput, build: BuildConfig, folder: OutputFolder
) -> _StageOutput:
    return _StageOutput(select_labelled_rows(ingested.rows, build.target))


def _make_features(
    validated: _StageOutput, build: BuildConfig, folder: OutputFolder
) -> _StageOutput:
    pipeline = FeaturePipeline.fit(validated.rows, build.features)
    pipeline.save(folder)
    features_df = pipeline.transform(validated.rows).select(
        ID_COLUMN, LABEL_COLUMN, *pipeline.feature_names
    )
    return _StageOutput(
        features_df, {"features": pipeline.feature_names, "artifacts": folder.path}
    )


def _train(
    features: _StageOutput, build: BuildConfig, folder: OutputFolder
) -> _StageOutput:
    feature_names = features.facts["features"]
    split_df = split_rows(
        features.rows, {"test": build.test_share}, LABEL_COLUMN, seed=build.seed
    )
    passthrough_settings = FeatureSettings(
        inputs=feature_names, numbers=feature_names, fill_missing=False
    )
    training = TrainingSet.prepare(
        split_df.filter("split = 'train'"), passthrough_settings
    )
    training.fit(build.model_type, build.params).save(folder)
    return _StageOutput(
        split_df.filter("split = 'test'"),
        {"row_count": training.row_count, "artifacts": folder.path},
    )


def _evaluate(
    held_out: _StageOutput, build: BuildConfig, folder: OutputFolder
) -> _StageOutput:
    model = ChurnModel.load(OutputFolder(folder.spark, held_out.facts["artifacts"]))
    scores_df = materialize(
        model.score(held_out.rows, build.cut_off).select(
            LABEL_COLUMN, "score", "prediction"
        )
    )
    metrics = measure(scores_df)
    folder.document("evaluation_report").write(metrics)
    label_counts_df = evaluation.count_labels_by_score(
        scores_df.withColumnRenamed(LABEL_COLUMN, "actual"), []
    )
    return _StageOutput(
        evaluation.roc_points(label_counts_df, []),
        {**metrics, "artifacts": folder.path},
    )


@dataclass(frozen=True)
class _Stage:
    table: str
    parameters: Sequence[str]
    run: Callable[[_StageOutput, BuildConfig, OutputFolder], _StageOutput]


_STAGES = {
    "ingestion": _Stage("ingested", (), _ingest),
    "validation": _Stage("validated", ("target",), _validate),
    "features": _Stage("features", ("features",), _make_features),
    "training": _Stage(
        "held_out", ("model_type", "params", "test_share", "seed"), _train
    ),
    "evaluation": _Stage("roc_points", ("cut_off",), _evaluate),
}


def rebuild_changed_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    builds: Sequence[BuildConfig] = (
        BuildConfig(stop_after="features"),
        BuildConfig(),
        BuildConfig(model_type="logistic_regression"),
    ),
) -> DataFrame:
    """Rebuild the stale ``stages`` for each config in ``builds`` and report which ones ran.

    The default builds compute the features, then train boosted trees, then train a logistic regression on
    the same features. Each stage's table is committed together with its input and parameter metadata, so
    an interrupted stage is treated as not having run.
    """
    out = OutputFolder(spark, output) / "stages"
    progress = []
    for build_number, build in enumerate(builds, start=1):
        require_one_of("stage", build.stop_after, _STAGES)
        stage_output = _StageOutput(read_customers(spark, data_dir))
        input_version = compute_extract_fingerprint(spark, data_dir)
        for stage_name, stage in _STAGES.items():
            table = out.table(stage.table)
            executed = _run_stage_if_stale(
                table,
                stage,
                stage_output,
                input_version,
                build,
                out / f"{stage_name}_artifacts",
            )
            stage_output = _StageOutput(table.read(), table.note()["facts"])
            input_version = table.note()["execution"]
            metadata = (
                stage_output.facts
                if "row_count" in stage_output.facts
                else {"row_count": stage_output.rows.count()}
            )
            progress.append(
                {
                    **metadata,
                    "round_number": build_number,
                    "stage": stage_name,
                    "executed": executed,
                }
            )
            if stage_name == build.stop_after:
                break
    return records_to_dataframe(spark, progress, _PROGRESS_SCHEMA)


def _run_stage_if_stale(
    table: Table,
    stage: _Stage,
    upstream: _StageOutput,
    input_version: str,
    build: BuildConfig,
    artifacts: OutputFolder,
) -> bool:
    parameters = {name: getattr(build, name) for name in stage.parameters}
    lineage = json.loads(
        json.dumps({"input": input_version, "parameters": parameters}, default=vars)
    )
    if (
        table.exists()
        and table.note()["made_from"] == lineage
        and _stage_outputs_exist(table)
    ):
        return False
    execution_id = uuid.uuid4().hex
    stage_output = stage.run(upstream, build, artifacts / execution_id)
    table.replace(
        stage_output.rows,
        note={
            "made_from": lineage,
            "execution": execution_id,
            "facts": stage_output.facts,
        },
    )
    return True


def _stage_outputs_exist(table: Table) -> bool:
    """Return whether the data and artifact paths recorded by a completed stage still exist."""
    paths = [*table.folders(), table.note()["facts"].get("artifacts")]
    return all(files.exists(table.spark, path) for path in paths if path)
