"""Storage for model artifacts, training runs and the registry that tracks deployment stages."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.config import require_one_of
from modelwatch.functions.times import utc_now
from modelwatch.operators.classifiers import ChurnModel
from modelwatch.operators.cleaning import parse_numeric_columns
from modelwatch.operators.registry import get_latest_version
from modelwatch.operators.scaling import fill_missing
from modelwatch.operators.scoring import (
    DECISION_THRESHOLD,
    score_with_terms,
    weights_by_term,
)
from modelwatch.runtime import run_concurrently, records_to_dataframe
from modelwatch.schemas import METRICS, STAGES, TABLE_SCHEMAS
from modelwatch.storage.tables import OutputFolder

REGISTRY_SCHEMA = (
    f"{TABLE_SCHEMAS['model_versions']}, promoted_from string, artifact_uri string"
)
RUNS_SCHEMA = f"{TABLE_SCHEMAS['tracking_runs']}, origin string, run_name string, original_model_id string"
TRACKED_ORIGIN = "tracked"
MODEL_NAME = "churn"

_log = logging.getLogger(__name__)


def to_param_entries(params: Mapping[str, Any]) -> list[dict[str, str | None]]:
    """Convert hyperparameters to the ``params`` format of the run, registry and trial tables."""
    return [
        {"param": name, "setting": None if value is None else str(value)}
        for name, value in params.items()
    ]


@dataclass(frozen=True)
class RegisteredModel:
    """A registry entry that scores with its stored weights if present, otherwise with its saved model."""

    model_id: str
    stage: str
    saved: ChurnModel | None
    terms: Mapping[str, float] | None

    def score(
        self,
        df: DataFrame,
        threshold: float = DECISION_THRESHOLD,
        fill: Mapping[str, float | None] | None = None,
    ) -> DataFrame:
        """Add ``score``, ``probability`` and ``prediction`` to raw customer rows.

        A saved model does its own imputation. With stored weights, missing numeric values are imputed from
        ``fill``, defaulting to 0.
        """
        if self.saved:
            return self.saved.score(df, threshold)
        return score_with_terms(
            fill_missing(parse_numeric_columns(df), fill or {}), self.terms, threshold
        )


class ModelStore:
    """Model store under ``models`` in an output folder. Missing tables are created on initialization."""

    def __init__(self, output: OutputFolder):
        self._folder = output / "models"
        self.registry = self._folder.table("registry").create(REGISTRY_SCHEMA)
        self.runs = self._folder.table("runs").create(RUNS_SCHEMA)

    def versions(self, seed_df: DataFrame) -> DataFrame:
        """Return the current registry, including the versions in ``seed_df`` unless it has already been seeded."""
        stored_df = self.registry.read()
        return (
            stored_df
            if "adopted" in self.registry.note()
            else stored_df.unionByName(seed_df, allowMissingColumns=True)
        )

    def adopt_versions(self, seed_df: DataFrame) -> None:
        """Seed the registry with existing versions so they can be modified. Later calls are no-ops."""
        if "adopted" not in self.registry.note():
            self.registry.replace(self.versions(seed_df), note={"adopted": True})

    def merge_runs(self, runs_df: DataFrame) -> None:
        """Insert the runs whose (``origin``, ``run_name``) key is not already stored."""
        aligned_df = self.runs.read(partitions=()).unionByName(
            runs_df, allowMissingColumns=True
        )
        self.runs.insert_new(aligned_df, ["origin", "run_name"])

    def save_run(
        self,
        experiment: str,
        started_at: datetime,
        model: ChurnModel,
        metrics: Mapping[str, Any],
    ) -> dict[str, Any]:
        """Save the model and return the record of its finished run, for ``log_runs`` and ``register``."""
        run = _build_run_record(
            experiment, started_at, model.model_type, model.params, "FINISHED"
        )
        artifact_dir = self._folder / "artifacts" / run["run_id"]
        model.save(artifact_dir)
        importances = [
            {"feature": name, "importance": importance}
            for name, importance in model.importances().items()
        ]
        return run | {
            "artifact_uri": artifact_dir.path,
            "metrics": {name: metrics.get(name) for name in METRICS},
            "importances": importances or None,
            "feature_columns": model.features.feature_names,
        }

    @staticmethod
    def failed_run(
        experiment: str,
        started_at: datetime,
        model_type: str,
        params: Mapping[str, Any],
    ) -> dict[str, Any]:
        return _build_run_record(experiment, started_at, model_type, params, "FAILED")

    def log_runs(self, *runs: Mapping[str, Any]) -> None:
        self.runs.append(records_to_dataframe(self.runs.spark, runs, RUNS_SCHEMA))

    def register(
        self,
        run: Mapping[str, Any],
        model_name: str,
        stage: str = "staging",
        overwrite: bool = False,
    ) -> str:
        """Register a saved run's model and return its ID. Replacing an existing ID requires ``overwrite``."""
        require_one_of("stage", stage, STAGES)
        version = f"{run['ended_at']:%Y%m%d_%H%M%S}_{run['run_id'][:8]}"
        model_id = f"{model_name}_{version}"
        entry = {
            **run,
            "model_id": model_id,
            "model_name": model_name,
            "model_version": version,
        }
        entry |= {
            "stage": stage,
            "trained_at": run["ended_at"],
            "created_by": run["experiment_name"],
        }
        entry_df = records_to_dataframe(self.registry.spark, [entry], REGISTRY_SCHEMA)
        if self._entry(model_id).isEmpty():
            self.registry.append(entry_df)
        elif overwrite:
            self.registry.upsert(entry_df, ["model_id"])
        else:
            raise ValueError(f"model {model_id} is already registered")
        return model_id

    def move(self, model_id: str, stage: str) -> None:
        """Transition a model to ``stage`` and record its previous stage. Other fields are unchanged."""
        require_one_of("stage", stage, STAGES)
        if self._stage_of(model_id) != stage:
            updated_df = self._entry(model_id).withColumns(
                {"promoted_from": F.col("stage"), "stage": F.lit(stage)}
            )
            self.registry.upsert(updated_df, ["model_id"])

    def deregister(self, model_id: str, force: bool = False) -> None:
        """Remove a model from the registry but keep its artifacts. Production models require ``force``."""
        if self._stage_of(model_id) == "production" and not force:
            raise ValueError(f"model {model_id} is in production")
        self.registry.delete(F.col("model_id") == model_id)

    def find(
        self,
        model_name: str,
        stage: str | None = "production",
        version: str | None = None,
    ) -> ChurnModel | None:
        """Load the latest saved version of ``model_name`` in ``stage``, or the given ``version`` from any stage."""
        saved_models_df = self.registry.read().filter("artifact_uri is not null")
        entry = get_latest_version(saved_models_df, model_name, stage, version).first()
        return entry and self.load(entry.artifact_uri)

    def open(self, entries_df: DataFrame) -> RegisteredModel | None:
        """Load the model for the first registry row in ``entries_df``, or return ``None`` if it is empty."""
        entry = entries_df.select(
            "model_id", "stage", "artifact_uri", weights_by_term().alias("terms")
        ).first()
        if entry is None:
            return None
        saved_model = (
            self.load(entry.artifact_uri)
            if entry.artifact_uri and entry.terms is None
            else None
        )
        return RegisteredModel(entry.model_id, entry.stage, saved_model, entry.terms)

    def load(self, artifact_uri: str) -> ChurnModel:
        return ChurnModel.load(OutputFolder(self.registry.spark, artifact_uri))

    def _entry(self, model_id: str) -> DataFrame:
        return self.registry.read().filter(F.col("model_id") == model_id)

    def _stage_of(self, model_id: str) -> str:
        entry = self._entry(model_id).select("stage").first()
        if entry is None:
            raise LookupError(f"model {model_id} is not registered")
        return entry.stage


def load_artifacts(entries_df: DataFrame) -> dict[str, ChurnModel | None]:
    """Map each distinct ``artifact_uri`` to its loaded model, or to ``None`` if it is missing or unreadable.

    Only models trained by these jobs have an artifact URI, which bounds the number collected to the driver.
    """

    def try_load(uri: str) -> ChurnModel | None:
        try:
            return ChurnModel.load(OutputFolder(entries_df.sparkSession, uri))
        except Exception:
            _log.exception("the model at %s cannot be loaded", uri)
            return None

    uris = [
        row.artifact_uri
        for row in entries_df.select("artifact_uri").dropna().distinct().collect()
    ]
    return dict(
        zip(
            uris,
            run_concurrently(
                entries_df.sparkSession, *(partial(try_load, uri) for uri in uris)
            ),
        )
    )


def _build_run_record(
    experiment: str,
    started_at: datetime,
    model_type: str,
    params: Mapping[str, Any],
    status: str,
) -> dict[str, Any]:
    run_id = uuid.uuid4().hex
    return {
        "run_id": run_id,
        "run_name": run_id,
        "origin": TRACKED_ORIGIN,
        "experiment_name": experiment,
        "model_type": model_type,
        "run_status": status,
        "started_at": started_at,
        "ended_at": utc_now(),
        "params": to_param_entries(params),
    }
