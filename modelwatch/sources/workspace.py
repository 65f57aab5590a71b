"""Readers that merge the input tables with rows that jobs have written to an output folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import TABLE_SCHEMAS
from modelwatch.sources.inputs import read_table
from modelwatch.sources.model_store import REGISTRY_SCHEMA, ModelStore
from modelwatch.sources.monitoring_store import MonitoringStore
from modelwatch.storage.files import exists, list_names
from modelwatch.storage.tables import OutputFolder


def _read_stored_trials(out: OutputFolder) -> list[DataFrame]:
    study_dirs = (
        out / "studies" / name for name in list_names(out.spark, (out / "studies").path)
    )
    return [
        table.read()
        for table in (folder.table("trials") for folder in (out, *study_dirs))
        if table.exists()
    ]


# Maps each input table to its key column and a reader for the corresponding rows written by jobs.
_STORED_TABLE_READERS = {
    "alert_log": ("alert_id", lambda out: [MonitoringStore(out).alerts.read()]),
    "alert_resolutions": (
        "resolution_id",
        lambda out: [MonitoringStore(out).alerts.read().filter("resolved")],
    ),
    "metric_snapshots": (
        "snapshot_id",
        lambda out: [MonitoringStore(out).metrics.read()],
    ),
    "tracking_runs": ("run_id", lambda out: [ModelStore(out).runs.read()]),
    "tuning_trials": ("trial_id", _read_stored_trials),
}


def read_merged_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    """Union the input table with the rows stored in ``output_dir`` whose keys are not in the input.

    If ``output_dir`` is given, a table missing from ``data_dir`` is treated as empty.
    """
    if output_dir is None:
        return read_table(spark, data_dir, name)
    input_df, (join_key, read_stored) = (
        _read_table_or_empty(spark, data_dir, name),
        _STORED_TABLE_READERS[name],
    )
    new_dfs = (
        df.join(input_df.select(join_key).distinct(), join_key, "left_anti")
        for df in read_stored(OutputFolder(spark, output_dir))
    )
    return reduce(
        DataFrame.union, (df.select(input_df.columns) for df in new_dfs), input_df
    )


def read_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Read ``model_versions`` with the new models, stage transitions and deletions recorded in ``output_dir``."""
    if output_dir is None:
        return read_table(spark, data_dir, "model_versions").to(
            StructType.fromDDL(REGISTRY_SCHEMA)
        )
    return ModelStore(OutputFolder(spark, output_dir)).versions(
        _read_table_or_empty(spark, data_dir, "model_versions")
    )


def _read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        return read_table(spark, data_dir, name)
    except FileNotFoundError:
        if not exists(spark, data_dir):
            raise
        return records_to_dataframe(spark, [], TABLE_SCHEMAS[name])
