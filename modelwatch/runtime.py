"""Spark session utilities: shared temporary storage, size estimation and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelwatch.storage.files import get_fs_and_path

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_UNKNOWN_SIZE = 2**53
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("modelwatch").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="modelwatch-"))
    return spark.sparkContext.getCheckpointDir()


def new_shared_path(spark: SparkSession) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/modelwatch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, enabling column pruning and accurate size statistics.

    Prefer this to ``checkpoint`` when the size will be checked, as a checkpoint only carries the optimizer's
    estimate. The files are deleted when the application exits.
    """
    path = new_shared_path(rows.sparkSession)
    fs, hadoop_path = get_fs_and_path(rows.sparkSession, path)
    materialized_df = _materialize_to_parquet(rows.sparkSession, rows, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results. Its files are deleted when the context exits."""
    scratch_dir = new_shared_path(spark)
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    try:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        fs.delete(hadoop_path, True)


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the sources of ``rows``. Sources of unknown size count as very large."""
    plan_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(plan_leaves.apply(index).stats().sizeInBytes())
        for index in range(plan_leaves.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether all inputs of ``rows`` together stay within ``spark.sql.autoBroadcastJoinThreshold``.

    That is the size Spark itself hands to a single task. Setting it to -1 makes every operator take
    its fully distributed path.
    """
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return rows.sparkSession._jconf.numShufflePartitions()


def estimate_num_partitions(rows: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count for a target partition size, with the shuffle partition count as the minimum."""
    input_bytes = estimate_input_bytes(rows)
    return max(
        get_shuffle_partitions(rows),
        input_bytes // bytes_per_partition if input_bytes < _UNKNOWN_SIZE else 0,
    )


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive processing if the input has too few file splits to use every core."""
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    too_few_splits = (
        estimate_input_bytes(rows) < parallelism * spark._jconf.filesMaxPartitionBytes()
    )
    return rows.repartition(parallelism) if too_few_splits else rows


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in submission order."""
    inherit_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inherit_thread_properties(action)) for action in actions]
    return [future.result() for future in futures]


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as fitted values. Missing fields become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def collect_records(report_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a report as dicts. Its row count must depend on the number of columns or rules, not on data volume."""
    return [row.asDict(recursive=True) for row in report_df.collect()]
