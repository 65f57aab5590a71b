"""Manifest-based tables for job output.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table, and a
table cannot be overwritten by a query that reads it. Here every write goes to a new folder and is then
committed to a small manifest listing the table's folders. A table supports one writer at a time.

For time-partitioned tables, the manifest also records each folder's min and max timestamp. A write then
reads and rewrites only the folders that overlap its time range, regardless of partition size.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelwatch.config import require_one_of
from modelwatch.functions.columns import holds, map_lookup, quoted
from modelwatch.functions.times import ISO_FORMAT, epoch_micros, from_epoch_micros
from modelwatch.runtime import (
    checkpoint,
    estimate_input_bytes,
    is_broadcastable,
    records_to_dataframe,
    new_shared_path,
    get_shuffle_partitions,
)
from modelwatch.storage.files import VersionedDocument, list_names, get_fs_and_path

PARTITION_PERIOD = "spark.modelwatch.partitionPeriod"

_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"timestampNTZFormat": ISO_FORMAT, "ignoreNullFields": False},
    "csv": {
        "timestampNTZFormat": ISO_FORMAT,
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# With a non-empty null marker, an unquoted empty CSV field is read as null and a quoted one as an empty string.
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {**_WRITE_OPTIONS["csv"], "multiLine": True, "nullValue": "\0"},
}
FILE_FORMATS = tuple(sorted(_WRITE_OPTIONS))

_PARTITION_COLUMN = "table_part"
_FILE_COLUMN = "_table_file"
_DEFAULT_PARTITION = "all"
_LEAST_FILE_ROWS = 50_000
_MAX_STORED_TO_NEW_RATIO = 8
_TOLERATED_FOLDERS = 16
_UNBOUNDED_TIME_RANGE = (-(2**62), 2**62)

# Maps each affected partition to its min and max timestamp in epoch microseconds.
PartitionRanges = Mapping[str, Sequence[int]]


def build_period_partition_expr(spark: SparkSession, time_column: str) -> str:
    """Build a new table's partition expression: by week, or by ``day`` or ``month`` if set in the session config."""
    period = spark.conf.get(PARTITION_PERIOD, "week")
    require_one_of("partition period", period, ("day", "week", "month"))
    date_expr = f"cast({time_column} as date)"
    return date_expr if period == "day" else f"trunc({date_expr}, '{period}')"


class Table:
    """A stored table with atomic writes that modify only the affected partitions.

    ``partition_by`` is a low-cardinality column or a SQL expression, e.g. from ``build_period_partition_expr``.
    Key-based writes assume that a key's partition and ``time_column`` value never change.

    Set ``wide_rows`` when rows are much larger than their keys. ``insert_new`` then scans only the keys first,
    so it can shuffle the full rows once instead of by key and again by partition.

    An existing table can be opened by its path alone. Its layout changes only on a full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        time_column: str | None = None,
        file_format: str | None = None,
        wide_rows: bool = False,
    ):
        if file_format is not None:
            require_one_of("file format", file_format, FILE_FORMATS)
        self.spark = spark
        self.path = path
        layout = {
            "file_format": file_format,
            "partition_by": partition_by,
            "time_column": time_column,
        }
        self._layout = {name: value for name, value in layout.items() if value}
        self._wide_rows = wide_rows
        self._manifests = VersionedDocument(spark, f"{path}/_manifest")
        self._written: set[str] = set()

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return self._manifests.edition()

    def note(self) -> dict[str, Any]:
        """Return the commit metadata recorded by writers, with the latest value for each key."""
        return self._manifest()["note"]

    def partitions(self) -> list[str]:
        return sorted(self._manifest()["folders"])

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return _partition_name(
            self._manifest()["partition_by"] or f"'{_DEFAULT_PARTITION}'"
        )

    def reach_of(self, df: DataFrame) -> PartitionRanges:
        """Return the partitions that ``df`` has rows in, with its time range in each."""
        manifest = self._manifest()
        if manifest["partition_by"] is None:
            return {_DEFAULT_PARTITION: _UNBOUNDED_TIME_RANGE}
        return {
            name: bounds
            for name, (*bounds, _) in _compute_partition_stats(
                df, self.partition_name(), manifest
            ).items()
        }

    def reach_from(self, start_micros: int) -> PartitionRanges:
        """Return an open-ended time range from ``start_micros`` for every partition."""
        return dict.fromkeys(
            self.partitions(), (start_micros, _UNBOUNDED_TIME_RANGE[1])
        )

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current data folders, which hold plain Parquet, CSV or JSON that any tool can read."""
        return [
            f"{self.path}/{folder}"
            for folder in self._folders(self._manifest(), partitions)
        ]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from replaced, deleted or uncommitted writes, which the owner may purge."""
        data_folders = [
            f"{self.path}/data/{name}"
            for name in list_names(self.spark, f"{self.path}/data")
        ]
        if self._manifest()["partition_by"]:
            data_folders = [
                f"{parent}/{name}"
                for parent in data_folders
                for name in self._partition_folders(parent)
            ]
        return sorted(set(data_folders) - set(self.folders()))

    def read(
        self, partitions: Collection[str] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        manifest = self._manifest()
        return self._load(manifest, self._folders(manifest, partitions), schema)

    def read_around(self, ranges: PartitionRanges) -> DataFrame:
        """Read every folder that overlaps ``ranges``. The result may include rows outside the ranges."""
        manifest = self._manifest()
        return self._load(manifest, _prune_folders(manifest, ranges))

    def create(self, schema: str) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._manifests.write({**self._manifest(), "schema": schema})
        return self

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions, or the whole table, with ``df`` and return the new snapshot."""
        self._commit(
            [df],
            None if partitions is None else self._folders(self._manifest(), partitions),
            note,
        )
        return self.read()

    def append(self, df: DataFrame) -> None:
        self._commit([df], replaced=())

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Deduplicate ``df`` by key and insert the rows whose keys are not already in the table."""
        existing_df = self.read_around(self.reach_of(df)) if self.partitions() else None
        if self._wide_rows and (
            repartition := self._dealing_to_files(df, existing_df, keys)
        ):
            self.create(df.schema.toNullable().toDDL())
            df = repartition(df)
            keys = [_PARTITION_COLUMN, _FILE_COLUMN, *keys]
            existing_df = None if existing_df is None else repartition(existing_df)
        new_df = df.dropDuplicates(list(keys))
        if existing_df is not None:
            new_df = new_df.join(existing_df.select(*keys), list(keys), "left_anti")
        self.append(new_df)
        self._merge_small_folders()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same key. ``df`` must have one row per key."""
        if not self.partitions():
            self.append(df)
            return
        df = checkpoint(df)
        ranges = self.reach_of(df)
        self._rewrite(
            ranges,
            self.read_around(ranges).join(df.select(*keys), list(keys), "left_anti"),
            df,
        )

    def replace_from(self, start_micros: int, df: DataFrame) -> None:
        """Replace all rows at or after ``start_micros`` with ``df``."""
        ranges = self.reach_from(start_micros)
        time_col = F.col(self._manifest()["time_column"])
        self._rewrite(
            ranges,
            self.read_around(ranges).filter(
                time_col < from_epoch_micros(F.lit(start_micros))
            ),
            df,
        )

    def delete(self, condition: Column, note: Mapping[str, Any] | None = None) -> None:
        """Delete the rows that match ``condition``."""
        ranges = self.reach_of(self.read().filter(condition))
        self._commit(
            [self.read_around(ranges).filter(~holds(condition))],
            _prune_folders(self._manifest(), ranges),
            note,
        )

    def compact(self) -> None:
        """Rewrite each partition that spans multiple folders into a single folder."""
        if fragmented := [
            name
            for name, folders in self._manifest()["folders"].items()
            if len(folders) > 1
        ]:
            self.replace(self.read(fragmented), fragmented)

    def purge(self) -> None:
        """Delete the replaced folders that this instance wrote. DataFrames that still reference them will fail."""
        for folder in self._written.difference(self._folders(self._manifest(), None)):
            fs, hadoop_path = get_fs_and_path(self.spark, f"{self.path}/{folder}")
            fs.delete(hadoop_path, True)
            self._written.remove(folder)

    def _dealing_to_files(
        self, df: DataFrame, existing_df: DataFrame | None, keys: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame] | None:
        """Build a repartition function so deduplication and writing share one shuffle, with one file per task.

        Each task gets a hash bucket of one partition's keys. Return ``None`` if a key spans partitions, if one
        key's duplicates exceed the target file size, or if the input is too small to justify checking.
        """
        if is_broadcastable(df) or (
            existing_df is not None
            and estimate_input_bytes(existing_df)
            > _MAX_STORED_TO_NEW_RATIO * estimate_input_bytes(df)
        ):
            return None
        partition_col = self.partition_name()
        row_counts = {
            name: count
            for name, (*_, count) in _compute_partition_stats(
                df, partition_col, self._manifest()
            ).items()
        }
        rows_per_file = max(
            sum(row_counts.values()) // get_shuffle_partitions(df), _LEAST_FILE_ROWS
        )
        file_counts = {
            name: math.ceil(count / rows_per_file) for name, count in row_counts.items()
        }
        file_offsets = dict(
            zip(file_counts, accumulate(file_counts.values(), initial=0))
        )
        file_id = map_lookup(file_offsets, _PARTITION_COLUMN, "int") + F.pmod(
            F.hash(*keys), map_lookup(file_counts, _PARTITION_COLUMN, "int")
        )

        def assign_file_ids(input_df: DataFrame) -> DataFrame:
            return input_df.withColumn(_PARTITION_COLUMN, partition_col).withColumn(
                _FILE_COLUMN, file_id
            )

        assignments_df = assign_file_ids(df).select(*keys, _FILE_COLUMN)
        if existing_df is not None:
            assignments_df = assignments_df.union(
                assign_file_ids(existing_df).select(*keys, _FILE_COLUMN)
            )
        is_split_or_skewed = F.expr(
            f"min({_FILE_COLUMN}) < max({_FILE_COLUMN}) or count(*) > {rows_per_file} as unfit"
        )
        if (
            not file_counts
            or not assignments_df.groupBy(*keys)
            .agg(is_split_or_skewed)
            .filter("unfit")
            .isEmpty()
        ):
            return None
        return lambda input_df: assign_file_ids(input_df).repartitionById(
            sum(file_counts.values()), _FILE_COLUMN
        )

    def _rewrite(
        self, ranges: PartitionRanges, retained_df: DataFrame, df: DataFrame
    ) -> None:
        """Rewrite the folders overlapping ``ranges``. Older rows are written separately so later writes skip them."""
        manifest, older_dfs = self._manifest(), []
        if manifest["time_column"]:
            range_starts = {name: start for name, (start, _) in ranges.items()}
            is_older = holds(
                epoch_micros(manifest["time_column"])
                < map_lookup(range_starts, self.partition_name(), "bigint")
            )
            older_dfs = [retained_df.filter(is_older)]
            retained_df = retained_df.filter(~is_older)
        replaced = _prune_folders(manifest, ranges)
        df = df.selectExpr(*map(quoted, retained_df.columns))
        self._commit(
            [*older_dfs, retained_df.unionByName(df)] if replaced else [df], replaced
        )
        self._merge_small_folders()

    def _merge_small_folders(self) -> None:
        """Compact small folders left by streaming writes, skipping any larger than all smaller ones combined."""
        manifest, folders_to_merge = self._manifest(), []
        row_counts = {
            folder: count for folder, (_, _, count) in manifest["extents"].items()
        }
        for folders in manifest["folders"].values():
            if len(folders) > _TOLERATED_FOLDERS:
                candidates = sorted(
                    (row_counts.get(folder, 1), folder) for folder in folders
                )
                while len(candidates) > 2 and candidates[-1][0] > sum(
                    count for count, _ in candidates[:-1]
                ):
                    candidates.pop()
                folders_to_merge += [folder for _, folder in candidates]
        if folders_to_merge:
            self._commit([self._load(manifest, folders_to_merge)], folders_to_merge)

    def _commit(
        self,
        dfs: Sequence[DataFrame],
        replaced: Collection[str] | None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Write each DataFrame to new folders and commit them in place of ``replaced`` (all folders if ``None``)."""
        version = self.version()
        manifest = self._manifest()
        if replaced is None or manifest["schema"] is None:
            manifest.update(
                self._layout,
                schema=dfs[0].schema.toNullable().toDDL(),
                folders={},
                extents={},
            )
        elif (
            self._layout.get("file_format", manifest["file_format"])
            != manifest["file_format"]
        ):
            raise ValueError(
                f"{self.path} is already stored as {manifest['file_format']}"
            )
        else:
            dfs, replaced = [_cast_to_schema(df, manifest) for df in dfs], set(replaced)
            retained = {
                name: [f for f in folders if f not in replaced]
                for name, folders in manifest["folders"].items()
            }
            manifest["folders"] = {
                name: folders for name, folders in retained.items() if folders
            }
            manifest["extents"] = {
                f: stats
                for f, stats in manifest["extents"].items()
                if f not in replaced
            }
        for df in dfs:
            self._write(df, manifest)
        if self.version() != version:
            raise RuntimeError(f"another job changed {self.path} during this write")
        self._manifests.write(
            {**manifest, "note": {**manifest["note"], **(note or {})}}
        )

    def _write(self, df: DataFrame, manifest: dict[str, Any]) -> None:
        """Write ``df`` to a new folder and record each partition's location in ``manifest``."""
        write_dir = f"data/{uuid.uuid4().hex}"
        file_format = manifest["file_format"]
        partition_by = manifest["partition_by"]
        target = f"{self.path}/{write_dir}"
        options = _WRITE_OPTIONS[file_format]
        if partition_by is None:
            df.write.save(target, file_format, **options)
            folders = {_DEFAULT_PARTITION: write_dir}
        else:
            self._placed(df, manifest).write.save(
                target, file_format, partitionBy=_PARTITION_COLUMN, **options
            )
            folders = {
                unquote(name.partition("=")[2]): f"{write_dir}/{name}"
                for name in self._partition_folders(target)
            }
        for partition, folder in folders.items():
            manifest["folders"].setdefault(partition, []).append(folder)
        if manifest["time_column"] and folders:
            partition_stats = _compute_partition_stats(
                self._load(manifest, folders.values()),
                _partition_name(partition_by),
                manifest,
            )
            manifest["extents"] |= {
                folders[partition]: stats
                for partition, stats in partition_stats.items()
            }
        self._written.update(folders.values())

    def _placed(self, df: DataFrame, manifest: Mapping[str, Any]) -> DataFrame:
        """Distribute rows for writing: one file per small time partition, multiple tasks per large one."""
        if self._wide_rows and _PARTITION_COLUMN in df.columns:
            return df.drop(_FILE_COLUMN)
        output_df = df.withColumn(
            _PARTITION_COLUMN, _partition_name(manifest["partition_by"])
        )
        if manifest["partition_by"] in df.columns:
            return output_df
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return output_df.hint("rebalance", _PARTITION_COLUMN)
        return output_df.repartitionByRange(
            manifest["time_column"] or _PARTITION_COLUMN, df.columns[0]
        )

    def _load(
        self,
        manifest: Mapping[str, Any],
        folders: Collection[str],
        schema: str | None = None,
    ) -> DataFrame:
        schema = schema or manifest["schema"]
        file_format = manifest["file_format"]
        if not folders:
            return records_to_dataframe(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths, file_format, schema, **_READ_OPTIONS[file_format]
        )

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            name
            for name in list_names(self.spark, write_dir)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    @staticmethod
    def _folders(
        manifest: Mapping[str, Any], partitions: Collection[str] | None
    ) -> list[str]:
        selected = (
            folders
            for name, folders in manifest["folders"].items()
            if partitions is None or name in partitions
        )
        return [folder for folders in selected for folder in folders]

    def _manifest(self) -> dict[str, Any]:
        defaults = {
            "file_format": "parquet",
            "partition_by": None,
            "time_column": self._layout.get("time_column"),
        }
        defaults |= {"schema": None, "folders": {}, "extents": {}, "note": {}}
        return defaults | (self._manifests.read() if self.exists() else self._layout)


def _cast_to_schema(df: DataFrame, manifest: Mapping[str, Any]) -> DataFrame:
    """Cast ``df`` to the table schema, keeping the partition column if file IDs are already assigned."""
    schema = StructType.fromDDL(manifest["schema"])
    if _FILE_COLUMN in df.columns:
        schema.add(_PARTITION_COLUMN, "string")
    return df.selectExpr(*map(quoted, schema.names)).to(schema)


def _partition_name(partition_by: str) -> Column:
    return F.expr(f"coalesce(nullif(cast({partition_by} as string), ''), 'none')")


def _compute_partition_stats(
    df: DataFrame, partition_col: Column, manifest: Mapping[str, Any]
) -> dict[str, list[int]]:
    """Return each partition's min timestamp, max timestamp and row count. Missing timestamps count as 0."""
    time_micros = (
        F.coalesce(epoch_micros(manifest["time_column"]), F.lit(0))
        if manifest["time_column"]
        else F.lit(0)
    )
    stats_df = df.groupBy(partition_col).agg(
        F.min(time_micros), F.max(time_micros), F.count("*")
    )
    return {name: stats for name, *stats in stats_df.collect()}


def _prune_folders(manifest: Mapping[str, Any], ranges: PartitionRanges) -> list[str]:
    """Return the folders that may contain rows within ``ranges``, based on their min/max timestamps."""
    return [
        folder
        for name, (start, end) in ranges.items()
        for folder in manifest["folders"].get(name, ())
        if (stats := manifest["extents"].get(folder, _UNBOUNDED_TIME_RANGE))[0] <= end
        and start <= stats[1]
    ]


class OutputFolder:
    """The output location for a job's tables and reports. Defaults to a new folder under the shared path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_shared_path(spark)

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def table(
        self,
        name: str,
        *,
        partition_by: str | None = None,
        file_format: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{name}",
            partition_by=partition_by,
            file_format=file_format,
        )

    def timed_table(
        self,
        name: str,
        time_column: str,
        *,
        file_format: str | None = None,
        wide_rows: bool = False,
    ) -> Table:
        """Return a time-partitioned table, so that changes to recent data do not rewrite older partitions."""
        layout = {
            "partition_by": build_period_partition_expr(self.spark, time_column),
            "time_column": time_column,
        }
        return Table(
            self.spark,
            f"{self.path}/{name}",
            **layout,
            file_format=file_format,
            wide_rows=wide_rows,
        )

    def document(self, name: str, extension: str = "json") -> VersionedDocument:
        return VersionedDocument(self.spark, f"{self.path}/{name}", extension)
