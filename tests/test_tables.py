"""Tests for table and document storage."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from modelwatch.runtime import records_to_dataframe, materialize
from modelwatch.storage.tables import FILE_FORMATS, PARTITION_PERIOD, Table
from tests.support import at, column, collect_as_dict, session_settings

SCHEMA = "id bigint, time timestamp_ntz, text string"


def rows(spark, *records):
    return records_to_dataframe(
        spark,
        ({"id": n, "time": at(days=days), "text": text} for n, days, text in records),
        SCHEMA,
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_edge_case_values_round_trip_in_every_format(spark, out, file_format):
    texts = [None, "", " padded ", 'a "b", c', "two\nlines", "back\\slash", "不明 🙂"]
    source_df = rows(
        spark, *((row_id, 6.1 + 1e-10, text) for row_id, text in enumerate(texts))
    )
    out.table("t", file_format=file_format).replace(source_df)
    assert sorted(Table(spark, f"{out.path}/t").read().collect()) == source_df.collect()


def test_unknown_format_and_missing_table_raise(out):
    with pytest.raises(ValueError, match="file format"):
        out.table("t", file_format="xlsx")
    with pytest.raises(FileNotFoundError):
        out.table("t").read()


def test_changing_file_format_requires_full_overwrite(spark, out):
    out.table("t").append(rows(spark, (1, 0, "a")))
    with pytest.raises(ValueError, match="already stored as parquet"):
        out.table("t", file_format="csv").append(rows(spark, (2, 0, "b")))
    out.table("t", file_format="csv").replace(rows(spark, (3, 0, "c")))
    assert column(out.table("t").read(), "id") == [3]
    assert all(path.endswith(".csv") for path in out.table("t").read().inputFiles())


def test_insert_upsert_and_delete_modify_only_affected_partitions(spark, out):
    table = out.timed_table("t", "time").create(SCHEMA)
    table.insert_new(rows(spark, (1, 0, "a"), (1, 0, "a"), (2, 8, "b")), ["id"])
    first_week_folders = table.folders(["2025-03-03"])

    table.insert_new(rows(spark, (2, 8, "ignored"), (3, 9, "c")), ["id"])
    table.upsert(rows(spark, (3, 9, "changed"), (4, 15, "d")), ["id"])
    table.delete(F.col("id") == 4)

    assert sorted(table.read().select("id", "text").collect()) == [
        (1, "a"),
        (2, "b"),
        (3, "changed"),
    ]
    assert table.partitions() == ["2025-03-03", "2025-03-10"]
    assert table.folders(["2025-03-03"]) == first_week_folders


def test_insert_new_deduplicates_by_key_with_and_without_wide_rows(
    spark, out, distributed
):
    batches = [
        [
            (1, 0, "a"),
            (1, 0, "a"),
            (2, 8, None),
            (3, 0, "b"),
            (3, 1, "other"),
            (None, 0, "c"),
            (None, 0, "d"),
        ],
        [(4, 0, "this week"), (4, 8, "and the next")],
        [(1, 8, "stored a week earlier"), (5, 0, "e")],
        [(2, 8, "ignored"), (6, 8, "f"), (None, 0, "g")],
        [],
    ]
    for wide_rows in (False, True):
        table = out.timed_table(f"wide_{wide_rows}", "time", wide_rows=wide_rows)
        for records in batches:
            table.insert_new(materialize(rows(spark, *records)), ["id"])
        assert table.read().columns == ["id", "time", "text"]
        assert Counter(column(table.read(), "id")) == Counter(
            [None, None, *range(1, 7)]
        )
        assert collect_as_dict(table.read(), "id", "text")[2] is None


@pytest.mark.parametrize(("copies", "files"), [(0, 8), (400, 1)])
def test_skewed_wide_row_partition_is_split_unless_input_has_duplicates(
    spark, out, distributed, monkeypatch, copies, files
):
    monkeypatch.setattr("modelwatch.storage.tables._LEAST_FILE_ROWS", 10)
    table = out.timed_table("t", "time", wide_rows=True)
    records = [
        (row_id, 0 if row_id < 390 else 8, "a")
        for row_id in [*range(400), *[0] * copies]
    ]
    table.insert_new(rows(spark, *records), ["id"])
    assert sorted(column(table.read(), "id")) == list(range(400))
    assert [len(table.read([week]).inputFiles()) for week in table.partitions()] == [
        files,
        1,
    ]


def test_failed_write_leaves_table_unchanged(spark, out):
    table = out.table("t")
    table.replace(rows(spark, (1, 0, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) as id")
        )
    assert collect_as_dict(table.read(), "id", "text") == {1: "a"}


def test_replace_retains_old_files_for_existing_readers(spark, out):
    table = out.table("t")
    previous_df = table.replace(rows(spark, (1, 0, "a")))
    (old_folder,) = table.folders()
    assert column(
        table.replace(previous_df.withColumn("id", F.col("id") + 1)), "id"
    ) == [2]
    assert column(previous_df, "id") == [1]
    assert table.unused_folders() == [old_folder] and Path(old_folder).exists()


def test_compaction_preserves_rows(spark, out):
    with session_settings(spark, {PARTITION_PERIOD: "day"}):
        table = out.timed_table("t", "time")
    table.append(rows(spark, (1, 0, "a"), (2, 1, "b")))
    table.append(rows(spark, (3, 1, "c")))
    table.compact()
    assert len(table.folders()) == len(table.partitions()) == 2
    assert sorted(column(table.read(), "id")) == [1, 2, 3]


def test_auto_compaction_merges_only_small_writes(spark, out, monkeypatch):
    monkeypatch.setattr("modelwatch.storage.tables._TOLERATED_FOLDERS", 3)
    table = out.timed_table("t", "time")
    folder_counts = []
    table.append(rows(spark, *((row_id, 0, "a") for row_id in range(10, 30))))
    (large_folder,) = table.folders()
    for day in (1, 2, 3):
        table.insert_new(rows(spark, (day, day, "a")), ["id"])
        folder_counts.append(len(table.folders()))
    assert folder_counts == [2, 3, 2] and large_folder in table.folders()
    assert sorted(column(table.read(), "id")) == [1, 2, 3, *range(10, 30)]


def test_purge_deletes_only_stale_folders_written_by_same_instance(spark, out):
    out.table("t").replace(rows(spark, (1, 0, "a")))
    table = out.table("t")
    other_writer_folders = table.folders()
    for row_id in (2, 3):
        table.replace(rows(spark, (row_id, 0, "a")))
    table.purge()
    assert table.unused_folders() == other_writer_folders and column(
        table.read(), "id"
    ) == [3]


def test_partition_is_written_by_multiple_tasks_without_aqe(spark, out):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        written_df = out.timed_table("t", "time").replace(
            rows(spark, *((row_id, 0, "a") for row_id in range(200)))
        )
    assert len(written_df.inputFiles()) == 8


def test_document_read_returns_latest_version(out):
    reader = out.document("d")
    with pytest.raises(FileNotFoundError):
        reader.read()
    for number in (1, 2):
        out.document("d").write({"number": number, "at": at()})
        assert reader.read() == {"number": number, "at": "2025-03-03T00:00:00"}
