"""Tests for reading, cleaning and ingesting customer files. The malformed lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from modelwatch.operators import cleaning
from modelwatch.plans import ingestion
from modelwatch.plans.profiles import describe_numeric
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import EXPORT_COLUMNS
from modelwatch.sources.inputs import read_csv, read_customers, read_lines
from tests.support import (
    START_TIME,
    assert_matches_sql,
    assert_same_rows,
    column,
    make_customer,
    append_records,
    collect_as_dict,
    session_settings,
)

HEADER = ",".join(EXPORT_COLUMNS)


def line(customer_id, **overrides):
    record = make_customer(customer_id=customer_id, **overrides)
    return ",".join(str(record[name]) for name in EXPORT_COLUMNS.values())


def reverse_csv_fields(csv_line):
    return ",".join(reversed(csv_line.split(",")))


FILES = {
    "good": "\n".join(
        [
            HEADER,
            line("plain"),
            "",
            line("new", tenure=0, total_charges=" "),
            line("unbilled", tenure=5, total_charges="n/a", monthly_charges=""),
            line("quoted", gender='"say ""hi"", please"'),
            line("quoting", gender='"open'),
            line("long") + ",surplus",
            line("words", tenure="ten"),
            line("endless", monthly_charges="inf"),
            line("ageless", senior_citizen=""),
        ]
    ),
    "reordered": f"\N{BYTE ORDER MARK} {reverse_csv_fields(HEADER)} ,Extra\r\n{reverse_csv_fields(line('plain'))},x\r\n",
    "lower_case": f"{HEADER.lower()}\n{line('lost')}\n",
    "repeated": f"{HEADER},tenure\n{line('lost')},1\n",
    "header_only": HEADER,
    "empty": "",
}


@pytest.fixture
def delivered(spark, data):
    append_records(
        data,
        "export_files",
        (
            {"file_path": k, "delivered_at": START_TIME, "csv_text": v}
            for k, v in FILES.items()
        ),
    )
    return data


def test_ingestion_keeps_valid_lines_and_quarantines_invalid_lines(
    spark, delivered, out
):
    for _ in range(2):
        customers_df = ingestion.ingest_export_files(spark, delivered, out.path)

    assert customers_df.count() == 4
    total_charges = collect_as_dict(customers_df, "customer_id", "total_charges")
    assert total_charges == {"plain": 500, "new": 0, "unbilled": None, "quoted": 500}
    assert (
        collect_as_dict(customers_df, "customer_id", "gender")["quoted"]
        == 'say "hi", please'
    )
    assert sorted(
        out.table("quarantine")
        .read()
        .select("file_path", "line_number", "reason")
        .collect()
    ) == [
        ("empty", 1, "unusable_header"),
        ("good", 7, "broken_quoting"),
        ("good", 8, "wrong_field_count"),
        ("good", 9, "invalid_tenure"),
        ("good", 10, "invalid_monthly_charges"),
        ("good", 11, "invalid_senior_citizen"),
        ("lower_case", 1, "unusable_header"),
        ("repeated", 1, "unusable_header"),
    ]
    report = out.document("ingestion_report").read()
    assert (
        report["accepted_lines"],
        report["duplicates_removed"],
        report["row_count"],
    ) == (5, 1, 4)
    assert report["commonest_values"]["churn"] == {"No": 4}
    assert (
        collect_as_dict(describe_numeric(spark, out.path), "column_name", "maximum")[
            "tenure"
        ]
        == 10
    )


def test_header_validation(spark, delivered):
    header_checks_df = ingestion.check_export_headers(spark, delivered)
    assert collect_as_dict(header_checks_df, "file_path", "verdict") == {
        "good": "ok",
        "reordered": "warning",
        "lower_case": "error",
        "repeated": "error",
        "header_only": "empty",
        "empty": "error",
    }
    assert_matches_sql(header_checks_df, "check_export_headers", delivered)


def test_validates_types_against_schema_document(spark, delivered, tmp_path):
    schema_path = tmp_path / "schema.json"
    schema_path.write_text(
        json.dumps(
            {"properties": {"tenure": {"type": "integer"}}, "required": ["tenure"]}
        )
    )
    assert sorted(
        ingestion.check_declared_types(
            spark, delivered, schema_document=str(schema_path)
        ).collect()
    ) == [
        ("good", "tenure", 7, 0, 1, False),
        ("header_only", "tenure", 0, 0, 0, True),
        ("lower_case", "tenure", 1, 0, 0, True),
        ("reordered", "tenure", 1, 0, 0, True),
    ]


def test_ingests_csv_files_from_disk(spark, data, out):
    for name, text in FILES.items():
        Path(data, f"{name}.csv").write_bytes(text.encode())
    assert ingestion.ingest_csv_folder(spark, data, out.path).count() == 4
    assert "data/repeated.csv" in column(out.table("quarantine").read(), "file_path")


def test_splitting_large_file_across_tasks_preserves_output_and_quarantine(
    spark, data, out
):
    extra_lines = FILES["good"].removeprefix(HEADER).replace("\n", "\r\n")
    files = FILES | {
        "void 0%+": "",
        "large 50%+": "\r\n\n" + FILES["good"] + extra_lines * 60,
    }
    for name, text in files.items():
        Path(data, f"{name}.csv").write_bytes(text.encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert len(read_lines(spark, data, "large*").inputFiles()) > 5
        from_disk_df = ingestion.ingest_csv_folder(spark, data, (out / "disk").path)

    append_records(
        data,
        "export_files",
        (
            {"file_path": f"data/{name}.csv", "csv_text": text}
            for name, text in files.items()
        ),
    )
    assert_same_rows(
        from_disk_df.collect(),
        ingestion.ingest_export_files(spark, data, out.path).collect(),
    )
    assert_same_rows(
        *(folder.table("quarantine").read().collect() for folder in (out / "disk", out))
    )


def test_missing_input_raises_file_not_found(spark, data):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_export_files(spark, data)


def test_reads_customer_table_from_csv(spark, data):
    path = Path(data, "subscribers.csv")
    path.write_text(f"{HEADER.replace('tenure', ' tenure ')}\n{line('A-1')}\n")
    assert collect_as_dict(read_customers(spark, data), "customer_id", "tenure") == {
        "A-1": 10
    }

    path.write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(path), "a int, b int").collect()


def test_rejects_column_names_that_collide_after_standardisation(spark):
    with pytest.raises(ValueError, match="collide"):
        cleaning.standardise_column_names(
            spark.range(1).selectExpr("id as `Churn `", "id as churn")
        )


def test_strict_cast_fails_on_invalid_value(spark):
    df = records_to_dataframe(
        spark, [{"x": "3"}, {"x": None}, {"x": "three"}], "x string"
    )
    assert column(cleaning.cast_strictly(df.limit(2), {"x": "int"}), "x") == [3, None]
    with pytest.raises(PySparkException, match="three"):
        cleaning.cast_strictly(df, {"x": "int"}).collect()


def test_keeps_only_exact_yes_no_or_binary_labels(spark):
    string_df = records_to_dataframe(
        spark,
        ({"churn": text} for text in ("Yes", "No", "yes", "Yes ", None)),
        "churn string",
    )
    numeric_df = records_to_dataframe(
        spark, ({"churn": number} for number in (1, 0, 2, None)), "churn int"
    )
    assert (
        column(cleaning.select_labelled_rows(string_df), "label")
        == column(cleaning.select_labelled_rows(numeric_df), "label")
        == [1, 0]
    )
