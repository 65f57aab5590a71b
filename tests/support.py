"""Helpers for building small input tables and comparing results. All generated rows are synthetic."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelwatch.schemas import CATEGORICAL_FEATURES, TABLE_SCHEMAS
from modelwatch.statements import load_statements

START_TIME = datetime(2025, 3, 3)

# Disable automatic broadcast joins and partition coalescing so that small inputs behave like large tables.
DISTRIBUTED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(**offset):
    """Return ``START_TIME`` (a Monday) shifted by the given ``timedelta`` arguments."""
    return START_TIME + timedelta(**offset)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def append_records(data_dir, table_name, records):
    """Append records to an input table as a single Parquet file. Missing fields are written as null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_customers_pandas(data_dir, distinct=False):
    """Read the customer table into pandas and cast its numeric columns."""
    raw_pdf = pq.read_table(f"{data_dir}/subscribers.parquet").to_pandas()
    raw_pdf = raw_pdf.drop_duplicates() if distinct else raw_pdf
    total_charges = pd.to_numeric(raw_pdf.total_charges, errors="coerce")
    integer_dtypes = dict.fromkeys(["customer_id", "senior_citizen", "tenure"], "Int64")
    return raw_pdf.assign(
        total_charges=total_charges.where(np.isfinite(total_charges))
    ).astype(integer_dtypes)


def pandas_to_rows(pdf):
    return pdf.astype(object).where(pdf.notna(), None).values.tolist()


def make_customer(**overrides):
    defaults = {
        "senior_citizen": 0,
        "tenure": 10,
        "monthly_charges": 50.0,
        "total_charges": "500",
        "churn": "No",
    }
    return {
        "customer_id": 1,
        **dict.fromkeys(CATEGORICAL_FEATURES, "No"),
        **defaults,
        **overrides,
    }


def request(request_id, **overrides):
    return make_customer(
        **{
            "request_id": request_id,
            "batch_id": 1,
            "requested_at": START_TIME,
            **overrides,
        }
    )


def make_alert(alert_id, raised_at=START_TIME, **overrides):
    defaults = {
        "alert_type": "SYSTEM_ERROR",
        "severity": "HIGH",
        "alert_source": "gateway",
    }
    return {"alert_id": alert_id, "raised_at": raised_at, **defaults, **overrides}


def version(model_id, stage, **overrides):
    defaults = {
        "model_name": "retention_core",
        "model_version": model_id,
        "model_type": "logistic_regression",
    }
    return {
        "model_id": model_id,
        "stage": stage,
        "trained_at": START_TIME,
        **defaults,
        **overrides,
    }


def weights(**terms):
    return [{"term": term, "weight": weight} for term, weight in terms.items()]


def column(df, name):
    return [row[name] for row in df.select(name).collect()]


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def pairwise_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())


def run_sql(data_dir, statement):
    connection = duckdb.connect()
    for table_name, schema in TABLE_SCHEMAS.items():
        path = Path(data_dir) / f"{table_name}.parquet"
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        connection.register(
            table_name, pq.read_table(path) if path.exists() else empty_table
        )
    result = connection.sql(statement)
    return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-8."""

    def sort_key(row):
        return [
            (1, round(value, 6)) if isinstance(value, float) else (0, repr(value))
            for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=sort_key),
        sorted(map(tuple, expected), key=sort_key),
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_sql(result_df, job_name, data_dir):
    """Assert that a job's output matches its reference SQL run on the same tables."""
    columns, expected = run_sql(data_dir, load_statements()[job_name])
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
