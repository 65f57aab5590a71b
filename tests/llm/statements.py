"""Compare a corpus job's output with its reference SQL query, run in DuckDB."""

import duckdb

from tests.support import assert_same_rows


def assert_matches_sql(result_df, query, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(query)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
