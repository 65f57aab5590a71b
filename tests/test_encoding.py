"""Tests for dictionary encoding of low-cardinality categorical columns."""

import pytest

from modelwatch.operators.encoding import CategoryCodes


@pytest.mark.parametrize(
    "known", [["", " ", "No", "no", "é"], ["a", "a,b", "b"], [""], ["No"], []]
)
def test_encodes_only_exact_matches_of_known_categories(spark, known):
    encoder = CategoryCodes.fit(
        spark.createDataFrame([[value] for value in known], "kind string"), ["kind"]
    )
    values = ["", " ", "No", "no", "é", "a", "a,b", "b", ",", "No,no", "N", None]
    encoded_df = encoder.encode(
        spark.createDataFrame([[value] for value in values], "kind string")
    )
    assert [row.kind for row in encoded_df.collect()] == [
        known.index(value) if value in known else -1 for value in values
    ]
    assert encoded_df.dtypes == [("kind", "int")]


def test_encoding_codegen_avoids_linear_map_lookup(spark, capsys):
    df = spark.range(50).selectExpr("string(id % 7) as kind")
    CategoryCodes.fit(df, ["kind"]).encode(df).explain("codegen")
    assert "keyArray()" not in capsys.readouterr().out
