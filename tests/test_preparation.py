"""Tests for categorical encoding, dataset splits, fold assignment and training data preparation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelwatch.functions.features import CHARGE_EDGES, SERVICES, TENURE_EDGES
from modelwatch.operators.encoding import CategoryCodes
from modelwatch.plans import preparation
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import CATEGORICAL_FEATURES, CUSTOMER_COLUMNS
from tests.support import (
    assert_same_rows,
    column,
    make_customer,
    append_records,
    read_customers_pandas,
    collect_as_dict,
    pandas_to_rows,
    read_records,
)


def texts(spark, values):
    return records_to_dataframe(
        spark,
        ({"id": n, "x": value} for n, value in enumerate(values)),
        "id int, x string",
    )


def test_category_codes_follow_code_point_order_after_save_and_load(
    spark, out, either_path
):
    categories = ["", " a", "B", "a", "nan", "\N{FULLWIDTH TILDE}", "🙂"]
    CategoryCodes.fit(texts(spark, [*reversed(categories), None, "a"]), ["x"]).save(
        out.table("codes")
    )
    encoded_df = (
        CategoryCodes.load(out.table("codes"))
        .encode(texts(spark, [*categories, None, "A"]), "unseen")
        .orderBy("id")
    )
    assert column(encoded_df, "x") == [*range(7), -1, -1]
    assert column(encoded_df, "unseen") == [0] * 8 + [1]


def test_null_as_category_shares_code_with_nan_string(spark):
    df = texts(spark, ["a", None, "nan", "z"])
    assert column(
        CategoryCodes.fit(df, ["x"], null_as_category=["x"]).encode(df), "x"
    ) == [0, 1, 1, 2]


@pytest.mark.parametrize(
    "known", [[f"{n:04d}" for n in range(700)], ["a", "b" * 5000]], ids=["many", "long"]
)
def test_encoding_falls_back_to_join_for_large_mappings(spark, either_path, known):
    encoder = CategoryCodes.fit(texts(spark, known), ["x"])
    df = texts(spark, [*known, "unseen", None])
    assert column(encoder.encode(df).orderBy("id"), "x") == [*range(len(known)), -1, -1]
    assert encoder.encode(df).columns == df.columns


def test_one_hot_feature_names_follow_column_order(spark):
    df = records_to_dataframe(
        spark, [{"z": "q", "a": "y"}, {"z": "p", "a": None}], "z string, a string"
    )
    encoder = CategoryCodes.fit(df, ["z", "a"])
    assert collect_as_dict(encoder.indicators(), "position", "name") == {
        0: "z_p",
        1: "z_q",
        2: "a_y",
    }
    assert column(encoder.one_hot(df), "ones") == [[1, 2], [0]]


@pytest.fixture
def labelled_rows(spark):
    """Return a DataFrame with class sizes 1, 7 and 595, where a third of the largest class is one duplicated row."""
    return spark.range(603).selectExpr(
        "if(id > 400, null, id) as key", "if(id = 0, 0, if(id < 8, 1, 2)) as label"
    )


def test_assigns_fold_to_every_labelled_customer(spark, small_data):
    labelled_records = [
        record
        for record in read_records(small_data, "subscribers")
        if record["churn"] in ("Yes", "No")
    ]
    folds_df = preparation.assign_stratified_folds(spark, small_data)
    assert_same_rows(
        folds_df.drop("fold").collect(),
        [(r["customer_id"], int(r["churn"] == "Yes")) for r in labelled_records],
    )


def test_unstratified_splits_can_be_read_individually(spark, data, out):
    records = [
        make_customer(customer_id=i % 30 or None, churn=[None, "yes", "No"][i % 3])
        for i in range(41)
    ]
    append_records(data, "subscribers", records)
    preparation.split_unstratified(spark, data, out.path)
    splits_table = out.table("random_splits")
    split_rows = [
        splits_table.read([name]).drop("split").collect()
        for name in ("train", "validation", "test")
    ]
    assert list(map(len, split_rows)) == [28, 6, 7]
    assert_same_rows(
        sum(split_rows, []),
        [[record[name] for name in CUSTOMER_COLUMNS] for record in records],
    )


def test_prepared_training_data_matches_pandas(spark, small_data, out, either_path):
    prepared_df = preparation.prepare_training_data(spark, small_data, out.path)

    raw_pdf = read_customers_pandas(small_data)
    pdf = (
        raw_pdf[raw_pdf.churn.isin(["Yes", "No"])]
        .fillna({"total_charges": 0})
        .drop_duplicates()
    )
    pdf = pdf.assign(
        **{
            name: pd.factorize(pdf[name].fillna("nan"), sort=True)[0]
            for name in CATEGORICAL_FEATURES
        }
    )
    pdf = pdf.assign(
        clv=pdf.tenure * pdf.monthly_charges,
        avg_monthly_charges=pdf.total_charges / (pdf.tenure + 1).replace(0, pd.NA),
        service_count=pdf[list(SERVICES)].sum(axis=1),
        tenure_group=pd.cut(pdf.tenure.astype(float), TENURE_EDGES).cat.codes,
        charge_group=pd.cut(pdf.monthly_charges, CHARGE_EDGES).cat.codes,
        label=(pdf.churn == "Yes").astype(int),
    )
    assert_same_rows(
        prepared_df.drop("split").collect(),
        pandas_to_rows(pdf[prepared_df.columns[:-1]]),
    )

    for label, count in pdf.label.value_counts().items():
        split_counts = collect_as_dict(
            prepared_df.where(F.col("label") == label).groupBy("split").count(),
            "split",
            "count",
        )
        assert split_counts == pytest.approx(
            {"train": 0.7 * count, "validation": 0.1 * count, "test": 0.2 * count},
            abs=1,
        )
    report = out.document("preparation_report").read()
    assert report["rows_read"] - report["dropped_without_label"] - report[
        "dropped_as_duplicates"
    ] == len(pdf)
    assert len(out.document("feature_manifest").read()["features"]) == 24
    assert CategoryCodes.load(out.table("split_codes")).columns == list(
        CATEGORICAL_FEATURES
    )
