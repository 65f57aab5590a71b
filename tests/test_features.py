"""Tests for scaling, binning, feature selection, PCA and end-to-end feature pipelines."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelwatch.config import BinRule, FeatureSettings
from modelwatch.operators import selection
from modelwatch.operators.cleaning import select_labelled_rows
from modelwatch.operators.feature_chain import FeaturePipeline
from modelwatch.operators.reduction import PrincipalComponents
from modelwatch.plans import features
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import TABLE_SCHEMAS
from modelwatch.sources.inputs import read_customers
from tests.support import (
    assert_same_rows,
    column,
    make_customer,
    append_records,
    read_customers_pandas,
    request,
    read_records,
)


def test_constant_columns_scale_to_zero_and_share_one_bin(spark, data):
    append_records(data, "subscribers", [make_customer(monthly_charges=0.1)] * 3)
    assert set(features.scale_features(spark, data).drop("customer_id").first()) == {
        0.0
    }
    assert set(features.bin_features(spark, data).drop("customer_id").first()) == {0}
    assert features.principal_components(spark, data).isEmpty()


def test_quantile_bin_edges_are_deduplicated(spark, data):
    append_records(
        data,
        "subscribers",
        (
            make_customer(monthly_charges=charge)
            for charge in [1.0] * 6 + [2.0, 3.0, 9.0]
        ),
    )
    binned_df = features.bin_features(spark, data, bins=[BinRule("monthly_charges")])
    assert column(binned_df, "monthly_charges_bin") == [0] * 7 + [1, 1]


def test_selection_scores_handle_degenerate_features(spark):
    df = spark.range(8).selectExpr(
        "id % 2 as label", "id % 2 as twin", "0 as zero", "-id as negative"
    )
    assert selection.compute_anova_scores(df, ["twin", "zero"]) == {
        "twin": None,
        "zero": None,
    }
    assert selection.compute_chi2_scores(df, ["twin", "zero"]) == {
        "twin": 4.0,
        "zero": None,
    }
    assert selection.compute_mutual_information_scores(df, ["twin", "zero"], []) == {
        "twin": np.log(2),
        "zero": 0.0,
    }
    assert selection.rank_features(
        {"c": None, "b": 1.0, "a": 1.0 - 1e-12, "d": 0.0}
    ) == ["a", "b", "d", "c"]
    with pytest.raises(ValueError, match="negative"):
        selection.compute_chi2_scores(df, ["negative"])


def test_pca_matches_numpy_svd(spark, small_data, out):
    result_pdf = features.principal_components(spark, small_data, out.path).toPandas()

    tenure, monthly, total = (
        read_customers_pandas(small_data)[
            ["tenure", "monthly_charges", "total_charges"]
        ]
        .astype(float)
        .values.T
    )
    months = np.where(tenure == -1, np.nan, tenure + 1)
    matrix = np.column_stack(
        [tenure, monthly, total, tenure * monthly, total / months, monthly / months]
    )
    matrix = matrix[~np.isnan(matrix).any(axis=1)]
    matrix = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    _, singular_values, axes = np.linalg.svd(matrix, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()

    assert result_pdf.component.max() == np.argmax(variance_ratios.cumsum() >= 0.95) + 1
    for component, component_pdf in result_pdf.groupby("component"):
        axis = axes[component - 1] * np.sign(max(axes[component - 1], key=abs))
        assert np.sort(component_pdf.projection) == pytest.approx(
            np.sort(matrix @ axis)
        )
        assert component_pdf.variance_share.unique() == pytest.approx(
            [variance_ratios[component - 1]]
        )
    assert (
        len(PrincipalComponents(**out.document("principal_axes").read()).coordinates())
        == result_pdf.component.max()
    )


def test_full_pipeline_transforms_training_rows_and_requests_consistently(
    spark, small_data, data, out
):
    customers = read_records(small_data, "subscribers")
    known_customer = next(record for record in customers if record["customer_id"] == 1)
    invalid_customer = dict.fromkeys(known_customer) | {
        "gender": "unseen",
        "tenure": -1,
        "monthly_charges": float("inf"),
    }
    append_records(data, "subscribers", customers)
    append_records(
        data,
        "scoring_requests",
        [
            request(1, **known_customer),
            request(1, **known_customer),
            request(2, **invalid_customer),
        ],
    )

    result_pdf = features.engineer_and_select_features(spark, data, out.path).toPandas()
    pipeline = FeaturePipeline.load(out / "feature_chain")
    feature_names = pipeline.feature_names
    training_pdf = result_pdf[result_pdf.dataset == "training"]
    requests_pdf = result_pdf[result_pdf.dataset == "requests"]

    assert (
        len(feature_names) == 20
        and len(requests_pdf) == 2
        and np.isfinite(result_pdf[feature_names].values).all()
    )
    assert (
        len(result_pdf[result_pdf.customer_id == 1][feature_names].drop_duplicates())
        == 1
    )
    for name in feature_names:
        r_squared = np.corrcoef(training_pdf[name], training_pdf.label)[0, 1] ** 2
        assert pipeline.scores[name] == pytest.approx(
            r_squared / (1 - r_squared) * (len(training_pdf) - 2)
        )
    dropped_scores = [
        score for name, score in pipeline.scores.items() if name not in feature_names
    ]
    assert max(dropped_scores) <= min(pipeline.scores[name] for name in feature_names)


def test_pca_pipeline_save_load_round_trip(spark, small_data, out):
    labelled_df = select_labelled_rows(read_customers(spark, small_data))
    settings = replace(
        features.FULL_PIPELINE_SETTINGS,
        scaling="robust",
        selection="mutual_info",
        keep_best=8,
        components=3,
    )
    pipeline = FeaturePipeline.fit(labelled_df, settings)
    pipeline.save(out)
    reloaded = FeaturePipeline.load(out)
    assert reloaded.settings == settings and reloaded.feature_names == [
        "pc_1",
        "pc_2",
        "pc_3",
    ]
    assert_same_rows(
        reloaded.transform(labelled_df).collect(),
        pipeline.transform(labelled_df).collect(),
    )
    assert pipeline.transform(labelled_df).agg(F.corr("pc_1", "pc_2")).first()[
        0
    ] == pytest.approx(0, abs=1e-9)


def test_transform_imputes_nulls_with_training_median(spark):
    training_df = records_to_dataframe(
        spark,
        (make_customer(tenure=months) for months in (1, 3, 8, 20, None)),
        TABLE_SCHEMAS["subscribers"],
    )
    scoring_df = records_to_dataframe(
        spark,
        [make_customer(tenure=None), make_customer(tenure=70)],
        TABLE_SCHEMAS["subscribers"],
    )
    assert column(
        FeaturePipeline.fit(training_df, FeatureSettings(inputs=["tenure"])).transform(
            scoring_df
        ),
        "tenure",
    ) == [5.5, 70]
