"""Check profiling, encoding, features and drift against hand-computed values for four customers and two requests."""

import math

import pytest

from modelwatch.plans import drift, features, preparation, profiles
from tests.support import (
    assert_same_rows,
    at,
    make_customer,
    append_records,
    collect_as_dict,
    request,
)


@pytest.fixture(scope="module")
def four(spark, tmp_path_factory):
    """Write four customers: tenures 0, 2, 4, 6; monthly charges 10 to 40; totals 0 to 90. The last two have churned."""
    data_dir = str(tmp_path_factory.mktemp("four"))
    overrides = [
        {"gender": "F", "contract": "Two year"},
        {"gender": "F", "senior_citizen": 1},
        {
            "gender": "M",
            "senior_citizen": 1,
            "churn": "Yes",
            "streaming_tv": "Yes",
            "internet_service": "DSL",
        },
        {"gender": None, "churn": "Yes"},
    ]
    amounts = (
        {
            "tenure": 2 * n,
            "monthly_charges": 10.0 * (n + 1),
            "total_charges": f" {30 * n} ",
        }
        for n in range(4)
    )
    append_records(
        data_dir,
        "subscribers",
        [
            make_customer(customer_id=n, **fields, **overrides[n])
            for n, fields in enumerate(amounts)
        ],
    )
    known_request = request(
        1,
        gender="M",
        senior_citizen=1,
        tenure=11,
        monthly_charges=25.0,
        total_charges="n/a",
    )
    anonymous_request = request(
        2,
        gender="m",
        tenure=None,
        monthly_charges=41.0,
        customer_id=None,
        requested_at=at(hours=-1),
    )
    append_records(
        data_dir, "scoring_requests", [known_request, anonymous_request, known_request]
    )
    return data_dir


def test_label_and_one_hot_encoding(spark, four):
    codes_df = preparation.fit_category_codes(spark, four).filter(
        "column_name = 'gender'"
    )
    assert collect_as_dict(codes_df, "category", "code") == {"F": 0, "M": 1, "nan": 2}
    encoded_df = preparation.encode_new_rows(spark, four).select(
        "gender", "internet_service", "unseen_count"
    )
    assert sorted(encoded_df.collect()) == [(-1, 1, 1), (1, 1, 0)]
    active_indices = [2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 14, 15, 17, 18]
    assert sorted(preparation.one_hot_encode(spark, four).collect()) == [
        (1, 19, [1, *active_indices]),
        (2, 19, active_indices),
    ]


def test_imputes_medians_and_numbers_rows_by_time(spark, four):
    assert sorted(preparation.impute_medians(spark, four).collect()) == [
        (1, 1, 11, 25, 45, 1),
        (2, 0, 3, 41, 500, 1),
    ]
    numbered_df = preparation.number_anonymous_rows(spark, four)
    assert sorted(numbered_df.collect()) == [
        (1, 1, 1, 1, "customer_id"),
        (2, 1, None, 0, "row_id"),
    ]


def test_derived_and_fitted_features(spark, four):
    assert_same_rows(
        features.derive_features(spark, four).filter("customer_id in (0, 2)").collect(),
        [
            (0, 0.0, 0.0, 10.0, 0.0, 0.0, 0, 0, 0, 0, 0, 1, 0),
            (2, 120.0, 12.0, 6.0, 60 / 121, 4 / 31, 2, 0, 1, 0, 1, 0, 1),
        ],
    )
    features_df = features.fit_and_apply_features(spark, four).drop(
        "z_clv", "z_avg_monthly_charges"
    )
    assert_same_rows(
        features_df.collect(),
        [
            (1, 8 / 5**0.5, 0.0, None, 0.0, 1, 0),
            (2, None, 16 / 125**0.5, 455 / 1125**0.5, None, None, 0),
        ],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            features.select_features_anova,
            {"tenure": 8, "gender": 9, "senior_citizen": 0, "partner": None},
        ),
        (
            features.select_features_chi2,
            {"tenure": 16 / 3, "gender": 3, "senior_citizen": 0, "partner": None},
        ),
        (
            features.select_features_mutual_info,
            {"tenure": math.log(2), "senior_citizen": 0, "partner": 0},
        ),
    ],
)
def test_feature_scores(spark, four, job, expected):
    scores = collect_as_dict(job(spark, four), "feature", "score")
    assert {name: scores[name] for name in expected} == pytest.approx(expected)


def test_value_counts_churn_rates_and_histograms(spark, four):
    counts_df = profiles.category_value_counts(spark, four).filter(
        "column_name in ('gender', 'churn')"
    )
    assert_same_rows(
        counts_df.drop("column_name").collect(),
        [("F", 2, 2 / 3, 1), ("M", 1, 1 / 3, 2), ("No", 2, 0.5, 1), ("Yes", 2, 0.5, 2)],
    )
    assert_same_rows(
        profiles.churn_rate_by_segment(spark, four)
        .filter("depth < 2")
        .drop("internet_service")
        .collect(),
        [
            (0, "*", 4, 2, 0.5, "ok"),
            (1, "No", 3, 2, 2 / 3, "ok"),
            (1, "Two year", 1, 0, 0.0, "severe"),
        ],
    )
    bins_df = (
        profiles.histogram_by_churn(spark, four)
        .filter("feature = 'tenure'")
        .select("bin", "churned", "stayed")
    )
    assert sorted(bins_df.collect()) == [(0, 0, 1), (6, 0, 1), (13, 1, 0), (19, 1, 0)]


def test_correlations(spark, four):
    actual = collect_as_dict(
        profiles.correlation_matrix(spark, four).filter("column_a = 'tenure'"),
        "column_b",
        "correlation",
    )
    perfect_correlations = dict.fromkeys(
        ["tenure", "monthly_charges", "total_charges"], 1
    )
    assert actual == pytest.approx(
        perfect_correlations | {"senior_citizen": 0, "churn": 2 / 5**0.5}
    )


def test_mean_shifts_and_summaries(spark, four):
    shifts = {
        row.feature: row[2:] for row in drift.drift_mean_shift(spark, four).collect()
    }
    expected_score = pytest.approx(8 / math.sqrt(20 / 3))
    assert shifts["tenure"][:4] == (3, 11, expected_score, "critical") and shifts[
        "senior_citizen"
    ][:4] == (0.5, 0.5, 0, "none")
    gender_summary_df = drift.compare_dataset_summaries(spark, four).filter(
        "column_name = 'gender'"
    )
    assert gender_summary_df.collect() == [("gender", 4, 0, 1, 2, 3, 1, 0, 2, 1)]
