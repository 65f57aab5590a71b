"""Tests for evaluation metrics on hand-crafted predictions and for approximate metrics against exact values."""

import numpy as np
import pytest

from modelwatch.plans import drift, evaluation, profiles
from tests.support import at, append_records, collect_as_dict, pairwise_auc


def log_predictions(data, model_id, first_id=0, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    defaults = {"model_id": model_id, "batch_id": 1, "scored_at": at()}
    append_records(
        data,
        "prediction_log",
        (
            {"prediction_id": n, **defaults, **row}
            for n, row in enumerate(rows, first_id)
        ),
    )


def test_computes_metrics_and_reports_threshold_failures(spark, data, out, either_path):
    log_predictions(
        data,
        "fair",
        actual=[0, 1, 1, 0, 1],
        predicted=[0, 1, 0, 0, 1],
        probability=[0.2, 0.7, 0.4, 0.1, 0.8],
    )
    log_predictions(
        data, "timid", 10, actual=[0, 0, 0, 1], predicted=[0] * 4, probability=[0.3] * 4
    )
    log_predictions(
        data,
        "one_class",
        20,
        actual=[1, 1],
        predicted=[1, 1],
        probability=[0.9, float("nan")],
    )

    metrics_by_model = {
        row.model_id: row
        for row in evaluation.evaluate_models(spark, data, out.path).collect()
    }

    assert metrics_by_model["fair"][2:7] == pytest.approx((0.8, 13 / 15, 0.8, 0.8, 1.0))
    assert metrics_by_model["timid"][2:7] == pytest.approx(
        (0.75, 0.5625, 0.75, 9 / 14, 0.5)
    )
    assert [model_id for model_id, row in metrics_by_model.items() if row.is_best] == [
        "fair"
    ]
    reports_df = out.table("evaluation_reports").read()
    assert collect_as_dict(reports_df, "model_id", "failing_metrics") == {
        "fair": [],
        "timid": ["accuracy", "precision_score", "f1_score", "roc_auc"],
        "one_class": ["roc_auc"],
    }
    assert collect_as_dict(reports_df, "model_id", "confusion_matrix")["timid"] == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]


@pytest.fixture
def samples(spark, data):
    """Log and return binary labels and scores per model, covering wide, narrow, tied, constant and tiny samples."""
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 6000)
    base_scores = np.clip(rng.normal(0.4 + 0.15 * labels, 0.15), 0, 1)
    distributions = {
        "spread": base_scores,
        "crowded": 0.5 + base_scores * 1e-9,
        "tied": base_scores.round(1),
        "equal": base_scores * 0,
    }
    samples_by_model = {
        model_id: (labels, scores) for model_id, scores in distributions.items()
    }
    samples_by_model["few"] = (
        np.array([0, 1, 0, 1, 1]),
        np.array([0.1, 0.1, 0.6, 0.5, 0.9]),
    )
    for i, (model_id, (model_labels, scores)) in enumerate(samples_by_model.items()):
        for indices in np.array_split(np.arange(len(model_labels)), 3):
            columns = {
                "probability": scores[indices],
                "customer_id": indices // 2,
                "latency_ms": indices % 97,
            }
            log_predictions(
                data,
                model_id,
                i * 10_000 + indices[0],
                actual=model_labels[indices],
                **columns,
            )
            timestamps = [at(days=-30 * int(label)) for label in model_labels[indices]]
            log_predictions(
                data,
                f"timed_{model_id}",
                -(i + 1) * 10_000 + indices[0],
                scored_at=timestamps,
                **columns,
            )
    return samples_by_model


def test_approx_roc_auc_is_within_error_bound(spark, data, samples):
    rows = evaluation.roc_auc_approx(spark, data).collect()
    assert len(rows) == len(samples)
    for row in rows:
        labels, scores = samples[row.model_id]
        assert (row.positives, row.negatives) == (labels.sum(), (1 - labels).sum())
        assert row.roc_auc == pytest.approx(pairwise_auc(labels, scores), abs=0.005)


def test_approx_ks_statistic_is_within_error_bound(spark, data, samples):
    rows = drift.score_drift_approx(spark, data).collect()
    assert len(rows) == len(samples)
    for row in rows:
        labels, scores = samples[row.model_id.removeprefix("timed_")]
        reference_cdf, current_cdf = (
            (scores[labels == label][:, None] <= scores).mean(axis=0)
            for label in (1, 0)
        )
        assert row.reference_count == labels.sum()
        assert row.statistic == pytest.approx(
            np.abs(reference_cdf - current_cdf).max(), abs=0.01
        )


def test_approx_profile_is_within_error_bounds(spark, data, samples):
    log_predictions(data, "silent", 900_000, predicted=[1])
    profiles_by_model = {
        row.model_id: row
        for row in profiles.profile_predictions_approx(spark, data).collect()
    }
    assert profiles_by_model["silent"] == ("silent", 1, 0, None, None, None, None)
    for model_id, (_, scores) in samples.items():
        row, size = profiles_by_model[model_id], len(scores)
        assert row.distinct_customers == pytest.approx((size + 1) // 2, rel=0.05)
        estimates = [
            (scores, 0.25, row.score_q25),
            (scores, 0.5, row.score_q50),
            (scores, 0.75, row.score_q75),
        ]
        for values, quantile, estimate in [
            *estimates,
            (np.arange(size) % 97, 0.5, row.latency_q50),
        ]:
            rank_tolerance = 0.01 * size + 1
            assert estimate in values
            assert (
                (values < estimate).sum() + 1 - rank_tolerance
                <= quantile * size
                <= (values <= estimate).sum() + rank_tolerance
            )
