"""Tests for best-run promotion, feature importance stability and hyperparameter importance."""

import random
from collections import defaultdict

import pytest

from modelwatch.operators import parameter_importance
from modelwatch.operators.ordering import top_rows
from modelwatch.operators.parameter_importance import compute_parameter_importances
from modelwatch.plans import experiments
from modelwatch.runtime import records_to_dataframe
from modelwatch.schemas import TABLE_SCHEMAS
from modelwatch.sources.model_store import to_param_entries
from tests.support import (
    DISTRIBUTED_CONF,
    assert_matches_sql,
    assert_same_rows,
    at,
    append_records,
    collect_as_dict,
    run_sql,
    session_settings,
)


def run(run_id, experiment="e", **overrides):
    return {
        "run_id": run_id,
        "experiment_name": experiment,
        "started_at": at(),
        "artifact_uri": "saved",
        **overrides,
    }


def test_production_runs_are_upserted_by_experiment(spark, data, out):
    runs = [
        run("a", metrics={"f1_score": 0.9, "accuracy": 0.8}),
        run("b", metrics={"f1_score": 0.5, "accuracy": 0.6}),
        run("c", metrics={"f1_score": 1.0, "accuracy": 0.1}, artifact_uri=None),
        run("d", "other", metrics={"f1_score": 0.4}),
    ]
    append_records(data, "tracking_runs", runs)
    assert collect_as_dict(
        experiments.promote_best_run(spark, data, out.path), "run_id", "eligible_runs"
    ) == {"a": 2, "d": 1}
    experiments.promote_best_run(
        spark, data, out.path, metric="accuracy", lower_is_better=True
    )
    assert collect_as_dict(
        out.table("production_runs").read(), "run_id", "chosen_by"
    ) == {"b": "accuracy", "d": "f1_score"}


def test_importance_stability_handles_duplicate_missing_and_constant_values(
    spark, data
):
    importances_by_run = {
        "a": [
            ("x", 0.1),
            ("x", 0.5),
            ("y", 0.3),
            ("z", 0.2),
            (None, 0.9),
            ("w", float("nan")),
        ],
        "b": [(None, 1.0)],
        "c": [
            ("x", 0.6),
            ("y", 0.1),
            ("z", 0.3),
            *((f"tied_{n}", 0.3) for n in range(9)),
        ],
        "d": [("x", 0.1), ("y", 0.1), ("z", 0.1)],
        "e": [("other", 1.0)],
    }
    entries_by_run = {
        run_id: [{"feature": f, "importance": importance} for f, importance in pairs]
        for run_id, pairs in importances_by_run.items()
    }
    append_records(
        data,
        "tracking_runs",
        (
            run(run_id, importances=entries)
            for run_id, entries in entries_by_run.items()
        ),
    )
    result_df = experiments.importance_stability(spark, data)
    assert collect_as_dict(result_df, "run_id", "previous_run_id") == {
        "c": "a",
        "d": "c",
        "e": "d",
    }
    assert_matches_sql(result_df, "importance_stability", data)


def test_dominant_parameter_ranks_first_regardless_of_partitioning(spark):
    rng, trials = random.Random(4), []

    def add_trial(study, score, **params):
        trial = {
            "trial_id": len(trials),
            "study_name": study,
            "trial_state": "COMPLETE",
            "score": score,
        }
        trials.append({**trial, "params": to_param_entries(params)})

    for i in range(300):
        rate = rng.uniform(1, 20)
        kernel = rng.choice(["rbf", "poly", None])
        extra_params = {
            "tag": f"t{rng.random()}",
            "fixed": 1,
            **({"sometimes": rate} if i % 2 else {}),
        }
        add_trial(
            "by_number",
            rate + rng.gauss(0, 3),
            rate=rate,
            kernel=kernel,
            **extra_params,
        )
        add_trial(
            "by_text",
            (kernel is None) + rng.gauss(0, 0.2),
            rate=rate,
            kernel=kernel,
            **extra_params,
        )
    for score in (0.1, 0.2):
        add_trial("unexplained", score, b=1, a=1)
        add_trial("level", 0.5, a=score)

    trials_df = records_to_dataframe(spark, trials, TABLE_SCHEMAS["tuning_trials"])
    rows = compute_parameter_importances(trials_df).collect()
    with session_settings(spark, DISTRIBUTED_CONF):
        assert_same_rows(
            compute_parameter_importances(trials_df.repartition(5)).collect(), rows
        )
    top_params = {row.study_name: row.param for row in rows if row.param_rank == 1}
    importances = {(row.study_name, row.param): row.importance for row in rows}
    assert top_params == {"by_number": "rate", "by_text": "kernel", "unexplained": "a"}
    assert (
        importances["by_number", "rate"] > 0.7
        and importances["by_number", "fixed"] == 0
        and importances["unexplained", "b"] == 0.5
    )
    assert ("by_number", "sometimes") not in importances


def test_small_study_emits_only_best_splits_and_matches_multi_block_result(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(5), []
    param_sets = [{name: rng.random() for name in "abc"} for _ in range(400)]
    trials = (
        {"trial_id": trial_id, "study_name": "s", "trial_state": "COMPLETE"}
        | {
            "score": params["a"] * params["b"] + rng.gauss(0, 0.1),
            "params": to_param_entries(params),
        }
        for trial_id, params in enumerate(param_sets)
    )
    trials_df = records_to_dataframe(spark, trials, TABLE_SCHEMAS["tuning_trials"])

    def top_rows_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return top_rows(candidates_df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(parameter_importance, "top_rows", top_rows_spy)
        single_block_rows = compute_parameter_importances(trials_df).collect()
    num_trees = 16
    num_internal_nodes = 31
    num_params = 3
    assert 0 < sum(candidate_counts) <= num_trees * num_internal_nodes * num_params
    monkeypatch.setattr(parameter_importance, "_BLOCK_TRIALS", 50)
    assert_same_rows(
        compute_parameter_importances(trials_df).collect(), single_block_rows
    )


def test_importances_sum_to_one_for_each_study_with_varying_scores(spark, small_data):
    totals = defaultdict(float)
    for row in experiments.trial_parameter_importance(spark, small_data).collect():
        assert row.importance >= 0
        totals[row.study_name] += row.importance
    _, studies = run_sql(
        small_data,
        "SELECT study_name FROM tuning_trials WHERE trial_state = 'COMPLETE' AND isfinite(score) "
        "GROUP BY study_name HAVING count(DISTINCT score) > 1 AND count(params) = count(*)",
    )
    assert totals == pytest.approx({name: 1.0 for (name,) in studies})
