"""Tests for updating the indexed registry and reading the file-based registry. The malformed documents are synthetic."""

import json
import random
from pathlib import Path

import pytest

from modelwatch.plans import registry, releases
from modelwatch.sources.model_store import ModelStore
from tests.support import (
    assert_matches_sql,
    at,
    column,
    make_customer,
    append_records,
    collect_as_dict,
    read_records,
    version,
    weights,
)


def append_registry_commands(data, start_id, *commands):
    fields = (
        "command_id",
        "issued_at",
        "model_id",
        "command",
        "target_stage",
        "forced",
    )
    rows = (
        (command_id, at(), *command)
        for command_id, command in enumerate(commands, start_id)
    )
    append_records(data, "registry_commands", (dict(zip(fields, row)) for row in rows))


def test_commands_are_applied_once_and_rejection_reasons_are_logged(
    spark, data, out, either_path
):
    versions = [
        version("a", "staging", metrics={"accuracy": 0.9}),
        version("b", "Trial"),
        version("c", "production"),
    ]
    append_records(data, "model_versions", versions)
    append_registry_commands(
        data,
        1,
        ("a", "promote", "production"),
        ("a", "delete"),
        ("a", "register", "staging"),
        ("x", "archive"),
    )
    registry.apply_registry_commands(spark, data, out.path)
    append_registry_commands(
        data,
        5,
        ("a", "promote", "production"),
        ("b", "promote", "Prod"),
        ("b", "retire"),
        ("b", "archive"),
    )
    append_registry_commands(
        data, 9, ("c", "delete", None, True), ("c", "register", "staging")
    )
    for _ in range(2):
        result_df = registry.apply_registry_commands(spark, data, out.path)

    assert sorted(result_df.collect()) == [
        ("a", True, "production", "staging", 2, 2),
        ("b", True, "archived", "Trial", 1, 2),
        ("c", True, "staging", None, 2, 0),
        ("x", False, None, None, 0, 1),
    ]
    assert collect_as_dict(
        out.table("command_log").read().dropna(subset="refusal"),
        "command_id",
        "refusal",
    ) == {
        2: "in_production",
        3: "already_registered",
        4: "not_registered",
        6: "invalid_stage",
        7: "unknown_command",
    }
    promoted = out.table("registry_export").read().filter("model_id = 'a'").first()
    assert (promoted.metrics.accuracy, promoted.trained_at) == (0.9, at())


def test_recovers_from_crash_between_log_write_and_registry_update(
    spark, data, out, monkeypatch
):
    append_records(data, "model_versions", [version("a", "staging")])
    append_registry_commands(data, 1, ("a", "archive"))

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("modelwatch.operators.registry.apply_commands", simulate_crash)
        registry.apply_registry_commands(spark, data, out.path)
    recovered_df = registry.apply_registry_commands(spark, data, out.path)
    assert recovered_df.collect() == [("a", True, "archived", "staging", 1, 0)]


def test_late_commands_are_applied_in_event_time_order(spark, data, out):
    append_records(
        data,
        "model_versions",
        [version("a", "staging", metrics={"accuracy": 0.9}), version("b", "staging")],
    )
    for hour, command_types in (
        (2, ("delete", "archive")),
        (1, ("promote", "promote")),
    ):
        common_fields = {"issued_at": at(hours=hour), "target_stage": "production"}
        fields, commands = ("command_id", "model_id", "command"), zip(
            (hour, 10 + hour), "ab", command_types
        )
        append_records(
            data,
            "registry_commands",
            [dict(zip(fields, command)) | common_fields for command in commands],
        )
        result_df = registry.apply_registry_commands(spark, data, out.path)
    assert sorted(result_df.collect()) == [
        ("a", True, "production", "staging", 1, 1),
        ("b", True, "archived", "production", 2, 0),
    ]
    assert collect_as_dict(
        ModelStore(out).registry.read(), "model_id", "metrics.accuracy"
    ) == {"a": 0.9, "b": None}


def test_out_of_order_batches_match_sql_and_cleanup_retains_unnamed_models(
    spark, medium_data, data, out
):
    commands = read_records(medium_data, "registry_commands")
    random.Random(0).shuffle(commands)
    append_records(data, "model_versions", read_records(medium_data, "model_versions"))
    for batch_index in range(3):
        append_records(data, "registry_commands", commands[batch_index::3])
        result_df = registry.apply_registry_commands(spark, data, out.path)
    assert_matches_sql(result_df, "apply_registry_commands", medium_data)

    unnamed_df = registry.cleanup_old_models(spark, data, out.path).filter(
        "model_name is null"
    )
    assert unnamed_df.count() > 5 and not any(column(unnamed_df, "deleted"))


def test_versions_can_be_filtered(spark, data):
    versions = [
        version("a", "staging", trained_at=at(days=1)),
        version("b", "staging"),
        version("c", "archived"),
    ]
    append_records(data, "model_versions", versions)
    assert column(registry.list_models(spark, data), "model_id") == ["a", "c", "b"]
    assert (
        column(
            registry.list_models(spark, data, stage="staging", model_type="svm"),
            "model_id",
        )
        == []
    )
    history_df = registry.model_version_history(
        spark, data, model_ids=["a", "c", "unknown"]
    )
    assert collect_as_dict(history_df, "model_id", "history_position") == {
        "c": 1,
        "a": 2,
    }


def test_registering_existing_model_requires_overwrite(out):
    store = ModelStore(out)
    run = {"run_id": "r", "experiment_name": "e", "ended_at": at()}
    store.register(run, "churn")
    with pytest.raises(ValueError, match="already registered"):
        store.register(run, "churn")
    store.register(run, "churn", "archived", overwrite=True)
    assert column(store.registry.read(), "stage") == ["archived"]


def test_cleanup_retains_production_models_and_is_idempotent(spark, data, out):
    append_records(
        data,
        "model_versions",
        [version("a", "production"), version("b", "archived"), version("c", "staging")],
    )
    for expected in (1, 0):
        registry.cleanup_old_models(spark, data, out.path, keep=1)
        assert out.document("cleanup_report").read()["deleted"] == expected
    assert sorted(column(ModelStore(out).registry.read(), "model_id")) == ["a", "c"]


DOCUMENTS = {
    "staging/best": json.dumps(
        {
            "model_id": "best",
            "registered_at": "2025-03-03T00:00:00",
            "performance_metrics": {"accuracy": 0.7},
            "metrics": {"accuracy": 0.1, "f1_score": 0.9},
            "hyperparameters": {"max_depth": 5},
            "feature_columns": ["tenure", "contract"],
        }
    ),
    "staging/mistyped": json.dumps(
        {"model_id": 7, "stage": "production", "metrics": {"accuracy": "0.9"}}
    ),
    "staging/cut": '{"model_id": "cut", "stage',
    "staging/trailing": '{"model_id": "trailing"} and more',
    "staging/comma": '{"metrics": {"accuracy": 1,}}',
    "staging/quotes": "{'model_id': 'quotes'}",
    "production/list": '[{"model_id": "list"}]',
    "temp/stray": "{}",
}


@pytest.fixture
def documents(spark, data):
    files = {
        f"models/{model_dir}/metadata.json": text
        for model_dir, text in DOCUMENTS.items()
    }
    append_records(
        data,
        "model_files",
        (
            {"file_path": k, "modified_at": at(), "json_text": v}
            for k, v in files.items()
        ),
    )
    for path, text in files.items():
        Path(data, path).parent.mkdir(parents=True)
        Path(data, path).write_text(text)
    return data


def test_scan_tolerates_malformed_metadata(spark, documents):
    scanned_df = releases.scan_model_files(spark, documents)
    assert sorted(column(scanned_df.filter("not readable"), "folder")) == [
        "comma",
        "cut",
        "list",
        "quotes",
        "trailing",
    ]
    columns = (
        "folder",
        "model_id",
        "registered_at",
        "accuracy",
        "f1_score",
        "feature_count",
        "misfiled",
    )
    assert sorted(scanned_df.filter("readable").select(*columns).collect()) == [
        ("best", "best", at(), 0.7, 0.9, 2, False),
        ("mistyped", None, None, None, None, None, True),
    ]
    assert sorted(releases.scan_model_folder(spark, documents).collect()) == sorted(
        scanned_df.collect()
    )


def test_promoting_best_staging_model_is_idempotent(spark, documents, out):
    for day in (1, 2):
        releases.promote_best_staging_model(
            spark, documents, out.path, promoted_at=at(days=day)
        )
    (promoted,) = out.table("promoted_files").read().collect()
    metadata = json.loads(promoted.json_text)
    assert (promoted.file_path, promoted.modified_at) == (
        "models/production/best/metadata.json",
        at(days=1),
    )
    assert metadata["performance_metrics"] == {"accuracy": 0.7, "f1_score": 0.9}
    assert (metadata["hyperparameters"], metadata["feature_columns"]) == (
        {"max_depth": 5},
        ["tenure", "contract"],
    )


def test_release_check_reports_quality_and_retraining_results(spark, documents, out):
    verdicts_df = releases.staging_quality_check(
        spark, documents, out.path, min_accuracy=0.7
    )
    assert collect_as_dict(verdicts_df, "folder", "verdict") == {
        "best": "passed",
        "mistyped": "skipped",
    }
    report = out.document("release_check").read()
    assert (report["quality_passed"], report["retraining_passed"]) == (True, False)


def test_migration_is_idempotent(spark, documents, out):
    append_records(
        documents, "tracking_runs", [{"run_id": "r", "experiment_name": "e"}]
    )
    for _ in range(2):
        runs_df = releases.migrate_models_to_runs(spark, documents, out.path)
    assert sorted(column(runs_df, "run_name")) == [
        "migrated_best",
        "migrated_mistyped",
        "r",
    ]
    assert out.table("unreadable_documents").read().count() == 5
