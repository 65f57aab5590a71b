"""Tests for the CLI and config file loading."""

import json
from datetime import datetime

import pytest

from modelwatch.catalog import discover_jobs
from modelwatch.cli import main
from modelwatch.config import (
    AlertRules,
    BinRule,
    FeatureSettings,
    build_kwargs,
    load_config_file,
)
from modelwatch.plans.features import engineer_and_select_features
from modelwatch.plans.quality import feed_freshness
from tests.support import make_alert, column, append_records


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_is_documented_and_configurable(name):
    assert (
        discover_jobs()[name].__doc__ and build_kwargs(discover_jobs()[name], {}) == {}
    )


def test_help_lists_jobs_and_settings(capsys):
    for argv, expected in (
        (["--help"], "stream_alert_dedup"),
        (["expire_old_alerts", "--help"], "days = 30"),
    ):
        with pytest.raises(SystemExit):
            main(argv)
        assert expected in capsys.readouterr().out


def test_parses_json_config_into_typed_settings(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps(
            {"settings": {"keep_best": 5, "bins": [{"column": "tenure", "count": 3}]}}
        )
    )
    expected = FeatureSettings(keep_best=5, bins=(BinRule("tenure", count=3),))
    assert build_kwargs(engineer_and_select_features, load_config_file(path)) == {
        "settings": expected
    }
    assert build_kwargs(feed_freshness, {"as_of": "2025-01-02"}) == {
        "as_of": datetime(2025, 1, 2)
    }


def test_supports_yaml_config(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "settings.yaml"
    path.write_text("as_of: 2025-01-02\nmax_age_hours: 6\n")
    assert build_kwargs(feed_freshness, load_config_file(path)) == {
        "as_of": datetime(2025, 1, 2),
        "max_age_hours": 6,
    }


def test_rejects_invalid_settings(data):
    with pytest.raises(SystemExit):
        main(
            ["dispatch_alerts", "--data", data, "--set", 'rules={"min_severty": "LOW"}']
        )
    with pytest.raises(ValueError, match="positive"):
        AlertRules(default_limit_minutes=0)


def test_job_applies_settings_and_fail_if_condition(spark, data, tmp_path):
    append_records(data, "alert_log", [make_alert(1)])
    command = [
        "filter_alerts_by_rules",
        "--data",
        data,
        "--fail-if",
        "outcome != 'passed'",
    ]
    assert main(command) == 1
    assert (
        main(
            [
                *command,
                "--set",
                "rules={}",
                "--save",
                str(tmp_path / "result"),
                "--format",
                "json",
            ]
        )
        == 0
    )
    assert column(spark.read.json(str(tmp_path / "result")), "outcome") == ["passed"]
