"""Tests for dispatching, resolving, exporting and expiring alerts. All alerts and messages are synthetic."""

import json
from datetime import datetime
from pathlib import Path

from modelwatch.config import AlertRules
from modelwatch.plans import alerts
from modelwatch.sources.monitoring_store import MonitoringStore
from tests.support import make_alert, at, column, append_records, collect_as_dict


def make_resolution(resolution_id, alert_id, resolved_at, resolved_by=None):
    return {
        "resolution_id": resolution_id,
        "alert_id": alert_id,
        "resolved_at": resolved_at,
        "resolved_by": resolved_by,
    }


def test_only_sent_alerts_reset_rate_limit_window(spark, data, out, either_path):
    alert_log = [
        make_alert(1),
        make_alert(2),
        make_alert(3, at(minutes=4), severity="LOW"),
        make_alert(4, at(minutes=5, microseconds=-1)),
        make_alert(5, at(minutes=5)),
        make_alert(6, at(minutes=6)),
        make_alert(7, alert_source=None),
        make_alert(8, alert_source="null"),
    ]
    append_records(data, "alert_log", alert_log + alert_log[:2])
    rules = AlertRules(channels={"email": True, "chat": True, "pager": False})
    for _ in range(2):
        decisions_df = alerts.dispatch_alerts(spark, data, out.path, rules=rules)

    assert collect_as_dict(
        decisions_df.filter("outcome = 'rate_limited'"), "alert_id", "blocked_by"
    ) == {2: 1, 4: 1, 6: 5}
    assert column(decisions_df.filter("outcome = 'filtered'"), "alert_id") == [3]
    for channel in ("email", "chat"):
        assert sorted(column((out / "outbox").table(channel).read(), "alert_id")) == [
            1,
            5,
            7,
            8,
        ]
    assert not (out / "outbox").table("pager").exists()


def test_business_hours_include_entire_last_hour(spark, data):
    append_records(
        data,
        "alert_log",
        (make_alert(hour, at(hours=hour, minutes=59)) for hour in (8, 9, 17, 18)),
    )
    assert sorted(
        column(
            alerts.filter_alerts_by_rules(spark, data).filter("outcome = 'passed'"),
            "alert_id",
        )
    ) == [9, 17]
    strict_df = alerts.filter_alerts_by_rules(
        spark, data, rules=AlertRules(min_severity="CRITICAL")
    )
    assert set(column(strict_df, "outcome")) == {"low_severity"}


def test_resolution_merge_is_order_independent_and_idempotent(spark, data, out):
    append_records(
        data, "alert_log", [make_alert(1), make_alert(2, at(days=9)), make_alert(3)]
    )
    append_records(
        data,
        "alert_resolutions",
        [make_resolution(5, 1, at(hours=2)), make_resolution(6, 99, at(), "strays")],
    )
    alerts.merge_alert_resolutions(spark, data, out.path)
    late_resolutions = [
        make_resolution(4, 1, at(hours=2), "tied"),
        make_resolution(7, 1, at(), "older"),
        make_resolution(8, 2, at(), "early"),
    ]
    append_records(data, "alert_resolutions", late_resolutions)
    merged_df = alerts.merge_alert_resolutions(spark, data, out.path)
    folders = MonitoringStore(out).alerts.folders()

    states = sorted(
        merged_df.select("alert_id", "resolved", "resolved_at", "resolved_by").collect()
    )
    assert states == [
        (1, True, at(hours=2), None),
        (2, True, at(), "early"),
        (3, False, None, None),
    ]
    assert column(out.table("unmatched_resolutions").read(), "resolution_id") == [6]
    alerts.merge_alert_resolutions(spark, data, out.path)
    assert MonitoringStore(out).alerts.folders() == folders


def test_expiry_retains_alert_at_cutoff_and_is_idempotent(spark, data, out):
    append_records(
        data,
        "alert_log",
        [
            make_alert(1, at(hours=5, microseconds=-1)),
            make_alert(2, at(hours=5)),
            make_alert(3, at(hours=725)),
        ],
    )
    first_run_df, second_run_df = (
        alerts.expire_old_alerts(spark, data, out.path) for _ in range(2)
    )
    assert (
        sum(column(first_run_df, "removed")),
        sum(column(second_run_df, "removed")),
    ) == (1, 0)
    assert sorted(column(MonitoringStore(out).alerts.read(), "alert_id")) == [2, 3]


def test_expiry_ingests_new_alerts_and_persists_across_merges(spark, data, out):
    append_records(data, "alert_log", [make_alert(1)])
    append_records(data, "alert_resolutions", [])
    alerts.merge_alert_resolutions(spark, data, out.path)
    append_records(data, "alert_log", [make_alert(2), make_alert(3, at(days=40))])
    daily_counts_df = alerts.expire_old_alerts(spark, data, out.path)
    assert sorted(daily_counts_df.select("kept", "removed").collect()) == [
        (0, 2),
        (1, 0),
    ]
    assert column(
        alerts.merge_alert_resolutions(spark, data, out.path), "alert_id"
    ) == [3]


def test_dispatch_log_preserves_queued_flag_after_late_arriving_alert(spark, data, out):
    for batch in (
        [make_alert(2, at(minutes=2)), make_alert(3, at(minutes=3))],
        [make_alert(1)],
    ):
        append_records(data, "alert_log", batch)
        alerts.dispatch_alerts(spark, data, out.path)
    log_df = out.table("dispatch_log").read().select("alert_id", "outcome", "queued")
    assert sorted(log_df.collect()) == [
        (1, "sent", True),
        (2, "rate_limited", True),
        (3, "rate_limited", False),
    ]


def test_export_writes_plain_json_and_preserves_text(spark, data, out):
    text_fields = {
        "title": "",
        "message": 'a "b"\\\n🙂',
        "metadata_json": '{"cut": ',
        "alert_source": None,
    }
    append_records(
        data, "alert_log", [make_alert(1, datetime(2025, 3, 9, 2, 5), **text_fields)]
    )
    append_records(data, "alert_resolutions", [])
    (exported_row,) = alerts.export_alerts_json(spark, data, out.path).collect()
    (export_dir,) = out.table("alerts_export").folders()
    json_record = json.loads(
        "".join(
            path.read_text(encoding="utf-8") for path in Path(export_dir).glob("*.json")
        )
    )
    assert json_record == exported_row.asDict()
    assert {
        **text_fields,
        "raised_at": "2025-03-09T02:05:00.000000",
    }.items() <= json_record.items()


def test_listing_filters_are_configurable(spark, data):
    alert_log = [
        make_alert(1, at(days=-8)),
        make_alert(2, severity="LOW"),
        make_alert(3),
        make_alert(4, alert_type="OTHER"),
    ]
    append_records(data, "alert_log", alert_log)
    append_records(data, "alert_resolutions", [make_resolution(1, 3, at())])

    def list_alert_ids(**filters):
        return sorted(
            column(alerts.list_open_alerts(spark, data, **filters), "alert_id")
        )

    assert list_alert_ids() == [4]
    assert list_alert_ids(resolved=True) == [3]
    assert list_alert_ids(
        severities=None, hours=None, resolved=None, types=["SYSTEM_ERROR"]
    ) == [1, 2, 3]
