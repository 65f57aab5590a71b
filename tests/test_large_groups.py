"""Check operators that partition large groups against plain Python reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import (
    add_running_aggregates,
    add_rolling_aggregates,
    add_row_index,
    top_rows,
)
from modelwatch.operators.rate_limit import throttle_events
from modelwatch.operators.state_changes import with_state_before
from modelwatch.operators.statistics import quantiles, summarize
from modelwatch.runtime import records_to_dataframe
from tests.support import assert_same_rows, column, collect_as_dict, session_settings


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    return [
        {"id": event_id, "key": rng.choice(keys), "value": rng.randint(-50, 50)}
        for event_id in range(600)
    ]


def table(spark, events):
    return records_to_dataframe(
        spark,
        random.Random(0).sample(events, len(events)),
        "id bigint, key string, value bigint",
    )


def collect_preceding_values(events):
    """Return each event's preceding values within its key, and all values grouped by key."""
    values_by_key, preceding = defaultdict(list), {}
    for event in events:
        preceding[event["id"]] = list(values_by_key[event["key"]])
        values_by_key[event["key"]].append(event["value"])
    return preceding, values_by_key


def largest_task_share(df):
    partition_sizes = column(
        df.groupBy(F.spark_partition_id()).agg(
            F.count(F.hash(*df.columns) % 2).alias("n")
        ),
        "n",
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates(spark, events, either_path):
    preceding, values_by_key = collect_preceding_values(events)
    aggregates = {
        "sum_before": {"s": "value"},
        "max_before": {"m": "value"},
        "totals": {"t": "value"},
    }
    result = add_running_aggregates(
        table(spark, events), ["key"], ["id"], **aggregates
    ).collect()
    assert len(result) == len(events)
    for row in result:
        assert (row.s, row.m, row.t) == (
            sum(preceding[row.id]),
            max(preceding[row.id], default=None),
            sum(values_by_key[row.key]),
        )


def test_global_row_index_in_descending_order(spark, events, either_path):
    indexed_df = add_row_index(table(spark, events), [], [F.desc("id")], "n")
    assert collect_as_dict(indexed_df, "id", "n") == {
        event_id: 599 - event_id for event_id in range(600)
    }


def test_single_group_is_split_across_partitions(spark, distributed):
    indexed_df = add_row_index(
        spark.range(4000).withColumn("key", F.expr("id div 9999")), ["key"], ["id"], "n"
    )
    assert largest_task_share(indexed_df) < 0.3


@pytest.mark.parametrize("rows_per_task", [2, 7])
def test_rolling_window_spans_partition_boundaries(
    spark, events, either_path, rows_per_task
):
    preceding, _ = collect_preceding_values(events)
    aggregates = {"recent": F.collect_list("value")}
    result = add_rolling_aggregates(
        table(spark, events),
        ["key"],
        ["id"],
        4,
        aggregates,
        rows_per_task=rows_per_task,
    ).collect()
    assert len(result) == len(events)
    assert all(row.recent == preceding[row.id][-4:] for row in result)


def test_top_rows_are_limited_before_the_shuffle(spark, capsys):
    top_rows(
        spark.range(100).withColumn("key", F.col("id") % 3), ["key"], ["id"], 2
    ).explain()
    assert "Partial" in capsys.readouterr().out.partition("Exchange")[2]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, either_path, how):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 10 < 6, 7, if(id % 10 < 8, id % 500, null)) as key"
    )
    lookup_df = spark.range(300).selectExpr("id as key", "id * 2 as twice")
    assert_same_rows(
        join_lookup(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_skewed_join_key_is_split_across_partitions(spark, distributed):
    df = spark.range(40_000).selectExpr("id", "if(id % 10 < 8, 7, id) as key")
    assert (
        largest_task_share(
            join_lookup(
                df, spark.range(300).selectExpr("id as key", "id as same"), "key"
            )
        )
        < 0.5
    )


def test_quantiles_match_numpy(spark, either_path):
    rng = random.Random(5)
    records = [
        {"wide": rng.gauss(0, 9), "tied": rng.randint(0, 2)} for _ in range(501)
    ] + [{"single": 4.0}]
    df = records_to_dataframe(
        spark, records, "wide double, tied int, single double, empty double"
    )
    actual = quantiles(df, df.columns, 10)
    for name in ("wide", "tied", "single"):
        values = [record[name] for record in records if name in record]
        assert actual[name] == pytest.approx(np.quantile(values, np.arange(1, 10) / 10))
    assert actual["empty"] == []


@pytest.mark.parametrize("size", [8_001, 200_000])
def test_quantiles_are_exact_over_many_partitions(spark, distributed, size):
    df = spark.range(0, size, 1, 37).selectExpr(
        "exp(randn(1) * 3) as skewed",
        "id as ordered",
        "if(id % 3 = 0, 0.5, rand(2)) as tied",
        "id % 2 as halves",
    )
    pandas_df = df.toPandas()
    for name, deciles in quantiles(df, df.columns, 10).items():
        assert deciles == pytest.approx(
            np.quantile(pandas_df[name], np.arange(1, 10) / 10), rel=1e-12
        )


def test_summaries_of_constant_and_empty_columns(spark):
    df = records_to_dataframe(spark, [{"same": 0.1}] * 7, "same double, empty double")
    constant_stats, empty_stats = summarize(df, df.columns, parts=4).values()
    assert (constant_stats.mean, constant_stats.std, constant_stats.median) == (
        0.1,
        0.0,
        0.1,
    )
    assert (
        empty_stats.count,
        empty_stats.missing,
        empty_stats.median,
        empty_stats.sample_std,
    ) == (0, 7, None, None)


@pytest.mark.parametrize(
    ("span", "wait"), [(20_000, 100), (1_000, 100), (150, 100), (3, 1), (50, 10_000)]
)
def test_rate_limit_matches_sequential_reference(
    spark, events, either_path, span, wait
):
    rng = random.Random(span)
    timed_events = [{**event, "value": rng.randrange(span)} for event in events]
    last_allowed_by_key, expected = {}, {}
    for event in sorted(timed_events, key=lambda event: (event["value"], event["id"])):
        last_allowed = last_allowed_by_key.get(event["key"])
        expected[event["id"]] = (
            last_allowed["id"]
            if last_allowed and event["value"] - last_allowed["value"] < wait
            else None
        )
        if expected[event["id"]] is None:
            last_allowed_by_key[event["key"]] = event

    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        throttled_df = throttle_events(
            table(spark, timed_events),
            group=F.to_json(F.array("key")),
            time=F.col("value"),
            wait=F.lit(wait),
            event_id="id",
        )
        assert collect_as_dict(throttled_df, "id", "blocked_by") == expected


def test_state_transitions_match_sequential_replay(spark, either_path):
    rng, history, expected = random.Random(9), [], {}
    for key, num_transitions in {"a": 3, "hot": 400, "z": 40}.items():
        state = rng.randrange(4)
        history.append({"id": len(history), "key": key, "change": [state] * 4})
        for _ in range(num_transitions):
            # Permutations preserve dependence on the initial state, so each range partition depends on all earlier ones.
            transition = rng.sample(range(4), 4)
            expected[len(history)], state = state, transition[state]
            history.append({"id": len(history), "key": key, "change": transition})
    df = records_to_dataframe(
        spark, history[::-1], "id bigint, key string, change array<int>"
    )
    actual = collect_as_dict(
        with_state_before(df, ["key"], ["id"], F.col("change")), "id", "state_before"
    )
    assert expected.items() <= actual.items()
