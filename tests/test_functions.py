"""Edge-case tests for column expressions."""

import csv
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from modelwatch.functions import csv_text, times
from modelwatch.functions.columns import last_per_key, map_lookup
from modelwatch.functions.distributions import chi_square_tail, kolmogorov_tail
from modelwatch.functions.features import TENURE_EDGES, bin_index, polynomial_features
from modelwatch.functions.numbers import finite, parse_integer, parse_number
from modelwatch.runtime import records_to_dataframe
from tests.support import session_settings


def evaluate(spark, build_expr, data_type, values):
    df = records_to_dataframe(
        spark, ({"x": value} for value in values), f"x {data_type}"
    )
    return [row[0] for row in df.select(build_expr(F.col("x"))).collect()]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        "12.5": 12.5,
        " 12.5 ": 12.5,
        "-3": -3.0,
        "+.5": 0.5,
        "1e3": 1000.0,
        "7.": 7.0,
    }
    invalid_inputs = [
        " ",
        "",
        "1,000",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "\t1",
        "1\n",
        "n/a",
        None,
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_number, "string", expected) == list(expected.values())


def test_parse_integer_accepts_only_32_bit_integers(spark):
    expected = {
        "7": 7,
        " -7 ": -7,
        "+007": 7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "7.0": None,
        "": None,
    }
    assert evaluate(spark, parse_integer, "string", expected) == list(expected.values())


def test_nan_and_infinities_become_null(spark):
    assert evaluate(spark, finite, "double", [1.0, math.nan, math.inf, -math.inf]) == [
        1.0,
        None,
        None,
        None,
    ]


def test_bins_are_closed_on_the_right(spark):
    values = [0, 12, 12.0001, 24, 72, 100, 100.5, -1, None]
    with_lowest = evaluate(
        spark, lambda x: bin_index(x, TENURE_EDGES), "double", values
    )
    without_lowest = evaluate(
        spark,
        lambda x: bin_index(x, TENURE_EDGES, include_lowest=False),
        "double",
        values,
    )
    assert with_lowest == [0, 0, 1, 1, 3, 4, None, None, None]
    assert without_lowest == [None, *with_lowest[1:]]
    assert evaluate(spark, lambda x: bin_index(x, [5]), "double", [5, 6]) == [0, None]


def test_polynomial_features_with_and_without_powers(spark):
    df = spark.range(1).selectExpr("2 as a", "3 as b", "5 as c")
    assert df.withColumns(polynomial_features("abc")).drop(*"abc").first().asDict() == {
        "a_x_b": 6,
        "a_x_c": 10,
        "b_x_c": 15,
    }
    assert list(
        df.select(*polynomial_features("ab", with_powers=True).values()).first()
    ) == [4, 6, 9]


def test_chi_square_tail_matches_closed_form(spark):
    def compute_closed_form(statistic, dof):
        half_statistic = statistic / 2
        powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
        series_sum = sum(
            math.exp(
                power * math.log(half_statistic)
                - half_statistic
                - math.lgamma(power + 1)
            )
            for power in powers
        )
        return series_sum + dof % 2 * math.erfc(math.sqrt(half_statistic))

    cases = [
        [k * factor, k]
        for k in (1, 2, 3, 10, 101, 5000)
        for factor in (0.01, 0.9, 1, 1.05, 4, 30)
    ]
    actual = evaluate(
        spark, lambda x: chi_square_tail(x[0], x[1]), "array<double>", cases
    )
    assert actual == pytest.approx(
        [compute_closed_form(*case) for case in cases], abs=1e-10
    )
    assert evaluate(
        spark, lambda x: chi_square_tail(x, F.lit(0)), "double", [0, None]
    ) == [1, None]


def test_kolmogorov_tail_matches_theta_function_form(spark):
    def compute_theta_form(x):
        return 1 - math.sqrt(2 * math.pi) / x * sum(
            math.exp(-((k * math.pi / x) ** 2) / 8) for k in range(1, 60, 2)
        )

    points = [0.05, 0.2, 0.21, 0.5, 1.0, 1.3581, 2.5]
    assert evaluate(spark, kolmogorov_tail, "double", points) == pytest.approx(
        list(map(compute_theta_form, points)), abs=1e-11
    )


def test_csv_fields_match_stdlib_parser(spark):
    valid_lines = [
        "a,b",
        ",",
        '"a,b",c',
        '"say ""hi""",',
        '"",x',
        " a , b ",
        '"' + "long," * 5000 + '"',
    ]
    malformed_lines = ['"open,b', 'a"b,c', '"a"b,c', ' "a",b']
    assert evaluate(spark, csv_text.fields, "string", valid_lines) == list(
        csv.reader(valid_lines)
    )
    assert all(evaluate(spark, csv_text.has_sound_quoting, "string", valid_lines))
    assert not any(
        evaluate(spark, csv_text.has_sound_quoting, "string", malformed_lines)
    )


def test_header_is_the_first_non_empty_line(spark):
    texts = ["a,b\n1,2", "\N{BYTE ORDER MARK}a,b\r\n", "\n\r\na,b", "", "\n"]
    assert evaluate(spark, csv_text.header_line, "string", texts) == [
        "a,b",
        "a,b",
        "a,b",
        "",
        "",
    ]
    assert evaluate(spark, csv_text.header_index, "string", texts[:3]) == [0, 0, 2]


def test_timestamp_functions_ignore_daylight_saving_gap(spark):
    gap_timestamp = datetime(2025, 3, 9, 2, 44, 5, 123456)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        window_starts = evaluate(
            spark, lambda x: times.window_start(x, 30), "timestamp_ntz", [gap_timestamp]
        )
        round_tripped = evaluate(
            spark,
            lambda x: times.from_epoch_micros(times.epoch_micros(x)),
            "timestamp_ntz",
            [gap_timestamp],
        )
    assert window_starts == [datetime(2025, 3, 9, 2, 30)]
    assert round_tripped == [gap_timestamp]


def test_map_lookup_treats_keys_as_literals(spark):
    codes = {"": 0, "it's": 1, 'a"\\b': 2, "${spark.master}": 3, "不明": 4}
    assert evaluate(
        spark, lambda x: map_lookup(codes, x, "int"), "string", [*codes, "?", None]
    ) == [*range(5), None, None]


def test_keeps_last_entry_for_duplicate_keys(spark):
    entries = [
        {"k": "a", "v": 1},
        {"k": None, "v": 2},
        None,
        {"k": "a", "v": None},
        {"k": "b", "v": 3},
    ]
    actual = evaluate(
        spark,
        lambda x: F.map_from_entries(last_per_key(x, "k")),
        "array<struct<k string, v int>>",
        [entries, [], None],
    )
    assert actual == [{"a": None, "b": 3}, {}, None]
