"""Tests for radix-based exact deduplication, using pure Python grouping as the reference."""

import random
import re
from collections import Counter, defaultdict

from modelwatch.llm import jobs
from modelwatch.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    nulls_last,
    table,
    with_conflicting_columns,
)
from tests.llm.statements import assert_matches_sql

LONG_TEXT = "word " * 30_000
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\n\x0b\x0c\r "),
        (5, "a b"),
        (6, "a\n\tb"),
        (7, "a\xa0b"),
        (8, "A b"),
    ],
    *[
        (9, "a b "),
        (None, "a b"),
        (None, "alone"),
        (None, "alone"),
        (10, "twice"),
        (10, "twice"),
        (10, "other"),
    ],
    *[(11, LONG_TEXT), (12, LONG_TEXT + "x"), (13, LONG_TEXT + "y"), (14, LONG_TEXT)],
    *[(15, "é" * 128), (16, "é" * 128 + "\0"), (-1, "é" * 128)],
]


def expected_dedup_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=nulls_last) for ids in ids_by_text.values()]
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    )


def test_marking_edge_case_rows_matches_reference(spark, either_path):
    assert collect_multiset(
        mark_exact_duplicates(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    ) == expected_dedup_rows(EDGE_CASE_ROWS)


def test_small_radix_digits_with_skewed_group_match_reference(spark, distributed):
    rng = random.Random(0)
    rows = [
        (n, "abab" if n % 3 == 0 else "".join(rng.choices("ab ", k=rng.randrange(7))))
        for n in range(900)
    ]
    assert collect_multiset(
        mark_exact_duplicates(table(spark, rows), digit_bytes=(1, 2))
    ) == expected_dedup_rows(rows)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df)
    dropped_rows = [
        (2, ""),
        (4, "\t\n\x0b\x0c\r "),
        (6, "a\n\tb"),
        (None, "a b"),
        (None, "alone"),
        (10, "twice"),
        (14, LONG_TEXT),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    ) - Counter([*dropped_rows, (15, "é" * 128)])
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(table(spark, [])).count()
        == drop_exact_duplicates(table(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        jobs.find_exact_copies(spark, medium_data),
        jobs.EXACT_DUPLICATES_SQL,
        medium_data,
    )
