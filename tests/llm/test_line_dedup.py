"""Tests for line deduplication, using a brute-force search of all earlier positions as the reference."""

import random
from collections import Counter, defaultdict

from modelwatch.llm import jobs
from modelwatch.llm.line_dedup import drop_repeated_lines
from modelwatch.llm.suffix_array import longest_earlier_matches
from modelwatch.runtime import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    read_document_texts,
    table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict


def find_longest_previous_matches(sequences):
    """Map (sequence index, position) to the length of its longest match starting at an earlier position."""
    occurrences, match_lengths = defaultdict(list), {}
    for seq_index, symbols in enumerate(sequences):
        for position, symbol in enumerate(symbols):
            for previous_symbols, start in occurrences[symbol]:
                matches = [
                    left == right
                    for left, right in zip(symbols[position:], previous_symbols[start:])
                ]
                match_lengths[seq_index, position] = max(
                    match_lengths.get((seq_index, position), 0),
                    [*matches, False].index(False),
                )
            occurrences[symbol].append((symbols, position))
    return match_lengths


def expected_deduplicated_docs(rows, min_chars=0, min_lines=1):
    rows = sorted(rows)
    docs = [text.split("\n") for _, text in rows]
    removed_positions = set()
    for (doc_index, start), length in find_longest_previous_matches(docs).items():
        run_text = "\n".join(docs[doc_index][start : start + length])
        if (
            length >= min_lines
            and len(run_text) >= min_chars
            and any(map(str.isalnum, run_text))
        ):
            removed_positions.update(
                (doc_index, line_index) for line_index in range(start, start + length)
            )
    retained_lines = [
        [
            line
            for line_index, line in enumerate(doc)
            if (doc_index, line_index) not in removed_positions
        ]
        for doc_index, doc in enumerate(docs)
    ]
    return Counter(
        (row[0], "\n".join(lines), len(doc) - len(lines))
        for row, doc, lines in zip(rows, docs, retained_lines)
    )


def test_match_lengths_are_exact_across_blocks(spark, distributed):
    rng = random.Random(0)
    base = rng.choices(range(4), k=30)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(40)] + [
        [7] * 19,
        [5, 6] * 9,
    ]
    sequences += [
        [*base[rng.randrange(9) : insert_at], 100 + insert_at, *base[insert_at:]]
        for insert_at in range(10, 30, 3)
    ] + [base] * 70
    rng.shuffle(sequences)
    rows = [
        (n, 100 * n + position, symbol)
        for n, symbols in enumerate(sequences)
        for position, symbol in enumerate(symbols)
    ]
    symbols_df = materialize(
        table(spark, rows, "sequence long, position long, symbol long")
    )
    expected = {
        100 * seq_index + position: length
        for (seq_index, position), length in find_longest_previous_matches(
            sequences
        ).items()
    }
    assert (
        collect_as_dict(
            longest_earlier_matches(symbols_df, materialize, scan_entries=16),
            "position",
            "length",
        )
        == expected
    )


def test_min_chars_and_min_lines_apply_to_whole_runs(spark):
    rng = random.Random(1)
    lines = ["", "}", "ab", "é" * 5, "a longer line"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for n in range(60)]
    result_df = drop_repeated_lines(table(spark, rows), min_chars=8, min_lines=2)
    assert collect_multiset(
        result_df, "doc_id", "text", "removed_lines"
    ) == expected_deduplicated_docs(rows, 8, 2)


def test_deduplicates_lines_in_edge_case_rows(spark):
    footer = "a footer of twenty chars"
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    cases = {
        (None, f"{footer}\nno id"): ("no id", 1),
        (1, None): (None, 0),
        (2, ""): ("", 0),
        (3, f"first\n{footer}\n}}"): (f"first\n{footer}\n}}", 0),
        (4, f"{footer}\n}}\nown\n}}"): ("own\n}", 2),
        (5, footer): ("", 1),
        (6, f"{long_text}\n{footer}"): (long_text, 1),
        (7, "said once in two equal rows"): ("said once in two equal rows", 0),
        (8, f"{footer}\r\n"): (f"{footer}\r\n", 0),
    }
    rows = [*cases, (7, "said once in two equal rows")]
    docs_df = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "'stale' AS removed_lines"
    )
    result_df = materialize(drop_repeated_lines(docs_df, min_chars=20))
    assert collect_multiset(result_df, "doc_id", "text", "removed_lines") == Counter(
        (row[0], *cases[row]) for row in rows
    )
    assert collect_as_dict(result_df, "doc_id", "repeated_runs")[4] == [(0, 2)]
    assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(table(spark, [])).collect() == []


def test_job_removes_short_footers_and_keeps_non_alphanumeric_runs(spark, data):
    footers = ["Thanks for reading.", "完", "7"]
    separator = "-" * 60
    rows = [
        (n, f"top {n}\n{footers[n % 3]}\nmiddle {n}\n\n{separator}\n}}\nend {n}")
        for n in range(30)
    ]
    table(spark, rows).write.parquet(f"{data}/documents.parquet")
    texts_without_footers = {
        n: f"top {n}\nmiddle {n}\n\n{separator}\n}}\nend {n}" for n in range(3, 30)
    }
    assert (
        collect_as_dict(jobs.remove_repeated_lines(spark, data), "doc_id", "text")
        == dict(rows[:3]) | texts_without_footers
    )


def test_job_matches_brute_force(spark, small_data):
    result_df = jobs.remove_repeated_lines(spark, small_data)
    assert collect_multiset(
        result_df, "doc_id", "text", "removed_lines"
    ) == expected_deduplicated_docs(read_document_texts(small_data))
