"""Deduplicate repeated runs of lines across a corpus, keeping the first occurrence.

Each line is hashed to a 128-bit id, making each document a sequence of ids. A suffix array over the ids gives,
for every line, the longest run starting there that also occurs earlier. Matching runs rather than single lines
means a blank line or closing bracket is removed as part of a duplicate passage but preserved everywhere else.

The suffix array iterations process only ids and numbers. The texts are read twice and shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import quoted, make_struct
from modelwatch.llm.groups import row_key
from modelwatch.llm.suffix_array import SCAN_ENTRIES, longest_earlier_matches
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import add_running_aggregates
from modelwatch.runtime import materialize, scratch_tables

_WORD_CHARACTER = r"[\p{L}\p{N}]"


def drop_repeated_lines(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    min_chars: int = 0,
    min_lines: int = 1,
    scan_entries: int = SCAN_ENTRIES,
) -> DataFrame:
    """Remove duplicate runs of lines from each text, adding a ``removed_lines`` count and the ``repeated_runs``.

    Lines are split on line feeds and compared exactly. A run containing a letter or digit, however short, is
    removed if it also starts earlier: in the same document or in one with a smaller id (nulls sort last).
    Different texts with the same id are ordered by hash. Rows with the same id and text count as one document
    and all get the same result. To preserve short runs, set ``min_lines`` or ``min_chars`` (which includes the
    line feeds between lines).

    Runs are maximal, may overlap, and are reported as zero-based (``start``, ``end``) line numbers with ``end``
    exclusive. Runs and texts may be of any length. A null text stays null, and a text with all lines removed
    becomes empty. Other columns are preserved, but existing columns with the two output names are overwritten.
    Empty input produces empty output. ``scan_entries`` controls task size and does not affect the result.
    """
    text = F.col(quoted(text_column))
    key = row_key(id_column, text_column).alias("key")
    keyed_df = docs_df.select(key, F.struct("*").alias("row"))
    cleaned_df = (
        join_lookup(
            keyed_df,
            _find_maximal_runs(docs_df.select(key, text.alias("text")), scan_entries),
            "key",
        )
        .withColumn("lines", F.split(F.col("row")[text_column], "\n"))
        .withColumn(
            "runs",
            F.filter(
                F.coalesce("runs", F.array()),
                lambda run: _is_removable_run(run, min_chars, min_lines),
            ),
        )
        .withColumn("kept", _lines_between_runs())
    )
    columns = {
        name: F.col("row")[name]
        for name in docs_df.drop("removed_lines", "repeated_runs").columns
    } | {
        text_column: F.array_join("kept", "\n"),
        "removed_lines": F.coalesce(
            F.array_size("lines") - F.array_size("kept"), F.lit(0)
        ).cast("long"),
        "repeated_runs": F.col("runs"),
    }
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))


def _find_maximal_runs(docs_df: DataFrame, scan_entries: int) -> DataFrame:
    """Return ``key`` and the sorted maximal ``runs`` that also occur earlier, omitting documents with none."""
    line_ids = F.transform(
        F.split("text", "\n"),
        lambda line: make_struct(a=F.xxhash64(line), b=F.xxhash64(F.lit(1), line)),
    )
    with scratch_tables(docs_df.sparkSession) as store:
        distinct_df = store(
            docs_df.filter("text IS NOT NULL").select("key", line_ids.alias("ids"))
        ).dropDuplicates(["key"])
        indexed_df = store(
            add_running_aggregates(
                distinct_df, [], ["key"], sum_before={"sequence": F.size("ids") + 1}
            )
        )
        lines_df = indexed_df.select(
            "sequence", F.posexplode("ids").alias("line", "symbol")
        )
        matches_df = longest_earlier_matches(
            lines_df.selectExpr("sequence", "sequence + line AS position", "symbol"),
            store,
            scan_entries,
        )
        spans_df = matches_df.selectExpr(
            "sequence",
            "int(position - sequence) AS start",
            "int(start + length) AS end",
        )
        maximal_df = spans_df.groupBy("sequence", "end").agg(
            F.min("start").alias("start")
        )
        runs_df = maximal_df.groupBy("sequence").agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs")
        )
        return materialize(runs_df.join(indexed_df, "sequence").select("key", "runs"))


def _is_removable_run(run: Column, min_chars: int, min_lines: int) -> Column:
    has_word = F.exists(
        F.slice("lines", run.start + 1, run.end - run.start),
        lambda line: line.rlike(_WORD_CHARACTER),
    )
    # Every line after the first adds a line feed, so min_chars + 1 lines are enough for the length check.
    first_lines = F.slice(
        "lines", run.start + 1, F.least(run.end - run.start, F.lit(min_chars + 1))
    )
    return (
        (run.end - run.start >= min_lines)
        & (F.length(F.array_join(first_lines, "\n")) >= min_chars)
        & has_word
    )


def _lines_between_runs() -> Column:
    def slice_lines(start: Column, end: Column) -> Column:
        return F.slice("lines", start + 1, F.greatest(end - start, F.lit(0)))

    gap_starts = F.array_prepend("runs.end", 0)
    gap_ends = F.array_append("runs.start", F.array_size("lines"))
    return F.flatten(F.zip_with(gap_starts, gap_ends, slice_lines))
