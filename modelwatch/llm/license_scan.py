"""Detect the license of every file in a directory tree using only DataFrame operations.

License files and notices embedded in other files are matched against templates by the cosine similarity of
their unigram and bigram TF-IDF vectors. The vectors are sparse: one row per term, with the term as join key. A
file with no license notice inherits from the nearest ancestor directory that contains a license file, found by
joining each directory's ancestors to the licensed directories.

IDF is computed over the templates, since they are the collection being searched. A file's result is therefore
independent of the rest of the corpus, and popular licenses are not down-weighted.

A prefix filter built from the template weights prunes passages that cannot reach the similarity threshold. The
result is the same as if every passage were scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwatch.functions.columns import collection_literal, quoted
from modelwatch.llm.groups import join_groups
from modelwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from modelwatch.operators.joins import join_lookup
from modelwatch.runtime import Materializer, materialize, scratch_tables

MIN_COSINE = 0.6
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)^(un)?(licen[sc]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%).*+\R?)++"
_WORD = r"\p{N}++(?:\.\p{N}++)?|[\p{L}\p{N}]++"
_WORDS_SQL = f"regexp_extract_all(lower(text), r'{_WORD}', 0)"
_TERMS_SQL = "words || array_compact(transform(words, (word, at) -> word || ' ' || get(words, at + 1)))"
_STOP_WORDS = "a an and are as at be by for from if in is it not of on or than that the this to was with".split()
# These two tune the selectivity of the prefix filter and do not affect the result.
_SPARED, _MANY_TERMS = 0.8, 16


def scan_licenses(
    files_df: DataFrame,
    path_column: str = "path",
    text_column: str = "text",
    *,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Add ``license``, ``cosine``, ``origin`` and ``license_path`` to every row and drop the text column.

    Paths are slash-separated; prefix them with the repository name to keep repositories separate. A notice is a
    line, paragraph or comment block anywhere in a text of any length, or the whole text. Among notices that reach
    ``min_cosine``, the one with the largest TF-IDF dot product wins; ties go to the identifier that sorts last.

    ``origin`` is ``license_file``, ``header`` or ``inherited``; all four columns are null if no license applies.
    A license file that matches no template, including an empty or null one, yields ``NOASSERTION`` and overrides
    licenses in ancestor directories. A file with a null path inherits nothing. Duplicate rows and paths are each
    classified by their own text. Existing columns with the four output names are overwritten, and empty input
    produces empty output.
    """
    path_parts = F.array_remove(
        F.array_remove(F.split(quoted(path_column), "/"), ""), "."
    )
    is_license = F.coalesce(
        F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE), F.lit(False)
    )
    passthrough_columns = files_df.drop(
        text_column, "license", "cosine", "origin", "license_path"
    ).columns
    with scratch_tables(files_df.sparkSession) as store:
        weights_df = store(_template_weights(files_df.sparkSession, templates))
        indexed_df = files_df.select(
            F.monotonically_increasing_id().alias("file"),
            F.struct(*map(quoted, passthrough_columns)).alias("row"),
            F.array_join(
                F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
                "/",
            ).alias("directory"),
            is_license.alias("is_license"),
            F.col(quoted(text_column)).alias("text"),
        )
        indexed_df = store(
            _with_notices(indexed_df, _prefix_filter(weights_df, min_cosine))
        )
        fallback = F.expr(
            f"struct(0D AS evidence, '{UNRECOGNISED}' AS license, double(null) AS cosine)"
        )
        direct_match = F.coalesce(
            "own", F.when(F.col("is_license"), fallback)
        ).withField("path", F.col("row")[path_column])
        scored_df = indexed_df.drop("notices").join(
            _best_matches(indexed_df, weights_df, len(templates), min_cosine),
            "file",
            "left",
        )
        scored_df = store(scored_df.withColumn("own", direct_match))

        resolved_df = join_groups(
            scored_df,
            _resolve_directory_licenses(scored_df, store),
            ["directory"],
            "inner",
            spread_by=F.col("file"),
        )
        resolved_df = resolved_df.unionByName(
            scored_df.filter("directory IS NULL"), allowMissingColumns=True
        )
        origin = "CASE WHEN is_license THEN 'license_file' WHEN own IS NOT NULL THEN 'header' "
        origin += "WHEN nearest IS NOT NULL THEN 'inherited' END"
        effective = F.coalesce("own", "nearest")
        columns = (
            effective.license.alias("license"),
            effective.cosine.alias("cosine"),
            F.expr(origin).alias("origin"),
        )
        return materialize(
            resolved_df.select("row.*", *columns, effective.path.alias("license_path"))
        )


def _term_frequencies(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and term in ``text``, with the sublinear term frequency ``tf``."""
    terms_df = texts_df.selectExpr(*keys, f"{_WORDS_SQL} AS words").selectExpr(
        *keys, f"explode({_TERMS_SQL}) AS term"
    )
    return terms_df.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _smoothed_idf(document_frequency: Column, template_count: int) -> Column:
    return 1 + F.log((1 + template_count) / (1 + document_frequency))


def _template_weights(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the ``idf``, TF-IDF ``weight`` and vector L2 norm (``length``) for each ``template`` and ``term``."""
    records = [
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    records = F.inline(
        collection_literal(
            records, "array<struct<template int, license string, text string>>"
        )
    )
    return (
        _term_frequencies(
            spark.range(1, numPartitions=1).select(records), ["template", "license"]
        )
        .withColumn(
            "idf",
            _smoothed_idf(
                F.count("*").over(Window.partitionBy("term")), len(templates)
            ),
        )
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .withColumn(
            "length",
            F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template"))),
        )
    )


def _prefix_filter(weights_df: DataFrame, min_cosine: float) -> str:
    """Build a SQL predicate that holds whenever ``text``, or a passage of it, reaches ``min_cosine`` with a template.

    The squared cosine is at most the fraction of the template's squared norm contributed by the shared terms. For
    each template, terms that add up to most of the required fraction are skipped. The rest must come from its
    remaining key terms: either many of them, or fewer that include a high-weight term. The skip order does not
    affect the result; skipping stop words and then short terms leaves the fewest passages to score.
    """

    def build_in_predicate(terms: Iterable[str]) -> str:
        # Terms contain no quotes and are never empty, so they are safe to inline.
        return "term -> term IN ('" + "', '".join(sorted(terms)) + "')"

    # Allow for cosines being rounded to nine decimal places before the threshold check.
    min_share = max(min_cosine - 1e-9, 0) ** 2
    words = F.split("term", " ")
    max_word_length = F.array_max(
        F.transform(words, lambda word: F.when(~word.isin(_STOP_WORDS), F.length(word)))
    )
    running_window = Window.partitionBy("template").orderBy(
        max_word_length.asc_nulls_first(), F.length("term"), "term"
    )
    term_shares = dict(
        weights_df.withColumn("share", (F.col("weight") / F.col("length")) ** 2)
        .withColumn("spared", F.sum("share").over(running_window) < _SPARED * min_share)
        .filter("NOT spared")
        .groupBy("term")
        .agg(F.max("share"))
        .collect()
    )
    high_weight_terms = (
        term
        for term, share in term_shares.items()
        if share * _MANY_TERMS >= (1 - _SPARED) * min_share
    )
    key_terms_sql = f"transform(array({_WORDS_SQL}), words -> array_distinct(filter({_TERMS_SQL}, {build_in_predicate(term_shares)})))"
    return f"exists({key_terms_sql}, keys -> size(keys) >= {_MANY_TERMS} OR exists(keys, {build_in_predicate(high_weight_terms)}))"


def _with_notices(files_df: DataFrame, predicate_sql: str) -> DataFrame:
    """Replace ``text`` with ``notices``: the passages, including the full text, that satisfy ``predicate_sql``."""
    comments = F.regexp_extract_all("text", F.lit(_COMMENT_BLOCK), 0)
    passages = F.concat(
        F.split("text", r"\R"), F.split("text", r"\n\s*\n"), comments, F.array("text")
    )
    # Without the explode, Spark filters in-memory rows during planning, before it converts the IN lists to sets.
    return (
        files_df.withColumn("text", F.explode(F.array("text")))
        .withColumn(
            "notices", F.when(F.expr(predicate_sql), F.array_distinct(passages))
        )
        .drop("text")
        .withColumn("notices", F.expr(f"filter(notices, text -> {predicate_sql})"))
    )


def _best_matches(
    files_df: DataFrame, weights_df: DataFrame, template_count: int, min_cosine: float
) -> DataFrame:
    """Return the best license match for each ``file`` as ``own``. Notices are deduplicated before scoring."""
    postings_df = weights_df.groupBy("term", "idf").agg(
        F.collect_list(F.struct("template", "license", "length", "weight")).alias(
            "postings"
        )
    )

    # Notices are shuffled once, as text. Every later grouping key includes the notice, so terms need no shuffle.
    notices_df = files_df.select("file", F.explode("notices").alias("text")).withColumn(
        "notice", F.md5("text")
    )
    matching_terms = F.expr(
        "collect_list(struct(own_weight, postings)) FILTER (WHERE postings IS NOT NULL) AS matching"
    )
    best_templates_df = (
        _term_frequencies(notices_df.dropDuplicates(["notice"]), ["notice"])
        .join(F.broadcast(postings_df), "term", "left")
        .withColumn(
            "own_weight",
            F.col("tf") * F.coalesce("idf", _smoothed_idf(F.lit(0), template_count)),
        )
        .groupBy("notice")
        .agg(F.sqrt(F.sum(F.col("own_weight") ** 2)).alias("norm"), matching_terms)
        .select("notice", "norm", F.inline("matching"))
        .select("notice", "norm", "own_weight", F.inline("postings"))
        .groupBy("notice", "norm", "template", "license", "length")
        .agg(F.expr("sum(own_weight * weight) AS product"))
        .selectExpr(
            "notice",
            "round(product / norm / length, 9) AS cosine",
            "round(product, 6) AS evidence",
            "license",
        )
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("notice")
        .agg(F.max(F.struct("cosine", "license", "evidence")).alias("best"))
    )
    matched_df = join_lookup(
        notices_df.select("file", "notice"), best_templates_df, "notice", "inner"
    )
    return matched_df.groupBy("file").agg(
        F.max(F.struct("best.evidence", "best.license", "best.cosine")).alias("own")
    )


def _resolve_directory_licenses(files_df: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``directory`` with its file count (``size``) and the ``nearest`` license file at or above it."""
    aggregates = F.count("*").alias("size"), F.expr(
        "max(own) FILTER (WHERE is_license) AS own"
    )
    directories_df = store(
        files_df.filter("directory IS NOT NULL").groupBy("directory").agg(*aggregates)
    )
    ancestors_df = (
        directories_df.withColumn(
            "steps", F.array_remove(F.split("directory", "/"), "")
        )
        .withColumn("depth", F.expr("explode(sequence(0, size(steps)))"))
        .selectExpr(
            "directory",
            "size",
            "depth",
            "array_join(slice(steps, 1, depth), '/') AS ancestor",
        )
    )
    licensed_df = directories_df.filter("own IS NOT NULL").select(
        F.col("directory").alias("ancestor"), "own"
    )
    nearest = F.expr("max_by(own, depth) FILTER (WHERE own IS NOT NULL) AS nearest")
    return store(
        join_lookup(ancestors_df, licensed_df, "ancestor")
        .groupBy("directory", "size")
        .agg(nearest)
    )
