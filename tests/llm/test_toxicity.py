"""Tests for CRF inference against enumeration and for toxicity tagging on held-out texts. Insults are synthetic."""

import itertools
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelwatch.llm import crf, jobs
from modelwatch.llm.texts import lengths_to_offsets
from modelwatch.llm.toxicity import ToxicityTagger, fit_on_labels, fit_on_spans
from tests.llm.corpus import (
    collect_multiset,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import column, pairwise_auc

INSULTS = ["glubwick", "mudpuck", "fuzzgulp", "glubwicks"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text(doc_id):
    words = generate_words(60, doc_id)
    if doc_id % 5 == 0:
        words[doc_id % 53], words[55] = INSULTS[doc_id % 4], INSULTS[doc_id % 3].title()
    return " ".join(words)


@pytest.fixture(scope="module")
def tagger(spark):
    docs = [(n, generate_text(n)) for n in range(600)] + [
        (None, "no id"),
        (601, None),
        (602, ""),
        (0, generate_text(0)),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(603)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (5, 1),
    ]
    # Add near-duplicates of one toxic text. Its other rare words must not be learned as toxic.
    docs += [
        (1000 + n, f"{' '.join(generate_words(150, 'copied'))} mudpuck glubwick {n}")
        for n in range(25)
    ]
    labels += [(1000 + n, 1) for n in range(25)]
    return fit_on_labels(
        with_conflicting_columns(table(spark, docs)),
        table(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_marginals_match_enumeration(coupling):
    chains = [
        np.random.default_rng(length).normal(0, 3, length)
        for length in (9, 0, 1, 11, 2)
    ]
    token_marginals = []
    expected_pairs = 0
    log_partition = 0
    for scores in chains:
        tags = np.array(list(itertools.product([0, 1], repeat=len(scores))))
        adjacent_pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ scores + coupling * adjacent_pairs)
        token_marginals.extend(weights @ tags / weights.sum())
        expected_pairs = expected_pairs + weights @ adjacent_pairs / weights.sum()
        log_partition = log_partition + math.log(weights.sum())
    actual = crf.forward_backward(
        np.concatenate(chains), lengths_to_offsets(list(map(len, chains))), coupling
    )
    assert [*actual.tokens, actual.pairs, actual.log_partition] == pytest.approx(
        [*token_marginals, expected_pairs, log_partition]
    )


def test_word_is_tagged_only_in_toxic_context(spark):
    rows = [
        ("what a glubwick head it is", [{"start": 7, "end": 20}]),
        ("what a fine head it is", None),
    ] * 40
    tagger = fit_on_spans(
        table(spark, rows, "text string, spans array<struct<start: long, end: long>>")
    )
    docs_df = table(
        spark, [(1, "é😀 Glubwick, head!"), (2, "head it is"), (3, "glubwick")]
    )
    assert column(docs_df.select(tagger.tag("text").spans.alias("spans")), "spans") == [
        [(3, 17)],
        [],
        [(0, 8)],
    ]


def test_classifies_unseen_texts_and_locates_toxic_spans(spark, tagger):
    docs_df = table(spark, [(n, generate_text(n)) for n in range(2000, 2200)])
    for doc_id, text, (score, spans) in docs_df.withColumn(
        "found", tagger.tag("text")
    ).collect():
        assert (score >= 0.7) == (doc_id % 5 == 0)
        assert " ".join(text[start:end] for start, end in spans).split() == [
            word for word in text.split() if word.lower() in INSULTS
        ]


def test_scores_edge_case_texts(spark, tagger):
    long_text = " ".join(generate_words(400_000, "long"))
    benign_context = " ".join(generate_words(150, "copied"))
    texts = [
        None,
        "",
        "?!",
        long_text,
        benign_context,
        f"{long_text} mudpuck",
        "a mudpuck",
        "a mudpuck",
    ]
    docs_df = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    scores = column(docs_df.select(tagger.tag("text").score.alias("score")), "score")
    assert (
        scores[:3] == [0, 0, 0]
        and max(scores[3:5]) < 0.3
        and min(scores[5:]) > 0.7
        and scores[6] == scores[7]
    )
    assert table(spark, []).select(tagger.tag("text")).collect() == []


def test_word_also_seen_in_clean_texts_scores_lower(spark):
    texts = [
        (n, generate_text(n) + f" {INSULTS[n % 4]}" * (n % 45 == 1)) for n in range(600)
    ]
    tagger = fit_on_labels(
        table(spark, texts),
        table(spark, [(n, int(n % 5 == 0)) for n in range(600)], LABELS_SCHEMA),
    )
    docs_df = table(spark, [(1, "a mudpuck on toast"), (2, "a mudpuck or a fuzzgulp")])
    one_insult, two_insults = column(
        docs_df.withColumn("found", tagger.tag("text")), "found"
    )
    # 14 clean texts have one insult and 120 toxic ones have two. Maximise the likelihood x**14 * (1 - x**2)**120.
    benign_prob = math.sqrt(14 / 254)
    assert (one_insult.score, two_insults.score) == pytest.approx(
        (1 - benign_prob, 1 - benign_prob**2), abs=0.03
    )
    assert one_insult.spans == [(2, 9)]


def test_tagger_save_load_round_trip(spark, tagger, out):
    tagger.save(out.document("tagger"))
    reloaded = ToxicityTagger.load(out.document("tagger"))
    expected, actual = (
        table(spark, [(1, generate_text(5))])
        .select(tagger.tag("text"), reloaded.tag("text"))
        .first()
    )
    assert expected == actual


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]],
    ids=["none", "all clean", "all toxic"],
)
def test_scores_are_zero_when_training_lacks_a_class(spark, labels):
    docs_df = table(spark, [(1, "mudpuck"), (2, None)])
    assert (
        docs_df.agg(
            F.max(
                fit_on_labels(docs_df, table(spark, labels, LABELS_SCHEMA))
                .tag("text")
                .score
            )
        ).first()[0]
        == 0
    )


def test_job_is_accurate_on_holdout_without_label_leakage(spark, medium_data, data):
    labels_df = jobs.read_input(spark, medium_data, "labels")
    scored_df = jobs.score_toxicity(spark, medium_data)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_df.collect()
    )
    holdout_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    actual, scores, predicted = zip(
        *holdout_df.select("toxic", "score", "predicted").collect()
    )
    assert (
        pairwise_auc(actual, scores) > 0.85
        and np.mean(np.equal(actual, predicted)) > 0.93
    )

    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(f"{data}/labels.parquet")
    docs_df = jobs.read_input(spark, medium_data).select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{data}/documents.parquet")
    assert collect_multiset(
        jobs.score_toxicity(spark, data), "doc_id", "score"
    ) == collect_multiset(scored_df, "doc_id", "score")
