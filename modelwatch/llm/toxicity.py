"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals.

Tokens are lowercased runs of letters and digits. Token features are the word, its prefixes and its suffix, so
inflected forms share weights. The tagger trains on span-annotated texts. When only document-level labels are
available, ``label_spans`` first derives weak span labels from them.

Training uses bounded samples. Scoring processes every token of every text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.functions.columns import quoted
from modelwatch.llm import crf
from modelwatch.llm.texts import (
    TokenizedTexts,
    is_char_start,
    lengths_to_offsets,
    apply_in_slices,
    distinct_per_segment,
    flatten_bytes,
    hash_values,
    to_list_array,
    segment_ids,
    segment_positions,
    slice_by_bytes,
    split_words,
    sanitize_text,
)
from modelwatch.runtime import Materializer, scratch_tables
from modelwatch.storage.files import VersionedDocument

REJECTION_THRESHOLD = 0.7

_AFFIXES = ((0, 3), (0, 4), (0, 5), (0, 6), (-3, None))
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_NOISE = 0.1
_NEGLIGIBLE_WEIGHT = 0.01
_WINDOW_TOKENS = 16
_EASY_WINDOW_WEIGHT = 0.01
_STRENGTH_GRID = [step / 20 for step in range(1, 21)]
_LABEL_ERROR_RATE = 0.01


@dataclass(frozen=True)
class TrainingSettings:
    """Sample size limits and hyperparameters for training.

    At most ``documents`` labelled ids are read. Each of the ``rounds`` adds up to ``windows`` 16-token windows to
    the training set using hard example mining. At most ``cues`` features are used to weakly label tokens.
    """

    documents: int = 30_000
    rounds: int = 2
    windows: int = 15_000
    cues: int = 50_000
    cue_purity: float = 0.8
    cue_share: float = 0.01
    penalty: float = 0.3
    iterations: int = 60


@dataclass(frozen=True)
class ToxicityTagger:
    """CRF tagger with weights keyed by sorted feature hash. An untrained tagger flags nothing as toxic.

    ``strength`` is the probability that a single toxic token makes the whole text toxic.
    """

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: float = -30.0
    coupling: float = 0.0
    strength: float = 1.0

    def tag(self, text: Column | str) -> Column:
        """Return a struct column with the text's toxicity ``score`` (0 to 1) and its toxic ``spans``.

        A span (``start`` and exclusive ``end``, in code points) is a run of tokens with marginals above 0.5.
        The score is a noisy-OR over the tokens. Marginals below 0.1 contribute only through their maximum, so
        noise in a long clean text does not accumulate into a high score.

        Null, empty and tokenless texts score 0. Each text is scored independently and in full, so duplicate
        rows get the same result regardless of other columns.
        """
        return apply_in_slices(
            self._tag_batch,
            sanitize_text(text),
            f"struct<score: double, spans: {_SPANS_TYPE}>",
        )

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        features = _hash_features(tokens.vocabulary)
        weight_idx = (
            pc.index_in(features.ravel(), pa.array(self.keys)).fill_null(-1).to_numpy()
        )
        scores = (
            np.append(self.weights, 0)[weight_idx].reshape(features.shape).sum(axis=1)
            + self.bias
        )
        return crf.forward_backward(
            scores[tokens.codes], tokens.bounds, self.coupling
        ).tokens

    def save(self, document: VersionedDocument) -> None:
        document.write(
            {**vars(self), "keys": self.keys.tolist(), "weights": self.weights.tolist()}
        )

    @classmethod
    def load(cls, document: VersionedDocument) -> ToxicityTagger:
        state = document.read()
        return cls(
            **state
            | {
                "keys": np.array(state["keys"], np.int64),
                "weights": np.array(state["weights"]),
            }
        )

    def _tag_batch(self, texts: pa.Array) -> pa.Array:
        tokens = split_words(texts, with_punctuation=False)
        probs = self.marginals(tokens)
        scores = _text_scores(probs, tokens.bounds, [self.strength]).ravel()
        return pa.StructArray.from_arrays(
            [scores, _tags_to_spans(texts, tokens, probs > 0.5)], ["score", "spans"]
        )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    training: TrainingSettings = TrainingSettings(),
) -> ToxicityTagger:
    """Fit a tagger on a hash-based sample of the documents labelled 0 or 1.

    Null ids, other label values and ids with conflicting labels are skipped. Texts are deduplicated per label.
    """
    label = F.col(quoted(label_column)).cast("int")
    valid_labels = labels.select(
        F.col(quoted(id_column)).alias("id"), label.alias("toxic")
    ).filter("toxic IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("toxic").alias("toxic"))
        .filter("toxic IN (0, 1)")
    )
    sampled_ids = consistent_labels.orderBy(F.xxhash64("id")).limit(training.documents)
    texts = docs.select(
        F.col(quoted(id_column)).alias("id"),
        sanitize_text(quoted(text_column)).alias("text"),
    )
    with scratch_tables(docs.sparkSession) as store:
        sample = store(
            texts.join(F.broadcast(sampled_ids), "id")
            .selectExpr("text", "toxic = 1 AS toxic")
            .distinct()
        )
        return _calibrate_tagger(
            fit_on_spans(label_spans(sample, store, training), training), sample
        )


def fit_on_spans(
    examples: DataFrame, training: TrainingSettings = TrainingSettings()
) -> ToxicityTagger:
    """Fit a tagger on rows of ``text`` and toxic ``spans``. A token is toxic if it starts inside a span.

    Returns an untrained tagger, which flags nothing, if there are no toxic tokens.
    """
    tagger, windows = ToxicityTagger(), []
    for round_idx in range(training.rounds):
        windows.append(
            _sample_windows(examples, tagger, training.windows, seed=round_idx)
        )
        table = pa.concat_tables(windows)
        tags = pc.list_flatten(table["tags"]).to_numpy()
        if not tags.any():
            continue
        words = pc.list_flatten(table["words"]).combine_chunks().dictionary_encode()
        keys, features = np.unique(
            _hash_features(words.dictionary), return_inverse=True
        )
        offsets = lengths_to_offsets(pc.list_value_length(table["tags"]).to_numpy())
        fitted = crf.fit(
            features,
            words.indices.to_numpy(),
            tags,
            offsets,
            training.penalty,
            training.iterations,
        )
        keep_mask = np.abs(fitted.features) >= _NEGLIGIBLE_WEIGHT
        tagger = ToxicityTagger(
            keys[keep_mask], fitted.features[keep_mask], fitted.bias, fitted.coupling
        )
    return tagger


def label_spans(
    docs: DataFrame,
    store: Materializer,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Derive weak ``spans`` from ``text`` and a boolean ``toxic`` by tagging tokens with a cue in toxic texts."""
    cues = _find_cues(docs, store, training)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts, with_punctuation=False)
        is_cue = pc.is_in(_hash_features(tokens.vocabulary).ravel(), cues).to_numpy(
            zero_copy_only=False
        )
        return _tags_to_spans(
            texts,
            tokens,
            is_cue.reshape(-1, len(_AFFIXES) + 1).any(axis=1)[tokens.codes],
        )

    toxic_docs = store(
        docs.filter("toxic").select(
            "text",
            apply_in_slices(find_cue_spans, F.col("text"), _SPANS_TYPE).alias("spans"),
        )
    )
    return toxic_docs.unionByName(
        docs.filter("NOT toxic").select("text"), allowMissingColumns=True
    )


def _find_cues(
    docs: DataFrame, store: Materializer, training: TrainingSettings
) -> pa.Array:
    """Return the features that occur almost exclusively in toxic texts, excluding spurious associations.

    Significance filter: among all features of the same frequency, fewer than one is expected to be this skewed
    by chance. Co-occurrence filter: each toxic text's label is attributed to its features in proportion to their
    log-likelihood ratio (``evidence``). Rare words in a text with many near-duplicates have high ratios, but
    there are so many of them that none reaches the minimum share.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts, with_punctuation=False)
        codes, offsets = distinct_per_segment(tokens.codes, tokens.bounds)
        encoded = pa.array(
            _hash_features(tokens.vocabulary).ravel()
        ).dictionary_encode()
        feature_ids = encoded.indices.to_numpy().reshape(-1, len(_AFFIXES) + 1)
        feature_ids, offsets = distinct_per_segment(
            feature_ids[codes].ravel(), offsets * feature_ids.shape[1]
        )
        return to_list_array(encoded.dictionary.take(feature_ids), offsets)

    feature_key = F.explode_outer(
        apply_in_slices(extract_features, F.col("text"), "array<long>")
    ).alias("key")
    counts = (
        docs.select("toxic", feature_key)
        .groupBy("key")
        .agg(F.count("key").alias("n"), F.count_if("toxic"))
    )
    counts = store(counts.filter("n > 1").toDF("key", "n", "hits"))
    doc_count, toxic_count = docs.agg(F.count("*"), F.count_if("toxic")).first()
    if toxic_count in (0, doc_count):
        return pa.array([], pa.int64())

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("n") / expected_rate)
        ).otherwise(0)

    prior = toxic_count / doc_count
    features_per_frequency = F.broadcast(
        counts.groupBy("n").agg(F.count("*").alias("peers"))
    )
    candidates = (
        counts.filter(
            F.col("hits") >= F.col("n") * (prior + training.cue_purity * (1 - prior))
        )
        .withColumn(
            "evidence",
            llr_term(F.col("hits"), prior)
            + llr_term(F.col("n") - F.col("hits"), 1 - prior),
        )
        .join(features_per_frequency, "n")
        .filter("evidence > ln(peers)")
        .orderBy(F.desc("evidence"), "key")
        .limit(training.cues)
    )
    toxic_features = docs.filter("toxic").select(
        F.xxhash64("text").alias("text"), feature_key
    )
    share = F.col("evidence") / F.sum("evidence").over(Window.partitionBy("text"))
    attributions = toxic_features.join(F.broadcast(candidates), "key").withColumn(
        "share", share
    )
    cues = (
        attributions.groupBy("key")
        .agg(F.avg("share").alias("share"))
        .filter(F.col("share") >= training.cue_share)
    )
    return cues.toArrow()["key"].combine_chunks()


def _calibrate_tagger(tagger: ToxicityTagger, docs: DataFrame) -> ToxicityTagger:
    """Return the tagger with the maximum-likelihood ``strength``, found by grid search.

    The more often clean texts contain a suspect token, the lower the strength and the less one token contributes.
    """

    def score_strength_grid(texts: pa.Array) -> pa.Array:
        tokens = split_words(texts, with_punctuation=False)
        probs = tagger.marginals(tokens)
        scores = _text_scores(probs * (probs >= _NOISE), tokens.bounds, _STRENGTH_GRID)
        return to_list_array(
            scores.ravel(), np.arange(len(texts) + 1) * len(_STRENGTH_GRID)
        )

    scores = apply_in_slices(score_strength_grid, F.col("text"), "array<double>")
    trials = docs.select(
        "toxic", F.posexplode(scores).alias("choice", "score")
    ).groupBy("choice")
    log_likelihood = F.round(
        F.sum(F.log(F.expr("if(toxic, score, 1 - score)") + _LABEL_ERROR_RATE)), 3
    )
    best = (
        trials.agg(log_likelihood.alias("likelihood"))
        .orderBy(F.desc("likelihood"), F.desc("choice"))
        .first()
    )
    return replace(tagger, strength=_STRENGTH_GRID[best.choice]) if best else tagger


def _text_scores(
    probs: np.ndarray, offsets: np.ndarray, strengths: Sequence[float]
) -> np.ndarray:
    """Aggregate token marginals into a score matrix with one row per text and one column per strength."""
    text_ids = segment_ids(offsets)
    above_noise = probs >= _NOISE
    max_probs = np.zeros(len(offsets) - 1)
    clean_probs = np.ones((len(offsets) - 1, len(strengths)))
    np.maximum.at(max_probs, text_ids, probs)
    np.multiply.at(
        clean_probs, text_ids[above_noise], 1 - np.outer(probs[above_noise], strengths)
    )
    # Round because floating-point error depends on a text's position in its batch.
    return np.maximum(np.outer(max_probs, strengths), 1 - clean_probs).round(9)


def _sample_windows(
    examples: DataFrame, tagger: ToxicityTagger, sample_size: int, seed: int
) -> pa.Table:
    """Sample windows of ``words`` and ``tags`` without replacement, weighted by the tagger's prediction error."""

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            tokens = split_words(chunk["text"], with_punctuation=False)
            tags = _spans_to_tags(chunk["text"], tokens, chunk["spans"])
            offsets = np.append(
                np.flatnonzero(segment_positions(tokens.bounds) % _WINDOW_TOKENS == 0),
                len(tags),
            )
            errors = np.maximum.reduceat(
                np.abs(tagger.marginals(tokens) - tags), offsets[:-1]
            )
            words = tokens.vocabulary.cast(pa.string()).take(tokens.codes)
            yield pa.record_batch(
                {
                    "words": to_list_array(words, offsets),
                    "tags": to_list_array(tags, offsets),
                    "error": errors,
                }
            )

    labelled = examples.select(
        sanitize_text("text").alias("text"), F.col("spans").cast(_SPANS_TYPE)
    )
    windows = labelled.mapInArrow(
        split_into_windows, "words array<string>, tags array<boolean>, error double"
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "words", "tags"), 11) + 1
    ) / 2**53
    sampling_key = -F.log(uniform) / (F.round("error", 3) + _EASY_WINDOW_WEIGHT)
    return (
        windows.select("words", "tags", sampling_key.alias("time"))
        .orderBy("time")
        .limit(sample_size)
        .toArrow()
    )


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of 64-bit feature hashes per word."""
    forms = [
        vocabulary,
        *(pc.utf8_slice_codeunits(vocabulary, *bounds) for bounds in _AFFIXES),
    ]
    return np.column_stack(
        [
            hash_values(form).astype(np.int64) + form_idx
            for form_idx, form in enumerate(forms)
        ]
    )


def _to_code_point_offsets(
    texts: pa.Array, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert the text boundaries and the given offsets into the flattened bytes to code point offsets."""
    data, text_offsets = flatten_bytes(texts)
    continuation_idx = np.flatnonzero(~is_char_start(data))
    return [
        offsets - np.searchsorted(continuation_idx, offsets)
        for offsets in (text_offsets, *byte_offsets)
    ]


def _tags_to_spans(
    texts: pa.Array, tokens: TokenizedTexts, tags: np.ndarray
) -> pa.Array:
    """Merge consecutive tagged tokens into a list of spans per text."""
    tagged_idx = np.flatnonzero(tags)
    text_ids = np.searchsorted(tokens.bounds, tagged_idx, side="right") - 1
    is_start = np.diff(tagged_idx + text_ids, prepend=-2) > 1
    is_end = np.diff(tagged_idx + text_ids, append=2**62) > 1
    offsets, starts, ends = _to_code_point_offsets(
        texts, tokens.starts[tagged_idx[is_start]], tokens.ends[tagged_idx[is_end]]
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_ids[is_start]], ends - offsets[text_ids[is_start]]],
        ["start", "end"],
    )
    return to_list_array(
        spans, np.searchsorted(text_ids[is_start], np.arange(len(texts) + 1))
    )


def _spans_to_tags(
    texts: pa.Array, tokens: TokenizedTexts, spans: pa.Array
) -> np.ndarray:
    """Return a boolean mask of the tokens that start inside one of their text's spans."""
    offsets, token_starts = _to_code_point_offsets(texts, tokens.starts)
    text_ids = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()

    def count_preceding(boundary: str) -> np.ndarray:
        positions = np.clip(
            flat_spans.field(boundary).fill_null(0).to_numpy() + offsets[text_ids],
            offsets[text_ids],
            offsets[text_ids + 1],
        )
        return np.searchsorted(np.sort(positions), token_starts, side="right")

    return count_preceding("start") > count_preceding("end")
