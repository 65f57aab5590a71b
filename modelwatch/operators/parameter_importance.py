"""Hyperparameter importance, estimated with one random forest regressor per study.

MLlib would fit the studies sequentially. Here the trees of all studies are trained together, level by level:
trials are aggregated into a histogram by study, node, parameter and bin, which gives each node's best split.
Every tree samples from its entire study, regardless of size.

The histograms of a small study are far larger than its trial data. Trials are therefore packed into blocks of
bounded size, and only multi-block studies shuffle histograms; the rest emit only their top candidate splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate as running_sums

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.config import SEED
from modelwatch.functions.columns import total
from modelwatch.functions.numbers import parse_number
from modelwatch.operators.experiments import is_complete, trial_settings
from modelwatch.operators.joins import join_lookup
from modelwatch.operators.ordering import add_running_aggregates, top_rows
from modelwatch.runtime import (
    Materializer,
    checkpoint,
    materialize,
    scratch_tables,
    get_shuffle_partitions,
)

ColumnOrArray = Column | np.ndarray

_NUM_TREES = 16
_MAX_DEPTH = 5
_NUM_BINS = 32
_BLOCK_TRIALS = 8192
_MIN_GAIN = 1e-12
_TIE_BREAK_NOISE = 1e-9
_HISTOGRAM_KEY_SCHEMA = "study_name string, node int, param string, bin bigint"
_SUM_COLUMNS = ("size", "total")
_POISSON_CDF = list(
    running_sums(math.exp(-1) / math.factorial(count) for count in range(8))
)


def compute_parameter_importances(trials: DataFrame, seed: int = SEED) -> DataFrame:
    """Compute ``importance`` and ``param_rank`` for parameters present in every completed trial of a study.

    Studies with a constant score are excluded. If no split has any gain, all parameters get equal importance.
    """
    with scratch_tables(trials.sparkSession) as materializer:
        blocks = checkpoint(_pack_trial_blocks(_binned(trials, materializer), seed))
        splits: list[DataFrame] = []
        for _ in range(_MAX_DEPTH):
            splits.append(
                materializer(_find_best_splits(_with_splits(blocks, splits), seed))
            )

        gains = [
            blocks.selectExpr("study_name", "explode(params) as param", "0D as gain")
        ]
        gains += [level.select("study_name", "param", "gain") for level in splits]
        param_gains = (
            reduce(DataFrame.union, gains)
            .groupBy("study_name", "param")
            .agg(F.sum("gain").alias("gain"))
        )
        study_window = Window.partitionBy("study_name")
        importance = F.coalesce(
            F.try_divide("gain", F.sum("gain").over(study_window)),
            1 / F.count("*").over(study_window),
        )
        rank = F.row_number().over(study_window.orderBy(F.desc("importance"), "param"))
        importance_df = param_gains.select(
            "study_name", "param", importance.alias("importance")
        )
        return materialize(importance_df.withColumn("param_rank", rank))


def _binned(trials: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each trial's ``bins`` by parameter and its ``score``, normalized so a study's squared errors sum to 1.

    Parameter values sort as numbers, then other strings, then null. Low-cardinality parameters get one bin per
    value; the rest get roughly equal-frequency bins. The ``trials`` column is the study's completed trial count.
    """
    completed_df = trials.filter(is_complete())
    agg_exprs = (
        "count(*) as trials",
        "avg(score) as mean",
        "sqrt(var_pop(score) * count(*)) as scale",
    )
    study_stats = completed_df.groupBy("study_name").agg(
        *map(F.expr, agg_exprs), F.expr("min(score) < max(score) as varies")
    )
    join_key = F.struct("study_name", "param", "setting").alias("cell")
    trial_params = completed_df.select(
        "study_name",
        "trial_id",
        "score",
        F.explode(trial_settings()).alias("param", "setting"),
    )
    trial_params = materializer(trial_params)
    setting_counts = add_running_aggregates(
        trial_params.groupBy("study_name", "param", "setting").count(),
        ["study_name", "param"],
        [parse_number("setting").asc_nulls_last(), F.asc_nulls_last("setting")],
        sum_before={"below": "count", "place": F.lit(1)},
        totals={"named": "count", "kinds": F.lit(1)},
    )
    bin_index = F.expr(
        f"if(kinds <= {_NUM_BINS}, place, floor((below + count / 2) * {_NUM_BINS} / named)) as bin"
    )
    bins = join_lookup(
        setting_counts, study_stats.filter("varies"), "study_name", "inner"
    ).filter("named = trials")
    return (
        join_lookup(
            trial_params.select("*", join_key),
            bins.select(join_key, bin_index, "trials", "mean", "scale"),
            "cell",
            "inner",
        )
        .groupBy(
            "study_name",
            "trials",
            "trial_id",
            F.expr("try_divide(score - mean, scale)").alias("score"),
        )
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("param", "bin")))
            ).alias("bins")
        )
    )


def _hash_to_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic uniform value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2**53


def _bootstrap_weights(seed: int) -> Column:
    """Return the trial's Poisson bootstrap weights, one per tree."""
    uniform_samples = F.array(
        *(
            _hash_to_uniform(seed, "trial_id", F.lit(root))
            for root in range(_NUM_TREES + 1, 2 * _NUM_TREES)
        )
    )
    weights = F.transform(
        uniform_samples,
        lambda sample: total(
            (sample > threshold).cast("int") for threshold in _POISSON_CDF
        ),
    )
    # The first tree uses every trial, so even a two-trial study is fully covered by at least one tree.
    return F.array_prepend(weights, 1)


def _pack_trial_blocks(binned_df: DataFrame, seed: int) -> DataFrame:
    """Pack trials into one row per study block, with ``params`` and per-trial ``scores``, ``bins`` and ``weights``."""
    block = F.pmod(
        F.xxhash64("trial_id"), F.ceil(F.col("trials") / _BLOCK_TRIALS)
    ).alias("block")
    is_whole_study = (F.col("trials") <= _BLOCK_TRIALS).alias("whole_study")
    params = F.map_keys("bins").alias("params")
    bins, weights = (
        values.cast("array<tinyint>")
        for values in (F.map_values("bins"), _bootstrap_weights(seed))
    )
    trial = F.struct("score", bins.alias("bins"), weights.alias("weights")).alias(
        "trial"
    )
    return (
        binned_df.select("study_name", block, is_whole_study, params, trial)
        .repartition(get_shuffle_partitions(binned_df), "study_name", "block")
        .groupBy("study_name", "block", "whole_study")
        .agg(F.first("params").alias("params"), F.collect_list("trial").alias("held"))
        .selectExpr(
            "study_name",
            "whole_study",
            "params",
            "held.score as scores",
            "flatten(held.bins) as bins",
            "flatten(held.weights) as weights",
        )
    )


def _with_splits(blocks: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add each study's ``splits`` from the levels trained so far, and the current tree ``depth``."""
    blocks = blocks.withColumn("depth", F.lit(len(levels)))
    if not levels:
        return blocks.withColumn(
            "splits",
            F.array().cast("array<struct<node: int, param: string, bin: bigint>>"),
        )
    splits = F.collect_list(F.struct("node", "param", "bin")).alias("splits")
    return join_lookup(
        blocks,
        reduce(DataFrame.union, levels).groupBy("study_name").agg(splits),
        "study_name",
        "inner",
    )


def _find_best_splits(blocks: DataFrame, seed: int) -> DataFrame:
    """Find the best split per study and ``node``: ``param``, last left ``bin`` and squared error reduction ``gain``."""
    histogram = (
        blocks.filter("not whole_study")
        .mapInArrow(
            _compute_partial_histograms,
            f"{_HISTOGRAM_KEY_SCHEMA}, size double, total double",
        )
        .groupBy("study_name", "node", "param", "bin")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
    )
    left_window = Window.partitionBy("study_name", "node", "param").orderBy("bin")
    node_window = left_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gain = F.try_divide(
        *_compute_gain_fraction(
            *(
                F.sum(name).over(window)
                for window in (left_window, node_window)
                for name in _SUM_COLUMNS
            )
        )
    )
    candidates = (
        blocks.filter("whole_study")
        .mapInArrow(_find_candidate_splits, f"{_HISTOGRAM_KEY_SCHEMA}, gain double")
        .unionByName(
            histogram.withColumn("gain", gain)
            .filter(F.col("gain") > _MIN_GAIN)
            .drop(*_SUM_COLUMNS)
        )
    )
    # Break ties with a small jitter so the choice does not depend on split order.
    jittered_gain = F.col("gain") * (
        1 + _TIE_BREAK_NOISE * _hash_to_uniform(seed, "node", "param", "bin")
    )
    return top_rows(candidates, ["study_name", "node"], [jittered_gain.desc()], 1)


def _compute_gain_fraction(
    size: ColumnOrArray,
    left_sum: ColumnOrArray,
    node_size: ColumnOrArray,
    node_sum: ColumnOrArray,
) -> tuple[ColumnOrArray, ColumnOrArray]:
    """Return the gain's numerator and denominator from the weight and score sums of the left child and its parent."""
    return (left_sum * node_size - node_sum * size) ** 2, size * (
        node_size - size
    ) * node_size


def _find_candidate_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For single-block studies, yield each node's best split and any that could outrank it after jitter."""
    for batch in batches:
        candidates = []
        for block in batch.to_struct_array():
            sizes, totals = _build_histograms(block)
            left_size = sizes.cumsum(axis=2)
            left_sum = totals.cumsum(axis=2)
            numerator, denominator = _compute_gain_fraction(
                left_size, left_sum, left_size[..., -1:], left_sum[..., -1:]
            )
            gain = np.divide(
                numerator,
                denominator,
                out=np.zeros(numerator.shape),
                where=(sizes > 0) & (denominator > 0),
            )
            is_candidate = gain * (1 + 2 * _TIE_BREAK_NOISE) >= gain.max(
                axis=(0, 2), keepdims=True
            )
            candidates.append(
                _cells_to_record_batch(
                    block, is_candidate & (gain > _MIN_GAIN), gain=gain
                )
            )
        yield from pa.Table.from_batches(candidates).combine_chunks().to_batches()


def _compute_partial_histograms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial histograms, to be summed per study."""
    for batch in batches:
        for block in batch.to_struct_array():
            sizes, totals = _build_histograms(block)
            yield _cells_to_record_batch(block, sizes > 0, size=sizes, total=totals)


def _build_histograms(block: pa.StructScalar) -> list[np.ndarray]:
    """Sum the block's weights and weighted scores by parameter, deepest-level node and bin.

    Root IDs start at ``_NUM_TREES``, and node n has children 2n and 2n + 1. A trial is dropped from any tree in
    which its node was not split.
    """
    scores, bins, weights = (
        block[name].values.to_numpy(False) for name in ("scores", "bins", "weights")
    )
    bins = bins.reshape(len(scores), -1)
    weights = weights.reshape(len(scores), _NUM_TREES)
    depth = block["depth"].as_py()
    splits = block["splits"].values
    level_width = _NUM_TREES << depth
    split_param, split_bin = np.full((2, level_width), -1)
    split_nodes = splits.field("node").to_numpy()
    split_param[split_nodes] = pc.index_in(
        splits.field("param"), block["params"].values
    ).to_numpy()
    split_bin[split_nodes] = splits.field("bin").to_numpy()

    trial, tree = weights.nonzero()
    node, weight = tree + _NUM_TREES, weights[trial, tree].astype(float)
    for _ in range(depth):
        has_split = split_param[node] >= 0
        trial, node, weight = trial[has_split], node[has_split], weight[has_split]
        node = 2 * node + (bins[trial, split_param[node]] > split_bin[node])
    cell_indices = (node - level_width) * _NUM_BINS + bins.T[:, trial]
    return [
        np.stack(
            [
                np.bincount(indices, values, level_width * _NUM_BINS)
                for indices in cell_indices
            ]
        ).reshape(-1, level_width, _NUM_BINS)
        for values in (weight, weight * scores[trial])
    ]


def _cells_to_record_batch(
    block: pa.StructScalar, mask: np.ndarray, **stats: np.ndarray
) -> pa.RecordBatch:
    """Convert the histogram cells selected by ``mask`` to a record batch with one row per cell."""
    param_index, node_index, bin_index = indices = mask.nonzero()
    keys = {
        "study_name": pa.repeat(block["study_name"], len(node_index)),
        "node": (node_index + mask.shape[1]).astype(np.int32),
        "param": block["params"].values.take(param_index),
        "bin": bin_index,
    }
    return pa.RecordBatch.from_pydict(
        keys | {name: values[indices].astype(float) for name, values in stats.items()}
    )
