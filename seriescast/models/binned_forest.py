"""A distributed histogram-based random forest, trained with one Spark job per tree level.

Like MLlib, this follows Panda et al. ("PLANET", VLDB 2009). Each task aggregates its rows into histograms, a shuffle by
tree merges them, and only the best splits are collected to the driver. MLlib stores a bootstrap count per row and tree
and processes each pair individually. Here the counts are derived from a hash of the row key, and tasks are vectorized
over whole columns. The result is independent of row order and partitioning.

Only the smaller sibling's histogram is computed. The other is derived by subtracting it from the parent's, as in
LightGBM (Ke et al., 2017).

This module is shipped with the tasks, so only :func:`fit` may depend on the rest of the package.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.sources.parquet import materialized_briefly, measured_briefly

# A task holds its binned rows in memory (about 60 bytes each) and emits one set of histograms regardless of row count.
_ROWS_PER_TASK = 4_000_000
_ROWS_PER_BLOCK, _ROWS_PER_SUM = 200_000, 12_000
# Sample size for computing bin edges, as in MLlib. The trees are trained on all rows.
_ROWS_FOR_EDGES = 10_000
# Labels are quantized to multiples of a power of two, so sums below ``_EXACT_SUM`` are exact in any order.
_LABEL_STEP = 2.0**-16
_EXACT_SUM = _LABEL_STEP * 2**53
_MOST_TIMES = 10
# Maximum bin count for which the joint histogram of two features fits in the CPU cache.
_MOST_PAIRED_BINS = 128
_BINNED = "bins binary, key long, label double"
_HISTOGRAMS = "tree long, node long, cells binary, totals binary"
_CHOICES = f"{_HISTOGRAMS}, mean double, feature long, last_bin long, left double, right double, smaller long"


class _Tree(NamedTuple):
    """A regression tree where node n has children 2n and 2n + 1. A split is (feature, last bin of the left child)."""

    multiplier: np.uint64
    splits: dict[int, tuple[int, int]]
    means: dict[int, float]

    def times(self, keys: np.ndarray, poisson_table: np.ndarray) -> np.ndarray:
        """Return how many times each row occurs in the tree's bootstrap sample."""
        return poisson_table.take(((keys * self.multiplier) >> 48).view(np.int64))

    def ends(
        self, bins: np.ndarray, mask: np.ndarray, node: int = 1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route the rows in ``mask`` through the tree, yielding each leaf they reach with its row mask."""
        if node not in self.splits:
            yield node, mask
            return
        feature, last_bin = self.splits[node]
        left_mask = mask & (bins[feature] <= last_bin)
        for child, child_mask in enumerate((left_mask, mask ^ left_mask), 2 * node):
            if child_mask.any():
                yield from self.ends(bins, child_mask, child)


class BinnedForest(NamedTuple):
    """A fitted forest, consisting of per-feature bin edges and the trees."""

    edges: list[np.ndarray]
    trees: list[_Tree]

    def predict(self, inputs: Column) -> Column:
        """Return the mean prediction of the trees for a column of feature arrays."""

        def predict_batch(values: pa.Array) -> pa.Array:
            bins = _bin_features(values, self.edges)
            total = np.zeros(len(values))
            for tree in self.trees:
                for node, mask in tree.ends(bins, np.ones(len(values), bool)):
                    total[np.flatnonzero(mask)] += tree.means[node]
            return pa.array(total / len(self.trees))

        return F.arrow_udf(predict_batch, "double")(inputs)


def fit(
    examples: DataFrame,
    n_rows: int,
    *,
    trees: int,
    max_depth: int,
    seed: int,
    max_bins: int,
    feature_share: float,
    min_leaf_rows: int,
) -> BinnedForest:
    """Train a forest on all ``n_rows`` examples to predict ``label`` from the ``inputs`` feature array.

    ``key`` is a 64-bit hash that identifies each example. The binned rows are scanned once per tree level. A tree with
    an empty bootstrap sample predicts 0.
    """
    label = F.rint(F.col("label") / _LABEL_STEP) * _LABEL_STEP
    examples = examples.select("inputs", "key", label.alias("label"))
    sample = _to_feature_matrix(
        examples.orderBy("key")
        .limit(max(_ROWS_FOR_EDGES, max_bins**2))
        .toArrow()["inputs"]
    )
    rng = np.random.default_rng(seed % 2**64)
    estimators = [
        _Tree(multiplier, {}, {1: 0.0})
        for multiplier in rng.integers(2**64, size=trees, dtype=np.uint64) | 1
    ]
    forest = BinnedForest(
        [_compute_bin_edges(values, max_bins) for values in sample], estimators
    )

    cores = examples.sparkSession.sparkContext.defaultParallelism
    n_candidates = math.ceil(feature_share * len(sample))
    shape = (len(sample), max_bins)
    frontier = agg_nodes = {tree: [1] for tree in range(trees)}
    with ExitStack() as stack:
        binned = examples.mapInArrow(partial(_bin_rows, edges=forest.edges), _BINNED)
        binned, label_stats = stack.enter_context(
            measured_briefly(binned, F.sum(F.abs("label")).alias("size"))
        )
        binned = binned.coalesce(cores * math.ceil(n_rows / (cores * _ROWS_PER_TASK)))
        can_subtract, parent_hists = (
            label_stats["size"] * _MOST_TIMES < _EXACT_SUM,
            None,
        )
        for levels_left in reversed(range(max(1, max_depth))):
            candidates = {
                tree: {
                    node: rng.permutation(len(sample))[:n_candidates].tolist()
                    for node in sorted(nodes)
                }
                for tree, nodes in sorted(frontier.items())
            }
            hists = binned.mapInArrow(
                partial(
                    _compute_histograms, forest=forest, nodes=agg_nodes, shape=shape
                ),
                _HISTOGRAMS,
            )
            hists, keep = (
                hists if parent_hists is None else hists.union(parent_hists)
            ), can_subtract and levels_left > 0
            find_splits = partial(
                _find_best_splits,
                candidates=candidates,
                shape=shape,
                min_leaf_rows=min_leaf_rows,
                keep=keep,
            )
            splits = (
                hists.repartition(cores, "tree")
                .sortWithinPartitions("tree")
                .mapInArrow(find_splits, _CHOICES)
            )
            if keep:
                splits = stack.enter_context(materialized_briefly(splits))
                parent_hists = splits.select(hists.columns)
            frontier, agg_nodes = {}, {}
            for (
                tree,
                node,
                mean,
                feature,
                last_bin,
                left,
                right,
                smaller,
            ) in splits.drop("cells", "totals").collect():
                estimators[tree].means[node] = mean
                if feature >= 0 and max_depth:
                    children = [2 * node, 2 * node + 1]
                    estimators[tree].splits[node] = feature, last_bin
                    estimators[tree].means.update(zip(children, (left, right)))
                    frontier.setdefault(tree, []).extend(children)
                    agg_nodes.setdefault(tree, []).extend(
                        [smaller] if can_subtract else children
                    )
            if not frontier:
                break
    return forest


def _to_feature_matrix(inputs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert feature arrays to a matrix of shape ``(n_features, n_rows)``."""
    inputs = inputs.combine_chunks() if isinstance(inputs, pa.ChunkedArray) else inputs
    return inputs.flatten().to_numpy().reshape(len(inputs), -1).T


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile bin edges midway between distinct values, with one bin per value if ``max_bins`` allows."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_indices = counts.cumsum().searchsorted(
        np.arange(1, max_bins) / max_bins * len(values)
    )
    return np.unique(midpoints.take(quantile_indices, mode="clip"))


def _bin_dtype(edges: list[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _bin_features(inputs: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            cuts.searchsorted(values)
            for cuts, values in zip(edges, _to_feature_matrix(inputs))
        ],
        _bin_dtype(edges),
    )


def _bin_rows(
    batches: Iterator[pa.RecordBatch], edges: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Replace each example's ``inputs`` with its bin indices, packed as bytes."""
    for batch in batches:
        bins = _bin_features(batch["inputs"], edges).T
        packed = pa.Array.from_buffers(
            pa.binary(bins[0].nbytes), len(bins), [None, pa.py_buffer(bins.tobytes())]
        )
        yield pa.record_batch(
            {
                "bins": packed.cast(pa.binary()),
                "key": batch["key"],
                "label": batch["label"],
            }
        )


def _iter_numpy_blocks(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[list[np.ndarray]]:
    """Yield blocks of bin indices, keys and per-row statistics.

    The statistics are encoded as ``1 + 1j * label``, so a single sum gives both the row count and the label sum.
    """
    pending, n_rows = [], 0
    for batch in batches:
        packed = batch["bins"].cast(pa.binary(len(batch["bins"][0].as_py())))
        width = packed.type.byte_width
        bins = np.frombuffer(
            packed.buffers()[1].slice(packed.offset * width, len(batch) * width), kind
        )
        keys = batch["key"].to_numpy().astype(np.uint64)
        stats = 1 + 1j * batch["label"].to_numpy()
        pending.append((bins.reshape(len(batch), -1).T.copy(), keys, stats))
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_BLOCK:
            yield [np.hstack(column) for column in zip(*pending)]
            pending, n_rows = [], 0
    if pending:
        yield [np.hstack(column) for column in zip(*pending)]


def _compute_histograms(
    batches: Iterator[pa.RecordBatch],
    forest: BinnedForest,
    nodes: dict[int, list[int]],
    shape: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's row counts and label sums by feature and bin for each tree's ``nodes``.

    Features are aggregated in pairs to halve the additions: both histograms are marginals of the pair's joint one.
    """
    n_features, max_bins = shape
    n_pairs = n_features // 2 if max_bins <= _MOST_PAIRED_BINS else 0
    joint_hists = np.empty(
        (n_features - n_pairs, max_bins if n_pairs else 1, max_bins), complex
    )
    blocks = []
    for bins, keys, stats in _iter_numpy_blocks(batches, _bin_dtype(forest.edges)):
        cells = bins[: len(joint_hists)].astype(np.min_scalar_type(joint_hists[0].size))
        cells[:n_pairs] += bins[len(joint_hists) :].astype(cells.dtype) * max_bins
        blocks.append((bins, keys, stats, cells.T.copy()))
    poisson_cdf = np.cumsum(
        [1 / (math.e * math.factorial(k)) for k in range(_MOST_TIMES)]
    )
    poisson_table = poisson_cdf.searchsorted(
        (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    for tree_id, target_nodes in nodes.items():
        tree, blocks_by_node = forest.trees[tree_id], {}
        for bins, keys, stats, cells in blocks:
            weights = tree.times(keys, poisson_table)
            for node, mask in tree.ends(bins, weights > 0):
                if node in target_nodes:
                    blocks_by_node.setdefault(node, []).append(
                        (np.flatnonzero(mask), weights, stats, cells)
                    )
        totals = np.empty((len(blocks_by_node), *shape), complex)
        for node_hist, node_blocks in zip(totals, blocks_by_node.values()):
            joint_hists.fill(0)
            for rows, weights, stats, cells in node_blocks:
                for chunk in np.array_split(rows, 1 + len(rows) // _ROWS_PER_SUM):
                    weighted_stats = stats.take(chunk, mode="clip") * weights.take(
                        chunk, mode="clip"
                    )
                    for joint_hist, cell_indices in zip(
                        joint_hists, cells.take(chunk, axis=0, mode="clip").T
                    ):
                        np.add.at(
                            joint_hist.ravel(),
                            cell_indices.astype(np.intp),
                            weighted_stats,
                        )
            node_hist[: len(joint_hists)] = joint_hists.sum(axis=1)
            node_hist[len(joint_hists) :] = joint_hists[:n_pairs].sum(axis=2)
        if blocks_by_node:
            yield pa.record_batch(
                _histogram_rows(tree_id, list(blocks_by_node), totals)
            )


def _histogram_rows(tree: int, nodes: list[int], totals: np.ndarray) -> dict[str, list]:
    """Serialize histograms into columns with one sparse row per node, omitting empty cells."""
    cells = [np.flatnonzero(hist.real > 0).astype(np.uint32) for hist in totals]
    return {
        "tree": [tree] * len(nodes),
        "node": nodes,
        "cells": [indices.tobytes() for indices in cells],
        "totals": [
            hist.take(indices).tobytes() for hist, indices in zip(totals, cells)
        ],
    }


def _find_best_splits(
    batches: Iterator[pa.RecordBatch],
    candidates: dict,
    shape: tuple[int, int],
    min_leaf_rows: int,
    keep: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each node's mean, the split that most reduces squared error, and the child with fewer rows.

    Histograms must be sorted by tree. The feature is -1 if no split reduces the error. With ``keep``, the output also
    includes each node's full histogram, which the next level uses for histogram subtraction.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["tree"].to_pylist(), *batch.columns[1:])
    )
    for tree_id, tree_rows in groupby(rows, itemgetter(0)):
        sums, node_features = defaultdict(
            partial(np.zeros, shape, complex)
        ), candidates.get(tree_id)
        if not node_features:
            continue
        for _, node, cells, hist in tree_rows:
            sums[node.as_py()].ravel()[
                np.frombuffer(cells.as_py(), np.uint32)
            ] += np.frombuffer(hist.as_py(), complex)
        hists = np.array(
            [
                sums[node] if node in sums else sums[node // 2] - sums[node ^ 1]
                for node in node_features
            ]
        )
        nodes = np.arange(len(node_features))
        features = np.array(list(node_features.values()))
        totals = hists[nodes[:, None], features]
        left, parent = totals.cumsum(axis=2).reshape(len(totals), -1), totals[:, 0].sum(
            axis=1
        )
        right = parent[:, None] - left
        mean, left_mean, right_mean = (
            stats.imag / np.maximum(stats.real, 1) for stats in (parent, left, right)
        )
        gain = left.real * right.real * (left_mean - right_mean) ** 2
        gain[np.minimum(left.real, right.real) < min_leaf_rows] = 0
        best = gain.argmax(axis=1)
        yield pa.record_batch(
            _histogram_rows(
                tree_id, list(node_features), hists if keep else hists[:, :0]
            )
            | {
                "mean": mean,
                "feature": np.where(
                    gain[nodes, best] > 0, features[nodes, best // shape[1]], -1
                ),
                "last_bin": best % shape[1],
                "left": left_mean[nodes, best],
                "right": right_mean[nodes, best],
                "smaller": 2 * np.array(list(node_features))
                + (right.real < left.real)[nodes, best],
            }
        )
