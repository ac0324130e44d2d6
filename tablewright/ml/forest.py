"""Train a random forest on bootstrap samples that are pre-aggregated by feature bins.

Each tree samples each row a Poisson-distributed number of times. Splits depend only on bins, so a
tree's samples are aggregated per combination of bins, called a cell. This yields the same trees as
training on individual rows, but scans the rows once instead of once per level.

The cells of all trees are stored in one DataFrame. Spark splits nodes level by level using partial
histograms until every subtree fits in a task. Each subtree is then trained locally as one group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, lit, pmod, xxhash64

from tablewright.session import small_table
from tablewright.sources.scratch import Materializer
from tablewright.sources.shipping import distribute_package

# Maximum size (cells x features) of a subtree that is trained in a single task.
BRANCH_VALUES = 4_000_000
# Cells with more rows than this are salted by label to spread them across tasks.
CELL_ROWS = 100_000

_MAX_SAMPLED_VALUES = 4_000_000
_BLOCK_BYTES = 8_192
_MAX_HISTOGRAM_VALUES = 2**20
# Gains within this factor of the best differ only by floating-point error and count as ties.
_TIE_FACTOR = 1 - 1e-9

# The root is node 1, and the children of node n are 2n and 2n + 1.
_BLOCK_SCHEMA = "tree int, node long, block binary"
_NODE_SCHEMA = (
    "tree int, node long, feature long, last_left_bin long, gain double, "
    "weight double, total double, squares double, n_cells long"
)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters and training steps."""

    n_trees: int
    max_depth: int
    n_features: int
    n_bins: int
    seed: int

    def resample(
        self, binned_df: DataFrame, n_rows: int, n_partitions: int
    ) -> DataFrame:
        """Bootstrap the (bins, label) rows and return each tree's cells as binary blocks.

        Rows are partitioned by their values only, which makes sampling deterministic.
        """
        distribute_package(binned_df.sparkSession)
        salt = lit(0)
        if n_rows > CELL_ROWS:
            cell_hash = xxhash64("bins")
            cell_sizes = (
                binned_df.groupBy(cell_hash).count().filter(col("count") > CELL_ROWS)
            )
            # Safe to collect: there is at most one skewed cell per CELL_ROWS rows.
            if skewed := cell_sizes.collect():
                skewed = small_table(
                    binned_df.sparkSession, skewed, "cell long, size long"
                )
                binned_df = binned_df.withColumn("cell", cell_hash)
                binned_df = binned_df.join(broadcast(skewed), "cell", "left")
                salt = pmod(xxhash64("label"), ceil(col("size") / CELL_ROWS))
        n_partitions = max(
            n_partitions, math.ceil(n_rows * self.n_features / _MAX_SAMPLED_VALUES)
        )
        salted = binned_df.select("bins", "label", salt.alias("salt"))
        # Collapse duplicate rows into a count: the sum of k Poisson(1) samples is Poisson(k).
        counts = (
            salted.repartition(n_partitions, "bins", "salt")
            .groupBy(*salted.columns)
            .count()
        )
        return counts.mapInArrow(self._draw, _BLOCK_SCHEMA)

    def grow(self, blocks: DataFrame, n_tasks: int, store: Materializer) -> DataFrame:
        """Train all trees and return one row per node. Leaves have ``feature`` set to -1."""
        top_nodes, max_cells = [], math.inf
        while max_cells * self.n_features > BRANCH_VALUES:
            blocks = store(blocks).coalesce(n_tasks)
            histograms = blocks.mapInArrow(self._partial_histograms, _BLOCK_SCHEMA)
            level_nodes = _apply_per_node(histograms, self._split, n_tasks).collect()
            top_nodes += level_nodes
            internal_nodes = [node for node in level_nodes if node.feature >= 0]
            splits = {
                (n.tree, n.node): (n.feature, n.last_left_bin) for n in internal_nodes
            }
            blocks = blocks.mapInArrow(partial(self._descend, splits), _BLOCK_SCHEMA)
            max_cells = max((node.n_cells for node in internal_nodes), default=0)
        subtrees = _apply_per_node(blocks, self._grow_branch, n_tasks)
        return subtrees.union(
            small_table(blocks.sparkSession, top_nodes, _NODE_SCHEMA).coalesce(1)
        )

    @property
    def _cell(self) -> np.dtype:
        """Cell dtype: the bins, plus the count, sum and sum of squares of the sampled labels."""
        bins_field = ("bins", np.min_scalar_type(self.n_bins), (self.n_features,))
        return np.dtype([bins_field, ("sums", np.float64, (3,))])

    def _draw(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := [batch for batch in batches if batch.num_rows]):
            return
        table = pa.Table.from_batches(batches)
        bins = pc.list_flatten(table["bins"]).to_numpy().reshape(len(table), -1)
        labels = table["label"].to_numpy()
        counts = table["count"].to_numpy()
        order = np.lexsort((labels, *bins.T))
        bins = bins[order]
        labels = labels[order]
        counts = counts[order].astype(float)
        offsets = np.flatnonzero(np.r_[True, (bins[1:] != bins[:-1]).any(axis=1)])
        cells = np.zeros(len(offsets), self._cell)
        cells["bins"] = bins[offsets]
        rng = np.random.default_rng(
            [self.seed % 2**64, TaskContext.get().partitionId()]
        )
        label_powers = labels ** np.arange(3)[:, None]
        for tree in range(self.n_trees):
            cells["sums"] = np.add.reduceat(
                label_powers * rng.poisson(counts), offsets, axis=1
            ).T
            # Emit a block even if the sample is empty, so that every tree has a root node.
            yield _pack_blocks(tree, 1, cells.compress(cells["sums"][:, 0] > 0))

    def _cells_by_node(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns])
            for (tree, node), group in groupby(rows, lambda row: row[:2]):
                yield tree, node, np.frombuffer(
                    b"".join(row[2] for row in group), self._cell
                )

    def _partial_histograms(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tree, node, cells in self._cells_by_node(batches):
            stats = [*cells["sums"].T, np.ones(len(cells))]
            histogram = self._histograms(
                np.zeros(len(cells), int), 1, cells["bins"], stats
            )
            yield _pack_blocks(tree, node, histogram.reshape(1, -1))

    def _split(self, partials: pa.Table) -> pa.Table:
        merged = sum(map(np.frombuffer, sorted(partials["block"].to_pylist())))
        histogram = merged.reshape(4, 1, self.n_features, self.n_bins)
        *sums, n_cells = histogram[:, :, 0].sum(axis=2)
        node = partials["node"].to_numpy()[:1]
        return self._nodes(
            partials["tree"][0], node, *_find_best_splits(*histogram[:2]), sums, n_cells
        )

    def _descend(
        self, splits: dict, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tree, node, cells in self._cells_by_node(batches):
            if (tree, node) in splits:
                feature, last_left_bin = splits[tree, node]
                is_right = cells["bins"][:, feature] > last_left_bin
                yield _pack_blocks(tree, 2 * node, cells.compress(~is_right))
                yield _pack_blocks(tree, 2 * node + 1, cells.compress(is_right))

    def _grow_branch(self, blocks: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(sorted(blocks["block"].to_pylist())), self._cell)
        bins, stats = cells["bins"].copy(), list(cells["sums"].T.copy())
        nodes, node_idx, levels = (
            blocks["node"].to_numpy()[:1],
            np.zeros(len(cells), int),
            [],
        )
        while len(nodes):
            chunk_size = max(
                1, _MAX_HISTOGRAM_VALUES // max(len(bins), len(nodes) * self.n_bins)
            )
            candidates = bins if nodes[0] < 2 ** self.max_depth else bins[:, :1]
            chunk_splits = [
                _find_best_splits(
                    *self._histograms(node_idx, len(nodes), chunk, stats[:2])
                )
                for chunk in np.hsplit(
                    candidates, range(chunk_size, candidates.shape[1], chunk_size)
                )
            ]
            gains, split_bins = map(np.hstack, zip(*chunk_splits))
            sums = [np.bincount(node_idx, stat) for stat in stats]
            n_cells = np.bincount(node_idx)
            levels.append(
                self._nodes(blocks["tree"][0], nodes, gains, split_bins, sums, n_cells)
            )

            feature, split_bin = (
                levels[-1][c].to_numpy() for c in ("feature", "last_left_bin")
            )
            is_internal = feature >= 0
            is_right = (
                bins[np.arange(len(bins)), feature[node_idx]] > split_bin[node_idx]
            )
            is_active = is_internal[node_idx]
            node_idx = (2 * np.cumsum(is_internal) - 2)[node_idx] + is_right
            if not is_internal.all():
                node_idx, bins = node_idx[is_active], bins.compress(is_active, axis=0)
                stats = [stat[is_active] for stat in stats]
            nodes = (2 * nodes[is_internal, None] + [0, 1]).ravel()
        return pa.concat_tables(levels).combine_chunks()

    def _histograms(
        self,
        node_idx: np.ndarray,
        n_nodes: int,
        bins: np.ndarray,
        stats: list[np.ndarray],
    ) -> np.ndarray:
        """Sum each statistic by node, feature and bin."""
        shape = (n_nodes, bins.shape[1], self.n_bins)
        flat_idx = (
            (node_idx * shape[1] + np.arange(shape[1])[:, None]) * self.n_bins + bins.T
        ).ravel()
        sums = [
            np.bincount(flat_idx, np.tile(stat, shape[1]), math.prod(shape))
            for stat in stats
        ]
        return np.array(sums, float).reshape(-1, *shape)

    def _nodes(
        self,
        tree: pa.Scalar,
        nodes: np.ndarray,
        gains: np.ndarray,
        split_bins: np.ndarray,
        sums: list[np.ndarray],
        n_cells: np.ndarray,
    ) -> pa.Table:
        """Split each node on its best feature, or make it a leaf at zero gain or maximum depth."""
        gain, feature = _select_best_gain(gains)
        is_internal = (gain > 0) & (nodes < 2**self.max_depth)
        return pa.table(
            {
                "tree": pa.repeat(tree, len(nodes)),
                "node": nodes,
                "feature": np.where(is_internal, feature, -1),
                "last_left_bin": split_bins[np.arange(len(nodes)), feature],
                "gain": np.where(is_internal, gain, -1.0),
                **dict(zip(("weight", "total", "squares"), sums)),
                "n_cells": n_cells.astype(np.int64),
            }
        )


def _apply_per_node(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], n_tasks: int
) -> DataFrame:
    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    partitioned = blocks.repartition(n_tasks, "tree", "node")
    return partitioned.groupBy("tree", "node").applyInArrow(
        apply_to_group, _NODE_SCHEMA
    )


def _pack_blocks(tree: int, node: int, records: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one or more binary blocks, never splitting a record across blocks."""
    data = records.tobytes()
    record_size = records.itemsize * math.prod(records.shape[1:])
    block_size = max(1, _BLOCK_BYTES // record_size) * record_size
    blocks = [
        data[start : start + block_size]
        for start in range(0, len(data) or 1, block_size)
    ]
    keys = {
        "tree": np.full(len(blocks), tree, np.int32),
        "node": np.full(len(blocks), node),
    }
    return pa.record_batch(keys | {"block": blocks})


def _find_best_splits(
    weights: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's variance reduction and last left bin for each node and feature."""
    left_weight = weights.cumsum(axis=2)
    left_total = totals.cumsum(axis=2)
    weight = left_weight[..., -1:]
    total = left_total[..., -1:]
    denom = left_weight * (weight - left_weight)
    residual = left_total - left_weight * (total / np.maximum(weight, 1))
    return _select_best_gain(
        np.divide(residual**2, denom, np.zeros_like(residual), where=denom > 0)
    )


def _select_best_gain(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    max_gain = gains.max(axis=-1)
    return max_gain, (gains >= max_gain[..., None] * _TIE_FACTOR).argmax(axis=-1)
