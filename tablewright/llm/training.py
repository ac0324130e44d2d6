"""Size-limited sampling of labelled texts, and a solver for fitting linear models to them."""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tablewright.errors import TooManyValuesError
from tablewright.llm.shuffles import materialize_and_cleanup
from tablewright.llm.text import text_or_empty
from tablewright.llm.workers import batch_column
from tablewright.sources.scratch import release

MAX_CLASSES = 1_000
BLOCK_VALUES = 2**19
FEATURES_SCHEMA = "buckets array<int>, values array<float>"

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes of a training sample. Texts are not truncated."""

    max_rows: int
    max_bytes: int


@contextmanager
def labelled_sample(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits, balanced: bool = False
) -> Iterator[DataFrame]:
    """Yield (doc_id, text, label) rows within the ``bound`` limits, sampled by hashing doc_id.

    ``labels`` has the columns doc_id and label. Rows with a null in either column, or with no
    text, are dropped. If a document has multiple labels, the smallest is used. A ``balanced``
    sample is stratified to give each label an equal share of the rows.
    """
    labels = labels.select("doc_id", "label").dropna()
    rate = (_stratified_sampling_rate if balanced else _uniform_sampling_rate)(
        labels, bound.max_rows
    )
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**32)) / 2**32
    sort_key = xxhash64("doc_id", lit("order"))
    sampled_labels = (
        labels.filter(uniform_hash < rate)
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = broadcast(sampled_labels.orderBy(sort_key).limit(bound.max_rows))
    texts = (
        docs.select("doc_id", "text")
        .filter(col("text") != "")
        .join(sampled_labels, "doc_id")
    )
    sample = materialize_and_cleanup(
        texts.groupBy("doc_id", "label").agg(F.max(text_or_empty("text")).alias("text"))
    )
    try:
        sizes = sample.select(sort_key, octet_length("text")).collect()
        sizes = sorted((key, size) for key, size in sizes if size <= bound.max_bytes)
        n_selected = np.searchsorted(
            np.cumsum([size for _, size in sizes]), bound.max_bytes, "right"
        )
        within_budget = (
            sort_key <= sizes[n_selected - 1][0] if n_selected else lit(False)
        )
        yield sample.filter(within_budget & (octet_length("text") <= bound.max_bytes))
    finally:
        release(sample)


def _uniform_sampling_rate(labels: DataFrame, max_rows: int) -> Column:
    return lit(max_rows / max(labels.count(), 1))


def _stratified_sampling_rate(labels: DataFrame, max_rows: int) -> Column:
    counts = labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise TooManyValuesError(f"There are more than {MAX_CLASSES} different labels")
    rates = [(lit(label), lit(max_rows / len(counts) / n)) for label, n in counts]
    return create_map(*sum(rates, ()))[col("label")] if rates else lit(0.0)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format.

    ``values[i]`` is the entry at (``rows[i]``, ``columns[i]``). Duplicate entries are summed.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self._product(self.rows, self.columns, weights, self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return self._product(self.columns, self.rows, vector, self.shape[1])

    def take_rows(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows where ``row_mask`` is true."""
        entry_mask = row_mask[self.rows]
        rows = _compact_indices(row_mask)[self.rows[entry_mask]]
        shape = (int(row_mask.sum()), self.shape[1])
        return SparseRows(
            rows, self.columns[entry_mask], self.values[entry_mask], shape
        )

    def scale_columns(self, scales: np.ndarray) -> "SparseRows":
        return replace(
            self, values=self.values * scales.astype(self.values.dtype)[self.columns]
        )

    def compact(self, min_rows: int = 1) -> tuple["SparseRows", np.ndarray]:
        """Keep columns used by at least ``min_rows`` rows; also return their original indices."""
        column_mask = np.bincount(self.columns, minlength=self.shape[1]) >= min_rows
        entry_mask = column_mask[self.columns]
        columns = _compact_indices(column_mask)[self.columns[entry_mask]]
        shape = (self.shape[0], int(column_mask.sum()))
        return SparseRows(
            self.rows[entry_mask], columns, self.values[entry_mask], shape
        ), np.flatnonzero(column_mask)

    def _product(
        self, targets: np.ndarray, sources: np.ndarray, vector: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute a matrix-vector product in blocks to avoid matrix-sized temporary arrays."""
        totals = np.zeros(size)
        for start in range(0, len(self.values), BLOCK_VALUES):
            block = slice(start, start + BLOCK_VALUES)
            totals += np.bincount(
                targets[block], self.values[block] * vector[sources[block]], size
            )
        return totals


def _compact_indices(mask: np.ndarray) -> np.ndarray:
    return np.cumsum(mask, dtype=np.int32) - 1


def collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], pa.StructArray], n_buckets: int
) -> tuple[SparseRows, np.ndarray]:
    """Collect a bounded sample's feature matrix and labels. ``featurize`` runs on the executors."""
    features = batch_column(featurize, col("text"), FEATURES_SCHEMA).alias("features")
    features_df = sample.select("doc_id", "label", features).select(
        "doc_id", "label", "features.*"
    )
    table = features_df.toArrow()
    order = pc.sort_indices(table["doc_id"]).to_numpy()
    lengths = pc.list_value_length(table["buckets"]).to_numpy()[order]
    buckets, values = (
        np.concatenate([np.empty(0, dtype), *table[name].to_numpy()[order]])
        for name, dtype in (("buckets", np.int32), ("values", np.float32))
    )
    labels = table["label"].to_numpy()[order]
    # Release the memory now; Arrow's pool would otherwise retain it throughout training.
    del table
    pa.default_memory_pool().release_unused()
    row_indices = np.repeat(np.arange(len(labels), dtype=np.int32), lengths)
    return SparseRows(row_indices, buckets, values, (len(labels), n_buckets)), labels


def minimize(
    objective: Objective,
    x0: np.ndarray,
    l1: np.ndarray | float = 0.0,
    max_steps: int = 200,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a smooth objective plus ``l1 * |x|`` using OWL-QN (Andrew and Gao, 2007).

    OWL-QN is the orthant-wise variant of L-BFGS. ``objective`` returns its value and gradient.
    Optimization stops when the relative improvement of a step falls below ``tolerance``.
    """
    x, history = x0, deque(maxlen=10)
    loss, gradient = objective(x)
    loss += np.sum(l1 * np.abs(x))
    for _ in range(max_steps):
        subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + l1 * np.sign(x)
        )
        direction = -_lbfgs_direction(pseudo_gradient, history)
        direction[(direction * pseudo_gradient >= 0) & (x == 0) & (l1 > 0)] = 0
        orthant = np.where(x == 0, -pseudo_gradient, x)
        for step_size in 0.5 ** np.arange(40):
            new_x = x + step_size * direction
            new_x[(new_x * orthant < 0) & (l1 > 0)] = 0
            new_loss, new_gradient = objective(new_x)
            new_loss += np.sum(l1 * np.abs(new_x))
            if new_loss < loss + 1e-4 * min(pseudo_gradient @ (new_x - x), 0):
                break
        else:
            return x
        if (new_x - x) @ (new_gradient - gradient) > 1e-12:
            history.append((new_x - x, new_gradient - gradient))
        if loss - new_loss < tolerance * new_loss and len(history) == history.maxlen:
            return new_x
        x, loss, gradient = new_x, new_loss, new_gradient
    return x


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion).

    ``history`` holds the most recent (parameter delta, gradient delta) pairs.
    """
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))
