"""Regression trees, random forests and gradient boosting, as MLlib models.

Each model uses the same algorithm regardless of data size. MLlib makes one pass over the training
examples per level of each tree, and only uses the bin that a feature falls in. For a single tree
and for boosting, rows are therefore aggregated into one example per bin combination, with their
count and mean target. Under squared loss this produces the same trees, and the cost of a pass does
not grow with the table. A random forest bootstraps individual rows first, then aggregates each
tree's sample; see ``forest``.

Examples are partitioned and sorted by their values only. MLlib samples by partition and position,
so this makes training deterministic, even when a lost partition is recomputed.
"""

import math
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, count, expr, lit

from tablewright.errors import DataError, NoRowsError
from tablewright.functions.names import quoted
from tablewright.functions.numeric import number
from tablewright.ml.base import PREDICTION_COL, Regressor, param
from tablewright.ml.forest import Forest
from tablewright.ml.forest_model import forest_model
from tablewright.ml.tree_stages import (
    FEATURES_COL,
    PredictionPostprocessor,
    FeatureAssembler,
    all_not_missing,
)
from tablewright.operators.columns import ROW_NO, numeric_columns
from tablewright.operators.quantiles import Quantiles, quantiles
from tablewright.session import heap_size
from tablewright.sources.scratch import enable_checkpoints, temporary_tables

# Marks a DataFrame that is already sorted by its features and cached.
PREPARED_COL = "_laid_out"

# The target partition size scales from the small to the large value as the training set grows.
_SMALL_PARTITION_ROWS = 6_000
_LARGE_PARTITION_ROWS = 250_000
# Training one tree at a time costs less per example than a forest, so partitions start larger.
_SMALL_PARTITION_CELLS = 25_000
# Number of input partitions whose aggregated bootstrap samples are processed by one task.
_AGGREGATED_PARTITIONS = 4
# Maximum number of bin combinations in the broadcast prediction lookup table.
_MAX_LOOKUP_CELLS = 1_000_000
# Maximum tree depth supported by MLlib.
_MAX_TREE_DEPTH = 30
# Heap memory needed to train and score one forest.
_BYTES_PER_FIT = 160 * 2**20


def _num_partitions(
    n_rows: int, base_partition_rows: int = _SMALL_PARTITION_ROWS
) -> int:
    """Return a partition count low enough that each task's per-node statistics do not dominate."""
    return math.ceil(
        max(math.sqrt(n_rows / base_partition_rows), n_rows / _LARGE_PARTITION_ROWS, 1)
    )


def max_concurrent_fits(rows: DataFrame) -> int:
    """Return the number of models to fit concurrently on this DataFrame.

    Allows one per core, limited by heap size. Most training steps run on aggregated rows, so a
    single fit uses few cores regardless of table size.
    """
    spark = rows.sparkSession
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, heap_size(spark) // _BYTES_PER_FIT),
    )


@contextmanager
def shared_layout(
    rows: DataFrame, features: Sequence[str], target: str
) -> Iterator[DataFrame]:
    """Repartition, sort and cache the rows once for all forests trained or scored on subsets."""
    if PREPARED_COL in rows.columns:
        yield rows
        return
    prepared_df = _laid_out(
        rows,
        _num_partitions(rows.count()),
        _row_identity_columns(rows, features, target),
    )
    prepared_df = prepared_df.withColumn(PREPARED_COL, lit(True)).persist()
    try:
        yield prepared_df
    finally:
        prepared_df.unpersist()


def predict_by_bin_combination(model: Transformer, rows: DataFrame) -> DataFrame:
    """Like ``model.transform(rows)``, but evaluate a forest once per bin combination, not per row.

    The input is scanned more than once, so it should be materialized. Falls back to per-row
    prediction for other models, or when there are too many bin combinations to broadcast.
    """
    stages = getattr(model, "stages", [])
    if list(map(type, stages)) != [
        FeatureAssembler,
        RandomForestRegressionModel,
        PredictionPostprocessor,
    ]:
        return model.transform(rows)
    assembler, forest, postprocessor = stages
    # Features without bin edges are boolean.
    bin_counts = [
        len(assembler.get("edges").get(name, [1])) + 1
        for name in assembler.get("inputCols")
    ]
    if math.prod(bin_counts) >= 2**63:
        return model.transform(rows)
    strides = [math.prod(bin_counts[:i]) for i in range(len(bin_counts))]
    join_key_sql = " + ".join(
        f"bigint({FEATURES_COL}[{i}]) * {s}L" for i, s in enumerate(strides)
    )
    keyed_df = (
        assembler.with_values(rows)
        .withColumn("_cell", expr(join_key_sql))
        .drop(FEATURES_COL)
    )
    keys_df = keyed_df.select("_cell").distinct()
    if (
        math.prod(bin_counts) > _MAX_LOOKUP_CELLS
        and keys_df.count() > _MAX_LOOKUP_CELLS
    ):
        return model.transform(rows)
    bin_exprs = [
        expr(f"double(_cell DIV {s}L % {n_bins})")
        for s, n_bins in zip(strides, bin_counts)
    ]
    keys_df = keys_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "_cell"
    )
    keys_df = keys_df.sortWithinPartitions("_cell").withColumn(
        FEATURES_COL, array(*bin_exprs)
    )
    lookup_df = forest.transform(assembler.as_vector(keys_df)).select(
        "_cell", PREDICTION_COL
    )
    return postprocessor.transform(
        keyed_df.join(broadcast(lookup_df), "_cell", "left").drop("_cell")
    )


class TreeRegressor(Regressor):
    """Base class for squared-error tree regressors that consider every feature at each split."""

    maxDepth = param("maxDepth", "most splits on the way to a leaf")
    maxBins = param(
        "maxBins", "number of quantile bins whose edges are the candidate thresholds"
    )
    seed = param("seed", "seed of all sampling")
    defaults = {"maxDepth": 10, "maxBins": 32, "seed": 42}

    @abstractmethod
    def _fit_complete(
        self, rows: DataFrame, features: list[str], target: str
    ) -> PipelineModel:
        """Fit the model on rows with no missing feature or target values."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        features = list(self.get("inputCols"))
        target = self.get("labelCol")
        return self._fit_complete(
            dataset.filter(all_not_missing([*features, target])), features, target
        )

    def _bins_and_center(
        self,
        rows: DataFrame,
        features: list[str],
        binned_features: list[str],
        target: str,
    ) -> tuple[FeatureAssembler, float, int]:
        """Return an assembler with fitted bin edges, the target's center, and the row count."""
        n_bins = self.get("maxBins")
        probabilities = [i / (n_bins - 1) for i in range(n_bins)]
        column_quantiles = quantiles(
            rows, [*binned_features, target], probabilities, exact=False
        )
        center = _target_center(
            column_quantiles[target].values[0], column_quantiles[target].values[-1]
        )
        edges = {name: _bin_edges(column_quantiles[name]) for name in binned_features}
        return (
            FeatureAssembler(inputCols=features, edges=edges),
            center,
            column_quantiles[target].n_values,
        )


class _AggregatingRegressor(TreeRegressor):
    """Trains on one example per bin combination, with its mean target, weighted by row count."""

    @abstractmethod
    def _learner(self, spark: SparkSession) -> Estimator:
        """Create the MLlib estimator with its model-specific settings."""

    def _grow(
        self, examples: DataFrame, assembler: FeatureAssembler, center: float
    ) -> PipelineModel:
        """Train on examples with a feature vector, a ``_weight`` and a centered ``_label``."""
        estimator = self._learner(examples.sparkSession).setParams(
            featuresCol=FEATURES_COL,
            labelCol="_label",
            weightCol="_weight",
            maxDepth=self.get("maxDepth"),
            maxBins=self.get("maxBins"),
            seed=self.get("seed"),
        )
        postprocessor = PredictionPostprocessor(
            inputCols=assembler.get("inputCols"), center=center
        )
        return PipelineModel([assembler, estimator.fit(examples), postprocessor])

    def _fit_complete(
        self, rows: DataFrame, features: list[str], target: str
    ) -> PipelineModel:
        numeric_cols = set(numeric_columns(rows))
        binned_features = [name for name in features if name in numeric_cols]
        assembler, center, _ = self._bins_and_center(
            rows, features, binned_features, target
        )

        aggregated = assembler.with_values(rows).groupBy(FEATURES_COL)
        aggregated = aggregated.agg(
            avg(number(target) - center).alias("_label"), count("*").alias("_weight")
        )
        with temporary_tables() as materializer:
            materialized_df = materializer(aggregated)
            n_partitions = _num_partitions(
                materialized_df.count(), _SMALL_PARTITION_CELLS
            )
            examples = assembler.as_vector(
                _laid_out(materialized_df, n_partitions, [FEATURES_COL])
            )
            return self._grow(examples, assembler, center)


def _target_center(minimum: float | None, maximum: float | None) -> float:
    """Return a value near the midpoint of the target's range, used to center the target.

    With very few rows, a bootstrap sample can be empty, in which case its tree predicts 0. The
    center is an integer where possible, which keeps sums of integer targets exact.
    """
    if minimum is None:
        raise NoRowsError("There are no complete rows to learn from")
    if not (math.isfinite(minimum) and math.isfinite(maximum)):
        raise DataError("Cannot fit trees to infinite targets")
    return float(min(max(round(minimum / 2 + maximum / 2), minimum), maximum))


def _bin_edges(feature: Quantiles) -> list[float]:
    """Return the distinct finite quantiles after the first, for use as bin edges.

    The maximum is included so that a rarely set binary feature still has two bins.
    """
    return sorted(set(filter(math.isfinite, feature.values[1:]))) or [0.0]


def _row_identity_columns(
    rows: DataFrame, features: Sequence[str], target: str
) -> list[str]:
    """Return the columns that identify a row.

    The row number is included if present, as duplicate rows would otherwise share a partition.
    """
    return list(map(quoted, [*features, target, *({ROW_NO} & set(rows.columns))]))


def _laid_out(
    examples: DataFrame, n_partitions: int, identity: Sequence[str]
) -> DataFrame:
    """Repartition the examples by their identifying columns and sort within partitions.

    Sorting by the features first means adjacent examples reach the same tree nodes, which improves
    CPU cache locality.
    """
    return examples.repartition(n_partitions, *identity).sortWithinPartitions(*identity)


class DecisionTree(_AggregatingRegressor):
    """A single unpruned tree that predicts the mean target of each leaf."""

    defaults = {"maxBins": 128}

    def _learner(self, spark: SparkSession) -> Estimator:
        return DecisionTreeRegressor()


class RandomForest(TreeRegressor):
    """Averages the predictions of many trees, each trained on its own bootstrap sample."""

    numTrees = param("numTrees", "number of trees")
    defaults = {"numTrees": 100}

    def _fit_complete(
        self, rows: DataFrame, features: list[str], target: str
    ) -> PipelineModel:
        if not 0 <= self.get("maxDepth") <= _MAX_TREE_DEPTH or self.get("numTrees") < 1:
            raise ValueError(
                f"A forest needs a tree or more, of a depth from 0 to {_MAX_TREE_DEPTH}"
            )
        boolean_cols = {name for name, dtype in rows.dtypes if dtype == "boolean"}
        binned_features = [name for name in features if name not in boolean_cols]
        assembler, center, n_rows = self._bins_and_center(
            rows, features, binned_features, target
        )
        forest = Forest(
            n_trees=self.get("numTrees"),
            max_depth=self.get("maxDepth"),
            n_features=len(features),
            n_bins=self.get("maxBins"),
            seed=self.get("seed"),
        )
        examples = assembler.with_values(rows).select(
            col(FEATURES_COL).cast("array<int>").alias("bins"),
            (number(target) - center).alias("label"),
        )
        sample_blocks = forest.resample(
            examples, n_rows, _num_partitions(n_rows, _SMALL_PARTITION_CELLS)
        )
        with temporary_tables() as materializer:
            nodes = forest.grow(
                sample_blocks,
                math.ceil(_num_partitions(n_rows) / _AGGREGATED_PARTITIONS),
                materializer,
            )
            model = forest_model(forest, nodes)
        return PipelineModel(
            [
                assembler,
                model,
                PredictionPostprocessor(inputCols=features, center=center),
            ]
        )


class GradientBoosting(_AggregatingRegressor):
    """Trains shallow trees sequentially, each on the residuals of the previous trees."""

    stages = param(
        "stages", "number of trees; the first is the starting value and counts in full"
    )
    learningRate = param(
        "learningRate", "share of the residuals that each later tree takes on"
    )
    defaults = {"stages": 100, "learningRate": 0.1, "maxDepth": 3, "maxBins": 64}

    def _learner(self, spark: SparkSession) -> Estimator:
        enable_checkpoints(spark)
        # MLlib fits each tree to twice the residuals, so the step size is half the learning rate.
        return GBTRegressor(
            maxIter=self.get("stages"),
            stepSize=self.get("learningRate") / 2,
            lossType="squared",
        )
