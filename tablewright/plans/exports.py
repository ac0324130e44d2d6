"""Export train and test datasets as CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.functions.names import column
from tablewright.operators.columns import (
    DEFAULT_TARGETS,
    resolve_key,
    resolve_target,
    apply_key,
    nan_to_null,
    split_features_target,
)
from tablewright.operators.splits import (
    SEED,
    SPLIT,
    TEST,
    TEST_FRACTION,
    TRAIN,
    with_split,
)
from tablewright.session import union_all
from tablewright.sources.outputs import OutputFolder


def build_train_test_datasets(
    df: DataFrame, key: str, target: str
) -> dict[str, DataFrame]:
    """Return ``X_train``, ``y_train``, ``X_test`` and ``y_test`` based on the ``split`` column."""
    datasets = {}
    for split in (TRAIN, TEST):
        split_df = df.filter(col(SPLIT) == split).drop(SPLIT)
        datasets[f"X_{split}"], datasets[f"y_{split}"] = split_features_target(
            split_df, key, target
        )
    return datasets


def export_train_test(
    df: DataFrame,
    name: str,
    output: OutputFolder,
    key: str | None = None,
    targets: Sequence[str] = DEFAULT_TARGETS,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the rows with a non-null target and write the train and test CSVs under ``name``.

    The key must be unique and is inferred by ``resolve_key`` if omitted. Returns a reconciliation
    of the written files: one row per key present in both the X and y files of its split.
    """
    target = resolve_target(df, targets)
    key = resolve_key(df, key, target)
    df = apply_key(df, key)
    labeled_df = nan_to_null(df).filter(column(target).isNotNull())
    datasets = build_train_test_datasets(
        with_split(labeled_df, key, test_fraction, seed=seed), key, target
    )
    written = output.write_csvs(
        {f"{name}/{file}": dataset for file, dataset in datasets.items()}
    )

    def union_splits(prefix: str) -> DataFrame:
        split_dfs = [
            written[f"{name}/{prefix}_{s}"].withColumn(SPLIT, lit(s))
            for s in (TRAIN, TEST)
        ]
        return union_all(split_dfs).withColumnRenamed(key, "row_id")

    null_flags = [
        column(c).isNull().cast("int") for c in df.columns if c not in (key, target)
    ]
    features_df = union_splits("X").select(
        "row_id", SPLIT, sum(null_flags, lit(0)).alias("n_missing_features")
    )
    return features_df.join(union_splits("y"), ["row_id", SPLIT]).select(
        lit(name).alias("dataset"),
        "row_id",
        SPLIT,
        lit(target).alias("target_name"),
        column(target).alias("target_value"),
        "n_missing_features",
    )
