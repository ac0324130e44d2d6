"""Convert tree nodes to an MLlib random forest model, which predicts and saves in the JVM."""

import json
import time
import uuid

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, row_number

from tablewright.ml.forest import Forest
from tablewright.ml.tree_stages import FEATURES_COL
from tablewright.session import small_table
from tablewright.sources.filesystem import Location
from tablewright.sources.scratch import new_scratch_path

_NODE_DATA_EXPR = """struct(
    id,
    total / greatest(weight, 1) AS prediction,
    greatest(squares - total * total / greatest(weight, 1), 0) / greatest(weight, 1) AS impurity,
    array(weight, total, squares) AS impurityStats,
    bigint(weight) AS rawCount,
    gain,
    if(feature < 0, -1, int(2 * n_inner - 1)) AS leftChild,
    if(feature < 0, -1, int(2 * n_inner)) AS rightChild,
    struct(
        int(feature) AS featureIndex,
        if(feature < 0, array(), array(last_left_bin + 0.5D)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def forest_model(forest: Forest, nodes: DataFrame) -> RandomForestRegressionModel:
    """Write the nodes to a scratch directory in MLlib's saved model format and load the model."""
    spark = nodes.sparkSession

    def build_metadata(class_name: str, **params: int) -> str:
        common = {
            "maxDepth": forest.max_depth,
            "maxBins": forest.n_bins,
            "seed": forest.seed,
        }
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {
                "featuresCol": FEATURES_COL,
                "impurity": "variance",
                **common,
                **params,
            },
            "defaultParamMap": {},
            "numFeatures": forest.n_features,
        }
        return json.dumps(metadata | params)

    # With breadth-first IDs, the children of the k-th internal node are 2k - 1 and 2k.
    window = (
        Window.partitionBy("tree")
        .orderBy("node")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_internal = count_if(col("feature") >= 0).over(window)
    indexed_df = nodes.withColumns(
        {"id": row_number().over(window) - 1, "n_inner": n_internal}
    )
    trees = [
        (i, build_metadata("DecisionTreeRegressionModel"), 1.0)
        for i in range(forest.n_trees)
    ]
    trees = small_table(spark, trees, "_1 int, _2 string, _3 double").coalesce(1)
    forest_metadata = build_metadata(
        "RandomForestRegressionModel", numTrees=forest.n_trees
    )

    path = new_scratch_path(spark, "forest")
    try:
        indexed_df.selectExpr("tree AS treeID", _NODE_DATA_EXPR).write.parquet(
            f"{path}/data"
        )
        trees.write.parquet(f"{path}/treesMetadata")
        Location(spark, f"{path}/metadata/part-00000").write(forest_metadata.encode())
        return RandomForestRegressionModel.read().session(spark).load(path)
    finally:
        Location(spark, path).remove()
