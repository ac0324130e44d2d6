"""Exact near-duplicate detection for embeddings, using a dual-tree traversal of cover trees.

The upper levels of each label's tree are stored as DataFrames. Their nodes, called cells, are split
iteratively until each fits in a task, while cell pairs are pruned using their covering radii. Each
cell's tree is then built once. Each remaining cell pair (a tile) is one unit of work, within which
the traversal continues down to individual points.

Point pairs are counted and merged into connected components per tree node rather than enumerated,
so dense clusters are cheap. When vectors are spread uniformly over many dimensions, no exact method
can prune effectively, and the cost is quadratic in the number of vectors per label.
"""

import io
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_size,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from tablewright.llm.arrays import stack_rows
from tablewright.llm.components import connected_components, merge_roots
from tablewright.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    chord,
    find_linked_node_pairs,
)
from tablewright.llm.shuffles import (
    get_shuffle_partitions,
    salted_join,
    materialize_and_cleanup,
)
from tablewright.llm.workers import map_batches
from tablewright.session import union_all
from tablewright.sources.scratch import release

# A vector is shuffled once per pair involving its cell, so cells are as large as a task allows.
MAX_CELL_POINTS = 32_768
MAX_CELL_COMPONENTS = 2**22
TREE_CHUNK_BYTES = 8_192
CANDIDATE_CENTRES = 64
MIN_FAN_OUT, MAX_FAN_OUT = 4, 32
UNIT_SPHERE_DIAMETER = 2.0
# Smaller vector components are zeroed so that distances between distinct vectors never underflow.
EPSILON = 1e-100


def dedup_embeddings(
    vectors: DataFrame, min_cosine: float, cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return a materialized DataFrame with one row (vec_id, n_links, component_id, kept) per vector.

    Two input rows (vec_id, embedding, label) are linked if they have the same label and dimension,
    and a double-precision cosine similarity of at least ``min_cosine``. The smallest vec_id in each
    connected component is kept.

    A row is never linked if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Rows are deduplicated by vec_id, keeping the greatest
    (label, embedding), and rows with a null vec_id are dropped. Other columns are ignored, and an
    empty input produces an empty result.
    """
    normalized = materialize_and_cleanup(_normalize_vectors(vectors))
    groups = normalized.filter("digest IS NOT NULL").groupBy("digest")
    groups = materialize_and_cleanup(
        groups.agg(
            F.min("vec_id").alias("node"),
            count("*").alias("count"),
            first("cell").alias("cell"),
            first("unit").alias("unit"),
        )
    )
    matches = _traverse(groups, min_cosine, cell_points)
    components = connected_components(
        matches.filter("node != partner").select("node", "partner")
    )
    # Subtract one to exclude each vector's match with itself.
    degrees = matches.groupBy("node").agg((F.sum("n_found") - 1).alias("n_links"))

    per_group = groups.join(degrees, "node").join(components, "node", "left")
    per_group = per_group.select(
        "digest", "n_links", coalesce("root", "node").alias("root")
    )
    valid = normalized.filter("digest IS NOT NULL").select("vec_id", "digest")
    clustered = salted_join(
        valid, per_group, "digest", spread_by="vec_id", counts=groups
    )
    invalid = normalized.filter("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
    result = clustered.selectExpr("vec_id", "n_links", "root AS component_id").union(
        invalid
    )
    result = materialize_and_cleanup(
        result.withColumn("kept", col("vec_id") == col("component_id"))
    )
    release(normalized, groups, matches, components)
    return result


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by vec_id and L2-normalize, returning (vec_id, cell, unit, digest) rows.

    ``cell`` is the root cell of the vector's tree. ``digest`` is null for rows that cannot link.
    """
    embedding = col("embedding").cast("array<double>").alias("embedding")
    deduped = vectors.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    deduped = deduped.agg(F.max(struct("label", embedding)).alias("row")).select(
        "vec_id", "row.*"
    )
    cell = concat(F.hex(col("label").cast("string")), lit("x"), array_size("embedding"))
    schema = "vec_id long, cell string, unit array<double>, digest binary"
    return map_batches(
        deduped.select("vec_id", cell.alias("cell"), "embedding"), _normalize, schema
    )


def _traverse(groups: DataFrame, min_cosine: float, cell_points: int) -> DataFrame:
    """Return (node, n_found, partner) rows: partial match counts and edges of the link graph."""
    points = groups.select("node", "count", "cell", "unit").withColumns(
        {
            "distance": lit(UNIT_SPHERE_DIAMETER),
            "n_found": lit(0).cast("long"),
            "partner": col("node"),
        }
    )
    pairs = groups.selectExpr("cell AS left", "cell AS right").distinct()
    cell_edges = []
    intermediates = []
    has_splits = True
    while has_splits:
        cells = materialize_and_cleanup(_summarize_cells(points))
        classified = materialize_and_cleanup(
            _classify_cell_pairs(pairs, cells, float(chord(min_cosine)))
        )
        plans = materialize_and_cleanup(
            _plan_cell_splits(cells, classified, cell_points)
        )
        has_splits = plans.filter("centres IS NOT NULL").count() > 0
        previous_points = points
        points = materialize_and_cleanup(_descend(points, plans, cells))
        pairs = _expand_child_pairs(classified.filter("NOT whole"), plans)
        cell_edges.append(
            classified.filter("whole").selectExpr("node", "0L AS n_found", "partner")
        )
        intermediates += [classified, plans]
        release(previous_points, cells)

    pairs = materialize_and_cleanup(pairs)
    cell = explode(array_distinct(array("left", "right"))).alias("cell")
    pair_cells = pairs.select("left", "right", cell)
    # Cost is quadratic in cell size, so partitions must not be coalesced based on their byte size.
    n_partitions = max(
        1, min(pairs.count(), get_shuffle_partitions(pairs.sparkSession))
    )
    by_cell = points.select("cell", "node", "count", "unit").repartition(
        n_partitions, "cell"
    )
    by_cell = by_cell.join(
        pair_cells.select("cell").distinct(), "cell", "left_semi"
    ).groupBy("cell")
    trees = materialize_and_cleanup(
        by_cell.applyInArrow(_build_tree, "cell string, offset long, piece binary")
    )
    tiles = pair_cells.join(trees, "cell").repartition(n_partitions, "left", "right")
    tiles = tiles.selectExpr(
        "left", "right", "cell = left AS is_left", "offset", "piece"
    )

    def traverse_tile(tile: pa.Table) -> pa.Table:
        return _traverse_tile(tile, min_cosine)

    schema = "node long, n_found long, partner long"
    tile_matches = tiles.groupBy("left", "right").applyInArrow(traverse_tile, schema)
    matches = materialize_and_cleanup(
        union_all([tile_matches, points.select(tile_matches.columns), *cell_edges])
    )
    release(points, pairs, trees, *intermediates)
    return matches


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _summarize_cells(points: DataFrame) -> DataFrame:
    """Compute each cell's centre, radius, size, minimum node and one candidate centre per bucket."""
    bucket = pmod(F.hash("cell", "node"), lit(CANDIDATE_CENTRES))
    sample_key = struct(col("distance") == 0, xxhash64("cell", "node"))
    bucket_stats = points.groupBy("cell", bucket).agg(
        F.min(struct("distance", "node", "unit")).alias("centre"),
        F.max("distance").alias("radius"),
        count("*").alias("count"),
        F.sum("count").alias("n_vectors"),
        F.min("node").alias("first"),
        F.min(struct(sample_key.alias("luck"), "unit")).alias("candidate"),
    )
    return bucket_stats.groupBy("cell").agg(
        F.min("centre")["unit"].alias("centre"),
        F.max("radius").alias("radius"),
        F.sum("count").alias("count"),
        F.sum("n_vectors").alias("n_vectors"),
        F.min("first").alias("first"),
        sort_array(collect_list("candidate"))["unit"].alias("candidates"),
    )


def _classify_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Prune cell pairs that are too far apart, and flag the fully linked ones as ``whole``."""
    cell_stats = struct("centre", "radius", "n_vectors", "first")
    for side, alias in (("left", "a"), ("right", "b")):
        pairs = pairs.join(
            cells.select(col("cell").alias(side), cell_stats.alias(alias)), side
        )
    distance = _euclidean_distance(col("a.centre"), col("b.centre"))
    radii = col("a.radius") + col("b.radius") + ROUNDING_TOLERANCE
    return pairs.filter(distance - radii <= max_distance).select(
        "left",
        "right",
        (distance + radii <= max_distance).alias("whole"),
        col("a.first").alias("node"),
        col("b.first").alias("partner"),
        col("a.n_vectors").alias("n_left"),
        col("b.n_vectors").alias("n_right"),
    )


def _plan_cell_splits(
    cells: DataFrame, classified: DataFrame, cell_points: int
) -> DataFrame:
    """Return (cell, first, n_gained, centres) rows. ``centres`` is null unless a split is needed."""
    pair_cells = classified.select(
        "*", explode(array_distinct(array("left", "right"))).alias("cell")
    )
    pair_stats = pair_cells.groupBy("cell").agg(
        expr("sum(if(whole, if(cell = left, n_right, n_left), 0))").alias("n_gained"),
        bool_and("whole").alias("is_settled"),
    )
    # Cells resolved in an earlier iteration no longer appear in any pair.
    cells = cells.join(pair_stats, "cell", "left").fillna(
        {"n_gained": 0, "is_settled": True}
    )
    capacity = least(lit(cell_points), ceil(MAX_CELL_COMPONENTS / array_size("centre")))
    oversized = cells.filter(~col("is_settled") & (col("count") > capacity))
    centres = map_batches(
        oversized.select(
            "cell", (col("count") / capacity).alias("load"), "centre", "candidates"
        ),
        _choose_centres,
        "cell string, centres array<array<double>>",
    )
    return cells.select("cell", "first", "n_gained").join(centres, "cell", "left")


def _descend(points: DataFrame, plans: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the matches from fully linked cell pairs, and assign points to the nearest child cell."""

    def score_child(centre: Column, child: Column) -> Column:
        return struct(
            _euclidean_distance(centre, col("unit")).alias("distance"),
            child.alias("child"),
        )

    joined = salted_join(points, plans, "cell", spread_by="node", counts=cells)
    return joined.withColumn(
        "nearest", array_min(transform("centres", score_child))
    ).selectExpr(
        "node",
        "count",
        "concat_ws('/', cell, string(nearest.child)) AS cell",
        "unit",
        "coalesce(nearest.distance, distance) AS distance",
        "n_found + n_gained AS n_found",
        "if(n_gained > 0, least(first, partner), partner) AS partner",
    )


def _expand_child_pairs(pairs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each unordered pair of child cells once. An unsplit cell counts as its own child."""
    child_ids = transform(
        "centres", lambda _, child: concat_ws("/", "cell", child.cast("string"))
    )
    children = coalesce(child_ids, array("cell"))
    for side, alias in (("left", "a"), ("right", "b")):
        side_children = plans.select(
            col("cell").alias(side), explode(children).alias(alias)
        )
        pairs = pairs.join(side_children, side)
    return pairs.filter("left != right OR a <= b").selectExpr("a AS left", "b AS right")


def _normalize(batch: pa.RecordBatch) -> dict:
    units, digests = [], []
    for cell, embedding in zip(batch["cell"].to_pylist(), batch["embedding"]):
        vector = (
            embedding.values.to_numpy(zero_copy_only=False) if cell else np.empty(0)
        )
        max_abs = np.abs(vector).max(initial=0)
        is_valid = 0 < max_abs < math.inf
        unit = (
            vector / max_abs / np.linalg.norm(vector / max_abs)
            if is_valid
            else np.empty(0)
        )
        units.append(np.where(np.abs(unit) < EPSILON, 0.0, unit))
        digests.append(
            xxh3_128_digest(cell.encode() + units[-1].tobytes()) if is_valid else None
        )
    return {
        "vec_id": batch["vec_id"],
        "cell": batch["cell"],
        "unit": stack_rows(units, np.float64),
        "digest": pa.array(digests, pa.binary()),
    }


def _choose_centres(batch: pa.RecordBatch) -> dict:
    """Select child centres: the cell's centre, plus candidates more than half their radius apart."""
    centres_per_cell = []
    for cell in batch.to_pylist():
        fan_out = np.clip(math.ceil(2 * cell["load"]), MIN_FAN_OUT, MAX_FAN_OUT)
        centres = [cell["centre"]]
        candidates = np.array(cell["candidates"])
        min_distances = np.linalg.norm(candidates - centres[0], axis=1)
        half_radius = min_distances.max() / 2
        while len(centres) < fan_out and min_distances.max() > half_radius:
            centres.append(cell["candidates"][np.argmax(min_distances > half_radius)])
            min_distances = np.minimum(
                min_distances, np.linalg.norm(candidates - centres[-1], axis=1)
            )
        centres_per_cell.append(centres)
    return {"cell": batch["cell"], "centres": centres_per_cell}


def _build_tree(cell: pa.Table) -> pa.Table:
    """Build a cell's cover tree and serialize it in chunks, with its points' node ids and counts."""
    cell = cell.sort_by("node")
    tree = CoverTree(pc.list_flatten(cell["unit"]).to_numpy().reshape(len(cell), -1))
    buffer = io.BytesIO()
    np.savez(
        buffer,
        nodes=cell["node"].to_numpy(),
        counts=cell["count"].to_numpy(),
        **vars(tree),
    )
    serialized = buffer.getvalue()
    offsets = np.arange(0, len(serialized), TREE_CHUNK_BYTES)
    chunks = [serialized[offset : offset + TREE_CHUNK_BYTES] for offset in offsets]
    cell_ids = pa.repeat(cell["cell"][0], len(chunks))
    return pa.table({"cell": cell_ids, "offset": offsets, "piece": chunks})


def _read_tree(chunks: pa.Table) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    arrays = dict(
        np.load(io.BytesIO(b"".join(chunks.sort_by("offset")["piece"].to_pylist())))
    )
    return arrays.pop("nodes"), arrays.pop("counts"), CoverTree.from_arrays(arrays)


def _traverse_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return (node, n_found, partner) rows for a pair of cells, or for a cell paired with itself."""
    sides = (tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"])))
    nodes, counts, trees = zip(*[_read_tree(side) for side in sides if len(side)])
    nodes = np.concatenate(nodes)
    counts = np.concatenate(counts)
    left = trees[0]
    right = trees[-1]
    right_offset = len(nodes) - len(right.points)

    left_counts = left.sum_up(counts)
    right_counts = right.sum_up(counts[right_offset:])
    left_matches = np.zeros_like(left_counts)
    right_matches = np.zeros_like(right_counts)
    roots = np.arange(len(nodes))
    self_matched = np.zeros(len(nodes), bool)
    for left_nodes, right_nodes in find_linked_node_pairs(left, right, min_cosine):
        np.add.at(left_matches, left_nodes, right_counts[right_nodes])
        np.add.at(right_matches, right_nodes, left_counts[left_nodes])
        merge_roots(
            roots, left.centres[left_nodes], right_offset + right.centres[right_nodes]
        )
        if right is left:
            self_matched[left.members(left_nodes[left_nodes == right_nodes])] = True
    for tree, match_counts, offset in (
        (left, left_matches, 0),
        (right, right_matches, right_offset),
    ):
        linked = np.flatnonzero(match_counts)
        centres = np.repeat(tree.centres[linked], tree.sizes[linked])
        merge_roots(roots, offset + tree.members(linked), offset + centres)

    if right is left:
        # Exact duplicates must link even at a threshold of 1, where rounding can lower their cosine.
        n_found = left.push_down(left_matches) + counts * ~self_matched
    else:
        n_found = np.concatenate(
            (left.push_down(left_matches), right.push_down(right_matches))
        )
    matches = pa.table({"node": nodes, "n_found": n_found, "partner": nodes[roots]})
    return matches.filter(n_found > 0)
