"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are grouped, and a lossless prefilter excludes sets that cannot match.
2. Token frequencies are computed for the remaining sets, which are indexed by prefix signature.
3. Every set in a signature's bucket is verified against the pivot, the bucket's most typical set.
   This connects a group of near-duplicates with one comparison per member.
4. In buckets that still span multiple components, all cross-component pairs that pass the filters
   are verified, in tiles of bounded size. This ensures that no link between components is missed.
"""

from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tablewright.llm.arrays import stack_rows
from tablewright.llm.components import connected_components
from tablewright.llm.shingles import (
    PARITY_LONGS,
    SimilarityConfig,
    compute_parity_bitmap,
)
from tablewright.llm.shuffles import (
    hint_build_side,
    salted_join,
    materialize_and_cleanup,
)
from tablewright.llm.text import text_or_empty
from tablewright.llm.workers import map_batches
from tablewright.sources.scratch import release

DEFAULT_SIMILARITY = SimilarityConfig()
TILE_SIZE = 256


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return a materialized DataFrame of (doc_id, n_rows, n_shingles, component_id) per document.

    component_id is the smallest doc_id in the document's connected component. Text is split on
    ASCII whitespace, with A-Z lower-cased. Documents with null text or no words are never linked.
    The ``n_rows`` rows that share a doc_id count as one document; if their texts differ, one is
    selected by hash. Rows with a null doc_id are dropped. The threshold is inclusive. Texts are
    never truncated, other columns are ignored, and an empty input produces an empty result.
    """
    members, groups, sets = _group_by_shingle_set(docs, similarity)
    components = _find_components(sets, similarity, tile_side)

    roots = groups.join(components, "node", "left")
    roots = roots.select("digest", coalesce("root", "node").alias("root"))
    labelled = _assign_roots(members, groups, roots)
    result = materialize_and_cleanup(
        labelled.selectExpr("doc_id", "n_rows", "n_shingles", "root AS component_id")
    )
    release(members, groups, sets, components)
    return result


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_side: int = TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Return all links (a, b, similarity) with a < b, and a (doc_id, representative) mapping.

    Both DataFrames are materialized. Links are listed between representatives, the smallest doc_id
    for each distinct shingle set. A group of near-duplicates has a quadratic number of links, so
    prefer ``cluster_similar_documents``, which handles input rows in the same way.
    """
    members, groups, sets = _group_by_shingle_set(docs, similarity)
    postings = _build_postings(sets, similarity)
    unresolved = _find_multi_component_buckets(
        postings.withColumn("root", col("doc_id"))
    )
    candidates = _generate_cross_component_pairs(
        unresolved, sets, similarity, tile_side
    ).toDF("x", "y")
    links = _verify_pairs(
        candidates.selectExpr("least(x, y)", "greatest(x, y)"), sets, similarity
    )
    labelled = _assign_roots(
        members, groups, groups.selectExpr("digest", "node AS root")
    )
    membership = materialize_and_cleanup(
        labelled.selectExpr("doc_id", "root AS representative")
    )
    release(members, groups, sets, postings, unresolved)
    return links, membership


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one unchanged row per component (smallest doc_id), plus all rows with a null doc_id."""
    clusters = cluster_similar_documents(docs, similarity)
    is_canonical = col("doc_id") == col("component_id")
    has_duplicate_id = col("n_rows") > 1

    def filter_docs(condition: Column, how: str) -> DataFrame:
        ids = hint_build_side(clusters.filter(condition).select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs(~is_canonical | has_duplicate_id, "left_anti")
    if clusters.filter(is_canonical & has_duplicate_id).count() == 0:
        return unique_docs
    return unique_docs.union(
        filter_docs(is_canonical & has_duplicate_id, "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def _group_by_shingle_set(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the documents, their groups of identical shingle sets, and the candidate sets."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    texts = texts.filter(col("doc_id").isNotNull())
    members = _prefilter_documents(texts, similarity)
    groups = materialize_and_cleanup(
        members.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            count("*").alias("count"),
            bool_and("may_link").alias("may_link"),
        )
    )
    candidate_ids = hint_build_side(
        groups.filter("may_link").select(col("node").alias("doc_id"))
    )
    return (
        members,
        groups,
        _materialize_shingle_sets(
            texts.join(candidate_ids, "doc_id", "left_semi"), similarity
        ),
    )


def _assign_roots(members: DataFrame, groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Look up each document's ``root`` by digest. A document with no words is its own root."""
    labelled = salted_join(members, roots, "digest", spread_by="doc_id", counts=groups)
    return labelled.withColumn("root", expr("if(n_shingles > 0, root, doc_id)"))


def _prefilter_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (doc_id, n_rows, digest, n_shingles, may_link) rows in a single pass over the texts.

    A set cannot link if too many of its probe tokens appear in no other probe. This check needs one
    aggregation over a subset of the tokens, and lets most sets skip the token frequency join.
    """
    schema = "doc_id long, digest binary, n_shingles long, max_private long, probe array<long>"
    probes = materialize_and_cleanup(
        map_batches(texts, partial(_compute_probe_batch, similarity), schema)
    )
    tokens = probes.select("doc_id", explode("probe").alias("token"))
    token_counts = tokens.groupBy("token").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    unique_counts = (
        token_counts.filter("n = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )

    selected_set = F.max(struct("digest", "n_shingles", "max_private")).alias("set")
    members = probes.groupBy("doc_id").agg(count("*").alias("n_rows"), selected_set)
    members = members.select("doc_id", "n_rows", "set.*").join(
        unique_counts, "doc_id", "left"
    )
    may_link = expr(
        "n_shingles > 0 AND (n_rows > 1 OR coalesce(n_private, 0) <= max_private)"
    )
    members = materialize_and_cleanup(
        members.withColumn("may_link", may_link).drop("n_private", "max_private")
    )
    release(probes)
    return members


def _materialize_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row (doc_id, size, tokens, parity) per id, for the text the prefilter selected."""
    schema = (
        "doc_id long, digest binary, size long, tokens array<long>, parity array<long>"
    )
    sets = map_batches(texts, partial(_compute_set_batch, similarity), schema)
    selected_set = max_by(struct("size", "tokens", "parity"), "digest").alias("set")
    return materialize_and_cleanup(
        sets.groupBy("doc_id").agg(selected_set).select("doc_id", "set.*")
    )


def _find_components(
    sets: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    postings = _build_postings(sets, similarity)
    pivot_pairs = postings.filter("doc_id != pivot.doc_id")
    pivot_pairs = pivot_pairs.filter("size <= pivot.reach AND pivot.size <= reach")
    links = _verify_pairs(
        pivot_pairs.select("pivot.doc_id", "doc_id"), sets, similarity
    )
    components = connected_components(links.select("a", "b"))

    labelled = postings.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialize_and_cleanup(
        labelled.withColumn("root", coalesce("root", "doc_id")).drop("pivot")
    )
    unresolved = _find_multi_component_buckets(labelled)
    cross_links = _verify_pairs(
        _generate_cross_component_pairs(unresolved, sets, similarity, tile_side),
        sets,
        similarity,
    )
    if cross_links.count():
        partial_components = components
        components = connected_components(
            partial_components.union(cross_links.select("a", "b"))
        )
        release(partial_components)
    release(postings, links, labelled, unresolved, cross_links)
    return components


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index of (signature, doc_id, size, reach, pivot) rows.

    A posting is kept only if its set could match another set in the same bucket.
    """
    tokens = sets.select("doc_id", "size", explode("tokens").alias("token"))
    token_counts = materialize_and_cleanup(
        tokens.groupBy("token").count().filter("count > 1")
    )
    shared_tokens = salted_join(
        tokens, token_counts, "token", spread_by="doc_id", counts=token_counts
    )
    by_set = shared_tokens.repartition("doc_id").groupBy("doc_id", "size")
    by_set = by_set.agg(collect_list(struct("token", "count")).alias("shared"))
    by_set = by_set.select("doc_id", "size", "shared.token", "shared.count")
    schema = "signature long, doc_id long, size long, reach long, typicality double"
    signatures = materialize_and_cleanup(
        map_batches(by_set, partial(_compute_signature_batch, similarity), schema)
    )

    buckets = signatures.groupBy("signature").agg(
        count("*").alias("count"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        F.max(struct("typicality", "doc_id", "size", "reach")).alias("pivot"),
    )
    buckets = materialize_and_cleanup(buckets.filter("count > 1"))
    postings = salted_join(
        signatures, buckets, "signature", spread_by="doc_id", counts=buckets
    )
    postings = postings.filter("size <= max_reach AND min_size <= reach")
    postings = materialize_and_cleanup(
        postings.select("signature", "doc_id", "size", "reach", "pivot")
    )
    release(token_counts, signatures, buckets)
    return postings


def _find_multi_component_buckets(postings: DataFrame) -> DataFrame:
    """Return the postings of buckets with multiple roots, adding the most frequent as ``main``."""
    root_counts = postings.groupBy("signature", "root").agg(count("*").alias("n"))
    buckets = root_counts.groupBy("signature").agg(
        F.sum("n").alias("count"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        max_by("root", "n").alias("main"),
    )
    buckets = materialize_and_cleanup(buckets)
    unresolved = buckets.filter("n_outside > 0")
    unresolved = materialize_and_cleanup(
        salted_join(
            postings, unresolved, "signature", spread_by="doc_id", counts=buckets
        )
    )
    release(buckets)
    return unresolved


def _generate_cross_component_pairs(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Pair each set outside its bucket's main component with that bucket's other components' sets."""
    members = postings.join(sets.select("doc_id", "parity"), "doc_id")
    n_rows, n_columns = (ceil(col(name) / tile_side) for name in ("n_outside", "count"))

    def hash_to_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("doc_id"), n_blocks)

    def explode_blocks(n_blocks: Column) -> Column:
        return explode(sequence(lit(0), n_blocks - 1))

    non_main = members.filter("root != main").withColumn("row", hash_to_block(n_rows))
    non_main = non_main.withColumn("column", explode_blocks(n_columns))
    all_members = members.withColumn("column", hash_to_block(n_columns)).withColumn(
        "row", explode_blocks(n_rows)
    )
    tiles = non_main.alias("a").join(
        all_members.alias("b"), ["signature", "row", "column"]
    )

    hamming_distances = (
        expr(f"bit_count(a.parity[{n}] ^ b.parity[{n}])") for n in range(PARITY_LONGS)
    )
    return (
        tiles.filter("b.root = b.main OR a.root < b.root")
        .filter("a.size <= b.reach AND b.size <= a.reach")
        .filter(
            _meets_threshold(
                reduce(add, hamming_distances), expr("a.size + b.size"), similarity
            )
        )
        .select("a.doc_id", "b.doc_id")
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize (a, b, similarity) for the distinct pairs whose full sets meet the threshold."""
    joined = pairs = materialize_and_cleanup(pairs.toDF("a", "b").distinct())
    for side, other_side in ("ba", "ab"):
        side_tokens = sets.select(
            col("doc_id").alias(side), col("tokens").alias(f"{side}_tokens")
        )
        joined = salted_join(
            joined,
            side_tokens,
            side,
            spread_by=other_side,
            counts=pairs.groupBy(side).count(),
        )
    total_size = F.size("a_tokens").cast("long") + F.size("b_tokens")
    n_shared = F.size(array_intersect("a_tokens", "b_tokens")).cast("long")
    links = joined.filter(
        _meets_threshold(total_size - 2 * n_shared, total_size, similarity)
    )
    links = materialize_and_cleanup(
        links.select("a", "b", (n_shared / (total_size - n_shared)).alias("similarity"))
    )
    release(pairs)
    return links


def _meets_threshold(
    n_unshared: Column, total_size: Column, similarity: SimilarityConfig
) -> Column:
    """Check the threshold in integers, using Jaccard = (total - unshared) / (total + unshared)."""
    numerator, denominator = similarity.threshold.as_integer_ratio()
    return n_unshared.cast("long") * (denominator + numerator) <= total_size * (
        denominator - numerator
    )


def _compute_probe_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sets = similarity.shingle_sets(batch["text"])
    probes = [shingles[: similarity.probe_length(len(shingles))] for shingles in sets]
    return {
        "doc_id": batch["doc_id"],
        "digest": [xxh3_128_digest(shingles) for shingles in sets],
        "n_shingles": [len(shingles) for shingles in sets],
        "max_private": [similarity.max_private(len(shingles)) for shingles in sets],
        "probe": stack_rows(probes, np.int64),
    }


def _compute_set_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    sets = similarity.shingle_sets(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "digest": [xxh3_128_digest(shingles) for shingles in sets],
        "size": [len(shingles) for shingles in sets],
        "tokens": stack_rows(sets, np.int64),
        "parity": stack_rows(
            [compute_parity_bitmap(shingles) for shingles in sets], np.int64
        ),
    }


def _compute_signature_batch(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> dict:
    """Compute each set's prefix signatures and typicality score.

    Typicality is the mean log token frequency, so an original tends to outscore its edited copies.
    """
    sizes = batch["size"].to_pylist()
    tokens, counts = (
        [row.values.to_numpy() for row in batch[name]] for name in ("token", "count")
    )
    signature_maps = list(map(similarity.signatures, sizes, tokens, counts))
    lengths = [len(signatures) for signatures in signature_maps]
    typicality = [
        np.log(np.sort(freqs)).sum() / size for freqs, size in zip(counts, sizes)
    ]
    return {
        "signature": pa.array(
            [key for signatures in signature_maps for key in signatures], pa.int64()
        ),
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), lengths),
        "size": np.repeat(sizes, lengths),
        "reach": pa.array(
            [reach for signatures in signature_maps for reach in signatures.values()],
            pa.int64(),
        ),
        "typicality": np.repeat(typicality, lengths),
    }
