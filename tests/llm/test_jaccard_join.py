"""Test the Jaccard similarity join against brute force, and its filters in isolation."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from tablewright.llm.shingles import SimilarityConfig, compute_parity_bitmap
from tests.comparing import assert_same_rows
from tests.llm.corpora import ascii_lower, random_words, smallest_reachable


def brute_force_clusters(rows, similarity):
    def get_shingles(text):
        words = ascii_lower(text).encode().split()
        width = similarity.shingle_words
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and overlap >= similarity.threshold * (len(a) + len(b) - overlap)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in smallest_reachable(shingle_sets, edges).items()
    ]


def make_near_duplicates(rng):
    """Generate texts by repeated copying with small edits, so many pairs are near any threshold."""
    texts = []
    for length, n_variants in [(3, 20), (12, 40), (40, 60), (150, 200), (900, 25)]:
        variants = [random_words(rng, length)]
        for _ in range(n_variants):
            words = rng.choice(variants[:8]).copy()
            for _ in range(rng.randint(0, 1 + length // 50)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 1)] = random_words(
                    rng, rng.randint(0, 2), 8
                )
            variants.append(words)
        texts += map(" ".join, variants[1:])
    return texts


@pytest.mark.parametrize("threshold", [Fraction(1, 10), Fraction(1, 2), 0.8, 0.85, 1])
def test_filters_have_no_false_negatives_at_threshold(threshold):
    rng = np.random.default_rng(0)
    similarity = SimilarityConfig(threshold=threshold)
    for _ in range(600):
        union_size = int(rng.choice([rng.integers(1, 30), rng.integers(30, 400)]))
        overlap = similarity.min_overlap(union_size)
        tokens = rng.integers(-(2**63), 2**63, union_size)
        counts = rng.choice([2, 100, 5_000], union_size, p=rng.dirichlet([0.3] * 3))
        if rng.random() < 0.5:
            counts[::-1].sort()
        split_index = rng.integers(overlap, union_size + 1)
        a, b = np.arange(split_index), np.r_[:overlap, split_index:union_size]

        signatures_a, signatures_b = (
            similarity.signatures(len(s), tokens[s], counts[s]) for s in (a, b)
        )
        assert any(
            signatures_a[key] >= len(b) and signatures_b[key] >= len(a)
            for key in signatures_a.keys() & signatures_b
        )
        probes = [
            set(np.sort(tokens[s])[: similarity.probe_length(len(s))]) for s in (a, b)
        ]
        assert len(probes[0] - probes[1]) <= similarity.max_private(len(a))
        bitmap_diff = (
            compute_parity_bitmap(tokens[a]) ^ compute_parity_bitmap(tokens[b])
        ).view(np.uint64)
        assert np.bitwise_count(bitmap_diff).sum() <= union_size - overlap


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.random.default_rng(1).integers(0, 2**63, 10_000)
    rare_signatures = SimilarityConfig().signatures(10_000, tokens, np.full(10_000, 2))
    frequent_signatures = SimilarityConfig().signatures(
        10_000, tokens, np.full(10_000, 10**9)
    )
    assert rare_signatures.keys() <= set(tokens) and len(rare_signatures) == 2_001
    assert (
        frequent_signatures.keys().isdisjoint(tokens)
        and len(frequent_signatures) < 30_000
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, Fraction(85, 100)), SimilarityConfig(1, 0.7)]
)
def test_clusters_match_brute_force(documents, awkward_rows, similarity):
    rng = random.Random(3)
    texts = make_near_duplicates(rng) + [
        " ".join(random_words(rng, 7, 14)) for _ in range(150)
    ]
    texts += [
        "ONE",
        "One  Two\tthree",
        "one two three",
        "É",
        "é",
        awkward_rows[8][1] + " more",
    ]
    rows = [*zip(rng.sample(range(100, 2**62), len(texts)), texts), *awkward_rows]
    clusters_df = cluster_similar_documents(documents(rows), similarity, tile_side=8)
    assert_same_rows(clusters_df.drop("n_rows"), brute_force_clusters(rows, similarity))
    assert_same_rows(
        clusters_df.filter("n_rows > 1").select("doc_id", "n_rows"), [(4, 2)]
    )


def test_finds_all_similar_pairs_of_distinct_sets(documents):
    rng = random.Random(4)
    word_sets = [frozenset(random_words(rng, 9, 10)) for _ in range(200)]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(word_sets)]
    pairs_df, membership_df = find_similar_pairs(
        documents(rows), SimilarityConfig(1, 0.75), tile_side=16
    )
    all_pairs = combinations(sorted(set(map(word_sets.index, word_sets))), 2)
    scored_pairs = [
        (a, b, len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]))
        for a, b in all_pairs
    ]
    assert_same_rows(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.75])
    assert_same_rows(membership_df, enumerate(map(word_sets.index, word_sets)))


def test_keeps_one_row_per_cluster(documents):
    text = " ".join(random_words(random.Random(0), 100))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, "other"),
        (5, None),
        (6, None),
    ]
    docs = documents([*rows, (None, text)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), zip([2, 4, 5, 6, None]))


def test_empty_input_returns_no_clusters(documents):
    assert cluster_similar_documents(documents([])).collect() == []
