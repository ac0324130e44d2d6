"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from tablewright.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpora import ascii_lower, random_words

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_overlap(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 10, len(words)) + 1):
                if words[start:end] in ngram_index:
                    hit_positions.update(range(start, end))
                    item_ids |= ngram_index[words[start:end]]
        yield doc_id, len(words), len(hit_positions), sorted(hit_positions), sorted(
            item_ids - {None}
        ), bool(hit_positions)


def expand_hit_spans(result_df):
    for doc_id, n_words, n_hit, spans, item_ids, contaminated in result_df.collect():
        hit_positions = [
            position for start, end in spans for position in range(start, end)
        ]
        yield doc_id, n_words, n_hit, hit_positions, item_ids, contaminated


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_finds_all_ngram_matches(documents, frame, awkward_rows, broadcast_rows):
    rng = random.Random(broadcast_rows)
    passages = [random_words(rng, length, 400) for length in [*range(1, 14), 30, 300]]
    passages += [random_words(rng, 12, 2) for _ in range(5)] + [["echo"] * 11]
    items = [
        (item_id, ", ".join(words).upper()) for item_id, words in enumerate(passages)
    ]
    items += [
        items[12],
        (50, items[12][1]),
        (None, "éa ΟΔΟΣ"),
        (51, None),
        (52, "?!"),
        (53, "ÉA"),
    ]

    rows = [
        (100, " ".join(random_words(rng, 3_000, 2))),
        (100, "echo " * 600),
        (101, "éa_ΟΔΟΣ"),
    ]
    for doc_id in range(102, 400):
        words = random_words(rng, rng.choice([0, 1, 2, rng.randrange(235, 265)]), 400)
        words += rng.choice(passages)[rng.choice([0, 0, 1, 3]) :]
        rows.append(
            (doc_id, " ".join(words + random_words(rng, rng.choice([0, 1, 20]), 400)))
        )
    rows += [*awkward_rows, rows[-1], (None, items[11][1])]
    result_df = find_contamination(
        documents(rows), frame(items, BENCHMARK_SCHEMA), 10, broadcast_rows
    )
    assert_same_rows(expand_hit_spans(result_df), brute_force_overlap(rows, items))


def test_matches_long_benchmark_item_in_full(documents, frame):
    text = " ".join(f"w{i}" for i in range(100_000))
    result_df = find_contamination(
        documents([(1, f"see {text}")]), frame([(7, text)], BENCHMARK_SCHEMA)
    )
    assert_same_rows(result_df.drop("spans"), [(1, 100_001, 100_000, [7], True)])


def test_drops_only_contaminated_rows(documents, frame):
    rows = [
        (1, "The secret ANSWER!"),
        (1, "the answer"),
        (2, None),
        (None, "secret answer"),
    ]
    docs = documents(rows)
    clean_df = drop_contaminated(docs, frame([(1, "secret answer")], BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1:3])


def test_empty_inputs_produce_no_matches(documents, frame):
    result_df = find_contamination(
        documents([(1, "two words")]), frame([], BENCHMARK_SCHEMA)
    )
    assert_same_rows(result_df, [(1, 2, 0, [], [], False)])
    assert (
        find_contamination(documents([]), frame([(1, "a")], BENCHMARK_SCHEMA)).collect()
        == []
    )
