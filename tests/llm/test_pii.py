"""Tests for PII regex patterns, the skip-chain CRF and the tagger. All PII here is synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tablewright.llm.pii import SPANS_SCHEMA, PiiTagger, detect_pii, redact
from tablewright.llm.pii_patterns import KINDS, pattern_spans
from tablewright.llm.queries import build_pii_report
from tablewright.llm.skip_chain import SkipChainCrf, TokenGraph
from tests.comparing import assert_same_rows

ANNOTATED_SCHEMA = f"doc_id long, text string, spans {SPANS_SCHEMA}"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 12 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"a.@.-+ ()é😀٣",
        "b.c",
        "1.",
        "25.",
        "256",
        "007",
        "+1",
        "4242",
        "4242 4242",
        "0",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=14))
        expected = [
            (kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_valid_match(kind, match[0])
        ]
        assert pattern_spans(text) == sorted(expected, key=lambda span: span[1]), text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(KINDS)


def test_long_runs_are_searched_in_linear_time():
    assert (
        pattern_spans("a" * 10**6 + "@ " + "9" * 10**5 + ".1.1.1 " + "1" * 10**5) == []
    )


@pytest.mark.parametrize(
    ("keys", "tolerance"), [([0] * 6, 0.005), ([7, 0, 0, 7, 0, 7], 0.05)]
)
def test_crf_marginals_match_exact_enumeration(keys, tolerance):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(6, 3))
    chain = rng.normal(size=(3, 3)) / 2
    skip = np.eye(3)
    graph = TokenGraph.build(np.arange(6)[None], np.array(keys), np.array([0, 6]))
    mentions = np.flatnonzero(keys)
    exact = np.zeros((6, 3))
    for labels in map(np.array, product(range(3), repeat=6)):
        score = weights[range(6), labels].sum() + chain[labels[:-1], labels[1:]].sum()
        score += skip[labels[mentions[:-1]], labels[mentions[1:]]].sum()
        exact[range(6), labels] += np.exp(score)
    marginals = SkipChainCrf(weights, chain, skip).marginals(graph)
    assert marginals == pytest.approx(exact / exact[0].sum(), abs=tolerance)


def make_annotated_document(rng):
    """Return a synthetic text and its name spans.

    A person and a similar-looking place each appear twice, with and without a context cue.
    """
    person, place = ("".join(rng.choices("bdeiklmnoru", k=7)).title() for _ in range(2))
    mentions = rng.sample([f"Dr. {person}", person, f"near {place}", place], 4)
    fillers = [
        " ".join(rng.choices(["and", "then", "we", "saw", "it"], k=6)) for _ in mentions
    ]
    text = " ".join(
        f"{filler} {mention} too" for filler, mention in zip(fillers, mentions)
    )
    return text, [("name", *match.span()) for match in re.finditer(person, text)]


@pytest.fixture(scope="module")
def tagger(frame):
    rng = random.Random(1)
    rows = [(doc_id, *make_annotated_document(rng)) for doc_id in range(600)]
    rows += [
        (600, None, []),
        (601, "x", None),
        (602, "x", [None, (None, 0, 1)]),
        (None, "x", []),
    ]
    return PiiTagger.fit(frame(rows, ANNOTATED_SCHEMA), n_steps=200)


def test_skip_edges_label_mentions_without_context_cues(tagger):
    rng = random.Random(2)
    texts, gold_spans = zip(*[make_annotated_document(rng) for _ in range(200)])
    chain_only = replace(
        tagger, field=replace(tagger.field, skip=0 * tagger.field.skip)
    )
    skip_chain_accuracy, chain_only_accuracy = (
        np.mean(
            [predicted == gold for predicted, gold in zip(model.tag(texts), gold_spans)]
        )
        for model in (tagger, chain_only)
    )
    assert skip_chain_accuracy >= 0.95 and chain_only_accuracy <= 0.6
    assert tagger.tag(texts[:20]) == [tagger.tag([text])[0] for text in texts[:20]]


def test_redacts_detected_spans_and_preserves_clean_text(
    documents, awkward_rows, tagger
):
    text = "😀 we saw Dr. Orlenko too and then we saw Orlenko too, al@mail.example +4242424242422"
    docs_df = documents([*awkward_rows, (99, text)]).withColumn(
        "spans", detect_pii("text", tagger)
    )
    redacted = "😀 we saw Dr. [NAME] too and then we saw [NAME] too, [EMAIL] [PHONE]"
    expected = [
        *[(doc_id, text or "") for doc_id, text in awkward_rows],
        (99, redacted),
    ]
    assert_same_rows(docs_df.select("doc_id", redact("text", "spans")), expected)


def test_report_lists_pattern_spans_without_annotations(documents, frame):
    docs_df = documents([(1, "é 10.0.0.1@a.example 4242 4242 4242 4242"), (2, None)])
    span_list = "email:2:20,ip:2:10,card:21:40"
    spans_hash, empty_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (span_list, "")
    )
    expected = [(1, 1, 1, 1, 0, spans_hash, span_list), (2, 0, 0, 0, 0, empty_hash, "")]
    assert_same_rows(build_pii_report(docs_df, frame([], ANNOTATED_SCHEMA)), expected)
    assert documents([]).select(detect_pii("text")).collect() == []
