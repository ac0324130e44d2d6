"""Detect and redact PII, using regexes for fixed formats and a skip-chain CRF tagger for the rest."""

import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from tablewright.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from tablewright.llm.pii_patterns import KINDS, Span, pattern_spans
from tablewright.llm.skip_chain import SkipChainCrf, TokenGraph
from tablewright.llm.text import text_or_empty
from tablewright.llm.training import SampleLimits, labelled_sample
from tablewright.llm.workers import batch_column, memoize

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
DEFAULT_SAMPLE_LIMITS = SampleLimits(max_rows=4_000, max_bytes=4 * 2**20)
BATCH_DOCUMENTS = 8
TEMPLATE_BUCKETS = 2**16
TOKEN_CACHE_SIZE = 2**18
# Each template is (token feature, offset relative to the current token).
FEATURE_TEMPLATES = (
    *[("word", offset) for offset in (-2, -1, 0, 1)],
    *[("shape", offset) for offset in (-1, 0, 1)],
    *[("gap", offset) for offset in (-1, 0)],
    ("word_and_gap", -1),
    ("shape_and_length", 0),
)

# A token is a word plus its trailing non-word characters (the gap). If a text starts with a gap,
# its first token has an empty word.
_TOKEN = re.compile(r"\w+\W*|\W+")
_WORD = re.compile(r"\w*")
_TOKEN_FEATURES = ("word", "gap", "word_and_gap", "shape", "shape_and_length")
_RECORD_DTYPE = np.dtype(
    [(name, "=u4") for name in ("length", "word_length", "key", *_TOKEN_FEATURES)]
)
_pack_record = struct.Struct(f"={len(_RECORD_DTYPE)}I").pack
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _word_shape(word: str) -> bytes:
    char_class = (
        b"a" if word.isalpha() else b"9" if word.isdigit() else b"a9" if word else b""
    )
    case = (
        b"x"
        if word.islower()
        else b"X" if word.isupper() else b"Xx" if word.istitle() else b"?"
    )
    return char_class + case


def _encode_token(token: str) -> bytes:
    """Pack a token into a ``_RECORD_DTYPE`` record.

    Words with a capital or digit get a similarity key that ignores case and a trailing "s".
    """
    word = _WORD.match(token)[0]
    casefolded = word.casefold().encode()
    gap = token[len(word) :].encode()
    shape = _word_shape(word)
    key = (
        crc32(casefolded.removesuffix(b"s")) if len(word) > 2 and shape != b"ax" else 0
    )
    length_bin = min(len(word), 5 + len(word).bit_length())
    features = (
        crc32(casefolded),
        crc32(gap),
        crc32(casefolded + gap),
        crc32(shape),
        crc32(shape, length_bin),
    )
    return _pack_record(len(token), len(word), key, *features)


_encode_token_cached = memoize(_encode_token, TOKEN_CACHE_SIZE)


class _TokenBatch:
    """A tokenized batch of texts, with each word's offsets within its text and the token graph."""

    def __init__(self, texts: Sequence[str]):
        packed = [
            b"".join(map(_encode_token_cached, _TOKEN.findall(text))) for text in texts
        ]
        records = np.frombuffer(b"".join(packed), _RECORD_DTYPE)
        self.offsets = lengths_to_offsets(
            [len(buffer) // _RECORD_DTYPE.itemsize for buffer in packed]
        )
        self.texts = offsets_to_row_indices(self.offsets)
        char_offsets = lengths_to_offsets(records["length"])
        self.starts = char_offsets[:-1] - char_offsets[self.offsets[self.texts]]
        self.ends = self.starts + records["word_length"]

        positions = np.arange(len(records))
        n_before = positions - self.offsets[self.texts]
        n_after = self.offsets[self.texts + 1] - positions
        features = np.empty((len(FEATURE_TEMPLATES), len(records)), np.int32)
        for row, (feature, offset) in enumerate(FEATURE_TEMPLATES):
            in_bounds = n_before >= -offset if offset < 0 else n_after > offset
            buckets = np.roll(records[feature], -offset) % TEMPLATE_BUCKETS * in_bounds
            features[row] = row * TEMPLATE_BUCKETS + buckets
        self.graph = TokenGraph.build(features, records["key"], self.offsets)

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each token with 1 + the kind index of a span overlapping its word, or 0 if none."""
        labels = np.zeros(len(self.starts), int)
        for first, last, doc_spans in zip(self.offsets, self.offsets[1:], spans):
            for kind, start, end in doc_spans:
                overlaps = (self.starts[first:last] < end) & (
                    self.ends[first:last] > start
                )
                labels[first:last][overlaps] = 1 + kinds.index(kind)
        return labels

    def spans(self, labels: np.ndarray, kinds: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text, merging consecutive words that have the same label."""
        spans: list[list[Span]] = [[] for _ in self.offsets[1:]]
        labels = labels * (self.ends > self.starts)
        for pos in np.flatnonzero(labels):
            doc_spans = spans[self.texts[pos]]
            start = (
                doc_spans.pop().start
                if doc_spans and labels[pos - 1] == labels[pos]
                else self.starts[pos]
            )
            doc_spans.append(
                Span(kinds[labels[pos] - 1], int(start), int(self.ends[pos]))
            )
        return spans


@dataclass(frozen=True)
class PiiTagger:
    """Sequence tagger for the span ``kinds`` seen in training, such as names or credentials."""

    kinds: tuple[str, ...]
    field: SkipChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
        n_steps: int = 800,
    ) -> "PiiTagger":
        """Train on (doc_id, text, spans) rows, capped by ``sample``; spans follow ``SPANS_SCHEMA``.

        An empty span list marks a text as free of PII. Rows and spans containing a null are
        skipped, as are spans of a kind covered by the regex patterns. If no spans remain, the
        tagger detects nothing.
        """
        labels = docs.select("doc_id", col("spans").alias("label"))
        with labelled_sample(docs, labels, sample) as examples:
            rows = examples.toArrow().sort_by("doc_id").to_pylist()
        np.random.default_rng(0).shuffle(rows)
        spans = [[Span(**span) for span in row["label"] if span] for row in rows]
        spans = [
            [s for s in doc_spans if None not in s and s.kind not in KINDS]
            for doc_spans in spans
        ]
        kinds = tuple(sorted({span.kind for doc_spans in spans for span in doc_spans}))

        batches = []
        for start in range(0, len(rows) if kinds else 0, BATCH_DOCUMENTS):
            batch = slice(start, start + BATCH_DOCUMENTS)
            tokens = _TokenBatch([row["text"] for row in rows[batch]])
            batches.append((tokens.graph, tokens.labels(spans[batch], kinds)))
        n_features = len(FEATURE_TEMPLATES) * TEMPLATE_BUCKETS
        return cls(
            kinds, SkipChainCrf.fit(batches, n_features, 1 + len(kinds), n_steps)
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each text from the most probable label of each token."""
        tokens = _TokenBatch(texts)
        return tokens.spans(
            self.field.marginals(tokens.graph).argmax(axis=1), self.kinds
        )


def detect_pii(text: Column | str, tagger: PiiTagger | None = None) -> Column:
    """Return a text's PII spans as ``SPANS_SCHEMA``, sorted by start and then in ``KINDS`` order.

    Offsets are in code points. The result has all regex matches, plus any tagger spans that do not
    overlap them. A null or empty text has no spans. Label ties resolve to the background class.
    Each text is processed independently and without truncation, so duplicate rows get the same
    spans and an empty table yields none.
    """

    def detect_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        spans = list(map(pattern_spans, texts))
        if tagger:
            spans = list(map(_merge_spans, spans, tagger.tag(texts)))
        return pa.array(spans, _SPANS_ARROW_TYPE)

    return batch_column(detect_batch, text_or_empty(text), SPANS_SCHEMA)


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each of the sorted spans with ``[KIND]``; overlapping spans share one placeholder."""

    def redact_batch(batch: pa.Array) -> pa.Array:
        return pa.array([_redact_text(**row) for row in batch.to_pylist()], pa.string())

    spans_or_empty = coalesce(spans, array()).alias("spans")
    return batch_column(
        redact_batch,
        F.struct(text_or_empty(text).alias("text"), spans_or_empty),
        "string",
    )


def _merge_spans(matched: list[Span], tagged: list[Span]) -> list[Span]:
    if not tagged:
        return matched
    starts = [span.start for span in matched]
    max_ends = np.maximum.accumulate([0, *(span.end for span in matched)])
    max_ends = max_ends[np.searchsorted(starts, [span.end for span in tagged])]
    non_overlapping = [span for span, end in zip(tagged, max_ends) if end <= span.start]
    return sorted(matched + non_overlapping, key=lambda span: span.start)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
