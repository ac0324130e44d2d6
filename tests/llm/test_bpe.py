"""Test the BPE transducer, merge table and codec against the tokenizers library."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.bpe import BpeCodec
from tablewright.llm.merges import MergeTable, tokenizer_path
from tablewright.llm.transducer import Transducer, compile_transducer
from tests.comparing import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def expected(path):
    """Return a function that gives the reference tokenizer's token IDs and decoded text."""
    tokenizer = Tokenizer.from_file(path)

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


def build_transducer(directory, lexicon):
    (directory / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(directory / "lexicon"))


WORDS = st.text("abé\x00😀", max_size=5)


@settings(max_examples=200)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=4)), st.lists(WORDS))
def test_transducer_lookup_matches_dict_lookup(tmp_path, lexicon, extra_words):
    words = [*lexicon, *extra_words]
    ids, in_lexicon = build_transducer(tmp_path, lexicon).lookup(
        pa.array(words, pa.string())
    )
    assert ids.to_pylist() == [lexicon.get(word, []) for word in words]
    assert list(in_lexicon) == [word in lexicon for word in words]


def test_transducer_shares_suffix_states(tmp_path):
    suffixes = {"alk": [], "alked": [8], "alking": [9]}
    lexicon = {
        prefix + suffix: [ord(prefix), *ids]
        for prefix in "btw"
        for suffix, ids in suffixes.items()
    }
    # Expected states: start, after the first letter, a, l, k, e, i, n, end of word, and final.
    assert build_transducer(tmp_path, lexicon).n_states == 10


def test_batch_and_scalar_merges_match_reference_tokenizer(path, expected):
    rng = random.Random(0)
    merge_table = MergeTable(path)
    pieces = [
        "".join(rng.choices("aaeinrst", k=rng.randint(1, 40))) for _ in range(2_000)
    ]
    pieces += ["a" * length for length in range(1, 70)]
    expected_ids = [expected(piece)[0] for piece in pieces]
    assert (
        merge_table.merge_in_step(pieces).to_pylist()
        == list(map(merge_table.merge, pieces))
        == expected_ids
    )


@pytest.mark.parametrize("max_words", [0, 100_000])
def test_lexicon_does_not_affect_token_ids(
    documents, awkward_rows, path, expected, max_words
):
    docs = documents(awkward_rows)
    codec = BpeCodec.compile(docs, path, max_words)
    _, in_lexicon = Transducer(SparkFiles.get(codec.lexicon_file)).lookup(
        pa.array(["word7", "one"])
    )
    assert list(in_lexicon) == [max_words > 0, False]
    actual = to_tuples(codec.decode(codec.encode(docs)))
    assert actual == [
        (doc_id, len(expected(text)[0]), *expected(text))
        for doc_id, text in awkward_rows
    ]
    decoded_df = codec.decode(codec.encode(docs, packed=True))
    assert to_tuples(decoded_df) == to_tuples(codec.round_trip(docs, packed=True))


def test_decode_skips_unknown_ids_and_handles_empty_input(documents, frame, path):
    codec = BpeCodec.compile(documents([]), path)
    assert codec.decode(codec.encode(documents([]))).collect() == []
    ids_df = frame(
        [(None,), ([],), ([320, None, -1, 10**6, 49_407],)], "ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in codec.decode(ids_df).collect()]
    assert decoded == ["", "", "a</w> <|endoftext|>"]
    null_text_df = codec.decode(codec.encode(documents([(1, None)]), packed=True))
    assert to_tuples(null_text_df) == [(1, 0, b"", "")]


def test_rejects_whitespace_preserving_tokenizer(documents):
    with pytest.raises(ValueError, match="white space"):
        BpeCodec.compile(documents([]), tokenizer_path(queries.BYTE_TOKENIZER))


def test_round_trip_query_hashes_ids_and_decoded_text(spark, small_dir, expected):
    def build_expected_row(doc_id, text):
        ids, decoded = expected(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        return (
            doc_id,
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    rows = (
        queries.load(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.bpe_round_trip(spark, small_dir),
        [build_expected_row(*row) for row in rows],
    )
