"""Test prefix token counts against tokenizing each prefix independently."""

import random

import pytest
from tokenizers import Tokenizer

from tablewright.llm import queries, token_counts
from tablewright.llm.merges import MergeTable, tokenizer_path
from tests.comparing import assert_same_rows

FRAGMENTS = (
    *(
        "a",
        "the",
        "aaaa",
        "ing",
        "é",
        "日本",
        "😀",
        "1",
        "23",
        ".",
        ",",
        "==",
        "<|",
        "<|endoftext|>",
    ),
    *(
        "'",
        "re",
        "'ll",
        "'s",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "\x85",
        "\u180e",
        "\u3000",
    ),
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_prefix_counts_match_reference_tokenizer(path, count):
    rng = random.Random(0)
    counter = token_counts.PrefixCounter(MergeTable(path))
    for _ in range(3_000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9)))
        expected = [count(text[:end]) for end in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == expected, text


def test_total_tokens_handles_edge_case_rows(documents, awkward_rows, path, count):
    counts_df = token_counts.with_prefix_counts(documents(awkward_rows), path)
    expected = [(doc_id, count(text)) for doc_id, text in awkward_rows]
    assert_same_rows(counts_df.select("doc_id", token_counts.total_tokens()), expected)
    assert token_counts.with_prefix_counts(documents([]), path).collect() == []


def test_stored_counts_support_truncation_and_prefix_lookup(
    documents, output, path, count
):
    text = "Understanding internationalization  isn't   free, señor 😀"
    budgets = range(-1, 16)
    counts_df = token_counts.with_prefix_counts(documents([(1, text)]), path)
    stored_df = output.write_table("counts", counts_df)
    prefixes = [text[:end] for end in range(len(text) + 1)]

    truncated = stored_df.select(
        *[token_counts.truncate("text", budget) for budget in budgets]
    ).first()
    assert list(truncated) == [
        max((p for p in prefixes if count(p) <= n), default="") for n in budgets
    ]
    lengths = (0, 11, 13, 1_000)
    prefix_counts = stored_df.select(
        *map(token_counts.tokens_of_prefix, lengths)
    ).first()
    assert list(prefix_counts) == [count(text[:length]) for length in lengths]


def test_rejects_non_byte_level_tokenizer(documents):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.with_prefix_counts(
            documents([]), tokenizer_path(queries.WORD_TOKENIZER)
        )


def test_query_flags_documents_over_token_budget(spark, small_dir, count):
    docs = (
        queries.load(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 512)
        for doc_id, text in docs
    ]
    assert_same_rows(queries.check_token_budgets(spark, small_dir), expected)
