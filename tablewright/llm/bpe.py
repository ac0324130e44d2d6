"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

Words are delimited by ASCII whitespace and keep their case and punctuation. For a word in the
lexicon, a single transducer lookup replaces normalization, pre-tokenization and merging. All other
words fall back to exact BPE merging, so the lexicon affects performance but never the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from tablewright.llm.arrays import list_array, lengths_to_offsets, get_string_buffers
from tablewright.llm.merges import MergeTable, distribute_tokenizer
from tablewright.llm.shuffles import materialize_and_cleanup
from tablewright.llm.text import text_or_empty
from tablewright.llm.transducer import Transducer, compile_transducer
from tablewright.llm.words import Words
from tablewright.llm.workers import batch_column, map_batches
from tablewright.sources.scratch import release
from tablewright.sources.shipping import distribute_file

MAX_LEXICON_WORDS = 2**18
SHORT_WORD_BYTES = 64
PACKED_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec holding the SparkFiles names of this application's tokenizer and lexicon."""

    tokenizer_file: str
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer: str, max_words: int = MAX_LEXICON_WORDS
    ) -> "BpeCodec":
        """Count word frequencies and compile a lexicon of at most ``max_words`` frequent words.

        ``tokenizer`` is the path to a tokenizer that uses end-of-word markers and drops whitespace.
        Words with equal counts are all included or all excluded. A corpus with no words produces
        an empty lexicon.
        """
        _require_word_tokenizer(MergeTable(tokenizer))
        tokenizer_file = distribute_tokenizer(docs.sparkSession, tokenizer)
        texts_df = docs.select(text_or_empty("text").alias("text"))
        counts_df = map_batches(texts_df, _count_words, "word string, n long")
        counts_df = materialize_and_cleanup(
            counts_df.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
        )
        ids = batch_column(
            lambda words: _load_encoder(tokenizer_file).encode(words),
            col("word"),
            "array<int>",
        )
        entries_df = _select_frequent_words(counts_df, max_words).select(
            "word", ids.alias("ids")
        )
        lexicon_row = (
            entries_df.repartition(1)
            .mapInArrow(_compile_lexicon, "lexicon binary")
            .first()
        )
        release(counts_df)
        lexicon_bytes = lexicon_row[0] if lexicon_row else compile_transducer({})
        return cls(
            tokenizer_file,
            distribute_file(docs.sparkSession, lexicon_bytes, ".lexicon"),
        )

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Encode each row of ``docs`` as (doc_id, n_tokens, ids). Null text produces no tokens.

        No special tokens are added, but those already in the text map to their own ids. ``ids`` is
        an array or, if ``packed``, little-endian uint32 bytes that data loaders can memory-map.
        Texts are never truncated. Duplicate rows and rows with a null id are encoded like any
        other, extra columns are ignored, and empty input produces empty output.
        """
        return self._encode_table(docs, packed, decode=False)

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
        return self._encode_table(docs, packed, decode=True)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add or replace ``decoded`` with the space-joined tokens of ``ids`` (packed or unpacked).

        Matches ``tokenizers`` with no decoder configured: end-of-word markers and special tokens
        are kept, and unknown ids are skipped. Null ``ids`` decode to an empty string.
        """

        def decode_batch(ids: pa.Array) -> pa.Array:
            id_lists = ids if pa.types.is_list(ids.type) else _unpack_ids(ids)
            return _decode(id_lists, _load_token_strings(self.tokenizer_file))

        return encoded_df.withColumn(
            "decoded", batch_column(decode_batch, col("ids"), "string")
        )

    def _encode_table(self, docs: DataFrame, packed: bool, decode: bool) -> DataFrame:
        def encode_batch(batch: pa.RecordBatch) -> dict:
            ids = self._encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids": _pack_ids(ids) if packed else ids,
            }
            if decode:
                columns["decoded"] = _decode(
                    ids, _load_token_strings(self.tokenizer_file)
                )
            return columns

        texts_df = docs.select(
            col("doc_id").cast("long"), text_or_empty("text").alias("text")
        )
        schema = (
            f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        )
        return map_batches(
            texts_df, encode_batch, f"{schema}, decoded string" if decode else schema
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        words = Words.split(texts)
        lexicon_ids, in_lexicon = Transducer(SparkFiles.get(self.lexicon_file)).lookup(
            words.vocabulary
        )
        fallback_ids = _load_encoder(self.tokenizer_file).encode(
            words.vocabulary.filter(~in_lexicon)
        )
        ids_by_word = _interleave(
            lexicon_ids.filter(in_lexicon), fallback_ids, in_lexicon
        )
        return _concat_lists(ids_by_word.take(words.codes), words.offsets)


class _BpeEncoder:
    """Encodes words by applying BPE merges directly, without the lexicon."""

    def __init__(self, merge_table: MergeTable):
        self._table = merge_table
        self._normalize = (
            merge_table.normalizer.normalize_str if merge_table.normalizer else str
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode short words as a batch, and long words or those with special tokens one by one."""
        batchable = pc.binary_length(words).to_numpy() <= SHORT_WORD_BYTES
        for special_token in self._table.specials:
            batchable &= ~pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        pieces = list(
            map(self._pieces, words.filter(batchable).to_numpy(zero_copy_only=False))
        )
        ids_by_piece = self._table.merge_in_step(list(chain.from_iterable(pieces)))
        unbatched_ids = pa.array(
            map(self._ids, words.filter(~batchable).to_pylist()), ids_by_piece.type
        )
        return _interleave(
            _concat_lists(ids_by_piece, lengths_to_offsets(list(map(len, pieces)))),
            unbatched_ids,
            batchable,
        )

    def _pieces(self, text: str) -> list[str]:
        return [
            piece
            for piece, _ in self._table.splitter.pre_tokenize_str(self._normalize(text))
        ]

    def _ids(self, word: str) -> list[int]:
        ids = []
        for segment, special_token in self._table.split_specials(word):
            ids += chain.from_iterable(map(self._table.merge, self._pieces(segment)))
            if special_token:
                ids.append(self._table.specials[special_token])
        return ids


@lru_cache(1)
def _load_encoder(tokenizer_file: str) -> _BpeEncoder:
    return _BpeEncoder(MergeTable(SparkFiles.get(tokenizer_file)))


@lru_cache(1)
def _load_token_strings(tokenizer_file: str) -> pa.Array:
    merge_table = MergeTable(SparkFiles.get(tokenizer_file))
    id_to_token = {
        token_id: token
        for token, token_id in (merge_table.ids | merge_table.specials).items()
    }
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.string())


def _require_word_tokenizer(merge_table: MergeTable) -> None:
    pieces = (
        merge_table.splitter.pre_tokenize_str("a \n é") if merge_table.splitter else []
    )
    if [piece for piece, _ in pieces] != ["a", "Ã©"] or merge_table.has_decoder:
        raise ValueError(
            "The tokenizer must work on bytes, drop white space and have no decoder"
        )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    is_short = pc.binary_length(words.vocabulary).to_numpy() <= SHORT_WORD_BYTES
    return {
        "word": words.vocabulary.filter(is_short),
        "n": np.bincount(words.codes)[is_short],
    }


def _select_frequent_words(counts_df: DataFrame, max_words: int) -> DataFrame:
    """Select words from the top log-scale frequency buckets that fit within ``max_words``.

    Using a histogram avoids a global sort of the word counts.
    """
    bucket = floor(16 * log2("n"))
    n_words = 0
    for bucket_id, bucket_size in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > max_words:
            return counts_df.filter(bucket > bucket_id)
    return counts_df


def _compile_lexicon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compile the bounded set of frequent words and their ids into one serialized transducer."""
    ids_by_word = {
        word: ids for batch in batches for word, ids in zip(*batch.to_pydict().values())
    }
    yield pa.record_batch({"lexicon": [compile_transducer(ids_by_word)]})


def _interleave(
    true_values: pa.Array, false_values: pa.Array, mask: np.ndarray
) -> pa.Array:
    """Recombine the two parts of an array split by ``mask``, restoring the original order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return list_array(lists.offsets.to_numpy()[offsets], lists.values)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = pc.multiply_checked(
        ids.offsets, pa.scalar(PACKED_ID_DTYPE.itemsize, pa.int32())
    )
    data = pa.py_buffer(ids.values.to_numpy().astype(PACKED_ID_DTYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    offsets, data = get_string_buffers(packed)
    return list_array(
        offsets // PACKED_ID_DTYPE.itemsize, data.view(PACKED_ID_DTYPE).astype(np.int64)
    )


def _decode(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.values.fill_null(-1).to_numpy()
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    unknown_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    offsets = id_lists.offsets.to_numpy()
    token_lists = list_array(
        offsets - np.searchsorted(unknown_indices, offsets), tokens.drop_null()
    )
    return pc.binary_join(token_lists, " ")
