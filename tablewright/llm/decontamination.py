"""Find benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of every w consecutive hashes of k-word grams, the smallest is kept as a fingerprint. Two equal
spans of w + k - 1 words keep the same one, so joining fingerprints misses no shared span of that
length. Each hit is then extended to a whole window and compared word for word.

Only built-in functions are used. While the benchmark's fingerprints can be broadcast, the only rows
of the corpus to be shuffled are hits and word counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tablewright.llm.shuffles import (
    MAX_BROADCAST_ROWS,
    hint_build_side,
    salted_join,
    materialize_and_cleanup,
)
from tablewright.llm.text import ascii_lower, text_or_empty
from tablewright.session import union_all
from tablewright.sources.scratch import release

# Runs of anything but ASCII controls, spaces and punctuation.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEGMENT_WORDS = 256
NUM_SALTS = 32
OFFSET_MASK = 0xFF
_DOC_KEY_COLUMNS = ["doc_id", "version"]


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints that every shared stretch of ``span`` words is certain to have in common."""

    span: int

    @property
    def n_grams(self) -> int:
        return min((self.span + 2) // 3, 16)

    @property
    def gram_words(self) -> int:
        return self.span - self.n_grams + 1

    def gram_hashes(self, words: Column) -> Column:
        """The hash of each gram, with its lowest byte cleared for ``smallest``."""
        starts = F.slice(words, 1, greatest(size(words) - self.gram_words + 1, lit(0)))

        def gram_hash(_: Column, at: Column) -> Column:
            gram = [words[at + step] for step in range(self.gram_words)]
            return xxhash64(*gram).bitwiseAND(~OFFSET_MASK)

        return transform(starts, gram_hash)

    def smallest(self, hashes: Column, start: Column) -> Column:
        """Where the smallest hash of the span at ``start`` is; the leftmost wins a tie."""
        tagged = [
            get(hashes, start + offset) + offset for offset in range(self.n_grams)
        ]
        least = F.least(*tagged) if self.n_grams > 1 else tagged[0]
        return start + least.bitwiseAND(OFFSET_MASK).cast("int")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_hit, spans, item_ids and contaminated.

    A window is ``window`` consecutive words of a benchmark item (item_id, text), or all words of a
    shorter one. Words are compared with A-Z lower-cased. A word inside any occurrence of a window
    is hit, and ``spans`` lists the stretches of such words as (start, end), end exclusive.

    A null text has no words, in either table. An item without id causes hits but is not listed,
    and a repeated one is listed once. Rows with a null or repeated doc_id are judged each alone.
    Texts of any length are read whole and other columns are ignored. An empty benchmark hits
    nothing, and an empty table stays empty.
    """
    hits = _find_matches(docs, benchmark, window, broadcast_rows).withColumnRenamed(
        "doc_id", "hit_id"
    )
    n_words = (
        regexp_count(text_or_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    counted = docs.select("doc_id", xxhash64("text").alias("own_version"), n_words)
    same_row = expr("doc_id <=> hit_id AND own_version = version")
    return counted.join(hits, same_row, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_contamination`` hits no word."""
    gone = hint_build_side(
        _find_matches(docs, benchmark, window, MAX_BROADCAST_ROWS).select(
            *_DOC_KEY_COLUMNS
        )
    )
    same_row = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (
        xxhash64("text") == gone["version"]
    )
    return docs.join(gone, same_row, "left_anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_rows: int
) -> DataFrame:
    """Rows (doc_id, version, n_hit, spans, item_ids), where version tells texts of one id apart."""
    windows = materialize_and_cleanup(_build_benchmark_windows(benchmark, window))
    spans = [span for (span,) in windows.select("span").distinct().collect()] or [
        window
    ]
    words = docs.select("doc_id", xxhash64("text").alias("version"), _tokenize_text())
    candidates = materialize_and_cleanup(
        union_all(
            _find_candidate_matches(words, windows, Winnowing(n), broadcast_rows)
            for n in spans
        )
    )
    found = salted_join(candidates, windows, "phrase", spread_by="doc_id")

    covered = sequence("start", col("start") + col("length") - 1)
    by_text = found.groupBy(*_DOC_KEY_COLUMNS).agg(
        sort_array(array_distinct(flatten(collect_set(covered)))).alias("hit"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    hit = col("hit")
    figures = [
        size(hit).alias("n_hit"),
        _consecutive_spans(hit).alias("spans"),
        "item_ids",
    ]
    hits = materialize_and_cleanup(by_text.select(*_DOC_KEY_COLUMNS, *figures))
    release(windows, candidates)
    return hits


def _consecutive_spans(numbers: Column) -> Column:
    """The runs of consecutive values in a sorted array, as (start, end) with the end exclusive."""
    firsts = F.filter(numbers, lambda n, at: ~get(numbers, at - 1).eqNullSafe(n - 1))
    lasts = F.filter(numbers, lambda n, at: ~get(numbers, at + 1).eqNullSafe(n + 1))
    return zip_with(
        firsts, lasts, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty("text")), lit(WORD_PATTERN), 0
    ).alias("words")


def _start_offsets(n_places: Column, step: int = 1) -> Column:
    """0, step, 2 * step and so on below ``n_places``; null if there are no places."""
    return when(n_places > 0, sequence(lit(0), n_places - 1, lit(step)))


def _slice_words(words: Column, start: Column, length: int) -> Column:
    """Up to ``length`` words from ``start``. Inside a lambda, ``slice`` copies all words first."""
    last = F.least(start + length, size(words)) - 1
    return transform(sequence(start, last), lambda at: words[at])


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """One row (phrase, length, span, item_ids) per distinct window.

    A short window is winnowed by its first ``span`` words, a power of two, which bounds the number
    of passes that short items cost.
    """
    words = col("words")
    n_windows = greatest(size(words) - window + 1, F.least(size(words), lit(1)))
    slices = transform(
        _start_offsets(n_windows), lambda at: _slice_words(words, at, window)
    )
    each = benchmark.select("item_id", _tokenize_text()).select(
        "item_id", explode(slices).alias("words")
    )
    windows = each.groupBy(
        array_join(words, " ").alias("phrase"), size(words).alias("length")
    )
    power = F.pow(2, F.length(F.bin("length")) - 1).cast("int")
    return windows.agg(collect_set("item_id").alias("item_ids")).withColumn(
        "span", when(col("length") == window, window).otherwise(power)
    )


def _benchmark_fingerprints(windows: DataFrame, scheme: Winnowing) -> DataFrame:
    """Distinct rows (fingerprint, offset, length): where in a window of which length it stands."""
    own = windows.filter(col("span") == scheme.span)
    own = own.select("length", split("phrase", " ").alias("words"))
    own = own.select("length", scheme.gram_hashes(col("words")).alias("hashes"))
    # Exploding keeps the join's null filter from being pushed into the expressions above.
    own = own.select("*", posexplode(F.slice("hashes", 1, scheme.n_grams)))
    chosen = own.filter(col("pos") == scheme.smallest(col("hashes"), lit(0)))
    return chosen.selectExpr("col AS fingerprint", "pos AS offset", "length").distinct()


def _document_fingerprints(texts: DataFrame, scheme: Winnowing) -> DataFrame:
    """Rows (doc_id, version, position, fingerprint, context_start, context).

    Texts are cut into overlapping segments first, so that no row carries a whole long text. The
    context holds every window that can stand around the fingerprint.
    """
    words, hashes, start, at = map(col, ("words", "hashes", "start", "at"))
    longest = 2 * scheme.span - 1
    segments = transform(
        _start_offsets(size(words) - scheme.span + 1, SEGMENT_WORDS),
        lambda first: _slice_words(words, first, SEGMENT_WORDS + longest - 1),
    )
    n_spans = F.least(size(hashes) - scheme.n_grams + 1, lit(SEGMENT_WORDS))
    base = col("segment") * SEGMENT_WORDS
    before = greatest(at - scheme.n_grams + 1, lit(0))
    return (
        texts.select(*_DOC_KEY_COLUMNS, posexplode(segments).alias("segment", "words"))
        .withColumn("hashes", scheme.gram_hashes(words))
        .withColumn("start", explode(_start_offsets(n_spans)))
        .withColumn("at", scheme.smallest(hashes, start))
        .filter((start == 0) | (at != scheme.smallest(hashes, start - 1)))
        .select(
            *_DOC_KEY_COLUMNS,
            (base + at).alias("position"),
            hashes[at].alias("fingerprint"),
            (base + before).alias("context_start"),
            F.slice(words, before + 1, scheme.n_grams - 1 + longest).alias("context"),
        )
    )


def _find_candidate_matches(
    texts: DataFrame, windows: DataFrame, scheme: Winnowing, broadcast_rows: int
) -> DataFrame:
    """Rows (doc_id, version, start, phrase): the words where a fingerprint suggests a window."""
    found = _document_fingerprints(texts, scheme)
    sought = _benchmark_fingerprints(windows, scheme)
    if sought.count() <= broadcast_rows:
        hits = found.join(broadcast(sought), "fingerprint")
    else:
        found = found.withColumn(
            "salt", pmod(F.hash("doc_id", "position"), lit(NUM_SALTS))
        )
        sought = sought.withColumn("salt", explode(_start_offsets(lit(NUM_SALTS))))
        hits = found.join(sought.hint("shuffle_hash"), ["fingerprint", "salt"])
    start = col("position") - col("offset")
    phrase = array_join(
        F.slice("context", start - col("context_start") + 1, "length"), " "
    )
    hits = hits.filter(start >= col("context_start"))
    return hits.select(*_DOC_KEY_COLUMNS, start.alias("start"), phrase.alias("phrase"))
