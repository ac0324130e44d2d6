"""Queries that run the corpus operators on a directory of tables and return compact results.

Texts, ids and spans are reported as SHA-256 digests so that results are cheap to compare. The
operators themselves return the full values.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tablewright.llm.bpe import BpeCodec
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.embedding_dedup import dedup_embeddings
from tablewright.llm.jaccard_join import cluster_similar_documents
from tablewright.llm.language_id import LanguageIdentifier
from tablewright.llm.line_dedup import dedup_lines
from tablewright.llm.merges import tokenizer_path
from tablewright.llm.pii import PiiTagger, detect_pii
from tablewright.llm.pii_patterns import KINDS
from tablewright.llm.quality import QualityModel
from tablewright.llm.shingles import SimilarityConfig
from tablewright.llm.text import text_or_empty
from tablewright.llm.token_counts import total_tokens, with_prefix_counts
from tablewright.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MAX_GRADE = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def classify_page_urls(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using the URL rules and a model trained on the labelled URLs."""
    classified = classify_urls(
        pages.select("page_id", "url"), UrlModel.fit(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with BPE and decode it again."""
    docs = load(spark, data_dir, "documents")
    codec = BpeCodec.compile(docs, tokenizer_path(WORD_TOKENIZER))
    return codec.round_trip(docs, packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines of 20 or more characters that appear in three or more documents."""
    docs = dedup_lines(load(spark, data_dir, "documents").select("doc_id", "text"))
    digest = sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_lines", "n_dropped", digest)


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    config = SimilarityConfig(shingle_words=4, threshold=Fraction(85, 100))
    clusters = cluster_similar_documents(load(spark, data_dir, "documents"), config)
    return clusters.select("doc_id", "n_shingles", "component_id")


def check_token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag those that exceed a 512-token context window."""
    docs = with_prefix_counts(
        load(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return docs.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return dedup_embeddings(load(spark, data_dir, "embeddings"), min_cosine=0.93)


def build_pii_report(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Count and list each document's PII spans, using a tagger trained on the annotated texts."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: format_string("%s:%s:%s", s.kind, s.start, s.end)
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    spans_df = docs.select(
        "doc_id", detect_pii("text", PiiTagger.fit(annotated)).alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a model to the labels, graded one point for high quality and one for being non-toxic."""
    grade = (col("quality") + 1 - col("toxic")).alias("grade")
    ratings = load(spark, data_dir, "labels").select("doc_id", grade)
    return QualityModel.fit(load(spark, data_dir, "documents"), ratings)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, marking it to keep if it is likely both high quality and non-toxic."""
    scores = fit_quality_model(spark, data_dir).score("text", MAX_GRADE).alias("scores")
    return (
        load(spark, data_dir, "documents")
        .select("doc_id", scores)
        .select("doc_id", "scores.*")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = load(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    prediction = (
        LanguageIdentifier.fit(docs.filter(~held_out))
        .predict("text")
        .alias("prediction")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id",
        held_out.alias("held_out"),
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
        "prediction.family",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that share a word 10-gram with a benchmark item."""
    docs = load(spark, data_dir, "documents")
    overlap_df = find_contamination(docs, load(spark, data_dir, "benchmark"))
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )
