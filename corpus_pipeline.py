"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous stage. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tablewright.functions.names import column
from tablewright.llm.bpe import BpeCodec
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.jaccard_join import drop_near_duplicates
from tablewright.llm.line_dedup import dedup_lines
from tablewright.llm.merges import tokenizer_path
from tablewright.llm.queries import MAX_GRADE, WORD_TOKENIZER, fit_quality_model, load
from tablewright.llm.shuffles import materialize_and_cleanup
from tablewright.session import build_session
from tablewright.sources.scratch import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality and harmless. Texts with no words are dropped."""
    return docs.filter(
        fit_quality_model(spark, sf_dir).score("text", MAX_GRADE)["keep"]
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update n_chars.

    Documents left blank by the removal are dropped. Rows with no removed lines, including those
    with null text, pass through unchanged.
    """
    passthrough = struct(
        *[column(name) for name in docs.columns if name != "text"]
    ).alias("rest")
    cleaned_df = dedup_lines(docs.select("doc_id", "text", passthrough))
    is_modified = col("n_dropped") > 0
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    cleaned_df = cleaned_df.filter(~is_modified | col("text").rlike(r"\S"))
    return cleaned_df.select(*[expr.alias(name) for name, expr in columns.items()])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into (doc_id, n_tokens, ids). Null text produces no tokens."""
    return BpeCodec.compile(docs, tokenizer_path(WORD_TOKENIZER)).encode(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a table of token ids."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the Parquet table of token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
