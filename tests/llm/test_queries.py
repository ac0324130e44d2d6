"""Test the corpus queries against their reference SQL, and the pipeline on synthetic cases."""

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import queries, sql
from tablewright.llm.merges import tokenizer_path
from tablewright.sources.scratch import materialize
from tests.comparing import assert_same_rows, recorded_plans
from tests.llm.corpora import PYTHON_PLAN_NODES

JVM_ONLY_QUERIES = ("deduplicated_lines", "benchmark_overlap")


@pytest.mark.parametrize("name", sorted(sql.get_sql_statements()))
def test_query_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        expected = conn.sql(sql.get_sql_statements()[name])
        with recorded_plans(spark) as plans:
            result_df = getattr(queries, name)(spark, small_dir)
            assert result_df.columns == expected.columns
            assert_same_rows(result_df.collect(), expected.fetchall())
    forbidden_nodes = (
        "Cartesian",
        "NestedLoop",
        *(PYTHON_PLAN_NODES if name in JVM_ONLY_QUERIES else ()),
    )
    assert not [node for node in forbidden_nodes for plan in plans if node in plan]


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, frame, medium_dir
):
    docs_df, labels_df = (
        queries.load(spark, medium_dir, name) for name in ("documents", "labels")
    )
    contaminated_df = queries.benchmark_overlap(spark, medium_dir).filter(
        "contaminated"
    )
    clean_labels_df = labels_df.filter("quality = 1 AND toxic = 0").join(
        contaminated_df, "doc_id", "anti"
    )
    clean_docs = docs_df.join(clean_labels_df, "doc_id").orderBy("doc_id").collect()
    lines_by_prefix = {
        line[:20]: line for row in clean_docs for line in row.text.split("\n")
    }
    a, b, c, d, e, footer = [
        line for line in lines_by_prefix.values() if len(line) > 600
    ][:6]
    benchmark_text = (
        queries.load(spark, medium_dir, "benchmark").orderBy("item_id").first().text
    )
    texts = [
        f"{a}\n{footer}",
        f"{b}\n{footer}",
        f"{c}\n{footer}",
        d,
        f"{d} and",
        f"{e} {benchmark_text}",
        a.replace(" ", "$$$ "),
        f"{b} idiot moron loser scum clown",
        None,
    ]
    rows = [
        (doc_id, text, None, "made up", len(text or ""), "kept")
        for doc_id, text in enumerate(texts)
    ]
    df = frame(rows, f"{docs_df.schema.toDDL()}, n_lines string")

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, medium_dir))
        assert df.dtypes == [*docs_df.dtypes, ("n_lines", "string")]
        doc_ids_by_stage.append(sorted(row.doc_id for row in df.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 5],
        [0, 1, 2, 3],
    ]
    expected_texts = [a, b, texts[2], d]
    assert_same_rows(
        df.select("text", "n_chars"), [(text, len(text)) for text in expected_texts]
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    encoded_df = corpus_pipeline.encode_documents(spark, df, medium_dir).select(
        "doc_id", "ids"
    )
    assert_same_rows(
        encoded_df, enumerate(tokenizer.encode(text).ids for text in expected_texts)
    )


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.load(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (["doc_id", "n_tokens", "ids"], 0)
