"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pytest

from tablewright.queries import sql, streams, tables
from tablewright.streaming.runner import STATE_STORE_CONF
from tests import brute_force, odd_tables
from tests.comparing import assert_same_rows, assert_same_table, run_duckdb_sql

STREAM_SOURCE_TABLES = {
    streams.stream_csv_ingest: tables.CSV_FILES,
    streams.stream_drop_duplicates: tables.LATE_PASSENGERS,
    streams.stream_missing_counts: tables.PASSENGERS,
    streams.stream_value_counts: tables.PASSENGERS,
    streams.stream_exam_statistics: tables.EXAMS,
    streams.stream_preprocess_passengers: tables.LATE_PASSENGERS,
    streams.stream_score_students: tables.EXAMS,
}


def test_restart_reuses_original_model(spark, tmp_path, output):
    data_dir = odd_tables.write(odd_tables.build(), tmp_path / "tables")
    first_run = streams.stream_score_students(spark, data_dir, output.root).collect()

    odd_tables.write_part(
        tables.STUDY, [(1, 1.0, 50, 50, 10_000)], tmp_path / "tables", 9
    )
    odd_tables.write_part(
        tables.EXAMS, odd_tables.build()[tables.EXAMS], tmp_path / "tables", 9
    )
    assert_same_rows(
        streams.stream_score_students(spark, data_dir, output.root), first_run * 2
    )


def test_csv_ingest_loads_or_quarantines_every_line(spark, odd_dir, output):
    loaded_df = streams.stream_csv_ingest(spark, odd_dir, output.root)
    from_clause = (
        f"FROM ({sql.get_query_sql('csv_load_audit')}) WHERE dataset = 'exams'"
    )
    _, [(n_lines,)] = run_duckdb_sql(f"SELECT sum(n_lines) {from_clause}", odd_dir)
    assert loaded_df.count() + output.read_table("quarantine_exams").count() == n_lines


def distinct_late_rows(data_dir):
    return brute_force.read(data_dir, tables.LATE_PASSENGERS).drop_duplicates()


def value_counts(data_dir):
    passengers = brute_force.read(data_dir, tables.PASSENGERS)[
        ["survived", "embarked", "ticket"]
    ]
    counts = {column: passengers[column].value_counts() for column in passengers}
    return [
        (column, str(value), n)
        for column in counts
        for value, n in counts[column].items()
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (streams.stream_drop_duplicates, distinct_late_rows),
        (streams.stream_value_counts, value_counts),
    ],
)
def test_state_store_is_off_heap_in_default_session(
    spark, tmp_path, output, query, expected
):
    source = STREAM_SOURCE_TABLES[query]
    data_dir = tmp_path / "tables"
    for part in range(3):
        odd_tables.write_part(
            source, odd_tables.build()[source][part::3], data_dir, part
        )
    session = spark.newSession()
    assert not any(session.conf.get(key, None) for key in STATE_STORE_CONF)
    assert_same_rows(
        query(session, str(data_dir), output.root, max_bytes=1), expected(data_dir)
    )
    assert Path(output.root, "_checkpoint", "state", "0", "0", "3.changelog").exists()


def test_missing_counts_match_pandas(spark, odd_dir):
    is_null = brute_force.read(odd_dir, tables.PASSENGERS).isna()
    expected = [
        (col, len(is_null), is_null[col].sum(), is_null[col].mean()) for col in is_null
    ]
    assert_same_rows(streams.stream_missing_counts(spark, odd_dir), expected)


def test_running_statistics_match_pandas(spark, odd_dir):
    exams = brute_force.read(odd_dir, tables.EXAMS)
    [stats], scores = (
        streams.stream_exam_statistics(spark, odd_dir).collect(),
        exams.exam_score,
    )
    actual = (stats.mean_score, stats.median_score, stats.mode_score, stats.corr_hours)
    expected = (
        scores.mean(),
        scores.median(),
        scores.mode()[0],
        scores.corr(exams.study_hours),
    )
    assert actual == pytest.approx(expected)


def test_stream_preprocessing_uses_training_statistics(spark, odd_dir):
    train = brute_force.read(odd_dir, tables.PASSENGERS).drop_duplicates()
    incoming = brute_force.read(odd_dir, tables.LATE_PASSENGERS)
    ages = train.age.fillna(train.age.median())
    ports = sorted(set(train.embarked.dropna()))
    imputed_ports = incoming.embarked.fillna(brute_force.most_frequent(train.embarked))
    expected = incoming[["passenger_id"]].assign(
        age_scaled=(incoming.age.fillna(train.age.median()) - ages.mean())
        / np.std(ages),
        embarked_slot=imputed_ports.map(
            {port: index for index, port in enumerate(ports)}
        ),
    )
    assert_same_table(
        streams.stream_preprocess_passengers(spark, odd_dir).toPandas(), expected
    )


def test_stream_predictions_match_numpy(spark, odd_dir):
    exams = brute_force.read(odd_dir, tables.EXAMS)
    predictions = brute_force.predictions(
        brute_force.load_modelling_rows(odd_dir), exams
    )
    expected = exams[["student_id", "exam_score"]].assign(prediction=predictions)
    assert_same_rows(streams.stream_score_students(spark, odd_dir), expected, 1e-7)


def test_csv_ingest_maps_columns_by_file_header(spark, tmp_path):
    # The last two lines are intentionally malformed.
    csv_text = 'exam_score,student_id\r\n70,1\r\n\r\nNA," 2"\nhigh,3\n4,5,6'
    odd_tables.write_part(
        tables.CSV_FILES, [(9, "exams", "a.csv", 0, csv_text)], tmp_path, 0
    )
    expected = [(9, 2, 1, None, None, None, 70), (9, 4, 2, None, None, None, None)]
    assert_same_rows(streams.stream_csv_ingest(spark, str(tmp_path)), expected)
