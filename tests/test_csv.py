"""Tests for reading CSV directories and for lossless CSV round trips."""

import csv
import math
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tablewright.errors import BadValueError, MissingColumnError, TooManyValuesError
from tablewright.plans.csv_loading import load_csv
from tablewright.queries import files, tables
from tablewright.sources.csv_lines import lines_of_folder
from tablewright.sources.inputs import read_csv, read_input
from tests import brute_force
from tests.comparing import assert_same_rows, get_physical_plan, recorded_plans


@pytest.fixture
def folder(tmp_path):
    """Return a helper that writes each string to a CSV file and returns the directory path."""

    def write_csv_files(*contents):
        (tmp_path / "in box").mkdir()
        for i, text in enumerate(contents):
            (tmp_path / "in box" / f"{i:03}.csv").write_bytes(text.encode())
        return str(tmp_path / "in box")

    return write_csv_files


def test_infers_schema_across_files_with_different_headers(spark, folder):
    path = folder(
        '\ufeffid,size,note,day,blank\r\n1,NA,"a, ""b""",2025-01-02,\r\n\r\n2,3, NA ,,N/A',
        "size,id\n.5,9223372036854775807\n7\n",
    )
    df = read_input(spark, path).orderBy("row_no").drop("row_no")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    assert df.collect() == [
        (1, None, 'a, "b"', "2025-01-02", None),
        (2, 3.0, " NA ", None, None),
        (2**63 - 1, 0.5, None, None, None),
        (None, 7.0, None, None, None),
    ]


def test_preserves_line_numbers_across_file_splits(spark, folder, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    path = folder("n\n" + "".join(f"{n}\n" if n % 7 else "\n" for n in range(1, 5_000)))
    assert_same_rows(
        read_input(spark, path, "n long"), [(n, n) for n in range(1, 5_000) if n % 7]
    )


def test_joins_lines_to_header_without_shuffle(spark, folder, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20000")
    lines_df = lines_of_folder(
        spark, folder("n\n" + "".join(f"{n}\n" for n in range(50_000)))
    )
    assert "hashpartitioning" not in get_physical_plan(lines_df)


@pytest.mark.parametrize(("schema", "n_copies"), [("n long", 1), (None, 2)])
def test_only_typed_rows_remain_materialized(
    spark, folder, stage_tables, schema, n_copies
):
    path = folder("n\n" + "".join(f"{n}\n" for n in range(100)), "")
    with recorded_plans(spark) as plans:
        df = read_input(spark, path, schema)
    assert_same_rows(df, enumerate(range(100), start=1))
    assert (
        len([staged_df for staged_df in stage_tables() if staged_df.count() >= 100])
        == 1
    )
    line_scans = [plan for plan in plans if "line#" in plan and "Aggregate" not in plan]
    assert len([plan for plan in line_scans if "TakeOrdered" not in plan]) == n_copies


def test_duplicate_column_name_uses_first_occurrence(spark, folder):
    assert_same_rows(read_input(spark, folder("a,b,a\n1,2,x\n")), [(1, 1, 2)])


def test_raises_when_headerless_files_exceed_max_columns(spark, folder):
    with pytest.raises(TooManyValuesError, match="headers"):
        read_csv(spark, folder("1,2\n3,4\n", "5,6\n7,8\n"), max_columns=3)


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ("a,b\n1,2\n1,2,3\n", BadValueError, "line 3 .* more fields"),
        ('a,b\n1,"2\n', BadValueError, "line 2 .* broken quoting"),
        ("a,b\n1,2.5\n", BadValueError, "b is not a bigint"),
        ("a\n1\n", MissingColumnError, "'b'"),
    ],
)
def test_malformed_input_raises_instead_of_dropping_data(
    spark, folder, text, error, message
):
    with pytest.raises(error, match=message):
        read_input(spark, folder(text), "a long, b long")


def test_reads_tables_from_paths_and_catalog(spark, frame, output):
    df = frame([(1, math.nan, "x")], "n int, x double, t string")
    df.createOrReplaceTempView("homes")
    output.write_table("homes", df)
    assert_same_rows(read_input(spark, "table:homes"), [(1, None, "x")])
    explicit_schema_df = read_input(spark, output.path("homes"), "t string, n long")
    assert explicit_schema_df.dtypes == [("t", "string"), ("n", "bigint")]
    with pytest.raises(FileNotFoundError):
        read_input(spark, output.path("absent"))


def test_detects_parquet_without_file_extension(spark, frame, tmp_path):
    (tmp_path / "_logs").mkdir()
    (tmp_path / "_logs" / "history").write_text("not a table")
    frame([(1,)], "n long").toPandas().to_parquet(tmp_path / "000000_0")
    assert_same_rows(read_input(spark, str(tmp_path)), [(1,)])


def test_directory_load_matches_csv_files_table_load(spark, odd_dir, folder, output):
    csv_files_pdf = brute_force.read(odd_dir, tables.CSV_FILES).query(
        "dataset == 'passengers'"
    )
    expected_df = files.csv_scan_passengers(spark, odd_dir, output.root)
    lines_df = lines_of_folder(spark, folder(*csv_files_pdf.csv_text))
    loaded_df = load_csv(
        lines_df, tables.data_schema(tables.PASSENGERS), "again", output
    )
    assert_same_rows(loaded_df.drop("file_id"), expected_df.drop("file_id"))

    quarantined_rows = output.read_table("quarantine_passengers").collect()
    text_by_file_id = {
        row.file_id: row.csv_text.replace("\r\n", "\n")
        for row in csv_files_pdf.itertuples()
    }
    assert all(
        text_by_file_id[r.file_id].split("\n")[r.line_no - 1] == r.line
        for r in quarantined_rows
    )
    assert {"broken quoting", "age is not a double"} < {
        row.reason for row in quarantined_rows
    }
    n_lines = sum(
        bool(line) for text in text_by_file_id.values() for line in text.split("\n")[1:]
    )
    assert len(quarantined_rows) + loaded_df.count() == n_lines


def test_strict_numeric_check_reports_column_and_value(spark, odd_dir):
    first_violation = min(files.csv_numeric_check(spark, odd_dir).collect())
    with pytest.raises(BadValueError) as exc_info:
        files.csv_numeric_check(spark, odd_dir, strict=True)
    assert f"{first_violation.column_name} holds {first_violation.bad_text!r}" in str(
        exc_info.value
    )


EDGE_CASE_TEXT = st.text(',"\\\n\r \t#\ufeff\u3000\U00020bb7aN', min_size=1, max_size=6)


@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, st.floats(allow_nan=False), EDGE_CASE_TEXT),
        min_size=40,
    )
)
@example(
    [
        ("NA", 5e-324, " "),
        (None, None, None),
        ("x" * 200_000, 1e22, '""'),
        ("\r", 0.0, "\r"),
    ]
)
def test_strings_and_doubles_round_trip_exactly(frame, output, rows):
    df = frame(rows, 'a string, `x, "y"` double, b string')
    assert_same_rows(output.write_csv("table", df), rows, tolerance=0)

    records = []
    for part_file in Path(output.path("table")).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            csv.field_size_limit(10**6)
            header, *data_rows = csv.reader(csv_file)
        assert header == df.columns
        records += [
            (a or None, float(x) if x else None, b or None) for a, x, b in data_rows
        ]
    assert_same_rows(records, rows, tolerance=0)


def test_exported_multiline_values_can_be_read_as_input(spark, frame, output):
    rows = [(1, 'two\nlines, "quoted"'), (2, None), (None, " padded ")]
    output.write_csv("notes", frame(rows, "id long, note string"))
    df = read_input(spark, output.path("notes"), multiline=True)
    assert df.select("row_no").distinct().count() == 3
    assert_same_rows(df.drop("row_no"), rows)
