"""Tests for the CLI, using synthetic CSV files with non-default column names."""

import json
import shlex
from pathlib import Path

import pandas as pd
import pytest

from tablewright.cli import main
from tablewright.ml.imputers import FillModel
from tablewright.queries import tables
from tests import odd_tables
from tests.comparing import assert_same_rows

PASSENGERS_CSV = """Id,Survived,Name,Sex,Age,SibSp,Parch,Fare,Port
1,0,"Quill, Mr. Ash",male,22,1,0,7.25,S
2,1,"Vane, Mrs. Bo",female,,1,0,71.5,C
2,1,"Vane, Mrs. Bo",female,,1,0,71.5,C
3,1,"Orr, Miss. Cy",female,26,0,0,NA,
4,0,"Lind, Mr. Di",male,35,0,2,8,S
"""
HOMES_CSV = "price,area,garden\n" + "".join(
    f"{1_000 + 37 * n},{50 + n},{'yes' if n % 3 else 'no'}\n" for n in [*range(20), 0]
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the directory containing the two CSV files."""
    (tmp_path / "passengers.csv").write_text(PASSENGERS_CSV)
    (tmp_path / "homes.csv").write_text(HOMES_CSV)

    def run_command(command_line, settings=None):
        argv = [arg.replace("@", str(tmp_path)) for arg in shlex.split(command_line)]
        return main(
            argv + (["--settings", json.dumps(settings)] if settings else []), spark
        )

    return run_command


def read_data_lines(csv_dir: Path) -> list[str]:
    contents = [part_file.read_text() for part_file in csv_dir.glob("*.csv")]
    return sorted(line for text in contents for line in text.splitlines()[1:])


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("preview @/passengers.csv", "Quill, Mr. Ash"),
        ("profile @/homes.csv", "1333.0"),
        ("audit-csv @/*.csv --output @/out", "n_broken"),
        ("load-csv @/homes.csv --output @/out --name homes --clean", "1703.0"),
        ("export-split @/homes.csv --output @/out --name homes", "n_missing_features"),
        ("select-model @/homes.csv --output @/out", "linear|"),
        ("append @/homes.csv @/homes.csv --output @/out --name homes", "false|   20"),
    ],
)
def test_command_prints_result(run, capsys, line, shown):
    assert run(line) == 0
    assert shown in capsys.readouterr().out


def test_classification_accepts_custom_column_names(run, tmp_path):
    settings = {
        "key": "Id",
        "label": "Survived",
        "name": "Name",
        "relatives": ["SibSp", "Parch"],
        "median_filled": ["Age", "Fare"],
        "mode_filled": ["Port"],
        "dropped": [],
        "encoded": ["Sex", "Port"],
        "scaled": ["Age", "Fare"],
    }
    assert run("classification @/passengers.csv --output @/out", settings) == 0
    assert read_data_lines(tmp_path / "out" / "cleaned") == [
        "1,0,1,22.0,1,0,7.25,1,2,0,1",
        "2,1,0,26.0,1,0,71.5,0,2,0,2",
        "3,1,0,26.0,0,0,8.0,1,1,1,0",
        "4,0,1,35.0,0,2,8.0,1,3,0,1",
    ]


def test_applies_saved_preprocessing_model_to_raw_rows(spark, run, tmp_path):
    assert (
        run(
            "preprocess homes=@/homes.csv --output @/out",
            {"homes": {"split_first": True}},
        )
        == 0
    )
    assert read_data_lines(tmp_path / "out" / "account") == [
        "homes,21,20,0,20,20,1,0,price,12,4,4"
    ]
    assert (
        run("apply @/homes.csv --model @/out/model_homes --output @/out --name again")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out" / "again")).dropna().count() == 21


def test_renames_columns_on_read(run, tmp_path):
    assert (
        run(
            "export @/passengers.csv --output @/out --name all --lowercase --rename Id=Key"
        )
        == 0
    )
    [part_file] = (tmp_path / "out" / "all").glob("*.csv")
    assert part_file.read_text().startswith(
        "Key,survived,name,sex,age,sibsp,parch,fare,port\n"
    )


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("preview {input}", None),
        ("preprocess all={input} --list-dummies --output {output}", "cleaned_all"),
        ("export {input} --output {output} --name all", "all"),
        ("export-split {input} --output {output} --name all", "all/X_train"),
    ],
)
def test_csv_and_parquet_inputs_produce_same_result(
    run, tmp_path, capsys, line, written
):
    passengers_pdf = pd.read_csv(tmp_path / "passengers.csv").drop_duplicates()[::-1]
    passengers_pdf.to_csv(tmp_path / "in.csv", index=False)
    passengers_pdf.to_parquet(tmp_path / "in.parquet", index=False)
    results = []
    for file_format in ("csv", "parquet"):
        assert (
            run(
                line.format(input=f"@/in.{file_format}", output=f"@/{file_format}")
                + " --lowercase"
            )
            == 0
        )
        data_lines = (
            read_data_lines(tmp_path / file_format / written) if written else ["1,"]
        )
        assert data_lines and {text.partition(",")[0] for text in data_lines} <= set(
            "1234"
        )
        results.append((sorted(capsys.readouterr().out.splitlines()), data_lines))
    assert results[0] == results[1]


@pytest.mark.parametrize(
    ("option", "message"), [("", "name the key"), ("--key price", "both")]
)
def test_target_column_is_never_used_as_key(run, tmp_path, capsys, option, message):
    pd.read_csv(tmp_path / "homes.csv").to_parquet(
        tmp_path / "homes.parquet", index=False
    )
    assert run(f"preprocess homes=@/homes.parquet --output @/out {option}") == 1
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    ("settings", "named"), [(None, "exam_score"), ({"mark": "price"}, "mark")]
)
def test_reports_data_error_without_traceback(run, capsys, settings, named):
    assert run("statistics @/homes.csv --output @/out", settings) == 1
    assert named in capsys.readouterr().err


def test_stream_loads_csv_files_incrementally(spark, run, tmp_path):
    command_line = (
        "stream-load-csv @/in --output @/out --name rows --schema 'a long, b string'"
    )
    (tmp_path / "in").mkdir()
    for i, text in enumerate(["a,b\n1,x\noops,y\n", "b,a\r\nz,NA\r\n"]):
        (tmp_path / "in" / f"{i}.csv").write_bytes(text.encode())
        assert run(command_line) == 0
    loaded_df = spark.read.parquet(f"{tmp_path}/out/rows").drop("file_id")
    assert_same_rows(loaded_df, [(2, 1, "x", 0), (2, None, "z", 1)])
    [bad_row] = spark.read.parquet(f"{tmp_path}/out/quarantine_rows").collect()
    assert (Path(bad_row.file_name).name, bad_row.line_no, bad_row.line) == (
        "0.csv",
        3,
        "oops,y",
    )


def test_stream_splits_large_file_across_tasks(spark, run, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    (tmp_path / "in").mkdir()
    csv_body = "".join(f"{n}\n" for n in range(2, 5_000))
    for name, text in (("empty.csv", ""), ("part [1].csv", f"n\n{csv_body}")):
        (tmp_path / "in" / name).write_text(text)
        assert (
            run("stream-load-csv @/in --output @/out --name rows --schema 'n long'")
            == 0
        )
    loaded_df = spark.read.parquet(f"{tmp_path}/out/rows")
    assert (
        loaded_df.where("line_no = n").count() == 4_998
        and len(loaded_df.inputFiles()) > 3
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("stream-distinct", "|2|6|NULL|70|85|"),
        ("stream-missing", "|attendance|4|2|0.5|"),
        ("stream-counts --columns study_hours", "|study_hours|6|2|"),
        ("stream-statistics", "|4|62.5|675.0|"),
        ("stream-apply --model @/output/filler", "|2|6|77.0|70|85|"),
    ],
)
def test_stream_processes_files_in_micro_batches(
    run, tmp_path, output, capsys, command, shown
):
    output.write_model("filler", FillModel(medians={"attendance": 77}))
    for part_index in range(2):
        exam_rows = [(1, 2, 90, 50, 40), (2, 6, None, 70, 85)]
        odd_tables.write_part(tables.EXAMS, exam_rows, tmp_path, part_index)
    source_args = f"--schema '{tables.TABLE_DDL[tables.EXAMS]}' --max-bytes 1 @/{tables.EXAMS}.parquet"
    assert run(f"{command} {source_args} --output @/out --name result") == 0
    assert shown in capsys.readouterr().out.replace(" ", "")
    assert (tmp_path / "out" / "result" / "batch_no=1").exists()
