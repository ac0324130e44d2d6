"""Small test tables of edge-case rows. All names, values and malformed CSV lines are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.queries import tables

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two names sort in opposite order by UTF-16 code unit and by code point.
_NAMES = (
    "Quill, Mr. Ash",
    "Quill, Mrs. Dr. Bo",
    "\tVane, MISS. Éa\n",
    'Orr, Capt. "Red" \\ Sam',
    "No title here",
    "Mr.Tight, x.y",
    "\u3000Lind, Dr. Жу\u00a0",
    "Long, Rev. " + "x, " * 3000,
    "NA",
    None,
    "\uff5e, Sir. Wave",
    "\U00020bb7, Sir. Yoshi",
)
_CABINS = (
    None,
    None,
    None,
    "",
    " ",
    "A1",
    "a1",
    "B2 B4",
    "C,3",
    "\uff5e",
    "\U00020bb7",
)

_EDGE_CASE_NUMBERS = (
    "",
    "NA",
    '"null"',
    " 7 ",
    "+3",
    "-1",
    "7.",
    ".5",
    "3e0",
    '"2,150"',
    "85%",
    "12d",
)
_EXTREME_EDGE_CASE_NUMBERS = (
    "9223372036854775808",
    "\t7",
    "٣",
    "Infinity",
    " NA",
    '"4"',
    "0x1F",
    "1e",
)
_EDGE_CASE_TEXTS = (
    '"a ""b"", c"',
    "back\\slash",
    '""',
    " YES ",
    "#N/A N/A",
    'ha"lf',
    '"open',
    '"a"b',
)


def build(seed: int = 7, n_records: int = 300) -> dict[str, list[tuple]]:
    """Generate the rows of all six tables, keyed by table name."""
    rng = random.Random(seed)
    passengers = [_make_passenger_row(rng, 2**60 + 3 * i) for i in range(-5, 400)]
    passengers.append(_make_passenger_row(rng, -(2**62)))
    late_passengers = [_make_passenger_row(rng, i, late=True) for i in range(60)]
    updated_passengers = [
        (*row[:5], 77.0, *row[6:]) for row in passengers[:5] + late_passengers[:5]
    ]
    exams = [_make_exam_row(rng, rng.randrange(250)) for _ in range(300)]
    return {
        tables.PASSENGERS: passengers + passengers[-3:] + [passengers[9]] * 200,
        tables.LATE_PASSENGERS: late_passengers
        + late_passengers[:7]
        + passengers[:20]
        + updated_passengers,
        tables.EXAMS: exams + exams[:9],
        tables.STUDY: _add_duplicates_and_ids(
            rng, [_make_student_record_row(rng) for _ in range(n_records)]
        ),
        tables.HOUSING: _add_duplicates_and_ids(
            rng, [_make_home_row(rng) for _ in range(400)]
        ),
        tables.CSV_FILES: _make_csv_file_rows(rng),
    }


def make_null_filled_tables() -> dict[str, list[tuple]]:
    """Return a few rows per table, with all but the leading non-nullable columns set to null."""
    n_required_columns = dict.fromkeys(tables.TABLE_DDL, 1) | {
        tables.PASSENGERS: 2,
        tables.CSV_FILES: 4,
    }

    def nullify_trailing_columns(row: tuple, n_leading: int) -> tuple:
        return row[:n_leading] + (None,) * (len(row) - n_leading)

    return {
        name: [
            nullify_trailing_columns(row, n_required_columns[name]) for row in rows[:6]
        ]
        for name, rows in build().items()
    }


def write(
    rows_by_table: dict[str, list[tuple]], base_dir: Path, n_parts: int = 3
) -> str:
    """Write each table, in random row order, as a directory of Parquet part files."""
    for name, rows in rows_by_table.items():
        shuffled_rows = random.Random(name).sample(rows, len(rows))
        for part_index in range(n_parts):
            write_part(name, shuffled_rows[part_index::n_parts], base_dir, part_index)
    return str(base_dir)


def write_part(
    table_name: str, rows: list[tuple], base_dir: Path, part_index: int
) -> None:
    """Write one Parquet part file to a table's directory."""
    fields = [field.split() for field in tables.TABLE_DDL[table_name].split(", ")]
    schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    (base_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, base_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet"
    )


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, share: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _add_duplicates_and_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate some rows, one heavily, then shuffle and prepend non-contiguous IDs above 2^53."""
    rows_with_duplicates = rows + rows[:15] + [rows[20]] * (len(rows) // 2)
    rng.shuffle(rows_with_duplicates)
    return [(2**61 + 2 * i + i % 2, *row) for i, row in enumerate(rows_with_duplicates)]


def _make_passenger_row(
    rng: random.Random, passenger_id: int, late: bool = False
) -> tuple:
    return (
        passenger_id,
        None if late else int(rng.random() < 0.4),
        _maybe_edge_case(rng, rng.randint(1, 3), None),
        rng.choice(_NAMES),
        _maybe_edge_case(
            rng, rng.choice(["male", "female"]), None, " MALE", "Female\u00a0"
        ),
        _maybe_edge_case(
            rng, rng.randint(2, 140) / 2, None, math.nan, -1.0, 999.0, 1.015, share=0.2
        ),
        _maybe_edge_case(rng, rng.choice([0, 0, 1, 2]), None, 9),
        _maybe_edge_case(rng, 0, None, 1, 2, share=0.15),
        _maybe_edge_case(
            rng,
            f"T{rng.randrange(300)}",
            "AGENCY",
            "AGENCY",
            " agency",
            None,
            share=0.6,
        ),
        _maybe_edge_case(
            rng,
            round(rng.expovariate(0.03), 4),
            None,
            math.nan,
            0.0,
            -0.0,
            -8.345,
            share=0.1,
        ),
        rng.choice(_CABINS),
        _maybe_edge_case(
            rng, rng.choice("VKRZ" if late else "VVKR"), None, "v", "\tK\n"
        ),
    )


def _make_exam_row(rng: random.Random, student_id: int) -> tuple:
    hours, attendance, assignment, score = _make_student_record_row(rng)
    rounded_hours = None if hours is None or math.isnan(hours) else round(hours)
    return (
        student_id,
        rounded_hours,
        attendance,
        assignment,
        _maybe_edge_case(rng, score, -1, 0, 139),
    )


def _make_student_record_row(rng: random.Random) -> tuple:
    hours = rng.uniform(0.5, 12)
    attendance = rng.randint(50, 99)
    assignment = rng.randint(30, 100)
    score = 16 * math.log1p(hours) + attendance * assignment / 190 + rng.gauss(8, 3)
    return (
        _maybe_edge_case(rng, round(hours, 3), None, math.nan),
        *[
            _maybe_edge_case(rng, value, None, share=0.03)
            for value in (attendance, assignment, round(score))
        ],
    )


def _make_home_row(rng: random.Random) -> tuple:
    def make_flag(share: float, *edge_cases: str) -> object:
        return _maybe_edge_case(
            rng,
            "yes" if rng.random() < share else "no",
            None,
            " YES ",
            "No",
            *edge_cases,
        )

    area = rng.randint(600, 5000)
    status = rng.choice(["furnished", "semi-furnished", "unfurnished"])
    return (
        _maybe_edge_case(rng, area * 900 + rng.randrange(10**6), None, -1, 90_000_000),
        _maybe_edge_case(rng, area, None, -1, 0, 70_000),
        _maybe_edge_case(rng, rng.randint(1, 5), None, 33),
        _maybe_edge_case(rng, 1, 2, 3, share=0.15),
        rng.randint(1, 3),
        make_flag(0.85),
        make_flag(0.15),
        make_flag(0.4, "partly", "partly"),
        _maybe_edge_case(rng, "no", None, "NO"),
        make_flag(0.6),
        _maybe_edge_case(rng, rng.choice([0, 0, 0, 1, 2]), None, -1),
        make_flag(0.3),
        _maybe_edge_case(
            rng, status, None, "Some furn., ask `agent`", "UNFURNISHED\u3000", share=0.1
        ),
    )


def _make_csv_file_rows(rng: random.Random) -> list[tuple]:
    table_by_dataset = {
        "passengers": tables.PASSENGERS,
        "housing": tables.HOUSING,
        "exams": tables.EXAMS,
        "study": tables.STUDY,
    }
    csv_files = [
        (dataset, _make_csv_text(rng, table, 40))
        for dataset, table in table_by_dataset.items()
        for _ in range(5)
    ]
    csv_files += [
        csv_files[0],
        ("exams", _make_csv_text(rng, tables.EXAMS, 4_100)),
        ("exams", None),
        ("exams", ""),
        ("exams", "\ufeff"),
        ("exams", "student_id,only_in_a_header"),
        ("exams", "\nstudent_id\n1\n"),
        ("exams", 'stu"dent_id\n1\n"2\n'),
        (
            "exams",
            '"student_id",exam_score,student_id\r\n1,2,x\r\n\r\n \r\n,\r\n3,4,5,\r\n6',
        ),
        (
            "passengers",
            'passenger_id,full_name\n1,"' + 'a"",' * 20_000 + '"\n2,lone\rreturn\n',
        ),
    ]
    return [
        (2**40 + 7 * i, dataset, f"{dataset}-{i % 20}.csv", rng.randrange(10**15), text)
        for i, (dataset, text) in enumerate(csv_files)
    ]


def _make_csv_text(rng: random.Random, table_name: str, n_lines: int) -> str:
    def make_cell(dtype: str) -> object:
        if dtype == "string":
            return _maybe_edge_case(rng, rng.choice(["yes", "no"]), *_EDGE_CASE_TEXTS)
        return _maybe_edge_case(
            rng, str(rng.randrange(4)), *_EDGE_CASE_NUMBERS, *_EXTREME_EDGE_CASE_NUMBERS
        )

    fields = [
        field.split()
        for field in tables.TABLE_DDL[table_name].split(", ")
        if "row_no" not in field
    ]
    fields = _maybe_edge_case(
        rng, fields, rng.sample(fields, len(fields) - 1), share=0.4
    )
    lines = [",".join(name for name, _ in fields)]
    for _ in range(n_lines):
        line = ",".join(make_cell(dtype) for _, dtype in fields)
        lines.append(
            _maybe_edge_case(
                rng, line, "", line[:5], f"{line},extra", lines[-1], share=0.15
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
