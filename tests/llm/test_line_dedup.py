"""Test line deduplication against brute force, and the index of sorted runs in isolation."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tablewright.llm.line_dedup import WHITE_SPACE, dedup_batch, dedup_lines
from tablewright.llm.line_index import LineIndex
from tests.comparing import assert_same_rows, recorded_plans
from tests.llm.corpora import ascii_lower

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows):
    def normalise(line):
        return ascii_lower(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            doc_ids_by_line[normalise(line)].add(doc_id)
    duplicate_doc_ids = {
        k: ids - {max(ids)}
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id not in duplicate_doc_ids.get(normalise(line), ())
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("n_batches", [1, 5])
def test_result_is_independent_of_batch_count(documents, awkward_rows, n_batches):
    rng = random.Random(n_batches)
    footer = "Subscribe to our newsletter"
    line_pool = [f"line number {i} of the made-up pool" for i in range(150)]
    line_pool += [footer, f"\t{footer.upper()} \r", f"\xa0{footer}"] * 4
    line_pool += ["", "😀" * 19, "É" * 20, "é" * 20] * 4
    rows = [
        (i * 2**55, "\n".join(rng.choices(line_pool, k=4))) for i in range(-60, 60) if i
    ]
    rows += [
        *awkward_rows,
        rows[0],
        (rows[1][0], footer),
        (None, footer),
        (2**63 - 1, line_pool[0]),
    ]
    rows += [(100, "only in one repeated document")] * 3 + [
        (101, f"{footer}\nshort\n" * 20_000)
    ]
    result_df = dedup_lines(documents(rows), n_batches=n_batches)
    assert_same_rows(result_df.select(*RESULT_COLUMNS), brute_force_line_dedup(rows))
    assert_same_rows(
        result_df.select("lines", "row", "`a.b`").distinct(), [("extra",) * 3]
    )


def test_empty_input_returns_no_rows(documents):
    assert dedup_lines(documents([])).collect() == []


def test_index_supports_compaction_replay_and_resume(spark, documents, tmp_path):
    def process_batch(index, batch_id):
        docs = documents(
            [(batch_id, f"in every delivery\nnew in {batch_id}\nnew in {batch_id + 1}")]
        )
        return dedup_batch(docs, index, batch_id, min_chars=5).first().text

    index = LineIndex(spark, str(tmp_path / "it's an index"), fan_in=2)
    assert process_batch(index, 0) == "in every delivery\nnew in 0\nnew in 1"
    assert [process_batch(index, batch_id) for batch_id in (1, 2)] == [
        "new in 2",
        "new in 3",
    ]
    assert [run.level for run in index.runs] == [1, 0]
    assert len(list(tmp_path.glob("*/level*"))) == 2
    for part_file in tmp_path.glob("*/level1*/*.parquet"):
        hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)

    resumed_index = LineIndex(spark, str(tmp_path / "it's an index"), fan_in=2)
    with recorded_plans(spark) as plans:
        assert [process_batch(resumed_index, batch_id) for batch_id in (2, 3)] == [
            "new in 3",
            "new in 4",
        ]
    [join_plan] = [plan for plan in plans if plan.count("SortMergeJoin") == 2]
    assert (
        join_plan.count("LeftAnti") == 2
        and join_plan.count("Exchange") == join_plan.count("Sort [") == 1
    )
    with pytest.raises(ValueError, match="Batch 4 is due"):
        process_batch(resumed_index, 1)
