"""Tests for full-corpus and incremental line deduplication."""

import pytest

from bayflow.llm.line_dedup import LineIndex, drop_common_lines
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import PYTHON_OPERATOR_PATTERN, table, with_conflicting_columns

MIN_LENGTH_LINE = "exactly twenty chars"
SHORT_LINE = "only nineteen çhars"
RARE_LINE = "a line that only two documents have"


@pytest.mark.parametrize("batches", [1, 5])
def test_common_lines_are_kept_only_in_document_with_largest_id(spark, batches):
    rows = [
        (
            1,
            f"a\n \t{MIN_LENGTH_LINE.upper()}\r\n{SHORT_LINE}\n{RARE_LINE}\n{RARE_LINE}\n",
        ),
        (2, f"{MIN_LENGTH_LINE}\n{MIN_LENGTH_LINE}"),
        (3, f"{SHORT_LINE}\n{RARE_LINE}"),
        (9, f"{MIN_LENGTH_LINE}\n{SHORT_LINE}\n{MIN_LENGTH_LINE} "),
        (10, None),
        (11, ""),
    ]
    deduplicated = drop_common_lines(
        with_conflicting_columns(table(spark, rows)), batches=batches
    )
    assert collect_sorted_rows(deduplicated) == [
        (1, f"a\n{SHORT_LINE}\n{RARE_LINE}\n{RARE_LINE}\n", 6, 1),
        (2, "", 2, 2),
        (3, rows[2][1], 2, 0),
        (9, rows[3][1], 3, 0),
        (10, "", 1, 0),
        (11, "", 1, 0),
    ]
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(deduplicated))


def test_duplicate_ids_count_once_and_null_ids_sort_first(spark):
    long_text = "\n".join([MIN_LENGTH_LINE, "x"] * 50_000)
    rows = [
        (None, long_text),
        (1, MIN_LENGTH_LINE),
        (1, MIN_LENGTH_LINE),
        (1, f"y\n{RARE_LINE}"),
        (1, RARE_LINE),
        (2, f"{MIN_LENGTH_LINE}\n{RARE_LINE}"),
    ]
    assert collect_sorted_rows(drop_common_lines(table(spark, rows), batches=2)) == [
        (None, "\n".join("x" * 50_000), 100_000, 50_000),
        (1, "", 1, 1),
        (1, "", 1, 1),
        (1, RARE_LINE, 1, 0),
        (1, f"y\n{RARE_LINE}", 2, 0),
        (2, rows[5][1], 2, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(table(spark, [])).collect() == []


def test_index_compacts_runs_skips_replayed_batches_and_keeps_line_in_earliest_batch(
    spark, tmp_path
):
    def open_index():
        return LineIndex(spark, str(tmp_path / "an 'index'"), fan_in=2)

    levels = []
    for batch_id in (0, 1, 1, 2, 3, 0):
        open_index().add(
            open_index().lines(table(spark, [(batch_id, MIN_LENGTH_LINE)])), batch_id
        )
        levels.append([run.level for run in open_index().runs()])
    assert levels == [[0], [1], [1], [1, 0], [2], [2]]

    index = open_index()
    docs = table(spark, [(doc_id, MIN_LENGTH_LINE) for doc_id in range(4)])
    lines = index.lines(docs)
    assert collect_sorted_rows(
        index.strip(docs, lines, 4).select("doc_id", "text")
    ) == list(enumerate([MIN_LENGTH_LINE, "", "", ""]))
    assert (
        collect_sorted_rows(index.strip(docs, lines, 5).select("text"))
        == [(MIN_LENGTH_LINE,)] * 4
    )
    assert spark.catalog.listTables() == []


def test_batch_merge_does_not_shuffle_or_sort_existing_runs(
    spark, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path))
    plan_lines = []
    lines = index.lines(table(spark, [(1, MIN_LENGTH_LINE)]))
    index.add(lines, 0)
    monkeypatch.setattr(
        LineIndex,
        "_write",
        lambda _, run, entries: plan_lines.extend(
            get_physical_plan(entries).splitlines()
        ),
    )
    index.add(lines, 1)
    scan_index = next(i for i, node in enumerate(plan_lines) if "FileScan" in node)
    assert any("SortMergeJoin" in node and "LeftAnti" in node for node in plan_lines)
    assert "Bucketed: true" in plan_lines[scan_index] and not any(
        operator in plan_lines[scan_index - 1] for operator in ("Exchange", "Sort ")
    )
