"""Value history, revisions and checks of downloads, on sheets made up for each test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salestide.functions.cells import CELL_COLUMNS
from salestide.plans import audit, downloads
from salestide.sources import sheets as sheet_lines
from salestide.sources.tables import SCHEMAS, Inputs

BOOK = (1, "00", "A", 2016, 5, 5, 6, 8, None)


def inputs(spark, scratch, sheets):
    """One workbook with a roll-up line and three store lines; ``sheets`` has
    fetch id, sheet year, vintage, status and the January cells of lines 6 to 8."""
    fetches, lines = [], []
    for fetch, year, vintage, status, cells in sheets:
        at = dt.datetime(2018, 1, 1) + dt.timedelta(days=fetch)
        fetches.append((fetch, 1, f" {year}", vintage, at, at, status))
        if cells:
            grid = {3: ("Code", "Kind", *[f"Jan. {year}"] * 12, "TOTAL"), 5: (None, "All", *["9"] * 12, None)}
            grid |= {6 + i: (code, "K", cell, *["5"] * 11, None) for i, (code, cell) in enumerate(cells)}
            lines += [(fetch, 1, str(year), at, row, *line) for row, line in grid.items()]
    i = Inputs(spark, scratch)
    tree = [("44", "K", None, 1, 1992), ("45", "L", None, 1, 1992)]
    for name, rows in (("books", [BOOK]), ("fetches", fetches), ("sheet_lines", lines * 2), ("category_tree", tree)):
        setattr(i, name, spark.createDataFrame(rows, SCHEMAS[name]))
    return i


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    v = [dt.date(2017, m, 1) for m in range(1, 7)]
    # Line 8 has no code; codes of lines 6 and 7 are equal in the third vintage.
    cells = [("(S)", "7"), ("10", "7"), ("10", "8"), ("(NA)", "7"), ("10", "7"), ("12", "7")]
    sheets = [(n, 2016, v[n], 200, [("44", a), ("44 " if n == 2 else "45", b), (None, str(n))]) for n, (a, b) in enumerate(cells)]
    sheets.append((9, 2016, v[5], 200, sheets[5][4]))  # the same again
    return v, inputs(spark, str(tmp_path_factory.mktemp("audit")), sheets[::-1])


def test_versions_follow_every_change(spark, history):
    v, i = history
    versions = audit.value_versions(audit.values_by_vintage(i))
    found = versions.where("kind = 'store' AND sales_date = '2016-01-01'").orderBy("series", "valid_from")
    assert [tuple(r)[2:3] + tuple(r)[4:] for r in found.collect()] == [
        ("44", v[1], v[3], 10), ("44", v[3], v[4], None), ("44", v[4], v[5], 10), ("44", v[5], None, 12), ("45", v[0], None, 7)]
    assert versions.where("kind = 'combined'").count() == 12
    at = {v_: {r["series"]: r["value"] for r in audit.values_at(found, v_).collect()} for v_ in (v[0], v[2], v[3], v[5])}
    assert at == {v[0]: {"45": 7}, v[2]: {"44": 10, "45": 7}, v[3]: {"44": None, "45": 7}, v[5]: {"44": 12, "45": 7}}


def test_revisions_pair_different_vintages(spark, history, monkeypatch):
    v, i = history
    monkeypatch.setattr(audit, "Inputs", lambda *_: i)
    found = audit.vintage_revisions(spark, "").where("sales_date = '2016-01-01'").orderBy("cat_code", "vintage")
    assert [(r["cat_code"], r["vintage"], r["prev_vintage"], r["revision"]) for r in found.collect()] == [
        ("44", v[2], v[1], 0), ("44", v[4], v[2], 0), ("44", v[5], v[4], 2),
        ("45", v[1], v[0], 0), ("45", v[3], v[1], 0), ("45", v[4], v[3], 0), ("45", v[5], v[4], 0)]
    total = audit.vintage_revision_summary(spark, "").where(f"vintage = '{v[5]}'").first()
    assert (total["n_compared"], total["n_changed"], total["total_abs_revision"]) == (24, 1, 2)


def test_layout_and_sheets_to_fetch_again(spark, scratch):
    new, old = dt.date(2018, 2, 1), dt.date(2018, 1, 1)
    good = [("44", "1"), ("45 ", "1"), ("44", "1")]
    i = inputs(spark, scratch, [
        (1, 2016, new, 200, good), (2, 2017, old, 200, [("44", "1"), ("99", "x"), (None, "1")]),
        (3, 2017, new, 503, None), (4, 2018, new, 200, good[:1]), (5, 2016, old, 200, None)])
    found = downloads.layout_check(i.sheet_lines, i.fetches, i.books, i.category_tree).orderBy("fetch_id")
    assert [tuple(r) for r in found.collect()] == [(1, 1, 0, 0, 0), (2, 1, 0, 2, 0), (4, 1, 2, 0, 0), (5, 1, 4, 0, 0)]
    assert [tuple(r) for r in downloads.to_refetch(i.sheet_lines, i.fetches, i.books).collect()] == [(1, 2017, new, old, 1)]
    later = i.fetches.where("fetch_id <> 1")
    assert {r["sheet_year"]: r["held_vintage"] for r in downloads.to_refetch(i.sheet_lines, later, i.books).collect()} == {
        2016: None, 2017: old}


def test_grid_has_each_line_once(spark, history):
    i = history[1]
    grid = sheet_lines.sheet_grid(i.sheet_lines)
    assert sorted(map(str, grid.collect())) == sorted(map(str, i.sheet_lines.select(
        "fetch_id", "book_id", F.trim("sheet_name").cast("int").alias("sheet_year"), "row_idx", *CELL_COLUMNS).distinct().collect()))
    changed = i.sheet_lines.limit(1).withColumns({"fetch_id": F.lit(None).cast("long"), "c1": F.lit("x")})
    assert sheet_lines.sheet_grid(changed.union(changed)).count() == 1


def test_vintages_are_dealt_out_by_line(history, capsys):
    audit.values_by_vintage(history[1]).explain()
    plan = capsys.readouterr().out
    # Months become rows (Generate) after the lines were dealt out, and stay there.
    assert "Exchange" not in plan[:plan.index("Generate")]


def test_layout_check_leaves_month_cells_behind(history, capsys):
    i = history[1]
    downloads.layout_check(i.sheet_lines, i.fetches, i.books, i.category_tree).explain()
    plan = capsys.readouterr().out.splitlines()
    assert not [line for line in plan if "HashAggregate(" in line and "c13#" in line]


def test_text_of_sheets_stays_where_it_is_read(history, capsys):
    audit.values_by_vintage(history[1], ("store",)).explain()
    plan = capsys.readouterr().out
    # Downloads meet lines that are cut down to numbers, and only their side is hashed.
    assert "ShuffledHashJoin" in plan and "SortMergeJoin [fetch_id" not in plan[:plan.index("ShuffledHashJoin")]
