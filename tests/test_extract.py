"""Extraction of one small workbook, with every expected row written out."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from test_stored import write_tables

from salestide.plans import extract, reconcile
from salestide.sources import tables

NEWEST, OLDER, FAILED, UNFINISHED = 10, 11, 12, 13
VINTAGE = {NEWEST: dt.date(2019, 3, 1), OLDER: dt.date(2019, 1, 1), FAILED: dt.date(2019, 4, 1),
           UNFINISHED: dt.date(2019, 5, 1)}
SHEET = {NEWEST: " 2018 ", OLDER: "2018", FAILED: "2018", UNFINISHED: "2019"}
# The older vintage was downloaded last.
FETCHED = {NEWEST: dt.datetime(2019, 4, 10), OLDER: dt.datetime(2019, 9, 1), FAILED: dt.datetime(2019, 5, 10),
           UNFINISHED: dt.datetime(2019, 6, 10)}

ALL_RETAIL = [str(m) for m in range(1, 13)]
LESS_AUTOS = ["(S)", " 2 ", None, "", *["5"] * 8]
CARS, BOOKS = ["10"] * 12, ["(NA)", *["3"] * 11]
# Unreadable cells, made up for the test: a marker in the wrong case and a spreadsheet error.
PAINT = ["7", "7", "(s)", "7", "#VALUE!", *["7"] * 7]


def line(fetch, row, code=None, name=None, months=(), total=None):
    cells = [code, name, *months, *[None] * (12 - len(months)), total]
    return {"fetch_id": fetch, "book_id": 1, "sheet_name": SHEET[fetch], "fetched_at": FETCHED[fetch],
            "row_idx": row, **{f"c{i}": cell for i, cell in enumerate(cells)}}


LINES = [
    line(NEWEST, 0, "Monthly sales"),
    line(NEWEST, 2, None, " All  retail ", ALL_RETAIL, "78"),
    line(NEWEST, 2, None, " All  retail ", ALL_RETAIL, "78"),  # the same line again
    line(NEWEST, 3, None, "Retail less autos", LESS_AUTOS, " "),
    line(NEWEST, 4, None, "Kind of business", ["Jan"]),        # between the blocks
    line(NEWEST, 5, " 441 ", "Car dealers", CARS, "(NA)"),
    line(NEWEST, 6, "442", "Paint shops", PAINT, "70"),
    line(NEWEST, 7, "443", "Book   shops", BOOKS, "33"),
    line(NEWEST, 8, "Note", None, ["x"]),                      # below the data
    line(OLDER, 5, "441", "Car dealers", ["999"] * 12),
    line(FAILED, 5, "441", "Car dealers", ["888"] * 12),
    line(UNFINISHED, 5, "441", "Car dealers", ["20", "21"]),
]


@pytest.fixture(scope="module")
def workbook(tmp_path_factory) -> str:
    fetches = [{"fetch_id": f, "book_id": 1, "sheet_name": SHEET[f], "vintage": VINTAGE[f], "fetched_at": FETCHED[f],
                "landed_at": FETCHED[f], "http_status": 503 if f == FAILED else 200} for f in VINTAGE]
    book = {"book_id": 1, "area_code": "A", "area_name": "Area", "first_year": 2018, "combined_first": 2,
            "combined_last": 3, "store_first": 5, "store_last": 7, "notes": None}
    return write_tables(str(tmp_path_factory.mktemp("workbook")),
                        {"sheet_lines": LINES, "fetches": fetches, "books": [book]})


def rows(df, *columns):
    """All rows as tuples, sorted; nulls come first."""
    found = [tuple(r) for r in df.select(*columns or df.columns).collect()]
    return sorted(found, key=lambda r: [(v is not None, v) for v in r])


def months(values, *key):
    return [(*key, dt.date(2018, m, 1), v) for m, v in enumerate(values, 1)]


COMBINED = (months(range(1, 13), "All retail") + months([None, 2, None, None, *[5] * 8], "Retail less autos"))
STORE = months([10] * 12, "441", "Car dealers") + months([None, *[3] * 11], "443", "Book shops")
TOTALS = [(None, "All retail", 78), (None, "Retail less autos", None), ("441", "Car dealers", None),
          ("443", "Book shops", 33)]


def test_grid_has_each_line_of_each_download_once(spark, workbook):
    expected = [(NEWEST, 2018, r) for r in (0, 2, 3, 4, 5, 6, 7, 8)]
    expected += [(OLDER, 2018, 5), (FAILED, 2018, 5), (UNFINISHED, 2019, 5)]
    assert rows(extract.sheet_grid_scan(spark, workbook), "fetch_id", "sheet_year", "row_idx") == expected


def test_newest_vintage_is_read_and_the_year_in_progress_is_not(spark, workbook):
    assert rows(extract.sheet_year_select(spark, workbook)) == [(1, 2018, NEWEST, VINTAGE[NEWEST])]
    assert rows(extract.sheet_year_select(spark, workbook, year_from=2019)) == []


def test_latest_lines_keep_their_cells_as_stored(spark, workbook):
    latest = extract.latest_sheet_selection(spark, workbook)
    assert rows(latest, "sheet_year", "row_idx", "fetch_id") == [
        *((2018, r, NEWEST) for r in (0, 2, 3, 4, 5, 6, 7, 8)), (2019, 5, UNFINISHED)]
    assert rows(latest.where("row_idx = 2"), "vintage", "c1", "c2", "c13", "c14") == [
        (VINTAGE[NEWEST], " All  retail ", "1", "12", "78")]


def test_blocks_follow_the_layout(spark, workbook):
    got = rows(extract.block_slice(spark, workbook).drop("book_id", "sheet_year"))
    assert got == [
        (2, "combined", None, " All  retail ", *ALL_RETAIL, "78"),
        (3, "combined", None, "Retail less autos", *LESS_AUTOS, " "),
        (5, "store", " 441 ", "Car dealers", *CARS, "(NA)"),
        (6, "store", "442", "Paint shops", *PAINT, "70"),
        (7, "store", "443", "Book   shops", *BOOKS, "33")]


def test_unreadable_lines_are_set_aside(spark, workbook):
    assert rows(extract.quarantine_bad_lines(spark, workbook)) == [
        (1, 2018, 4, NEWEST, 1, 1, "Jan"), (1, 2018, 6, NEWEST, 2, 3, "(s)")]


def test_lines_become_monthly_rows(spark, workbook):
    assert rows(extract.unpivot_combined(spark, workbook).drop("book_id")) == COMBINED
    assert rows(extract.unpivot_store(spark, workbook).drop("book_id")) == STORE
    assert rows(extract.union_years(spark, workbook).drop("book_id")) == [(2018, *r) for r in STORE]


def test_published_totals(spark, workbook):
    assert rows(extract.published_totals(spark, workbook)) == [(1, 2018, *t) for t in TOTALS]
    assert rows(extract.drop_missing_totals(spark, workbook)) == [(1, 2018, *t) for t in TOTALS if t[2] is not None]


def test_extraction_has_all_three_kinds(spark, workbook):
    expected = [("combined", 1, 2018, None, *r) for r in COMBINED] + [("store", 1, 2018, *r) for r in STORE]
    expected += [("total", 1, 2018, code, name, None, total) for code, name, total in TOTALS]
    assert rows(extract.extract_sales(spark, workbook)) == expected


def test_lines_are_dealt_out_in_proportion_to_the_table(spark, workbook, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 1)
    selected = extract.extraction(tables.Inputs(spark, workbook)).selected
    assert selected.rdd.getNumPartitions() == len(LINES)
    assert selected.where(f"fetch_id = {NEWEST}").count() == 8  # the copy of a line is gone


def test_covered_years_are_found_without_making_months(spark, workbook):
    ex = replace(extract.extraction(tables.Inputs(spark, workbook)), store=None, combined=None)
    for block in (None, "store", "combined"):
        assert rows(reconcile.covered_years(ex, block)) == [(1, 2018)]
