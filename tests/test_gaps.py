"""Gap triage and cleaning on small category-years with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salestide.operators import gaps
from salestide.sources import tables

SCHEMA = "book_id long, cat_code string, cat_name string, sales_date date, sales long"


def year_rows(code, missing, year=2017, book=1):
    return [(book, code, f"Kind {code}", dt.date(year, m, 1), None if m in missing else 10 * m)
            for m in range(1, 13)]


def triage_case(spark):
    rows = []
    for code, missing in [("A", ()), ("B", (3,)), ("C", (5, 6, 7)), ("D", (3, 4, 5, 6)),
                          ("E", (1, 2, 3, 4, 5)), ("F", tuple(range(1, 13)))]:
        rows += year_rows(code, missing)
    return spark.createDataFrame(rows, SCHEMA)


def test_triage_actions(spark):
    out = {r["cat_code"]: (r["n_missing"], r["action"]) for r in gaps.triage(triage_case(spark)).collect()}
    assert out == {"A": (0, "complete"), "B": (1, "interpolate"), "C": (3, "interpolate"),
                   "D": (4, "keep"), "E": (5, "drop"), "F": (12, "drop")}


def test_clean_counts_and_values(spark):
    df = triage_case(spark)
    cleaned = gaps.clean(df)
    assert df.count() == 72
    assert cleaned.count() == 48
    values = {(r["cat_code"], r["sales_date"].month): r["sales"] for r in cleaned.collect()}
    assert values[("B", 3)] == 30
    assert [values[("C", m)] for m in (5, 6, 7)] == [50, 60, 70]
    assert [values[("D", m)] for m in (3, 4, 5, 6)] == [None] * 4
    tagged = gaps.with_actions(df, fill=False)
    assert tagged.where((F.col("action") == "interpolate") & F.col("sales").isNull()).count() == 4


def test_drop_min_four_drops_the_keep_band(spark):
    assert gaps.clean(triage_case(spark), drop_min=4).count() == 36


def test_no_borrowing_across_series(spark):
    rows = [(1, "G", "G", dt.date(2017, m, 1), 10 * m if m < 12 else None) for m in range(1, 13)]
    rows += [(1, "H", "H", dt.date(2018, m, 1), None if m == 1 else 1000 + 10 * m) for m in range(1, 13)]
    out = {(r["cat_code"], r["sales_date"]): r["sales"]
           for r in gaps.clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[("G", dt.date(2017, 12, 1))] == 110
    assert out[("H", dt.date(2018, 1, 1))] is None


def test_gap_at_year_boundary_and_rounding(spark):
    rows = [(1, "J", "J", dt.date(2017, m, 1), 10 * m) for m in range(1, 13)]
    rows += [(1, "J", "J", dt.date(2018, m, 1), None if m == 1 else 140 + (m - 2)) for m in range(1, 13)]
    rows += [(1, "K", "K", dt.date(2017, m, 1), 100 if m == 1 else (None if m == 2 else 101))
             for m in range(1, 13)]
    out = {(r["cat_code"], r["sales_date"]): r["sales"]
           for r in gaps.clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[("J", dt.date(2018, 1, 1))] == 130
    # 100.5 rounds half away from zero when stored as a whole number.
    assert out[("K", dt.date(2017, 2, 1))] == 101


def test_fill_uses_neighbours_from_dropped_years(spark):
    rows = year_rows("L", (12,), 2017)
    rows += [(1, "L", "Kind L", dt.date(2018, m, 1), 500 if m == 1 else None) for m in range(1, 13)]
    out = {(r["sales_date"]): r["sales"] for r in gaps.clean(spark.createDataFrame(rows, SCHEMA)).collect()}
    # December 2017 sits between November (110) and January 2018 (500).
    assert out[dt.date(2017, 12, 1)] == 305
    assert dt.date(2018, 1, 1) not in out


def test_gap_runs(spark):
    rows = []
    for year, missing in [(2015, (1,)), (2016, (1, 2, 3, 4, 5)), (2017, ()), (2018, (2,))]:
        rows += year_rows("M", missing, year)
    runs = gaps.gap_runs(gaps.triage(spark.createDataFrame(rows, SCHEMA)))
    assert [(r["year"], r["new_run"]) for r in runs.orderBy("year").collect()] == [
        (2015, False), (2016, False), (2018, True)]


def test_tasks_grow_with_the_sheet_lines(spark, monkeypatch):
    lines = spark.range(1000)
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    assert tables.tasks_for(lines) == 100
    labelled = gaps.with_actions(triage_case(spark), tasks=tables.tasks_for(lines))
    assert labelled.rdd.getNumPartitions() == 100
    assert sorted(labelled.collect()) == sorted(gaps.with_actions(triage_case(spark)).collect())
