"""Series operators on small hand-made series with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salestide.operators import series

KEYS = ["book_id", "cat_code"]


def month(i: int, start: int = 2017) -> dt.date:
    return dt.date(start + i // 12, i % 12 + 1, 1)


def frame(spark, values, code="A", book=1, start=2017):
    rows = [(book, code, month(i, start), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales long")


def column(df, name):
    return [r[name] for r in df.orderBy("book_id", "cat_code", "sales_date").collect()]


def close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        if y is None:
            assert x is None
        else:
            assert x == pytest.approx(y)


SAMPLE = [None, 10, None, None, 40, 0, 5, None]


def test_fill_linear_by_position(spark):
    filled = series.fill_linear(frame(spark, SAMPLE), KEYS)
    close(column(filled, "sales"), [None, 10, 20, 30, 40, 0, 5, 5])


def test_fill_is_idempotent_and_per_series(spark):
    other = frame(spark, [None, 1000, None], code="B")
    df = frame(spark, SAMPLE).unionByName(other)
    once = series.fill_linear(df, KEYS)
    twice = series.fill_linear(once, KEYS)
    a = column(once.where(F.col("cat_code") == "A"), "sales")
    close(a, [None, 10, 20, 30, 40, 0, 5, 5])
    close(column(twice.where(F.col("cat_code") == "A"), "sales"), a)
    close(column(once.where(F.col("cat_code") == "B"), "sales"), [None, 1000, 1000])


def test_change_after_fill(spark):
    filled = series.fill_linear(frame(spark, SAMPLE), KEYS)
    change = series.change_from_previous(filled, KEYS)
    # A zero previous value gives NULL, never infinity.
    close(column(change, "change"), [None, None, 1, 0.5, 1 / 3, -1, None, 0])


def test_change_carries_last_value(spark):
    change = series.change_from_previous(frame(spark, [10, None, 20]), KEYS)
    close(column(change, "change"), [None, 0, 1])


def test_trailing_mean_needs_full_window(spark):
    filled = series.fill_linear(frame(spark, SAMPLE), KEYS)
    ma = series.trailing_mean(filled, KEYS, 3)
    close(column(ma, "ma"), [None, None, None, 20, 30, 70 / 3, 15, 10 / 3])


def test_weighted_and_centred_means(spark):
    df = frame(spark, [1, 2, 3, 4])
    wma = series.trailing_weighted_mean(df, KEYS, [3, 2, 1], out="wma")
    close(column(wma, "wma"), [None, None, (9 + 4 + 1) / 6, (12 + 6 + 2) / 6])
    cma = series.centred_mean(df, KEYS, 3, out="cma")
    close(column(cma, "cma"), [None, 2, 3, None])


def test_change_from_last_year_matches_calendar_month(spark):
    rows = [(1, "A", dt.date(2017, 1, 1), 10), (1, "A", dt.date(2017, 3, 1), 20),
            (1, "A", dt.date(2018, 1, 1), 15), (1, "A", dt.date(2018, 2, 1), 7),
            (1, "A", dt.date(2018, 3, 1), 0), (1, "A", dt.date(2019, 3, 1), 5)]
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales long")
    out = series.change_from_last_year(df, KEYS)
    # 2018-02 has no row a year earlier; 2019-03 follows a zero.
    close(column(out, "change"), [None, None, 0.5, None, -1, None])


def test_annual_sums_fill_empty_years_with_zero(spark):
    rows = [(1, "A", dt.date(2017, 5, 1), 1), (1, "A", dt.date(2018, 5, 1), None),
            (1, "A", dt.date(2020, 5, 1), 2)]
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales long")
    out = series.annual_sums(df, KEYS).orderBy("sales_date").collect()
    assert [r["sales_date"] for r in out] == [dt.date(y, 12, 31) for y in (2017, 2018, 2019, 2020)]
    assert [r["sales"] for r in out] == [1, 0, 0, 2]


def test_date_spine_brings_back_missing_dates(spark):
    # Code B covers 2018; code A has nothing there, so A's 2018 returns as NULLs.
    rows = [(1, "A", dt.date(2017, 12, 1), 100), (1, "A", dt.date(2019, 1, 1), 230)]
    rows += [(1, "B", month(i, 2018), 1) for i in range(12)]
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales long")
    laid = series.on_date_spine(df, spine_keys=["book_id"], series_key="cat_code", codes=["A"])
    filled = series.fill_linear(laid, KEYS)
    assert column(filled, "sales") == pytest.approx([100 + 10 * k for k in range(14)])


def test_exact_code_match(spark):
    rows = [(1, "4411", dt.date(2017, 1, 1), 1), (1, "4411,4412", dt.date(2017, 1, 1), 2)]
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales long")
    laid = series.on_date_spine(df, spine_keys=["book_id"], series_key="cat_code", codes=["4411"])
    assert [r["cat_code"] for r in laid.collect()] == ["4411"]


def test_drop_dates_with_gaps(spark):
    rows = [(1, "A", dt.date(2017, 1, 1), 1), (1, "B", dt.date(2017, 1, 1), None),
            (1, "A", dt.date(2017, 2, 1), 1), (1, "B", dt.date(2017, 2, 1), 2),
            (2, "A", dt.date(2017, 1, 1), 5)]
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales long")
    kept = series.drop_dates_with_gaps(df, ["book_id"], "sales_date", "sales")
    assert sorted((r["book_id"], r["cat_code"], r["sales_date"].month) for r in kept.collect()) == [
        (1, "A", 2), (1, "B", 2), (2, "A", 1)]


def test_share_is_ratio_of_sums(spark):
    from salestide.plans.reports import _with_parent

    rows = [(1, "C", dt.date(2017, 1, 1), 1.0), (1, "C", dt.date(2017, 2, 1), 9.0),
            (1, "P", dt.date(2017, 1, 1), 10.0), (1, "P", dt.date(2017, 2, 1), 30.0)]
    df = spark.createDataFrame(rows, "book_id long, cat_code string, sales_date date, sales double")
    annual = series.annual_sums(df, KEYS)
    pairs = spark.createDataFrame([("C", "P")], "cat_code string, parent_code string")
    joined = _with_parent(annual, annual, pairs, "sales_date", "sales")
    row = joined.select((F.col("sales") / F.col("_whole")).alias("share")).first()
    assert row["share"] == pytest.approx(0.25)


def test_date_spine_is_dealt_out_to_the_given_tasks(spark):
    df = spark.createDataFrame([(1, "A", dt.date(2017, m, 1), m) for m in range(1, 13)],
                               "book_id long, cat_code string, sales_date date, sales long")
    laid = series.on_date_spine(df, spine_keys=["book_id"], series_key="cat_code", tasks=30)
    assert laid.rdd.getNumPartitions() == 30 and laid.count() == 12
