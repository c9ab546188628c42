"""Report jobs over the stored tables: the tables behind trend, comparison,
change, share and moving-average charts, plus series diagnostics.

Store series are keyed by ``(book_id, cat_code)``. Reports that compare
series lay them on their workbook's common date spine (every date of any
store row of that workbook, taken before codes are chosen), so a year that
cleaning dropped comes back as NULLs and is then filled. Filling is linear by
row position and unrounded. A cutoff date, where given, applies before
filling, which changes how a gap at the cutoff is filled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import seasonal, series
from ..sources.tables import read_table, tasks_for

SERIES = ["book_id", "cat_code"]
HEADLINE = "All retail and food services"
CUTOFF = "2020-01-01"


def _cutoff(df: DataFrame, cutoff: str | dt.date | None) -> DataFrame:
    if cutoff is None:
        return df
    return df.where(F.col("sales_date") < F.lit(cutoff).cast("date"))


def prepared_store_series(store: DataFrame, codes: Sequence[str] | None = None,
                          cutoff: str | dt.date | None = None, fill: bool = True,
                          tasks: int | None = None) -> DataFrame:
    """Chosen store series on their workbook's date spine, optionally filled
    (``sales`` becomes DOUBLE when filled). They are dealt out to ``tasks``
    tasks, by default in proportion to the rows of ``store``."""
    rows = _cutoff(store.select("book_id", "cat_code", "sales_date", "sales"), cutoff)
    laid = series.on_date_spine(rows, spine_keys=["book_id"], series_key="cat_code", codes=codes,
                                tasks=tasks or tasks_for(store))
    return series.fill_linear(laid, SERIES) if fill else laid


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_months")


def own_dates_filled(store: DataFrame) -> DataFrame:
    """Every store series over its own distinct dates (maximum per date),
    filled linearly."""
    dense = series.one_per_date(store, SERIES)
    return series.fill_linear(dense, SERIES)


# Headline roll-up series -------------------------------------------------------

def headline_series(combined: DataFrame, name: str = HEADLINE) -> DataFrame:
    """One roll-up series per workbook, by exact name, filled linearly."""
    rows = combined.where(F.col("cat_name") == F.lit(name))
    dense = series.one_per_date(rows, ["book_id"])
    return series.fill_linear(dense, ["book_id"]).select("book_id", "sales_date", "sales")


def trend_monthly(spark: SparkSession, data_dir: str, name: str = HEADLINE) -> DataFrame:
    """Monthly headline series per workbook, gaps filled linearly."""
    return headline_series(read_table(spark, data_dir, "combined_months"), name)


def trend_annual(spark: SparkSession, data_dir: str, name: str = HEADLINE) -> DataFrame:
    """Annual sums of the filled headline series, dated 31 December."""
    filled = trend_monthly(spark, data_dir, name)
    return series.annual_sums(filled, ["book_id"])


def trend_deseasonalized(spark: SparkSession, data_dir: str, name: str = HEADLINE) -> DataFrame:
    """Both classical decompositions of each filled headline series; the
    trend is the seasonally smoothed series."""
    filled = trend_monthly(spark, data_dir, name)
    parts = seasonal.decompose(filled, ["book_id"])
    return parts.select(
        "book_id", "sales_date", F.col("sales").alias("observed"), "trend",
        "seasonal_mul", "resid_mul", "seasonal_add", "resid_add", "status")


# Store series side by side -----------------------------------------------------

def pivot_categories(spark: SparkSession, data_dir: str,
                     codes: Sequence[str] | None = None) -> DataFrame:
    """Chosen categories on each workbook's full date spine, unfilled, long
    form (one row per workbook, code and spine date)."""
    laid = prepared_store_series(_store(spark, data_dir), codes, fill=False)
    return laid.select("book_id", "cat_code", "sales_date", "sales")


def drop_incomplete_rows(spark: SparkSession, data_dir: str,
                         codes: Sequence[str] | None = None) -> DataFrame:
    """Remove every date of a workbook on which a chosen series is NULL."""
    laid = pivot_categories(spark, data_dir, codes)
    return series.drop_dates_with_gaps(laid, ["book_id"], "sales_date", "sales")


def compare_monthly(spark: SparkSession, data_dir: str,
                    codes: Sequence[str] | None = None) -> DataFrame:
    """Chosen store series side by side on the common spine, filled."""
    return prepared_store_series(_store(spark, data_dir), codes).select(
        "book_id", "cat_code", "sales_date", "sales")


def compare_annual(spark: SparkSession, data_dir: str,
                   codes: Sequence[str] | None = None) -> DataFrame:
    """Annual sums of the side-by-side series, empty years giving 0."""
    return series.annual_sums(compare_monthly(spark, data_dir, codes), SERIES)


def rolling_unsmoothed(spark: SparkSession, data_dir: str,
                       codes: Sequence[str] | None = None) -> DataFrame:
    """The chosen series before smoothing, dated (never numbered)."""
    return compare_monthly(spark, data_dir, codes)


def _rolling(spark: SparkSession, data_dir: str, n: int,
             codes: Sequence[str] | None) -> DataFrame:
    filled = rolling_unsmoothed(spark, data_dir, codes)
    ma = series.trailing_mean(filled, SERIES, n)
    ma = series.drop_dates_with_gaps(ma, ["book_id"], "sales_date", "ma")
    return ma.select("book_id", "cat_code", "sales_date", "ma")


def rolling_5ma(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Five-month trailing mean, on dates where every chosen series has one."""
    return _rolling(spark, data_dir, 5, codes)


def rolling_12ma(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Twelve-month trailing mean, on dates where every chosen series has one."""
    return _rolling(spark, data_dir, 12, codes)


# Change and share --------------------------------------------------------------

def change_monthly(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
                   cutoff: str | None = CUTOFF) -> DataFrame:
    """Month-over-month change, as a fraction, before the cutoff."""
    filled = prepared_store_series(_store(spark, data_dir), codes, cutoff)
    return series.change_from_previous(filled, SERIES).select(
        "book_id", "cat_code", "sales_date", "change")


def change_annual(spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
                  cutoff: str | None = CUTOFF) -> DataFrame:
    """Year-over-year change of annual sums, before the cutoff."""
    filled = prepared_store_series(_store(spark, data_dir), codes, cutoff)
    annual = series.annual_sums(filled, SERIES)
    return series.change_from_previous(annual, SERIES, carry=False).select(
        "book_id", "cat_code", "sales_date", "change")


def _parent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cat_code, parent_code) of every category with a parent. The
    category tree is a fixed-size dimension (one row per category)."""
    tree = read_table(spark, data_dir, "category_tree")
    return tree.where(F.col("parent_code").isNotNull()).select("cat_code", "parent_code")


def _with_parent(child: DataFrame, parents: DataFrame, pairs: DataFrame,
                 time: str, value: str) -> DataFrame:
    whole = parents.select("book_id", F.col("cat_code").alias("parent_code"), time,
                           F.col(value).alias("_whole"))
    return (
        child.join(F.broadcast(pairs), "cat_code")
        .join(whole, ["book_id", "parent_code", time])
    )


def share_monthly(spark: SparkSession, data_dir: str, cutoff: str | None = CUTOFF) -> DataFrame:
    """Each category's monthly share of its parent's own value."""
    filled = prepared_store_series(_store(spark, data_dir), None, cutoff)
    joined = _with_parent(filled, filled, _parent_pairs(spark, data_dir), "sales_date", "sales")
    share = F.when(F.col("_whole") != 0, F.col("sales") / F.col("_whole"))
    return joined.select("book_id", "cat_code", "parent_code", "sales_date", share.alias("share"))


def share_annual(spark: SparkSession, data_dir: str, cutoff: str | None = CUTOFF) -> DataFrame:
    """Each category's annual share of its parent: a ratio of annual sums."""
    filled = prepared_store_series(_store(spark, data_dir), None, cutoff)
    annual = series.annual_sums(filled, SERIES)
    joined = _with_parent(annual, annual, _parent_pairs(spark, data_dir), "sales_date", "sales")
    share = F.when(F.col("_whole") != 0, F.col("sales") / F.col("_whole"))
    return joined.select("book_id", "cat_code", "parent_code", "sales_date", share.alias("share"))


# Per-series operators over every stored store series ---------------------------

def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored store series over its own dates, filled linearly."""
    return own_dates_filled(_store(spark, data_dir)).select(*SERIES, "sales_date", "sales")


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of every stored series, without filling."""
    dense = series.one_per_date(_store(spark, data_dir), SERIES)
    return series.change_from_previous(dense, SERIES).select(*SERIES, "sales_date", "change")


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Trailing mean of ``n`` rows of every filled series."""
    filled = own_dates_filled(_store(spark, data_dir))
    return series.trailing_mean(filled, SERIES, n).select(*SERIES, "sales_date", "ma")


def weighted_moving_average(spark: SparkSession, data_dir: str, n: int = 3,
                            weights: Sequence[float] | None = None) -> DataFrame:
    """Trailing weighted mean, the current month weighted most (default
    weights n, n-1, ..., 1)."""
    weights = list(weights) if weights is not None else list(range(n, 0, -1))
    if len(weights) != n:
        raise ValueError("need one weight per row of the window")
    filled = own_dates_filled(_store(spark, data_dir))
    return series.trailing_weighted_mean(filled, SERIES, weights).select(
        *SERIES, "sales_date", "wma")


def centered_moving_average(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Centred mean of ``n`` rows (odd) of every filled series."""
    filled = own_dates_filled(_store(spark, data_dir))
    return series.centred_mean(filled, SERIES, n).select(*SERIES, "sales_date", "cma")


def change_same_month_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the same calendar month a year earlier, every series."""
    filled = own_dates_filled(_store(spark, data_dir))
    return series.change_from_last_year(filled, SERIES).select(*SERIES, "sales_date", "change")


def annual_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored series summed into calendar years (31 December); years
    without rows or with only NULLs give 0, repeated months all count."""
    # Sum repeated months map-side first, so a hot group of copies collapses
    # before the shuffle; the yearly sums then run on one row per month.
    per_month = _store(spark, data_dir).groupBy(*SERIES, "sales_date").agg(F.sum("sales").alias("sales"))
    return series.annual_sums(per_month, SERIES)


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 2x12 moving-average trend of every filled store series,
    ends extended by least-squares lines."""
    filled = rolling_unsmoothed(spark, data_dir)
    return seasonal.with_trend(filled, SERIES).select(*SERIES, "sales_date", "trend", "status")


def _decompose(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    filled = rolling_unsmoothed(spark, data_dir)
    parts = seasonal.decompose(filled, SERIES, models=(model,), prefixed=False)
    return parts.select(*SERIES, "sales_date", F.col("sales").alias("observed"), "trend",
                        "seasonal", "resid", "status")


def decompose_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend x seasonal x residual of every filled store series."""
    return _decompose(spark, data_dir, "multiplicative")


def decompose_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend + seasonal + residual of every filled store series."""
    return _decompose(spark, data_dir, "additive")


def approx_change_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per month, approximate 10th, 50th and 90th percentiles of the
    year-over-year change across all store series. ``percentile_approx``
    merges per-task sketches, so a hot month costs no more than others; the
    rank error is at most ``n / accuracy``."""
    changes = change_same_month_last_year(spark, data_dir).where(F.col("change").isNotNull())
    q = F.percentile_approx("change", [0.1, 0.5, 0.9], accuracy)
    return (
        changes.groupBy("sales_date")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("sales_date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )
