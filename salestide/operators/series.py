"""Time-series operators over many keyed monthly series at once.

A series is identified by ``keys`` (for example ``book_id, cat_code``) and
ordered by a date column. Every window here is partitioned by the series
keys, so one hash exchange on the keys serves a whole chain of windows, and
a window only ever holds one series. Series are first reduced to one row per
date with a partially aggregated ``max``, so repeated rows (even a hot group
of copies) collapse map-side before any shuffle; after that a series has at
most one row per calendar month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import month_index, safe_ratio, year_end

Keys = Sequence[str]


def _w(keys: Keys, order: str | Column) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def one_per_date(df: DataFrame, keys: Keys, time: str = "sales_date",
                 value: str = "sales") -> DataFrame:
    """One row per series and date: the maximum value (NULL if all NULL)."""
    return df.groupBy(*keys, time).agg(F.max(value).alias(value))


def on_date_spine(df: DataFrame, *, spine_keys: Keys, series_key: str,
                  time: str = "sales_date", value: str = "sales",
                  codes: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Lay every series on the common date spine of its group.

    The spine of a group (``spine_keys``, e.g. one workbook) is every
    distinct date of any of its rows in ``df``, taken before ``codes``
    narrows the series (exact text match on ``series_key``; default all).
    The value on a spine date is the maximum of the series' rows on that
    date, NULL when it has none. The result is hash-partitioned by the full
    series key, into ``tasks`` parts if given, ready for per-series windows.
    """
    keys = [*spine_keys, series_key]
    chosen_rows = df if codes is None else df.where(F.col(series_key).isin(list(codes)))
    values = chosen_rows.select(*keys, time, value)
    spine = df.select(*spine_keys, time).distinct()
    chosen = chosen_rows.select(*keys).distinct()
    null_value = F.lit(None).cast(df.schema[value].dataType)
    grid = chosen.join(spine, list(spine_keys)).withColumn(value, null_value)
    return (
        values.unionByName(grid)
        .repartition(*([tasks] if tasks else []), *keys)
        .groupBy(*keys, time)
        .agg(F.max(value).alias(value))
    )


def fill_linear(df: DataFrame, keys: Keys, time: str = "sales_date",
                value: str = "sales", out: str | None = None) -> DataFrame:
    """Linear interpolation by row position within each series.

    A NULL at position i between non-NULL (p, vp) and (n, vn) becomes
    ``vp + (vn - vp) * (i - p) / (n - p)``. Trailing NULLs repeat the last
    value; leading NULLs stay NULL. The previous non-NULL comes from a
    running frame in date order and the next one from a running frame in
    reverse order, so both are linear-time (a frame reaching to the end of
    the partition would be recomputed for every row).
    """
    out = out or value
    v = F.col(value)
    pos = "_pos"
    # Rows are ordered by date, then value (NULLs first), so repeated dates
    # order the same way every time; the backward pass uses the exact reverse
    # order. Numbering and the forward pass share one sort.
    fwd = Window.partitionBy(*keys).orderBy(F.col(time).asc(), v.asc_nulls_first())
    bwd = Window.partitionBy(*keys).orderBy(F.col(time).desc(), v.desc_nulls_last())
    point = F.when(v.isNotNull(), F.struct(F.col(pos).alias("i"), v.cast("double").alias("v")))
    running = Window.unboundedPreceding, Window.currentRow
    staged = (
        df.withColumn(pos, F.row_number().over(fwd) - 1)
        .withColumn("_prev", F.last(point, ignorenulls=True).over(fwd.rowsBetween(*running)))
        .withColumn("_next", F.last(point, ignorenulls=True).over(bwd.rowsBetween(*running)))
    )
    prev, nxt = F.col("_prev"), F.col("_next")
    filled = (
        F.when(v.isNotNull(), v.cast("double"))
        .when(prev.isNull(), F.lit(None).cast("double"))
        .when(nxt.isNull() | (nxt["i"] == prev["i"]), prev["v"])
        .otherwise(prev["v"] + (nxt["v"] - prev["v"]) * (F.col(pos) - prev["i"]) / (nxt["i"] - prev["i"]))
    )
    return staged.withColumn(out, filled).drop(pos, "_prev", "_next")


def carry_forward(df: DataFrame, keys: Keys, time: str, value: str, out: str) -> DataFrame:
    """Replace NULLs by the last non-NULL value of the series."""
    w = _w(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def change_from_previous(df: DataFrame, keys: Keys, time: str = "sales_date",
                         value: str = "sales", out: str = "change",
                         carry: bool = True) -> DataFrame:
    """``v[i] / v[i-1] - 1`` within each series, after carrying the last
    value forward. The first row is NULL; a NULL or zero previous value gives
    NULL, never infinity."""
    src = value
    if carry:
        df = carry_forward(df, keys, time, value, "_carried")
        src = "_carried"
    prev = F.lag(src).over(_w(keys, time))
    df = df.withColumn(out, safe_ratio(F.col(src), prev) - 1)
    return df.drop("_carried") if carry else df


def trailing_mean(df: DataFrame, keys: Keys, n: int, time: str = "sales_date",
                  value: str = "sales", out: str = "ma") -> DataFrame:
    """Mean of the current and ``n - 1`` previous rows; NULL unless all ``n``
    rows exist and are non-NULL (Spark's ``avg`` alone would accept a
    partial or gappy frame)."""
    w = _w(keys, time).rowsBetween(-(n - 1), Window.currentRow)
    return df.withColumn(out, F.when(F.count(value).over(w) == n, F.avg(value).over(w)))


def trailing_weighted_mean(df: DataFrame, keys: Keys, weights: Sequence[float],
                           time: str = "sales_date", value: str = "sales",
                           out: str = "wma") -> DataFrame:
    """Weighted mean of the current row (``weights[0]``) and the previous
    ``len(weights) - 1`` rows; NULL unless all exist and are non-NULL."""
    w = _w(keys, time)
    total = float(sum(weights))
    terms = [F.lag(value, k).over(w) if k else F.col(value) for k in range(len(weights))]
    complete = F.lit(True)
    weighted = F.lit(0.0)
    for wk, term in zip(weights, terms):
        complete = complete & term.isNotNull()
        weighted = weighted + F.lit(float(wk)) * term
    return df.withColumn(out, F.when(complete, weighted / F.lit(total)))


def centred_mean(df: DataFrame, keys: Keys, n: int, time: str = "sales_date",
                 value: str = "sales", out: str = "cma") -> DataFrame:
    """Mean of rows ``i - (n-1)/2 .. i + (n-1)/2`` (``n`` odd); NULL unless
    all ``n`` rows exist and are non-NULL, so both ends are NULL."""
    if n % 2 != 1:
        raise ValueError("centred moving average needs an odd window")
    h = (n - 1) // 2
    w = _w(keys, time).rowsBetween(-h, h)
    return df.withColumn(out, F.when(F.count(value).over(w) == n, F.avg(value).over(w)))


def change_from_last_year(df: DataFrame, keys: Keys, time: str = "sales_date",
                          value: str = "sales", out: str = "change") -> DataFrame:
    """``v / prev - 1`` where ``prev`` is the value 12 calendar months
    earlier (a range frame on the month number, not a row offset)."""
    w = (Window.partitionBy(*keys).orderBy(month_index(time)).rangeBetween(-12, -12))
    prev = F.first(value).over(w)
    return df.withColumn(out, safe_ratio(F.col(value), prev) - 1)


def annual_sums(df: DataFrame, keys: Keys, time: str = "sales_date",
                value: str = "sales", out: str | None = None) -> DataFrame:
    """Sum each series into calendar years dated 31 December.

    Every year from the first to the last year of the series' span gets a
    row; NULLs and years without rows count as 0. The year spine is emitted by
    the first row of each series inside one projection, so the sum runs on
    the series partitioning with no join and no extra exchange.
    """
    out = out or value
    y = F.year(time)
    full = Window.partitionBy(*keys)
    zero = F.lit(0).cast(df.schema[value].dataType)
    staged = df.select(
        *keys, y.alias("_y"), F.col(value).alias("_v"),
        (F.row_number().over(_w(keys, time)) == 1).alias("_first"),
        F.min(y).over(full).alias("_y0"), F.max(y).over(full).alias("_y1"),
    )
    own = F.array(F.struct(F.col("_y").alias("year"), F.col("_v").alias("v")))
    spine = F.transform(F.sequence("_y0", "_y1"),
                        lambda yy: F.struct(yy.alias("year"), zero.alias("v")))
    parts = F.when(F.col("_first"), F.concat(own, spine)).otherwise(own)
    return (
        staged.select(*keys, F.explode(parts).alias("_p"))
        .groupBy(*keys, F.col("_p.year").alias("year"))
        .agg(F.coalesce(F.sum("_p.v"), zero).alias(out))
        .select(*keys, year_end("year").alias(time), out)
    )


def drop_dates_with_gaps(df: DataFrame, group_keys: Keys, time: str, value: str) -> DataFrame:
    """Remove every row of a (group, date) when any row of it has a NULL
    ``value``. Groups are one workbook's series on one date, so the window
    holds at most one row per series."""
    w = Window.partitionBy(*group_keys, time)
    gaps = F.max(F.col(value).isNull().cast("int")).over(w)
    return df.withColumn("_gaps", gaps).where(F.col("_gaps") == 0).drop("_gaps")
