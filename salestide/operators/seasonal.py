"""Classical seasonal decomposition, expressed as per-series windows.

For a series x[0..N-1] with period p (12 for monthly data):

1. Trend: the centred moving average. For even p with h = p/2,
   ``trend[i] = (x[i-h]/2 + x[i-h+1] + ... + x[i+h-1] + x[i+h]/2) / p``
   for ``h <= i <= N-1-h`` (odd p: plain centred mean).
2. Ends: a least-squares line through the trend at ``h <= i < min(h+p, N-1-h)``
   extends the head, and a line through ``max(h, N-1-h-p) <= i < N-1-h`` the
   tail. The tail fit leaves out the last defined point.
3. Detrend (x - trend, or x / trend), average by phase ``i mod p``, and centre
   the p phase averages on their unweighted mean (subtract, or divide).
4. Residual = x - trend - seasonal, or x / trend / seasonal.

A series needs N >= 2p and no NULL; the multiplicative model also needs every
value above zero. Invalid series get NULL parts and a status, so one bad
series never fails a job over many.

All windows partition by the series keys (the phase window by keys + phase,
which the same hash partitioning satisfies), so the whole decomposition runs
after a single exchange; least-squares fits are windowed ``regr_slope`` and
``regr_intercept`` aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Keys = Sequence[str]


def with_trend(df: DataFrame, keys: Keys, time: str = "sales_date", value: str = "sales",
               period: int = 12) -> DataFrame:
    """Add ``_i``, ``_n``, ``trend`` and ``status`` ('ok', 'too_short' or
    'has_null'); the trend is NULL for invalid series."""
    w = Window.partitionBy(*keys).orderBy(time)
    whole = Window.partitionBy(*keys)
    x = F.col(value).cast("double")
    h = period // 2
    df = (
        df.withColumn("_i", F.row_number().over(w) - 1)
        .withColumn("_n", F.count("*").over(whole))
        .withColumn("_nulls", F.count_if(F.col(value).isNull()).over(whole))
    )
    if period % 2 == 0:
        inner = F.sum(x).over(w.rowsBetween(-(h - 1), h - 1))
        centre = (inner + F.lag(x, h).over(w) / 2 + F.lead(x, h).over(w) / 2) / period
    else:
        centre = F.avg(x).over(w.rowsBetween(-h, h))
    i, n = F.col("_i"), F.col("_n")
    last_defined = n - 1 - h
    df = df.withColumn("_centre", F.when((i >= h) & (i <= last_defined), centre))
    head = (i >= h) & (i < F.least(F.lit(h + period), last_defined))
    tail = (i >= F.greatest(F.lit(h), last_defined - period)) & (i < last_defined)
    c, ii = F.col("_centre"), F.col("_i").cast("double")

    def fit(mask):
        y, xx = F.when(mask, c), F.when(mask, ii)
        return F.regr_slope(y, xx).over(whole), F.regr_intercept(y, xx).over(whole)

    head_slope, head_icpt = fit(head)
    tail_slope, tail_icpt = fit(tail)
    trend = (
        F.when(i < h, head_icpt + head_slope * ii)
        .when(i > last_defined, tail_icpt + tail_slope * ii)
        .otherwise(c)
    )
    status = (
        F.when(n < 2 * period, F.lit("too_short"))
        .when(F.col("_nulls") > 0, F.lit("has_null"))
        .otherwise(F.lit("ok"))
    )
    return (
        df.withColumn("status", status)
        .withColumn("trend", F.when(F.col("status") == "ok", trend))
        .drop("_centre", "_nulls")
    )


def _seasonal(df: DataFrame, keys: Keys, value: str, period: int, model: str,
              valid, prefix: str) -> DataFrame:
    x = F.col(value).cast("double")
    t = F.col("trend")
    detrended = F.when(valid, x - t if model == "additive" else F.try_divide(x, t))
    phase_w = Window.partitionBy(*keys, F.col("_i") % period)
    whole = Window.partitionBy(*keys)
    pa = f"_{prefix}_phase"
    df = df.withColumn(pa, F.avg(detrended).over(phase_w))
    centre = F.sum(F.when(F.col("_i") < period, F.col(pa))).over(whole) / period
    seasonal = F.col(pa) - centre if model == "additive" else F.try_divide(F.col(pa), centre)
    seasonal_col, resid_col = f"{prefix}seasonal", f"{prefix}resid"
    df = df.withColumn(seasonal_col, F.when(valid, seasonal))
    resid = x - t - F.col(seasonal_col) if model == "additive" else F.try_divide(F.try_divide(x, t), F.col(seasonal_col))
    return df.withColumn(resid_col, F.when(valid, resid)).drop(pa)


def decompose(df: DataFrame, keys: Keys, time: str = "sales_date", value: str = "sales",
              period: int = 12, models: Sequence[str] = ("multiplicative", "additive"),
              prefixed: bool = True) -> DataFrame:
    """Trend, seasonal and residual parts of every series.

    With ``prefixed`` the columns are ``seasonal_mul``/``resid_mul`` and
    ``seasonal_add``/``resid_add``; otherwise a single model's columns are
    ``seasonal`` and ``resid``. ``status`` is 'ok', 'too_short', 'has_null',
    or 'not_positive' (multiplicative parts NULL, additive parts kept).
    """
    df = with_trend(df, keys, time, value, period)
    ok = F.col("status") == "ok"
    whole = Window.partitionBy(*keys)
    positive = F.min(F.col(value)).over(whole) > 0
    df = df.withColumn("_positive", positive)
    for model in models:
        tag = "mul" if model == "multiplicative" else "add"
        prefix = f"{tag}_" if prefixed else ""
        valid = ok & F.col("_positive") if model == "multiplicative" else ok
        df = _seasonal(df, keys, value, period, model, valid, prefix)
        if prefixed:
            df = (df.withColumnRenamed(f"{prefix}seasonal", f"seasonal_{tag}")
                  .withColumnRenamed(f"{prefix}resid", f"resid_{tag}"))
    if "multiplicative" in models:
        df = df.withColumn("status", F.when(ok & ~F.col("_positive"), F.lit("not_positive"))
                           .otherwise(F.col("status")))
        if list(models) == ["multiplicative"]:
            df = df.withColumn("trend", F.when(F.col("status") == "ok", F.col("trend")))
    return df.drop("_i", "_n", "_positive")
