"""Gap triage and repair of extracted store series.

Each category-year of a series is classified by its number of missing
months: none is ``complete``, a few (up to ``interpolate_max``) are
``interpolate``, many (``drop_min`` or more) are ``drop``, and the band in
between is ``keep`` (left as it is). Interpolation takes its neighbours from
the whole history of the same series, including years that are later
dropped, and never from another series.

Everything is computed with windows partitioned by the series key, after one
hash exchange on ``(book_id, cat_code)``. The per-year counts use a window
partitioned by ``(book_id, cat_code, year)``, which that same partitioning
already satisfies, so triage, fill, patch and drop share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import round_half_away
from ..session import checkpoint_root
from .checks import count_check, require_passed
from .series import fill_linear

SERIES = ["book_id", "cat_code"]
ACTIONS = ("complete", "interpolate", "keep", "drop")


def action_for(n_missing: Column, interpolate_max: int = 3, drop_min: int = 5) -> Column:
    """Triage action for a category-year with ``n_missing`` NULL months."""
    return (
        F.when(n_missing == 0, F.lit("complete"))
        .when(n_missing <= interpolate_max, F.lit("interpolate"))
        .when(n_missing >= drop_min, F.lit("drop"))
        .otherwise(F.lit("keep"))
    )


def triage(store_rows: DataFrame, interpolate_max: int = 3, drop_min: int = 5) -> DataFrame:
    """One row per (book_id, cat_code, year) with its NULL count and action."""
    return (
        store_rows.groupBy(*SERIES, F.year("sales_date").alias("year"))
        .agg(F.count_if(F.col("sales").isNull()).alias("n_missing"))
        .withColumn("action", action_for(F.col("n_missing"), interpolate_max, drop_min))
    )


def with_actions(store_rows: DataFrame, interpolate_max: int = 3, drop_min: int = 5,
                 fill: bool = True, tasks: int | None = None) -> DataFrame:
    """Tag every extracted store row with its category-year's action and,
    with ``fill``, the rounded linear fill of a NULL in an 'interpolate'
    year (column ``patched``; other rows keep their value).

    The rows are hash-partitioned by series once, into ``tasks`` parts if
    given; every window below reuses that partitioning.
    """
    df = store_rows.repartition(*([tasks] if tasks else []), *SERIES).withColumn("_year", F.year("sales_date"))
    if fill:
        df = fill_linear(df, SERIES, "sales_date", "sales", out="_fill")
    n_missing = F.count_if(F.col("sales").isNull()).over(Window.partitionBy(*SERIES, "_year"))
    df = df.withColumn("action", action_for(n_missing, interpolate_max, drop_min))
    if fill:
        patch = (F.col("action") == "interpolate") & F.col("sales").isNull()
        df = df.withColumn(
            "patched", F.when(patch, round_half_away(F.col("_fill"))).otherwise(F.col("sales"))
        ).drop("_fill")
    return df.drop("_year")


def without_dropped(labelled: DataFrame) -> DataFrame:
    """The cleaned rows among those that ``with_actions`` labelled."""
    return labelled.where(F.col("action") != "drop").select(
        *SERIES, "cat_name", "sales_date", F.col("patched").alias("sales"))


def clean(store_rows: DataFrame, interpolate_max: int = 3, drop_min: int = 5,
          tasks: int | None = None) -> DataFrame:
    """Interpolate small gaps, keep mid-size gaps and drop sparse years."""
    return without_dropped(with_actions(store_rows, interpolate_max, drop_min, tasks=tasks))


def rows_to_drop(store_rows: DataFrame, drop_min: int = 5) -> DataFrame:
    """One row for each row of the sparse category-years, counted without sorting any series."""
    sparse = store_rows.groupBy(*SERIES, F.year("sales_date").alias("year")).agg(
        F.count("*").alias("n"), F.count_if(F.col("sales").isNull()).alias("n_missing")).where(
        F.col("n_missing") >= drop_min)
    return sparse.select(F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))


def drop_accounting(store_rows: DataFrame, cleaned: DataFrame, drop_min: int = 5) -> DataFrame:
    """Check that cleaning removed exactly the rows of the sparse category-years."""
    return count_check("drop_accounting", expected=[(rows_to_drop(store_rows, drop_min), 1)], actual=[(store_rows, 1), (cleaned, -1)])


def audited_clean(store_rows: DataFrame, interpolate_max: int = 3,
                  drop_min: int = 5, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The cleaned rows and the report of the gaps that were filled or dropped.

    Fails when the rows removed differ from the rows marked for dropping. The
    labelled rows are checkpointed, so the sheets are read once for all three.
    """
    checkpoint_root(store_rows.sparkSession)
    labelled = with_actions(store_rows, interpolate_max, drop_min, tasks=tasks).checkpoint(eager=True)
    cleaned = without_dropped(labelled)
    require_passed(drop_accounting(labelled, cleaned, drop_min))
    return cleaned, gap_runs(triage(labelled, interpolate_max, drop_min))


def gap_runs(triaged: DataFrame, actions: tuple[str, ...] = ("interpolate", "drop")) -> DataFrame:
    """Listed category-years with ``new_run``: true when an earlier listed
    year of the same series exists and is not the year before."""
    w = Window.partitionBy(*SERIES).orderBy("year")
    listed = triaged.where(F.col("action").isin(*actions))
    prev = F.lag("year").over(w)
    return listed.withColumn("new_run", F.coalesce(prev != F.col("year") - 1, F.lit(False)))
