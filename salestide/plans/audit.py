"""Audits of the download history: how each workbook was fetched, and how
published values were revised from one vintage to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import clean_code, clean_name
from ..session import new_work_dir
from ..sources import sheets
from ..sources.tables import Inputs


def download_summary(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Per workbook: downloads, failures, late and missing landings, repeats
    of an already downloaded sheet and vintage, lines and newest vintage."""
    ok = F.col("http_status") == 200
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    per_book = fetches.groupBy("book_id").agg(
        F.count("*").alias("n_downloads"),
        F.count_if(~ok).alias("n_failed"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("landed_at").isNull()).alias("n_unlanded"),
        F.max(F.when(ok, F.col("vintage"))).alias("last_vintage"),
    )
    # Every successful download of a (sheet, vintage) after the first is a
    # repeat; counting per key and subtracting one needs no ordering.
    repeats = (
        fetches.where(ok)
        .groupBy("book_id", F.trim("sheet_name").alias("_sheet"), "vintage")
        .count()
        .groupBy("book_id").agg(F.sum(F.col("count") - 1).alias("n_repeat"))
    )
    n_lines = lines.groupBy("book_id").agg(F.count("*").alias("n_lines"))
    return (
        per_book.join(repeats, "book_id", "left").join(n_lines, "book_id", "left")
        .select("book_id", "n_downloads", "n_failed", "n_late", "n_unlanded",
                F.coalesce("n_repeat", F.lit(0)).cast("bigint").alias("n_repeat"),
                F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                "last_vintage")
    )


def vintage_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook and vintage, how many values were compared with an
    earlier vintage, how many of them changed, and by how much in total."""
    return vintage_revisions(spark, data_dir).groupBy("book_id", "vintage").agg(
        F.count(F.lit(1)).alias("n_compared"), F.count_if(F.col("revision") != 0).alias("n_changed"),
        F.sum(F.abs("revision")).alias("total_abs_revision"))


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each workbook's downloads."""
    i = Inputs(spark, data_dir)
    return download_summary(i.fetches, i.sheet_lines)


CELL = ["book_id", "kind", "series", "sales_date"]


def values_by_vintage(i: Inputs, kinds: tuple[str, ...] = ("store", "combined")) -> DataFrame:
    """Every published value of every vintage, null where the cell had none.

    Each sheet year is read from the vintage's latest download, the year in
    progress included. ``series`` is the category code of store lines and the
    name of roll-up lines. Lines with unreadable cells or without series are
    left out; of lines that share one in a sheet, the largest value counts.
    Lines are cut down to their series and numbers before they meet the chosen
    downloads, and dealt out by series before their months become rows. So no
    text of a sheet moves, a cell's vintages lie together and only a twelfth
    of the rows moves.
    """
    chosen = sheets.choose_sheets_per_vintage(i.sheet_lines, i.fetches).select("fetch_id", "sheet_year", "vintage")
    unplaced = i.sheet_lines.withColumns({"sheet_year": F.lit(None).cast("int"), "vintage": F.lit(None).cast("date")})
    rows = sheets.readable_block_rows(unplaced, i.books).where(F.col("block").isin(*kinds)).withColumns({
        "kind": F.col("block"), "series": F.when(F.col("block") == "store", clean_code("code")).otherwise(clean_name("name"))})
    rows = rows.where(F.coalesce(F.col("series"), F.lit("")) != "")
    series = ["book_id", "kind", "series"]
    # The downloads are the side that is hashed, so the lines need no sorting.
    placed = rows.select("fetch_id", *series, *sheets.MONTHS).join(chosen.hint("shuffle_hash"), "fetch_id")
    dealt = placed.select(*series, "vintage", "sheet_year", *sheets.MONTHS).repartition(2 * i.tasks, *series)
    values = sheets.unpivot_months(dealt, keep=[*series, "vintage"])
    return values.groupBy(*CELL, "vintage").agg(F.max("sales").alias("value"))


def value_versions(values: DataFrame) -> DataFrame:
    """Versions of each cell: a value, and the vintages from and to which it was published.

    A version starts at the first value and wherever a vintage differs from the
    one before, a value that was withdrawn (null) included.
    """
    by_vintage = Window.partitionBy(*CELL).orderBy("vintage")
    known = F.count("value").over(by_vintage) > 0
    changed = ~F.col("value").eqNullSafe(F.lag("value").over(by_vintage))
    starts = values.withColumn("starts", known & changed).where("starts")
    return starts.select(*CELL, F.col("vintage").alias("valid_from"),
                         F.lead("vintage").over(by_vintage).alias("valid_to"), "value")


def values_at(history: DataFrame, vintage: dt.date | str) -> DataFrame:
    """Every series as it stood at a vintage."""
    at = F.lit(vintage).cast("date")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *CELL, "value")


def published_value_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The publication history of every monthly value, written to ``path`` (or a new folder) and read back."""
    path = path or f"{new_work_dir(spark, 'value-history')}/history"
    value_versions(values_by_vintage(Inputs(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


def vintage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each published store value changed from the nearest earlier
    vintage that had a value for the same cell."""
    values = values_by_vintage(Inputs(spark, data_dir), ("store",)).where(F.col("value").isNotNull())
    # One group per cell: its vintages, a bounded number (one per month of
    # publication), so the window never holds more than a cell's history.
    w = Window.partitionBy(*CELL).orderBy("vintage")
    return (
        values.select("book_id", F.col("series").alias("cat_code"), "sales_date", "vintage", "value",
                      F.lag("vintage").over(w).alias("prev_vintage"), F.lag("value").over(w).alias("prev_value"))
        .where(F.col("prev_vintage").isNotNull())
        .select("book_id", "cat_code", "sales_date", "vintage", "prev_vintage", "value",
                "prev_value", (F.col("value") - F.col("prev_value")).alias("revision"))
    )
