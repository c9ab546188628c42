"""Checks of downloaded sheets before extraction, what to download again, and crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import MONTH_CELLS
from ..sources import sheets
from ..sources.tables import Inputs

HEADER_LINE = 3


def layout_check(lines: DataFrame, fetches: DataFrame, books: DataFrame, tree: DataFrame) -> DataFrame:
    """Lines of each successful download that are missing, out of place or of another year.

    Extraction reads lines by position, so a sheet that is shifted or cut short
    would put values under the wrong names. A download that fits has three
    zeros. Copies of a line count once.
    """
    layout = books.select("book_id", "combined_first", "combined_last", "store_first", "store_last")
    fetched = fetches.where("http_status = 200").select("fetch_id", "book_id", F.trim("sheet_name").alias("year")).join(
        layout, "book_id")
    # The codes are a fixed table of a few dozen rows.
    codes = F.broadcast(tree.select(F.col("cat_code").alias("code"), F.lit(True).alias("known")))
    # Month cells matter in the header line only, so those of other lines are left behind.
    header = F.when(F.col("row_idx") == HEADER_LINE, F.array(*MONTH_CELLS))
    wrong = F.size(F.filter("labels", lambda label: ~F.trim(label).endswith(F.col("year"))))
    placed = lines.select("fetch_id", "row_idx", "c0", header.alias("labels")).distinct().join(fetched, "fetch_id").join(
        codes, F.trim("c0") == F.col("code"), "left")
    blank = F.coalesce(F.trim("c0"), F.lit("")) == ""
    in_combined, in_store = (F.col("row_idx").between(F.col(f"{b}_first"), F.col(f"{b}_last")) for b in ("combined", "store"))
    found = placed.groupBy("fetch_id").agg(
        F.count_if(F.col("row_idx").between(F.col("combined_first"), F.col("store_last"))).alias("n_found"),
        F.count_if((in_combined & ~blank) | (in_store & F.col("known").isNull())).alias("n_misplaced"),
        F.sum(F.when(F.col("row_idx") == HEADER_LINE, wrong).otherwise(0)).alias("n_wrong_year"))
    wanted = F.greatest(F.lit(0), F.col("store_last") - F.col("combined_first") + 1)
    return fetched.join(found, "fetch_id", "left").select(
        "fetch_id", "book_id", (wanted - F.coalesce("n_found", F.lit(0))).cast("long").alias("n_missing"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_misplaced", "n_wrong_year")])


def sheet_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each download has the lines that its workbook's layout names."""
    i = Inputs(spark, data_dir)
    return layout_check(i.sheet_lines, i.fetches, i.books, i.category_tree)


def to_refetch(lines: DataFrame, fetches: DataFrame, books: DataFrame) -> DataFrame:
    """Sheets due by the newest vintage that are missing, older than it, or have unreadable lines."""
    newest = fetches.groupBy("book_id").agg(F.max("vintage").alias("newest_vintage"))
    due = books.select("book_id", "first_year").join(newest, "book_id").select(
        "book_id", "newest_vintage", F.explode(F.expr(
            "IF(first_year <= year(newest_vintage), sequence(first_year, year(newest_vintage)), array())")).alias("sheet_year"))
    held = sheets.choose_sheets(lines, fetches, skip_in_progress=False)
    bad = sheets.quarantined_lines(sheets.chosen_lines(lines, held), books).groupBy("book_id", "sheet_year").agg(
        F.count(F.lit(1)).alias("n_bad_lines"))
    key = ["book_id", "sheet_year"]
    return due.join(held.select(*key, F.col("vintage").alias("held_vintage")), key, "left").join(bad, key, "left").where(
        "held_vintage IS NULL OR held_vintage < newest_vintage OR n_bad_lines > 0").select(
        *key, "newest_vintage", "held_vintage", F.coalesce("n_bad_lines", F.lit(0)).cast("long").alias("n_bad_lines"))


def sheets_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheets that must be downloaded again so that extraction sees every year."""
    i = Inputs(spark, data_dir)
    return to_refetch(i.sheet_lines, i.fetches, i.books)


def crawls(fetches: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Runs of a workbook's downloads without a longer pause, and the sheets that each run lost.

    Downloads are first gathered within days, so that the order of all of a
    workbook's downloads is never needed in one task, and then across midnight.
    """
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes), F.lit(0))

    def numbered(rows: DataFrame, keys: list[str], start: str, end: str, name: str) -> DataFrame:
        in_order = Window.partitionBy(*keys).orderBy(start)
        return rows.withColumn("paused", F.col(start) - F.lag(end).over(in_order) > pause).withColumn(
            name, F.count_if("paused").over(in_order)).drop("paused")

    day, piece = ["book_id", "day"], ["book_id", "day", "piece"]
    timed = fetches.select("book_id", F.trim("sheet_name").alias("sheet"), "fetched_at", "http_status",
                           F.to_date("fetched_at").alias("day"))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    by_sheet = numbered(timed, day, "fetched_at", "fetched_at", "piece").groupBy(*piece, "sheet").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("n_ok"))
    pieces = by_sheet.groupBy(*piece).agg(F.min("first").alias("piece_first"), F.max("last").alias("piece_last"))
    joined = numbered(pieces, ["book_id"], "piece_first", "piece_last", "crawl").select(*piece, "crawl")
    return by_sheet.join(joined, piece).groupBy("book_id", "crawl", "sheet").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("n_ok").alias("n_ok")).groupBy(
        "book_id", "crawl").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_downloads"),
        F.count("sheet").alias("n_sheets"), F.sum(F.col("n") - F.col("n_ok")).alias("n_failed"),
        F.count_if(F.col("n_ok") == 0).alias("n_lost")).drop("crawl")


def download_bursts(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Each workbook's crawls, and how many of their sheets never arrived."""
    return crawls(Inputs(spark, data_dir).fetches, gap_minutes)
