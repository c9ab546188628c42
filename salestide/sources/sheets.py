"""Spreadsheet downloads as positional grids, and the choice of sheet to read.

A workbook is downloaded sheet by sheet, many times over: at several
vintages, repeated with identical content, and landing in any order. Each
download's lines arrive as rows of ``sheet_lines`` keyed by
``(fetch_id, row_idx)``. These functions pick, per workbook and sheet year,
the one download to read, and cut its roll-up and store blocks out by the
workbook's layout.

Scale notes: choosing a download is an aggregation over ``fetches`` (one row
per download, partially aggregated before the shuffle, so a hot workbook is
harmless). The chosen-download table has one row per workbook-year; it is
broadcast to the lines, so only the lines that are read ever move. One
download per vintage is many more rows, so there the lines are cut down to
their numbers before they are dealt out by ``fetch_id``. Copies of a line
(identical rows, by the data's promise) are removed with a hash ``distinct``
once the lines are dealt out in proportion to the table, so a task never holds
more text than its share, however large the files or few the partitions are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import (
    CELL_COLUMNS,
    MONTH_CELLS,
    TOTAL_CELL,
    cell_to_sales,
    clean_code,
    clean_name,
    is_readable_month,
    month_start,
    sheet_year,
)
from .tables import tasks_for

GRID_COLUMNS = ["book_id", "sheet_year", "row_idx"] + CELL_COLUMNS
MONTHS = [f"m{m:02d}" for m in range(1, 13)]  # month columns of block rows


def sheet_grid(lines: DataFrame) -> DataFrame:
    """Every downloaded sheet as a positional grid: one row per distinct
    ``(fetch_id, row_idx)``, tagged with the sheet year; cells as stored.

    Only lines that share their key with another are compared, so the text
    cells of all others stay where they were read."""
    grid = lines.select("fetch_id", "book_id", sheet_year("sheet_name").alias("sheet_year"),
                        "row_idx", *CELL_COLUMNS)
    repeated = grid.groupBy("fetch_id", "row_idx").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        F.col("fetch_id").alias("_fetch"), F.col("row_idx").alias("_row"))
    same = F.col("fetch_id").eqNullSafe(F.col("_fetch")) & F.col("row_idx").eqNullSafe(F.col("_row"))
    return grid.join(repeated, same, "left_anti").unionByName(
        grid.join(repeated, same, "left_semi").distinct())


def _downloads_with_lines(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Successful downloads that delivered at least one line."""
    has_lines = lines.select("fetch_id").distinct()
    return (
        fetches.where(F.col("http_status") == 200)
        .join(has_lines, "fetch_id", "left_semi")
        .withColumn("sheet_year", sheet_year("sheet_name"))
    )


def _rank(vintage: str = "vintage") -> Column:
    """Order of preference between downloads of one sheet: newest vintage,
    then latest download time, then largest id."""
    return F.struct(F.col(vintage), F.col("fetched_at"), F.col("fetch_id"))


def in_progress() -> Column:
    """True for a sheet whose vintage lies in the sheet's own year before
    December: that year was not finished when it was downloaded."""
    return (F.year("vintage") == F.col("sheet_year")) & (F.month("vintage") != 12)


def newest_downloads(downloads: DataFrame, *groups: str) -> DataFrame:
    """The preferred download of each ``(book_id, sheet_year)``, or of each in every group."""
    keys = [*groups, "book_id", "sheet_year"]
    return downloads.groupBy(*keys).agg(F.max(_rank()).alias("best")).select(
        *keys, "best.fetch_id", "best.vintage", "best.fetched_at")


def choose_sheets(lines: DataFrame, fetches: DataFrame, *,
                  year_from: int | None = None, year_to: int | None = None,
                  skip_in_progress: bool = True) -> DataFrame:
    """Pick one download per ``(book_id, sheet_year)``.

    The newest vintage wins, then the latest download time, then the largest
    ``fetch_id``. With ``skip_in_progress`` a pair is dropped when its chosen
    vintage falls in the sheet's own year before December (the year is not
    finished). Columns: book_id, sheet_year, fetch_id, vintage, fetched_at.
    """
    best = newest_downloads(_downloads_with_lines(lines, fetches))
    if skip_in_progress:
        best = best.where(~in_progress())
    if year_from is not None:
        best = best.where(F.col("sheet_year") >= year_from)
    if year_to is not None:
        best = best.where(F.col("sheet_year") <= year_to)
    return best


def choose_sheets_per_vintage(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Pick one download per ``(book_id, sheet_year, vintage)``: the latest
    download time, then the largest id. Used to compare vintages."""
    return (
        _downloads_with_lines(lines, fetches)
        .groupBy("book_id", "sheet_year", "vintage")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("best"))
        .select("book_id", "sheet_year", "vintage", "best.fetch_id")
    )


def chosen_lines(lines: DataFrame, chosen: DataFrame, tasks: int | None = None) -> DataFrame:
    """The distinct lines of the chosen downloads, keyed by
    ``(book_id, sheet_year, row_idx)``, with the chosen vintage.

    ``chosen`` has a few numbers per workbook and sheet year. It is broadcast,
    since a shuffled join would move and sort the text of every download. The
    lines are dealt out to ``tasks`` tasks, by default in proportion to ``lines``."""
    picked = chosen.select("fetch_id", "sheet_year", "vintage")
    return (
        lines.select("fetch_id", "book_id", "row_idx", *CELL_COLUMNS)
        .join(F.broadcast(picked), "fetch_id")
        .select("book_id", "sheet_year", "row_idx", "fetch_id", "vintage", *CELL_COLUMNS)
        .repartition(tasks or tasks_for(lines), "fetch_id", "row_idx")
        .distinct()
    )


def latest_sheet_lines(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Lines of the newest download of every workbook and sheet year, the
    year in progress included; cells exactly as stored."""
    chosen = choose_sheets(lines, fetches, skip_in_progress=False)
    return chosen_lines(lines, chosen)


def _layout(books: DataFrame) -> DataFrame:
    return books.select("book_id", "combined_first", "combined_last", "store_first", "store_last")


def data_lines(selected: DataFrame, books: DataFrame) -> DataFrame:
    """Lines of the data range of each book (first roll-up to last store
    line), tagged with their block: 'combined', 'store' or NULL between."""
    r = F.col("row_idx")
    block = (
        F.when(r.between(F.col("combined_first"), F.col("combined_last")), F.lit("combined"))
        .when(r.between(F.col("store_first"), F.col("store_last")), F.lit("store"))
    )
    return (
        selected.join(_layout(books), "book_id")
        .where(r.between(F.col("combined_first"), F.col("store_last")))
        .withColumn("block", block)
        .drop("combined_first", "combined_last", "store_first", "store_last")
    )


def bad_cell_columns() -> list[Column]:
    """Per-line counts of unreadable month cells and the first one found."""
    bad = [~is_readable_month(c) for c in MONTH_CELLS]
    n_bad = sum((b.cast("int") for b in bad), F.lit(0))
    first_month = F.coalesce(*[F.when(b, F.lit(i + 1)) for i, b in enumerate(bad)])
    first_value = F.coalesce(*[F.when(b, F.col(c)) for b, c in zip(bad, MONTH_CELLS)])
    return [
        n_bad.alias("n_bad"),
        first_month.alias("first_bad_month"),
        first_value.alias("bad_value"),
    ]


def with_bad_cells(df: DataFrame) -> DataFrame:
    return df.select("*", *bad_cell_columns())


def quarantined_lines(selected: DataFrame, books: DataFrame) -> DataFrame:
    """Data lines with at least one unreadable month cell."""
    return (
        with_bad_cells(data_lines(selected, books))
        .where(F.col("n_bad") > 0)
        .select("book_id", "sheet_year", "row_idx", "fetch_id", "n_bad",
                "first_bad_month", "bad_value")
    )


def block_rows(selected: DataFrame, books: DataFrame) -> DataFrame:
    """Roll-up and store lines with named columns, cells as stored."""
    months = [F.col(c).alias(m) for c, m in zip(MONTH_CELLS, MONTHS)]
    return (
        data_lines(selected, books)
        .where(F.col("block").isNotNull())
        .select("book_id", "sheet_year", "row_idx", "fetch_id", "vintage", "block",
                F.col("c0").alias("code"), F.col("c1").alias("name"), *months,
                F.col(TOTAL_CELL).alias("total"))
    )


def readable_block_rows(selected: DataFrame, books: DataFrame) -> DataFrame:
    """Block rows minus quarantined lines, with months and total as numbers
    (NULL for markers). The filter is computed inline, so excluding bad lines
    costs no join."""
    readable = F.lit(True)
    for m in MONTHS:
        readable = readable & is_readable_month(m)
    return block_rows(selected, books).where(readable).withColumns({c: cell_to_sales(c) for c in [*MONTHS, "total"]})


def unpivot_months(rows: DataFrame, *, keep: list[str]) -> DataFrame:
    """One row per readable line and month: ``sales_date`` is the first of
    the month of the sheet year, ``sales`` the month's number."""
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("month"), F.col(m).alias("sales")) for i, m in enumerate(MONTHS)
    ])
    return (
        rows.select(*keep, "sheet_year", F.inline(cells))
        .withColumn("sales_date", month_start("sheet_year", "month"))
        .drop("month")
    )


def unpivot_combined(rows: DataFrame) -> DataFrame:
    """Roll-up lines as long monthly rows keyed by name."""
    combined = rows.where(F.col("block") == "combined").withColumn("cat_name", clean_name("name"))
    return unpivot_months(combined, keep=["book_id", "cat_name"])


def unpivot_store(rows: DataFrame) -> DataFrame:
    """Store lines as long monthly rows keyed by category code."""
    store = (
        rows.where(F.col("block") == "store")
        .withColumn("cat_code", clean_code("code"))
        .withColumn("cat_name", clean_name("name"))
    )
    return unpivot_months(store, keep=["book_id", "cat_code", "cat_name"])


def published_totals(rows: DataFrame) -> DataFrame:
    """The source's own annual total of every line: NULL when blank, a
    marker, or not digits."""
    return rows.select(
        "book_id",
        F.col("sheet_year").alias("year"),
        F.when(F.col("block") == "store", clean_code("code")).alias("cat_code"),
        clean_name("name").alias("cat_name"),
        F.col("total").alias("annual_sales"),
    )
