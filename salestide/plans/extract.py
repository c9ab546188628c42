"""Extraction jobs: from landed sheet downloads to long monthly rows.

Each job is a function of ``(spark, data_dir, **params)`` returning a lazy
DataFrame; ``data_dir`` holds the input tables as ``<name>.parquet``.

The pipeline: pick the newest download of each workbook and sheet year,
cut the roll-up and store blocks out by the workbook's layout, set aside
lines with unreadable month cells, and unpivot the twelve month columns into
one row per line and month. Published annual totals come from the same lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import clean_code, clean_name, month_start
from ..sources import sheets
from ..sources.tables import Inputs

EXTRACT_COLUMNS = ["kind", "book_id", "year", "cat_code", "cat_name", "sales_date", "sales"]


@dataclass
class Extraction:
    """The lazily built frames of one extraction run."""

    chosen: DataFrame          # chosen download per (book_id, sheet_year)
    selected: DataFrame        # lines of the newest sheets, year in progress included
    rows: DataFrame            # readable block rows of the finished sheets
    combined: DataFrame        # long roll-up rows
    store: DataFrame           # long store rows
    totals: DataFrame          # published annual totals, NULLs included
    tasks: int | None = None   # into how many tasks its rows are dealt out


def extraction(inputs: Inputs, *, year_from: int | None = None,
               year_to: int | None = None) -> Extraction:
    """Choose sheets (skipping the year in progress), drop unreadable lines
    and unpivot both blocks.

    The newest lines of every sheet are selected once (``selected``); the
    finished sheets are a filter of them, so quarantine and extraction can
    share one scan of the sheet lines."""
    chosen = sheets.choose_sheets(inputs.sheet_lines, inputs.fetches, skip_in_progress=False,
                                  year_from=year_from, year_to=year_to)
    selected = sheets.chosen_lines(inputs.sheet_lines, chosen, inputs.tasks)
    finished = selected.where(~sheets.in_progress())
    rows = sheets.readable_block_rows(finished, inputs.books)
    return Extraction(
        chosen=chosen.where(~sheets.in_progress()),
        selected=selected,
        rows=rows,
        combined=sheets.unpivot_combined(rows),
        store=sheets.unpivot_store(rows),
        totals=sheets.published_totals(rows),
        tasks=inputs.tasks,
    )


def _grid(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(spark, data_dir)


def sheet_grid_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded sheet as a positional grid, one row per distinct
    line of a download, old vintages and repeats included."""
    return sheets.sheet_grid(_grid(spark, data_dir).sheet_lines)


def sheet_year_select(spark: SparkSession, data_dir: str, year_from: int | None = None,
                      year_to: int | None = None) -> DataFrame:
    """The download read for each workbook and sheet year, within a year
    range, skipping the year in progress."""
    i = _grid(spark, data_dir)
    return sheets.choose_sheets(i.sheet_lines, i.fetches, year_from=year_from,
                                year_to=year_to).drop("fetched_at")


def latest_sheet_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the newest downloaded vintage of every workbook and sheet
    year; adding older or repeated downloads never changes the result."""
    i = _grid(spark, data_dir)
    return sheets.latest_sheet_lines(i.sheet_lines, i.fetches)


def _selected_for_layout(i: Inputs) -> DataFrame:
    chosen = sheets.choose_sheets(i.sheet_lines, i.fetches)
    return sheets.chosen_lines(i.sheet_lines, chosen)


def block_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up and store blocks of each chosen sheet, columns named."""
    i = _grid(spark, data_dir)
    return (
        sheets.block_rows(_selected_for_layout(i), i.books)
        .drop("fetch_id", "vintage")
    )


def quarantine_frame(i: Inputs) -> DataFrame:
    """Data lines of the newest sheets with unreadable month cells."""
    selected = sheets.latest_sheet_lines(i.sheet_lines, i.fetches)
    return sheets.quarantined_lines(selected, i.books)


def quarantine_bad_lines(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Set aside data lines whose month cells cannot be read.

    The quarantined lines are written to their own Parquet table (under
    ``table_path``, default a fresh folder under the checkpoint root) and
    the written table is returned.
    """
    from ..session import new_work_dir

    path = table_path or f"{new_work_dir(spark, 'quarantine')}/quarantined_lines"
    quarantine_frame(_grid(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def unpivot_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up lines as one row per name and month."""
    i = _grid(spark, data_dir)
    rows = sheets.readable_block_rows(_selected_for_layout(i), i.books)
    return sheets.unpivot_combined(rows).select("book_id", "cat_name", "sales_date", "sales")


def unpivot_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lines as one row per category code and month."""
    return extraction(_grid(spark, data_dir)).store.select(
        "book_id", "cat_code", "cat_name", "sales_date", "sales")


def union_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store rows of every chosen sheet year together, duplicates kept."""
    return extraction(_grid(spark, data_dir)).store.select(
        "book_id", "sheet_year", "cat_code", "cat_name", "sales_date", "sales")


def published_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source's own annual total of every roll-up and store line."""
    return extraction(_grid(spark, data_dir)).totals


def drop_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published totals the source actually computed, over every year."""
    return extraction(_grid(spark, data_dir)).totals.where(F.col("annual_sales").isNotNull())


def extract_frame(ex: Extraction) -> DataFrame:
    """All three outputs of an extraction in one long frame, tagged by kind.

    Each readable line emits its twelve month rows and its total row in one
    generator, so the lines are read and parsed once, with no union."""
    is_store = F.col("block") == "store"
    kind = F.when(is_store, F.lit("store")).otherwise(F.lit("combined"))
    months = [
        F.struct(kind.alias("kind"), month_start("sheet_year", m).alias("sales_date"),
                 F.col(column).alias("sales"))
        for m, column in enumerate(sheets.MONTHS, 1)
    ]
    total = F.struct(F.lit("total").alias("kind"), F.lit(None).cast("date").alias("sales_date"),
                     F.col("total").alias("sales"))
    return ex.rows.select(
        "book_id", F.col("sheet_year").alias("year"),
        F.when(is_store, clean_code("code")).alias("cat_code"), clean_name("name").alias("cat_name"),
        F.inline(F.array(*months, total)),
    ).select("kind", "book_id", "year", "cat_code", "cat_name", "sales_date", "sales")


def extract_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long roll-up rows, long store rows and published totals of the newest
    finished sheets, unreadable lines excluded."""
    return extract_frame(extraction(_grid(spark, data_dir)))
