"""Yearly growth and totals across the category tree, and the year so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import safe_ratio
from ..sources import sheets
from ..sources.tables import Inputs, read_table

CATEGORY_YEAR = ["book_id", "cat_code", "year"]
NATION = 1

# Every category with the codes from the top of the tree down to itself.
# Categories whose parents form a loop are never reached.
TREE_PATHS = """
    WITH RECURSIVE paths MAX RECURSION LEVEL 1000 AS (
        SELECT cat_code, array(cat_code) AS path FROM {tops}
        UNION ALL
        SELECT t.cat_code, array_append(p.path, t.cat_code) FROM {tree} t JOIN paths p ON t.parent_code = p.cat_code)
    SELECT cat_code, path FROM paths"""


def monthly_values(store: DataFrame) -> DataFrame:
    """The largest sales of each category and month that has any."""
    return store.where(F.col("sales").isNotNull()).groupBy("book_id", "cat_code", "sales_date").agg(
        F.max("sales").alias("sales"))


def rollup(store: DataFrame, tree: DataFrame) -> DataFrame:
    """Yearly sales of every category, built up from the finest categories below it.

    A category's own sales count only where nothing below it has sales in that
    year, so each amount enters every total above it once. Codes that the tree
    lacks are left out.
    """
    tree = tree.select("cat_code", "parent_code")
    tops = tree.join(tree.select(F.col("cat_code").alias("parent_code")), "parent_code", "left_anti")
    paths = store.sparkSession.sql(TREE_PATHS, tree=tree, tops=tops)
    own = monthly_values(store).groupBy("book_id", "cat_code", F.year("sales_date").alias("year")).agg(
        F.sum("sales").alias("sales"))
    itself = F.col("part") == F.col("cat_code")

    def with_levels_above(rows: DataFrame) -> DataFrame:
        return rows.join(paths, "cat_code").select(
            "book_id", "year", "sales", F.col("cat_code").alias("part"), F.explode("path").alias("cat_code"))

    levels = with_levels_above(own).groupBy(*CATEGORY_YEAR).agg(
        F.max(F.when(itself, F.col("sales"))).alias("own_sales"), F.count_if(~itself).alias("n_below"))
    finest = levels.where("n_below = 0").select(*CATEGORY_YEAR, F.col("own_sales").alias("sales"))
    totals = with_levels_above(finest).groupBy(*CATEGORY_YEAR).agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("n_parts"))
    return totals.join(levels, CATEGORY_YEAR).select(*CATEGORY_YEAR, "own_sales", "total_sales", "n_parts")


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals of the stored categories at every level of the tree."""
    return rollup(read_table(spark, data_dir, "store_months"), read_table(spark, data_dir, "category_tree"))


def growth_parts(store: DataFrame, tree: DataFrame, nation: int = NATION) -> DataFrame:
    """Each area's yearly growth, split into what the nation, the mix and the area account for.

    ``nation_part`` is what the area would have gained at the nation's overall
    growth, ``mix_part`` what its categories' national growth adds to that, and
    ``area_part`` the rest. Only top-level categories with twelve months in both
    years count, in the nation as well as in the area.
    """
    top = tree.where("depth = 1").select("cat_code")
    totals = monthly_values(store).join(top, "cat_code", "left_semi").groupBy(
        "book_id", "cat_code", F.year("sales_date").alias("year")).agg(
        F.sum("sales").alias("now"), F.count(F.lit(1)).alias("n_months")).where("n_months = 12")
    in_order = Window.partitionBy("book_id", "cat_code").orderBy("year")
    both = totals.withColumn("before", F.when(
        F.lag("year").over(in_order) == F.col("year") - 1, F.lag("now").over(in_order))).where("before IS NOT NULL")
    national = both.where((F.col("book_id") == nation) & (F.col("before") != 0)).select(
        "cat_code", "year", (F.col("now") / F.col("before")).alias("category_growth"),
        F.col("now").alias("n1"), F.col("before").alias("n0"))
    overall = national.groupBy("year").agg((F.try_divide(F.sum("n1"), F.sum("n0")) - 1).alias("growth"))
    expected = national.drop("n0", "n1").join(overall, "year")
    return both.where(F.col("book_id") != nation).join(expected, ["cat_code", "year"]).groupBy("book_id", "year").agg(
        F.count(F.lit(1)).alias("n_categories"), F.sum("before").alias("prev_sales"),
        F.sum(F.col("now") - F.col("before")).alias("change"),
        F.sum(F.col("before") * F.col("growth")).alias("nation_part"),
        F.sum(F.col("before") * (F.col("category_growth") - 1 - F.col("growth"))).alias("mix_part"),
        F.sum(F.col("now") - F.col("before") * F.col("category_growth")).alias("area_part"))


def area_growth(spark: SparkSession, data_dir: str, nation: int = NATION) -> DataFrame:
    """What the nation, the mix of categories and the area itself add to each area's growth."""
    return growth_parts(read_table(spark, data_dir, "store_months"), read_table(spark, data_dir, "category_tree"), nation)


def newest_year(lines: DataFrame, fetches: DataFrame, books: DataFrame) -> DataFrame:
    """Every series' newest year so far beside the same months a year earlier.

    Only the sheets of a workbook's last two years are read. A month counts if
    both years have a value for it.
    """
    newest = F.max("sheet_year").over(Window.partitionBy("book_id"))
    chosen = sheets.choose_sheets(lines, fetches, skip_in_progress=False).withColumn("newest", newest).where(
        F.col("sheet_year") >= F.col("newest") - 1)
    rows = sheets.readable_block_rows(sheets.chosen_lines(lines, chosen), books)
    store = sheets.unpivot_store(rows).select(
        "book_id", F.lit("store").alias("kind"), F.col("cat_code").alias("series"), "sales_date", "sales")
    combined = sheets.unpivot_combined(rows).select(
        "book_id", F.lit("combined").alias("kind"), F.col("cat_name").alias("series"), "sales_date", "sales")
    in_year = F.year("sales_date") == F.col("newest")
    months = store.union(combined).where("series <> '' AND sales IS NOT NULL").join(
        chosen.groupBy("book_id").agg(F.max("newest").alias("newest")), "book_id").groupBy(
        "book_id", "kind", "series", F.col("newest").alias("year"), F.month("sales_date").alias("month")).agg(
        F.max(F.when(in_year, F.col("sales"))).alias("now"), F.max(F.when(~in_year, F.col("sales"))).alias("before"))
    return months.where("now IS NOT NULL AND before IS NOT NULL").groupBy("book_id", "kind", "series", "year").agg(
        F.max("month").alias("last"), F.count(F.lit(1)).alias("n_months"), F.sum("now").alias("sales"),
        F.sum("before").alias("prev_sales")).select(
        "book_id", "kind", "series", "year", F.make_date("year", "last", F.lit(1)).alias("last_month"), "n_months",
        "sales", "prev_sales", (safe_ratio(F.col("sales"), F.col("prev_sales")) - 1).alias("change"))


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year so far of every published series, compared with the year before."""
    i = Inputs(spark, data_dir)
    return newest_year(i.sheet_lines, i.fetches, i.books)
