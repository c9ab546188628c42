"""Mix document sources to target weights by repeating documents.

Each source gets a target number of words. Its repetition rate is that target
over the words it has; every document is emitted floor(rate) times, plus once
more with a probability equal to the fraction. That last copy is decided by a
hash of the document and a seed, so a rerun makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Source weights by rank of the source name, repeating.
WEIGHTS = (1, 2, 3)
# No source is repeated more often than this.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats=MAX_REPEATS) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    are ranked by name in code-point order, null last, and take the weights in
    turn. The sources share the total by weight; one that would exceed
    ``max_repeats`` times its size stops there and the others share the rest.

    The level at which sharing ends is found in one pass: in order of the
    level at which each source reaches its limit, the first k sources are at
    their limit and the rest share what is left by weight. Sources with no
    words get the target 0. The table of sources is one row per source name.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_weight", weight.cast("double")).withColumn(
        "_limit", (F.col("source_size") * max_repeats).cast("double"))
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = ranked.withColumn("_level", left / weight_left)
    # The first source that stays below its limit fixes the level for all.
    shared = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"),
                          F.struct(F.col("_limit") / F.col("_weight"), F.col("_level").alias("level")))
                   ).over(everything)["level"]
    return level.select("source", "source_size",
                        F.least(F.col("_limit"), F.col("_weight") * shared).alias("target"))


def plan_mix(docs: DataFrame, seed: int = 17, weights=WEIGHTS, max_repeats=MAX_REPEATS) -> DataFrame:
    """Decide how often each document is taken.

    Returns the documents with ``size`` (words), ``source_size`` and ``target``
    (of the source) and ``copies``; input columns of those names are replaced.
    A null source counts as a source of its own, a null text has size 0 and is
    taken as often as others of its source. Equal rows get equal decisions. An
    empty table gives an empty result.
    """
    added = ["size", "source_size", "target", "copies"]
    # 52 bits of the hash as a number in [0, 1); taken here, so that the text
    # need not pass the join when the caller doesn't ask for it.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) / F.lit(float(1 << 52))
    sized = docs.drop(*added).withColumns({"size": word_count(F.col("text")), "_draw": draw})
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "_source")
    # Adaptive execution broadcasts the few sources from their measured size.
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    copies = F.floor(rate) + F.when(F.col("_draw") < rate - F.floor(rate), 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).drop("_draw")


def mix_sources(docs: DataFrame, seed: int = 17, weights=WEIGHTS, max_repeats=MAX_REPEATS) -> DataFrame:
    """The mix itself: each document as many times as ``plan_mix`` takes it, with its own columns."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    planned = plan_mix(rows, seed, weights, max_repeats)
    copies = F.explode(F.expr("CASE WHEN copies > 0 THEN sequence(1, copies) ELSE array() END"))
    return planned.select("row", copies).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document, in words."""
    planned = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return planned.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
