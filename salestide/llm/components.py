"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestide.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the whole-number columns ``a`` and ``b``; order, repeats and
    loops do not matter. Returns ``node`` and ``component``, one row per node
    that has a link to another.

    Each round hangs the larger neighbours of a node on its smallest one, then
    does the same with the smaller neighbours, until nothing changes. The
    number of links never grows, and a node with very many links is only ever
    aggregated and joined, which Spark splits over tasks.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("_a")).select(
            F.col("b").alias("a"), F.least("a", "_least").alias("b"))
        # A node without smaller neighbours is their least itself.
        links = larger.where("a <> b").distinct()
        least = links.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("_least"))
        smaller = links.join(least, F.col("a") == F.col("_a"))
        links = smaller.select(F.explode(F.array(
            F.struct("a", F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b"))
        )).alias("l")).select("l.a", "l.b").where("a <> b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
