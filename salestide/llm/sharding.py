"""Deal rows into shards of exact size, in uniformly random order.

A uniform shuffle fixes how many rows travel from each part of the input to
each part of the result. Those counts, the communication matrix, follow the
multivariate hypergeometric distribution. They are drawn first; then each part
of the input permutes its rows against its row of the matrix, the rows are
exchanged, and each part of the result permutes what arrived.

A shard consists of pieces, so the work spreads over more tasks than there are
shards. Nobody holds the whole matrix: a row of it is drawn by halving the
input again and again, each half's share of the pieces coming from a generator
seeded by its place in that tree. Any worker gets the same row at any time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestide.session import new_work_dir

SHARDS = 40
# Rows of the input that are permuted together, as a power of two, and rows of a piece at most.
BLOCK_BITS = 18
PIECE_ROWS = 1 << 16
# NumPy draws from populations below this size.
DRAWN_BY_NUMPY = 10**9


def large_draw(good: int, bad: int, n: int, rng: np.random.Generator) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good, for any population.

    Inverts the distribution in a window of 12 standard deviations around its mode.
    """
    total = good + bad
    mode = (n + 1) * (good + 1) // (total + 2)
    width = 20 + int(12 * (n * good / total * bad / total) ** 0.5)
    k = np.arange(max(0, n - bad, mode - width), min(n, good, mode + width) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(n - k[:-1]) - np.log(k[1:]) - np.log(bad - n + k[1:])
    height = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(height - height.max()))
    return int(k[np.searchsorted(below, rng.random() * below[-1], "right")])


def draw_counts(pieces: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` rows go to each piece, drawn without replacement from the pieces' places."""
    if pieces.sum() < DRAWN_BY_NUMPY:
        return rng.multivariate_hypergeometric(pieces, n, method="marginals")
    half = len(pieces) // 2
    if not half:
        return np.array([n])
    left = large_draw(int(pieces[:half].sum()), int(pieces[half:].sum()), n, rng)
    return np.concatenate([draw_counts(pieces[:half], left, rng), draw_counts(pieces[half:], n - left, rng)])


class Deal:
    """Where each row of each block of the input goes."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray, pieces: np.ndarray, seed: int, bits: int):
        self.keys, self.pieces, self.seed, self.bits = keys, pieces, seed, bits
        self.depth = int(len(keys) - 1).bit_length()
        # Rows before each block; blocks missing from the full tree are empty.
        self.before = np.concatenate([[0], np.cumsum(rows), np.full(1 << self.depth, rows.sum())])
        self.share = lru_cache(64)(self._share)
        self.places = lru_cache(2)(self._places)

    def __reduce__(self):
        return Deal, (self.keys, np.diff(self.before)[:len(self.keys)], self.pieces, self.seed, self.bits)

    def _share(self, level: int, index: int) -> np.ndarray:
        """Rows that 2^level blocks from index * 2^level on send to each piece."""
        if level == self.depth:
            return self.pieces
        both, left = self.share(level + 1, index >> 1), index & ~1
        rows = self.before[(left + 1) << level] - self.before[left << level]
        counts = draw_counts(both, int(rows), np.random.default_rng([self.seed, level, left]))
        return counts if index == left else both - counts

    def _places(self, block: int) -> np.ndarray:
        to = np.repeat(np.arange(len(self.pieces)), self.share(0, block))
        return np.random.default_rng([self.seed, block]).permutation(to)

    def __call__(self, at: np.ndarray) -> np.ndarray:
        """Piece of each row, given its place in the input."""
        block, out = np.searchsorted(self.keys, at >> self.bits), np.empty(len(at), np.int64)
        for b in np.unique(block):
            mine = block == b
            out[mine] = self.places(int(b))[at[mine] & ((1 << self.bits) - 1)]
        return out


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 23) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in it (gapless from 0).

    Every order of the rows is equally likely, and the shards' row counts differ
    by one at most. Each row keeps its values, nulls and repeats included; input
    columns named ``shard`` or ``slot`` are replaced. An empty table gives an
    empty one. The rows are first written to the shared work folder with their
    places in the input, so a task that runs again deals them out as before.
    """
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "shards")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("at")).write.parquet(path)
    written = spark.read.parquet(path)
    # One number for each block of input, whatever the rows hold.
    blocks = written.groupBy(F.shiftright("at", BLOCK_BITS).alias("key")).count().orderBy("key").toPandas()
    total = int(blocks["count"].sum())
    parts = max(1, -(-total // (shards * PIECE_ROWS)))
    in_shard = total // shards + (np.arange(shards) < total % shards)
    pieces = (in_shard[:, None] // parts + (np.arange(parts) < in_shard[:, None] % parts)).ravel()
    deal = spark.sparkContext.broadcast(Deal(
        blocks["key"].to_numpy(np.int64), blocks["count"].to_numpy(np.int64), pieces, seed, BLOCK_BITS))

    @F.pandas_udf("long")
    def piece_of(at: pd.Series) -> pd.Series:
        return pd.Series(deal.value(at.to_numpy()))

    order = Window.partitionBy("piece").orderBy(F.xxhash64(F.lit(seed), "at"), "at")
    placed = written.withColumn("piece", piece_of("at")).withColumn("rank", F.row_number().over(order) - 1)
    return placed.selectExpr("row", "rank", f"piece div {parts} AS to", f"piece % {parts} AS part").withColumn(
        "held", F.expr(f"{total // shards} + IF(to < {total % shards}, 1, 0)")).select(
        "row.*", F.col("to").cast("int").alias("shard"),
        F.expr(f"part * (held div {parts}) + least(part, held % {parts}) + rank").cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with its size and a checksum of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
