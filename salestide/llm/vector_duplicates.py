"""Link nearly equal vectors of the same label, found by their binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
coordinates are a good, balanced code: it alternates between taking the signs
and turning the vectors towards them. Codes of nearly equal vectors differ in
few bits, so some of their bytes are equal. One table for each pair of byte
positions brings together vectors that agree in both bytes. The original
vectors then decide.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestide.llm.components import connected_components
from salestide.llm.vectors import matrix, usable
from salestide.session import checkpoint_root

SIMILARITY = 0.93
CODE_BYTES = 8
# Vectors on which the rotation is learned, chosen by a hash of the row.
SAMPLE = 8_000
TURNS = 40
# Vectors of one bucket that meet in one task; a larger bucket is split into
# parts, and every two parts meet.
PART = 512
# Parts up to this size are compared pair by pair, many of them at once.
FEW = 48
# Rows that one call of the comparing function gets, about.
TASK_ROWS = 8192
TABLES = list(combinations(range(CODE_BYTES), 2))


def learn_rotation(sample: np.ndarray) -> np.ndarray:
    """Projection from vectors of length 1 to ``8 * CODE_BYTES`` balanced coordinates."""
    bits, width = 8 * CODE_BYTES, sample.shape[1]
    rng = np.random.default_rng(11)
    if width >= bits:
        _, axes = np.linalg.eigh(sample.T @ sample)
        start = axes[:, ::-1][:, :bits]
    else:  # more bits than dimensions: begin with random directions
        start = rng.normal(size=(width, bits)) / np.sqrt(width)
    flat = sample @ start
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return start @ turn


def first_agreement(equal: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether a table's two bytes are the first in which two codes agree.

    ``equal`` has the agreement of each byte in its last axis. This way each
    pair counts in one table only.
    """
    p, q = np.array(TABLES)[table].T
    before = np.cumsum(equal, axis=-1)
    take = lambda x, i: np.take_along_axis(x, i[..., None], -1)[..., 0]
    return take(equal, p) & take(equal, q) & (take(before, q) == 2)


def link_few(unit: np.ndarray, row: np.ndarray, table: np.ndarray, label: np.ndarray, code: np.ndarray,
             x: np.ndarray) -> pd.DataFrame:
    """Links within many small buckets; ``unit`` tells them apart and is in order."""
    found = []
    for apart in range(1, FEW):
        a = np.flatnonzero(unit[apart:] == unit[:-apart])
        if not len(a):
            break
        b = a + apart
        ok = (label[a] == label[b]) & first_agreement(code[a] == code[b], table[a])
        a, b = a[ok], b[ok]
        linked = np.einsum("ij,ij->i", x[a], x[b]) >= SIMILARITY
        found += [(row[a[linked]], row[b[linked]]), (row[b[linked]], row[a[linked]])]
    a, b = map(np.concatenate, zip(*found)) if found else (row[:0], row[:0])
    return pd.DataFrame({"row": a, "n_links": 1, "near": b})


def link_many(row: np.ndarray, table: int, part: np.ndarray, label: np.ndarray, code: np.ndarray,
              x: np.ndarray) -> pd.DataFrame:
    """Links between two parts of a large bucket, or within its only one."""
    one, two = part == part.min(), part == part.max()
    linked = (x[one] @ x[two].T >= SIMILARITY) & (label[one][:, None] == label[two]) & (row[one][:, None] != row[two])
    a, b = np.nonzero(linked)
    linked[a, b] = first_agreement(code[one][a] == code[two][b], np.full(len(a), table))
    near_a, near_b, none = row[one], row[two], np.iinfo(np.int64).max
    while True:  # spread the smallest row along the links
        new_a = np.minimum(near_a, np.where(linked, near_b, none).min(axis=1))
        new_b = np.minimum(near_b, np.where(linked, new_a[:, None], none).min(axis=0))
        if (new_a == near_a).all() and (new_b == near_b).all():
            break
        near_a, near_b = new_a, new_b
    ends = [pd.DataFrame({"row": row[one], "n_links": linked.sum(axis=1), "near": near_a})]
    if part.min() != part.max():
        ends.append(pd.DataFrame({"row": row[two], "n_links": linked.sum(axis=0), "near": near_b}))
    return pd.concat(ends)


def link_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """Links found by comparing the parts that meet here.

    Returns rows of ``row``, ``n_links`` (to be summed) and ``near``, a row it
    is connected to.
    """
    rows = rows.sort_values(["bucket", "low", "high", "row"])
    x = matrix(rows["embedding"])
    x /= np.linalg.norm(x, axis=1)[:, None]
    code = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(-1, CODE_BYTES)
    row, table, part, label = (rows[c].to_numpy() for c in ("row", "table", "part", "label"))
    unit = rows.groupby(["bucket", "low", "high"], sort=False).ngroup().to_numpy()
    size = np.bincount(unit)
    split = (rows["low"] != rows["high"]).to_numpy()
    few = (size[unit] <= FEW) & ~split
    out = [link_few(unit[few], row[few], table[few], label[few], code[few], x[few])]
    starts = np.concatenate([[0], np.cumsum(size)])
    for u in np.unique(unit[~few]):
        at = slice(starts[u], starts[u + 1])
        # Of two parts one can be missing: rows are dealt by a hash.
        if not split[at.start] or len(np.unique(part[at])) == 2:
            out.append(link_many(row[at], table[at.start], part[at], label[at], code[at], x[at]))
    out = pd.concat(out)
    return out[out["n_links"] > 0]


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Group nearly equal vectors of the same label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row
    per input row: ``vec_id``; ``n_links``, the other rows with a cosine of at
    least ``SIMILARITY``; ``component_id``, the smallest id reachable by links,
    its own included; and ``kept``, whether that is its own. Rows without a
    label or with an unusable vector have no links. All vectors must be
    equally long. Repeated rows are linked to each other.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("vec_id", "embedding", "label").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    taking_part = usable(rows).where(F.col("label").isNotNull())
    sample = taking_part.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("embedding").toPandas()
    if sample.empty:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    unit = matrix(sample["embedding"])
    rotation = spark.sparkContext.broadcast(learn_rotation(unit / np.linalg.norm(unit, axis=1)[:, None]))

    @F.pandas_udf("binary")
    def code(embedding: pd.Series) -> pd.Series:
        signs = matrix(embedding) @ rotation.value >= 0
        return pd.Series([c.tobytes() for c in np.packbits(signs, axis=1)])

    coded = taking_part.withColumn("code", code("embedding")).checkpoint()
    tables = F.array(*(F.struct(F.lit(t).alias("table"), F.xxhash64(
        F.lit(t), "label", F.substring("code", p + 1, 1), F.substring("code", q + 1, 1)).alias("bucket"))
        for t, (p, q) in enumerate(TABLES)))
    entries = coded.select("row", F.explode(tables).alias("e")).select("row", "e.table", "e.bucket")
    # Buckets of one vector, nearly all of them, end here.
    shared = entries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"), F.count(F.lit(1)).alias("n"))
    meeting = entries.join(shared.where("n > 1").drop("n"), "bucket").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.col("parts")))
    meeting = meeting.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "row", "table", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    tasks = max(1, coded.count() * len(TABLES) // TASK_ROWS)
    task = F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks))
    links = meeting.join(coded.select("row", "embedding", "code", "label"), "row").groupBy(task).applyInPandas(
        link_parts, "row long, n_links long, near long").checkpoint()

    counted = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("near").alias("b")))
    joined = rows.select("row", "vec_id").join(counted, "row", "left").join(
        groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    first = joined.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return joined.join(first, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
