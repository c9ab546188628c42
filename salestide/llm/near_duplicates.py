"""Find near-duplicate documents by weighted minimum hashing with thrown darts.

A document is the multiset of its five-word runs. Hashed darts fall on every
run at fixed moments, the same in all documents; a run that occurs n times is
n times as wide and catches darts for each. Only the earliest few darts per
document are looked at: each belongs to one coordinate of the signature, and
the earliest in a coordinate is its value. Two documents agree in a coordinate
with a probability equal to their similarity, the shared weight of their runs
over the total weight.

Documents that agree in a band of coordinates are first compared with one of
them, picked at random for each band, which joins most groups by few pairs.
Where a band's documents still belong to different groups, every two documents
of different groups are compared, too. An exact comparison of the runs decides
about each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salestide.llm.components import connected_components
from salestide.llm.text import BASE, blocks, mix, word_runs
from salestide.session import checkpoint_root

RUN_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 125
BAND = 5
# Darts per document: with this many, a coordinate stays empty in 1 of 55 cases.
DARTS = COORDINATES * (math.log(COORDINATES) + 4)
# Pairs whose signatures agree less are not compared exactly. Four standard
# deviations lie between this and the similarity asked for.
LIKELY = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / COORDINATES)
# Documents of one band that meet in one task; more are split into parts, and
# every two parts meet.
PART = 512
# Rows that one call of the comparing function gets, about.
TASK_ROWS = 4096


def signatures(doc: np.ndarray, cells: np.ndarray, n: int) -> np.ndarray:
    """Signatures of ``n`` documents; ``cells`` are their runs, one for each occurrence.

    The darts of a cell arrive after exponentially distributed pauses, which
    come from hashes of the cell and the dart's number. A document waits for
    ``DARTS`` darts on average, so a long one waits a short time.
    """
    patience = DARTS / np.maximum(np.bincount(doc, minlength=n), 1)
    at = np.zeros(len(cells))
    caught: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    number = 0
    while len(cells):
        number += 1
        dart = mix(cells + np.uint64(number * int(BASE) % (1 << 64)))
        at = at - np.log(((dart >> np.uint64(11)).astype(float) + 1) * 2.0 ** -53)
        hit = at <= patience[doc]
        doc, cells, at, dart = doc[hit], cells[hit], at[hit], mix(dart[hit])
        caught.append((doc * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64), at, dart))
    out = np.zeros(n * COORDINATES, np.uint32)
    if caught:
        place, moment, dart = map(np.concatenate, zip(*caught))
        order = np.argsort(-moment, kind="stable")  # the earliest is written last
        out[place[order]] = dart[order] >> np.uint64(32)
    return out.reshape(n, COORDINATES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            doc, run, again, whole = word_runs(block, RUN_WORDS)
            signed = signatures(doc, mix(run + again.astype(np.uint64)), len(block))
            rest = [batch.column(c).slice(block.first, len(block)) for c in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(whole.view(np.int64)), pa.array([s.tobytes() for s in signed], pa.binary())],
                ["doc_id", "text_hash", "words", "signature"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each document, one 32-bit number for each occurrence, ascending."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            doc, run, again, whole = word_runs(block, RUN_WORDS)
            cells = (mix(run + again.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            cells = cells[np.lexsort((cells, doc))]
            parts = np.split(cells, np.cumsum(np.bincount(doc, minlength=len(block)))[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole.view(np.int64)), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["words", "cells"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree often enough."""
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, COORDINATES)
                    for c in ("x", "y"))
            yield batch.filter(pa.array((x == y).mean(axis=1) >= LIKELY)).select(["a", "b"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose runs are similar enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep.append(shared >= SIMILARITY * (len(both) - shared))
        yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Join a column of ``table`` to both ends of each pair, as ``x`` and ``y``."""
    x = table.select(F.col("words").alias("a"), F.col(column).alias("x"))
    y = table.select(F.col("words").alias("b"), F.col(column).alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y")


def link_groups(words: np.ndarray, group: np.ndarray, signature: np.ndarray, cells: list[np.ndarray],
                one: np.ndarray, two: np.ndarray) -> list[tuple[int, int]]:
    """Links between documents of different groups, enough to join all groups that have any.

    ``one`` and ``two`` are the places of the documents to compare with each
    other, the same ones to compare all.
    """
    group, found = group.copy(), []
    size = np.array([len(c) for c in cells])
    known, cell = np.unique(np.concatenate(cells), return_inverse=True)
    cells, mine = np.split(cell, np.cumsum(size)[:-1]), np.zeros(len(known), bool)
    for a in one:
        other = two[group[two] != group[a]]
        other = other[(signature[other] == signature[a]).mean(axis=1) >= LIKELY]
        if not len(other):
            continue
        mine[cells[a]] = True
        shared = np.concatenate([[0], np.cumsum(mine[np.concatenate([cells[b] for b in other])])])
        shared = np.diff(shared[np.concatenate([[0], np.cumsum(size[other])])])
        mine[cells[a]] = False
        for b in other[shared >= SIMILARITY * (size[a] + size[other] - shared)]:
            if group[b] != group[a]:
                found.append((words[a], words[b]))
                group[group == group[b]] = group[a]
    return found


def _link_parts(rows: pd.DataFrame) -> pd.DataFrame:
    """Links found by comparing the parts that meet here."""
    found = []
    for (_, low, high), unit in rows.groupby(["band", "low", "high"], sort=False):
        part, group = unit["part"].to_numpy(), unit["component"].to_numpy()
        one, two = np.flatnonzero(part == low), np.flatnonzero(part == high)
        if len(one) and len(two) and group.min() < group.max():
            signature = np.frombuffer(b"".join(unit["signature"]), np.uint32).reshape(-1, COORDINATES)
            found += link_groups(unit["words"].to_numpy(), group, signature,
                                 [np.frombuffer(c, np.uint32) for c in unit["cells"]], one, two)
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _meetings(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents to compare in bands whose documents belong to different groups, by the parts that meet."""
    members = bands.where("n > 2").select("words", "band").join(
        groups.withColumnRenamed("node", "words"), "words", "left").withColumn(
        "component", F.coalesce("component", "words"))
    mixed = members.groupBy("band").agg(
        F.ceil(F.count(F.lit(1)) / PART).alias("parts"), (F.min("component") < F.max("component")).alias("mixed"))
    dealt = members.join(mixed.where("mixed"), "band").withColumn("part", F.pmod(F.xxhash64("words"), F.col("parts")))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "words", "band", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents that are similar, directly or through others.

    Reads ``doc_id`` and ``text`` and returns one row per document: ``doc_id``,
    ``class_id`` (smallest id of its group), ``kept`` (true for one row of each
    group, the smallest id) and ``text_hash``. Case and white space don't
    count. Documents without words, null ones too, are equal. A document of
    fewer than five words equals only those with the same words. Repeated rows
    are all marked alike. Documents with equal words are one node of the graph;
    words are told apart by 64-bit hashes.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = texts.mapInArrow(_sign, f"doc_id {id_type}, text_hash long, words long, signature binary").checkpoint()
    nodes = signed.groupBy("words").agg(F.min("text_hash").alias("text_hash"), F.first("signature").alias("signature"))

    bands = nodes.select("words", F.posexplode(F.expr(
        f"transform(sequence(0, {COORDINATES // BAND - 1}), i -> "
        f"xxhash64(i, substring(signature, i * {4 * BAND} + 1, {4 * BAND})))")).alias("_band", "band")).drop("_band")
    leaders = bands.groupBy("band").agg(
        F.min_by("words", F.xxhash64("band", "words")).alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    bands = bands.join(leaders, "band").checkpoint()
    pairs = bands.where("words <> leader").select(
        F.least("words", "leader").alias("a"), F.greatest("words", "leader").alias("b")).distinct()
    likely = _with_both(pairs, nodes, "signature").mapInArrow(_agreeing, "a long, b long").checkpoint()

    def cells_of(words: DataFrame) -> DataFrame:
        involved = words.distinct().join(nodes, "words").select("text_hash")
        return texts.join(involved, "text_hash", "left_semi").select("text").mapInArrow(
            _cells, "words long, cells binary").dropDuplicates(["words"])

    cells = cells_of(likely.select(F.explode(F.array("a", "b")).alias("words")))
    groups = connected_components(_with_both(likely, cells, "cells").mapInArrow(_similar, "a long, b long"))

    meetings = _meetings(bands, groups).checkpoint()
    rows = meetings.count()
    if rows:
        task = F.pmod(F.xxhash64("band", "low", "high"), F.lit(rows // TASK_ROWS + 1))
        links = meetings.join(nodes.select("words", "signature"), "words").join(
            cells_of(meetings.select("words")), "words").groupBy(task).applyInPandas(_link_parts, "a long, b long")
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    groups = groups.withColumnRenamed("node", "words")
    members = signed.select("doc_id", "text_hash", "words").join(groups, "words", "left").withColumn(
        "component", F.coalesce("component", "words"))
    first = members.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    return members.join(first, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"),
        "text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates; of each group one row stays."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    # Joined by the hash, so that the rows of one text meet and one of them stays.
    marked = docs.withColumn("_hash", F.xxhash64("text"))
    same = (marked["_hash"] == kept["_hash"]) & marked["doc_id"].eqNullSafe(kept["_id"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["_hash", "doc_id"]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
