"""Find phrases whose words occur together far more often than apart.

Every place in the text starts a suffix, of which the first four words matter.
Suffixes are dealt out over the cluster by their leading words, and each part
sorts its own with a three-way quicksort that looks at one word at a time.
Suffixes that agree in their first words end up in one partition, so its size
is the count of that phrase; a partition that is too small is never looked at
again.

Leading words as common as "of the" would overload their part. A sample of the
text tells which ones they are, and their suffixes are dealt out by one more
word. The sample decides only where a suffix is counted, never whether.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestide.llm.text import LOWER, LOWER_HASH, Block, blocks, mix, prefix_hashes, span_hashes
from salestide.session import new_work_dir, shuffles_released

LONGEST = 4
LEAST = 30
TOP = 2000
# A phrase goes if a longer one around it is at least this often as frequent, in percent.
COVERED = 80
NO_LANGUAGE = "und"

# Suffixes that are sorted together, about, and one in how many is sampled.
SORTED_TOGETHER = 1 << 20
SAMPLED = 500
# Partitions of the quicksort that are sorted by their next word at once.
SMALL = 1 << 15

BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BLANKS = np.isin(np.arange(256), [0x20, 0x09])


def language_key(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def suffixes(block: Block, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first words of each suffix, one row for each of the ``LONGEST`` places, and the first word's document and span.

    Words are 64-bit hashes that differ between languages; 0 stands where the
    piece of text has ended.
    """
    breaks = BREAKS[block.data]
    starts, ends = block.spans(~(breaks | BLANKS[block.data]))
    doc = np.searchsorted(block.offsets, starts, "right") - 1
    piece = np.cumsum(breaks)[starts] + doc
    words = np.zeros((LONGEST, len(starts)), np.uint64)
    words[0] = mix(span_hashes(prefix_hashes(block.data, LOWER_HASH), starts, ends) + languages[doc])
    for ahead in range(1, min(LONGEST, len(starts))):
        words[ahead, :-ahead] = np.where(piece[ahead:] == piece[:-ahead], words[0, ahead:], 0)
    return words, doc, starts, ends


def leading(words: np.ndarray) -> np.ndarray:
    """Hashes of the first word, the first two words, and so on."""
    out = words.copy()
    for i in range(1, len(words)):
        out[i] = mix(out[i - 1] * np.uint64(3) + mix(words[i]))
    return out


def is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values a sorted table has."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def frequent_phrases(words: np.ndarray, times: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Phrases that begin at least ``least`` suffixes: a suffix that has it, its length and its count.

    ``times`` says how often each suffix occurs.
    """
    found, open_partitions = [], [(np.arange(words.shape[1]), 0)]
    while open_partitions:
        rows, depth = open_partitions.pop()
        if times[rows].sum() < least:
            continue
        column = words[depth, rows]
        if len(rows) > SMALL:
            pivot = column[len(column) // 2]
            open_partitions += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
            equal = [rows[column == pivot]]
        else:
            order = np.argsort(column)
            rows, column = rows[order], column[order]
            bounds = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
            often = np.flatnonzero(np.add.reduceat(times[rows], bounds) >= least)
            ends = np.append(bounds[1:], len(rows))
            equal = [rows[a:b] for a, b in zip(bounds[often], ends[often])]
        for same in equal:
            total = int(times[same].sum())
            if total >= least and words[depth, same[0]]:
                found.append((int(same[0]), depth + 1, total))
                if depth + 1 < LONGEST:
                    open_partitions.append((same, depth + 1))
    return found


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    coded = batch.column("lang").fill_null(NO_LANGUAGE).dictionary_encode()
    keys = np.array([language_key(name) for name in coded.dictionary.to_pylist()], np.uint64)
    return keys[coded.indices.to_numpy()]


def count_words(docs: DataFrame) -> DataFrame:
    """Count the words of each language, and sample how suffixes begin.

    Returns ``lang``, ``word``, ``id`` (the word's hash) and ``n``. Rows
    without a ``word`` count sampled beginnings of up to three words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _languages(batch)
            for block in blocks(batch.column("text")):
                words, doc, starts, ends = suffixes(block, keys[block.first:block.first + len(block)])
                ids, first, n = np.unique(words[0], return_index=True, return_counts=True)
                data = LOWER[block.data].astype(np.uint8).tobytes()
                text = pa.array([data[a:b] for a, b in zip(starts[first], ends[first])], pa.binary()).cast(pa.string())
                lang = batch.column("lang").slice(block.first, len(block)).fill_null(NO_LANGUAGE).take(pa.array(doc[first]))
                sample, times = np.unique(leading(words[:-1, SAMPLED // 2::SAMPLED]), return_counts=True)
                none = pa.nulls(len(sample), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([lang, none]), pa.concat_arrays([text, none]),
                     pa.array(np.concatenate([ids, sample]).view(np.int64)), pa.array(np.concatenate([n, times]))],
                    ["lang", "word", "id", "n"])

    return docs.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(
        F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, common: np.ndarray, parts: int, least: int) -> DataFrame:
    """Phrases of two to four words seen at least ``least`` times: ``words`` (their hashes) and ``n``.

    ``common`` are the sorted hashes of beginnings too frequent for one part.
    """
    table = docs.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _languages(batch)
            for block in blocks(batch.column("text")):
                words = suffixes(block, keys[block.first:block.first + len(block)])[0]
                words = words[:, words[1] > 0]
                begin = leading(words)
                _, first, times = np.unique(begin[-1], return_index=True, return_counts=True)
                words, begin = words[:, first], begin[:, first]
                key = begin[-1]
                for i in range(LONGEST - 2, -1, -1):
                    key = np.where(is_in(begin[i], table.value), key, begin[i])
                part = (mix(key) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((words[1], words[0], part))
                part, rows = part[order], np.vstack([words[:, order], times[order].astype(np.uint64)])
                bounds = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[bounds]),
                     pa.array([rows[:, a:b].tobytes() for a, b in zip(bounds, np.append(bounds[1:], len(part)))], pa.binary())],
                    ["part", "suffixes"])

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.concatenate([np.frombuffer(b, np.uint64).reshape(LONGEST + 1, -1) for b in rows["suffixes"]], axis=1)
        words, times = held[:-1], held[-1].astype(np.int64)
        found = np.array(frequent_phrases(words, times, least), np.int64).reshape(-1, 3)
        found = found[found[:, 1] > 1]
        begin, out = leading(words), []
        spread = is_in(begin[found[:, 1] - 1, found[:, 0]], table.value)
        for row, length, n in found[~spread].tolist():
            out.append((words[:length, row].view(np.int64), n))
        # Other parts have suffixes with these beginnings, too.
        for length in range(2, LONGEST):
            rows = np.flatnonzero(is_in(begin[length - 1], table.value) & (words[length - 1] > 0))
            _, first, group = np.unique(begin[length - 1, rows], return_index=True, return_inverse=True)
            for row, n in zip(rows[first], np.bincount(group, times[rows]).astype(np.int64)):
                out.append((words[:length, row].view(np.int64), n))
        return pd.DataFrame(out, columns=["words", "n"])

    dealt = docs.mapInArrow(deal, "part long, suffixes binary")
    return dealt.groupBy("part").applyInPandas(sort, "words array<long>, n long").groupBy("words").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def score_phrases(phrases: DataFrame, single: DataFrame) -> DataFrame:
    """The weakest cut of each phrase, leaving out phrases that a longer one covers.

    Both tables have ``words`` and ``n``. A cut is worth 2,000,000 times the
    phrase's count over the sum of its two parts' counts, rounded down.
    """
    counts = phrases.union(single)
    part = {side: counts.select(F.col("words").alias(side), F.col("n").alias(f"n_{side}")) for side in ("first", "rest")}
    cuts = phrases.select("words", "n", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).withColumns(
        {"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words))")})
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(n AS DECIMAL(19, 0))) div "
                   "(CAST(n_first AS DECIMAL(19, 0)) + CAST(n_rest AS DECIMAL(19, 0)))")
    weakest = cuts.join(part["first"], "first").join(part["rest"], "rest").groupBy("words", "n").agg(
        F.min(F.struct(score.alias("score"), "k", F.col("n_first").alias("l"), F.col("n_rest").alias("r"))).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> "
                   "transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")
    around = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), F.col("n").alias("around"))
    around = around.groupBy("words").agg(F.max("around").alias("around"))
    covered = F.coalesce(F.col("around").cast("decimal(19,0)") * 100 >= F.col("n").cast("decimal(19,0)") * COVERED, F.lit(False))
    return weakest.join(around, "words", "left").where(~covered).select(
        "words", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Reads ``lang`` (null counts as ``und``) and ``text`` (null: empty). Phrases
    have two to four words and lie between punctuation marks or line ends; A to
    Z count as a to z. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``
    (its count), ``l`` and ``r`` (the counts of the two parts at its weakest
    cut), ``n`` (words of the language) and ``score``. Ties go to the more
    frequent phrase, then to the first in byte order. Repeated rows count each
    time. Words are told apart by 64-bit hashes. An empty table gives an empty
    result.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    docs = docs.select("lang", "text")
    with shuffles_released(spark):
        count_words(docs).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    words = counted.where("word IS NOT NULL")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Never more than six for each SORTED_TOGETHER words of text.
    common = counted.where("word IS NULL").groupBy("id").agg(F.sum("n").alias("n")).where(
        F.col("n") * SAMPLED >= SORTED_TOGETHER // 2).toPandas()["id"].to_numpy(np.int64).view(np.uint64)
    with shuffles_released(spark):
        count_phrases(docs, np.sort(common), total // SORTED_TOGETHER + 1, least).write.parquet(f"{folder}/phrases")
    often = words.where(F.col("n") >= least)
    scored = score_phrases(spark.read.parquet(f"{folder}/phrases"), often.select(F.array("id").alias("words"), "n"))
    spelled = scored.select("*", F.posexplode("words").alias("place", "id")).join(
        often.select("id", "lang", "word"), "id").groupBy("words", "a", "l", "r", "score", "lang").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    # First the best of each slice, so that no task ranks a whole language.
    best, order = spelled.withColumn("slice", F.pmod(F.hash("words"), F.lit(64))), [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "slice"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    size = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(size, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
