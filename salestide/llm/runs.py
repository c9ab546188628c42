"""Find stretches of text that repeat with a fixed period, and collapse them.

Squares, strings that occur twice in a row, are caught as words are appended.
Each completed block of a power-of-two length has a catcher, which compares
the block with the words that follow, within a distance that grows with the
block. At any length only two or three catchers watch a word, so each word costs
a few comparisons for every length. A hit is compared word by word to both
sides; squares that continue each other merge into one run.

The documents of a batch advance side by side, as array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestide.llm.text import BASE, mix

# A run has at least this many words, and at least two periods.
SHORTEST = 12
# Words of a batch; a longer document forms a batch of its own.
BATCH_WORDS = 1 << 19

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def same_until(words: np.ndarray, at: int, period: int) -> int:
    """The first place from ``at`` on whose word differs from the one a period later."""
    step, last = 16, len(words) - period
    while at < last:
        stop = min(at + step, last)
        differ = words[at:stop] != words[at + period:stop + period]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, 2 * step
    return at


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` of several documents laid end to end.

    ``words`` are 64-bit hashes that differ between documents, and ``lengths``
    the documents' word counts in descending order. ``period`` is a run's
    smallest. Periods are tried in ascending order: what repeats with a multiple
    of a known period inside its run is that run.
    """
    runs: list[tuple[int, int, int]] = []
    backwards, ends = words[::-1], np.cumsum(lengths)
    blocks, size = words, 1
    while True:
        blocks = mix(blocks[:-size] * BASE + mix(blocks[size:]))
        size *= 2
        near, far = 1 if size == 2 else 2 * size - 1, 4 * size - 1
        # Documents too short for two periods are done.
        live = np.count_nonzero(lengths >= max(SHORTEST, 2 * near))
        if not live:
            return runs
        blocks = blocks[:ends[live - 1]]
        ahead = np.concatenate([blocks, np.zeros(far, np.uint64)])[near:]
        watched = np.lib.stride_tricks.sliding_window_view(ahead, far - near)[::size]
        done = blocks[::size]
        hit = watched[:len(done)] == done[:, None]

        def settle(start: int, end: int, period: int) -> None:
            for distance in range(-(-near // period) * period, min(far, end - start - size + 1), period):
                hit[-(-start // size):(end - size - distance) // size + 1, distance - near] = False

        for start, end, period in runs:
            if end - start >= size + near:
                settle(start, end, period)
        block, column = np.divmod(np.flatnonzero(hit), far - near)
        order = np.lexsort((block, column))
        for row, distance in zip(block[order].tolist(), (column[order] + near).tolist()):
            if not hit[row, distance - near]:
                continue
            at, period = row * size, distance
            end = same_until(words, at, period) + period
            # Read backwards, the word a period later stands a period earlier.
            start = len(words) - period - same_until(backwards, len(words) - period - at, period)
            if end - start >= max(SHORTEST, 2 * period):
                runs.append((start, end, period))
                settle(start, end, period)
            else:
                hit[-(-start // size):(end - period - size) // size + 1, distance - near] = False


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without all but the first period of each run, joined by single spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def document_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs ``(start, length, period)`` of each document, by start, then period."""
    lengths = np.array([len(words) for words in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    own = np.repeat(np.arange(len(order), dtype=np.uint64) * BASE, lengths[order])
    hashes = np.fromiter((hash(word) for i in order for word in texts[i]), np.int64, len(own)).view(np.uint64)
    firsts = np.cumsum(lengths[order]) - lengths[order]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = sorted((start, period, end) for start, end, period in find_runs(mix(hashes + own), lengths[order]))
    for start, period, end in runs:
        # Empty documents stand last, so the place is that of the document with the word.
        at = int(np.searchsorted(firsts[:np.count_nonzero(lengths)], start, "right")) - 1
        found[order[at]].append((start - int(firsts[at]), end - start, period))
    return found


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run of every document and keep only its first period.

    Words are what white space (ASCII) separates. Returns for each row
    ``doc_id``, ``n_words``, ``runs`` (start in words, length and smallest
    period, ordered by start, then period) and ``text``, the words that stay,
    joined by single spaces. A null text is empty and has no words. Repeated
    rows give repeated results; other columns are not read. Words are told
    apart by 64-bit hashes.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, waiting = 0, [], 0
            for row in range(len(batch)):
                texts.append((batch.column("text")[row].as_py() or "").encode().split())
                waiting += len(texts[-1])
                if waiting >= BATCH_WORDS or row == len(batch) - 1:
                    runs = document_runs(texts)
                    kept = [collapse(words, found).decode() for words, found in zip(texts, runs)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(first, len(texts)), pa.array(map(len, texts), pa.int64()),
                         pa.array(runs, pa.list_(RUN)), pa.array(kept, pa.string())],
                        ["doc_id", "n_words", "runs", "text"])
                    first, texts, waiting = row + 1, [], 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, "
                "runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """One row per document: its longest run (ties: first, then shortest period) and digests of all runs and the text.

    ``exponent_milli`` is the run's length in thousandths of its period. A
    document without runs has null for its longest run.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS a, r.start AS b, r.period AS c, r AS run))).run")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapsed.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_longest.start", "_longest.length", "_longest.period",
        F.expr("_longest.length * 1000 div _longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
