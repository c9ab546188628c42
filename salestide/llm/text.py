"""Texts as bytes: words and their hashes, found for many documents at once.

Documents arrive as Arrow batches. Their UTF-8 bytes lie end to end, so words
and hashes of a whole block of documents come from a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 4 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def dealt(keys: np.ndarray, slices: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each slice that some of the keys belong to, with their positions."""
    own = (mix(keys) % np.uint64(slices)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    found, first = np.unique(own[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one length and width, end to end and compressed."""
    return pa.compress(np.concatenate(columns).tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int, kinds: list) -> list[np.ndarray]:
    """The columns of ``n`` values that ``packed`` put together."""
    width = np.dtype(kinds[0]).itemsize
    data = pa.decompress(data, n * width * len(kinds), codec="zstd", asbytes=True)
    return [np.frombuffer(data, kind, n, i * n * width) for i, kind in enumerate(kinds)]


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
LOWER_HASH = BYTE_HASH[LOWER]
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 to base^(n-1), modulo 2^64; kept for later calls up to a few blocks' length."""
    have = _powers[base]
    if len(have) < n:
        have = np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(n, BLOCK_BYTES) - 1, base))])
        if n <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def prefix_hashes(data: np.ndarray, table: np.ndarray = BYTE_HASH) -> np.ndarray:
    """Running polynomial hash of the bytes, one entry longer than ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; equal spans have equal hashes wherever they lie."""
    return mix((prefix[ends] - prefix[starts]) * powers(INVERSE, len(prefix))[starts])


@dataclass
class Block:
    """Some whole documents: rows ``first`` and on of a batch, and their bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the unbroken runs of bytes ``inside``, which never span documents."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first[edges] |= inside[edges]
        last[edges - 1] |= inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self, table: np.ndarray = LOWER_HASH) -> tuple[np.ndarray, np.ndarray]:
        """Document number and hash of each word, in order.

        Words are separated by spaces, tabs and line ends; A to Z count as a
        to z. Words never span documents.
        """
        starts, ends = self.spans(~SPACES[self.data])
        hashes = span_hashes(prefix_hashes(self.data, table), starts, ends)
        return np.searchsorted(self.offsets, starts, "right") - 1, hashes


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a column of texts into blocks of about ``limit`` bytes; null texts are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def word_runs(block: Block, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``n`` words: document, hash and occurrence of each; and a hash of each document's words.

    A document with fewer words has one run of all of them, and one without
    words has none. Occurrences count equal runs of a document from 0.
    """
    doc, word = block.words()
    prefix = np.zeros(len(word) + 1, np.uint64)
    np.cumsum(mix(word) * powers(BASE, len(word)), out=prefix[1:])
    bounds = np.searchsorted(doc, np.arange(len(block) + 1))
    whole = span_hashes(prefix, bounds[:-1], bounds[1:]) + np.diff(bounds).astype(np.uint64)
    stop = bounds[1:][doc]
    starts = np.arange(len(word))
    starts = starts[(starts + n <= stop) | (starts == bounds[:-1][doc])]
    doc = doc[starts]
    run = span_hashes(prefix, starts, np.minimum(starts + n, bounds[1:][doc]))
    order = np.lexsort((run, doc))
    doc, run = doc[order], run[order]
    first = np.ones(len(run), bool)
    first[1:] = (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])
    at = np.arange(len(run))
    return doc, run, at - np.maximum.accumulate(np.where(first, at, 0)), whole
