"""Pack tokenised documents into training sequences of bounded length.

Documents keep their order. Sequences may end after a document or after a
sentence; dynamic programming over those places minimises padding plus a
penalty for each document that is cut. The best start of a sequence that ends
at a given place is the cheapest of all places within one sequence length
before it, which a monotone queue keeps at its front.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
# Cost, in tokens of padding, of cutting a document after a sentence, and of
# cutting a sentence that is longer than a sequence.
SENTENCE_CUT, HARD_CUT = 8, 256
# Tokens that one worker packs at a time.
BLOCK_TOKENS = 1 << 20
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class Encoder:
    """Byte-level BPE with a bounded cache of words.

    The vocabulary splits a text before every space that follows a word, so
    the words of a text with single white space can be encoded one by one, and
    most of them again from the cache. Other texts are encoded as a whole, and
    those with very long white space or a token of the vocabulary's own, such
    as the one between documents, by the slower reader of its full description.
    """

    CACHED_WORDS = 500_000
    WIDE_SPACE = re.compile(r"\s\s")
    LONG_SPACE = 200

    def __init__(self, path: str):
        self._full = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
        own = [re.escape(token.content) for token in self._full.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join([*own, rf"\s{{{self.LONG_SPACE}}}"]))
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        whole, room = self._whole, self.CACHED_WORDS

        class Words(dict):
            def __missing__(self, word: str) -> bytes:
                if word[-1:] in (".", ",") and word[:-1].isalpha():
                    return self[word[:-1]] + marks[word[-1]]
                ids = whole(word if word[:1] == "\n" else f" {word}")
                if len(self) < room:
                    self[word] = ids
                return ids

        marks = {mark: whole(mark) for mark in ".,"}
        self._words = Words()

    def _whole(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit numbers."""
        if self._special.search(text):
            return array("I", self._full.encode(text, add_special_tokens=False).ids).tobytes()
        if self.WIDE_SPACE.search(text):
            return self._whole(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self._whole(first) + b"".join(map(self._words.__getitem__, words))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for a worker's later tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Ends of the sequences that cost least.

    ``places`` are the positions where a sequence may end, ascending, starting
    with 0 and at most ``size`` apart; the last one always ends a sequence.
    """
    at, penalty = places.tolist(), penalties.tolist()
    came_from = [0] * len(at)
    # Pairs of position and cost plus position; the smallest sum stands first.
    queue = deque([(0, 0, 0)])
    for i in range(1, len(at)):
        here = at[i]
        while here - queue[0][0] > size:
            queue.popleft()
        _, best, came_from[i] = queue[0]
        total = best + size + penalty[i]  # cost here, plus this position
        while queue and queue[-1][1] >= total:
            queue.pop()
        queue.append((here, total, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = came_from[i]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray,
               size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and their penalties."""
    after = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    places = np.union1d(np.append(after, 0), doc_ends)
    gaps = np.diff(places)
    hard = [np.arange(places[i] + size, places[i + 1], size) for i in np.flatnonzero(gaps > size)]
    places = np.union1d(places, np.concatenate([*hard, doc_ends]))
    penalties = np.full(len(places), SENTENCE_CUT)
    if hard:
        penalties[np.searchsorted(places, np.concatenate(hard))] = HARD_CUT
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


class Packer:
    """Packs a stream of documents, a bounded block at a time."""

    def __init__(self, size: int, sentence_ends: np.ndarray, first_id: int):
        self.size, self.sentence_ends, self.next_id = size, sentence_ends, first_id
        self.docs: list[tuple[object, int, int, bytes]] = []  # id, start, tokens of the document, ids
        self.tokens = 0

    def add(self, doc_id: object, ids: bytes) -> None:
        self.docs.append((doc_id, 0, len(ids) // 4, ids))
        self.tokens += len(ids) // 4

    def flush(self, last: bool) -> pd.DataFrame:
        """Pieces of all sequences; unless it is the last, the open sequence stays."""
        buffer = b"".join(d[3] for d in self.docs)
        ends = np.cumsum([len(d[3]) // 4 for d in self.docs])
        ids = np.frombuffer(buffer, "<u4")
        cuts = choose_cuts(*cut_places(ids, ends, self.sentence_ends, self.size), self.size)
        start_of_last = cuts[-2] if len(cuts) > 1 else 0
        if last:
            # The rest ends in sequences of a power of two, which need no padding.
            rest, at = cuts.pop() - start_of_last, start_of_last
            while rest:
                part = 1 << (rest.bit_length() - 1)
                at, rest = at + part, rest - part
                cuts.append(at)
        else:
            cuts.pop()
        sequence_starts = np.array([0, *cuts])
        stop = sequence_starts[-1]
        starts = np.union1d(sequence_starts[:-1], np.append(0, ends[:-1])[np.append(0, ends[:-1]) < stop])
        lengths = np.diff(np.append(starts, stop))
        doc = np.searchsorted(ends, starts, "right")
        sequence = np.searchsorted(sequence_starts, starts, "right") - 1
        doc_starts = np.append(0, ends)
        rows = pd.DataFrame({
            "doc_id": pd.array([self.docs[i][0] for i in doc], dtype=object),
            "start": starts - doc_starts[doc] + np.array([d[1] for d in self.docs])[doc],
            "length": lengths,
            "ids": [buffer[4 * a:4 * (a + n)] for a, n in zip(starts, lengths)],
            "doc_tokens": np.array([d[2] for d in self.docs])[doc],
            "sequence_id": self.next_id + sequence,
            "offset": starts - sequence_starts[sequence],
        })
        self.next_id += len(cuts)
        kept = []
        for i in range(int(np.searchsorted(ends, stop, "right")), len(self.docs)):
            doc_id, start, tokens, own = self.docs[i]
            gone = max(0, int(stop - doc_starts[i]))
            kept.append((doc_id, start + gone, tokens, own[4 * gone:]))
        self.docs, self.tokens = kept, int(ends[-1] - stop)
        return rows


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Cut documents into pieces and pack the pieces into sequences.

    Each document is its token ids followed by ``end_id``; null and empty
    texts are that id alone. Returns one row per piece: ``doc_id``, ``start``
    in the document, ``length``, ``ids`` (binary, little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Every row is packed, repeated ones too. Each input partition is packed on
    its own, without a shuffle, so sequence ids are unique but not gapless. A
    partition's rest ends in sequences of a power of two.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        ends = np.frombuffer(b"".join(map(encode, [".", "!", "?", "!!", "\n"])), "<u4")
        packer = Packer(size, ends, TaskContext.get().partitionId() << 33)
        ids = pa.null()

        def rows(last: bool) -> pa.RecordBatch:
            found = packer.flush(last)
            return pa.RecordBatch.from_arrays(
                [pa.array(found["doc_id"], ids), *(pa.array(found[c]) for c in found.columns[1:])], list(found.columns))

        for batch in batches:
            ids = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, encode(text.as_py() or "") + end)
                if packer.tokens >= BLOCK_TOKENS:
                    yield rows(last=False)
        if packer.docs:
            yield rows(last=True)

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, "
              "ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
