"""Score the quality of texts with a factorisation machine.

The features are hashed words, structure statistics and the length. The model
gives each feature a weight and a short vector, and every pair of features the
product of their vectors; the sum over all pairs equals half of the squared
sum less the sum of squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salestide.llm.text import Block, blocks

WORD_BUCKETS = 1 << 13
FACTORS = 6
# Training uses at most this many labelled documents, chosen by a hash of the id.
TRAINING_DOCS = 12_000
STEPS, BATCH, STEP, DECAY = 1200, 128, 0.01, 1e-4
# A document is kept when its score reaches this.
ACCEPT = 0.3
N_STATISTICS = 8


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id as text falls into a fold; a null id falls into none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def per_document(block: Block, marks: np.ndarray) -> np.ndarray:
    """How many bytes of each document ``marks`` (one flag per byte) selects."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[block.offsets])


def features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, feature and value of every feature that is not 0.

    Words count by their share of the text, with length 1 in total. The
    statistics lie between 0 and 1; short texts are drawn to 0, so that their
    few capitals and marks say little.
    """
    doc, word = block.words()
    n = len(block)
    data, size = block.data, np.diff(block.offsets)
    words = np.bincount(doc, minlength=n)
    repeated = np.zeros(n)
    if len(word) > 1:
        again = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
        repeated = np.bincount(doc[1:][again], minlength=n)
    bucket = doc * WORD_BUCKETS + (word % np.uint64(WORD_BUCKETS)).astype(np.int64)
    bucket, count = np.unique(bucket, return_counts=True)
    doc = bucket // WORD_BUCKETS
    share = count / np.sqrt(np.bincount(doc, count.astype(float) ** 2, n))[doc]
    capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    letter = capital | ((data >= 97) & (data <= 122)) | (data >= 128)
    sign = ~(letter | digit) & (data > 32)
    bigger = size + 60
    statistics = np.stack([
        np.ones(n),
        np.minimum(1, 4 * per_document(block, capital) / bigger),
        np.minimum(1, 4 * per_document(block, sign) / bigger),
        np.minimum(1, 4 * per_document(block, digit) / bigger),
        np.minimum(1, 2 * repeated / (words + 10)),
        np.bincount(doc, minlength=n) / np.maximum(words, 1) * np.minimum(1, words / 50),
        np.minimum(1, size / np.maximum(words, 1) / 20),
        np.minimum(1, np.log10(size + 1) / 6),
    ], axis=1)
    return (np.concatenate([doc, np.repeat(np.arange(n), N_STATISTICS)]),
            np.concatenate([bucket % WORD_BUCKETS, np.tile(WORD_BUCKETS + np.arange(N_STATISTICS), n)]),
            np.concatenate([share, statistics.ravel()]).astype(np.float32))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """Weights (first column) and vectors of all features, by Adam on the log loss."""
    rng = np.random.default_rng(5)
    model = np.zeros((WORD_BUCKETS + N_STATISTICS, 1 + FACTORS), np.float32)
    model[:, 1:] = rng.normal(0, 0.05, (len(model), FACTORS))
    mean, spread, step = np.zeros_like(model), np.zeros_like(model), 0
    while step < STEPS:
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            x = np.zeros((len(batch), len(model)), np.float32)
            for row, i in enumerate(batch):
                x[row, examples[i][0]] = examples[i][1]
            weight, vector = model[:, 0], model[:, 1:]
            sums = x @ vector
            raw = x @ weight + ((sums ** 2).sum(1) - (x ** 2) @ (vector ** 2).sum(1)) / 2
            error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)).astype(np.float32)
            slope = np.empty_like(model)
            slope[:, 0] = error @ x
            slope[:, 1:] = x.T @ (error[:, None] * sums) - (error @ x ** 2)[:, None] * vector
            step += 1
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope ** 2 - spread)
            model -= STEP * (mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8) + DECAY * model)
    return model


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Fit the model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). Rows without either
    are left out; of repeated ids the best label counts. The sample is bounded,
    so its ids are sent to all workers and its features fit one task. Without
    any labels every text scores 0.5.
    """
    sample = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "_label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                doc, feature, value = features(block)
                order = np.argsort(doc, kind="stable")
                cuts = np.cumsum(np.bincount(doc, minlength=len(block)))[:-1]
                ids, y = (batch.column(c).slice(block.first, len(block)) for c in ("doc_id", "_label"))
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.string()), y.cast(pa.float64()),
                     pa.array([f.astype("<i4").tobytes() for f in np.split(feature[order], cuts)], pa.binary()),
                     pa.array([v.tobytes() for v in np.split(value[order], cuts)], pa.binary())],
                    ["id", "label", "features", "values"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "label", "features"])  # the same order on every run
        examples = [(np.frombuffer(f, "<i4"), np.frombuffer(v, np.float32))
                    for f, v in zip(rows["features"], rows["values"])]
        return pd.DataFrame({"model": [fit(examples, rows["label"].to_numpy(np.float32)).tobytes()]})

    described = known.mapInArrow(describe, "id string, label double, features binary, values binary")
    found = described.groupBy().applyInPandas(learn, "model binary").collect()
    shape = (WORD_BUCKETS + N_STATISTICS, 1 + FACTORS)
    return np.frombuffer(found[0]["model"], np.float32).reshape(shape) if found else np.zeros(shape, np.float32)


def score(docs: DataFrame, model: np.ndarray, column: str = "score") -> DataFrame:
    """The documents with their score, 0 to 1; a null text scores like an empty one.

    An input column named like ``column`` is replaced; all others stay.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, vector = shared.value[:, 0], shared.value[:, 1:]
        squares = (vector ** 2).sum(1)
        for batch in batches:
            scores = [np.zeros(0)]
            for block in blocks(batch.column("text")):
                doc, feature, value = features(block)
                n = len(block)
                sums = [np.bincount(doc, value * v[feature], n) for v in vector.T]
                linear = np.bincount(doc, value * weight[feature] - value ** 2 * squares[feature] / 2, n)
                raw = linear + np.sum(np.square(sums), axis=0) / 2
                scores.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))],
                                             [*batch.schema.names, column])

    return docs.mapInArrow(apply, StructType([*docs.schema, StructField(column, DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    return score(docs, train(docs, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
