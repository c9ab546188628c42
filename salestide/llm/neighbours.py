"""Nearest neighbours by inner product, through a pruned directed graph.

The vectors are dealt to shards, and each shard gets a graph of its own. To
place a vector, a greedy search for it through the graph so far proposes
neighbours. Pruning then goes from the nearest proposal outwards and drops
those that lie nearer to a neighbour already kept, with some slack, so the
edges point in different directions. A query walks every shard's graph with a
beam of its best finds and the shards' answers are merged.

One more coordinate makes all indexed vectors equally long. The nearest point
then is the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestide.llm.vectors import matrix, usable
from salestide.session import checkpoint_root

NEIGHBOURS = 20
SHARD_ROWS = 8192
QUERY_ROWS = 2048
DEGREE, ROOM = 32, 48
BUILD_BEAM, SEARCH_BEAM = 64, 192
SLACK = 1.2
BATCH = 256


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points found for each query, and their squared distances.

    ``edges`` has a row of neighbours for each point; -1 stands for none.
    """
    n, norms = len(queries), (points ** 2).sum(axis=1)
    lines = np.arange(n)
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = seen[:, start] = True
    found = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    open_ = np.zeros((n, beam), bool)
    found[:, 0], open_[:, 0] = start, True
    far[:, 0] = norms[start] - 2 * queries @ points[start]
    while len(lines):
        best = np.where(open_[lines], far[lines], np.inf).argmin(axis=1)
        active = open_[lines, best]
        lines, best = lines[active], best[active]
        if not len(lines):
            break
        open_[lines, best] = False
        near = edges[found[lines, best]]
        new = ~seen[lines[:, None], near]
        seen[lines[:, None], near] = True
        distance = norms[near] - 2 * np.matmul(points[near], queries[lines][:, :, None])[:, :, 0]
        distance = np.where(new, distance, np.inf).astype(np.float32)
        all_far = np.concatenate([far[lines], distance], axis=1)
        keep = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[lines] = np.take_along_axis(all_far, keep, 1)
        found[lines] = np.take_along_axis(np.concatenate([found[lines], near], axis=1), keep, 1)
        still = np.concatenate([open_[lines], new], axis=1)
        open_[lines] = np.take_along_axis(still, keep, 1) & np.isfinite(far[lines])
    return np.where(np.isfinite(far), found, -1), far


def distinct(edges: np.ndarray) -> np.ndarray:
    """Each row's different entries, largest first, then -1."""
    edges = -np.sort(-edges, axis=1)
    edges[:, 1:][edges[:, 1:] == edges[:, :-1]] = -1
    return -np.sort(-edges, axis=1)


def prune(points: np.ndarray, at: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Choose up to ``DEGREE`` diverse neighbours for the points ``at`` from a row of proposals each."""
    proposed = distinct(proposed)
    proposed[proposed == at[:, None]] = -1
    own = points[proposed]
    far = np.where(proposed >= 0, ((own - points[at][:, None]) ** 2).sum(axis=2), np.inf)
    left, lines = far.copy(), np.arange(len(at))
    chosen = np.full((len(at), ROOM), -1)
    for k in range(DEGREE):
        pick = left.argmin(axis=1)
        some = np.isfinite(left[lines, pick])
        if not some.any():
            break
        chosen[some, k] = proposed[lines, pick][some]
        apart = ((own - own[lines, pick][:, None]) ** 2).sum(axis=2)
        left[(SLACK ** 2 * apart <= far) | ~some[:, None]] = np.inf
        left[lines, pick] = np.inf
    return chosen


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of each point, and the point where searches start."""
    n = len(points)
    rng = np.random.default_rng(3)
    edges = np.full((n, ROOM), -1)
    edges[:, :16] = distinct(rng.integers(0, n, (n, 16)))
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    for at in np.split(rng.permutation(n), range(BATCH, n, BATCH)) if n > 1 else []:
        found, _ = beam_search(points, edges, start, points[at], BUILD_BEAM)
        edges[at] = prune(points, at, np.concatenate([found, edges[at]], axis=1))
        # Edges back; a point without room for them is pruned again.
        source, target = np.repeat(at, ROOM), edges[at].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        points_to, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(points_to), min(count.max(), 4 * ROOM)), -1)
        place = np.arange(len(target)) - np.repeat(first, count)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(points_to)), count)[fits], place[fits]] = source[fits]
        merged = distinct(np.concatenate([edges[points_to], back], axis=1))
        full = merged[:, ROOM] >= 0
        edges[points_to[~full]] = merged[~full, :ROOM]
        if full.any():
            edges[points_to[full]] = prune(points, points_to[full], merged[full])
    return edges, start


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard; equal vectors become one point."""
    rows = rows.sort_values("vec_id")
    vectors, point = np.unique(matrix(rows["embedding"]), axis=0, return_inverse=True)
    norms = (vectors ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
    edges, start = build_graph(points)
    order = np.argsort(point.ravel(), kind="stable")
    return pd.DataFrame({
        "points": [points.tobytes()], "vectors": [vectors.tobytes()], "edges": [edges.astype(np.int32).tobytes()],
        "start": [start], "ids": [rows["vec_id"].to_numpy(np.int64)[order].tobytes()],
        "sizes": [np.bincount(point.ravel()).tobytes()]})


def _search(k: int, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ``k`` best of a shard for each query of a block."""
    for frame in frames:
        for r in frame.itertuples():
            sizes = np.frombuffer(r.sizes, np.int64)
            points = np.frombuffer(r.points, np.float32).reshape(len(sizes), -1)
            vectors = np.frombuffer(r.vectors, np.float64).reshape(len(sizes), -1)
            edges, ids = np.frombuffer(r.edges, np.int32).reshape(-1, ROOM), np.frombuffer(r.ids, np.int64)
            first = np.concatenate([[0], np.cumsum(sizes)])
            queries, own = np.stack(r.queries).astype(np.float64), np.asarray(r.query_ids)
            for at in range(0, len(own), BATCH):
                q = queries[at:at + BATCH]
                found, _ = beam_search(points, edges, r.start, np.column_stack([q, np.zeros(len(q))]).astype(np.float32), SEARCH_BEAM)
                out = []
                for query_id, query, near in zip(own[at:at + BATCH], q, found):
                    near = near[near >= 0]
                    # Every copy of a vector ties, so its k + 1 smallest ids are enough.
                    copies = np.minimum(sizes[near], k + 1)
                    places = np.repeat(first[near], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    near_ids, scores = ids[places], np.repeat((vectors[near] * query).sum(axis=1), copies)
                    other = near_ids != query_id
                    near_ids, scores = near_ids[other], scores[other]
                    best = np.lexsort((near_ids, -scores))[:k]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": near_ids[best], "score": scores[best]}))
                yield pd.concat(out)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both have ``vec_id`` and ``embedding``, all equally long; a query never
    finds its own id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Rows without an id or with an
    unusable vector take no part, and of repeated ids one row does. Each shard
    holds about ``SHARD_ROWS`` vectors, and each block of queries visits each.
    """
    checkpoint_root(vectors.sparkSession)
    indexed = usable(vectors.select("vec_id", "embedding")).where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = usable(queries.select("vec_id", "embedding")).where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards = max(1, round(indexed.count() / SHARD_ROWS))
    graphs = indexed.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")).applyInPandas(
        _build, "points binary, vectors binary, edges binary, start int, ids binary, sizes binary").checkpoint()
    blocks = max(1, round(asked.count() / QUERY_ROWS))
    asked = asked.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("q")).select(
        F.col("q.vec_id").alias("query_ids"), F.col("q.embedding").alias("queries"))
    # Every block of queries meets every shard, each meeting in a task of its own.
    meetings = graphs.crossJoin(asked).repartition(shards * blocks)
    found = meetings.mapInPandas(lambda frames: _search(k, frames), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth vector among all."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
