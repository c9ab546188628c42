"""Periodic runs and exact shards, against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from salestide.llm import runs, sharding


def runs_by_trying_all(words):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                part = words[start:start + length]
                if not any(all(a == b for a, b in zip(part, part[q:])) for q in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def word_lists():
    rng = random.Random(5)
    lists = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 200, list("ab") * 6, list("abc") * 40 + list("abd") * 40]
    for letters in (1, 2, 3, 5):
        lists += [rng.choices("abcde"[:letters], k=rng.randint(1, 150)) for _ in range(60)]
    for _ in range(60):  # a stretch with a period of its own inside other words
        part = [str(rng.random()) for _ in range(rng.randint(1, 70))]
        lists.append(rng.choices("xyz", k=rng.randint(0, 30)) + (part * 4)[:rng.randint(1, 4 * len(part))] + ["q"])
    doubled = "a"  # no word of this kind repeats three times in a row
    while len(doubled) < 4096:
        doubled += doubled.translate(str.maketrans("ab", "ba"))
    return lists, list(doubled)


def test_runs_match_trying_every_period():
    lists, doubled = word_lists()
    found = runs.document_runs([[w.encode() for w in words] for words in lists])
    assert found == [runs_by_trying_all(words) for words in lists]
    alone = runs.document_runs([[w.encode() for w in doubled[:700]]])
    assert alone == [runs_by_trying_all(doubled[:700])]
    assert all(length == 2 * period or length < 3 * period
               for _, length, period in runs.document_runs([[w.encode() for w in doubled]])[0])


def test_documents_keep_the_first_period(spark):
    rows = [(1, "x " + "la di da " * 5 + "\n y", 7), (2, None, 7), (3, "", 7), (None, "one two", 7), (3, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    collapsed = runs.collapse_runs(docs)
    assert sorted((r["doc_id"] or 0, r["n_words"], r["text"]) for r in collapsed.collect()) == [
        (0, 2, "one two"), (1, 17, "x la di da y"), (2, 0, ""), (3, 0, ""), (3, 0, "")]
    digest = {r["doc_id"]: r for r in runs.run_digests(collapsed).collect()}
    assert tuple(digest[1])[1:6] == (1, 1, 15, 3, 5000)
    assert tuple(digest[2])[1:6] == (0, None, None, None, None) and digest[2]["runs_sha256"] is not None
    assert runs.collapse_runs(docs.limit(0)).count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_ROWS", 10)
    monkeypatch.setattr(sharding, "BLOCK_BITS", 5)
    rows = [(i if i % 9 else None, "same" if i % 3 else None, i) for i in range(1003)]
    table = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(7)
    found = sharding.shuffle_into_shards(table.withColumnRenamed("slot", "n"), shards=8).collect()
    assert sorted(((r["doc_id"] or 0), r["n"]) for r in found) == sorted(((i or 0), n) for i, _, n in rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
    assert all(slots[s] == list(range(126 if s < 3 else 125)) for s in range(8))
    assert sharding.shuffle_into_shards(table).columns == ["doc_id", "text", "shard", "slot"]
    assert sharding.shuffle_into_shards(table.limit(0)).count() == 0
    assert {(r["shard"], r["slot"]) for r in sharding.shuffle_into_shards(table.limit(2)).collect()} == {(0, 0), (1, 0)}


def test_every_place_is_equally_likely():
    # Three blocks of input, two rows of which are followed over many seeds.
    keys, rows, pieces = np.array([0, 1, 4]), np.array([4, 2, 3]), np.array([3, 3, 3])
    seen = Counter()
    for seed in range(3000):
        deal = sharding.Deal(keys, rows, pieces, seed, 10)
        counts = np.array([deal.share(0, b) for b in range(3)])
        assert (counts.sum(axis=0) == pieces).all() and (counts.sum(axis=1) == rows).all()
        to = deal(np.array([1, 4 << 10]))
        seen[tuple(to.tolist())] += 1
    # Two rows share a piece with probability 2/8 and lie in a given pair of others with 3/8 * 1/3.
    for (a, b), n in seen.items():
        assert n / 3000 == pytest.approx(1 / 12 if a == b else 1 / 8, abs=0.025)


def test_large_draws_follow_the_distribution(monkeypatch):
    rng = np.random.default_rng(3)
    for good, bad, n in ((5, 7, 4), (900, 300, 500), (1, 0, 1), (0, 4, 2)):
        drawn = np.array([sharding.large_draw(good, bad, n, rng) for _ in range(4000)])
        want = rng.hypergeometric(good, bad, n, 4000)
        assert abs(drawn.mean() - want.mean()) <= 0.1 * want.std() + 1e-9
        assert abs(drawn.std() - want.std()) <= 0.1 * want.std() + 1e-9
    monkeypatch.setattr(sharding, "DRAWN_BY_NUMPY", 10)
    counts = sharding.draw_counts(np.array([5, 0, 30, 1]), 20, rng)
    assert counts.sum() == 20 and (counts <= [5, 0, 30, 1]).all()
    assert 4e9 < sharding.large_draw(10**10, 10**10, 10**10, rng) < 6e9
