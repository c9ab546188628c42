"""Phrase mining against exact counts of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from salestide.llm import phrases


def best_by_counting_all(rows, least, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = (text or "").translate({i: i + 32 for i in range(65, 91)})
        count = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            count.update(tuple(words[i:i + m]) for m in (1, 2, 3, 4) for i in range(len(words) - m + 1))
    out = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                 for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    vocabulary = ["The", "of", "é", "ßa", "kilo", "watt", "hour", "new", "york", "zz"]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, weights=[30, 20, 3, 3, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 60))
        for _ in range(3):
            words.insert(rng.randint(0, len(words)), rng.choice(["kilo watt hour", "New York", "new\tyork city", "of the"]))
        rows.append((rng.choice(["en", "de", None, "und"]), "".join(w + rng.choice([" ", " ", "  ", ", ", "\n"]) for w in words)))
    return rows + [("en", None), ("fr", ""), (None, " .,"), rows[0], rows[0]]


@pytest.mark.parametrize("together", [phrases.SORTED_TOGETHER, 300])
def test_phrases_match_counting_all(spark, monkeypatch, together):
    # With few suffixes sorted together, frequent beginnings are spread over several parts.
    monkeypatch.setattr(phrases, "SORTED_TOGETHER", together)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=8, top=25).collect())
    assert found == best_by_counting_all(rows, 8, 25)


def test_odd_tables(spark):
    empty = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert phrases.mine_phrases(empty).count() == 0 and phrases.mine_phrases(empty.limit(0)).count() == 0


def test_quicksort_counts_every_beginning(monkeypatch):
    monkeypatch.setattr(phrases, "SMALL", 4)
    rng = np.random.default_rng(2)
    words = rng.integers(0, 4, (4, 500)).astype(np.uint64)
    words[0] += np.uint64(1)
    words[1:] *= np.logical_and.accumulate(words[1:] > 0, axis=0)
    times = rng.integers(1, 4, 500)
    want = Counter()
    for column, n in zip(words.T.tolist(), times.tolist()):
        for length in range(1, 5):
            if column[length - 1]:
                want[tuple(column[:length])] += n
    found = {tuple(words[:length, row].tolist()): n for row, length, n in phrases.frequent_phrases(words, times, 10)}
    assert found == {p: n for p, n in want.items() if n >= 10}
