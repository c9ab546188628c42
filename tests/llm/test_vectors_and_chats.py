"""Vector and chat operators on small made-up rows."""

from __future__ import annotations

import numpy as np

from salestide.llm import chat, neighbours, vector_duplicates


def vectors(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(120, 16))
    points[60:80] = points[:20] + rng.normal(scale=0.05, size=(20, 16))
    points[80:90] = points[5]
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, points[5].tolist(), None)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_nearest_match_brute_force(spark):
    points, table = vectors(spark)
    found = neighbours.nearest(table.where("label IS NOT NULL"), table.where("vec_id < 10"), k=12).toPandas()
    for query, rows in found.groupby("query_id"):
        scores = points @ points[query]
        want = [i for i in np.lexsort((np.arange(len(points)), -scores.round(9))) if i != query][:12]
        assert rows.sort_values("rank")["vec_id"].tolist() == want
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_links_match_brute_force(spark):
    points, table = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = (unit @ unit.T >= vector_duplicates.SIMILARITY) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    found = {r["vec_id"]: r for r in vector_duplicates.link_vectors(table).collect()}
    assert [found[i]["n_links"] for i in range(120)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[i]["kept"] and found[i]["n_links"] == 0 for i in range(500, 504))


def test_best_branch_is_formatted_and_read_back(spark):
    # A made-up tree: two answers, the second of which scores higher and goes on.
    rows = [(1, 1, None, "user", "hi ### \\ </turn>\n", 0.0), (1, 2, 1, "assistant", "no", 0.1),
            (1, 3, 1, "assistant", "yes: #1", 0.9), (1, 4, 3, "user", None, None), (None, 1, None, None, "alone", 1.0)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    found = chat.format_conversations(messages)
    turns = {r["tree_id"]: [tuple(t) for t in r["turns"]] for r in
             found.select("tree_id", chat.read_back(found["formatted"]).alias("turns")).collect()}
    assert turns == {1: [("user", rows[0][4]), ("assistant", "yes: #1"), ("user", "")], None: [("", "alone")]}
    learned = {r["conv_id"]: r["loss_chars"] for r in chat.conversation_digests(found).collect()}
    assert learned == {1: 7, None: 0}
    assert chat.format_conversations(messages, per_tree=5).count() == 3
    assert sorted(map(str, chat.format_conversations(messages.union(messages)).collect())) == sorted(map(str, found.collect()))


def test_messages_in_a_loop_are_roots(spark):
    # Made up: 1 and 2 answer each other, 3 answers 2, and 4 answers itself.
    rows = [(tree, node, parent, "user", f"m{node}", 0.0) for tree in (7, None)
            for node, parent in ((1, 2), (2, 1), (3, 2), (4, 4), (5, None))]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    steps = chat.root_to_leaf_paths(messages).where("tree_id = 7").collect()
    assert sorted((r["leaf_id"], r["distance"], r["node_id"]) for r in steps) == [
        (1, 0, 1), (3, 0, 3), (3, 1, 2), (4, 0, 4), (5, 0, 5)]
