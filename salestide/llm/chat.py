"""Turn reply trees into training conversations.

A message names its parent; a conversation is the path from a root to a leaf.
Repeated self-joins, each doubling the distance covered, enumerate the paths.
Branches are ranked by the scores of their messages, and each chosen path is
written as one text with its turns marked and the assistant's words listed
for the loss.

In the text, a turn is ``### role: text</turn>`` and a newline. A backslash
stands before every backslash and ``#``, before a slash that follows ``<``,
and in a role before ``:``. So nobody can write a marker, and dropping those
backslashes gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salestide.session import checkpoint_root

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash into everything that could be read as a marker."""
    return F.regexp_replace(text, r"([\\#]|(?<=<)/)", r"\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chain_turns(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations, where each turn answers the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns that
    share a number, or have none, follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).alias("node_id"), "role", "text",
    ).withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1)).withColumn("score", F.lit(0.0))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """Every message of every path: ``tree_id``, ``leaf_id``, ``node_id``, ``distance``, ``score``.

    ``distance`` counts the replies from the message down to the leaf. First,
    joining the links with themselves gives each message its ancestor 1, 2, 4,
    ... replies up. Then each path starts at its leaf and takes those jumps,
    the longest first, which reaches each ancestor exactly once. The number of
    joins grows with the logarithm of the longest path.

    Messages that answer each other in a loop have no first one, so each of
    them counts as a root.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    nodes = nodes.checkpoint()
    same_tree = F.col("tree_id").eqNullSafe(F.col("_tree"))
    links = nodes.where(F.col("parent_id").isNotNull()).select("tree_id", "node_id", F.col("parent_id").alias("up"))
    jumps, longest = [], nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while not links.isEmpty():
        if 1 << len(jumps) > longest:
            # So many replies up there are only messages of loops.
            loops = links.select("tree_id", F.col("up").alias("node_id"), F.lit(True).alias("looped")).distinct()
            cut = nodes.withColumn("tree_id", F.struct("tree_id")).join(
                loops.withColumn("tree_id", F.struct("tree_id")), ["tree_id", "node_id"], "left")
            return root_to_leaf_paths(cut.select(
                "tree_id.tree_id", "node_id", F.when(F.col("looped").isNull(), F.col("parent_id")).alias("parent_id"), "score"))
        jumps.append(links)
        further = links.select(F.col("tree_id").alias("_tree"), F.col("node_id").alias("_from"), F.col("up").alias("_up"))
        links = links.join(further, same_tree & (F.col("up") == F.col("_from"))).select(
            "tree_id", "node_id", F.col("_up").alias("up")).checkpoint()

    parents = nodes.select(F.col("tree_id").alias("_tree"), F.col("parent_id").alias("_parent")).distinct()
    paths = nodes.join(parents, same_tree & (F.col("node_id") == F.col("_parent")), "left_anti").select(
        "tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("distance"))
    for k in range(len(jumps) - 1, -1, -1):
        jump = jumps[k].select(F.col("tree_id").alias("_tree"), F.col("node_id").alias("_from"), F.col("up").alias("_up"))
        paths = paths.union(paths.join(jump, same_tree & (F.col("node_id") == F.col("_from"))).select(
            "tree_id", "leaf_id", F.col("_up").alias("node_id"), F.col("distance") + (1 << k))).checkpoint()
    scores = nodes.select(F.col("tree_id").alias("_tree"), F.col("node_id").alias("_from"), "score")
    return paths.join(scores, same_tree & (F.col("node_id") == F.col("_from"))).drop("_tree", "_from")


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The best ``per_tree`` paths of each reply tree, each as one conversation.

    ``messages`` has ``tree_id``, ``node_id`` (unique in its tree),
    ``parent_id`` (null: a root), ``role``, ``text`` and ``score``. A path is
    worth the mean score of its messages, null scores being 0; ties go to the
    smaller leaf. Null roles and texts are empty; messages without a
    ``tree_id`` form one tree. Returns ``tree_id``, ``leaf_id``, ``formatted``
    and ``loss_spans``: start (from 0) and length, in code points, of each
    assistant message in ``formatted``. Of several rows of one message the
    smallest counts, by parent, role, text and score.
    """
    told = F.struct("parent_id", "role", "text", "score")
    messages = messages.groupBy("tree_id", "node_id").agg(F.min(told).alias("told")).select("tree_id", "node_id", "told.*")
    steps = root_to_leaf_paths(messages)
    ranked = steps.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("_worth")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("_worth"), "leaf_id")))
    chosen = ranked.where(F.col("_rank") <= per_tree).select(
        F.col("tree_id").alias("_tree"), F.col("leaf_id").alias("_leaf"))
    steps = steps.join(chosen, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("leaf_id") == F.col("_leaf")),
                       "left_semi")
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), ":", r"\\:")
    texts = messages.select(
        F.col("tree_id").alias("_tree"), F.col("node_id").alias("_node"),
        F.concat(F.lit(OPEN), role, F.lit(": ")).alias("_head"), escape(F.coalesce("text", F.lit(""))).alias("_body"),
        F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("_learned"))
    turns = steps.join(texts, F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("node_id") == F.col("_node")))
    path = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("distance"))
    end = F.sum(F.length("_head") + F.length("_body") + len(CLOSE)).over(path)
    turns = turns.withColumn("_start", end - len(CLOSE) - F.length("_body"))
    turn = F.struct(-F.col("distance"), F.concat("_head", "_body", F.lit(CLOSE)).alias("text"),
                    "_learned", F.col("_start").alias("start"), F.length("_body").cast("long").alias("length"))
    return turns.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns")).select(
        "tree_id", "leaf_id", F.array_join("_turns.text", "").alias("formatted"),
        F.transform(F.filter("_turns", lambda t: t["_learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.slice(F.split(formatted, CLOSE), 1, F.size(F.split(formatted, CLOSE)) - 1)
    head = r"(?s)^### ((?:[^\\:]++|\\.)*+): .*$"

    def parts(turn: Column) -> Column:
        role = F.regexp_extract(turn, head, 1)
        text = F.substring(turn, F.length(role) + len(OPEN) + 3, F.length(turn))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parts)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, to compare with their source.

    The turns and the text under the loss spans are read from the formatted
    text alone.
    """
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    turns = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("_turns", read_back(F.col("formatted"))).withColumn("_learned", learned).select(
        F.col("tree_id").alias("conv_id"), F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
