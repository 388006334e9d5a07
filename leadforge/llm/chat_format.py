"""Formatting conversations from reply trees, with built-in functions only.

Messages that answer each other form trees.  Iterative self-joins, each
doubling the distance to an ancestor, total the scores along every
root-to-leaf path; the best paths of each tree are expanded the same way and
formatted as one conversation each.  A path of n messages takes about
2 log2(n) joins of narrow rows; texts are joined once, at the end.

Template: ``<|turn|>role<|text|>text<|end|>`` per turn.  Inside roles and
texts, a control string's ``<|`` becomes ``<\\|`` (and ``<\\|`` becomes
``<\\\\|``, and so on), which :func:`unescaped` undoes exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import ensure_checkpoint_dir

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_chain(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """Turn-ordered rows as a reply tree: each row answers the one before it.

    Null turns come first; ties are ordered by role, then text, and repeated
    rows stay.  Null roles and texts become empty.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return (rows.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
            .withColumn("node", F.row_number().over(order).cast("bigint"))
            .select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
                    F.lit(0.0).alias("score")))


def best_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, rank, node, back): the nodes of each tree's best root-to-leaf paths.

    ``nodes`` has tree, node (unique in its tree), parent and score.  Paths
    are ranked by mean score, then by the smaller leaf; ``back`` counts from
    the leaf.  A node whose parent is missing is a root.  Nodes on a cycle, or
    below one, have no root and are on no path.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    key = nodes.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    known = key.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    step = (key.join(known, ["tree", "parent"], "left")
            .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "total",
                    F.lit(1).cast("bigint").alias("length")).checkpoint())
    leaves = step.select("tree", "node").join(
        step.select("tree", F.col("up").alias("node")).where("node is not null"), ["tree", "node"], "left_anti")
    most = math.ceil(math.log2(step.count() + 1)) + 1
    steps = []
    while len(steps) < most and step.where("up is not null").limit(1).count():
        steps.append(step)
        above = step.select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                            F.col("total").alias("more"), F.col("length").alias("further"))
        step = step.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("length") + F.coalesce("further", F.lit(0))).alias("length")).checkpoint()
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")
    path = (step.where("up is null").join(leaves, ["tree", "node"], "left_semi")
            .select("tree", F.col("node").alias("leaf"), (F.col("total") / F.col("length")).alias("mean"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
            .select("tree", "leaf", "rank", F.col("leaf").alias("node"), F.lit(0).cast("bigint").alias("back")))
    for i in reversed(range(len(steps))):
        path = path.checkpoint()
        further = (path.join(steps[i].where("up is not null").select("tree", "node", "up"), ["tree", "node"])
                   .select("tree", "leaf", "rank", F.col("up").alias("node"), F.col("back") + (1 << i)))
        path = path.union(further)
    return path


def conversations(nodes: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """(tree, leaf, rank, text, loss): each chosen path as one formatted conversation.

    ``nodes`` also has role and text.  ``loss`` lists the spans to learn from,
    (start, length) in characters of ``text``: the texts of ``learned_role``.
    """
    order = Window.partitionBy("tree", "leaf").orderBy(F.desc("back"))
    said = (best_paths(nodes, branches).join(nodes.select("tree", "node", "role", "text"), ["tree", "node"])
            .withColumns({"head": F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)),
                          "body": escaped(F.col("text"))})
            .withColumn("piece", F.concat("head", "body", F.lit(END)))
            .withColumn("until", F.sum(F.length("piece").cast("bigint")).over(order)))
    span = F.when(F.col("role") == learned_role, F.struct(
        (F.col("until") - F.length("body") - len(END)).alias("start"), F.length("body").cast("bigint").alias("length")))
    turns = said.groupBy("tree", "leaf", "rank").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(span)).alias("loss"))
    return turns.select("tree", "leaf", "rank", F.array_join("pieces.piece", "").alias("text"), "loss")


def turns_of(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.filter(F.split(text, r"<\|turn\|>", -1), lambda x, i: i > 0)
    body = lambda x: F.substring_index(F.substring_index(x, TEXT, -1), END, 1)
    return F.transform(parts, lambda x: F.struct(unescaped(F.substring_index(x, TEXT, 1)).alias("role"),
                                                 unescaped(body(x)).alias("text")))


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(text, s["start"] + 1, s["length"]))), "")
