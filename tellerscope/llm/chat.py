r"""Turn reply trees into training conversations.

A message names the one it answers. Iterative self-joins double the reach of
every message's link to its ancestors, so a tree of any depth takes as many
joins as its depth has binary digits. That sums each branch from its root to its
leaf; the best branches of a tree are chosen by this score, and only those are
written out, each as one conversation:

    <|im_start|>role
    text<|im_end|>

``<|`` opens a control string, so inside texts it is written ``<\|`` (and
``<\|`` as ``<\\|``, and so on), which ``plain_text`` undoes. The loss mask
covers the text of the assistant's turns. Everything is a Spark expression.

A null role, text or score counts as empty or 0. A message whose parent is
missing is a root. Messages that answer each other in a circle have no root and
are left out. A repeated row is a message of its own only if its id is, so
number repeated messages first.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerscope.session import ensure_checkpoint_dir

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"


def safe_text(text: Column) -> Column:
    """Text without control strings; ``plain_text`` gives the original back."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def plain_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _safe_role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(F.replace(safe_text(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _plain_role(role: Column) -> Column:
    return plain_text(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """Links of every message to its ancestor 1, 2, 4 ... steps up, one table per distance.

    A link is ``(tree, node, up, steps, total)``: ``total`` sums the scores below
    ``up``. A link without ``up`` has reached past the root; its message is not
    in the tables of longer distances.
    """
    known = messages.select(F.col("tree").alias("_t"), F.col("node").alias("_n"))
    links = messages.join(known, F.col("tree").eqNullSafe(F.col("_t")) & (F.col("parent") == F.col("_n")), "left").select(
        "tree", "node", F.col("_n").alias("up"), F.lit(1).cast("long").alias("steps"), F.coalesce("score", F.lit(0)).cast("double").alias("total")
    ).checkpoint()
    levels, count = [links], links.count()
    for _ in range(math.ceil(math.log2(count + 1)) + 1):
        climbing = levels[-1].where("up is not null")
        if climbing.isEmpty():
            break
        above = reduce(DataFrame.union, [*_arrived(levels), climbing]).select(*[F.col(x).alias(f"_{x}") for x in links.columns])
        levels.append(climbing.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("up") == F.col("_node"))).select(
            "tree", "node", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"), (F.col("total") + F.col("_total")).alias("total"),
        ).checkpoint())
    return levels


def _arrived(levels: list[DataFrame]) -> list[DataFrame]:
    """Each message's whole way to its root, by the distance at which it was found."""
    return [links.where("up is null") for links in levels]


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, branch, score, node, place)``: messages of the best ``branches`` branches of every tree.

    ``branch`` ranks from 1 (ties: the lower leaf id), ``place`` counts from 0 at the root.
    From each chosen leaf the longest jumps come first, so every message of a path is met once.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    levels = _ancestors(messages)
    ways = reduce(DataFrame.union, _arrived(levels))
    inner = messages.where("parent is not null").select(F.col("tree").alias("_t"), F.col("parent").alias("_p")).distinct()
    leaves = ways.join(inner, F.col("tree").eqNullSafe(F.col("_t")) & (F.col("node") == F.col("_p")), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    best = leaves.withColumn("branch", rank).where(F.col("branch") <= branches)
    path = best.select("tree", "branch", F.col("total").alias("score"), "node", (F.col("steps") - 1).alias("place")).checkpoint()
    for k in reversed(range(len(levels))):
        up = levels[k].where("up is not null").select(F.col("tree").alias("_t"), F.col("node").alias("_n"), "up")
        met = path.where(F.col("place") >= 1 << k).join(up, F.col("tree").eqNullSafe(F.col("_t")) & (F.col("node") == F.col("_n")))
        path = path.union(met.select("tree", "branch", "score", F.col("up").alias("node"), (F.col("place") - (1 << k)).alias("place")).checkpoint())
    return path


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best branches of reply trees, one row per conversation.

    ``messages`` has ``tree``, ``node``, ``parent``, ``score``, ``role`` and
    ``text``. Returns ``(tree, branch, score, formatted, loss)``; ``loss`` lists
    the start (from 0) and length of the spans to learn from, in characters.
    """
    path = chosen_paths(messages, branches).withColumnsRenamed({"tree": "_t", "node": "_n"})
    own = messages.select("tree", "node", "role", "text")
    turns = path.join(own, F.col("tree").eqNullSafe(F.col("_t")) & (F.col("node") == F.col("_n"))).select(
        "tree", "branch", "score", "place", (F.col("role") == LOSS_ROLE).alias("learned"),
        F.concat(F.lit(OPEN), _safe_role(F.col("role")), F.lit("\n")).alias("head"), safe_text(F.col("text")).alias("body"),
    )
    size = F.length("head") + F.length("body") + len(CLOSE)
    before = Window.partitionBy("tree", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head"))
    parts = placed.groupBy("tree", "branch").agg(
        F.first("score").alias("score"),
        F.array_sort(F.collect_list(F.struct("place", "learned", "start", F.length("body").alias("length"), F.concat("head", "body", F.lit(CLOSE)).alias("turn")))).alias("turns"),
    )
    loss = F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: F.struct(x["start"].alias("start"), x["length"].cast("long").alias("length")))
    return parts.select("tree", "branch", "score", F.array_join(F.col("turns.turn"), "").alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda x: x != "")
    return F.transform(turns, lambda x: F.struct(
        _plain_role(F.substring(F.substring_index(x, "\n", 1), len(OPEN) + 1, 1 << 30)).alias("role"),
        plain_text(F.substr(x, F.instr(x, "\n") + 1)).alias("text"),
    ))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was."""
    return F.array_join(F.transform(loss, lambda x: plain_text(F.substr(formatted, x["start"].cast("int") + 1, x["length"].cast("int")))), "")
