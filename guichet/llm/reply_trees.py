"""Turn reply trees into training conversations.

A tree is a table of messages that name the message they answer. Paths from
the root to each leaf are followed by self-joins that double their reach
each time, so a thread of a million replies takes twenty joins. The best
paths of each tree are formatted, with a mask over the text to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.llm.tables import staged

HEADER, NAME_END, TURN_END = "### ", ": ", " </turn>\n"
LEARNED_ROLE = "assistant"
# A backslash inside keeps these from appearing in a message.
_CONTROLS = (HEADER, NAME_END, "</turn>")


def _escaped(text: Column) -> Column:
    """``text`` without control strings: backslashes doubled, and one put inside each control string."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in _CONTROLS:
        out = F.replace(out, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return out


def _plain(text: Column) -> Column:
    """The text that ``_escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, branch, place, id`` for every message on the ``branches`` best paths of each tree.

    ``messages`` has ``tree, id, parent, score``; ids are unique and not
    null. A message without a parent, or whose parent is missing, starts a
    path. Branches rank by the sum of their scores (null counts 0), then by
    leaf id. Messages that answer each other in a circle have no root and
    are on no path.
    """
    nodes = messages.select("id", "parent", "tree", F.coalesce("score", F.lit(0)).cast("double").alias("score"))
    known = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("found"))
    up = F.when(F.col("found"), F.col("parent")).alias("up")
    state = staged(nodes.join(known, "parent", "left").select("id", up, F.col("score").alias("total")), "reply-jumps")
    jumps, most = [], nodes.count()
    while (1 << len(jumps)) <= 2 * most:
        # Messages whose path has reached its root are only looked up, not followed further.
        climbing = state.where("up is not null")
        if climbing.isEmpty():
            break
        jumps.append(climbing.select("id", "up"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("total").alias("more"))
        doubled = climbing.join(above, "up").select("id", F.col("further").alias("up"), (F.col("total") + F.col("more")).alias("total"))
        state = staged(doubled.unionByName(state.where("up is null")), "reply-jumps")
    answered = nodes.select(F.col("parent").alias("id")).distinct()
    leaves = state.where("up is null").join(answered, "id", "left_anti").join(nodes.select("id", "tree"), "id")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "id"))
    best = leaves.withColumn("branch", rank).where(F.col("branch") <= branches)
    path = staged(best.select("tree", F.col("id").alias("leaf"), "branch", "id", F.lit(0).cast("long").alias("place")), "reply-paths")
    for level in range(len(jumps) - 1, -1, -1):
        higher = path.join(jumps[level], "id")
        higher = higher.select("tree", "leaf", "branch", F.col("up").alias("id"), (F.col("place") - (1 << level)).alias("place"))
        path = staged(path.unionByName(higher), "reply-paths")
    return path


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, branch, formatted, learned``: one training conversation per chosen path.

    ``messages`` also has ``role, text``. ``learned`` lists the character
    ranges (start, end exclusive) of the assistant's texts in ``formatted``.
    A null text or role is an empty one. ``read_back`` returns the turns.
    """
    said = messages.select(
        "id", F.coalesce("role", F.lit("")).alias("role"), _escaped(F.coalesce("role", F.lit(""))).alias("name"), _escaped(F.coalesce("text", F.lit(""))).alias("body")
    )
    head, turn = F.concat(F.lit(HEADER), "name", F.lit(NAME_END)), F.concat(F.lit(HEADER), "name", F.lit(NAME_END), "body", F.lit(TURN_END))
    turns = chosen_paths(messages, branches).join(said, "id").select(
        "tree", "branch", F.struct("place", (F.col("role") == LEARNED_ROLE).alias("learn"), F.length(head).alias("head"), F.length("body").alias("body"), turn.alias("turn")).alias("t")
    )
    whole = turns.groupBy("tree", "branch").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(acc: Column, t: Column) -> Column:
        first = acc["at"] + t["head"]
        span = F.array(F.struct(first.alias("start"), (first + t["body"]).alias("end")))
        return F.struct((acc["at"] + F.length(t["turn"])).alias("at"), F.when(t["learn"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return whole.select(
        "tree", "branch", F.array_join("turns.turn", "").alias("formatted"), F.aggregate("turns", start, add, lambda acc: acc["spans"]).alias("learned")
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``, unescaped."""
    parts = F.filter(F.split(formatted, r" </turn>\n"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        _plain(F.substring_index(F.substr(part, F.lit(len(HEADER) + 1)), NAME_END, 1)).alias("role"),
        _plain(F.substr(part, F.instr(part, NAME_END) + len(NAME_END))).alias("text"),
    ))


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text under the mask, unescaped, with nothing between the ranges."""
    return F.array_join(F.transform(learned, lambda s: _plain(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
