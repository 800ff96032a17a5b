"""Balanced label propagation: linked documents share a shard, shards stay even.

Documents with the same link value (here: the same text) are neighbours. All
members of a link that sit in one shard behave alike, so propagation runs on
counts per (link, shard) and never on pairs of documents. Each round every
such block asks to move to the shard that holds most of its neighbours.
Quotas between shards admit a move only against a move the other way or into
free room, so no shard ever exceeds its share of the rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guichet.llm.tables import numbered, running_total, staged


def capacities(rows: int, shards: int) -> list[int]:
    """Rows that each shard takes: at most one apart."""
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def move_quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the ``wanted`` rows may move between each two shards.

    Opposite moves are exchanged one for one; what is left fills free room,
    the largest demand first.
    """
    quotas = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    left = list(room)
    for (a, b), n in sorted(wanted.items(), key=lambda item: (-item[1], item[0])):
        extra = min(n - quotas[a, b], left[b])
        quotas[a, b] += extra
        left[b] -= extra
    return quotas


def _pick(ends: Column, shards: Column, number: Column) -> Column:
    """The shard whose interval of cumulated counts holds ``number``."""
    return F.element_at(shards, F.size(F.filter(ends, lambda end: end <= number)) + 1)


def _requests(blocks: DataFrame, closed: set[int]) -> DataFrame:
    """Blocks with the shard that holds most of their neighbours, where it is not their own."""
    rank = F.struct("members", F.xxhash64("link", "shard").alias("tie"), "shard")
    is_open = ~F.col("shard").isin(*closed) if closed else F.lit(True)
    best = F.max(F.when(is_open, rank)).over(Window.partitionBy("link"))
    asked = blocks.withColumn("rank", rank).withColumn("best", best)
    return asked.select("link", "shard", "members", F.when(F.col("rank") < F.col("best"), F.col("best.shard")).alias("target"))


def _moved(asked: DataFrame, quotas: dict[tuple[int, int], int]) -> DataFrame:
    """Blocks after the requests are met as far as the quotas go."""
    table = asked.sparkSession.createDataFrame([(a, b, n) for (a, b), n in quotas.items()], "shard int, target int, quota long")
    queued = running_total(asked.where("target is not null"), ["shard", "target"], ["link"], F.col("members"), "ahead")
    granted = F.least("members", F.greatest(F.col("quota") - F.col("ahead"), F.lit(0))).alias("n")
    moves = queued.join(F.broadcast(table), ["shard", "target"]).select("link", "shard", "target", granted).where("n > 0")
    leave = moves.select("link", "shard", (-F.col("n")).alias("members"))
    enter = moves.select("link", F.col("target").alias("shard"), F.col("n").alias("members"))
    after = asked.select("link", "shard", "members").unionByName(leave).unionByName(enter)
    return after.groupBy("link", "shard").agg(F.sum("members").alias("members")).where("members > 0")


def propagate(blocks: DataFrame, capacity: list[int]) -> tuple[DataFrame, list[int]]:
    """``link, shard, members`` after the rounds, and the free rows of each shard.

    A full shard that nobody leaves is closed to further requests, so that a
    link larger than a shard goes on to gather in the next one. Rounds end
    when no request can be met. They do end: every move takes rows of a link
    to where more of them are, and closed shards stay closed.
    """
    load = {r["shard"]: r["n"] for r in blocks.groupBy("shard").agg(F.sum("members").alias("n")).collect()}
    room = [most - load.get(shard, 0) for shard, most in enumerate(capacity)]
    closed: set[int] = set()
    while True:
        asked = _requests(blocks, closed)
        wanted = asked.where("target is not null").groupBy("shard", "target").agg(F.sum("members").alias("n")).collect()
        quotas = move_quotas({(r["shard"], r["target"]): r["n"] for r in wanted}, room)
        quotas = {pair: n for pair, n in quotas.items() if n}
        if quotas:
            blocks = staged(_moved(asked, quotas), "shard-blocks")
            for (source, target), n in quotas.items():
                room[source] += n
                room[target] -= n
        shut = closed | {s for s, free in enumerate(room) if not free} - {source for source, _ in quotas}
        if not quotas and shut == closed:
            return blocks, room
        closed = shut


def balanced_shards(documents: DataFrame, link: Column, shards: int = 24) -> DataFrame:
    """Every row of ``documents`` with its ``shard`` (from 0) and ``slot`` (gapless from 0 in the shard).

    Row counts of shards differ by at most one. Rows with equal ``link``
    share a shard as far as that allows; a link larger than a shard fills
    whole shards. A null link has no neighbours. Repeated rows are rows of
    their own. An empty table gives an empty table. Input columns named
    ``shard`` or ``slot`` are replaced.
    """
    own = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    rows = staged(documents.select(*own, F.monotonically_increasing_id().alias("_row"), link.alias("_link")), "shard-rows")
    capacity = capacities(rows.count(), shards)
    small = rows.select("_row", F.col("_link").alias("link"))
    links = small.where("link is not null").groupBy("link").agg(F.count("*").alias("of")).where("of > 1")
    marked = staged(small.join(links, "link", "left"), "shard-links")
    linked, single = marked.where("of is not null"), marked.where("of is null")

    start = numbered(linked, [], ["_row"], "n").withColumn("shard", F.pmod("n", F.lit(shards)).cast("int"))
    blocks = staged(start.groupBy("link", "shard").agg(F.count("*").alias("members")), "shard-blocks")
    blocks, room = propagate(blocks, capacity)
    ends = list(accumulate(room))
    end_of = F.sum("members").over(Window.partitionBy("link").orderBy("shard"))
    intervals = blocks.withColumn("end", end_of).groupBy("link").agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("parts"))
    placed = numbered(linked, ["link"], ["_row"], "n").join(intervals, "link")
    placed = placed.select("_row", _pick(F.col("parts.end"), F.col("parts.shard"), F.col("n")).alias("shard"))
    filled = numbered(single, [], ["_row"], "n").select(
        "_row", _pick(F.lit(ends).cast("array<bigint>"), F.sequence(F.lit(0), F.lit(shards - 1)), F.col("n")).alias("shard")
    )
    assigned = numbered(placed.unionByName(filled), ["shard"], ["_row"], "slot")
    return rows.join(assigned, "_row").select(*own, F.col("shard").cast("int").alias("shard"), "slot")
