"""A manifest of a dataset as a tree of SHA-256 digests, and proofs that a row belongs to it.

Every row is a leaf. Within a group, the leaves stand in order, and every
``fanout`` consecutive nodes are hashed into one until a single node is left:
the group's subroot. The subroots, in the order of their groups, are hashed
into the root in the same way.

The manifest stores, for the digest of each inner node, the digests of its
children. A proof starts at the root and descends by the digits of the leaf's
rank: at each node it takes the child that the digit names and keeps the others.
Anyone who holds the root can recompute it from a row and its proof.

The records of neighbouring nodes over several levels are stored together as a
page under the digest of its top node. Requests for leaves of one page descend
together, so no task meets more than a page of them, whatever a group holds.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces
from guichet.llm.tables import ranked, small_side, staged

# A page holds the nodes above at most this many nodes (or above one run, if the fanout is larger).
PAGE_NODES = 1024

_RECORDS = T.ArrayType(T.StructType([T.StructField("digest", T.StringType()), T.StructField("children", T.ArrayType(T.StringType()))]))
_PAGE = T.StructType(
    [T.StructField("tree", T.StringType()), T.StructField("rank", T.LongType()), T.StructField("size", T.LongType())]
    + [T.StructField("digest", T.StringType()), T.StructField("records", _RECORDS)]
)
# A proof: for each level from the leaf up, the node's place among its siblings and their digests.
PATH = T.ArrayType(T.StructType([T.StructField("place", T.IntegerType()), T.StructField("siblings", T.ArrayType(T.StringType()))]))


@dataclass(frozen=True)
class Forest:
    """The trees of all groups: their pages by level of pages, and one root for each group."""

    fanout: int
    levels: list[DataFrame]
    roots: DataFrame


def digest(*parts: str) -> str:
    """Lower-case hexadecimal SHA-256 of the concatenated texts."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: UTF-8 length, ``:`` and text of each, ``-`` for null."""
    texts = (value.cast("string") for value in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def page_levels(fanout: int) -> int:
    """Levels of nodes in a full page."""
    levels = 1
    while fanout ** (levels + 1) <= PAGE_NODES:
        levels += 1
    return levels


def page_records(nodes: list[str], fanout: int, levels: int | None) -> tuple[str, list[dict]]:
    """The top digest over ``nodes`` and the records below it.

    Without ``levels``, nodes are hashed until one is left.
    """
    records, done = [], 0
    while len(nodes) > 1 if levels is None else done < levels:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        nodes = [digest(*run) for run in runs]
        records += [{"digest": node, "children": run} for node, run in zip(nodes, runs)]
        done += 1
    return nodes[0], records


def grown(nodes: DataFrame, fanout: int) -> Forest:
    """The trees over ``tree, rank, size, digest``: gapless ranks from 0, and the tree's number of nodes."""
    step = page_levels(fanout)
    width = fanout**step

    def pages(columns: dict[str, list]) -> dict[str, list]:
        whole = [page_records([n["digest"] for n in found], fanout, step if size > width else None) for found, size in zip(columns["nodes"], columns["size"])]
        return {
            "tree": columns["tree"],
            "rank": columns["page"],
            "size": [-(-size // width) for size in columns["size"]],
            "digest": [top for top, _ in whole],
            "records": [records for _, records in whole],
        }

    levels, roots = [], None
    while True:
        page = F.floor(F.col("rank") / width).alias("page")
        found = nodes.groupBy("tree", page, "size").agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
        nodes = staged(map_pieces(found, pages, _PAGE), "manifest-pages")
        levels.append(nodes)
        done = nodes.where("size = 1").select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        nodes = nodes.where("size > 1").select("tree", "rank", "size", "digest")
        if nodes.isEmpty():
            return Forest(fanout, levels, roots)


def descended(forest: Forest, requests: DataFrame) -> DataFrame:
    """``tree, rank, digest, path`` for every distinct requested leaf ``tree, rank``.

    Starts at the roots and goes down one page at a time. ``path`` has the
    form of ``PATH``. Requests beyond a tree's last leaf give nothing.
    """
    fanout, step = forest.fanout, page_levels(forest.fanout)
    width = fanout**step
    wanted = [requests.select("tree", "rank").distinct()]
    for _ in forest.levels[1:]:
        wanted.append(wanted[-1].select("tree", F.floor(F.col("rank") / width).alias("rank")).distinct())
    schema = T.StructType([T.StructField("tree", T.StringType()), T.StructField("rank", T.LongType()), T.StructField("digest", T.StringType()), T.StructField("path", PATH)])

    def walk(columns: dict[str, list]) -> dict[str, list]:
        out = {name: [] for name in ("tree", "rank", "digest", "path")}
        for tree, top, above, records, ranks in zip(*(columns[name] for name in ("tree", "digest", "path", "records", "ranks"))):
            children = {record["digest"]: record["children"] for record in records}
            levels = _height(top, children)
            for rank in ranks:
                node, segment = top, []
                for level in reversed(range(levels)):
                    place, run = rank // fanout**level % fanout, children[node]
                    if place >= len(run):
                        break
                    segment.append({"place": place, "siblings": run[:place] + run[place + 1 :]})
                    node = run[place]
                else:
                    out["tree"].append(tree)
                    out["rank"].append(rank)
                    out["digest"].append(node)
                    out["path"].append(segment[::-1] + above)
        return out

    # A tree's root is the top of its only page on the level where it ends.
    reached = None
    for level, ranks in zip(reversed(forest.levels), reversed(wanted)):
        start = level.where("size = 1").select("tree", "rank", "digest", F.array().cast(PATH).alias("path"))
        reached = start if reached is None else reached.unionByName(start)
        asked = ranks.groupBy("tree", F.floor(F.col("rank") / width).alias("page")).agg(F.collect_list("rank").alias("ranks"))
        pages = level.select("digest", "records").dropDuplicates(["digest"])
        here = asked.join(reached.withColumnRenamed("rank", "page"), ["tree", "page"]).join(pages, "digest")
        reached = staged(map_pieces(here, walk, schema), "manifest-paths")
    return reached


def _height(top: str, children: dict[str, list[str]]) -> int:
    levels = 0
    while top in children:
        top, levels = children[top][0], levels + 1
    return levels


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof give."""
    joined = lambda siblings, start, count: F.array_join(F.slice(siblings, start, count), "")
    up = lambda node, level: F.sha2(
        F.concat(joined(level["siblings"], F.lit(1), level["place"]), node, joined(level["siblings"], level["place"] + 1, F.size(level["siblings"]))), 256
    )
    return F.aggregate(path, leaf, up)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up, each run from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda level: level["siblings"])), ""), 256)


def proven(documents: DataFrame, leaf: Column, group: Column, presented: Column | None = None, id_col: str = "doc_id", fanout: int = 2) -> DataFrame:
    """``id_col, leaf, subroot, root, path, folded_root`` for every document.

    ``leaf`` is a digest such as ``leaf_digest`` gives. Leaves stand by id
    within ``group``, and groups by their text, null first. Null ids come
    first, and rows of one id stand by their leaves, so that repeated rows
    are leaves of their own and the root doesn't depend on the files.
    ``folded_root`` is recomputed from ``presented`` (default: the leaf),
    what someone holds now in place of the document: it equals ``root``
    only if that is the same. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    rows = documents.select(F.col(id_col).alias("_id"), tree.alias("tree"), leaf.alias("leaf"), (leaf if presented is None else presented).alias("presented"))
    leaves = ranked(staged(rows, "manifest-leaves"), ["tree"], ["_id", "leaf"], "rank", "size")
    groups = grown(leaves.select("tree", "rank", "size", F.col("leaf").alias("digest")), fanout)
    subroots = staged(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "manifest-subroots")
    subroots = ranked(subroots, ["tree"], ["group"], "rank", "size")
    top = grown(subroots.select("tree", "rank", "size", "digest"), fanout)

    above = descended(top, subroots).select("rank", F.col("path").alias("above"))
    above = subroots.join(above, "rank").crossJoin(F.broadcast(top.roots.select(F.col("digest").alias("root"))))
    above = small_side(staged(above.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "above"), "manifest-groups"))
    below = descended(groups, leaves).select("tree", "rank", "path")
    found = leaves.join(below, ["tree", "rank"]).join(above, "tree").withColumn("path", F.concat("path", "above"))
    return found.select(F.col("_id").alias(id_col), "leaf", "subroot", "root", "path", folded(F.col("presented"), F.col("path")).alias("folded_root"))
