"""Balanced shards: even counts, gapless slots, linked rows together."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from guichet.llm.sharding import balanced_shards, capacities, move_quotas


def _sharded(spark, links, shards=4, **more):
    rows = spark.createDataFrame([(i, link) for i, link in enumerate(links)], "id long, link string")
    return [r.asDict() for r in balanced_shards(rows, F.col("link"), shards, **more).collect()]


def _check_even(rows, shards):
    counts = Counter(r["shard"] for r in rows)
    sizes = [counts[s] for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    for shard in counts:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(counts[shard]))


def test_small_links_end_up_whole(spark):
    rows = _sharded(spark, [f"pair{i // 2}" for i in range(40)] + [None] * 41)
    _check_even(rows, 4)
    where = defaultdict(set)
    for r in rows:
        if r["link"]:
            where[r["link"]].add(r["shard"])
    assert all(len(shards) == 1 for shards in where.values())


def test_link_larger_than_a_shard_fills_few_shards(spark):
    rows = _sharded(spark, ["hot"] * 50 + [f"single{i}" for i in range(50)])
    _check_even(rows, 4)
    assert len({r["shard"] for r in rows if r["link"] == "hot"}) <= 3


def test_link_that_fills_many_shards_leaves_the_others(spark):
    rows = _sharded(spark, ["hot"] * 80 + [f"single{i}" for i in range(160)], 24)
    _check_even(rows, 24)
    assert len({r["shard"] for r in rows if r["link"] == "hot"}) == 8


def test_only_linked_rows(spark):
    rows = _sharded(spark, [f"group{i % 6}" for i in range(30)])
    _check_even(rows, 4)
    cut = sum(len({r["shard"] for r in rows if r["link"] == f"group{g}"}) - 1 for g in range(6))
    assert cut <= 10  # dealt out evenly, six groups of five would touch 18 further shards


def test_empty_one_row_and_clashing_columns(spark):
    assert _sharded(spark, []) == []
    rows = spark.createDataFrame([(7, "x", "y")], "id long, shard string, Slot string")
    result = balanced_shards(rows, F.lit(None).cast("string"), 3)
    assert result.columns == ["id", "shard", "slot"]
    assert [tuple(r) for r in result.collect()] == [(7, 0, 0)]


def test_quotas_exchange_and_fill_room():
    assert capacities(10, 4) == [3, 3, 2, 2]
    assert move_quotas({(0, 1): 5, (1, 0): 2}, [0, 1]) == {(0, 1): 3, (1, 0): 2}
    assert move_quotas({(0, 1): 5}, [9, 0]) == {(0, 1): 0}
