"""SimHash fingerprints and their groups, against all pairs."""

import random

import xxhash

from guichet.llm.simhash import close_pairs, components, fingerprint


def _fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and find(a) != find(b):
                parent[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(30)} | {0, (1 << 64) - 1}
    for value in list(values):
        for _ in range(6):
            for _ in range(rng.randrange(1, 4)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    differing = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    for distance in (0, 1, 2, 3):
        expected = {(a, b) for a in signed for b in signed if a < b and differing(a, b) <= distance}
        found = [tuple(r) for r in close_pairs(prints, distance).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [tuple(sorted(rng.sample(range(200, 260), 2))) for _ in range(40)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    pairs = set(edges)
    assert found == _roots(sorted({n for e in edges for n in e}), lambda a, b: (a, b) in pairs)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
