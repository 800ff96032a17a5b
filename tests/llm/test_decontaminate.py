"""Benchmark passages in documents, against a search word by word."""

import random
import re

from guichet.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items, width):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        for window in [own[i : i + width] for i in range(max(1, len(own) - width + 1))] if own else []:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit)


def test_equals_search_by_words(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice(["a", "B", "é", "7", "ab"]) + rng.choice([" ", ", ", "\n", "-", "  "]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 9))) for i in range(25)] + [(98, ""), (99, None), (3, "ab é 7")]
    texts = [text(rng.randrange(60)) for _ in range(120)] + [None, "", " .,", text(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for blocks in (500_000, 7):  # all windows in one automaton, and in several
        rows = contamination(docs, spark.createDataFrame(items, ITEMS), width=4, max_windows=blocks).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == _expected(texts[r["doc_id"]], items, 4)
            assert sum(len(_words(texts[r["doc_id"]][a:b])) for a, b in r["spans"]) == r["n_hit"]


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "some words", "old")], "doc_id long, text string, spans string")
    none = spark.createDataFrame([], ITEMS)
    row = contamination(docs, none).first()
    assert (row["n_words"], row["n_hit"], row["items"], row["spans"]) == (2, 0, [], [])
    assert contamination(docs.limit(0), none).count() == 0
