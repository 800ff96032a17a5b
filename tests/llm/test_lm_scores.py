"""Loss differences of two language models."""

import math
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from guichet.llm import lm_scores


def _grams(text):
    said = ["", *(text or "").lower().split(), ""]
    return [g for a, b in zip(said, said[1:]) for g in ((), (b,), (a, b))] if len(said) > 2 else []


def _loss(text, counts, scale, everything):
    """Mean bits per word under a model without the text's own counts, word by word."""
    said, bits = ["", *(text or "").lower().split()], 0.0
    for a, b in zip(said, said[1:]):
        chance = 1 / (everything + 1)
        for gram, context in (((b,), ()), ((a, b), (a,))):
            chance = (scale * counts[gram] + lm_scores.SMOOTHING * chance) / (scale * counts[context] + lm_scores.SMOOTHING)
        bits -= math.log2(chance)
    return bits / (len(said) - 1) if len(said) > 1 else None


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(lm_scores, "PART_CHARS", 7)
    text = "Some words  of\tdifferent\nlength and averyveryverylongone at the end "
    assert [w for part in lm_scores.words(text) for w in part] == text.lower().split()


def test_held_out_documents_are_told_apart(spark):
    first, second = "red fox runs over green hills ", "cold rain falls on grey stone "
    texts = [(first if i % 2 else second) * (1 + i % 5) for i in range(80)] + [None, "", "x" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    targets = spark.createDataFrame([(i,) for i in range(1, 60, 2)], "doc_id long")
    rows = {r["doc_id"]: r for r in lm_scores.cross_entropy_difference(docs, targets, block_bytes=1000).collect()}
    assert len(rows) == len(texts)
    assert max(rows[i]["score"] for i in range(61, 80, 2)) < min(rows[i]["score"] for i in range(60, 80, 2))
    assert rows[80]["score"] is None and rows[81]["n_tokens"] == 0


def test_repeated_rows_and_null_ids_are_scored_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b"), (None, None), (2, "c")], "doc_id long, text string")
    rows = lm_scores.cross_entropy_difference(docs, docs.select("doc_id"), block_bytes=2).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 0), (0, 2), (1, 3), (1, 3), (2, 1)]


def test_no_targets_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert lm_scores.cross_entropy_difference(docs, docs.limit(0).select("doc_id")).first()["score"] == pytest.approx(0)
    assert lm_scores.cross_entropy_difference(docs.limit(0), docs.select("doc_id")).count() == 0
