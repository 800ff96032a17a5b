"""Text statistics and risk-controlled cutoffs."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from guichet.llm.quality_rules import RULES, binomial_tail, judged, tightened_settings, too_short_or_repetitive


def _statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 5, 40, 3000) for k in (0, 1, 3, 25) if k <= n]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p"))
    for k, n, p in df.collect():
        exact = math.fsum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert p == pytest.approx(exact if k < n * 0.01 else 1.0)


def test_cutoffs_reject_poor_and_keep_good(spark):
    good = " ".join(f"word{i}" for i in range(60))
    poor = " ".join(f"word{i}###" for i in range(60))
    rows = [(i, poor if i % 4 == 0 else good, "en" if i % 2 else None, "extra") for i in range(6000)] + [(6000, None, "en", ""), (6001, poor, "new", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    # A few good documents look poor: the rule must still be admissible.
    labels = spark.createDataFrame([(i, int(i % 4 != 0 or i % 3000 == 0)) for i in range(6000)] + [(1, 1), (2, None)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in judged(docs, labels, too_short_or_repetitive()).collect()}
    assert len(rows) == 6002
    assert all(rows[i]["kept"] == (i % 4 != 0) for i in range(6000))
    assert not rows[6000]["kept"] and rows[6001]["kept"]  # no words; a stratum without labels


def test_small_languages_have_rules(spark):
    good = " ".join(f"word{i}" for i in range(60))
    poor = " ".join(f"word{i}###" for i in range(60))
    rows = [(i, poor if i % 19 == 0 else good, f"language {i % 4}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 19 != 0)) for i in range(800)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in judged(docs, labels, too_short_or_repetitive()).where("kept").collect()}
    assert kept == {i for i in range(800) if i % 19}


def test_settings_tighten_the_cheapest_rule_first():
    none = dict.fromkeys(RULES, 0) | {"ordering": 0, "testing": 0, "poor": 0}
    groups = [none | {"ordering": 50, "testing": 150}, none | {"symbols": 2, "poor": 9}, none | {"long_words": 1, "ordering": 5, "testing": 14, "poor": 30}, none | {"symbols": 5, "long_words": 3, "poor": 1}]
    off = {rule: len(cutoffs) for rule, (_, cutoffs) in RULES.items()}
    assert tightened_settings(groups) == [(off | {"symbols": 4}, 0), (off | {"symbols": 1}, 0), (off | {"symbols": 1, "long_words": 0}, 14)]
    assert tightened_settings([none | {"ordering": 9, "testing": 9}]) == []


def test_few_labels_admit_no_rule(spark):
    docs = spark.createDataFrame([(i, "#### " * 3 + " ".join(f"w{j}" for j in range(60)), "en") for i in range(30)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    assert judged(docs, labels, too_short_or_repetitive()).where("kept").count() == 30
    assert judged(docs.limit(0), labels.limit(0), too_short_or_repetitive()).count() == 0
