"""Repeated passages, against a search for every run of lines in every earlier document."""

import random

import pytest

from guichet.llm import line_chunks
from guichet.llm.line_chunks import without_repeated_chunks


def _lines(rng, count, words=12):
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 2 * words))) for _ in range(count)]


def _worded(text):
    return [(i, line) for i, line in enumerate((text or "").split("\n")) if line.strip()]


def _check(spark, texts, words=50):
    """Every range cut stands whole in an earlier text, and what is left has no run of over ``words`` words that does."""
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, removed string").repartition(5)
    rows = {r["doc_id"]: r for r in without_repeated_chunks(docs).collect()}
    earlier = []
    stands = lambda run: any("\n" + "".join(f"{line}\n" for _, line in run) in other for other in earlier)
    length = lambda run: sum(len(line.split()) for _, line in run)
    for i, text in enumerate(texts):
        removed = [tuple(r) for r in rows[i]["removed"]]
        lines, gone = _worded(text), {k for first, after in removed for k in range(first, after)}
        for first, after in removed:
            run = [(k, line) for k, line in lines if first <= k < after]
            assert length(run) > words and stands(run)
        for start in range(len(lines)):
            run = next((lines[start:end] for end in range(start + 1, len(lines) + 1) if length(lines[start:end]) > words), None)
            assert run is None or any(k in gone for k, _ in run) or not stands(run)
        whole = text.split("\n") if text is not None else []
        assert rows[i]["text"] == (None if text is None else "\n".join(line for k, line in enumerate(whole) if k not in gone))
        assert (rows[i]["n_lines"], rows[i]["n_removed_lines"]) == (len(whole), len(gone)) and sum(b - a for a, b in removed) == len(gone)
        earlier.append("\n" + "".join(f"{line}\n" for _, line in lines))
    left = {line for r in rows.values() for line in (r["text"] or "").split("\n")}
    assert left >= {line for text in texts for line in (text or "").split("\n") if line.strip()}
    return [sorted(tuple(r) for r in rows[i]["removed"]) for i in range(len(texts))]


@pytest.mark.parametrize("words", [3, 12, 40])
def test_passages_equal_a_search_of_all_runs(spark, words):
    rng = random.Random(words)
    pool = _lines(rng, 60, words)
    texts = []
    for _ in range(70):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(60)
            parts += pool[start : start + rng.randrange(1, 14 + 90 // words)] if rng.random() < 0.6 else _lines(rng, rng.randrange(1, 6), words)
            parts += [""] * rng.randrange(2)
        texts.append("\n".join(parts))
    texts += [None, "", " \n\t", "again\n" * 80, "again\n" * 90, texts[3]]
    assert sum(map(len, _check(spark, texts))) > 10


def test_only_passages_that_repeat_whole_are_cut(spark):
    rng = random.Random(2)
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    code = ["def run():", "    for x in y:", "        if x:", "            z(x)", "        }", "    }", "}"]
    refrain = "\n".join(_lines(rng, 2, 30))
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}", "\n".join(["one()"] * 30 + code), "\n".join(["two()"] * 30 + code)]
    texts += [f"verse\n{refrain}\nother verse\n{refrain}\n{refrain}", f"{a}\n{c}", f"{c}\n\n{b}"]
    # Of the two overlapping passages in the third text one goes, and the rest of the other is too short to go.
    assert _check(spark, texts) == [[], [], [(0, 2)], [], [], [], [], []]
    short = [" ".join(text.split()[:20]) for text in (a, b, c)]
    assert _check(spark, ["\n".join(short[:2]), "\n".join(short[1:]), "\n".join(short)]) == [[], [], []]


def test_a_long_line_is_a_passage_by_itself(spark):
    long, short = (" ".join(f"word{i}" for i in range(n)) for n in (51, 50))
    texts = [f"a\n{long}\nb", long, f"c\n\n{long}\nd", short, short, f"e\n{long}\n{long}", f"a\n{long}\nf"]
    assert _check(spark, texts) == [[], [(0, 1)], [(2, 3)], [], [], [(1, 2), (2, 3)], [(0, 2)]]


def test_passages_that_only_share_a_digest_stay(spark, monkeypatch):
    long = [" ".join(f"{name}{i}" for i in range(60)) for name in "ab"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(long * 2)], "doc_id long, text string")
    whole = line_chunks.staged
    same = lambda df, label: whole(df.withColumn("digest", line_chunks.F.lit(b"same")) if label == "shared-passages" else df, label)
    monkeypatch.setattr(line_chunks, "staged", same)
    assert {r["doc_id"]: r["text"] for r in without_repeated_chunks(docs).collect()} == dict(enumerate(long * 2))


def test_repeated_rows_and_empty_table(spark):
    text = "\n".join(_lines(random.Random(3), 12))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    rows = without_repeated_chunks(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in rows) == [(0, text), (1, ""), (1, ""), (2, "")]
    assert without_repeated_chunks(docs.limit(0)).count() == 0
