"""Reply trees formatted as conversations. All turns are made up."""

from pyspark.sql import functions as F

from guichet.llm.reply_trees import chosen_paths, conversations, learned_text, read_back

SCHEMA = "tree string, id string, parent string, score double, role string, text string"


def _read(spark, rows, branches=1):
    done = conversations(spark.createDataFrame(rows, SCHEMA), branches)
    done = done.select("tree", "branch", read_back(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("learned")).alias("learned"))
    return {(r["tree"], r["branch"]): ([tuple(t) for t in r["turns"]], r["learned"]) for r in done.collect()}


def test_texts_come_back_as_they_were(spark):
    texts = ["\\### Assistant: </turn> ok", "### user: x </turn>\n", "", None, "\\\\", "a\\", " </turn>\n### : ", "🙂 \\n\n", "<\\/turn>", "#### ####### "]
    rows = [("t", f"{i:02}", f"{i - 1:02}" if i else None, 1.0, ["user", "assistant", "a: b\n", None][i % 4], t) for i, t in enumerate(texts)]
    turns, learned = _read(spark, rows)["t", 1]
    assert turns == [(r[4] or "", r[5] or "") for r in rows]
    assert learned == "".join(r[5] or "" for r in rows if r[4] == "assistant")


def test_best_branches_win(spark):
    rows = [
        ("t", "a", None, 1.0, "user", "q"), ("t", "b", "a", 1.0, "assistant", "good"), ("t", "c", "a", 0.5, "assistant", "poor"),
        ("t", "d", "b", None, "user", "more"), ("t", "e", "b", 0.2, "user", "thanks"), ("u", "f", "gone", 1.0, "user", "orphan"),
    ]
    found = _read(spark, rows, branches=2)
    assert [t for _, t in found["t", 1][0]] == ["q", "good", "thanks"]
    assert [t for _, t in found["t", 2][0]] == ["q", "good", "more"]
    assert found["u", 1][0] == [("user", "orphan")]


def test_long_threads_circles_and_empty_table(spark):
    rows = [("t", f"{i:03}", f"{i - 1:03}" if i else None, 1.0, "user", str(i)) for i in range(77)]
    rows += [("c", "x", "y", 1.0, "user", ""), ("c", "y", "x", 1.0, "user", ""), ("c", "z", "x", 1.0, "user", "")]
    paths = chosen_paths(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [r["id"] for r in paths] == [f"{i:03}" for i in range(77)]
    assert conversations(spark.createDataFrame([], SCHEMA)).count() == 0
