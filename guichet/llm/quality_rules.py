"""Quality rules whose cutoffs keep the loss of good documents under control.

Each rule compares one text statistic with a cutoff. Cutoffs are chosen per
stratum from labelled documents, for all rules together. One part of the good
documents sets the order in which cutoffs are tightened. On the other part, an
exact binomial test shows for each joint setting, from loose to strict,
whether it rejects at most a given share of good documents. The first setting
that fails ends the search, so the error probability is divided over the
strata only, and a stratum needs few labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.tables import small_side, staged

SPACE = r"\x20\x09-\x0D"
# The ratio of each rule, and the cutoffs that may be chosen: a document above the cutoff fails.
RULES: dict[str, tuple[tuple[str, str], tuple[float, ...]]] = {
    "symbols": (("n_symbols", "n_words"), (0.05, 0.1, 0.2, 0.4, 0.8)),
    "repeated_words": (("n_repeat_words", "n_words"), (0.05, 0.1, 0.2, 0.3, 0.4)),
    "repeated_lines": (("n_dup_lines", "n_lines"), (0.1, 0.2, 0.3, 0.5, 0.7)),
    "long_words": (("word_chars", "n_words"), (8.0, 10.0, 12.0, 16.0, 24.0)),
}
# One in so many good documents helps to order the settings, the others test them.
ORDERING_SHARE = 4


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    Words lie between ASCII white space; lines count if they hold a word.
    ``n_repeat_words`` counts the words inside any three-word window that
    occurs at least twice in the text. Null and empty texts have zeros.
    Everything is computed within the row, over the whole text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    df = documents.withColumn("_words", F.array_remove(F.split(text, f"[{SPACE}]+"), ""))
    df = df.withColumn("_lines", lines)
    third = lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))
    df = df.withColumn("_windows", F.slice(F.transform("_words", third), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    df = (
        df.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated("_windows")).otherwise(F.lit(0)).cast("long"))
    )
    return df.drop("_words", "_lines", "_windows")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated(windows: str) -> Column:
    """Words covered by the windows whose hash occurs more than once.

    Sorting (hash, place) brings equal windows together. Each place found
    covers three words, or fewer where the next one starts sooner.
    """
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    again = lambda p: F.filter(p, lambda e, k: same(e, F.get(p, k + 1)) | same(e, F.get(p, k - 1)))
    starts = lambda p: F.sort_array(F.transform(again(p), lambda e: e["i"]))
    width = lambda s: lambda i, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - i, F.lit(3)))
    total = lambda s: F.aggregate(F.transform(s, width(s)), F.lit(0), lambda a, n: a + n)
    places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(places, lambda p: _let(starts(p), total))


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """P(X <= failures) for X ~ Binomial(trials, rate), summed exactly in log space.

    At ``failures >= rate * trials`` the bound is useless and 1 is returned,
    which keeps the sum short.
    """
    step = lambda j: F.ln((trials - j + 1) / j * F.lit(rate / (1 - rate)))
    first = trials * F.ln(F.lit(1.0 - rate))

    def add(acc, j):
        term = acc["term"] + step(j)
        top = F.greatest(acc["sum"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(acc["sum"], term) - top))).alias("sum"))

    terms = F.when(failures > 0, F.sequence(F.lit(1).cast("long"), F.greatest(failures, F.lit(1)).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    start = F.struct(first.cast("double").alias("term"), first.cast("double").alias("sum"))
    return F.when(failures < trials * rate, F.exp(F.aggregate(terms, start, add, lambda acc: acc["sum"]))).otherwise(F.lit(1.0))


def tightened_settings(groups: list[dict[str, int]]) -> list[tuple[dict[str, int], int]]:
    """Joint settings from loose to strict, each with the good test documents it rejects.

    A group holds documents that exceed equally many cutoffs of each rule, and
    how many of them are ``ordering`` and ``testing`` good ones and ``poor``
    ones. A setting has the place of each rule's cutoff, or their number where
    the rule is off. Each one tightens one rule of the setting before it, where
    that costs the fewest ordering documents for each further poor one.
    """

    def rejected(setting: dict[str, int], kind: str) -> int:
        return sum(g[kind] for g in groups if any(g[rule] > place for rule, place in setting.items()))

    setting, settings = {rule: len(cutoffs) for rule, (_, cutoffs) in RULES.items()}, []
    while True:
        lost, caught, steps = rejected(setting, "ordering"), rejected(setting, "poor"), []
        for rule in RULES:
            tighter = [setting | {rule: place} for place in reversed(range(setting[rule]))]
            gains = [(rejected(s, "poor") - caught, s) for s in tighter]
            prices = [((rejected(s, "ordering") - lost) / gain, -gain, s) for gain, s in gains if gain]
            steps += [min(prices, key=lambda step: step[0])] if prices else []
        if not steps:
            return settings
        setting = min(steps, key=lambda step: step[:2])[2]
        settings.append((setting, rejected(setting, "testing")))


def controlled_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang", id_col: str = "doc_id", max_false_rejection: float = 0.04, error: float = 0.05
) -> DataFrame:
    """One row per stratum with the cutoff chosen for each rule, null where the rule is off.

    ``labels`` has ``id_col, quality`` (1 good, 0 poor); a document labelled
    more than once is good only if all labels say so, and null labels are
    left out. With probability ``1 - error`` all rules together reject at
    most ``max_false_rejection`` of the good documents of every stratum.
    The strictest setting that passes its test wins; a rule that finds no
    further poor document stays off. The driver holds one row for each
    combination of exceeded cutoffs in a stratum, however many labels there are.
    """
    good = labels.where("quality is not null").groupBy(id_col).agg(F.min("quality").alias("_good"))
    exceeded = [sum((F.coalesce(_value(rule) > cutoff, F.lit(False)).cast("int") for cutoff in cutoffs), F.lit(0)).alias(rule) for rule, (_, cutoffs) in RULES.items()]
    is_good, orders = F.col("_good") == 1, F.pmod(F.xxhash64(id_col), F.lit(ORDERING_SHARE)) == 0
    labelled = measured.join(good, id_col).select(F.col(stratum).alias("stratum"), *exceeded, is_good.alias("_good"), orders.alias("_orders"))
    counts = labelled.groupBy("stratum", *RULES).agg(
        F.count_if(F.expr("_good and _orders")).alias("ordering"), F.count_if(F.expr("_good and not _orders")).alias("testing"), F.count_if(F.expr("not _good")).alias("poor")
    )
    groups: dict[object, list[dict[str, int]]] = {}
    for row in counts.collect():
        groups.setdefault(row["stratum"], []).append(row.asDict())
    tests = [
        (name, step, sum(g["testing"] for g in found), lost, *(dict(enumerate(RULES[rule][1])).get(place) for rule, place in setting.items()))
        for name, found in groups.items() for step, (setting, lost) in enumerate(tightened_settings(found))
    ]
    fields = [T.StructField("stratum", measured.schema[stratum].dataType), *(T.StructField(c, T.LongType()) for c in ("step", "good", "lost"))]
    tested = measured.sparkSession.createDataFrame(tests, T.StructType([*fields, *(T.StructField(rule, T.DoubleType()) for rule in RULES)]))
    # A stricter setting never loses fewer documents, so all settings before one that passes pass too.
    passed = tested.where(binomial_tail(F.col("lost"), F.col("good"), max_false_rejection) <= error / max(1, len(groups)))
    return passed.groupBy("stratum").agg(F.max(F.struct("step", *RULES)).alias("best")).select("stratum", *(f"best.{rule}" for rule in RULES))


def _value(rule: str) -> Column:
    (above, below), _ = RULES[rule]
    return F.try_divide(F.col(above).cast("double"), F.col(below).cast("double"))


def judged(documents: DataFrame, labels: DataFrame, base_failed: Column, text_col: str = "text", stratum: str = "lang", keep_text: bool = True, **risk) -> DataFrame:
    """Every document with its statistics, ``base_failed`` and ``kept``.

    ``kept`` is false where ``base_failed`` holds or a rule of the stratum
    fails (see ``controlled_cutoffs``, which takes ``risk``). Statistics are
    computed once and written to the shared folder, with the text only if
    ``keep_text``. Strata without labels have no rules beside the base one.
    Input columns with the names of added ones are replaced.
    """
    measured = text_statistics(documents, text_col)
    measured = staged(measured if keep_text else measured.drop(text_col), "text-statistics")
    cutoffs = small_side(controlled_cutoffs(measured, labels, stratum, **risk).select(F.col("stratum").alias("_stratum"), *(F.col(r).alias(f"_cut_{r}") for r in RULES)))
    fails = F.lit(False)
    for rule in RULES:
        fails = fails | F.coalesce(_value(rule) > F.col(f"_cut_{rule}"), F.lit(False))
    joined = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("base_failed", base_failed).withColumn("kept", ~(F.col("base_failed") | fails)).drop("_stratum", *(f"_cut_{r}" for r in RULES))


def too_short_or_repetitive(min_words: int = 50, max_repeated: int = 50) -> Column:
    """Whether a text has under ``min_words`` words or over ``max_repeated`` percent of them in repeated windows."""
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated)
