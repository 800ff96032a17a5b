"""What clients write about, found from the words of their requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guichet.llm.tables import staged

_ACCENTED, _PLAIN = "àâäçéèêëîïôöùûüÿ", "aaaceeeeiioouuuy"
# Words that say nothing about the problem: courtesy, urgency, references and reminders.
COURTESY = (
    "avance", "bonjour", "bonne", "cordialement", "dos", "dossier", "fois", "journee", "madame", "merci", "monsieur", "rappel", "relance",
    "salut", "signale", "troisieme", "urgent",
)
# Frequent French function words of three letters or more; shorter words never count.
FUNCTION_WORDS = (
    "alors", "apres", "aux", "avec", "ces", "cette", "comment", "dans", "depuis", "des", "deux", "elle", "entre", "est", "les", "leur",
    "mais", "mes", "mon", "nos", "notre", "nous", "par", "pas", "plus", "pour", "que", "qui", "ses", "son", "sur", "tout", "toutes", "tres",
    "une", "vos", "votre", "vous",
)


def wording(text: Column) -> Column:
    """A request in lower case with one space for everything between its words."""
    return F.regexp_replace(F.lower(text), f"[^a-z{_ACCENTED}]+", " ")


def problem_words(text: Column, ignored: tuple[str, ...] = COURTESY) -> Column:
    """The words of a request that may name its problem, in order, lower case without accents."""
    words = F.split(F.translate(wording(text), _ACCENTED, _PLAIN), " ")
    return F.filter(words, lambda word: (F.length(word) > 2) & ~word.isin(*ignored, *FUNCTION_WORDS))


def request_themes(tickets: DataFrame, text: str = "demande", ignored: tuple[str, ...] = COURTESY) -> DataFrame:
    """``theme, nb_tickets, example``: tickets grouped by the problem they describe.

    A theme is two neighbouring problem words. Each request goes to the one
    of its pairs that most tickets share, the first in the alphabet on a tie;
    a request with a single problem word has that word as its theme, and one
    without any has null. Words in ``ignored`` name no problem. ``example`` is the theme's shortest request. Every
    ticket counts, so the report sums to the input rows.

    Requests that differ only in numbers or punctuation are folded first, so
    a wording is split into words once, however many tickets share it. Then
    wordings with the same problem words are folded and written to the working
    folder with their pairs. After that only their digests travel with the pairs.
    """
    example = F.struct(F.length(text).alias("size"), F.col(text).alias("text"))
    counts = lambda n: [F.sum(n).alias("n"), F.min("example").alias("example")]
    wordings = tickets.select(wording(F.col(text)).alias("wording"), example.alias("example")).groupBy("wording").agg(*counts(F.lit(1)))
    words = F.coalesce(problem_words(F.col("wording"), ignored), F.array().cast("array<string>"))
    requests = wordings.select(words.alias("words"), "n", "example").groupBy("words").agg(*counts("n"))
    pairs = F.transform("words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1)))
    whole = F.when(F.size("words") > 1, F.slice(pairs, F.lit(1), F.size("words") - 1)).otherwise(pairs)
    digest = F.unhex(F.sha2(F.array_join("words", " "), 256))
    requests = staged(requests.select(digest.alias("request"), "n", "example", F.array_distinct(whole).alias("pairs")), "requests")
    named = requests.select("request", "n", F.explode("pairs").alias("pair"))
    shared = named.groupBy("pair").agg(F.sum("n").alias("tickets"))
    best = named.join(shared, "pair").groupBy("request").agg(F.min(F.struct((-F.col("tickets")).alias("tickets"), "pair"))["pair"].alias("theme"))
    themes = requests.select("request", "n", "example").join(best, "request", "left").groupBy("theme")
    return themes.agg(F.sum("n").alias("nb_tickets"), F.min("example")["text"].alias("example"))
