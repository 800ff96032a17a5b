"""Find benchmark passages in documents with an Aho-Corasick automaton.

Windows of consecutive benchmark words become the patterns of one automaton.
Each text is normalised and scanned once; hits are mapped back to the words
and characters of the original text.
"""

from __future__ import annotations

import re
from itertools import accumulate

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Every ASCII byte outside words becomes a space, A-Z become a-z; bytes of other characters stay.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# Windows in one automaton, which every executor loads; more windows make further automata.
MAX_WINDOWS = 500_000


def normal_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def windows(text: str | None, width: int) -> list[str]:
    """The distinct windows of ``width`` words; a shorter text is one window, no words none."""
    words = normal_words(text)
    spans = range(max(1, len(words) - width + 1)) if words else ()
    return list(dict.fromkeys(b" ".join(words[i : i + width]).decode() for i in spans))


def build_automaton(items_by_window: dict[str, list[str]]) -> ahocorasick.Automaton:
    """Patterns are windows between spaces; their values hold word count and items."""
    automaton = ahocorasick.Automaton()
    for window, items in items_by_window.items():
        automaton.add_word(f" {window} ", (window.count(" ") + 1, tuple(items)))
    automaton.make_automaton()
    return automaton


def scan(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged hit ranges of words (end exclusive), and the items found."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], set()
    found, items = [], set()
    ends: dict[int, int] = {}
    for end, (width, names) in automaton.iter(f" {b' '.join(words).decode()} "):
        if not ends:
            ends = {at: i for i, at in enumerate(accumulate((len(w.decode()) + 1 for w in words)), 1)}
        found.append((ends[end] - width, ends[end]))
        items.update(names)
    return len(words), merge(found), items


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(r) for r in out]


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text", max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Every document with ``n_words, n_hit, items, spans, contaminated``.

    ``benchmark`` has ``item_id, text``. A word inside any occurrence of a
    benchmark window is hit; ``items`` are the ids (as text, sorted) of the
    items that own such windows, and ``spans`` the hit passages as character
    ranges of the original text. An item without id marks words but is not
    listed. Null and empty texts have no words. Input columns with the names
    of added ones are replaced. Documents are not shuffled.
    """
    added = ("n_words", "hit_ranges", "items", "spans")
    own = [f for f in documents.schema.fields if f.name.lower() not in (*added, "n_hit", "contaminated")]
    schema = T.StructType([
        *own,
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_ranges", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    ])
    names = [f.name for f in own]
    result = documents.select(*names, F.lit(0).cast("long").alias("n_words"), F.array().cast("array<array<bigint>>").alias("hit_ranges"), F.array().cast("array<string>").alias("items"))
    for automaton in _automata(benchmark, width, max_windows):
        result = map_pieces(result, _scanner(automaton, text_col, names), schema)
    hit = F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return result.select(*names, "n_words", hit.alias("n_hit"), "items", "spans", (hit > 0).alias("contaminated"))


def _automata(benchmark: DataFrame, width: int, max_windows: int):
    """Broadcast automata over all windows, ``max_windows`` at most in each."""
    spark = benchmark.sparkSession
    block: dict[str, list[str]] = {}
    made = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        for window in windows(row[1], width):
            if window not in block and len(block) == max_windows:
                made += 1
                yield spark.sparkContext.broadcast(build_automaton(block))
                block = {}
            owners = block.setdefault(window, [])
            if row[0] is not None and row[0] not in owners:
                owners.append(row[0])
    if block or not made:
        yield spark.sparkContext.broadcast(build_automaton(block))


def _scanner(automaton, text_col: str, names: list[str]):
    def apply(columns: dict[str, list]) -> dict[str, list]:
        out = {name: columns[name] for name in names} | {"n_words": [], "hit_ranges": [], "items": [], "spans": []}
        for text, ranges, items in zip(columns[text_col], columns["hit_ranges"], columns["items"]):
            n, found, owners = scan(automaton.value, text)
            ranges = merge([*map(tuple, ranges), *found])
            places = [m.span() for m in WORD.finditer(text)] if ranges else []
            out["n_words"].append(n)
            out["hit_ranges"].append(ranges)
            out["items"].append(sorted(owners.union(items)))
            out["spans"].append([(places[a][0], places[b - 1][1]) for a, b in ranges])
        return out

    return apply
