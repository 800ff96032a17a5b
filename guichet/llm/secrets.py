"""Find secrets in texts: fixed patterns, and a conditional random field for the rest.

The patterns catch assignments, access keys and long hexadecimal runs. A
linear-chain conditional random field (CRF) adds secrets that no pattern
describes, codes of several blocks among them. It tags every token of a text
as outside, begin or inside of a secret, from its shape, the words around it and the
look of the whole document.

No labels for secrets exist. The field is trained on short pieces of a bounded sample
of documents into which made-up secrets of several kinds are put, and harmless things
that look like secrets. Where the patterns match in those pieces, that is labelled too.
"""

from __future__ import annotations

import math
import random
import re
import string
import uuid
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces

# Pattern, group whose length counts, and least length, by kind.
PATTERNS: dict[str, tuple[re.Pattern, int, int]] = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# The same matches where the whole match counts, without visiting shorter ones.
_LONG = {"access": re.compile(r"AKIA[A-Z0-9]{14,}"), "hex": re.compile(r"[0-9a-f]{16,}")}
KINDS = (*PATTERNS, "crf")

OUTSIDE, BEGIN, INSIDE = range(3)
# Runs without white space, quotes, brackets or separators, with dots only inside and equals signs only at the end; and the signs.
_SIGNS = "\\s\"'`,;:()<>{}=.\\[\\]"
_TOKEN = re.compile(f"[^{_SIGNS}]+(?:\\.+[^{_SIGNS}]+)*=*|[^\\s]")
_HARD = re.compile("[b-df-hj-np-tv-xz]{5}")
_VOWELS = frozenset("aeiouyäöüàâéèêëîïôûùáíóúAEIOUY")
_CONSONANTS = frozenset(string.ascii_letters) - _VOWELS
# Documents in the training sample, characters taken from each, and passes over it.
TRAINING_DOCUMENTS, TRAINING_CHARS = 1000, 80
PASSES = 6
# Taken off the score of every begin: secrets are rarer in texts than in training.
CAUTION = 0.8

# Made-up sentences for training: what stands around a secret, and the same words without one.
CARRIERS = (
    "password is {}", "pwd {}", "the secret key {} works", "auth key {}", "log in as admin with {}", "passphrase {}", "the pass phrase is {}",
    "credentials root {}", "use key {} here", "mot de passe {}", "clé secrète {}", "das Passwort lautet {}", "la contraseña es {}", "Bearer {}",
    "private key = {}", "api token {}", "pin code {}", "unlock it with {}", "{}",
)
HARMLESS = (
    "forgot the password again", "the key point is this", "a token of thanks", "the secret garden", "use the key to open the door", "password policy",
    "mot de passe oublié", "das Passwort ändern", "see {}", "file {} was saved", "on {}", "order {} was sent", "write to {}", "the key {} is missing", "version {}",
)

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns as (kind, start, end), by start and then by kind."""
    spans = []
    if "=" in text or ":" in text:
        pattern, group, least = PATTERNS["assign"]
        spans += [("assign", *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    for kind, pattern in _LONG.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text)]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def made_up_secret(rng: random.Random) -> str:
    """A secret for training: letters, letters and digits, with signs, base 64, or a recovery code in blocks."""
    draw = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    blocks = lambda alphabet, size: " ".join("".join(rng.choices(alphabet, k=size)) for _ in range(rng.randint(3, 6)))
    mixed = string.ascii_letters + string.digits
    kinds = (
        lambda: draw(string.ascii_letters, 10, 32),
        lambda: draw(rng.choice((string.ascii_lowercase, string.ascii_uppercase)) + rng.choice(("", string.digits)), 14, 32),
        lambda: draw(mixed, 8, 40),
        lambda: draw(mixed + "!@#$%&*-_", 8, 20),
        lambda: draw(mixed + "+/", 20, 44) + "=" * rng.randrange(3),
        lambda: blocks(string.ascii_uppercase + string.digits, rng.randint(4, 6)),
    )
    return rng.choice(kinds)()


def made_up_lookalike(rng: random.Random, words: list[str]) -> str:
    """Something harmless that looks like a secret: a date, file, number, address, version or name in code."""
    word, number = lambda: rng.choice(words).lower(), lambda digits: str(rng.randrange(10 ** (digits - 1), 10**digits))
    kinds = (
        lambda: f"20{number(2)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
        lambda: f"{word()}_{word()}_{rng.choice(('v2', 'final', number(4)))}.{rng.choice(('pdf', 'txt', 'csv', 'py', 'png'))}",
        lambda: f"/{word()}/{word()}{number(1)}/{word()}.{rng.choice(('html', 'conf', 'log'))}",
        lambda: f"{rng.choice(('ORD', 'INV', 'ID', 'REF'))}-{number(rng.randint(4, 8))}",
        lambda: f"{word()}.{word()}{number(2)}@{word()}.com",
        lambda: f"{number(1)}.{number(2)}.{number(1)}",
        lambda: f"+{number(2)}-{number(3)}-{number(7)}",
        lambda: word() + rng.choice(words).title() + rng.choice(words).title(),
        lambda: number(rng.randint(3, 12)),
        word,
    )
    return rng.choice(kinds)()


def document_feature(text: str) -> str:
    """The look of the whole document: how much of it is code-like."""
    signs = sum(map(text.count, "={};"))
    return f"file={min(5, int(math.log2(1 + 1000 * signs / (len(text) + 1))))}"


class _Classes(dict):
    """The class of every character asked for, as ``str.translate`` wants it."""

    def __init__(self, classify: Callable[[str], str]):
        self.classify = classify

    def __missing__(self, code: int) -> str:
        self[code] = found = self.classify(chr(code))
        return found


_KINDS = _Classes(lambda c: "0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-")
_SOUNDS = _Classes(lambda c: "v" if c in _VOWELS else "c" if c in _CONSONANTS else "l" if c.islower() or c.isupper() else "-")


def shape_views(token: str) -> tuple[str, tuple[int, ...], tuple[int, int, int]]:
    """All that shape features depend on: kinds of characters, how often each occurs, and (consonants in a row, share of vowels, length)."""
    sounds, hard = token.translate(_SOUNDS), 0
    while hard < 7 and "c" * (hard + 1) in sounds:
        hard += 1
    letters = len(token) - sounds.count("-")
    counts = map(token.count, set(token)) if len(token) < 100 else Counter(token).values()
    return token.translate(_KINDS), tuple(sorted(counts)), (hard, 8 * sounds.count("v") // letters if letters else -1, min(12, len(token) // 3))


def kind_features(kinds: str) -> list[str]:
    size, changes = len(kinds), sum(a != b for a, b in zip(kinds, kinds[1:]))
    length, classes = min(12, size // 3), "".join(sorted(set(kinds)))
    return ["bias", f"length={length}", f"classes={classes},{length}", f"changes={min(6, 10 * changes // size)},{kinds[0]}", f"digits={10 * kinds.count('0') // size}"]


def count_features(counts: tuple[int, ...]) -> list[str]:
    size = sum(counts)
    return [f"spread={int(-2 * sum(n / size * math.log2(n / size) for n in counts))}"]


def sound_features(sounds: tuple[int, int, int]) -> list[str]:
    hard, vowels, length = sounds
    return [f"consonants={hard},{length}", f"vowels={vowels},{length}"]


def shape_features(token: str) -> list[str]:
    """What a token looks like by itself."""
    kinds, counts, sounds = shape_views(token)
    return kind_features(kinds) + count_features(counts) + sound_features(sounds)


def word_view(token: str) -> tuple[str, bool]:
    """What a token says about those beside it: its start in lower case, and whether it looks like a plain word."""
    rest = token[1:]
    return token.rstrip("=").lower()[:20], rest.isalpha() and rest.islower() and not _HARD.search(token)


def word_features(view: tuple[str, bool], place: str) -> list[str]:
    return [f"{place}={view[0]}", f"{place} plain={view[1]}"]


# Where a neighbour stands, seen from the token.
PLACES = {-3: "word-3", -2: "word-2", -1: "word-1", 1: "word+1"}


def all_features(tokens: list[str], whole: str) -> list[list[str]]:
    """Features of every token of a text."""
    at = lambda i: tokens[i] if 0 <= i < len(tokens) else ""
    return [shape_features(token) + [f for step, place in PLACES.items() for f in word_features(word_view(at(i + step)), place)] + [whole] for i, token in enumerate(tokens)]


def labelled(text: str, secrets: list[tuple[int, int]]) -> tuple[list[str], list[int]]:
    """Tokens of a text and their tags, given the ranges of its secrets."""
    tokens, tags, previous = [], [], None
    for match in _TOKEN.finditer(text):
        hit = next((s for s in secrets if s[0] < match.end() and match.start() < s[1]), None)
        tokens.append(match[0])
        tags.append(OUTSIDE if hit is None else INSIDE if hit == previous else BEGIN)
        previous = hit
    return tokens, tags


def training_examples(pieces: list[tuple[str, str]]) -> list[tuple[list[list[str]], list[int]]]:
    """Features and tags of pieces of text, each with a secret, a look-alike or nothing put in.

    ``pieces`` holds the document's look and a part of its text. Their order decides what is made up.
    """
    rng, out = random.Random(0), []
    for whole, text in pieces:
        words = [word for word in re.findall(r"[^\W\d_]{3,12}", text)] or ["word"]
        gaps = [match.end() for match in re.finditer(r"\s", text)] or [len(text)]
        at, secrets = rng.choice(gaps), []
        if rng.random() < 0.6:
            secret = made_up_secret(rng)
            before, after = rng.choice(CARRIERS).split("{}")
            if rng.random() < 0.3:
                before += rng.choice((": ", '"', "= "))
            added = f"{before}{secret}{after}{rng.choice(('. ', chr(10), ', ', ' ; '))}"
            secrets = [(at + len(before), at + len(before) + len(secret))]
        else:
            added = rng.choice(HARMLESS).format(made_up_lookalike(rng, words)) + rng.choice((". ", "\n", ", "))
        text = text[:at] + added + text[at:]
        tokens, tags = labelled(text, secrets + [span[1:] for span in pattern_spans(text)])
        if tokens:
            out.append((all_features(tokens, whole), tags))
    return out


class ChainModel:
    """Weights of a linear-chain CRF over the tags outside, begin and inside."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def scores(self, features: Iterable[list[str]]) -> np.ndarray:
        """Score of each tag for each token; unknown features count nothing."""
        none = np.zeros(3)
        return np.array([sum((self.weights.get(f, none) for f in token), none) for token in features])

    def decode(self, features: Iterable[list[str]]) -> list[int]:
        """The best tags (Viterbi), starting and ending outside."""
        scores = self.scores(features)
        best, back = self.moves[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            reach = best[:, None] + self.moves
            back.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + row
        tags = [int((best + self.moves[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


# Inside follows only begin or inside.
_ALLOWED = np.array([[0.0, 0.0, -1e9], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]])


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(examples: list[tuple[list[list[str]], list[int]]], passes: int = PASSES, rate: float = 0.3, decay: float = 1e-3) -> ChainModel:
    """Fit by gradient ascent on the conditional likelihood, with a step size per weight.

    Features seen fewer than three times are left out. Without examples the
    model tags every token as outside.
    """
    seen = Counter(f for features, _ in examples for token in features for f in token)
    names = {f: i for i, f in enumerate(f for f, n in seen.items() if n >= 3)}
    # The last row stands for all features left out and stays zero.
    weights, squares = np.zeros((len(names) + 1, 3)), np.full((len(names) + 1, 3), 1e-6)
    moves, move_squares = _ALLOWED.copy(), np.full((3, 3), 1e-6)
    coded = [(np.array([[names.get(f, len(names)) for f in token] for token in features]), np.array(labels)) for features, labels in examples]
    for _ in range(passes):
        for features, labels in coded:
            scores = weights[features].sum(axis=1)
            ahead, behind = [moves[OUTSIDE] + scores[0]], [moves[:, OUTSIDE]]
            for row in scores[1:]:
                ahead.append(_log_sum(ahead[-1][:, None] + moves, 0) + row)
            for row in scores[:0:-1]:
                behind.append(_log_sum(moves + row + behind[-1], 1))
            ahead, behind = np.array(ahead), np.array(behind[::-1])
            total = _log_sum(ahead[-1] + moves[:, OUTSIDE], 0)
            move_slope = np.zeros((3, 3))
            path = np.concatenate([[OUTSIDE], labels, [OUTSIDE]])
            np.add.at(move_slope, (path[:-1], path[1:]), 1)
            move_slope[OUTSIDE] -= np.exp(ahead[0] + behind[0] - total)
            move_slope[:, OUTSIDE] -= np.exp(ahead[-1] + moves[:, OUTSIDE] - total)
            move_slope -= np.exp(ahead[:-1, :, None] + moves + (scores + behind)[1:, None, :] - total).sum(axis=0)
            slope = np.eye(3)[labels] - np.exp(ahead + behind - total)
            used, at = np.unique(features, return_inverse=True)
            steps = np.zeros((len(used), 3))
            np.add.at(steps, at.reshape(features.shape), slope[:, None, :])
            steps -= decay * weights[used]
            squares[used] += steps**2
            weights[used] += rate * steps / np.sqrt(squares[used])
            weights[-1] = 0
            move_squares += move_slope**2
            moves += np.where(_ALLOWED < 0, 0, rate * move_slope / np.sqrt(move_squares))
    if not examples:
        moves[OUTSIDE, BEGIN] = -1e9
    return ChainModel({f: weights[i] for f, i in names.items()}, moves)


class _Sums(dict):
    """Number of the row that holds the summed weights of a view's features, for every view asked for."""

    def __init__(self, weights: dict[str, np.ndarray], features: Callable[..., list[list[str]]]):
        self.weights, self.features, self.rows = weights, features, []

    def __missing__(self, view) -> int:
        self[view] = number = len(self.rows)
        none = np.zeros(3)
        self.rows.append([sum((self.weights.get(f, none) for f in group), none) for group in self.features(view)])
        return number


class Tagger:
    """Tags all tokens of many texts at once; remembers what the model says about each distinct token."""

    def __init__(self, model: ChainModel):
        self.model = ChainModel(model.weights, model.moves - CAUTION * np.array([[0, 1, 0]] * 3))
        self.stems = {f.partition("=")[2] for f in model.weights if f.startswith("word")}
        self._forget()

    def _forget(self) -> None:
        self.known = {"": 0}
        # By token: scores of its shape, and the row of what it says about the tokens at PLACES.
        self.rows, self.word_rows = np.zeros((1024, 3)), np.zeros(1024, dtype=np.int64)
        self.shapes = [_Sums(self.model.weights, lambda view, make=make: [make(view)]) for make in (kind_features, count_features, sound_features)]
        self.words = _Sums(self.model.weights, lambda view: [word_features(view, place) for place in PLACES.values()])
        self._add([""])

    def _add(self, tokens: list[str]) -> None:
        """Remember tokens that are not known yet; the empty one stands for places outside a text."""
        start = 0 if tokens == [""] else len(self.known)
        while len(self.rows) < start + len(tokens):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.word_rows = np.concatenate([self.word_rows, np.zeros_like(self.word_rows)])
        added, stems, words = slice(start, start + len(tokens)), self.stems, self.words
        if start:
            kinds, counts, sounds = self.shapes
            numbers = np.array([(kinds[a], counts[b], sounds[c]) for a, b, c in map(shape_views, tokens)])
            self.rows[added] = sum(np.array(sums.rows)[numbers[:, i], 0] for i, sums in enumerate(self.shapes))
        # Words that the model has not learnt are all the same to it.
        self.word_rows[added] = [words[stem if stem in stems else None, plain] for stem, plain in map(word_view, tokens)]
        self.known |= zip(tokens, range(start, start + len(tokens)))

    def scores(self, texts: list[str]) -> tuple[np.ndarray, list[slice]]:
        """Score of each tag for every token of all texts, one text after another with a gap between, and where each lies."""
        tokens = [_TOKEN.findall(text) for text in texts]
        new = list(set().union(*tokens).difference(self.known))
        if len(self.known) + len(new) > MAX_KNOWN:
            self._forget()
            new = list(set().union(*tokens))
        if new:
            self._add(new)
        gap = [0] * max(map(abs, PLACES))
        numbers, places = [*gap], []
        for found in tokens:
            places.append(slice(len(numbers), len(numbers) + len(found)))
            numbers += map(self.known.__getitem__, found)
            numbers += gap
        numbers = np.array(numbers)
        scores, words, said = self.rows.take(numbers, axis=0), self.word_rows.take(numbers), np.array(self.words.rows)
        first, last = len(gap), len(numbers) - len(gap)
        for i, step in enumerate(PLACES):
            scores[first:last] += said[:, i].take(words[first + step : last + step], axis=0)
        for text, place in zip(texts, places):
            scores[place] += self.model.weights.get(document_feature(text), 0.0)
        return scores, places

    def _doubtful(self, scores: np.ndarray, places: list[slice]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the runs of tokens that may be in a secret; all other tokens surely are outside.

        ``most`` bounds what a token can add to the score of a path by being in a secret. So a secret can only lie
        where some run of tokens adds up to more than nothing.
        """
        moves = self.model.moves - self.model.moves[OUTSIDE, OUTSIDE]
        most = (scores[:, 1:] - scores[:, :1] + moves[:, 1:].max(axis=0)).max(axis=1) + max(0.0, moves[1:, OUTSIDE].max())
        inside = np.zeros(len(scores), dtype=bool)
        for place in places:
            inside[place] = True
        most[~inside] = -1 - most.clip(0).sum()
        sums = np.concatenate([[0.0], np.cumsum(most)])
        best = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], (best > -1e-3) & inside, [False]])))
        return edges[::2], edges[1::2] - edges[::2]

    def tags(self, texts: list[str]) -> list[np.ndarray]:
        """The best tags of every text (Viterbi), all doubtful runs advancing together."""
        scores, places = self.scores(texts)
        starts, lengths = self._doubtful(scores, places)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        back, moves = np.zeros((len(scores), 3), dtype=np.int8), self.model.moves
        best = np.repeat(moves[OUTSIDE][None], len(starts), axis=0)
        longest = int(lengths.max(initial=0))
        active = np.searchsorted(-lengths, -np.arange(longest), side="left")
        for step in range(longest):
            at, n = starts[: active[step]] + step, active[step]
            if step:
                reach = best[:n, :, None] + moves
                back[at] = reach.argmax(axis=1)
                best[:n] = reach.max(axis=1)
            best[:n] += scores[at]
        last = (best + moves[:, OUTSIDE]).argmax(axis=1)
        tags = np.zeros(len(scores), dtype=np.int8)
        for step in range(longest - 1, -1, -1):
            at, n = starts[: active[step]] + step, active[step]
            tags[at] = last[:n]
            last[:n] = back[at, last[:n]]
        return [tags[place] for place in places]


# Distinct tokens that a worker remembers; beyond that it starts again.
MAX_KNOWN = 1_000_000


def find_spans(texts: list[str | None], tagger: Tagger) -> list[list[Span]]:
    """Pattern spans of each text, and CRF spans that do not overlap them."""
    texts, out = [text or "" for text in texts], []
    for text, tags in zip(texts, tagger.tags(texts)):
        fixed, added = pattern_spans(text), []
        if tags.any():
            for match, tag in zip(_TOKEN.finditer(text), tags.tolist()):
                if tag == BEGIN:
                    added.append(["crf", *match.span()])
                elif tag == INSIDE:
                    added[-1][2] = match.end()
        out.append(in_order(fixed + [tuple(a) for a in added if not any(s[1] < a[2] and a[1] < s[2] for s in fixed)]))
    return out


def training_sample(documents: DataFrame, id_col: str, text_col: str, size: int) -> list[tuple[str, str]]:
    """The look and ``TRAINING_CHARS`` characters of about ``size`` documents (never over twice that).

    Documents, and the place in them, are chosen by a hash of their id.
    """
    share = min(1.0, size / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30))).select(F.xxhash64(id_col).alias("place"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("whole", T.StringType()), T.StructField("text", T.StringType())])

    def extract(columns: dict[str, list]) -> dict[str, list]:
        starts = [(place >> 30) % max(1, len(text) - TRAINING_CHARS) for place, text in zip(columns["place"], columns["text"])]
        return {"whole": list(map(document_feature, columns["text"])), "text": [text[start : start + TRAINING_CHARS] for start, text in zip(starts, columns["text"])]}

    return sorted(tuple(row) for row in map_pieces(chosen, extract, schema).limit(2 * size).collect())


_TAGGERS: dict[str, Tagger] = {}


def _tagger(name: str, model: Broadcast[ChainModel]) -> Tagger:
    """A worker's tagger for the model of that name, kept between pieces of a table."""
    if name not in _TAGGERS:
        _TAGGERS.clear()
        _TAGGERS[name] = Tagger(model.value)
    return _TAGGERS[name]


def secret_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``id_col, spans`` for every document: an array of ``kind, start, end``.

    Positions are code points of the whole text, end exclusive, in order of
    start. Null and empty texts have no spans. Repeated rows stay rows of
    their own. Texts are read where they lie and never shuffled.
    """
    examples = training_examples(training_sample(documents, id_col, text_col, sample))
    model = documents.sparkSession.sparkContext.broadcast(train(examples))
    name = uuid.uuid4().hex
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([T.StructField(id_col, documents.schema[id_col].dataType), T.StructField("spans", T.ArrayType(span))])

    def apply(columns: dict[str, list]) -> dict[str, list]:
        found = find_spans(columns["text"], _tagger(name, model))
        return {id_col: columns[id_col], "spans": [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]}

    return map_pieces(documents.select(id_col, F.col(text_col).alias("text")), apply, schema)
