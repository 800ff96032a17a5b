"""Token counts of whole texts, kept in a cache keyed by digests."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from importlib.metadata import version

from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guichet.llm.arrow import map_pieces
from guichet.llm.tables import staged
from guichet.sources.paths import path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
# Pieces whose counts a worker remembers; beyond that it starts again.
MAX_PIECES = 1_000_000
# Longer texts are cut into parts of about this many characters.
PART_CHARS = 1 << 20
# White space as the byte-level pattern sees it. A token always starts where it follows another character.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_START = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")


class TokenCounter:
    """Counts tokens as the file's own library does, without added special tokens.

    A byte-level BPE never joins a word with the white space after it, so
    the count of a text is the sum over its pieces, and each distinct piece
    is encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, path: str, content: bytes | None = None):
        if content is None:
            with open(path, "rb") as file:
                content = file.read()
        self._known: dict[str, int] = {}
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
            self._by_piece = False
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self._by_piece = _splits_at_space(json.loads(tokenizer.to_str()))

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if not self._by_piece:
            return self._encode(texts)
        return [sum(map(self._count_part, _parts(text))) for text in texts]

    def _count_part(self, text: str) -> int:
        pieces, known = _PIECE.findall(text), self._known
        if len(known) > MAX_PIECES:
            known.clear()
        if new := [piece for piece in set(pieces) if piece not in known]:
            known.update(zip(new, self._encode(new)))
        return sum(map(known.__getitem__, pieces))


def _parts(text: str) -> Iterator[str]:
    """A text in parts that begin where a token does."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := _START.search(text, start + PART_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _splits_at_space(spec: dict) -> bool:
    """Whether tokens never reach from a character over the white space after it."""
    before = spec.get("pre_tokenizer") or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not spec.get("normalizer")
    return plain and not any(
        t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{_SPACE}]", t["content"]) for t in spec.get("added_tokens", ())
    )


# Tokenizers that a worker has loaded, by version.
_COUNTERS: dict[str, TokenCounter] = {}


def _counter(version: str, path: str, content: Broadcast[bytes]) -> TokenCounter:
    if version not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[version] = TokenCounter(path, content.value)
    return _COUNTERS[version]


def tokenizer_version(path: str, content: bytes) -> str:
    """Digest of a vocabulary file and the version of the library that reads it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    return f"{library}-{version(library)}-{hashlib.sha256(content).hexdigest()}"


def content_digest(text: Column) -> Column:
    """32-byte digest of a text; null is an empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def token_counts(documents: DataFrame, tokenizer_path: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every document.

    ``cache_dir`` holds counts by tokenizer version and content digest.
    Only digests that it lacks are encoded, once each, and appended to it.
    Whole texts are counted; null counts as empty. Repeated rows stay rows
    of their own. ``tokenizer_path`` is a file of a few megabytes on the
    driver. Its content is sent to the executors and names the version, so
    files of one name, or one changed in place, are told apart.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    tokenizer = tokenizer_version(tokenizer_path, content)
    sent = spark.sparkContext.broadcast(content)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = documents.select(F.col(id_col).alias("_id"), text.alias("_text"), content_digest(F.col(text_col)).alias("digest"))
    sizes = staged(keyed.select("_id", "digest", F.octet_length("_text").cast("long").alias("n_bytes")), "text-digests")
    # One row stands for each digest: the digest alone would send all copies of a text to one task.
    wanted = sizes.groupBy("digest").agg(F.min("_id").alias("_id"))
    if path_exists(spark, cache_dir):
        wanted = wanted.join(_cached(spark, cache_dir, tokenizer), "digest", "left_anti")
    wanted = staged(wanted, "uncounted-texts")
    same = (keyed["digest"] == wanted["digest"]) & keyed["_id"].eqNullSafe(wanted["_id"])
    missing = keyed.join(wanted, same, "left_semi").select("digest", "_text")
    schema = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
    counted = map_pieces(missing, lambda c: {"digest": c["digest"], "n_tokens": _counter(tokenizer, tokenizer_path, sent).counts(c["_text"])}, schema)
    counted = counted.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    counted.select(F.lit(tokenizer).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    return sizes.join(_cached(spark, cache_dir, tokenizer), "digest").select(F.col("_id").alias(id_col), "n_bytes", "n_tokens")


def _cached(spark, cache_dir: str, tokenizer: str) -> DataFrame:
    """Counts of one tokenizer; runs that counted the same text at once leave it twice."""
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == tokenizer)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
