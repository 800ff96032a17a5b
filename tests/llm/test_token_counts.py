"""Token counts and their cache, against whole-text encoding."""

import os
import shutil

import pytest
from tokenizers import Tokenizer

from guichet.llm import token_counts

ODD = ["", " ", "a  b", "a \n b\n\n", "\u00a0x\u2003 y", "\x1cx \x85z", "<|endoftext|>", "end<|endoftext|> of <|endoftext|>", "it's we'll 'S", "12 345", "🙂 🙂🙂", "a\r\n\tb   ", "\u200bq \u200b"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _whole(folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_other_tokenizers_encode_whole_texts(folder):
    assert not token_counts.TokenCounter(os.path.join(folder, "word_bpe_49k.json"))._by_piece
    assert token_counts.TokenCounter(os.path.join(folder, "piece_bpe_32k.model")).counts(["", "a word"])[0] == 0


def test_files_of_one_name_and_changed_files_are_told_apart(spark, folder, workdir):
    docs = spark.createDataFrame([(1, "Unverständlichkeiten naïvement 1234567 !!")], "doc_id long, text string")
    path = f"{workdir}/tokenizer.json"
    found = []
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.json"):
        shutil.copy(os.path.join(folder, name), path)
        found.append(token_counts.token_counts(docs, path, f"{workdir}/cache").first()["n_tokens"])
        assert found[-1] == token_counts.TokenCounter(os.path.join(folder, name)).counts(["Unverständlichkeiten naïvement 1234567 !!"])[0]
    assert found[0] != found[1]
    assert spark.read.parquet(f"{workdir}/cache").count() == 2
