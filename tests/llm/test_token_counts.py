"""Token counts against the tokenizer libraries, and reuse of stored counts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from plowline.llm import token_counts
from plowline.llm.token_counts import count_tokens
from plowline.llm.words import Texts


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(name, documents, by_id, odd_texts):
    if name.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    else:
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    chance = random.Random(2)
    pieces = ["the", "The", "snow", "isn't", "ß", "雪", "12", "3.5", "a.", "b,", "--", "'s", " ", "  ", "\n", "\t", "\u00a0",
              "\u3000", "\u2028", "é", "à", "<|endoftext|>", "🚚", ".", ",", "\x1f", "\u0085"]
    texts = odd_texts[:4] + odd_texts[5:] + [
        "".join(chance.choice(pieces) + chance.choice([" ", " ", ""]) for _ in range(chance.randrange(60))) for _ in range(300)
    ]
    rows = by_id(count_tokens(documents(texts), tokenizer_path(name)))
    assert {number: (row.n_bytes, row.n_tokens) for number, row in rows.items()} == {
        number: (len((text or "").encode()), len(encode(text or ""))) for number, text in enumerate(texts)
    }


def test_only_texts_without_a_stored_count_are_encoded(documents, tmp_path, monkeypatch, spark):
    encoded = []
    real = token_counts.encode_counts
    monkeypatch.setattr(
        token_counts, "encode_counts", lambda texts, *rest: encoded.append(texts.count()) or real(texts, *rest)
    )
    path, cache = tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "cache")
    first = count_tokens(documents(["a b", "a b", "c", None]), path, cache).collect()
    second = count_tokens(documents(["a b", "d", "", "c"]), path, cache).collect()
    other = count_tokens(documents(["a b"]), tokenizer_path("word_bpe_49k.json"), cache).collect()
    assert encoded == [3, 1, 1]
    assert sorted(row.n_tokens for row in first) == [0, 1, 2, 2]
    assert sorted(row.n_tokens for row in second) == [0, 1, 1, 2]
    assert len(other) == 1
    assert spark.read.parquet(cache).count() == 5


def test_empty_table(documents):
    assert count_tokens(documents(["a"]).limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_pieces_begin_with_texts_and_where_no_token_crosses():
    for texts, starts in ((["", "ab cd  e.", None, " x", "y"], [0, 2, 5, 8, 9, 11]), (["", None], [])):
        assert token_counts.piece_starts(Texts(pa.array(texts, pa.string()))).tolist() == starts
