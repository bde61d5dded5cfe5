"""Word scores against plain counts, and the suffix tree on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plowline.llm import word_counts
from plowline.llm.long_contexts import score_texts
from plowline.llm.suffix_tree import fit_suffix_tree
from plowline.llm.words import Texts
from plowline.llm.word_counts import word_familiarity


def tokens(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), ""]


@pytest.mark.parametrize("chunk", [1_500_000, 40])
def test_word_scores_equal_plain_counts(documents, by_id, odd_texts, monkeypatch, chunk):
    monkeypatch.setattr(word_counts, "_CHUNK", chunk)
    chance = random.Random(8)
    texts = odd_texts + [
        " ".join(chance.choice(["the", "The", "of", "snow", str(chance.randrange(300))]) for _ in range(chance.randrange(90)))
        for _ in range(80)
    ]
    docs = documents(texts).withColumn("trains", F.col("doc_id") % 4 != 0)
    counts = Counter(token for number, text in enumerate(texts) if number % 4 for token in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    rows = by_id(word_familiarity(docs))
    assert len(rows) == len(texts)
    for number, text in enumerate(texts):
        own = tokens(text)
        score = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (kinds + 1))) for token in own)
        row = rows[number]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[token] > 0 for token in own), total)
        assert row.word_score == pytest.approx(score)


def test_suffix_tree_predicts_unseen_texts(documents):
    chance = random.Random(9)
    syllables = ["ka", "lo", "mi", "tur", "en", "é"]
    text = lambda: " ".join("".join(chance.choices(syllables, k=3)) for _ in range(60))
    tree = fit_suffix_tree(documents([text() for _ in range(200)] + [None, ""]))
    unseen = [text() for _ in range(20)]
    scores = tree.scorer()(Texts(pa.array(unseen)))
    # Three of six syllables take log2(6) bits each; four bytes don't tell how many syllables a word
    # has already, so a bit more goes into whether it ends.  Bytes without context take over 25 bits a word.
    bits = -scores.sum() * math.log2(10) / sum(len(line.split()) for line in unseen)
    assert 3 * math.log2(6) - 0.2 < bits < 3 * (math.log2(6) + 1)
    other = tree.scorer()(Texts(pa.array([line[::-1] for line in unseen])))
    assert (other < scores).all()


def test_chances_add_up_to_one(documents):
    tree = fit_suffix_tree(documents(["abcabcabd" * 40, "xyz" * 30, "\x00\x01"]))
    assert tree.chances.sum(axis=1) == pytest.approx(np.ones(len(tree.chances)))
    assert len(tree.chances) > 3
    score = tree.scorer()
    empty, one = score(Texts(pa.array([None, "a"])))
    assert empty < 0 and one < 0
    letters = [bytes([byte]) for byte in range(256) if not 65 <= byte <= 90]
    firsts = score(Texts(pa.array([letter + b"q" for letter in letters], pa.binary())))
    assert np.isfinite(firsts).all()


def test_empty_tables(documents):
    docs = documents(["a"]).withColumn("trains", F.lit(True)).limit(0)
    assert word_familiarity(docs).count() == 0
    assert fit_suffix_tree(docs).scorer()(Texts(pa.array(["a"]))) < 0


def test_contexts_of_a_small_share_are_learned(documents, by_id, odd_texts):
    chance = random.Random(4)
    letters = lambda size: "".join(chance.choices("abcdefghijklmnop", k=size))
    # Made-up texts: after "rstuv" comes the letter before it, six bytes back, which four bytes do not tell.
    texts = [letters(3000) + "".join(letters(9) + first + "rstuv" + first for first in "xyz" * 8) for _ in range(60)]
    docs = documents(texts + odd_texts).withColumn("trains", F.col("doc_id") % 6 != 0)
    tree = fit_suffix_tree(docs.where("trains"))
    rows = by_id(score_texts(docs, tree))
    assert len(rows) == len(texts + odd_texts) and all(row.score < 0 for row in rows.values())
    short = tree.scorer()(Texts(pa.array(texts)))
    # Each of 24 letters was one of three before and is all but certain now.
    assert all(rows[number].score > short[number] + 24 * math.log10(3) * 0.7 for number in range(0, 60, 6))
