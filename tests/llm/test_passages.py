"""Removed passages against every string of every text, and the suffix array against sorting."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from plowline.llm import passages
from plowline.llm.passages import removal_digests, without_repeated_passages
from plowline.llm.suffix_array import common_prefixes, suffix_array


def plain(texts: list[str | None]) -> dict[int, tuple]:
    seen, found = set(), {}
    for number, text in enumerate(texts):
        raw = (text or "").encode()
        strings = [raw[at : at + 50] for at in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for at, string in enumerate(strings):
            if string in seen:
                gone[at : at + 50] = True
        seen.update(strings)
        if gone.any():
            runs = int((np.diff(np.concatenate([[0], gone.view(np.int8)])) == 1).sum())
            raw = bytes(byte for byte, out in zip(raw, gone, strict=True) if not out)
        else:
            runs = 0
        found[number] = (len(gone), int(gone.sum()), runs, hashlib.sha256(raw).hexdigest())
    return found


def made_up(seed: int) -> list[str]:
    """Texts of invented letters that share passages of lengths around the limit."""
    chance = random.Random(seed)
    letters = lambda size: "".join(chance.choices("abcdefgh é\n", k=size))
    shared = [letters(chance.choice([47, 48, 49, 50, 51, 52, 90, 400])) for _ in range(12)] + ["ab" * 60, "z" * 130]
    texts = []
    for _ in range(90):
        parts = [chance.choice(shared) if chance.random() < 0.5 else letters(chance.randrange(60)) for _ in range(chance.randrange(7))]
        texts.append("".join(parts))
    return texts + chance.choices(texts, k=15)


@pytest.mark.parametrize("seed, sorted_bytes", [(1, 1 << 20), (2, 300)])
def test_removed_bytes_equal_those_of_a_plain_search(documents, by_id, odd_texts, monkeypatch, seed, sorted_bytes):
    monkeypatch.setattr(passages, "SORTED_BYTES", sorted_bytes)
    texts = made_up(seed) + odd_texts + odd_texts
    rows = by_id(removal_digests(documents(texts)))
    found = {number: tuple(row)[1:] for number, row in rows.items()}
    assert found == plain(texts)
    assert sum(removed > 0 for _, removed, *_ in found.values()) > 30


def test_a_passage_of_every_text_is_dealt_out_by_string(documents, by_id, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED", 20)
    monkeypatch.setattr(passages, "SAMPLED", 1)
    chance = random.Random(5)
    letters = lambda size: "".join(chance.choices("abcdefgh", k=size))
    # Made-up texts: one passage with other letters around it each time, some of them alike for a while.
    passage, edges = letters(120), [letters(30) for _ in range(6)]
    texts = [letters(40) + chance.choice(edges)[chance.randrange(30) :] + passage + letters(60) for _ in range(150)]
    docs = documents(texts)
    anchors = passages._shared_anchors(docs, docs.select("doc_id").limit(0))
    crowded = passages._crowded_anchors(docs, anchors)
    sizes = passages._different_stretches(docs, anchors, crowded).groupBy("anchor").count()
    assert len(crowded) and sizes.agg({"count": "max"}).first()[0] < 20
    assert {number: tuple(row)[1:] for number, row in by_id(removal_digests(docs)).items()} == plain(texts)


def test_texts_stay_whole_characters_and_rows_stay(documents):
    # The first byte of ñ continues the pattern of é, so only its second byte would stay.
    passage = "é" * 40
    docs = documents([(1, "x" + passage), (2, "ü" + passage + "ñ"), (3, None), (None, passage), (4, "short")])
    left = without_repeated_passages(docs)
    assert left.schema == docs.schema
    rows = {row.doc_id: (row.text, row.n_chars) for row in left.collect()}
    assert rows == {1: ("x" + passage, 41), 2: ("ü", 1), 3: (None, 0), None: (passage, 40), 4: ("short", 5)}
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_suffix_arrays_are_sorted():
    chance = np.random.default_rng(0)
    for turn in range(300):
        data = chance.integers(1, (3, 5, 256)[turn % 3], chance.integers(1, 60)).astype(np.uint8)
        raw, depth = data.tobytes(), (50, 8, 13)[turn % 3]
        order = suffix_array(data, depth)
        suffixes = [raw[at : at + depth] for at in order]
        assert sorted(order) == list(range(len(raw))) and suffixes == sorted(suffixes)
        shared = common_prefixes(data, order, depth)
        for place in range(1, len(raw)):
            pair = suffixes[place - 1 : place + 1]
            if min(map(len, pair)) == depth:
                assert shared[place] == next((at for at in range(depth) if pair[0][at] != pair[1][at]), depth)
