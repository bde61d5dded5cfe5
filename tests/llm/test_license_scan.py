"""Licence phrases against a plain search, and notices in whole, changed and absent."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plowline.llm.license_scan import PHRASES, TEMPLATES, SuffixAutomaton, scan_licenses


def plain(text: str | None) -> tuple:
    text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [
        (at, label) for label, phrase in PHRASES.items() for at in range(len(words))
        if words[at : at + len(phrase.split())] == phrase.split()
    ]
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_search(documents, by_id, odd_texts):
    chance = random.Random(4)
    pieces = ["under", "the", "MIT", "License", "Apache", "License,", "version", "2", "CC-BY", "NC", "by", "É", "\n", "(cc)"]
    texts = odd_texts + [" ".join(chance.choices(pieces, k=chance.randrange(60))) for _ in range(300)]
    texts += ["CC BY-NC", "under the mit license", "Under\tthe MIT license under the mit-license"]
    rows = by_id(scan_licenses(documents(texts)))
    assert {number: tuple(row)[1:6] for number, row in rows.items()} == {
        number: plain(text) for number, text in enumerate(texts)
    }


def test_notices_count_when_mostly_there(documents, by_id):
    notice = dict(TEMPLATES)["mpl-2"]
    changed = notice.replace("Source Code Form", "Source Code File")
    half = notice[: len(notice) // 2]
    rows = by_id(scan_licenses(documents([f"x {notice} y", f"// {changed}", half, "the terms of this form", notice[::-1]])))
    assert [rows[number].labels for number in range(5)] == ["mpl-2", "mpl-2", "", "", ""]
    assert rows[0].score == 1.0 and 0.75 <= rows[1].score < 1 and 0 < rows[2].score < 0.75 and rows[4].score == 0


def test_a_short_notice_counts_where_a_longer_one_goes_on(documents, by_id):
    short = "Licensed under the Apache License, Version 2.0."
    rows = by_id(scan_licenses(documents([f"A word. {short} The code is new.", f"{short} x y {short}", None])))
    assert rows[0].score == rows[1].score == 1.0
    assert [tuple(notice) for notice in rows[0].notices] == [("apache-2", 2, 9, 1.0)]
    assert [(notice.first_word, notice.last_word) for notice in rows[1].notices] == [(0, 7), (10, 17)]
    assert rows[2].notices == []


def test_an_empty_table_and_repeated_rows(documents):
    docs = documents(["Released under the MIT License."]).withColumn("labels", F.lit("a clashing name"))
    assert scan_licenses(docs.limit(0)).count() == 0
    assert [row.labels for row in scan_licenses(docs.union(docs)).collect()] == ["mit", "mit"]


def test_runs_of_each_sequence_equal_a_plain_search():
    chance = random.Random(5)
    for least in [1, 2, 3] * 70:
        sequences = [chance.choices(range(3), k=chance.randrange(1, 9)) for _ in range(3)]
        text = chance.choices(range(4), k=12)
        wanted = []
        for name, words in enumerate(sequences):
            for shift in range(-len(words), len(text)):
                size = 0
                for at in range(shift, shift + len(words) + 1):
                    if 0 <= at < len(text) and at - shift < len(words) and text[at] == words[at - shift]:
                        size += 1
                    else:
                        if size >= least:
                            wanted.append((at, size, name, at - shift - 1))
                        size = 0
        found = list(SuffixAutomaton(sequences).runs(text, least))
        assert sorted(found) == sorted(wanted)
        assert [end for end, *_ in found] == sorted(end for end, *_ in wanted)
