"""Planted benchmark items: whole, with words replaced, and near misses."""

from __future__ import annotations

import itertools
import random

from plowline.llm.decontamination import MASKS, find_benchmark_items, without_benchmark_items


def test_items_are_found_also_with_words_replaced(spark, documents, odd_texts):
    chance = random.Random(6)
    word = lambda: "".join(chance.choices("abcdefgh", k=5))
    items = [" ".join(word() for _ in range(chance.randrange(16, 50))) for _ in range(40)] + [None, "", "two words"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts, wanted = list(odd_texts), set()
    for number, item in enumerate(items[:40]):
        words = item.upper().split() if number % 2 else item.split()
        if number % 4 < 2:
            for at in range(number % 9, len(words), 9):
                words[at] = "REPLACED"
        wanted.add((len(texts), number))
        texts.append(" ".join([*(word() for _ in range(50)), *words, *(word() for _ in range(9))]))
        texts.append(" ".join([*words[:6], word(), word(), *words[9:14], word()]))
    docs = documents(texts)
    for block_words in (500_000, 60):
        found = find_benchmark_items(docs, benchmark, block_words).collect()
        assert {(row.doc_id, row.item_id) for row in found} == wanted and len(found) == len(wanted)
        kept = {row.doc_id for row in without_benchmark_items(docs, benchmark, block_words).collect()}
        assert kept == set(range(len(texts))) - {doc for doc, _ in wanted}


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "a " * 30)], "item_id long, text string")
    assert find_benchmark_items(documents(["b"]).limit(0), benchmark).count() == 0
    assert find_benchmark_items(documents(["b"]), benchmark.limit(0)).count() == 0
    assert without_benchmark_items(documents(["b"]), benchmark.limit(0)).count() == 1


def test_any_two_words_of_sixteen_may_be_replaced():
    for replaced in itertools.combinations(range(16), 2):
        assert any(
            not any(mark == "1" and start + place in replaced for place, mark in enumerate(mask))
            for mask in MASKS for start in range(17 - len(mask))
        )


def test_short_items_are_found_by_all_their_words(spark, documents):
    """Made-up questions: of nine words, repeated without an id, of one word, and one of eleven words that is cut short."""
    benchmark = spark.createDataFrame(
        [(1, "What is the name of the river in Astana?"), (None, "what is the name of the river in Astana"), (2, "Yes."),
         (3, "a b c d e f g h i j k"), (4, None), (5, "")], "item_id long, text string")
    docs = documents(["so what IS the name, of the river in astana then", "What is the name of a river in Astana?", "yes", "a b c d e f g h i j", None])
    found = find_benchmark_items(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id or 0, row.equal_words) for row in found) == [(0, 0, 9), (0, 1, 9), (2, 2, 1)]
    assert {row.doc_id for row in without_benchmark_items(docs, benchmark).collect()} == {1, 2, 3, 4}


def test_repetitive_items_in_repetitive_texts(spark, documents):
    """One word over and over meets itself at every pair of places; each item still is one match."""
    benchmark = spark.createDataFrame(
        [(1, "again " * 40), (2, "again " * 3), (3, "again " * 3), (4, "again and " * 10)], "item_id long, text string")
    found = find_benchmark_items(documents(["again " * 50_000, "again " * 2, "and again"]), benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.equal_words) for row in found) == [(0, 1, 40), (0, 2, 3), (0, 3, 3)]
