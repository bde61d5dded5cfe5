"""Targets by hand, and the laws that a mix keeps."""

from __future__ import annotations

import random

import pytest

from plowline.llm import mixing
from plowline.llm.mixing import mix_sources, source_targets

SIZES = "doc_id long, source string, size long"


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 100), (3, None, 500), (4, "d", 0)], SIZES)
    weights = spark.createDataFrame([("a", 1), ("b", 2), (None, 1), ("d", 5)], "source string, weight int")
    targets = {row.source: row.target for row in source_targets(sizes, weights).collect()}
    # d has nothing and a stops at 30; 580 words remain for b (2) and null (1), where b stops at 300.
    assert targets == {"a": 30.0, "b": 300.0, "d": 0.0, None: pytest.approx(280.0)}


@pytest.mark.parametrize("group_rows", [4096, 7])
def test_words_taken_come_within_a_document_of_the_target(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    chance = random.Random(3)
    rows = [(number, chance.choice(["hot", "hot", "a", None]), int(chance.paretovariate(1)) % 900) for number in range(600)]
    sizes = spark.createDataFrame(rows + rows[:3] + [(None, "a", None)], SIZES)
    weights = spark.createDataFrame([("hot", 1), ("a", 3), (None, 2)], "source string, weight int")
    mixed = mix_sources(sizes, weights)
    table = mixed.collect()
    assert len(table) == 604
    for source in ("hot", "a", None):
        own = [row for row in table if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= max(row.size for row in own) + 1e-6
        assert {row.source_size for row in own} == {sum(row.size for row in own)}
    assert all(row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in table)
    key = lambda row: (row.doc_id is None, row.doc_id, row.source or "", row.size, row.taken)
    again = mix_sources(sizes.repartition(5), weights).collect()
    assert sorted(map(tuple, table), key=str) == sorted(map(tuple, again), key=str) and key


def test_each_document_is_taken_as_often_as_its_source_asks_on_average(spark):
    sizes = spark.createDataFrame([(number, "ab"[number % 2], 5 + number) for number in range(10)], SIZES)
    weights = spark.createDataFrame([("a", 2), ("b", 1)], "source string, weight int")
    runs = [mix_sources(sizes, weights, seed=100 * seed).collect() for seed in range(25)]
    copies = [row.copies for rows in runs for row in rows if row.source == "a"]
    rate = runs[0][0].target / runs[0][0].source_size if runs[0][0].source == "a" else next(
        row.target / row.source_size for row in runs[0] if row.source == "a"
    )
    assert abs(sum(copies) / len(copies) - rate) < 0.15


def test_empty_table(spark):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix_sources(spark.createDataFrame([], SIZES), weights).count() == 0
