"""Components of near duplicates against all pairs compared."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from plowline.llm import near_duplicates
from plowline.llm.components import components
from plowline.llm.near_duplicates import first_of_each_component, near_duplicate_components


def plain(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for second, other in enumerate(sets):
        for first in range(second):
            own = sets[first]
            if own and other and 100 * len(own & other) >= 75 * len(own | other):
                low, high = sorted((component[first], component[second]))
                component = [low if name == high else name for name in component]
    return {number: (len(own), component[number]) for number, own in enumerate(sets)}


def made_up(seed: int) -> list[str]:
    """Texts of invented words with copies, chains of small changes, and passages in common."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abcdefghij", k=4))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(25):
        words = [word() for _ in range(chance.choice([1, 3, 5, 8, 40, 120]))]
        for _ in range(chance.choice([1, 1, 2, 12])):
            texts.append(" ".join(words).upper() if chance.random() < 0.2 else " \n".join(words))
            words = list(words)
            for _ in range(chance.randrange(1 + len(words) // 20)):
                words[chance.randrange(len(words))] = word()
    for _ in range(50):
        texts.append(" ".join([word() for _ in range(chance.randrange(2, 12))] + passage))
    chance.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, groupings, members, shingles", [(1, 6, 512, 2_000_000), (2, 1, 4, 2_000_000), (3, 1, 512, 150)])
def test_components_equal_those_of_all_pairs(documents, by_id, odd_texts, monkeypatch, seed, groupings, members, shingles):
    monkeypatch.setattr(near_duplicates, "GROUPINGS", groupings)
    monkeypatch.setattr(near_duplicates, "GROUP_MEMBERS", members)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", shingles)
    texts = odd_texts + made_up(seed)
    rows = by_id(near_duplicate_components(documents(texts)))
    wanted = plain(texts)
    assert {number: (row.n_shingles, row.component_id) for number, row in rows.items()} == wanted
    assert len({component for _, component in wanted.values()}) < len(texts) - 20


def test_one_of_each_component_stays(documents):
    base = " ".join(f"w{number}" for number in range(60))
    docs = documents([(5, base), (3, base + " x"), (9, "other"), (7, None), (8, None), (None, base), (9, "other")])
    left = first_of_each_component(docs)
    assert left.schema == docs.schema
    assert sorted(map(str, [row.doc_id for row in left.collect()])) == ["3", "7", "8", "9", "None"]
    assert first_of_each_component(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(at, at + 1) for at in range(100, 160)] + [(7, at) for at in range(1, 7)] + [(50, 51), (51, 52), (52, 50), (9, 9)]
    random.Random(1).shuffle(links)
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {at: 100 for at in range(100, 161)} | {at: 1 for at in range(1, 8)} | {50: 50, 51: 50, 52: 50}


def test_distinct_values_come_in_order():
    for values in ([], [5], [0, 0, -1], [-(2**63), 2**63 - 1, -(2**63)], [3, 1, 3, 2, 1]):
        assert near_duplicates._distinct(np.array(values, np.int64)).tolist() == sorted(set(values))
