"""Held-out accuracy of the classifier chain on made-up insults, and odd labels."""

from __future__ import annotations

import random

from plowline.llm.toxicity import fit_chain, score_toxicity, without_toxic

CATEGORIES = ("rude", "threat", "toxic")


def made_up(count: int, seed: int) -> list[tuple]:
    """Texts of invented words, in which invented insults stand for toxic ones."""
    chance = random.Random(seed)
    rows = []
    for number in range(count):
        words = ["".join(chance.choices("abcdefg", k=4)) for _ in range(chance.randrange(5, 120))]
        rude, threat = chance.random() < 0.3, chance.random() < 0.2
        words[1:1] = [f"zorky{chance.choice('abcdef')}" for _ in range(2 * rude)] + ["vexum", "vexum"] * threat
        rows.append((seed * 10_000 + number, " ".join(words), int(rude), int(threat), int(rude or threat)))
    return rows


def test_unseen_documents_are_told_apart(spark, odd_texts):
    schema = "doc_id long, text string, rude int, threat int, toxic int"
    train, test = (spark.createDataFrame(made_up(800, seed), schema) for seed in (1, 2))
    chain = fit_chain(train.select("doc_id", "text"), train.drop("text"), CATEGORIES)
    assert [len(weights) for weights in chain.weights] == [257, 258, 259]
    truth = {row.doc_id: bool(row.toxic) for row in test.collect()}
    found = {row.doc_id: row.rejected for row in score_toxicity(test, chain).collect()}
    assert found.keys() == truth.keys()
    assert sum(found[doc] == truth[doc] for doc in truth) >= 0.98 * len(truth)
    left = without_toxic(test, chain)
    assert left.schema == test.schema
    assert {row.doc_id for row in left.collect()} == {doc for doc, rejected in found.items() if not rejected}
    odd = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    assert not any(row.rejected for row in score_toxicity(odd, chain).collect())


def test_labels_of_one_kind_or_none(spark, documents):
    docs = documents(["a b c", "d e f", None])
    labels = spark.createDataFrame([(0, 0), (1, None), (7, 1)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        rows = score_toxicity(docs, fit_chain(docs, given, ["toxic"])).collect()
        assert len(rows) == 3 and not any(row.rejected for row in rows)
