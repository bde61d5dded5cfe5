"""Quality measures against a plain count, and host verdicts on built hosts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from plowline.llm.quality_rules import document_measures, judge_documents


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
    covered = {at + step for at, window in enumerate(windows) if windows.count(window) > 1 for step in range(8)}
    symbols = sum(text.count(mark) for mark in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(covered)


def test_measures_equal_a_plain_count(documents, by_id, odd_texts):
    chance = random.Random(1)
    texts = odd_texts + [
        "".join(chance.choice(["a", "b ", "c\n", "é ", "# ", "\n", " "]) for _ in range(chance.randrange(120)))
        for _ in range(150)
    ]
    rows = by_id(document_measures(documents(texts)))
    assert {number: tuple(row[2:]) for number, row in rows.items()} == {
        number: plain(text) for number, text in enumerate(texts)
    }


def test_a_host_of_failures_loses_its_other_documents(spark, by_id):
    good = " ".join(f"w{number}" for number in range(30))
    rows = [(host * 100 + number, good if number % 10 else "short", f"host{host}") for host in range(8) for number in range(40)]
    rows += [(9000 + number, "short" if number % 10 else good, "bad") for number in range(40)]
    rows += [(9900, good, None), (9901, "short", "tiny"), (9902, good, "tiny")]
    judged = by_id(judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert len(judged) == len(rows)
    assert judged[1].kept and not judged[0].kept and judged[0].base_failed
    assert not judged[9000].base_failed and not judged[9000].kept
    assert judged[9900].kept
    # Two documents, of which one fails, say little about their host.
    assert judged[9902].kept and judged[9902].host_rate < 0.5


def test_symbols_and_repeated_lines_count_against_a_host(spark, by_id):
    good = " ".join(f"w{number}" for number in range(40))
    marks = " ".join(f"a{number} <|>" for number in range(20))
    lines = "\n".join([*(f"line {number} of many" for number in range(10)), *["go back"] * 4])
    rows = [(host * 100 + number, good, f"host{host}") for host in range(8) for number in range(40)]
    rows += [(9000 + number, marks if number % 10 else good, "marks") for number in range(40)]
    rows += [(9100 + number, lines if number % 10 else good, "lines") for number in range(40)]
    judged = by_id(judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert judged[1].kept and judged[1].failures == []
    assert judged[9001].failures == ["mostly_symbols"] and judged[9101].failures == ["repeats_lines"]
    assert not any(row.base_failed for row in judged.values())
    assert not any(row.kept for number, row in judged.items() if number >= 9000)


def test_host_rates_equal_a_plain_calculation(spark, by_id):
    """Three hosts by hand: 1 of 10, 9 of 10 and 5 of 10 documents are too short."""
    good = " ".join(f"w{number}" for number in range(30))
    rows = [(host * 10 + number, "short" if number < failed else good, f"host{host}")
            for host, failed in enumerate((1, 9, 5)) for number in range(10)]
    judged = by_id(judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    # Mean 0.5, spread 0.25; squares (0.01 + 0.81 + 0.25) / 3, less 0.25 and chance 0.25 * 3 / 30.
    strength = 0.25 / (1.07 / 3 - 0.25 - 0.025) - 1
    for host, failed in enumerate((1, 9, 5)):
        assert abs(judged[host * 10].host_rates.too_short - (failed + 0.5 * strength) / (10 + strength)) < 1e-12


def test_empty_table_and_repeated_rows(documents):
    docs = documents(["a b", "a b"]).withColumn("n_words", F.lit(1))
    assert judge_documents(docs.limit(0)).count() == 0
    assert judge_documents(docs.union(docs)).count() == 4
