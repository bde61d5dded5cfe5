"""The audit against one in plain Python, with digests that all tell terms apart and with some that do not."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from plowline.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, item string, value string, digest string, rank long"


def plain_audit(rows, least_docs, top):
    docs = defaultdict(Counter)
    counts = defaultdict(Counter)
    for text, lang, source in ((row[0] or "", row[1] or "", row[2] or "") for row in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang in docs:
        kept = {term for term, n in docs[lang].items() if n >= least_docs}
        groups = {source: {term: own[term] for term in kept} for (of, source), own in counts.items() if of == lang}
        whole = {term: sum(own[term] for own in groups.values()) for term in kept}

        def shares(own):
            total = sum(own.values())
            return {term: 1 + 1_000_000_000 * (n + 5) // (total + 5 * len(kept)) for term, n in own.items()}

        base, of = shares(whole), {source: shares(own) for source, own in groups.items()}
        for source, own in of.items():
            pairs = [(sum(abs(own[term] - other[term]) for term in kept), name) for name, other in of.items() if name != source]
            terms = [(own[term] - base[term], term) for term in kept if groups[source][term] and own[term] > base[term]]
            order = lambda entry: (-entry[0], entry[1].encode())
            for part, entries in (("pair", sorted(pairs, key=order)), ("term", sorted(terms, key=order)[:top])):
                found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(entries, 1)}
    return found


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_equals_a_plain_audit(spark, digest_bits, odd_texts):
    chance = random.Random(8)
    words = [*"abcdefghijklmnop", "Wort", "wort", "né", "NÉ", "雪", "x_y", "a1b", "l" * 300]
    # Made-up languages: one with a hot source, one whose terms are all rare, one with a single source.
    rows = [(" ".join(chance.choices(words, k=chance.randint(0, 40))), "en", chance.choice(["s1", "s1", "s2", None, "ß"])) for _ in range(90)]
    rows += [(text, "odd", f"s{number % 4}") for number, text in enumerate(odd_texts)] + [("one two", None, "only"), ("one two", None, "only"), (None, "xx", None)]
    frame = spark.createDataFrame([(number, *row, "x", "x", "x", 0) for number, row in enumerate(rows)], SCHEMA).repartition(3)
    found = [tuple(row) for row in audit_sources(frame, 3, 8, digest_bits).collect()]
    expected = plain_audit(rows, 3, 8)
    assert len(found) == len(expected) and set(found) == expected


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
