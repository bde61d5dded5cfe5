"""URL verdicts against every rule tried in turn."""

from __future__ import annotations

import re

import xxhash

from plowline.llm.url_filter import DigestArray, filter_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/")]
URLS = [
    None, "", "no scheme.org/", "http://org", "http://ORG/", "https://a.Example.ORG/es/1?x#y", "http://example.org/en/1",
    "http://badexample.org/es/2", "x://u.com/FR/", "x://u.com/fr/a://b", "http://example.org?/es/", "://.org./x", "http://a.com/fr",
    "http://example.org/en/2#/en/1", "http:///x", "http://é.org/ü", "http://a.org\n/es/",
]


def plain(url: str | None) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fits = [
        (len(domain + start), domain + start, verdict)
        for verdict, domain, start in RULES
        if (host == domain or host.endswith("." + domain)) and path.startswith(start)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_trying_every_rule(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").selectExpr("*", "1 AS rule")
    rows = filter_urls(pages, RULES).collect()
    assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in rows} == {
        number: plain(url) for number, url in enumerate(URLS)
    }
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_no_rules_leave_the_default(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert filter_urls(pages, [], default="block").first().verdict == "block"


def test_equal_digests_are_told_apart_by_their_strings(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda text: len(text))
    path = str(tmp_path / "array")
    DigestArray.write(path, {"aa": 0, "bb": 1, "cc": 0, "d": 1})
    array = DigestArray(path)
    found = array.find([b"aa", b"bb", b"cc", b"dd", b"d", b"eee"])
    assert [place >= 0 for place in found] == [True, True, True, False, True, False]
    assert [int(array.flags[place]) for place in found[[0, 1, 2, 4]]] == [0, 1, 0, 1]
