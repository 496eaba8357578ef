"""Verdicts on urls against rules applied one by one, and the learning of host reputations."""

import re

import pytest

from mealgrid.llm.reputation import host_reputation, judge_urls

# Made-up urls: ports, missing parts, marks in odd places.
URLS = ["http://A.Shop.example.NET/en/1", "https://shop.example.net", "http://example.net/en/", "x://net/", "ftp://notnet/en/",
        "http://b.example.com/de/9?to=http://c.net/", "http://b.example.com?x/de/", "http://d.org/fr/#top", "http://d.org/FR/",
        "no scheme.net/", "", None, "://", "http:///en/", "http://ÄB.org/fr/ü", "a\nb://x.net/\n", "http://x.net:80/en/", "http://.net/"]
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
         ("shop.example.net/", "allow"), ("shop.example.net/", "block")]


def expected(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), len(name), verdict == "block", rule, verdict))
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x"), (None, URLS[1], None)],
                                  "page_id long, url string, host string")
    outcomes = spark.createDataFrame([], "page_id long, bad boolean")
    rules = spark.createDataFrame(RULES + [(None, "block")], "rule string, verdict string")
    got = judge_urls(pages, outcomes, rules).collect()
    assert len(got) == len(URLS) + 2
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(r.url), r.url
    assert judge_urls(pages.limit(0), outcomes, rules).count() == 0


def test_bad_host_is_blocked_and_pulls_its_domain(spark):
    counts = [("spam.farm.com", 40, 39), ("more.farm.com", 40, 38), ("new.farm.com", 0, 0), ("one.farm.com", 1, 0)]
    counts += [(f"www.site{i}.com", 40, i % 3) for i in range(30)] + [("fresh.org", 0, 0), ("lone.co.uk", 1, 1)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(counts, "host string, known long, bad long")).collect()}
    assert len(found) == len(counts)
    assert found["spam.farm.com"].at_least > 0.8 and found["www.site1.com"].expected < 0.1
    # Without outcomes of its own a host is judged by its domain; one page says little.
    assert found["new.farm.com"].expected > 0.5 > found["lone.co.uk"].at_least
    assert 0.3 < found["one.farm.com"].expected < found["new.farm.com"].expected
    assert found["fresh.org"].expected == pytest.approx(found["www.site1.com"].expected, abs=0.25)


def test_outcomes_decide_where_no_rule_fits(spark):
    pages = spark.createDataFrame([(i, f"http://{'bad' if i % 2 else 'good'}.example/{i}") for i in range(80)], "page_id long, url string")
    # Repeated and missing outcomes.
    outcomes = spark.createDataFrame([(i, bool(i % 2)) for i in range(60)] + [(1, False), (2, None)], "page_id long, bad boolean")
    got = judge_urls(pages, outcomes, spark.createDataFrame([], "rule string, verdict string")).collect()
    assert {r.verdict for r in got if r.page_id % 2} == {"block"} and {r.verdict for r in got if r.page_id % 2 == 0} == {"allow"}
