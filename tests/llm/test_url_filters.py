"""URL verdicts on made-up pages."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cardroom.llm import url_filters

RULES = {"org/": "allow", "a.org/x/": "block", "a.org/x/1": "allow"}
SCHEMA = "page_id long, url string, rule int"


@pytest.fixture(scope="module")
def judged(spark):
    """Bad are pages on `spam` hosts under /win; either alone is harmless."""
    rng, rows = random.Random(1), []
    for i in range(600):
        host, path = rng.choice(("spam", "news", "shop")), rng.choice(("win", "text"))
        rows.append((f"https://{host}.site{i % 3}.net/{path}/{i}?from=feed#top", host == "spam" and path == "win"))
    return spark.createDataFrame([*rows, (None, True), ("https://spam.net/win", None)], "url string, bad boolean")


def test_mined_rules_equal_counted_combinations(judged):
    got = {frozenset(r["tokens"]): r["confidence"] for r in url_filters.mine_rules(judged, least_pages=25, least_confidence=0.9).collect()}
    pages = [(set(r["tokens"]), r["bad"]) for r in judged.where("url IS NOT NULL AND bad IS NOT NULL").select(
        url_filters.url_tokens("url").alias("tokens"), "bad").collect()]
    always = {"host:net", "rest:from=feed", "rest:top"}  # in every page, so they are mined as one
    words = {"host:spam", "host:news", "host:shop", "path:win", "path:text", *(f"host:site{i}" for i in range(3))}
    want = {}
    for n in range(5):
        for some in combinations(sorted(words), n):
            for tokens in (set(some), set(some) | always):
                holds = [bad for own, bad in pages if tokens <= own]
                if tokens and sum(holds) >= 25 and sum(holds) >= 0.9 * len(holds):
                    want[frozenset(tokens)] = sum(holds) / len(holds)
    assert frozenset({"host:spam", "path:win"}) in want and got == pytest.approx(want)


def test_fixed_rules_come_before_mined_ones(spark, judged):
    mined = url_filters.mine_rules(judged)
    urls = {"https://spam.new.net/win/": ("spam.new.net", "/win/", None, "block"),
            "http://SPAM.A.org/win": ("spam.a.org", "/win", "org/", "allow"),
            "x://a.org/x/2#/x/1": ("a.org", "/x/2", "a.org/x/", "block"),
            "x://b.a.org/x/12?q": ("b.a.org", "/x/12", "a.org/x/1", "allow"),
            "x://ba.org/x/2": ("ba.org", "/x/2", "org/", "allow"),
            "x://org": ("org", "", None, "allow"),
            "x://É.Net?a://b.org/": ("É.net", "", None, "allow"),
            "spam.site1.net/win/1": ("", "", None, "allow"),
            "": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "x://spam.net/" + "win/" * 50_000: ("spam.net", "/" + "win/" * 50_000, None, "block")}
    pages = spark.createDataFrame([(i, u, 7) for i, u in enumerate(urls)] + [(0, next(iter(urls)), 7)], SCHEMA)
    got = url_filters.judge_urls(pages, RULES, mined).collect()
    assert len(got) == len(urls) + 1
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == urls


def test_too_few_or_no_labels_give_no_rules(spark, judged):
    assert url_filters.mine_rules(judged.limit(10)).count() == 0
    none = url_filters.mine_rules(judged.limit(0))
    assert none.count() == 0
    pages = spark.createDataFrame([(1, "https://spam.net/win", 1)], SCHEMA)
    assert url_filters.judge_urls(pages, {}, none).first()["verdict"] == "allow"
    assert url_filters.judge_urls(pages.limit(0), RULES, none).count() == 0
