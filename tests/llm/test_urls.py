"""Address rules against a plain version, and verdicts of the character models."""

import re

import pytest

from stockroom.llm.urls import RULES, judge_urls, judge_urls_job


def by_rules(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def check(pages, rows):
    urls = dict(pages)
    assert len(rows) == len(pages)
    for r in rows:
        host, path, rule, verdict = by_rules(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_odd_addresses(spark):
    urls = [
        None, "", "no scheme", "://", "http://", "HTTP://A.Example.NET/en/x", "http://example.net/EN/", "http://net/", "http://notnet",
        "http://xnet/", "http://a.net?x=/", "http://b.org/fr/#a", "http://example.com/de/?q", "x://y://z/a", "http://é.net/ü",
        "http://example.com/de", "http://a.com/x\ny?z", "http://b.org/fr/#a",
    ]
    pages = list(enumerate(urls))
    df = spark.createDataFrame([(i, u, "x") for i, u in pages], "page_id long, url string, gram string")
    check(pages, judge_urls(df).collect())
    assert judge_urls(df.limit(0)).count() == 0
    assert {r.rule for r in judge_urls(df, rules=()).collect()} == {None}


def test_spelling(spark):
    # Addresses made up for the test.
    good = [f"http://news{i}.garden.com/{w}/{i}" for i in range(200) for w in ("tea", "roses")]
    bad = [f"http://casino-{w}{i}.com/{i}" for i in range(100) for w in ("win", "royal")]
    df = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    got = [r.verdict for r in judge_urls(df).orderBy("page_id").collect()]
    assert got[: len(good)].count("block") <= 0.02 * len(good)
    assert got[len(good):] == ["block"] * len(bad)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_on_extracts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = [tuple(r) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect()]
    if len(dict(pages)) == len(pages):
        check(pages, judge_urls_job(spark, root).collect())
