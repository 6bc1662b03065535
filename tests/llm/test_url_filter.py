"""URL verdicts against a plain search of all rules."""

from __future__ import annotations

import itertools

from terrasift.llm import url_filter
from terrasift.llm.url_filter import RULES, judge_urls


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest
    for c in "/?#":
        host = host.split(c, 1)[0]
    path = rest[len(host):].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fit)[1] if fit else None, max(fit)[2] if fit else "allow"


def test_verdicts(spark):
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "x.net", "net", "É.net", "example.com.", "", "..com", "com:80"]
    paths = ["", "/", "/en", "/en/", "/en/a/en/", "/es/?q=/fr/", "/fr/#x", "?/en/", "#://a.net/fr/", "/EN/", "//en/"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "example.com/en/", "a://b://net/es/", "x://" + "a." * 3000 + "net/es/\n" + "b" * 9000]
    rules = [*RULES, ("net", "/e", "block"), ("a.www.example.com", "/en", "block")]
    pages = spark.createDataFrame([(i // 2, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, rule string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = judge_urls(pages, listed).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i // 2, *plain(u, rules))) for i, u in enumerate(urls))
    assert judge_urls(pages.limit(0), listed).collect() == []
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_rules_that_share_a_hash_prefix(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "HASH_PREFIX", 1)
    rules = spark.createDataFrame([(f"h{i}.org", "/", "block") for i in range(60)], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"https://h{i}.org/x") for i in range(90)], "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == {
        i: (f"h{i}.org/", "block") if i < 60 else (None, "allow") for i in range(90)}
