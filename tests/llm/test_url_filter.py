"""Address rules by example; the model on addresses it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelrank.llm import jobs, url_filter
from reelrank.llm.jobs import URL_RULES

CASES = [
    # address, host, path, rule, allowed by rule
    ("http://a.example.net/en/1?x=/de/#t", "a.example.net", "/en/1", "example.net/en/", True),
    ("HTTPS://EXAMPLE.NET/EN/1", "example.net", "/EN/1", "net/", False),
    ("https://net/", "net", "/", "net/", False),
    ("https://notexample.com/de/", "notexample.com", "/de/", None, None),
    ("https://m.example.com/de/x.html", "m.example.com", "/de/x.html", "example.com/de/", False),
    ("ftp://x.org/fr/", "x.org", "/fr/", "org/fr/", True),
    ("https://shop.net?q=1", "shop.net", "", None, None),
    ("see http://b.org#a://c", "b.org", "", None, None),
    ("no address", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(CASES)], "page_id long, url string, host string")
    nothing = spark.createDataFrame([], "host string, path string, allow boolean")
    got = url_filter.judge_urls(pages, URL_RULES, nothing).orderBy("page_id").collect()
    for row, (_, host, path, rule, allow) in zip(got, CASES, strict=True):
        # An untrained model allows everything.
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, "block" if allow is False else "allow")
    assert url_filter.judge_urls(pages.limit(0), URL_RULES, nothing).count() == 0


def test_model_on_held_out_addresses(spark):
    """Made-up addresses: blocked ones tend to have a betting word in the host or a tracking folder in the path."""
    choose = random.Random(4)

    def address(i: int) -> tuple[str, str, bool]:
        word = "".join(choose.choices("abcdefghijklmnop", k=6))
        bad = i % 4 == 0
        host = f"{word}{choose.choice(['casino', 'bets', 'poker'])}.com" if bad and i % 8 else f"{word}.com"
        path = f"/{'track/click' if bad and not i % 8 else choose.choice(['film', 'cast', 'news'])}/{choose.randint(1, 9999)}"
        return host, path, not bad

    rows = [address(i) for i in range(3000)]
    schema = "host string, path string, allow boolean"
    weights = url_filter.fit(spark.createDataFrame(rows[:2000] + [("x", "y", None)], schema))
    held_out = spark.createDataFrame(rows[2000:], schema)
    right = held_out.where(url_filter.model_blocks(weights, F.col("host"), F.col("path")) != F.col("allow")).count()
    assert right >= 970


def test_sites_without_a_rule_are_judged_by_their_name(spark, tmp_path):
    """Made-up sites, none of them labelled, in a folder where rules allow and in others."""
    good, bad = ("pottery-class", "m.lakeside-news", "thonthe"), ("www.casino-palace", "slots-online", "pharmacy-pills")
    pages = [(f"https://{name}.example.com/{folder}/{k}", name in good) for name in good + bad for k, folder in enumerate(("en", "es", "fr"))]
    spark.createDataFrame([(i, url) for i, (url, _) in enumerate(pages)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in jobs.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: "allow" if allow else "block" for i, (_, allow) in enumerate(pages)}


def test_repeated_labels_do_not_crowd_out_others(spark, monkeypatch):
    """Made-up addresses, each given more often than the model takes rows."""
    monkeypatch.setattr(url_filter, "MOST_LABELLED", 2)
    rows = spark.createDataFrame([("lake.com", "/a", True), ("poker.com", "/b", False)] * 5, "host string, path string, allow boolean")
    blocked = url_filter.model_blocks(url_filter.fit(rows), F.col("host"), F.col("path"))
    assert {(r.host, r.blocked) for r in rows.select("host", blocked.alias("blocked")).collect()} == {("lake.com", False), ("poker.com", True)}
