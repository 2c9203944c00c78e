"""Related queries against many steps of the walk itself."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from logsift.operators import related
from logsift.plans import catalog

RECORDS = "query STRING, click_url STRING, is_click BOOLEAN"


def walk(clicks, start, steps=400):
    """Share of steps at each query, by following the walk with all its chances."""
    links = defaultdict(Counter)
    for query, url in clicks:
        links["q", query]["u", url] += 1
        links["u", url]["q", query] += 1
    at, share = {("q", start): 1.0}, Counter()
    for step in range(steps):
        for node, chance in at.items():
            share[node] += 0.5 ** (step + 1) * chance
        following = Counter()
        for node, chance in at.items():
            total = sum(links[node].values())
            for other, n in links[node].items():
                following[other] += chance * n / total
        at = following
    urls = {q: {u for _, u in links["q", q]} for kind, q in links if kind == "q"}
    return {q: (s, len(urls[q] & urls[start])) for (kind, q), s in share.items() if kind == "q" and q != start}


def check(spark, clicks, start):
    records = spark.createDataFrame([(*c, True) for c in clicks] + [("x", None, False)], RECORDS)
    got = {r.related_query: (r.score, r.shared_urls) for r in related.related_queries(related.click_graph(records), start).collect()}
    wanted = walk(clicks, start)
    assert got.keys() == wanted.keys()
    for query, (score, shared) in wanted.items():
        assert got[query] == (pytest.approx(score, rel=1e-3), shared)


def test_scores_match_the_walk(spark):
    rng = random.Random(9)
    clicks = [(f"q{int(rng.expovariate(0.1))}", f"u{int(rng.expovariate(0.08))}") for _ in range(220)]
    check(spark, clicks + [("alone", "far away")], "q1")


def test_a_long_chain_is_followed_to_its_end(spark):
    chain = [(f"q{i}", f"u{j}") for i in range(9) for j in (i, i + 1)]
    check(spark, chain, "q0")


def test_a_query_without_clicks_has_no_relatives(spark, test_data_root):
    assert catalog.related_queries(spark, f"{test_data_root}/sf0.001", "never typed").count() == 0
    nothing = spark.createDataFrame([("a", None, False)], RECORDS)
    assert related.most_clicked_query(nothing) is None
    assert related.related_queries(related.click_graph(nothing), None).count() == 0
