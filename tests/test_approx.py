"""Estimates checked against exact answers computed from the same tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from logsift.operators import approx
from logsift.plans import catalog


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, test_data_root):
    return f"{test_data_root}/{request.param}"


def test_unique_users_estimate(spark, data_dir):
    exact = catalog.search_summary(spark, data_dir).collect()[0].unique_users
    est = catalog.approx_unique_users(spark, data_dir).collect()[0].unique_users_est
    assert est == exact if exact <= 1000 else abs(est - exact) <= 0.05 * exact


def test_unique_users_per_day(spark, data_dir):
    exact = {r.day: (r.total_searches, r.unique_users) for r in catalog.summary_per_day(spark, data_dir).collect()}
    est = {r.day: (r.total_searches, r.unique_users_est) for r in
           catalog.approx_unique_users_per_day(spark, data_dir).collect()}
    assert exact.keys() == est.keys()
    for day, (searches, users) in exact.items():
        assert est[day][0] == searches
        assert est[day][1] == users if users <= 1000 else abs(est[day][1] - users) <= 0.05 * users


def test_distinct_words_estimate(spark, data_dir):
    exact = catalog.corpus_word_count(spark, data_dir).count()
    est = catalog.approx_distinct_words(spark, data_dir).collect()[0].distinct_words_est
    assert est == exact if exact <= 1000 else abs(est - exact) <= 0.05 * exact


def test_users_per_query_estimate(spark, data_dir):
    exact = {r.query: (r.n_users, r.n) for r in catalog.users_per_query(spark, data_dir).collect()}
    est = {r.query: (r.n_users_est, r.n) for r in catalog.approx_users_per_query(spark, data_dir).collect()}
    assert exact.keys() == est.keys()
    for query, (users, n) in exact.items():
        users_est, n_est = est[query]
        assert n_est == n and 1 <= users_est <= n
        assert abs(users_est - users) <= max(1, 0.05 * users)


def test_word_count_estimate_never_under_counts(spark, data_dir):
    exact = {r.word: r.n for r in catalog.word_count(spark, data_dir).collect()}
    est = {r.word: r.n_est for r in catalog.approx_word_count(spark, data_dir).collect()}
    assert exact.keys() == est.keys()
    total = sum(exact.values())
    assert all(est[w] >= n for w, n in exact.items())
    close = sum(1 for w, n in exact.items() if est[w] <= n + 0.001 * total)
    assert close >= 0.99 * len(exact)


def test_top_words_estimate(spark, data_dir):
    k = 100
    exact = {r.word: r.n for r in catalog.word_count(spark, data_dir).collect()}
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    c_k = ranked[min(k, len(ranked)) - 1]
    got = catalog.approx_top_words(spark, data_dir, k).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert len(got) <= k and len({r.word for r in got}) == len(got)
    assert [r.n_est for r in got] == sorted((r.n_est for r in got), reverse=True)
    reported = {r.word for r in got}
    slack = 0.001 * total
    for r in got:
        assert exact[r.word] >= c_k - slack
        assert abs(r.n_est - exact[r.word]) <= slack
    assert {w for w, n in exact.items() if n > c_k + slack} <= reported


def test_quantiles_of_searches_per_user(spark, data_dir):
    values = sorted(r.n for r in catalog.searches_per_user(spark, data_dir).collect())
    n = len(values)
    got = {r.q: r.value_est for r in catalog.approx_searches_per_user_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert got[1.0] == values[-1]
    for q, v in got.items():
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        target = math.ceil(q * n)
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_quantiles_of_nothing_give_no_rows(spark):
    empty = spark.createDataFrame([], "n BIGINT")
    assert approx.approx_quantiles(empty).count() == 0


def test_sketches_on_empty_input_give_zero(spark):
    empty = spark.createDataFrame([], "key STRING")
    assert approx.approx_unique(empty, "key", "est").collect()[0].est == 0


def test_count_min_sketch_is_bounded(spark):
    words = spark.range(50_000).select((F.col("id") % 997).cast("string").alias("word"))
    sketch = approx.count_min_sketch(words)
    assert sketch.count() <= approx.CMS_DEPTH * approx.CMS_WIDTH
