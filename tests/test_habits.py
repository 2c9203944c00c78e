"""Unusual days and regular users against plain loops over the stored records."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest

from logsift.functions import logline as L
from logsift.operators import habits
from logsift.plans import catalog


def times(spark, data_dir):
    records = catalog._records(spark, data_dir)
    at = L.query_timestamp(records.query_time).alias("at")
    return [(r.user_id, r.at) for r in records.select("user_id", at).collect() if r.at]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unusual_days_match_a_plain_loop(spark, test_data_root, folder):
    data_dir = f"{test_data_root}/{folder}"
    searches = Counter(at.date() for _, at in times(spark, data_dir))
    first, last = min(searches), max(searches)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    expected = {}
    for day in days:
        around = [day + dt.timedelta(weeks=w) for w in range(-4, 5) if w]
        known = [searches[d] for d in around if first <= d <= last]
        expected[day] = median(known) if known else None
    usual = median(abs(searches[d] - e) for d, e in expected.items() if e is not None)
    wanted = {(d, searches[d], e, e is not None and abs(searches[d] - e) > 5 * usual) for d, e in expected.items()}
    assert set(map(tuple, catalog.unusual_search_days(spark, data_dir).collect())) == wanted


@pytest.mark.parametrize("least, jitter", [(20, 2), (1, 0), (3, 600)])
def test_regular_users_match_a_plain_loop(spark, test_data_root, least, jitter):
    data_dir = f"{test_data_root}/odd"
    by_user = defaultdict(set)
    for user, at in times(spark, data_dir):
        by_user[user].add(at)
    wanted = {}
    for user, found in by_user.items():
        ordered = sorted(found)
        pauses = [int((b - a).total_seconds()) for a, b in zip(ordered, ordered[1:])]
        if len(pauses) >= least and len(pauses) < 3000:
            counts = Counter(pauses)
            covered = {p: sum(n for q, n in counts.items() if p <= q <= p + jitter) for p in counts}
            period = min(covered, key=lambda p: (-covered[p], p))
            wanted[user] = (len(pauses), period, covered[period] / len(pauses))
    got = {r.user_id: (r.n_intervals, r.period_seconds, r.regularity) for r in catalog.clockwork_users(spark, data_dir, least, jitter).collect()}
    assert wanted and {u: got[u] for u in wanted} == wanted
    assert len(got) == sum(1 for f in by_user.values() if len(f) > least)


RECORDS = "user_id STRING, query STRING, query_time STRING, is_click BOOLEAN"


def test_a_clockwork_user_and_tables_without_times(spark):
    # Made-up searches every five minutes, with up to two seconds of delay.
    start = dt.datetime(2026, 3, 1)
    rows = [("7", "q", str(start + dt.timedelta(seconds=300 * i + i % 3)), False) for i in range(40)]
    found = habits.clockwork_users(spark.createDataFrame(rows + rows, RECORDS)).collect()
    assert [(r.user_id, r.n_intervals) for r in found] == [("7", 39)] and found[0].regularity > 0.6
    nothing = spark.createDataFrame([("7", "q", "soon", False), ("7", "q", None, False)], RECORDS)
    assert habits.clockwork_users(nothing).count() == 0
    assert habits.unusual_search_days(nothing).count() == 0


def test_a_doubled_day_stands_out_and_quiet_days_keep_their_row(spark):
    start = dt.date(2026, 1, 1)
    rows = [("1", "q", f"{start + dt.timedelta(days=d)} 10:00:{i:02}", False)
            for d in range(70) if d != 30 for i in range(40 if d == 35 else 20 + d % 2)]
    got = {r.day: r for r in habits.unusual_search_days(spark.createDataFrame(rows, RECORDS)).collect()}
    assert len(got) == 70
    assert {(d - start).days for d, r in got.items() if r.unusual} == {30, 35}
    assert got[start + dt.timedelta(days=30)].searches == 0
