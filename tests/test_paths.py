"""Frequent query sequences against every subsequence of small sessions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from logsift.operators import paths

RECORDS = "user_id STRING, query STRING, query_time STRING"


def plain_sequences(records, min_users, gap):
    """Users and sessions of every subsequence of two or more queries."""
    rows = sorted({(u, dt.datetime.fromisoformat(t), q) for u, q, t in records if t}, key=lambda r: (r[0], r[1], r[2].encode()))
    sessions, before = [], None
    for user, at, query in rows:
        if before is None or before[0] != user or at - before[1] > dt.timedelta(minutes=gap):
            sessions.append((user, []))
        sessions[-1][1].append(query)
        before = (user, at)
    users, count = defaultdict(set), defaultdict(int)
    for user, queries in sessions:
        steps = [q for q, _ in groupby(queries)]
        for found in {c for n in range(2, len(steps) + 1) for c in combinations(steps, n)}:
            users[found].add(user)
            count[found] += 1
    return {(s, len(u), count[s]) for s, u in users.items() if len(u) >= min_users}


@pytest.mark.parametrize("min_users, gap", [(2, 30), (4, 5), (1, 1)])
def test_sequences_match_every_subsequence(spark, min_users, gap):
    rng = random.Random(gap)
    start = dt.datetime(2026, 3, 1, 23, 0)
    records = []
    for user in range(9):
        at = start
        for _ in range(rng.randint(0, 22)):
            at += dt.timedelta(minutes=rng.choice([0, 0, 1, 3, 4, 31]))
            records.append((str(user), rng.choice(["-", "a", "b", "B", "é"]), str(at)))
    records += records[:20] + [("1", "a", None)]
    steps = paths.session_steps(spark.createDataFrame(records, RECORDS), gap)
    got = {(tuple(r.sequence), r.n_users, r.n_sessions) for r in paths.frequent_sequences(steps, min_users).collect()}
    wanted = plain_sequences(records, min_users, gap)
    assert wanted and got == wanted


def test_no_searches_have_no_sequences(spark):
    steps = paths.session_steps(spark.createDataFrame([], RECORDS))
    assert paths.frequent_sequences(steps).count() == 0


def test_searches_without_a_query_or_user(spark):
    # Made-up searches: next to one without a query, only the start of a session is kept.
    records = [
        ("1", "a", "2026-03-01 10:59:00"),
        ("1", None, "2026-03-01 11:01:00"),
        ("1", "b", "2026-03-01 11:02:00"),
        ("1", None, "2026-03-01 12:00:00"),
        (None, "a", "2026-03-01 12:00:00"),
    ]
    steps = paths.session_steps(spark.createDataFrame(records, RECORDS)).orderBy("place").collect()
    assert [(r.user_id, str(r.session), r.query) for r in steps] == [
        ("1", "2026-03-01 10:59:00", "a"),
        ("1", "2026-03-01 12:00:00", None),
    ]


def test_searches_are_shuffled_and_joined_once(spark):
    steps = paths.session_steps(spark.createDataFrame([("1", "a", "2026-03-01 10:59:00")], RECORDS))
    steps.collect()
    plan = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Join") == 1 and plan.count("FileScan") == 1


def test_frequent_queries_are_found_once(spark, monkeypatch):
    plans, stored = [], paths.stored

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(paths, "stored", noted)
    steps = spark.createDataFrame([("1", 0, 1, "a"), ("1", 0, 2, "b")], "user_id STRING, session INT, place BIGINT, query STRING")
    assert [r.sequence for r in paths.frequent_sequences(steps, 1).collect()] == [["a", "b"]]
    assert len(re.findall(r"Join \[query#\d+\], \[query#\d+\], LeftSemi", "".join(plans))) == 1


def test_a_sequence_moves_on_to_the_next_step_alone(spark):
    # One endless made-up session: "a" at every even place, "b" at every odd one.
    steps = spark.range(4000).selectExpr("'1' AS user_id", "0 AS session", "true AS crowded", "id AS place", "if(id % 2 = 0, 'a', 'b') AS query")
    held = spark.createDataFrame(
        [("1", 0, True, ["b", "a"], 7), ("1", 0, True, ["a", "a"], 8), ("1", 0, True, ["a", "b"], 0)],
        "user_id STRING, session INT, crowded BOOLEAN, sequence ARRAY<STRING>, place BIGINT",
    )
    moved = paths._next_places(held, steps)
    assert sorted((r.sequence, r.place) for r in moved.collect()) == [(["a", "a"], 10), (["a", "b"], 1), (["b", "a"], 8)]
