"""Deliveries, releases, keywords and users over time on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from helpers import log_table
from logsift.operators import deliveries, logs, release, searches, words
from logsift.plans import catalog


def listed(df):
    return sorted(tuple(r) for r in df.collect())


def records(spark, lines):
    return logs.log_records(logs.log_lines(log_table(spark, {"a.tsv": lines})))


def delivered(spark, files):
    rows = [(name, i, line, at) for name, (at, lines) in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "log_file STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP_NTZ")


def test_refinements_stay_within_sessions(spark):
    # Made-up searches: a session across an hour and midnight, a pause, and a repeated line.
    r = records(spark, [
        "1\ta\t2026-03-01 23:50:00", "1\tb\t2026-03-01 23:59:59", "1\tb\t2026-03-01 23:59:59",
        "1\tb\t2026-03-02 00:10:00", "1\tc\t2026-03-02 00:40:00", "1\ta\t2026-03-02 01:10:01",
        "2\tb\t2026-03-01 10:00:00", "2\ta\t2026-03-01 10:00:00", "2\tx\tlater", "x\tz\t2026-03-01 10:00:01",
    ])
    assert listed(searches.query_refinements(r)) == [("a", "b", 2, 2), ("b", "c", 1, 1)]
    assert ("c", "a", 1, 1) in listed(searches.query_refinements(r, 31))


def test_retention_follows_users_from_their_first_week(spark):
    r = records(spark, [
        "1\ta\t2026-03-01 10:00:00", "1\ta\t2026-03-02 10:00:00", "1\ta\t2026-03-16 10:00:00",
        "2\ta\t2026-02-23 00:00:00", "2\tb\t2026-02-24 00:00:00", "3\ta\t2026-03-08 23:59:59", "3\ta\tlater",
    ])
    first, second = dt.date(2026, 2, 23), dt.date(2026, 3, 2)
    assert listed(searches.user_retention(r)) == [(first, 0, 2, 2), (first, 1, 2, 1), (first, 3, 2, 1), (second, 0, 1, 1)]


def test_rising_queries_compare_with_the_week_before(spark):
    week = lambda query, day, n: [f"1\t{query}\t2026-03-{day:02} 10:00:00"] * n
    r = records(spark, week("a", 2, 3) + week("a", 9, 4) + week("b", 10, 1) + week("c", 11, 1) + week("a", 25, 2))
    second, fourth = dt.date(2026, 3, 9), dt.date(2026, 3, 23)
    assert listed(searches.rising_queries(r, 2)) == [(second, 1, "a", 4, 3), (second, 2, "b", 1, 0), (fourth, 1, "a", 2, 0)]


def test_resent_files_are_found_by_content(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    log = delivered(spark, {
        "b.tsv": (day(1), ["\ufeff1\ta", "2\tb"]), "a.tsv": (day(2), ["1\ta\r", "2\tb\r"]), "c.tsv": (day(1), ["1\ta", "2\tb"]),
        "d.tsv": (day(3), ["2\tb", "1\ta"]), "e.tsv": (day(3), ["1\ta"]), "_f.tsv": (day(1), ["1\ta", "2\tb"]),
    })
    assert listed(deliveries.resent_log_files(log)) == [("a.tsv", "b.tsv", 2), ("c.tsv", "b.tsv", 2)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_delays_are_whole_days_in_any_session_zone(spark, zone):
    lines = ["1\ta\t2026-03-09 12:00:00", "1\ta\t2026-03-08 12:00:00", "1\ta\t2026-03-08 12:00:01", "1\ta\t2026-03-09 12:00:01", "1\ta\tx"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = listed(deliveries.arrival_delay_profile(delivered(spark, {"a.tsv": (dt.datetime(2026, 3, 9, 12), lines)})))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(-1, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0)]


def test_release_keeps_shared_queries_under_pseudonyms(spark):
    r = records(spark, ["7\tred\tt", "007\tred\tt", "7\tred\tt", "7\tRed\tt", "8\tblue\tt\t1\tu", "8\tblue\tt"])
    secret = "made up for this test, 32 letters"
    rows = release.log_release(r, secret, k=2).collect()
    assert [x.query for x in rows] == ["red"] * 3 and len({x.pseudonym for x in rows}) == 2
    assert release.log_release(r, secret, k=1).count() == 6
    assert "user_id" not in rows[0].asDict()
    with pytest.raises(ValueError):
        release.log_release(r, "short")


def test_keywords_are_frequent_here_and_rare_elsewhere(spark):
    lines = spark.createDataFrame([(1, "a a b"), (1, "c"), (2, "a c"), (3, " "), (4, "a d d")], "doc_id BIGINT, line STRING")
    got = listed(words.document_keywords(lines, 2))
    assert got == [
        (1, 1, "b", 1, 1, 1.098612), (1, 2, "c", 1, 2, 0.405465),
        (2, 1, "c", 1, 2, 0.405465), (2, 2, "a", 1, 3, 0.0),
        (4, 1, "d", 2, 1, 2.197225), (4, 2, "a", 1, 3, 0.0),
    ]


def test_keywords_of_common_and_rare_words(spark):
    # Made-up documents: "the" is in all of them, "odd" in every second one, most others in one or two.
    rows = [(i, f"the w{i} w{i // 2} {'odd odd' if i % 2 else ''}") for i in range(300)]
    rows += [(7, "the w7 again"), (8, None), (9, ""), (None, "the lost text"), (400, None)]
    texts = defaultdict(Counter)
    for doc, line in rows:
        texts[doc].update((line or "").split())
    df = Counter(word for found in texts.values() for word in found)
    n_docs = sum(1 for doc, found in texts.items() if found and doc is not None)
    wanted = []
    for doc, found in texts.items():
        scores = sorted((-round(n * math.log(n_docs / df[word]), 6), word, n) for word, n in found.items())
        wanted += [(doc, rank, word, n, df[word], -score) for rank, (score, word, n) in enumerate(scores[:3], 1)]
    got = words.document_keywords(spark.createDataFrame(rows, "doc_id BIGINT, line STRING"), 3).collect()
    assert {tuple(r)[:5]: pytest.approx(r.score, abs=2e-6) for r in got} == {r[:5]: r[5] for r in wanted}
    assert len(got) == len(wanted)


def test_keywords_cut_each_text_into_words_once(spark):
    lines = spark.createDataFrame([(1, "a a b"), (2, "a c")], "doc_id BIGINT, line STRING")
    plan = words.document_keywords(lines)._jdf.queryExecution().executedPlan().toString()
    assert "regexp_extract_all" not in plan


def test_a_history_asked_for_often_is_laid_out_once(spark, scratch):
    log_table(spark, {"a.tsv": [f"7\tred shoes {i % 50}\t2026-03-01 10:00:00" for i in range(2000)]}).write.parquet(
        f"{scratch}/query_log.parquet"
    )
    asked = spark.range(40).selectExpr("id AS request_id", "'7' AS user_id", "TIMESTAMP_NTZ'2026-04-01' AS requested_at", "'me' AS requested_by")
    asked.write.parquet(f"{scratch}/history_requests.parquet")
    answers = catalog.request_history_export(spark, scratch)
    assert answers.count() == 80_000
    plain = answers.selectExpr("sum(length(user_id) + length(record) + 2)").first()[0]
    stored = spark.read.format("binaryFile").load(answers.inputFiles()[0].rpartition("/request_id=")[0])
    assert stored.selectExpr("sum(length)").first()[0] < plain / 10
