"""Streams over landed files: final results equal the batch jobs, restarts resume."""

from __future__ import annotations

import datetime as dt

from helpers import log_table, rows
from logsift.operators import logs, summary, words
from logsift.streaming import jobs

# Made-up deliveries landed one file at a time.
FIRST = {
    "q-1.tsv": ["\ufeffAnonID\tQuery\tQueryTime", "1\ta b\t2026-03-01 10:00:00\t1\thttp://x.com"],
    "_q-1.tmp": ["1\thidden\t2026-03-01 10:00:00"],
    "q-2.tsv": ["2\tc\t2026-03-01 11:30:00\t\t\r", "Guest\te\t2026-03-01 11:00:00", "2\tc\t2026-03-01 11:30:00\t\t\r"],
}
LATER = {
    "q-3.tsv": ["7\td\t2026-03-05 09:00:00\t2\thttp://y.org", "1\ta\t2026-03-01 12:00:00", "\tq\tt"],
}


def land(spark, landing, files):
    for name, lines in files.items():
        log_table(spark, {name: lines}).coalesce(1).write.mode("append").parquet(landing)


def test_word_count_resumes_without_double_counting(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(spark, landing, FIRST)
    first = jobs.stream_word_count(spark, landing, state)
    assert rows(first) == rows(words.word_count(logs.log_lines(log_table(spark, FIRST))))
    land(spark, landing, LATER)
    final = jobs.stream_word_count(spark, landing, state)
    everything = log_table(spark, {**FIRST, **LATER})
    assert rows(final) == rows(words.word_count(logs.log_lines(everything)))


def test_summary_and_per_user_streams(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, {**FIRST, **LATER})
    lines = logs.log_lines(log_table(spark, {**FIRST, **LATER}))
    got = jobs.stream_search_summary(spark, landing, f"{scratch}/s1")
    assert rows(got) == rows(summary.search_summary(lines))
    got = jobs.stream_searches_per_user(spark, landing, f"{scratch}/s2")
    assert rows(got) == rows(summary.searches_per_user(lines))
    got = jobs.stream_non_com_search_count(spark, landing, f"{scratch}/s3")
    assert rows(got) == rows(summary.non_com_search_count(lines))


def test_summary_stream_resumes_and_counts_returning_users_once(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(spark, landing, FIRST)
    first = jobs.stream_search_summary(spark, landing, state)
    assert rows(first) == rows(summary.search_summary(logs.log_lines(log_table(spark, FIRST))))
    # User 1 is in both deliveries and must stay one user.
    land(spark, landing, LATER)
    final = jobs.stream_search_summary(spark, landing, state)
    everything = logs.log_lines(log_table(spark, {**FIRST, **LATER}))
    assert rows(final) == rows(summary.search_summary(everything))


def test_append_streams_resume(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, FIRST)
    jobs.stream_user_history(spark, landing, f"{scratch}/h", "1")
    jobs.stream_quarantine_invalid_lines(spark, landing, f"{scratch}/q")
    land(spark, landing, LATER)
    lines = logs.log_lines(log_table(spark, {**FIRST, **LATER}))
    history = jobs.stream_user_history(spark, landing, f"{scratch}/h", "1")
    assert rows(history) == rows(logs.user_history(lines, "1"))
    quarantine = jobs.stream_quarantine_invalid_lines(spark, landing, f"{scratch}/q")
    assert rows(quarantine) == rows(logs.invalid_lines(lines))


def test_corpus_stream(spark, scratch):
    landing = f"{scratch}/corpus"
    schema = "doc_id BIGINT, source STRING, fetched_at TIMESTAMP_NTZ, body STRING"
    docs = [
        (1, "web", dt.datetime(2026, 3, 1), "a b\r\na"),
        (2, None, dt.datetime(2026, 3, 2), None),
        (3, "news", dt.datetime(2026, 2, 20), "b c"),
    ]
    for doc in docs:
        spark.createDataFrame([doc], schema).write.mode("append").parquet(landing)
    got = jobs.stream_corpus_word_count(spark, landing, f"{scratch}/c")
    expect = words.word_count(words.corpus_lines(spark.createDataFrame(docs, schema)))
    assert rows(got) == rows(expect)


def test_windows_close_with_the_watermark(spark, scratch):
    landing = f"{scratch}/landing"
    # Made-up lines spread over days.  d3 moves the watermark past 2026-03-01
    # and 2026-03-02; d4 closes both days; d5 brings a line for a closed day.
    land(spark, landing, {"d1.tsv": ["1\ta\t2026-03-01 10:00:00", "2\tb\t2026-03-01 11:00:00\t1\thttp://x"]})
    land(spark, landing, {"d2.tsv": ["1\ta\t2026-03-02 10:00:00"]})
    land(spark, landing, {"d3.tsv": ["3\ta\t2026-03-09 10:00:00"]})
    land(spark, landing, {"d4.tsv": ["5\ta\t2026-03-10 10:00:00"]})
    land(spark, landing, {"d5.tsv": ["4\tlate\t2026-03-01 12:00:00"]})
    got = jobs.stream_summary_per_day_watermark(spark, landing, f"{scratch}/w", lateness="1 day", files_per_batch=1)
    by_day = {r.day: (r.total_clicks, r.total_searches, r.unique_users) for r in got.collect()}
    assert by_day == {"2026-03-01": (1, 2, 2), "2026-03-02": (0, 1, 1)}
    hourly = jobs.stream_hourly_active_users(spark, landing, f"{scratch}/hr", lateness="1 hour", files_per_batch=1)
    counts = {r.hour_start.strftime("%m-%d %H"): r.active_users for r in hourly.collect()}
    assert counts["03-01 10"] == 1 and counts["03-01 11"] == 1 and "03-01 12" not in counts


def test_days_ignore_the_session_zone_and_times_in_the_future(spark, scratch):
    landing, zone = f"{scratch}/landing", spark.conf.get("spark.sql.session.timeZone")
    # Made-up deliveries, one with a line dated 2099.
    for name, day, line in [
        ("a", 3, "1\ta\t2026-03-01 02:00:00"), ("b", 4, "2\ta\t2099-01-01 00:00:00"),
        ("c", 5, "3\ta\t2026-03-03 23:00:00"), ("d", 20, "4\ta\t2026-03-19 00:00:00"),
    ]:
        row = (name, 1, line, dt.datetime(2026, 3, day))
        spark.createDataFrame([row], jobs.QUERY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = jobs.stream_summary_per_day_watermark(spark, landing, f"{scratch}/w", files_per_batch=1)
        assert sorted(r.day for r in got.collect()) == ["2026-03-01", "2026-03-03"]
        hours = jobs.stream_hourly_active_users(spark, landing, f"{scratch}/h", files_per_batch=1)
        assert sorted(r.hour_start for r in hours.collect()) == [dt.datetime(2026, 3, 1, 2), dt.datetime(2026, 3, 3, 23)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
