"""Query reports, rankings and sessions on a small hand-made log."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import lines_df, log_table
from logsift.operators import approx, logs, searches, words


def records(spark, lines):
    return logs.log_records(logs.log_lines(log_table(spark, {"a.tsv": lines})))


# A made-up log: two users, repeated queries, a click in some of them.
LOG = [
    "1\tred\t2026-03-01 10:00:00\t1\thttp://r",
    "1\tred\t2026-03-01 10:30:00",
    "1\tblue\t2026-03-01 11:00:01\t2\thttp://b",
    "2\tred\t2026-03-02 00:00:00\t1\thttp://r",
    "2\tred\t2026-02-30 00:00:00\t1\thttp://r",
    "2\tblue\t2026-03-02 00:00:00",
    "2\tgreen\tlater\t3\thttp://g",
    "x\tgreen\t2026-03-02 00:00:00",
]


def listed(df):
    return sorted(tuple(r) for r in df.collect())


def test_query_and_click_reports(spark):
    r = records(spark, LOG)
    assert listed(searches.query_click_counts(r)) == [("blue", 2, 1), ("green", 1, 1), ("red", 4, 3)]
    assert listed(searches.users_per_query(r)) == [("blue", 2, 2), ("green", 1, 1), ("red", 2, 4)]
    assert listed(searches.clicks_per_url(r)) == [("http://b", 1, 1), ("http://g", 1, 1), ("http://r", 3, 2)]
    assert listed(searches.clicks_per_rank(r)) == [("1", 3), ("2", 1), ("3", 1)]


def test_top_lists_break_ties_by_name(spark):
    r = records(spark, [*LOG, "1\tgreen\tt"])
    assert listed(searches.top_queries(r, 2)) == [(1, "red", 4), (2, "blue", 2)]
    counts = words.word_count(lines_df(spark, ["b a b a c"]))
    assert listed(searches.top_words(counts, 2)) == [(1, "a", 2), (2, "b", 2)]


def test_click_through_rates_share_ranks(spark):
    r = records(spark, [*LOG, "1\tpink\tt\t1\tu"])
    got = listed(searches.click_through_rate_per_query(r, 1))
    assert got == [(1, "green", 1, 1, 1.0), (1, "pink", 1, 1, 1.0), (3, "red", 4, 3, 0.75), (4, "blue", 2, 1, 0.5)]
    assert listed(searches.click_through_rate_per_query(r, 3)) == [(1, "red", 4, 3, 0.75)]
    with pytest.raises(ValueError):
        searches.click_through_rate_per_query(r, 0)


def test_sessions_end_at_long_pauses(spark):
    at = lambda day, *clock: dt.datetime(2026, 3, day, *clock)
    assert listed(searches.user_sessions(records(spark, LOG))) == [
        ("1", 1, at(1, 10), at(1, 10, 30), 2, 1),
        ("1", 2, at(1, 11, 0, 1), at(1, 11, 0, 1), 1, 1),
        ("2", 1, at(2, 0), at(2, 0), 2, 1),
    ]


def test_document_frequency_counts_documents_and_occurrences(spark):
    corpus = spark.createDataFrame([(1, "a b a"), (2, "a\r\nc"), (3, None), (4, "")], "doc_id BIGINT, body STRING")
    assert listed(words.word_doc_frequency(corpus)) == [("a", 2, 3), ("b", 1, 1), ("c", 1, 1)]


def test_distinct_estimates_are_exact_for_a_thousand_values(spark):
    df = spark.range(200_000).selectExpr("id % 200 AS g", "cast(id AS string) AS v")
    found = approx.approx_unique_per_group(df, "g", "v", "users")
    assert {(r.total_searches, r.users) for r in found.collect()} == {(1000, 1000)}


def test_ten_thousand_skip_patterns(spark):
    patterns = [f"x{i}y" for i in range(10_000)] + ["fox"]
    assert words.clean_lines(lines_df(spark, ["red fox x9999y"]), patterns=patterns).first().line == "red  "
