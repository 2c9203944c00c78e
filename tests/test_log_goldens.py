"""Search-log operators on a small hand-made log with every awkward row shape.

Expected values were worked out by hand from the rules: Java-style field
splitting, numeric keys, exactly-four-field clicks and the .com line test.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from helpers import lines_df, log_table, rows
from logsift.operators import logs, summary

LS = "\u2028"  # LINE SEPARATOR, which a Java regex dot does not match

# Made-up log lines; rows are numbered from 1 in the expectations.
SEARCH_LOG = [
    "AnonID\tQuery\tQueryTime\tItemRank\tClickURL",
    "42\tred shoes\t2006-03-01 10:00:00\t\t",
    "42\tred shoes\t2006-03-01 10:00:00\t1\thttp://www.example.com",
    "42\tred shoes\t2006-03-01 10:00:00\t1\thttp://www.example.com",
    "7\ttax forms\t2006-03-01 10:00:00\t2\thttps://example.org",
    "007\tphones\t2006-03-01 10:00:00\t3\thttp://telecom.example.net",
    "7\thttp://example.com\t2006-03-01 10:00:00",
    "9\trank only\t2006-03-01 10:00:00\t4\t",
    "9\turl only\t2006-03-01 10:00:00\t\tftp://example.com",
    "9\textra\t2006-03-01 10:00:00\t1\tHTTP://EXAMPLE.COM\tx",
    "Guest\t\"maps\"\t2006-03-01 10:00:00",
    "\torphan\t2006-03-01 10:00:00",
    "42",
    "42\t\t\t",
    "",
    f"10\ta{LS}b\t2006-03-01 10:00:00\t1\thttp://example.com",
]


def test_field_counts(spark):
    kv = logs.split_log_fields(logs.key_values(lines_df(spark, SEARCH_LOG)))
    got = [r.n_fields for r in kv.collect()]
    assert got == [4, 2, 4, 4, 4, 4, 2, 3, 4, 5, 2, 2, 1, 0, 1, 4]


def test_field_count_without_array_matches_split(spark):
    kv = logs.key_values(lines_df(spark, SEARCH_LOG))
    both = logs.with_field_count(logs.split_log_fields(kv).withColumnRenamed("n_fields", "by_split"))
    assert both.where(F.col("n_fields") != F.col("by_split")).count() == 0


def test_history_of_numeric_user(spark):
    got = rows(logs.user_history(lines_df(spark, SEARCH_LOG), "42"))
    expect = Counter(
        {("42", "red shoes"): 1, ("42", "red shoes\t1\thttp://www.example.com"): 2, ("42", ""): 1}
    )
    assert got == expect


def test_history_keeps_ragged_fields(spark):
    got = rows(logs.user_history(lines_df(spark, SEARCH_LOG), "9"))
    assert got == Counter(
        {
            ("9", "rank only\t4"): 1,
            ("9", "url only\t\tftp://example.com"): 1,
            ("9", "extra\t1\tHTTP://EXAMPLE.COM\tx"): 1,
        }
    )


def test_history_ignores_case_and_echoes_the_id(spark):
    got = rows(logs.user_history(lines_df(spark, SEARCH_LOG), "GUEST"))
    assert got == Counter({("GUEST", '"maps"'): 1})


def test_history_does_not_trim(spark):
    assert logs.user_history(lines_df(spark, SEARCH_LOG), " 42").count() == 0


def test_summary_totals(spark):
    row = summary.search_summary(lines_df(spark, SEARCH_LOG)).collect()[0]
    assert (row.total_clicks, row.total_searches, row.unique_users) == (6, 12, 5)


def test_summary_of_empty_log_is_zeros(spark):
    row = summary.search_summary(lines_df(spark, [])).collect()[0]
    assert tuple(row) == (0, 0, 0)


def test_non_com_count_and_line_count(spark):
    lines = lines_df(spark, SEARCH_LOG)
    assert [tuple(r) for r in summary.non_com_search_count(lines).collect()] == [("numberofSearches", 12)]
    assert [tuple(r) for r in summary.line_count(lines).collect()] == [("numberofSearches", 16)]


def test_counts_of_empty_log_give_no_row(spark):
    empty = lines_df(spark, [])
    assert summary.non_com_search_count(empty).count() == 0
    assert summary.line_count(empty).count() == 0


def test_distinct_users_in_key_byte_order(spark):
    got = [tuple(r) for r in summary.distinct_users(lines_df(spark, SEARCH_LOG)).collect()]
    assert got == [("007", 0), ("10", 0), ("42", 0), ("7", 0), ("9", 0)]


def test_searches_per_user(spark):
    got = rows(summary.searches_per_user(lines_df(spark, SEARCH_LOG)))
    assert got == Counter({("007", 1): 1, ("10", 1): 1, ("42", 5): 1, ("7", 2): 1, ("9", 3): 1})


def test_user_activity_sums_to_summary(spark):
    lines = lines_df(spark, SEARCH_LOG)
    act = summary.user_activity(lines).agg(F.sum("searches"), F.sum("clicks")).collect()[0]
    assert tuple(act) == (12, 6)


def test_report_text(spark):
    report = summary.summary_report_text(summary.search_summary(lines_df(spark, SEARCH_LOG)))
    text = report.collect()[0].report
    assert text == "Total Clicks 6 \n \nTotal Searches  12 \n \nUnique Users   5 \n \n"


def test_records_and_quarantine_partition_the_lines(spark):
    table = log_table(spark, {"a.tsv": SEARCH_LOG})
    lines = logs.log_lines(table)
    records = logs.log_records(lines)
    quarantine = logs.invalid_lines(lines)
    assert records.count() + quarantine.count() == len(SEARCH_LOG)
    reasons = Counter(r.reason for r in quarantine.collect())
    assert reasons == Counter({"non_numeric_key": 2, "empty_key": 2})
    click = records.where(F.col("line_no") == 8).collect()[0]
    assert (click.query, click.item_rank, click.click_url, click.is_click) == ("rank only", "4", None, False)


def test_line_cleaning_and_hidden_files(spark):
    table = log_table(
        spark,
        {
            "b.tsv": ["\ufeffAnonID\tQuery\r", "5\tq\tt\r", "\ufeff6\tq", "7\tq\r\r"],
            "_tmp.tsv": ["5\tq\tt"],
            ".crc": ["x"],
        },
    )
    got = [r.line for r in logs.log_lines(table).orderBy("line_no").collect()]
    assert got == ["AnonID\tQuery", "5\tq\tt", "\ufeff6\tq", "7\tq\r"]


def test_com_lines(spark):
    cases = {
        "1\tq\tt\t1\thttp://x.telecom.example.net": True,
        "1\thttp://a.com\tt": True,
        "1\tq\tt\t1\thttps://e.org/com": True,
        "1\tq\tt\t1\tftp://example.com": False,
        "1\tq\tt\t1\tHTTP://EXAMPLE.COM": False,
        "1\twww.x.com\tt": False,
        "1\tq\tt\t1\thttp://com": False,
        f"1\ta{LS}\tt\t1\thttp://example.com": False,
        "1\ta\x85\tt\t1\thttp://example.com": False,
        "1\tq\tt\t1\thttp://example.com\n": False,
        "1\tq\tt\t1\thttp://example.com/a\u2029b": False,
        "1\tq\tt\t1\thttp://a.org http://b.com c": True,
        "": False,
    }
    df = lines_df(spark, list(cases))
    got = {r.line for r in summary.non_com_lines(df).collect()}
    assert got == {line for line, is_com in cases.items() if not is_com}


def test_summary_per_day_keeps_shape_only(spark):
    log = lines_df(
        spark,
        [
            "1\tq\t2026-02-30 12:00:00",
            "1\tq\t2026-3-1 7:05",
            "2\tq\t2026-03-01 10:00:00\t1\thttp://a",
            "2\tq",
            "3\tq\tNULL",
        ],
    )
    got = rows(summary.summary_per_day(log))
    assert got == Counter({("2026-02-30", 0, 1, 1): 1, ("2026-03-01", 1, 1, 1): 1, (None, 0, 3, 3): 1})


def test_small_operators_compose_into_the_jobs(spark):
    kv = logs.key_values(lines_df(spark, SEARCH_LOG))
    valid = logs.valid_only(kv)
    assert summary.total_searches(kv).collect()[0][0] == 12
    assert summary.total_clicks(kv).collect()[0][0] == 6
    assert summary.unique_users(kv).collect()[0][0] == 5
    assert logs.flag_clicks(valid).where("is_click").count() == 6
    assert logs.filter_key(kv, "guest").count() == 1
    dropped = {r.value for r in logs.drop_field(logs.filter_key(kv, "9"), 0).collect()}
    assert dropped == {"2006-03-01 10:00:00\t4", "2006-03-01 10:00:00\t\tftp://example.com",
                       "2006-03-01 10:00:00\t1\tHTTP://EXAMPLE.COM\tx"}


def test_key_value_with_another_separator(spark):
    kv = logs.key_values(lines_df(spark, ["a|b|c", "abc", "|x"]), sep="|")
    assert sorted((r.key, r.value) for r in kv.collect()) == [("", "x"), ("a", "b|c"), ("abc", "")]


def test_line_cleaning_edge_cases(spark):
    bom = "\ufeff"
    table = log_table(spark, {"c.tsv": [bom + "\r", "\r", "", bom, "a\r\n"], "d.tsv": [bom]})
    got = {(r.log_file, r.line_no): r.line for r in logs.log_lines(table).collect()}
    assert got == {
        ("c.tsv", 1): "", ("c.tsv", 2): "", ("c.tsv", 3): "", ("c.tsv", 4): bom,
        ("c.tsv", 5): "a\r\n", ("d.tsv", 1): "",
    }
