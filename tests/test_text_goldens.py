"""Word counts, lower-casing and skip patterns on small hand-made text."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import lines_df, rows
from logsift.operators import words

VT = "\u000b"  # vertical tab: not a word break
NBSP = "\u00a0"  # no-break space: not a word break

# Made-up text lines.
TEXT = ["Red fox, red Fox!", "  to\ttomato\fred  ", "", f"a{VT}b c{NBSP}d"]
SKIP = ["[,!]", "to", "Red"]
ALWAYS = {f"a{VT}b": 1, f"c{NBSP}d": 1}


def counts(df):
    return {r.word: r.n for r in df.collect()}


@pytest.mark.parametrize(
    "case_sensitive, patterns, expect, total",
    [
        (True, None, {"Red": 1, "fox,": 1, "red": 2, "Fox!": 1, "to": 1, "tomato": 1}, 9),
        (False, None, {"fox,": 1, "red": 3, "fox!": 1, "to": 1, "tomato": 1}, 9),
        (True, SKIP, {"fox": 1, "red": 2, "Fox": 1, "ma": 1}, 7),
        (False, SKIP, {"fox": 2, "red": 3, "ma": 1}, 8),
    ],
)
def test_filtered_word_count(spark, case_sensitive, patterns, expect, total):
    lines = lines_df(spark, TEXT)
    got = counts(words.filtered_word_count(lines, case_sensitive, patterns))
    assert got == {**expect, **ALWAYS}
    n = words.filtered_total_words(lines, case_sensitive, patterns).collect()[0].total_words
    assert n == total == sum(got.values())


def test_plain_word_count_equals_default_filtered(spark):
    lines = lines_df(spark, TEXT)
    assert rows(words.word_count(lines)) == rows(words.filtered_word_count(lines))


def test_pattern_order_matters(spark):
    lines = lines_df(spark, ["abc"])
    first = words.clean_lines(lines, patterns=["ab", "bc"]).collect()[0].line
    second = words.clean_lines(lines, patterns=["bc", "ab"]).collect()[0].line
    assert (first, second) == ("c", "a")


def test_long_pattern_lists_fold_in_order(spark):
    lines = lines_df(spark, ["abcdef" * 3])
    patterns = [f"x{i}" for i in range(150)] + ["ab", "bc", "cd"]
    assert words.clean_lines(lines, patterns=patterns).collect()[0].line == "efefef"


def test_empty_text_has_no_tokens(spark):
    assert words.total_tokens(lines_df(spark, [])).collect()[0].total_words == 0
    assert words.word_count(lines_df(spark, ["", "  \t "])).count() == 0


def corpus(spark, docs):
    return spark.createDataFrame(docs, "doc_id BIGINT, source STRING, fetched_at TIMESTAMP_NTZ, body STRING")


def test_corpus_lines_and_tokens(spark):
    docs = corpus(
        spark,
        [
            (1, "web", None, "\ufeffa b\r\nc\rd\n"),
            (2, None, None, ""),
            (3, "web", None, None),
            (4, "news", None, "a b\r\nc\rd\n"),
        ],
    )
    lines = words.corpus_lines(docs)
    got = sorted((r.doc_id, r.line_no, r.line) for r in lines.collect())
    assert got == [
        (1, 1, "a b"), (1, 2, "c"), (1, 3, "d"), (1, 4, ""),
        (2, 1, ""),
        (4, 1, "a b"), (4, 2, "c"), (4, 3, "d"), (4, 4, ""),
    ]
    tokens = sorted(tuple(r) for r in words.corpus_tokens(lines).collect())
    assert tokens[:3] == [(1, 1, 1, "a"), (1, 1, 2, "b"), (1, 2, 1, "c")]
    freq = {r.word: (r.df, r.n) for r in words.word_doc_frequency(docs).collect()}
    assert freq == {"a": (2, 2), "b": (2, 2), "c": (2, 2), "d": (2, 2)}
    per_source = rows(words.word_count_per_source(docs))
    assert per_source[("web", "a", 1)] == 1 and per_source[("news", "a", 1)] == 1
    merged = rows(words.merge_count_tables(words.word_count_per_source(docs)))
    assert merged == rows(words.word_count(lines))


def test_merge_is_independent_of_grouping(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "word STRING, n BIGINT")
    b = spark.createDataFrame([("y", 3), ("z", 4)], "word STRING, n BIGINT")
    c = spark.createDataFrame([("x", 5)], "word STRING, n BIGINT")
    whole = rows(words.merge_count_tables(a, b, c))
    nested = rows(words.merge_count_tables(words.merge_count_tables(c, b), a))
    assert whole == nested == Counter({("x", 6): 1, ("y", 5): 1, ("z", 4): 1})


def skip_table(spark, rows_):
    return spark.createDataFrame(rows_, "list_name STRING, seq INT, pattern STRING")


def test_effective_patterns_keep_first_occurrence(spark):
    table = skip_table(
        spark,
        [("s", 1, "the"), ("s", 2, "the "), ("s", 3, "the"), ("s", 4, ""), ("t", 1, "x"), ("s", 1, "the")],
    )
    got = sorted(tuple(r) for r in words.effective_skip_patterns(table).collect())
    assert got == [("s", 1, "the"), ("s", 2, "the "), ("s", 3, ""), ("t", 1, "x")]


def test_validation_uses_java_regex_rules(spark):
    table = skip_table(
        spark,
        [("b", 1, "[unclosed"), ("b", 2, "ok"), ("b", 3, "(?<name"), ("b", 4, "*star"),
         ("g", 1, "\\bthe\\b"), ("g", 2, ""), ("g", 3, "\\u00A0"), ("g", 4, "\\p{L}+")],
    )
    got = {(r.list_name, r.seq): (r.valid, r.list_ok, r.error is None) for r in
           words.validate_skip_patterns(table).collect()}
    assert got[("b", 1)] == (False, False, False)
    assert got[("b", 2)] == (True, False, True)
    assert all(v == (True, True, True) for k, v in got.items() if k[0] == "g")


def test_invalid_or_unknown_list_is_refused(spark):
    table = skip_table(spark, [("b", 1, "[unclosed"), ("g", 1, "x")])
    with pytest.raises(words.InvalidSkipList):
        words.resolve_skip_list(table, "b")
    with pytest.raises(words.InvalidSkipList):
        words.resolve_skip_list(table, "nope")
    assert words.resolve_skip_list(table, "g") == ["x"]


def test_query_terms_come_from_valid_queries_only(spark):
    from logsift.operators import logs

    log = lines_df(spark, ["1\tred - shoes\tt", "x\tblue\tt", "2\t-\tt", "3"])
    records = logs.log_records(log.withColumn("log_file", F.lit("f")).withColumn("line_no", F.lit(1)))
    got = rows(words.query_term_count(records))
    assert got == Counter({("red", 1): 1, ("-", 2): 1, ("shoes", 1): 1})


def test_sum_and_sort_by_key(spark):
    df = spark.createDataFrame([("7", 1), ("10", 2), ("7", 3), ("Z", 1), ("a", 1)], "k STRING, v BIGINT")
    summed = words.sum_by_key(df, "k", "v")
    assert [tuple(r) for r in words.sort_by_key(summed, "k").collect()] == [
        ("10", 2), ("7", 4), ("Z", 1), ("a", 1)
    ]


@pytest.mark.parametrize("count", [1, 50, 51, 1000])
def test_skip_lists_of_any_length_act_in_order(spark, count):
    patterns = [rf"\b{i}x?\b" for i in range(count - 1)] + [r"(\w)\1"]
    line = "0 1x 49 50x 51 998 999 aab bb 0x"
    expected = line
    for pattern in patterns:
        expected = re.sub(pattern, "", expected)
    assert words.remove_patterns(lines_df(spark, [line, ""]), patterns).collect()[0].line == expected


def test_a_skip_list_too_long_for_a_plan_is_refused(spark, monkeypatch):
    monkeypatch.setattr(words, "MAX_PATTERNS", 3)
    table = skip_table(spark, [("long", i, f"p{i}") for i in range(4)] + [("short", i, f"p{i}") for i in range(3)])
    assert len(words.resolve_skip_list(table, "short")) == 3
    with pytest.raises(words.InvalidSkipList, match="more than 3"):
        words.resolve_skip_list(table, "long")
