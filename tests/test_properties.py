"""Properties on generated lines: Java splitting rules, laws between totals, partitioning."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import lines_df, rows
from logsift.operators import logs, summary, words

# Characters that make the rules interesting: tabs, digits, line ends,
# Unicode separators, spaces of several kinds and a URL fragment.
ALPHABET = st.sampled_from(
    ["\t", "\t", "\t", "0", "7", "a", "Z", " ", "\r", "\n", "\f", "\x0b", "\u00a0", "\u2028",
     "\x85", "http://", "https://", "com", ".", "-", "\u00e9", "\ufffd"]
)
LINE = st.lists(ALPHABET, max_size=12).map("".join)
LINES = st.lists(LINE, min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
JAVA_DOT_EXCLUDED = "\n\r\x85\u2028\u2029"


def java_split(value: str) -> list[str]:
    """What java.lang.String.split("\\t") returns."""
    if value == "":
        return [""]
    parts = value.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def is_com_line(line: str) -> bool:
    return not any(c in line for c in JAVA_DOT_EXCLUDED) and re.search(r"https?://.+com", line) is not None


@SETTINGS
@given(LINES)
def test_key_value_and_fields_follow_java_rules(spark, lines):
    kv = logs.split_log_fields(logs.key_values(lines_df(spark, lines), drop_line=False))
    kv = logs.with_field_count(kv.withColumnRenamed("n_fields", "by_split"))
    for r in kv.collect():
        key, _, value = r.line.partition("\t")
        assert (r.key, r.value) == (key, value)
        assert list(r.fields) == java_split(value)
        assert r.by_split == r.n_fields == len(java_split(value))


@SETTINGS
@given(LINES)
def test_com_lines_and_tokens(spark, lines):
    df = lines_df(spark, lines)
    non_com = Counter(r.line for r in summary.non_com_lines(df).collect())
    assert non_com == Counter(line for line in lines if not is_com_line(line))
    expect = Counter(t for line in lines for t in re.findall(r"[^ \t\n\r\f]+", line))
    assert {r.word: r.n for r in words.word_count(df).collect()} == dict(expect)


@SETTINGS
@given(LINES)
def test_summary_laws(spark, lines):
    df = lines_df(spark, lines)
    s = summary.search_summary(df).collect()[0]
    assert s.total_clicks <= s.total_searches <= len(lines)
    per_user = summary.searches_per_user(df).collect()
    assert sum(r.n for r in per_user) == s.total_searches and len(per_user) == s.unique_users
    assert summary.distinct_users(df).count() == s.unique_users
    profile = {r.n_fields: r.n_valid for r in summary.field_count_profile(df).collect()}
    assert profile.get(4, 0) == s.total_clicks and sum(profile.values()) == s.total_searches


@SETTINGS
@given(LINES, st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, lines, parts):
    df = lines_df(spark, lines)
    spread = df.repartition(parts)
    assert rows(words.word_count(df)) == rows(words.word_count(spread))
    assert rows(summary.search_summary(df)) == rows(summary.search_summary(spread))
    halves = df.randomSplit([0.5, 0.5], seed=parts)
    merged = words.merge_count_tables(words.word_count(halves[0]), words.word_count(halves[1]))
    assert rows(merged) == rows(words.word_count(df))
