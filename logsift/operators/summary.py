"""Summary totals, per-user counts and line counts over the search log.

Every aggregation here is decomposable (counts and sums) or a single distinct
count, so Spark aggregates partially inside each map task before the shuffle.
A user key that holds a large share of all lines therefore shuffles one
partial row per task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.operators.logs import key_values, valid_only, with_field_count

# The fixed label of the one row the two line-count jobs output.
LINE_COUNT_LABEL = "numberofSearches"


def _valid_counted(lines: DataFrame) -> DataFrame:
    return with_field_count(valid_only(key_values(lines)))


def _zero(col: F.Column) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast("long")


def search_summary(lines: DataFrame) -> DataFrame:
    """One row: total_clicks, total_searches and unique_users of valid lines.

    A valid line has a key of ASCII digits; a click is a valid line with
    exactly four fields; users are distinct keys compared as exact text.
    Empty input gives a row of zeros.
    """
    return _valid_counted(lines).agg(
        _zero(F.count_if(L.is_click(F.col("n_fields")))).alias("total_clicks"),
        _zero(F.count(F.lit(1))).alias("total_searches"),
        _zero(F.count_distinct("key")).alias("unique_users"),
    )


def total_searches(kv: DataFrame) -> DataFrame:
    """One row: the number of valid rows, clicks and repeats included."""
    return valid_only(kv).agg(F.count(F.lit(1)).alias("total_searches"))


def total_clicks(kv: DataFrame) -> DataFrame:
    """One row: the number of valid rows with exactly four fields."""
    clicks = with_field_count(valid_only(kv))
    return clicks.agg(_zero(F.count_if(L.is_click(F.col("n_fields")))).alias("total_clicks"))


def unique_users(kv: DataFrame) -> DataFrame:
    """One row: the number of distinct valid keys, compared as exact text."""
    return valid_only(kv).agg(F.count_distinct("key").alias("unique_users"))


def summary_report_text(summary: DataFrame) -> DataFrame:
    """The summary as one text report, in the classic wording and spacing."""
    report = F.format_string(
        "Total Clicks %d \n \nTotal Searches  %d \n \nUnique Users   %d \n \n",
        "total_clicks",
        "total_searches",
        "unique_users",
    )
    return summary.select(report.alias("report"))


def user_activity(lines: DataFrame) -> DataFrame:
    """Searches and clicks per valid user key."""
    return (
        _valid_counted(lines)
        .groupBy(F.col("key").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("searches"),
            _zero(F.count_if(L.is_click(F.col("n_fields")))).alias("clicks"),
        )
    )


def searches_per_user(lines: DataFrame) -> DataFrame:
    """Number of lines per valid user key."""
    return (
        valid_only(key_values(lines))
        .groupBy(F.col("key").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def distinct_users(lines: DataFrame) -> DataFrame:
    """Every distinct valid user key with the constant 0, ordered by key bytes."""
    return (
        valid_only(key_values(lines))
        .select(F.col("key").alias("user_id"))
        .distinct()
        .withColumn("n", F.lit(0).cast("long"))
        .orderBy("user_id")
    )


def summary_per_file(lines: DataFrame) -> DataFrame:
    """The three summary totals for each file that has lines."""
    kv = with_field_count(key_values(lines))
    valid = L.is_valid_key(F.col("key"))
    return kv.groupBy("log_file").agg(
        _zero(F.count_if(valid & L.is_click(F.col("n_fields")))).alias("total_clicks"),
        _zero(F.count_if(valid)).alias("total_searches"),
        _zero(F.count_distinct(F.when(valid, F.col("key")))).alias("unique_users"),
    )


def summary_per_day(lines: DataFrame) -> DataFrame:
    """The three summary totals per day of query time (null for bad times)."""
    kv = with_field_count(valid_only(key_values(lines)))
    time = F.get(L.split_fields(F.col("value")), 1)
    return kv.groupBy(L.query_day(time).alias("day")).agg(
        _zero(F.count_if(L.is_click(F.col("n_fields")))).alias("total_clicks"),
        F.count(F.lit(1)).alias("total_searches"),
        F.count_distinct("key").alias("unique_users"),
    )


def field_count_profile(lines: DataFrame) -> DataFrame:
    """Lines per number of fields, overall and among valid keys."""
    kv = with_field_count(key_values(lines))
    return kv.groupBy("n_fields").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _zero(F.count_if(L.is_valid_key(F.col("key")))).alias("n_valid"),
    )


def _labelled_count(rows: DataFrame) -> DataFrame:
    """(label, n) with the fixed label; no row at all when n is 0."""
    return (
        rows.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit(LINE_COUNT_LABEL).alias("label"), "n")
    )


def line_count(lines: DataFrame) -> DataFrame:
    """Number of lines, labelled; headers, blank lines and repeats included."""
    return _labelled_count(lines.select())


def non_com_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold no .com-like web address."""
    return lines.where(~L.is_com_line(F.col("line")))


def non_com_search_count(lines: DataFrame) -> DataFrame:
    """Number of lines without a .com-like web address, labelled."""
    return _labelled_count(non_com_lines(lines).select())


def non_com_count_per_file(lines: DataFrame) -> DataFrame:
    """Lines without a .com-like address per file; files with none give no row."""
    return non_com_lines(lines).groupBy("log_file").agg(F.count(F.lit(1)).alias("n"))


def log_file_line_counts(log_files: DataFrame, query_log: DataFrame) -> DataFrame:
    """Per landed file: visibility, stored lines and valid lines.

    Lines are counted per file first, so the join with the file list is
    between two tables of one row per file.
    """
    line = L.clean_log_line(F.col("line"), F.col("line_no"))
    counts = query_log.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _zero(F.count_if(L.is_valid_key(L.line_key(line)))).alias("n_valid_any"),
    )
    visible = L.is_visible_file(F.col("log_file"))
    return (
        log_files.select("log_file", "arrived_at")
        .join(counts, "log_file", "left")
        .select(
            "log_file",
            "arrived_at",
            visible.alias("visible"),
            _zero(F.col("n_lines")).alias("n_lines"),
            F.when(visible, _zero(F.col("n_valid_any"))).otherwise(F.lit(0)).cast("long").alias(
                "n_valid"
            ),
        )
    )
