"""Operators over the search log: lines, keys, fields, records and histories.

Each operator takes a DataFrame and returns one, so they chain with
``DataFrame.transform``.  All are narrow (filter and project only): none
shuffles, so they run in the same stage as the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import logline as L


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the named ``columns`` added or replaced, each computed once per row.

    Spark copies the expression of an added column to every place that uses the
    column, filters included.  It does not copy out of a generated row.
    """
    kept = [name for name in df.columns if name not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def log_lines(query_log: DataFrame, *keep: str) -> DataFrame:
    """Lines of visible files as a directory reader returns them.

    Rows of hidden files (name starting with '_' or '.') are skipped; a
    byte-order mark is removed from line 1 and one trailing CR from any line.
    Columns: log_file, line_no, line, and the stored columns named in ``keep``.
    """
    return query_log.where(L.is_visible_file(F.col("log_file"))).select(
        "log_file",
        "line_no",
        L.clean_log_line(F.col("line"), F.col("line_no")).alias("line"),
        *keep,
    )


def key_values(
    lines: DataFrame, line_col: str = "line", drop_line: bool = True, sep: str = L.TAB
) -> DataFrame:
    """Cut every line at its first separator (a tab by default) into ``key`` and ``value``."""
    if not sep:
        raise ValueError("the separator must not be empty")
    line = F.col(line_col)
    out = computed_once(lines, key=L.line_key(line, sep), value=L.line_value(line, sep))
    return out.drop(line_col) if drop_line else out


def filter_key(kv: DataFrame, user_id: str) -> DataFrame:
    """Rows whose key equals ``user_id`` ignoring case, without trimming."""
    return kv.where(L.same_user(F.col("key"), F.lit(user_id)))


def flag_clicks(kv: DataFrame) -> DataFrame:
    """Add ``is_click``: the value has exactly four fields."""
    return with_field_count(kv).withColumn("is_click", L.is_click(F.col("n_fields")))


def drop_field(kv: DataFrame, index: int = 1) -> DataFrame:
    """Replace ``value`` by its fields without the one at ``index``, rejoined by tabs.

    Rows whose value has no fields (only tabs) are dropped; an empty value
    stays an empty record.
    """
    return kv.where(L.has_fields(F.col("value"))).withColumn(
        "value", L.record_without_field(L.split_fields(F.col("value")), index)
    )


def split_log_fields(kv: DataFrame) -> DataFrame:
    """Add ``fields`` (ragged, trailing empty fields dropped) and ``n_fields``."""
    return kv.withColumn("fields", L.split_fields(F.col("value"))).withColumn(
        "n_fields", F.size("fields").cast("int")
    )


def with_field_count(kv: DataFrame) -> DataFrame:
    """Add only ``n_fields``; cheaper than building the field list."""
    return kv.withColumn("n_fields", L.field_count(F.col("value")))


def valid_only(kv: DataFrame) -> DataFrame:
    """Rows whose key is one or more ASCII digits and nothing else."""
    return kv.where(L.is_valid_key(F.col("key")))


def log_records(lines: DataFrame) -> DataFrame:
    """Every valid line as a structured search record with a click flag.

    query, query_time, item_rank and click_url are the first four fields, null
    when the line has fewer; later fields are ignored.  Values stay text.

    The query (text before the value's first tab) and the field count are
    computed without splitting, so filters on them, which Spark pushes into
    the scan, stay cheap; the split list only feeds the other three fields.
    """
    kv = valid_only(key_values(lines))
    value = F.col("value")
    fields = L.split_fields(value)
    n_fields = L.field_count(value)
    return kv.select(
        "log_file",
        "line_no",
        F.col("key").alias("user_id"),
        F.when(L.has_fields(value), F.substring_index(value, L.TAB, 1)).alias("query"),
        F.get(fields, 1).alias("query_time"),
        F.get(fields, 2).alias("item_rank"),
        F.get(fields, 3).alias("click_url"),
        n_fields.alias("n_fields"),
        L.is_click(n_fields).alias("is_click"),
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines whose key is not a plain number, with the reason they were set aside."""
    key = L.line_key(F.col("line"))
    return lines.where(~L.is_valid_key(key)).select(
        "log_file",
        "line_no",
        "line",
        F.when(key == "", F.lit("empty_key")).otherwise(F.lit("non_numeric_key")).alias("reason"),
    )


def history_records(kv: DataFrame) -> DataFrame:
    """Records without the query time for rows with at least one field.

    Adds ``record`` and keeps the other columns; rows whose value is only tabs
    give nothing.
    """
    return (
        kv.where(L.has_fields(F.col("value")))
        .withColumn("record", L.record_without_time(L.split_fields(F.col("value"))))
        .drop("value")
    )


def user_history(lines: DataFrame, user_id: str) -> DataFrame:
    """Every line of one user, time field removed, as (user_id, record).

    A line belongs to the user when its key equals ``user_id`` ignoring case;
    nothing is trimmed and digits are not required.  The output repeats
    ``user_id`` exactly as given.  This is a filter over the scan: no shuffle.
    """
    if user_id is None:
        raise ValueError("a user id is required")
    kv = filter_key(key_values(lines), user_id)
    return history_records(kv).select(F.lit(user_id).alias("user_id"), "record")


def all_histories_located(lines: DataFrame) -> DataFrame:
    """Histories of every valid user with the place of each line.

    Columns: log_file, line_no, user_id, record.
    """
    kv = valid_only(key_values(lines))
    return history_records(kv).select("log_file", "line_no", F.col("key").alias("user_id"), "record")


def all_histories(lines: DataFrame) -> DataFrame:
    """Histories of every valid user in one pass, as (user_id, record)."""
    kv = valid_only(key_values(lines))
    return history_records(kv).select(F.col("key").alias("user_id"), "record")
