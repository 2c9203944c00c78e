"""Small helpers to build inputs and compare results."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession


def lines_df(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(line,) for line in lines], "line STRING")


def log_table(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """A stored log table: one row per line of each named file."""
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, None))
    return spark.createDataFrame(rows, "log_file STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP_NTZ")


def rows(df: DataFrame) -> Counter:
    return Counter(tuple(r) for r in df.collect())
