"""Readers for the stored tables the jobs work on.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
Only the columns a job uses are selected, so Parquet column pruning applies and
filters on them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One row per stored line of a delivered log file.
QUERY_LOG = "query_log"
# One row per landed log file, with its arrival time.
LOG_FILES = "log_files"
# One row per fetched document of the text corpus.
TEXT_CORPUS = "text_corpus"
# Named lists of regular expressions for the filtered word count.
SKIP_LISTS = "skip_lists"
# Requests for one user's search history.
HISTORY_REQUESTS = "history_requests"

QUERY_LOG_SCHEMA = "log_file STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP_NTZ"
LOG_FILES_SCHEMA = "log_file STRING, arrived_at TIMESTAMP_NTZ, collector STRING"
TEXT_CORPUS_SCHEMA = "doc_id BIGINT, source STRING, fetched_at TIMESTAMP_NTZ, body STRING"
SKIP_LISTS_SCHEMA = "list_name STRING, seq INT, pattern STRING"
HISTORY_REQUESTS_SCHEMA = (
    "request_id BIGINT, user_id STRING, requested_at TIMESTAMP_NTZ, requested_by STRING"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUERY_LOG)


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_FILES)


def read_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT_CORPUS)


def read_skip_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SKIP_LISTS)


def read_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY_REQUESTS)
