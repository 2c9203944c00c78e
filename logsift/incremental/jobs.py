"""Incremental versions of the log jobs, kept current as log files land.

Each job keeps its outputs and a ``FileLedger`` in one state folder.  Keyed
counts are kept in a ``CountTable``: a batch adds its own counts, aggregated
first, so a busy key adds one row.  Appended outputs (records, quarantine,
histories) are written per batch and read up to the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.incremental.counts import CountTable
from logsift.incremental.ledger import MAX_FILES, FileLedger, write_batch
from logsift.operators import logs, summary, words
from logsift.sinks import histories
from logsift.sinks.text import key_value_lines

RECORDS = "records"
QUARANTINE = "quarantine"
USER_COUNTS = "user_counts"
WORD_COUNTS = "word_counts"
HISTORIES = "histories"
REPORT = "report"
USERS_OUTPUT = "users"


RECORD_COLUMNS = (
    "log_file STRING, line_no BIGINT, user_id STRING, query STRING, query_time STRING, "
    "item_rank STRING, click_url STRING, n_fields INT, is_click BOOLEAN"
)
QUARANTINE_COLUMNS = "log_file STRING, line_no BIGINT, line STRING, reason STRING"
HISTORY_COLUMNS = "user_id STRING, record STRING, buckets INT, user_bucket INT"


def _keep_counts(
    spark: SparkSession, query_log: DataFrame, log_files: DataFrame, state_dir: str, max_files: int,
    table: CountTable, count: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int]:
    """Add the counts of all new files to ``table``; returns the current counts and the number of batches."""
    ledger = FileLedger(spark, state_dir)
    ledger.run_all(query_log, log_files, lambda lines, k: table.add(count(logs.log_lines(lines)), k), max_files)
    last = ledger.last_committed()
    batches = 0 if last is None else last + 1
    return table.current(spark, batches), batches


def ingest_log_files(
    spark: SparkSession,
    query_log: DataFrame,
    log_files: DataFrame,
    state_dir: str,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Land new files into a records table and a quarantine table, once each.

    Returns the committed records table after all landed files are processed.
    """
    ledger = FileLedger(spark, state_dir)

    def process(lines: DataFrame, batch_id: int) -> None:
        cleaned = logs.log_lines(lines)
        write_batch(logs.log_records(cleaned), f"{state_dir}/{RECORDS}", batch_id)
        write_batch(logs.invalid_lines(cleaned), f"{state_dir}/{QUARANTINE}", batch_id)

    ledger.run_all(query_log, log_files, process, max_files)
    return ledger.committed(f"{state_dir}/{RECORDS}", RECORD_COLUMNS)


def committed_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return FileLedger(spark, state_dir).committed(f"{state_dir}/{QUARANTINE}", QUARANTINE_COLUMNS)


def search_summary_incremental(
    spark: SparkSession,
    query_log: DataFrame,
    log_files: DataFrame,
    state_dir: str,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Keep per-user searches and clicks current; return the summary totals row.

    Each run ends by writing the per-user output (every user with 0) and the
    text report; ``latest_summary_output`` reads the newest of them.
    """
    table = CountTable(f"{state_dir}/{USER_COUNTS}", "user_id", ("searches", "clicks"))
    current, batches = _keep_counts(
        spark, query_log, log_files, state_dir, max_files, table, summary.user_activity
    )
    totals = totals_of_users(current)
    users = key_value_lines(current.select("user_id", F.lit(0).alias("n")), "user_id", "n")
    write_batch(users, f"{state_dir}/{USERS_OUTPUT}", batches, fmt="text")
    report = summary.summary_report_text(totals).withColumnRenamed("report", "line")
    write_batch(report.coalesce(1), f"{state_dir}/{REPORT}", batches, fmt="text")
    return totals


def latest_summary_output(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The newest per-user output or report (``name``: USERS_OUTPUT or REPORT) as text lines.

    Outputs are numbered by the batches they cover and each is complete.
    """
    every = spark.read.schema("value STRING, batch_id INT").text(f"{state_dir}/{name}")
    last = FileLedger(spark, state_dir).last_committed()
    return every.where(F.col("batch_id") == (0 if last is None else last + 1)).select("value")


def totals_of_users(per_user: DataFrame) -> DataFrame:
    """The summary totals row of a table of searches and clicks per user."""
    return per_user.agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("total_clicks"),
        F.coalesce(F.sum("searches"), F.lit(0)).cast("long").alias("total_searches"),
        F.count(F.lit(1)).alias("unique_users"),
    )


def searches_per_user_incremental(
    spark: SparkSession,
    query_log: DataFrame,
    log_files: DataFrame,
    state_dir: str,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Keep lines per valid user current; return the stored (user_id, n) table."""
    table = CountTable(f"{state_dir}/{USER_COUNTS}", "user_id", ("n",))
    return _keep_counts(spark, query_log, log_files, state_dir, max_files, table, summary.searches_per_user)[0]


def word_count_incremental(
    spark: SparkSession,
    query_log: DataFrame,
    log_files: DataFrame,
    state_dir: str,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Keep the log word count current; return the stored (word, n) table."""
    table = CountTable(f"{state_dir}/{WORD_COUNTS}", "word", ("n",))
    return _keep_counts(spark, query_log, log_files, state_dir, max_files, table, words.word_count)[0]


def history_incremental_export(
    spark: SparkSession,
    query_log: DataFrame,
    log_files: DataFrame,
    state_dir: str,
    max_files: int = MAX_FILES,
    buckets: int = histories.HISTORY_BUCKETS,
) -> DataFrame:
    """Append each new file's valid histories to a store partitioned by user; return it.

    Each batch is written under ``batch_id=K`` in hash buckets of ``user_id``,
    sorted by user inside each bucket (see ``sinks.histories``), so one user's
    rows are read from one bucket folder per batch.
    """
    ledger = FileLedger(spark, state_dir)
    path = f"{state_dir}/{HISTORIES}"

    def process(lines: DataFrame, batch_id: int) -> None:
        rows = logs.all_histories_located(logs.log_lines(lines))
        write_batch(histories.bucketed_by_user(rows, buckets), path, batch_id, *histories.BUCKET_COLUMNS)

    ledger.run_all(query_log, log_files, process, max_files)
    return ledger.committed(path, HISTORY_COLUMNS).select("user_id", "record")


def read_stored_history(spark: SparkSession, state_dir: str, user_id: str) -> DataFrame:
    """One user's rows of the incremental history store, from committed batches."""
    store = FileLedger(spark, state_dir).committed(f"{state_dir}/{HISTORIES}", HISTORY_COLUMNS)
    return histories.rows_of_user(store, user_id)
