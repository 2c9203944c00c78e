"""Structured Streaming versions of the log and corpus jobs.

Sources are folders where files land: the search log as Parquet files of
(log_file, line_no, line, arrived_at), and the corpus as Parquet files of
documents.  Files are taken oldest first.  Lines are cleaned and hidden log
files skipped exactly as in the batch jobs, through the same operators.

Sinks keep every job restartable without loss or double counting:

- Running counts are aggregated per micro-batch and added to a ``CountTable``.
  A micro-batch that Spark replays after a failure replaces its own part.
- Append-only outputs use the file sink, whose commit log makes each
  micro-batch's files visible exactly once.
- Per-window outputs close windows with a watermark on query time and emit
  each window once, in append mode.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logsift.functions import logline as L
from logsift.incremental.counts import CountTable
from logsift.incremental.jobs import totals_of_users
from logsift.operators import logs, summary, words
from logsift.sources.tables import QUERY_LOG_SCHEMA, TEXT_CORPUS_SCHEMA

log = logging.getLogger(__name__)

# Landed files one micro-batch takes at most.
FILES_PER_BATCH = 1000


# Sources --------------------------------------------------------------------


def stored_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of the search log as they land."""
    reader = spark.readStream.schema(QUERY_LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def log_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Cleaned lines of visible log files as they land: (log_file, line_no, line)."""
    return logs.log_lines(stored_line_stream(spark, landing_dir, files_per_batch))


def corpus_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Corpus documents as they land."""
    return (
        spark.readStream.schema(TEXT_CORPUS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


# Sinks ----------------------------------------------------------------------


def _run(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_counts(
    stream: DataFrame, state_dir: str, count: Callable[[DataFrame], DataFrame], key: str, *values: str
) -> DataFrame:
    """Add the counts of every micro-batch to a stored table; returns the current counts."""
    table = CountTable(f"{state_dir}/counts", key, values)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: table.add(count(batch), batch_id))
    _run(writer, f"{state_dir}/checkpoint")
    return table.current(stream.sparkSession)


def run_append(stream: DataFrame, state_dir: str) -> str:
    """Run an append-only stream into a Parquet file sink; returns the output path."""
    out = f"{state_dir}/output"
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", out)
    query = _run(writer, f"{state_dir}/checkpoint")
    late = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if late:
        log.warning("%d counts of users in windows that had already closed were dropped from %s", late, out)
    return out


def _read_output(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(out)


# Running counts ---------------------------------------------------------------


def stream_word_count(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running token frequencies of the log lines received so far."""
    lines = log_line_stream(spark, landing_dir, files_per_batch)
    return run_counts(lines, state_dir, words.word_count, "word", "n")


def stream_searches_per_user(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running lines per valid user key."""
    lines = log_line_stream(spark, landing_dir, files_per_batch)
    return run_counts(lines, state_dir, summary.searches_per_user, "user_id", "n")


def stream_non_com_search_count(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running count of lines without a .com-like address."""
    lines = log_line_stream(spark, landing_dir, files_per_batch)
    return run_counts(lines, state_dir, summary.non_com_search_count, "label", "n")


def stream_corpus_word_count(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running token frequencies of the corpus documents received so far."""
    docs = corpus_stream(spark, landing_dir, files_per_batch)
    return run_counts(docs, state_dir, lambda batch: words.word_count(words.corpus_lines(batch)), "word", "n")


def stream_search_summary(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running summary totals, from searches and clicks kept per user.

    Every micro-batch is reduced to one row per user before it is stored, and
    a returning user stays one user.
    """
    lines = log_line_stream(spark, landing_dir, files_per_batch)
    return totals_of_users(run_counts(lines, state_dir, summary.user_activity, "user_id", "searches", "clicks"))


# Append-only outputs ------------------------------------------------------------


def stream_user_history(
    spark: SparkSession, landing_dir: str, state_dir: str, user_id: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """One user's history rows, appended as files land."""
    rows = logs.user_history(log_line_stream(spark, landing_dir, files_per_batch), user_id)
    out = run_append(rows, state_dir)
    return _read_output(spark, out, "user_id STRING, record STRING")


def stream_quarantine_invalid_lines(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Lines with an invalid user key, appended once each as files land."""
    rows = logs.invalid_lines(log_line_stream(spark, landing_dir, files_per_batch))
    out = run_append(rows, state_dir)
    return _read_output(spark, out, "log_file STRING, line_no BIGINT, line STRING, reason STRING")


# Windows on query time ------------------------------------------------------------


def as_instant(at: Column) -> Column:
    """A time without a zone read as UTC, because watermarks need instants."""
    return F.try_to_timestamp(F.concat(at.cast("string"), F.lit("+00:00")))


def without_zone(instant: Column) -> Column:
    """The inverse of ``as_instant``, whatever the session's time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))


def _valid_timed(query_log: DataFrame) -> DataFrame:
    """Valid lines with a real query time that is not later than their file's arrival.

    A time in the future would close every window before it.
    """
    lines = logs.log_lines(query_log, "arrived_at")
    kv = logs.with_field_count(logs.valid_only(logs.key_values(lines)))
    at = L.query_timestamp(F.get(L.split_fields(F.col("value")), 1))
    timed = logs.computed_once(kv, at=at).where(F.col("at") <= F.coalesce("arrived_at", "at"))
    return timed.select(
        F.col("key").alias("user_id"), L.is_click(F.col("n_fields")).alias("is_click"), as_instant(F.col("at")).alias("event_time")
    )


def stream_summary_per_day_watermark(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    lateness: str = "3 days",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per-day totals of valid lines, each day closed ``lateness`` after it ends.

    A line whose day has already closed when it arrives is dropped.  Users are
    counted per (day, user) first and the second aggregation counts those
    rows, so distinct users stay exact; both steps close with the watermark.
    Lines without a real query time, or with one after their arrival, are left out.
    Columns: day, total_clicks, total_searches, unique_users.
    """
    timed = _valid_timed(stored_line_stream(spark, landing_dir, files_per_batch))
    per_user = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day").alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if("is_click").alias("clicks"))
    )
    per_day = per_user.groupBy(F.window(F.window_time("w"), "1 day").alias("d")).agg(
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.sum("searches").cast("long").alias("total_searches"),
        F.count(F.lit(1)).alias("unique_users"),
    )
    rows = per_day.select(
        F.to_date(without_zone(F.col("d.start"))).cast("string").alias("day"),
        "total_clicks",
        "total_searches",
        "unique_users",
    )
    out = run_append(rows, state_dir)
    return _read_output(
        spark, out, "day STRING, total_clicks BIGINT, total_searches BIGINT, unique_users BIGINT"
    )


def stream_hourly_active_users(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    lateness: str = "1 day",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Distinct valid users per hour of query time, each hour closed by a watermark.

    Columns: hour_start, hour_end, active_users.
    """
    timed = _valid_timed(stored_line_stream(spark, landing_dir, files_per_batch))
    per_user = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_hour = per_user.groupBy(F.window(F.window_time("w"), "1 hour").alias("h")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    rows = per_hour.select(
        without_zone(F.col("h.start")).alias("hour_start"),
        without_zone(F.col("h.end")).alias("hour_end"),
        "active_users",
    )
    out = run_append(rows, state_dir)
    return _read_output(
        spark, out, "hour_start TIMESTAMP_NTZ, hour_end TIMESTAMP_NTZ, active_users BIGINT"
    )
