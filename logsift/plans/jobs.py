"""End-to-end jobs from a directory of text files to text outputs.

These are the classic batch jobs: one user's history, the summary totals, the
search-statistics count, the line count and the two word counts.  Each reads
every visible file of its input (see ``sources.text_files.read_lines``) and
writes plain text; an existing output path is an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logsift.operators import logs, summary, words
from logsift.session import stored
from logsift.sinks import text as sinks
from logsift.sources.text_files import read_lines


def _require(value: object, what: str) -> None:
    if value is None or (isinstance(value, str) and value == ""):
        raise ValueError(f"{what} is required")


def _require_shards(shards: int) -> None:
    if not isinstance(shards, int) or shards < 1:
        raise ValueError("the shard count must be an integer of at least 1")


def search_history_job(spark: SparkSession, input_path: str, output_path: str, user_id: str) -> None:
    """Write ``user<TAB>record`` lines for every log line of one user."""
    _require(input_path, "an input path")
    _require(output_path, "an output path")
    if not isinstance(user_id, str):
        raise ValueError("exactly one user id is required")
    history = logs.user_history(read_lines(spark, input_path), user_id)
    sinks.write_key_values(history, output_path, "user_id", "record")


@dataclass(frozen=True)
class SummaryTotals:
    total_clicks: int
    total_searches: int
    unique_users: int


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; only lists it, reads nothing."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True


def search_summary_job(
    spark: SparkSession, input_path: str, output_path: str, shards: int
) -> SummaryTotals:
    """Per-user output, report and totals of a search log directory.

    The log is scanned once, into searches and clicks per user.  The per-user
    output (every valid key with 0, in ``shards`` sorted shards under
    ``users``) and the three totals both come from that table.  The report is written under ``report`` only after the per-user
    output has succeeded.  An existing output folder is an error.
    """
    _require(input_path, "an input path")
    _require(output_path, "an output path")
    _require_shards(shards)
    out = output_path.rstrip("/")
    if path_exists(spark, out):
        raise FileExistsError(f"output folder {out} already exists")
    per_user = stored(summary.user_activity(read_lines(spark, input_path)), "user-activity")
    sinks.write_sharded(
        per_user.select("user_id", F.lit(0).alias("n")), f"{out}/users", "user_id", "n", shards=shards
    )
    clicks, searches, users = per_user.agg(F.sum("clicks"), F.sum("searches"), F.count("*")).first()
    totals = SummaryTotals(clicks or 0, searches or 0, users)
    row = spark.createDataFrame(
        [(totals.total_clicks, totals.total_searches, totals.unique_users)],
        "total_clicks BIGINT, total_searches BIGINT, unique_users BIGINT",
    )
    sinks.write_report(summary.summary_report_text(row), f"{out}/report")
    return totals


def non_com_search_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``numberofSearches<TAB>n`` for lines without a .com-like address."""
    _require(input_path, "an input path")
    _require(output_path, "an output path")
    counted = summary.non_com_search_count(read_lines(spark, input_path))
    sinks.write_key_values(counted.coalesce(1), output_path, "label", "n")


def line_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``numberofSearches<TAB>n`` for the number of input lines."""
    _require(input_path, "an input path")
    _require(output_path, "an output path")
    counted = summary.line_count(read_lines(spark, input_path))
    sinks.write_key_values(counted.coalesce(1), output_path, "label", "n")


def word_count_job(spark: SparkSession, input_path: str, output_path: str, shards: int) -> None:
    """Write ``word<TAB>n`` in at most ``shards`` files, each sorted by word."""
    _require(input_path, "an input path")
    _require(output_path, "an output path")
    _require_shards(shards)
    counts = words.word_count(read_lines(spark, input_path))
    sinks.write_sharded(counts, output_path, "word", "n", shards=shards)


def _validated_patterns(spark: SparkSession, patterns: list[str]) -> list[str]:
    """The patterns de-duplicated in first-seen order, after checking they compile."""
    rows = [("skip", i + 1, p) for i, p in enumerate(patterns)]
    table = spark.createDataFrame(rows, "list_name STRING, seq INT, pattern STRING")
    return words.resolve_skip_list(table, "skip")


def word_count_filtered_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    skip_patterns: list[str] | None = None,
    case_sensitive: bool = True,
) -> int:
    """Write ``word<TAB>n`` after lower-casing and skip-pattern deletion.

    Every skip pattern is checked first; one that does not compile stops the
    job before anything is read or written.  Returns the number of tokens
    counted.
    """
    _require(input_path, "an input path")
    _require(output_path, "an output path")
    patterns = _validated_patterns(spark, skip_patterns) if skip_patterns else []
    counts = stored(words.filtered_word_count(read_lines(spark, input_path), case_sensitive, patterns), "word-counts")
    sinks.write_key_values(counts, output_path, "word", "n")
    return counts.agg(F.sum("n")).first()[0] or 0
