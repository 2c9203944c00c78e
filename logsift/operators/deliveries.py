"""Reports on how log files are delivered: files sent twice, and lines that arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.operators import logs


def resent_log_files(query_log: DataFrame) -> DataFrame:
    """Files with the same lines as an earlier one: (log_file, first_file, n_lines).

    A file's content is known by its number of lines and two 64-bit hashes over
    all (line number, text) pairs, so lines are reduced to one row per file
    before files are compared.  The file that arrived first counts as the
    original; names decide between equal arrivals.
    """
    lines = logs.log_lines(query_log, "arrived_at")
    files = lines.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("hash"),
        F.bit_xor(F.xxhash64("line", "line_no")).alias("other_hash"),
        F.min("arrived_at").alias("arrived_at"),
    )
    content = ["n_lines", "hash", "other_hash"]
    firsts = files.groupBy(*content).agg(F.min(F.struct("arrived_at", "log_file")).alias("first"))
    return files.join(firsts, content).where("log_file != first.log_file").select(
        "log_file", F.col("first.log_file").alias("first_file"), "n_lines"
    )


def arrival_delay_profile(query_log: DataFrame) -> DataFrame:
    """Lines per whole days between search and arrival, with the share arrived by then.

    Valid lines with a real query time count.  A search dated up to a day after
    its arrival has a delay of -1.
    """
    kv = logs.valid_only(logs.key_values(logs.log_lines(query_log, "arrived_at")))
    searched = L.query_timestamp(F.get(L.split_fields(F.col("value")), 1))
    delays = kv.select((F.col("arrived_at") - searched).alias("delay")).where(F.col("delay").isNotNull())
    whole = F.extract(F.lit("DAY"), F.col("delay")).cast("int")
    days = whole - (F.col("delay") < F.make_dt_interval(whole)).cast("int")
    counts = delays.groupBy(days.alias("delay_days")).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(F.lit(0))
    so_far = F.sum("n").over(everything.orderBy("delay_days"))
    return counts.select("delay_days", "n", (so_far / F.sum("n").over(everything)).alias("share_arrived"))
