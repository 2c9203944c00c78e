"""Exactly-once processing of landed log files, batch by batch.

A run takes the files of ``log_files`` not yet processed, oldest arrival
first, up to ``max_files`` of them, and hands their lines to a batch function
that writes its outputs for that batch.  Three records under the state folder
make this safe to stop and restart at any point:

- ``ledger_plans/batch_id=K``: the files batch K takes, written before any
  output.  A restarted run redoes a planned batch that has no commit with the
  same files, so its outputs come out the same.
- outputs under ``.../batch_id=K``, written with dynamic partition overwrite,
  so redoing batch K replaces what a stopped attempt left.
- ``ledger_commits/batch_id=K``: written last.  Readers only see outputs of
  committed batches.

Only the file names of one batch (at most ``max_files``) and batch numbers
come to the driver; lines and counts stay in DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logsift.functions.logline import is_visible_file

BatchFunction = Callable[[DataFrame, int], None]

# Files one batch takes at most; their names travel with its plan.
MAX_FILES = 500
_FILES_SCHEMA = "log_file STRING, arrived_at TIMESTAMP_NTZ, batch_id INT"


def write_batch(
    df: DataFrame, path: str, batch_id: int, *partition_by: str, fmt: str = "parquet"
) -> None:
    """Write ``df`` as partition ``batch_id=K`` of ``path``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("int"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an output written with ``write_batch``; no rows if nothing was written yet.

    ``schema`` includes the partition columns, so a user key such as '007' stays
    text.  Only a missing path counts as empty: state that exists and cannot be
    read stops the job.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _in_batch(files: list[Row]) -> Column:
    """True for rows of these files, in a form that lets a scan skip what others wrote.

    Files are taken in order of arrival, and every line has its file's arrival
    time.  The range of those times therefore leaves out the row groups of
    other batches, which a long list of names cannot do.
    """
    named = F.col("log_file").isin([f.log_file for f in files])
    times = [f.arrived_at for f in files]
    if None in times:
        return named
    first, last = (F.lit(str(t)).cast("timestamp_ntz") for t in (min(times), max(times)))
    return named & (F.col("arrived_at").isNull() | F.col("arrived_at").between(first, last))


@dataclass
class FileLedger:
    spark: SparkSession
    state_dir: str

    @property
    def plans_path(self) -> str:
        return f"{self.state_dir}/ledger_plans"

    @property
    def commits_path(self) -> str:
        return f"{self.state_dir}/ledger_commits"

    def commits(self) -> DataFrame:
        return read_batches(self.spark, self.commits_path, _FILES_SCHEMA)

    def plans(self) -> DataFrame:
        return read_batches(self.spark, self.plans_path, _FILES_SCHEMA)

    def last_committed(self) -> int | None:
        row = self.commits().agg(F.max("batch_id").alias("k")).collect()[0]
        return None if row.k is None else int(row.k)

    def _open_plan(self) -> tuple[int, list[Row]] | None:
        """A planned batch without a commit, left by a stopped run."""
        last = self.last_committed()
        plans = self.plans()
        if last is not None:
            plans = plans.where(F.col("batch_id") > last)
        row = plans.agg(F.min("batch_id").alias("k")).collect()[0]
        if row.k is None:
            return None
        return int(row.k), plans.where(F.col("batch_id") == row.k).select("log_file", "arrived_at").collect()

    def _new_plan(self, log_files: DataFrame, max_files: int) -> tuple[int, list[Row]] | None:
        done = self.commits().select("log_file")
        pending = log_files.select("log_file", "arrived_at").join(done, "log_file", "left_anti")
        chosen = pending.orderBy("arrived_at", "log_file").limit(max_files).collect()
        if not chosen:
            return None
        last = self.last_committed()
        batch_id = 0 if last is None else last + 1
        plan = self.spark.createDataFrame(
            [(r.log_file, r.arrived_at, batch_id) for r in chosen], _FILES_SCHEMA
        )
        write_batch(plan.drop("batch_id"), self.plans_path, batch_id)
        return batch_id, chosen

    def run_once(
        self,
        query_log: DataFrame,
        log_files: DataFrame,
        process: BatchFunction,
        max_files: int = MAX_FILES,
    ) -> int:
        """Process one batch of files; returns how many files it took (0 when done)."""
        if max_files < 1:
            raise ValueError("max_files must be at least 1")
        plan = self._open_plan() or self._new_plan(log_files, max_files)
        if plan is None:
            return 0
        batch_id, files = plan
        of_batch = _in_batch(files)
        process(query_log.where(of_batch & is_visible_file(F.col("log_file"))), batch_id)
        write_batch(log_files.where(of_batch).select("log_file", "arrived_at"), self.commits_path, batch_id)
        return len(files)

    def run_all(
        self,
        query_log: DataFrame,
        log_files: DataFrame,
        process: BatchFunction,
        max_files: int = MAX_FILES,
    ) -> int:
        """Run batches until every landed file is processed; returns the batch count."""
        batches = 0
        while self.run_once(query_log, log_files, process, max_files):
            batches += 1
        return batches

    def committed(self, path: str, schema: str) -> DataFrame:
        """Rows of an output written with ``write_batch`` that belong to committed batches.

        Batch K is only planned after K - 1 commits, so all batches up to the
        last committed one are complete.
        """
        last = self.last_committed()
        done = F.lit(False) if last is None else F.col("batch_id") <= last
        return read_batches(self.spark, path, f"{schema}, batch_id INT").where(done).drop("batch_id")
