"""Per-user history exports that can be read back one user at a time.

The export is partitioned by a hash of ``user_id`` into a fixed number of
bucket folders (``user_bucket=NN``) and, inside each bucket, sorted by user.
Reading one user opens only that user's bucket, and Parquet's min/max
statistics skip the row groups that cannot hold the user.  Unlike one folder
per user value, the number of folders does not grow with the number of users,
so millions of users do not mean millions of folders and tiny files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_BUCKETS = 64
# The number of buckets is part of each path, so a reader always looks in the right one.
BUCKET_COLUMNS = ["buckets", "user_bucket"]
HISTORY_SCHEMA = "user_id STRING, record STRING, buckets INT, user_bucket INT"


def user_bucket(user_id: Column, buckets: Column) -> Column:
    """The bucket a user's rows are stored in."""
    return F.pmod(F.xxhash64(user_id), buckets).cast("int")


def bucketed_by_user(located: DataFrame, buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """(buckets, user_bucket, user_id, record) laid out for writing, clustered by user.

    Rows are range-partitioned on (bucket, user, file, line): every writer task
    holds a contiguous run of buckets and users, so it writes few files, and a
    very busy user's rows spread over several tasks instead of one.
    """
    order = ["user_bucket", "user_id", "log_file", "line_no"]
    return (
        located.withColumn("buckets", F.lit(buckets))
        .withColumn("user_bucket", user_bucket(F.col("user_id"), F.lit(buckets)))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*BUCKET_COLUMNS, "user_id", "record")
    )


def write_user_histories(located: DataFrame, path: str, buckets: int = HISTORY_BUCKETS) -> None:
    """Write (user_id, record) from rows that also carry log_file and line_no."""
    bucketed_by_user(located, buckets).write.mode("errorifexists").partitionBy(*BUCKET_COLUMNS).parquet(path)


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an export as (user_id, record)."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select("user_id", "record")


def rows_of_user(store: DataFrame, user_id: str) -> DataFrame:
    """One user's rows; the bucket filter keeps the scan to that user's folders."""
    bucket = user_bucket(F.lit(user_id), F.col("buckets"))
    wanted = (F.col("user_bucket") == bucket) & (F.col("user_id") == F.lit(user_id))
    return store.where(wanted).select("user_id", "record")


def read_user_history(spark: SparkSession, path: str, user_id: str) -> DataFrame:
    """One user's rows of an export; only that user's bucket is read."""
    return rows_of_user(spark.read.schema(HISTORY_SCHEMA).parquet(path), user_id)
