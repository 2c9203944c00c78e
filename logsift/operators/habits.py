"""When people search: days that stand out, and users whose pauses are all alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import logline as L

WEEKS_AROUND = 4


def _median(values: Column) -> Column:
    """Median of an array of numbers, the mean of the middle two if they are even in number; null if it is empty."""
    ordered = F.sort_array(values)
    last = F.size(values) - 1
    middle = lambda place: F.get(ordered, F.floor(place / 2).cast("int"))
    return (middle(last) + middle(last + 1)) / 2


def unusual_search_days(records: DataFrame, threshold: float = 5) -> DataFrame:
    """Every calendar day of the log with its searches and the number usual for its weekday.

    The usual number is the median of the same weekday in the four weeks before
    and after.  A day is unusual if it is further from that than ``threshold``
    times the median distance of all days.  Searches are counted per second and
    day first, so what is compared grows with the calendar and not with the log.
    """
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    seconds = records.groupBy("query_time").agg(F.count(F.lit(1)).alias("searches"))
    searched = seconds.select(F.to_date(L.query_timestamp(F.col("query_time"))).alias("day"), "searches")
    counted = searched.where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("searches").alias("searches"))
    calendar = counted.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("bigint").alias("searches")
    )
    days = counted.union(calendar).groupBy("day").agg(F.sum("searches").alias("searches"))
    weekday = Window.partitionBy(F.dayofweek("day")).orderBy("day")
    around = F.concat(
        F.collect_list("searches").over(weekday.rowsBetween(-WEEKS_AROUND, -1)),
        F.collect_list("searches").over(weekday.rowsBetween(1, WEEKS_AROUND)),
    )
    compared = days.withColumn("expected", _median(around))
    distance = F.abs(F.col("searches") - F.col("expected"))
    usual_distance = F.median(distance).over(Window.partitionBy(F.lit(0)))
    unusual = F.coalesce(distance > threshold * usual_distance, F.lit(False))
    return compared.select("day", "searches", "expected", unusual.alias("unusual"))


def clockwork_users(records: DataFrame, min_intervals: int = 20, jitter_seconds: int = 2) -> DataFrame:
    """How regular the pauses between a user's searches are, for users with enough of them.

    The period is the pause that, with up to ``jitter_seconds`` more, covers
    the most of the user's pauses, and regularity is the share it covers.
    Pauses are whole seconds between distinct search times, so the busiest
    user is bounded by the time that the log spans.
    """
    if min_intervals < 1 or jitter_seconds < 0:
        raise ValueError("min_intervals must be at least 1 and jitter_seconds must not be negative")
    at = L.query_timestamp(F.col("query_time"))
    times = records.select("user_id", "query_time").distinct().select("user_id", at.alias("at"))
    times = times.where(F.col("at").isNotNull()).select("user_id", L.epoch_seconds(F.col("at")).alias("at"))
    pause = F.col("at") - F.lag("at").over(Window.partitionBy("user_id").orderBy("at"))
    pauses = times.select("user_id", pause.alias("pause")).where(F.col("pause").isNotNull())
    counts = pauses.groupBy("user_id", "pause").agg(F.count(F.lit(1)).alias("n"))
    alike = Window.partitionBy("user_id").orderBy("pause").rangeBetween(0, jitter_seconds)
    covered = counts.withColumn("covered", F.sum("n").over(alike))
    best = F.max(F.struct("covered", (-F.col("pause")).alias("negated")))
    users = covered.groupBy("user_id").agg(F.sum("n").alias("n_intervals"), best.alias("best"))
    return users.where(F.col("n_intervals") >= min_intervals).select(
        "user_id",
        "n_intervals",
        (-F.col("best.negated")).alias("period_seconds"),
        (F.col("best.covered") / F.col("n_intervals")).alias("regularity"),
    )
