"""Reports over structured search records: queries, clicks, ranks and top-k lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import logline as L


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``orderBy(...).limit(k)`` becomes a per-task top-k followed by a merge of
    at most k rows per task, so no task ever holds more than k rows per input
    partition.  Numbering then runs over those k rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in df.columns])


def _queries(records: DataFrame) -> DataFrame:
    return records.where(F.col("query").isNotNull())


def query_click_counts(records: DataFrame) -> DataFrame:
    """Per query text: how often it was searched and how often that was a click."""
    return _queries(records).groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"),
        F.coalesce(F.count_if("is_click"), F.lit(0)).cast("long").alias("clicks"),
    )


def click_through_rate_per_query(records: DataFrame, min_searches: int = 10) -> DataFrame:
    """Queries with at least ``min_searches`` searches, ranked by the share that are clicks.

    Queries with equal rates share a rank: 1 plus the number of queries with a
    higher one.  Only the distinct rates are ordered, not the queries.
    """
    if min_searches < 1:
        raise ValueError("min_searches must be at least 1")
    rated = query_click_counts(records).where(F.col("searches") >= min_searches)
    rated = rated.withColumn("ctr", F.col("clicks") / F.col("searches"))
    higher = Window.orderBy(F.col("ctr").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rated.groupBy("ctr").agg(F.count(F.lit(1)).alias("n")).select(
        "ctr", (1 + F.coalesce(F.sum("n").over(higher), F.lit(0))).alias("rank")
    )
    return rated.join(ranks, "ctr").select("rank", "query", "searches", "clicks", "ctr")


def user_sessions(records: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each user's searches cut into sessions where the next one comes over ``gap_minutes`` later.

    Lines without a real query time belong to no session.  Searches of the same
    second are added up first, so the busiest user's rows in one task are
    bounded by the seconds the log spans, not by its lines.
    """
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")
    timed = records.select("user_id", "is_click", L.query_timestamp(F.col("query_time")).alias("at"))
    seconds = timed.where(F.col("at").isNotNull()).groupBy("user_id", "at").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if("is_click").alias("clicks")
    )
    in_time = Window.partitionBy("user_id").orderBy("at")
    pause = F.col("at") - F.lag("at").over(in_time)
    starts = seconds.withColumn("starts", F.coalesce(pause > L.minutes(gap_minutes), F.lit(True)).cast("long"))
    numbered = starts.withColumn("session_no", F.sum("starts").over(in_time))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.sum("searches").alias("searches"),
        F.sum("clicks").alias("clicks"),
    )


def query_refinements(records: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """How often one query follows another within a user's session, and for how many users.

    Two neighbouring searches share a session when at most ``gap_minutes`` lie
    between them.  Neighbours are found within each hour of a user, and then
    between the last search of an hour and the first of the user's next one, so
    the busiest user's searches are spread over as many tasks as they have hours.
    """
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")
    search = F.struct(L.query_timestamp(F.col("query_time")).alias("at"), "query").alias("search")
    timed = records.select("user_id", F.substring("query_time", 1, 13).alias("hour"), search)
    timed = timed.where(F.col("search.at").isNotNull()).distinct()
    within = F.lag("search").over(Window.partitionBy("user_id", "hour").orderBy("search"))
    hours = timed.groupBy("user_id", "hour").agg(F.min("search").alias("search"), F.max("search").alias("last"))
    across = F.lag("last").over(Window.partitionBy("user_id").orderBy("hour"))
    pairs = timed.select("user_id", within.alias("before"), "search").union(
        hours.select("user_id", across.alias("before"), "search")
    )
    near = F.col("search.at") - F.col("before.at") <= L.minutes(gap_minutes)
    return (
        pairs.where(near & (F.col("before.query") != F.col("search.query")))
        .groupBy(F.col("before.query").alias("query"), F.col("search.query").alias("next_query"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("n_users"))
    )


def user_retention(records: DataFrame) -> DataFrame:
    """Per week of first search and later week: how many of those users searched again.

    Searches are reduced to one row per user and week before users are followed.
    """
    at = L.query_timestamp(F.col("query_time"))
    weeks = records.select("user_id", L.week_start(at).alias("week")).where(F.col("week").isNotNull()).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    followed = weeks.select(first.alias("cohort_week"), "week")
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    users = followed.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return users.select("cohort_week", "weeks_later", size.alias("cohort_size"), "users")


def rising_queries(records: DataFrame, k: int = 20) -> DataFrame:
    """For each week, the ``k`` queries whose searches grew most over the week before.

    Every weekly count is also entered as next week's comparison, so one
    grouping brings both numbers together.  The first week has no comparison.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    at = L.query_timestamp(F.col("query_time"))
    weekly = records.select("query", L.week_start(at).alias("week")).where(F.col("week").isNotNull())
    counts = weekly.groupBy("week", "query").agg(F.count(F.lit(1)).alias("n"))
    entries = F.array(
        F.struct("week", "n", F.lit(0).cast("bigint").alias("n_before")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias("n"), F.col("n").alias("n_before")),
    )
    compared = counts.select("query", F.inline(entries)).groupBy("week", "query").agg(
        F.sum("n").alias("n"), F.sum("n_before").alias("n_before")
    )
    most = Window.partitionBy("week").orderBy((F.col("n") - F.col("n_before")).desc(), "query")
    top = compared.where("n > n_before").withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
    # Every query of the first week grew from nothing, so that week is always in ``top``.
    first = F.min("week").over(Window.partitionBy(F.lit(0)))
    return top.withColumn("first", first).where("week > first").select("week", "rank", "query", "n", "n_before")


def users_per_query(records: DataFrame) -> DataFrame:
    """Per query text: distinct users who issued it and how many times."""
    return _queries(records).groupBy("query").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n"),
    )


def clicks_per_url(records: DataFrame) -> DataFrame:
    """Per clicked address: clicks and distinct users who clicked it."""
    clicks = records.where(F.col("is_click"))
    return clicks.groupBy(F.col("click_url").alias("url")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_id").alias("n_users"),
    )


def clicks_per_rank(records: DataFrame) -> DataFrame:
    """Clicks per result position, the rank kept as exact text."""
    clicks = records.where(F.col("is_click"))
    return clicks.groupBy(F.col("item_rank").alias("rank")).agg(F.count(F.lit(1)).alias("n"))


def top_queries(records: DataFrame, k: int = 20) -> DataFrame:
    counts = _queries(records).groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("query").asc()])


def top_users(per_user: DataFrame, k: int = 10) -> DataFrame:
    return top_k(per_user.select("user_id", "n"), k, [F.col("n").desc(), F.col("user_id").asc()])


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    return top_k(counts.select("word", "n"), k, [F.col("n").desc(), F.col("word").asc()])
