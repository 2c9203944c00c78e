"""Preparing search records for people outside the team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.joins import salted_join


def log_release(records: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Records whose exact query at least ``k`` users typed, with pseudonyms for user keys.

    A pseudonym is a SHA-256 of ``secret`` and the user key: equal for the same
    user, and useless for finding the key without the secret, even by trying
    every number.  The secret is part of the query plan, so keep plans and event
    logs as private as the log itself.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if len(secret) < 32:
        raise ValueError("the secret needs at least 32 characters")
    typed = records.where(F.col("query").isNotNull())
    shared = typed.groupBy("query").agg(F.count_distinct("user_id").alias("users")).where(F.col("users") >= k)
    released = salted_join(typed, shared.select("query"), "query", ["log_file", "line_no"], "left_semi")
    return released.select(
        F.sha2(F.concat(F.lit(secret), F.lit(":"), "user_id"), 256).alias("pseudonym"),
        "query", "query_time", "item_rank", "click_url", "is_click",
    )
