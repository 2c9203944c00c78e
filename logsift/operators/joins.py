"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row per ``key``.

    Each lookup row is copied to every salt, and ``spread_by`` decides the salt
    of a row, so the rows of a frequent key meet their lookup row in many tasks.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)))
    copies = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    return salted.join(copies, [key, "salt"], how).drop("salt")
