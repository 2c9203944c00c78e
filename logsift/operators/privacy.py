"""Query counts for publication under differential privacy."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELTA = 1e-6


def noise_deviation(sensitivity: float, epsilon: float, delta: float) -> float:
    """Standard deviation of normal noise that makes a result (epsilon, delta)-private.

    ``sensitivity`` is how far one person can move the result.  This is the
    smallest deviation that the exact condition for normal noise allows, for
    any epsilon.
    """

    def normal(x: float) -> float:
        return math.erfc(-x / math.sqrt(2)) / 2

    def leaks(deviation: float) -> float:
        half, rest = sensitivity / (2 * deviation), epsilon * deviation / sensitivity
        # The second term is tiny where exp(epsilon) is huge, so they are multiplied as logarithms.
        tail = normal(-half - rest)
        return normal(half - rest) - (math.exp(epsilon + math.log(tail)) if tail else 0.0)

    low, high = 0.0, sensitivity
    while leaks(high) > delta:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if leaks(middle) > delta else (low, middle)
    return high


def _standard_normal(*of: Column) -> Column:
    """A standard normal number that depends only on the given values."""
    digest = F.sha2(F.concat_ws("\x1f", *of), 256)
    part = lambda start: F.conv(F.substring(digest, start, 13), 16, 10).cast("double")
    uniform = (part(1) + 1) / 2**52
    return F.sqrt(-2 * F.ln(uniform)) * F.cos(2 * math.pi * part(14) / 2**52)


def private_query_counts(records: DataFrame, secret: str, epsilon: float = 1, m: int = 50) -> DataFrame:
    """Noisy numbers of users per query from which nobody can tell whether a person is in the log.

    A user counts for at most ``m`` of their queries, drawn at random.  Each
    count gets normal noise, and only counts so high that a single user's
    query practically never reaches them are kept.  Half of ``DELTA`` is spent
    on the noise and half on that.

    Draws and noise depend on ``secret`` and the query or user alone.  A task
    that runs again after a lost executor therefore gives the same noise, and
    averaging over repeated reads gains nothing.  Use a new random secret for
    each publication, and never publish it.
    """
    if epsilon <= 0 or m < 1:
        raise ValueError("epsilon must be positive and m at least 1")
    deviation = noise_deviation(math.sqrt(m), epsilon, DELTA / 2)
    least = 1 - deviation * NormalDist().inv_cdf(DELTA / 2 / m)
    pairs = records.where(F.col("query").isNotNull()).select("user_id", "query").distinct()
    drawn = Window.partitionBy("user_id").orderBy(F.xxhash64(F.lit(secret), "user_id", "query"), "query")
    counted = pairs.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= m)
    noisy = F.count(F.lit(1)) + deviation * _standard_normal(F.lit(secret), F.col("query"))
    return counted.groupBy("query").agg(noisy.alias("noisy")).where(F.col("noisy") >= least).select(
        "query", F.round("noisy").cast("bigint").alias("n")
    )
