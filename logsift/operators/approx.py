"""Estimates in bounded memory: distinct counts, frequencies and quantiles.

- Distinct counts use theta sketches (``theta_sketch_agg``).  With ``lg_k = 14``
  a sketch is exact up to about sixteen thousand distinct values and has a
  relative standard error near 0.8% above that.  A sketch of a small group stays small, so per-group sketches are
  cheap for a long tail of groups.
- Word frequencies use a count-min sketch held as a small table of
  ``depth x width`` counters, built by an aggregation with at most that many
  groups per task.  Its size does not depend on the data, so it is broadcast.
- Heavy hitters use the frequent-items sketch of ``approx_top_k``.
- Quantiles use ``percentile_approx`` with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.operators.searches import top_k

SKETCH_LG_K = 14

# Count-min sketch shape.  The estimate of a word is more than 0.001 of all
# tokens too high with a probability below (1000 / width) ** depth.  A wide
# sketch needs few rows, and every row costs a counter update per token.
CMS_DEPTH = 2
CMS_WIDTH = 1 << 16

# Items a frequent-items sketch tracks per task; its count error is about
# 3.5 / tracked of all tokens.
TOP_K_TRACKED = 16384

QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]
# percentile_approx rank error is 1 / accuracy of the number of values.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: F.Column, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimate of the distinct non-null values of ``col`` (0 if none), exact below 2 ** lg_k."""
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def approx_unique(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.agg(distinct_estimate(F.col(key)).alias(out))


def approx_unique_per_group(df: DataFrame, group: str, key: str, out: str) -> DataFrame:
    """Exact row count and estimated distinct ``key`` per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("total_searches"), distinct_estimate(F.col(key)).alias(out)
    )


def approx_users_per_query(records: DataFrame) -> DataFrame:
    """Per query: exact searches and estimated distinct users, kept within [1, n]."""
    per_query = records.where(F.col("query").isNotNull()).groupBy("query").agg(
        F.count(F.lit(1)).alias("n"), distinct_estimate(F.col("user_id")).alias("est")
    )
    clamped = F.least(F.greatest(F.col("est"), F.lit(1)), F.col("n"))
    return per_query.select("query", clamped.cast("long").alias("n_users_est"), "n")


def _cell(word: F.Column, row: int, width: int) -> F.Column:
    """The counter that a word uses in one row of the sketch; rows follow each other."""
    return F.pmod(F.xxhash64(F.lit(row), word), F.lit(width)) + row * width


def count_min_sketch(words: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH) -> DataFrame:
    """Count-min sketch of the ``word`` column as rows (cell, count).

    Each token adds one to ``depth`` counters, one per independent hash.  The
    aggregation has at most depth x width groups, so every task aggregates in
    a fixed amount of memory and shuffles at most that many rows.
    """
    cells = F.array(*[_cell(F.col("word"), row, width) for row in range(depth)])
    return words.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("count"))


def sketch_estimates(
    distinct_words: DataFrame, sketch: DataFrame, depth: int = CMS_DEPTH, width: int = CMS_WIDTH
) -> DataFrame:
    """Count-min estimate of each word: the smallest of its ``depth`` counters.

    The sketch has at most depth x width rows, so it is broadcast, once for all
    its rows.
    """
    found = distinct_words.select("word")
    for row in range(depth):
        counters = sketch.select(F.col("cell").alias(f"cell{row}"), F.col("count").alias(f"count{row}"))
        found = found.withColumn(f"cell{row}", _cell(F.col("word"), row, width)).join(F.broadcast(counters), f"cell{row}")
    counts = F.array(*[f"count{row}" for row in range(depth)])
    return found.select("word", F.array_min(counts).alias("n_est"))


def approx_word_count(words: DataFrame) -> DataFrame:
    """Every distinct word with a count-min estimate that never under-counts."""
    sketch = count_min_sketch(words)
    return sketch_estimates(words.select("word").distinct(), sketch)


def approx_top_words(words: DataFrame, k: int = 100, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The k most frequent words from one frequent-items sketch pass."""
    if k < 1:
        raise ValueError("k must be at least 1")
    tracked = max(tracked, k)
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "item")).select(
        "pos", F.col("item.item").alias("word"), F.col("item.count").cast("long").alias("n_est")
    )
    return top_k(items.drop("pos"), k, [F.col("n_est").desc(), F.col("word").asc()])


def approx_quantiles(values: DataFrame, col: str = "n") -> DataFrame:
    """Rows (q, value_est) for the standard quantiles; the maximum is exact."""
    qs = [q for q in QUANTILES if q < 1.0]
    summary = values.agg(
        F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("est"), F.max(col).alias("top")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
        F.concat(F.col("est"), F.array(F.col("top"))).alias("value_est"),
    )
    return (
        summary.where(F.col("top").isNotNull())
        .select(F.explode(pairs).alias("p"))
        .select(F.col("p.q").cast("double").alias("q"), F.col("p.value_est").cast("long").alias("value_est"))
    )
