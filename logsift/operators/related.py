"""Queries related through the addresses that people clicked for them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import stored

# Chance of each step to go back to the start.
RETURN = 0.5
# Largest relative error of a score.
TOLERANCE = 1e-4


def most_clicked_query(records: DataFrame) -> str | None:
    """The query with the most clicks other than '-' and '', the first by bytes on ties; None without clicks."""
    clicks = records.where(F.col("is_click") & ~F.col("query").isin("-", ""))
    top = clicks.groupBy("query").count().orderBy(F.col("count").desc(), "query").first()
    return top and top["query"]


def click_graph(records: DataFrame) -> DataFrame:
    """Clicks between each query and address, with the chance of a walk to take the link from either end."""
    clicks = records.where(F.col("is_click")).select("query", F.col("click_url").alias("url"))
    links = stored(clicks.groupBy("query", "url").agg(F.count(F.lit(1)).alias("clicks")), "click-links")
    of_query = links.groupBy("query").agg(F.sum("clicks").alias("of_query"))
    of_url = links.groupBy("url").agg(F.sum("clicks").alias("of_url"))
    return stored(
        links.join(of_query, "query").join(of_url, "url").select(
            "query",
            "url",
            "of_query",
            (F.col("clicks") / F.col("of_query")).alias("to_url"),
            (F.col("clicks") / F.col("of_url")).alias("to_query"),
        ),
        "click-graph",
    )


def _two_steps(graph: DataFrame, at: DataFrame, column: str) -> DataFrame:
    """Where weight at queries is after a step to an address and one back, had neither returned to the start."""
    keep = (1 - RETURN) ** 2
    urls = graph.join(at, "query").groupBy("url").agg(F.sum(F.col(column) * F.col("to_url")).alias("weight"))
    return graph.join(urls, "url").groupBy("query", "of_query").agg(
        (keep * F.sum(F.col("weight") * F.col("to_query"))).alias("moved")
    )


def related_queries(graph: DataFrame, query: str) -> DataFrame:
    """Queries that a random walk over clicks from ``query`` visits, by their long-run share of its steps.

    The shares solve a linear system.  Each round takes the remaining error two
    steps further and corrects the shares by Chebyshev's method, which needs
    about half the rounds of following the walk itself.  The rounds end when no
    new query is reached and the error left is below ``TOLERANCE`` of the
    smallest share.  Every round is stored, so a lost executor repeats only its own
    tasks.  ``shared_urls`` counts the addresses clicked for both queries.
    """
    start = graph.where(F.col("query") == F.lit(query)).select("query", "of_query").distinct()
    # With two steps at a time, the system's eigenvalues lie between 1 - (1 - RETURN)**2 and 1.
    low, high = 1 - (1 - RETURN) ** 2, 1.0
    middle, half = (high + low) / 2, (high - low) / 2
    rate = half / middle
    zero = F.lit(0.0)
    state = start.select(
        "query", "of_query", zero.alias("share"), F.lit(RETURN).alias("left"), F.lit(RETURN / middle).alias("step")
    )
    reached = 0
    while True:
        moved = _two_steps(graph, state.select("query", "step"), "step")
        next_rate = 1 / (2 * middle / half - rate)
        known = state.join(moved, ["query", "of_query"], "full")
        value = lambda name: F.coalesce(name, zero)
        left = value("left") - value("step") + value("moved")
        state = stored(
            known.select(
                "query",
                "of_query",
                (value("share") + value("step")).alias("share"),
                left.alias("left"),
                (next_rate * rate * value("step") + 2 * next_rate / half * left).alias("step"),
            ),
            "walk",
        )
        rate = next_rate
        # The walk is reversible: the error at a query is at most this norm of what is left, times the root of its clicks.
        count, norm, smallest = state.agg(
            F.count(F.lit(1)),
            F.sum(F.col("left") ** 2 / F.col("of_query")),
            F.min(F.col("share") / F.sqrt("of_query")),
        ).first()
        if not count or count == reached and math.sqrt(norm) / low <= TOLERANCE * smallest:
            break
        reached = count
    own = graph.where(F.col("query") == F.lit(query)).select("url")
    shared = graph.join(own, "url").groupBy("query").agg(F.count(F.lit(1)).alias("shared_urls"))
    return state.where(F.col("query") != F.lit(query)).join(shared, "query", "left").select(
        F.col("query").alias("related_query"),
        F.col("share").alias("score"),
        F.coalesce("shared_urls", F.lit(0)).cast("bigint").alias("shared_urls"),
    )
