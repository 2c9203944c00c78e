"""Published query counts: how much noise they carry and what they hold back."""

from __future__ import annotations

import math
from statistics import mean, stdev

import pytest

from logsift.operators import privacy

RECORDS = "user_id STRING, query STRING"


@pytest.mark.parametrize("epsilon", [0.1, 1.0, 5.0, 50.0])
def test_noise_is_the_least_that_is_private(epsilon):
    def leak(deviation):
        """Largest gap between the chances of an outcome with and without one person, summed over all outcomes."""
        border = 0.5 + epsilon * deviation**2
        above = lambda mean: math.erfc((border - mean) / deviation / math.sqrt(2)) / 2
        return above(1) - math.exp(epsilon) * above(0)

    deviation = privacy.noise_deviation(1, epsilon, 1e-4)
    assert leak(deviation) <= 1.01e-4 < leak(deviation * 0.9)


def test_noise_depends_on_the_secret_and_has_the_right_spread(spark):
    rows = spark.range(4000).selectExpr("cast(id % 2000 AS string) AS user_id", "concat('q', id % 4) AS query")
    counts = [
        {r.query: r.n for r in privacy.private_query_counts(rows, f"secret {i}", epsilon=2, m=4).collect()} for i in range(12)
    ]
    again = privacy.private_query_counts(rows, "secret 0", epsilon=2, m=4)
    assert {r.query: r.n for r in again.collect()} == counts[0]
    noise = [found[f"q{q}"] - 500 for found in counts for q in range(4)]
    deviation = privacy.noise_deviation(2, 2, privacy.DELTA / 2)
    assert 0.6 * deviation < stdev(noise) < 1.5 * deviation and abs(mean(noise)) < 0.7 * deviation


def test_rare_queries_are_held_back_and_heavy_users_count_for_few(spark):
    rare = [(str(i), f"only {i}") for i in range(3000)]
    heavy = [("7", f"mine {i}") for i in range(500)]
    common = [(str(i), q) for i in range(900) for q in ("news", "news", None)]
    found = privacy.private_query_counts(spark.createDataFrame(rare + heavy + common, RECORDS), "s", 1, 5).collect()
    assert [r.query for r in found] == ["news"] and abs(found[0].n - 900) < 100
    assert privacy.private_query_counts(spark.createDataFrame([], RECORDS), "s").count() == 0
    with pytest.raises(ValueError):
        privacy.private_query_counts(spark.createDataFrame([], RECORDS), "s", epsilon=0)
