"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, separated by ASCII white space; none if it is null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x09-\x0D\x20]+"))


def constant_array(values: Iterable[float]) -> Column:
    """One constant array of numbers with four decimals."""
    return F.split(F.lit(",".join(f"{v:.4f}" for v in values)), ",").cast("array<double>")


def log_ratios(counts: DataFrame, size: int, smoothing: float, outcomes: int | None = None) -> Column:
    """How much likelier each of ``size`` events is in one set than in another.

    ``counts`` has the event's number and its counts in both sets, one row per
    event at most.  With ``outcomes``, each run of so many events is a
    distribution of its own; otherwise all events are one.  The result is one constant array of log-ratios; its length
    is fixed, so it can travel with the query however large the corpus is.
    """
    seen = np.full((2, size), smoothing)
    for event, target, other in counts.collect():
        seen[:, event] += target, other
    split = seen.reshape(2, -1, outcomes or size)
    target, other = np.log(split / split.sum(axis=2, keepdims=True)).reshape(2, size)
    return constant_array(target - other)
