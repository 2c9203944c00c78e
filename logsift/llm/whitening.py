"""Whitens embeddings: uncorrelated components of unit variance, the widest first.

The centred rows are never multiplied with each other.  Each task reduces its
rows to a triangle by QR, triangles are joined by QR again, and the directions
come from the singular value decomposition of the last one.  This keeps twice
as many digits as a covariance matrix would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.bidiagonal import right_singular_vectors
from logsift.llm.frames import append_columns
from logsift.llm.vectors import is_finite_vector, matrix, reduced
from logsift.session import stored
from logsift.sources.tables import read_table

# Components with less of the largest variance than this are rounding and not directions of the data.
LEAST_VARIANCE = 1e-20
_LARGEST = np.iinfo(np.int64).max


@dataclass
class Whitening:
    """What whitening needs to know about the vectors it was fitted on."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_numbers(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry c as floor(scale * c) + offset, so that sums over any number of rows are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + offset)


def _scaled_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exactly; in numbers of any length where 64 bits might not do."""
    if len(x) and n * int(np.abs(x).max()) + int(np.abs(sums).max()) >= _LARGEST:
        x, sums = x.astype(object), sums.astype(object)
    return n * x - sums


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Mean, directions and variances of ``vectors``, a table with a column ``x`` of lists of whole numbers.

    At most ``components`` directions are kept, and only those in which the
    vectors vary at all.  None if there are no vectors.
    """
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    n, *sums = vectors.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(first[0])]).first()
    totals = np.array(sums, np.int64)

    def triangle(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        found = None
        for batch in batches:
            if batch.num_rows:
                centred = (_scaled_deviations(matrix(batch["x"]), n, totals) / n).astype(float)
                found = np.linalg.qr(centred if found is None else np.vstack([found, centred]), mode="r")
        return found

    joined = reduced(vectors.select("x"), triangle, lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r"))
    square = np.zeros((len(totals), len(totals)))
    square[: len(joined)] = joined
    squares, directions = right_singular_vectors(square)
    kept = np.flatnonzero(squares > LEAST_VARIANCE * squares.max(initial=0))[:components]
    return Whitening(n, totals, directions[:, kept], squares[kept] / n, float((square**2).sum() / n))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """The columns of ``vectors`` but ``x``, with ``deviation`` and ``whitened``.

    ``whitened`` holds the centred vector's part along each direction, divided
    by that direction's standard deviation.  ``deviation`` is the exact sum of
    (n * x - sums) squared; one too large for 64 bits stops the job.
    """
    n, sums = fitted.n, fitted.sums
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = _scaled_deviations(matrix(batch["x"]), n, sums)
        if parts.size and int(np.abs(parts).max()) ** 2 * parts.shape[1] >= _LARGEST:
            parts = parts.astype(object)
        whitened = (parts / n).astype(float) @ scaled
        return [pa.array((parts**2).sum(axis=1).tolist(), pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))]

    kept = [c for c in vectors.columns if c != "x"]
    return append_columns(vectors, kept, "deviation BIGINT, whitened ARRAY<DOUBLE>", compute)


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute entry of the covariance of column ``whitened`` less the identity, over all rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            if batch.num_rows:
                ones = np.hstack([matrix(batch["whitened"], np.float64), np.ones((batch.num_rows, 1))])
                total = ones.T @ ones if total is None else total + ones.T @ ones
        return total

    total = reduced(whitened.select("whitened"), products, np.add)
    if total is None:
        return 0.0
    mean = total[:-1, -1] / total[-1, -1]
    covariance = total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(len(mean))).max(initial=0))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors without null or non-finite entries.

    Vectors of another length than most are left out; of equally frequent
    lengths the greatest counts.  Empty vectors have nothing to whiten.
    """
    found = embeddings.where(is_finite_vector(F.col("embedding")) & (F.size("embedding") > 0))
    whole = stored(found.select("vec_id", whole_numbers(F.col("embedding")).alias("x")), "whole-vectors")
    lengths = whole.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.col("count").desc(), F.col("length").desc()).first()
    return whole.where(F.size("x") == usual["length"]) if usual else whole


def whitened_embeddings(spark, data_dir: str, components: int = 32) -> DataFrame:
    """Every usable embedding's whitened components, one row each.

    Repeated rows and null ids count like any other.  If all vectors are equal
    there is no component, and so no row.
    """
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    fitted = fit_whitening(vectors, components)
    columns = "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], columns)
    whitened = stored(whiten(vectors, fitted), "whitened-vectors")
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )
