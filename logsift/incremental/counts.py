"""Sums by key that stay current as batches arrive, without rewriting the whole table each time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.incremental.ledger import read_batches, write_batch


def _parts(batches: int) -> list[int]:
    """The stored parts that together hold the first ``batches`` batches, at most log2 of them."""
    parts = []
    while batches:
        parts.append(batches - 1)
        batches &= batches - 1
    return parts


@dataclass(frozen=True)
class CountTable:
    """Sums of ``values`` by ``key`` under ``path``, one part for each batch.

    Every second part also takes in the part before it, every fourth the three
    before it, and so on.  A count is therefore rewritten about log2 times over
    all batches, and a reader adds up at most log2 parts.  A part depends only
    on earlier ones and its own batch, so a repeated batch replaces its part
    with the same content.  Parts that later ones took in are no longer read;
    they stay on disk.
    """

    path: str
    key: str
    values: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join([f"{self.key} STRING", *[f"{v} BIGINT" for v in self.values]])

    def add(self, delta: DataFrame, batch_id: int) -> None:
        """Store the counts of batch ``batch_id``; batches are numbered from 0 without gaps."""
        done = batch_id + 1
        taken_in = set(_parts(batch_id)) - set(_parts(done & batch_id))
        if taken_in:
            delta = self._sum(self._read(delta.sparkSession, sorted(taken_in)).unionByName(delta))
        write_batch(delta, self.path, batch_id)

    def current(self, spark: SparkSession, batches: int | None = None) -> DataFrame:
        """The sums over the first ``batches`` batches, or over all that are stored."""
        if batches is None:
            stored = read_batches(spark, self.path, f"{self.schema}, batch_id INT")
            batches = 1 + stored.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        return self._sum(self._read(spark, _parts(batches)))

    def _read(self, spark: SparkSession, parts: list[int]) -> DataFrame:
        stored = read_batches(spark, self.path, f"{self.schema}, batch_id INT")
        return stored.where(F.col("batch_id").isin(parts)).drop("batch_id")

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[F.sum(v).alias(v) for v in self.values])
