"""Balanced shards that never separate equal texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.frames import read_documents
from logsift.session import stored

# Texts are ordered by hash.  A cell is a part of the hash range, and each step into it splits it by so many bits.
CELL_BITS = 16
# Rows of a shard that are numbered in one task, about.
NUMBERED_TOGETHER = 100_000


def _next_cut(totals: np.ndarray, start: np.ndarray | int, capacity: int) -> np.ndarray:
    """Where a shard that begins at group ``start`` and holds at most ``capacity`` must end."""
    return np.searchsorted(totals, totals[start] + capacity, side="right") - 1


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous shards hold all ordered groups.

    A binary search; each guess is checked by filling shards greedily.
    """
    totals = np.concatenate([[0], np.cumsum(sizes)])
    low, high = int(max(sizes.max(initial=0), -(-totals[-1] // shards))), int(totals[-1])
    while low < high:
        guess, at = (low + high) // 2, 0
        for _ in range(shards):
            at = _next_cut(totals, at, guess)
        low, high = (low, guess) if at == len(sizes) else (guess + 1, high)
    return low


def balanced_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """The first group of each shard after the first, for shards of the smallest possible maximum.

    Within that maximum each cut is the one nearest to an even share of what is
    left, so the last shards are not the small ones.
    """
    capacity = smallest_capacity(sizes, shards)
    totals = np.concatenate([[0], np.cumsum(sizes)])
    needed = np.zeros(len(totals), np.int64)  # shards that the groups from here on take at least
    for start in range(len(sizes) - 1, -1, -1):
        needed[start] = needed[_next_cut(totals, start, capacity)] + 1
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        ends = np.arange(at, _next_cut(totals, at, capacity) + 1)
        ends = ends[needed[ends] <= left]
        share = totals[at] + (totals[-1] - totals[at]) / (left + 1)
        at = int(ends[np.abs(totals[ends] - share).argmin()])
        cuts.append(at)
    return cuts


@dataclass(frozen=True, order=True)
class Cell:
    """Texts whose hashes agree in the first bits: the range of the hashes, bytes, rows, and steps taken into it."""

    first: int
    last: int
    size: int
    rows: int
    steps: int


def _cells(rows: DataFrame, steps: int, within: list[int] | None = None) -> list[Cell]:
    """Cells after so many steps, only those inside the cells of one step less that ``within`` names."""
    prefix = lambda step: F.call_function("shiftright", F.col("hash"), F.lit(64 - CELL_BITS * step))
    part = rows if within is None else rows.where(prefix(steps - 1).isin(within))
    found = part.groupBy(prefix(steps).alias("cell")).agg(
        F.min("hash").alias("first"), F.max("hash").alias("last"), F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    return [Cell(c["first"], c["last"], c["size"], c["rows"], steps) for c in found.collect()]


def text_cells(rows: DataFrame, shards: int) -> list[Cell]:
    """Cells in order, fine enough that no finer ones would make the largest shard smaller.

    With one byte less than the smallest capacity, filling shards greedily
    fails.  If each cell that did not fit is a single text, it fails for texts
    too.  Any other such cell is split, and the search starts again.
    """
    cells = sorted(_cells(rows, 1))
    while True:
        sizes = np.array([c.size for c in cells], np.int64)
        totals, at, full = np.concatenate([[0], np.cumsum(sizes)]), 0, []
        capacity = smallest_capacity(sizes, shards) - 1
        for _ in range(shards):
            at = int(_next_cut(totals, at, capacity))
            full += cells[at : at + 1]
        coarse = {c for c in full if c.first != c.last}
        if not coarse:
            return cells
        split = [c for c in cells if c not in coarse]
        for steps in {c.steps for c in coarse}:
            split += _cells(rows, steps + 1, [c.first >> (64 - CELL_BITS * steps) for c in coarse if c.steps == steps])
        cells = sorted(split)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of every document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the UTF-8 length of the text (null: none) plus eight bytes.
    Documents with equal texts form a group, groups are ordered by the hash of
    the text, and the largest shard is as small as that order allows.  ``slot`` numbers the rows of a
    shard from 0 without gaps.  Only doc_id and text of ``docs`` are used;
    repeated rows each get a slot.

    The driver sees totals of parts of the hash range and not of texts, in a
    number that does not depend on how many documents there are.
    Slots are numbered in many small groups per shard and then moved by the
    number of rows in earlier groups.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        ),
        "text-sizes",
    )
    cells = text_cells(rows, shards)
    cuts = [cut for cut in balanced_cuts(np.array([c.size for c in cells], np.int64), shards) if cut < len(cells)]
    after = [(F.col("hash") >= cells[cut].first).cast("int") for cut in cuts]
    groups = 1 + sum(c.rows for c in cells) // (shards * NUMBERED_TOGETHER)
    placed = rows.select(
        "doc_id", "size", "text_crc32",
        reduce(add, after, F.lit(0)).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)).alias("group"),
    )
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = placed.groupBy("shard", "group").agg(F.count("*").alias("rows")).select(
        "shard", "group", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")
    )
    number = F.row_number().over(Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32", "size"))
    return (
        placed.withColumn("number", number)
        .join(first, ["shard", "group"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
    )


def sharded_documents(spark, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(read_documents(spark, data_dir), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
