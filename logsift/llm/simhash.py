"""Near-duplicate documents by SimHash.

Fingerprints within a few bits of each other are found with a generalised
pigeonhole index.  The 64 bits are dealt into partitions, and each partition
has its own threshold.  If the thresholds plus the number of partitions minus
one add up to the distance, two close fingerprints agree within the threshold
on at least one partition.  Inside a partition, blocks of bits are left out in
turn, so that each lookup still compares many bits.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.frames import append_columns, read_documents
from logsift.session import stored

BITS = 64
HASH_SEED = 42
_LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Shingles whose bits are counted at once, so that long texts need no more memory.
_BLOCK = 1 << 15
# Blocks tried beyond the number of differing bits, and pairs of the sample compared for each of its rows.
_MOST_BLOCKS, _PAIRS_PER_ROW = 8, 32


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingles' hashes have it.

    Words are separated by ASCII white space, A to Z are lower-cased, and each
    shingle counts as often as it occurs.  A text with fewer words than a
    shingle is one shingle; a text without words, or null, gives 0.
    """
    words = (text or b"").translate(_LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    stops = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _BLOCK):
        part = zip(starts[at : at + _BLOCK], stops[at : at + _BLOCK])
        hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in part], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a signed 64-bit number."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], pa.int64())]

    plain = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return append_columns(plain, ["doc_id"], "fingerprint BIGINT", compute)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def correlated_groups(sample: np.ndarray, bits: list[int], parts: int) -> list[list[int]]:
    """Deal ``bits`` into ``parts`` groups of nearly equal size, each of bits that vary together.

    A group starts with the free bit least like the earlier groups and takes
    the free bits most correlated with it.  Bits that vary together then waste
    one group's selectivity instead of everyone's.
    """
    values = (sample[:, None] >> np.arange(BITS)) & 1
    if len(sample) > 1:
        spread = values - values.mean(axis=0)
        norm = np.sqrt((spread**2).sum(axis=0)) + 1e-9
        likeness = np.abs(spread.T @ spread) / np.outer(norm, norm)
    else:
        likeness = np.eye(BITS)
    free, groups = list(bits), []
    for left in range(parts, 0, -1):
        taken = [b for g in groups for b in g]
        first = min(free, key=lambda b: (likeness[b, taken].sum() if taken else 0.0, b))
        size = len(free) // left
        group = sorted(free, key=lambda b: (b != first, -likeness[b, first], b))[:size]
        free = [b for b in free if b not in group]
        groups.append(sorted(group))
    return groups


def _mask(bits: Iterable[int]) -> int:
    return _signed(sum(1 << b for b in bits))


def _cheapest_masks(
    sample: np.ndarray, differing: np.ndarray, bits: list[int], threshold: int, total_rows: int
) -> tuple[float, list[int]]:
    """Estimated work and masks of a partition whose ``bits`` may differ in ``threshold`` places.

    The bits are dealt into blocks.  So many differing bits touch at most as
    many blocks, so leaving out every choice of ``threshold`` blocks finds all
    close fingerprints.  More blocks keep more bits in each mask, and need more
    masks.  The work is the number of masks, plus the verification of the
    fingerprints that agree with another under some mask.
    """
    if threshold < 0:
        return 0.0, []
    plans = []
    for parts in range(threshold + 1, min(len(bits), threshold + _MOST_BLOCKS) + 1):
        blocks = correlated_groups(sample, bits, parts) if threshold else [bits]
        touched = sum(((differing & _mask(block)) != 0).astype(np.int8) for block in blocks)
        masks = [_mask(b for block in kept for b in block) for kept in combinations(blocks, len(blocks) - threshold)]
        by_chance = sum(2.0 ** -np.bitwise_count(np.int64(m).view(np.uint64)).item() for m in masks)
        close = max(float((touched <= threshold).mean()) if len(differing) else 0.0, by_chance)
        plans.append((len(masks) + min(1.0, close * total_rows) * BITS, masks))
        if not threshold:
            break
    return min(plans, key=lambda plan: plan[0])


def probe_masks(sample: np.ndarray, distance: int, total_rows: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree under at least one.

    The bits are dealt into partitions with a threshold each, -1 to leave one
    out, which add up to ``distance`` - partitions + 1.  A dynamic program
    finds the thresholds with the least work, estimated from the sample's pairs
    and scaled to ``total_rows``; the number of partitions is the cheapest one.
    """
    pairs = [sample ^ np.roll(sample, shift) for shift in range(1, min(len(sample), _PAIRS_PER_ROW + 1))]
    differing = np.concatenate(pairs) if pairs else sample[:0]
    plans = []
    for parts in range(1, distance + 2):
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in correlated_groups(sample, list(range(BITS)), parts):
            options = {t: _cheapest_masks(sample, differing, bits, t, total_rows) for t in range(-1, distance + 1)}
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in best.items():
                for threshold, (extra, masks) in options.items():
                    key, value = used + threshold + 1, (cost + extra, chosen + masks)
                    if key <= distance + 1 and (key not in step or value < step[key]):
                        step[key] = value
            best = step
        plans.append(best[distance + 1])
    return min(plans)[1]


def near_links(prints: DataFrame, distance: int = 2, sample_size: int = 4000) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``distance`` bits.

    ``prints`` has one column, ``fingerprint``, without repeats.  Probing keeps
    the fingerprints that share a masked key with another.  Verification is
    exact and needs no pairs: with an even distance, two fingerprints are
    within it if and only if some value is within half of it from both.  Each
    value links its fingerprints to the smallest of them, so a crowd of
    near-equal fingerprints gives a star and not all its pairs.  The first bit
    that differs is left out of the comparison when the distance is odd.
    """
    order = F.xxhash64(F.lit("sample"), "fingerprint")
    rows = prints.orderBy(order, "fingerprint").limit(sample_size).collect()
    sample = np.array([r.fingerprint for r in rows], np.int64)
    if distance == 0 or not rows:
        return prints.limit(0).select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    masks = probe_masks(sample, distance, prints.count())
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    probes = prints.select("fingerprint", F.inline(keys))
    shared = probes.groupBy("mask", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    candidates = (
        probes.join(shared.where("low != high").select("mask", "key"), ["mask", "key"], "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return _verified(candidates, distance)


@lru_cache
def _flips(bits: int) -> list[int]:
    return [_signed(sum(1 << b for b in c)) for n in range(bits + 1) for c in combinations(range(BITS), n)]


def _verified(candidates: DataFrame, distance: int) -> DataFrame:
    values = F.transform(
        F.array(*[F.lit(m) for m in _flips(distance // 2)]), lambda flip: flip.bitwiseXOR(F.col("fingerprint"))
    )
    near = candidates.select("fingerprint", F.lit(0).alias("bit"), F.explode(values).alias("value"))
    if distance % 2:
        bit = F.explode(F.array(*[F.lit(_signed(1 << b)) for b in range(BITS)]))
        near = near.select("fingerprint", "value", bit.alias("bit"))
        near = near.withColumn("value", F.col("value").bitwiseAND(F.bitwise_not("bit")))
    least = F.min("fingerprint").over(Window.partitionBy("bit", "value"))
    return near.select("fingerprint", least.alias("least")).where("fingerprint != least").distinct().toDF("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits, and component_id is the smallest doc_id that links lead to.  Equal
    fingerprints are compared once however many documents share them.  Other
    columns are ignored; a null doc_id keeps its row but names no component.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    smallest = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(smallest.select("fingerprint"), distance))
    known = smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    heads = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = known.join(heads, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, from three-word shingles within two bits."""
    found = near_duplicates(read_documents(spark, data_dir), shingle_words=3, distance=2)
    as_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", as_hex.alias("fingerprint"), "component_id")
