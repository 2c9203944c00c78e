"""Finds documents that hold passages of a benchmark.

A passage is compared with all windows of a document that are as long as
itself, or with the whole document if that is shorter.  Each such window gets a
SimHash fingerprint of its shingles.  An index over blocks of the passages'
fingerprints returns every passage within the radius, and the exact similarity
of weighted shingles decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.frames import read_documents
from logsift.sources.tables import read_table

_WORD = re.compile(r"\w+")
BLOCKS = 8
# So many windows are fingerprinted at a time, so long texts need no more memory.
WINDOWS = 8192
LEAKS = "doc_id BIGINT, item_id BIGINT, start_word BIGINT, words BIGINT, similarity DOUBLE"


class FingerprintIndex:
    """Fingerprints of passages of one length, by blocks of eight bits.

    Of two fingerprints that differ in at most ``radius`` bits, some block
    differs in at most its share of them.  So looking up every block of a
    window's fingerprint returns all passages within the radius.
    """

    def __init__(self, items: np.ndarray, prints: np.ndarray, radius: int):
        self.items, self.prints, self.radius = items, prints, radius
        blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        # near[block, value, item]: the value is close enough to the item's bits in this block.
        self.near = np.bitwise_count(np.arange(256, dtype=np.uint8)[None, :, None] ^ blocks.T[:, None, :]) <= radius // BLOCKS

    def within_radius(self, prints: np.ndarray) -> np.ndarray:
        """Passages within the radius of any of the fingerprints."""
        found = np.zeros((len(prints), len(self.items)), bool)
        for block, values in enumerate(prints.view(np.uint8).reshape(-1, BLOCKS).T):
            found |= self.near[block, values]
        window, item = np.nonzero(found)
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
        return self.items[np.unique(item[close])]


class PassageIndex:
    """Benchmark passages with their shingles and fingerprints."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int, min_similarity: float, radius: int):
        self.width, self.min_similarity = shingle_words, min_similarity
        self.ids: list[int] = []
        self.word_ids: dict[str, int] = {}
        hashes = [np.empty(0, np.uint64)]
        for item_id, text in items:
            words = _WORD.findall(text.lower())
            if len(words) < shingle_words:
                continue
            self.ids.append(item_id)
            numbers = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words])
            hashes.append(_rolling(numbers, shingle_words))
        sizes = np.array([len(h) for h in hashes[1:]], np.int64)
        self.shingles, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        self.bits = np.random.default_rng(0).integers(0, 2**64, len(self.shingles), np.uint64)
        ends = sizes.cumsum()
        # Each passage's shingles and how often it has them.
        self.counts = [np.unique(numbers[end - size : end], return_counts=True) for end, size in zip(ends, sizes)]
        self.lengths = {}
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            prints = np.concatenate([self.fingerprints(numbers, ends[[i]] - size, ends[[i]]) for i in same])
            self.lengths[size] = FingerprintIndex(same, prints, radius)

    def fingerprints(self, shingles: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """SimHash of each run ``first`` to ``end`` of the shingle numbers; a repeated shingle weighs more."""
        low = first[0]
        bits = np.unpackbits(self.bits[shingles[low : end[-1]]].view(np.uint8).reshape(-1, BLOCKS), axis=1)
        ones = np.vstack([np.zeros((1, 8 * BLOCKS), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
        ones = ones[end - low] - ones[first - low]
        return np.packbits(2 * ones > (end - first)[:, None], axis=1).view(np.uint64).ravel()

    def places(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and numbers of the shingles that occur in any passage."""
        nothing = np.empty(0, np.int64)
        numbers = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int64, len(words))
        if len(words) < self.width:
            return nothing, nothing
        known = np.cumsum(np.concatenate([[0], numbers > 0]))
        places = np.flatnonzero(known[self.width :] - known[: -self.width] == self.width)
        if not len(places):
            return nothing, nothing
        hashes = _rolling(numbers, self.width)[places]
        at = np.searchsorted(self.shingles, hashes).clip(max=len(self.shingles) - 1)
        known = self.shingles[at] == hashes
        return places[known], at[known]

    def candidates(self, places: np.ndarray, found: np.ndarray, size: int, needed: float) -> np.ndarray:
        """Passages of ``size`` shingles within the radius of a window of the document.

        Shingles that no passage has count for nothing, so only windows that
        end with a known one are tried, and only those with ``needed`` of them.
        """
        index = self.lengths[size]
        starts = np.unique(np.maximum(places - size + 1, 0))
        first, end = np.searchsorted(places, starts), np.searchsorted(places, starts + size)
        enough = end - first >= needed
        first, end = first[enough], end[enough]
        step = max(1, min(WINDOWS, WINDOWS * 1000 // len(index.items)))
        near = [
            index.within_radius(np.unique(self.fingerprints(found, first[i : i + step], end[i : i + step])))
            for i in range(0, len(first), step)
        ]
        return np.unique(np.concatenate(near)) if near else np.empty(0, np.int64)

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int, float]]:
        """(item, start, length, similarity) of the most similar window for each passage that reaches the similarity."""
        places, found = self.places(words)
        for size in self.lengths:
            window = min(size, len(words) - self.width + 1)
            needed = self.min_similarity * (size + window) / (1 + self.min_similarity) - 1e-9
            if len(places) < needed:
                continue
            for item in self.candidates(places, found, size, needed):
                numbers, counts = self.counts[item]
                own = np.isin(found, numbers)
                if own.sum() < needed:
                    continue
                shared, start = most_shared(places[own].tolist(), found[own].tolist(), dict(zip(numbers.tolist(), counts.tolist())), size)
                similarity = shared / (size + window - shared)
                if similarity >= self.min_similarity:
                    yield self.ids[item], start, window + self.width - 1, similarity


def most_shared(places: list[int], found: list[int], counts: dict[int, int], size: int) -> tuple[int, int]:
    """The most shingles that a window of ``size`` shingles shares with a passage, and the first such window's start.

    ``places`` and ``found`` are the document's shingles that the passage has,
    in order; ``counts`` says how often the passage has each.  The window moves
    from one to the next, so the time grows with their number only.
    """
    free, shared, best, leaving = dict(counts), 0, (0, 0), 0
    for place, shingle in zip(places, found):
        start = max(0, place - size + 1)
        while places[leaving] < start:
            free[found[leaving]] += 1
            shared -= free[found[leaving]] > 0
            leaving += 1
        shared += free[shingle] > 0
        free[shingle] -= 1
        if shared > best[0]:
            best = shared, start
    return best


def _rolling(numbers: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` word numbers."""
    total = np.zeros(len(numbers) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + numbers[i : len(total) + i].astype(np.uint64)
    return total


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 23,
    items_per_pass: int = 20_000,
    chars_per_pass: int = 16_000_000,
) -> DataFrame:
    """Where documents hold benchmark passages: doc_id, item_id, start_word, words, similarity.

    One row per document and passage, for its most similar window, if at least
    ``min_similarity``; equally similar windows give the first.  The similarity
    is the shared shingles as a part of all, repeated ones counted.  Words are
    compared in lower case and without punctuation.  Null texts, and passages
    with fewer words than a shingle, match nothing.  ``docs`` needs doc_id and
    text, ``benchmark`` item_id and text; other columns are ignored.

    Fingerprints of 64 bits may differ in ``radius`` bits.  Two texts that just
    reach a similarity of 0.8 differ in about 7, and in more than 23 less than
    once in 100,000 times.  A lower similarity needs a larger radius.

    The documents are read once for every ``items_per_pass`` passages or
    ``chars_per_pass`` characters of them, so the index that each task holds
    has a fixed size however long the benchmark is.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator()
    found = None
    for block in _blocks(((r.item_id, r.text) for r in items), items_per_pass, chars_per_pass):
        part = _search(docs, block, shingle_words, min_similarity, radius)
        found = part if found is None else found.union(part)
    return docs.sparkSession.createDataFrame([], LEAKS) if found is None else found


def _blocks(rows: Iterator[tuple[int, str]], most_items: int, most_chars: int) -> Iterator[list[tuple[int, str]]]:
    """``rows`` in lists within both limits; a longer text stands alone."""
    block, chars = [], 0
    for item_id, text in rows:
        if block and (len(block) == most_items or chars + len(text) > most_chars):
            yield block
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    if block:
        yield block


def _search(docs: DataFrame, items: list[tuple[int, str]], shingle_words: int, min_similarity: float, radius: int) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(held.value, shingle_words, min_similarity, radius)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = _WORD.findall((text.as_py() or "").lower())
                rows += [(doc_id.as_py(), *match) for match in index.matches(words)]
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "start_word", "words", "similarity"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, LEAKS)


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark table, with the passage and its place."""
    return find_leaks(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
