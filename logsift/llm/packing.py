"""Packing of tokenized documents into training sequences of a fixed length.

Every scan partition packs its own documents in one pass with a bounded number
of open sequences, so no token is shuffled and memory does not grow with the
partition.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from logsift.llm.frames import read_documents

PIECES = StructType(
    [StructField(n, LongType()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [StructField("ids", BinaryType())]
)
ID_BYTES = 4
# How many words a task remembers with their ids, and how many pieces it hands over at once.
CACHED_WORDS = 500_000
PIECES_PER_BATCH = 2_000


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and the remaining bytes
    take the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Ids of whole words as little-endian 32-bit bytes, tokenized on first use.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in order.  A word of ASCII and common Latin letters
    is split by the tokenizer's own pattern and goes straight to its merge
    model; any other word takes the tokenizer's full path.
    """

    _plain = re.compile(r"[!-~\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017E]+")
    _parts = re.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00DF-\u00F6\u00F8-\u017E]+|[0-9]|[^a-z0-9\u00DF-\u00F6\u00F8-\u017E]+"
    )

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._merged: dict[str, bytes] = {}
        self._bytes = _byte_characters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._plain.fullmatch(text) and "<|" not in text:
            packed = b"".join([self._merged.get(p) or self._merge(p) for p in self._parts.findall(text.lower())])
        else:
            packed = _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
            self._merged.clear()
        self[word] = packed
        return packed

    def _merge(self, part: str) -> bytes:
        plain = part if part.isascii() else part.encode().decode("latin-1").translate(self._bytes)
        self._merged[part] = packed = _packed([token.id for token in self._model.tokenize(plain)])
        return packed


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class OpenSequences:
    """A fixed number of unfinished sequences; pieces go where they fit best."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.open: list[list] = []  # each: [tokens used, pieces]

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Place one document; yields the pieces of every sequence this completes."""
        total, start = len(ids) // ID_BYTES, 0
        while start < total:
            left = total - start
            room = [s for s in self.open if self.capacity - s[0] >= left]
            if left >= self.capacity:
                target, size = [0, []], self.capacity
            elif room:
                target, size = max(room, key=lambda s: s[0]), left
            elif len(self.open) < self.limit:
                target, size = [0, []], left
                self.open.append(target)
            else:  # none fits: the fullest is topped up with the document's next ids and leaves
                target = max(self.open, key=lambda s: s[0])
                size = self.capacity - target[0]
            piece = ids[start * ID_BYTES : (start + size) * ID_BYTES]
            target[1].append((doc_id, start, size, total, piece))
            target[0] += size
            start += size
            if target[0] == self.capacity:
                self.open = [s for s in self.open if s is not target]
                yield from self._emit(target[1])

    def close(self) -> Iterator[tuple]:
        """Merge what is still open into full sequences.

        The last ids, too few for a full sequence, are cut at powers of two,
        lengths that need no padding.
        """
        rest = [piece for s in sorted(self.open, key=lambda s: -s[0]) for piece in s[1]]
        self.open = []
        left = sum(piece[2] for piece in rest)
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
            left -= size
            taken = []
            while size:
                doc_id, start, length, total, ids = rest.pop(0)
                cut = min(length, size)
                taken.append((doc_id, start, cut, total, ids[: cut * ID_BYTES]))
                if cut < length:
                    rest.insert(0, (doc_id, start + cut, length - cut, total, ids[cut * ID_BYTES :]))
                size -= cut
            yield from self._emit(taken)

    def _emit(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            yield doc_id, start, length, total, self.next_id, offset, ids
            offset += length
        self.next_id += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = 2048,
    open_sequences: int = 32,
) -> DataFrame:
    """Cut the documents' token ids into pieces and pack them into sequences.

    ``docs`` has doc_id and text; other columns are ignored.  Each document is
    its text's ids followed by ``end_id`` (a null or empty text: ``end_id``
    alone).  A document goes whole into the fullest open sequence that has
    room.  If none has, the fullest takes as many ids as fit and is complete.
    What stays open at the end of a partition is merged, and its last ids are
    cut into sequences whose lengths are powers of two.  Only a sequence of
    another length would need padding, and none has one when
    ``sequence_tokens`` is itself a power of two.

    One row per piece: doc_id, start (the document's ids before it), length,
    doc_tokens, sequence_id, offset in the sequence, and ids as little-endian
    unsigned 32-bit numbers.  The same input partitions give the same result.
    """
    schema = to_arrow_schema(PIECES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_file)
        end = _packed([end_id])
        first_id = TaskContext.get().partitionId() << 33
        sequences = OpenSequences(sequence_tokens, open_sequences, first_id)
        ready: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join(map(words.__getitem__, (text.as_py() or b"").split())) + end
                ready.extend(sequences.add(doc_id.as_py(), ids))
                if len(ready) >= PIECES_PER_BATCH:
                    yield batch_of(ready)
                    ready = []
        ready.extend(sequences.close())
        if ready:
            yield batch_of(ready)

    plain = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return plain.mapInArrow(pack, PIECES)


def packed_documents(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, one row per piece with its ids' CRC-32.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = pack_with_words(read_documents(spark, data_dir), tokenizer_dir)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_with_words(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed with the word-level tokenizer of ``tokenizer_dir`` and end id 1."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=1)
