"""Language identification by compression.

Each language has a dictionary of sample text.  A text is compressed once with
every dictionary; the language whose dictionary gives the smallest result wins,
because its phrases could be copied instead of spelled out.  Only the words
count: case, digits and punctuation say little about the language.  A long text
is compressed in blocks, because further on it would copy from itself and the
dictionary would no longer matter.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.frames import append_columns, in_training_fold, read_documents

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
BLOCK_CHARS = 4000


def letters(text: str | None) -> str:
    """The words of a text in lower case, separated by spaces; number signs such as a half are no letters."""
    words = _WORD.findall((text or "").lower())
    return " ".join(w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words).strip()


def language_dictionaries(
    docs: DataFrame,
    usable: Column | None = None,
    samples: int = 160,
    sample_chars: int = 1500,
) -> dict[str, bytes]:
    """Sample text of each language, to be used as compression dictionaries.

    ``docs`` has doc_id, text and lang.  Each language gets ``sample_chars``
    characters of at most ``samples`` documents; documents and places are
    chosen by hash, so openings and endings weigh no more than the rest.  Rows
    without text or language, or outside ``usable``, are not used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if usable is not None:
        known = known.where(usable)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (
        known.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= samples)
        .select("doc_id")
        .distinct()
    )
    places = F.greatest(F.char_length("text") - sample_chars + 1, F.lit(1))
    piece = F.substring("text", (F.pmod(F.xxhash64(F.lit("place"), "doc_id"), places) + 1).cast("int"), F.lit(sample_chars))
    rows = known.join(F.broadcast(ids), "doc_id", "left_semi").select("lang", "doc_id", piece.alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        texts.setdefault(row.lang, []).append(row.text)
    return {lang: letters("\n".join(parts)).encode() for lang, parts in texts.items()}


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    keep: list[str] | None = None,
    min_margin: float = 0.003,
    level: int = 4,
) -> DataFrame:
    """The ``keep`` columns (all by default) with lang_pred, score and rejected.

    ``score`` is the share by which the best result is smaller than the second
    best.  A document is rejected when that share is under ``min_margin``, or
    when its language is ``und``: the text is null or has no letter, or there
    is no dictionary.  Equal sizes go to the first language by name.
    """
    languages = sorted(dictionaries)
    cache: list[zstandard.ZstdCompressor] = []

    def compressors() -> list[zstandard.ZstdCompressor]:
        if not cache:
            plain = zstandard.ZstdCompressionParameters.from_level(
                level, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False
            )
            for lang in languages:
                known = zstandard.ZstdCompressionDict(
                    dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT
                )
                known.precompute_compress(compression_params=plain)
                cache.append(zstandard.ZstdCompressor(dict_data=known, compression_params=plain))
        return cache

    def classify(text: str | None) -> tuple[str, float]:
        words = letters(text)
        if not languages or not words:
            return UNDETERMINED, 0.0
        blocks = [words[at : at + BLOCK_CHARS].encode() for at in range(0, len(words), BLOCK_CHARS)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for c, lang in zip(compressors(), languages))
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [classify(text.as_py()) for text in batch["text"]]
        rejected = [lang == UNDETERMINED or score < min_margin for lang, score in found]
        return [
            pa.array([lang for lang, _ in found], pa.string()),
            pa.array([score for _, score in found], pa.float64()),
            pa.array(rejected, pa.bool_()),
        ]

    fields = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return append_columns(docs, docs.columns if keep is None else keep, fields, compute)


def predicted_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    training = in_training_fold(F.col("doc_id"))
    found = identify_language(docs.drop("lang"), language_dictionaries(docs, training), keep=["doc_id"])
    return found.select("doc_id", (~training).alias("held_out"), "lang_pred", "score", "rejected")
