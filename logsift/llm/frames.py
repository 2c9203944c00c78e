"""Shared steps of the training-data operators: tables, samples, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def in_training_fold(key: Column, folds: int = 5) -> Column:
    """False for the fifth of the rows that is held out, by the CRC-32 of the key's text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds != 0


def sample_rows(df: DataFrame, key: str, size: int) -> DataFrame:
    """The rows of at most ``size`` keys, those with the smallest hashes.

    Only keys are ordered, and at most ``size`` of them are broadcast; the
    other columns are never sorted or shuffled.
    """
    order = F.xxhash64(F.lit("sample"), F.col(key))
    keys = df.select(key).where(F.col(key).isNotNull()).orderBy(order, key).limit(size).distinct()
    return df.join(F.broadcast(keys), key, "left_semi")


def append_columns(
    df: DataFrame,
    keep: Sequence[str],
    fields: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
) -> DataFrame:
    """``keep`` columns of ``df`` followed by the columns that ``compute`` makes of each Arrow batch.

    A kept column with the name of a new one is replaced by the new one.
    """
    new = df.sparkSession.createDataFrame([], fields).schema
    keep = [c for c in keep if c not in new.fieldNames()]
    schema = df.select(*[quoted(c) for c in keep]).schema
    for field in new:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(kept + compute(batch), names=schema.fieldNames())

    return df.mapInArrow(run, schema)


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and back-quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")
