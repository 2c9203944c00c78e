"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame, which ``run`` writes to the shared folder and reads again
for the next stage.  All but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import decontamination, language, packing, secret_scan, simhash
from logsift.llm.frames import in_training_fold, read_documents
from logsift.session import stored
from logsift.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    dictionaries = language.language_dictionaries(docs, in_training_fold(F.col("doc_id")))
    return language.identify_language(docs, dictionaries).where("NOT rejected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, distance=2)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = secret_scan.redact(docs, secret_scan.trained_ratios(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_with_words(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the document table; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
