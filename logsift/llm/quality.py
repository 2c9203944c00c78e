"""Quality rules for documents: plain counts, and likeness to trusted text.

The likeness is a log-likelihood ratio of hashed words and word pairs between
two multinomial models, one of trusted documents and one of the whole corpus,
divided by the number of features so that long texts are not favoured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.frames import read_documents, sample_rows
from logsift.llm.text_columns import BLANKS, let, log_ratios, words
from logsift.sources.tables import read_table

BUCKETS = 1 << 16
WINDOW = 5


def repeated_words(found: Column) -> Column:
    """How many words lie in a five-word window that the text holds at least twice.

    Each window becomes one number, its hash with its position in the low bits.
    Sorting puts equal windows next to each other.  A long text leaves few bits
    for the hash, so the windows found are compared again by their whole hashes.
    """
    nothing = F.lit(0).cast("bigint")

    def covered(places: Column) -> Column:
        start = F.struct(nothing.alias("words"), nothing.alias("end"))
        grow = lambda seen, at: F.struct(
            (seen["words"] + at + WINDOW - F.greatest(seen["end"], at)).alias("words"), (at + WINDOW).alias("end")
        )
        return F.aggregate(places, start, grow, lambda seen: seen["words"])

    hashed = lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)])

    def same_hash(places: Column) -> Column:
        ordered = F.sort_array(F.transform(places, lambda at: F.struct(hashed(at.cast("int")).alias("hash"), at.alias("at"))))
        same = lambda order, i, w: F.coalesce(F.get(order, i)["hash"] == w["hash"], F.lit(False))
        kept = let(ordered, lambda order: F.filter(order, lambda w, i: same(order, i - 1, w) | same(order, i + 1, w)))
        return F.sort_array(F.transform(kept, lambda w: w["at"]))

    def repeats(windows: Column, bits: Column) -> Column:
        hash_of = lambda window: F.call_function("shiftright", window, bits)
        same = lambda order, i, window: F.coalesce(hash_of(F.get(order, i)) == hash_of(window), F.lit(False))
        kept = lambda order: F.filter(order, lambda w, i: same(order, i - 1, w) | same(order, i + 1, w))
        place = lambda window: window.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1)
        alike = F.transform(let(F.sort_array(windows), kept), place)
        return let(alike, lambda places: F.when(F.size(places) > 0, covered(same_hash(places))).otherwise(nothing))

    def windows(text: Column, bits: Column) -> Column:
        packed = lambda i: F.call_function("shiftleft", hashed(i), bits).bitwiseOR(i.cast("bigint"))
        return F.transform(F.sequence(F.lit(0), F.size(text) - WINDOW), packed)

    counted = let(F.ceil(F.log2(F.size(found) + 1)).cast("int"), lambda bits: repeats(windows(found, bits), bits))
    return F.when(F.size(found) > WINDOW, counted).otherwise(nothing)


def features(found: Column) -> Column:
    """Buckets of the words and of the pairs of neighbouring words."""
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    pairs = F.transform(F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda w, i: bucket(F.get(found, i), w))
    return F.concat(F.transform(found, lambda w: bucket(w)), pairs)


def target_ratios(docs: DataFrame, trusted: DataFrame, smoothing: float = 1.0) -> Column:
    """Log-ratios per bucket between the trusted documents and all of ``docs``.

    ``trusted`` has the doc_ids of a bounded set of documents.  The corpus side
    counts every word of every document.
    """
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1))), "doc_id", "left"
    )
    buckets = flagged.select("trusted", F.explode(let(words(F.col("text")), features)).alias("bucket"))
    counts = buckets.groupBy("bucket").agg(F.count("trusted").alias("target"), F.count("*").alias("other"))
    return log_ratios(counts, BUCKETS, smoothing)


def rate_documents(docs: DataFrame, ratios: Column, min_score: float = -0.2) -> DataFrame:
    """Counts, likeness to trusted text and verdict for every document.

    A document fails the base rules with fewer than ten words or with over a
    fifth of its words in repeated windows.  Otherwise it is kept if its
    ``score``, the mean log-ratio, is at least ``min_score``.  A null text has
    no words.  Only doc_id and text of ``docs`` are used.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    total = lambda f: F.aggregate(f, F.lit(0.0), lambda seen, bucket: seen + F.get(ratios, bucket))
    counted = let(
        words(F.col("text")),
        lambda found: F.struct(
            F.size(found).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            repeated_words(found).alias("n_repeat_words"),
            let(features(found), lambda f: total(f) / F.greatest(F.size(f), F.lit(1))).alias("score"),
        ),
    )
    rated = docs.select(
        "doc_id",
        counted.alias("c"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
    ).select("doc_id", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words", "c.score")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))


def document_quality(spark, data_dir: str, trusted_rows: int = 5000) -> DataFrame:
    """Quality counts and verdict of every document.

    Trusted text is that of at most ``trusted_rows`` documents labelled good.
    """
    docs = read_documents(spark, data_dir)
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return rate_documents(docs, target_ratios(docs, sample_rows(good, "doc_id", trusted_rows)))
