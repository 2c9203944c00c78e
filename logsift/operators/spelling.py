"""Finds the common spelling of rare queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A query may differ from its correction in at most a quarter of its characters.
CHARACTERS_PER_EDIT = 4
# Texts of this many characters or more for each edit are looked up by pieces.
PIECE = 8


def _edits(length: Column, max_distance: int) -> Column:
    return F.least(F.lit(max_distance), F.floor(length / CHARACTERS_PER_EDIT)).cast("int")


def _shortened(text: Column, edits: Column, most: int) -> Column:
    """The text, and what is left of it after deleting up to ``edits`` characters."""

    def one_less(value: Column) -> Column:
        place = F.sequence(F.lit(1), F.greatest(F.char_length(value), F.lit(1)))
        return F.transform(place, lambda i: F.concat(F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.char_length(value))))

    found = F.array(text)
    for deleted in range(1, most + 1):
        longer = F.array_distinct(F.concat(found, F.flatten(F.transform(found, one_less))))
        found = F.when(edits >= deleted, longer).otherwise(found)
    return found


def _pieces(text: Column, length: Column, count: int, moved_by: int = 0) -> Column:
    """Keys of the pieces that a text of ``length`` characters is cut into.

    With ``moved_by``, the text is one that might become such a text by so many
    edits, so a piece may stand that much earlier or later.
    """
    keys = []
    for number in range(count):
        start = F.floor(length * number / count).cast("int")
        size = F.floor(length * (number + 1) / count).cast("int") - start
        for shift in range(-moved_by, moved_by + 1):
            piece = F.substring(text, start + shift + 1, size)
            key = F.concat_ws(":", length, F.lit(number), piece)
            keys.append(F.when((start + shift >= 0) & (F.char_length(piece) == size), key))
    return F.array_compact(F.array(*keys))


def query_corrections(users: DataFrame, max_distance: int = 2, min_ratio: float = 10) -> DataFrame:
    """For each query, the much more common one that is spelt nearly the same.

    ``users`` has query and n_users.  A correction has at least ``min_ratio``
    times the users.  Pairs are found by keys that they must share.  Two short
    texts a few edits apart become equal when as many characters are deleted
    from each.  A long text cut into more pieces than edits keeps one piece
    whole, which spares it the many ways to delete characters.  Only common
    queries are indexed, and the edit distance decides.
    """
    if max_distance < 1 or min_ratio <= 1:
        raise ValueError("max_distance must be at least 1 and min_ratio greater than 1")
    length = F.char_length("query")
    long_from = PIECE * (max_distance + 1)
    common = users.where(F.col("n_users") >= min_ratio)
    near_lengths = F.sequence(length - max_distance, length + max_distance)

    by_deletion = common.where(length < long_from + max_distance).withColumn(
        "key", F.explode(_shortened(F.col("query"), _edits(length + max_distance, max_distance), max_distance))
    )
    by_piece = common.where(length >= long_from - max_distance).withColumn(
        "key", F.explode(_pieces(F.col("query"), length, max_distance + 1))
    )
    shortened = users.where((length >= CHARACTERS_PER_EDIT) & (length < long_from)).withColumn(
        "key", F.explode(_shortened(F.col("query"), _edits(length, max_distance), max_distance))
    )
    cut = users.where(length >= long_from).withColumn(
        "key", F.explode(F.array_distinct(F.flatten(F.transform(
            near_lengths, lambda other: _pieces(F.col("query"), other, max_distance + 1, max_distance)
        ))))
    )

    def pairs(queries: DataFrame, index: DataFrame) -> DataFrame:
        other = index.select("key", F.col("query").alias("correction"), F.col("n_users").alias("correction_users"))
        more_common = F.col("correction_users") >= min_ratio * F.col("n_users")
        return queries.join(other, "key").where(more_common).select("query", "n_users", "correction", "correction_users")

    candidates = pairs(shortened, by_deletion).union(pairs(cut, by_piece))
    distance = F.levenshtein("query", "correction", max_distance)
    near = candidates.withColumn("distance", distance).where(
        (F.col("distance") >= 0) & (F.col("distance") <= _edits(length, max_distance))
    )
    best = F.min(F.struct("distance", (-F.col("correction_users")).alias("fewer"), "correction")).alias("best")
    return near.groupBy("query", "n_users").agg(best).select(
        "query",
        F.col("best.correction").alias("correction"),
        F.col("best.distance").alias("distance"),
        "n_users",
        (-F.col("best.fewer")).alias("correction_users"),
    )
