"""Word counts over log lines and the text corpus, and skip-list handling.

Tokens are exploded inside the scan stage and counted with a partial
aggregation per task, so a frequent word crosses the shuffle once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions import text as T
from logsift.operators.joins import salted_join
from logsift.session import stored

# A word is common if one document in so many holds it.  There are at most so
# many times as many common words as a document has different words on average.
COMMON_IN = 100


def words(lines: DataFrame, line_col: str = "line", word_col: str = "word") -> DataFrame:
    """One row per token of ``line_col``; other columns are dropped."""
    return lines.select(F.explode(T.tokens(F.col(line_col))).alias(word_col))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per distinct key, as column ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Frequency of every whitespace-separated token; case and punctuation kept."""
    return count_by(words(lines, line_col), "word")


def total_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: the number of tokens in all lines (0 on empty input)."""
    return lines.agg(
        F.coalesce(F.sum(F.size(T.tokens(F.col(line_col)))), F.lit(0)).cast("long").alias("total_words")
    )


def corpus_lines(corpus: DataFrame) -> DataFrame:
    """Every document cut into lines: (doc_id, line_no, line).

    Null bodies give nothing, a leading byte-order mark is removed and CR LF,
    CR and LF each end a line; empty lines stay.
    """
    return corpus.where(F.col("body").isNotNull()).select(
        "doc_id", F.posexplode(T.body_lines(F.col("body"))).alias("pos", "line")
    ).select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """Every token occurrence with its place: (doc_id, line_no, position, word)."""
    return lines.select(
        "doc_id", "line_no", F.posexplode(T.tokens(F.col("line"))).alias("pos", "word")
    ).select("doc_id", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "word")


def doc_words(corpus: DataFrame) -> DataFrame:
    """(doc_id, source, word) for every token of every document.

    Line breaks are token delimiters, so bodies need not be cut into lines.
    """
    return corpus.select("doc_id", "source", F.explode(T.tokens(T.strip_leading_bom(F.col("body")))).alias("word"))


def doc_word_counts(corpus: DataFrame) -> DataFrame:
    """Occurrences of each token within each document."""
    return count_by(doc_words(corpus).select("doc_id", "word"), "doc_id", "word")


def word_doc_frequency(corpus: DataFrame) -> DataFrame:
    """Per token: number of documents holding it (df) and total occurrences (n).

    Sorting a document's tokens marks the first of each word, so one grouping
    by word gives both counts.
    """
    ordered = F.sort_array(T.tokens(T.strip_leading_bom(F.col("body"))))
    first = F.transform(
        F.arrays_zip(ordered.alias("word"), F.concat(F.array(F.lit(None).cast("string")), ordered).alias("before")),
        lambda t: F.struct(t["word"].alias("word"), (~t["word"].eqNullSafe(t["before"])).alias("first")),
    )
    marked = corpus.select(F.inline(first)).where(F.col("word").isNotNull())
    return marked.groupBy("word").agg(F.count_if("first").alias("df"), F.count("*").alias("n"))


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each document with the highest score, n * ln(documents / df).

    ``lines`` has doc_id and line.  n counts a word in its document, df the
    documents that hold it.  Equal scores are ranked by word.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # A document's text takes far less room in a shuffle than a row for each of its words.  A task then
    # holds its words in two tables of counts, partial and final ones, so it gets half as many documents.
    parts = 2 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = lines.select("doc_id", "line").repartition(parts, "doc_id")
    tokens = together.select("doc_id", F.explode(T.tokens(F.col("line"))).alias("word"))
    counts = stored(count_by(tokens, "doc_id", "word"), "document-words")
    documents = counts.agg(F.count_distinct("doc_id")).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # Common words make up much of every text, but there are few of them however many documents there are.
    common = F.broadcast(spread.where(F.col("df") * COMMON_IN >= documents))
    rare = counts.join(common, "word", "left_anti")
    found = counts.join(common, "word").unionByName(salted_join(rare, spread, "word", ["doc_id"]))
    scored = found.withColumn("score", F.round(F.col("n") * F.ln(documents / F.col("df")), 6))
    best = Window.partitionBy("doc_id").orderBy(F.col("score").desc(), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("doc_id", "rank", "word", "n", "df", "score")


def word_count_per_source(corpus: DataFrame) -> DataFrame:
    """Occurrences of each token per source feed; a null source is its own group."""
    return count_by(doc_words(corpus).select("source", "word"), "source", "word")


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Integer sum of ``value`` per ``key``, as column ``n``; partial sums per task first."""
    return df.groupBy(key).agg(F.sum(value).cast("long").alias("n"))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by the key's bytes, so '10' precedes '7' and 'Z' precedes 'a'."""
    return df.orderBy(F.col(key).asc())


def lowercase_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-case every line with Spark's locale-independent rules."""
    return lines.withColumn(line_col, F.lower(F.col(line_col)))


def remove_patterns(lines: DataFrame, patterns: list[str], line_col: str = "line") -> DataFrame:
    """Delete every match of each pattern in turn from every line."""
    return lines.withColumn(line_col, T.remove_patterns(F.col(line_col), patterns))


def merge_count_tables(*tables: DataFrame, key: str = "word") -> DataFrame:
    """Merge count tables (key, n, ...) by adding the counts of equal keys."""
    if not tables:
        raise ValueError("at least one count table is required")
    stacked = tables[0].select(key, "n")
    for table in tables[1:]:
        stacked = stacked.unionByName(table.select(key, "n"))
    return sum_by_key(stacked, key, "n")


def effective_skip_patterns(skip_lists: DataFrame) -> DataFrame:
    """Per list, the distinct patterns in order of first appearance.

    Patterns are taken exactly as stored; a repeated pattern keeps its lowest
    seq; ``position`` numbers the kept patterns from 1.
    """
    rows = skip_lists.select("list_name", "seq", "pattern").distinct()
    first = rows.groupBy("list_name", "pattern").agg(F.min("seq").alias("first_seq"))
    order = Window.partitionBy("list_name").orderBy("first_seq")
    return first.select(
        "list_name",
        F.row_number().over(order).cast("int").alias("position"),
        "pattern",
    )


def pattern_compiles(pattern: F.Column) -> F.Column:
    """True when the pattern compiles as a Java regular expression.

    ``try_reflect`` calls java.util.regex.Pattern.matches on the executors and
    returns null when it throws, which happens exactly for a bad pattern.
    """
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("matches"), pattern, F.lit("")).isNotNull()


def validate_skip_patterns(skip_lists: DataFrame) -> DataFrame:
    """Each skip-list row with its validity and whether its whole list is usable."""
    rows = skip_lists.select("list_name", "seq", "pattern").distinct()
    checked = rows.withColumn("valid", pattern_compiles(F.col("pattern")))
    per_list = Window.partitionBy("list_name")
    return checked.select(
        "list_name",
        "seq",
        "pattern",
        "valid",
        F.min(F.col("valid").cast("int")).over(per_list).cast("boolean").alias("list_ok"),
        F.when(~F.col("valid"), F.lit("pattern does not compile as a regular expression")).alias(
            "error"
        ),
    )


# Patterns travel with the counting plan, so a list may have this many at most.
MAX_PATTERNS = 20_000


class InvalidSkipList(ValueError):
    """A skip list that names no list, is too long or holds a pattern that does not compile."""


def resolve_skip_list(skip_lists: DataFrame, list_name: str) -> list[str]:
    """Validated patterns of one list, in the order they are applied.

    The list is side data that someone wrote, so its patterns come to the
    driver and travel with the counting plan.  One job checks and orders the
    list: an unknown list or a pattern that does not compile stops the job
    before anything is counted.
    """
    one = skip_lists.where(F.col("list_name") == F.lit(list_name))
    ordered = (
        effective_skip_patterns(one)
        .withColumn("valid", pattern_compiles(F.col("pattern")))
        .orderBy("position")
        .select("pattern", "valid")
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if not ordered:
        raise InvalidSkipList(f"unknown skip list {list_name!r}")
    if len(ordered) > MAX_PATTERNS:
        raise InvalidSkipList(f"skip list {list_name!r} has more than {MAX_PATTERNS} patterns")
    bad = [r.pattern for r in ordered if not r.valid]
    if bad:
        shown = ", ".join(repr(p) for p in bad[:5])
        raise InvalidSkipList(f"skip list {list_name!r} holds invalid patterns ({shown})")
    return [r.pattern for r in ordered]


def clean_lines(
    lines: DataFrame,
    case_sensitive: bool = True,
    patterns: list[str] | None = None,
    line_col: str = "line",
) -> DataFrame:
    """Optionally lower-case each line, then delete each pattern in turn.

    Patterns are not lower-cased, and they act on substrings within a line.
    """
    if not case_sensitive:
        lines = lowercase_lines(lines, line_col)
    if patterns:
        lines = remove_patterns(lines, patterns, line_col)
    return lines


def filtered_word_count(
    lines: DataFrame, case_sensitive: bool = True, patterns: list[str] | None = None
) -> DataFrame:
    """Word count after optional lower-casing and pattern deletion."""
    return word_count(clean_lines(lines, case_sensitive, patterns))


def filtered_total_words(
    lines: DataFrame, case_sensitive: bool = True, patterns: list[str] | None = None
) -> DataFrame:
    """Number of tokens the filtered word count reads."""
    return total_tokens(clean_lines(lines, case_sensitive, patterns))


def query_term_count(records: DataFrame) -> DataFrame:
    """Frequency of the tokens of the query field of valid records."""
    terms = records.where(F.col("query").isNotNull()).select(
        F.explode(T.tokens(F.col("query"))).alias("term")
    )
    return count_by(terms, "term")
