"""Named queries over a data folder of stored tables.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame over the
whole tables in ``data_dir``.  Parameterised jobs expose their parameters as
keyword arguments with the documented defaults.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.incremental import jobs as incremental
from logsift.operators import (
    approx,
    deliveries,
    habits,
    logs,
    paths,
    phrases,
    privacy,
    related,
    release,
    requests,
    searches,
    spelling,
    summary,
    words,
)
from logsift.session import fresh_work_dir, stored
from logsift.sinks import histories
from logsift.sinks.requests import copy_request_histories, read_request_histories, write_request_histories
from logsift.sources import tables

# The user whose history the single-user job extracts by default: the
# guest key, which is not numeric and is matched ignoring case.
DEFAULT_HISTORY_USER = "GUEST"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = tables.read_query_log(spark, data_dir).select("log_file", "line_no", "line")
    return logs.log_lines(stored)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_records(_lines(spark, data_dir))


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_text_corpus(spark, data_dir)


def _corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.corpus_lines(tables.read_text_corpus(spark, data_dir))


def _skip_patterns(spark: SparkSession, data_dir: str, list_name: str | None) -> list[str]:
    if list_name is None:
        return []
    return words.resolve_skip_list(tables.read_skip_lists(spark, data_dir), list_name)


# Log lines, keys and records ------------------------------------------------


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every visible log file, byte-order mark and CR line ends removed."""
    return _lines(spark, data_dir)


def split_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line cut at its first tab into a user key and the rest."""
    return logs.key_values(_lines(spark, data_dir))


def split_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's value split into its ragged list of tab-separated fields."""
    kv = logs.split_log_fields(logs.key_values(_lines(spark, data_dir)))
    return kv.select("log_file", "line_no", "key", "fields", "n_fields")


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line as a structured search record with a click flag, written as a table."""
    return stored(_records(spark, data_dir), "records")


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line whose user key is not a plain number, with the reason, written as a table."""
    return stored(logs.invalid_lines(_lines(spark, data_dir)), "quarantine")


def log_release(spark: SparkSession, data_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Records of queries that at least k users typed, under pseudonyms, written as a table.

    Without a ``secret`` each run draws a new one, so pseudonyms of two runs
    cannot be linked.
    """
    return stored(release.log_release(_records(spark, data_dir), secret or secrets.token_hex(32), k), "release")


def resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that repeat an earlier file's lines under another name."""
    return deliveries.resent_log_files(tables.read_query_log(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the search its line arrives."""
    return deliveries.arrival_delay_profile(tables.read_query_log(spark, data_dir))


def log_file_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: visibility, stored lines and valid lines."""
    return summary.log_file_line_counts(
        tables.read_log_files(spark, data_dir), tables.read_query_log(spark, data_dir)
    )


# The classic jobs -----------------------------------------------------------


def search_history(
    spark: SparkSession, data_dir: str, user_id: str = DEFAULT_HISTORY_USER
) -> DataFrame:
    """Every log line of one user, time field removed: (user_id, record)."""
    return logs.user_history(_lines(spark, data_dir), user_id)


def search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks, total searches and distinct users over valid lines."""
    return summary.search_summary(_lines(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary totals as the classic three-line text report."""
    return summary.summary_report_text(search_summary(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid user key with the constant 0, ordered by key."""
    return summary.distinct_users(_lines(spark, data_dir))


def non_com_search_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines without a .com-like web address, labelled."""
    return summary.non_com_search_count(_lines(spark, data_dir))


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines of the visible log files, labelled."""
    return summary.line_count(_lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every whitespace-separated token of the log lines."""
    return words.word_count(_lines(spark, data_dir))


def word_count_filtered(
    spark: SparkSession,
    data_dir: str,
    case_sensitive: bool = True,
    list_name: str | None = None,
) -> DataFrame:
    """Corpus word count after optional lower-casing and skip-list deletion."""
    patterns = _skip_patterns(spark, data_dir, list_name)
    return words.filtered_word_count(_corpus_lines(spark, data_dir), case_sensitive, patterns)


def total_words(
    spark: SparkSession,
    data_dir: str,
    case_sensitive: bool = True,
    list_name: str | None = None,
) -> DataFrame:
    """Number of tokens the filtered corpus word count reads."""
    patterns = _skip_patterns(spark, data_dir, list_name)
    return words.filtered_total_words(_corpus_lines(spark, data_dir), case_sensitive, patterns)


# Per-user, per-file and per-day reports -----------------------------------------


def searches_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines per valid user."""
    return summary.searches_per_user(_lines(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and clicks per valid user."""
    return summary.user_activity(_lines(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k valid users with the most lines."""
    return searches.top_users(searches_per_user(spark, data_dir), k)


def summary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary totals for each visible file."""
    return summary.summary_per_file(_lines(spark, data_dir))


def summary_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary totals for each day of query time."""
    return summary.summary_per_day(_lines(spark, data_dir))


def non_com_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without a .com-like address, per visible file."""
    return summary.non_com_count_per_file(_lines(spark, data_dir))


def non_com_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines without a .com-like web address."""
    return summary.non_com_lines(_lines(spark, data_dir))


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per number of fields, overall and among valid keys."""
    return summary.field_count_profile(_lines(spark, data_dir))


# Queries and clicks ---------------------------------------------------------


def query_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query text: searches and clicks."""
    return searches.query_click_counts(_records(spark, data_dir))


def clicks_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clicked address: clicks and distinct users."""
    return searches.clicks_per_url(_records(spark, data_dir))


def clicks_per_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per result position, as exact text."""
    return searches.clicks_per_rank(_records(spark, data_dir))


def click_through_rate_per_query(spark: SparkSession, data_dir: str, min_searches: int = 10) -> DataFrame:
    """Queries ranked by the share of their searches that are clicks."""
    return searches.click_through_rate_per_query(_records(spark, data_dir), min_searches)


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Each user's searches cut into sessions at long pauses."""
    return searches.user_sessions(_records(spark, data_dir), gap_minutes)


def query_refinements(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Which query follows which within a session, and how often."""
    return searches.query_refinements(_records(spark, data_dir), gap_minutes)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first search: how many users search again in later weeks."""
    return searches.user_retention(_records(spark, data_dir))


def rising_queries(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per week, the k queries that grew most over the week before."""
    return searches.rising_queries(_records(spark, data_dir), k)


def unusual_search_days(spark: SparkSession, data_dir: str, threshold: float = 5) -> DataFrame:
    """Every day's searches, the number usual for it, and whether it stands out."""
    return habits.unusual_search_days(_records(spark, data_dir), threshold)


def clockwork_users(
    spark: SparkSession, data_dir: str, min_intervals: int = 20, jitter_seconds: int = 2
) -> DataFrame:
    """How regular each active user's pauses between searches are."""
    return habits.clockwork_users(_records(spark, data_dir), min_intervals, jitter_seconds)


def private_query_counts(spark: SparkSession, data_dir: str, epsilon: float = 1, m: int = 50) -> DataFrame:
    """Users per query with noise that hides every single person; each call draws new noise."""
    return privacy.private_query_counts(_records(spark, data_dir), secrets.token_hex(32), epsilon, m)


def query_corrections(
    spark: SparkSession, data_dir: str, max_distance: int = 2, min_ratio: float = 10
) -> DataFrame:
    """The far more common query of nearly the same spelling, for each query that has one."""
    users = stored(users_per_query(spark, data_dir).select("query", "n_users"), "users-per-query")
    return spelling.query_corrections(users, max_distance, min_ratio)


def related_queries(spark: SparkSession, data_dir: str, query: str | None = None) -> DataFrame:
    """Queries related to one by clicks on the same addresses, directly or through others.

    Without a ``query`` it is the one with the most clicks.
    """
    records = _records(spark, data_dir)
    if query is None:
        query = related.most_clicked_query(records)
    return related.related_queries(related.click_graph(records), query)


def frequent_query_sequences(
    spark: SparkSession, data_dir: str, min_users: int = 10, gap_minutes: float = 30
) -> DataFrame:
    """Series of two or more queries that many users go through within a session."""
    return paths.frequent_sequences(paths.session_steps(_records(spark, data_dir), gap_minutes), min_users)


def users_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query text: distinct users and searches."""
    return searches.users_per_query(_records(spark, data_dir))


def top_queries(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent query texts."""
    return searches.top_queries(_records(spark, data_dir), k)


def query_term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the tokens users type in queries."""
    return words.query_term_count(_records(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens of the log word count."""
    return searches.top_words(word_count(spark, data_dir), k)


# History requests -------------------------------------------------------------


def user_histories_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows for every pending request, labelled with its id."""
    return requests.user_histories_requested(
        _lines(spark, data_dir), tables.read_history_requests(spark, data_dir)
    )


def request_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's history written to an output of its own; returns all written rows.

    Each requested user's history is written once and then copied to its requests.
    """
    asked = tables.read_history_requests(spark, data_dir)
    users = stored(requests.requested_users(asked), "requested-users")
    once = fresh_work_dir(spark, "user-histories")
    write_request_histories(requests.user_histories_requested(_lines(spark, data_dir), users), once)
    path = fresh_work_dir(spark, "request-histories")
    copies = asked.join(users.withColumnRenamed("request_id", "copy_of"), "user_id").select("request_id", "copy_of")
    copy_request_histories(once, copies, path)
    return read_request_histories(spark, path)


def history_request_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: how many history rows its user has."""
    return requests.history_request_sizes(
        _lines(spark, data_dir), tables.read_history_requests(spark, data_dir)
    )


def unmatched_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that would return nothing, with the reason."""
    return requests.unmatched_history_requests(history_request_sizes(spark, data_dir))


def export_all_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories of every valid user, written so that one user can be read alone."""
    path = fresh_work_dir(spark, "histories")
    histories.write_user_histories(logs.all_histories_located(_lines(spark, data_dir)), path)
    return histories.read_histories(spark, path)


# Corpus ---------------------------------------------------------------------


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus document cut into its text lines."""
    return _corpus_lines(spark, data_dir)


def clean_corpus_lines(
    spark: SparkSession,
    data_dir: str,
    case_sensitive: bool = True,
    list_name: str | None = None,
) -> DataFrame:
    """Corpus lines after optional lower-casing and skip-list deletion."""
    patterns = _skip_patterns(spark, data_dir, list_name)
    return words.clean_lines(_corpus_lines(spark, data_dir), case_sensitive, patterns)


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of the corpus with its document, line and position."""
    return words.corpus_tokens(_corpus_lines(spark, data_dir))


def corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies over the whole corpus."""
    return words.count_by(words.doc_words(_corpus(spark, data_dir)).select("word"), "word")


def word_count_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies per source feed."""
    return words.word_count_per_source(_corpus(spark, data_dir))


def merge_count_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source count tables merged into one corpus count."""
    return words.merge_count_tables(word_count_per_source(spark, data_dir))


def doc_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies within each document."""
    return words.doc_word_counts(_corpus(spark, data_dir))


def word_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: documents holding it and total occurrences."""
    return words.word_doc_frequency(_corpus(spark, data_dir))


def document_keywords(
    spark: SparkSession, data_dir: str, k: int = 10, case_sensitive: bool = True, list_name: str | None = None
) -> DataFrame:
    """The k words that best characterise each document."""
    return words.document_keywords(clean_corpus_lines(spark, data_dir, case_sensitive, list_name), k)


def corpus_collocations(
    spark: SparkSession,
    data_dir: str,
    min_n: int = 5,
    min_score: float = 10.83,
    case_sensitive: bool = True,
    list_name: str | None = None,
) -> DataFrame:
    """Pairs of neighbouring corpus words that stand together far more often than chance."""
    lines = clean_corpus_lines(spark, data_dir, case_sensitive, list_name)
    return phrases.collocations(lines, min_n, min_score)


def corpus_search_results(spark: SparkSession, data_dir: str, k: int = 10, list_name: str | None = None) -> DataFrame:
    """The k most relevant corpus documents that hold each logged query as a phrase."""
    patterns = _skip_patterns(spark, data_dir, list_name)
    queries = _records(spark, data_dir).where(F.col("query").isNotNull()).select(F.col("query").alias("line")).distinct()
    lines = words.clean_lines(_corpus_lines(spark, data_dir), False, patterns)
    return phrases.phrase_search(words.clean_lines(queries, False, patterns), lines, k)


def effective_skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each skip list as the ordered, de-duplicated patterns it applies."""
    return words.effective_skip_patterns(tables.read_skip_lists(spark, data_dir))


def validate_skip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every skip-list pattern checked as a Java regular expression."""
    return words.validate_skip_patterns(tables.read_skip_lists(spark, data_dir))


# Estimates --------------------------------------------------------------------


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct valid users."""
    valid = logs.valid_only(logs.key_values(_lines(spark, data_dir)))
    return approx.approx_unique(valid, "key", "unique_users_est")


def approx_unique_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact searches and estimated distinct users per day of query time."""
    valid = logs.valid_only(logs.key_values(_lines(spark, data_dir)))
    days = valid.select(
        "key", L.query_day(F.get(L.split_fields(F.col("value")), 1)).alias("day")
    )
    return approx.approx_unique_per_group(days, "day", "key", "unique_users_est")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct corpus tokens."""
    tokens = words.words(_corpus_lines(spark, data_dir))
    return approx.approx_unique(tokens, "word", "distinct_words_est")


def approx_users_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: exact searches and estimated distinct users."""
    return approx.approx_users_per_query(_records(spark, data_dir))


def approx_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log token frequencies from a count-min sketch; never under-counts."""
    return approx.approx_word_count(words.words(_lines(spark, data_dir)))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent log tokens from one frequent-items sketch pass."""
    return approx.approx_top_words(words.words(_lines(spark, data_dir)), k)


def approx_searches_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of lines per valid user."""
    return approx.approx_quantiles(searches_per_user(spark, data_dir), "n")


# Incremental jobs -------------------------------------------------------------
#
# Each call runs the job from an empty state folder of its own under the
# session's shared folder until every landed file is processed, and returns the
# stored result.


def _incremental(spark: SparkSession, data_dir: str, name: str, job) -> DataFrame:
    return job(
        spark,
        tables.read_query_log(spark, data_dir),
        tables.read_log_files(spark, data_dir),
        fresh_work_dir(spark, name),
    )


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records table after landing every file once, invalid lines quarantined."""
    return _incremental(spark, data_dir, "ingest_log_files", incremental.ingest_log_files)


def search_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary totals kept current file batch by file batch."""
    return _incremental(
        spark, data_dir, "search_summary_incremental", incremental.search_summary_incremental
    )


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log word count kept current by merging batch counts into a stored table."""
    return _incremental(spark, data_dir, "word_count_incremental", incremental.word_count_incremental)


def searches_per_user_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user line counts kept current by merging batch counts into a stored table."""
    return _incremental(
        spark, data_dir, "searches_per_user_incremental", incremental.searches_per_user_incremental
    )


def history_incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user history store appended file batch by file batch."""
    return _incremental(
        spark, data_dir, "history_incremental_export", incremental.history_incremental_export
    )
