"""Reference SQL for the exactly defined queries of the catalog.

Each constant states, in plain SQL over the stored tables registered as views
under their own names, what the catalog query of the same name returns.  The
SQL is written for DuckDB so that tests can check the Spark plans against an
independent engine.  Regular expressions are limited to forms that mean the
same in RE2 and Java.
"""

from __future__ import annotations

# Lines of visible files with the byte-order mark of line 1 and one trailing CR
# removed (lines), cut at the first tab (kv), split into ragged fields with
# trailing empty fields dropped (rec), and restricted to numeric keys (valid).
LOG_CTES = r"""
WITH lines AS (
  SELECT log_file, line_no,
         CASE WHEN suffix(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END AS line
  FROM (SELECT log_file, line_no,
               CASE WHEN line_no = 1 AND prefix(line, chr(65279)) THEN substr(line, 2)
                    ELSE line END AS l1
        FROM query_log
        WHERE NOT (prefix(log_file, '_') OR prefix(log_file, '.')))
),
kv AS (
  SELECT log_file, line_no, line,
         CASE WHEN strpos(line, chr(9)) = 0 THEN line
              ELSE substr(line, 1, strpos(line, chr(9)) - 1) END AS key,
         CASE WHEN strpos(line, chr(9)) = 0 THEN ''
              ELSE substr(line, strpos(line, chr(9)) + 1) END AS value
  FROM lines
),
rec AS (
  SELECT *,
         CASE WHEN value <> '' AND rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS fields
  FROM kv
),
valid AS (SELECT * FROM rec WHERE regexp_full_match(key, '[0-9]+')),
records AS (
  SELECT log_file, line_no, key AS user_id,
         fields[1] AS query, fields[2] AS query_time, fields[3] AS item_rank,
         fields[4] AS click_url, len(fields)::INTEGER AS n_fields, len(fields) = 4 AS is_click
  FROM valid
),
com AS (
  SELECT *, regexp_matches(line, 'https?://.+com')
            AND NOT regexp_matches(line, '[\n\r\x{85}\x{2028}\x{2029}]') AS is_com
  FROM lines
)
"""

# Corpus documents cut into lines at CR LF, CR or LF after removing a leading
# byte-order mark.
CORPUS_CTES = r"""
WITH docs AS (
  SELECT doc_id, source,
         regexp_split_to_array(CASE WHEN prefix(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                               '\r\n|\r|\n') AS parts
  FROM text_corpus WHERE body IS NOT NULL
),
clines AS (
  SELECT doc_id, source, generate_subscripts(parts, 1)::INTEGER AS line_no,
         unnest(parts) AS line
  FROM docs
),
ctokens AS (
  SELECT doc_id, source, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
  FROM clines
)
"""

READ_LOG_LINES_SQL = LOG_CTES + "SELECT log_file, line_no, line FROM lines"

SPLIT_KEY_VALUE_SQL = LOG_CTES + "SELECT log_file, line_no, key, value FROM kv"

SPLIT_LOG_FIELDS_SQL = (
    LOG_CTES + "SELECT log_file, line_no, key, fields, len(fields)::INTEGER AS n_fields FROM rec"
)

PARSE_LOG_RECORDS_SQL = LOG_CTES + "SELECT * FROM records"

QUARANTINE_INVALID_LINES_SQL = (
    LOG_CTES
    + """SELECT log_file, line_no, line,
       CASE WHEN key = '' THEN 'empty_key' ELSE 'non_numeric_key' END AS reason
FROM kv WHERE NOT regexp_full_match(key, '[0-9]+')"""
)

SEARCH_SUMMARY_SQL = (
    LOG_CTES
    + """SELECT count(*) FILTER (WHERE len(fields) = 4)::BIGINT AS total_clicks,
       count(*)::BIGINT AS total_searches, count(DISTINCT key)::BIGINT AS unique_users
FROM valid"""
)

SUMMARY_REPORT_SQL = (
    LOG_CTES
    + """SELECT 'Total Clicks ' || c || ' ' || chr(10) || ' ' || chr(10)
       || 'Total Searches  ' || s || ' ' || chr(10) || ' ' || chr(10)
       || 'Unique Users   ' || u || ' ' || chr(10) || ' ' || chr(10) AS report
FROM (SELECT count(*) FILTER (WHERE len(fields) = 4) AS c, count(*) AS s,
             count(DISTINCT key) AS u FROM valid)"""
)

# The history of the guest user, the default of the single-user history job.
SEARCH_HISTORY_SQL = (
    LOG_CTES
    + """SELECT 'GUEST' AS user_id,
       array_to_string(list_concat(fields[1:1], fields[3:]), chr(9)) AS record
FROM rec WHERE lower(key) = lower('GUEST') AND len(fields) > 0"""
)

EXPORT_ALL_HISTORIES_SQL = (
    LOG_CTES
    + """SELECT key AS user_id,
       array_to_string(list_concat(fields[1:1], fields[3:]), chr(9)) AS record
FROM valid WHERE len(fields) > 0"""
)

NON_COM_SEARCH_COUNT_SQL = (
    LOG_CTES
    + """SELECT 'numberofSearches' AS label, n FROM
  (SELECT count(*)::BIGINT AS n FROM com WHERE NOT is_com) WHERE n > 0"""
)

NON_COM_LINES_SQL = LOG_CTES + "SELECT log_file, line_no, line FROM com WHERE NOT is_com"

NON_COM_COUNT_PER_FILE_SQL = (
    LOG_CTES + "SELECT log_file, count(*)::BIGINT AS n FROM com WHERE NOT is_com GROUP BY log_file"
)

LINE_COUNT_SQL = (
    LOG_CTES
    + """SELECT 'numberofSearches' AS label, n FROM
  (SELECT count(*)::BIGINT AS n FROM lines) WHERE n > 0"""
)

WORD_COUNT_SQL = (
    LOG_CTES
    + """SELECT word, count(*)::BIGINT AS n FROM
  (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY word"""
)

TOP_WORDS_SQL = (
    LOG_CTES
    + """SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM
  (SELECT word, count(*)::BIGINT AS n FROM
     (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY word)
ORDER BY n DESC, word LIMIT 100"""
)

DISTINCT_USERS_SQL = (
    LOG_CTES + "SELECT DISTINCT key AS user_id, 0::BIGINT AS n FROM valid ORDER BY user_id"
)

SEARCHES_PER_USER_SQL = (
    LOG_CTES + "SELECT key AS user_id, count(*)::BIGINT AS n FROM valid GROUP BY key"
)

USER_ACTIVITY_SQL = (
    LOG_CTES
    + """SELECT key AS user_id, count(*)::BIGINT AS searches,
       count(*) FILTER (WHERE len(fields) = 4)::BIGINT AS clicks
FROM valid GROUP BY key"""
)

TOP_USERS_SQL = (
    LOG_CTES
    + """SELECT (row_number() OVER (ORDER BY n DESC, user_id))::INTEGER AS rank, user_id, n FROM
  (SELECT key AS user_id, count(*)::BIGINT AS n FROM valid GROUP BY key)
ORDER BY n DESC, user_id LIMIT 10"""
)

SUMMARY_PER_FILE_SQL = (
    LOG_CTES
    + """SELECT log_file,
       count(*) FILTER (WHERE regexp_full_match(key, '[0-9]+') AND len(fields) = 4)::BIGINT
         AS total_clicks,
       count(*) FILTER (WHERE regexp_full_match(key, '[0-9]+'))::BIGINT AS total_searches,
       count(DISTINCT CASE WHEN regexp_full_match(key, '[0-9]+') THEN key END)::BIGINT
         AS unique_users
FROM rec GROUP BY log_file"""
)

SUMMARY_PER_DAY_SQL = (
    LOG_CTES
    + """SELECT CASE WHEN regexp_full_match(fields[2],
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN substr(fields[2], 1, 10) END AS day,
       count(*) FILTER (WHERE len(fields) = 4)::BIGINT AS total_clicks,
       count(*)::BIGINT AS total_searches, count(DISTINCT key)::BIGINT AS unique_users
FROM valid GROUP BY day"""
)

FIELD_COUNT_PROFILE_SQL = (
    LOG_CTES
    + """SELECT len(fields)::INTEGER AS n_fields, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(key, '[0-9]+'))::BIGINT AS n_valid
FROM rec GROUP BY n_fields"""
)

LOG_FILE_LINE_COUNTS_SQL = r"""
WITH cleaned AS (
  SELECT log_file,
         CASE WHEN suffix(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END AS line
  FROM (SELECT log_file,
               CASE WHEN line_no = 1 AND prefix(line, chr(65279)) THEN substr(line, 2)
                    ELSE line END AS l1
        FROM query_log)
),
counts AS (
  SELECT log_file, count(*) AS n_lines,
         count(*) FILTER (WHERE regexp_full_match(
           CASE WHEN strpos(line, chr(9)) = 0 THEN line
                ELSE substr(line, 1, strpos(line, chr(9)) - 1) END, '[0-9]+')) AS n_valid
  FROM cleaned GROUP BY log_file
)
SELECT f.log_file, f.arrived_at,
       NOT (prefix(f.log_file, '_') OR prefix(f.log_file, '.')) AS visible,
       coalesce(c.n_lines, 0)::BIGINT AS n_lines,
       CASE WHEN prefix(f.log_file, '_') OR prefix(f.log_file, '.') THEN 0
            ELSE coalesce(c.n_valid, 0) END::BIGINT AS n_valid
FROM log_files f LEFT JOIN counts c USING (log_file)
"""

QUERY_CLICK_COUNTS_SQL = (
    LOG_CTES
    + """SELECT query, count(*)::BIGINT AS searches,
       count(*) FILTER (WHERE is_click)::BIGINT AS clicks
FROM records WHERE query IS NOT NULL GROUP BY query"""
)

USERS_PER_QUERY_SQL = (
    LOG_CTES
    + """SELECT query, count(DISTINCT user_id)::BIGINT AS n_users, count(*)::BIGINT AS n
FROM records WHERE query IS NOT NULL GROUP BY query"""
)

CLICKS_PER_URL_SQL = (
    LOG_CTES
    + """SELECT click_url AS url, count(*)::BIGINT AS n, count(DISTINCT user_id)::BIGINT AS n_users
FROM records WHERE is_click GROUP BY click_url"""
)

CLICKS_PER_RANK_SQL = (
    LOG_CTES
    + """SELECT item_rank AS rank, count(*)::BIGINT AS n
FROM records WHERE is_click GROUP BY item_rank"""
)

TOP_QUERIES_SQL = (
    LOG_CTES
    + """SELECT (row_number() OVER (ORDER BY n DESC, query))::INTEGER AS rank, query, n FROM
  (SELECT query, count(*)::BIGINT AS n FROM records WHERE query IS NOT NULL GROUP BY query)
ORDER BY n DESC, query LIMIT 20"""
)

QUERY_TERM_COUNT_SQL = (
    LOG_CTES
    + """SELECT term, count(*)::BIGINT AS n FROM
  (SELECT unnest(regexp_extract_all(query, '[^ \t\n\r\f]+')) AS term
   FROM records WHERE query IS NOT NULL) GROUP BY term"""
)

# Records with a usable query time: the exact shape, a real date from year 1 on
# and a real time of day.
TIMED_CTES = (
    LOG_CTES
    + """, timed AS (
  SELECT log_file, user_id, query, is_click, TRY_CAST(query_time AS TIMESTAMP) AS moment FROM records
  WHERE regexp_full_match(query_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND NOT prefix(query_time, '0000') AND TRY_CAST(query_time AS TIMESTAMP) IS NOT NULL
)"""
)

UNUSUAL_SEARCH_DAYS_SQL = (
    TIMED_CTES
    + """, days AS (
  SELECT unnest(generate_series(min(moment)::DATE, max(moment)::DATE, INTERVAL 1 DAY))::DATE AS day FROM timed
),
counted AS (
  SELECT day, count(moment)::BIGINT AS searches FROM days LEFT JOIN timed ON moment::DATE = day GROUP BY day
),
compared AS (
  SELECT c.day, c.searches, median(o.searches)::DOUBLE AS expected
  FROM counted c LEFT JOIN counted o ON abs(o.day - c.day) IN (7, 14, 21, 28)
  GROUP BY c.day, c.searches
)
SELECT day, searches, expected,
       coalesce(abs(searches - expected) > 5 * (SELECT median(abs(searches - expected)) FROM compared), false) AS unusual
FROM compared"""
)

CLOCKWORK_USERS_SQL = (
    TIMED_CTES
    + """, seconds AS (SELECT DISTINCT user_id, epoch(moment)::BIGINT AS moment FROM timed),
pauses AS (SELECT user_id, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) AS pause FROM seconds),
counts AS (SELECT user_id, pause, count(*) AS n FROM pauses WHERE pause IS NOT NULL GROUP BY user_id, pause),
covered AS (
  SELECT a.user_id, a.pause, sum(b.n) AS covered
  FROM counts a JOIN counts b ON a.user_id = b.user_id AND b.pause BETWEEN a.pause AND a.pause + 2
  GROUP BY a.user_id, a.pause
),
best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY covered DESC, pause) AS place FROM covered)
SELECT user_id, t.total::BIGINT AS n_intervals, pause::BIGINT AS period_seconds,
       covered::DOUBLE / t.total::DOUBLE AS regularity
FROM best JOIN (SELECT user_id, sum(n) AS total FROM counts GROUP BY user_id) t USING (user_id)
WHERE place = 1 AND t.total >= 20"""
)

# A file's lines arrive when the file does.
STREAM_SEARCH_OUTCOMES_SQL = (
    TIMED_CTES
    + """, timely AS (
  SELECT DISTINCT user_id, query, moment, is_click FROM timed JOIN log_files USING (log_file)
  WHERE arrived_at BETWEEN moment AND moment + INTERVAL 30 DAY
)
SELECT s.user_id, s.query, s.moment AS searched_at, min(c.moment) AS clicked_at
FROM (SELECT DISTINCT user_id, query, moment FROM timely) s
LEFT JOIN (SELECT * FROM timely WHERE is_click) c
  ON c.user_id = s.user_id AND c.query = s.query AND c.moment BETWEEN s.moment AND s.moment + INTERVAL 10 MINUTE
GROUP BY s.user_id, s.query, s.moment"""
)

# Requests joined to matching lines through lower-cased keys.
USER_HISTORIES_REQUESTED_SQL = (
    LOG_CTES
    + """SELECT r.request_id, r.user_id,
       array_to_string(list_concat(rec.fields[1:1], rec.fields[3:]), chr(9)) AS record
FROM history_requests r JOIN rec ON lower(rec.key) = lower(r.user_id)
WHERE r.user_id IS NOT NULL AND len(rec.fields) > 0"""
)

HISTORY_REQUEST_SIZES_SQL = (
    LOG_CTES
    + """, per_key AS (SELECT lower(key) AS k, count(*) AS n FROM rec WHERE len(fields) > 0 GROUP BY 1)
SELECT r.request_id, r.user_id, coalesce(p.n, 0)::BIGINT AS n_records
FROM history_requests r LEFT JOIN per_key p ON p.k = lower(r.user_id)"""
)

UNMATCHED_HISTORY_REQUESTS_SQL = (
    LOG_CTES
    + """, per_key AS (SELECT lower(key) AS k, count(*) AS n FROM rec WHERE len(fields) > 0 GROUP BY 1)
SELECT r.request_id, r.user_id,
       CASE WHEN r.user_id IS NULL THEN 'null_id' ELSE 'no_match' END AS reason
FROM history_requests r LEFT JOIN per_key p ON p.k = lower(r.user_id)
WHERE coalesce(p.n, 0) = 0"""
)

READ_CORPUS_LINES_SQL = CORPUS_CTES + "SELECT doc_id, line_no, line FROM clines"

CORPUS_TOKENS_SQL = (
    CORPUS_CTES
    + """SELECT doc_id, line_no, generate_subscripts(toks, 1)::INTEGER AS position,
       unnest(toks) AS word
FROM (SELECT doc_id, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM clines)"""
)

CORPUS_WORD_COUNT_SQL = CORPUS_CTES + "SELECT word, count(*)::BIGINT AS n FROM ctokens GROUP BY word"

WORD_COUNT_PER_SOURCE_SQL = (
    CORPUS_CTES + "SELECT source, word, count(*)::BIGINT AS n FROM ctokens GROUP BY source, word"
)

DOC_WORD_COUNTS_SQL = (
    CORPUS_CTES + "SELECT doc_id, word, count(*)::BIGINT AS n FROM ctokens GROUP BY doc_id, word"
)

WORD_DOC_FREQUENCY_SQL = (
    CORPUS_CTES
    + """SELECT word, count(DISTINCT doc_id)::BIGINT AS df, count(*)::BIGINT AS n
FROM ctokens GROUP BY word"""
)

# With default parameters (case kept, no skip list) the filtered count, the
# cleaned lines and the token total reduce to the plain corpus forms.
TOTAL_WORDS_SQL = CORPUS_CTES + "SELECT count(word)::BIGINT AS total_words FROM ctokens"

EFFECTIVE_SKIP_PATTERNS_SQL = """
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY first_seq))::INTEGER AS position,
       pattern
FROM (SELECT list_name, pattern, min(seq) AS first_seq
      FROM (SELECT DISTINCT list_name, seq, pattern FROM skip_lists) GROUP BY list_name, pattern)
"""

ORACLE_SQL = {
    "read_log_lines": READ_LOG_LINES_SQL,
    "split_key_value": SPLIT_KEY_VALUE_SQL,
    "split_log_fields": SPLIT_LOG_FIELDS_SQL,
    "parse_log_records": PARSE_LOG_RECORDS_SQL,
    "quarantine_invalid_lines": QUARANTINE_INVALID_LINES_SQL,
    "search_summary": SEARCH_SUMMARY_SQL,
    "summary_report": SUMMARY_REPORT_SQL,
    "search_history": SEARCH_HISTORY_SQL,
    "export_all_histories": EXPORT_ALL_HISTORIES_SQL,
    "non_com_search_count": NON_COM_SEARCH_COUNT_SQL,
    "non_com_lines": NON_COM_LINES_SQL,
    "non_com_count_per_file": NON_COM_COUNT_PER_FILE_SQL,
    "line_count": LINE_COUNT_SQL,
    "word_count": WORD_COUNT_SQL,
    "top_words": TOP_WORDS_SQL,
    "distinct_users": DISTINCT_USERS_SQL,
    "searches_per_user": SEARCHES_PER_USER_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "top_users": TOP_USERS_SQL,
    "summary_per_file": SUMMARY_PER_FILE_SQL,
    "summary_per_day": SUMMARY_PER_DAY_SQL,
    "field_count_profile": FIELD_COUNT_PROFILE_SQL,
    "log_file_line_counts": LOG_FILE_LINE_COUNTS_SQL,
    "query_click_counts": QUERY_CLICK_COUNTS_SQL,
    "users_per_query": USERS_PER_QUERY_SQL,
    "clicks_per_url": CLICKS_PER_URL_SQL,
    "clicks_per_rank": CLICKS_PER_RANK_SQL,
    "top_queries": TOP_QUERIES_SQL,
    "query_term_count": QUERY_TERM_COUNT_SQL,
    "unusual_search_days": UNUSUAL_SEARCH_DAYS_SQL,
    "clockwork_users": CLOCKWORK_USERS_SQL,
    "user_histories_requested": USER_HISTORIES_REQUESTED_SQL,
    "history_request_sizes": HISTORY_REQUEST_SIZES_SQL,
    "unmatched_history_requests": UNMATCHED_HISTORY_REQUESTS_SQL,
    "read_corpus_lines": READ_CORPUS_LINES_SQL,
    "clean_corpus_lines": READ_CORPUS_LINES_SQL,
    "corpus_tokens": CORPUS_TOKENS_SQL,
    "corpus_word_count": CORPUS_WORD_COUNT_SQL,
    "word_count_filtered": CORPUS_WORD_COUNT_SQL,
    "merge_count_tables": CORPUS_WORD_COUNT_SQL,
    "word_count_per_source": WORD_COUNT_PER_SOURCE_SQL,
    "doc_word_counts": DOC_WORD_COUNTS_SQL,
    "word_doc_frequency": WORD_DOC_FREQUENCY_SQL,
    "total_words": TOTAL_WORDS_SQL,
    "effective_skip_patterns": EFFECTIVE_SKIP_PATTERNS_SQL,
    # Incremental and streaming jobs end with the same result as the batch job.
    "ingest_log_files": PARSE_LOG_RECORDS_SQL,
    "search_summary_incremental": SEARCH_SUMMARY_SQL,
    "word_count_incremental": WORD_COUNT_SQL,
    "searches_per_user_incremental": SEARCHES_PER_USER_SQL,
    "history_incremental_export": EXPORT_ALL_HISTORIES_SQL,
    "stream_search_summary": SEARCH_SUMMARY_SQL,
    "stream_word_count": WORD_COUNT_SQL,
    "stream_user_history": SEARCH_HISTORY_SQL,
    "stream_searches_per_user": SEARCHES_PER_USER_SQL,
    "stream_quarantine_invalid_lines": QUARANTINE_INVALID_LINES_SQL,
    "stream_non_com_search_count": NON_COM_SEARCH_COUNT_SQL,
    "stream_corpus_word_count": CORPUS_WORD_COUNT_SQL,
}
