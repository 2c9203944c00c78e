"""Command line for the classic jobs.

    python -m logsift search-history <in> <out> <user id>
    python -m logsift search-summary <in> <out> <shards>
    python -m logsift non-com-count <in> <out>
    python -m logsift line-count <in> <out>
    python -m logsift word-count <in> <out> <shards>
    python -m logsift word-count-filtered [--lower] <in> <out> [-skip <pattern file>]
    python -m logsift ingest <tables> <state> [<files per run>]
    python -m logsift export-histories <tables> <out>

<in> is a directory of log or text files; <tables> a folder of stored Parquet
tables (query_log, log_files, ...); <state> the ingest job's state folder,
reused from run to run.

Run it with spark-submit on a cluster; the session takes its settings from there.
"""

from __future__ import annotations

import sys

from logsift.incremental import jobs as incremental
from logsift.incremental.ledger import MAX_FILES
from logsift.operators import logs
from logsift.plans import jobs
from logsift.sinks import histories
from logsift.sources import tables
from logsift.session import build_session
from logsift.sources.text_files import read_patterns_file

USAGE = __doc__


def main(argv: list[str]) -> int:
    if not argv:
        print(USAGE, file=sys.stderr)
        return 2
    job, args = argv[0], argv[1:]
    lower = "--lower" in args
    args = [a for a in args if a != "--lower"]
    spark = build_session()
    if job == "search-history" and len(args) == 3:
        jobs.search_history_job(spark, args[0], args[1], args[2])
    elif job == "search-summary" and len(args) == 3:
        totals = jobs.search_summary_job(spark, args[0], args[1], int(args[2]))
        print(
            f"Total Clicks {totals.total_clicks}\nTotal Searches {totals.total_searches}\n"
            f"Unique Users {totals.unique_users}"
        )
    elif job == "non-com-count" and len(args) == 2:
        jobs.non_com_search_count_job(spark, args[0], args[1])
    elif job == "line-count" and len(args) == 2:
        jobs.line_count_job(spark, args[0], args[1])
    elif job == "word-count" and len(args) == 3:
        jobs.word_count_job(spark, args[0], args[1], int(args[2]))
    elif job == "word-count-filtered" and len(args) in (2, 4) and (len(args) == 2 or args[2] == "-skip"):
        patterns = read_patterns_file(spark, args[3]) if len(args) == 4 else None
        n = jobs.word_count_filtered_job(spark, args[0], args[1], patterns, case_sensitive=not lower)
        print(f"input words {n}")
    elif job == "ingest" and len(args) in (2, 3):
        files = int(args[2]) if len(args) == 3 else MAX_FILES
        query_log = tables.read_query_log(spark, args[0])
        log_files = tables.read_log_files(spark, args[0])
        records = incremental.ingest_log_files(spark, query_log, log_files, args[1], files)
        print(f"records stored {records.count()}")
    elif job == "export-histories" and len(args) == 2:
        lines = logs.log_lines(tables.read_query_log(spark, args[0]))
        histories.write_user_histories(logs.all_histories_located(lines), args[1])
    else:
        print(USAGE, file=sys.stderr)
        return 2
    return 0


def cli() -> None:
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    cli()
