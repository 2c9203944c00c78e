"""Ledger-based jobs: every file processed once, also across stops and late files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from helpers import log_table, rows
from logsift.incremental import jobs
from logsift.incremental.counts import CountTable, _parts
from logsift.incremental.ledger import FileLedger, write_batch
from logsift.operators import logs, summary, words
from logsift.sources.tables import read_log_files, read_query_log

# Made-up deliveries: three visible files, a hidden partial copy, an empty file.
FILES = {
    "q-1.tsv": ["AnonID\tQuery\tQueryTime\tItemRank\tClickURL", "1\ta b\tt\t1\thttp://x.com", "1\ta\tt"],
    "_q-1.tsv.tmp": ["1\thidden\tt"],
    "q-2.tsv": ["2\tc\tt\t\t", "007\td d\tt\t2\thttp://y.org", "Guest\te\tt", ""],
    "q-3.tsv": ["2\tc\tt\t3\thttp://z.net\r", "7\t\t\t"],
}
LATE = {"q-4.tsv": ["9\tlate\tt", "1\ta\tt"]}


def tables(spark, files, extra_empty=("q-empty.tsv",)):
    query_log = log_table(spark, files)
    start = dt.datetime(2026, 3, 1)
    names = list(files) + list(extra_empty)
    listing = [(name, start + dt.timedelta(hours=i), None) for i, name in enumerate(names)]
    log_files = spark.createDataFrame(listing, "log_file STRING, arrived_at TIMESTAMP_NTZ, collector STRING")
    return query_log, log_files


def test_ingest_equals_batch_records(spark, scratch):
    query_log, log_files = tables(spark, FILES)
    got = jobs.ingest_log_files(spark, query_log, log_files, scratch, max_files=1)
    lines = logs.log_lines(query_log)
    assert rows(got) == rows(logs.log_records(lines))
    assert rows(jobs.committed_quarantine(spark, scratch)) == rows(logs.invalid_lines(lines))


def test_stopped_batch_is_redone_once(spark, scratch):
    query_log, log_files = tables(spark, FILES)
    ledger = FileLedger(spark, scratch)

    def stops_midway(lines, batch_id):
        write_batch(logs.log_records(logs.log_lines(lines)), f"{scratch}/{jobs.RECORDS}", batch_id)
        raise RuntimeError("stopped")

    assert ledger.run_once(query_log, log_files, lambda lines, k: None, max_files=2) == 2
    with pytest.raises(RuntimeError):
        ledger.run_once(query_log, log_files, stops_midway, max_files=2)
    got = jobs.ingest_log_files(spark, query_log, log_files, scratch, max_files=2)
    # The first batch wrote nothing, so only the files after it are present.
    first = {"q-1.tsv", "_q-1.tsv.tmp"}
    expect = logs.log_records(logs.log_lines(query_log)).where(~logs.F.col("log_file").isin(*first))
    assert rows(got) == rows(expect)


@pytest.mark.parametrize("name", ["summary", "per_user", "words", "histories"])
def test_counts_survive_a_stop_and_late_files(spark, scratch, name):
    query_log, log_files = tables(spark, FILES)
    job, batch = {
        "summary": (jobs.search_summary_incremental, summary.search_summary),
        "per_user": (jobs.searches_per_user_incremental, summary.searches_per_user),
        "words": (jobs.word_count_incremental, words.word_count),
        "histories": (jobs.history_incremental_export, logs.all_histories),
    }[name]
    ledger = FileLedger(spark, scratch)

    def stops(lines, batch_id):
        raise RuntimeError("stopped before writing")

    with pytest.raises(RuntimeError):
        ledger.run_once(query_log, log_files, stops, max_files=2)
    job(spark, query_log, log_files, scratch, 2)
    all_files = {**FILES, **LATE}
    query_log2, log_files2 = tables(spark, all_files)
    got = job(spark, query_log2, log_files2, scratch, 2)
    assert rows(got) == rows(batch(logs.log_lines(query_log2)))


def test_summary_outputs_hold_one_copy_after_each_run(spark, scratch):
    for files in (FILES, {**FILES, **LATE}):
        query_log, log_files = tables(spark, files)
        jobs.search_summary_incremental(spark, query_log, log_files, scratch, 2)
    text = "\n".join(r.value for r in jobs.latest_summary_output(spark, scratch, jobs.REPORT).collect())
    assert text.startswith("Total Clicks 3 \n \nTotal Searches  8 \n \nUnique Users   5")
    users = jobs.latest_summary_output(spark, scratch, jobs.USERS_OUTPUT)
    assert sorted(r.value for r in users.collect()) == ["007\t0", "1\t0", "2\t0", "7\t0", "9\t0"]


@pytest.mark.parametrize("buckets", [16, 64])
def test_stored_history_reads_one_user(spark, scratch, buckets):
    query_log, log_files = tables(spark, FILES)
    jobs.history_incremental_export(spark, query_log, log_files, scratch, 2, buckets)
    got = rows(jobs.read_stored_history(spark, scratch, "2"))
    assert got == rows(logs.user_history(logs.log_lines(query_log), "2"))


def test_a_batch_reads_only_its_files(spark, scratch):
    query_log, log_files = tables(spark, FILES)
    query_log.write.parquet(f"{scratch}/log")
    plans = []
    look = lambda lines, k: plans.append(lines._jdf.queryExecution().executedPlan().toString())
    FileLedger(spark, f"{scratch}/state").run_once(spark.read.parquet(f"{scratch}/log"), log_files, look, 1)
    assert "PushedFilters" in plans[0] and "q-1.tsv" in plans[0].split("PushedFilters")[1]


def test_counts_add_up_over_many_batches_in_few_parts(spark, scratch):
    table = CountTable(f"{scratch}/counts", "word", ("n",))
    for k in range(7):
        delta = spark.createDataFrame([("a", 1), (f"w{k}", k)] if k != 4 else [], "word STRING, n BIGINT")
        for _ in range(2 if k == 3 else 1):  # a repeated batch counts once
            table.add(delta, k)
    expect = {"a": 6} | {f"w{k}": k for k in range(7) if k != 4}
    assert {r.word: r.n for r in table.current(spark).collect()} == expect
    assert len(_parts(7)) == 3 and _parts(8) == [7]


def test_unreadable_state_stops_the_job(spark, scratch):
    table = CountTable(f"{scratch}/counts", "word", ("n",))
    table.add(spark.createDataFrame([("a", 1)], "word STRING, n BIGINT"), 0)
    for part in Path(f"{scratch}/counts/batch_id=0").glob("*.parquet"):
        part.write_bytes(b"deliberately broken for the test")
        part.with_name(f".{part.name}.crc").unlink()
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        table.add(spark.createDataFrame([("a", 1)], "word STRING, n BIGINT"), 1)


def test_nothing_to_do_is_a_no_op(spark, scratch):
    query_log, log_files = tables(spark, FILES)
    ledger = FileLedger(spark, scratch)
    ledger.run_all(query_log, log_files, lambda lines, k: None, max_files=10)
    assert ledger.run_once(query_log, log_files, lambda lines, k: None, max_files=10) == 0


def test_a_batch_reads_only_its_range_of_arrivals(spark, scratch, test_data_root):
    query_log = read_query_log(spark, f"{test_data_root}/sf0.1")
    log_files = read_log_files(spark, f"{test_data_root}/sf0.1")
    plans, counts = [], []

    def process(lines, batch_id):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        counts.append(lines.count())

    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    taken = FileLedger(spark, scratch).run_once(query_log, log_files, process, max_files=15)
    times = [r.arrived_at for r in log_files.orderBy("arrived_at", "log_file").limit(taken).collect()]
    assert taken == 15 and f"LessThanOrEqual(arrived_at,{max(times).isoformat()}" in plans[0].split("PushedFilters")[1]
    files = [r.log_file for r in log_files.orderBy("arrived_at", "log_file").limit(taken).collect()]
    visible = [f for f in files if not f.startswith(("_", "."))]
    assert counts == [query_log.where(query_log.log_file.isin(visible)).count()]
