"""Reading log directories and writing text outputs, end to end."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from helpers import log_table, rows
from logsift.__main__ import main
from logsift.operators import logs, words
from logsift.plans import jobs
from logsift.sinks import histories
from logsift.sources.text_files import read_lines, read_patterns_file


def write_bytes(path: str, data: bytes) -> None:
    with open(path, "wb") as handle:
        handle.write(data)


def test_reader_handles_line_ends_bom_gzip_and_hidden_files(spark, scratch):
    write_bytes(f"{scratch}/a.tsv", "\ufeff1\tx\r\n2\ty\r\n\n3\tz\r4\tw".encode())
    write_bytes(f"{scratch}/b.tsv.gz", gzip.compress(b"5\tv\n"))
    write_bytes(f"{scratch}/_partial.tsv", b"6\thidden\n")
    write_bytes(f"{scratch}/.a.tsv.crc", b"7\thidden\n")
    got = sorted(r.line for r in read_lines(spark, scratch).collect())
    assert got == ["", "1\tx", "2\ty", "3\tz", "4\tw", "5\tv"]


def test_reader_keeps_a_byte_order_mark_after_the_first_line(spark, scratch):
    write_bytes(f"{scratch}/marks.tsv", "\ufeff5\tx\n\ufeff6\ty\n".encode())
    assert [r.line for r in read_lines(spark, scratch).collect()] == ["5\tx", "\ufeff6\ty"]


def test_reader_replaces_invalid_utf8(spark, scratch):
    write_bytes(f"{scratch}/bad.tsv", b"4\xff\n")
    assert [r.line for r in read_lines(spark, scratch).collect()] == ["4\ufffd"]


# Made-up log deliveries for the end-to-end jobs.
LOG = ["AnonID\tQuery\tQueryTime", "42\tred\tt\t1\thttp://a.com", "42\tred\tt", "Guest\tmaps\tt", "7\tx\tt\t\t"]


def make_log_dir(scratch: str) -> str:
    folder = f"{scratch}/log"
    os.makedirs(folder)
    write_bytes(f"{folder}/part-1.tsv", ("\n".join(LOG) + "\n").encode())
    write_bytes(f"{folder}/_tmp.tsv", b"42\thidden\tt\n")
    return folder


def read_text_dir(spark, path):
    return sorted(r.line for r in read_lines(spark, path).collect())


def test_history_job(spark, scratch):
    folder = make_log_dir(scratch)
    jobs.search_history_job(spark, folder, f"{scratch}/h", "42")
    assert read_text_dir(spark, f"{scratch}/h") == ["42\tred", "42\tred\t1\thttp://a.com"]
    with pytest.raises(ValueError):
        jobs.search_history_job(spark, folder, f"{scratch}/h2", None)
    with pytest.raises(Exception):
        jobs.search_history_job(spark, folder, f"{scratch}/h", "42")


def test_summary_job_writes_users_and_report(spark, scratch):
    folder = make_log_dir(scratch)
    totals = jobs.search_summary_job(spark, folder, f"{scratch}/s", shards=2)
    assert (totals.total_clicks, totals.total_searches, totals.unique_users) == (1, 3, 2)
    assert read_text_dir(spark, f"{scratch}/s/users") == ["42\t0", "7\t0"]
    report = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/s/report/part-*"))
    assert report == "Total Clicks 1 \n \nTotal Searches  3 \n \nUnique Users   2 \n \n\n"
    with pytest.raises(ValueError):
        jobs.search_summary_job(spark, folder, f"{scratch}/s2", shards=0)
    with pytest.raises(FileExistsError):
        jobs.search_summary_job(spark, folder, f"{scratch}/s", shards=2)
    empty = f"{scratch}/empty"
    os.makedirs(empty)
    zero = jobs.search_summary_job(spark, empty, f"{scratch}/s3", shards=1)
    assert (zero.total_clicks, zero.total_searches, zero.unique_users) == (0, 0, 0)


def test_count_jobs(spark, scratch):
    folder = make_log_dir(scratch)
    jobs.line_count_job(spark, folder, f"{scratch}/lc")
    jobs.non_com_search_count_job(spark, folder, f"{scratch}/nc")
    assert read_text_dir(spark, f"{scratch}/lc") == ["numberofSearches\t5"]
    assert read_text_dir(spark, f"{scratch}/nc") == ["numberofSearches\t4"]


def test_word_count_jobs_and_command_line(spark, scratch):
    folder = make_log_dir(scratch)
    write_bytes(f"{scratch}/skip.txt", b"red\n[.:]\n")
    assert main(["word-count", folder, f"{scratch}/wc", "2"]) == 0
    assert main(["word-count-filtered", "--lower", folder, f"{scratch}/wf", "-skip", f"{scratch}/skip.txt"]) == 0
    assert main(["word-count-filtered", folder]) == 2
    assert main(["word-count", folder, f"{scratch}/no-shards"]) == 2
    assert main(["search-summary", folder, f"{scratch}/no-shards"]) == 2
    plain = dict(line.split("\t") for line in read_text_dir(spark, f"{scratch}/wc"))
    assert plain["red"] == "2" and plain["AnonID"] == "1"
    filtered = dict(line.split("\t") for line in read_text_dir(spark, f"{scratch}/wf"))
    assert "red" not in filtered and filtered["anonid"] == "1" and filtered["http//acom"] == "1"
    assert read_patterns_file(spark, f"{scratch}/skip.txt") == ["red", "[.:]"]


def test_filtered_job_refuses_bad_patterns_before_writing(spark, scratch):
    folder = make_log_dir(scratch)
    with pytest.raises(words.InvalidSkipList):
        jobs.word_count_filtered_job(spark, folder, f"{scratch}/wf", ["ok", "[unclosed"])
    assert not os.path.exists(f"{scratch}/wf")
    n = jobs.word_count_filtered_job(spark, folder, f"{scratch}/wf2", ["t"], case_sensitive=True)
    counted = read_text_dir(spark, f"{scratch}/wf2")
    assert n == sum(int(line.split("\t")[1]) for line in counted)


def test_history_export_reads_back_one_user(spark, scratch):
    table = log_table(spark, {"f.tsv": ["007\ta\tt", "7\tb\tt\t1\tu", "007\tc\tt", "x\td\tt"]})
    located = logs.all_histories_located(logs.log_lines(table))
    out = f"{scratch}/export"
    histories.write_user_histories(located, out)
    folders = [d for d in os.listdir(f"{out}/buckets=64") if d.startswith("user_bucket=")]
    assert 1 <= len(folders) <= 2
    got = rows(histories.read_user_history(spark, out, "007"))
    assert got == rows(logs.user_history(logs.log_lines(table), "007"))
    assert rows(histories.read_histories(spark, out)) == rows(logs.all_histories(logs.log_lines(table)))
    plan = histories.read_user_history(spark, out, "007")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(user_bucket" in plan and "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,007)]" in plan


def test_ingest_and_export_from_the_command_line(spark, scratch, test_data_root):
    data_dir = f"{test_data_root}/sf0.001"
    assert main(["ingest", data_dir, f"{scratch}/state", "20"]) == 0
    assert main(["ingest", data_dir, f"{scratch}/state"]) == 0
    assert main(["export-histories", data_dir, f"{scratch}/export"]) == 0
    from logsift.incremental import jobs as incremental
    from logsift.plans import catalog

    stored = incremental.ingest_log_files(
        spark, catalog.tables.read_query_log(spark, data_dir),
        catalog.tables.read_log_files(spark, data_dir), f"{scratch}/state",
    )
    assert rows(stored) == rows(catalog.parse_log_records(spark, data_dir))
    exported = histories.read_histories(spark, f"{scratch}/export")
    assert rows(exported) == rows(catalog.export_all_histories(spark, data_dir))
