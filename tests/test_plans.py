"""Physical plans: built-in expressions only, pushdown, pruning and shuffles."""

from __future__ import annotations

import pytest

from logsift.operators import logs, summary, words
from logsift.plans import catalog
from logsift.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(spark, test_data_root):
    # Plan text shortens long metadata such as pushed filters; show it whole.
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return f"{test_data_root}/sf0.01"


@pytest.mark.parametrize(
    "name",
    ["search_history", "search_summary", "word_count", "word_count_filtered", "parse_log_records",
     "user_histories_requested", "approx_word_count", "approx_top_words", "validate_skip_patterns"],
)
def test_no_python_functions(spark, data_dir, name):
    text = plan_text(getattr(catalog, name)(spark, data_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_single_user_history_has_no_key_shuffle(spark, data_dir):
    text = plan_text(catalog.search_history(spark, data_dir))
    assert "Exchange" not in text
    pushed = text.split("PushedFilters: ")[1].split("ReadSchema")[0]
    assert "Not(StringStartsWith(log_file,.))" in pushed


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(summary.search_summary(logs.log_lines(tables.read_query_log(spark, data_dir))))
    assert "ReadSchema: struct<log_file:string,line_no:bigint,line:string>" in text
    assert "arrived_at" not in text.split("ReadSchema")[1].split(">")[0]


def test_summary_aggregates_before_the_shuffle(spark, data_dir):
    lines = logs.log_lines(tables.read_query_log(spark, data_dir))
    text = plan_text(summary.search_summary(lines))
    assert "partial_count" in text
    assert text.count("Exchange") == 2


def test_word_count_is_one_shuffle(spark, data_dir):
    lines = logs.log_lines(tables.read_query_log(spark, data_dir))
    text = plan_text(words.word_count(lines))
    assert text.count("Exchange hashpartitioning") == 1 and "partial_count" in text


def test_document_frequency_is_one_shuffle(spark, data_dir):
    assert plan_text(catalog.word_doc_frequency(spark, data_dir)).count("Exchange") == 1


def test_summary_reads_the_log_once(spark, data_dir):
    text = plan_text(catalog.search_summary(spark, data_dir))
    assert text.count("Scan parquet") == 1


def test_file_job_summary_is_one_pass(spark):
    lines = spark.createDataFrame([("1\ta\tt",), ("2\tb",)], "line STRING")
    per_user = summary.user_activity(lines)
    text = plan_text(per_user)
    assert text.count("Exchange") == 1


def test_a_line_is_cut_once_for_all_its_uses(spark, data_dir):
    text = plan_text(logs.log_records(logs.log_lines(tables.read_query_log(spark, data_dir))).where("query_time > ''"))
    assert text.count("EndsWith(line") == 1


def test_a_com_line_is_matched_once(spark, data_dir):
    text = plan_text(catalog.non_com_search_count(spark, data_dir))
    assert text.split("FileScan")[0].count("RLIKE") == 1


def test_a_record_is_made_once_for_all_its_requests(spark, data_dir):
    plan = plan_text(catalog.user_histories_requested(spark, data_dir))
    made, generated = plan.index("AS record#"), plan.index("record, record#")
    assert plan.index("Join") < generated < made
