"""Every exactly defined catalog query against its reference SQL run by DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from logsift.plans import catalog
from logsift.plans.catalog_sql import ORACLE_SQL

TABLES = ["query_log", "log_files", "text_corpus", "skip_lists", "history_requests"]
INCREMENTAL = {
    "ingest_log_files",
    "search_summary_incremental",
    "word_count_incremental",
    "searches_per_user_incremental",
    "history_incremental_export",
}
BATCH = sorted(name for name in ORACLE_SQL if hasattr(catalog, name) and name not in INCREMENTAL)


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def _spark(spark, data_dir: str, name: str) -> Counter:
    df = getattr(catalog, name)(spark, data_dir)
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = f"{test_data_root}/{folder}"
    assert _spark(spark, data_dir, name) == _duck(data_dir, ORACLE_SQL[name])


@pytest.mark.parametrize("name", sorted(INCREMENTAL))
def test_incremental_job_ends_at_reference_result(spark, test_data_root, name):
    data_dir = f"{test_data_root}/sf0.001"
    assert _spark(spark, data_dir, name) == _duck(data_dir, ORACLE_SQL[name])
