"""Physical plans: no Python in the hot path, no cartesian products, filters reach the scan."""

import pytest

from docstream.plans import documents, fixtures, history, records, reports, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Queries that only read; those that write archives or run streams are covered elsewhere.
WRITERS = {"documents_batch_backfill", "document_json_export", "keyed_publish", "bucketed_order_documents"}
READ_ONLY = [
    getattr(mod, name)
    for mod in (documents, records, history, reports, fixtures, sales)
    for name in sorted(dir(mod))
    if f"{name.upper()}_SQL" in dir(mod) and name not in WRITERS
] + [documents.final_documents, reports.approx_distinct_keys_per_day, reports.approx_array_size_quantiles]


@pytest.mark.parametrize("query", READ_ONLY, ids=lambda f: f.__name__)
def test_no_python_or_cartesian_operators(spark, small, query):
    plan = _plan(query(spark, small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, (banned, plan)


def test_archive_scan_pushes_the_batch_filter(spark, small):
    plan = _plan(history.order_archive_scan(spark, small, before=6000))
    assert "PushedFilters: [IsNotNull(batch_id), LessThan(batch_id,6000)]" in plan


def test_decode_reads_only_needed_columns(spark, small):
    plan = _plan(reports.redelivered_records(spark, small))
    assert "ReadSchema: struct<seq:bigint>" in plan


def test_counting_and_extracting_shuffle_only_what_they_return(spark, small):
    assert "SortAggregate" not in _plan(reports.batch_row_counts(spark, small))  # no payload in an aggregate
    plan = _plan(documents.extract_nested_order_ids(spark, small))
    assert "ReadSchema: struct<customer_id:bigint,order_id:bigint>" in plan


@pytest.mark.parametrize("query", [history.affected_history_semi, history.incremental_nest_batch])
def test_one_batch_filters_the_scan_by_arrival_time(spark, small, query):
    scans = [line for line in _plan(query(spark, small)).splitlines() if "order_stream" in line]
    assert scans and all("LessThan(arrival_ts" in line for line in scans)
    assert any("GreaterThanOrEqual(arrival_ts" in line for line in scans)
