"""Erasure finds every row that names a customer, and leaves all others alone. The records are made up for the test."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from docstream.functions.batching import STREAM_ORIGIN as AT
from docstream.plans import erasure
from docstream.session import new_work_dir
from docstream.sources.tables import read_table, table_path
from docstream.sources.versions import latest_path

STREAM = "seq long, partition_key string, arrival_ts timestamp, data string"


@pytest.fixture
def tables(spark):
    folder = new_work_dir(spark, "tables")
    orders = [
        (1, "7", AT, '{"customer_id": 7, "order_id": 1}'),
        (1, "7", AT, '{"customer_id": 7, "order_id": 1}'),
        (2, "7", AT, "{broken"),
        (3, "8", AT, '{"customer_id": "7"}'),
        (4, "8", AT, '{"customer_id": 8, "order_id": 2}'),
        (5, "None", AT, '{"customer_id": null}'),
    ]
    spark.createDataFrame(orders, STREAM).write.parquet(table_path(folder, "order_stream"))
    spark.createDataFrame([(1, "9", AT, '{"customer_id": 9, "email_id": null}')], STREAM).write.parquet(table_path(folder, "customer_stream"))
    archive = "customer_id long, order_id long, price double, product_name string, quantity long, batch_id long"
    rows = [(7, 1, 1.0, "tea", 1, 0), (7, 1, 1.0, "tea", 1, 0), (None, 1, 1.0, "tea", 1, 0)]
    spark.createDataFrame(rows, archive).write.parquet(table_path(folder, "order_archive"))
    profile = "_id long, country_id long, customer_name string, email_id string, batch_id long, seq long"
    spark.createDataFrame([(8, 1, "A", "a@example.com", 0, 1)], profile).write.parquet(table_path(folder, "customer_archive"))
    return folder


def test_all_rows_of_a_customer_go_and_a_second_run_finds_none(spark, tables):
    root, requests = new_work_dir(spark, "erased"), spark.createDataFrame([(7,), (7,), (5,), (None,)], "_id long")
    receipt = erasure.erase_customers(spark, tables, requests, root)
    assert {tuple(row) for row in receipt.collect()} == {(7, 4, 0, 2, 0), (5, 0, 0, 0, 0)}
    written = latest_path(spark, root)
    assert {row["seq"] for row in read_table(spark, written, "order_stream").collect()} == {4, 5}
    assert read_table(spark, written, "order_archive").count() == 1
    assert {row["_id"] for row in read_table(spark, written, erasure.DOCUMENTS).collect()} == {8, 9}
    again = erasure.erase_customers(spark, written, requests, root)
    assert {tuple(row) for row in again.collect()} == {(7, 0, 0, 0, 0), (5, 0, 0, 0, 0)}


def test_requests_are_worked_out_once(spark, tables):
    asked = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(key):
        asked.add(1)
        return key

    requests = spark.createDataFrame([(7,)], "_id long").select(counted.asNondeterministic()("_id").alias("_id"))
    assert erasure.erase_customers(spark, tables, requests, new_work_dir(spark, "erased")).count() == 1
    assert asked.value == 1


def test_nothing_is_published_while_a_customer_is_left(spark, tables, monkeypatch):
    root = new_work_dir(spark, "erased")
    monkeypatch.setattr(erasure, "without_customers", lambda rows, requests: rows)
    with pytest.raises(RuntimeError, match="still names"):
        erasure.erase_customers(spark, tables, spark.createDataFrame([(7,)], "_id long"), root)
    with pytest.raises(AnalysisException):
        latest_path(spark, root)
