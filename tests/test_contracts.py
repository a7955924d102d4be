"""Cases worked out by hand for decoding, archives, versions and upserts."""

from __future__ import annotations

import datetime as dt

import pytest

from docstream.operators.decode import decode_orders, rejects
from docstream.plans.archives import order_archive_replay_dedup
from docstream.session import new_work_dir
from docstream.sources.archive import append_batch, read_archive
from docstream.sources.versions import read_latest, write_version

AT = dt.datetime(2026, 3, 2, 0, 0, 1, 123456)


def test_a_repeated_key_counts_with_its_last_value_and_copies_once(spark):
    rows = [(1, "5", AT, '{"customer_id": 4, "customer_id": 5}'), (2, "5", AT, "[]"), (2, "5", AT, "[]")]
    stream = spark.createDataFrame(rows + rows[:1], "seq long, partition_key string, arrival_ts timestamp, data string")
    assert [r["customer_id"] for r in decode_orders(stream).collect()] == [5]
    assert [r["seq"] for r in rejects(stream).collect()] == [2]


def test_copies_are_removed_without_shuffling_payloads(spark):
    stream = spark.createDataFrame([(1, "5", AT, "{}")], "seq long, partition_key string, arrival_ts timestamp, data string")
    plan = decode_orders(stream).select("customer_id")._jdf.queryExecution().optimizedPlan().toString()
    aggregate = plan[plan.index("Aggregate") :].splitlines()[0]
    assert "data#" not in aggregate and "customer_id" in aggregate


def test_the_archive_keeps_microseconds(spark):
    root = new_work_dir(spark, "micros")
    df = spark.createDataFrame([(1, AT)], "seq long, arrival_ts timestamp")
    append_batch(df, root, 0)
    assert read_archive(spark, root, df.schema).first()["arrival_ts"] == AT


def test_readers_ignore_unfinished_versions_and_see_empty_ones(spark):
    root = new_work_dir(spark, "versions")
    write_version(spark.range(3), root)
    spark.range(9).write.parquet(f"{root}/version=99999999999999999")
    assert read_latest(spark, root).count() == 3
    write_version(spark.range(0), root)
    assert read_latest(spark, root).count() == 0


@pytest.mark.parametrize(("copies", "kept"), [((2, 3), 5), ((2, 4), 3), ((1, 2), 3), ((3, 3), 2)])
def test_only_a_batch_repeated_as_a_whole_is_a_replay(spark, copies, kept):
    folder = new_work_dir(spark, "tables")
    rows = [(1, n, 1.0, "p", 1, 0) for n, times in enumerate(copies) for _ in range(times)]
    schema = "customer_id long, order_id long, price double, product_name string, quantity long, batch_id long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/order_archive.parquet")
    assert order_archive_replay_dedup(spark, folder).count() == kept
