"""Sources and projections the shared tables do not exercise: a generic stream, nested payload
schemas, and mapping errors. The payloads here are made up for the test."""

import datetime as dt

import pytest
from docstream.session import new_work_dir
from docstream.sources.schema import infer_fields


def test_inferred_schema_merges_like_the_json_reader(spark):
    payloads = spark.createDataFrame(
        [
            ('{"i": 1, "f": 1, "s": 5, "n": null, "o": {"x": 1}, "b": true}',),
            ('{"i": 2, "f": 2.5, "s": "five", "n": null, "o": {"x": 2.5, "y": "z"}, "b": false}',),
            ('{"i": 3,\n "extra": [1, 2]}',),
        ],
        "data string",
    )
    types = {field: kind for field, kind, _, _ in infer_fields(payloads)}
    assert types == {
        "b": "boolean",
        "extra": "array<bigint>",
        "f": "double",
        "i": "bigint",
        "n": "string",
        "o": "struct<x:double,y:string>",
        "s": "string",
    }


def test_inferred_names_are_case_sensitive_and_large_integers_whole(spark):
    payloads = spark.createDataFrame([('{"A": 12345678901234567890, "a": "x", "e": {}, "l": [[{"B": 1, "b": null}]]}',), ('{"A": 1, "e": null}',), ("[]",)], "data string")
    assert infer_fields(payloads) == [
        ("A", "bigint", 2, 2), ("a", "string", 1, 1), ("e", "struct<>", 2, 1), ("l", "array<array<struct<B:bigint,b:string>>>", 1, 1),
    ]
    assert infer_fields(payloads.limit(0)) == []


def test_versioned_tables_read_the_newest_complete_version(spark):
    from docstream.sources.versions import read_latest, write_version

    root = new_work_dir(spark, "versions")
    first = write_version(spark.createDataFrame([(1,), (2,)], "a long"), root)
    assert sorted(r["a"] for r in read_latest(spark, root).collect()) == [1, 2]
    write_version(spark.createDataFrame([(3,)], "a long"), root)
    assert [r["a"] for r in read_latest(spark, root).collect()] == [3]
    with pytest.raises(Exception):
        spark.createDataFrame([(9,)], "a long").write.mode("errorifexists").parquet(first)
