"""Payload validity and typed field decoding on hand-made edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from docstream.functions import payload as P
from docstream.functions.batching import batch_number, with_time_parts
from docstream.operators import decode as D


def _decode(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, data string")
    obj = P.parse_payload(F.col("data"))
    return {r["i"]: r for r in df.select("i", obj.isNotNull().alias("valid"), obj.alias("obj")).collect()}


def test_only_single_objects_are_valid(spark):
    texts = [
        '{"a": 1}',
        '  {"a": 1}\n',
        "",
        "   ",
        "{bad",
        "null",
        "[]",
        '[{"a": 1}]',
        "7",
        '"text"',
        '{"a": 1} trailing',
        '{"a": 1}{"b": 2}',
        '{"a": 1,, }',
        '{"customer_id": 12 "quantity": 3}',
    ]
    got = _decode(spark, texts)
    assert [got[i]["valid"] for i in range(len(texts))] == [True, True] + [False] * 12


def test_typed_fields(spark):
    payload = (
        '{"int": 7, "int_text": "-42", "plus": "+5", "frac_text": "7.5", "fraction": 7.0, "bool": true,'
        ' "na": "n/a", "null": null, "price_text": "12.50", "price_int": 12, "big": 3000000000,'
        ' "name": "  Café MIXED ", "escaped": "caf\\u00e9"}'
    )
    df = spark.createDataFrame([(payload,)], "data string").select(P.parse_payload(F.col("data")).alias("o"))
    o = F.col("o")
    row = df.select(
        P.integer_field(o, "int").alias("int"),
        P.integer_field(o, "int_text").alias("int_text"),
        P.integer_field(o, "plus").alias("plus"),
        P.integer_field(o, "frac_text").alias("frac_text"),
        P.integer_field(o, "fraction").alias("fraction"),
        P.integer_field(o, "bool").alias("bool"),
        P.integer_field(o, "na").alias("na"),
        P.integer_field(o, "missing").alias("missing"),
        P.integer_field(o, "big").alias("big"),
        P.number_field(o, "price_text").alias("price_text"),
        P.number_field(o, "price_int").alias("price_int"),
        P.number_field(o, "na").alias("price_na"),
        P.text_field(o, "name").alias("name"),
        P.text_field(o, "escaped").alias("escaped"),
        P.text_field(o, "null").alias("null_text"),
        P.has_field(o, "null").alias("has_null"),
        P.has_field(o, "missing").alias("has_missing"),
        P.supplied_fields(o, ["null", "name", "missing"]).alias("supplied"),
    ).first()
    assert row["int"] == 7 and row["int_text"] == -42 and row["plus"] == 5
    assert row["frac_text"] is None and row["fraction"] is None and row["bool"] is None
    assert row["na"] is None and row["missing"] is None and row["big"] == 3_000_000_000
    assert row["price_text"] == 12.5 and row["price_int"] == 12.0 and row["price_na"] is None
    assert row["name"] == "  Café MIXED " and row["escaped"] == "café" and row["null_text"] is None
    assert row["has_null"] is True and row["has_missing"] is False
    assert row["supplied"] == ["name", "null"]


def test_json_kinds(spark):
    payload = '{"i": 1, "f": 1.5, "w": 7.0, "e": 1e3, "s": "x", "b": false, "n": null, "o": {"x": 1}, "a": [1]}'
    df = spark.createDataFrame([(payload,)], "data string").select(P.parse_payload(F.col("data")).alias("o"))
    kinds = df.select(*[P.json_kind(P.field(F.col("o"), k)).alias(k) for k in "ifweEsbnoa"]).first()
    assert [kinds[k] for k in "ifwesbnoa"] == [
        "integer", "fraction", "fraction", "fraction", "string", "boolean", "null", "object", "array"
    ]
    assert kinds["E"] is None


def test_redelivered_copies_count_once(spark):
    ts = dt.datetime(2026, 3, 2, 0, 0, 5, tzinfo=dt.timezone.utc)
    rows = [
        (1, "7", ts, '{"customer_id": 7, "order_id": 1}'),
        (1, "7", ts, '{"customer_id": 7, "order_id": 1}'),
        (2, "None", ts, '{"customer_id": null, "order_id": 2}'),
        (3, "8", ts, "{bad"),
        (3, "8", ts, "{bad"),
    ]
    stream = spark.createDataFrame(rows, "seq long, partition_key string, arrival_ts timestamp, data string")
    assert D.decode_orders(stream).count() == 2
    assert D.rejects(stream).count() == 1


def test_batch_numbers_and_time_parts_ignore_session_zone(spark):
    ts = [
        dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 3, 2, 0, 1, 39, 999999, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 3, 2, 0, 1, 40, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 3, 1, 23, 59, 59, tzinfo=dt.timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in ts], "arrival_ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = with_time_parts(df.select("arrival_ts", batch_number("arrival_ts").alias("b"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["b"] for r in rows] == [0, 0, 1, -1]
    assert [(r["year"], r["month"], r["day"], r["hour"]) for r in rows] == [
        (2026, 3, 2, 0), (2026, 3, 2, 0), (2026, 3, 2, 0), (2026, 3, 1, 23)
    ]
