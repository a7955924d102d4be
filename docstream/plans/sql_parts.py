"""Building blocks of the reference SQL that tests run in DuckDB.

Each query module keeps its reference SQL as a top-level constant beside the
query. The constants share the decoding rules below, written in DuckDB's JSON
functions: a payload is valid when it is one JSON object, rows repeating a
``seq`` count once, integer fields accept integers or integer strings, number
fields numbers or numeric strings, and text is kept as sent.
"""

from __future__ import annotations

from docstream.functions.batching import BATCH_SECONDS, STREAM_ORIGIN

ORIGIN_MICROS = int(STREAM_ORIGIN.timestamp()) * 1_000_000
BATCH_MICROS = BATCH_SECONDS * 1_000_000

INT_TEXT = r"\s*[+-]?[0-9]+\s*"
NUM_TEXT = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def batch_no(ts: str = "arrival_ts") -> str:
    return f"CAST(floor((epoch_us({ts}) - {ORIGIN_MICROS}) / {BATCH_MICROS}.0) AS BIGINT)"


def int_field(name: str, j: str = "j") -> str:
    v = f"({j}->>'$.{name}')"
    return (
        f"(CASE json_type({j}, '$.{name}') "
        f"WHEN 'BIGINT' THEN TRY_CAST({v} AS BIGINT) "
        f"WHEN 'UBIGINT' THEN TRY_CAST({v} AS BIGINT) "
        f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({v}, '{INT_TEXT}') THEN TRY_CAST({v} AS BIGINT) END END)"
    )


def num_field(name: str, j: str = "j") -> str:
    v = f"({j}->>'$.{name}')"
    return (
        f"(CASE WHEN json_type({j}, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE) "
        f"WHEN json_type({j}, '$.{name}') = 'VARCHAR' AND regexp_full_match({v}, '{NUM_TEXT}') THEN TRY_CAST({v} AS DOUBLE) END)"
    )


def text_field(name: str, j: str = "j") -> str:
    return f"(CASE WHEN json_type({j}, '$.{name}') <> 'NULL' THEN {j}->>'$.{name}' END)"


def has_field(name: str, j: str = "j") -> str:
    return f"(json_type({j}, '$.{name}') IS NOT NULL)"


def valid_payload(data: str = "data") -> str:
    return f"(json_valid({data}) AND json_type(CASE WHEN json_valid({data}) THEN {data} END) = 'OBJECT')"


def distinct_records(table: str) -> str:
    """Distinct seq of a landed stream, with the parsed payload ``j`` (NULL for rejects)."""
    return (
        f"SELECT seq, partition_key, arrival_ts, data, {batch_no()} AS batch_no, "
        f"{valid_payload()} AS valid, "
        f"CAST(CASE WHEN {valid_payload()} THEN data END AS JSON) AS j "
        f"FROM (SELECT DISTINCT ON (seq) * FROM {table})"
    )


ORDER_RECORDS = (
    "SELECT seq, partition_key, arrival_ts, batch_no, "
    f"{int_field('customer_id')} AS customer_id, {int_field('order_id')} AS order_id, "
    f"{text_field('product_name')} AS product_name, {int_field('quantity')} AS quantity, "
    f"{num_field('price')} AS price, {text_field('order_ts')} AS order_ts, "
    f"{text_field('channel')} AS channel, {text_field('note')} AS note "
    f"FROM ({distinct_records('order_stream')}) WHERE valid"
)

PROFILE_FIELDS = ("country_id", "customer_name", "email_id", "loyalty_tier")

CUSTOMER_RECORDS = (
    "SELECT seq, partition_key, arrival_ts, batch_no, "
    f"{int_field('customer_id')} AS customer_id, {text_field('customer_name')} AS customer_name, "
    f"{text_field('email_id')} AS email_id, {int_field('country_id')} AS country_id, "
    f"{text_field('loyalty_tier')} AS loyalty_tier, "
    + ", ".join(f"{has_field(f)} AS has_{f}" for f in PROFILE_FIELDS)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN {has_field(f)} THEN '{f}' END" for f in PROFILE_FIELDS)
    + "], lambda x: x IS NOT NULL) AS supplied "
    f"FROM ({distinct_records('customer_stream')}) WHERE valid"
)

ELEMENT_ORDER = "order_id NULLS FIRST, product_name NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST"
ELEMENT = "{'order_id': order_id, 'product_name': product_name, 'quantity': quantity, 'price': price}"
NESTED_ARRAY = f"list({ELEMENT} ORDER BY {ELEMENT_ORDER})"

ARCHIVED_PROFILES = (
    "SELECT _id, arg_max_null(customer_name, (batch_id, seq)) AS customer_name, "
    "arg_max_null(email_id, (batch_id, seq)) AS email_id, "
    "arg_max_null(country_id, (batch_id, seq)) AS country_id "
    "FROM customer_archive WHERE _id IS NOT NULL GROUP BY _id"
)


def latest_supplied(field: str, seq: str = "seq") -> str:
    """Value of the highest-seq record that contains the field (NULL values count)."""
    return f"arg_max_null({field}, CASE WHEN has_{field} THEN {seq} END) FILTER (WHERE has_{field})"
