"""Queries over decoded stream records: decode, reject, reshape and encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.batching import with_time_parts
from docstream.operators import decode as D
from docstream.operators.nest import pack
from docstream.operators.shape import apply_mapping, encode_json, preview, rekey
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.session import new_work_dir
from docstream.sources.streams import ENVELOPE_SCHEMA, publish

ORDER_DECODE_COLUMNS = ["seq", "arrival_ts", "order_id", "customer_id", "product_name", "quantity", "price", "order_ts", "channel"]


def quarantine(spark: SparkSession, tables: str, stream: str) -> DataFrame:
    """Write the records of a stream whose payload is not one JSON object to a table of their own, and return it."""
    path = new_work_dir(spark, f"{stream}-rejects")
    rejects = D.rejects(I.landed(spark, tables, stream))
    rejects.select("seq", "partition_key", "arrival_ts", "data").write.parquet(path)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def order_payload_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Typed order records, one per distinct seq with a JSON-object payload; the rest goes to quarantine."""
    quarantine(spark, tables, "order")
    return I.orders(spark, tables, copies_first=True).select(*ORDER_DECODE_COLUMNS)


ORDER_PAYLOAD_DECODE_SQL = f"SELECT {', '.join(ORDER_DECODE_COLUMNS)} FROM ({S.ORDER_RECORDS})"

CUSTOMER_DECODE_COLUMNS = ["seq", "arrival_ts", "customer_id", "customer_name", "email_id", "country_id", "loyalty_tier", "supplied"]


def customer_payload_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Typed customer records with the sorted list of profile fields each one supplied; what isn't one goes to quarantine."""
    quarantine(spark, tables, "customer")
    return I.customers(spark, tables, copies_first=True).select(*CUSTOMER_DECODE_COLUMNS)


CUSTOMER_PAYLOAD_DECODE_SQL = f"SELECT {', '.join(CUSTOMER_DECODE_COLUMNS)} FROM ({S.CUSTOMER_RECORDS})"


def payload_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of both streams, as written: records whose payload is not exactly one JSON object."""
    parts = [
        quarantine(spark, tables, s).select(F.lit(s).alias("stream"), "seq", "partition_key", "arrival_ts", "data")
        for s in ("order", "customer")
    ]
    return parts[0].unionByName(parts[1])


PAYLOAD_REJECTS_SQL = f"""
SELECT 'order' AS stream, seq, partition_key, arrival_ts, data FROM ({S.distinct_records('order_stream')}) WHERE NOT valid
UNION ALL
SELECT 'customer' AS stream, seq, partition_key, arrival_ts, data FROM ({S.distinct_records('customer_stream')}) WHERE NOT valid
"""


def rekey_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customer records with the id renamed to the document key ``_id``."""
    records = I.customers(spark, tables).select("seq", "customer_id", "customer_name", "email_id", "country_id", "loyalty_tier")
    return rekey(records, "customer_id")


REKEY_CUSTOMERS_SQL = f"SELECT seq, customer_id AS _id, customer_name, email_id, country_id, loyalty_tier FROM ({S.CUSTOMER_RECORDS})"

# Mapping list of the customer job: ids and countries become 32-bit integers, the id becomes _id.
CUSTOMER_MAPPING = [
    ("seq", "long", "seq", "bigint"),
    ("customer_id", "long", "_id", "int"),
    ("customer_name", "string", "customer_name", "string"),
    ("email_id", "string", "email_id", "string"),
    ("country_id", "long", "country_id", "int"),
]


def customer_type_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Customer records mapped and cast to 32-bit ids; out-of-range ids become NULL."""
    return apply_mapping(I.customers(spark, tables), CUSTOMER_MAPPING)


CUSTOMER_TYPE_MAPPING_SQL = f"""
SELECT seq,
  CASE WHEN customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(customer_id AS INTEGER) END AS _id,
  customer_name, email_id,
  CASE WHEN country_id BETWEEN -2147483648 AND 2147483647 THEN CAST(country_id AS INTEGER) END AS country_id
FROM ({S.CUSTOMER_RECORDS})
"""


def pack_order_struct(spark: SparkSession, tables: str) -> DataFrame:
    """Each order record's four element fields packed into one struct; the key stays outside."""
    return I.orders(spark, tables).select("seq", "customer_id", pack(D.ORDER_ELEMENT, into="order"))


PACK_ORDER_STRUCT_SQL = f"SELECT seq, customer_id, {S.ELEMENT} AS \"order\" FROM ({S.ORDER_RECORDS})"


def preview_customers(spark: SparkSession, tables: str) -> DataFrame:
    """The five decoded customer records with the smallest (customer_id, seq)."""
    records = I.customers(spark, tables).where(F.col("customer_id").isNotNull())
    return preview(records.select("seq", "customer_id", "customer_name", "email_id", "country_id"), 5, ["customer_id", "seq"])


PREVIEW_CUSTOMERS_SQL = f"""
SELECT seq, customer_id, customer_name, email_id, country_id FROM ({S.CUSTOMER_RECORDS})
WHERE customer_id IS NOT NULL ORDER BY customer_id, seq LIMIT 5
"""


def arrival_time_parts(spark: SparkSession, tables: str) -> DataFrame:
    """UTC year, month, day and hour of each order record's arrival, rejects included."""
    records = D.distinct_records(I.landed(spark, tables, "order")).select("seq", "arrival_ts")
    return with_time_parts(records).select("seq", "year", "month", "day", "hour")


ARRIVAL_TIME_PARTS_SQL = """
SELECT seq, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour
FROM (SELECT DISTINCT seq, timezone('UTC', arrival_ts) AS t FROM order_stream)
"""


def encode_orders_json(spark: SparkSession, tables: str) -> DataFrame:
    """Archived order rows as stream payloads with a text key."""
    fields = ["customer_id", "order_id", "product_name", "quantity", "price"]
    return encode_json(I.order_archive(spark, tables), "customer_id", fields)


def keyed_publish(spark: SparkSession, tables: str, partitions: int = 16) -> DataFrame:
    """Publish archived orders as keyed records: one partition per key, seq order within it.

    Sequence numbers come from a distributed sort by batch: range partitioning
    keeps partitions in batch order, and the per-partition increasing id then
    grows with the batch. A hash tiebreak lets one large batch span partitions.
    """
    archive = I.order_archive(spark, tables)
    fields = ["customer_id", "order_id", "product_name", "quantity", "price"]
    tiebreak = F.xxhash64(*[F.col(c) for c in fields])
    ordered = archive.orderBy("batch_id", tiebreak).withColumn("seq", F.monotonically_increasing_id())
    records = encode_json(ordered, "customer_id", fields, keep=["seq"])
    written = publish(records, key="partition_key", seq="seq", partitions=partitions, path=new_work_dir(spark, "published"))
    return written.select(F.col("part").cast("int"), "seq", "partition_key", "data")
