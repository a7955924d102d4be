"""Inputs shared by the queries: landed streams, decoded records and archives.

Every query takes the folder holding the input tables. The functions here read
those tables and apply the shared decoding rules, so each query states only its
own logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.batching import batch_start
from docstream.operators import decode as D
from docstream.operators.merge import latest_rows
from docstream.sources.tables import read_table

ORDER_STREAM = "order_stream"
CUSTOMER_STREAM = "customer_stream"
ORDER_ARCHIVE = "order_archive"
CUSTOMER_ARCHIVE = "customer_archive"
PRODUCT_CATALOG = "product_catalog"

STREAMS = {"order": ORDER_STREAM, "customer": CUSTOMER_STREAM}
SPECS = {"order": D.ORDER_RECORD, "customer": D.CUSTOMER_RECORD}


def landed(spark: SparkSession, tables: str, stream: str, *, first: int | None = None, last: int | None = None) -> DataFrame:
    """Landed rows of the 'order' or 'customer' stream, redeliveries included.

    ``first`` and ``last`` limit the arrival batches. They become a range of arrival times,
    by which the scan skips what lies outside; copies of a record share its arrival time.
    """
    records = read_table(spark, tables, STREAMS[stream])
    if first is not None:
        records = records.where(F.col("arrival_ts") >= batch_start(first))
    if last is not None:
        records = records.where(F.col("arrival_ts") < batch_start(last + 1))
    return records


def orders(spark: SparkSession, tables: str, *, first: int | None = None, last: int | None = None, **kw) -> DataFrame:
    """Valid, distinct order records with typed fields and ``batch_no``, of arrival batches ``first`` to ``last``."""
    return D.decode_orders(landed(spark, tables, "order", first=first, last=last), **kw)


def customers(spark: SparkSession, tables: str, *, first: int | None = None, last: int | None = None, **kw) -> DataFrame:
    """Valid, distinct customer records with typed fields, ``batch_no`` and ``supplied``, of arrival batches ``first`` to ``last``."""
    kw.setdefault("supplied", True)
    return D.decode_customers(landed(spark, tables, "customer", first=first, last=last), **kw)


def order_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, ORDER_ARCHIVE)


def customer_archive(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, CUSTOMER_ARCHIVE)


def archived_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per non-null ``_id``, the three profile columns of its highest ``(batch_id, seq)`` row."""
    return latest_rows(
        customer_archive(spark, tables), "_id", ["batch_id", "seq"], list(D.ARCHIVED_PROFILE)
    )


def order_elements(spark: SparkSession, tables: str, *, upto_batch: int | None = None) -> DataFrame:
    """Every order line a document holds: archive rows plus valid stream records.

    Columns ``customer_id`` and the four element fields. ``upto_batch`` keeps only
    stream records of arrival batches up to and including it.
    """
    cols = ["customer_id", *D.ORDER_ELEMENT]
    stream = orders(spark, tables, last=upto_batch)
    return order_archive(spark, tables).select(*cols).unionByName(stream.select(*cols))


def order_keys(spark: SparkSession, tables: str) -> DataFrame:
    """``customer_id`` of every archive row and valid order record (NULLs included)."""
    return order_archive(spark, tables).select("customer_id").unionByName(
        orders(spark, tables).select("customer_id")
    )
