"""Queries over the order history: the archive extended by stream batches, and per-batch rebuilds.

The history of a batch is the order archive plus every valid order record of
arrival batches up to and including it. A batch changes the keys it carries; only
those keys' arrays are rebuilt.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions.batching import batch_number
from docstream.operators.decode import ORDER_ELEMENT, with_payload
from docstream.operators.nest import affected_rows, changed_keys, extend_history
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.plans.documents import nest_orders
from docstream.session import new_work_dir
from docstream.sources.archive import ORDER_ARCHIVE_SCHEMA, read_archive
from docstream.sources.tables import table_path

HISTORY_COLUMNS = ["customer_id", *ORDER_ELEMENT]


def history_upto(spark: SparkSession, tables: str, batch: int) -> DataFrame:
    """Archive rows plus valid order records of arrival batches ``<= batch``."""
    return I.order_elements(spark, tables, upto_batch=batch)


def batch_records(spark: SparkSession, tables: str, batch: int) -> DataFrame:
    return I.orders(spark, tables, first=batch, last=batch)


def changed_keys_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The customers each arrival batch touches, with their record counts in it."""
    records = I.orders(spark, tables).where(F.col("customer_id").isNotNull())
    return records.groupBy("batch_no", "customer_id").agg(F.count("*").alias("n_records"))


CHANGED_KEYS_PER_BATCH_SQL = f"""
SELECT batch_no, customer_id, count(*) AS n_records FROM ({S.ORDER_RECORDS})
WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

_HISTORY_SQL = f"""
h AS (SELECT customer_id, order_id, product_name, quantity, price FROM order_archive
      UNION ALL
      SELECT customer_id, order_id, product_name, quantity, price FROM ({S.ORDER_RECORDS}) WHERE batch_no <= 12000),
b AS (SELECT customer_id, count(*) AS m FROM ({S.ORDER_RECORDS}) WHERE batch_no = 12000 AND customer_id IS NOT NULL GROUP BY 1)
"""


def affected_history_semi(spark: SparkSession, tables: str, batch: int = 12000) -> DataFrame:
    """History rows of the keys batch ``batch`` changed, each once."""
    rows = affected_rows(history_upto(spark, tables, batch), batch_records(spark, tables, batch), "customer_id", "semi")
    return rows.select(*HISTORY_COLUMNS)


AFFECTED_HISTORY_SEMI_SQL = f"""
WITH {_HISTORY_SQL}
SELECT h.* FROM h WHERE customer_id IN (SELECT customer_id FROM b)
"""


def affected_history_inner(spark: SparkSession, tables: str, batch: int = 12000) -> DataFrame:
    """History rows of the keys batch ``batch`` changed, repeated once per batch record of the key."""
    rows = affected_rows(history_upto(spark, tables, batch), batch_records(spark, tables, batch), "customer_id", "inner")
    return rows.select(*HISTORY_COLUMNS)


AFFECTED_HISTORY_INNER_SQL = f"""
WITH {_HISTORY_SQL}
SELECT h.* FROM h JOIN b USING (customer_id), range(b.m)
"""


def incremental_nest_batch(spark: SparkSession, tables: str, batch: int = 12000) -> DataFrame:
    """The patch batch ``batch`` emits: full rebuilt arrays of the keys it changed, nothing else."""
    keys = changed_keys(batch_records(spark, tables, batch), "customer_id")
    changed = history_upto(spark, tables, batch).join(keys, "customer_id", "left_semi")
    return nest_orders(changed)


INCREMENTAL_NEST_BATCH_SQL = f"""
WITH {_HISTORY_SQL}
SELECT customer_id AS _id, count(*) AS n_orders, {S.NESTED_ARRAY} AS orders
FROM h WHERE customer_id IN (SELECT customer_id FROM b) GROUP BY customer_id
"""


def history_union(spark: SparkSession, tables: str) -> DataFrame:
    """Archive rows and valid stream records as one history, columns matched by name."""
    archive = I.order_archive(spark, tables).select(
        F.lit("archive").alias("source"), F.col("batch_id").alias("batch_no"), *HISTORY_COLUMNS
    )
    stream = I.orders(spark, tables).select(
        F.lit("stream").alias("source"), "batch_no", *HISTORY_COLUMNS, "order_ts", "channel"
    )
    return extend_history(archive, stream).select(
        "source", "batch_no", *HISTORY_COLUMNS, "order_ts", "channel"
    )


HISTORY_UNION_SQL = f"""
SELECT 'archive' AS source, batch_id AS batch_no, customer_id, order_id, product_name, quantity, price,
       NULL::VARCHAR AS order_ts, NULL::VARCHAR AS channel FROM order_archive
UNION ALL
SELECT 'stream', batch_no, customer_id, order_id, product_name, quantity, price, order_ts, channel FROM ({S.ORDER_RECORDS})
"""


def history_cold_start(spark: SparkSession, tables: str) -> DataFrame:
    """History after the first batch of an order job whose archive does not exist yet."""
    missing = read_archive(spark, new_work_dir(spark, "no-archive"), ORDER_ARCHIVE_SCHEMA)
    valid = with_payload(I.landed(spark, tables, "order")).where("_payload IS NOT NULL")
    first = valid.agg(F.min(batch_number("arrival_ts"))).first()[0]
    batch = batch_records(spark, tables, first) if first is not None else I.orders(spark, tables).limit(0)
    batch = batch.select(*HISTORY_COLUMNS)
    return extend_history(missing.select(*HISTORY_COLUMNS), batch)


HISTORY_COLD_START_SQL = f"""
WITH r AS ({S.ORDER_RECORDS})
SELECT customer_id, order_id, product_name, quantity, price FROM r WHERE batch_no = (SELECT min(batch_no) FROM r)
"""


def order_archive_scan(spark: SparkSession, tables: str, before: int = 6000) -> DataFrame:
    """Archived order rows of batches before ``before``; a missing archive is an empty history."""
    columns = ["customer_id", "order_id", "price", "product_name", "quantity", "batch_id"]
    try:
        archive = spark.read.parquet(table_path(tables, I.ORDER_ARCHIVE))
    except AnalysisException as exc:
        if (exc.getCondition() or "") not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        empty = read_archive(spark, new_work_dir(spark, "no-archive"), ORDER_ARCHIVE_SCHEMA)
        return empty.select(*columns)
    return archive.where(F.col("batch_id") < before).select(*columns)


ORDER_ARCHIVE_SCAN_SQL = """
SELECT customer_id, order_id, price, product_name, quantity, batch_id FROM order_archive WHERE batch_id < 6000
"""
