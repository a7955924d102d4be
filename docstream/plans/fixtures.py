"""The document model applied to the shared star-schema test tables.

Customers become profiles, order lines (lineitem joined to orders and part)
become nested order elements, and the events table serves as a stream of
repeated profile patches keyed by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.operators.merge import assemble
from docstream.plans.documents import nest_orders
from docstream.sources.tables import read_table


def fixture_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles from ``customer``: every custkey not ending in 7, e-mail derived from the name."""
    customer = read_table(spark, tables, "customer")
    return customer.where(F.col("c_custkey") % 10 != 7).select(
        F.col("c_custkey").cast("bigint").alias("_id"),
        F.col("c_name").alias("customer_name"),
        F.concat(F.lower(F.regexp_replace("c_name", "#", "_")), F.lit("@example.com")).alias("email_id"),
        F.col("c_nationkey").cast("bigint").alias("country_id"),
    )


def fixture_order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines keyed by customer: lineitem joined to its order and part, custkeys not ending in 3.

    Both joins are equi-joins on keys; the planner picks broadcast or shuffle
    from the measured sizes, so neither side is assumed small.
    """
    lineitem = read_table(spark, tables, "lineitem").select("l_orderkey", "l_partkey", "l_quantity", "l_extendedprice")
    orders = read_table(spark, tables, "orders").select("o_orderkey", "o_custkey").where(F.col("o_custkey") % 10 != 3)
    part = read_table(spark, tables, "part").select("p_partkey", "p_name")
    lines = lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey).join(part, lineitem.l_partkey == part.p_partkey)
    return lines.select(
        F.col("o_custkey").cast("bigint").alias("customer_id"),
        F.col("l_orderkey").cast("bigint").alias("order_id"),
        F.col("p_name").alias("product_name"),
        F.col("l_quantity").cast("bigint").alias("quantity"),
        F.col("l_extendedprice").cast("double").alias("price"),
    )


def fixture_customer_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer of the shared tables with all of their order lines as one document."""
    docs = assemble(fixture_profiles(spark, tables), nest_orders(fixture_order_lines(spark, tables)))
    return docs.select("_id", "customer_name", "email_id", "country_id", "n_orders", "orders")


FIXTURE_CUSTOMER_DOCUMENTS_SQL = """
WITH p AS (SELECT c_custkey AS _id, c_name AS customer_name,
                  lower(replace(c_name, '#', '_')) || '@example.com' AS email_id,
                  CAST(c_nationkey AS BIGINT) AS country_id
           FROM customer WHERE c_custkey % 10 <> 7),
l AS (SELECT o_custkey AS customer_id, l_orderkey AS order_id, p_name AS product_name,
             CAST(trunc(l_quantity) AS BIGINT) AS quantity, CAST(l_extendedprice AS DOUBLE) AS price
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
      WHERE o_custkey % 10 <> 3),
o AS (SELECT customer_id AS _id, count(*) AS n_orders,
             list({'order_id': order_id, 'product_name': product_name, 'quantity': quantity, 'price': price}
                  ORDER BY order_id NULLS FIRST, product_name NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST) AS orders
      FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(p._id, o._id) AS _id, customer_name, email_id, country_id, coalesce(n_orders, 0) AS n_orders, orders
FROM p FULL OUTER JOIN o ON p._id = o._id
"""

EVENT_FIELDS = ["event_type", "value", "props"]


def fixture_repeated_upserts(spark: SparkSession, tables: str) -> DataFrame:
    """Latest supplied event fields per user, with ``event_id`` as the sequence.

    Rows sharing the highest event id are first collapsed to the greatest
    non-null value per field; then one running maximum per user picks the
    highest event id, ranking NULL ids below all others. Both steps aggregate
    map-side, so a user with a third of all events costs one value per partition.
    """
    events = read_table(spark, tables, "events").where(F.col("user_id").isNotNull())
    per_id = events.groupBy("user_id", "event_id").agg(
        *[F.max(f).alias(f) for f in EVENT_FIELDS], F.count("*").alias("_n")
    )
    rank = F.struct(F.col("event_id").isNotNull(), F.col("event_id"))
    latest = per_id.groupBy("user_id").agg(
        F.max_by(F.struct(*EVENT_FIELDS), rank).alias("_v"),
        F.max("event_id").alias("last_event_id"),
        F.sum("_n").alias("n_patches"),
    )
    return latest.select("user_id", *[F.col(f"_v.{f}").alias(f) for f in EVENT_FIELDS], "last_event_id", "n_patches")


FIXTURE_REPEATED_UPSERTS_SQL = """
WITH g AS (SELECT user_id, event_id, max(event_type) AS event_type, max(value) AS value, max(props) AS props, count(*) AS n
           FROM events WHERE user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC NULLS LAST) AS rk,
             sum(n) OVER (PARTITION BY user_id) AS n_patches, max(event_id) OVER (PARTITION BY user_id) AS last_event_id
      FROM g)
SELECT user_id, event_type, value, props, last_event_id, CAST(n_patches AS BIGINT) AS n_patches FROM r WHERE rk = 1
"""
