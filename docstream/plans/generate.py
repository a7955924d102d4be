"""Stand-in customers and orders sized like the real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstream.functions import generate as G
from docstream.plans import inputs as I
from docstream.sources.tables import read_table


def _customer_count(spark: SparkSession, tables: str) -> int:
    return I.customer_archive(spark, tables).where(F.col("_id").isNotNull()).select("_id").distinct().count()


def generate_customers(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """As many stand-in customers as the customer archive has distinct ids."""
    n = _customer_count(spark, tables)
    return G.generate_customers(spark, n, seed).select("customer_id", "customer_name", "email_id", "country_id")


GENERATE_CUSTOMERS_SQL = """
WITH n AS (SELECT count(DISTINCT _id) AS n FROM customer_archive)
SELECT i AS customer_id, 'CUSTOMER_' || i AS customer_name, lower('CUSTOMER_' || i) || '@example.com' AS email_id,
       i AS country_id
FROM n, range(1, n.n + 1) t(i)
"""


def generate_orders(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """As many stand-in orders as the order archive has rows, over the archive's customers and the catalog."""
    n = I.order_archive(spark, tables).count()
    customers = _customer_count(spark, tables)
    catalog = read_table(spark, tables, I.PRODUCT_CATALOG).select("product_name")
    products = catalog.select(
        (F.row_number().over(Window.orderBy("product_name")) - 1).cast("bigint").alias("product_no"), "product_name"
    )
    return G.generate_orders(spark, n, customers, products, seed)
