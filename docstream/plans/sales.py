"""Queries about what was sold: orders with the profile of their time, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.operators import decode as D
from docstream.operators.as_of import with_values_as_of
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.sources.tables import read_table

PROFILE = list(D.CUSTOMER_RECORD.profile)
ORDER_COLUMNS = ["seq", "arrival_ts", "customer_id", *D.ORDER_ELEMENT]
# Below every sequence number a stream gives, so that any streamed value supersedes an archived one.
ARCHIVED_SEQ = -(2**63)


def orders_with_profile_at_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Every streamed order line with its customer's profile as it stood when the order arrived.

    Later profile changes don't rewrite past sales.
    """
    archived = I.archived_profiles(spark, tables).withColumnRenamed("_id", "customer_id")
    archived = archived.withColumns({"seq": F.lit(ARCHIVED_SEQ), "supplied": F.array(*map(F.lit, D.ARCHIVED_PROFILE))})
    streamed = I.customers(spark, tables).select("customer_id", "arrival_ts", "seq", "supplied", *PROFILE)
    updates = streamed.unionByName(archived, allowMissingColumns=True)
    return with_values_as_of(I.orders(spark, tables).select(*ORDER_COLUMNS), updates, "customer_id", "arrival_ts", PROFILE)


_PROFILE_AT_ARRIVAL = ", ".join(
    f"CASE WHEN v.s_{f} THEN v.{f} ELSE {'NULL' if f == 'loyalty_tier' else 'a.' + f} END AS {f}" for f in PROFILE
)
ORDERS_WITH_PROFILE_AT_ARRIVAL_SQL = f"""
WITH o AS ({S.ORDER_RECORDS}), c AS ({S.CUSTOMER_RECORDS}), a AS ({S.ARCHIVED_PROFILES}),
v AS (SELECT o.seq, {', '.join(f"bool_or(has_{f}) AS s_{f}, {S.latest_supplied(f, 'c.seq')} AS {f}" for f in PROFILE)}
      FROM o JOIN c ON o.customer_id = c.customer_id AND c.arrival_ts <= o.arrival_ts GROUP BY 1)
SELECT o.seq, o.arrival_ts, o.customer_id, o.order_id, o.product_name, o.quantity, o.price, {_PROFILE_AT_ARRIVAL}
FROM o LEFT JOIN v ON v.seq = o.seq LEFT JOIN a ON a._id = o.customer_id
"""


def catalog_names(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog products by ``match``, their name in lower case without spaces around it; the lowest id of equal names."""
    catalog = read_table(spark, tables, I.PRODUCT_CATALOG)
    first = F.min_by(F.struct("product_id", "category"), "product_id").alias("product")
    return catalog.groupBy(F.lower(F.trim("product_name")).alias("match")).agg(first).select("match", "product.*")


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """How often two catalog products are in one order, and how far that exceeds chance (``lift``).

    An order is what one customer bought under one order id. Orders are first reduced to their
    sets of products, and equal sets to one row with their number, so pairs are formed once for
    each different set.
    """
    columns = ["customer_id", "order_id", "product_name"]
    lines = I.order_archive(spark, tables).select(*columns).unionByName(I.orders(spark, tables).select(*columns))
    lines = lines.where("customer_id IS NOT NULL AND order_id IS NOT NULL").withColumn("match", F.lower(F.trim("product_name")))
    products = F.sort_array(F.collect_set("product_id")).alias("products")
    baskets = lines.join(catalog_names(spark, tables), "match").groupBy("customer_id", "order_id").agg(products)
    sets = baskets.groupBy("products").agg(F.count("*").alias("n"))

    def with_later(a, i):
        later = F.slice("products", i + 2, F.size("products"))
        return F.transform(later, lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))

    pairs = sets.select(F.explode(F.flatten(F.transform("products", with_later))).alias("pair"), "n")
    pairs = pairs.groupBy("pair.product_a", "pair.product_b").agg(F.sum("n").alias("n_orders"))
    single = sets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    n_a, n_b = [single.select(F.col("product").alias(f"product_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab"]
    n_all = sets.agg(F.sum("n")).scalar()
    lift = F.col("n_orders").cast("double") * n_all / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(n_a, "product_a").join(n_b, "product_b").select("product_a", "product_b", "n_orders", "n_a", "n_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH l AS (SELECT customer_id, order_id, product_name FROM order_archive
           UNION ALL SELECT customer_id, order_id, product_name FROM ({S.ORDER_RECORDS})),
c AS (SELECT lower(trim(product_name)) AS name, min(product_id) AS product_id FROM product_catalog GROUP BY 1),
b AS (SELECT DISTINCT customer_id, order_id, product_id FROM l JOIN c ON lower(trim(l.product_name)) = c.name
      WHERE customer_id IS NOT NULL AND order_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, sa.n AS n_a, sb.n AS n_b,
       n_orders::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT customer_id, order_id FROM b)) / (sa.n::DOUBLE * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b
"""
