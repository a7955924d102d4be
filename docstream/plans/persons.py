"""One document per person, where a person may be registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.operators.components import connected_components
from docstream.operators.decode import ORDER_ELEMENT
from docstream.operators.nest import nest
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.session import new_work_dir
from docstream.sources.versions import read_latest, write_version


def customer_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Every e-mail address a customer has or had, in lower case without spaces around it."""
    archived = I.customer_archive(spark, tables).select(F.col("_id").alias("customer_id"), "email_id")
    addresses = archived.unionByName(I.customers(spark, tables).select("customer_id", "email_id"))
    addresses = addresses.select("customer_id", F.lower(F.trim("email_id")).alias("email"))
    return addresses.where("customer_id IS NOT NULL AND email <> ''").distinct()


def merged_person_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Customers that share an e-mail address, directly or through others, as one person with all their orders.

    Every address links its customers to the smallest of them, so one that very many share
    gives as many links as customers and not all pairs.
    """
    addresses = customer_addresses(spark, tables)
    first = addresses.groupBy("email").agg(F.min("customer_id").alias("first"))
    person = connected_components(addresses.join(first, "email"), "customer_id", "first")
    person = person.select(F.col("node").alias("customer_id"), F.col("component").alias("person"))

    def by_person(df: DataFrame) -> DataFrame:
        return df.join(person, "customer_id", "left").withColumn("person", F.coalesce("person", "customer_id"))

    customers = I.customer_archive(spark, tables).select(F.col("_id").alias("customer_id"))
    customers = customers.unionByName(I.customers(spark, tables).select("customer_id")).unionByName(I.order_keys(spark, tables))
    customers = by_person(customers.where(F.col("customer_id").isNotNull()).distinct())
    ids = customers.groupBy(F.col("person").alias("_id")).agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    emails = by_person(addresses).groupBy(F.col("person").alias("_id")).agg(F.sort_array(F.collect_set("email")).alias("emails"))
    orders = nest(by_person(I.order_elements(spark, tables).where(F.col("customer_id").isNotNull())), "person", ORDER_ELEMENT, "orders")

    documents = ids.join(emails, "_id", "left").join(orders, "_id", "left").select(
        "_id",
        "customer_ids",
        F.coalesce("emails", F.array().cast("array<string>")).alias("emails"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        "orders",
    )
    root = new_work_dir(spark, "persons")
    write_version(documents, root)
    return read_latest(spark, root)


MERGED_PERSON_DOCUMENTS_SQL = f"""
WITH RECURSIVE c AS ({S.CUSTOMER_RECORDS}), r AS ({S.ORDER_RECORDS}),
m AS (SELECT DISTINCT id, lower(trim(email_id)) AS email FROM (
        SELECT _id AS id, email_id FROM customer_archive UNION ALL SELECT customer_id, email_id FROM c)
      WHERE id IS NOT NULL AND trim(email_id) <> ''),
e AS (SELECT customer_id AS id, order_id, product_name, quantity, price FROM order_archive
      UNION ALL SELECT customer_id, order_id, product_name, quantity, price FROM r),
k AS (SELECT _id AS id FROM customer_archive UNION SELECT customer_id FROM c UNION SELECT id FROM e),
s AS (SELECT id, min(id) OVER (PARTITION BY email) AS first FROM m),
l AS (SELECT id AS x, first AS y FROM s UNION SELECT first, id FROM s),
reach AS (SELECT id, id AS other FROM k WHERE id IS NOT NULL UNION SELECT reach.id, l.y FROM reach JOIN l ON reach.other = l.x),
p AS (SELECT id, min(other) AS person FROM reach GROUP BY 1),
i AS (SELECT person, list(id ORDER BY id) AS customer_ids FROM p GROUP BY 1),
a AS (SELECT person, list(DISTINCT email ORDER BY email) AS emails FROM p JOIN m USING (id) GROUP BY 1),
o AS (SELECT person, count(*) AS n_orders, {S.NESTED_ARRAY} AS orders FROM p JOIN e USING (id) GROUP BY 1)
SELECT person AS _id, customer_ids, coalesce(emails, []) AS emails, coalesce(n_orders, 0) AS n_orders, orders
FROM i LEFT JOIN a USING (person) LEFT JOIN o USING (person)
"""
