"""Queries that build customer documents: profiles, nested orders, and their merges.

A document is one customer: profile fields plus an array of all the customer's
order lines, each element ``(order_id, product_name, quantity, price)``, sorted
ascending by those fields with nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.operators.decode import ARCHIVED_PROFILE, CUSTOMER_RECORD, ORDER_ELEMENT
from docstream.operators.merge import assemble, field_patches, merge_documents, supplied_array
from docstream.operators.nest import nest, nest_in_buckets, number_children
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.session import new_work_dir
from docstream.sources.versions import read_latest, write_version

PROFILE = list(CUSTOMER_RECORD.profile)  # customer_name, email_id, country_id, loyalty_tier
DOCUMENT_COLUMNS = ["_id", "customer_name", "email_id", "country_id", "loyalty_tier", "n_orders", "orders"]


def nest_orders(df: DataFrame) -> DataFrame:
    """``_id, n_orders, orders`` per non-null customer_id."""
    return nest(df, "customer_id", ORDER_ELEMENT, "orders")


def stream_profile_patch(spark: SparkSession, tables: str) -> DataFrame:
    """One patch per customer from the whole customer stream: latest supplied value per field."""
    records = I.customers(spark, tables)
    return field_patches(records, "customer_id", PROFILE, max_seq_as=None).withColumnRenamed("customer_id", "_id")


def current_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Archived profiles (loyalty_tier NULL) updated by every customer stream record."""
    target = I.archived_profiles(spark, tables).withColumn("loyalty_tier", F.lit(None).cast("string"))
    return merge_documents(target, stream_profile_patch(spark, tables), "_id", PROFILE)


def final_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The collection both jobs converge on, from the archives and every landed record."""
    nested = nest_orders(I.order_elements(spark, tables))
    return assemble(current_profiles(spark, tables), nested).select(*DOCUMENT_COLUMNS)


# -- queries -----------------------------------------------------------------


def customer_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Archived profiles joined with nested archived orders; either side may be missing."""
    nested = nest_orders(I.order_archive(spark, tables))
    docs = assemble(I.archived_profiles(spark, tables), nested)
    return docs.select("_id", *ARCHIVED_PROFILE, "n_orders", "orders")


CUSTOMER_DOCUMENTS_SQL = f"""
WITH p AS ({S.ARCHIVED_PROFILES}),
o AS (SELECT customer_id AS _id, count(*) AS n_orders, {S.NESTED_ARRAY} AS orders
      FROM order_archive WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(p._id, o._id) AS _id, customer_name, email_id, country_id,
       coalesce(n_orders, 0) AS n_orders, orders
FROM p FULL OUTER JOIN o ON p._id = o._id
"""


def nest_orders_by_customer(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer of the order archive with all its order lines in an array."""
    return nest_orders(I.order_archive(spark, tables))


NEST_ORDERS_BY_CUSTOMER_SQL = f"""
SELECT customer_id AS _id, count(*) AS n_orders, {S.NESTED_ARRAY} AS orders
FROM order_archive WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def extract_nested_order_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The order ids held in each nested document, in element order, plus distinct id count."""
    docs = nest(I.order_archive(spark, tables), "customer_id", ["order_id"], "orders")
    ids = F.transform("orders", lambda e: e["order_id"])
    return docs.select(
        "_id",
        ids.alias("order_ids"),
        F.size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))).cast("bigint").alias("n_distinct"),
    )


EXTRACT_NESTED_ORDER_IDS_SQL = """
SELECT customer_id AS _id, list(order_id ORDER BY order_id NULLS FIRST) AS order_ids,
       count(DISTINCT order_id) AS n_distinct
FROM order_archive WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def profile_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the customer stream's field patches into documents built from the archive."""
    return current_profiles(spark, tables).select("_id", *PROFILE)


PROFILE_MERGE_SQL = f"""
WITH t AS ({S.ARCHIVED_PROFILES}),
c AS ({S.CUSTOMER_RECORDS}),
p AS (SELECT customer_id AS _id,
        bool_or(has_customer_name) AS s_name, {S.latest_supplied('customer_name')} AS customer_name,
        bool_or(has_email_id) AS s_email, {S.latest_supplied('email_id')} AS email_id,
        bool_or(has_country_id) AS s_country, {S.latest_supplied('country_id')} AS country_id,
        bool_or(has_loyalty_tier) AS s_tier, {S.latest_supplied('loyalty_tier')} AS loyalty_tier
      FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(t._id, p._id) AS _id,
  CASE WHEN p.s_name THEN p.customer_name ELSE t.customer_name END AS customer_name,
  CASE WHEN p.s_email THEN p.email_id ELSE t.email_id END AS email_id,
  CASE WHEN p.s_country THEN p.country_id ELSE t.country_id END AS country_id,
  CASE WHEN p.s_tier THEN p.loyalty_tier END AS loyalty_tier
FROM t FULL OUTER JOIN p ON t._id = p._id
"""


def profile_merge_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Merge per-customer order-count patches with whole-document replacement.

    A patched document keeps only what the patch supplies (``n_orders``), so its
    profile fields become NULL; unpatched documents keep their profile.
    """
    target = I.archived_profiles(spark, tables).withColumn("n_orders", F.lit(0).cast("bigint"))
    patch = (
        I.orders(spark, tables)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_id"))
        .agg(F.count("*").alias("n_orders"))
        .withColumn("supplied", F.array(F.lit("n_orders")))
    )
    fields = [*ARCHIVED_PROFILE, "n_orders"]
    return merge_documents(target, patch, "_id", fields, replace=True)


PROFILE_MERGE_REPLACE_SQL = f"""
WITH t AS ({S.ARCHIVED_PROFILES}),
p AS (SELECT customer_id AS _id, count(*) AS n FROM ({S.ORDER_RECORDS}) WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT coalesce(t._id, p._id) AS _id,
  CASE WHEN p._id IS NULL THEN t.customer_name END AS customer_name,
  CASE WHEN p._id IS NULL THEN t.email_id END AS email_id,
  CASE WHEN p._id IS NULL THEN t.country_id END AS country_id,
  coalesce(p.n, 0) AS n_orders
FROM t FULL OUTER JOIN p ON t._id = p._id
"""


def documents_as_of_batch(spark: SparkSession, tables: str, batch: int = 12000) -> DataFrame:
    """Order arrays the collection holds once arrival batch ``batch`` has been applied."""
    return nest_orders(I.order_elements(spark, tables, upto_batch=batch))


DOCUMENTS_AS_OF_BATCH_SQL = f"""
WITH e AS (
  SELECT customer_id, order_id, product_name, quantity, price FROM order_archive
  UNION ALL
  SELECT customer_id, order_id, product_name, quantity, price FROM ({S.ORDER_RECORDS}) WHERE batch_no <= 12000)
SELECT customer_id AS _id, count(*) AS n_orders, {S.NESTED_ARRAY} AS orders
FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def documents_batch_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the whole collection in one batch run and publish it as a new version."""
    root = new_work_dir(spark, "collection")
    write_version(final_documents(spark, tables), root)
    return read_latest(spark, root).select(*DOCUMENT_COLUMNS)


DOCUMENTS_BATCH_BACKFILL_SQL = f"""
WITH t AS ({S.ARCHIVED_PROFILES}),
c AS ({S.CUSTOMER_RECORDS}),
p AS (SELECT customer_id AS _id,
        bool_or(has_customer_name) AS s_name, {S.latest_supplied('customer_name')} AS customer_name,
        bool_or(has_email_id) AS s_email, {S.latest_supplied('email_id')} AS email_id,
        bool_or(has_country_id) AS s_country, {S.latest_supplied('country_id')} AS country_id,
        bool_or(has_loyalty_tier) AS s_tier, {S.latest_supplied('loyalty_tier')} AS loyalty_tier
      FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id),
prof AS (SELECT coalesce(t._id, p._id) AS _id,
  CASE WHEN p.s_name THEN p.customer_name ELSE t.customer_name END AS customer_name,
  CASE WHEN p.s_email THEN p.email_id ELSE t.email_id END AS email_id,
  CASE WHEN p.s_country THEN p.country_id ELSE t.country_id END AS country_id,
  CASE WHEN p.s_tier THEN p.loyalty_tier END AS loyalty_tier
  FROM t FULL OUTER JOIN p ON t._id = p._id),
e AS (
  SELECT customer_id, order_id, product_name, quantity, price FROM order_archive
  UNION ALL
  SELECT customer_id, order_id, product_name, quantity, price FROM ({S.ORDER_RECORDS})),
o AS (SELECT customer_id AS _id, count(*) AS n_orders, {S.NESTED_ARRAY} AS orders
      FROM e WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(prof._id, o._id) AS _id, customer_name, email_id, country_id, loyalty_tier,
       coalesce(n_orders, 0) AS n_orders, orders
FROM prof FULL OUTER JOIN o ON prof._id = o._id
"""


def document_json_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write the final documents as JSON lines, one object per customer, and read them back."""
    path = new_work_dir(spark, "documents-json")
    final_documents(spark, tables).drop("n_orders").write.mode("errorifexists").json(path)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$._id").cast("bigint").alias("_id"), F.col("value").alias("doc"))


def exploded_order_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The final order arrays as rows: one per element with its position in the array.

    For customers whose arrays are too large to hold as one value. Positions are
    computed without gathering any customer's lines into one task.
    """
    numbered = number_children(I.order_elements(spark, tables), "customer_id", ORDER_ELEMENT)
    return numbered.select(F.col("customer_id").alias("_id"), "position", *ORDER_ELEMENT)


EXPLODED_ORDER_DOCUMENTS_SQL = f"""
WITH e AS (SELECT customer_id, order_id, product_name, quantity, price FROM order_archive
           UNION ALL SELECT customer_id, order_id, product_name, quantity, price FROM ({S.ORDER_RECORDS}))
SELECT customer_id AS _id,
       row_number() OVER (PARTITION BY customer_id ORDER BY {S.ELEMENT_ORDER}) - 1 AS position,
       order_id, product_name, quantity, price
FROM e WHERE customer_id IS NOT NULL
"""


def bucketed_order_documents(spark: SparkSession, tables: str, size: int = 500) -> DataFrame:
    """Every customer's orders as documents of at most ``size`` orders, published as a new version.

    For databases that limit the size of a document. A customer's buckets in order are the whole array.
    """
    root = new_work_dir(spark, "order-buckets")
    write_version(nest_in_buckets(I.order_elements(spark, tables), size=size), root)
    return read_latest(spark, root)


BUCKETED_ORDER_DOCUMENTS_SQL = f"""
WITH e AS ({EXPLODED_ORDER_DOCUMENTS_SQL})
SELECT _id, position // 500 AS bucket, count(*) AS n_orders, {S.NESTED_ARRAY} AS orders FROM e GROUP BY 1, 2
"""


def documents_changed_between_batches(spark: SparkSession, tables: str, first: int = 12000, second: int = 18000) -> DataFrame:
    """Customers whose document differs between the collection as of two arrival batches, with the changed fields.

    Changes that the second batch has undone don't count; any new order changes ``orders``. Both
    states come from one pass over the records, with running maxima instead of two collections.
    """
    old = F.col("batch_no") <= first
    records = I.customers(spark, tables, last=second).where(F.col("customer_id").isNotNull())
    newest = []
    for f in PROFILE:
        value = F.when(F.array_contains("supplied", f), F.struct("seq", F.col(f).alias("value")))
        newest += [F.max(F.when(old, value)).alias(f"_old_{f}"), F.max(value).alias(f"_new_{f}")]
    streamed = records.groupBy(F.col("customer_id").alias("_id")).agg(*newest, F.max(old).alias("_profile_known"))
    archived = I.archived_profiles(spark, tables).withColumns({"loyalty_tier": F.lit(None).cast("string"), "_archived": F.lit(True)})

    lines = I.orders(spark, tables, last=second).select("customer_id", old.alias("_old"))
    lines = I.order_archive(spark, tables).select("customer_id", F.lit(True).alias("_old")).unionByName(lines)
    lines = lines.where(F.col("customer_id").isNotNull()).groupBy(F.col("customer_id").alias("_id"))
    orders = lines.agg(F.max("_old").alias("_orders_known"), F.max(~F.col("_old")).alias("_ordered"))

    joined = archived.join(streamed, "_id", "full").join(orders, "_id", "full")
    changed = {"orders": F.coalesce("_ordered", F.lit(False))}
    for f in PROFILE:
        before, after = [F.when(F.col(c).isNotNull(), F.col(c)["value"]).otherwise(F.col(f)) for c in (f"_old_{f}", f"_new_{f}")]
        changed[f] = ~before.eqNullSafe(after)
    known = F.coalesce("_archived", F.lit(False)) | F.coalesce("_profile_known", F.lit(False)) | F.coalesce("_orders_known", F.lit(False))
    return joined.select("_id", (~known).alias("is_new"), supplied_array(changed).alias("changed")).where("is_new OR size(changed) > 0")


def _state_sql(batch: int) -> str:
    """Documents as of an arrival batch, with the number of orders standing for the array."""
    fields = ", ".join(
        f"CASE WHEN bool_or(has_{f}) THEN {S.latest_supplied(f)} ELSE any_value({'NULL' if f == 'loyalty_tier' else 'a.' + f}) END AS {f}"
        for f in PROFILE
    ).replace("arg_max_null(", "arg_max_null(c.")
    return f"""
SELECT _id, customer_name, email_id, country_id, loyalty_tier, n AS orders FROM (
  SELECT coalesce(a._id, c.customer_id) AS _id, {fields}
  FROM a FULL JOIN (SELECT * FROM c WHERE customer_id IS NOT NULL AND batch_no <= {batch}) c ON a._id = c.customer_id GROUP BY 1)
FULL JOIN (SELECT customer_id AS _id, count(*) AS n FROM (
    SELECT customer_id FROM order_archive UNION ALL SELECT customer_id FROM r WHERE batch_no <= {batch})
  WHERE customer_id IS NOT NULL GROUP BY 1) USING (_id)"""


_CHANGED_SQL = ", ".join(f"CASE WHEN x.{f} IS DISTINCT FROM y.{f} THEN '{f}' END" for f in sorted([*PROFILE, "orders"]))
DOCUMENTS_CHANGED_BETWEEN_BATCHES_SQL = f"""
WITH a AS ({S.ARCHIVED_PROFILES}), c AS ({S.CUSTOMER_RECORDS}), r AS ({S.ORDER_RECORDS}),
x AS ({_state_sql(12000)}), y AS ({_state_sql(18000)}),
d AS (SELECT y._id, x._id IS NULL AS is_new, list_filter([{_CHANGED_SQL}], lambda f: f IS NOT NULL) AS changed
      FROM y LEFT JOIN x ON x._id = y._id)
SELECT * FROM d WHERE is_new OR len(changed) > 0
"""
