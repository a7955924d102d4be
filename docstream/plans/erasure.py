"""Erase customers on request from the landed streams, both archives and the documents.

A row belongs to every customer it names: an archive row to its key, a landed record to its
partition key and to the ``customer_id`` in its payload, so malformed payloads are found too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.functions import payload as P
from docstream.operators.decode import with_payload
from docstream.plans import inputs as I
from docstream.plans.documents import final_documents
from docstream.session import scratch_root
from docstream.sources.tables import read_table, table_path
from docstream.sources.versions import finish_version, new_version, version_path

# The tables that hold customers' data, with the receipt's column for each.
ERASED = {
    I.ORDER_STREAM: "order_records",
    I.CUSTOMER_STREAM: "customer_records",
    I.ORDER_ARCHIVE: "archived_orders",
    I.CUSTOMER_ARCHIVE: "archived_profiles",
}
DOCUMENTS = "customer_documents"
OWNERS = ["_owner", "_other_owner"]


def with_owners(rows: DataFrame) -> DataFrame:
    """Add the customers a row belongs to: ``_owner`` and ``_other_owner``, NULL where there is none."""
    if "data" in rows.columns:
        key = F.when(F.col("partition_key").rlike(P.INTEGER_TEXT), F.trim("partition_key").try_cast("bigint"))
        named = P.integer_field(F.col("_payload"), "customer_id")
        owned = with_payload(rows).withColumns({"_owner": key, "_other_owner": named}).drop("_payload")
        return owned.withColumn("_other_owner", F.when(~F.col("_owner").eqNullSafe(F.col("_other_owner")), F.col("_other_owner")))
    return rows.withColumns({"_owner": F.col("_id" if "_id" in rows.columns else "customer_id"), "_other_owner": F.lit(None).cast("bigint")})


def owned_rows(rows: DataFrame) -> DataFrame:
    """``_id`` and ``n``, the rows that belong to each customer; counted before anything is joined."""
    owners = with_owners(rows).select(F.explode(F.array(*OWNERS)).alias("_id"))
    return owners.where(F.col("_id").isNotNull()).groupBy("_id").agg(F.count("*").alias("n"))


def without_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows that belong to no customer of ``requests`` (column ``_id``), unchanged."""
    kept = with_owners(rows)
    for owner in OWNERS:
        kept = kept.join(requests.select(F.col("_id").alias(owner)), owner, "left_anti")
    return kept.select(*rows.columns)


def erase_customers(spark: SparkSession, tables: str, requests: DataFrame, root: str) -> DataFrame:
    """Write all tables and the documents anew without the customers of ``requests``; return a receipt.

    The new tables are one version below ``root``, which becomes visible only when all of them
    are complete and none names an erased customer; see :func:`docstream.sources.versions.latest_path`.
    The receipt has a row for each requested ``_id`` with the number of rows it owned in each table.
    """
    # Every table is compared with the requests, often twice; what they come from is read once.
    scratch_root(spark)
    requests = requests.select("_id").where(F.col("_id").isNotNull()).distinct().checkpoint()
    version = new_version()
    folder = version_path(root, version)
    for name in ERASED:
        without_customers(read_table(spark, tables, name), requests).write.parquet(table_path(folder, name))
    final_documents(spark, folder).write.parquet(table_path(folder, DOCUMENTS))
    for name in [*ERASED, DOCUMENTS]:
        if not owned_rows(read_table(spark, folder, name)).join(requests, "_id", "left_semi").isEmpty():
            raise RuntimeError(f"{table_path(folder, name)} still names an erased customer; the version stays unpublished")
    finish_version(spark, root, version)

    receipt = requests
    for name, column in ERASED.items():
        receipt = receipt.join(owned_rows(read_table(spark, tables, name)).withColumnRenamed("n", column), "_id", "left")
    return receipt.fillna(0, list(ERASED.values()))
