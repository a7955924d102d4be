"""Queries that write archives and sinks, then read back what was written.

Each run writes into a fresh folder under the session's scratch root, so the
returned DataFrame reads exactly the files this run produced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.operators import decode as D
from docstream.operators.merge import field_patches
from docstream.operators.nest import pack
from docstream.operators.shape import rekey
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.session import new_work_dir
from docstream.sources.archive import CUSTOMER_RECORD_SCHEMA, ORDER_RECORD_SCHEMA, read_archive, write_batches
from docstream.sources.versions import read_latest, write_version

ORDER_ARCHIVE_COLUMNS = ["batch_no", "seq", "customer_id", "order_id", "product_name", "quantity", "price", "order_ts", "channel", "note"]
CUSTOMER_ARCHIVE_COLUMNS = ["batch_no", "seq", "_id", "customer_name", "email_id", "country_id", "loyalty_tier"]


def archive_orders(records: DataFrame, root: str) -> None:
    """Archive decoded order records, one JSON folder per arrival batch; NULL keys included."""
    write_batches(records.select("batch_no", *ORDER_RECORD_SCHEMA.fieldNames()), root, column="batch_no")


def archive_customers(records: DataFrame, root: str) -> None:
    """Archive decoded customer records rekeyed to ``_id``, one JSON folder per arrival batch."""
    rekeyed = rekey(records, "customer_id")
    write_batches(rekeyed.select("batch_no", *CUSTOMER_RECORD_SCHEMA.fieldNames()), root, column="batch_no")


def order_archive_append(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every arrival batch of valid order records and read the archive back."""
    root = new_work_dir(spark, "order-archive")
    archive_orders(I.orders(spark, tables), root)
    return read_archive(spark, root, ORDER_RECORD_SCHEMA, column="batch_no").select(*ORDER_ARCHIVE_COLUMNS)


ORDER_ARCHIVE_APPEND_SQL = f"SELECT {', '.join(ORDER_ARCHIVE_COLUMNS)} FROM ({S.ORDER_RECORDS})"


def customer_archive_append(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every arrival batch of valid customer records, keyed by ``_id``, and read it back."""
    root = new_work_dir(spark, "customer-archive")
    archive_customers(I.customers(spark, tables), root)
    return read_archive(spark, root, CUSTOMER_RECORD_SCHEMA, column="batch_no").select(*CUSTOMER_ARCHIVE_COLUMNS)


CUSTOMER_ARCHIVE_APPEND_SQL = (
    f"SELECT batch_no, seq, customer_id AS _id, customer_name, email_id, country_id, loyalty_tier FROM ({S.CUSTOMER_RECORDS})"
)


def skip_empty_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Arrival batches that leave an archive folder, with the records archived in each.

    Batches with no valid record get no folder, so they cannot appear here.
    """
    root = new_work_dir(spark, "order-archive")
    archive_orders(I.orders(spark, tables), root)
    archived = read_archive(spark, root, ORDER_RECORD_SCHEMA, column="batch_no")
    return archived.groupBy("batch_no").agg(F.count("*").alias("n_archived"))


SKIP_EMPTY_BATCHES_SQL = f"SELECT batch_no, count(*) AS n_archived FROM ({S.ORDER_RECORDS}) GROUP BY 1"


def multi_sink_counts(spark: SparkSession, tables: str) -> DataFrame:
    """What each arrival batch delivers to the archive and then to the documents.

    The decoded records are cached so both sinks read them once. The archive is written
    first; the documents are written only after it is complete: for each customer that a
    batch touches, the order lines that it adds to the customer's document. Both are
    counted from what was written.
    """
    archive_root = new_work_dir(spark, "order-archive")
    upsert_root = new_work_dir(spark, "documents")
    decoded = I.orders(spark, tables).persist()
    try:
        archive_orders(decoded, archive_root)
        upserts = (
            decoded.where(F.col("customer_id").isNotNull())
            .groupBy("batch_no", F.col("customer_id").alias("_id"))
            .agg(F.sort_array(F.collect_list(pack(decoded))).alias("orders"))
        )
        upserts.write.mode("errorifexists").parquet(upsert_root)
    finally:
        decoded.unpersist()
    archived = read_archive(spark, archive_root, ORDER_RECORD_SCHEMA, column="batch_no").groupBy("batch_no").agg(
        F.count("*").alias("archived_rows")
    )
    upserted = spark.read.parquet(upsert_root).groupBy("batch_no").agg(F.count("*").alias("upserted_docs"))
    return archived.join(upserted, "batch_no", "left").select(
        "batch_no", "archived_rows", F.coalesce("upserted_docs", F.lit(0)).cast("bigint").alias("upserted_docs")
    )


MULTI_SINK_COUNTS_SQL = f"""
SELECT batch_no, count(*) AS archived_rows, count(DISTINCT customer_id) AS upserted_docs
FROM ({S.ORDER_RECORDS}) GROUP BY 1
"""

PATCH_COLUMNS = ["batch_no", "_id", "supplied", "customer_name", "email_id", "country_id", "loyalty_tier", "max_seq"]


def profile_patches(spark: SparkSession, tables: str) -> DataFrame:
    """The partial documents the customer job writes per arrival batch, read back from the sink."""
    fields = list(D.CUSTOMER_RECORD.profile)
    patches = field_patches(I.customers(spark, tables), "customer_id", fields, group_by=["batch_no"])
    root = new_work_dir(spark, "profile-patches")
    write_batches(patches.withColumnRenamed("customer_id", "_id"), root, column="batch_no", fmt="parquet")
    return spark.read.parquet(root).withColumn("batch_no", F.col("batch_no").cast("bigint")).select(*PATCH_COLUMNS)


PROFILE_PATCHES_SQL = f"""
WITH c AS ({S.CUSTOMER_RECORDS})
SELECT batch_no, customer_id AS _id,
  list_filter([{', '.join(f"CASE WHEN bool_or(has_{f}) THEN '{f}' END" for f in S.PROFILE_FIELDS)}], lambda x: x IS NOT NULL) AS supplied,
  {S.latest_supplied('customer_name')} AS customer_name, {S.latest_supplied('email_id')} AS email_id,
  {S.latest_supplied('country_id')} AS country_id, {S.latest_supplied('loyalty_tier')} AS loyalty_tier,
  max(seq) AS max_seq
FROM c WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_ARCHIVE_DEDUP_COLUMNS = ["seq", "_id", "country_id", "customer_name", "email_id", "batch_id", "replayed"]


def customer_archive_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The customer archive with each record once, flagging records a replay wrote twice.

    The cleaned archive is written as a new version beside the old one; readers
    switch to it only once it is complete.
    """
    archive = I.customer_archive(spark, tables)
    others = [c for c in archive.columns if c != "seq"]
    cleaned = archive.groupBy("seq").agg(
        *[F.first(c).alias(c) for c in others], (F.count("*") > 1).alias("replayed")
    )
    root = new_work_dir(spark, "customer-archive-clean")
    write_version(cleaned, root)
    return read_latest(spark, root).select(*CUSTOMER_ARCHIVE_DEDUP_COLUMNS)


CUSTOMER_ARCHIVE_DEDUP_SQL = """
SELECT seq, any_value(_id) AS _id, any_value(country_id) AS country_id, any_value(customer_name) AS customer_name,
       any_value(email_id) AS email_id, any_value(batch_id) AS batch_id, count(*) > 1 AS replayed
FROM customer_archive GROUP BY seq
"""

ARCHIVE_COLUMNS = ["customer_id", "order_id", "price", "product_name", "quantity", "batch_id"]


def order_archive_replay_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The order archive without the copies replayed batches left.

    Archived order rows have no sequence number, so identical rows may be two
    genuine orders. A replayed batch, though, repeats every one of its rows equally
    often: when the counts of a batch's distinct rows have a greatest common divisor
    ``r`` above 1, the batch was written ``r`` times and each row keeps ``count / r``
    copies. All other batches are left as they are.
    """
    archive = I.order_archive(spark, tables)
    distinct_rows = archive.groupBy(*ARCHIVE_COLUMNS).agg(F.count("*").alias("copies"))
    # A batch has few different counts, however many rows.
    counts = distinct_rows.groupBy("batch_id").agg(F.collect_set("copies").alias("counts"))
    common = F.filter(F.sequence(F.array_min("counts"), F.lit(1), F.lit(-1)), lambda r: F.forall("counts", lambda n: n % r == 0))
    replays = counts.select("batch_id", F.get(common, F.lit(0)).alias("writes"))
    kept = distinct_rows.join(replays, "batch_id").select(
        *ARCHIVE_COLUMNS, (F.col("copies") / F.col("writes")).cast("bigint").alias("keep")
    )
    cleaned = kept.select(*ARCHIVE_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("keep").cast("int"))).alias("_k")).drop("_k")
    root = new_work_dir(spark, "order-archive-clean")
    write_version(cleaned, root)
    return read_latest(spark, root).select(*ARCHIVE_COLUMNS)


ORDER_ARCHIVE_REPLAY_DEDUP_SQL = """
WITH d AS (SELECT customer_id, order_id, price, product_name, quantity, batch_id, count(*) AS copies
           FROM order_archive GROUP BY ALL),
w AS (SELECT batch_id, list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS writes FROM d GROUP BY 1)
SELECT customer_id, order_id, price, product_name, quantity, batch_id
FROM d JOIN w USING (batch_id), range(copies // writes)
"""


def archive_compaction(spark: SparkSession, tables: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the order archive as few large files, each covering a contiguous range of batches.

    Files are range-partitioned and sorted by ``batch_id``, so Parquet statistics
    let a scan of the batches before ``N`` skip whole files. The new set is a new
    version; readers see it only once it is complete.
    """
    archive = I.order_archive(spark, tables)
    files = max(1, math.ceil(archive.count() / rows_per_file))
    compacted = archive.repartitionByRange(files, "batch_id").sortWithinPartitions("batch_id")
    root = new_work_dir(spark, "order-archive-compact")
    write_version(compacted, root)
    return read_latest(spark, root).select(*ARCHIVE_COLUMNS)


ARCHIVE_COMPACTION_SQL = "SELECT customer_id, order_id, price, product_name, quantity, batch_id FROM order_archive"
