"""The customer job for payloads without a declared schema.

Every field a payload carries reaches the archive and the customer's document, also one that
no earlier record had; nothing has to be declared or restarted. Fields are kept as text:
strings as sent, other values as JSON. Each micro-batch goes to its own folders, which a
replay replaces, and then to any further sinks, with one row for each customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from docstream.functions.batching import batch_number
from docstream.functions.payload import integer_field
from docstream.operators import decode as D
from docstream.sources.archive import append_batch, append_index, read_archive, read_index
from docstream.streaming.batches import BatchHandler
from docstream.streaming.jobs import SEEN_SCHEMA, Layout

TEXT_MAP = MapType(StringType(), StringType())
PATCH_SCHEMA = StructType(
    [StructField("_id", LongType()), StructField("fields", TEXT_MAP), StructField("versions", MapType(StringType(), LongType()))]
)


def decode_open(stream: DataFrame, key: str = "customer_id") -> DataFrame:
    """Envelope, ``batch_no``, ``valid``, the key as ``_id``, and all other fields as ``entries``.

    ``entries`` has ``key`` and ``value`` in the payload's order. Each record comes once.
    """
    records = D.distinct_records(D.with_payload(stream))
    entries = F.map_entries(F.from_json("data", TEXT_MAP))
    return records.select(
        *D.ENVELOPE,
        batch_number("arrival_ts").alias("batch_no"),
        F.col("_payload").isNotNull().alias("valid"),
        integer_field(F.col("_payload"), key).alias("_id"),
        F.when(F.col("_payload").isNotNull(), F.filter(entries, lambda e: e["key"] != key)).alias("entries"),
    )


def newest_fields(records: DataFrame) -> DataFrame:
    """One row per non-null ``_id``: ``fields`` and their ``versions``, each from the newest record with that field.

    ``records`` has ``_id``, ``seq`` and ``entries``. A customer's records are combined field by
    field before they meet, so one with very many of them costs no more than its fields.
    """
    rows = records.where("_id IS NOT NULL").select("_id", "seq", F.posexplode_outer("entries").alias("place", "entry"))
    newest = F.max_by(F.struct("entry.value", "seq"), F.struct("seq", "place")).alias("newest")
    fields = rows.groupBy("_id", F.col("entry.key").alias("name")).agg(newest)
    pair = lambda value: F.map_from_entries(F.collect_list(F.when(F.col("name").isNotNull(), F.struct("name", value))))
    return fields.groupBy("_id").agg(pair("newest.value").alias("fields"), pair("newest.seq").alias("versions"))


class OpenCustomerJob:
    """Archive every valid record with all its fields, then upsert the customers' documents.

    ``sinks`` are called with each micro-batch's documents (``_id`` and ``fields``, only what
    the batch supplied) and its number, after the collection is written; a replayed batch
    calls them again.
    """

    name = "open-customer"

    def __init__(self, layout: Layout, *, sinks: Sequence[BatchHandler] = (), partition_by: Sequence[str] = ("batch_no",)):
        self.layout = layout
        self.sinks = sinks
        self.partition_by = partition_by

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        layout, seen = self.layout, self.layout.seen(self.name)
        earlier = read_index(batch.select(batch_number("arrival_ts").alias("batch_no")), seen, SEEN_SCHEMA, batch_id)
        records = decode_open(batch).join(earlier, "seq", "left_anti").persist()
        try:
            append_index(records.select("seq", "batch_no"), seen, batch_id)
            rejected = records.where(~F.col("valid")).select(*D.ENVELOPE, "batch_no")
            if not rejected.isEmpty():
                append_batch(rejected, layout.quarantine(self.name), batch_id, partition_by=self.partition_by)
            valid = records.where("valid")
            if valid.isEmpty():
                return
            append_batch(valid.select("seq", "arrival_ts", "batch_no", "_id", "entries"), layout.archive(self.name), batch_id, partition_by=self.partition_by)
            append_batch(newest_fields(valid), layout.document_source(self.name), batch_id, fmt="parquet")
            patches = batch.sparkSession.read.schema(PATCH_SCHEMA).parquet(f"{layout.document_source(self.name)}/batch_id={batch_id}")
            for sink in self.sinks:
                sink(patches.select("_id", "fields"), batch_id)
        finally:
            records.unpersist()


def read_open_documents(spark: SparkSession, layout: Layout) -> DataFrame:
    """``_id`` and ``fields``, an array of ``(field, value)`` by name, of every customer."""
    patches = read_archive(spark, layout.document_source(OpenCustomerJob.name), PATCH_SCHEMA, fmt="parquet")
    rows = patches.select("_id", "versions", F.explode_outer("fields").alias("field", "value"))
    newest = F.max_by("value", F.element_at("versions", F.col("field"))).alias("value")
    fields = rows.groupBy("_id", "field").agg(newest)
    listed = F.collect_list(F.when(F.col("field").isNotNull(), F.struct("field", "value")))
    return fields.groupBy("_id").agg(F.sort_array(listed).alias("fields"))
