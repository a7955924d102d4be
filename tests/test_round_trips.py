"""Queries whose text output differs between engines, checked by exact round trips."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from docstream.plans import documents, inputs, records
from docstream.session import new_work_dir
from docstream.sources.streams import publish
from tests.compare import spark_rows

ORDER_FIELDS = ["customer_id", "order_id", "product_name", "quantity", "price"]
ORDER_SCHEMA = "customer_id bigint, order_id bigint, product_name string, quantity bigint, price double"


def _decoded(df):
    return df.select("partition_key", F.from_json("data", ORDER_SCHEMA).alias("r")).select("partition_key", "r.*")


def test_encoded_orders_decode_back_to_the_archive(spark, odd):
    encoded = records.encode_orders_json(spark, odd)
    archive = inputs.order_archive(spark, odd)
    expected = archive.select(F.coalesce(F.col("customer_id").cast("string"), F.lit("None")).alias("partition_key"), *ORDER_FIELDS)
    assert sorted(spark_rows(_decoded(encoded)), key=repr) == sorted(spark_rows(expected), key=repr)


def test_published_records_keep_keys_together_in_seq_order(spark, odd):
    published = records.keyed_publish(spark, odd, partitions=16)
    archive = inputs.order_archive(spark, odd)
    assert published.count() == archive.count()
    assert published.select("seq").distinct().count() == archive.count()
    assert published.groupBy("partition_key").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert published.where((F.col("part") < 0) | (F.col("part") > 15)).count() == 0
    decoded = _decoded(published.select("partition_key", "data")).select("partition_key", *ORDER_FIELDS)
    expected = archive.select(F.coalesce(F.col("customer_id").cast("string"), F.lit("None")).alias("partition_key"), *ORDER_FIELDS)
    assert sorted(spark_rows(decoded), key=repr) == sorted(spark_rows(expected), key=repr)
    # seq grows with the archive batch: every record of a later batch has a larger seq.
    with_batch = published.join(
        archive.select(*ORDER_FIELDS, "batch_id").withColumn("k", F.to_json(F.struct(*ORDER_FIELDS))).drop(*ORDER_FIELDS).distinct(),
        F.col("data") == F.col("k"),
    )
    per_batch = with_batch.groupBy("batch_id").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    ordered = per_batch.withColumn("prev_hi", F.lag("hi").over(Window.orderBy("batch_id")))
    assert ordered.where(F.col("lo") <= F.col("prev_hi")).count() == 0


def test_a_common_keys_records_are_published_by_several_tasks_in_order(spark):
    rows = spark.range(4000).selectExpr("id AS seq", "if(id % 10 = 0, cast(id as string), 'common') AS k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as for data too large to merge
    try:
        published = publish(rows, key="k", seq="seq", partitions=4, path=new_work_dir(spark, "segments"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    segments = published.where("k = 'common'").groupBy(F.input_file_name().alias("file")).agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    segments = segments.orderBy("file").collect()
    assert len(segments) > 2 and all(a["hi"] < b["lo"] for a, b in zip(segments, segments[1:]))


def test_exported_json_documents_round_trip(spark, small):
    exported = documents.document_json_export(spark, small)
    final = documents.final_documents(spark, small).drop("n_orders")
    schema = final.schema
    back = exported.select("_id", F.from_json("doc", schema).alias("d"))
    assert back.where(F.col("_id") != F.col("d._id")).count() == 0
    assert sorted(spark_rows(back.select("d.*")), key=repr) == sorted(spark_rows(final), key=repr)
    assert exported.select("_id").distinct().count() == exported.count()
