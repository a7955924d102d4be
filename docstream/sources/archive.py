"""The JSON archive of decoded records.

Each batch is written to its own folder, ``batch_id=<n>`` (or ``batch_no=<n>``),
and writing a batch again replaces that folder, so a replayed batch is never
archived twice. Reading selects batches by folder, which Spark prunes before it
lists any file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from docstream.functions.batching import BATCH_SECONDS

# Columns of an archived order line, as the earlier run of the order job left them.
ORDER_ARCHIVE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("order_id", LongType()),
        StructField("price", DoubleType()),
        StructField("product_name", StringType()),
        StructField("quantity", LongType()),
    ]
)


# Columns of an archived order record, as the order job writes them.
ORDER_RECORD_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("customer_id", LongType()),
        StructField("order_id", LongType()),
        StructField("product_name", StringType()),
        StructField("quantity", LongType()),
        StructField("price", DoubleType()),
        StructField("order_ts", StringType()),
        StructField("channel", StringType()),
        StructField("note", StringType()),
    ]
)

# Columns of an archived customer record, key renamed to _id, with the fields it supplied.
CUSTOMER_RECORD_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("email_id", StringType()),
        StructField("country_id", LongType()),
        StructField("loyalty_tier", StringType()),
        StructField("supplied", ArrayType(StringType())),
    ]
)


# JSON would otherwise keep milliseconds only.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def append_batch(
    df: DataFrame,
    root: str,
    batch_id: int,
    *,
    partition_by: Sequence[str] = (),
    column: str = "batch_id",
    fmt: str = "json",
) -> str:
    """Write one batch into ``root/<column>=<batch_id>`` (JSON by default), replacing any earlier copy.

    With ``partition_by`` the batch has subfolders; rows are brought together by them in
    tasks of about equal size, so that a subfolder has few files and a large one several.
    """
    path = f"{root.rstrip('/')}/{column}={batch_id}"
    df = df.hint("rebalance", *partition_by) if partition_by else df
    df.write.mode("overwrite").option("timestampFormat", TIMESTAMPS).partitionBy(*partition_by).format(fmt).save(path)
    return path


def write_batches(df: DataFrame, root: str, *, column: str = "batch_no", fmt: str = "json") -> None:
    """Write many batches at once, one folder per value of ``column``.

    Dynamic partition overwrite replaces exactly the folders of the batches
    present in ``df`` and leaves all others alone, so rerunning any subset of
    batches is idempotent. A batch with no rows gets no folder.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # An explicit count keeps adaptive execution from merging the write into a few
    # tasks; range partitioning puts each batch wholly in one task, so every batch
    # folder gets exactly one file.
    (
        df.repartitionByRange(tasks, column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("timestampFormat", TIMESTAMPS)
        .partitionBy(column)
        .format(fmt)
        .save(root)
    )


def record_day(batch_no: Column) -> Column:
    """The day of an arrival batch, counted like the batches themselves; -1 for records without an arrival time."""
    return F.coalesce(F.floor(batch_no / (86400 // BATCH_SECONDS)), F.lit(-1)).cast("bigint")


def append_parts(df: DataFrame, root: str, batch_id: int, part: str, number: Column) -> None:
    """Keep one micro-batch's rows in folders by a number that ``df`` gives, such as a day or a hash bucket.

    Only the folders ``<part>=<n>/batch_id=<batch_id>`` are replaced when the micro-batch is replayed.
    """
    placed = df.withColumns({part: number, "batch_id": F.lit(batch_id).cast("bigint")})
    writer = placed.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(part, "batch_id").parquet(root)


def read_parts(spark: SparkSession, root: str, schema: StructType, part: str, numbers: DataFrame) -> DataFrame:
    """Rows of :func:`append_parts` in the folders whose number is in the one column of ``numbers``, with ``batch_id``.

    Other folders are not even listed. There are few numbers: days of one micro-batch, or buckets.
    """
    chosen = sorted(str(row[0]) for row in numbers.distinct().collect())
    full_schema = StructType([*schema.fields, StructField(part, LongType()), StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full_schema).option("basePath", root).parquet(f"{root}/{part}={{{','.join(chosen)}}}")
    except AnalysisException as exc:
        if (exc.getCondition() or "") != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full_schema)


def append_index(df: DataFrame, root: str, batch_id: int) -> None:
    """Keep a few columns of one micro-batch's records by arrival day; ``df`` has a column ``batch_no``."""
    append_parts(df, root, batch_id, "day", record_day(F.col("batch_no")))


def read_index(records: DataFrame, root: str, schema: StructType, batch_id: int) -> DataFrame:
    """What earlier micro-batches than ``batch_id`` indexed on the arrival days of ``records``.

    Other days' folders are not even listed, so the cost does not grow with the stream's age.
    """
    index = read_parts(records.sparkSession, root, schema, "day", records.select(record_day(F.col("batch_no"))))
    return index.where(F.col("batch_id") < batch_id).select(*schema.fieldNames())


def read_archive(
    spark: SparkSession,
    root: str,
    schema: StructType,
    *,
    column: str = "batch_id",
    before: int | None = None,
    upto: int | None = None,
    fmt: str = "json",
) -> DataFrame:
    """Archived rows, optionally only batches ``< before`` or ``<= upto``.

    A missing or empty archive is an empty history with the same columns. Any other
    read failure is raised: treating it as empty would overwrite full arrays with
    short ones.
    """
    full_schema = StructType([*schema.fields, StructField(column, LongType())])
    try:
        df = spark.read.schema(full_schema).option("timestampFormat", TIMESTAMPS).format(fmt).load(root)
    except AnalysisException as exc:
        if (exc.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], full_schema)
        raise
    if before is not None:
        df = df.where(F.col(column) < before)
    if upto is not None:
        df = df.where(F.col(column) <= upto)
    return df

