"""Record streams: read them, replay landed copies of them, and publish to them.

A stream delivers records with the envelope ``seq, partition_key, arrival_ts,
data``. Jobs take any streaming DataFrame with those columns: one from a
stream-service connector via :func:`read_stream`, or a replay of records already
landed as a table via :func:`stage_replay` and :func:`read_replay`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from docstream.functions.batching import BATCH_SECONDS, batch_number, batch_start

ENVELOPE_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("partition_key", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("data", StringType()),
    ]
)


def read_stream(spark: SparkSession, fmt: str, options: Mapping[str, str] | None = None, schema: StructType | None = None) -> DataFrame:
    """A streaming DataFrame from any source, projected to the envelope columns.

    Connector options choose the starting position; use the connector's
    "earliest" setting to start from the oldest retained record.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA.fields])


def stage_replay(landed: DataFrame, path: str, *, batches_per_file: int = 864) -> str:
    """Lay landed records out for replay as a file stream, one file per group of arrival batches.

    A group is ``batches_per_file`` 100-second arrival batches (864 are one day). Groups
    too large for one task are written by several, each to a file of its own, and
    :func:`read_replay` then takes as many files at once.
    """
    group = F.floor(batch_number("arrival_ts") / F.lit(batches_per_file)).cast("bigint")
    (
        landed.select(*[F.col(f.name) for f in ENVELOPE_SCHEMA.fields])
        .withColumn("_group", group)
        .hint("rebalance", "_group")
        .sortWithinPartitions("_group", "seq")
        .write.mode("overwrite")
        .partitionBy("_group")
        .parquet(path)
    )
    return path


def land_in_order(landed: DataFrame, path: str, *, batches_per_group: int, files: int | None = None) -> Iterator[int]:
    """Write landed records below ``path`` again, one group of arrival batches at each step, in order of arrival.

    A job run between the steps, always on the same checkpoint, gets them in that order, and
    the whole of an arrival batch at once. A group has as many files as the tasks that read it,
    or at most ``files``. Returns how many files there are so far.
    """
    group = F.floor(batch_number("arrival_ts") / F.lit(batches_per_group)).cast("bigint")
    for (number,) in sorted(landed.select(group).distinct().collect()):
        first, end = number * batches_per_group, (number + 1) * batches_per_group
        records = landed.where((F.col("arrival_ts") >= batch_start(first)) & (F.col("arrival_ts") < batch_start(end)))
        records = records.select(*ENVELOPE_SCHEMA.fieldNames())
        (records.coalesce(files) if files else records).write.parquet(f"{path}/group={number}")
        yield len(landed.sparkSession.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(path).inputFiles())


def stage_in_order(landed: DataFrame, path: str, *, batches_per_file: int) -> str:
    """Like :func:`stage_replay` with exactly one file for each group, written one after the other.

    A file stream reads the oldest file first, so micro-batches then come in the order of
    arrival, and an arrival batch is never split. A group must fit one task; for larger ones
    see :func:`land_in_order`.
    """
    for _ in land_in_order(landed, path, batches_per_group=batches_per_file, files=1):
        pass
    return path


def files_per_group(spark: SparkSession, path: str) -> int:
    """How many files a group of staged records has on average, rounded up."""
    files = spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(path).inputFiles()
    return math.ceil(len(files) / max(1, len({file.rpartition("/")[0] for file in files})))


def read_replay(spark: SparkSession, path: str, *, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the staged files, ``files_per_trigger`` files per micro-batch.

    By default a micro-batch has the files of about one group. There are then no more
    micro-batches than groups, however large these are: a job that looks at its whole history in
    each micro-batch would otherwise take time by the square of the stream's size.
    """
    files_per_trigger = files_per_trigger or max(1, files_per_group(spark, path))
    return (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def publish(
    df: DataFrame,
    *,
    key: str,
    seq: str,
    partitions: int,
    path: str,
) -> DataFrame:
    """Write keyed records as a partitioned stream log and return what was written.

    ``part = pmod(hash(key), partitions)`` so all records of a key share one
    partition; inside a partition records are written in ``seq`` order. The number of
    write tasks follows from the data: a large partition, such as that of a very common
    key, is cut into segments, files whose names sort in ``seq`` order.
    """
    keyed = df.withColumn("part", F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int"))
    (
        keyed.repartitionByRange("part", seq)
        .sortWithinPartitions("part", seq)
        .write.mode("overwrite")
        .partitionBy("part")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


__all__ = ["ENVELOPE_SCHEMA", "BATCH_SECONDS", "read_stream", "stage_replay", "land_in_order", "stage_in_order", "read_replay", "publish"]
