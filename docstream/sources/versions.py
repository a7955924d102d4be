"""Tables replaced as a whole: each rewrite is a new version folder, readers take the newest.

A rewrite (a compaction, a cleaned archive, a rebuilt collection) goes to
``<root>/version=<n>`` and becomes visible only when its write job has
finished: only then is its number added to the small table ``<root>/finished``, by
which readers choose. They see either the old version or the complete new one,
never a partial or doubled table. Old versions stay until someone removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def new_version() -> int:
    """A number above those of earlier versions."""
    return time.time_ns() // 1000


def finish_version(spark: SparkSession, root: str, version: int) -> None:
    """Make a version visible, once all that belongs to it is written."""
    finished = spark.createDataFrame([(version,)], "version bigint")
    finished.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/finished")


def write_version(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version under ``root`` and return its folder."""
    version = new_version()
    path = version_path(root, version)
    df.write.mode("errorifexists").format(fmt).save(path)
    finish_version(df.sparkSession, root, version)
    return path


def latest_path(spark: SparkSession, root: str) -> str:
    """Folder of the newest finished version under ``root``."""
    return version_path(root, spark.read.parquet(f"{root.rstrip('/')}/finished").agg(F.max("version")).first()[0])


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Rows of the newest finished version under ``root``, none if it is empty."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest_path(spark, root))
