"""Sales per day and product category, kept up to date from the order stream.

Each micro-batch leaves its own small table of partial sums in a folder of its own, which a
replay replaces. Reading adds them up, so a record that comes days late still corrects the
day on which the order was placed, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from docstream.functions.batching import utc_date
from docstream.functions.payload import utc_time
from docstream.operators import decode as D
from docstream.sources.archive import append_batch, read_archive
from docstream.streaming.jobs import Layout, split_batch, write_rejects

SALES_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("category", StringType()),
        StructField("n_lines", LongType()),
        StructField("units", LongType()),
        StructField("revenue", DoubleType()),
    ]
)
SUMS = ["n_lines", "units", "revenue"]
SOLD = ["product_name", "quantity", "price", "order_ts"]


def sales_by_day(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and revenue per day and category; a sum over nothing is NULL.

    The day is that of ``order_ts`` where it tells a time, else that of arrival. ``products``
    has ``match``, a product name in lower case without spaces around it, and ``category``.
    Lines are added up by name before the catalog is looked up.
    """
    day = utc_date(F.coalesce(utc_time("order_ts"), "arrival_ts")).alias("day")
    names = orders.groupBy(day, F.lower(F.trim("product_name")).alias("match")).agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
    )
    return add_up(names.join(products.select("match", "category"), "match", "left"))


def add_up(sales: DataFrame) -> DataFrame:
    return sales.groupBy("day", "category").agg(*[F.sum(c).alias(c) for c in SUMS])


class CategorySalesJob:
    """Add each micro-batch of orders to the daily sales of the catalog's categories."""

    name = "category-sales"

    def __init__(self, layout: Layout, products: DataFrame):
        self.layout = layout
        self.products = products

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        records, valid, rejected = split_batch(batch, D.ORDER_RECORD.only(*SOLD), self.layout.seen(self.name), batch_id, supplied=False)
        try:
            write_rejects(rejected, self.layout.quarantine(self.name), batch_id, ())
            if not valid.isEmpty():
                append_batch(sales_by_day(valid, self.products), self.layout.archive(self.name), batch_id, fmt="parquet")
        finally:
            records.unpersist()


def read_category_sales(spark: SparkSession, layout: Layout) -> DataFrame:
    """The totals of all micro-batches so far."""
    return add_up(read_archive(spark, layout.archive(CategorySalesJob.name), SALES_SCHEMA, fmt="parquet"))
