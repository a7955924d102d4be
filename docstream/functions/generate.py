"""Stand-in customers and orders, generated in parallel and reproducible from a seed.

Every value is a pure function of the seed and the row number, so the output
does not depend on partitioning or on which executor computes a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Largest product list that is broadcast to the draws instead of joined by shuffle.
BROADCAST_PRODUCTS = 100_000


def draw(seed: int, name: str, row: Column, n: Column | int) -> Column:
    """A uniform draw in ``0 .. n-1`` for ``row``, independent for each ``name``."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), row), n.cast("bigint"))


def shuffle_multiplier(n: int, seed: int) -> int:
    """A multiplier coprime with ``n``, so ``i -> (a * i + b) mod n`` is a permutation of ``0..n-1``.

    It stays below ``2**31`` so ``a * i`` cannot overflow for ``n`` below ``2**32``.
    """
    if n <= 1:
        return 1
    a = (seed * 2654435761 + n // 2 + 1) % min(n, 2**31)
    a = max(a, 1)
    while math.gcd(a, n) != 1:
        a += 1
    return a


def generate_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` customers with ids ``1..n`` in a seed-decided order, and derived fields."""
    a = shuffle_multiplier(n, seed)
    b = seed % max(n, 1)
    ids = spark.range(n).select(
        F.col("id").alias("row_no"),
        (F.pmod(F.col("id") * F.lit(a) + F.lit(b), F.lit(n)) + 1).alias("customer_id"),
    )
    name = F.concat(F.lit("CUSTOMER_"), F.col("customer_id").cast("string"))
    return ids.select(
        "row_no",
        "customer_id",
        name.alias("customer_name"),
        F.concat(F.lower(name), F.lit("@example.com")).alias("email_id"),
        F.col("customer_id").alias("country_id"),
    )


def generate_orders(spark: SparkSession, n: int, customers: Column | int, products: DataFrame, seed: int) -> DataFrame:
    """``n`` orders of independent uniform draws.

    ``order_id`` in 1..100 (so ids repeat), ``customer_id`` in 1..``customers``, a
    product from ``products`` (columns ``product_no`` 0..P-1 and ``product_name``),
    ``quantity`` in 1..10 and ``price`` in 1.00..50.00 in whole cents.
    """
    n_products = products.count()
    row = F.col("id")
    draws = spark.range(n).select(
        row.alias("row_no"),
        (draw(seed, "order_id", row, 100) + 1).alias("order_id"),
        (draw(seed, "customer_id", row, customers) + 1).alias("customer_id"),
        draw(seed, "product", row, n_products).alias("product_no"),
        (draw(seed, "quantity", row, 10) + 1).alias("quantity"),
        ((draw(seed, "price", row, 4901) + 100) / F.lit(100.0)).alias("price"),
    )
    # A product list is normally a small catalog; broadcast it only when its size is checked.
    small = n_products <= BROADCAST_PRODUCTS
    joined = draws.join(F.broadcast(products) if small else products, "product_no")
    return joined.select("row_no", "order_id", "customer_id", "product_name", "quantity", "price")
