"""Inferred payload schemas per stream, with how often each field is present and non-null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docstream.operators import decode as D
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.sources.schema import infer_fields


def payload_schema(spark: SparkSession, tables: str, stream: str) -> DataFrame:
    """``field, spark_type, n_present, n_nonnull`` for the valid payloads of one stream."""
    fields = infer_fields(D.distinct_records(I.landed(spark, tables, stream)))
    return spark.createDataFrame(fields, "field string, spark_type string, n_present bigint, n_nonnull bigint")


def order_payload_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Columns and types a schema-less order job would infer from the order payloads."""
    return payload_schema(spark, tables, "order")


def customer_payload_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Columns and types a schema-less customer job would infer from the customer payloads."""
    return payload_schema(spark, tables, "customer")


def _schema_sql(table: str) -> str:
    return f"""
WITH r AS (SELECT j FROM ({S.distinct_records(table)}) WHERE valid),
f AS (SELECT j, unnest(json_keys(j)) AS field FROM r),
k AS (SELECT field, json_type(j, '$."' || field || '"') AS t FROM f)
SELECT field,
  CASE WHEN bool_or(t = 'VARCHAR') THEN 'string'
       WHEN bool_and(t = 'NULL') THEN 'string'
       WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'NULL')) THEN 'bigint'
       WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')) THEN 'double'
       WHEN bool_and(t IN ('BOOLEAN', 'NULL')) THEN 'boolean'
       ELSE 'string' END AS spark_type,
  count(*) AS n_present, count(*) FILTER (WHERE t <> 'NULL') AS n_nonnull
FROM k GROUP BY field
"""


ORDER_PAYLOAD_SCHEMA_SQL = _schema_sql("order_stream")
CUSTOMER_PAYLOAD_SCHEMA_SQL = _schema_sql("customer_stream")
