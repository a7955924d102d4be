"""Reports over the streams and archives: volumes, redeliveries, payload drift, keys and skew.

None of these writes anything; each is one or two aggregations over the input
tables, with map-side partial aggregation and no per-key lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstream.functions import payload as P
from docstream.functions.batching import batch_number, utc_date
from docstream.operators import decode as D
from docstream.plans import inputs as I
from docstream.plans import sql_parts as S
from docstream.session import scratch_root
from docstream.sources.tables import read_table

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def _both_streams(spark: SparkSession, tables: str, build) -> DataFrame:
    parts = [build(I.landed(spark, tables, s)).select(F.lit(s).alias("stream"), "*") for s in ("order", "customer")]
    return parts[0].unionByName(parts[1])


def batch_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows, distinct records and valid records per stream and 100-second batch."""

    def per_stream(landed: DataFrame) -> DataFrame:
        # Payloads are judged where they are read, so that only numbers are shuffled.
        valid = P.parse_payload(F.col("data")).isNotNull().cast("int")
        rows = landed.select("seq", batch_number("arrival_ts").alias("batch_no"), valid.alias("valid"))
        return (
            rows.groupBy("seq")
            .agg(F.count("*").alias("copies"), F.min("batch_no").alias("batch_no"), F.max("valid").alias("valid"))
            .groupBy("batch_no")
            .agg(
                F.sum("copies").alias("n_rows"),
                F.count("*").alias("n_records"),
                F.sum("valid").cast("bigint").alias("n_valid"),
            )
        )

    return _both_streams(spark, tables, per_stream)


BATCH_ROW_COUNTS_SQL = f"""
WITH l AS (
  SELECT 'order' AS stream, seq, {S.batch_no()} AS batch_no, {S.valid_payload()} AS valid FROM order_stream
  UNION ALL
  SELECT 'customer', seq, {S.batch_no()}, {S.valid_payload()} FROM customer_stream)
SELECT stream, batch_no, count(*) AS n_rows, count(DISTINCT seq) AS n_records,
       count(DISTINCT CASE WHEN valid THEN seq END) AS n_valid
FROM l GROUP BY 1, 2
"""


def redelivered_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records the stream delivered more than once, with their number of copies."""
    return _both_streams(
        spark,
        tables,
        lambda landed: landed.groupBy("seq").agg(F.count("*").alias("n_copies")).where(F.col("n_copies") > 1),
    )


REDELIVERED_RECORDS_SQL = """
SELECT 'order' AS stream, seq, count(*) AS n_copies FROM order_stream GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'customer', seq, count(*) FROM customer_stream GROUP BY seq HAVING count(*) > 1
"""


def producer_resends(spark: SparkSession, tables: str, within_seconds: int = 10) -> DataFrame:
    """Records whose key and payload an earlier record repeated at most ``within_seconds`` before.

    Records are grouped by (key, payload) and ordered by arrival; a range frame of
    ``within_seconds`` holds the candidates, so the work per record is bounded by
    how many identical payloads arrive within those seconds.
    """

    def per_stream(landed: DataFrame) -> DataFrame:
        records = D.distinct_records(landed).select(
            "seq", "partition_key", "data", "arrival_ts", F.unix_micros("arrival_ts").alias("_t")
        )
        w = (
            Window.partitionBy("partition_key", "data")
            .orderBy("_t")
            .rangeBetween(-within_seconds * 1_000_000, 0)
        )
        earlier = F.collect_list(F.struct(F.col("seq").alias("s"), F.col("_t").alias("t"))).over(w)
        cands = F.filter(earlier, lambda e: e["s"] < F.col("seq"))
        best = F.array_max(F.transform(cands, lambda e: F.struct(e["s"].alias("s"), e["t"].alias("t"))))
        return (
            records.select("seq", "_t", best.alias("_best"))
            .where(F.col("_best").isNotNull())
            .select(
                "seq",
                F.col("_best.s").alias("original_seq"),
                ((F.col("_t") - F.col("_best.t")) / F.lit(1_000_000.0)).alias("gap_s"),
            )
        )

    return _both_streams(spark, tables, per_stream)


PRODUCER_RESENDS_SQL = """
WITH r AS (
  SELECT DISTINCT 'order' AS stream, seq, partition_key, data, arrival_ts FROM order_stream
  UNION ALL
  SELECT DISTINCT 'customer', seq, partition_key, data, arrival_ts FROM customer_stream),
m AS (
  SELECT a.stream, a.seq, max(b.seq) AS original_seq
  FROM r a JOIN r b ON a.stream = b.stream AND a.partition_key = b.partition_key AND a.data = b.data
   AND b.seq < a.seq AND b.arrival_ts <= a.arrival_ts AND b.arrival_ts >= a.arrival_ts - INTERVAL 10 SECOND
  GROUP BY 1, 2)
SELECT m.stream, m.seq, m.original_seq,
       (epoch_us(a.arrival_ts) - epoch_us(b.arrival_ts)) / 1000000.0 AS gap_s
FROM m JOIN r a ON a.stream = m.stream AND a.seq = m.seq
       JOIN r b ON b.stream = m.stream AND b.seq = m.original_seq
"""


def _payload_fields(landed: DataFrame) -> DataFrame:
    """One row per (record, top-level field) of valid distinct payloads: field, kind, batch_no."""
    records = D.distinct_records(landed)
    obj = P.parse_payload(F.col("data"))
    as_map = F.try_variant_get(obj, "$", "map<string,variant>")
    exploded = records.select(batch_number("arrival_ts").alias("batch_no"), F.explode(as_map).alias("field", "value"))
    return exploded.select("batch_no", "field", P.json_kind(F.col("value")).alias("json_type"))


def payload_field_types(spark: SparkSession, tables: str) -> DataFrame:
    """Per stream and payload field, how many payloads carry each JSON type."""
    return _both_streams(
        spark,
        tables,
        lambda landed: _payload_fields(landed).groupBy("field", "json_type").agg(F.count("*").alias("n")),
    )


_FIELD_KINDS_SQL = f"""
WITH r AS (
  SELECT 'order' AS stream, batch_no, j FROM ({S.distinct_records('order_stream')}) WHERE valid
  UNION ALL
  SELECT 'customer', batch_no, j FROM ({S.distinct_records('customer_stream')}) WHERE valid),
f AS (SELECT stream, batch_no, j, unnest(json_keys(j)) AS field FROM r),
k AS (SELECT stream, batch_no, field,
        CASE json_type(j, '$."' || field || '"')
          WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
          WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
          WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS json_type
      FROM f)
"""

PAYLOAD_FIELD_TYPES_SQL = _FIELD_KINDS_SQL + "SELECT stream, field, json_type, count(*) AS n FROM k GROUP BY 1, 2, 3"


def schema_drift_first_seen(spark: SparkSession, tables: str) -> DataFrame:
    """First and last arrival batch of each payload field per stream, and how many payloads had it."""
    return _both_streams(
        spark,
        tables,
        lambda landed: _payload_fields(landed)
        .groupBy("field")
        .agg(F.min("batch_no").alias("first_batch"), F.max("batch_no").alias("last_batch"), F.count("*").alias("n_present")),
    )


SCHEMA_DRIFT_FIRST_SEEN_SQL = _FIELD_KINDS_SQL + (
    "SELECT stream, field, min(batch_no) AS first_batch, max(batch_no) AS last_batch, count(*) AS n_present FROM k GROUP BY 1, 2"
)


def order_archive_batch_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct rows and distinct keys per batch of the inherited order archive."""
    archive = I.order_archive(spark, tables)
    distinct_rows = archive.groupBy(*archive.columns).agg(F.count("*").alias("copies"))
    return distinct_rows.groupBy("batch_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.count_distinct("customer_id").alias("n_keys"),
    )


ORDER_ARCHIVE_BATCH_SIZES_SQL = """
WITH d AS (SELECT customer_id, order_id, price, product_name, quantity, batch_id, count(*) AS copies
           FROM order_archive GROUP BY ALL)
SELECT batch_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct, count(DISTINCT customer_id) AS n_keys
FROM d GROUP BY batch_id
"""


def _stream_keys(spark: SparkSession, tables: str, stream: str) -> DataFrame:
    """``customer_id`` of every valid distinct record of one stream (NULL kept)."""
    return D.decode(I.landed(spark, tables, stream), I.SPECS[stream], keep=(), batch_no=False).select("customer_id")


def ids_beyond_int_range(spark: SparkSession, tables: str) -> DataFrame:
    """Customer ids a 32-bit mapping would turn into NULL, with how many rows carry each."""
    ids = (
        I.customer_archive(spark, tables).select(F.col("_id").alias("id"))
        .unionByName(I.order_archive(spark, tables).select(F.col("customer_id").alias("id")))
        .unionByName(_stream_keys(spark, tables, "order").select(F.col("customer_id").alias("id")))
        .unionByName(_stream_keys(spark, tables, "customer").select(F.col("customer_id").alias("id")))
    )
    outside = ids.where(~F.col("id").between(INT32_MIN, INT32_MAX))
    return outside.groupBy(F.col("id").alias("_id")).agg(F.count("*").alias("n_rows"))


IDS_BEYOND_INT_RANGE_SQL = f"""
WITH ids AS (
  SELECT _id AS id FROM customer_archive
  UNION ALL SELECT customer_id FROM order_archive
  UNION ALL SELECT customer_id FROM ({S.ORDER_RECORDS})
  UNION ALL SELECT customer_id FROM ({S.CUSTOMER_RECORDS}))
SELECT id AS _id, count(*) AS n_rows FROM ids WHERE id NOT BETWEEN {INT32_MIN} AND {INT32_MAX} GROUP BY id
"""


def null_key_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records that are archived but never reach a document because their key is NULL."""

    def null_count(df: DataFrame, col: str, source: str) -> DataFrame:
        return df.agg(F.count_if(F.col(col).isNull()).alias("n_records")).select(F.lit(source).alias("source"), "n_records")

    archive_records = D.distinct_records(I.customer_archive(spark, tables))
    parts = [
        null_count(_stream_keys(spark, tables, "order"), "customer_id", "order_stream"),
        null_count(_stream_keys(spark, tables, "customer"), "customer_id", "customer_stream"),
        null_count(I.order_archive(spark, tables), "customer_id", "order_archive"),
        null_count(archive_records, "_id", "customer_archive"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NULL_KEY_RECORDS_SQL = f"""
SELECT 'order_stream' AS source, count(*) FILTER (WHERE customer_id IS NULL) AS n_records FROM ({S.ORDER_RECORDS})
UNION ALL SELECT 'customer_stream', count(*) FILTER (WHERE customer_id IS NULL) FROM ({S.CUSTOMER_RECORDS})
UNION ALL SELECT 'order_archive', count(*) FILTER (WHERE customer_id IS NULL) FROM order_archive
UNION ALL SELECT 'customer_archive', count(*) FILTER (WHERE _id IS NULL) FROM (SELECT DISTINCT ON (seq) * FROM customer_archive)
"""


def reused_order_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Order ids that more than one customer uses."""
    rows = I.order_archive(spark, tables).select("order_id", "customer_id").unionByName(
        I.orders(spark, tables).select("order_id", "customer_id")
    )
    per_id = (
        rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("customer_id").alias("n_customers"), F.count("*").alias("n_rows"))
    )
    return per_id.where(F.col("n_customers") >= 2)


REUSED_ORDER_IDS_SQL = f"""
WITH r AS (SELECT order_id, customer_id FROM order_archive UNION ALL SELECT order_id, customer_id FROM ({S.ORDER_RECORDS}))
SELECT order_id, count(DISTINCT customer_id) AS n_customers, count(*) AS n_rows
FROM r WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""


def _array_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Elements per non-null key: archive rows plus valid order records."""
    keys = I.order_keys(spark, tables).where(F.col("customer_id").isNotNull())
    return keys.groupBy(F.col("customer_id").alias("_id")).agg(F.count("*").alias("n_orders"))


def hot_key_report(spark: SparkSession, tables: str, top: int = 20) -> DataFrame:
    """The ``top`` customers with the largest order arrays, and their share of all elements.

    The per-key sizes (one row per key) are checkpointed to the session's shared
    checkpoint folder, so the total and the top-n read them instead of decoding
    the stream twice.
    """
    scratch_root(spark)
    sizes = _array_sizes(spark, tables).checkpoint()
    total = sizes.agg(F.sum("n_orders")).scalar()
    leaders = sizes.orderBy(F.col("n_orders").desc(), F.col("_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("n_orders").desc(), F.col("_id").asc()))
    return leaders.select(
        rank.cast("int").alias("rank"), "_id", "n_orders", (F.col("n_orders") / total).cast("double").alias("share")
    )


_ARRAY_SIZES_SQL = f"""
sizes AS (SELECT customer_id AS _id, count(*) AS n_orders FROM (
  SELECT customer_id FROM order_archive UNION ALL SELECT customer_id FROM ({S.ORDER_RECORDS}))
  WHERE customer_id IS NOT NULL GROUP BY 1)
"""

HOT_KEY_REPORT_SQL = f"""
WITH {_ARRAY_SIZES_SQL}
SELECT CAST(row_number() OVER (ORDER BY n_orders DESC, _id) AS INTEGER) AS rank, _id, n_orders,
       n_orders / (SELECT sum(n_orders) FROM sizes) AS share
FROM sizes ORDER BY n_orders DESC, _id LIMIT 20
"""


def document_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: elements, distinct order ids, units and value of the final order array."""
    elements = I.order_elements(spark, tables).where(F.col("customer_id").isNotNull())
    return elements.groupBy(F.col("customer_id").alias("_id")).agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("order_id").alias("n_order_ids"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("total_value"),
    )


DOCUMENT_SUMMARY_SQL = f"""
WITH e AS (SELECT customer_id, order_id, quantity, price FROM order_archive
           UNION ALL SELECT customer_id, order_id, quantity, price FROM ({S.ORDER_RECORDS}))
SELECT customer_id AS _id, count(*) AS n_orders, count(DISTINCT order_id) AS n_order_ids,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(quantity * price) AS total_value
FROM e WHERE customer_id IS NOT NULL GROUP BY 1
"""


def late_order_records(spark: SparkSession, tables: str, delay_seconds: int = 3600) -> DataFrame:
    """Order records that arrived more than ``delay_seconds`` after their own order time."""
    records = I.orders(spark, tables)
    lateness = (F.unix_micros("arrival_ts") - F.unix_micros("_order_ts")) / F.lit(1_000_000.0)
    return (
        records.withColumn("_order_ts", P.utc_time("order_ts"))
        .where(F.col("_order_ts").isNotNull())
        .select("seq", "customer_id", "order_id", F.col("_order_ts").alias("order_ts"), "arrival_ts", lateness.alias("lateness_s"))
        .where(F.col("lateness_s") > delay_seconds)
    )


LATE_ORDER_RECORDS_SQL = f"""
WITH r AS (SELECT seq, customer_id, order_id, arrival_ts,
             CASE WHEN regexp_full_match(order_ts, '{P.UTC_TIME_TEXT[1:-1]}') THEN TRY_CAST(order_ts AS TIMESTAMPTZ) END AS ots
           FROM ({S.ORDER_RECORDS}))
SELECT seq, customer_id, order_id, ots AS order_ts, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(ots)) / 1000000.0 AS lateness_s
FROM r WHERE ots IS NOT NULL AND (epoch_us(arrival_ts) - epoch_us(ots)) / 1000000.0 > 3600
"""


def orders_only_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Customers with orders whose profile never arrived."""
    sizes = _array_sizes(spark, tables)
    profiles = _profile_keys(spark, tables)
    return sizes.join(profiles, "_id", "left_anti")


def _profile_keys(spark: SparkSession, tables: str) -> DataFrame:
    return (
        I.customer_archive(spark, tables).select("_id")
        .unionByName(_stream_keys(spark, tables, "customer").select(F.col("customer_id").alias("_id")))
        .where(F.col("_id").isNotNull())
        .distinct()
    )


ORDERS_ONLY_DOCUMENTS_SQL = f"""
WITH {_ARRAY_SIZES_SQL}
SELECT _id, n_orders FROM sizes
WHERE _id NOT IN (SELECT _id FROM customer_archive WHERE _id IS NOT NULL)
  AND _id NOT IN (SELECT customer_id FROM ({S.CUSTOMER_RECORDS}) WHERE customer_id IS NOT NULL)
"""


def profile_only_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Customers with a profile and no order at all."""
    archived = D.distinct_records(I.customer_archive(spark, tables)).select("_id")
    streamed = _stream_keys(spark, tables, "customer").select(F.col("customer_id").alias("_id"))
    counts = (
        archived.unionByName(streamed)
        .where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.count("*").alias("n_profile_records"))
    )
    ordered = I.order_keys(spark, tables).select(F.col("customer_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return counts.join(ordered, "_id", "left_anti")


PROFILE_ONLY_DOCUMENTS_SQL = f"""
WITH p AS (SELECT _id FROM (SELECT DISTINCT ON (seq) * FROM customer_archive)
           UNION ALL SELECT customer_id FROM ({S.CUSTOMER_RECORDS})),
o AS (SELECT customer_id FROM order_archive WHERE customer_id IS NOT NULL
      UNION SELECT customer_id FROM ({S.ORDER_RECORDS}) WHERE customer_id IS NOT NULL)
SELECT _id, count(*) AS n_profile_records FROM p
WHERE _id IS NOT NULL AND _id NOT IN (SELECT customer_id FROM o) GROUP BY 1
"""


def customer_updates_before_insert(spark: SparkSession, tables: str) -> DataFrame:
    """New customers whose first valid record is a partial update."""
    records = I.customers(spark, tables).where(F.col("customer_id").isNotNull())
    first = records.groupBy(F.col("customer_id").alias("_id")).agg(
        F.min("seq").alias("first_seq"), F.min_by("supplied", "seq").alias("_supplied")
    )
    full = F.array(*[F.lit(f) for f in sorted(D.ARCHIVED_PROFILE)])
    missing = F.array_sort(F.array_except(full, F.col("_supplied")))
    known = I.customer_archive(spark, tables).select("_id").where(F.col("_id").isNotNull())
    return (
        first.select("_id", "first_seq", missing.alias("missing"))
        .where(F.size("missing") > 0)
        .join(known, "_id", "left_anti")
    )


CUSTOMER_UPDATES_BEFORE_INSERT_SQL = f"""
WITH r AS ({S.CUSTOMER_RECORDS}),
f AS (SELECT customer_id AS _id, min(seq) AS first_seq, arg_min(supplied, seq) AS s FROM r WHERE customer_id IS NOT NULL GROUP BY 1),
m AS (SELECT _id, first_seq, list_sort(list_filter(['country_id', 'customer_name', 'email_id'], lambda x: NOT list_contains(s, x))) AS missing FROM f)
SELECT _id, first_seq, missing FROM m
WHERE len(missing) > 0 AND _id NOT IN (SELECT _id FROM customer_archive WHERE _id IS NOT NULL)
"""


def same_batch_profile_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch and customer, profile fields that two records of the batch set differently."""
    records = I.customers(spark, tables).where(F.col("customer_id").isNotNull())
    fields = sorted(D.CUSTOMER_RECORD.profile)
    aggs = [F.count("*").alias("n_records")]
    for f in fields:
        has = F.array_contains("supplied", f)
        value = F.when(has, F.col(f).cast("string"))
        aggs += [
            F.count_if(has).alias(f"_p_{f}"),
            F.count(value).alias(f"_v_{f}"),
            F.min(value).alias(f"_lo_{f}"),
            F.max(value).alias(f"_hi_{f}"),
        ]
    grouped = records.groupBy("batch_no", F.col("customer_id").alias("_id")).agg(*aggs)
    conflict = {
        f: ((F.col(f"_v_{f}") > 0) & (F.col(f"_v_{f}") < F.col(f"_p_{f}"))) | (F.col(f"_lo_{f}") != F.col(f"_hi_{f}"))
        for f in fields
    }
    names = F.filter(F.array(*[F.when(conflict[f], F.lit(f)) for f in fields]), lambda x: x.isNotNull())
    return grouped.select("batch_no", "_id", names.alias("fields"), "n_records").where(F.size("fields") > 0)


SAME_BATCH_PROFILE_CONFLICTS_SQL = f"""
WITH r AS ({S.CUSTOMER_RECORDS}),
g AS (SELECT batch_no, customer_id AS _id, count(*) AS n_records,
  """ + ",\n  ".join(
    f"(count(*) FILTER (WHERE has_{f}) > 0 AND (count(DISTINCT {f}::VARCHAR) FILTER (WHERE has_{f}) > 1 OR "
    f"(count({f}) FILTER (WHERE has_{f}) > 0 AND count({f}) FILTER (WHERE has_{f}) < count(*) FILTER (WHERE has_{f})))) AS c_{f}"
    for f in S.PROFILE_FIELDS
) + f"""
  FROM r WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT batch_no, _id, list_filter([{', '.join(f"CASE WHEN c_{f} THEN '{f}' END" for f in S.PROFILE_FIELDS)}], lambda x: x IS NOT NULL) AS fields, n_records
FROM g WHERE c_country_id OR c_customer_name OR c_email_id OR c_loyalty_tier
"""


def approx_distinct_keys_per_day(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per UTC day (HyperLogLog++, ``rsd`` relative error)."""
    records = I.orders(spark, tables)
    return records.groupBy(utc_date("arrival_ts").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_keys")
    )


def approx_heavy_hitter_keys(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of a day's keyed order records.

    Counts per (day, key) are combined map-side before the shuffle, so a hot key
    sends one partial count per partition, and the day totals come from the same
    counts. The counts are exact, which meets any error bound.
    """
    records = I.orders(spark, tables).where(F.col("customer_id").isNotNull())
    counts = records.groupBy(utc_date("arrival_ts").alias("day"), "customer_id").agg(F.count("*").alias("n"))
    totals = counts.groupBy("day").agg(F.sum("n").alias("day_total"))
    return (
        counts.join(totals, "day")
        .where(F.col("n") >= F.lit(min_share) * F.col("day_total"))
        .select("day", "customer_id", F.col("n").cast("double").alias("est_records"))
    )


APPROX_HEAVY_HITTER_KEYS_SQL = f"""
WITH r AS (SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, customer_id FROM ({S.ORDER_RECORDS}) WHERE customer_id IS NOT NULL),
c AS (SELECT day, customer_id, count(*) AS n FROM r GROUP BY 1, 2),
t AS (SELECT day, sum(n) AS day_total FROM c GROUP BY 1)
SELECT day, customer_id, CAST(n AS DOUBLE) AS est_records FROM c JOIN t USING (day) WHERE n >= 0.01 * day_total
"""


def approx_array_size_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of document array sizes, and the exact maximum."""
    sizes = _array_sizes(spark, tables)
    q = F.percentile_approx("n_orders", [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(q.alias("q"), F.max("n_orders").alias("max_size")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_size").cast("bigint"),
    )


def product_name_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Every product name order lines use, matched to the catalog ignoring case and surrounding spaces.

    Names are first reduced to one row each with their line counts, so the join
    sees distinct names only.
    """
    names = I.order_archive(spark, tables).select("product_name").unionByName(I.orders(spark, tables).select("product_name"))
    per_name = names.groupBy("product_name").agg(F.count("*").alias("n_lines"))
    catalog = read_table(spark, tables, I.PRODUCT_CATALOG).select(
        F.lower(F.trim("product_name")).alias("_match"), "product_id", "category"
    )
    keyed = per_name.withColumn("_match", F.lower(F.trim("product_name")))
    matched = keyed.join(catalog, "_match", "left")
    return matched.select("product_name", "product_id", "category", "n_lines")


PRODUCT_NAME_MATCHES_SQL = f"""
WITH n AS (SELECT product_name, count(*) AS n_lines FROM (
  SELECT product_name FROM order_archive UNION ALL SELECT product_name FROM ({S.ORDER_RECORDS})) GROUP BY 1)
SELECT n.product_name, c.product_id, c.category, n.n_lines
FROM n LEFT JOIN product_catalog c ON lower(trim(n.product_name)) = lower(trim(c.product_name))
"""


def profile_field_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every value the customer stream supplied for each profile field, as an audit trail.

    One row per valid record and profile field it contains (a supplied null
    included), with the value as text, its seq and arrival batch, and ``current``
    telling whether it is the value the collection holds now (the highest seq
    supplying that field). The latest seq per key and field is an aggregate joined
    back on both columns, so no key's rows are gathered into one window task.
    """
    records = I.customers(spark, tables).where(F.col("customer_id").isNotNull())
    fields = sorted(D.CUSTOMER_RECORD.profile)
    entries = F.array(
        *[
            F.when(F.array_contains("supplied", f), F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")))
            for f in fields
        ]
    )
    history = records.select(
        F.col("customer_id").alias("_id"), "seq", "batch_no", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")
    ).select("_id", F.col("e.field").alias("field"), F.col("e.value").alias("value"), "seq", "batch_no")
    latest = history.groupBy("_id", "field").agg(F.max("seq").alias("_latest"))
    return history.join(latest, ["_id", "field"]).select(
        "_id", "field", "value", "seq", "batch_no", (F.col("seq") == F.col("_latest")).alias("current")
    )


PROFILE_FIELD_HISTORY_SQL = f"""
WITH c AS ({S.CUSTOMER_RECORDS}),
h AS (
  SELECT customer_id AS _id, 'country_id' AS field, CAST(country_id AS VARCHAR) AS value, seq, batch_no FROM c WHERE customer_id IS NOT NULL AND has_country_id
  UNION ALL SELECT customer_id, 'customer_name', customer_name, seq, batch_no FROM c WHERE customer_id IS NOT NULL AND has_customer_name
  UNION ALL SELECT customer_id, 'email_id', email_id, seq, batch_no FROM c WHERE customer_id IS NOT NULL AND has_email_id
  UNION ALL SELECT customer_id, 'loyalty_tier', loyalty_tier, seq, batch_no FROM c WHERE customer_id IS NOT NULL AND has_loyalty_tier)
SELECT _id, field, value, seq, batch_no, seq = max(seq) OVER (PARTITION BY _id, field) AS current FROM h
"""
