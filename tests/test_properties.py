"""Properties: batching does not change documents, patches are idempotent, the skew path is exact,
generators are reproducible, and approximate reports stay within their bounds."""

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docstream.functions.generate import generate_customers, generate_orders
from docstream.operators.nest import hot_keys, nest, nest_changed
from docstream.plans import reports
from tests.compare import spark_rows

ORDER_SCHEMA = "customer_id long, order_id long, product_name string, quantity long, price double"

order_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(1, 5)),
        st.sampled_from(["tea", "rice", None]),
        st.integers(1, 3),
        st.sampled_from([1.0, 2.5]),
    ),
    min_size=1,
    max_size=25,
)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(rows=order_rows, cuts=st.lists(st.integers(0, 25), max_size=4))
def test_batching_does_not_change_documents(spark, rows, cuts):
    """Applying batches one by one, latest patch per key winning, equals nesting everything at once."""
    bounds = sorted({0, len(rows), *[c for c in cuts if c <= len(rows)]})
    history = None
    latest = {}
    for lo, hi in zip(bounds, bounds[1:]):
        batch = spark.createDataFrame(rows[lo:hi], ORDER_SCHEMA)
        for r in nest_changed(history, batch).collect():
            latest[r["_id"]] = r["orders"]
        history = batch if history is None else history.unionByName(batch)
    whole = {r["_id"]: r["orders"] for r in nest(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert latest == whole


def test_skew_path_equals_single_level(spark):
    rows = [(7, i % 50, f"p{i % 13}", i % 4, float(i % 9)) for i in range(3000)]
    rows += [(k, k, "x", 1, 1.0) for k in range(1, 40)] + [(None, 1, "y", 1, 1.0)]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    plain = sorted(spark_rows(nest(df)))
    salted = sorted(spark_rows(nest(df, hot=hot_keys(df, "customer_id", 100), salt_buckets=8)))
    assert plain == salted
    assert dict((r[0], r[1]) for r in plain)[7] == 3001


def test_generated_customers_are_a_permutation(spark):
    a = spark_rows(generate_customers(spark, 1000, 42).select("customer_id", "customer_name", "email_id", "country_id"))
    ids = sorted(r[0] for r in a)
    assert ids == list(range(1, 1001))
    assert all(r[1] == f"CUSTOMER_{r[0]}" and r[2] == f"customer_{r[0]}@example.com" and r[3] == r[0] for r in a)


def test_generated_orders_ignore_partitioning(spark):
    products = spark.createDataFrame([(i, f"prod {i}") for i in range(7)], "product_no long, product_name string")
    one = generate_orders(spark, 2000, 30, products, 42)
    many = generate_orders(spark, 2000, 30, products.repartition(5), 42).repartition(13)
    assert sorted(spark_rows(one)) == sorted(spark_rows(many))
    stats = one.agg(
        F.min("order_id"), F.max("order_id"), F.min("customer_id"), F.max("customer_id"),
        F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"), F.count("*"),
    ).first()
    assert (stats[0], stats[1], stats[2], stats[3], stats[4], stats[5]) == (1, 100, 1, 30, 1, 10)
    assert 1.0 <= stats[6] and stats[7] <= 50.0 and stats[8] == 2000
    assert all(abs(round(r["price"] * 100) - r["price"] * 100) < 1e-6 for r in one.select("price").collect())


def _exact_sizes(spark, tables):
    keys = reports.I.order_keys(spark, tables).where(F.col("customer_id").isNotNull())
    return [r[0] for r in keys.groupBy("customer_id").count().select("count").collect()]


def test_approximate_reports_stay_in_bounds(spark, odd):
    sizes = sorted(_exact_sizes(spark, odd))
    q = reports.approx_array_size_quantiles(spark, odd).first()
    k = len(sizes)
    for p, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        target = p * k
        ranks = [i for i, s in enumerate(sizes, 1) if s == q[name]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * k + 1
    assert q["max_size"] == sizes[-1]

    records = reports.I.orders(spark, odd).where(F.col("customer_id").isNotNull())
    exact = collections.Counter()
    for r in records.select(reports.utc_date("arrival_ts").alias("d"), "customer_id").distinct().collect():
        exact[r["d"]] += 1
    for r in reports.approx_distinct_keys_per_day(spark, odd).collect():
        assert abs(r["est_keys"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_positions_of_a_hot_key_match_its_nested_array(spark):
    """A key holding most rows is numbered across partitions exactly as its sorted array."""
    from docstream.operators.nest import number_children

    rows = [(7, i % 97, f"p{i % 11}", i % 5, float(i % 3)) for i in range(4000)]
    rows += [(k, k, None, None, None) for k in range(1, 60)] + [(None, 1, "x", 1, 1.0), (7, None, None, None, None)]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    numbered = number_children(df, partitions=16)
    assert numbered.where("customer_id = 7").count() == 4002
    expected = nest(df).select(F.col("_id").alias("customer_id"), F.posexplode("orders").alias("position", "e")).select(
        "customer_id", F.col("position").cast("bigint"), "e.*"
    )
    assert sorted(spark_rows(numbered), key=repr) == sorted(spark_rows(expected), key=repr)
