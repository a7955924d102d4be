"""A hand-worked three-batch scenario, checked through the operators and the streaming jobs.

All records here are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docstream.functions.batching import STREAM_ORIGIN
from docstream.operators.decode import decode_orders
from docstream.operators.nest import extend_history, nest_changed

ORDERS = [  # batch, order_id, customer_id, product_name, quantity, price
    (0, 10, 1, "tea", 1, 2.5),
    (0, 11, 2, "rice", 2, 4.0),
    (1, 12, 1, "oats", 3, 1.25),
    (1, 10, 1, "salt", 1, 1.0),
    (1, 13, None, "figs", 1, 9.99),
    (2, 14, 1, "milk", 2, 3.1),
    (2, 15, 4, "tea", 5, 2.5),
    (2, 15, 4, "tea", 5, 2.5),
]
CUSTOMERS = [  # batch, payload
    (0, {"customer_id": 1, "customer_name": "CUSTOMER_1", "email_id": "customer_1@example.com", "country_id": 1}),
    (0, {"customer_id": 3, "customer_name": "CUSTOMER_3", "email_id": "customer_3@example.com", "country_id": 3}),
    (1, {"customer_id": 2, "customer_name": "CUSTOMER_2", "email_id": "old@example.com", "country_id": 2}),
    (1, {"customer_id": 2, "customer_name": "CUSTOMER_2", "email_id": "customer_2@example.com", "country_id": 2}),
    (2, {"customer_id": 1, "email_id": None}),
]
EMITTED = {  # order ids of the arrays each batch emits
    "semi": [{1: [10], 2: [11]}, {1: [10, 10, 12]}, {1: [10, 10, 12, 14], 4: [15, 15]}],
    "inner": [{1: [10], 2: [11]}, {1: [10, 10, 10, 10, 12, 12]}, {1: [10, 10, 12, 14], 4: [15, 15, 15, 15]}],
}
FINAL = {
    1: ("CUSTOMER_1", None, 1, [10, 10, 12, 14]),
    2: ("CUSTOMER_2", "customer_2@example.com", 2, [11]),
    3: ("CUSTOMER_3", "customer_3@example.com", 3, None),
    4: (None, None, None, [15, 15]),
}


def _landed(spark, rows):
    """Envelope rows, one arrival batch apart, with increasing seq."""
    out = []
    for seq, (batch, payload) in enumerate(rows):
        ts = STREAM_ORIGIN + dt.timedelta(seconds=100 * batch + 1 + seq)
        key = payload.get("customer_id")
        out.append((seq, str(key) if key is not None else "None", ts, json.dumps(payload)))
    return spark.createDataFrame(out, "seq long, partition_key string, arrival_ts timestamp, data string")


def _order_stream(spark):
    fields = ["order_id", "customer_id", "product_name", "quantity", "price"]
    return _landed(spark, [(r[0], dict(zip(fields, r[1:]))) for r in ORDERS])


def _ids(rows):
    return {r["_id"]: [e["order_id"] for e in r["orders"]] for r in rows}


@pytest.mark.parametrize("how", ["semi", "inner"])
def test_each_batch_emits_rebuilt_arrays(spark, how):
    decoded = decode_orders(_order_stream(spark)).select("batch_no", "customer_id", "order_id", "product_name", "quantity", "price")
    history = None
    for batch, expected in enumerate(EMITTED[how]):
        current = decoded.where(F.col("batch_no") == batch)
        emitted = nest_changed(history, current.drop("batch_no"), how=how)
        assert _ids(emitted.collect()) == expected
        history = extend_history(history, current.drop("batch_no"))
