"""What the streaming jobs write beside the collection: further sinks, new fields, quarantines.

All records here are made up for the tests.
"""

import datetime as dt
import json

from docstream.functions.batching import STREAM_ORIGIN
from docstream.plans import records
from docstream.sources.streams import ENVELOPE_SCHEMA


def _batch(spark, first_seq, payloads):
    """One micro-batch of envelope rows, a second apart."""
    texts = [p if isinstance(p, str) else json.dumps(p) for p in payloads]
    rows = [(first_seq + i, "k", STREAM_ORIGIN + dt.timedelta(seconds=first_seq + i), text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_rejected_payloads_are_written(spark, small):
    rejects = records.quarantine(spark, small, "order")
    assert rejects.count() > 0 and all("-rejects-" in file for file in rejects.inputFiles())
