"""Decode landed stream records into typed rows, and set rejects aside.

A landed record has the envelope ``seq, partition_key, arrival_ts, data``. Rows
that share a ``seq`` are redelivered copies of one record and count once. The
payload in ``data`` is decoded by a :class:`RecordSpec` that names the integer,
number and text fields of one record kind.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.functions import payload as P
from docstream.functions.batching import batch_number

ENVELOPE = ("seq", "partition_key", "arrival_ts", "data")


@dataclass(frozen=True)
class RecordSpec:
    """Typed fields of one payload kind, in output column order."""

    columns: tuple[tuple[str, str], ...]  # (field name, "integer" | "number" | "text")
    key: str = "customer_id"
    profile: tuple[str, ...] = field(default_factory=tuple)  # fields an upsert may set

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def only(self, *names: str) -> RecordSpec:
        """The same record with no other fields than ``names``, for a reader that needs no more."""
        return replace(self, columns=tuple(c for c in self.columns if c[0] in names))

    def kind(self, name: str) -> str:
        return dict(self.columns)[name]

    def value(self, obj, name: str):
        kind = self.kind(name)
        if kind == "integer":
            return P.integer_field(obj, name)
        if kind == "number":
            return P.number_field(obj, name)
        return P.text_field(obj, name)

    def raw_columns(self, obj) -> list:
        """Each field's VARIANT and its type, extracted once so typing reads columns."""
        cols = []
        for n in self.names:
            v = P.field(obj, n)
            cols += [v.alias(f"_v_{n}"), F.schema_of_variant(v).alias(f"_t_{n}")]
        return cols

    def typed(self, name: str):
        """The typed value of a field from the columns :meth:`raw_columns` made."""
        v, t = F.col(f"_v_{name}"), F.col(f"_t_{name}")
        kind = self.kind(name)
        if kind == "integer":
            return P.integer_value(v, t).alias(name)
        if kind == "number":
            return P.number_value(v, t).alias(name)
        return P.text_value(v).alias(name)


# One order line as producers send it; order_ts, channel and note appear later in the stream.
ORDER_RECORD = RecordSpec(
    columns=(
        ("customer_id", "integer"),
        ("order_id", "integer"),
        ("product_name", "text"),
        ("quantity", "integer"),
        ("price", "number"),
        ("order_ts", "text"),
        ("channel", "text"),
        ("note", "text"),
    ),
)

# A full or partial customer profile; loyalty_tier appears later in the stream.
CUSTOMER_RECORD = RecordSpec(
    columns=(
        ("customer_id", "integer"),
        ("customer_name", "text"),
        ("email_id", "text"),
        ("country_id", "integer"),
        ("loyalty_tier", "text"),
    ),
    profile=("customer_name", "email_id", "country_id", "loyalty_tier"),
)

# The four order fields nested into a customer document, in element order.
ORDER_ELEMENT = ("order_id", "product_name", "quantity", "price")
# Profile fields that a customer archive row always sets.
ARCHIVED_PROFILE = ("customer_name", "email_id", "country_id")


def distinct_records(stream: DataFrame) -> DataFrame:
    """One row per ``seq``; copies of a redelivered record are identical, so any copy will do.

    Deduplicating on ``seq`` alone hashes one number per row; a distinct over all
    columns would hash and compare whole payloads and measured about three times
    slower.
    """
    return stream.dropDuplicates(["seq"])


def with_payload(stream: DataFrame, name: str = "_payload") -> DataFrame:
    """Add the parsed payload object (VARIANT, NULL for rejects).

    Of a key that an object repeats, the last value counts; the session is told so.
    """
    stream.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return stream.withColumn(name, P.parse_payload(F.col("data")))


def decode(
    stream: DataFrame,
    spec: RecordSpec,
    *,
    dedup: bool = True,
    keep: tuple[str, ...] = ("seq", "partition_key", "arrival_ts"),
    batch_no: bool = True,
    supplied: bool = False,
    copies_first: bool = False,
) -> DataFrame:
    """Valid records with typed fields.

    Copies are removed after parsing, which shuffles only the columns somebody reads. A
    caller that reads all of them asks for ``copies_first``: the payload is then the smaller.

    Output columns: ``keep`` envelope columns, ``batch_no`` (if asked), the spec's
    fields in order, and ``supplied`` (sorted profile fields the payload contains,
    null-valued ones included) when ``supplied`` is true.
    """
    obj = F.col("_payload")
    names = [*keep, *(["batch_no"] if batch_no else [])]
    front = [F.col(c) for c in dict.fromkeys([*keep, "seq"])]
    front += [batch_number("arrival_ts").alias("batch_no")] if batch_no else []
    out = [*names, *spec.names, *(["supplied"] if supplied else [])]
    if dedup and copies_first:
        stream, dedup = distinct_records(stream), False
    return _typed(with_payload(stream), spec, front, obj, dedup, supplied).where("valid").select(*out)


def _typed(parsed: DataFrame, spec: RecordSpec, front: list[Column], obj: Column, dedup: bool, supplied: bool) -> DataFrame:
    """Typed fields behind ``front`` and a ``valid`` flag, each record once.

    Copies are removed after parsing, so that only the columns somebody reads are
    shuffled, never the payload text.
    """
    extra = [P.supplied_fields(obj, list(spec.profile)).alias("supplied")] if supplied else []
    raw = parsed.select(*front, obj.isNotNull().alias("valid"), *spec.raw_columns(obj), *extra)
    others = [c for c in raw.columns if c not in spec.names]
    typed = raw.select(*others, *[spec.typed(n) for n in spec.names])
    return distinct_records(typed) if dedup else typed


def decode_all(stream: DataFrame, spec: RecordSpec, *, dedup: bool = True, supplied: bool = False) -> DataFrame:
    """Every distinct record: the envelope, ``batch_no``, a ``valid`` flag and the typed fields.

    Typed fields are NULL for rejects. One parse per record serves both the valid
    rows and the quarantine, which is what a streaming batch caches.
    """
    front = [*[F.col(c) for c in ENVELOPE], batch_number("arrival_ts").alias("batch_no")]
    typed = _typed(with_payload(stream), spec, front, F.col("_payload"), dedup, supplied)
    return typed.select(*ENVELOPE, "batch_no", "valid", *spec.names, *(["supplied"] if supplied else []))


def rejects(stream: DataFrame, *, dedup: bool = True) -> DataFrame:
    """Records whose payload is not exactly one JSON object, envelope unchanged."""
    bad = with_payload(stream).where(F.col("_payload").isNull()).select(*stream.columns)
    return distinct_records(bad) if dedup else bad


def decode_orders(stream: DataFrame, **kw) -> DataFrame:
    return decode(stream, ORDER_RECORD, **kw)


def decode_customers(stream: DataFrame, **kw) -> DataFrame:
    return decode(stream, CUSTOMER_RECORD, **kw)


def classify(stream: DataFrame, spec: RecordSpec, *, dedup: bool = True) -> DataFrame:
    """Every distinct record with a ``valid`` flag and the typed key (NULL for rejects).

    Used by monitors that count rejects and null keys side by side in one pass.
    """
    obj = F.col("_payload")
    records = with_payload(stream).select(
        *stream.columns,
        batch_number("arrival_ts").alias("batch_no"),
        obj.isNotNull().alias("valid"),
        spec.value(obj, spec.key).alias("key"),
    )
    return distinct_records(records) if dedup else records
