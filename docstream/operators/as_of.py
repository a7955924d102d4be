"""Join rows with the values that held when each of them arrived.

Values change by partial updates: each update sets some fields, and a field keeps
its value until an update that names it. A key may have very many rows, so no key is
followed from beginning to end in one task. Time is cut into spans; one row for each
key and span carries the values into the span, and only inside a span are rows and
updates put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.functions.batching import batch_number


def with_values_as_of(
    rows: DataFrame,
    updates: DataFrame,
    key: str,
    at: str,
    fields: Sequence[str],
    *,
    seq: str = "seq",
    supplied: str = "supplied",
    span_seconds: int = 86_400,
) -> DataFrame:
    """``rows`` with ``fields`` as the updates up to and including each row's time ``at`` left them.

    An update has ``key``, ``at``, ``seq``, the ``fields`` and ``supplied``, the names of those it
    sets. Of several that set a field the highest ``seq`` counts. Updates without a time hold
    from the beginning. Rows without a key, or before any update, stay, with NULL fields.
    """
    span = batch_number(at, seconds=span_seconds).alias("_span")
    set_by = [F.when(F.array_contains(supplied, f), F.struct(F.col(seq), F.col(f))).alias(f"_new_{f}") for f in fields]
    changes = updates.where(F.col(key).isNotNull()).select(key, at, span, *set_by)
    placed = rows.select("*", span, F.lit(True).alias("_row"))

    newest = [F.max(f"_new_{f}").alias(f"_new_{f}") for f in fields]
    spans = changes.drop(at).unionByName(placed.select(key, "_span"), allowMissingColumns=True).groupBy(key, "_span").agg(*newest)
    earlier = Window.partitionBy(key).orderBy(F.col("_span").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", *[F.max(f"_new_{f}").over(earlier).alias(f"_old_{f}") for f in fields])

    # Rows of the same time are peers: an update counts for rows that arrive with it.
    inside = Window.partitionBy(key, "_span").orderBy(at)
    ordered = placed.unionByName(changes.where(F.col(at).isNotNull()), allowMissingColumns=True)
    ordered = ordered.withColumns({f"_new_{f}": F.max(f"_new_{f}").over(inside) for f in fields}).where("_row")
    values = [F.greatest(f"_new_{f}", f"_old_{f}")[f].alias(f) for f in fields]
    return ordered.join(carried, [key, "_span"], "left").select(*[F.col(c) for c in rows.columns], *values)
