"""Infer payload schemas from the values themselves.

A job with no declared schema takes the types its payloads show: integers of any size
give ``bigint``, integers and fractions ``double``, any string makes the field ``string``,
a field that is always null is ``string``, and objects and arrays have their contents merged by
the same rules. Names are case-sensitive. Every level of nesting is one aggregation of
the kinds of values seen at each path; only the paths, which make up the schema, reach the
driver.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.functions.payload import json_kind, parse_payload

# The path of an array's elements ends in ELEMENT, that of an object's field in FIELD and its name.
ELEMENT, FIELD = "[]", "."


def value_kinds(payloads: DataFrame, data: str = "data") -> dict[tuple[str, ...], dict[str, int]]:
    """How often each kind of value occurs at each path below the JSON objects in ``payloads``."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    level = payloads.select(F.array().cast("array<string>").alias("path"), parse_payload(data).alias("value")).where("value IS NOT NULL")
    level = level.withColumn("kind", F.lit("object"))
    found: dict[tuple[str, ...], dict[str, int]] = defaultdict(dict)
    while True:
        fields = F.try_variant_get("value", "$", "map<string,variant>")
        elements = F.try_variant_get("value", "$", "array<variant>")
        inner = [
            level.where("kind = 'object'").select("path", F.explode(fields).alias("name", "value")).withColumn("name", F.concat(F.lit(FIELD), "name")),
            level.where("kind = 'array'").select("path", F.lit(ELEMENT).alias("name"), F.explode(elements).alias("value")),
        ]
        level = inner[0].unionByName(inner[1]).select(F.concat("path", F.array("name")).alias("path"), "value", json_kind(F.col("value")).alias("kind"))
        counts = level.groupBy("path", "kind").count().collect()
        for row in counts:
            found[tuple(row["path"])][row["kind"]] = row["count"]
        if not {row["kind"] for row in counts} & {"object", "array"}:
            return found


def merged_type(kinds: dict[tuple[str, ...], dict[str, int]], path: tuple[str, ...]) -> str:
    """The type, as Spark writes it, that holds all values seen at a path."""
    seen = set(kinds.get(path, ())) - {"null"}
    if seen == {"integer"}:
        return "bigint"
    if seen and seen <= {"integer", "fraction"}:
        return "double"
    if seen == {"boolean"}:
        return "boolean"
    if seen == {"array"}:
        return f"array<{merged_type(kinds, (*path, ELEMENT))}>"
    if seen == {"object"}:
        inner = sorted(p for p in kinds if p[:-1] == path and p[-1].startswith(FIELD))
        return f"struct<{','.join(f'{p[-1].removeprefix(FIELD)}:{merged_type(kinds, p)}' for p in inner)}>"
    return "string"


def infer_fields(payloads: DataFrame, data: str = "data") -> list[tuple[str, str, int, int]]:
    """``(field, type, times present, times not null)`` of every top-level field, by name."""
    kinds = value_kinds(payloads, data)
    top = sorted(path for path in kinds if len(path) == 1)
    counts = {path: (sum(kinds[path].values()), sum(n for kind, n in kinds[path].items() if kind != "null")) for path in top}
    return [(path[0].removeprefix(FIELD), merged_type(kinds, path), *counts[path]) for path in top]
