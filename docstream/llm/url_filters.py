"""Block and allow lists for urls, looked up in Bloom filter cascades instead of joins.

A Bloom filter sometimes claims keys that it was not given. A cascade puts that right for
a known universe of keys: level 1 encodes the listed keys, level 2 those unlisted keys of
the universe that level 1 claims, level 3 the listed keys that level 2 claims, and so on
until a level claims nothing wrong. Over that universe, here every key that the table's
urls can ask for, the answers are exact. The levels are small bit arrays held in the
expression itself, so a lookup needs no join, shuffle or Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.session import new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ACTIONS = ("block", "allow")


@dataclass(frozen=True)
class Rule:
    """An action (``block`` or ``allow``) for a host with its subdomains and paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """A Bloom filter of ``bits`` bits, asked at ``hashes`` places; ``words`` holds 64 bits each."""

    seed: int
    bits: int
    hashes: int
    words: tuple[int, ...]

    def places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed + i)), F.lit(self.bits)) for i in range(self.hashes)]

    def claims(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        asked = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1 for p in self.places(key)]
        return reduce(Column.__and__, asked)


def _encode(keys: DataFrame, count: int, per_key: float, seed: int) -> Level:
    """A level that claims every row of ``keys``, and others at a rate of about 2 ** -per_key."""
    hashes = max(1, round(per_key))
    level = Level(seed, 64 * math.ceil((1.5 * hashes * count + 64) / 64), hashes, ())
    place = F.explode(F.array(*level.places(F.col("key"))))
    words = (
        keys.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(place, 64) as int))")).alias("set"))
    )
    found = {r["word"]: r["set"] for r in words.collect()}
    return Level(seed, level.bits, hashes, tuple(found.get(i, 0) for i in range(level.bits // 64)))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the listed keys from all others of the universe; both tables have distinct ``key``.

    Level 1 is sized so that about as many unlisted keys pass it as are listed, which keeps
    all levels in proportion to the listed keys whatever the universe's size. Both tables
    are read once a level and must give the same rows each time.
    """
    inside, outside = universe.join(listed, "key", "left_semi"), universe.join(listed, "key", "left_anti")
    count, others = inside.count(), outside.count()
    levels: list[Level] = []
    per_key = math.log2(max(2.0, others / max(1, count)))
    while count:
        levels.append(_encode(inside, count, per_key, 64 * len(levels)))
        inside, outside = outside.where(levels[-1].claims(F.col("key"))), inside
        count, per_key = inside.count(), 2.0
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether a key of the cascade's universe is listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[depth].claims(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null urls and those without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER)
    return pages.withColumns({"path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), "host": host})


def _candidate_keys(lengths: list[int], labels: int) -> Column:
    """Every key that a rule of up to ``labels`` labels fitting this host and path could have, the longest first."""
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]))
    prefixes = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths]))
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(prefixes, lambda path: F.concat(host, path))))
    ranked = F.transform(keys, lambda key: F.struct((-F.length(key)).alias("rank"), key.alias("key")))
    return F.transform(F.array_sort(ranked), lambda ranked: ranked["key"])


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, like ``example.com/de/``) and ``verdict``.

    A url that no rule fits, or that is null or malformed, has a null ``rule`` and the
    ``default`` verdict. Equal urls are judged alike; columns named like added ones are
    replaced, all others kept. Two rules for one key are refused if their actions differ.
    The filters grow with ``rules`` alone, by a few bytes a rule, whatever the table's size.
    """
    spark = pages.sparkSession
    actions = {rule.key: rule.action for rule in rules}
    if any(actions[rule.key] != rule.action or rule.action not in ACTIONS for rule in rules):
        raise ValueError("each key needs one action, block or allow")
    lengths = sorted({len(rule.path) for rule in rules})
    labels = max((rule.host.count(".") + 1 for rule in rules), default=0)
    parts = with_url_parts(pages.drop("rule", "verdict"), url)
    if not lengths:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    path = new_work_dir(spark, "url-keys")
    parts.select(F.explode(_candidate_keys(lengths, labels)).alias("key")).distinct().write.parquet(path)
    universe = spark.read.parquet(path)
    cascades = {}
    for action in ACTIONS:
        listed = spark.createDataFrame([(key,) for key, own in actions.items() if own == action], "key string")
        cascades[action] = build_cascade(listed, universe)

    def decided(key: Column) -> Column:
        choice = F.when(F.lit(False), F.lit(""))
        for action, levels in cascades.items():
            choice = choice.when(is_listed(levels, key), F.lit(action)) if levels else choice
        return F.struct(key.alias("rule"), choice.alias("verdict"))

    hits = F.filter(F.transform(_candidate_keys(lengths, labels), decided), lambda hit: hit["verdict"].isNotNull())
    # Inside, the columns have numbers for names, which can't clash.
    numbered = parts.select(*[F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(parts.columns)], F.get(hits, F.lit(0)).alias("hit"))
    return numbered.select(
        *[F.col(str(i)).alias(c) for i, c in enumerate(parts.columns)],
        F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", F.lit(default)).alias("verdict"),
    )
