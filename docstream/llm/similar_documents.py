"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's set is reduced to a parity sketch: shingles are dealt by hash to blocks, and
each block holds the XOR of its shingles' hashes. Each shingle that only one of two sets
has changes one block at most, so the number of differing blocks bounds the symmetric
difference from below. Sets at or above the threshold have a symmetric difference of at
most ``(1 - t) / (1 + t)`` of their sizes' sum; a band of sizes has more blocks than that,
so by the pigeonhole principle such sets agree on a whole block. Joining on equal blocks
proposes pairs, and the full sets decide.

Blocks that many documents share don't give all pairs. The documents of a block are put in
the order of the blocks that follow it in their own sketches, so that neighbours have several
blocks in common. Each document is first compared with the few partners that share the most
blocks with it, among the first, last and next one of each of its blocks. The links found are
joined to groups. In the next rounds each document tries its nearest neighbours in other
groups, and every link merges two groups, so a large group of near copies takes a few rounds
and not all of its pairs. Last, the documents of a block that are still in different groups
are all compared with each other, after sketches and sizes have ruled out what cannot reach
the threshold: no link between two groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.words import Words, document_blocks, flat_bytes, hash_runs, hash_words, mix
from docstream.session import limit_text_batches, new_work_dir

WORDS = 5
BAND = 1.5
SAMPLED = 288  # shingles that long documents' sketches are made of, at the upper end of a band
SKETCH_WORDS = 16
SPARE_BLOCKS = 1.35  # blocks for each shingle by which sets at the threshold can differ; more than 1 for the pigeonhole principle
PROPOSALS = 4  # partners that a document is compared with in each round
ROUNDS = 2  # rounds between groups before all pairs that are left are compared
FILTER_BITS = 25


def shingle_sets(words: Words, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each document, and each document's first position."""
    counts = np.diff(words.first)
    few = np.flatnonzero((counts > 0) & (counts < size))
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    begin = np.arange(len(owner)) + np.repeat(words.first[:-1] - np.cumsum(np.maximum(counts - size + 1, 0)) + np.maximum(counts - size + 1, 0), np.maximum(counts - size + 1, 0))
    hashes = np.concatenate([hash_runs(words.hashes, size, begin), hash_runs(words.hashes, counts[few], words.first[few]) + np.uint64(1)])
    owner = np.concatenate([owner, few])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def _sets_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of a text column with their shingle sets."""
    data, offsets = flat_bytes(column)
    for at, end in document_blocks(offsets):
        words = hash_words(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], fold_case=True)
        yield at, end, *shingle_sets(words)


def _following(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For every block, 8 bits of each of the four blocks after it in its set, which is taken as a ring."""
    begin = np.searchsorted(owners, owners)
    count = np.searchsorted(owners, owners, side="right") - begin
    place, bits = np.arange(len(keys)) - begin, np.zeros(len(keys), dtype=np.uint32)
    for step in range(1, 5):
        bits = bits << np.uint32(8) | (keys[begin + (place + step) % count] >> np.uint64(56)).astype(np.uint32)
    return bits


def _sketch_blocks(hashes: np.ndarray, first: np.ndarray, threshold: float, sampled: float = SAMPLED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every non-empty block of every set, what follows each, and the set's number.

    A set is sketched for the band of its size, and for the next if a partner could be there.
    Small sets' blocks are single shingles. Sets of more than ``sampled`` shingles are sketched
    from so many of them, chosen alike in all sets; infinity takes all.
    """
    sizes = np.diff(first)
    band = np.floor(np.log(np.maximum(sizes, 1)) / math.log(BAND) + 1e-9).astype(np.int64)
    highest = np.floor(np.log(np.maximum(sizes / threshold, 1)) / math.log(BAND) + 1e-9).astype(np.int64)
    none = np.zeros(0, dtype=np.uint64)
    keys, following, owners = [none], [none.astype(np.uint32)], [np.zeros(0, dtype=np.int64)]
    for step in (0, 1):
        for own in np.unique(band[(sizes > 0) & (highest >= band + step)]):
            rows = np.flatnonzero((band == own) & (sizes > 0) & (highest >= band + step))
            upper = BAND ** (own + step + 1)
            owner = np.repeat(rows, sizes[rows])
            at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows]) + first[owner]
            tokens = mix(hashes[at] + np.uint64(own + step))
            if upper > sampled:
                taken = tokens < np.uint64(int(sampled / upper * 2**64))
                tokens, owner = mix(tokens[taken]), owner[taken]
            if upper <= 32:
                keys.append(tokens)
                following.append(_following(tokens, owner))
                owners.append(owner)
                continue
            blocks = 1 + int(SPARE_BLOCKS * 2 * (1 - threshold) / (1 + threshold) * min(upper, sampled))
            place = owner * blocks + (tokens % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            edges = np.flatnonzero(np.diff(place[order], prepend=-1))
            parity = np.bitwise_xor.reduceat(tokens[order], edges) if len(edges) else tokens[:0]
            place = place[order][edges]
            keys.append(mix(parity ^ mix((place % blocks + 1000 * (own + step)).astype(np.uint64))))
            following.append(_following(keys[-1], place // blocks))
            owners.append(place // blocks)
    return np.concatenate(keys), np.concatenate(following), np.concatenate(owners)


def _bit_sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 1024-bit parity sketch of each set, as 16 signed numbers."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    mixed = mix(hashes + np.uint64(77))
    place = owner * SKETCH_WORDS * 64 + (mixed % np.uint64(SKETCH_WORDS * 64)).astype(np.int64)
    bits = np.bincount(place, minlength=len(sizes) * SKETCH_WORDS * 64).astype(np.uint8) & 1
    return np.packbits(bits, bitorder="little").view(np.int64).reshape(len(sizes), SKETCH_WORDS)


def _block_rows(texts: DataFrame, threshold: float, sampled: float) -> DataFrame:
    """``block``, ``following`` and ``node`` of every text's blocks; texts repeated in a batch count once."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(batch.column("node").to_numpy(), return_index=True)
            batch = batch.take(pa.array(once))
            nodes = batch.column("node").to_numpy()
            for at, _, hashes, first in _sets_of(batch.column("text")):
                key, following, owner = _sketch_blocks(hashes, first, threshold, sampled)
                columns = [key.view(np.int64), following.view(np.int32), nodes[owner + at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "following", "node"])

    return texts.select("node", "text").mapInArrow(sketch, "block bigint, following int, node bigint")


def _likely_among(nodes: DataFrame) -> Callable[[str], Column]:
    """A test that is true for all of ``nodes`` and for few others, as long as they are few.

    It reads a table of ``2 ** FILTER_BITS`` bits, 4 MB whatever the number of nodes, and only
    spares a join rows that can't match; where most bits are set, it spares none.
    """
    place = F.shiftrightunsigned("node", 64 - FILTER_BITS)
    words = nodes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(node, {64 - FILTER_BITS}) & 63))")).alias("bits"))
    found, table = words.toArrow(), np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()

    @F.pandas_udf("boolean")
    def test(node: pd.Series) -> pd.Series:
        at = node.to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return pd.Series(table[at >> np.uint64(6)].view(np.uint64) >> (at & np.uint64(63)) & np.uint64(1) == 1)

    return test


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those pairs of nodes ``a``, ``b`` whose whole sets reach the threshold."""
    percent = round(100 * threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for lot in range(0, len(batch), 512):
                part = batch.slice(lot, 512)
                sets = []
                for side in ("text_a", "text_b"):
                    sets.append([hashes[first[i] : first[i + 1]] for at, end, hashes, first in _sets_of(part.column(side)) for i in range(end - at)])
                for i, (a, b) in enumerate(zip(*sets, strict=True)):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep[lot + i] = 100 * common >= percent * (len(a) + len(b) - common) > 0
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    # Only the texts of candidates are sorted out and paired; one for each node.
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = texts.where(_likely_among(nodes)("node")).join(nodes, "node").groupBy("node").agg(F.max("text").alias("text"))
    sides = [needed.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a bigint, b bigint")


def connected_groups(links: DataFrame, path: str) -> DataFrame:
    """``node`` and ``group`` (the smallest node reachable) of every node in ``links`` (``a``, ``b``).

    Each round takes the smallest group among the neighbours, then follows the group's own
    group, which halves the distance left; rounds are written below ``path``.
    """
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{path}/links")
    both = spark.read.parquet(f"{path}/links")
    groups, turn = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("group")), 0
    while True:
        groups.write.parquet(f"{path}/groups-{turn}")
        groups = spark.read.parquet(f"{path}/groups-{turn}")
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        if groups.join(near, "node").where("near < group").isEmpty():
            return groups
        stepped = groups.join(near, "node").select("node", F.least("group", "near").alias("group"))
        further = groups.select(F.col("node").alias("group"), F.col("group").alias("next"))
        groups, turn = stepped.join(further, "group").select("node", F.least("group", "next").alias("group")), turn + 1


def _merged_groups(groups: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """The groups after further links, each of which joins two of them or brings in a new node."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(groups, "node", "left_anti")
    groups = groups.unionByName(nodes.withColumn("group", F.col("node")))
    for side in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(side), F.col("group").alias(f"group_{side}")), side)
    joined = connected_groups(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")), path)
    joined = joined.select(F.col("node").alias("group"), F.col("group").alias("whole"))
    groups.join(joined, "group", "left").select("node", F.coalesce("whole", "group").alias("group")).write.parquet(f"{path}/merged")
    return links.sparkSession.read.parquet(f"{path}/merged")


def _apart() -> Column:
    """The number of bits in which two sketches differ, at most the sets' symmetric difference."""
    return sum(F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH_WORDS))


def _can_reach(threshold: float) -> Column:
    """Whether two sets' sizes and sketches are near enough for the threshold."""
    alike = F.least("x.size", "y.size") >= threshold * F.greatest("x.size", "y.size") - 1e-6
    return alike & (_apart() * (1 + threshold) <= (F.col("x.size") + F.col("y.size")) * (1 - threshold) + 1e-6)


def _sketched(texts: DataFrame) -> DataFrame:
    names = [f"s{i}" for i in range(SKETCH_WORDS)]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, hashes, first in _sets_of(batch.column("text")):
                columns = [pa.array(np.diff(first)), *map(pa.array, np.ascontiguousarray(_bit_sketches(hashes, first).T))]
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, end - at), *columns], names=["node", "size", *names])

    return texts.select("node", "text").mapInArrow(sketch, ", ".join(["node bigint", "size bigint", *[f"{n} bigint" for n in names]]))


def with_similar_groups(
    docs: DataFrame, threshold: float = 0.8, id: str = "doc_id", text: str = "text", keep: list[str] | None = None, sampled: float = SAMPLED
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id among the documents linked to each.

    Two documents are linked when their sets of 5-word shingles (A-Z lower-cased; shorter
    texts are one shingle) have a Jaccard similarity of ``threshold`` or more, and groups
    are made of links of links. Null texts and texts without words have 0 shingles and keep
    their own id. Rows that repeat a text are linked, also when they repeat the id; null ids
    are ignored in the choice of the smallest. Added columns replace those named alike.
    ``keep`` names the columns to return beside these (default: all). ``docs`` must give
    the same rows each time it is read.

    Candidates for documents of more than ``sampled`` shingles are found by so many of them.
    A pair at the threshold then still differs in little more than half of its blocks, and is
    missed only if it differs in all; ``math.inf`` rules that out for more shuffled data.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "similar")
    limit_text_batches(spark)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_shingles", "component_id")]
    node = F.xxhash64(F.col(text))
    texts = docs.where(F.col(text).isNotNull()).select(node.alias("node"), F.col(text).alias("text"))
    _sketched(texts).dropDuplicates(["node"]).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    block = Window.partitionBy("block").orderBy("following", "node")
    whole = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = {"low": F.first("node").over(whole), "high": F.last("node").over(whole), "next": F.lead("node").over(block)}
    several = F.min("node").over(whole) != F.max("node").over(whole)
    _block_rows(texts, threshold, sampled).withColumns(near | {"several": several}).where("several").drop("several").write.parquet(f"{path}/blocks")
    rows = spark.read.parquet(f"{path}/blocks")

    partners = rows.select("node", F.explode(F.array("low", "high", "next")).alias("partner"))
    _nearest_partners(partners, nodes, threshold, PROPOSALS).write.parquet(f"{path}/tried-0")
    tried = spark.read.parquet(f"{path}/tried-0")
    _verified(tried, texts, threshold).write.parquet(f"{path}/links-0")
    groups = connected_groups(spark.read.parquet(f"{path}/links-0"), f"{path}/groups-0")
    members = rows.select("block", "node", "following").distinct()
    for turn in range(1, ROUNDS + 2):
        between = _between_groups(members, groups)
        if turn <= ROUNDS:
            pairs = _nearest_partners(_neighbours(between), nodes, threshold, PROPOSALS)
        else:
            pairs = _open_pairs(between, nodes, threshold)
        pairs.join(tried, ["a", "b"], "left_anti").write.parquet(f"{path}/tried-{turn}")
        pairs = spark.read.parquet(f"{path}/tried-{turn}")
        if pairs.isEmpty():
            continue
        tried = tried.unionByName(pairs)
        _verified(pairs, texts, threshold).write.parquet(f"{path}/links-{turn}")
        links = spark.read.parquet(f"{path}/links-{turn}")
        if not links.isEmpty():
            groups = _merged_groups(groups, links, f"{path}/groups-{turn}")
    return _with_groups(docs, nodes.select("node", "size"), groups, node, id, kept)


def _nearest_partners(partners: DataFrame, nodes: DataFrame, threshold: float, count: int) -> DataFrame:
    """Pairs ``a`` < ``b``: for each ``node``, of the partners named most often, the ``count`` with the nearest sketches."""
    likeliest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("count"), F.xxhash64("node", "partner")))
    partners = partners.where("partner != node").groupBy("node", "partner").count()
    partners = partners.withColumn("place", likeliest).where(F.col("place") <= 4 * count).drop("count", "place")
    both = partners.join(nodes.alias("x"), F.col("partner") == F.col("x.node")).join(nodes.alias("y"), partners["node"] == F.col("y.node"))
    both = both.where(_can_reach(threshold)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), _apart().alias("apart"))
    nearest = both.withColumn("place", F.row_number().over(Window.partitionBy("b").orderBy("apart", "a"))).where(F.col("place") <= count)
    return nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of those blocks that documents of several groups share, with their ``group``."""
    members = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    open_blocks = members.groupBy("block").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return members.join(open_blocks.select("block"), "block")


def _neighbours(members: DataFrame) -> DataFrame:
    """The next document of another group on both sides of each one, in each block's order."""
    block = Window.partitionBy("block").orderBy("following", "node")
    back = Window.partitionBy("block").orderBy(F.desc("following"), F.desc("node"))
    edges = {"start": F.lag("group").over(block), "end": F.lead("group").over(block)}
    edges = {name: F.when(~other.eqNullSafe(F.col("group")), F.col("node")) for name, other in edges.items()}
    nearest = lambda edge, order: F.last(edge, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = members.withColumns(edges).withColumns({"before": nearest("end", block), "after": nearest("start", back)})
    return found.select("node", F.explode(F.array("before", "after")).alias("partner")).where("partner IS NOT NULL")


def _open_pairs(members: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``a`` < ``b`` that share a block, are in different groups, and can reach the threshold."""
    members = members.select("block", "node", "group").join(nodes, "node")
    apart = (F.col("x.block") == F.col("y.block")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.group") != F.col("y.group"))
    pairs = members.alias("x").join(members.alias("y"), apart & _can_reach(threshold))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _with_groups(docs: DataFrame, nodes: DataFrame, groups: DataFrame, node: Column, id: str, keep: list[str]) -> DataFrame:
    """Join each document to its set's size and its group's smallest id."""
    ids = docs.select(node.alias("node"), F.col(id).alias("id")).groupBy("node").agg(F.min("id").alias("id"))
    ids = ids.join(nodes, "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = ids.groupBy("group").agg(F.min("id").alias("least"))
    by_node = ids.join(least, "group").select("node", F.struct("size", "least").alias("found"))
    # The documents' columns stay inside a struct until the join is done, so their names can't clash.
    own = docs.select(node.alias("node"), F.col(id).alias("id"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"))
    found = own.join(by_node, "node", "left")
    component = F.when(F.col("found.size") > 0, F.col("found.least")).otherwise(F.col("id")).alias("component_id")
    columns = [F.col("doc").getField(c).alias(c) for c in keep]
    return found.select(*columns, F.coalesce("found.size", F.lit(0)).cast("bigint").alias("n_shingles"), component)
