"""Nearest vectors by cosine, found in robust-pruned graphs.

Equal vectors are indexed once and expanded at the end. The distinct vectors are dealt
out by hash to shards of bounded size; each shard's task builds a directed graph over its
vectors and answers every query by beam search, and Spark merges the shards' answers.

The graph grows in batches: a greedy beam search through what stands so far proposes
neighbours for each new vector; robust pruning keeps the nearest and drops those that a
kept one already leads to (at ``ALPHA`` times the distance), so the edges that stay point
in different directions; edges are then mirrored and pruned again where a vector has too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 10_000
DEGREE = 32
BEAM = 128
ALPHA = 1.2
BATCH = 512


class PrunedGraph:
    """A searchable graph over the rows of ``vectors``, which have length 1."""

    def __init__(self, vectors: np.ndarray, seed: int = 5) -> None:
        self.vectors = vectors.astype(np.float32)
        count = len(vectors)
        self.edges = np.full((count, DEGREE), -1, dtype=np.int32)
        order = np.random.default_rng(seed).permutation(count)
        self.entries = order[: min(count, BEAM // 2)].astype(np.int32)
        self._join_all(order[: min(count, BATCH)])
        for at in range(BATCH, count, BATCH):
            new = order[at : at + BATCH]
            near, _ = self.search(self.vectors[new])
            among = self._nearest_among(new)
            self._connect(new, np.concatenate([near, among], axis=1))

    def _nearest_among(self, rows: np.ndarray) -> np.ndarray:
        """Each row's nearest others of the same batch, which the graph does not hold yet."""
        likeness = self.vectors[rows] @ self.vectors[rows].T
        np.fill_diagonal(likeness, -2)
        few = min(DEGREE // 2, len(rows) - 1)
        return rows[np.argpartition(-likeness, few - 1, axis=1)[:, :few]].astype(np.int32) if few > 0 else np.empty((len(rows), 0), np.int32)

    def _join_all(self, rows: np.ndarray) -> None:
        if len(rows) > 1:
            likeness = self.vectors[rows] @ self.vectors[rows].T
            np.fill_diagonal(likeness, -2)
            few = min(BEAM, len(rows) - 1)
            self._connect(rows, rows[np.argpartition(-likeness, few - 1, axis=1)[:, :few]].astype(np.int32))

    def _connect(self, rows: np.ndarray, proposed: np.ndarray) -> None:
        self.edges[rows] = self._prune(rows, proposed)
        sources = np.repeat(rows, DEGREE)
        targets = self.edges[rows].ravel()
        real = targets >= 0
        sources, targets = sources[real], targets[real]
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        touched, first, counts = np.unique(targets, return_index=True, return_counts=True)
        incoming = np.full((len(touched), counts.max(initial=0)), -1, dtype=np.int32)
        incoming[np.repeat(np.arange(len(touched)), counts), np.arange(len(targets)) - np.repeat(first, counts)] = sources
        width = 2 * DEGREE
        for at in range(0, incoming.shape[1], width):
            part = incoming[:, at : at + width]
            some = np.flatnonzero(part[:, 0] >= 0)
            for lot in range(0, len(some), BATCH):
                own = some[lot : lot + BATCH]
                self.edges[touched[own]] = self._prune(touched[own], np.concatenate([self.edges[touched[own]], part[own]], axis=1))

    def _prune(self, rows: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Keep up to ``DEGREE`` diverse neighbours of each row among those proposed (-1: none)."""
        base = self.vectors[rows]
        proposed = np.sort(proposed, axis=1)
        valid = (proposed >= 0) & (proposed != rows[:, None])
        valid[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
        distance = np.where(valid, 1 - np.einsum("nd,ncd->nc", base, self.vectors[proposed]), np.inf)
        order = np.argsort(distance, axis=1)[:, : BEAM + DEGREE]
        proposed, distance = np.take_along_axis(proposed, order, 1), np.take_along_axis(distance, order, 1)
        vectors = self.vectors[proposed]
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        alive = np.isfinite(distance)
        kept = np.full((len(rows), DEGREE), -1, dtype=np.int32)
        every = np.arange(len(rows))
        for slot in range(DEGREE):
            if not alive.any():
                break
            best = alive.argmax(axis=1)
            has = alive[every, best]
            kept[has, slot] = proposed[every, best][has]
            alive &= ALPHA * between[every, best] > distance
            alive[every, best] = False
        return kept

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The rows (-1: none) and cosines that a beam search finds for each query, best first."""
        count, every = len(queries), np.arange(len(queries))
        queries = queries.astype(np.float32)
        found = np.full((count, beam), -1, dtype=np.int32)
        found[:, : len(self.entries)] = self.entries[:beam]
        score = np.where(found >= 0, np.einsum("nd,nbd->nb", queries, self.vectors[found]), -np.inf)
        opened = found < 0
        order = np.argsort(-score, axis=1)
        found, score, opened = (np.take_along_axis(x, order, 1) for x in (found, score, opened))
        active = every
        while len(active):
            best = (~opened[active]).argmax(axis=1)
            opened[active, best] = True
            new = self.edges[found[active, best]]
            fresh = (new >= 0) & ~(new[:, :, None] == found[active][:, None, :]).any(axis=2)
            gained = np.where(fresh, np.einsum("nd,nbd->nb", queries[active], self.vectors[new]), -np.inf)
            merged = np.concatenate([score[active], gained], axis=1)
            order = np.argsort(-merged, axis=1)[:, :beam]
            score[active] = np.take_along_axis(merged, order, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], np.where(fresh, new, -1)], axis=1), order, 1)
            opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], axis=1), order, 1)
            active = active[~opened[active].all(axis=1)]
        return found, score


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that tiny or huge components don't under- or overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    return _unit(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1))


def search_shards(rows: DataFrame, k: int) -> DataFrame:
    """Answer the queries of each shard from its vectors.

    ``rows`` has ``shard``, ``is_query``, ``id`` and ``vector``. A task reads its vectors
    first, then its queries batch by batch, so that memory holds one shard whatever their number.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, parts, graph, exact = None, [], [], None, None
        for batch in batches:
            shard_of = batch.column("shard").to_numpy()
            asks = batch.column("is_query").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(shard_of) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for at, end in zip([0, *edges], [*edges, len(shard_of)], strict=True):
                if end == at:
                    continue
                part = batch.slice(at, end - at)
                if shard_of[at] != shard:
                    shard, ids, parts, graph = shard_of[at], [], [], None
                if not asks[at]:
                    ids.append(part.column("id").to_numpy())
                    parts.append(_matrix(part.column("vector")))
                    continue
                if not parts:
                    continue
                if graph is None:
                    exact, own = np.concatenate(parts), np.concatenate(ids)
                    graph, parts = PrunedGraph(exact), [exact]
                for lot in range(0, len(part), BATCH):
                    asked = part.slice(lot, BATCH)
                    yield _answers(graph, exact, own, asked.column("id").to_numpy(), _matrix(asked.column("vector")), k)

    return rows.mapInArrow(search, "query_id bigint, found bigint, score double")


def _answers(graph: PrunedGraph, exact: np.ndarray, own: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    found, _ = graph.search(queries)
    score = np.where(found >= 0, np.einsum("nd,nbd->nb", queries, exact[found]), -np.inf)
    order = np.lexsort((own[found], -score))[:, :k]
    found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
    real = found >= 0
    query = np.repeat(asked, real.sum(axis=1))
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(own[found[real]]), pa.array(score[real])], names=["query_id", "found", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``score`` is the cosine in double precision; ties go to the smaller id, and a query is
    never its own neighbour. Queries with fewer candidates return all of them. Null or
    all-zero vectors, those with null or non-finite components, and null ids take no part,
    as queries or as candidates; nor do vectors of another dimension than most. Rows that
    repeat an id and its vector count once. Empty tables give an empty result.
    """

    def usable(table: DataFrame) -> DataFrame:
        value = F.col(vector).cast("array<double>")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        sound = F.col(id).isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0)
        return table.where(F.coalesce(sound, F.lit(False))).select(F.col(id).cast("bigint").alias("id"), value.alias("vector"))

    candidates, asked = usable(vectors), usable(queries).distinct()
    sizes = candidates.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    shards = max(1, -(-count // SHARD_VECTORS))
    candidates, asked = (table.where(F.size("vector") == size) for table in (candidates, asked))
    # Of equal vectors, only the first k + 1 ids can be among a query's k nearest others.
    alike = Window.partitionBy("vector").orderBy("id")
    members = candidates.distinct().withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
    members = members.withColumn("found", F.min("id").over(Window.partitionBy("vector")))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    indexed = members.where("place = 1").select(shard.alias("shard"), F.lit(False).alias("is_query"), "id", "vector")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = indexed.union(asked.select(every_shard.alias("shard"), F.lit(True), "id", "vector"))
    rows = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "is_query")
    answers = search_shards(rows, k + 1)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    expanded = answers.join(members.select("found", F.col("id").alias("vec_id")), "found").where("vec_id != query_id")
    ranked = expanded.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
