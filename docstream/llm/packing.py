"""Packing of documents into training sequences of a fixed number of tokens.

Only the lengths decide how pieces fit together, and there are at most ``capacity``
lengths. So the packing is planned on the counts of each length: a plan is a short list
of bin patterns, each repeated as often as the counts allow. Spark then numbers the
pieces of each length and joins every number to its place. Neither the plan nor the
broadcast grows with the number of documents.

A pattern is built by best-two-fit: fill the bin greedily with the longest pieces that
fit, then take the shortest piece out again if two unpacked pieces fill its place more
tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.token_counts import encoded_texts, text_encoder
from docstream.session import limit_text_batches, new_work_dir

PIECES_PER_SHARE = 50_000


def cut_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and cut those longer than ``capacity`` tokens.

    Adds ``piece`` (int, from 0), ``start`` (the document's ids before the piece), ``length``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) to the columns
    other than the text, and with ``with_ids`` the ``ids`` themselves. A null or empty text
    is one piece that holds ``end_id`` alone.
    """
    limit_text_batches(docs.sparkSession)
    added = ["piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    kept = [c for c in docs.columns if c != text and c not in added]
    fields = [f"`{name}` {kind}" for name, kind in docs.select(*[F.col(f"`{c}`") for c in kept]).dtypes]
    width, end = 4 * capacity, np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows, pieces, starts, lengths, sums, parts = [], [], [], [], [], []
            for row, ids in enumerate(encoded_texts(batch.column(text), encoder)):
                whole = ids + end
                for piece, at in enumerate(range(0, len(whole), width)):
                    part = whole[at : at + width]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        parts.append(np.frombuffer(part, dtype="<i4"))
            take = pa.array(rows, pa.int64())
            columns = [batch.column(name).take(take) for name in kept]
            columns += [pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            if with_ids:
                flat = np.concatenate([np.zeros(0, dtype="<i4"), *parts])
                columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])

    schema = ", ".join([*fields, "piece int", "start bigint", "length bigint", "ids_crc32 bigint", *(["ids array<int>"] if with_ids else [])])
    return docs.select(*[F.col(f"`{c}`") for c in [*kept, text]]).mapInArrow(cut, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many bins use each, that hold all pieces of the counts."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    while left.any():
        pattern, gap = [], capacity
        while (fits := np.flatnonzero(left[: gap + 1])).size:
            pattern.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= pattern[-1]
        if gap and len(pattern) > 1:
            pair = _tightest_pair(left, pattern[-1], pattern[-1] + gap)
            if pair:
                left[pattern.pop()] += 1
                pattern += pair
                left[pair[0]] -= 1
                left[pair[1]] -= 1
        lengths, uses = np.unique(pattern, return_counts=True)
        more = int((left[lengths] // uses).min())
        left[lengths] -= more * uses
        plan.append((pattern, more + 1))
    return plan


def _tightest_pair(left: np.ndarray, over: int, most: int) -> list[int] | None:
    """Two unpacked lengths with the largest sum above ``over`` and up to ``most``."""
    lengths = np.flatnonzero(left[:most])
    if not lengths.size:
        return None
    partner = np.searchsorted(lengths, most - lengths, side="right") - 1
    alone = (partner >= 0) & (lengths[partner] == lengths) & (left[lengths] < 2)
    partner = np.where(alone, partner - 1, partner)
    sums = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(sums.argmax())
    return [int(lengths[best]), int(lengths[partner[best]])] if sums[best] > over else None


def _places(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For runs of pieces of one length: length, first number, count, first sequence, offset."""
    places, used, sequence = [], {}, 0
    for pattern, bins in plan:
        offset = 0
        for length in pattern:
            number = used.get(length, 0)
            places.append((length, number, bins, sequence, offset))
            used[length] = number + bins
            offset += length
        sequence += bins
    return places


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    ``pieces`` is read several times and must give the same rows each time; a written
    table does. Repeated rows are packed each for itself and numbered from 0 by ``use``. An
    empty table stays empty. Columns named like the added ones are replaced.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "use")]
    # Inside, the columns have numbers for names, which can't clash with anything. Token ids follow from the rest.
    inner = {c: f"c{i}" for i, c in enumerate(names)}
    size, key = inner["length"], [f"c{i}" for i, c in enumerate(names) if c != "ids"]
    share = F.pmod(F.xxhash64(*key), F.lit(max(1, pieces.count() // PIECES_PER_SHARE)))
    shared = pieces.select(*[F.col(f"`{c}`").alias(i) for c, i in inner.items()]).withColumn("share", share)
    sizes = shared.groupBy(size, "share").agg(F.count("*").alias("n"))
    counts = {r[size]: r["n"] for r in sizes.groupBy(size).agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_bins(counts, capacity))
    before = Window.partitionBy(size).orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(size, "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = [c for c in key if c != size]
    same = Window.partitionBy(size, "share", *order).orderBy(F.lit(0))
    numbers = {"number": F.row_number().over(Window.partitionBy(size, "share").orderBy(*order)) - 1, "use": F.row_number().over(same) - 1}
    numbered = shared.withColumns(numbers).join(sizes, [size, "share"])
    numbered = numbered.withColumn("number", F.col("number") + F.col("before"))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for length, first, _, sequence, offset in places:
        runs.setdefault(length, []).append((first, sequence, offset))
    table = spark.createDataFrame(
        [(length, own) for length, own in runs.items()],
        f"{size} bigint, runs array<struct<first:bigint,sequence:bigint,offset:bigint>>",
    )
    # At most one row for each length, whatever the number of documents.
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("number")), -1)
    placed = numbered.join(F.broadcast(table), size).withColumn("run", run)
    return placed.select(
        *[F.col(i).alias(c) for c, i in inner.items()],
        (F.col("run.sequence") + F.col("number") - F.col("run.first")).alias("sequence_id"),
        F.col("run.offset").alias("offset"),
        "use",
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, text: str = "text", with_ids: bool = False
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best-two-fit finds.

    One row per piece, with the columns of ``cut_pieces`` and ``pack_pieces``. Put in order
    of ``offset``, the ``ids`` of one ``sequence_id`` are a training sequence. The texts are
    encoded once; the pieces are kept in the session's scratch folder.
    """
    path = new_work_dir(docs.sparkSession, "pieces")
    cut_pieces(docs, tokenizer_file, capacity, text=text, with_ids=with_ids).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), capacity)
