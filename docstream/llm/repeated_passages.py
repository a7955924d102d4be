"""Remove passages that occur more than once in a corpus, by seed and extend.

A passage counts as repeated when a window of ``window`` consecutive words starts at two
places. Every window is represented by its anchor, the smallest hash among its runs of
``SEED`` words, so equal windows have equal anchors, and consecutive windows mostly share
one. Anchors that occur once cannot lie in a repeat. From each other anchor the match is
extended to both sides as far as its windows reach: stretches that are equal as a whole
are repeats at once; where the texts around an anchor part ways, the single windows show
how far the repeat goes. Words covered by any repeated window are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.words import Words, document_blocks, flat_bytes, hash_runs, hash_words

SEED = 8


def _least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    least, reach = values, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    return np.minimum(least[: len(values) - width + 1], least[width - reach :])


def anchored_stretches(words: Words, window: int) -> dict[str, np.ndarray]:
    """Stretches of consecutive windows with one anchor: ``anchor``, ``stretch`` (its hash), ``owner``,
    ``start`` (first window, by word in the document), ``length`` (windows), and whether it may repeat itself."""
    width = window - SEED + 1
    counts = np.maximum(np.diff(words.first) - window + 1, 0)
    if not counts.any():
        none = np.zeros(0, dtype=np.int64)
        return dict(anchor=none, stretch=none, owner=none, start=none, length=none, again=none.astype(bool))
    seeds = hash_runs(words.hashes, SEED)
    owner = np.repeat(np.arange(len(counts)), counts)
    begin = np.arange(len(owner)) + np.repeat(words.first[:-1] - np.cumsum(counts) + counts, counts)
    anchor = _least_of_next(seeds, width)[begin]
    edge = np.ones(len(begin), dtype=bool)
    edge[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(edge)
    length = np.diff(first, append=len(begin))
    near = np.zeros(len(seeds) + 1, dtype=np.int64)
    for step in range(1, width):
        near[1 : len(seeds) - step + 1] |= seeds[:-step] == seeds[step:]
    near = np.cumsum(near)
    start = begin[first]
    return dict(
        anchor=anchor[first].view(np.int64),
        stretch=hash_runs(words.hashes, length + window - 1, start).view(np.int64),
        owner=owner[first],
        start=start - words.first[owner[first]],
        length=length,
        again=near[np.minimum(start + length + width - 1, len(seeds))] > near[start],
    )


def _stretches(texts: DataFrame, window: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, (data, offsets) = batch.column("node").to_numpy(), flat_bytes(batch.column("text"))
            for at, end in document_blocks(offsets):
                words = hash_words(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
                found = anchored_stretches(words, window)
                found["node"] = node[at:end][found.pop("owner")]
                names = ["anchor", "stretch", "node", "start", "length", "again"]
                yield pa.RecordBatch.from_arrays([pa.array(found[name]) for name in names], names=names)

    return texts.mapInArrow(find, "anchor bigint, stretch bigint, node bigint, start bigint, length bigint, again boolean")


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of the windows of those stretches whose surroundings differ from place to place."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for row in range(len(batch)):
                words = hash_words(data[offsets[row] : offsets[row + 1]], np.array([0, offsets[row + 1] - offsets[row]]))
                spans = np.array([(s["start"], s["length"]) for s in batch.column("open")[row].as_py()], dtype=np.int64).reshape(-1, 2)
                begin = np.repeat(spans[:, 0] - np.cumsum(spans[:, 1]) + spans[:, 1], spans[:, 1]) + np.arange(spans[:, 1].sum())
                node, copies = (np.full(len(begin), batch.column(c)[row].as_py(), dtype=np.int64) for c in ("node", "copies"))
                hashes = hash_runs(words.hashes, window, begin).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes, node, begin, copies)], names=["window", "node", "start", "copies"])

    return texts.mapInArrow(spell, "window bigint, node bigint, start bigint, copies bigint")


def _cut(texts: DataFrame, window: int, with_text: bool) -> DataFrame:
    """Take the words under repeated windows out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept, sums = [], [], [], []
            for text, whole, single in zip(*(batch.column(c) for c in ("text", "whole", "single")), strict=True):
                words = text.as_py().encode().split()
                cover = np.zeros(len(words) + 1, dtype=np.int64)
                for span in whole.as_py() or []:
                    cover[span["start"]] += 1
                    cover[span["start"] + span["length"] + window - 1] -= 1
                starts = np.array(single.as_py() or [], dtype=np.int64)
                np.add.at(cover, starts, 1)
                np.subtract.at(cover, starts + window, 1)
                stays = np.cumsum(cover)[:-1] == 0
                rest = b" ".join(words if stays.all() else compress(words, stays))
                totals.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                sums.append(hashlib.sha256(rest).hexdigest())
                kept.append(rest.decode() if with_text else None)
            columns = [batch.column("node"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(sums), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["_node", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return texts.mapInArrow(cut, "_node bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")


def without_repeated_passages(
    docs: DataFrame, window: int = 35, text: str = "text", keep: list[str] | None = None, with_text: bool = True
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text`` (the kept words joined by blanks).

    All copies of a repeated passage go, the first included, as do windows that repeat
    within one document; windows are judged on the input. Null texts count as empty. Rows
    that repeat a text repeat its windows. ``keep`` names the columns to return beside the
    new ones (default: all); ``with_text=False`` leaves ``kept_text`` out. ``window`` must
    be longer than ``SEED`` words.
    """
    added = ["n_words", "n_removed", "kept_sha256", "kept_text"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    node = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    texts = docs.select(node.alias("node"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    stretches = _stretches(texts, window)
    anchors = stretches.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"), F.max("again").alias("again")
    )
    anchors = anchors.where("n > 1 or again").select("anchor", F.expr("low != high or again").alias("differs"))
    found = stretches.join(anchors, "anchor").select("node", "differs", F.struct("start", "length").alias("span"))
    spans = lambda differs: F.collect_set(F.when(F.col("differs") == differs, F.col("span")))
    found = found.groupBy("node").agg(spans(False).alias("whole"), spans(True).alias("open"))
    # One row for each distinct text; the number of its copies counts for its windows.
    single = texts.groupBy("node").agg(F.max("text").alias("text"), F.count("*").alias("copies"))
    matched = single.join(found, "node", "left")
    windows = _single_windows(matched.where(F.size("open") > 0).select("node", "text", "open", "copies"), window)
    windows = windows.withColumn("n", F.sum("copies").over(Window.partitionBy("window"))).where("n > 1")
    repeated = windows.groupBy("node").agg(F.collect_list("start").alias("single"))
    results = _cut(matched.join(repeated, "node", "left").select("node", "text", "whole", "single"), window, with_text)
    results = results if with_text else results.drop("kept_text")
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], node.alias("_node"))
    return rows.join(results, "_node").drop("_node")
