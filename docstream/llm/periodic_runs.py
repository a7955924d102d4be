"""Find stretches of words that repeat with a short period, as generated or scraped text often does.

A run is a stretch in which words one period apart are equal and that no neighbouring word
extends. Runs are found by internal pattern matching. The text is cut into blocks of 2, 4,
8... words. A run with period ``q`` that holds at least four periods covers a whole block
``B`` of ``q < B <= 2q`` words, and the block occurs again one period away, inside the run. So
each block is looked up in its neighbourhood: a suffix array has the block's occurrences
side by side, and a wavelet tree over it finds the next one after any position. The
distance between neighbouring occurrences is a candidate period, from which the run is
extended to both sides. Blocks that occur once are dropped at once, which is most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
WORDS_TOGETHER = 1 << 18

Run = tuple[int, int, int]


class WaveletTree:
    """Order statistics of any range of a sequence of numbers from 0 to ``len(values)``.

    Every level keeps one bit of each number, packed, with running counts, so the tree
    takes about one and a half bits for each number and level. All methods take arrays of
    queries.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for shift in range(len(values).bit_length() - 1, -1, -1):
            ones = (values >> shift & 1).astype(bool)
            bits = np.zeros((len(values) // 64 + 1) * 8, dtype=np.uint8)
            packed = np.packbits(ones, bitorder="little")
            bits[: len(packed)] = packed
            bits = bits.view(np.uint64)
            before = np.zeros(len(bits), dtype=np.int64)
            np.cumsum(np.bitwise_count(bits[:-1]), out=before[1:])
            self.levels.append((shift, bits, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(bits: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(bits[word] & mask)

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers of the range ``low`` to ``high`` (excluded) are less than ``value``."""
        below = np.zeros(len(low), dtype=np.int64)
        for shift, bits, before, zeros in self.levels:
            a, b = self._ones(bits, before, low), self._ones(bits, before, high)
            one = (value >> shift & 1).astype(bool)
            below += np.where(one, high - b - low + a, 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return below

    def smallest(self, low: np.ndarray, high: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The ``number``-th smallest value of the range, from 0."""
        found = np.zeros(len(low), dtype=np.int64)
        for shift, bits, before, zeros in self.levels:
            a, b = self._ones(bits, before, low), self._ones(bits, before, high)
            left = high - b - low + a
            one = number >= left
            found |= one.astype(np.int64) << shift
            number = np.where(one, number - left, number)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray, none: int) -> np.ndarray:
        """The smallest number of the range that is at least ``value``; ``none`` where there is none."""
        number = self.count_below(low, high, value)
        exists = number < high - low
        return np.where(exists, self.smallest(low, high, np.where(exists, number, 0)), none)


def repeated_blocks(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array, and for each block size the aligned blocks that occur again.

    ``words`` are numbers that only words of one document share; ``ends`` has the end of each
    word's document. Suffixes are sorted by their first 1, 2, 4... words, and only those
    still alike go on. A block comes with its range of the suffix array.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    slots = np.arange(count)
    new = np.ones(count, dtype=bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank, blocks, size = np.empty(count, dtype=np.int64), [], 1
    while True:
        # Of the suffixes that are not alone yet: where each group of equal ones starts and ends.
        first = np.flatnonzero(new)
        length = np.diff(first, append=len(slots))
        begin, suffixes = np.repeat(slots[first], length), order[slots]
        rank[suffixes] = begin
        several = np.repeat(length > 1, length)
        if not several.any():
            return order, blocks
        slots, suffixes, begin, end = slots[several], suffixes[several], begin[several], (begin + np.repeat(length, length))[several]
        if size > 1:
            aligned = suffixes % size == 0
            blocks.append((size, suffixes[aligned], begin[aligned], end[aligned]))
        following = suffixes + size
        inside = following < ends[suffixes]
        key = begin * (count + 1) + np.where(inside, rank[np.where(inside, following, 0)] + 1, 0)
        by_key = np.argsort(key)
        order[slots] = suffixes[by_key]
        key = key[by_key]
        new = np.ones(len(key), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        size *= 2


def _candidates(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows ``period, position, length`` of stretches with a period, each at least two periods long."""
    order, blocks = repeated_blocks(words, ends)
    if not blocks:
        return np.zeros((0, 3), dtype=np.int64)
    tree = WaveletTree(order)
    none, found = 4 * len(words), []
    size = np.concatenate([np.full(len(at), size) for size, at, _, _ in blocks])
    at, low, high = (np.concatenate([block[i] for block in blocks]) for i in (1, 2, 3))
    after = tree.successor(low, high, at + 1, none)
    # Occurrences that start within one block length before the block are a progression: its first two give the period.
    first = tree.successor(low, high, np.maximum(at - size + 1, 0), none)
    earlier = first < at
    second = tree.successor(low[earlier], high[earlier], first[earlier] + 1, none)
    for start, other, length in ((at, after, size), (first[earlier], second, size[earlier])):
        period = other - start
        fits = (2 * period >= length) & (period < length)
        found.append(np.stack([period, start, length + period], axis=1)[fits])
    return np.unique(np.concatenate(found), axis=0)


def _equal_after(words: np.ndarray, at: int, period: int, stop: int) -> int:
    """The first place from ``at``, up to ``stop``, whose word differs from the one a period later."""
    step = 64
    while at < stop:
        end = min(at + step, stop)
        differs = words[at:end] != words[at + period : end + period]
        if differs.any():
            return at + int(differs.argmax())
        at, step = end, 2 * step
    return stop


def _equal_before(words: np.ndarray, at: int, period: int, stop: int) -> int:
    """The smallest place from which all words up to ``at`` equal those a period later; at least ``stop``."""
    step = 64
    while at > stop:
        begin = max(at - step, stop)
        differs = words[begin:at] != words[begin + period : at + period]
        if differs.any():
            return at - int(differs[::-1].argmax())
        at, step = begin, 2 * step
    return stop


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = 6, repeats: int = REPEATS) -> list[list[Run]]:
    """Runs ``(start, length, period)`` of each document, by start, then period.

    Document ``i`` has the word numbers ``words[first[i]:first[i + 1]]``, which no other document uses.
    A run has at least ``min_words`` words and ``repeats`` periods (4 or more).
    """
    if repeats < REPEATS:
        raise ValueError(f"runs of fewer than {REPEATS} periods can't be found by blocks")
    runs: list[list[Run]] = [[] for _ in range(len(first) - 1)]
    ends = np.repeat(first[1:], np.diff(first))
    candidates = _candidates(words, ends) if len(words) else np.zeros((0, 3), dtype=np.int64)
    owners = np.searchsorted(first, candidates[:, 1], side="right") - 1
    last_period = last_end = -1
    for (period, at, length), owner in zip(candidates.tolist(), owners.tolist(), strict=True):
        if period == last_period and at + length <= last_end:
            continue
        start = _equal_before(words, at, period, int(first[owner]))
        end = _equal_after(words, at, period, int(first[owner + 1]) - period) + period
        last_period, last_end = period, end
        if end - start >= max(min_words, repeats * period):
            runs[owner].append((start - int(first[owner]), end - start, period))
    return [sorted(own) for own in runs]


def _documents_together(texts: Iterator[str | None]) -> Iterator[tuple[list[list[bytes]], np.ndarray, np.ndarray]]:
    """Words of some documents at a time, numbered so that no two documents share a number."""
    documents, numbers, total = [], [], 0
    for text in texts:
        words, known = (text or "").encode().split(), {}
        numbers.append(np.fromiter((known.setdefault(word, len(known)) for word in words), dtype=np.int64, count=len(words)) + total)
        documents.append(words)
        total += len(words)
        if total >= WORDS_TOGETHER:
            yield documents, np.concatenate(numbers), np.cumsum([0, *map(len, documents)])
            documents, numbers, total = [], [], 0
    if documents:
        yield documents, np.concatenate(numbers), np.cumsum([0, *map(len, documents)])


def without_runs(words: list[bytes], runs: list[Run]) -> str:
    """The words joined by blanks, without those that follow the first period of a run."""
    if runs:
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            cover[start + period] += 1
            cover[start + length] -= 1
        words = compress(words, np.cumsum(cover)[:-1] == 0)
    return b" ".join(words).decode()


def with_periodic_runs(
    docs: DataFrame, min_words: int = 6, repeats: int = REPEATS, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``runs`` and ``collapsed_text``, the text's words without the repeats of any run.

    Words are separated by ASCII white space. ``runs`` lists ``start`` (word number from 0),
    ``length`` and smallest ``period`` in words, by start, then period; it is empty for texts
    without runs. Null and empty texts have no words. Every row is judged by itself, so repeated
    rows give repeated results and an empty table an empty one. ``keep`` names the columns to
    return beside the new ones (default: all); those named like new ones are replaced.
    """
    added = ["runs", "collapsed_text"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    fields = [f"`{name}` {kind}" for name, kind in docs.select(*[F.col(f"`{c}`") for c in kept]).dtypes]
    names = ["start", "length", "period"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            texts = (value.as_py() for value in batch.column(text))
            for documents, numbers, first in _documents_together(texts):
                found = find_runs(numbers, first, min_words, repeats)
                flat = np.array([run for own in found for run in own], dtype=np.int64).reshape(-1, 3)
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(flat.T)], names))
                rest = pa.array([without_runs(words, own) for words, own in zip(documents, found, strict=True)], pa.string())
                own = [batch.column(c).slice(at, len(documents)) for c in kept]
                yield pa.RecordBatch.from_arrays([*own, runs, rest], names=[*kept, *added])
                at += len(documents)

    schema = ", ".join([*fields, "runs array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed_text string"])
    return docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])]).mapInArrow(find, schema)
