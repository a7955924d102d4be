"""Words of Arrow text columns as arrays of 64-bit hashes, without a Python object per word.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``. Each
word's hash is a difference of prefix sums, so that a whole batch is hashed by a few
numpy passes; long batches are hashed in pieces cut at white space, which bounds the
memory to a few times ``PIECE_BYTES`` beside the hashes themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


@dataclass
class Words:
    """Word hashes of a batch; document ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of each value over its 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> _SHIFT)


@lru_cache(maxsize=8)
def _powers(size: int, inverse: bool) -> np.ndarray:
    base = pow(int(_BASE), -1, 1 << 64) if inverse else int(_BASE)
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _room(n: int) -> int:
    return 1 << max(10, int(n).bit_length())


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=1)
def _inside() -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(SPACES)] = False
    return inside


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and document offsets; nulls count as empty texts."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """Ranges of about ``PIECE_BYTES`` that end at a document's end or after white space."""
    inside, at = _inside(), 0
    while at < len(data):
        end = at + PIECE_BYTES
        if end >= len(data):
            end = len(data)
        else:
            document_end = offsets[np.searchsorted(offsets, end, side="right") - 1]
            if document_end > at:
                end = int(document_end)
            else:
                stop = int(offsets[np.searchsorted(offsets, end, side="left")])
                while end < stop:
                    spaces = np.flatnonzero(~inside[data[end : min(end + 4096, stop)]])
                    if len(spaces):
                        end += int(spaces[0]) + 1
                        break
                    end = min(end + 4096, stop)
        yield at, end
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Hash every word of the flat text; ``fold_case`` reads A-Z as a-z."""
    inside, values = _inside(), _byte_values(fold_case)
    hashes, starts, ends = [], [], []
    for at, end in _pieces(data, offsets):
        part = data[at:end]
        is_word = inside[part]
        cuts = offsets[np.searchsorted(offsets, at, side="left") : np.searchsorted(offsets, end, side="left")] - at
        opens = is_word.copy()
        opens[1:] &= ~is_word[:-1]
        opens[cuts] = is_word[cuts]
        first = np.flatnonzero(opens)
        closes = is_word.copy()
        closes[:-1] &= ~is_word[1:]
        inner = cuts[cuts > 0] - 1
        closes[inner] = is_word[inner]
        last = np.flatnonzero(closes) + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * _powers(_room(len(part)), False)[: len(part)], out=sums[1:])
        word = (sums[last] - sums[first]) * _powers(_room(len(part)), True)[first]
        hashes.append(mix(word + (last - first).astype(np.uint64)))
        starts.append(first + at)
        ends.append(last + at)
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none)
    begun = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(begun, offsets), begun, np.concatenate(ends))


def hash_runs(hashes: np.ndarray, length: int | np.ndarray, begin: np.ndarray | None = None) -> np.ndarray:
    """Hash runs of consecutive words: every run of ``length``, or those that ``begin`` names.

    Runs of a batch may cross documents; callers leave those out.
    """
    if begin is None:
        begin = np.arange(max(0, len(hashes) - int(length) + 1))
    if not len(begin):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(_room(len(hashes)), False)[: len(hashes)], out=sums[1:])
    return mix((sums[begin + length] - sums[begin]) * _powers(_room(len(hashes)), True)[begin] + np.uint64(1))


def document_blocks(offsets: np.ndarray, most_bytes: int = PIECE_BYTES):
    """Ranges of documents of about ``most_bytes`` together; a longer document stands alone."""
    at, count = 0, len(offsets) - 1
    while at < count:
        end = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
        end = min(count, max(at + 1, end))
        yield at, end
        at = end
