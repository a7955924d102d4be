"""Merkle tree fingerprints of documents.

A text's blocks between blank lines are sections, a section's lines are paragraphs, and
a paragraph's sentences are the leaves. Each node's digest is that of its children's
digests, so equal roots mean equal texts, and unequal ones are told apart by walking down
only the branches that differ. A fingerprint is one line of text:

    root:section/section/...      section = paragraph,paragraph,...
                                  paragraph = digest.leafleafleaf...

with 32, 8 and 6 hexadecimal digits for the root, a paragraph and a leaf. Long sentences
are cut at places that their characters choose, so an edit changes only the leaves around
it. Texts of up to 400 characters add ``;`` and finer leaves of up to three characters, by
which two such texts are compared, as they have too few sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest as digest

LEAF = 6
LONG_SENTENCE = 160
SHORT_TEXT = 400
# A sentence with its closing marks and spaces.
SENTENCE = re.compile(r"[^.!?。！？]+(?:[.!?。！？]+\s*)?|[.!?。！？]+\s*")
FINE = re.compile(r"\S{1,3}")


def _leaves(paragraph: str) -> Iterator[str]:
    """The sentences of a paragraph, long ones in pieces of about 64 characters."""
    for sentence in SENTENCE.findall(paragraph):
        if len(sentence) <= LONG_SENTENCE:
            yield sentence
            continue
        codes = np.frombuffer(sentence.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        mixed = (codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)) >> np.uint32(26)
        # Repeated characters make no cuts among themselves.
        cuts = np.flatnonzero((mixed[1:] == 0) & (mixed[:-1] != 0)) + 4
        start = 0
        for end in [*cuts.tolist(), len(sentence)]:
            # Periodic text may have no such place.
            yield from (sentence[at : min(at + LONG_SENTENCE, end)] for at in range(start, end, LONG_SENTENCE))
            start = end


def fingerprint(text: str) -> str:
    """The fingerprint of one text."""
    sections, roots = [], []
    for section in text.split("\n\n"):
        paragraphs, nodes = [], []
        for paragraph in section.split("\n"):
            leaves = [digest(sentence.encode()) for sentence in _leaves(paragraph)]
            node = digest(b"".join(leaves))
            nodes.append(node)
            paragraphs.append(f"{node[:4].hex()}.{''.join([leaf[:3].hex() for leaf in leaves])}")
        roots.append(digest(b"".join(nodes)))
        sections.append(",".join(paragraphs))
    fine = ";" + "".join([digest(run.encode())[:3].hex() for run in FINE.findall(text)]) if len(text) <= SHORT_TEXT else ""
    return f"{digest(b''.join(roots)).hex()}:{'/'.join(sections)}{fine}"


def _sections(print_: str) -> list[str]:
    return print_.partition(":")[2].partition(";")[0].split("/")


def _paragraphs(print_: str) -> list[str]:
    return ",".join(_sections(print_)).split(",")


def _fine_leaves(print_: str) -> Counter:
    fine = print_.partition(";")[2]
    return Counter(fine[i : i + LEAF] for i in range(0, len(fine), LEAF))


def likeness(a: str, b: str) -> float:
    """The share of leaves that two texts have in common, 0 to 1; 1 for equal roots.

    Two short texts are compared by their finer leaves, all others by their sentences.
    Paragraphs with equal digests count as a whole; only the others' leaves are compared.
    """
    if a[:32] == b[:32]:
        return 1.0
    ours, theirs = _fine_leaves(a), _fine_leaves(b)
    if ours and theirs:
        return 2 * (ours & theirs).total() / (ours.total() + theirs.total())
    ours, theirs = Counter(_paragraphs(a)), Counter(_paragraphs(b))
    size = lambda paragraphs: sum(n * (len(p) - 9) // LEAF for p, n in paragraphs.items())
    total, common = size(ours) + size(theirs), size(ours & theirs)
    leaves = lambda paragraphs: Counter(p[i : i + LEAF] for p in paragraphs.elements() for i in range(9, len(p), LEAF))
    common += (leaves(ours - theirs) & leaves(theirs - ours)).total()
    return min(2 * common / total, 1.0) if total else 0.0


def changed_branches(a: str, b: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers of ``b``, from 0, whose digests ``a`` has nowhere."""
    known = set(_paragraphs(a))
    return [(s, p) for s, section in enumerate(_sections(b)) for p, own in enumerate(section.split(",")) if own not in known]


def with_fingerprints(docs: DataFrame, columns: dict[str, str], drop: list[str] | None = None) -> DataFrame:
    """Add fingerprint columns for text columns, given as ``{text column: new column}``.

    Null texts count as empty; equal texts have equal fingerprints, repeated rows too.
    Columns named like new ones are replaced, those in ``drop`` are left out.
    """
    kept = [c for c in docs.columns if c not in columns.values() and c not in (drop or [])]
    fields = [f"`{name}` {kind}" for name, kind in docs.select(*[F.col(f"`{c}`") for c in kept]).dtypes]

    def prints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py() or "") for text in column], pa.string())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [prints(batch.column(text)) for text in columns]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new, names=[*kept, *columns.values()])

    return docs.mapInArrow(add, ", ".join([*fields, *[f"`{name}` string" for name in columns.values()]]))


def fingerprint_likeness(a: str, b: str) -> Column:
    """``likeness`` of two fingerprint columns; null where either is null."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(left, right, strict=True)], dtype="float64")

    return compare(F.col(a), F.col(b))
