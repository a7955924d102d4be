"""Exact token counts of texts of any length.

A tokenizer reads a text as a whole, which a huge document makes slow and heavy. Texts
longer than ``CHUNK_CHARS`` are therefore encoded in overlapping chunks, and neighbours
are spliced where their encodings agree: at a position that starts a token in both,
follows white space (where the vocabulary's split pattern always breaks, whatever
stands around it), and is followed by the same tokens in both. Where an overlap holds
no such position, the next chunk starts earlier, with twice the overlap, up to the
whole text so far. The spliced ids are those of the whole text.

Words between blanks never influence each other's tokens in vocabularies that drop
white space, so chunks are encoded word by word and frequent words only once a worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docstream.session import limit_text_batches

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
AGREEING_WORDS = 3
REMEMBERED_BYTES = 160 << 20
REMEMBERED_CHARS = 40  # longer words are rare or whole lines of a script without blanks
_TOGETHER = 400


class TextEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers, by a ``tokenizers`` file.

    The file's vocabulary must drop white space and never join words across it; the
    constructor refuses others. Special strings inside texts become their special
    tokens, the library's default. No tokens are added, and nothing is cut or padded.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[str, bytes] = {"": b""}
        self.room = REMEMBERED_BYTES
        probes = ["ab", "cd.", "'s", "Été", "12", "!?"]
        if self._library(" ".join(probes)) != b"".join(map(self._library, probes)) or self._library(" \n"):
            raise ValueError("the vocabulary joins tokens across white space; it can't be encoded word by word")

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words many at a time and cut the ids by the words' character offsets."""
        found: dict[str, bytes] = {}
        groups = [words[i : i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        encodings = self.tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        for group, encoding in zip(groups, encodings, strict=True):
            ends = np.cumsum([len(word) + 1 for word in group])
            starts = np.array([start for start, _ in encoding.offsets], dtype=np.int64)
            cuts = np.searchsorted(starts, ends).tolist()
            ids = np.array(encoding.ids, dtype="<u4").tobytes()
            at = 0
            for word, cut in zip(group, cuts, strict=True):
                found[word] = ids[4 * at : 4 * cut]
                at = cut
        return found

    def _remember(self, new: dict[str, bytes]) -> None:
        """Keep short new words while there is room; a word takes about 250 bytes beside its own."""
        if self.room > 0:
            new = {word: ids for word, ids in new.items() if len(word) <= REMEMBERED_CHARS}
            self.room -= sum(250 + 4 * len(word) + len(ids) for word, ids in new.items())
            self.ids.update(new)

    def words(self, text: str) -> list[bytes]:
        """The ids of each piece of the text between blanks."""
        return self._words([text])[0]

    def _words(self, texts: list[str]) -> list[list[bytes]]:
        """``words`` of several texts, whose new words are encoded together."""
        found, open_, new = [], [], set()
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            ids = list(map(self.ids.get, words))
            if None in ids:
                open_.append((len(found), words))
                new.update(word for word, code in zip(words, ids, strict=True) if code is None)
            found.append(ids)
        if new:
            learnt = self._learn(sorted(new))
            for i, words in open_:
                found[i] = [learnt[word] if code is None else code for word, code in zip(words, found[i], strict=True)]
            self._remember(learnt)
        return found

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, ``CHUNK_CHARS`` long at most."""
        return map(b"".join, self._words(texts))

    def encode(self, text: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> bytes:
        """The ids of one whole text."""
        if len(text) <= chunk_chars:
            return b"".join(self.words(text))
        return b"".join(self._spliced(text, chunk_chars, overlap_chars))

    def _spliced(self, text: str, chunk_chars: int, overlap_chars: int) -> Iterator[bytes]:
        """Ids of consecutive stretches of a long text, each cut at a boundary that two chunks agree on."""
        begin, end = 0, chunk_chars
        starts, ids = self._placed(text, begin, end)
        while end < len(text):
            overlap, next_end = overlap_chars, end + chunk_chars
            while True:
                next_begin = max(begin, end - overlap)
                next_starts, next_ids = self._placed(text, next_begin, next_end)
                cut = _common_boundary(text, next_begin, starts, ids, next_starts, next_ids)
                if cut is not None:
                    yield b"".join(ids[: cut[0]])
                    starts, ids, begin = next_starts[cut[1] :], next_ids[cut[1] :], next_starts[cut[1]]
                    break
                if next_begin == begin:
                    starts, ids = next_starts, next_ids
                    break
                overlap *= 2
            end = next_end
        yield b"".join(ids)

    def _placed(self, text: str, begin: int, end: int) -> tuple[list[int], list[bytes]]:
        """Start offsets in the text, and ids, of the words of one chunk that have tokens."""
        chunk = text[begin:end]
        starts, ids, at = [], [], begin
        for word, code in zip(chunk.replace("\n", " ").split(" "), self.words(chunk), strict=True):
            if code:
                starts.append(at)
                ids.append(code)
            at += len(word) + 1
        return starts, ids


def _common_boundary(text, next_begin, starts, ids, next_starts, next_ids) -> tuple[int, int] | None:
    """The first position after white space from which both chunks go on with the same words."""
    places = {start: i for i, start in enumerate(starts) if start > next_begin}
    for j, start in enumerate(next_starts):
        i = places.get(start)
        if i is None or not text[start - 1].isspace():
            continue
        if i + AGREEING_WORDS >= len(ids):
            return None
        if ids[i : i + AGREEING_WORDS] == next_ids[j : j + AGREEING_WORDS]:
            return i, j
    return None


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker, so that words stay known between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
    return TextEncoder(path)


def forget_words() -> None:
    """Free what this Python worker's encoders remember, for work that needs the memory and no tokens.

    Spark reuses its workers, so they would otherwise keep all words of earlier queries.
    """
    text_encoder.cache_clear()


def encoded_texts(column: pa.Array, encoder: TextEncoder, together: int = 256) -> Iterator[bytes]:
    """Ids of each text of an Arrow column (null: empty), read a few texts at a time."""
    for at in range(0, len(column), together):
        texts = [text or "" for text in column.slice(at, together).to_pylist()]
        short = encoder.encode_all([text for text in texts if len(text) <= CHUNK_CHARS])
        for text in texts:
            yield next(short) if len(text) <= CHUNK_CHARS else encoder.encode(text)


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "n_tokens", keep_text: bool = True
) -> DataFrame:
    """Add the number of tokens of every whole text as column ``tokens`` (bigint).

    Null and empty texts and texts of white space alone have 0 tokens; equal texts have
    equal counts; an empty table gives an empty table. A column named like ``tokens`` is
    replaced, all others stay. ``keep_text=False`` leaves the text column out.
    ``tokenizer_file`` must be readable under the same path on every executor.
    """
    limit_text_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c != tokens and (keep_text or c != text)]
    fields = [f"`{name}` {kind}" for name, kind in docs.select(*[F.col(f"`{c}`") for c in kept]).dtypes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            counts = [len(ids) // 4 for ids in encoded_texts(batch.column(text), encoder)]
            columns = [batch.column(name) for name in kept] + [pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, tokens])

    return docs.mapInArrow(count, ", ".join([*fields, f"`{tokens}` bigint"]))
