"""Format conversations for training as prefix trees, so that shared turns are trained on once.

Conversations that begin with the same turns are merged into a tree, whose tokens are laid
out depth-first in one training sequence. A node is one turn. Its tokens have the position
ids that they would have in the conversation alone, and may attend to their own node and to
the intervals of the sequence that hold the node's ancestors, not to its siblings.

Identical conversations are merged first, then all are sorted by their turns, which puts
each tree's branches next to each other in depth-first order, and cut into sequences of a
limited length. A tree that is longer continues in the next sequence, which repeats the turns
that lead to its first branch, since sequences can't attend to each other.

An assistant's turn reads ``text</s>``, any other ``[INST] role\\ntext [/INST]``. A text that
holds such a marker gets a backslash after the marker's first character, and one more if
there are some already, so reading removes exactly what writing added.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docstream.session import new_work_dir

ASSISTANT = "assistant"
SEQUENCE_TOKENS = 8192
OPENING, CLOSING, END = "[INST] ", " [/INST]", "</s>"
_PLAIN = re.compile(r"(\[|<)(\\*)(?=/?INST\]|/s>)")
_ESCAPED = re.compile(r"(\[|<)\\(\\*)(?=/?INST\]|/s>)")

SEQUENCE_SCHEMA = """
    tokens array<int>,
    nodes array<struct<parent:int, start:int, length:int, position:int, loss_start:int, loss_length:int,
                       attends:array<struct<start:int,end:int>>>>,
    conversations array<struct<content_id:string, copies:bigint, node:int>>
"""


def escape(text: str) -> str:
    """The text without markers of the template."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn's markers before its text, the text, and the markers after it."""
    if role == ASSISTANT:
        return "", escape(text), END
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{OPENING}{name}\n", escape(text), CLOSING


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if not formatted.startswith(OPENING) or not formatted.endswith(CLOSING):
        return ASSISTANT, unescape(formatted.removesuffix(END))
    name, _, text = formatted[len(OPENING) : -len(CLOSING)].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return role, unescape(text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # the strings of special tokens are ordinary text inside a turn
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass
class _Node:
    turn: tuple[str, str]
    ids: list[np.ndarray]
    index: int = -1


@dataclass
class TreeSequence:
    """One training sequence while it is filled."""

    tokens: list[np.ndarray] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    length: int = 0

    def add(self, node: _Node, parent: int) -> None:
        """Lay a turn's tokens out after all others."""
        above = self.nodes[parent] if parent >= 0 else None
        attends = [dict(span) for span in above["attends"]] if above else []
        if above and above["length"]:
            end = above["start"] + above["length"]
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1]["end"] = end
            else:
                attends.append({"start": above["start"], "end": end})
        before, text, _ = map(len, node.ids)
        node.index = len(self.nodes)
        own = {"parent": parent, "start": self.length, "length": sum(map(len, node.ids))}
        own["position"] = above["position"] + above["length"] if above else 0
        own["loss_start"] = self.length + before
        own["loss_length"] = text if node.turn[0] == ASSISTANT else 0
        self.nodes.append(own | {"attends": attends})
        self.tokens += node.ids
        self.length += own["length"]


def tree_sequences(conversations: Iterator[tuple[str, int, list[tuple[str, str]]]], tokenizer: Tokenizer, capacity: int) -> Iterator[TreeSequence]:
    """Sequences of sorted conversations, given as ``(content_id, copies, [(role, text), ...])``."""
    sequence, path = TreeSequence(), []
    for content_id, copies, turns in conversations:
        shared = 0
        while shared < min(len(path), len(turns)) and path[shared].turn == turns[shared]:
            shared += 1
        pieces = [piece for turn in turns[shared:] for piece in format_turn(*turn)]
        ids = [np.array(e.ids, dtype=np.int32) for e in tokenizer.encode_batch(pieces, add_special_tokens=False)]
        new = [_Node(turn, ids[3 * i : 3 * i + 3]) for i, turn in enumerate(turns[shared:])]
        path = path[:shared] + new
        if sequence.length and sequence.length + sum(map(len, ids)) > capacity:
            yield sequence
            sequence, shared = TreeSequence(), 0
        for depth in range(shared, len(path)):
            sequence.add(path[depth], path[depth - 1].index if depth else -1)
        sequence.conversations.append({"content_id": content_id, "copies": copies, "node": path[-1].index})
    if sequence.conversations:
        yield sequence


@dataclass(frozen=True)
class ChatTrees:
    """Training sequences, and which conversation has which content.

    ``sequences`` has the columns of ``SEQUENCE_SCHEMA``; ``members`` has ``conv_id`` and ``content_id``.
    """

    sequences: DataFrame
    members: DataFrame


def format_conversations(turns: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> ChatTrees:
    """Merge conversations (rows ``conv_id, turn, role, text``) into prefix trees and lay them out as tokens.

    Turns are ordered by ``turn`` (null first), then role and text; a row that is repeated
    is a turn of its own. Null roles and texts count as empty. A null ``conv_id`` is one
    conversation. A conversation longer than ``capacity`` is a sequence by itself, whole. Other
    columns are ignored, and an empty table gives no sequences. The tokenizer must give back
    any text from its tokens, as byte-level vocabularies do.
    """
    spark, path = turns.sparkSession, new_work_dir(turns.sparkSession, "conversations")
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    whole.withColumn("content_id", F.md5(F.to_json("turns"))).write.parquet(f"{path}/whole")
    whole = spark.read.parquet(f"{path}/whole")
    distinct = whole.groupBy("content_id").agg(F.count("*").alias("copies"), F.first("turns").alias("turns"))
    distinct = distinct.withColumn("branch", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    distinct = distinct.repartitionByRange("branch").sortWithinPartitions("branch")

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("content_id", "copies", "turns")), strict=True))
        given = ((i.as_py(), n.as_py(), [(t["role"], t["text"]) for t in own.as_py()]) for i, n, own in rows)
        for sequence in tree_sequences(given, _tokenizer(tokenizer_file), capacity):
            tokens = pa.ListArray.from_arrays(pa.array([0, sequence.length], pa.int32()), pa.array(np.concatenate(sequence.tokens)))
            yield pa.RecordBatch.from_arrays([tokens, pa.array([sequence.nodes], NODES), pa.array([sequence.conversations], CONVERSATIONS)], names=["tokens", "nodes", "conversations"])

    distinct.select("content_id", "copies", "turns").mapInArrow(lay_out, SEQUENCE_SCHEMA).write.parquet(f"{path}/sequences")
    return ChatTrees(spark.read.parquet(f"{path}/sequences"), whole.select("conv_id", "content_id"))


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NUMBERS = [(name, pa.int32()) for name in ("parent", "start", "length", "position", "loss_start", "loss_length")]
NODES = pa.list_(pa.struct([*_NUMBERS, ("attends", pa.list_(_SPAN))]))
CONVERSATIONS = pa.list_(pa.struct([("content_id", pa.string()), ("copies", pa.int64()), ("node", pa.int32())]))


def read_conversations(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode every distinct conversation from what its last turn attends to.

    Returns ``content_id``, ``turns`` (roles and texts), ``trained_text`` (the texts under the
    loss, joined) and ``formatted_chars``.
    """
    schema = "content_id string, turns array<struct<role:string,text:string>>, trained_text string, formatted_chars bigint"
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(tokenizer_file).decode
        for batch in batches:
            for tokens, nodes, conversations in zip(*(batch.column(c) for c in ("tokens", "nodes", "conversations")), strict=True):
                tokens, nodes, ends = tokens.values.to_numpy(), nodes.as_py(), conversations.as_py()
                by_start = {node["start"]: node for node in nodes if node["length"]}
                texts, rows = {}, []
                for end in ends:
                    last = nodes[end["node"]]
                    turns, trained, chars = [], [], 0
                    for span in [*last["attends"], {"start": last["start"], "end": last["start"] + last["length"]}]:
                        at = span["start"]
                        while at < span["end"]:
                            node = by_start[at]
                            if at not in texts:
                                under_loss = tokens[node["loss_start"] : node["loss_start"] + node["loss_length"]]
                                formatted = decode(tokens[at : at + node["length"]], skip_special_tokens=False)
                                texts[at] = formatted, read_turn(formatted), unescape(decode(under_loss, skip_special_tokens=False))
                            formatted, turn, learnt = texts[at]
                            turns.append(dict(zip(("role", "text"), turn, strict=True)))
                            trained.append(learnt)
                            chars += len(formatted)
                            at += node["length"]
                    rows.append((end["content_id"], turns, "".join(trained), chars))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (pa.string(), turn_type, pa.string(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["content_id", "turns", "trained_text", "formatted_chars"])

    return sequences.select("tokens", "nodes", "conversations").mapInArrow(read, schema)
