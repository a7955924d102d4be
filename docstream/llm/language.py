"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every position a
probability for each language, and the document the mean over its letters. It is small
enough to be trained on the driver in seconds, by backpropagation through time in numpy,
on short windows of a bounded sample of labelled documents. Texts are labelled whole, in
segments of ``SEGMENT`` bytes that numpy steps through side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docstream.llm.token_counts import forget_words
from docstream.llm.words import document_blocks, flat_bytes
from docstream.session import limit_text_batches

SEGMENT = 128
HIDDEN = 8
WINDOW_CHARS = 96
WINDOWS_PER_TEXT = 4
UNDETERMINED = "und"
# Below this number of letters the network can't overrule a label.
LETTERS_TO_JUDGE = 20
# Set on 6,010 labelled documents that were held out from training. Only 1 of them has another label
# than predicted and both measures below MAJORITY; about 1 in 100 falls below TRUSTED; none has another
# label and both measures from SURE on.
MAJORITY, TRUSTED, SURE = 0.5, 0.6, 0.9


@dataclass
class Network:
    """For each direction: ``inputs`` (2H x 256), ``recurrent`` (2H x H), ``outputs`` (L x H); a shared ``bias``.

    The first H rows make the update gate, in half units so that one tanh serves both parts.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    def _states(self, codes: np.ndarray, active: np.ndarray, way: int) -> Iterator[tuple[int, np.ndarray]]:
        """States after each step; column j takes part while j is below the step's active count."""
        state = np.zeros((HIDDEN, codes.shape[1]), dtype=np.float32)
        inputs, recurrent = self.inputs[way], self.recurrent[way]
        for t in range(len(codes)) if way == 0 else range(len(codes) - 1, -1, -1):
            n = active[t]
            own = state[:, :n]
            gates = recurrent @ own
            gates += inputs[:, codes[t, :n]]
            np.tanh(gates, out=gates)
            update = gates[:HIDDEN]
            update *= 0.5
            update += 0.5
            change = gates[HIDDEN:]
            change -= own
            change *= update
            own += change
            yield t, own

    def label(self, codes: np.ndarray, active: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each position's language probabilities (L x active), last position first."""
        logits = np.empty((len(codes), len(self.languages), codes.shape[1]), dtype=np.float32)
        for t, state in self._states(codes, active, 0):
            np.matmul(self.outputs[0], state, out=logits[t, :, : active[t]])
        for t, state in self._states(codes, active, 1):
            chances = logits[t, :, : active[t]]
            chances += self.outputs[1] @ state
            chances += self.bias[:, None]
            np.exp(chances, out=chances)
            chances /= chances.sum(axis=0)
            yield t, chances

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's mean probabilities over its letters, and the share of letters labelled like it."""
        sizes = np.diff(offsets)
        segments = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), segments)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
        starts = offsets[owner] + inner * SEGMENT
        lengths = np.minimum(SEGMENT, offsets[owner + 1] - starts)
        order = np.argsort(-lengths, kind="stable")
        total = np.zeros((len(sizes), len(self.languages)))
        votes = np.zeros_like(total)
        letters = np.zeros(256, dtype=np.float32)
        letters[65:91] = letters[97:123] = letters[128:] = 1
        for at in range(0, len(order), 4096):
            part = order[at : at + 4096]
            steps = np.arange(lengths[part[0]])[:, None]
            codes = data[np.minimum(starts[part] + steps, len(data) - 1)]
            active = (lengths[part] > steps).sum(axis=1)
            sums = np.zeros((len(self.languages), len(part)), dtype=np.float32)
            won = np.zeros_like(sums)
            for t, chances in self.label(codes, active):
                counted = letters[codes[t, : active[t]]]
                chances *= counted
                sums[:, : active[t]] += chances
                won[:, : active[t]] += (chances >= chances.max(axis=0)) * counted
            np.add.at(total, owner[part], sums.T)
            np.add.at(votes, owner[part], won.T)
        count = np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        best = total.argmax(axis=1)
        return total / count, votes[np.arange(len(best)), best] / np.maximum(votes.sum(axis=1), 1)


def train_network(texts: list[str], langs: list[str], steps: int = 160, batch: int = 192, seed: int = 7) -> Network:
    """Fit a network to labelled windows of text by backpropagation through time with Adam."""
    languages = sorted(set(langs))
    rng = np.random.default_rng(seed)
    size = WINDOW_CHARS
    raw = [text.encode() for text in texts]
    codes = np.zeros((size, len(raw)), dtype=np.uint8)
    for j, data in enumerate(raw):
        codes[:, j] = np.resize(np.frombuffer(data or b" ", dtype=np.uint8), size)
    labels = np.array([languages.index(lang) for lang in langs])
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(languages, draw(2, 2 * HIDDEN, 256), draw(2, 2 * HIDDEN, HIDDEN), draw(2, len(languages), HIDDEN), np.zeros(len(languages), np.float32))
    weights = [net.inputs, net.recurrent, net.outputs, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(own, -(-batch // len(languages))) for own in by_language])
        grads = _gradients(net, codes[:, chosen], labels[chosen])
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def _gradients(net: Network, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy of all positions."""
    size, count = codes.shape
    active = np.full(size, count)
    states = np.zeros((2, size, HIDDEN, count), dtype=np.float32)
    for way in (0, 1):
        for t, state in net._states(codes, active, way):
            states[way, t] = state
    errors = np.einsum("wlh,wthn->tln", net.outputs, states, optimize=True) + net.bias[:, None]
    errors = np.exp(errors - errors.max(axis=1, keepdims=True))
    errors /= errors.sum(axis=1, keepdims=True)
    errors[:, labels, np.arange(count)] -= 1
    errors /= size * count
    g_inputs, g_recurrent = np.zeros_like(net.inputs), np.zeros_like(net.recurrent)
    g_outputs = np.einsum("tln,wthn->wlh", errors, states, optimize=True).astype(np.float32)
    seen = np.zeros((size * count, 256), dtype=np.float32)
    seen[np.arange(size * count), codes.ravel()] = 1
    for way in (0, 1):
        recurrent, back = net.recurrent[way], 1 if way else -1
        later = np.zeros((HIDDEN, count), dtype=np.float32)
        inner = np.zeros((size, 2 * HIDDEN, count), dtype=np.float32)
        none = np.zeros_like(later)
        for t in range(size) if way else range(size - 1, -1, -1):
            before = states[way, t + back] if 0 <= t + back < size else none
            gates = np.tanh(recurrent @ before + net.inputs[way][:, codes[t]])
            update, fresh = 0.5 * gates[:HIDDEN] + 0.5, gates[HIDDEN:]
            error = net.outputs[way].T @ errors[t] + later
            inner[t, :HIDDEN] = error * (fresh - before) * 0.5 * (1 - gates[:HIDDEN] ** 2)
            inner[t, HIDDEN:] = error * update * (1 - fresh**2)
            g_recurrent[way] += inner[t] @ before.T
            later = error * (1 - update) + recurrent.T @ inner[t]
        g_inputs[way] = inner.transpose(1, 0, 2).reshape(2 * HIDDEN, -1) @ seen
    return [g_inputs, g_recurrent, g_outputs, errors.sum(axis=(0, 2))]


def sample_windows(labelled: DataFrame, per_language: int, text: str, lang: str) -> tuple[list[str], list[str]]:
    """Windows of about ``per_language`` documents of each language, drawn by a hash of the text."""
    # Copies of a text count once, so a drawn text gives no more than its own windows.
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[lang]: r["count"] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return [], []
    draw = F.pmod(F.xxhash64(F.col(text), F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(1.0)
    for name, count in counts.items():
        share = F.when(F.col(lang) == name, F.lit(per_language / count)).otherwise(share)
    room = F.greatest(F.length(text) - WINDOW_CHARS, F.lit(0)) + 1
    windows = F.array(*[F.substring(F.col(text), (F.pmod(F.xxhash64(F.col(text), F.lit(i + 2)), room) + 1).cast("int"), F.lit(WINDOW_CHARS)) for i in range(WINDOWS_PER_TEXT)])
    drawn = labelled.where(draw < share).select(windows.alias("windows"), F.col(lang).alias("l")).distinct()
    rows = drawn.select(F.explode("windows").alias("w"), "l").orderBy("l", "w").collect()
    return [r["w"] for r in rows], [r["l"] for r in rows]


def identify_languages(
    docs: DataFrame, labelled: DataFrame, per_language: int = 600, text: str = "text", lang: str = "lang", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``agreement`` to every document.

    ``labelled`` gives the languages to learn, from about ``per_language`` documents each;
    ``docs`` is labelled by its text alone. ``agreement`` is the share of letters whose own
    label is the document's. Texts that are null or hold no letter are ``und`` with score
    0, as is everything when nothing is labelled. Equal texts have equal results. ``keep``
    names the columns to return beside these (default: all); those named alike are replaced.
    """
    limit_text_batches(docs.sparkSession)
    added = ["lang_pred", "score", "agreement"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    fields = [f"`{name}` {kind}" for name, kind in docs.select(*[F.col(f"`{c}`") for c in kept]).dtypes]
    texts, langs = sample_windows(labelled, per_language, text, lang)
    network = train_network(texts, langs) if texts else None

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            letters = np.array(batch.column("letters").to_pylist(), dtype=bool)
            best, score, agreement = np.zeros(len(letters), dtype=np.int64), np.zeros(len(letters)), np.zeros(len(letters))
            data, offsets = flat_bytes(batch.column(inner[text]))
            for at, end in document_blocks(offsets) if network else ():
                chances, agreement[at:end] = network.pool(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
                best[at:end], score[at:end] = chances.argmax(axis=1), chances.max(axis=1)
            names = [network.languages[i] if network and has else UNDETERMINED for i, has in zip(best, letters, strict=True)]
            columns = [pa.array(names, pa.string()), pa.array(np.where(letters, np.minimum(score, 1), 0)), pa.array(np.where(letters, agreement, 0))]
            yield pa.RecordBatch.from_arrays([batch.column(inner[c]) for c in kept] + columns, names=[*kept, *added])

    # Inside, the columns have numbers for names, which can't clash, and the text is sent once.
    inner = {c: f"c{i}" for i, c in enumerate(dict.fromkeys([*kept, text]))}
    has_letter: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*[F.col(f"`{c}`").alias(i) for c, i in inner.items()], has_letter.alias("letters"))
    return rows.mapInArrow(identify, ", ".join([*fields, "lang_pred string", "score double", "agreement double"]))


def decide_languages(identified: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Keep the documents whose language is known, and set ``lang`` to it.

    ``identified`` comes from ``identify_languages``. An unlabelled document needs a trusted
    prediction, and one of few letters must also consist of letters for the most part: what
    else it holds, numbers or signs, is in no language. A labelled one goes only if the network predicts another language and finds
    no majority for any; where it is sure of another language, that replaces the label.
    """
    judged = F.col(text).rlike(rf"^(?:\P{{L}}*+\p{{L}}){{{LETTERS_TO_JUDGE}}}")
    wordy = F.length(F.regexp_replace(F.col(text), r"[^\p{L}]", "")) * 2 > F.length(F.regexp_replace(F.col(text), r"\s", ""))
    low, high = F.least("score", "agreement"), F.greatest("score", "agreement")
    other = judged & (F.col("lang_pred") != F.col(lang))
    known = F.when(F.col(lang).isNull(), (judged | wordy) & (low >= TRUSTED)).otherwise(~(other & (high < MAJORITY)))
    decided = F.when(F.col(lang).isNull() | (other & (low >= SURE)), F.col("lang_pred")).otherwise(F.col(lang))
    return identified.where((F.col("lang_pred") != UNDETERMINED) & known).withColumn(lang, decided)
