"""Periodic runs, whitened vectors and conversation trees against brute force, numpy and exact round trips.

All texts, vectors and chat turns here are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import Row

from docstream.llm import chat_trees, whitening
from docstream.llm.periodic_runs import WaveletTree, find_runs, with_periodic_runs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MARKERS = "</s>[INST] ok [/INST]"


def _smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q])


def _all_runs(words):
    """Every maximal stretch with equal words one period apart, by trying all periods and places."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period) and _smallest_period(words[at : at + length]) == period:
                found.add((at, length, period))
            at = end + 1
    return sorted(found)


def _repetitive(draw):
    words = [draw.randint(0, 2) for _ in range(draw.randint(0, 70))]
    for _ in range(draw.randint(0, 3)):
        period, start = draw.randint(1, 9), draw.randint(0, 60)
        for i in range(start + period, min(len(words), start + draw.randint(1, 50))):
            words[i] = words[i - period]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(400):
        texts = [_repetitive(draw) for _ in range(draw.randint(1, 4))]
        words = np.array([100 * i + w for i, text in enumerate(texts) for w in text], dtype=np.int64)
        assert find_runs(words, np.cumsum([0, *map(len, texts)])) == [_all_runs(text) for text in texts]


def test_wavelet_tree_finds_the_next_number():
    draw = np.random.default_rng(3)
    values = draw.permutation(130)
    low, high, least = draw.integers(0, 65, 200), draw.integers(65, 131, 200), draw.integers(0, 131, 200)
    expected = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert WaveletTree(values).successor(low, high, least, -1).tolist() == expected


def test_runs_of_odd_rows(spark):
    rows = [(1, None, "a"), (1, "", "b"), (2, "x y " * 5, None), (2, "x y " * 5, None), (None, " one\ttwo\u00a0three ", "c"), (3, "w " * 300_000, "d")]
    docs = spark.createDataFrame(rows, "id int, text string, runs string")
    found = {(r["id"], len(r["runs"]), r["collapsed_text"]) for r in with_periodic_runs(docs).collect()}
    assert found == {(1, 0, ""), (2, 1, "x y"), (None, 0, "one two\u00a0three"), (3, 1, "w")}
    assert with_periodic_runs(docs.limit(0)).columns == ["id", "text", "runs", "collapsed_text"]
    assert with_periodic_runs(docs).where("id = 2").count() == 2
    with pytest.raises(ValueError, match="periods"):
        find_runs(np.zeros(9, dtype=np.int64), np.array([0, 9]), repeats=3)


def test_characteristic_polynomial_is_exact(spark):
    # (x - 1) (x - 2)^2 (x - 5) turned by a whole-number matrix of determinant 1.
    turn = np.array([[1, 2, 0, 1], [0, 1, 3, 0], [0, 0, 1, 4], [0, 0, 0, 1]], dtype=object)
    back = np.rint(np.linalg.inv(turn.astype(float))).astype(int).astype(object)
    matrix = turn @ np.diag([1, 2, 2, 5]).astype(object) @ back
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -10, 33, -44, 20]
    roots = [numerator / 2**bits for numerator, bits in whitening.largest_roots(polynomial, 4)]
    assert roots == pytest.approx([5, 2, 2, 1], rel=1e-15)


def _whitened(spark, vectors, **options):
    table = spark.createDataFrame([Row(id=i, v=v) for i, v in enumerate(vectors)], "id long, v array<double>")
    return whitening.whiten(table, "v", **options).toPandas().sort_values(["id", "component"])


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(60, 6)) * [3, 2, 1, 0.5, 0.2, 0]
    found = _whitened(spark, [*vectors.tolist(), vectors[0].tolist(), None, [1.0] * 5 + [None], [float("nan")] * 6, [1.0], []])
    assert set(found.id) == set(range(61)) and set(found.component) == {1, 2, 3, 4} and set(found.n) == {60}
    whole = np.floor(256 * vectors)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for component in range(4):
        own = found[(found.component == component + 1) & (found.id < 60)].whitened.to_numpy()
        assert min(abs(own - expected[:, component]).max(), abs(own + expected[:, component]).max()) < 1e-10
    assert found.identity_error.max() < 1e-12
    assert found.explained.to_numpy()[:4] == pytest.approx(values[::-1][:4] / values.sum())
    exact = ((60 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found[found.component == 1].deviation][:60] == exact.astype(int).tolist()


def test_whitening_of_ties_and_few_vectors(spark):
    corners = [[float(i == j) for j in range(4)] for i in range(4)]  # three equal eigenvalues and one of 0
    found = _whitened(spark, corners)
    assert len(found) == 12 and found.identity_error.max() < 1e-12
    assert _whitened(spark, [[1.0, 2.0]] * 3).empty
    assert _whitened(spark, [None]).empty


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tokens string")


def test_conversations_survive_the_round_trip(spark):
    shared = [(0, "system", "Be brief."), (1, "user", "Hello \n there")]
    chats = {i: [*shared, (2, "assistant", f"Answer {i % 5} " * (i + 1 if i % 7 else 1)), (3, "user", MARKERS), (4, "assistant", "\\</s>[\\/INST] é 你好 ")] for i in range(40)}
    chats[50] = [(0, "assistant", MARKERS)]
    chats[51] = [(None, None, None), (0, "to\\ol\n[INST]", " x "), (0, "to\\ol\n[INST]", " x ")]
    chats[None] = [(0, "user", "<|endoftext|>" * 2000)]
    chats[60] = chats[61] = shared[:1]
    rows = [(i, turn, role, text, "not a token") for i, own in chats.items() for turn, role, text in own]
    trees = chat_trees.format_conversations(_turns(spark, rows), VOCABULARY, capacity=300)
    read = {r["content_id"]: r for r in chat_trees.read_conversations(trees.sequences, VOCABULARY).collect()}
    members = {r["conv_id"]: read[r["content_id"]] for r in trees.members.collect()}
    assert set(members) == set(chats)
    for i, own in chats.items():
        turns = [(role or "", text or "") for _, role, text in own]
        assert [tuple(t) for t in members[i]["turns"]] == turns
        assert members[i]["trained_text"] == "".join(text for role, text in turns if role == "assistant")
        assert members[i]["formatted_chars"] == sum(len("".join(chat_trees.format_turn(*turn))) for turn in turns)


def test_tokens_are_emitted_once_and_see_only_their_ancestors(spark):
    rows = [(i, turn, role, text, None) for i in range(6) for turn, (role, text) in enumerate([("user", "Same question"), ("assistant", f"Reply {i // 2}"), ("user", f"More {i}")])]
    (sequence,) = chat_trees.format_conversations(_turns(spark, rows), VOCABULARY).sequences.collect()
    assert len(sequence["nodes"]) == 1 + 3 + 6
    assert sum(node["length"] for node in sequence["nodes"]) == len(sequence["tokens"])
    for node in sequence["nodes"]:
        above, parent = set(), node["parent"]
        while parent >= 0:
            other = sequence["nodes"][parent]
            above |= set(range(other["start"], other["start"] + other["length"]))
            parent = other["parent"]
        assert {i for span in node["attends"] for i in range(span["start"], span["end"])} == above
        assert node["position"] == len(above)


def test_no_conversations(spark):
    trees = chat_trees.format_conversations(_turns(spark, []), VOCABULARY)
    assert trees.sequences.count() == trees.members.count() == 0
