"""Corpus operators on small made-up texts, against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docstream.llm.fingerprints import changed_branches, fingerprint, likeness, with_fingerprints
from docstream.llm.language import decide_languages, identify_languages
from docstream.llm.mixture import leaf_budgets, mix_sources
from docstream.llm.packing import pack_documents, plan_bins
from docstream.llm.queries import mixed
from docstream.llm.repeated_passages import without_repeated_passages
from docstream.llm.similar_documents import with_similar_groups
from docstream.llm.surrogates import replace_entities, with_surrogates
from docstream.llm.token_counts import TextEncoder, with_token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, periodic, short, empty and null texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    passage, texts = draw(50), []
    for size in (3, 5, 30, 60, 200, 900):
        base = draw(size)
        texts += [" ".join(base)] * 2
        for changes in (1, size // 40, size // 15):
            near = list(base)
            for _ in range(changes):
                near[rng.randrange(size)] = rng.choice(words)
            texts.append("\n".join(near))
    texts += [" ".join(draw(40) + passage + draw(rng.randrange(60))) for _ in range(12)]
    texts += ["buy now " * 40, "x " * 36, "Ä ö ü", "", " \t\n", None, None, "one"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", "s")], SCHEMA)


def test_repeated_passages_match_brute_force(docs):
    rows = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in docs.collect()]
    seen = Counter(tuple(words[i : i + 35]) for _, words in rows for i in range(len(words) - 34))
    expected = Counter()
    for doc_id, words in rows:
        stays = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                stays[i : i + 35] = [False] * 35
        kept = " ".join(word for word, stay in zip(words, stays, strict=True) if stay)
        expected[doc_id, len(words), stays.count(False), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    found = without_repeated_passages(docs, keep=["doc_id"])
    assert Counter(map(tuple, found.collect())) == expected


def test_similar_groups_match_brute_force(docs):
    rows = []
    for r in docs.collect():
        words = WORD.findall((r["text"] or "").lower())
        whole = [tuple(words)] if words else []
        rows.append((r["doc_id"], set(whole if len(words) < 5 else zip(*[words[i:] for i in range(5)], strict=False))))
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((doc_id, len(own), least[g] if own else doc_id) for (doc_id, own), g in zip(rows, group, strict=True))
    assert Counter(map(tuple, with_similar_groups(docs, keep=["doc_id"]).collect())) == expected


def test_spliced_chunks_give_the_ids_of_the_whole_text(vocabulary):
    encoder, library, rng = TextEncoder(vocabulary), Tokenizer.from_file(vocabulary), random.Random(1)
    parts = ["ab", "Été", "'s", "x́", "<|endoftext|>", "  ", "\n", "\t", "12", "!?", "\x1c", "don't", "日本語", "🙂"]
    for _ in range(60):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(150)))
        whole = library.encode(text, add_special_tokens=False).ids
        for chunk, overlap in ((1 << 16, 256), (40, 8), (90, 2)):
            assert np.frombuffer(encoder.encode(text, chunk, overlap), "<u4").tolist() == whole


def test_packed_pieces_round_trip(spark, docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    counts = {(r["doc_id"], r["text"]): r["n_tokens"] for r in with_token_counts(docs, vocabulary).collect()}
    pieces = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary, capacity=100).collect()
    bins: dict[int, list] = {}
    for piece in pieces:
        bins.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for places in bins.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 100
    for (doc_id, text), count in counts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert count == len(ids) - 1
        if doc_id is not None:
            own = sorted((p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces if p["doc_id"] == doc_id)
            parts = [np.array(ids[at : at + 100], "<u4") for at in range(0, len(ids), 100)]
            assert own == [(i, 100 * i, len(part), zlib.crc32(part.tobytes())) for i, part in enumerate(parts)]
    assert len(bins) <= 1.1 * sum(p["length"] for p in pieces) / 100 + 1


def test_a_bins_shortest_piece_gives_way_to_a_tighter_pair():
    assert plan_bins({60: 1, 30: 1, 20: 1, 19: 1}, 100) == [([60, 19, 20], 1), ([30], 1)]


def test_languages_of_held_out_texts(spark):
    # Invented words with typical endings of two made-up languages.
    rng = random.Random(4)
    draw = lambda ends: " ".join(rng.choice("bdfgklmnprst") + rng.choice(ends) for _ in range(40))
    rows = [(i, draw(["ung", "heit", "schen"] if i % 2 else ["ación", "illo", "amos"]), "ab"[i % 2]) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 !?", None), (902, "", "b")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(docs, docs.where("doc_id < 160"), per_language=60).collect()}
    assert all(found[i]["lang_pred"] == "ab"[i % 2] and 0.5 < found[i]["score"] <= 1 for i in range(160, 240))
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i in (900, 901, 902))


def test_languages_are_decided_by_the_networks_measures(spark):
    # Made-up predictions: label, prediction, score, agreement, and the language expected (None: dropped).
    words = "some words of a longer text"
    cases = [
        (words, "a", "a", 0.4, 0.4, "a"), (words, "a", "b", 0.4, 0.4, None), (words, "a", "b", 0.7, 0.7, "a"), (words, "a", "b", 0.95, 0.97, "b"),
        (words, None, "b", 0.7, 0.7, "b"), (words, None, "b", 0.7, 0.5, None), ("12 x !?", None, "b", 0.99, 1.0, None), ("12 x !?", "a", "b", 0.99, 1.0, "a"),
        ("12 !?", "a", "und", 0.0, 0.0, None),
    ]
    docs = spark.createDataFrame([(i, *case[:5]) for i, case in enumerate(cases)], "doc_id int, text string, lang string, lang_pred string, score double, agreement double")
    found = {r["doc_id"]: r["lang"] for r in decide_languages(docs).collect()}
    assert found == {i: case[5] for i, case in enumerate(cases) if case[5]}


def test_surrogates_keep_form_coreference_and_other_text(spark):
    # Made-up personal data.
    texts = ["Mail jo@ex.org or +1 (555) 555-0100, card 4111 1111 1111 1111.", "jo@ex.org wrote to Frau Meier and Mr. Ian Poe", "Nothing here.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in replace_entities(docs, "key", count="n").collect()}
    first, second = found[0]["text"], found[1]["text"]
    address = re.search(r"\S+@\S+", first)[0]
    assert address != "jo@ex.org" and second.startswith(f"{address} wrote to Frau ")
    assert re.fullmatch(r"Mail \S+ or \+1 \(\d{3}\) \d{3}-\d{4}, card \d{4} \d{4} \d{4} \d{4}\.", first) and "0100" not in first
    digits = [int(d) for d in re.sub(r"\D", "", first[first.index("card") :])]
    assert sum(sum(divmod(d * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert "Meier" not in second and re.search(r"Mr\. \w+ \w+$", second) and "Poe" not in second
    assert [found[i]["text"] for i in (2, 3, 4)] == texts[2:] and [found[i]["n"] for i in range(5)] == [3, 3, 0, 0, 0]


def test_an_entity_keeps_its_surrogate_in_every_format(spark):
    # Made-up personal data.
    texts = [
        "Mr. Ian Poe met Mr. Poe. Then Ian Poe left; Poetry stayed.", "Frau Poe", "Ian Poe",
        "+1 555 555 0100, +1-555-555-0100, (555) 555-0100", "Jo@Ex.org jo@ex.org JO@EX.ORG", "token=abcd1234 password: abcd1234",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in replace_entities(docs, "key").orderBy("doc_id").collect()]
    first, family = re.match(r"Mr\. (\w+) (\w+) met", found[0]).groups()
    assert found[0] == f"Mr. {first} {family} met Mr. {family}. Then {first} {family} left; Poetry stayed." and not {first, family} & {"Ian", "Poe"}
    assert found[1:3] == [f"Frau {family}", "Ian Poe"]
    a, b, c = found[3].split(", ")
    assert a != texts[3][:15] and re.fullmatch(r"\+1 \d{3} \d{3} \d{4}", a) and b == a.replace(" ", "-") and c == f"({a[3:6]}) {a[7:10]}-{a[11:]}"
    a, b, c = found[4].split(" ")
    assert a == b == c.lower() and c.isupper()
    assert re.fullmatch(r"token=(\w{8}) password: \1", found[5]) and "abcd1234" not in found[5]


def test_only_numbers_with_a_right_check_digit_are_cards(spark):
    # Made-up numbers.
    texts = ["Order 4111 1111 1111 1112.", "4111-1111-1111-1111", "Code 3333 4111 1111 1111 1111 5500000000000004 2027"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = replace_entities(docs, "key", count="n").orderBy("doc_id").collect()
    assert (found[0]["text"], found[0]["n"]) == (texts[0], 0)
    card = found[1]["text"]
    assert card != texts[1] and re.fullmatch(rf"Code 3333 {card.replace('-', ' ')} \d{{16}} 2027", found[2]["text"])
    assert "5500000000000004" not in found[2]["text"]


def test_surrogates_never_run_out(spark):
    # Made-up secrets without letters or digits, and more short numbers than there are of their length.
    texts = ["Password: ________", 'token="--------"', *[f"+1{i:04}" for i in range(10_000)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in replace_entities(docs, "key").orderBy("doc_id").collect()]
    assert re.fullmatch(r"Password: \w{8}", found[0]) and re.fullmatch(r'token="\w{8}"', found[1])
    assert len(set(found)) == len(texts) and not set(found) & set(texts)


def test_detected_entities_of_a_labelled_set(spark):
    # Made-up texts; what stands in square brackets is personal, the rest is not.
    marked = [
        "[Dr. Ada Moor] wrote to [κ. Νίκος Παππάς].", "Hello, [my name is Ian Poe]. Ask for [Ian].", "[Меня зовут Пётр Лужин] и всё.",
        "password: required, Token: well-known value", "[password: hunter22x] and [secret=sunshine]", "Call [+49 30 1234567] or [(555) 555-0100]",
        "Version 1.2.3, order 4111 1111 1111 1112, 2024-01-02", "Host [192.168.3.4], id [123-45-6789]", "Dear Customer, Main Street is closed.",
    ]
    texts = [re.sub(r"[\[\]]", "", text) for text in marked]
    docs = spark.createDataFrame([(i, text, "a", "b") for i, text in enumerate(texts)], "_row int, text string, _new string, _names string")
    found = replace_entities(docs, "key", count="n").orderBy("_row").collect()
    for text, row in zip(marked, found, strict=True):
        parts = re.split(r"\[.*?\]", text)
        assert re.fullmatch(".+".join(map(re.escape, parts)), row["text"]), row["text"]
        assert row["n"] == len(parts) - 1 and (row["_new"], row["_names"]) == ("a", "b")
        assert not any(entity in row["text"] for entity in re.findall(r"\[(.*?)\]", text))
    assert re.fullmatch(r"Dr\. [A-Za-z]+ [A-Za-z]+ wrote to κ\. [Ͱ-Ͽ]+ [Ͱ-Ͽ]+\.", found[0]["text"])
    name = re.fullmatch(r"Hello, my name is (\w+) \w+\. Ask for (\w+)\.", found[1]["text"])
    assert name[1] == name[2]


def test_surrogate_names_grow_with_the_draws(spark):
    people = spark.createDataFrame([("family", "poe")], "kind string, id string")
    first, later = (with_surrogates(people, "key", attempt).first()["surrogate"] for attempt in (0, 2))
    assert len(later) == len(first) + 6


def test_fingerprints_locate_edits(docs):
    rest = " and some more words" * 7
    old = f"First line{rest}. Second one.\nThird line{rest}.\n\nA new section{rest}. Its end."
    new = old.replace("Third", "Other")
    assert likeness(fingerprint(old), fingerprint(old)) == 1 and likeness(fingerprint(old), fingerprint("zz")) == 0
    assert changed_branches(fingerprint(old), fingerprint(new)) == [(0, 1)]
    assert likeness(fingerprint(old), fingerprint(new)) == pytest.approx(0.8)
    prints = with_fingerprints(docs, {"text": "print"}).select(F.coalesce("text", F.lit("")).alias("text"), "print").distinct()
    assert prints.count() == prints.select("text").distinct().count() == prints.select("print").distinct().count()


def test_a_shared_sentence_makes_short_texts_no_less_alike():
    old, new = "One short line of text", "One short line of talk"
    assert likeness(fingerprint(f"{old}. Yes."), fingerprint(f"{new}. Yes.")) >= likeness(fingerprint(old), fingerprint(new))


def test_fingerprints_of_short_and_unpunctuated_texts():
    assert likeness(fingerprint("One short line of text"), fingerprint("One short line of talk")) > 0.7
    assert likeness(fingerprint("abcd"), fingerprint("abcx")) == 0.5
    # Made-up text of random Chinese characters.
    rng = random.Random(5)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))
    assert likeness(fingerprint(text), fingerprint("字" + text)) > 0.9
    assert likeness(fingerprint("A, " * 900), fingerprint("A, " * 700 + text[:600])) > 0.5


def test_shortages_go_to_siblings_before_the_level_above():
    supply = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    weights = {("a",): 0.5, ("b",): 0.5, ("a", "x"): 0.5, ("a", "y"): 0.5}
    assert leaf_budgets(supply, weights, 400, 1) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    assert leaf_budgets(supply, weights, 1800, 1) == pytest.approx({("a", "x"): 10, ("a", "y"): 890, ("b", "z"): 900})


def test_a_mixture_repeats_and_cuts_leaves_to_their_budgets(spark):
    rows = [(i, "a" if i < 900 else "b", 10) for i in range(1000)] + [(1000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mix_sources(docs, ["source"], {("a",): 0.75, ("b",): 0.25}, "n", budget=1000 * 10)
    uses = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    assert uses["a"] == pytest.approx(7500, abs=20) and uses["b"] == pytest.approx(2500, abs=20)
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()


def test_the_mixture_counts_tokens(spark, vocabulary):
    # Made-up texts; the last one has no blanks.
    texts = ["some words", "Donaudampfschifffahrt, ahoy!", None, "ab1" * 3000]
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    sizes = {r["doc_id"]: r["n_tokens"] for r in with_token_counts(docs, vocabulary).collect()}
    found = mixed(docs).collect()
    assert found and all(r["n_tokens"] == sizes[r["doc_id"]] for r in found)
    assert {r["domain"] for r in found if r["doc_id"] == 3} == {"long"}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, vocabulary, texts):
    docs = spark.createDataFrame([(i, text, "s") for i, text in enumerate(texts)], SCHEMA)
    for result in (
        without_repeated_passages(docs), with_similar_groups(docs), with_token_counts(docs, vocabulary), replace_entities(docs, "k"),
        with_fingerprints(docs, {"text": "print"}), pack_documents(docs, vocabulary), identify_languages(docs, docs, lang="source"),
        mix_sources(docs.withColumn("n", F.length("text")), ["source"], {}, "n"),
    ):
        assert result.count() == len(texts)
