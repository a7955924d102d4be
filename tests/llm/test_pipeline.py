"""The corpus pipeline on small made-up documents: its result gives back every sequence, and odd rows pass each stage."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from docstream.llm.language import identify_languages
from docstream.llm.queries import SEQUENCE_TOKENS, word_vocabulary
from docstream.llm.token_counts import TextEncoder, text_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i} follows number {i * i} here." for i in range(900))


def _documents(spark):
    texts = {1: LONG, 2: LONG + " once more", 3: "A short note about the garden and the weather of last week.", 4: None, 5: "", 6: "Ja."}
    rows = [(i, text, None if i == 6 else "en", "web" if i % 2 else None, None) for i, text in texts.items()]
    return spark.createDataFrame(rows + [(2, LONG + " once again", "en", "web", 7), rows[2], rows[2]], SCHEMA)


def test_sequences_are_rebuilt_from_the_result(spark, tmp_path):
    _documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == {1, 3, 6}
    assert len({(r["doc_id"], r["piece"], r["use"]) for r in rows}) == len(rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        own = sequences.setdefault(r["sequence_id"], [])
        assert len(own) == r["offset"] and len(r["ids"]) == r["length"]
        own += r["ids"]
    assert max(map(len, sequences.values())) <= SEQUENCE_TOKENS
    whole = {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        whole.setdefault((r["doc_id"], r["use"]), []).extend(r["ids"])
    tokenizer = Tokenizer.from_file(word_vocabulary())
    assert whole[1, 0] == [*tokenizer.encode(LONG, add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, tmp_path, name, stage):
    docs = _documents(spark)
    docs.write.parquet(f"{tmp_path}/docs")
    result = stage(spark, spark.read.parquet(f"{tmp_path}/docs"), None)
    assert result.count() > 0
    if name != "packing":
        assert result.columns == docs.columns
    docs.limit(0).write.parquet(f"{tmp_path}/none")
    assert stage(spark, spark.read.parquet(f"{tmp_path}/none"), None).count() == 0


def test_words_without_blanks_are_not_remembered():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    line = "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FA5, 1000)))
    room = encoder.room
    assert encoder.encode(line) == encoder._library(line)
    assert encoder.room == room and line not in encoder.ids


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    docs = spark.range(4000, numPartitions=1).selectExpr("repeat('some words ', 400) AS text", "'en' AS lang")
    identify_languages(docs, docs.limit(1))
    sent = [row["size"] for row in docs.mapInArrow(sizes, "size bigint").collect()]
    assert sum(sent) > 17_000_000 and max(sent) < 6_000_000


def test_language_identification_frees_the_words_of_earlier_steps(spark, monkeypatch):
    """The function that Spark would run in a worker runs here, after this process has counted tokens."""
    docs = spark.createDataFrame([(1, "ein Text", None)], "doc_id bigint, text string, lang string")
    functions = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: functions.append(function))
    identify_languages(docs, docs)
    text_encoder(word_vocabulary()).words("ein Text")
    assert list(functions[0](iter([]))) == [] and text_encoder.cache_info().currsize == 0
