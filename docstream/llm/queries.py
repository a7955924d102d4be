"""The corpus operators applied to whole tables, each a function of a session and a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm.language import identify_languages
from docstream.llm.mixture import mix_sources
from docstream.llm.neighbours import nearest_vectors
from docstream.llm.packing import pack_documents
from docstream.llm.repeated_passages import without_repeated_passages
from docstream.llm.similar_documents import with_similar_groups
from docstream.llm.surrogates import replace_entities
from docstream.llm.token_counts import with_token_counts
from docstream.llm.url_filters import Rule, judge_urls
from docstream.llm.whitening import whiten
from docstream.session import new_work_dir
from docstream.sources.tables import read_table

SEQUENCE_TOKENS = 2048
# Whoever publishes a corpus passes a secret key to replace_entities; the queries' results are for inspection.
SURROGATE_KEY = "inspection"
LONG_FORM_TOKENS = 920  # about 400 words
# Shares of the languages within each domain; domains and sources without a weight count by their supply.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
MIXTURE_WEIGHTS = {(domain, lang): weight for domain in ("long", "short") for lang, weight in LANGUAGE_WEIGHTS.items()}
URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def word_vocabulary() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learnt from the four fifths that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify_languages(docs, docs.where(~F.col("held_out")), keep=["doc_id", "held_out"])


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url by the block and allow rules."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and mark those too long for one training sequence."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = with_token_counts(docs, word_vocabulary(), keep_text=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, word_vocabulary(), SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first four whitened components."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("bigint"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and group of near duplicates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_similar_groups(docs, keep=["doc_id"])


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_entities(read_table(spark, folder, "documents"), SURROGATE_KEY, count="n_replaced")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that remain when passages occurring elsewhere are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_passages(docs, keep=["doc_id"], with_text=False)


def mixed(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """A mixture of documents by length, language and source; sizes are counted in tokens."""
    # Mixing reads its documents twice, so they are counted once and written. The hash tells texts apart without them.
    path = new_work_dir(docs.sparkSession, "token-counts")
    with_token_counts(docs.withColumn("text_hash", F.xxhash64("text")), word_vocabulary(), keep_text=keep_text).write.parquet(path)
    form = F.when(F.col("n_tokens") >= LONG_FORM_TOKENS, "long").otherwise("short")
    docs = docs.sparkSession.read.parquet(path).withColumn("domain", form)
    return mix_sources(docs, ["domain", "lang", "source"], MIXTURE_WEIGHTS, "n_tokens").drop("text_hash")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mixture, one row for each use."""
    return mixed(read_table(spark, folder, "documents"), keep_text=False)
