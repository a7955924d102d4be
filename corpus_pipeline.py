"""Prepare the documents table for training: identify languages, drop near duplicates, replace
personal data, mix sources to target weights, and pack the result into sequences.

``run(spark, folder)`` applies ``STAGES`` in order. Each stage takes the session, the
documents kept so far and the folder of the input tables; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm.language import decide_languages, identify_languages
from docstream.llm.packing import pack_documents
from docstream.llm.queries import SEQUENCE_TOKENS, SURROGATE_KEY, mixed, word_vocabulary
from docstream.llm.similar_documents import with_similar_groups
from docstream.llm.surrogates import replace_entities
from docstream.session import new_work_dir
from docstream.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a recognisable language, null and empty ones included; name missing languages and correct wrong ones."""
    return decide_languages(identify_languages(docs, docs)).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, one with the smallest id; texts without any id count by themselves."""
    grouped = with_similar_groups(docs)
    kept = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    alone = F.when(F.col("component_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("alone", alone).dropDuplicates(["component_id", "alone"]).select(*COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts."""
    replaced = replace_entities(docs, SURROGATE_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose, and where needed repeat, documents so that languages and sources meet their weights."""
    return mixed(docs).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences: one row for each piece with its token ids and place.

    ``use`` tells the copies of a document apart that the mixture repeats.
    """
    return pack_documents(docs.select("doc_id", "text"), word_vocabulary(), SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("personal data", replace_personal_data),
    ("source mixture", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the whole documents table, each to the written result of the one before."""
    path, docs = new_work_dir(spark, "pipeline"), read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
