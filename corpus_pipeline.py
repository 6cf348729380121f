"""From raw documents to training sequences, in stages that each read what the one before wrote.

``STAGES`` names the stages; each function takes the session, the documents
that the stages before it kept, and the folder of tables. All but the last
return documents with the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.language_id import UNKNOWN, identify_languages
from mercato.llm.near_duplicates import group_near_duplicates
from mercato.llm.packing import pack_documents
from mercato.llm.repeated_spans import remove_repeated_spans
from mercato.llm.source_mix import mixed_documents
from mercato.llm.storage import stored
from mercato.sources.tables import read_table


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in a known language; the given languages are what the model learns from."""
    known = identify_languages(docs, docs).where(F.col("lang_pred") != UNKNOWN)
    return docs.join(known.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, once if its row repeats."""
    kept = group_near_duplicates(docs).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of over 50 words that stand elsewhere too; a document with no word left goes."""
    left = remove_repeated_spans(docs, 51, words=True).select("doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias("kept"))
    rows = docs.drop("text").join(left, "doc_id").withColumnRenamed("kept", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of the mix, repeating small sources."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", with_known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
