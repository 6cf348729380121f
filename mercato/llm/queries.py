"""One job for each operator over the corpus tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.language_id import identify_languages
from mercato.llm.link_trust import judge_pages
from mercato.llm.merkle import fold as fold_proof
from mercato.llm.merkle import leaf_digest, proof_digest, prove_rows
from mercato.llm.near_duplicates import group_near_duplicates
from mercato.llm.ngram_scores import score_documents
from mercato.llm.packing import pack_documents
from mercato.llm.repeated_spans import remove_repeated_spans
from mercato.llm.samples import fold
from mercato.llm.source_mix import mix_sources
from mercato.llm.text_quality import judge_quality
from mercato.llm.token_alignment import align_tokenizers
from mercato.llm.vector_search import nearest_neighbours
from mercato.llm.warc import normalize_archives, read_archives, with_revisits, write_archives
from mercato.session import new_output_dir
from mercato.sources.tables import read_table

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least 85% common shingles of three words."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that repeat, with a checksum of the rest."""
    left = remove_repeated_spans(read_table(spark, tables_dir, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to use each web page."""
    return judge_pages(read_table(spark, tables_dir, "pages"), ALLOWED, BLOCKED)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(folds=5) == 0
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well every document's words follow from the rest of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes of every document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset").cast("long")
    )


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the proof still holds after a third of the texts has been
    put into lower case."""
    docs = read_table(spark, tables_dir, "documents")
    upper_case = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(fold(folds=3) == 0, F.translate("text", upper_case, upper_case.lower())).otherwise(F.col("text"))
    leaf, delivered = (leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text) for text in (F.col("text"), changed))
    rows = prove_rows(docs.select("doc_id", "lang", leaf.alias("leaf"), delivered.alias("delivered")), "leaf", "lang", ["doc_id"])
    found = rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), fold_proof(F.col("delivered"), F.col("proof")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as it comes back from web archives with one gzip member for each record."""
    pages = with_revisits(read_table(spark, tables_dir, "pages"), "page_id", "html")
    whole, split = new_output_dir(spark, "archives"), new_output_dir(spark, "archives-by-record")
    name = "urn:page:"
    page_id, refers_to = (F.concat(F.lit(name), F.col(c).cast("string")) for c in ("page_id", "refers_to"))
    write_archives(pages, whole, page_id, F.col("url"), F.col("html"), refers_to)
    normalize_archives(spark, whole, split)
    found = read_archives(spark, split)
    page_id, refers_to = (F.substring(c, len(name) + 1, 20).cast("long") for c in ("record_id", "refers_to"))
    digest = F.coalesce(F.sha1("payload"), F.col("payload_digest"))
    return found.select(page_id.alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", refers_to.alias("refers_to"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    byte_level, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, tables_dir, "documents"), byte_level, pieces)[0]
