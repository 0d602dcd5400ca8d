"""The corpus operators applied to the standard tables; each query is ``query(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    embeddings, lexical, line_dedup, mixing, packing, ppm, quality, repeats, resampling, simhash, token_counts, token_files, warc,
)
from marquee.session import read_table, scratch_path

#: Share of the mixed corpus's tokens by domain.
DOMAIN_TARGETS = {"clean": 0.97, "low_quality": 0.01, "toxic": 0.02}
#: The same once the quality rules have taken the poor documents out.
FILTERED_TARGETS = {"clean": 0.95, "toxic": 0.05}


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, domain) from the quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").otherwise("clean")
    return read_table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))


def toxicity_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, domain) by toxicity alone, for documents that have passed the quality rules."""
    domain = F.when(F.col("toxic") == 1, "toxic").otherwise("clean")
    return read_table(spark, tables_dir, "labels").where("toxic = 1 or quality = 1").select("doc_id", domain.alias("domain"))


def pack_token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return packing.pack_documents(spark, read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document, or an earlier place, already has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(spark, docs)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    return quality.document_quality(spark, read_table(spark, tables_dir, "documents"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the training mix."""
    return mixing.mix_rates(spark, read_table(spark, tables_dir, "documents"), labelled_domains(spark, tables_dir), DOMAIN_TARGETS)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embeddings.near_duplicate_vectors(spark, read_table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well a model of the other documents predicts each one; a seventh is held out from learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return ppm.score_documents(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))


def archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reading back the web archives of all pages finds, per page."""
    return warc.archive_round_trip(spark, read_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per line of every document, from encoding it whole."""
    return token_counts.tokens_by_section(spark, read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    return repeats.remove_repeats(spark, read_table(spark, tables_dir, "documents"))


def lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, a first look for leaked test passages."""
    return lexical.search_documents(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def importance_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's word use."""
    return resampling.resample(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_files_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the binary training files, read back from them."""
    return token_files.token_file_round_trip(spark, read_table(spark, tables_dir, "documents"), scratch_path(spark, "token-files"),
                                             tokenizer_file("word_bpe_49k.json"))
