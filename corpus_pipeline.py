"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as Parquet and
read again as the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import line_dedup, mixing, packing, quality, queries, simhash
from marquee.session import read_table, stored


def reject_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(spark, docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; those of which nothing but blanks is left are dropped."""
    cleared = line_dedup.without_repeated_lines(spark, docs)
    return cleared.where(r"n_lines_removed = 0 or text rlike '[^ \\t-\\r]'").drop("n_lines_removed")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(spark, docs)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that domains reach their share of the tokens."""
    return mixing.mix_documents(spark, docs, queries.toxicity_domains(spark, tables_dir), queries.FILTERED_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 4096."""
    return packing.pack_documents(spark, docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("domain mixing", mix_domains),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
