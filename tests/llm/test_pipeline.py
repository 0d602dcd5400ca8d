"""The corpus pipeline from raw to packed documents, on rows made up here."""

from __future__ import annotations

import random

import corpus_pipeline
from marquee.session import scratch_path

rng = random.Random(2)


def prose(n: int) -> str:
    return " ".join(rng.choice("river night stone moon light water hill road tree bird".split()) + rng.choice(["", "s", "ly"]) + str(rng.randrange(90)) for _ in range(n))


def test_empty_tables_pass_through(spark):
    tables = scratch_path(spark, "tables")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
