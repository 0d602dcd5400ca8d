"""Copies of stored collections in another format, compared row by row with their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources import store


def row_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row (rows, missing, extra) comparing two tables of the same columns as multisets.

    Nulls equal nulls, and repeats count: a row stored twice and copied once is missing once. Equal rows are
    counted in each task before the shuffle, so many copies of one row are no hot group.
    """
    sides = source.withColumn("_source", F.lit(1)).union(copy.select(*source.columns).withColumn("_source", F.lit(0)))
    counts = sides.groupBy(*source.columns).agg(F.sum("_source").alias("stored"), F.sum(1 - F.col("_source")).alias("copied"))
    more = F.col("stored") - F.col("copied")
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in (
        ("rows", F.col("stored")), ("missing", F.greatest(more, F.lit(0))), ("extra", F.greatest(-more, F.lit(0))))])


def migrate(collections: dict[str, DataFrame], root: str, fmt: str, **options: str) -> DataFrame:
    """Write each collection whole to its own target under ``root``, read it back and compare: one row per collection.

    ``fmt`` and ``options`` are Spark's and go to writer and reader unchanged. An earlier copy is replaced. The copy
    is read with the source's column types, so a value that the format cannot hold shows up as missing and extra.
    """
    found = None
    for name, source in collections.items():
        path = store.overwrite(source, root, name, fmt, **options)
        copy = source.sparkSession.read.schema(source.schema).format(fmt).options(**options).load(path)
        compared = row_differences(source, copy).select(F.lit(name).alias("collection"), "rows", "missing", "extra")
        found = compared if found is None else found.unionByName(compared)
    return found
