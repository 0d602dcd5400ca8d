"""Delimited text sources with fixed schemas (no inference, no header)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_TSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)


def _text_options(reader, sep: str):
    # PERMISSIVE: a field that does not parse becomes null and the row is kept; blanks and case
    # inside strings are preserved; an empty field reads as null.
    return (
        reader.option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", "\u0000")
        .option("nullValue", "")
        .option("emptyValue", "")
    )


def read_ratings_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated rating lines (user, movie, rating, epoch) with a fixed schema.

    Empty, non-numeric, fractional or out-of-range fields become null; short lines give nulls
    for the missing fields. Every line gives a row, also one of only tabs, which a CSV reader skips.
    Files are split across tasks like any text input.
    """
    parts = F.split("value", "\t")

    def number(i: int, field: T.StructField):
        text = F.get(parts, F.lit(i))
        return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast(field.dataType)).alias(field.name)

    return spark.read.text(path).select(*[number(i, f) for i, f in enumerate(RATINGS_TSV_SCHEMA.fields)])


def read_users_psv(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated user lines; zip codes stay text (leading zeros and letters kept)."""
    return _text_options(spark.read, "|").schema(USERS_SCHEMA).csv(path)


def read_genre_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The genre dictionary file (genre|genre_id per line) with each line's 0-based position.

    The dictionary is one small file read by a single task, so the order in which its lines
    are read is the file order; ``line_no`` numbers them in that order.
    """
    schema = T.StructType([T.StructField("genre", T.StringType()), T.StructField("genre_id", T.IntegerType())])
    lines = _text_options(spark.read, "|").schema(schema).csv(path).coalesce(1)
    return lines.select(
        (F.monotonically_increasing_id()).cast("int").alias("line_no"), "genre", "genre_id"
    )


def read_items_wide(spark: SparkSession, path: str, genre_names: list[str], encoding: str = "ISO-8859-1") -> DataFrame:
    """Pipe-separated item lines: five fixed columns, then one text flag per dictionary line.

    Flags are named g00, g01, ... by dictionary line, so the catalog operators apply directly.
    """
    fields = [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("url", T.StringType()),
    ] + [T.StructField(f"g{i:02d}", T.StringType()) for i in range(len(genre_names))]
    return _text_options(spark.read, "|").option("encoding", encoding).schema(T.StructType(fields)).csv(path)
