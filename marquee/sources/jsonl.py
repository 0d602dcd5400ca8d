"""JSON sources and sinks: rating exports (JSON Lines) and event feed files (JSON arrays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.events import EVENT_FIELDS, movie_from_text

# Event feed fields as read: every value as text, so a repeated key keeps its last value; the
# movie text is then shaped like the topic decoder shapes it.
_FEED_TEXT_SCHEMA = "userId string, movie string, rating string, timestamp string"

RATINGS_JSON_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.LongType()),
        T.StructField("timestamp", T.LongType()),
    ]
)


def write_ratings_jsonl(ratings: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines export: one object per row, nulls written as null, epoch unchanged.

    Every task writes its own part file, so the export never passes through one process.
    """
    ratings.select("user_id", "movie_id", "rating", "timestamp").write.mode("overwrite").option(
        "ignoreNullFields", "false"
    ).json(path)


def read_ratings_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A JSON Lines rating export; the schema is inferred (integers as BIGINT) unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_event_feed(events: DataFrame, path: str) -> None:
    """Write events as JSON Lines, nulls kept, one part file per task."""
    events.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_event_feed(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Event feed files into rows of the nested event schema.

    With ``multiline`` each file is one JSON array of events (read whole, so files are the unit
    of parallelism); otherwise JSON Lines. Decoding follows the topic decoder: numbers become
    text, a field of the wrong shape becomes null and a repeated key takes its last value.
    """
    if multiline:
        # Spark's reader of multi-line JSON goes back to the file for every nested value read as text.
        events = F.from_json("value", f"array<struct<{_FEED_TEXT_SCHEMA}>>")
        unreadable = F.array(F.struct(*[F.lit(None).cast("string").alias(c) for c in EVENT_FIELDS]))
        raw = spark.read.text(path, wholetext=True).select(F.inline(F.coalesce(events, unreadable)))
    else:
        raw = spark.read.schema(_FEED_TEXT_SCHEMA).json(path)
    return raw.select("userId", movie_from_text(F.col("movie")).alias("movie"), "rating", "timestamp")
