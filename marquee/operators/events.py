"""Rating events: decoding raw topic records, typing them, building and encoding new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.events import (
    CORRUPT_FIELD,
    EVENT_FIELDS,
    encode_event,
    event_fields,
    last_movie_text,
    parse_event,
    typed_id,
    typed_rating,
    valid_event,
)
from marquee.operators.catalog import distinct_catalog

RECORD_KEY = ["partition", "offset"]
KNOWN_KEYS = ["userId", "movie", "rating", "timestamp"]


def value_text(value: Column) -> Column:
    """Record value bytes as UTF-8 text (null stays null)."""
    return value.cast("string")


def _decoded(messages: DataFrame, *extra: str) -> DataFrame:
    """(partition, offset, extra columns, ``_text``, event fields, ``_corrupt_record``, ``_no_event``).

    ``inline`` holds the parser alone, so that no later projection or filter can copy it: every payload
    is parsed once, and only flagged ones are looked at again.
    """
    keep = [*RECORD_KEY, *extra]
    text = value_text(F.col("value"))
    parsed = messages.select(*keep, text.alias("_text"), F.inline(F.array(F.struct(parse_event(text).alias("_parsed")))))
    again = parsed.select(*keep, "_text", "_parsed", last_movie_text(F.col("_text"), F.col("_parsed")).alias("_movie"))
    return again.select(*keep, "_text", *event_fields(F.col("_text"), F.col("_parsed"), F.col("_movie")),
                        F.col("_parsed").isNull().alias("_no_event"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per record: partition, offset and the event fields, all still text.

    Works unchanged on a batch table of records and on a streaming DataFrame from the topic.
    """
    return _decoded(messages).select(*RECORD_KEY, *EVENT_FIELDS)


def decode_messages_with_corrupt(messages: DataFrame) -> DataFrame:
    """``decode_messages`` plus ``corrupt``: the text of a non-empty value that is not a JSON
    object or has a field of the wrong shape; null otherwise."""
    extra = [c for c in messages.columns if c.startswith("_")]
    unread = F.when(F.col("_no_event") & (F.length("_text") > 0), F.col("_text"))
    return _decoded(messages, *extra).select(
        *RECORD_KEY, *EVENT_FIELDS, F.coalesce(F.col(CORRUPT_FIELD), unread).alias("corrupt"), *extra
    )


def type_events(events: DataFrame) -> DataFrame:
    """Decoded events to typed rows (user_id, movie_id, rating, ts) with a ``valid`` flag."""
    typed = events.select(
        *[c for c in RECORD_KEY if c in events.columns],
        typed_id(F.col("userId")).alias("user_id"),
        typed_id(F.col("movie.movieId")).alias("movie_id"),
        typed_rating(F.col("rating")).alias("rating"),
        typed_id(F.col("timestamp")).alias("ts"),
    )
    return typed.withColumn("valid", valid_event(F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("ts")))


def valid_typed_events(messages: DataFrame) -> DataFrame:
    """Valid typed events of raw records, one per record (redeliveries included)."""
    return type_events(decode_messages(messages)).where("valid").drop("valid")


def events_by_user(events: DataFrame, user_id: int) -> DataFrame:
    """Events whose userId text equals the decimal text of the id ('00123' is not 123)."""
    return events.where(F.col("userId") == F.lit(str(int(user_id))))


def events_by_item(events: DataFrame, movie_id: int) -> DataFrame:
    """Events whose nested movie id text equals the decimal text of the id."""
    return events.where(F.col("movie.movieId") == F.lit(str(int(movie_id))))


def build_events(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Nested rating events from the rating log joined to the catalog (exact repeats removed).

    Ratings without a catalog match are dropped. The catalog is the small side of the join;
    adaptive execution broadcasts it or splits the hot movie's partition.
    """
    movies = distinct_catalog(catalog).select("movie_id", "title", "genre")
    joined = ratings.join(movies, "movie_id")
    return joined.select(
        F.col("user_id").cast("string").alias("userId"),
        F.struct(
            F.col("movie_id").cast("string").alias("movieId"),
            F.col("title").alias("title"),
            F.col("genre").alias("genres"),
        ).alias("movie"),
        F.col("rating").cast("string").alias("rating"),
        F.col("timestamp").cast("string").alias("timestamp"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Each event as one JSON object text (null fields kept as JSON null)."""
    return events.select(
        "userId", F.col("movie.movieId").alias("movieId"), encode_event(F.struct(*EVENT_FIELDS)).alias("json")
    )


def quarantine_reason(value: Column) -> Column:
    """First reason a record is rejected, or null for a clean record.

    Expects columns of ``decode_messages_with_corrupt`` joined with ``type_events``.
    """
    text = value_text(value)
    keys = F.json_object_keys(text)
    has_known = F.coalesce(F.arrays_overlap(keys, F.array(*[F.lit(k) for k in KNOWN_KEYS])), F.lit(False))
    return (
        F.when(text.isNull() | (F.length(text) == 0), F.lit("empty"))
        .when(F.col("corrupt").isNotNull() | ~has_known, F.lit("malformed"))
        .when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("movie_id").isNull(), F.lit("bad_movie"))
        .when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), F.lit("bad_rating"))
        .when(~F.col("valid"), F.lit("bad_timestamp"))
    )


def screen_messages(messages: DataFrame) -> DataFrame:
    """Every record with its typed fields, raw text and rejection ``reason`` (null = clean).

    One projection over the records: decode, type and classify without any join or shuffle.
    """
    decoded = decode_messages_with_corrupt(messages.select(*RECORD_KEY, "value").withColumn("_raw", F.col("value")))
    typed = decoded.select(
        *RECORD_KEY,
        "corrupt",
        typed_id(F.col("userId")).alias("user_id"),
        typed_id(F.col("movie.movieId")).alias("movie_id"),
        typed_rating(F.col("rating")).alias("rating"),
        typed_id(F.col("timestamp")).alias("ts"),
        "_raw",
    ).withColumn("valid", valid_event(F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("ts")))
    return typed.select(
        *RECORD_KEY, "user_id", "movie_id", "rating", "ts",
        quarantine_reason(F.col("_raw")).alias("reason"),
        value_text(F.col("_raw")).alias("value"),
    )
