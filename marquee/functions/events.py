"""Codec for rating events: JSON text on the topic, a nested struct in tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIE_TYPE = T.StructType(
    [
        T.StructField("movieId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

# Every leaf of an event is text, as producers send it.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("movie", MOVIE_TYPE),
        T.StructField("rating", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

CORRUPT_FIELD = "_corrupt_record"
_EVENT_SCHEMA_WITH_CORRUPT = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType())]
)

# Epoch seconds before 2100-01-01 are accepted as event times.
MAX_EVENT_EPOCH = 4102444800


def _is_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull()


def _is_array(text: Column) -> Column:
    return F.json_array_length(text).isNotNull()


def movie_from_text(movie_text: Column) -> Column:
    """The ``movie`` struct from the JSON text of a movie value, each key taking its last value.

    Null unless the text is a JSON object; ``genres`` is null unless its value is a list.
    """
    movie = F.from_json(movie_text, "movieId string, title string, genres string")
    genres_text = movie.getField("genres")
    return F.when(
        _is_object(movie_text),
        F.struct(
            movie.getField("movieId").alias("movieId"),
            movie.getField("title").alias("title"),
            F.when(_is_array(genres_text), F.from_json(genres_text, "array<string>")).alias("genres"),
        ),
    )


def parse_event(text: Column) -> Column:
    """JSON text to the event struct, with a ``_corrupt_record`` field for text that did not fit; permissive.

    JSON numbers in text fields become their text ('7'); unknown keys are ignored; a field of the
    wrong shape becomes null while the other fields are kept; null, empty or unparseable text
    gives a null struct. See ``last_movie_text`` for keys given twice.
    """
    return F.from_json(text, _EVENT_SCHEMA_WITH_CORRUPT, {"columnNameOfCorruptRecord": CORRUPT_FIELD})


def last_movie_text(text: Column, parsed: Column) -> Column:
    """The text of the last ``movie`` value of a payload that ``parse_event`` flagged; null for clean ones.

    ``from_json`` keeps the last value of a key that fits the schema and only flags a later value
    of the wrong shape, so for ``"genres": [..], "genres": "a|b"`` it returns the list. Text fields
    accept any value and already hold the last one; ``movie`` is read again as text, which always
    holds the last value. Flagged payloads are a small share of the stream.
    """
    return F.when(parsed.getField(CORRUPT_FIELD).isNotNull(), F.from_json(text, "movie string").getField("movie"))


def event_fields(text: Column, parsed: Column, movie_text: Column) -> list[Column]:
    """The event's fields and ``_corrupt_record``, every repeated key taking its last value.

    ``parsed`` and ``movie_text`` come from ``parse_event`` and ``last_movie_text``; pass them as columns
    of an earlier step, since they are used many times. A record is corrupt only if the last value of
    a shaped field (``movie`` an object, ``genres`` a list) is wrong, or it is not a JSON object.
    """
    flagged = parsed.getField(CORRUPT_FIELD).isNotNull()
    genres_text = F.from_json(movie_text, "genres string").getField("genres")
    wrong_shape = (
        ~F.coalesce(_is_object(text), F.lit(False))
        | (movie_text.isNotNull() & ~_is_object(movie_text))
        | (genres_text.isNotNull() & ~_is_array(genres_text))
    )
    return [
        parsed.getField("userId").alias("userId"),
        F.when(flagged, movie_from_text(movie_text)).otherwise(parsed.getField("movie")).alias("movie"),
        parsed.getField("rating").alias("rating"),
        parsed.getField("timestamp").alias("timestamp"),
        F.when(flagged & wrong_shape, parsed.getField(CORRUPT_FIELD)).alias(CORRUPT_FIELD),
    ]


def encode_event(event: Column) -> Column:
    """Event struct to one JSON object text, null fields written as JSON null."""
    return F.to_json(event, {"ignoreNullFields": "false"})


def typed_id(text: Column) -> Column:
    """Event id text to BIGINT; blanks around digits are ignored, anything else gives null."""
    return F.trim(text).try_cast("bigint")


def typed_rating(text: Column) -> Column:
    """Event rating text to DOUBLE ('3.5', ' 3.0 ', '4'); unusable text gives null."""
    return F.trim(text).try_cast("double")


def valid_event(user_id: Column, movie_id: Column, rating: Column, ts: Column) -> Column:
    """A typed event is valid with all fields present, 1..5 stars and an epoch in range; never null."""
    condition = (
        user_id.isNotNull()
        & movie_id.isNotNull()
        & rating.isNotNull()
        & ts.isNotNull()
        & (rating >= 1)
        & (rating <= 5)
        & (ts >= 0)
        & (ts < MAX_EVENT_EPOCH)
    )
    return F.coalesce(condition, F.lit(False))
