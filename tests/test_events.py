"""Decoding, typing, screening and encoding of rating events on made-up messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators.events import (
    decode_messages,
    decode_messages_with_corrupt,
    encode_events,
    events_by_item,
    events_by_user,
    screen_messages,
    type_events,
)

GOOD = ('{"userId":"1","movie":{"movieId":"10","title":"Caf\\u00e9 Orbit (1983)","genres":["Sci-Fi"]},'
        '"rating":"4.0","timestamp":"883612800"}')

# Made-up topic payloads, some deliberately broken, one per (partition, offset).
PAYLOADS = [
    GOOD,
    '{"userId":7}',
    '{"userId":"007"}',
    '{"other":1}',
    '{oops',
    '{"userId":"1","movie":{"movieId":"3","title":"A","genres":"Drama"},"rating":"3","timestamp":"1"}',
    "",
    None,
    '{"userId":" 12 ","movie":{"movieId":"00123"},"rating":" 3.0 ","timestamp":"1545663557"}',
    '{"userId":"5","movie":{"movieId":"6"},"rating":"4,5","timestamp":"1545663557"}',
    '{"userId":"5","movie":{"movieId":"6"},"rating":"11.0","timestamp":"1545663557"}',
    '{"userId":"5","movie":{"movieId":"6"},"rating":"3.5","timestamp":"1545663557000"}',
    '[{"userId":"1"}]',
]


@pytest.fixture()
def messages(spark):
    rows = [(None, None if p is None else p.encode(), "rating-events", 0, i) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_decode_is_permissive(messages):
    rows = by_offset(decode_messages(messages))
    assert rows[0]["userId"] == "1" and rows[0]["movie"]["title"] == "Café Orbit (1983)"
    assert rows[0]["movie"]["genres"] == ["Sci-Fi"] and rows[0]["rating"] == "4.0"
    assert rows[1]["userId"] == "7" and rows[1]["movie"] is None
    assert rows[2]["userId"] == "007"
    for off in (3, 4, 6, 7, 12):
        assert all(rows[off][f] is None for f in ("userId", "movie", "rating", "timestamp"))
    assert rows[5]["movie"]["genres"] is None and rows[5]["movie"]["movieId"] == "3" and rows[5]["userId"] == "1"


def test_corrupt_column(messages):
    rows = by_offset(decode_messages_with_corrupt(messages))
    assert rows[0]["corrupt"] is None and rows[3]["corrupt"] is None
    assert rows[4]["corrupt"] == "{oops"
    assert rows[5]["corrupt"] == PAYLOADS[5]
    assert rows[6]["corrupt"] is None and rows[7]["corrupt"] is None
    assert rows[12]["corrupt"] == PAYLOADS[12]


def test_typing_and_validity(messages):
    rows = by_offset(type_events(decode_messages(messages)))
    assert (rows[0]["user_id"], rows[0]["movie_id"], rows[0]["rating"], rows[0]["ts"]) == (1, 10, 4.0, 883612800)
    assert rows[0]["valid"] is True
    assert (rows[8]["user_id"], rows[8]["movie_id"], rows[8]["rating"]) == (12, 123, 3.0)
    assert rows[8]["valid"] is True
    assert rows[9]["rating"] is None and rows[9]["valid"] is False
    assert rows[10]["rating"] == 11.0 and rows[10]["valid"] is False
    assert rows[11]["valid"] is False
    assert all(r["valid"] is not None for r in rows.values())


def test_screening_reasons(messages):
    rows = by_offset(screen_messages(messages))
    reasons = {off: r["reason"] for off, r in rows.items()}
    assert reasons[0] is None and reasons[8] is None
    assert reasons[6] == "empty" and reasons[7] == "empty"
    assert reasons[3] == "malformed" and reasons[4] == "malformed" and reasons[5] == "malformed"
    assert reasons[12] == "malformed"
    assert reasons[1] == "bad_movie" and reasons[2] == "bad_movie"
    assert reasons[9] == "bad_rating" and reasons[10] == "bad_rating"
    assert reasons[11] == "bad_timestamp"
    assert rows[4]["value"] == "{oops"


def test_lookup_by_text_id(messages):
    assert [r["offset"] for r in events_by_user(decode_messages(messages), 7).collect()] == [1]
    assert events_by_user(decode_messages(messages), 123).count() == 0
    assert [r["offset"] for r in events_by_item(decode_messages(messages), 10).collect()] == [0]


def test_encode_then_decode_is_identity(spark, messages):
    events = decode_messages(messages).where(F.col("userId").isNotNull()).drop("partition", "offset")
    encoded = encode_events(events)
    back = decode_messages(encoded.select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
                                          F.col("json").cast("binary").alias("value")))
    assert sorted(map(str, back.drop("partition", "offset").collect())) == sorted(map(str, events.collect()))
    assert all('"timestamp":null' in r["json"] or '"timestamp":"' in r["json"] for r in encoded.collect())


# Made-up payloads that repeat a key; the last value of a key is the one that counts.
REPEATED = [
    '{"userId":"1","movie":{"movieId":"2","genres":["Drama"],"genres":"a|b"},"rating":"3","timestamp":"5"}',
    '{"userId":"1","movie":{"movieId":"2","genres":"a|b","genres":["Drama"]},"rating":"3","timestamp":"5"}',
    '{"userId":"1","movie":{"movieId":"2"},"movie":"none","rating":"3","timestamp":"5"}',
    '{"userId":"1","userId":"9","movie":{"movieId":"2","movieId":"4"},"rating":"3","timestamp":"5"}',
]


def test_repeated_keys_take_the_last_value(spark):
    rows = [(None, p.encode(), "rating-events", 0, i) for i, p in enumerate(REPEATED)]
    messages = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    decoded = by_offset(decode_messages_with_corrupt(messages))
    assert decoded[0]["movie"]["genres"] is None and decoded[0]["movie"]["movieId"] == "2"
    assert decoded[0]["corrupt"] == REPEATED[0]
    assert decoded[1]["movie"]["genres"] == ["Drama"] and decoded[1]["corrupt"] is None
    assert decoded[2]["movie"] is None and decoded[2]["userId"] == "1" and decoded[2]["corrupt"] == REPEATED[2]
    assert decoded[3]["userId"] == "9" and decoded[3]["movie"]["movieId"] == "4" and decoded[3]["corrupt"] is None
    plain = by_offset(decode_messages(messages))
    assert all(plain[i]["movie"] == decoded[i]["movie"] for i in range(len(REPEATED)))
    reasons = {off: r["reason"] for off, r in by_offset(screen_messages(messages)).items()}
    assert reasons == {0: "malformed", 1: None, 2: "malformed", 3: None}
