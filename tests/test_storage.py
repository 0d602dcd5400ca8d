"""Batch ingest, exports, stored collections and keyed merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import ratings as rt
from marquee.plans import storage
from marquee.session import read_table, scratch_path
from marquee.sources import store


def test_etl_counts_and_modes(spark, sf001):
    root = scratch_path(spark, "etl")
    first = dict(storage.etl_load_all(spark, sf001, root, "append").collect())
    ratings = read_table(spark, sf001, "ratings")
    assert first["stored_ratings"] + first["ratings_export"] == ratings.count()
    assert first["catalog"] == read_table(spark, sf001, "movies").count()
    assert first["users"] == read_table(spark, sf001, "users").count()
    stored = store.read(spark, root, "stored_ratings")
    assert stored.where(F.col("day").isNull() & F.col("timestamp").between(0, 253402300799)).count() == 0
    assert set(stored.columns) == {"user_id", "movie_id", "rating", "timestamp", "day"}
    storage.etl_load_all(spark, sf001, root, "append")
    assert store.read(spark, root, "users").count() == 2 * first["users"]
    storage.etl_load_all(spark, sf001, root, "overwrite")
    assert store.read(spark, root, "users").count() == first["users"]
    assert store.read(spark, root, "users").where(F.col("occupation") == "Other").count() == 0


def test_split_sides_disjoint_cover_and_stable(spark, sf01):
    ratings = read_table(spark, sf01, "ratings")
    a = rt.split_ingest(ratings)
    b = rt.split_ingest(ratings.repartition(13))
    assert a.exceptAll(b).count() == 0
    assert a.count() == ratings.count()
    assert a.groupBy(*rt.RATING_COLUMNS).agg(F.countDistinct("side").alias("n")).where("n > 1").count() == 0
    holdout = rt.split_holdout(rt.stored_side(ratings))
    assert holdout.where("side = 'test'").count() > 0


def test_jsonl_export_round_trip(spark, sf001):
    back = storage.sink_jsonl(spark, sf001)
    want = rt.export_side(read_table(spark, sf001, "ratings")).select(
        *[F.col(c).cast("bigint").alias(c) for c in rt.RATING_COLUMNS])
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_append_and_ensure(spark, sf001):
    users = read_table(spark, sf001, "users")
    assert storage.sink_append(spark, sf001, times=3).count() == 3 * users.count()
    root = scratch_path(spark, "ensure")
    ratings = read_table(spark, sf001, "ratings")
    store.ensure(spark, root, "fresh", ratings.schema)
    fresh = store.read(spark, root, "fresh")
    assert fresh.count() == 0 and fresh.columns == ratings.columns
    back = storage.sink_ensure_table(spark, sf001)
    assert back.exceptAll(ratings).count() == 0 and ratings.exceptAll(back).count() == 0


def test_upsert_catalog_is_idempotent(spark, sf01):
    root = scratch_path(spark, "upsert")
    once = storage.upsert_catalog(spark, sf01, root, times=1)
    twice = storage.upsert_catalog(spark, sf01, root, times=1)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert twice.count() == twice.select("movie_id").distinct().count()


def test_merge_events_is_idempotent_and_latest_wins(spark, sf01):
    root = scratch_path(spark, "merge")
    merged = storage.merge_events_into_ratings(spark, sf01, root, replays=1)
    again = storage.merge_events_into_ratings(spark, sf01, scratch_path(spark, "merge2"), replays=3)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0
    assert merged.count() == merged.select("user_id", "movie_id").distinct().count()


def test_dense_id_map_is_a_bijection(spark, sf01):
    first = storage.dense_id_map(spark, sf01)
    for side in ("user", "movie"):
        part = first.where(F.col("side") == side)
        n = part.count()
        stats = part.agg(F.min("idx"), F.max("idx"), F.countDistinct("idx"), F.countDistinct("id")).first()
        assert tuple(stats) == (0, n - 1, n, n)
    second = storage.dense_id_map(spark, sf01)
    assert first.exceptAll(second).count() == 0


def test_quarantine_and_clean_cover_every_record(spark, sf01):
    root = scratch_path(spark, "quarantine")
    quarantine = storage.quarantine_bad_messages(spark, sf01, root)
    clean = store.read(spark, root, "rating_events_clean")
    messages = read_table(spark, sf01, "rating_messages")
    assert quarantine.count() + clean.count() == messages.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert clean.where(~F.col("rating").between(1, 5) | F.col("user_id").isNull()).count() == 0


def test_clean_ratings_reasons(spark, odd):
    marked = storage.clean_ratings(spark, odd)
    ratings = read_table(spark, odd, "ratings")
    assert marked.count() == ratings.count()
    kept = marked.where(F.col("reason").isNull()).drop("reason")
    assert kept.exceptAll(rt.valid_ratings(ratings)).count() == 0
    assert marked.where("reason = 'rating_out_of_range'").where(F.col("rating").between(1, 5)).count() == 0


def test_collections_in_another_format(spark):
    root = scratch_path(spark, "orc-store")
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, name string")
    store.ensure(spark, root, "things", rows.schema, "orc", compression="zlib")
    assert store.read(spark, root, "things", "orc").count() == 0
    store.append(rows, root, "things", "orc", compression="zlib")
    store.append(rows, root, "things", "orc")
    assert sorted(r["id"] for r in store.read(spark, root, "things", "orc").collect()) == [1, 1, 2, 2]


def test_of_two_merges_from_one_version_the_second_fails(spark):
    root = scratch_path(spark, "store")
    frame = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    store.merge_versioned(frame(1), root, "ids", lambda old, new: old.union(new))

    def slow(old, new):
        store.merge_versioned(frame(2), root, "ids", lambda o, n: o.union(n))  # another writer is faster
        return old.union(new)

    with pytest.raises(store.ConflictError):
        store.merge_versioned(frame(3), root, "ids", slow)
    assert sorted(r["id"] for r in store.read_latest(spark, root, "ids").collect()) == [1, 2]
    store.merge_versioned(frame(3), root, "ids", lambda old, new: old.union(new))
    assert sorted(r["id"] for r in store.read_latest(spark, root, "ids").collect()) == [1, 2, 3]
