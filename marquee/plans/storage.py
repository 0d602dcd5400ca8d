"""Ingest and storage jobs: the batch ETL, exports, stored collections and keyed merges.

Each job writes under a store root (a fresh run folder under the checkpoint root unless given)
and returns what it stored, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.operators import catalog as cat
from marquee.operators import events as ev
from marquee.operators import dashboard, duplicates, erasure
from marquee.operators import ratings as rt
from marquee.operators.history import history_features
from marquee.operators.migration import migrate
from marquee.operators.users import recoded_users
from marquee.plans.catalog import CATALOG_SQL, load_catalog
from marquee.session import read_table, scratch_path, stored
from marquee.sources import jsonl, store
from marquee.sources.topic import publish, read_topic_stream
from marquee.streaming import jobs as sj
from marquee.streaming.sinks import run_until_caught_up


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row-count metric gathered while it is written (no second pass)."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def load_all(ratings: DataFrame, movies: DataFrame, genres: DataFrame, users: DataFrame, root: str,
             mode: str = "append", seed: int = rt.INGEST_SEED) -> DataFrame:
    """The whole batch ingest; returns (output, rows written).

    Stored ratings (split bucket below 70, with the UTC day beside the epoch), the typed catalog
    and recoded users go to the store with ``mode``; the other ratings are exported as JSON
    Lines. Each output is written by its own job straight from the executors; errors propagate.
    """
    outputs = {
        "stored_ratings": rt.with_day(rt.stored_side(ratings, seed)).sortWithinPartitions("user_id"),
        "catalog": cat.item_catalog(movies, genres),
        "users": recoded_users(users),
    }
    counts = []
    for name, df in outputs.items():
        store.ensure(df.sparkSession, root, name, df.schema)
        counted, obs = _counted(df, name)
        store.write(counted, root, name, mode)
        counts.append((name, obs.get["rows"]))
    export, obs = _counted(rt.export_side(ratings, seed), "ratings_export")
    jsonl.write_ratings_jsonl(export, store.collection_path(root, "ratings_export"))
    counts.append(("ratings_export", obs.get["rows"]))
    return ratings.sparkSession.createDataFrame(counts, "output string, rows bigint")


def etl_load_all(spark: SparkSession, tables_dir: str, root: str | None = None, mode: str = "append") -> DataFrame:
    """Run the batch ingest of ratings, catalog and users into a store."""
    root = root or scratch_path(spark, "store")
    return load_all(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "movies"),
                    read_table(spark, tables_dir, "genres"), read_table(spark, tables_dir, "users"), root, mode)


def sink_jsonl(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the 30% rating slice as JSON Lines (overwriting) and read the export back."""
    path = path or scratch_path(spark, "ratings-export")
    jsonl.write_ratings_jsonl(rt.export_side(read_table(spark, tables_dir, "ratings")), path)
    return jsonl.read_ratings_jsonl(spark, path, jsonl.RATINGS_JSON_SCHEMA)


def scan_ratings_jsonl(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Read a JSON Lines rating export back with an inferred schema."""
    path = path or scratch_path(spark, "ratings-export")
    jsonl.write_ratings_jsonl(rt.export_side(read_table(spark, tables_dir, "ratings")), path)
    back = jsonl.read_ratings_jsonl(spark, path)
    return back.select(*[F.col(c).cast("bigint").alias(c) for c in ("user_id", "movie_id", "rating", "timestamp")])


def scan_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the typed catalog as a collection and read the whole collection back."""
    root = root or scratch_path(spark, "store")
    store.append(load_catalog(spark, tables_dir), root, "catalog")
    return store.read(spark, root, "catalog")


def sink_append(spark: SparkSession, tables_dir: str, root: str | None = None, times: int = 2) -> DataFrame:
    """Append the users table ``times`` times to a new collection and read it back."""
    root = root or scratch_path(spark, "store")
    users = read_table(spark, tables_dir, "users")
    for _ in range(times):
        store.append(users, root, "users")
    return store.read(spark, root, "users")


def sink_ensure_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append ratings to a collection, then ensure it exists (a no-op), and read it back."""
    root = root or scratch_path(spark, "store")
    ratings = read_table(spark, tables_dir, "ratings")
    store.append(ratings, root, "ratings")
    store.ensure(spark, root, "ratings", ratings.schema)
    return store.read(spark, root, "ratings")


def migrate_store(spark: SparkSession, tables_dir: str, root: str | None = None, fmt: str = "json", **options: str) -> DataFrame:
    """Copy ratings, catalog and users into a store of another format and count the rows that differ."""
    collections = {"ratings": read_table(spark, tables_dir, "ratings"), "catalog": load_catalog(spark, tables_dir),
                   "users": read_table(spark, tables_dir, "users")}
    return migrate(collections, root or scratch_path(spark, "migrated"), fmt, **options)


def dashboard_ratings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the wide table behind the dashboards, one row per valid rating, and read it back."""
    root = root or scratch_path(spark, "store")
    wide = dashboard.dashboard_ratings(read_table(spark, tables_dir, "ratings"), load_catalog(spark, tables_dir),
                                       read_table(spark, tables_dir, "users"))
    store.overwrite(wide, root, "dashboard_ratings")
    return store.read(spark, root, "dashboard_ratings")


def build_history_features(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write a training table of ratings with what was known about user and movie just before, and read it back."""
    root = root or scratch_path(spark, "store")
    store.overwrite(history_features(read_table(spark, tables_dir, "ratings")), root, "history_features")
    return store.read(spark, root, "history_features")


def erase_users(spark: SparkSession, tables_dir: str, root: str | None = None,
                users: DataFrame | Iterable[int] = range(1, 101)) -> DataFrame:
    """Erase users (ids, or a table of ``user_id``) from the stores under ``root``, created from the tables where absent."""
    root = root or scratch_path(spark, "store")
    for name in erasure.USER_COLUMNS:
        if not (store.is_complete(spark, root, name) or store.is_complete(spark, root, f"{name}_kept")):
            store.overwrite(read_table(spark, tables_dir, name), root, name)
    ids = users if isinstance(users, DataFrame) else spark.createDataFrame([(int(u),) for u in users], "user_id long")
    return erasure.erase_users(spark, root, ids)


def merge_duplicate_movies(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Bring movies catalogued under several ids together; ratings are written under each movie's smallest id."""
    root = root or scratch_path(spark, "store")
    same = stored(spark, duplicates.same_movies(read_table(spark, tables_dir, "movies")), "same-movies")
    store.overwrite(duplicates.with_merged_ids(read_table(spark, tables_dir, "ratings"), same), root, "merged_ratings")
    return duplicates.merged_movies(same, store.read(spark, root, "merged_ratings"))


def clean_ratings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Mark every rating row kept or rejected; store kept and rejected rows separately."""
    root = root or scratch_path(spark, "store")
    marked = rt.clean_ratings(read_table(spark, tables_dir, "ratings"))
    store.overwrite(marked.where(F.col("reason").isNull()).drop("reason"), root, "ratings_kept")
    store.overwrite(marked.where(F.col("reason").isNotNull()), root, "ratings_rejected")
    kept = store.read(spark, root, "ratings_kept").withColumn("reason", F.lit(None).cast("string"))
    return kept.unionByName(store.read(spark, root, "ratings_rejected"))


def dense_id_map(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Dense 32-bit indexes for the log's user and movie ids, stored as a mapping table."""
    root = root or scratch_path(spark, "store")
    store.overwrite(rt.dense_id_map(read_table(spark, tables_dir, "ratings")), root, "id_map")
    return store.read(spark, root, "id_map")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Split topic records into clean typed events and a quarantine with reasons; return the quarantine."""
    root = root or scratch_path(spark, "store")
    screened = ev.screen_messages(read_table(spark, tables_dir, "rating_messages")).persist()
    try:
        store.overwrite(screened.where(F.col("reason").isNull()).select(
            *ev.RECORD_KEY, "user_id", "movie_id", "rating", "ts"), root, "rating_events_clean")
        store.overwrite(screened.where(F.col("reason").isNotNull()).select(
            *ev.RECORD_KEY, "reason", "value"), root, "rating_quarantine")
    finally:
        screened.unpersist()
    return store.read(spark, root, "rating_quarantine")


def _source_wins(current: DataFrame, source: DataFrame) -> DataFrame:
    """Keyed merge where the source replaces target rows; one deterministic source row per id."""
    fields = [c for c in source.columns if c != "movie_id"]
    incoming = (
        source.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.min(F.struct(*fields)).alias("r"))
        .select("movie_id", *[F.col(f"r.{c}").alias(c) for c in fields])
    )
    kept = current.join(incoming.select("movie_id"), "movie_id", "left_anti")
    return kept.unionByName(incoming)


def upsert_catalog(spark: SparkSession, tables_dir: str, root: str | None = None, times: int = 2) -> DataFrame:
    """Merge the catalog into a stored catalog keyed by movie id, ``times`` times; return the table."""
    root = root or scratch_path(spark, "store")
    source = cat.distinct_catalog(load_catalog(spark, tables_dir))
    result = None
    for _ in range(times):
        result = store.merge_versioned(source, root, "catalog", _source_wins)
    return result


def _latest_wins(current: DataFrame, source: DataFrame) -> DataFrame:
    """Per (user, movie) the largest ts, the highest rating on equal ts."""
    return (
        current.unionByName(source)
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("ts", "rating")).alias("r"))
        .select("user_id", "movie_id", "r.rating", "r.ts")
    )


def merge_events_into_ratings(spark: SparkSession, tables_dir: str, root: str | None = None,
                              replays: int = 2) -> DataFrame:
    """Store each pair's latest valid rating, then upsert valid streamed events (replayed)."""
    root = root or scratch_path(spark, "store")
    latest = rt.latest_rating_per_pair(read_table(spark, tables_dir, "ratings")).select(
        "user_id", "movie_id", F.col("rating").cast("double").alias("rating"), F.col("timestamp").alias("ts")
    )
    store.merge_versioned(latest, root, "ratings", _latest_wins)
    events = ev.valid_typed_events(read_table(spark, tables_dir, "rating_messages")).select(
        "user_id", "movie_id", "rating", "ts"
    )
    result = None
    for _ in range(replays):
        result = store.merge_versioned(events, root, "ratings", _latest_wins)
    return result


def publish_events(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish every built rating event as a keyless JSON message and read the topic back."""
    topic_dir = topic_dir or scratch_path(spark, "topic")
    encoded = ev.encode_events(ev.build_events(read_table(spark, tables_dir, "ratings"), load_catalog(spark, tables_dir)))
    publish(encoded.select(F.col("json").alias("value")), topic_dir)
    back = spark.read.parquet(topic_dir)
    return back.select("key", F.col("value").cast("string").alias("value"))


def replay_rating_feed(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Export slice to events, written as a feed, published as messages and ingested back."""
    run_dir = run_dir or scratch_path(spark, "replay")
    export = rt.export_side(read_table(spark, tables_dir, "ratings"))
    events = ev.build_events(export, load_catalog(spark, tables_dir))
    jsonl.write_event_feed(events, f"{run_dir}/feed")
    feed = jsonl.read_event_feed(spark, f"{run_dir}/feed", multiline=False)
    publish(ev.encode_events(feed).select(F.col("json").alias("value")), f"{run_dir}/topic")
    stream = sj.decoded_events(read_topic_stream(spark, f"{run_dir}/topic"))
    run_until_caught_up(stream, f"{run_dir}/_checkpoints/ingest", path=f"{run_dir}/rating_events")
    ingested = spark.read.parquet(f"{run_dir}/rating_events")
    return ingested.select(
        "userId", F.col("movie.movieId").alias("movieId"), F.col("movie.title").alias("title"),
        F.col("movie.genres").alias("genres"), "rating", "timestamp",
    )


# Reference SQL (DuckDB dialect) over the raw tables as views.
_BUCKET42 = "CAST(('0x' || substr(md5(concat_ws(':', 42, user_id, movie_id)), 1, 8)) AS BIGINT) % 100"

SINK_JSONL_SQL = f"""
SELECT user_id, movie_id, CAST(rating AS BIGINT) AS rating, timestamp FROM ratings WHERE {_BUCKET42} >= 70
"""

SCAN_RATINGS_JSONL_SQL = SINK_JSONL_SQL

SINK_APPEND_SQL = "SELECT * FROM users UNION ALL SELECT * FROM users"

SINK_ENSURE_TABLE_SQL = "SELECT * FROM ratings"

CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, timestamp,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN movie_id IS NULL THEN 'null_movie'
            WHEN rating IS NULL THEN 'null_rating' WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
            WHEN timestamp IS NULL THEN 'null_timestamp' END AS reason
FROM ratings
"""

ETL_LOAD_ALL_SQL = f"""
SELECT 'stored_ratings' AS output, count(*) AS rows FROM ratings WHERE {_BUCKET42} < 70
UNION ALL SELECT 'ratings_export', count(*) FROM ratings WHERE {_BUCKET42} >= 70
UNION ALL SELECT 'catalog', count(*) FROM movies
UNION ALL SELECT 'users', count(*) FROM users
"""


SCAN_STORE_SQL = CATALOG_SQL

UPSERT_CATALOG_SQL = f"""
SELECT movie_id, title, release_date, url, genre FROM (SELECT DISTINCT * FROM ({CATALOG_SQL}))
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS FIRST, release_date NULLS FIRST,
                                                        url NULLS FIRST, genre NULLS FIRST) = 1
"""

DENSE_ID_MAP_SQL = """
SELECT 'user' AS side, id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id AS id FROM ratings WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'movie', id, CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER)
FROM (SELECT DISTINCT movie_id AS id FROM ratings WHERE movie_id IS NOT NULL)
"""

MIGRATE_STORE_SQL = """
SELECT 'ratings' AS collection, count(*) AS rows, 0 AS missing, 0 AS extra FROM ratings
UNION ALL SELECT 'catalog', count(*), 0, 0 FROM movies
UNION ALL SELECT 'users', count(*), 0, 0 FROM users
"""

DASHBOARD_RATINGS_SQL = f"""
WITH m AS (SELECT movie_id, any_value(c) AS c FROM (SELECT DISTINCT movie_id, c FROM ({CATALOG_SQL}) AS c)
           GROUP BY movie_id HAVING count(*) = 1),
u AS (SELECT user_id, any_value(p) AS p FROM (SELECT DISTINCT user_id, p FROM users AS p) GROUP BY user_id HAVING count(*) = 1)
SELECT r.user_id, r.movie_id, r.rating,
       CASE WHEN r.timestamp BETWEEN 0 AND 253402300799
            THEN CAST(CAST(make_timestamp(r.timestamp * 1000000) AS DATE) AS VARCHAR) END AS day,
       c.title, c.release_date, c.genre, p.age, p.gender,
       CASE WHEN p.occupation = 'Other' THEN 'other' ELSE p.occupation END AS occupation
FROM ratings r LEFT JOIN m ON m.movie_id = r.movie_id LEFT JOIN u ON u.user_id = r.user_id
WHERE r.user_id IS NOT NULL AND r.movie_id IS NOT NULL AND r.timestamp IS NOT NULL AND r.rating BETWEEN 1 AND 5
"""

MERGE_DUPLICATE_MOVIES_SQL = """
WITH RECURSIVE keyed AS (
  SELECT DISTINCT movie_id AS id, trim(regexp_replace(lower(title), ' +', ' ', 'g')) AS k FROM movies WHERE movie_id IS NOT NULL),
link AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keyed a JOIN keyed b ON a.k = b.k AND a.k <> '' AND a.id <> b.id),
reach AS (SELECT DISTINCT id AS a, id AS b FROM keyed UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
movie AS (SELECT a AS id, min(b) AS movie_id FROM reach GROUP BY a),
rated AS (SELECT m.movie_id, count(*) AS n, count(DISTINCT user_id) AS raters FROM ratings r JOIN movie m ON m.id = r.movie_id
          WHERE user_id IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY m.movie_id)
SELECT movie_id, list(id ORDER BY id) AS movie_ids, coalesce(any_value(n), 0) AS ratings, coalesce(any_value(raters), 0) AS raters
FROM movie LEFT JOIN rated USING (movie_id) GROUP BY movie_id
"""

HISTORY_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rating, timestamp FROM ratings
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
             AND timestamp > 0 AND timestamp < 4102444800)
SELECT *, count(*) OVER u AS user_ratings, avg(rating) OVER u AS user_mean, timestamp - max(timestamp) OVER u AS user_idle,
       count(*) OVER m AS movie_ratings, avg(rating) OVER m AS movie_mean, timestamp - max(timestamp) OVER m AS movie_idle
FROM r WINDOW u AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              m AS (PARTITION BY movie_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
