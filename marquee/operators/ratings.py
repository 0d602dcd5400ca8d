"""The rating log: validity, cleaning, deduplication, splits and id maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.buckets import split_bucket
from marquee.functions.dates import epoch_day_text

RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]
INGEST_SEED = 42
HOLDOUT_SEED = 43
FOLD_SEED = 44


def is_valid(user_id: str = "user_id", movie_id: str = "movie_id", rating: str = "rating",
             timestamp: str = "timestamp") -> Column:
    """A rating row is valid with all four fields present and 1..5 stars."""
    return (
        F.col(user_id).isNotNull()
        & F.col(movie_id).isNotNull()
        & F.col(timestamp).isNotNull()
        & F.col(rating).between(1, 5)
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rating rows, repeats kept. The predicate is pushed into the Parquet scan."""
    return ratings.where(is_valid())


def rejection_reason() -> Column:
    """First failing check of a rating row, or null when the row is kept."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("movie_id").isNull(), F.lit("null_movie"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").between(1, 5), F.lit("rating_out_of_range"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row with ``reason`` (null means kept)."""
    return ratings.select(*RATING_COLUMNS, rejection_reason().alias("reason"))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One valid rating per (user, movie): the latest, the highest on equal times.

    ``max(struct(timestamp, rating))`` is a combinable aggregate, so each task reduces its rows
    before the shuffle; a pair rated many times never becomes a hot group.
    """
    return (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("timestamp", "rating")).alias("last"))
        .select("user_id", "movie_id", "last.rating", "last.timestamp")
    )


def training_triples(ratings: DataFrame) -> DataFrame:
    """(user, movie, rating) rows: the timestamp dropped, everything else unchanged."""
    return ratings.drop("timestamp")


def user_history(ratings: DataFrame, user_id: int) -> DataFrame:
    """Distinct movies one user has rated (any rating); the user filter reaches the scan."""
    return (
        ratings.where((F.col("user_id") == F.lit(user_id)) & F.col("movie_id").isNotNull())
        .select("user_id", "movie_id")
        .distinct()
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id) of every rating with both ids, whatever its stars; repeats stay, so nothing is shuffled."""
    return ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).select("user_id", "movie_id")


def with_day(ratings: DataFrame) -> DataFrame:
    """Ratings with ``day``: the UTC date text of the epoch, the epoch kept beside it."""
    return ratings.withColumn("day", epoch_day_text(F.col("timestamp")))


def split_ingest(ratings: DataFrame, seed: int = INGEST_SEED, stored_share: int = 70) -> DataFrame:
    """Every row with its bucket and side: 'stored' below ``stored_share``, else 'export'."""
    bucket = split_bucket(seed)
    return ratings.select(*RATING_COLUMNS, bucket.alias("bucket")).withColumn(
        "side", F.when(F.col("bucket") < stored_share, F.lit("stored")).otherwise(F.lit("export"))
    )


def stored_side(ratings: DataFrame, seed: int = INGEST_SEED, stored_share: int = 70) -> DataFrame:
    """Rows kept in the store by the ingest split."""
    return ratings.where(split_bucket(seed) < stored_share)


def export_side(ratings: DataFrame, seed: int = INGEST_SEED, stored_share: int = 70) -> DataFrame:
    """Rows exported by the ingest split."""
    return ratings.where(split_bucket(seed) >= stored_share)


def split_holdout(ratings: DataFrame, seed: int = HOLDOUT_SEED, train_share: int = 80) -> DataFrame:
    """Rows with side 'train' below ``train_share`` of the holdout bucket, else 'test'."""
    return ratings.select(
        *RATING_COLUMNS,
        F.when(split_bucket(seed) < train_share, F.lit("train")).otherwise(F.lit("test")).alias("side"),
    )


def dense_ids(ids: DataFrame, id_column: str = "id") -> DataFrame:
    """Map distinct ids to a dense INT index 0..n-1 in id order; reruns give the same map.

    The ids are range-partitioned and sorted; each partition numbers its rows locally and adds
    the row count of all earlier partitions. Only one count per partition reaches the driver.
    """
    from marquee.operators.ranking import global_row_number

    distinct = ids.where(F.col(id_column).isNotNull()).select(id_column).distinct()
    ranked = global_row_number(distinct, [F.col(id_column).asc()], "idx")
    return ranked.select(id_column, (F.col("idx") - 1).cast("int").alias("idx"))


def dense_id_map(ratings: DataFrame) -> DataFrame:
    """Dense indexes for the user ids and movie ids of the log, as (side, id, idx).

    One scan: every row yields its (side, id) pairs, deduplicated (map-side first), then numbered
    once in (side, id) order. Each side's indexes start at zero by subtracting the first number of
    that side, taken from the numbered (checkpointed) table: two rows, broadcast.
    """
    from marquee.operators.ranking import global_row_number

    pairs = ratings.select(
        F.explode(F.array(
            F.struct(F.lit("user").alias("side"), F.col("user_id").alias("id")),
            F.struct(F.lit("movie").alias("side"), F.col("movie_id").alias("id")),
        )).alias("p")
    ).select("p.side", "p.id").where(F.col("id").isNotNull()).distinct()
    ranked = global_row_number(pairs, [F.col("side").asc(), F.col("id").asc()], "rn")
    first = ranked.groupBy("side").agg(F.min("rn").alias("first"))
    return ranked.join(F.broadcast(first), "side").select(
        "side", "id", (F.col("rn") - F.col("first")).cast("int").alias("idx")
    )
