"""The wide rating table behind dashboards that cannot join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import epoch_day_text
from marquee.operators.ratings import valid_ratings
from marquee.operators.scoring import sized_broadcast
from marquee.operators.users import recode_occupation


def undisputed(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose rows are all identical, nulls equal to nulls; ids with conflicting rows are left out.

    The least and the greatest row of an id agree exactly when all do; both are combined in each task, so
    an id with very many rows is never gathered.
    """
    row = F.struct(*[c for c in rows.columns if c != key])
    found = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return found.where(F.col("low").eqNullSafe(F.col("high"))).select(key, "low.*")


def dashboard_ratings(ratings: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """Every valid rating with its day, its movie's title, date and genres, and its rater's profile.

    Absent or conflicting ids give nulls, so there are exactly as many rows as valid ratings. Tables beyond
    the broadcast budget are joined by a shuffle, in which adaptive execution splits a hot movie.
    """
    movies = undisputed(catalog, "movie_id").select("movie_id", "title", "release_date", "genre")
    raters = undisputed(users, "user_id").select("user_id", "age", "gender", recode_occupation(F.col("occupation")).alias("occupation"))
    rated = valid_ratings(ratings).select("user_id", "movie_id", "rating", epoch_day_text(F.col("timestamp")).alias("day"))
    wide = rated.join(sized_broadcast(raters), "user_id", "left").join(sized_broadcast(movies), "movie_id", "left")
    return wide.select("user_id", "movie_id", "rating", "day", "title", "release_date", "genre", "age", "gender", "occupation")
