"""What was known about a rating's user and movie just before it was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import SECONDS_PER_DAY
from marquee.functions.events import MAX_EVENT_EPOCH
from marquee.operators.ratings import RATING_COLUMNS, valid_ratings
from marquee.operators.scoring import sized_broadcast
from marquee.session import stored

#: Share of all ratings from which those of one user or movie are too many for one task.
BUSY_SHARE = 0.01


def _days(key: str, busy: list[int]) -> dict[str, Column]:
    """The columns besides ``key`` by which ratings are dealt to tasks: their day for ``busy`` keys, if there are any."""
    day = F.floor(F.col("timestamp") / SECONDS_PER_DAY)
    return {"day": F.when(F.col(key).isin(busy), day).otherwise(F.lit(-1))} if busy else {}


def _totals_before(rows: DataFrame, key: str, busy: list[int]) -> DataFrame:
    """(``key``, day, n_before, stars_before, last_before): the different ratings of ``busy`` keys on earlier days."""
    days = rows.where(F.col(key).isin(busy)).distinct().withColumns(_days(key, busy)).groupBy(key, "day").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars"), F.max("timestamp").alias("last"))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return stored(rows.sparkSession, days.select(
        key, "day", F.sum("n").over(earlier).alias("n_before"), F.sum("stars").over(earlier).alias("stars_before"),
        F.max("last").over(earlier).alias("last_before")), "earlier-days")


def _with_earlier(dealt: DataFrame, rows: DataFrame, key: str, prefix: str, busy: list[int]) -> DataFrame:
    """``dealt`` with number, mean and age of the key's different ``rows`` that have a smaller timestamp.

    One task orders all ratings of a key, but only a day's of a busy key; these get the totals of the
    days before. So each rating is shuffled once, and no task gets all ratings of a popular movie.
    """
    earlier = Window.partitionBy(key, *_days(key, busy)).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    known = dealt.select("*", F.count("*").over(earlier).alias("n"), F.sum("rating").over(earlier).alias("stars"),
                         F.max("timestamp").over(earlier).alias("last"))
    n, stars, last = F.col("n"), F.coalesce("stars", F.lit(0)), F.col("last")
    if busy:
        known = known.join(sized_broadcast(_totals_before(rows, key, busy)), [key, "day"], "left")
        n, stars = n + F.coalesce("n_before", F.lit(0)), stars + F.coalesce("stars_before", F.lit(0))
        last = F.coalesce("last", "last_before")
    # A mean or an age without earlier rows is null.
    return known.withColumns({f"{prefix}_ratings": n, f"{prefix}_mean": F.when(n > 0, stars / n), f"{prefix}_idle": F.col("timestamp") - last}).drop(
        "day", "n", "stars", "last", "n_before", "stars_before", "last_before")


def history_features(ratings: DataFrame) -> DataFrame:
    """Each different valid rating with the earlier ratings of its user and of its movie.

    Ratings of the same second don't see each other. Rows with epochs outside 1970 to 2099 are left
    out, since a broken clock would upset the order.
    """
    in_range = (F.col("timestamp") > 0) & (F.col("timestamp") < MAX_EVENT_EPOCH)
    rows = valid_ratings(ratings).where(in_range).select(*RATING_COLUMNS)
    # Some less busy ids may be among them, which changes no result.
    busy_users, busy_movies = rows.freqItems(["user_id", "movie_id"], BUSY_SHARE).first()
    # Repeated rows have the same user and day, so they meet where the user's ratings are ordered.
    by_user = rows.withColumns(_days("user_id", busy_users)).repartition("user_id", *_days("user_id", busy_users)).distinct()
    with_user = _with_earlier(by_user, rows, "user_id", "user", busy_users)
    known = _with_earlier(with_user.withColumns(_days("movie_id", busy_movies)), rows, "movie_id", "movie", busy_movies)
    return known.select(*RATING_COLUMNS, "user_ratings", "user_mean", "user_idle", "movie_ratings", "movie_mean", "movie_idle")
