"""Movies whose number of raters grows from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.scoring import sized_broadcast

WEEK = 7


def weekly_raters(active: DataFrame) -> DataFrame:
    """Per movie and day number: different users active on that day or the six before (rows above zero only).

    ``active`` has (movie_id, user_id, day), each once, with days as numbers. A user counts from each
    active day until a week has passed or the next active day takes over, so they enter and leave the
    count without being repeated for every day of the week. The changes are summed per movie and day
    in each task before the shuffle.
    """
    own_days = Window.partitionBy("movie_id", "user_id").orderBy("day")
    until = F.least(F.col("day") + WEEK, F.coalesce(F.lead("day").over(own_days), F.col("day") + WEEK))
    changes = active.select("movie_id", "day", until.alias("until")).select("movie_id", F.explode(F.array(
        F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))).alias("c"))
    daily = changes.groupBy("movie_id", "c.day").agg(F.sum("c.change").alias("change"))
    days = Window.partitionBy("movie_id").orderBy("day")
    levels = daily.select("movie_id", "day", F.sum("change").over(days).alias("raters"), F.lead("day").over(days).alias("next"))
    return levels.where(F.col("raters") > 0).select(
        "movie_id", F.explode(F.sequence(F.col("day"), F.col("next") - 1)).alias("day"), "raters")


def trending_movies(active: DataFrame, k: int = 10) -> DataFrame:
    """Each active day's ``k`` movies that gained most raters on the week before: (day, rank, movie_id, recent, before, growth).

    Growth is the gain over the square root of both weeks' raters together, so that neither the largest
    nor the smallest movies always lead. Ties go to the smaller movie_id.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    week_before = Window.partitionBy("movie_id").orderBy("day").rangeBetween(-WEEK, -WEEK)
    weeks = weekly_raters(active).select(
        "movie_id", "day", F.col("raters").alias("recent"), F.coalesce(F.sum("raters").over(week_before), F.lit(0)).alias("before"))
    growth = F.round((F.col("recent") - F.col("before")) / F.sqrt(F.col("recent") + F.col("before")), 6)
    rising = weeks.where(F.col("recent") > F.col("before")).join(sized_broadcast(active.select("day").distinct()), "day")
    best = Window.partitionBy("day").orderBy(F.col("growth").desc(), "movie_id")
    return rising.withColumn("growth", growth).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.date_from_unix_date("day").alias("day"), "rank", "movie_id", "recent", "before", "growth")
