"""Rating reports: per movie, user, genre, demographic, day and month; popularity; sketches;
a column profile of the log.

Every report starts from valid ratings, whose predicate is pushed into the Parquet scan. Distinct
counts are computed over (key, id) pairs first, which spreads a hot key (a blockbuster movie, a
power rater) over many tasks instead of one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import epoch_day
from marquee.functions.events import MAX_EVENT_EPOCH
from marquee.operators.catalog import movie_genres
from marquee.operators.ratings import valid_ratings
from marquee.operators.scoring import sized_broadcast
from marquee.operators.users import recode_occupation, stable_profiles


#: Rows that one task groups at most, about; a group costs it around 100 bytes.
ROWS_PER_TASK = 500_000
#: Movie-genre pairs are sent to every task up to this size; a join by movie would bring a popular movie's raters to one task.
GENRE_BYTES = 256 * 1024 * 1024


def dealt_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Valid ratings dealt by ``keys`` to tasks of about ``ROWS_PER_TASK`` rows.

    Files are split by their compressed size, so one split can hold many millions of ratings, whose
    groups would fill a task's memory before the first shuffle. Small logs stay as they are read.
    """
    tasks = math.ceil(ratings.count() / ROWS_PER_TASK)
    return valid_ratings(ratings).repartition(tasks, *keys) if tasks > 1 else valid_ratings(ratings)


def ratings_by_movie(ratings: DataFrame) -> DataFrame:
    """Per movie of valid rows: ratings, mean stars, distinct raters."""
    return dealt_ratings(ratings, "movie_id", "user_id").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("user_id").alias("raters"),
    )


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Per user of valid rows: ratings, mean stars, distinct movies, first and last epoch."""
    return valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.countDistinct("movie_id").alias("movies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _per_pair(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Valid ratings reduced to one row per (key, other) with count and star sum."""
    return ratings.groupBy(key, other).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")
    )


def ratings_by_genre(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre: valid ratings (each counted once per genre of its movie), mean, raters.

    Ratings are first reduced to (movie, user) counts, joined to the movie-genre pairs, then to
    (genre, user) and finally to genre, so no step shuffles raw rating rows twice.
    """
    pairs = _per_pair(dealt_ratings(ratings, "movie_id", "user_id"), "movie_id", "user_id")
    by_genre_user = (
        pairs.join(sized_broadcast(movie_genres(catalog), GENRE_BYTES), "movie_id")
        .groupBy("genre", "user_id")
        .agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    )
    return by_genre_user.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("stars") / F.sum("n")).cast("double").alias("mean_rating"),
        F.count(F.lit(1)).cast("bigint").alias("raters"),
    )


def genre_monthly_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre and UTC month (its first day): valid ratings, mean stars and distinct raters.

    The trend behind a genre dashboard. Built like ``ratings_by_genre`` with the month in every
    key: (movie, month, user) counts, then (genre, month, user), then (genre, month), so a
    blockbuster or a power rater is reduced map-side before each shuffle.
    """
    dated = dealt_ratings(ratings, "movie_id", "user_id").withColumn("month", F.trunc(epoch_day(F.col("timestamp")), "month")).where(
        F.col("month").isNotNull()
    )
    cells = dated.groupBy("movie_id", "month", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")
    )
    by_user = (
        cells.join(sized_broadcast(movie_genres(catalog), GENRE_BYTES), "movie_id")
        .groupBy("genre", "month", "user_id")
        .agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    )
    return by_user.groupBy("genre", "month").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("stars") / F.sum("n")).cast("double").alias("mean_rating"),
        F.count(F.lit(1)).cast("bigint").alias("raters"),
    )


# Plausible values per column of the rating log; anything else is counted as out of range.
# Ids must be positive and fit the 32-bit index of the factor model; stars run 1..5; epochs lie
# after 1970-01-01 and before 2100-01-01 (zero and millisecond epochs fall outside).
PROFILE_RANGES = {
    "user_id": (1, 2**31 - 1),
    "movie_id": (1, 2**31 - 1),
    "rating": (1, 5),
    "timestamp": (1, MAX_EVENT_EPOCH - 1),
}


def ratings_profile(ratings: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """One row per column of the log: rows, nulls, approximate distinct values, min, max and
    values outside the column's plausible range (see ``PROFILE_RANGES``).

    A single aggregation pass: every statistic is combinable, and the distinct counts are
    HyperLogLog++ sketches (one buffer per column per task), so profiling costs one scan and a
    one-row shuffle however large the log is.
    """
    stats = [F.count(F.lit(1)).alias("rows")]
    for c, (lo, hi) in PROFILE_RANGES.items():
        col = F.col(c)
        stats += [
            F.count(col).alias(f"{c}__present"),
            F.approx_count_distinct(col, relative_sd).alias(f"{c}__distinct"),
            F.min(col).cast("bigint").alias(f"{c}__min"),
            F.max(col).cast("bigint").alias(f"{c}__max"),
            F.count_if(~col.between(lo, hi)).alias(f"{c}__outside"),
        ]
    row = ratings.agg(*stats)
    per_column = [
        F.struct(
            F.lit(c).alias("column"),
            F.col("rows").cast("bigint").alias("rows"),
            (F.col("rows") - F.col(f"{c}__present")).cast("bigint").alias("nulls"),
            F.col(f"{c}__distinct").cast("bigint").alias("distinct_values"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__outside").cast("bigint").alias("out_of_range"),
        )
        for c in PROFILE_RANGES
    ]
    return row.select(F.explode(F.array(*per_column)).alias("p")).select("p.*")


def age_band(age) -> F.Column:
    """Decade of an age between 1 and 119 (10 * floor(age / 10)); null otherwise."""
    return F.when(age.between(1, 119), (F.floor(age / 10) * 10).cast("int"))


def ratings_by_demographic(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Valid ratings by the rater's gender, age decade and recoded occupation.

    Users with no profile or conflicting profiles fall into the all-null group. Ratings are
    reduced to one row per user before the join, so raters = rows of the final grouping.
    """
    per_user = valid_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")
    )
    profiles = stable_profiles(users).select(
        "user_id",
        "gender",
        age_band(F.col("age")).alias("age_band"),
        recode_occupation(F.col("occupation")).alias("occupation"),
    )
    return (
        per_user.join(profiles, "user_id", "left")
        .groupBy("gender", "age_band", "occupation")
        .agg(
            F.sum("n").cast("bigint").alias("ratings"),
            (F.sum("stars") / F.sum("n")).cast("double").alias("mean_rating"),
            F.count(F.lit(1)).cast("bigint").alias("raters"),
        )
    )


def ratings_by_day(ratings: DataFrame) -> DataFrame:
    """Per UTC day: valid ratings, mean stars, distinct raters and distinct movies.

    One scan of the log: every valid row yields a (user, day) key and a (movie, day) key, and one
    pair-level aggregation (reduced map-side, shuffled on the full key, so a blockbuster's day is
    spread over reducers) gives both distinct counts; the rating count and star sum ride along on
    the user keys.
    """
    dated = dealt_ratings(ratings, "user_id", "movie_id").withColumn("day", epoch_day(F.col("timestamp"))).where(
        F.col("day").isNotNull()
    )
    # Grouping sets expand each row into its (day, user) and (day, movie) keys inside the scan's
    # generated code; grouping_id tells the two apart (1: user keys, 2: movie keys).
    per_key = dated.groupingSets([["day", "user_id"], ["day", "movie_id"]], "day", "user_id", "movie_id").agg(
        F.grouping_id().alias("g"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")
    )
    is_user = F.col("g") == F.lit(1)
    return per_key.groupBy("day").agg(
        F.sum(F.when(is_user, F.col("n"))).cast("bigint").alias("ratings"),
        (F.sum(F.when(is_user, F.col("stars"))) / F.sum(F.when(is_user, F.col("n")))).cast("double").alias("mean_rating"),
        F.count_if(is_user).cast("bigint").alias("raters"),
        F.count_if(~is_user).cast("bigint").alias("movies"),
    )


def user_retention(ratings: DataFrame) -> DataFrame:
    """Per cohort (month of a user's first rating) and months since: how many of its users rated then.

    Rows with epochs outside 1970 to 2099 are left out, since a broken clock would move a user's first
    month. The log is reduced to (user, month) pairs map-side; a user has few months, so each user's
    months are gathered in one row.
    """
    in_range = (F.col("timestamp") > 0) & (F.col("timestamp") < MAX_EVENT_EPOCH)
    months = valid_ratings(ratings).where(in_range).select("user_id", F.trunc(epoch_day(F.col("timestamp")), "month").alias("month")).distinct()
    per_user = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("active"))
    since = per_user.select("cohort", F.explode("active").alias("month")).select(
        "cohort", (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")).cast("int").alias("months"))
    active = since.groupBy("cohort", "months").agg(F.count(F.lit(1)).alias("active"))
    users = F.max(F.when(F.col("months") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("users", users).select("cohort", "months", "users", "active", (F.col("active") / F.col("users")).alias("share"))


def popular_movies_top_k(ratings: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The k movies with the most distinct raters (ties: smaller id), mean stars and a title."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    stats = dealt_ratings(ratings, "movie_id", "user_id").groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("raters"), F.avg("rating").alias("mean_rating")
    )
    top = stats.orderBy(F.col("raters").desc(), F.col("movie_id").asc()).limit(k)
    # One title per catalog movie. Aggregating the whole catalog (far smaller than the log) lets
    # the top-k plan appear once, so the log is scanned once.
    titles = catalog.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.min("title").alias("title"))
    # The window has no partition key but sees only the k rows of the top list.
    w = Window.orderBy(F.col("raters").desc(), F.col("movie_id").asc())
    return top.join(titles, "movie_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "movie_id", "raters", "mean_rating", "title"
    )


def approx_distinct_raters(ratings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct raters per movie, plus a total row (movie_id null) estimated with HyperLogLog++.

    Spark's HyperLogLog++ buffer is dense: about 13 KB per group at a 1% standard error, emitted
    by every map task for every movie it saw. With many movies per task that shuffles more than
    the distinct (movie, user) pairs themselves, so per movie the pairs are deduplicated
    (map-side first, then shuffled on both columns, which spreads a blockbuster over all
    reducers) and counted, giving exact values. The total row is one group, where the sketch
    costs one buffer per task; it reads the same deduplicated pairs, so the pair shuffle runs
    once for both parts.
    """
    pairs = valid_ratings(ratings).select("movie_id", "user_id").distinct()
    per_movie = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).cast("double").alias("raters"))
    total = pairs.agg(
        F.lit(None).cast("bigint").alias("movie_id"),
        F.approx_count_distinct("user_id", relative_sd).cast("double").alias("raters"),
    )
    return per_movie.unionByName(total)


def rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Per movie: row count, median and 90th percentile of the stars of valid rows.

    Valid stars are whole numbers from 1 to 5, so a movie's star histogram (at most five
    counters, merged map-side like any count) holds everything a quantile needs. That is both
    exact and smaller to shuffle than a quantile summary, which keeps up to about 1/error
    entries per movie and task. The q-quantile is the star at rank ceil(q * n) in sorted
    order, i.e. the smallest star whose cumulative count reaches that rank.
    """
    hist = valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    per_movie = hist.groupBy("movie_id").agg(
        F.sum("c").alias("n"), F.array_sort(F.collect_list(F.struct("rating", "c"))).alias("h")
    )
    cumulative = F.transform(
        "h",
        lambda x, i: F.struct(
            x["rating"].alias("rating"),
            F.aggregate(F.slice("h", 1, i + 1), F.lit(0).cast("bigint"), lambda acc, y: acc + y["c"]).alias("cum"),
        ),
    )

    def star_at(rank: Column) -> Column:
        return F.filter(cumulative, lambda e: e["cum"] >= rank)[0]["rating"].cast("double")

    n = F.col("n")
    return per_movie.select(
        "movie_id",
        n.cast("bigint").alias("n"),
        star_at(F.floor((n + 1) / 2)).alias("p50"),  # ceil(n / 2)
        star_at(F.floor((9 * n + 9) / 10)).alias("p90"),  # ceil(9n / 10)
    )