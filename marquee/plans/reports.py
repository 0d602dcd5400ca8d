"""Rating report jobs over the whole rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import epoch_day_text
from marquee.operators import ratings as rt
from marquee.operators import reports as rep
from marquee.plans.catalog import load_catalog
from marquee.session import read_table


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def ratings_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: valid ratings, mean stars, distinct raters."""
    return rep.ratings_by_movie(_ratings(spark, tables_dir))


def ratings_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: valid ratings, mean stars, distinct movies, first and last rating time."""
    return rep.ratings_by_user(_ratings(spark, tables_dir))


def ratings_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: valid ratings counted once per genre of their movie, mean stars, raters."""
    return rep.ratings_by_genre(_ratings(spark, tables_dir), load_catalog(spark, tables_dir))


def ratings_by_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings by the rater's gender, age decade and occupation."""
    return rep.ratings_by_demographic(_ratings(spark, tables_dir), read_table(spark, tables_dir, "users"))


def genre_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and UTC month: valid ratings, mean stars and distinct raters."""
    return rep.genre_monthly_ratings(_ratings(spark, tables_dir), load_catalog(spark, tables_dir))


def ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, approximate distinct values, range and out-of-range counts per log column."""
    return rep.ratings_profile(_ratings(spark, tables_dir))


def ratings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: valid ratings, mean stars, distinct raters and movies."""
    return rep.ratings_by_day(_ratings(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users keep rating after their first month, by monthly cohort."""
    return rep.user_retention(_ratings(spark, tables_dir))


def popular_movies_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k movies rated by the most distinct users."""
    return rep.popular_movies_top_k(_ratings(spark, tables_dir), load_catalog(spark, tables_dir), k)


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of distinct raters per movie and overall."""
    return rep.approx_distinct_raters(_ratings(spark, tables_dir))


def rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of stars per movie, from per-movie star histograms."""
    return rep.rating_quantiles(_ratings(spark, tables_dir))


def epoch_to_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rating epochs with their UTC day text."""
    ts = _ratings(spark, tables_dir).select("timestamp").distinct()
    return ts.select("timestamp", epoch_day_text(F.col("timestamp")).alias("day"))


def training_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings without the timestamp."""
    return rt.training_triples(_ratings(spark, tables_dir))


def user_history(spark: SparkSession, tables_dir: str, user_id: int = 123) -> DataFrame:
    """Distinct movies one user has rated."""
    return rt.user_history(_ratings(spark, tables_dir), user_id)


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest valid rating of each (user, movie)."""
    return rt.latest_rating_per_pair(_ratings(spark, tables_dir))


def split_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating with its ingest bucket and side."""
    return rt.split_ingest(_ratings(spark, tables_dir))


def split_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ratings with their train or test side."""
    return rt.split_holdout(rt.stored_side(_ratings(spark, tables_dir)))


# Reference SQL (DuckDB dialect) over the raw tables as views.
VALID_RATINGS_SQL = """
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5
"""
_DAY = "CASE WHEN timestamp >= 0 AND timestamp < 253402300800 THEN DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) END"
_BUCKET = "CAST(('0x' || substr(md5(concat_ws(':', {seed}, user_id, movie_id)), 1, 8)) AS BIGINT) % 100"

RATINGS_BY_MOVIE_SQL = f"""
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS raters
FROM ({VALID_RATINGS_SQL}) GROUP BY movie_id
"""

RATINGS_BY_USER_SQL = f"""
SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT movie_id) AS movies,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ({VALID_RATINGS_SQL}) GROUP BY user_id
"""


def _genre_sql() -> str:
    from marquee.plans.catalog import CATALOG_SQL

    return f"""
WITH mg AS (SELECT DISTINCT movie_id, unnest(genre) AS genre FROM ({CATALOG_SQL}) WHERE movie_id IS NOT NULL)
SELECT genre, count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS raters
FROM ({VALID_RATINGS_SQL}) r JOIN mg USING (movie_id) GROUP BY genre
"""


RATINGS_BY_GENRE_SQL = _genre_sql()

def _genre_month_sql() -> str:
    from marquee.plans.catalog import CATALOG_SQL

    return f"""
WITH mg AS (SELECT DISTINCT movie_id, unnest(genre) AS genre FROM ({CATALOG_SQL}) WHERE movie_id IS NOT NULL),
r AS (SELECT *, CAST(date_trunc('month', {_DAY}) AS DATE) AS month FROM ({VALID_RATINGS_SQL}))
SELECT genre, month, count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS raters
FROM r JOIN mg USING (movie_id) WHERE month IS NOT NULL GROUP BY genre, month
"""


GENRE_MONTHLY_RATINGS_SQL = _genre_month_sql()

RATING_QUANTILES_SQL = f"""
WITH h AS (SELECT movie_id, rating, count(*) AS c FROM ({VALID_RATINGS_SQL}) GROUP BY movie_id, rating),
cum AS (SELECT movie_id, rating, sum(c) OVER (PARTITION BY movie_id ORDER BY rating) AS cum,
               sum(c) OVER (PARTITION BY movie_id) AS n FROM h)
SELECT movie_id, CAST(any_value(n) AS BIGINT) AS n,
       CAST(min(rating) FILTER (WHERE cum >= (n + 1) // 2) AS DOUBLE) AS p50,
       CAST(min(rating) FILTER (WHERE cum >= (9 * n + 9) // 10) AS DOUBLE) AS p90
FROM cum GROUP BY movie_id
"""

RATINGS_BY_DEMOGRAPHIC_SQL = f"""
WITH p AS (
  SELECT user_id, any_value(gender) AS gender,
         any_value(CASE WHEN age BETWEEN 1 AND 119 THEN CAST(10 * floor(age / 10) AS INTEGER) END) AS age_band,
         any_value(CASE WHEN occupation = 'Other' THEN 'other' ELSE occupation END) AS occupation
  FROM (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL)
  GROUP BY user_id HAVING count(*) = 1)
SELECT p.gender, p.age_band, p.occupation, count(*) AS ratings, avg(r.rating) AS mean_rating,
       count(DISTINCT r.user_id) AS raters
FROM ({VALID_RATINGS_SQL}) r LEFT JOIN p USING (user_id)
GROUP BY p.gender, p.age_band, p.occupation
"""

RATINGS_BY_DAY_SQL = f"""
SELECT day, count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT user_id) AS raters,
       count(DISTINCT movie_id) AS movies
FROM (SELECT *, {_DAY} AS day FROM ({VALID_RATINGS_SQL})) WHERE day IS NOT NULL GROUP BY day
"""


USER_RETENTION_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {_DAY}) AS DATE) AS month
           FROM ({VALID_RATINGS_SQL}) WHERE timestamp > 0 AND timestamp < 4102444800),
c AS (SELECT user_id, min(month) AS cohort FROM r GROUP BY user_id),
u AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months, any_value(users) AS users,
       count(*) AS active, count(*) / any_value(users) AS share
FROM r JOIN c USING (user_id) JOIN u USING (cohort) GROUP BY cohort, months
"""


def _popular_sql() -> str:
    from marquee.plans.catalog import CATALOG_SQL

    return f"""
WITH s AS (SELECT movie_id, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
           FROM ({VALID_RATINGS_SQL}) GROUP BY movie_id),
t AS (SELECT movie_id, min(title) AS title FROM ({CATALOG_SQL}) GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY raters DESC, movie_id) AS INTEGER) AS rank, s.movie_id, raters,
       mean_rating, t.title
FROM s LEFT JOIN t USING (movie_id) QUALIFY rank <= 20
"""


POPULAR_MOVIES_TOP_K_SQL = _popular_sql()

EPOCH_TO_DAY_SQL = f"SELECT DISTINCT timestamp, CAST({_DAY} AS VARCHAR) AS day FROM ratings"

TRAINING_TRIPLES_SQL = "SELECT user_id, movie_id, rating FROM ratings"

USER_HISTORY_SQL = "SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id = 123 AND movie_id IS NOT NULL"

LATEST_RATING_PER_PAIR_SQL = f"""
SELECT user_id, movie_id, rating, timestamp FROM ({VALID_RATINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1
"""

SPLIT_INGEST_SQL = f"""
SELECT user_id, movie_id, rating, timestamp, {_BUCKET.format(seed=42)} AS bucket,
       CASE WHEN {_BUCKET.format(seed=42)} < 70 THEN 'stored' ELSE 'export' END AS side
FROM ratings
"""

SPLIT_HOLDOUT_SQL = f"""
SELECT user_id, movie_id, rating, timestamp,
       CASE WHEN {_BUCKET.format(seed=43)} < 80 THEN 'train' ELSE 'test' END AS side
FROM ratings WHERE {_BUCKET.format(seed=42)} < 70
"""
