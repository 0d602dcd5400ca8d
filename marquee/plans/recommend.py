"""Scoring and recommendation jobs with the deployed factor tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ratings as rt
from marquee.operators import scoring as sc
from marquee.operators.affinity import liked_together
from marquee.operators.evaluation import evaluate_recommendations as evaluate
from marquee.operators.mailing import assign_offers
from marquee.operators.reasons import with_reasons
from marquee.operators.segments import fit_segments
from marquee.plans.catalog import load_catalog
from marquee.session import read_table, scratch_path, stored


def _model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "user_factors"), read_table(spark, tables_dir, "item_factors")


def als_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating row scored by the deployed model (cold-start rows dropped)."""
    uf, itf = _model(spark, tables_dir)
    return sc.als_predict(read_table(spark, tables_dir, "ratings"), uf, itf)


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the deployed model over the valid ratings it can score."""
    uf, itf = _model(spark, tables_dir)
    scored = sc.als_predict(rt.valid_ratings(read_table(spark, tables_dir, "ratings")), uf, itf)
    return sc.rmse(scored)


def als_known_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids known to the deployed model."""
    return sc.known_items(read_table(spark, tables_dir, "item_factors"))


def candidate_pairs(spark: SparkSession, tables_dir: str, user_id: int = 123) -> DataFrame:
    """One user paired with every model-known movie."""
    return sc.candidate_pairs(read_table(spark, tables_dir, "item_factors"), user_id)


def unrated_items(spark: SparkSession, tables_dir: str, user_id: int = 123) -> DataFrame:
    """Model-known movies the user has not rated."""
    return sc.unrated_items(read_table(spark, tables_dir, "item_factors"), read_table(spark, tables_dir, "ratings"),
                            user_id)


def recommend_unrated_for_user(spark: SparkSession, tables_dir: str, user_id: int = 123) -> DataFrame:
    """A prediction for every model-known movie one user has not rated."""
    uf, itf = _model(spark, tables_dir)
    return sc.score_unrated_for_user(uf, itf, read_table(spark, tables_dir, "ratings"), user_id)


def score_unrated(spark: SparkSession, tables_dir: str, users: DataFrame | Iterable[int] = range(1, 101)) -> DataFrame:
    """Predictions of every unrated model-known movie for a batch of users: ids, or a table of ``user_id``."""
    uf, itf = _model(spark, tables_dir)
    batch = users if isinstance(users, DataFrame) else spark.createDataFrame([(int(u),) for u in users], "user_id long")
    return sc.score_unrated(uf, itf, read_table(spark, tables_dir, "ratings"), batch)


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best unseen movies for every user with factors."""
    uf, itf = _model(spark, tables_dir)
    return sc.recommend_top_k(uf, itf, read_table(spark, tables_dir, "ratings"), k)


def recommend_with_titles(spark: SparkSession, tables_dir: str, user_id: int = 123, k: int = 10) -> DataFrame:
    """One user's ten best unseen movies with titles and genres."""
    uf, itf = _model(spark, tables_dir)
    return sc.recommend_with_titles(uf, itf, read_table(spark, tables_dir, "ratings"),
                                    load_catalog(spark, tables_dir), user_id, k)


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and movies the deployed model cannot score, with the rating rows affected."""
    uf, itf = _model(spark, tables_dir)
    return sc.cold_start_report(read_table(spark, tables_dir, "ratings"), uf, itf)


def recommend_new_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-k unseen movies for raters without factors, using factors folded in from their ratings."""
    uf, itf = _model(spark, tables_dir)
    return sc.recommend_new_users(read_table(spark, tables_dir, "ratings"), uf, itf, k)


def recommend_with_reasons(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every user's best unseen movies, each with the movie they liked that is most similar to it."""
    top = stored(spark, recommend_top_k(spark, tables_dir, k).select("user_id", "rank", "movie_id"), "top-lists")
    return with_reasons(top, read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "item_factors"))


def plan_mailing(spark: SparkSession, tables_dir: str, most: int = 100, k: int = 10) -> DataFrame:
    """The movie to feature in each user's mailing, from their top list, with no movie going to more than ``most`` users."""
    return assign_offers(recommend_top_k(spark, tables_dir, k), most)


def movies_liked_together(spark: SparkSession, tables_dir: str, k: int = 10, min_both: int = 5) -> DataFrame:
    """Per movie, the movies that the same users like: "people who liked this also liked", without a trained model."""
    return liked_together(read_table(spark, tables_dir, "ratings"), k, min_both)


def evaluate_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Whether users go on to like the deployed model's top lists, beside lists of the most popular movies."""
    uf, itf = _model(spark, tables_dir)
    return evaluate(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "rating_messages"), uf, itf, k)


def audience_segments(spark: SparkSession, tables_dir: str, k: int = 8, path: str | None = None) -> DataFrame:
    """Users of the deployed model grouped by taste; the segments' centres are written for assigning later users."""
    users, centres = fit_segments(read_table(spark, tables_dir, "user_factors"), k)
    centres.write.mode("overwrite").parquet(path or scratch_path(spark, "segment-centres"))
    return users


# Reference SQL (DuckDB dialect) over the raw tables as views.
_VALID = """
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5
"""
_DOT = "CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT)"

ALS_PREDICT_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, {_DOT} AS prediction
FROM ratings r JOIN user_factors u ON u.id = r.user_id JOIN item_factors i ON i.id = r.movie_id
"""

RMSE_SQL = f"""
SELECT count(*) AS rows, sqrt(avg(power(r.rating - {_DOT}, 2))) AS rmse
FROM ({_VALID}) r JOIN user_factors u ON u.id = r.user_id JOIN item_factors i ON i.id = r.movie_id
"""

ALS_KNOWN_ITEMS_SQL = "SELECT id FROM item_factors"

CANDIDATE_PAIRS_SQL = "SELECT CAST(123 AS BIGINT) AS user_id, id AS movie_id FROM item_factors"

UNRATED_ITEMS_SQL = """
SELECT id FROM item_factors
WHERE id NOT IN (SELECT movie_id FROM ratings WHERE user_id = 123 AND movie_id IS NOT NULL)
"""

RECOMMEND_UNRATED_FOR_USER_SQL = f"""
SELECT u.id AS user_id, i.id AS movie_id, {_DOT} AS als_prediction
FROM user_factors u JOIN item_factors i ON u.id = 123
WHERE i.id NOT IN (SELECT movie_id FROM ratings WHERE user_id = 123 AND movie_id IS NOT NULL)
"""

_TOP_K = f"""
SELECT u.id AS user_id,
       CAST(row_number() OVER (PARTITION BY u.id ORDER BY {_DOT} DESC, i.id) AS INTEGER) AS rank,
       i.id AS movie_id, {_DOT} AS score
FROM user_factors u JOIN item_factors i ON true
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.id AND r.movie_id = i.id)
  {{user_filter}}
QUALIFY rank <= 10
"""

RECOMMEND_TOP_K_SQL = _TOP_K.format(user_filter="")


def _with_titles_sql() -> str:
    from marquee.plans.catalog import CATALOG_SQL

    top = _TOP_K.format(user_filter="AND u.id = 123")
    return f"""
WITH t AS ({top}),
c AS (SELECT movie_id, title, genre FROM ({CATALOG_SQL})
      QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS FIRST, genre NULLS FIRST) = 1)
SELECT t.rank, t.movie_id, t.score, c.title, c.genre FROM t LEFT JOIN c USING (movie_id)
"""


RECOMMEND_WITH_TITLES_SQL = _with_titles_sql()

COLD_START_REPORT_SQL = f"""
SELECT 'user' AS side, count(DISTINCT user_id) AS ids, count(*) AS rows
FROM ({_VALID}) WHERE user_id NOT IN (SELECT id FROM user_factors)
UNION ALL
SELECT 'item', count(DISTINCT movie_id), count(*)
FROM ({_VALID}) WHERE movie_id NOT IN (SELECT id FROM item_factors)
"""

SCORE_UNRATED_SQL = f"""
SELECT u.id AS user_id, i.id AS movie_id, {_DOT} AS als_prediction
FROM user_factors u JOIN item_factors i ON u.id BETWEEN 1 AND 100
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.id AND r.movie_id = i.id)
"""

MOVIES_LIKED_TOGETHER_SQL = f"""
WITH liked AS (
  SELECT user_id, movie_id FROM ({_VALID}) GROUP BY user_id, movie_id
  HAVING max({{'t': timestamp, 'r': rating}}).r >= 4),
fans AS (SELECT movie_id, count(*) AS n FROM liked GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other_id, count(*) AS "both"
          FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          GROUP BY ALL HAVING count(*) >= 5),
scored AS (SELECT p.*, "both" / (f.n + g.n - "both") AS similarity
           FROM pairs p JOIN fans f USING (movie_id) JOIN fans g ON g.movie_id = other_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) AS INTEGER) AS rank,
       other_id, "both", similarity
FROM scored QUALIFY rank <= 10
"""

RECOMMEND_WITH_REASONS_SQL = f"""
WITH top AS ({RECOMMEND_TOP_K_SQL}),
liked AS (SELECT user_id, movie_id FROM ({_VALID}) GROUP BY user_id, movie_id HAVING max({{'t': timestamp, 'r': rating}}).r >= 4),
f AS (SELECT id, CAST(features AS DOUBLE[]) AS v, sqrt(list_dot_product(v, v)) AS length FROM item_factors),
pairs AS (SELECT t.user_id, t.rank, l.movie_id AS because,
                 CASE WHEN a.length * b.length > 0 THEN round(list_dot_product(a.v, b.v) / (a.length * b.length), 9) ELSE 0 END AS similarity
          FROM top t JOIN liked l USING (user_id) JOIN f a ON a.id = t.movie_id JOIN f b ON b.id = l.movie_id),
best AS (SELECT * FROM pairs WHERE similarity > 0
         QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY similarity DESC, because) = 1)
SELECT user_id, rank, t.movie_id, because, similarity FROM top t LEFT JOIN best USING (user_id, rank)
"""
