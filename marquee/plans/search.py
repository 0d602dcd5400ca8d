"""Title search jobs over the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import search as srch
from marquee.plans.catalog import CATALOG_SQL, load_catalog


def search_titles(spark: SparkSession, tables_dir: str, query: str = "night river") -> DataFrame:
    """Catalog rows matching any query word, ranked by BM25 relevance."""
    return srch.search_titles(load_catalog(spark, tables_dir), query)


def best_title_match(spark: SparkSession, tables_dir: str, query: str = "night river") -> DataFrame:
    """The single most relevant catalog row for a title query, or nothing."""
    return srch.best_title_match(load_catalog(spark, tables_dir), query)


def catalog_search_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every beginning a user may type into the title search box, the title words that complete it."""
    return srch.suggest_words(srch.title_words(load_catalog(spark, tables_dir)), k)


# Reference SQL (DuckDB dialect) for the default query 'night river'.
_SCORED = f"""
WITH docs AS (
  SELECT *, regexp_extract_all(lower(coalesce(title, '')), '[\\p{{L}}\\p{{N}}]+(?:''\\p{{L}}+)*') AS toks
  FROM (SELECT DISTINCT * FROM ({CATALOG_SQL}))),
stats AS (SELECT count(*) AS n_docs, avg(len(toks)) AS avgdl FROM docs WHERE len(toks) > 0),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('night river'), '[\\p{{L}}\\p{{N}}]+(?:''\\p{{L}}+)*')) AS term),
hits AS (SELECT d.movie_id, d.title, d.release_date, d.url, d.genre, d.toks, q.term
         FROM docs d JOIN q ON list_contains(d.toks, q.term)),
df AS (SELECT term, count(*) AS df FROM hits GROUP BY term)
SELECT h.movie_id, h.title, h.release_date, h.url, h.genre,
       sum(ln(1 + (s.n_docs - df.df + 0.5) / (df.df + 0.5))
           * len(list_filter(h.toks, lambda x: x = h.term)) * 2.2
           / (len(list_filter(h.toks, lambda x: x = h.term))
              + 1.2 * (0.25 + 0.75 * len(h.toks) / s.avgdl))) AS score
FROM hits h JOIN df USING (term), stats s
GROUP BY h.movie_id, h.title, h.release_date, h.url, h.genre
"""

SEARCH_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY round(score, 6) DESC, movie_id NULLS FIRST, title NULLS FIRST, url NULLS FIRST)
         AS rank, movie_id, title, score
FROM ({_SCORED})
"""

BEST_TITLE_MATCH_SQL = f"""
SELECT movie_id, title, release_date, url, genre, score FROM ({_SCORED})
ORDER BY round(score, 6) DESC, movie_id NULLS FIRST, title NULLS FIRST, url NULLS FIRST LIMIT 1
"""

CATALOG_SEARCH_SUGGESTIONS_SQL = f"""
WITH words AS (
  SELECT word, count(*) AS titles
  FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{N}}]+(?:''\\p{{L}}+)*'))) AS word
        FROM (SELECT DISTINCT * FROM ({CATALOG_SQL})))
  GROUP BY word)
SELECT substring(word, 1, n) AS prefix,
       CAST(row_number() OVER (PARTITION BY substring(word, 1, n) ORDER BY titles DESC, word) AS INTEGER) AS rank,
       word AS suggestion, titles
FROM (SELECT word, titles, unnest(range(1, length(word) + 1)) AS n FROM words)
QUALIFY rank <= 10
"""
