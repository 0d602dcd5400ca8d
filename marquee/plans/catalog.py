"""Catalog jobs: typing, scalar conversions, counting, paging, validation and genre coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import iso_date_text, parse_release_date
from marquee.operators import catalog as cat
from marquee.operators import users as usr
from marquee.session import read_table


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed catalog built from the raw movies table and the genre dictionary."""
    return cat.item_catalog(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "genres"))


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalog: id, title, parsed release date, url and genre names."""
    return load_catalog(spark, tables_dir)


def flags_to_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movies row's genre flags turned into the list of genre names that are on."""
    return load_catalog(spark, tables_dir).select("movie_id", "genre")


def cast_item_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movie ids with their 32-bit form (null when out of range)."""
    ids = read_table(spark, tables_dir, "movies").select("movie_id").distinct()
    return ids.select("movie_id", F.col("movie_id").try_cast("int").alias("movie_id_int"))


def parse_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct release-date texts with their parsed DATE."""
    texts = read_table(spark, tables_dir, "movies").select("release_date").distinct()
    return texts.select("release_date", parse_release_date(F.col("release_date")).alias("parsed"))


def format_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsed release dates with their ISO text."""
    dates = load_catalog(spark, tables_dir).select("release_date").distinct()
    return dates.select("release_date", iso_date_text(F.col("release_date")).alias("iso"))


def recode_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct occupations with their recoded value."""
    occ = read_table(spark, tables_dir, "users").select("occupation").distinct()
    return occ.select("occupation", usr.recode_occupation(F.col("occupation")).alias("recoded"))


def count_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of catalog rows."""
    return cat.count_items(read_table(spark, tables_dir, "movies"))


def page_count(spark: SparkSession, tables_dir: str, size: int = 12) -> DataFrame:
    """Number of catalog pages of ``size`` rows."""
    return cat.page_count(read_table(spark, tables_dir, "movies"), size)


def paginate_items(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 12) -> DataFrame:
    """One catalog page in movie id order, with positions."""
    return cat.paginate(load_catalog(spark, tables_dir), page, size)


def paginate_by_key(spark: SparkSession, tables_dir: str, after: int | None = 100, size: int = 12) -> DataFrame:
    """The catalog page after a movie id (keyset paging)."""
    return cat.page_after(load_catalog(spark, tables_dir), after, size)


def browse_page(spark: SparkSession, tables_dir: str, user_id: int = 123, page: int = 1,
                size: int = 12) -> DataFrame:
    """A catalog page for a known user, with the profile and page count."""
    return cat.browse_page(load_catalog(spark, tables_dir), read_table(spark, tables_dir, "users"),
                           user_id, page, size)


def validate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalog rows with problems and the list of their issues."""
    return cat.validate_catalog(read_table(spark, tables_dir, "movies"), read_table(spark, tables_dir, "genres"))


def catalog_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct movies and dated movies per dictionary genre."""
    return cat.catalog_by_genre(load_catalog(spark, tables_dir), read_table(spark, tables_dir, "genres"))


# Reference SQL (DuckDB dialect) stating what each job returns, over the raw tables as views.
# The catalog is written out once and reused as a common table expression.
_FLAG_LIST = ", ".join(f"g{i:02d}" for i in range(18))
CATALOG_SQL = f"""
SELECT m.movie_id, m.title,
       CASE WHEN regexp_full_match(m.release_date,
                 '[0-9]{{1,2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
            THEN CAST(try_strptime(m.release_date, '%d-%b-%Y') AS DATE) END AS release_date,
       m.url,
       list_filter(list_transform(range(1, 19),
                   lambda i: CASE WHEN [{_FLAG_LIST}][i] = '1' THEN d.names[i] END),
                   lambda x: x IS NOT NULL) AS genre
FROM movies m, (SELECT list(genre ORDER BY line_no) AS names FROM genres) d
"""

ITEM_CATALOG_SQL = CATALOG_SQL

FLAGS_TO_LABELS_SQL = f"SELECT movie_id, genre FROM ({CATALOG_SQL})"

CAST_ITEM_ID_SQL = "SELECT DISTINCT movie_id, TRY_CAST(movie_id AS INTEGER) AS movie_id_int FROM movies"

PARSE_RELEASE_DATE_SQL = """
SELECT DISTINCT release_date,
       CASE WHEN regexp_full_match(release_date,
                 '[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
            THEN CAST(try_strptime(release_date, '%d-%b-%Y') AS DATE) END AS parsed
FROM movies
"""

FORMAT_RELEASE_DATE_SQL = f"""
SELECT DISTINCT release_date, strftime(release_date, '%Y-%m-%d') AS iso FROM ({CATALOG_SQL})
"""

RECODE_OCCUPATION_SQL = """
SELECT DISTINCT occupation, CASE WHEN occupation = 'Other' THEN 'other' ELSE occupation END AS recoded
FROM users
"""

COUNT_ITEMS_SQL = "SELECT count(*) AS items FROM movies"

PAGE_COUNT_SQL = "SELECT 12 AS size, CAST(ceil(count(*) / 12.0) AS BIGINT) AS total_pages FROM movies"

PAGINATE_ITEMS_SQL = f"""
SELECT row_number() OVER (ORDER BY movie_id NULLS FIRST, title NULLS FIRST, url NULLS FIRST,
                                   release_date NULLS FIRST) AS pos, *
FROM ({CATALOG_SQL}) QUALIFY pos <= 12
"""

PAGINATE_BY_KEY_SQL = f"""
SELECT * FROM ({CATALOG_SQL}) WHERE movie_id > 100
ORDER BY movie_id NULLS FIRST, title NULLS FIRST, url NULLS FIRST, release_date NULLS FIRST LIMIT 12
"""

BROWSE_PAGE_SQL = f"""
WITH page AS (
  SELECT * FROM ({CATALOG_SQL})
  ORDER BY movie_id NULLS FIRST, title NULLS FIRST, url NULLS FIRST, release_date NULLS FIRST LIMIT 12),
profile AS (
  SELECT * FROM users WHERE user_id = 123
  ORDER BY age NULLS FIRST, gender NULLS FIRST, occupation NULLS FIRST, zip NULLS FIRST LIMIT 1)
SELECT p.*, u.user_id, u.age, u.gender, u.occupation, u.zip, 1 AS page,
       (SELECT CAST(ceil(count(*) / 12.0) AS BIGINT) FROM movies) AS total_pages
FROM page p, profile u
"""

_FLAG_OK = " AND ".join(f"coalesce(g{i:02d} IN ('0', '1'), false)" for i in range(18))
_FLAG_ON = " OR ".join(f"coalesce(g{i:02d} = '1', false)" for i in range(18))
VALIDATE_CATALOG_SQL = f"""
WITH g AS (SELECT *, count(*) AS copies FROM movies GROUP BY ALL),
v AS (SELECT movie_id, count(*) AS versions FROM g WHERE movie_id IS NOT NULL GROUP BY movie_id),
r AS (
  SELECT g.movie_id, g.title, g.release_date, g.copies,
    list_filter([
      CASE WHEN g.copies > 1 THEN 'repeated_row' END,
      CASE WHEN coalesce(v.versions, 1) > 1 THEN 'conflicting_id' END,
      CASE WHEN g.title IS NULL OR trim(g.title) = '' THEN 'null_title' END,
      CASE WHEN g.release_date IS NOT NULL AND g.release_date <> ''
            AND NOT (regexp_full_match(g.release_date,
                 '[0-9]{{1,2}}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}')
                 AND try_strptime(g.release_date, '%d-%b-%Y') IS NOT NULL) THEN 'bad_date' END,
      CASE WHEN NOT ({_FLAG_OK}) THEN 'bad_flag' END,
      CASE WHEN NOT ({_FLAG_ON}) THEN 'no_genre' END], lambda x: x IS NOT NULL) AS issues
  FROM g LEFT JOIN v ON g.movie_id = v.movie_id)
SELECT * FROM r WHERE len(issues) > 0
"""

CATALOG_BY_GENRE_SQL = f"""
WITH c AS ({CATALOG_SQL}),
mg AS (SELECT DISTINCT movie_id, unnest(genre) AS genre FROM c WHERE movie_id IS NOT NULL),
d AS (SELECT movie_id, max(CASE WHEN release_date IS NOT NULL THEN 1 ELSE 0 END) AS dated
      FROM c WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT g.genre, count(mg.movie_id) AS movies, coalesce(sum(d.dated), 0) AS dated
FROM genres g LEFT JOIN mg ON mg.genre = g.genre LEFT JOIN d ON d.movie_id = mg.movie_id
GROUP BY g.genre
"""
