"""The movie catalog: typing the raw wide rows, counting, paging and validating them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.dates import parse_release_date
from marquee.functions.genres import flag_column, flags_to_labels, genre_dictionary
from marquee.operators.users import lookup_user

CATALOG_COLUMNS = ["movie_id", "title", "release_date", "url", "genre"]


def page_order() -> list:
    """Sort keys of catalog pages: id, then title, then url, nulls first; the release date only
    breaks ties between rows equal in all three."""
    return [F.col(c).asc_nulls_first() for c in ("movie_id", "title", "url", "release_date")]


def require_size(size: int) -> None:
    """Page sizes below 1 are an error."""
    if size < 1:
        raise ValueError(f"page size must be at least 1, got {size}")


def item_catalog(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Typed catalog: one row per raw movies row (repeats kept).

    movie_id as stored, title and url untouched, release_date parsed to DATE (null when not a
    valid day-month-year), genre = names of the flags exactly '1', in dictionary line order.
    A single projection: no shuffle, no Python worker.
    """
    dictionary = genre_dictionary(genres)
    return movies.select(
        "movie_id",
        "title",
        parse_release_date(F.col("release_date")).alias("release_date"),
        "url",
        flags_to_labels(dictionary, set(movies.columns)).alias("genre"),
    )


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog with exact repeated rows removed."""
    return catalog.distinct()


def count_items(catalog: DataFrame) -> DataFrame:
    """Exact row count of the catalog (repeats counted), as one row ``items``."""
    return catalog.agg(F.count(F.lit(1)).alias("items"))


def page_count(catalog: DataFrame, size: int = 12) -> DataFrame:
    """Number of pages of ``size`` rows: ceil(rows / size), 0 for an empty catalog."""
    require_size(size)
    return catalog.agg(
        F.lit(size).cast("int").alias("size"),
        F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("bigint").alias("total_pages"),
    )


def paginate(catalog: DataFrame, page: int = 1, size: int = 12) -> DataFrame:
    """One page in (movie_id, title, url) order with its 1-based position ``pos``.

    A page below 1 is the first page. Spark plans this as a distributed top-(offset+size)
    (TakeOrderedAndProject); for deep pages use ``page_after`` instead.
    """
    require_size(size)
    page = max(1, int(page))
    skip = (page - 1) * size
    rows = catalog.orderBy(*page_order()).offset(skip).limit(size)
    # At most ``size`` rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(*page_order())
    return rows.select(
        (F.row_number().over(w) + F.lit(skip)).cast("bigint").alias("pos"), *CATALOG_COLUMNS
    )


def page_after(catalog: DataFrame, after: int | None, size: int = 12) -> DataFrame:
    """Keyset paging: the first ``size`` rows with movie_id greater than ``after``.

    The id filter reaches the Parquet scan, so a deep page costs the same as the first.
    ``after=None`` starts from the beginning.
    """
    require_size(size)
    rows = catalog if after is None else catalog.where(F.col("movie_id") > F.lit(after))
    return rows.orderBy(*page_order()).limit(size).select(*CATALOG_COLUMNS)


def browse_page(catalog: DataFrame, users: DataFrame, user_id: int, page: int = 1, size: int = 12) -> DataFrame:
    """If the user exists, one catalog page with the user's profile, page and page count.

    The profile side is at most one row (one per id) and the count one row, so both joins are
    broadcast equi-joins on the user id; an unknown user gives no rows.
    """
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    require_size(size)
    profile = lookup_user(users, user_id)
    pages = catalog.agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("bigint").alias("total_pages"))
    rows = page_after_offset(catalog, (page - 1) * size, size)
    keyed = rows.withColumn("user_id", F.lit(user_id).cast("bigint"))
    return (
        keyed.join(F.broadcast(profile), "user_id")
        .join(F.broadcast(pages.withColumn("user_id", F.lit(user_id).cast("bigint"))), "user_id")
        .select(
            *CATALOG_COLUMNS, "user_id", "age", "gender", "occupation", "zip",
            F.lit(page).cast("int").alias("page"), "total_pages",
        )
    )


def page_after_offset(catalog: DataFrame, skip: int, size: int) -> DataFrame:
    """Rows skip+1 .. skip+size in page order."""
    return catalog.orderBy(*page_order()).offset(skip).limit(size).select(*CATALOG_COLUMNS)


def movie_genres(catalog: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre): the union of genres over a movie's catalog rows."""
    return (
        catalog.where(F.col("movie_id").isNotNull())
        .select("movie_id", F.explode("genre").alias("genre"))
        .distinct()
    )


def catalog_by_genre(catalog: DataFrame, genres: DataFrame) -> DataFrame:
    """Per dictionary genre: distinct movies having it and how many of them have a release date.

    One aggregation per movie gathers the union of its genre names and whether any of its rows
    has a date, from a single scan. The set per movie is bounded by the fixed dictionary, so it
    stays small however many rows a movie has, and partial aggregation merges it map-side.
    """
    per_movie = (
        catalog.where(F.col("movie_id").isNotNull())
        .select(
            "movie_id",
            F.col("release_date").isNotNull().cast("int").alias("dated"),
            F.explode_outer("genre").alias("genre"),
        )
        .groupBy("movie_id")
        .agg(F.max("dated").alias("dated"), F.collect_set("genre").alias("genres"))
    )
    per_genre = (
        per_movie.select(F.explode("genres").alias("genre"), "dated")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"), F.sum("dated").alias("dated"))
    )
    # The dictionary is fixed and tiny: broadcasting it is bounded.
    return (
        F.broadcast(genres.select("genre"))
        .join(per_genre, "genre", "left")
        .select(
            "genre",
            F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
            F.coalesce("dated", F.lit(0)).cast("bigint").alias("dated"),
        )
    )


def validate_catalog(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct raw rows with at least one issue, issues listed in a fixed order.

    repeated_row, conflicting_id, null_title, bad_date, bad_flag, no_genre. Copies are counted
    by a grouped aggregate (partial aggregation before the shuffle); conflicting ids by a second
    aggregate over distinct rows joined back on movie_id.
    """
    dictionary = genre_dictionary(genres)
    flags = [flag_column(n) for n, _ in dictionary if flag_column(n) in movies.columns]
    grouped = movies.groupBy(*movies.columns).agg(F.count(F.lit(1)).alias("copies"))
    versions = (
        grouped.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    rows = grouped.join(versions, "movie_id", "left")
    parsed = parse_release_date(F.col("release_date"))
    flag_ok = [F.coalesce(F.col(c).isin("0", "1"), F.lit(False)) for c in flags]
    flag_on = [F.coalesce(F.col(c) == "1", F.lit(False)) for c in flags]
    all_ok = F.lit(True)
    for c in flag_ok:
        all_ok = all_ok & c
    any_on = F.lit(False)
    for c in flag_on:
        any_on = any_on | c
    issues = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated_row")),
            F.when(F.coalesce(F.col("versions"), F.lit(1)) > 1, F.lit("conflicting_id")),
            F.when(F.col("title").isNull() | (F.trim("title") == ""), F.lit("null_title")),
            F.when(
                F.col("release_date").isNotNull() & (F.col("release_date") != "") & parsed.isNull(),
                F.lit("bad_date"),
            ),
            F.when(~all_ok, F.lit("bad_flag")),
            F.when(~any_on, F.lit("no_genre")),
        )
    )
    return (
        rows.select("movie_id", "title", "release_date", "copies", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


__all__ = [
    "CATALOG_COLUMNS",
    "browse_page",
    "catalog_by_genre",
    "count_items",
    "distinct_catalog",
    "flag_column",
    "item_catalog",
    "movie_genres",
    "page_after",
    "page_count",
    "paginate",
    "validate_catalog",
]
