"""Ranked full-text search over catalog titles (BM25 with k1 = 1.2, b = 0.75).

The catalog is turned into an inverted index: one posting per (distinct catalog row, title
token) with the token's count and the title's length, plus two collection statistics. A query
then touches only the postings of its own terms. ``write_title_index`` stores the postings
range-partitioned and sorted by term, so Parquet row-group statistics let a later query read
just the row groups that hold its terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import tokens
from marquee.operators.catalog import CATALOG_COLUMNS, distinct_catalog
from marquee.operators.ranking import global_row_number

K1 = 1.2
B = 0.75


def query_terms(spark: SparkSession, query: str) -> DataFrame:
    """Distinct tokens of the query text, tokenised by the same JVM expression as titles."""
    return (
        spark.range(1)
        .select(F.explode(F.array_distinct(tokens(F.lit(query)))).alias("term"))
        .distinct()
    )


def _documents(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with their title tokens and token count."""
    return distinct_catalog(catalog).withColumn("tokens", tokens(F.col("title"))).withColumn("dl", F.size("tokens"))


def title_postings(catalog: DataFrame) -> DataFrame:
    """One row per (distinct catalog row, distinct title token): the row, term, tf and dl."""
    docs = _documents(catalog)
    postings = docs.select(*CATALOG_COLUMNS, "tokens", "dl", F.explode(F.array_distinct("tokens")).alias("term"))
    return postings.select(
        "term", *CATALOG_COLUMNS,
        F.size(F.filter("tokens", lambda t: t == F.col("term"))).alias("tf"), "dl",
    )


def title_stats(catalog: DataFrame) -> DataFrame:
    """One row: n_docs (distinct rows whose title has a token) and their mean token count."""
    docs = _documents(catalog).where(F.col("dl") > 0)
    return docs.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def write_title_index(catalog: DataFrame, path: str) -> None:
    """Store the postings sorted by term and the collection statistics under ``path``."""
    postings = title_postings(catalog)
    postings.repartitionByRange("term").sortWithinPartitions("term").write.mode("errorifexists").parquet(
        f"{path}/postings")
    title_stats(catalog).write.mode("errorifexists").parquet(f"{path}/stats")


def read_title_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(postings, stats) of a stored title index."""
    return spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/stats")


def score_postings(postings: DataFrame, stats: DataFrame, query: str) -> DataFrame:
    """Rows sharing a token with the query, with their BM25 ``score``.

    The query's terms are a literal list, so the term filter is pushed to a stored index's
    scan; document frequencies come from the matching postings themselves (one posting per
    row and term). Only the two statistics reach the driver.
    """
    spark = postings.sparkSession
    terms = [r["term"] for r in query_terms(spark, query).collect()]
    row = stats.first()
    n_docs = F.lit(row["n_docs"] if row else 0)
    avgdl = F.lit((row["avgdl"] if row else None) or 1.0)
    hits = postings.where(F.col("term").isin(terms)) if terms else postings.limit(0)
    doc_freq = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (n_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = K1 * (1 - B + B * F.col("dl") / avgdl)
    term_score = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + norm)
    # doc_freq has one row per query term, so broadcasting it is bounded by the query length.
    scored = hits.join(F.broadcast(doc_freq), "term").withColumn("term_score", term_score)
    return scored.groupBy(*CATALOG_COLUMNS).agg(F.sum("term_score").alias("score"))


def score_titles(catalog: DataFrame, query: str) -> DataFrame:
    """BM25 scores of catalog rows for a query, building the index on the fly."""
    return score_postings(title_postings(catalog), title_stats(catalog), query)


def rank_order() -> list:
    """Result order: rounded score descending, then movie id, title and url."""
    return [F.round("score", 6).desc(), F.col("movie_id").asc_nulls_first(), F.col("title").asc_nulls_first(),
            F.col("url").asc_nulls_first()]


def rank_matches(scored: DataFrame) -> DataFrame:
    """Scored rows numbered 1.. in result order, without gathering them in one task."""
    return global_row_number(scored, rank_order(), "rank").select("rank", "movie_id", "title", "score")


def search_titles(catalog: DataFrame, query: str) -> DataFrame:
    """All matching rows ranked by round(score, 6) desc, then movie_id, then title."""
    return rank_matches(score_titles(catalog, query))


def best_title_match(catalog: DataFrame, query: str) -> DataFrame:
    """The top-ranked row of ``search_titles`` with all catalog columns, or no row."""
    return score_titles(catalog, query).orderBy(*rank_order()).limit(1).select(*CATALOG_COLUMNS, "score")


def title_words(catalog: DataFrame) -> DataFrame:
    """(word, titles): in how many distinct catalog rows each title token occurs."""
    words = distinct_catalog(catalog).select(F.explode(F.array_distinct(tokens(F.col("title")))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("titles"))


def suggest_words(words: DataFrame, k: int = 10) -> DataFrame:
    """Per beginning of any word, the ``k`` words that complete it in the most titles; ties in code point order.

    One row per (prefix, rank). A short prefix has very many words, but each task keeps only its best ``k``
    before the shuffle (a window group limit), so no prefix gathers them all.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    begun = words.select("word", "titles", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("typed"))
    begun = begun.select(F.left("word", "typed").alias("prefix"), F.col("word").alias("suggestion"), "titles")
    best = Window.partitionBy("prefix").orderBy(F.col("titles").desc(), "suggestion")
    return begun.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("prefix", "rank", "suggestion", "titles")
