"""Quality rules: plain limits on word statistics, then robust multivariate outliers.

For each language and source, a minimum-covariance-determinant (MCD) estimate describes the usual
vector of transformed statistics; documents far from it by Mahalanobis distance are rejected.
Everything is built-in Spark expressions: the text is read once into a small table of statistics,
and each concentration step of the estimate is one aggregation over that table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.llm.common import BLANKS, bind
from marquee.operators.scoring import sized_broadcast
from marquee.session import stored

#: Transformed statistics, each with the least spread it is given. Most documents have no symbols
#: and no repeats, so without a floor any symbol at all would be infinitely far away.
FEATURES = {"f_length": 0.1, "f_symbols": 0.1, "f_lines": 0.2, "f_repeats": 0.2}
GROUP = ["g_lang", "g_source"]
#: Words of average text mixed into every ratio, so that short documents are not judged by noise.
PRIOR_WORDS = 20


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more in the document."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - 5), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(5)])))

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda s: F.filter(s, lambda e, k: F.coalesce(
            (F.get(s, k - 1)["h"] == e["h"]) | (F.get(s, k + 1)["h"] == e["h"]), F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last"))
        return F.aggregate(starts, start, lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(5), i - acc["last"])).alias("n"), i.alias("last")), lambda acc: acc["n"])

    return F.when(F.size(words) < 6, 0).otherwise(
        bind(windows, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(count(g))))


def word_statistics(text: Column) -> dict[str, Column]:
    """Counts over the whole text; null counts as empty. Words are runs without space or U+0009-U+000D."""
    text = F.coalesce(text, F.lit(""))
    inner = F.btrim(text, F.lit(BLANKS))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return {
        "n_words": bind(words, F.size).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, "[ \\t-\\r]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_lines": bind(lines, F.size).cast("long"),
        "n_repeat_words": bind(words, _repeat_words).cast("long"),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """(row, statistics, transformed vector, group) per document; ``row`` holds the given columns.

    Missing ``lang`` or ``source`` columns or values form a group of their own.
    """
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")) if c in docs.columns else F.lit("") for c in ("lang", "source")]
    read = docs.select(F.struct(*docs.columns).alias("row"), *[g.alias(n) for g, n in zip(group, GROUP)],
                       F.struct(*[c.alias(n) for n, c in word_statistics(F.col("text")).items()]).alias("stats"))
    # inline() keeps the optimizer from repeating the text functions in every later use.
    read = read.select("row", *GROUP, F.inline(F.array("stats")))
    n = F.col("n_words") + PRIOR_WORDS
    return read.select(
        "*",
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        F.log((F.col("word_chars") + 5 * PRIOR_WORDS) / n).alias("f_length"),
        F.sqrt(F.col("n_symbols") / n).alias("f_symbols"),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)).alias("f_lines"),
        F.sqrt(F.col("n_repeat_words") / n).alias("f_repeats"),
    )


def _chi2_cdf(x: float, df: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(df // 2))


def _chi2_quantile(q: float, df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_cdf(mid, df) < q else (low, mid)
    return high


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def with_distance(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance to the row's group; null where the group has no estimate."""
    out = rows.join(sized_broadcast(fit), GROUP, "left")
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    made = [c for c in out.columns if c not in rows.columns]
    return out.withColumn("distance", sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(FEATURES))), F.lit(0.0))).drop(*made)


def _factored(moments: DataFrame, correction: float) -> DataFrame:
    """Means and the lower Cholesky factor of the corrected covariance, from sums per group."""
    floors = list(FEATURES.values())
    out = moments.select(*GROUP, *[(F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(len(floors))],
                         *[(F.col(f"q{i}{j}") / F.col("n")).alias(f"q{i}{j}") for i, j in _pairs()])
    for i, j in _pairs():
        value = correction * (F.col(f"q{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}"))
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        if i == j:
            value = F.sqrt(F.greatest(value + floors[i] ** 2, F.lit(floors[i] ** 2 / 100)))
        else:
            value = value / F.col(f"l{j}{j}")
        out = out.withColumn(f"l{i}{j}", value)
    return out.drop(*[f"q{i}{j}" for i, j in _pairs()])


def mcd_estimate(spark: SparkSession, rows: DataFrame, support: float = 0.75, steps: int = 3) -> DataFrame:
    """Centre and covariance factor per group of the ``support`` share of rows that lie closest together.

    Starts from medians and quartile spreads. Each concentration step sums the moments per group and
    distance bin in one pass, then takes the nearest bins up to ``support``; the bins are 12 % wide,
    ties and repeated rows fall into one bin, and the result does not depend on partitioning.
    """
    names, floors = list(FEATURES), list(FEATURES.values())
    cut = _chi2_quantile(support, len(names))
    correction = support / _chi2_cdf(cut, len(names) + 2)
    quartiles = rows.groupBy(*GROUP).agg(*[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in names])
    fit = quartiles.select(
        *GROUP, *[F.col(c)[1].alias(f"m{i}") for i, c in enumerate(names)],
        *[(F.greatest((F.col(names[i])[2] - F.col(names[i])[0]) / 1.349, F.lit(floors[i])) if i == j else F.lit(0.0)).alias(f"l{i}{j}")
          for i, j in _pairs()])
    for _ in range(steps):
        fit = stored(spark, fit, "mcd-fit")
        near = with_distance(rows, fit).withColumn("bin", F.floor(8 * F.log(F.col("distance") + 1e-9)))
        binned = near.groupBy(*GROUP, "bin").agg(
            F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(names)],
            *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"q{i}{j}") for i, j in _pairs()])
        # Stored, so that rows are summed per bin before a group's few bins meet in one task.
        binned = stored(spark, binned, "mcd-bins")
        group = Window.partitionBy(*GROUP)
        before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
        chosen = binned.withColumn("before", before).withColumn("all", F.sum("n").over(group))
        sums = [c for c in binned.columns if c not in (*GROUP, "bin")]
        moments = chosen.where(F.col("before") < support * F.col("all")).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in sums])
        fit = _factored(moments, correction)
    return stored(spark, fit, "mcd-fit")


def judge(rows: DataFrame, fit: DataFrame, confidence: float = 0.9999) -> DataFrame:
    """Add ``kept``: false for rows that fail the plain limits or lie beyond the chi-square ``confidence`` distance."""
    limit = _chi2_quantile(confidence, len(FEATURES))
    usual = F.coalesce(F.col("distance") <= limit, F.lit(True))
    return with_distance(rows, fit).withColumn("kept", ~F.col("base_failed") & usual)


def document_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Statistics and verdict per document, as (doc_id, counts, base_failed, distance, kept).

    A null text counts as empty and fails the plain limits, as any text under ten words does.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    rows = stored(spark, with_statistics(docs.select(*[c for c in ("doc_id", "text", "lang", "source") if c in docs.columns]))
                  .withColumn("doc_id", F.col("row.doc_id")).drop("row"), "quality-statistics")
    fit = mcd_estimate(spark, rows.where(~F.col("base_failed")))
    return judge(rows, fit).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their columns unchanged.

    Rows within the plain limits are stored with their statistics, so each text is examined once; the
    estimate reads only the statistics of that copy.
    """
    rows = with_statistics(docs).where(~F.col("base_failed")).select("row", *GROUP, *FEATURES, "base_failed")
    rows = stored(spark, rows, "quality-rows")
    return judge(rows, mcd_estimate(spark, rows)).where("kept").select("row.*")
