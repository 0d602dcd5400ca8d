"""Mixing documents to target domain weights by soft membership.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over domains.
Projected-gradient least squares then finds nonnegative rates per document whose expected tokens per
domain match the targets. Only built-in Spark expressions touch the documents; the driver sees sums
over domains, whose number is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import BLANKS, bind
from marquee.session import stored

#: Words are hashed into so many buckets, which bounds the classifier.
BUCKETS = 4096
#: The classifier learns from about this many labelled documents at most, drawn by a hash of their ids.
MAX_LABELLED = 20_000
#: Words of a text are not independent evidence; together they count as no more than this many.
EVIDENCE_WORDS = 200


def _buckets(text: Column) -> Column:
    """Bucket of each lower-cased word and of each run of signs after a word."""
    inner = F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)))
    parts = F.split(inner, r"[ \t-\r]+|(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N} \t-\r])")
    return F.when(inner == "", F.array().cast("array<int>")).otherwise(
        F.transform(parts, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def _constant(values: np.ndarray) -> Column:
    """A vector as one constant array, however long."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def _total(buckets: Column, weights: np.ndarray) -> Column:
    constant = _constant(weights)
    return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(constant, b))


def classifier(docs: DataFrame, labels: DataFrame, domains: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(log priors, log word weights by domain and bucket) from rows (doc_id, domain) of ``labels``."""
    share = min(1.0, MAX_LABELLED / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    known = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "domain")), "doc_id")
    counts = known.select("domain", F.explode(F.concat(F.array(F.lit(-1)), _buckets(F.col("text")))).alias("bucket")).groupBy("domain", "bucket").count()
    seen = np.zeros((len(domains), BUCKETS + 1))  # the last place, -1, counts documents
    for row in counts.where(F.col("domain").isin(list(domains))).collect():  # at most domains x buckets rows
        seen[list(domains).index(row["domain"]), row["bucket"]] = row["count"]
    priors = np.log((seen[:, -1] + 1) / (seen[:, -1].sum() + len(domains)))
    words = seen[:, :-1] + 0.5
    weights = np.log(words / words.sum(axis=1, keepdims=True))
    return priors, weights - weights.mean(axis=0)


def with_posteriors(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(row, n_tokens, posterior): the given columns, the number of words, and a probability per domain."""
    priors, weights = model

    def posterior(buckets: Column) -> Column:
        scale = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest(F.size(buckets), F.lit(1)))
        scores = F.array(*[F.lit(float(prior)) + scale * _total(buckets, w) for prior, w in zip(priors, weights)])
        odds = bind(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        shares = bind(odds, lambda o: F.transform(o, lambda x: x / F.aggregate(o, F.lit(0.0), lambda a, y: a + y)))
        return F.struct(F.size(buckets).cast("long").alias("n_tokens"), shares.alias("posterior"))

    return docs.select(F.struct(*docs.columns).alias("row"), F.inline(F.array(bind(_buckets(F.col("text")), posterior))))


def _rate(steps: list[np.ndarray], n_domains: int) -> Column:
    """A document's rate after the given projected steps, starting from one copy."""
    rate = F.lit(1.0)
    if steps:
        history = F.transform(F.split(F.lit(";".join(",".join(repr(float(v)) for v in s) for s in steps)), ";"),
                              lambda s: F.split(s, ",").cast("array<double>"))
        rate = F.aggregate(history, rate, lambda r, s: F.greatest(
            F.lit(0.0), r - sum((F.get("posterior", F.lit(d)) * F.get(s, F.lit(d)) for d in range(n_domains)), F.lit(0.0))))
    return rate


def document_rates(rows: DataFrame, targets: Sequence[float], tolerance: float = 1e-3, max_steps: int = 25) -> Column:
    """Rate per row of ``rows`` (n_tokens, posterior) that brings expected domain tokens to ``targets``.

    Least squares in the metric that weighs a document's change by its tokens, so that long and short
    documents of one kind get one rate. Each step is scaled by the inverse Gram matrix of the documents that
    are still in the mix, then projected to rates of zero and above; it needs one pass that returns a few sums
    per domain. Targets out of reach are met as closely as three more steps in a row still gain anything.
    """
    n = len(targets)
    p = [F.get("posterior", F.lit(d)) for d in range(n)]
    share = np.array(targets) / math.fsum(targets)
    steps: list[np.ndarray] = []
    best, kept, idle, total = math.inf, 0, 0, None
    while len(steps) <= max_steps and idle < 3:
        tokens = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(0)
        sums = rows.select(_rate(steps, n).alias("rate"), "n_tokens", "posterior").select(
            *[F.sum(F.col("rate") * F.col("n_tokens") * p[d]) for d in range(n)],
            *[F.sum(tokens * p[i] * p[j]) for i in range(n) for j in range(n)]).first()
        now, gram = np.array([v or 0.0 for v in sums[:n]]), np.array([v or 0.0 for v in sums[n:]]).reshape(n, n)
        total = now.sum() if total is None else total  # every rate is one before the first step
        if not total:
            break
        miss = np.abs(now - share * total).max() / total
        idle = 0 if miss < best - tolerance / 10 else idle + 1
        if miss < best:
            best, kept = miss, len(steps)
        if miss <= tolerance:
            break
        steps.append(np.linalg.pinv(gram, rcond=1e-9, hermitian=True) @ (now - share * total))
    return _rate(steps[:kept], n)


def _copies(rate: Column, doc_id: Column, seed: int) -> Column:
    """Whole copies whose expected number is ``rate``, decided by a hash of the id."""
    chance = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mix_rates(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float], seed: int = 42) -> DataFrame:
    """(doc_id, n_tokens, posterior per domain, rate, copies) for every document.

    ``labels`` has (doc_id, domain); ``targets`` maps each domain to its share of the mixed tokens.
    Null texts have no tokens and follow the priors. Without any tokens every rate is one.
    """
    model = classifier(docs, labels, list(targets))
    rows = stored(spark, with_posteriors(docs.select("doc_id", "text"), model).select("row.doc_id", "n_tokens", "posterior"), "posteriors")
    rated = rows.withColumn("rate", document_rates(rows, list(targets.values())))
    return rated.select("doc_id", "n_tokens", *[F.get("posterior", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(targets)],
                        "rate", _copies(F.col("rate"), F.col("doc_id"), seed).alias("copies"))


def mix_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float], seed: int = 42) -> DataFrame:
    """The rows of ``docs``, each as often as its rate asks (see ``mix_rates``); copies keep their id."""
    model = classifier(docs, labels, list(targets))
    rows = stored(spark, with_posteriors(docs, model), "posteriors")
    rates = document_rates(rows, list(targets.values()))
    copies = _copies(rates, F.col("row.doc_id"), seed)
    return rows.select("row", copies.alias("copies")).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
