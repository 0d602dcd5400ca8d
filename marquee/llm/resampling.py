"""Importance resampling: draw the documents that look most like a target collection.

Words are hashed into buckets, and a bucket's gain is how much more frequent it is in the target than in the
documents. A document's weight is its mean gain; with a Gumbel draw from its id added, the highest
scores are a sample without replacement in proportion to the weights. The score from which documents are drawn is
found by counting, so no sort of all documents is needed: only the drawn ones are sorted, for their ranks.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import terms
from marquee.operators.ranking import global_row_number
from marquee.session import stored

#: Thresholds counted in one pass.
_CUTS = 15


def _features(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(number of words, bucket, count) of the runs of one to ``longest`` consecutive words."""
    words = terms(text)
    counts = Counter(words)
    for n in range(2, longest + 1):
        counts.update(b" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return len(words), np.fromiter(map(crc32, counts), np.int64, len(counts)) % buckets, np.fromiter(counts.values(), np.int64, len(counts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                _, at, n = _features(text.as_py(), longest, buckets)
                np.add.at(total, at, n)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most a row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source, both smoothed by one."""
    in_source, in_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _scored(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) per document."""

    def chance(doc_id: int | None) -> int:
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words, at, n = _features(text.as_py(), longest, len(gains))
                total = int(n.sum())
                weight = int((gains[at] * n).sum()) // total if total else 0
                out.append((n_words, total, weight, weight + chance(doc_id)))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def threshold(rows: DataFrame, value: Column, wanted: int) -> int:
    """The greatest whole number that at least ``wanted`` (one or more) values of ``rows`` reach.

    The range is narrowed by exact counts over all rows, at several cuts in each pass.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + max(1, (high - low) * i // (_CUTS + 1)) for i in range(1, _CUTS + 2)})
        reached = rows.agg(*[F.count_if(value >= cut) for cut in cuts]).first()
        low, high = (max([low, *[c for c, n in zip(cuts, reached) if n >= wanted]]),
                     min([high, *[c - 1 for c, n in zip(cuts, reached) if n < wanted]]))
    return low


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document; rank is null for those not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down: those
    with the highest scores, equal ones by smaller doc_id. A null text has no words. Rows without an id come
    last among equal scores, and repeated rows are documents of their own.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    rows = stored(spark, _scored(docs, gains, longest, seed), "importance-scores")
    enough = rows.where(F.col("n_words") >= min_words)
    wanted = percent * enough.count() // 100
    out = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return rows.select(*out, undrawn)
    cutoff = threshold(enough, F.col("score"), wanted)
    # Complements turn "smaller id first" into "greater value first" without overflow.
    place = F.bitwise_not(F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max)))
    tied = enough.where(F.col("score") == cutoff)
    last = threshold(tied, place, wanted - enough.where(F.col("score") > cutoff).count())
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (place >= last)))
    ranked = global_row_number(rows.where(drawn).select(*out), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    # Repeated rows at the cutoff may be more than are wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.select(*out, "rank").unionByName(rows.where(~drawn).select(*out, undrawn))
