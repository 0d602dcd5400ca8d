"""Repeated runs of lines, found by winnowing over line hashes.

Of every window of ``min_run`` consecutive lines the smallest hash is a fingerprint, so two copies
of a run that long always share one. A long line is a run by itself, with a fingerprint of its own.
Fingerprints that occur more than once are extended both ways by the neighbouring lines they carry;
every run but the first in (doc_id, line) order is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import BLANKS
from marquee.session import stored

#: A line of more words than this is a passage, and counts as a run whatever its neighbours are.
LONG_LINE_WORDS = 50
_KEY = ["doc_id", "text_hash"]


def line_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line numbers, hashes, whether long) of the lines that are not blank; blanks around a line do not matter."""
    lines = [(i, s.encode("utf-8", "replace")) for i, line in enumerate((text or "").split("\n")) if (s := line.strip(BLANKS))]
    digest = xxhash.xxh64_intdigest
    return (np.array([i for i, _ in lines], np.int32),
            np.array([digest(s) for _, s in lines], np.uint64).view(np.int64),
            np.array([len(s) > 2 * LONG_LINE_WORDS and len(s.split()) > LONG_LINE_WORDS for _, s in lines], bool))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every window of consecutive hashes, the first of equals."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _fingerprints(docs: DataFrame, min_run: int) -> DataFrame:
    """A row per fingerprint with the runs of ``min_run`` lines around it: (place of the run, its line numbers, its hashes).

    A long line adds a row of its own, whose fingerprint is the complement of its hash.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"]):
                lines, hashes, long = line_hashes(text)
                for at in winnow(hashes, min_run).tolist():
                    first, end = max(0, at - min_run + 1), min(len(hashes), at + min_run)
                    out.append((hashes[at], doc_id, text_hash, first, lines[first:end].tolist(), hashes[first:end].tolist()))
                for at in np.nonzero(long)[0].tolist():
                    out.append((~hashes[at], doc_id, text_hash, at, [int(lines[at])], [int(hashes[at])]))
            yield pd.DataFrame(out, columns=["fingerprint", *_KEY, "first", "lines", "hashes"]).astype({"doc_id": "Int64"})

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return keyed.mapInPandas(of, "fingerprint long, doc_id long, text_hash long, first long, lines array<int>, hashes array<long>")


def repeated_lines(spark: SparkSession, docs: DataFrame, min_run: int = 2) -> DataFrame:
    """(doc_id, text_hash, removed): numbers of the lines that repeat an earlier run, per document that has any."""
    found = stored(spark, _fingerprints(docs, min_run), "line-fingerprints")
    often = found.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    length = F.least(F.size("hashes"), F.lit(min_run))  # one for a long line by itself
    runs = found.join(often, "fingerprint", "left_semi").select(*_KEY, "first", "lines", "hashes", length.alias("length"), F.posexplode(
        F.sequence(F.lit(0), F.size("hashes") - length)).alias("shift", "at"))
    runs = runs.select(
        F.xxhash64(F.slice("hashes", F.col("at") + 1, F.col("length"))).alias("run"),
        F.struct("doc_id", "text_hash", (F.col("first") + F.col("at")).alias("place")).alias("where"),
        F.slice("lines", F.col("at") + 1, F.col("length")).alias("lines")).distinct()
    runs = stored(spark, runs, "line-runs")
    # Stored, so that both sides of the join are plain shuffles, of which Spark can split a very common run.
    earliest = stored(spark, runs.groupBy("run").agg(F.min("where").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-runs")
    later = runs.join(earliest, "run").where(~F.col("where").eqNullSafe(F.col("kept")))
    return later.select("where.doc_id", "where.text_hash", F.explode("lines").alias("line")).groupBy(*_KEY).agg(
        F.sort_array(F.collect_set("line")).alias("removed"))


def _without(text: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(t: str | None, lines) -> str | None:
        if t is None or lines is None:
            return t
        gone = set(lines.tolist())
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([cut(t, r) for t, r in zip(text, removed)], dtype=object)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, min_run: int = 2) -> DataFrame:
    """``docs`` with ``text`` cleared of repeated runs, and ``n_lines_removed`` (long) added.

    A null text stays null. Rows equal in doc_id and text are one document and lose the same lines.
    Only runs of at least ``min_run`` lines, and single lines of more than ``LONG_LINE_WORDS`` words,
    count; blank lines neither make nor break a run.
    """
    removed = stored(spark, repeated_lines(spark, docs, min_run), "removed-lines").select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "removed")
    match = F.col("row.doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("row.text") == F.col("_hash"))
    # One kind of join at every size: texts are shuffled once, however many lines are removed.
    joined = docs.select(F.struct("*").alias("row")).join(removed.hint("merge"), match, "left")
    cut = F.pandas_udf(_without, "string")(F.col("row.text"), F.col("removed"))
    kept = [cut.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_removed"]
    return joined.select(*kept, F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_lines_removed"))
