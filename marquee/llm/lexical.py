"""Ranked lexical search over all documents, term at a time with limited accumulators.

Documents are scored in batches. For each query the rarest term goes first and opens an accumulator for
every document that has it. Once the remaining terms together cannot lift a new document to the k-th
best score, no accumulator is opened any more; those that are open still get every later term, so
their scores are exact. The batches' best documents are merged by Spark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import terms
from marquee.session import stored

#: Queries answered in one pass over the documents; their terms are sent to every task.
QUERIES_A_PASS = 1000
_POSTINGS = "doc_id long, n_terms long, term array<int>, tf array<int>"
_FOUND = "query int, doc_id long, score long"


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and which terms of the vocabulary it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lengths, found, often = [], [0], [], []
            for text in batch.column(1):
                counts = Counter(terms(text.as_py()))
                sizes.append(counts.total())
                for term in counts.keys() & vocabulary.keys():
                    found.append(vocabulary[term])
                    often.append(counts[term])
                lengths.append(len(found))
            ends = pa.array(lengths, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *[pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (found, often)]],
                ["doc_id", "n_terms", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(count, _POSTINGS)


class Batch:
    """Postings of some documents by term, with what each adds to its document's score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        ids = batch.column(0)
        # Rows without an id rank behind all others.
        self.ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        length = 75 + 25 * batch.column(1).to_numpy() * n_docs // n_terms
        lists, often = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
        term = lists.flatten().to_numpy()
        doc = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        order = np.argsort(term, kind="stable")
        term, self.doc, often = term[order], doc[order], often[order]
        self.gain = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * length[self.doc]))
        self.start = np.searchsorted(term, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        has = np.flatnonzero(np.diff(self.start))
        if len(has):
            self.most[has] = np.maximum.reduceat(self.gain, self.start[has])

    def best(self, query: list[tuple[int, int]], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best documents scoring at least ``floor``; ``query`` has (term, repeats), rarest first."""
        bounds = [int(self.most[t]) * n for t, n in query]
        left = sum(bounds)
        scores = np.zeros(len(self.ids), np.int64)
        needed, opened = max(floor, 1), None
        for (t, n), bound in zip(query, bounds):
            at = slice(self.start[t], self.start[t + 1])
            doc, gain = self.doc[at], self.gain[at] * n
            if opened is None and left < needed:
                opened = scores > 0
            if opened is not None:
                keep = opened[doc]
                doc, gain = doc[keep], gain[keep]
            scores[doc] += gain  # a document has a term once, so no place repeats
            left -= bound
            if opened is None and len(scores) > k:
                needed = max(needed, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores >= needed)
        found = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[found], scores[found]


def _search(queries: list[list[tuple[int, int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Best documents per query over all batches of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries)
        for rows in batches:
            if not rows.num_rows:
                continue
            batch = Batch(rows, weights, n_docs, n_terms)
            for q, query in enumerate(queries):
                ids, scores = best[q]
                new_ids, new_scores = batch.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                if len(new_ids):
                    ids, scores = np.concatenate((ids, new_ids)), np.concatenate((scores, new_scores))
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
        number = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([none, *[pair[i] for pair in best]]) for i in range(2))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(scores)],
                                         ["query", "doc_id", "score"])

    return search


def _answer(spark: SparkSession, docs: DataFrame, items: list, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for a bounded list of items."""
    asked = [Counter(terms(item["text"])) for item in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    postings = stored(spark, _postings(docs, vocabulary), "postings").where("n_terms > 0")
    totals = postings.agg(F.count("*"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0], totals[1] or 1
    df = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # a row per query term
        df[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries = [sorted(((vocabulary[t], n) for t, n in query.items()), key=lambda q: (df[q[0]], q[0])) for query in asked]
    found = postings.mapInArrow(_search(queries, weights, n_docs, n_terms, k), _FOUND)
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "query int, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best: (item_id, rank, doc_id, score), scores above 0 only.

    Terms are runs of letters and digits. Common terms weigh less, repeats within a document add ever less, and long
    documents need more of them; the score is in whole numbers, so it does not depend on the order of
    addition. Equal scores rank by doc_id. Items are answered ``QUERIES_A_PASS`` at a time, each time in one pass
    over all documents. Null and empty texts match nothing; repeated document rows are ranked one by one,
    repeated item rows are answered once.
    """
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).distinct()
    passes = max(1, -(-asked.count() // QUERIES_A_PASS))
    parts = [_answer(spark, docs, asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p).collect(), k) for p in range(passes)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
