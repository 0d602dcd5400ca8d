"""Language-model scores by prediction by partial matching (PPM) over bytes.

Training documents give a trie of byte contexts: how often each byte followed each context of up to
``ORDER`` bytes. A byte unseen after a context escapes to the next shorter one, with a probability that
depends on how many different bytes followed, and bytes that the longer context would have predicted
are excluded there. A document's score sums the log probabilities of its bytes and its end.

The trie grows with the corpus, so it is never sent anywhere whole. Documents are dealt to buckets of
bounded size; each bucket asks for the contexts and words it holds, in sorted blocks, one for each
shard of the trie, and gets just their values back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import stored

ORDER = 5
#: A byte that no UTF-8 text holds: it stands before and after every text.
_EDGE = 0xFF
_SLICE_BYTES = 1 << 21
#: Kinds of keys that a bucket asks for.
_CONTEXT, _WORD, _SHORT = 0, 1, 2


def context_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(code, text number) for every byte and end: the ``ORDER`` bytes before it and itself, as one integer."""
    edge = bytes([_EDGE])
    data = np.frombuffer(b"".join([edge * ORDER + t + edge for t in texts]) + edge * ORDER, np.uint8).astype(np.int64)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    code = np.zeros(len(data) - ORDER, np.int64)
    for k in range(ORDER + 1):
        code = (code << 8) | data[k: len(code) + k]
    owner = np.repeat(np.arange(len(texts)), sizes)
    return code[np.arange(sizes.sum()) + ORDER * owner], owner


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct word hashes, word as index into them, text number); A-Z are lower-cased, blanks are ASCII."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    owner, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    coded = pc.filter(words, real).dictionary_encode()
    digest = xxhash.xxh64_intdigest
    keys = np.array([digest(w) for w in coded.dictionary.to_pylist()], np.uint64).view(np.int64)
    return keys, coded.indices.to_numpy(zero_copy_only=False), pc.filter(owner, real).to_numpy(zero_copy_only=False)


def _slices(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        if held and size + len(text) > _SLICE_BYTES:
            yield first, held
            held, size, first = [], 0, i
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def _shard(kind: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """Contexts that share their last three bytes lie in one shard, so shorter contexts are whole there."""
    place = (keys >> 8) & 0xFFFFFF if kind == _CONTEXT else keys
    return ((place * 0x5851F42D4C957F2D) >> 33) % shards


def _by_shard(keys: np.ndarray, kind: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """(order of sorted keys by shard, where each shard's block ends)."""
    shard = _shard(kind, keys, shards)
    return np.argsort(shard, kind="stable"), np.cumsum(np.bincount(shard, minlength=shards))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct keys, their summed counts)."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _encoded(texts: list[str]) -> list[bytes]:
    return [t.encode("utf-8", "replace") for t in texts]


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which compress well."""
    return np.diff(keys, prepend=0).astype("<i8").tobytes()


def _unpacked(block: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(block, "<i8"))


def _bucket_counts(shards: int):
    """What one bucket holds, by kind and shard, with the counts in training documents."""

    def count(docs: pd.DataFrame) -> pd.DataFrame:
        found: dict[int, tuple[list, list]] = {_CONTEXT: ([], []), _WORD: ([], [])}
        for held_out, part in docs.groupby("held_out"):
            for _, texts in _slices(part["text"]):
                keys, index, _ = word_keys(texts)
                for kind, k, n in ((_CONTEXT, *np.unique(context_codes(_encoded(texts))[0], return_counts=True)),
                                   (_WORD, keys, np.bincount(index, minlength=len(keys)))):
                    found[kind][0].append(k)
                    found[kind][1].append(n * (not held_out))
        found = {kind: _summed(*map(np.concatenate, parts)) for kind, parts in found.items()}
        found[_SHORT] = _summed(found[_CONTEXT][0] & 0xFFFFFF, found[_CONTEXT][1])
        out = []
        for kind, (keys, counts) in found.items():
            order, ends = _by_shard(keys, kind, 1 if kind == _SHORT else shards)
            distinct, n = keys[order], counts[order].astype("<i4")
            for shard, (a, b) in enumerate(zip(np.concatenate(([0], ends)), ends)):
                if b > a:
                    out.append((kind, shard, _packed(distinct[a:b]), n[a:b].tobytes()))
        return pd.DataFrame(out, columns=["kind", "shard", "keys", "counts"]).assign(bucket=docs["bucket"].iloc[0])

    return count


def log_probabilities(codes: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each code after its context.

    ``codes`` holds, with their training counts, all codes that share the three bytes before the last;
    ``short`` does so for the three-byte codes of the whole corpus, from which shorter contexts follow.
    """
    score, done = np.zeros(len(codes)), np.zeros(len(codes), bool)
    longer = None
    for order in range(ORDER, -1, -1):
        mask = (1 << (8 * (order + 1))) - 1
        given, weights = (codes, counts) if order > 2 else (short, short_counts)
        key, place = np.unique(given & mask, return_inverse=True)
        n = np.bincount(place, weights=weights, minlength=len(key))
        context, at = np.unique(key >> 8, return_inverse=True)
        own = codes & mask
        here, mine = n[np.searchsorted(key, own)], np.searchsorted(context, own >> 8)
        total = np.bincount(at, weights=n)[mine]
        kinds = np.bincount(at, weights=n > 0)[mine]
        if longer:  # what the longer context predicts is excluded here
            long_key, long_at, place = longer
            total = total - np.bincount(long_at, weights=n[np.searchsorted(key, long_key & mask)], minlength=place.max() + 1)[place]
            kinds = kinds - np.bincount(long_at, minlength=place.max() + 1)[place]
        weight = np.maximum(total + kinds, 1)
        hit = ~done & (here > 0)
        score[hit] += np.log10(here[hit] / weight[hit])
        done |= hit
        escape = ~done & (kinds > 0)
        score[escape] += np.log10(kinds[escape] / weight[escape])
        longer = key[n > 0], at[n > 0], mine
    score[~done] -= np.log10(256 - np.count_nonzero(n))
    return score


def _shard_values(short: np.ndarray, short_counts: np.ndarray):
    """Answer all buckets' questions to one shard: log probabilities of contexts, counts of words."""

    def value(asked: pd.DataFrame) -> pd.DataFrame:
        blocks = [_unpacked(b) for b in asked["keys"]]
        distinct, place = np.unique(np.concatenate(blocks), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([np.frombuffer(c, "<i4") for c in asked["counts"]]))
        is_word = asked["kind"].iloc[0] == _WORD
        values = counts if is_word else log_probabilities(distinct, counts, short, short_counts)
        ends = np.cumsum([len(b) for b in blocks])
        parts = np.split(values.astype("<f4")[place], ends[:-1])
        seen = np.zeros(len(parts), np.int64)
        seen[0] = np.count_nonzero(counts) * is_word
        return pd.DataFrame({"bucket": asked["bucket"], "kind": asked["kind"], "shard": asked["shard"], "known_words": seen,
                             "data": [p.tobytes() for p in parts]})

    return value


def _bucket_scores(shards: int, end_count: int, tokens: int, known_words: int):
    """Score one bucket's documents with the values it asked for."""

    def score(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        total, base, n_words, n_known = (np.zeros(len(docs)) for _ in range(4))
        answers = answers.sort_values("shard")

        def answered(kind: int, keys: list[np.ndarray]) -> list[np.ndarray]:
            """The values of each slice's distinct keys."""
            distinct = np.unique(np.concatenate(keys))
            values = np.empty(len(distinct))
            values[_by_shard(distinct, kind, shards)[0]] = np.frombuffer(b"".join(answers["data"][answers["kind"] == kind]), "<f4")
            return [values[np.searchsorted(distinct, k)] for k in keys]

        slices = []
        for first, texts in _slices(docs["text"]):
            codes, owner = context_codes(_encoded(texts))
            keys, place = np.unique(codes, return_inverse=True)
            slices.append((first, keys, place.astype(np.int32), np.flatnonzero(np.diff(owner, prepend=-1))))
        for (first, _, place, starts), values in zip(slices, answered(_CONTEXT, [keys for _, keys, _, _ in slices])):
            total[first:first + len(starts)] = np.add.reduceat(values[place], starts)  # every text has its end at least
        words = [(first, *word_keys(texts)) for first, texts in _slices(docs["text"])]
        for (first, _, index, owner), counts in zip(words, answered(_WORD, [keys for _, keys, _, _ in words])):
            each = counts[index]
            base += np.bincount(owner + first, weights=np.log10(each + 1), minlength=len(docs))
            n_words += np.bincount(owner + first, minlength=len(docs))
            n_known += np.bincount(owner + first, weights=each > 0, minlength=len(docs))
        n = n_words.astype(np.int64) + 1
        return pd.DataFrame({
            "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": n, "n_known": n_known.astype(np.int64) + (end_count > 0),
            "train_tokens": tokens, "base_score": base + np.log10(end_count + 1) - n * np.log10(tokens + known_words + 1), "score": total})

    return score


def _counted(kind: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                n = np.frombuffer(counts, "<i4").astype(np.int64)
                yield pd.DataFrame({"key": _unpacked(keys), "n": n} if kind == _SHORT else {"key": [0], "n": [n.sum()]})

    return count


def score_documents(spark: SparkSession, docs: DataFrame, bucket_bytes: int = 24 << 20) -> DataFrame:
    """log10 probability of every whole text, beside that of a word model with add-one smoothing.

    ``docs`` has doc_id, text and held_out; both models learn from the rows that are not held out. A
    null text is empty and has its end only. ``base_score`` counts words and one end per text. Words
    are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.select(F.sum(F.octet_length("text").cast("long")), F.sum((~F.col("held_out")).cast("long"))).first()
    buckets, end_count = 1 + int(size[0] or 0) // bucket_bytes, int(size[1] or 0)
    dealt = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int")).repartition(buckets, "bucket")
    asked = stored(spark, dealt.groupBy("bucket").applyInPandas(
        _bucket_counts(buckets), "kind int, shard int, keys binary, counts binary, bucket int"), "bucket-counts")
    count = lambda kind: asked.where(F.col("kind") == kind).mapInPandas(_counted(kind), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    short = count(_SHORT).toPandas().sort_values("key")  # codes of three bytes: at most 2^24, some ten thousand in practice
    tokens = sum(row["n"] for row in count(_WORD).collect()) + end_count
    answers = stored(spark, asked.where(F.col("kind") != _SHORT).groupBy("kind", "shard").applyInPandas(
        _shard_values(short["key"].to_numpy(np.int64), short["n"].to_numpy(float)), "bucket int, kind int, shard int, known_words long, data binary"), "bucket-values")
    known_words = int(answers.agg(F.sum("known_words")).first()[0] or 0) + (end_count > 0)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInPandas(
        _bucket_scores(buckets, end_count, tokens, known_words), schema)
