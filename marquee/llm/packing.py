"""Best-fit packing of tokenized documents into fixed-length sequences, with certified bin counts.

Each partition packs its pieces by best fit, longest first. Dual-feasible functions give a lower
bound on the bins it needs; what lies above the bound, and each partition's emptiest bin, is opened
again, its pieces are exchanged between partitions and packed anew.
"""

from __future__ import annotations

import codecs
import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import stored

#: Words whose token ids a Python worker remembers, twice over: about 40 MB at most.
CACHED_WORDS = 100_000
#: Characters of text that are encoded together.
CHARS_AT_ONCE = 1 << 23
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_encoders: dict[str, WordIds] = {}
#: Byte-level vocabularies write bytes without a visible Latin-1 character as U+0100 and on, in order.
_UNSEEN = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
_BYTE_LETTERS = "".join(chr(256 + _UNSEEN.index(b)) if b in _UNSEEN else chr(b) for b in range(256))
#: A full stop or comma that belongs to a longer run of signs.
_SIGN_RUN = re.compile(r"[,.](?<=[^\w\s].|_.)\s")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids by word, encoded when first asked for, as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that drop white space and lower-case, so that words can be encoded one
    by one. Plain Latin words, nearly all, go straight to the vocabulary model, and signs after a letter
    are tokens of their own; any other word takes the tokenizer's full path. When the memory is full, the
    words of the time before are forgotten unless they are asked for again.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.before: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            if word.isalpha() and word.islower() and (word.isascii() or max(word) < "\u0250"):
                plain = word if word.isascii() else codecs.charmap_decode(word.encode(), "strict", _BYTE_LETTERS)[0]
                ids = array("I", [t.id for t in self.tokenize(plain)]).tobytes()
            else:
                ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.before = self.copy()
                self.clear()
            self[word] = ids
        return ids

    def encode(self, word: str) -> bytes:
        """The ids of a word with capitals, signs, digits or letters of other scripts."""
        lower = word.lower()
        if lower != word and lower.isalpha() and max(lower) < "\u0250":
            return self[lower]
        if "<|" not in word and (stem := word.rstrip(punctuation)) != word and stem[-1:].lower().isalpha():
            return self[stem] + self[word[len(stem):]]
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)


def _prepared(text: str | None) -> str:
    """The text with case and single signs set apart, so that fewer different words are left.

    Special tokens keep their case, and a sigma's lower case depends on its place.
    """
    text = (text or "").replace("\n", " ")
    if "<|" not in text and "\u03a3" not in text:
        text = text.lower()
        if not _SIGN_RUN.search(text):
            text = text.replace(", ", " , ").replace(". ", " . ")
    return text


def _encoded(texts: list[str], known: WordIds) -> Iterator[bytes]:
    words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    each = words.flatten().dictionary_encode()  # every different word is looked up once
    ids = [known[word] for word in each.dictionary.to_numpy(zero_copy_only=False).tolist()]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    placed = pa.LargeListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), "<u4"))).take(each.indices)
    data = placed.flatten().to_numpy().tobytes()
    limits = 4 * placed.offsets.to_numpy()[words.offsets.to_numpy()]
    for start, end in zip(limits[:-1].tolist(), limits[1:].tolist()):
        yield data[start:end]


def token_ids(texts: Iterable[str | None], tokenizer_json: str) -> Iterator[bytes]:
    """Each text's token ids as little-endian unsigned 32-bit integers; see ``WordIds`` for the tokenizers meant."""
    if tokenizer_json not in _encoders:
        _encoders[tokenizer_json] = WordIds(tokenizer_json)
    held, size = [], 0
    for text in texts:
        held.append(_prepared(text))
        size += len(held[-1])
        if size > CHARS_AT_ONCE:
            yield from _encoded(held, _encoders[tokenizer_json])
            held, size = [], 0
    if held:
        yield from _encoded(held, _encoders[tokenizer_json])


def document_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int) -> DataFrame:
    """Token pieces of at most ``length`` ids per document, each document ending in ``end_id``."""
    end = _packed([end_id])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slot = 0
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch["doc_id"], token_ids(batch["text"], tokenizer_json)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    out.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), slot))
                    slot += 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "slot"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, _PIECE + ", slot long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length when placed, longest first, into the fullest bin with room for it."""
    bins = np.empty(len(lengths), np.int64)
    rooms: list[array] = [array("q") for _ in range(capacity + 1)]
    free = 0  # bit r is set while a bin with room r exists
    used = 0
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                free &= ~(1 << room)
        else:
            room, b = capacity, used
            used += 1
        bins[i] = b
        if room > size:
            rooms[room - size].append(b)
            free |= 1 << (room - size)
    return bins


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins needed: the best of the dual-feasible functions that, for a limit e up
    to half the capacity, count lengths above capacity - e as whole bins and drop those below e."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    n, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    e = np.arange(capacity // 2 + 1)
    middle = total[capacity - e] - np.where(e > 0, total[np.maximum(e - 1, 0)], 0)
    return int((n[-1] - n[capacity - e] + -(-middle // capacity)).max())


def _pack(capacity: int, turn: int):
    """Pack one group; ``open`` marks the pieces to exchange."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins = best_fit(lengths, capacity)
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        gap = len(fill) - least_bins(lengths, capacity)
        loose = np.argsort(fill, kind="stable")[: 1 + 8 * gap]
        loose = loose[fill[loose] < capacity]
        order = np.argsort(bins, kind="stable")
        sizes = lengths[order]
        before = np.cumsum(sizes) - sizes
        first = np.concatenate(([True], np.diff(bins[order]) > 0))
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        number = (turn << 58) + (int(group["task"].iloc[0]) << 24)
        return group.assign(sequence_id=number + bins, offset=offsets, open=np.isin(bins, loose))

    return pack


def pack_pieces(spark: SparkSession, pieces: DataFrame, capacity: int, group_rows: int = 50_000, max_turns: int = 8) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (columns of ``document_pieces``)."""
    schema = _PIECE + ", slot long, task long, sequence_id long, offset long, open boolean"
    done = []
    left = pieces
    for turn in range(max_turns):
        tasks = max(1, -(-left.count() // group_rows))
        dealt = left.withColumn("task", F.pmod("slot", F.lit(tasks)).cast("long"))
        packed = stored(spark, dealt.groupBy("task").applyInPandas(_pack(capacity, turn), schema), "packed")
        last = tasks == 1 or turn == max_turns - 1
        done.append(packed if last else packed.where("not open"))
        if last:
            break
        left = packed.where("open").drop("task", "sequence_id", "offset", "open").withColumn("slot", F.xxhash64("slot", "doc_id", "piece"))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("slot", "task", "open")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Per piece of each document: where its token ids start, their checksum, and their place in a sequence.

    A null text is empty and still takes its end token. Repeated rows are packed as often as they
    occur; rows without a doc_id are packed too.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")  # sent along, so executors need no copy
    pieces = stored(spark, document_pieces(docs, tokenizer_json, length, end_id), "token-pieces")
    return pack_pieces(spark, pieces, length)
