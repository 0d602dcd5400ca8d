"""Token ids of all documents in compact binary files, in doc_id order.

A file is a row of segments, each ended by a line feed. A segment holds whole documents; all numbers are
little-endian:

    magic "PFOR", then unsigned 32-bit: bytes of the segment, documents, blocks; unsigned 64-bit: token ids
    per document: signed 64-bit doc_id (the smallest number stands for none), unsigned 64-bit place of its first id
    per block: unsigned 32-bit place of its first byte after this index
    the blocks, of 1024 ids each (the last one is filled up with its own last id)

A block is patched frame of reference: its smallest id (32 bits), the width (8 bits) and the number of exceptions (16
bits), each id's low bits above the smallest one packed at that width, then the exceptions' places (16 bits each)
and their remaining high bits (32 bits each). The width fits a percentile of the block's ids, so a few rare
tokens do not widen all others.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.packing import token_ids
from marquee.session import stored

BLOCK = 1024
#: Shares of a block's ids for which a width is tried; the one with the smallest block is taken.
PERCENTILES = (0.5, 0.75, 0.9, 0.95, 0.99, 1.0)
#: A segment is closed once it has so many ids, and a file after so many segments.
SEGMENT_IDS = 1 << 20
FILE_SEGMENTS = 8
_HEAD = struct.Struct("<4sIIIQ")
_NO_ID = -(1 << 63)


def _bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of unsigned 32-bit integers to rows of bytes, keeping the low ``width`` bits of each."""
    bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(len(values), -1, 4), axis=2, bitorder="little")
    return np.packbits(bits[:, :, :width].reshape(len(values), -1), axis=1, bitorder="little")


def _values(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``_bits``."""
    bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(packed), -1, width)
    full = np.zeros((*bits.shape[:2], 32), np.uint8)
    full[:, :, :width] = bits
    return np.packbits(full, axis=2, bitorder="little").view("<u4")[:, :, 0]


def pack_ids(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(blocks, place of each block's first byte) of unsigned 32-bit ids."""
    if not len(ids):
        return b"", np.empty(0, np.uint32)
    rows = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)).reshape(-1, BLOCK)
    low = rows.min(axis=1)
    rest = rows - low[:, None]
    # fits[w]: ids of each block that need no more than w bits.
    fits = np.stack([(rest >> np.uint32(w) == 0).sum(axis=1) for w in range(int(rest.max()).bit_length() + 1)])
    widths = np.stack([(fits < np.ceil(p * BLOCK)).sum(axis=0) for p in PERCENTILES])
    sizes = BLOCK // 8 * widths + 6 * (BLOCK - np.take_along_axis(fits, widths, axis=0))
    width = np.take_along_axis(widths, sizes.argmin(axis=0)[None], axis=0)[0]
    blocks: list[bytes] = [b""] * len(rows)
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        high = rest[at] >> np.uint32(w)
        for i, block, packed in zip(at.tolist(), high, _bits(rest[at], w)):
            odd = np.flatnonzero(block)
            blocks[i] = b"".join((struct.pack("<IBH", low[i], w, len(odd)), packed.tobytes(), odd.astype("<u2").tobytes(), block[odd].astype("<u4").tobytes()))
    ends = np.cumsum([len(b) for b in blocks])
    return b"".join(blocks), np.append(0, ends[:-1]).astype(np.uint32)


def unpack_ids(data: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of the blocks that start at the given places of ``data`` (bytes)."""
    out = np.empty((len(starts), BLOCK), np.uint32)
    starts = starts.astype(np.int64)
    head = data[starts[:, None] + np.arange(7)]
    low, width, odd = head[:, :4].copy().view("<u4")[:, 0], head[:, 4], head[:, 5:].copy().view("<u2")[:, 0]
    for w in np.unique(width).tolist():
        at = np.flatnonzero(width == w)
        size = BLOCK // 8 * w
        rest = _values(data[starts[at, None] + 7 + np.arange(size)], w) if w else np.zeros((len(at), BLOCK), np.uint32)
        for row, first, k in zip(rest, (starts[at] + 7 + size).tolist(), odd[at].tolist()):
            if k:
                row[data[first:first + 2 * k].view("<u2")] |= data[first + 2 * k:first + 6 * k].view("<u4") << np.uint32(w)
        out[at] = rest + low[at, None]
    return out.ravel()[:n]


def segment(doc_ids: list[int | None], sizes: list[int], ids: bytes) -> bytes:
    """One segment of whole documents; ``ids`` are their token ids one after another."""
    data, starts = pack_ids(np.frombuffer(ids, "<u4"))
    index = b"".join((np.array([_NO_ID if i is None else i for i in doc_ids], "<i8").tobytes(),
                      (np.cumsum(sizes) - sizes).astype("<u8").tobytes(), starts.astype("<u4").tobytes()))
    return _HEAD.pack(b"PFOR", _HEAD.size + len(index) + len(data), len(doc_ids), len(starts), len(ids) // 4) + index + data


def read_segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, place of each document's first id, ids) of every segment of a file."""
    at = 0
    while at < len(content):
        magic, size, n_docs, n_blocks, n_ids = _HEAD.unpack_from(content, at)
        if magic != b"PFOR" or content[at + size:at + size + 1] != b"\n":
            raise ValueError(f"no whole segment at byte {at}")
        place = at + _HEAD.size
        doc_ids = np.frombuffer(content, "<i8", n_docs, place)
        first = np.frombuffer(content, "<u8", n_docs, place + 8 * n_docs).astype(np.int64)
        starts = np.frombuffer(content, "<u4", n_blocks, place + 16 * n_docs)
        place += 16 * n_docs + 4 * n_blocks
        yield doc_ids, first, unpack_ids(np.frombuffer(content, np.uint8, at + size - place, place), starts, n_ids)
        at += size + 1


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every document whole, add ``end_id``, and write the ids in doc_id order to new files under ``path``."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")  # sent along, so executors need no copy
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, sizes, ids = [], [], bytearray()

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([segment(doc_ids, sizes, bytes(ids))], pa.binary())], ["segment"])

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, found in zip(batch.column(0).to_pylist(), token_ids(texts, tokenizer_json)):
                before = len(ids)
                ids += found + end
                doc_ids.append(doc_id)
                sizes.append((len(ids) - before) // 4)
                if len(ids) >= 4 * SEGMENT_IDS:
                    yield closed()
                    doc_ids, sizes, ids = [], [], bytearray()
        if doc_ids:
            yield closed()

    placed = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Spark's text writer passes the bytes on as they are and adds the line feed.
    placed.mapInArrow(encode, "segment binary").select(F.col("segment").cast("string")).write.option(
        "maxRecordsPerFile", FILE_SEGMENTS).text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files, and its ``ids`` if asked for.

    ``start`` counts the ids of all documents before it; the checksum is over the ids as little-endian unsigned
    32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                part, number = map(int, re.search(r"part-(\d+)-.*?(?:-c(\d+))?\.txt$", name).groups(default="0"))
                before = 0
                for doc_ids, first, ids in read_segments(content.as_py()):
                    ends = np.append(first[1:], len(ids))
                    each = [ids[a:b] for a, b in zip(first.tolist(), ends.tolist())]
                    columns = [np.full(len(each), part), np.full(len(each), number), pa.array(doc_ids, mask=doc_ids == _NO_ID), before + first,
                               ends - first, np.array([zlib.crc32(i) for i in each], np.int64)]
                    if with_ids:
                        columns.append(pa.array(each, pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
                    before += len(ids)

    schema = "part long, file long, doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    rows = stored(spark, files.mapInArrow(decode, schema), "token-rows")
    # Files of one part follow each other, and parts are ranges of doc_id; the driver adds up one number per part.
    sizes = rows.groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    in_part = sizes.select("part", "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("in_part"))
    totals, before = [], 0
    for row in sizes.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        totals.append((row["part"], before))
        before += row["n"]
    offsets = in_part.join(F.broadcast(spark.createDataFrame(totals, "part long, before long")), "part")
    placed = rows.join(offsets, ["part", "file"]).withColumn("start", F.col("start") + F.col("in_part") + F.col("before"))
    return placed.select(names[2:])


def token_file_round_trip(spark: SparkSession, docs: DataFrame, path: str, tokenizer_path: str) -> DataFrame:
    """Write the token files of ``docs`` under ``path`` and report each document as read back.

    A null or empty text has its end id alone. Repeated rows are written as often as they occur; rows without a
    doc_id come first.
    """
    write_token_files(docs, path, tokenizer_path)
    return read_token_files(spark, path)
