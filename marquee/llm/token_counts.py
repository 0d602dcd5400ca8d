"""Token counts per section, from one encoding of each whole document.

Tokens are placed by the bytes they cover and joined to the sections' intervals, so the counts of a
document's sections add up to its token count. A token that crosses a boundary is counted where it
starts, and reported as shared.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabularies stored as rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[bytes, tuple] = {}


def _encoding(ranks: bytes):
    """(encoder, bytes per token id) for the content of a rank file, made once per worker."""
    if ranks not in _encodings:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            sizes[rank] = len(token)
        _encodings[ranks] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), sizes
    return _encodings[ranks]


def section_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the text's sections, its lines, start; a line feed ends its section."""
    return np.concatenate(([0], np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1))


def count_by_section(token_sizes: np.ndarray, starts: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Per section, the tokens that start in it and how many of those reach into a later one."""
    ends = np.cumsum(token_sizes)
    section = np.searchsorted(starts, ends - token_sizes, side="right") - 1
    limits = np.append(starts[1:], n_bytes)
    crossing = ends > limits[section]
    return (np.bincount(section, minlength=len(starts)), np.bincount(section[crossing], minlength=len(starts)))


def tokens_by_section(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, section, start, n_bytes, n_tokens, n_shared) for every line of every document.

    ``start`` and ``n_bytes`` are in UTF-8 bytes. A null or empty text has one empty section without
    tokens. Repeated rows are counted as often as they occur.
    """
    ranks = Path(ranks_path).read_bytes()  # sent along, so executors need no copy

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sizes = _encoding(ranks)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                data = text.encode("utf-8", "replace")
                starts = section_starts(data)
                tokens, shared = count_by_section(sizes[encoder.encode_to_numpy(text, disallowed_special=())], starts, len(data))
                out.append(pd.DataFrame({
                    "doc_id": pd.array([doc_id] * len(starts), "Int64"), "section": np.arange(len(starts), dtype=np.int64), "start": starts,
                    "n_bytes": np.diff(np.append(starts, len(data))), "n_tokens": tokens, "n_shared": shared}))
            if out:
                yield pd.concat(out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "doc_id long, section long, start long, n_bytes long, n_tokens long, n_shared long")
