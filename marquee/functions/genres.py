"""Genre flags: the catalog has one text flag column per genre dictionary line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dictionary is a fixed list; refuse to inline an unexpectedly large one into a plan.
MAX_DICTIONARY_LINES = 1000


def flag_column(line_no: int) -> str:
    """Name of the catalog flag column of dictionary line ``line_no`` (g00, g01, ...)."""
    return f"g{line_no:02d}"


def genre_dictionary(genres: DataFrame) -> list[tuple[int, str]]:
    """(line_no, genre) pairs in line order.

    The dictionary is tiny and fixed, so it is read to the driver once and inlined into plans as
    literals; its size is checked first.
    """
    head = genres.select("line_no", "genre").orderBy("line_no").limit(MAX_DICTIONARY_LINES + 1)
    rows = head.collect()
    if len(rows) > MAX_DICTIONARY_LINES:
        raise ValueError(f"genre dictionary has more than {MAX_DICTIONARY_LINES} lines")
    return [(int(r["line_no"]), r["genre"]) for r in rows]


def flags_to_labels(dictionary: list[tuple[int, str]], available: set[str] | None = None) -> Column:
    """Array of the genre names whose flag is exactly '1', in dictionary line order.

    '0', '2', ' 1' and null are off. Built from ``when`` and ``array_compact``, so it stays in
    whole-stage codegen with no Python worker.
    """
    labels = [
        F.when(F.col(flag_column(n)) == F.lit("1"), F.lit(name))
        for n, name in dictionary
        if available is None or flag_column(n) in available
    ]
    if not labels:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*labels))
