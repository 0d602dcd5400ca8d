"""Title tokens for full-text search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters or digits, optionally followed by apostrophe-letter groups
# (so "director's" is one token). No stemming, stop words or accent folding.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)*"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order, repeats kept; an empty array for null text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )
