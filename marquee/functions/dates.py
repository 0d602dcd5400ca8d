"""Date expressions for catalog release dates and rating epochs, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Release dates look like 07-Mar-1983 or 7-Mar-1983: a one- or two-digit day, an English
# three-letter month abbreviation with this exact case, and a four-digit year.
RELEASE_DATE_SHAPE = r"^[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"
RELEASE_DATE_PATTERN = "d-MMM-yyyy"

SECONDS_PER_DAY = 86400
# First second of the year 10000; epochs at or after it have no four-digit-year day.
EPOCH_LIMIT = 253402300800


def parse_release_date(text: Column) -> Column:
    """Text in day-month-year form to DATE; anything else (impossible dates included) to null."""
    return F.when(
        text.rlike(RELEASE_DATE_SHAPE), F.try_to_date(text, RELEASE_DATE_PATTERN)
    )


def iso_date_text(day: Column) -> Column:
    """A DATE as ISO yyyy-MM-dd text; null stays null."""
    return F.date_format(day, "yyyy-MM-dd")


def epoch_day(epoch_seconds: Column) -> Column:
    """UTC calendar day (DATE) of epoch seconds; null when negative or beyond year 9999.

    Pure day arithmetic, so the session time zone cannot shift the result.
    """
    in_range = (epoch_seconds >= 0) & (epoch_seconds < EPOCH_LIMIT)
    return F.when(in_range, F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int")))


def epoch_day_text(epoch_seconds: Column) -> Column:
    """UTC calendar day of epoch seconds as yyyy-MM-dd text."""
    return epoch_day(epoch_seconds).cast("string")
