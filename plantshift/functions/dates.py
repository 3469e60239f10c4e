"""Order date and calendar month expressions, independent of the session time zone and time parser policy."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"


def parse_day_first(text: Column) -> Column:
    """Parse a day-first date such as ``07-03-2025`` or ``7-3-2025``; null for other formats and invalid dates."""
    day = F.substring_index(text, "-", 1)
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    year = F.substring_index(text, "-", -1)
    return F.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def is_bad_date(text: Column) -> Column:
    """Return true if a date is present but cannot be parsed. Null and empty strings are missing, not invalid."""
    return text.isNotNull() & (text != "") & parse_day_first(text).isNull()


def year_month(timestamp: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as its calendar month, e.g. ``2025-03``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def is_before(timestamp: Column, cutoff_date: str) -> Column:
    """Return true if a ``timestamp_ntz`` is before the start of an ISO date such as ``2025-01-01``."""
    return timestamp < F.lit(date.fromisoformat(cutoff_date).isoformat()).cast(
        "timestamp_ntz"
    )
