"""Date repair and features. Timestamps are naive, and the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shortlist.functions.text import parse_strictly

# Reference (year, month) for recency. The following month has index 1.
RECENCY_EPOCH = (2012, 12)
# Check-in strings with this suffix are invalid and are replaced with `REPLACEMENT_DATE`.
INVALID_DATE_SUFFIX = "00"
REPLACEMENT_DATE = "2015-12-31"
# Fill value for missing dates and timestamps in model features.
MISSING_DATE = "1970-01-01"

SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd, returning null for malformed or invalid dates."""
    return parse_strictly(text, DateType())


def repair_date(
    text: Column, suffix: str = INVALID_DATE_SUFFIX, replacement: str = REPLACEMENT_DATE
) -> Column:
    """Replace date strings that end in `suffix`, such as day 00, with `replacement`."""
    return F.when(text.endswith(suffix), replacement).otherwise(text)


def month_index(timestamp: Column, epoch: tuple[int, int] = RECENCY_EPOCH) -> Column:
    """Count calendar months from `epoch` to `timestamp`; zero or negative up to the epoch."""
    year, month = epoch
    return F.year(timestamp) * 12 + F.month(timestamp) - (year * 12 + month)


def month_start(index: Column, epoch: tuple[int, int] = RECENCY_EPOCH) -> Column:
    """Return the first day of the month with the given `month_index`."""
    year, month = epoch
    return F.add_months(F.lit(f"{year:04d}-{month:02d}-01").cast("date"), index)


def stay_duration(check_in: Column, check_out: Column) -> Column:
    """Return the days from check-in to check-out; negative if check-out comes first."""
    return F.datediff(check_out, check_in).cast("double")


def lead_time(search_time: Column, check_in: Column) -> Column:
    """Return fractional days from the search to 00:00 of check-in; negative on the same day."""
    # Computed from date and time fields because `timestampdiff` uses the session time zone and is
    # off by an hour for timestamps in a daylight saving gap.
    whole_days = F.datediff(check_in, search_time.cast("date")).cast("long")
    second_of_day = (
        F.hour(search_time) * 3600 + F.minute(search_time) * 60 + F.second(search_time)
    )
    return (whole_days * SECONDS_PER_DAY - second_of_day) / SECONDS_PER_DAY


def extract_date_parts(search_time: Column, check_in: Column) -> dict[str, Column]:
    """Extract the month and day of check-in, and the month, day and hour of the search."""
    return {
        "ci_month": F.month(check_in),
        "ci_day": F.dayofmonth(check_in),
        "bk_month": F.month(search_time),
        "bk_day": F.dayofmonth(search_time),
        "bk_hour": F.hour(search_time),
    }
