"""Strict parsing of string fields.

Spark's casts accept padding, signs, exponents and partial dates. Input data must match exact
formats, so each cast is guarded by a regex and returns null for anything else.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

INTEGER = "-?[0-9]+"
FRACTION = "[.][0-9]+"
DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP = DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
NOT_YEAR_ZERO = "(?!0000)"

FORMAT_PATTERNS = {
    "integer": INTEGER,
    "decimal": INTEGER + FRACTION,
    "date": DATE,
    "timestamp": TIMESTAMP,
}


def matches(text: Column, pattern: str) -> Column:
    """Check that `pattern` matches all of `text`, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty, malformed or out of range."""
    match data_type:
        case StringType():
            return F.when(text != "", text)
        case IntegralType():
            return F.when(
                matches(text, INTEGER), text.try_cast(data_type.simpleString())
            )
        case DoubleType():
            value = text.try_cast("double")
            is_well_formed = matches(text, f"{INTEGER}(?:{FRACTION})?")
            return F.when(is_well_formed & (F.abs(value) < math.inf), value)
        case DateType():
            return F.when(matches(text, NOT_YEAR_ZERO + DATE), text.try_cast("date"))
        case TimestampNTZType():
            return F.when(
                matches(text, NOT_YEAR_ZERO + TIMESTAMP), text.try_cast("timestamp_ntz")
            )
    raise TypeError(f"no strict text form is defined for {data_type.simpleString()}")


def infer_value_format(text: Column) -> Column:
    """Classify `text` as 'empty', a `FORMAT_PATTERNS` key, or 'text'. Ranges aren't checked."""
    value_format = F.when(text == "", "empty")
    for name, pattern in FORMAT_PATTERNS.items():
        value_format = value_format.when(matches(text, pattern), name)
    return value_format.otherwise("text")
