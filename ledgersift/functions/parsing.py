"""Parse numbers and timestamps from strings. Malformed input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cast to double validates the syntax. This rejects the other forms it accepts: `NaN`, `5d`, `0x1p3`.
_DECIMAL_CHARS_PATTERN = r"^[0-9.+\-eE ]*+\z"

# Day-first `d-M-yyyy H:m`, with optional padding. Other input matches the last branch and leaves the groups empty.
_DAY_FIRST_TIME_PATTERN = (
    r"(?s)^(?: *(\d\d?)-(\d\d?)-(?!0000)(\d{4}) (\d\d?:\d\d?) *\z|.*)"
)

BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_BAR_TIME_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def is_finite(value: Column) -> Column:
    """Return whether `value` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def remove_commas(text: Column) -> Column:
    """Remove all commas from `text`."""
    return F.replace(text, F.lit(","), F.lit(""))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces. May overflow to infinity."""
    return F.when(text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double"))


def parse_strict_amount(text: Column) -> Column:
    """Parse a finite decimal number, rejecting commas."""
    return finite_or_null(parse_decimal(text))


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number, ignoring all commas: `1,234.50` is 1234.5 and `1.234,56` is 1.23456."""
    return parse_strict_amount(remove_commas(text))


def parse_transaction_time(text: Column) -> Column:
    """Parse a valid `d-M-yyyy H:m` string as `TIMESTAMP_NTZ`, allowing only spaces around it."""
    return F.regexp_replace(text, _DAY_FIRST_TIME_PATTERN, "$3-$2-$1 $4").try_cast(
        "timestamp_ntz"
    )


def parse_bar_time(text: Column, time_format: str = BAR_TIME_FORMAT) -> Column:
    """Parse a valid timestamp string as `TIMESTAMP_NTZ` using a Spark datetime pattern."""
    if time_format == BAR_TIME_FORMAT:
        # A cast supports whole-stage codegen, unlike the parser used for other patterns.
        return F.when(text.rlike(_BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    # `to_timestamp_ntz` raises on malformed input, and `try_to_timestamp` applies the session time zone.
    return F.from_csv(
        text,
        "time timestamp_ntz",
        {"timestampNTZFormat": time_format, "sep": "\t", "quote": ""},
    )["time"]
