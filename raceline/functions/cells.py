"""Strict parsers for the string fields of the raw exports. Malformed values parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

# Anchor with `\z` rather than `$`, which would also accept a trailing newline.
POSITION_PATTERN = r"\A[0-9]{1,3}\z"
LAP_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def unmarked(cell: Column) -> Column:
    """Cast to string and replace the null marker with null. Empty strings are preserved."""
    return F.nullif(cell.cast("string"), F.lit(NULL_MARKER))


def is_missing(cell: Column) -> Column:
    """Return true if the value is null, an empty string or the null marker."""
    return cell.isNull() | cell.isin("", NULL_MARKER)


def null_unless_matches(cell: Column, pattern: str) -> Column:
    """Return the value as a string if it matches the regex, otherwise null."""
    text = cell.cast("string")
    return F.when(text.rlike(pattern), text)


def position(finish: Column) -> Column:
    """Parse a finishing position of one to three digits. Returns null for an unclassified car."""
    return null_unless_matches(finish, POSITION_PATTERN).cast("int")


def calendar_date(cell: Column) -> Column:
    """Parse a yyyy-MM-dd string. Returns null if it is not a valid date."""
    return null_unless_matches(cell, DATE_PATTERN).try_cast("date")


def lap_millis(lap: Column) -> Column:
    """Convert an m:ss.SSS lap time to milliseconds, using integer arithmetic to avoid precision loss."""
    minutes = F.substring_index(lap, ":", 1).try_cast("int")
    millis = (
        minutes * 60_000
        + _substring_as_int(lap, -6, 2) * 1_000
        + _substring_as_int(lap, -3, 3)
    )
    return F.when(lap.rlike(LAP_TIME_PATTERN), millis.cast("double"))


def seconds_of_day(time_str: Column) -> Column:
    """Convert an HH:mm:ss string to seconds since midnight."""
    seconds = (
        _substring_as_int(time_str, 1, 2) * 3_600
        + _substring_as_int(time_str, 4, 2) * 60
        + _substring_as_int(time_str, 7, 2)
    )
    return F.when(time_str.rlike(TIME_PATTERN), seconds)


def finite(number: Column) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def _substring_as_int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")
