"""UTC date and time arithmetic. Avoids timestamp types so that time zone conversion cannot shift a race date."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from raceline.functions.cells import seconds_of_day

SECONDS_PER_DAY = 86_400
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def unix_seconds(day: Column, clock: Column) -> Column:
    """Combine a date and an HH:mm:ss string into epoch seconds. Returns null if the time is invalid."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + seconds_of_day(clock)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Returns null outside the years 1 to 9999."""
    days = F.floor(seconds / SECONDS_PER_DAY).try_cast("int")
    return F.when(seconds.between(*EPOCH_SECONDS_RANGE), F.date_from_unix_date(days))


def utc_time(seconds: Column) -> Column:
    """Format epoch seconds as a UTC time of day (HH:mm:ss)."""

    def format_field(unit_seconds: int, modulus: int) -> Column:
        return F.lpad(
            F.floor(F.pmod(seconds, F.lit(modulus)) / unit_seconds).cast("string"),
            2,
            "0",
        )

    return F.concat(
        format_field(3_600, SECONDS_PER_DAY),
        F.lit(":"),
        format_field(60, 3_600),
        F.lit(":"),
        format_field(1, 60),
    )


def age_in_years(born: Column, day: Column) -> Column:
    """Return the age on `day` in whole 365-day years. Negative ages are also rounded down."""
    return F.floor(F.datediff(day, born) / 365).cast("int")
