"""Extract values from race report HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels at the start of a report's weather paragraphs.
WEATHER_LABEL = "Weather: "
AIR_TEMP_LABEL = "Air temp: "

CELSIUS_PATTERN = r"\A(-?[0-9]+(?:\.[0-9]+)?) ?°C\z"


def has_response(http_status: Column) -> Column:
    """Return true unless the request timed out or returned 404. Other error statuses count as responses."""
    return http_status.isNotNull() & (http_status != 404)


def extract_labelled_value(html: Column, label: str) -> Column:
    """Extract the text after `label` in the first paragraph that starts with it. Returns null if missing or blank."""
    value = F.regexp_extract(html, rf"<p(?: [^>]*+)?>\Q{label}\E([^<]*)", 1)
    return F.nullif(F.trim(value), F.lit(""))


def celsius(air_temp: Column) -> Column:
    """Parse the temperature from a string like '21.5°C'. Returns null for other units."""
    return F.nullif(F.regexp_extract(air_temp, CELSIUS_PATTERN, 1), F.lit("")).cast(
        "double"
    )
