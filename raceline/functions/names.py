"""Build and parse a race's weather file name, URL slugs and report paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_SUFFIX = ".json"
DOCUMENT_NAME_PATTERN = r"(?s)\A([0-9]{4})_(.+)\.json\z"

# Candidate URL paths for a race report, in the order they are tried. The placeholder is `<season>-<slug>`.
REPORT_PATH_TEMPLATES = (
    "/race-results-{}-grand-prix/",
    "/race-results-{}-gp/",
    "/race-result-{}-gp/",
    "/{}-grand-prix-race-results/",
    "/{}-grand-prix-results/",
)


def document_name(season: Column, race_name: Column) -> Column:
    """Build the file name of a race's weather document: `<season>_<race name>.json`."""
    return F.concat(
        season.cast("string"), F.lit("_"), race_name, F.lit(DOCUMENT_SUFFIX)
    )


def is_weather_document(file_name: Column) -> Column:
    """Return true if a file in the landing directory should be read as a weather document."""
    return file_name.endswith(DOCUMENT_SUFFIX)


def parse_document_name(file_name: Column) -> tuple[Column, Column]:
    """Extract the season and race name from a file name. Both are null unless the whole name is well formed."""
    season, race_name = (
        F.nullif(F.regexp_extract(file_name, DOCUMENT_NAME_PATTERN, g), F.lit(""))
        for g in (1, 2)
    )
    return season.cast("int"), race_name


def extract_season_prefix(file_name: Column) -> Column:
    """Extract the season from a file name's `yyyy_` prefix, without validating the rest of the name."""
    return F.nullif(F.regexp_extract(file_name, r"\A([0-9]{4})_", 1), F.lit("")).cast(
        "int"
    )


def slug(race_name: Column) -> Column:
    """The race's place as it appears in an address: 'Port Zev Grand Prix' gives 'port-zev'."""
    return _unicode_lower(F.array_join(_location_words(race_name), "-"))


def legacy_slug(race_name: Column) -> Column:
    """Build the legacy slug, which keeps spaces and hyphenates only two-letter locations: 'port zev', 'q-x'."""
    location = F.array_join(_location_words(race_name), " ")
    return _unicode_lower(F.regexp_replace(location, r"(?s)\A(.)(.)\z", "$1-$2"))


def build_report_paths(season: Column, race_slug: Column) -> Column:
    """Build an array of candidate URL paths for a race's report."""
    season_slug = F.concat(season.cast("string"), F.lit("-"), race_slug)
    template_parts = (template.split("{}") for template in REPORT_PATH_TEMPLATES)
    return F.array(
        *(
            F.concat(F.lit(prefix), season_slug, F.lit(suffix))
            for prefix, suffix in template_parts
        )
    )


def _location_words(race_name: Column) -> Column:
    words = F.split(race_name, " ")
    return F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1)))


def _unicode_lower(text: Column) -> Column:
    """Lowercase using Unicode rules. Plain `lower` depends on the system locale, e.g. the Turkish dotless 'i'."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")
