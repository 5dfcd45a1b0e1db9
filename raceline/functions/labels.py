"""Podium class labels and the season-based train/validation split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from raceline.settings import PODIUM_PLACES, VALIDATION_SEASON

TRAIN = "train"
VALIDATION = "validation"
LATER = "none"


def podium_label(final_position: Column) -> Column:
    """Return the training label: the position for a podium finish, 0 for any other finish, or null if unknown."""
    return F.when(final_position > PODIUM_PLACES[-1], 0).otherwise(final_position)


def podium_finish(finish: Column) -> Column:
    """Return the ground-truth class from the raw finish string, without imputation. The result is never null."""
    text = finish.cast("string")
    return F.when(text.isin(*map(str, PODIUM_PLACES)), text.try_cast("int")).otherwise(
        0
    )


def split_of(season: Column, validation_season: int = VALIDATION_SEASON) -> Column:
    """Assign a season to the train or validation split. Seasons after the validation season belong to neither."""
    return (
        F.when(season < validation_season, TRAIN)
        .when(season == validation_season, VALIDATION)
        .otherwise(LATER)
    )
