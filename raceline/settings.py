"""Season, date and class label constants shared by all jobs."""

from datetime import date

# Qualifying has had three sessions since this season, so earlier entries are not comparable.
FIRST_SEASON = 2006
# Models are trained on earlier seasons and evaluated on this one.
VALIDATION_SEASON = 2022

# Export date of the stored tables. Jobs that read those tables use it as their run date.
SNAPSHOT_DATE = date(2023, 7, 2)

PODIUM_PLACES = (1, 2, 3)
# Class 0 is the label for any car that does not finish on the podium.
PODIUM_CLASSES = (0, *PODIUM_PLACES)
