"""Assign podium places from class probabilities and score the predictions against actual results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raceline.functions.cells import finite
from raceline.settings import PODIUM_CLASSES, PODIUM_PLACES

# A large race is salted into at most this many buckets. Entries with neighbouring IDs share a bucket.
NUM_SALT_BUCKETS = 4_096
_NEIGHBOUR_BITS = 8
_FINALIST_BUCKET = -1

CLASS_PROBA_COLUMNS = tuple(f"proba_{label}" for label in PODIUM_CLASSES)
PODIUM_PROBA_COLUMNS = CLASS_PROBA_COLUMNS[1:]
COUNT_COLUMNS = tuple(
    f"{kind}_{label}"
    for label in PODIUM_CLASSES
    for kind in ("actual", "predicted", "right")
)


def assign_podium(
    df: DataFrame,
    race_keys: Sequence[str],
    ties: Sequence[str] = ("result_id",),
    flag_ties: bool = False,
    large: Column | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add `predicted` by greedily assigning each race's places 1, 2 and 3 to the most probable unassigned row.

    Other rows get 0. Probabilities come from `proba_1` to `proba_3`; null, NaN and infinite values rank last. Ties are
    broken by the `ties` columns, the last of which must be an integer ID. With `flag_ties`, `tied` marks the rows whose
    place was decided by a tie-break. With `drop_copies`, rows are deduplicated by race and ID.

    Races matching `large` (all races by default) are salted so that no task processes a whole race. Place k can only
    go to one of the k most probable rows, so each salt bucket passes only its top k to a final ranking of bounded size.
    All other races are ranked directly, in a single shuffle.
    """

    def deduplicate(entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.dropDuplicates([*race_keys, ties[-1]])
            if drop_copies
            else entries_df
        )

    salted_df = _preselect_candidates(
        deduplicate(df if large is None else df.where(large)),
        race_keys,
        ties,
        flag_ties,
    )
    assigned_df = _assign_places(
        salted_df,
        [*race_keys, "_heat"],
        F.col("_heat") == _FINALIST_BUCKET,
        ties,
        flag_ties,
    ).drop("_heat")
    if large is None:
        return assigned_df
    unsalted_df = deduplicate(df.where(~large).repartition(*race_keys))
    return assigned_df.unionByName(
        _assign_places(unsalted_df, race_keys, F.lit(True), ties, flag_ties)
    )


def class_counts() -> list[Column]:
    """Return the `COUNT_COLUMNS` aggregates: the actual, predicted and true positive counts for each class.

    The counts are additive, so partial counts for a race can be summed later. A null `actual` counts as off the podium.
    """
    counts = []
    for label in PODIUM_CLASSES:
        is_actual, is_predicted = (
            f"coalesce(actual, 0) = {label}",
            f"predicted = {label}",
        )
        counts += [
            F.expr(f"count_if({condition})")
            for condition in (
                is_actual,
                is_predicted,
                f"{is_actual} AND {is_predicted}",
            )
        ]
    return [
        count.alias(name) for count, name in zip(counts, COUNT_COLUMNS, strict=True)
    ]


def with_precision(counts_df: DataFrame) -> DataFrame:
    """Add `entries`, `exact_hits` and support-weighted precision, computed from `COUNT_COLUMNS`.

    A class that is never predicted has precision 0. The weighted precision is null if there are no entries.
    """
    entry_count = sum(F.col(f"actual_{label}") for label in PODIUM_CLASSES)
    weighted_sum = sum(
        F.col(f"actual_{label}")
        * F.coalesce(F.try_divide(f"right_{label}", f"predicted_{label}"), F.lit(0.0))
        for label in PODIUM_CLASSES
    )
    return counts_df.withColumns(
        {
            "entries": entry_count,
            "exact_hits": sum(F.col(f"right_{place}") for place in PODIUM_PLACES),
            "weighted_precision": F.try_divide(weighted_sum, entry_count),
        }
    )


def race_precision(predictions_df: DataFrame, race_keys: Sequence[str]) -> DataFrame:
    """Aggregate `actual` and `predicted` into one row per race, with class counts and `with_precision` metrics."""
    return with_precision(predictions_df.groupBy(*race_keys).agg(*class_counts()))


def season_score(precision_sum: Column, last_round: Column) -> Column:
    """Divide the summed race precisions by the highest round, so skipped rounds count as 0. Null without any rounds."""
    return F.when(last_round >= 1, precision_sum / last_round)


def _place_probability(place: int) -> Column:
    return finite(F.col(f"proba_{place}"))


def _preselect_candidates(
    df: DataFrame, race_keys: Sequence[str], ties: Sequence[str], flag_ties: bool
) -> DataFrame:
    """Add the salt column `_heat`, set to `_FINALIST_BUCKET` for rows that could still be assigned a place."""
    bucket_window = Window.partitionBy(*race_keys, "_heat")
    is_candidate = F.lit(False)
    for place in PODIUM_PLACES:
        # Detecting a tie also requires the runner-up.
        is_candidate |= (
            F.row_number().over(
                bucket_window.orderBy(
                    _place_probability(place).desc_nulls_last(), *ties
                )
            )
            <= place + flag_ties
        )
    salted_df = df.withColumn(
        "_heat",
        F.pmod(
            F.hash(F.shiftright(ties[-1], _NEIGHBOUR_BITS)), F.lit(NUM_SALT_BUCKETS)
        ),
    )
    return salted_df.withColumn(
        "_heat", F.when(is_candidate, _FINALIST_BUCKET).otherwise(F.col("_heat"))
    )


def _assign_places(
    df: DataFrame,
    group_keys: Sequence[str],
    is_candidate: Column,
    ties: Sequence[str],
    flag_ties: bool,
) -> DataFrame:
    """Assign podium places within each group whose rows satisfy `is_candidate`."""
    predicted = F.col("predicted")
    assigned_df = df.withColumns({"predicted": F.lit(0), "tied": F.lit(False)})
    for place in PODIUM_PLACES:
        probability = _place_probability(place)
        unassigned_first = Window.partitionBy(*group_keys).orderBy(
            predicted, probability.desc_nulls_last(), *ties
        )
        is_selected = (
            is_candidate
            & (predicted == 0)
            & (F.row_number().over(unassigned_first) == 1)
        )
        updates = {"predicted": F.when(is_selected, place).otherwise(predicted)}
        if flag_ties:
            runner_up = F.lead(F.struct(predicted, probability.alias("chance"))).over(
                unassigned_first
            )
            is_tied = runner_up["predicted"].eqNullSafe(0) & runner_up[
                "chance"
            ].eqNullSafe(probability)
            updates["tied"] = F.col("tied") | (is_selected & is_tied)
        assigned_df = assigned_df.withColumns(updates)
    return assigned_df if flag_ties else assigned_df.drop("tied")
