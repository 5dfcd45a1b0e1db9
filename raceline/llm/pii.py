"""PII detection by weak supervision, using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each. Expectation-
maximisation over the corpus-wide vote counts estimates each function's accuracy without labelled data. The resulting
probabilities train a logistic classifier on a span's votes and features, which is applied as a plain column expression.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raceline.llm.frames import bind_once, materialize
from raceline.llm.pii_rules import DETECTORS, NON_PERSONAL_CUES, UNITS, PiiDetector
from raceline.llm.weak_supervision import estimate_accuracies, fit_classifier, posterior

BASE_PII_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)
PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
LABELING_FUNCTIONS = (
    "form",
    "gazetteer",
    "impersonal_value",
    "cue",
    "impersonal_context",
    "unsupported",
)
SPAN_FEATURES = ("is_long", "opens_sentence", "is_quoted")
# Characters of context available to labeling functions on either side of a span.
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeling function `accuracies`, and one weight per function, span feature and detector, in that order."""

    accuracies: dict[str, float]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, candidates: DataFrame) -> "SpanClassifier":
        """Train on all spans from `find_candidate_spans`. If there are none, the classifier rejects every span."""
        labeled_spans = _apply_labeling_functions(
            candidates.select(F.inline("matches"))
        )
        pattern_counts = (
            labeled_spans.groupBy(*LABELING_FUNCTIONS, *SPAN_FEATURES, "finder")
            .count()
            .collect()
        )
        matrix = np.array(sorted(pattern_counts), np.int64).reshape(
            -1, len(LABELING_FUNCTIONS) + len(SPAN_FEATURES) + 2
        )
        votes = matrix[:, : len(LABELING_FUNCTIONS)]
        detector_ids = matrix[:, -2]
        counts = matrix[:, -1]
        accuracies = estimate_accuracies(votes, counts)
        features = np.hstack([matrix[:, :-2], np.eye(len(DETECTORS))[detector_ids]])
        weights = fit_classifier(features, posterior(votes, accuracies), counts)
        return cls(
            dict(zip(LABELING_FUNCTIONS, accuracies.tolist(), strict=True)),
            tuple(weights.tolist()),
        )

    def chance(self) -> Column:
        """Return the probability that a span is PII, given its vote and feature columns."""
        feature_columns = (*LABELING_FUNCTIONS, *SPAN_FEATURES)
        margin = sum(
            F.col(name) * weight
            for name, weight in zip(feature_columns, self.weights, strict=False)
        )
        return 1 / (
            1
            + F.exp(
                -margin
                - F.get(F.lit(list(self.weights[len(feature_columns) :])), "finder")
            )
        )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `spans` (`kind`, `start`, `end`, `base`, `chance`), ordered by kind and start.

    Offsets are in code points, with an exclusive end. Well-formed e-mail and IP addresses, card numbers and
    international phone numbers are `base` spans and are always reported. The classifier, fitted on `docs` unless one is
    given, adds spans of other kinds if their probability exceeds 0.5 and no other reported span covers them.

    A null or empty text has no spans, and texts are never truncated. Every row gets its own result, even if its id is
    null or duplicated. Other columns are ignored, and empty input gives an empty result.
    """
    candidates = find_candidate_spans(docs)
    classifier = classifier or SpanClassifier.fit(candidates)
    labeled_spans = _apply_labeling_functions(
        candidates.select("row", "doc_id", F.inline_outer("matches"))
    )
    is_base = _lookup_by_detector(lambda detector: F.lit(detector.base))
    scored_spans = labeled_spans.select(
        *("row", "doc_id", "finder", "number", "gap"),
        F.length("match").alias("length"),
        is_base.alias("base"),
        classifier.chance().alias("chance"),
        F.when(is_base, F.col("form") > 0)
        .otherwise(classifier.chance() > 0.5)
        .alias("accepted"),
    ).repartition("row")

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "finder").orderBy("number")
    )
    spans_with_offsets = scored_spans.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    outermost_first_window = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), "finder"
    )
    preceding_window = outermost_first_window.rowsBetween(Window.unboundedPreceding, -1)
    max_accepted_end = F.max(F.when(F.col("accepted"), F.col("end"))).over(
        preceding_window
    )
    is_reported = F.col("accepted") & (
        F.col("base") | (F.col("end") > F.coalesce(max_accepted_end, F.lit(0)))
    )

    kind_index = _lookup_by_detector(
        lambda detector: F.lit(PII_KINDS.index(detector.kind))
    ).alias("kind")
    spans = F.sort_array(
        F.collect_list(
            F.when(
                F.col("reported"),
                F.struct(kind_index, "start", "end", "base", "chance"),
            )
        )
    )
    named_spans = F.transform(
        spans, lambda span: span.withField("kind", F.lit(list(PII_KINDS))[span["kind"]])
    )
    return (
        spans_with_offsets.withColumn("reported", is_reported)
        .groupBy("row", "doc_id")
        .agg(named_spans.alias("spans"))
        .drop("row")
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Scan the texts once and materialize each row's `matches` with their context, so later steps need no texts."""
    trigger_columns = {
        trigger: f"trigger_{i}"
        for i, trigger in enumerate({detector.trigger: None for detector in DETECTORS})
    }
    text = F.col("text")
    flagged_docs = docs.select(
        "doc_id",
        "text",
        *(text.rlike(trigger).alias(name) for trigger, name in trigger_columns.items()),
    )
    detector_matches = [
        F.when(F.col(trigger_columns[detector.trigger]), _extract_matches(text, i))
        for i, detector in enumerate(DETECTORS)
    ]
    matches = F.flatten(F.array_compact(F.array(*detector_matches))).alias("matches")
    return materialize(
        flagged_docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", matches
        ),
        "proposed-spans",
    )


def _extract_matches(text: Column, detector_id: int) -> Column:
    """Return a detector's matches, or null if none. The gaps between them give their context and, by length, offsets."""
    pattern = DETECTORS[detector_id].pattern

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, i: F.struct(
                F.lit(detector_id).alias("finder"),
                i.alias("number"),
                F.length(gaps[i]).alias("gap"),
                match.alias("match"),
                F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))).alias("before"),
                F.lower(F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))).alias("after"),
            ),
        )

    def add_context(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, pattern), lambda gaps: build_match_structs(matches, gaps)
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_context)


def _apply_labeling_functions(spans: DataFrame) -> DataFrame:
    """Add a column for each labeling function's vote (1 positive, -1 negative, 0 abstain) and each binary feature."""
    match = F.col("match")
    before = F.col("before")
    after = F.col("after")

    def match_detector_pattern(attribute: str, text: Column) -> Column:
        is_match = _lookup_by_detector(
            lambda detector: (
                text.rlike(getattr(detector, attribute))
                if getattr(detector, attribute)
                else None
            )
        )
        return F.coalesce(is_match.cast("int"), F.lit(0))

    is_well_formed = _lookup_by_detector(
        lambda detector: detector.well_formed(match) if detector.well_formed else None
    )
    has_non_personal_context = before.rlike(
        rf"\b{NON_PERSONAL_CUES}(?: no| number| id)?\W{{1,4}}$"
    ) | after.rlike(rf"^ ?{UNITS}\b")
    labeled_spans = spans.withColumns(
        {
            "form": F.coalesce(2 * is_well_formed.cast("int") - 1, F.lit(0)),
            "gazetteer": match_detector_pattern("known", F.lower(match)),
            "impersonal_value": -match_detector_pattern("impersonal", F.lower(match)),
            "cue": match_detector_pattern("cue", before),
            "impersonal_context": -has_non_personal_context.cast("int"),
            "is_long": (F.length(match) > 16).cast("int"),
            "opens_sentence": before.rlike(r"(?:^|[.!?\n])\s*\z").cast("int"),
            "is_quoted": (before.rlike(r"[\"']\z") & after.rlike("^[\"']")).cast("int"),
        }
    )
    # Capitalised words, dates and long codes are rarely PII without supporting evidence.
    has_support = F.greatest("form", "gazetteer", "cue") > 0
    return labeled_spans.withColumn("unsupported", has_support.cast("int") - 1)


def _lookup_by_detector(get_value: Callable[[PiiDetector], Column | None]) -> Column:
    """Return the result of `get_value` for the detector that matched each span, or null if it returns None."""
    cases = [
        (detector_id, get_value(detector))
        for detector_id, detector in enumerate(DETECTORS)
    ]
    return F.coalesce(
        *(
            F.when(F.col("finder") == detector_id, case)
            for detector_id, case in cases
            if case is not None
        )
    )
