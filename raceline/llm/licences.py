"""Rule-based licence detection as a single projection of built-in Spark functions, with no shuffle or Python UDFs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceline.llm.frames import bind_once
from raceline.llm.licence_rules import (
    FALLBACK_RULE,
    LEGAL_SENTENCE_PATTERN,
    LEGAL_KEYWORDS,
    NORMALISATION_RULES,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    USAGE_CATEGORIES,
    LicenceRule,
)

UNKNOWN = "unknown"
NO_NOTICE = "none"
# Notices are often line-wrapped inside comments, so split on full stops and blank lines rather than on every newline.
_SENTENCE_END_PATTERN = r"\.(?<!\b(?:v|ver|inc|ltd|co|corp)\.)\s|\n[ \t\r*#/;-]*+\n"


def scan_licences(docs_df: DataFrame) -> DataFrame:
    """Detect licences in each row's `text` and add the following columns.

    - `sentence_ids`: the ids of its licence sentences in order, with 'unknown' for an unrecognised legal sentence.
    - `licences`: the distinct licences whose rules match that sequence, in order of appearance.
    - `usage`: their most restrictive usage category, 'unknown' if there are legal sentences but no rule matches,
      or 'none' if there are no legal sentences.

    Null or empty text yields two empty arrays, and texts are never truncated. When several rules match the same
    sentences, the earlier rule takes precedence. Rows are scanned independently, including duplicates. Other columns
    are preserved unless they share a name with an output column. Empty input returns an empty result.
    """
    classified_df = docs_df.withColumn("sentence_ids", sentence_ids(F.col("text")))
    matched_df = classified_df.withColumn(
        "licences", match_rules(F.col("sentence_ids"))
    )
    usage_ranks = {
        rule.licence: USAGE_CATEGORIES.index(rule.usage)
        for rule in (*LICENCE_RULES, FALLBACK_RULE)
    }
    rank_map = F.map_from_arrays(
        F.lit(list(usage_ranks)), F.lit(list(usage_ranks.values()))
    )
    strictest_usage = F.get(
        F.lit(list(USAGE_CATEGORIES)),
        F.array_max(F.transform("licences", lambda licence: rank_map[licence])),
    )
    default_usage = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise(NO_NOTICE)
    return matched_df.withColumn("usage", F.coalesce(strictest_usage, default_usage))


def sentence_ids(text: Column) -> Column:
    """Return the ids of the licence sentences in `text`, in order of appearance."""

    def classify_sentences(lowered: Column) -> Column:
        candidates = F.filter(
            F.split(lowered, _SENTENCE_END_PATTERN), _has_legal_keyword
        )
        ids_per_sentence = F.transform(
            F.transform(candidates, normalise), _classify_sentence
        )
        return F.when(
            _has_legal_keyword(lowered), F.flatten(ids_per_sentence)
        ).otherwise(F.array())

    return bind_once(F.lower(text), classify_sentences)


def normalise(sentence: Column) -> Column:
    """Strip punctuation and comment markers from a lower-cased sentence and standardise licence names and versions."""
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule), NORMALISATION_RULES, sentence
    )


def match_rules(ids: Column) -> Column:
    """Return the licences matching a sequence of sentence ids. Each rule in turn replaces its matches with its licence."""

    def apply_rule(sequence: Column, rule: LicenceRule) -> Column:
        id_patterns = (
            rf"(?:<\Q{token.rstrip('?')}\E>){'?' * token.endswith('?')}"
            for token in rule.sequence.split()
        )
        return F.regexp_replace(sequence, "".join(id_patterns), f"[{rule.licence}]")

    def apply_fallback(sequence: Column) -> Column:
        return F.when(sequence.contains("["), sequence).otherwise(
            apply_rule(sequence, FALLBACK_RULE)
        )

    rewritten = bind_once(
        reduce(
            apply_rule,
            LICENCE_RULES,
            F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")),
        ),
        apply_fallback,
    )
    licences = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.*?)\]"), 1))
    return F.when(F.size(ids) > 0, licences).otherwise(F.array())


def _has_legal_keyword(lowered: Column) -> Column:
    return reduce(
        lambda acc, keyword: acc | lowered.contains(keyword),
        LEGAL_KEYWORDS,
        F.lit(False),
    )


def _classify_sentence(sentence: Column) -> Column:
    match_positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("place"),
            F.lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in SENTENCE_PATTERNS.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*match_positions), lambda match: match["place"] > 0)
    )["name"]
    fallback_ids = F.when(
        sentence.rlike(LEGAL_SENTENCE_PATTERN), F.array(F.lit(UNKNOWN))
    ).otherwise(F.array())
    return bind_once(
        matched_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback_ids)
    )
