"""Benchmark decontamination as a prefix-filtered set join between benchmark passages and document windows.

A passage is a set of word shingles. A document window of the same size matches if it contains enough of them. With
the shingles sorted by ascending corpus frequency, a matching window must contain one of the passage's first few: its
prefix. Only occurrences of prefix shingles are therefore extracted from the documents and joined with the passages.
Length and positional filters prune these candidates, and the remainder are verified against the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raceline.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    iter_chunks,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    shingle_hashes,
    split_words,
)
from raceline.llm.frames import (
    CheckpointFn,
    bind_once,
    ceil_fraction,
    document_key,
    materialize,
    select_keyed_texts,
    lower_ascii,
    map_texts,
    workspace,
)
from raceline.llm.sieve import Sieve
from raceline.operators.keyed import distinct_keys, aggregate_per_key

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Every corpus shingle is tested against the Bloom filters, so they are sized for a false positive rate of about 0.1%.
BLOOM_BITS_PER_SHINGLE = 1024

_PROBES_SCHEMA = "n_words long, probes array<struct<token long, position long, support long, context_start long, context string>>"


@dataclass(frozen=True)
class PassageMatchConfig:
    """Criteria for matching benchmark text in a document.

    Every run of `passage_words` consecutive words in an item is a passage. If `passage_words` is None or the item is
    shorter, the whole item is one passage. A document window of the same size must contain at least `percent` percent
    of the passage's distinct shingles of `shingle_words` words. With `verbatim`, it must also have the same words in
    the same order.
    """

    passage_words: int | None = 10
    shingle_words: int = 3
    percent: int = 100
    verbatim: bool = True

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.passage_words is not None
            and self.passage_words < 1
        ):
            raise ValueError("passages and shingles need at least one word")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


def contamination_report(
    docs: DataFrame, items: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Find passages from the benchmark `items` (`item_id`, `text`) in each document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Returns one row per input row:
    `doc_id`, `n_words`, `spans` (merged word ranges covered by matching windows, end exclusive), `n_hit` (the number
    of words in those spans), `item_ids` (sorted distinct ids of the matched items) and `contaminated`.

    Null or empty text has no words, in either table. Texts are never truncated. Duplicate documents get identical
    results, and duplicate items count once. Items with a null id still match but are omitted from `item_ids`. Other
    columns are ignored. If `items` is empty every document is clean, and if `docs` is empty the result is empty.
    """
    word_counts, matches, item_passages = _match_passages(docs, items, config)
    matched_items = (
        matches.select("key", "passage").distinct().join(item_passages, "passage")
    )
    item_ids_by_doc = aggregate_per_key(
        matched_items, ["key"], F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hits = _merge_spans(matches).join(item_ids_by_doc, "key")
    return word_counts.join(materialize(hits, "benchmark-hits"), "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Drop the rows that `contamination_report` flags, preserving all columns. Most clean rows avoid a shuffle."""
    _, matches, _ = _match_passages(docs, items, config)
    contaminated_keys = distinct_keys(matches, ["key"])
    key = document_key(docs)
    candidate_docs, clean_docs = Sieve.of(contaminated_keys, "key.hash").split(
        docs, key["hash"]
    )
    return clean_docs.union(
        candidate_docs.join(
            contaminated_keys, key == contaminated_keys["key"], "left_anti"
        )
    )


def _match_passages(
    docs: DataFrame, items: DataFrame, config: PassageMatchConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the word count of each row, the matching windows and the item-to-passage mapping."""
    texts = select_keyed_texts(docs)
    item_passages = materialize(_extract_passages(items, config), "benchmark-passages")
    with workspace(docs.sparkSession, "decontamination") as save:
        passages = (
            item_passages.select("passage")
            .distinct()
            .withColumn("text", F.col("passage"))
        )
        tokenize = partial(_hash_passage_shingles, config.shingle_words)
        tokenized = map_texts(
            passages, tokenize, "size int, width int, tokens array<long>"
        )
        exploded = tokenized.select(
            "passage", "size", "width", F.posexplode("tokens").alias("offset", "token")
        )
        shingles = save(
            exploded.groupBy("passage", "size", "width", "token").agg(
                F.min("offset").alias("offset")
            ),
            "all",
        )
        widths, reach = shingles.select(
            F.collect_set("width"), F.max(F.col("size") - F.col("width"))
        ).first()
        shingle_filter = Sieve.of(shingles, "token", BLOOM_BITS_PER_SHINGLE)

        prefixes = _select_prefix_shingles(
            shingles,
            texts,
            partial(_count_known_shingles, widths, shingle_filter),
            config,
            save,
        )
        build_probes = partial(
            _build_probes,
            widths,
            reach or 0,
            shingle_filter,
            Sieve.of(prefixes, "token", BLOOM_BITS_PER_SHINGLE),
        )
        doc_probes = save(map_texts(texts, build_probes, _PROBES_SCHEMA), "probes")
        candidates = doc_probes.select("key", "n_words", F.inline("probes")).join(
            prefixes, "token"
        )
        matches = materialize(
            _verify_windows(_expand_candidate_windows(candidates, config), config),
            "benchmark-matches",
        )
        return (
            materialize(doc_probes.select("key", "n_words"), "word-counts"),
            matches,
            item_passages,
        )


def _extract_passages(items: DataFrame, config: PassageMatchConfig) -> DataFrame:
    words = F.regexp_extract_all(
        lower_ascii(F.make_valid_utf8("text")), F.lit(WORD_PATTERN), 0
    )
    tokenized = items.select("item_id", words.alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(config.passage_words))
    starts = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    )
    return starts.select(
        "item_id", F.array_join(F.slice("words", "start", size), " ").alias("passage")
    ).distinct()


def _select_prefix_shingles(
    shingles: DataFrame,
    texts: DataFrame,
    count_shingles,
    config: PassageMatchConfig,
    save: CheckpointFn,
) -> DataFrame:
    """Select each passage's prefix: enough of its rarest shingles that any matching window must contain one."""
    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "token long, uses long"
    )
    frequencies = aggregate_per_key(
        partial_counts, ["token"], F.sum("uses").alias("uses")
    )
    by_frequency = F.sort_array(
        F.collect_list(
            F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token", "offset")
        )
    )
    ranked = (
        shingles.join(frequencies, "token", "left")
        .groupBy("passage", "size", "width")
        .agg(by_frequency.alias("ranked"))
        .withColumn(
            "needed", ceil_fraction(F.size("ranked"), config.percent, 100).cast("int")
        )
    )
    prefix = F.slice("ranked", 1, F.size("ranked") - F.col("needed") + 1)
    prefix_shingles = ranked.select(
        "passage", "size", "width", "needed", F.inline(prefix)
    )
    return save(prefix_shingles.where(F.col("uses") > 0).drop("uses"), "prefixes")


def _expand_candidate_windows(
    candidates: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Explode each candidate into one row per window `start` that passes the length and positional filters.

    The length filter requires the document to be long enough for the `needed` number of shingles. The positional
    filter requires that many benchmark shingles in the surrounding context, and a window that covers the joined
    shingle. For verbatim matching, that shingle must be at the same offset as in the passage.
    """
    position, size, width, n_words = (
        F.col(name) for name in ("position", "size", "width", "n_words")
    )
    if config.verbatim:
        min_start = max_start = position - F.col("offset")
    else:
        min_start = position + width - size
        max_start = position
    min_start = F.greatest(min_start, F.lit(0))
    max_start = F.least(max_start, F.greatest(n_words - size, F.lit(0)))
    passes_filters = (
        (n_words - width + 1 >= F.col("needed"))
        & (F.col("support") >= F.col("needed"))
        & (min_start <= max_start)
    )
    return candidates.where(passes_filters).withColumn(
        "start", F.explode(F.sequence(min_start, max_start))
    )


def _verify_windows(windows: DataFrame, config: PassageMatchConfig) -> DataFrame:
    slice_start = (F.col("start") - F.col("context_start") + 1).cast("int")
    window = F.slice(F.split("context", " "), slice_start, F.col("size"))
    passage = F.split("passage", " ")
    is_match = F.size(
        F.array_intersect(
            bind_once(passage, _build_shingles), bind_once(window, _build_shingles)
        )
    ) >= F.col("needed")
    if config.verbatim:
        is_match &= window == passage
    end = F.least(F.col("start") + F.col("size"), F.col("n_words"))
    return (
        windows.where(is_match)
        .select("key", "passage", "start", end.alias("end"))
        .distinct()
    )


def _build_shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - F.col("width") + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, F.col("width")), " ")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
    )


def _hash_passage_shingles(shingle_words: int, passages: pa.Array) -> dict:
    """Hash each passage's shingles in order. A passage shorter than `shingle_words` yields one narrower shingle."""
    words = split_words(passages, PUNCTUATION_SPLIT_TABLE)
    sizes = np.diff(words.offsets).astype(np.int32)
    word_hashes = words.hashes()
    widths = np.minimum(sizes, shingle_words)
    shingle_counts = sizes - widths + 1
    hashes_by_width = np.stack(
        [shingle_hashes(word_hashes, width) for width in range(1, shingle_words + 1)]
    )
    tokens = hashes_by_width[
        np.repeat(widths - 1, shingle_counts),
        concat_ranges(words.offsets[:-1], shingle_counts),
    ]
    return {
        "size": sizes,
        "width": widths,
        "tokens": to_list_array(lengths_to_offsets(shingle_counts), tokens),
    }


def _find_known_shingles(
    words: TokenizedTexts, widths: list[int], known: Sieve
) -> np.ndarray:
    """Return the position, text index and token of each shingle that passes the `known` Bloom filter.

    Positions index into the flattened words of all texts, and the result is sorted by position.
    """
    word_hashes = words.hashes()
    hits_by_width = [np.zeros((3, 0), np.int64)]
    for width in widths:
        tokens = shingle_hashes(word_hashes, width)
        positions = np.flatnonzero(known.passes(tokens))
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        hits_by_width.append(
            np.stack([positions, text_indices, tokens[positions]])[
                :, positions + width <= words.offsets[text_indices + 1]
            ]
        )
    hits = np.concatenate(hits_by_width, axis=1)
    return hits[:, np.argsort(hits[0], kind="stable")]


def _count_known_shingles(
    widths: list[int], known: Sieve, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        _, _, tokens = _find_known_shingles(
            split_words(chunk["text"], PUNCTUATION_SPLIT_TABLE), widths, known
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "uses"]
        )


def _build_probes(
    widths: list[int], reach: int, known: Sieve, prefixes: Sieve, texts: pa.Array
) -> dict:
    """Build a probe for each occurrence of a prefix shingle.

    A probe holds the shingle's `position`, its `context` (the words that any window covering it could span) and its
    `support` (the number of known shingles in that context).
    """
    words = split_words(texts, PUNCTUATION_SPLIT_TABLE)
    shingles = _find_known_shingles(words, widths, known)
    positions, text_indices, tokens = shingles[:, prefixes.passes(shingles[2])]
    text_starts = words.offsets[text_indices]
    context_starts = np.maximum(positions - reach, text_starts)
    context_ends = np.minimum(
        positions + reach + max(widths, default=0), words.offsets[text_indices + 1]
    )
    fields = {
        "token": tokens,
        "position": positions - text_starts,
        "support": np.searchsorted(shingles[0], context_ends)
        - np.searchsorted(shingles[0], context_starts),
        "context_start": context_starts - text_starts,
        "context": words.joined(context_starts, context_ends - context_starts),
    }
    probes = to_list_array(
        np.searchsorted(positions, words.offsets),
        pa.record_batch(fields).to_struct_array(),
    )
    return {"n_words": np.diff(words.offsets), "probes": probes}
