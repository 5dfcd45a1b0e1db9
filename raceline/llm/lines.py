"""Fuzzy line deduplication: keep only the first occurrence in each cluster of similar lines in a corpus.

Two distinct lines are linked if their edit similarity reaches the threshold, and clusters are the connected components
of the links. SimHash blocking links the closest duplicates first, at linear cost. An exact search over all lines of
similar length then finds the remaining links; its cost is quadratic in the number of distinct lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceline.llm.frames import (
    CheckpointFn,
    bind_once,
    document_key,
    materialize,
    select_keyed_texts,
    map_texts,
    unique_column_name,
    workspace,
)
from raceline.llm.line_similarity import (
    SIMHASH_BLOCKS,
    FINGERPRINTS_SCHEMA,
    max_edit_distance,
    are_similar,
    fingerprints,
    normal_forms,
)
from raceline.llm.line_tiles import find_tile_links
from raceline.llm.sieve import Sieve
from raceline.operators.components import connected_components, to_undirected_edges
from raceline.operators.keyed import aggregate_per_key
from raceline.session import create_local_dataframe

WORD_CHAR_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]"
# Approximate number of characters per length band in the exact search. A task holds two bands.
# A line is shuffled and indexed again for each band it is compared with, so smaller bands are slower.
BAND_LETTERS = 18_000_000
# Per-line overhead added to the character count, which bounds the number of short lines in a band.
LINE_WEIGHT = 64
# Minimum number of tiles per core in each search job, so that few cores sit idle at the end of the job.
TILES_PER_CORE = 4

_LINKS_SCHEMA = "left long, right long"


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings that control when two lines are linked.

    `percent` is the minimum edit similarity and alone determines the result. The other fields select the pairs checked
    before the exact search: those that share a block and differ in at most a `max_differing` fraction of signature bits.
    `block_bits` should exceed log2 of the number of distinct lines, or unrelated lines will collide by chance.
    """

    percent: int = 80
    block_bits: int = 32
    max_differing: float = 0.3

    def __post_init__(self):
        if self.block_bits not in range(8, 65, 8) or not 0 <= self.percent <= 100:
            raise ValueError(
                "block_bits must be a multiple of 8 up to 64, and percent from 0 to 100"
            )


def dedup_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    count_column: str = "n_removed",
) -> DataFrame:
    """Remove from `text` every line with a similar line earlier in the corpus, and count removals in `count_column`.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position. Ties between different texts
    with the same id are broken by a hash of the text. Rows with the same id and text count as one document and all get
    the same result. Lines without words are always kept, and long lines are never truncated for comparison.

    All rows are returned with their other columns unchanged, except that an existing `count_column` is overwritten.
    A null text stays null, a text that loses all its lines becomes empty, and empty input gives an empty result.
    """
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "lines") as checkpoint:
        fingerprinted = map_texts(
            texts, partial(fingerprints, config.block_bits), FINGERPRINTS_SCHEMA
        )
        occurrences = checkpoint(
            fingerprinted.select("key", F.inline("lines")), "occurrences"
        )
        distinct_lines = occurrences.groupBy("digest").agg(
            F.count("*").alias("copies"),
            F.min(F.struct("key", "position")).alias("first"),
            F.first("signature").alias("signature"),
        )
        lines = checkpoint(
            distinct_lines.withColumn("node", F.monotonically_increasing_id()),
            "distinct",
        )
        bucket_members = checkpoint(
            _find_colliding_buckets(lines, checkpoint), "members"
        )
        components = _cluster_lines(lines, bucket_members, texts, config, checkpoint)
        removals = materialize(
            _find_duplicate_positions(
                occurrences, _find_first_occurrences(lines, components, checkpoint)
            ),
            "removed-lines",
        )

    key_column = unique_column_name(docs, "key")
    positions_column = unique_column_name(docs, "positions")
    joined = docs.join(
        removals.toDF(key_column, positions_column),
        document_key(docs) == F.col(key_column),
        "left",
    )
    text = F.col("text")
    removed_positions = F.col(positions_column)
    return joined.withColumns(
        {
            "text": F.when(removed_positions.isNull(), text).otherwise(
                _remove_lines(text, removed_positions)
            ),
            count_column: F.coalesce(F.array_size(removed_positions), F.lit(0)).cast(
                "long"
            ),
        }
    ).drop(key_column, positions_column)


def _cluster_lines(
    lines: DataFrame,
    bucket_members: DataFrame,
    texts: DataFrame,
    config: LineMatchConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the `component` of every linked line.

    A bucket holds the lines that share one SimHash block. Each is compared only with the bucket's most frequent line,
    which connects large groups of near duplicates at linear cost. The exact search then skips only the pairs already in
    one component, so the clusters match those of an all-pairs comparison.
    """
    most_frequent = F.max(F.struct("copies", "node", "signature")).alias("other")
    candidate_pairs = _filter_by_hamming_distance(
        bucket_members.join(
            aggregate_per_key(bucket_members, ["bucket"], most_frequent), "bucket"
        ),
        config,
    )
    source_texts = Sieve.of(bucket_members, "first.key.hash").sift(texts, "key.hash")
    candidate_lines = checkpoint(
        _wording(bucket_members, source_texts).drop("length"), "involved"
    )
    links = checkpoint(
        _verify_pairs(candidate_pairs, candidate_lines, config).where("similar"),
        "links",
    )
    components = connected_components(to_undirected_edges(links, "left", "right"))

    # Attach components before looking up the text, so that no search job has to join the text again.
    component_lines = lines.join(components, "node", "left").withColumn(
        "node", F.coalesce("component", "node")
    )
    labelled_lines = checkpoint(
        _wording(component_lines, texts).withColumnRenamed("node", "component"),
        "wording",
    )
    component_links = _find_component_links(labelled_lines, config.percent, checkpoint)
    if component_links.isEmpty():
        return components
    return connected_components(
        to_undirected_edges(
            component_links.union(components.select("node", "component")),
            "left",
            "right",
        )
    )


def _find_component_links(
    labelled_lines: DataFrame, percent: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Return component pairs that connect all similar lines.

    Each band is compared with itself, then with successive bands as long as their lengths allow a match. The tiles are
    split across several jobs, so that the shuffle files of a large corpus hold about one copy of its lines at a time.
    """
    spark = labelled_lines.sparkSession
    banded_lines, band_ranges = _assign_length_bands(labelled_lines)
    component_links = create_local_dataframe(spark, [], _LINKS_SCHEMA)
    tiles_per_job = max(
        len(band_ranges) // 2, TILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    for job, tiles in enumerate(
        batched(_iter_band_pairs(band_ranges, percent), tiles_per_job)
    ):
        tile_assignments = [
            (band, tile) for tile, bands in enumerate(tiles) for band in bands
        ]
        tiled_lines = banded_lines.join(
            F.broadcast(
                create_local_dataframe(spark, tile_assignments, "band int, tile int")
            ),
            "band",
        )
        grouped_by_tile = tiled_lines.repartitionById(len(tiles), "tile").groupBy(
            "tile"
        )
        new_links = grouped_by_tile.applyInArrow(
            lambda tile: find_tile_links(percent, tile), _LINKS_SCHEMA
        )
        component_links = checkpoint(component_links.union(new_links), f"bridges-{job}")
    return component_links


def _iter_band_pairs(band_ranges: list[list[int]], percent: int) -> Iterator[set[int]]:
    """Yield the sets of one or two bands to compare. Bands of long lines are slowest, so they come first."""
    for band, (min_length, _) in reversed(list(enumerate(band_ranges))):
        for lower_band in range(band, -1, -1):
            if band_ranges[lower_band][1] < min_length - max_edit_distance(
                min_length, percent
            ):
                break
            yield {lower_band, band}


def _assign_length_bands(
    labelled_lines: DataFrame,
) -> tuple[DataFrame, list[list[int]]]:
    """Return the lines with their `band`, and each band's min and max length. A common length spans several bands."""
    assignments = []
    band_ranges = []
    remaining_capacity = 0
    # Safe to collect: a corpus of n characters has fewer than sqrt(2 n) distinct line lengths.
    for length, n_lines in sorted(labelled_lines.groupBy("length").count().collect()):
        weight = n_lines * (length + LINE_WEIGHT)
        n_bands = min(n_lines, -(-weight // BAND_LETTERS))
        if weight > remaining_capacity:
            band_ranges += [[length, length] for _ in range(n_bands)]
            remaining_capacity = BAND_LETTERS
        remaining_capacity -= weight
        band_ranges[-1][1] = length
        assignments.append((length, len(band_ranges) - n_bands, n_bands))
    band_lookup = create_local_dataframe(
        labelled_lines.sparkSession,
        assignments,
        "length int, first_band int, parts int",
    )
    band = F.col("first_band") + F.pmod(F.hash("line"), F.col("parts"))
    return (
        labelled_lines.join(F.broadcast(band_lookup), "length").select(
            "line", "length", "component", band.alias("band")
        ),
        band_ranges,
    )


def _find_colliding_buckets(lines: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
    """Return one row per line and bucket, for buckets with more than one line."""
    # The top bits hold the block index. Narrow blocks leave zeros below them, which reduces the shuffle size.
    buckets = F.array(
        *(
            F.expr(f"shiftleft({block}L, 61) ^ signature[{block}]")
            for block in range(SIMHASH_BLOCKS)
        )
    )
    bucket_sizes = (
        lines.select(F.explode(buckets).alias("bucket")).groupBy("bucket").count()
    )
    colliding_buckets = checkpoint(
        bucket_sizes.where(F.col("count") > 1).select("bucket"), "crowded"
    )
    candidate_buckets = Sieve.of(colliding_buckets, "bucket", bits_per_row=256).passing(
        buckets
    )
    return lines.withColumn("bucket", F.explode(candidate_buckets)).join(
        colliding_buckets, "bucket", "left_semi"
    )


def _wording(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each `node` with its normalized `line` and that line's `length`, read from its first occurrence."""
    positions_by_doc = lines.groupBy("first.key").agg(
        F.collect_set(F.struct("node", "first.position")).alias("wanted")
    )

    def extract_lines(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: F.struct(entry["node"], F.get(all_lines, entry["position"])),
        )

    # Cast to the exact type of the stored keys so that deduplication and the join share one shuffle of the texts.
    unique_texts = texts.withColumn(
        "key", F.col("key").cast(positions_by_doc.schema["key"].dataType)
    ).dropDuplicates(["key"])
    extracted_lines = unique_texts.join(positions_by_doc, "key").select(
        F.inline(bind_once(F.split("text", "\n"), extract_lines))
    )
    return map_texts(
        extracted_lines.toDF("node", "text"), normal_forms, "line string, length int"
    )


def _filter_by_hamming_distance(pairs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the distinct pairs of a line and its `other` line whose signatures are within the Hamming threshold."""
    node, other = F.col("node"), F.col("other.node")
    hamming_distance = sum(
        F.bit_count(F.col("signature")[i].bitwiseXOR(F.col("other.signature")[i]))
        for i in range(SIMHASH_BLOCKS)
    )
    close_pairs = pairs.where(
        (node != other)
        & (
            hamming_distance
            <= config.max_differing * SIMHASH_BLOCKS * config.block_bits
        )
    )
    return close_pairs.select(
        F.least(node, other).alias("left"), F.greatest(node, other).alias("right")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, normalized_lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    percent = config.percent

    def verify(batches):
        for batch in batches:
            similar = are_similar(percent, batch["left_line"], batch["right_line"])
            yield pa.record_batch(
                {"left": batch["left"], "right": batch["right"], "similar": similar}
            )

    pairs_with_text = pairs.join(
        normalized_lines.toDF("left", "left_line"), "left"
    ).join(normalized_lines.toDF("right", "right_line"), "right")
    return pairs_with_text.mapInArrow(verify, "left long, right long, similar boolean")


def _find_first_occurrences(
    lines: DataFrame, components: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Map the `digest` of every repeated or linked line to the first occurrence in its cluster, as `keeper`."""
    duplicated_lines = lines.join(components, "node", "left").where(
        (F.col("copies") > 1) | F.col("component").isNotNull()
    )
    cluster_members = checkpoint(
        duplicated_lines.select(
            "digest", "first", F.coalesce("component", "node").alias("component")
        ),
        "repeated",
    )
    return cluster_members.join(
        aggregate_per_key(
            cluster_members, ["component"], F.min("first").alias("keeper")
        ),
        "component",
    )


def _find_duplicate_positions(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return each document's key and the positions of its lines that are not the first in their cluster."""
    duplicates = occurrences.join(first_occurrences, "digest").where(
        F.struct("key", "position") != F.col("keeper")
    )
    return duplicates.groupBy("key").agg(F.collect_set("position").alias("positions"))


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return bind_once(F.split(text, "\n"), join_remaining)
