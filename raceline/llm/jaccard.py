"""Exact Jaccard self-join on word shingles, computed in size-banded tiles with bitmap signatures.

Sets of similar size are packed into blocks, and a tile is a pair of blocks. Within a tile, popcounts of hashed bitmaps
give an upper bound on each overlap, and only pairs that pass get a sorted-array intersection (`jaccard_tiles`).

Tiling entire bands would take time quadratic in the corpus size, so two filters select the required tiles without
false negatives: sets with too many unique shingles are pruned, and two blocks are compared only if they share one of
their sets' rarest shingles. Shingles are compared by their 64-bit hashes.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raceline.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    shingle_hashes,
    split_words,
)
from raceline.llm.frames import (
    CheckpointFn,
    ceil_fraction,
    document_key,
    materialize,
    select_keyed_texts,
    map_texts,
    unique_column_name,
    workspace,
)
from raceline.llm.jaccard_tiles import LINKS_SCHEMA, link_tiles
from raceline.llm.sieve import Sieve
from raceline.operators.components import connected_components, to_undirected_edges
from raceline.operators.keyed import aggregate_per_key

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# Approximate maximum number of sets and of shingles per block, whichever is reached first.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 18
# A probe extends a set's prefix by one shingle for every this many in the set. Longer probes prune more documents.
PROBE_EXTENSION = 16


def jaccard_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Link documents with a shingle Jaccard similarity of at least `percent` and group them into connected components.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle set holds the distinct runs of `width` words; a
    shorter text is a single shingle. Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the
    minimum id in the row's connected component) and `n_links` (the number of other rows directly linked to it).

    Null text or text with no words has an empty set and no links. Texts are never truncated. Duplicate rows are linked
    like any other identical texts. Rows with a null id are linked too but never supply the `component_id`, which is
    null only if no member has an id. Other columns are ignored, and empty input gives an empty result.
    """
    return _group_near_duplicates(docs, width, percent).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep only the row with the minimum id in each group found by `jaccard_groups`, preserving all columns.

    Ties between different texts with the same id are broken by text hash. Most rows without duplicates avoid a shuffle.
    """
    is_non_leader = F.bool_or(F.col("key") != F.col("leader")).alias("follows")
    key_stats = aggregate_per_key(
        _group_near_duplicates(docs, width, percent),
        ["key"],
        F.count("*").alias("rows"),
        is_non_leader,
    )
    duplicate_keys = materialize(
        key_stats.where("follows OR rows > 1"), "surplus-documents"
    )
    key_col = unique_column_name(docs, "key")
    candidate_docs, unique_docs = Sieve.of(duplicate_keys, "key.hash").split(
        docs, document_key(docs)["hash"]
    )
    deduplicated = candidate_docs.withColumn(
        key_col, document_key(docs)
    ).dropDuplicates([key_col])
    return unique_docs.union(
        deduplicated.join(
            duplicate_keys.where("follows").select(F.col("key").alias(key_col)),
            key_col,
            "left_anti",
        ).drop(key_col)
    )


def _group_near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's `key`, `size`, `n_links` and `leader` (the minimum key in its group)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession, "jaccard") as save:
        doc_sets, candidates = _find_candidate_sets(texts, width, percent, save)
        shingles = save(
            _build_candidate_shingle_sets(texts, candidates, width), "shingles"
        )
        ranked = save(_rank_by_rarity(shingles, candidates, percent), "ranked")
        blocked_sets = _assign_blocks(ranked)
        links = save(
            _build_tiles(blocked_sets).mapInArrow(
                partial(link_tiles, percent), LINKS_SCHEMA
            ),
            "links",
        )

        components = connected_components(to_undirected_edges(links, "node", "root"))
        linked_sets = candidates.join(components, "node").join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
        )
        leaders = aggregate_per_key(
            linked_sets, ["component"], F.min("key").alias("leader")
        )
        groups = materialize(
            linked_sets.join(leaders, "component").select(
                "set_id", "leader", "n_links"
            ),
            "jaccard-groups",
        )

    duplicate_sets = (
        _deduplicate_sets(doc_sets)
        .where(F.col("copies") > 1)
        .select("set_id", "copies", F.col("key").alias("first"))
    )
    set_groups = duplicate_sets.join(groups, "set_id", "full")
    return doc_sets.join(set_groups, "set_id", "left").select(
        "key",
        "size",
        F.coalesce("leader", "first", "key").alias("leader"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("n_links", F.lit(0))).alias(
            "n_links"
        ),
    )


def _find_candidate_sets(
    texts: DataFrame, width: int, percent: int, save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set id and size, and the distinct sets that may be similar to another, each with a `node` id.

    A probe is an extended prefix of a set's smallest hashes: as many as a similar set may lack, plus an extension.
    Similar sets therefore share at least as many probe shingles as the shorter probe's extension. Counting the
    shingles unique to one probe takes a single aggregation, however frequent the other shingles are.
    """
    with workspace(texts.sparkSession, "probes") as save_temp:
        compute_sketches = partial(_compute_sketches, width, percent)
        sketches = save_temp(
            map_texts(
                texts, compute_sketches, "set_id binary, size long, probe array<long>"
            ),
            "sketches",
        )
        doc_sets = materialize(sketches.drop("probe"), "jaccard-members")
        set_hash = F.xxhash64("set_id")
        unshared_counts = (
            sketches.select(set_hash.alias("owner"), "probe")
            .select("owner", F.explode("probe").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
            .where(F.col("owner") == F.col("other"))
            .groupBy("owner")
            .agg(F.count("*").alias("unshared"))
        )
        size = F.col("size")
        min_overlap = ceil_fraction(F.col("size"), percent, 100)
        max_unshared = (
            size
            - min_overlap
            + F.floor(size / PROBE_EXTENSION)
            - F.floor(min_overlap / PROBE_EXTENSION)
        )
        candidates = (
            _deduplicate_sets(doc_sets)
            .withColumn("owner", set_hash)
            .join(unshared_counts, "owner", "left")
            .where(F.coalesce("unshared", F.lit(0)) <= max_unshared)
            .select(
                "set_id",
                "size",
                "copies",
                "key",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        return doc_sets, save(candidates, "suspects")


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    non_empty = doc_sets.where(F.col("size") > 0)
    return non_empty.groupBy("set_id", "size").agg(
        F.count("*").alias("copies"), F.min("key").alias("key")
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return each candidate's `node` and `shingles`. A Bloom filter drops most other texts before the shuffle."""
    prefiltered = Sieve.of(candidates, "key.hash").sift(texts, "key.hash")
    candidate_texts = (
        prefiltered.dropDuplicates(["key"])
        .join(candidates.select("key", "node"), "key")
        .select("node", "text")
    )
    return map_texts(
        candidate_texts,
        partial(_compute_shingles_column, width),
        "shingles array<long>",
    )


def _rank_by_rarity(
    shingles: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Compute each set's shared shingles, `prefix` (which any similar set must intersect), size `band` and `cell`.

    The `cell` is a MinHash over mid-frequency shingles. Most members of a large near-duplicate cluster get the same
    cell and so share blocks, while texts with only boilerplate in common do not. It has no effect on which sets are
    linked.
    """
    postings = shingles.select("node", F.explode("shingles").alias("shingle"))
    shared_shingles = aggregate_per_key(
        postings, ["shingle"], F.count("*").alias("holders")
    ).where(F.col("holders") > 1)
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    sets = (
        postings.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(by_frequency.alias("ranked"))
        .join(candidates, "node")
    )

    # Shingles unique to a set rank first, so they count toward its prefix length.
    size, n_shared = F.col("size"), F.size("ranked")
    prefix_length = (n_shared - ceil_fraction(size, percent, 100) + 1).cast("int")
    mid_frequency_shingles = F.slice(
        "ranked", prefix_length, F.ceil(size / 3).cast("int")
    )
    return sets.where(prefix_length > 0).select(
        "node",
        "size",
        "copies",
        F.sort_array("ranked").alias("shingles"),
        F.slice("ranked", 1, prefix_length).alias("prefix"),
        # This shorter prefix length is sufficient when the other set is at least as large.
        (n_shared - ceil_fraction(size, 2 * percent, 100 + percent) + 1).alias(
            "short_prefix"
        ),
        F.floor(F.log(size) / math.log(101 / percent)).alias("band"),
        F.array_min(
            F.transform(mid_frequency_shingles, lambda shingle: F.xxhash64(shingle))
        ).alias("cell"),
    )


def _assign_blocks(ranked: DataFrame) -> DataFrame:
    n_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
    )
    blocks_per_cell = aggregate_per_key(
        ranked, ["band", "cell"], n_blocks.alias("lanes")
    )
    block_id = F.xxhash64("band", "cell", F.pmod(F.xxhash64("node"), "lanes"))
    return ranked.join(blocks_per_cell, ["band", "cell"]).withColumn("block", block_id)


def _build_tiles(blocked_sets: DataFrame) -> DataFrame:
    """Pair blocks from the same or adjacent bands that share a prefix shingle, and attach the sets of both blocks."""
    postings = (
        blocked_sets.select(
            "block",
            "band",
            "short_prefix",
            F.posexplode("prefix").alias("rank", "shingle"),
        )
        .groupBy("shingle", "block", "band")
        .agg(F.bool_or(F.col("rank") < F.col("short_prefix")).alias("early"))
    )
    short_prefix_postings = postings.where("early").select(
        "shingle", F.col("block").alias("other"), F.col("band").alias("low_band")
    )
    block_pairs = (
        postings.join(short_prefix_postings, "shingle")
        .where((F.col("band") - F.col("low_band")).between(0, 1))
        .select(
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
        )
        .distinct()
    )
    sets_by_block = aggregate_per_key(
        blocked_sets,
        ["block"],
        F.collect_list(F.struct("node", "size", "copies", "shingles")),
    )
    return (
        block_pairs.join(sets_by_block.toDF("left", "left_sets"), "left")
        .join(sets_by_block.toDF("right", "right_sets"), "right")
        .select(
            "left_sets",
            "right_sets",
            (F.col("left") == F.col("right")).alias("diagonal"),
        )
    )


def _compute_shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    word_hashes = words.hashes()
    hashes = shingle_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
        else:
            sets.append(shingle_hashes(word_hashes[start:end], end - start)[:1])
    return sets


def _compute_shingles_column(width: int, texts: pa.Array) -> dict:
    return {"shingles": _sets_to_list_array(_compute_shingle_sets(width, texts))}


def _compute_sketches(width: int, percent: int, texts: pa.Array) -> dict:
    sets = _compute_shingle_sets(width, texts)
    sizes = np.array([len(shingles) for shingles in sets])
    probe_lengths = sizes * (100 - percent) // 100 + sizes // PROBE_EXTENSION + 1
    set_ids = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
    ]
    probes = [
        shingles[:length] for shingles, length in zip(sets, probe_lengths, strict=True)
    ]
    return {
        "set_id": pa.array(set_ids, pa.binary()),
        "size": sizes,
        "probe": _sets_to_list_array(probes),
    }


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )
