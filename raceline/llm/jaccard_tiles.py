"""Per-tile step of the Jaccard join: find the similar pairs of sets between two blocks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raceline.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

LINKS_SCHEMA = "node long, root long, n_links long"


class Block(NamedTuple):
    """Sets of similar size. `shingles` is sorted within each set and holds only shingles shared with another set."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> "Block":
        return cls(
            *(sets.field(name).to_numpy() for name in ("node", "size", "copies")),
            *flatten_list_array(sets.field("shingles"))
        )

    def bitmaps(self, n_bits: int) -> np.ndarray:
        """Return one bitmap per set as a row of 64-bit words, in which each shingle sets the bit it hashes to."""
        bit_matrix = np.zeros((len(self.nodes), n_bits), bool)
        bit_matrix[parent_indices(self.offsets), self.shingles % n_bits] = True
        return np.packbits(bit_matrix, axis=1).view(np.uint64)


def link_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield the minimum node of its local component and its number of linked documents.

    Pairs are aggregated within the task, so a tile yields at most one row per set.
    """
    for batch in batches:
        tile_links = []
        for left_sets, right_sets, diagonal in zip(*batch.columns, strict=True):
            left = Block.of(left_sets.values)
            right = Block.of(right_sets.values)
            rows, columns = find_similar_pairs(left, right, percent, diagonal.as_py())
            if len(rows):
                tile_links.append(_summarise_links(left, right, rows, columns))
        if tile_links:
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)), ["node", "root", "n_links"]
            )


def find_similar_pairs(
    left: Block, right: Block, percent: int, diagonal: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that meet the threshold. A block compared with itself returns each pair once."""
    min_overlaps = -(-percent * (left.sizes[:, None] + right.sizes) // (100 + percent))
    is_candidate = overlap_upper_bounds(left, right) >= min_overlaps
    rows, columns = np.nonzero(np.triu(is_candidate, 1) if diagonal else is_candidate)
    min_overlaps = min_overlaps[rows, columns]
    overlaps = np.zeros(len(rows), np.int64)
    if len(rows) > len(left.nodes) + len(right.nodes):
        overlaps = _overlap_lower_bounds(left, right)[rows, columns]
    is_unresolved = overlaps < min_overlaps
    overlaps[is_unresolved] = _exact_overlaps(
        left, right, rows[is_unresolved], columns[is_unresolved]
    )
    return rows[overlaps >= min_overlaps], columns[overlaps >= min_overlaps]


def overlap_upper_bounds(left: Block, right: Block) -> np.ndarray:
    """Compute an upper bound on each pair's overlap from the Hamming distance between their bitmaps.

    Each bit set in only one bitmap implies at least one shingle present in only one set.
    """
    left_counts = np.diff(left.offsets)[:, None]
    right_counts = np.diff(right.offsets)
    n_bits = 64 * (1 + max(left_counts.max(), right_counts.max()) // 32)
    right_bitmaps = right.bitmaps(n_bits)
    hamming_distances = np.array(
        [
            np.bitwise_count(bitmap ^ right_bitmaps).sum(1, np.int64)
            for bitmap in left.bitmaps(n_bits)
        ]
    )
    return np.minimum(
        (left_counts + right_counts - hamming_distances) // 2,
        np.minimum(left_counts, right_counts),
    )


def _overlap_lower_bounds(left: Block, right: Block) -> np.ndarray:
    """Compute a lower bound on each pair's overlap by inclusion-exclusion over the shingles found in most sets.

    This resolves most pairs in a cluster of near duplicates without an exact intersection.
    """
    shingles, frequencies = np.unique(
        np.concatenate([left.shingles, right.shingles]), return_counts=True
    )
    majority_shingles = shingles[2 * frequencies > len(left.nodes) + len(right.nodes)]
    left_counts, right_counts = (
        segment_sums(np.isin(block.shingles, majority_shingles), block.offsets)
        for block in (left, right)
    )
    return left_counts[:, None] + right_counts - len(majority_shingles)


def _exact_overlaps(
    left: Block, right: Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    overlaps = np.zeros(len(rows), np.int64)
    lengths = np.diff(right.offsets)
    for row in rows[run_start_mask(rows)]:
        pair_slice = slice(*np.searchsorted(rows, [row, row + 1]))
        right_indices = columns[pair_slice]
        left_shingles = left.shingles[left.offsets[row] : left.offsets[row + 1]]
        right_shingles = right.shingles[
            concat_ranges(right.offsets[right_indices], lengths[right_indices])
        ]
        is_shared = (
            left_shingles.take(
                np.searchsorted(left_shingles, right_shingles), mode="clip"
            )
            == right_shingles
        )
        overlaps[pair_slice] = segment_sums(
            is_shared, lengths_to_offsets(lengths[right_indices])
        )
    return overlaps


def _summarise_links(
    left: Block, right: Block, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    nodes, node_indices = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    src = node_indices[rows]
    dst = node_indices[len(left.nodes) + columns]
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    np.add.at(n_links, src, right.copies[columns])
    np.add.at(n_links, dst, left.copies[rows])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return np.stack([nodes, nodes[roots], n_links])[:, n_links > 0]
