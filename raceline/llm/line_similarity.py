"""Line similarity for fuzzy deduplication: normalisation, SimHash signatures and edit distance."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from raceline.llm.arrays import (
    PUNCTUATION_SPLIT_TABLE,
    GOLDEN_GAMMA,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    split_words,
    segment_sums,
    to_utf8_buffers,
)

SIMHASH_BLOCKS = 8
# Words are split into pieces of this many bytes, and each piece is one SimHash feature.
PIECE_BYTES = 8
FINGERPRINTS_SCHEMA = (
    "lines array<struct<position int, digest binary, signature array<long>>>"
)

_LOWEST_BITS = np.uint64(0x0101010101010101)
_MAX_BYTE = 255


def normalise_lines(lines: pa.Array) -> TokenizedTexts:
    """Tokenize lines into lower-case words, dropping ASCII punctuation and whitespace."""
    return split_words(pc.utf8_lower(lines), PUNCTUATION_SPLIT_TABLE)


def fingerprints(block_bits: int, texts: pa.Array) -> dict:
    """Return the `position`, 128-bit `digest` and SimHash `signature` of every line non-empty after normalisation."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    words = normalise_lines(lines.flatten())
    has_words = np.diff(words.offsets) > 0
    words = words._replace(offsets=words.offsets[run_start_mask(words.offsets)])
    word_hashes = words.hashes()
    n_lines = int(has_words.sum())

    positional_hashes = mix64(
        word_hashes
        + concat_ranges(1, np.diff(words.offsets)).astype(np.uint64) * GOLDEN_GAMMA
    )
    digests = np.column_stack(
        [
            segment_sums(positional_hashes, words.offsets),
            segment_sums(mix64(positional_hashes), words.offsets),
        ]
    )
    fields = {
        "position": pa.array(concat_ranges(0, line_counts)[has_words], pa.int32()),
        "digest": to_binary_array(digests.tobytes(), 16 * np.arange(n_lines + 1)).cast(
            pa.binary()
        ),
        "signature": to_list_array(
            SIMHASH_BLOCKS * np.arange(n_lines + 1), _simhash(words, block_bits).ravel()
        ),
    }
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "lines": to_list_array(
            lengths_to_offsets(has_words)[lengths_to_offsets(line_counts)], records
        )
    }


def normal_forms(lines: pa.Array) -> dict:
    """Return each normalised `line` as a single string, with its `length` in characters."""
    words = normalise_lines(lines)
    normalised = words.joined(words.offsets[:-1], np.diff(words.offsets))
    return {"line": normalised, "length": pc.utf8_length(normalised)}


def max_edit_distance(
    length: int | np.ndarray, min_similarity_pct: int
) -> int | np.ndarray:
    """Return the largest edit distance that meets the similarity threshold, given the longer line's `length`."""
    return length * (100 - min_similarity_pct) // 100


def are_similar(
    min_similarity_pct: int, left_lines: pa.Array, right_lines: pa.Array
) -> pa.Array:
    """Check whether each pair of normalised lines meets the threshold. Similarity is 1 - edit distance / max length."""
    pairs = zip(left_lines.to_pylist(), right_lines.to_pylist(), strict=True)
    return pa.array(
        [
            is_within_edit_distance(
                a, b, max_edit_distance(max(len(a), len(b)), min_similarity_pct)
            )
            for a, b in pairs
        ],
        pa.bool_(),
    )


def is_within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Check whether the Levenshtein distance is at most `max_distance`, skipping the common prefix and suffix."""
    if abs(len(left) - len(right)) > max_distance:
        return False
    for _ in ("front", "back"):
        prefix_length = len(os.path.commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    shorter, longer = sorted([left, right], key=len)
    # Dropping equal-length prefixes never increases the distance, so comparing suffixes first rejects most pairs early.
    start_offsets = (2 * len(shorter) // 3, 0)
    return len(longer) <= max_distance or all(
        _edit_distance(longer[start:], shorter[start:]) <= max_distance
        for start in start_offsets
    )


def _edit_distance(pattern: str, text: str) -> int:
    """Compute edit distance with Myers' bit-parallel algorithm, storing a DP column as bit vectors of +1/-1 deltas."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in text:
        match_mask = char_masks.get(char, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(text) + vert_pos.bit_count() - vert_neg.bit_count()


def _simhash(words: TokenizedTexts, block_bits: int) -> np.ndarray:
    """Return `SIMHASH_BLOCKS` integers per line, where each bit is a majority vote over the line's distinct words.

    A long word contributes one feature per piece, so that the distance between signatures tracks the edit distance.
    """
    n_lines = len(words.offsets) - 1
    line_ids, word_ids, excluded_blocks = _distinct_words(words)
    piece_hashes, piece_offsets = _hash_word_pieces(words.vocabulary)
    n_pieces = np.diff(piece_offsets)[word_ids]
    feature_hashes = piece_hashes[concat_ranges(piece_offsets[word_ids], n_pieces)]
    line_ids = np.repeat(line_ids, n_pieces)
    excluded_blocks = np.repeat(excluded_blocks, n_pieces)
    line_offsets = np.searchsorted(line_ids, np.arange(n_lines + 1))
    excluded_counts = np.bincount(
        line_ids * (SIMHASH_BLOCKS + 1) + excluded_blocks,
        minlength=n_lines * (SIMHASH_BLOCKS + 1),
    )
    feature_counts = (
        np.diff(line_offsets)[:, None]
        - excluded_counts.reshape(n_lines, SIMHASH_BLOCKS + 1)[:, :SIMHASH_BLOCKS]
    )
    include_masks = np.packbits(
        np.repeat(
            ~np.eye(SIMHASH_BLOCKS + 1, SIMHASH_BLOCKS, dtype=bool), block_bits, 1
        ),
        axis=1,
    ).view(np.uint64)

    # Count eight bit positions at once, one per byte of a uint64. Runs are kept short enough that no byte overflows.
    run_starts = np.union1d(line_offsets[:-1], np.arange(0, len(line_ids), _MAX_BYTE))
    run_bit_counts = np.empty((len(run_starts), include_masks.shape[1], 8, 8), np.uint8)
    for hash_index in range(include_masks.shape[1]):
        feature_hashes = mix64(feature_hashes + GOLDEN_GAMMA)
        masked_hashes = feature_hashes & include_masks[:, hash_index][excluded_blocks]
        for bit in range(8):
            run_bit_counts[:, hash_index, :, bit] = (
                np.add.reduceat((masked_hashes >> bit) & _LOWEST_BITS, run_starts)
                .view(np.uint8)
                .reshape(-1, 8)
            )
    run_bit_counts = run_bit_counts.reshape(
        len(run_starts), SIMHASH_BLOCKS, block_bits
    ).astype(np.int32)
    is_line_start = run_start_mask(line_ids[run_starts])
    line_bit_counts = run_bit_counts[is_line_start]
    for run in np.flatnonzero(~is_line_start):
        line_bit_counts[line_ids[run_starts[run]]] += run_bit_counts[run]

    signatures = np.zeros((n_lines, SIMHASH_BLOCKS, 8), np.uint8)
    signatures[:, :, : block_bits // 8] = np.packbits(
        line_bit_counts > (feature_counts // 2).astype(np.int32)[:, :, None], axis=2
    )
    return signatures.view(np.int64)[:, :, 0]


def _distinct_words(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the line id, word id and excluded block (`SIMHASH_BLOCKS` if none) of each line's distinct words.

    Changing one word flips so many bits of a short line's SimHash that no block would still match. Each line is
    therefore split into eight segments, and words found only in segment j are excluded from block j, making that block
    insensitive to edits in the segment. A segment longer than the rest of its line is not excluded, since the block
    would carry too little information without it.
    """
    word_counts = np.diff(words.offsets)
    line_ids = parent_indices(words.offsets)
    segment_ids = (
        concat_ranges(0, word_counts) * SIMHASH_BLOCKS // word_counts[line_ids]
    )
    lengths_with_separator = (
        pc.binary_length(words.vocabulary).to_numpy()[words.ids] + 1
    )
    segment_lengths = np.bincount(
        line_ids * SIMHASH_BLOCKS + segment_ids,
        lengths_with_separator,
        len(word_counts) * SIMHASH_BLOCKS,
    ).reshape(-1, SIMHASH_BLOCKS)
    is_excludable = 2 * segment_lengths <= segment_lengths.sum(axis=1, keepdims=True)

    sorted_keys = np.sort(
        line_ids << 34 | words.ids.astype(np.int64) << 3 | segment_ids
    )
    is_first = run_start_mask(sorted_keys >> 3)
    first_keys = sorted_keys[is_first]
    last_keys = sorted_keys[np.roll(is_first, -1)]
    line_ids = first_keys >> 34
    segment_ids = first_keys & 7
    return (
        line_ids,
        first_keys >> 3 & 0x7FFFFFFF,
        np.where(
            (first_keys == last_keys) & is_excludable[line_ids, segment_ids],
            segment_ids,
            SIMHASH_BLOCKS,
        ),
    )


def _hash_word_pieces(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word piece together with its position in the word. Return the hashes and the per-word offsets."""
    data, offsets = to_utf8_buffers(vocabulary)
    lengths = np.diff(offsets)
    piece_offsets = lengths_to_offsets(-(-lengths // PIECE_BYTES))
    padded = np.zeros(piece_offsets[-1] * PIECE_BYTES, np.uint8)
    padded[concat_ranges(piece_offsets[:-1] * PIECE_BYTES, lengths)] = data
    positions = concat_ranges(0, np.diff(piece_offsets)).astype(np.uint64)
    return mix64(padded.view(np.uint64) + positions * GOLDEN_GAMMA), piece_offsets
