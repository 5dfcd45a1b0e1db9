"""Language-agnostic, document-level statistics that distinguish prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from raceline.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    shingle_hashes,
    split_words,
    segment_sums,
    to_utf8_buffers,
)

# Bytes outside these classes are counted as symbols.
_BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": string.whitespace.encode(),
    "punctuation": b".,;:?'\"()-",
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
SHORT_WORD_BYTES = 3

STATISTIC_NAMES = (
    *(f"share_of_{name}" for name in (*_BYTE_CLASSES, "symbols")),
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "share_of_short_words",
    "share_of_commonest_word",
    "share_of_repeated_words",
    "share_of_repeated_pairs",
    "share_of_doubled_words",
    "share_of_repeated_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per text, in `STATISTIC_NAMES` order. Null or empty texts get all zeros."""
    data, offsets = to_utf8_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    class_ratios = [
        _segment_means(byte_classes == class_id, offsets)
        for class_id in range(len(_BYTE_CLASSES) + 1)
    ]

    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    n_words = np.diff(words.offsets)
    text_indices = parent_indices(words.offsets)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.ids]
    dup_word_ratio, top_word_ratio = _repetition_ratios(words.ids, words.offsets)

    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    bigram_offsets = lengths_to_offsets(np.maximum(n_words - 1, 0))
    dup_bigram_ratio, _ = _repetition_ratios(
        shingle_hashes(words.hashes(), 2)[bigram_starts] & 0xFFFFFFFF, bigram_offsets
    )

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    dup_line_ratio, _ = _repetition_ratios(
        lines.flatten().dictionary_encode().indices.to_numpy(),
        lengths_to_offsets(n_lines),
    )
    return np.column_stack(
        [
            *class_ratios,
            np.log1p(n_words),
            np.log1p(_segment_means(word_lengths, words.offsets)),
            np.log1p(n_words / n_lines),
            _segment_means(word_lengths <= SHORT_WORD_BYTES, words.offsets),
            top_word_ratio,
            dup_word_ratio,
            dup_bigram_ratio,
            _segment_means(
                words.ids[bigram_starts] == words.ids[bigram_starts + 1], bigram_offsets
            ),
            dup_line_ratio,
        ]
    )


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _repetition_ratios(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each list of 32-bit ids, return the fractions that repeat any earlier id and the most frequent id."""
    sorted_keys = np.sort(parent_indices(offsets) << 32 | ids)
    is_first = run_start_mask(sorted_keys)
    max_repeats = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(
        max_repeats,
        sorted_keys[is_first] >> 32,
        np.diff(np.flatnonzero(is_first), append=len(sorted_keys)) - 1,
    )
    return _segment_means(~is_first, offsets), max_repeats / np.maximum(
        np.diff(offsets), 1
    )
