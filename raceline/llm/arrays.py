"""NumPy and Arrow helpers used inside tasks: UTF-8 buffers, tokenization, hashing and ragged arrays.

A ragged array is stored as flat values plus `offsets`: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
# Process text in chunks of about this size to keep intermediate arrays small.
CHUNK_BYTES = 1 << 20
# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, stored as indices into `vocabulary`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across tasks."""
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each span of tokens into a space-separated string."""
        words = self.vocabulary.take(self.ids[concat_ranges(starts, lengths)]).cast(
            pa.string()
        )
        return pc.binary_join(to_list_array(lengths_to_offsets(lengths), words), " ")


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts using one of the translation tables above. Null texts produce no tokens."""
    data, offsets = to_utf8_buffers(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word > continues_word[1:])
    words = to_binary_array(
        normalized.translate(None, b" "),
        lengths_to_offsets(inclusive_ends + 1 - starts),
    ).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(), np.searchsorted(starts, offsets), words.dictionary
    )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word shingle starting at each word. Callers must skip shingles that run past a text's end."""
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with less than `chunk_bytes` bytes of `text`, not counting each chunk's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(end_offsets // chunk_bytes)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array. Nulls are treated as empty strings."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `to_utf8_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning 0 for empty lists. For boolean input, count the true values."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros(
        len(non_empty), np.int64 if values.dtype == bool else values.dtype
    )
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
