"""Unigram tokenizer: encode text as the piece sequence with the highest total log score, and decode it back."""

import re
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raceline.llm.arrays import (
    SPACE,
    to_binary_array,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)
from raceline.llm.trie import NONE, DoubleArrayTrie

WHITESPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0


class Piece(NamedTuple):
    """A vocabulary entry. Its `kind` is 'normal', 'byte' (written like `<0x0A>`), 'unknown' or 'control'."""

    spelling: str
    score: float = 0.0
    kind: str = "normal"


class UnigramModel:
    """Encodes and decodes text with a vocabulary whose pieces are assigned sequential ids from 0.

    The whitespace marker in a piece represents a space, and one space is prepended to each text. No other
    normalisation is applied. An out-of-vocabulary character falls back to byte pieces, or to the unknown piece if the
    vocabulary lacks them. So does a literal marker character in the input, which makes the round trip lossless when
    byte fallback is available.
    """

    def __init__(self, pieces: Iterable[Piece]):
        pieces = list(pieces)
        surfaces = [_surface_bytes(piece) for piece in pieces]
        kinds = np.array([piece.kind for piece in pieces])
        normal_ids = {
            surfaces[piece_id]: piece_id
            for piece_id in np.flatnonzero(kinds == "normal").tolist()
        }
        byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id in np.flatnonzero(kinds == "byte").tolist()
        }
        self.trie = DoubleArrayTrie.build(normal_ids)
        self.unknown_id = kinds.tolist().index("unknown")
        self.byte_ids = (
            np.int32([byte_ids[byte] for byte in range(256)])
            if len(byte_ids) == 256
            else None
        )
        self.is_fallback = np.isin(kinds, ["byte", "unknown"])
        # The last score, at index NONE, is used for out-of-vocabulary characters.
        min_score = min(
            (pieces[piece_id].score for piece_id in normal_ids.values()), default=0.0
        )
        self.scores = np.array(
            [*(piece.score for piece in pieces), min_score - UNKNOWN_PENALTY]
        )
        self.surfaces, self.surface_offsets = map(
            np.array, to_utf8_buffers(pa.array(surfaces, pa.binary()))
        )
        # Bytes that precede a space within a piece. Splitting at a space after any other byte cannot change the result.
        self.joins_space = np.zeros(256, bool)
        self.joins_space[
            [
                byte
                for key in normal_ids
                for byte, next_byte in pairwise(key)
                if next_byte == SPACE
            ]
        ] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids. Empty texts give empty lists and nulls stay null."""
        data, offsets = to_utf8_buffers(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        spaces = np.flatnonzero(data == SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~self.joins_space[data[spaces - 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        # Most words repeat, so dictionary-encode them and segment each distinct word once.
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = _gather_lists(
            *self._segment(*to_utf8_buffers(words.dictionary)), words.indices.to_numpy()
        )
        return _propagate_nulls(
            texts, to_list_array(id_offsets[np.searchsorted(boundaries, offsets)], ids)
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Null or out-of-range ids become the unknown piece; invalid UTF-8 becomes U+FFFD."""
        _, offsets = flatten_list_array(encoded)
        ids = encoded.flatten().fill_null(NONE).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.is_fallback)), ids, self.unknown_id)
        data, byte_offsets = _gather_lists(self.surfaces, self.surface_offsets, ids)
        byte_strings = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        texts = [
            text.removeprefix(b" ").decode(errors="replace") for text in byte_strings
        ]
        return _propagate_nulls(encoded, pa.array(texts, pa.string()))

    def _segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-scoring segmentation of each byte string, as flat piece ids and list offsets."""
        starts, ends, ids = self._lattice(data, offsets)
        path = _viterbi_path(starts, ends, self.scores[ids], len(data))
        starts = starts[path]
        ends = ends[path]
        ids = ids[path]
        if self.byte_ids is None:
            return np.where(
                ids == NONE, np.int32(self.unknown_id), ids
            ), np.searchsorted(starts, offsets)
        counts = np.where(ids == NONE, ends - starts, 1)
        positions = concat_ranges(starts, counts)
        ids = np.repeat(ids, counts)
        return np.where(
            ids == NONE, self.byte_ids[data[positions]], ids
        ), np.searchsorted(positions, offsets)

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice edges (start, end, id) for every matching piece and every out-of-vocabulary character."""
        is_char_start = np.append((data & 0xC0) != 0x80, True)
        is_char_start[offsets] = True
        char_offsets = np.flatnonzero(is_char_start).astype(np.int32)
        starts, ends = char_offsets[:-1], char_offsets[1:]
        limits = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))[starts]
        edges = self.trie.matches(data, starts, limits)
        min_end = np.full(len(data), len(data) + 1, np.int32)
        np.minimum.at(min_end, edges[0], edges[1])
        unknown_edges = np.stack([starts, ends, np.full_like(starts, NONE)])[
            :, min_end[starts] != ends
        ]
        return np.concatenate([edges, unknown_edges], axis=1)


def _viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, length: int
) -> np.ndarray:
    """Return the edge indices of the best path from 0 to `length`, in order. Ties favour the longer last piece.

    Every path passes through the cut points, the positions that no edge spans. The segments between them are solved
    in one vectorised pass, one byte per step, so the step count is the length of the longest segment, even for
    scripts written without spaces.
    """
    max_end = np.zeros(length + 1, np.int32)
    np.maximum.at(max_end, starts + 1, ends)
    is_cut_point = np.maximum.accumulate(max_end) <= np.arange(length + 1)
    cut_points = np.flatnonzero(is_cut_point)
    steps = concat_ranges(0, np.diff(cut_points))[starts]
    edges_by_step = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )

    best_scores = np.full(length + 1, -np.inf)
    backpointers = np.zeros(length + 1, np.int64)
    for step, (low, high) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(steps)).tolist())
    ):
        edges = edges_by_step[low:high]
        path_scores = scores[edges] + (best_scores[starts[edges]] if step else 0)
        targets = ends[edges]
        improved = np.flatnonzero(path_scores > best_scores[targets])
        best_scores[targets[improved]], backpointers[targets[improved]] = (
            path_scores[improved],
            edges[improved],
        )

    on_path = np.zeros(length + 1, bool)
    positions = cut_points[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_cut_point[positions]]
    return backpointers[on_path]


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == "byte":
        return bytes.fromhex(re.fullmatch("<0x(..)>", piece.spelling)[1])
    surfaces = {
        "normal": piece.spelling.replace(WHITESPACE_MARKER, " "),
        "unknown": UNKNOWN_SURFACE,
        "control": "",
    }
    return surfaces[piece.kind].encode()


def _gather_lists(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(offsets)[indices]
    return values[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def _propagate_nulls(source: pa.Array, result: pa.Array) -> pa.Array:
    if not source.null_count:
        return result
    return result.take(
        pa.array(
            np.arange(len(result)), mask=source.is_null().to_numpy(zero_copy_only=False)
        )
    )
