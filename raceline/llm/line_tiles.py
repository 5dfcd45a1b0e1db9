"""Exact edit-similarity self-join of the lines within one task.

A segment of a line that is missing from another line near the same position costs at least one edit. Two lines
therefore cannot be similar if the longer has more non-overlapping missing segments than the maximum edit distance.
Counting is bit-parallel, with 64 pairs per word. One segmentation of each line into rare segments prunes nearly all
pairs, the optimal segmentation for each pair prunes most of the rest, and the remaining candidates are verified by edit
distance. Hash collisions only add candidates.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from raceline.llm.arrays import (
    GOLDEN_GAMMA,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)
from raceline.llm.line_similarity import max_edit_distance, is_within_edit_distance

# Maximum number of lines and characters indexed at a time. These bound the size of an index.
INDEX_LINES = 4096
MAX_INDEX_CHARS = 3 << 18
# Bitset words processed per counting step, few enough to fit in the CPU cache.
STEP_CELLS = 8192

# Maximum number of zones that an unedited segment can shift by.
_ZONE_RADIUS = 2
_SLAB = 64
_SLOTS_PER_COLUMN = 256
# Longer lines contain so many segments by chance that one segmentation for all their pairs prunes too few.
_MAX_SEGMENTED_LENGTH = 1536
# Number of characters segmented per batch.
_SEGMENTATION_BATCH_CHARS = 1 << 19


class _Lines(NamedTuple):
    """Lines sorted by length. For each character, `endings` packs one byte from it and each of the previous seven."""

    endings: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    allowed: np.ndarray

    @classmethod
    def of(
        cls, normalized_lines: pa.ChunkedArray, order: np.ndarray, percent: int
    ) -> "_Lines":
        lengths = pc.utf8_length(normalized_lines).to_numpy().astype(np.int64)
        char_bytes = np.zeros(7 + lengths.sum(), np.uint8)
        offset = 7
        for chunk in iter_chunks(pa.table({"text": normalized_lines}).to_batches()):
            data = to_utf8_buffers(chunk["text"])[0]
            last_bytes = data[np.roll(data & 0xC0 != 0x80, -1)]
            char_bytes[offset : offset + len(last_bytes)] = last_bytes
            offset += len(last_bytes)
        endings = np.ndarray(len(char_bytes) - 7, "<u8", char_bytes, strides=(1,))
        return cls(
            endings,
            lengths_to_offsets(lengths)[order],
            lengths[order],
            max_edit_distance(lengths[order], percent),
        )


class _AlignmentGrid:
    """Centres lines on the columns of the `last` (longest) line and maps each segment to an index row.

    Between lines at most `allowed` edits apart, an unedited segment shifts by at most half as many columns, rounded up,
    regardless of the two lengths.
    """

    def __init__(self, lines: _Lines, last: int):
        self.lines = lines
        self.columns = int(lines.lengths[last])
        self.zone_width = max(1, -(-int(lines.allowed[last]) // (2 * _ZONE_RADIUS)))
        self.slots = _SLOTS_PER_COLUMN * self.zone_width
        # Segment widths do not affect correctness. Longer lines contain more of the short segments by chance.
        widths_by_length = [
            (64, range(2, 4)),
            (512, range(3, 5)),
            (_MAX_SEGMENTED_LENGTH, range(2, 6)),
            (self.columns, range(3, 7)),
        ]
        self.widths = next(
            widths
            for max_length, widths in widths_by_length
            if self.columns <= max_length
        )

    def slabs(self, size: int) -> list[np.ndarray]:
        """Return all column indices in batches of `size`, shaped to broadcast against line indices."""
        return _batches(np.arange(self.columns)[:, None], size)

    def places(self, line: np.ndarray, column: np.ndarray) -> np.ndarray:
        return column - (self.columns - self.lines.lengths[line]) // 2

    def rows(
        self, line: np.ndarray, column: np.ndarray, widths: Iterable
    ) -> Iterator[np.ndarray]:
        """For each width, yield the index rows of the segments ending at these columns, clamped to the line's bounds."""
        positions = np.minimum(
            np.maximum(self.places(line, column), 0), self.lines.lengths[line] - 1
        )
        endings = self.lines.endings[self.lines.starts[line] + positions]
        for width in widths:
            hashes = (endings >> (64 - 8 * width)) * GOLDEN_GAMMA >> 32
            yield (hashes * self.slots >> 32).view(
                np.int64
            ) + column // self.zone_width * self.slots

    def whole_rows(self, line: np.ndarray, column: np.ndarray) -> Iterator[np.ndarray]:
        """Like `rows`, but with -1 for segments that extend outside their line."""
        positions = self.places(line, column)
        positions[positions >= self.lines.lengths[line]] = -1
        for width, rows in zip(self.widths, self.rows(line, column, self.widths)):
            rows[positions < width - 1] = -1
            yield rows


class _SegmentIndex:
    """Bitmap index from (zone, segment hash) to the `members` that do not contain that segment near that zone."""

    def __init__(self, grid: _AlignmentGrid, members: np.ndarray):
        self.grid = grid
        self.members = members
        self.cells = -(-len(members) // 64)
        # Long lines are indexed a few at a time, which would leave most bits of a 64-bit word unused.
        self.kind = np.min_scalar_type((1 << min(len(members), 64)) - 1)

        zones = grid.slabs(grid.zone_width)
        member_byte = np.arange(len(members))[:, None] >> 3
        bitmap = np.zeros(
            (_ZONE_RADIUS + len(zones), grid.slots * self.cells), self.kind
        )
        bitmap_bytes = bitmap[_ZONE_RADIUS:].reshape(-1).view(np.uint8)
        for columns in zones:
            for rows in grid.rows(members[:, None], columns.T, grid.widths):
                byte_offsets = rows * (self.cells * self.kind.itemsize) + member_byte
                for bit in range(8):
                    bitmap_bytes[byte_offsets[bit::8].ravel()] |= 1 << bit
        for zone in range(len(zones)):
            for neighbour in bitmap[zone + 1 : zone + 2 * _ZONE_RADIUS + 1]:
                bitmap[zone] |= neighbour
            np.invert(bitmap[zone], out=bitmap[zone])
        self.lacking = bitmap.reshape(-1, self.cells)
        # The last row is outside all zones and serves as the sentinel for "no segment".
        self.lacking[-1] = 0

    def rare_pieces(self, probes: np.ndarray) -> np.ndarray:
        """For each probe line, return the rows of non-overlapping segments that few members contain, padded with -1."""
        grid = self.grid
        missing_counts = np.bitwise_count(self.lacking).sum(axis=1, dtype=np.uint16)
        missing_fractions = np.linspace(0, 1, 8 * self.kind.itemsize * self.cells + 1)
        # A segment is far more common among lines of its own language than overall, so its score falls steeply with
        # frequency. The minimum is negative, so no segmentation picks a segment that extends outside its line.
        scores = ((missing_fractions**5 * 1000).astype(np.int16) - 1)[missing_counts]
        segments = np.full((grid.columns // grid.widths[0], len(probes)), -1, np.int32)
        for batch in _batches(
            np.arange(len(probes)), max(1, _SEGMENTATION_BATCH_CHARS // grid.columns)
        ):
            widths = _optimal_segmentation(grid, probes[batch], scores).T
            line, column = np.nonzero(widths > 1)
            rows = next(grid.rows(probes[batch][line], column, [widths[line, column]]))
            segments[concat_ranges(0, np.bincount(line)), batch[line]] = rows
        return segments.T

    def missed(self, segments: np.ndarray) -> Iterator[np.ndarray]:
        """For the n-th segment of each line in turn, yield a bitmask of the pairs in which it is missing."""
        for rows in segments.T[(segments >= 0).any(axis=0)].astype(np.intp):
            yield self.lacking.take(rows, axis=0)

    def certain_edits(self, probes: np.ndarray) -> Iterator[np.ndarray]:
        """Scan the probe lines, yielding per column window a bitmask of the pairs with a missing segment ending there."""
        widths = self.grid.widths
        min_width = self.grid.widths[0]
        zeros = np.zeros((len(probes), self.cells), self.kind)
        # `no_end_masks[i]` marks the pairs in which no counted segment ended i + 1 characters ago.
        no_end_masks = [zeros] * (widths[-1] - 1)
        window_ends = zeros.copy()
        for columns in self.grid.slabs(_SLAB):
            for column, rows in enumerate(
                zip(*self.grid.whole_rows(probes, columns)), columns[0, 0]
            ):
                ends = self.lacking.take(rows[-1], axis=0)
                for width in widths[-2::-1]:
                    ends &= no_end_masks[width - 1]
                    ends |= self.lacking.take(rows[width - min_width], axis=0)
                for mask in no_end_masks[: min_width - 1]:
                    ends &= mask
                no_end_masks = [~ends, *no_end_masks[:-1]]
                if column % min_width:
                    window_ends |= ends
                else:
                    yield window_ends
                    window_ends = ends
        yield window_ends

    def open_pairs(
        self, probes: np.ndarray, edit_masks: Iterable[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Pair each probe line with the earlier, differently labelled members that pass the length and edit filters."""
        if (labels[np.append(probes, self.members)] == labels[probes[0]]).all():
            return np.empty((0, 2), np.int64)
        lengths = self.grid.lines.lengths
        max_edits = self.grid.lines.allowed
        candidate_mask = ~_more_than(
            max_edits[probes], edit_masks, self.cells, self.kind
        )
        has_candidates = candidate_mask.any(axis=1)
        bits = np.unpackbits(
            candidate_mask[has_candidates].view(np.uint8),
            axis=1,
            count=len(self.members),
            bitorder="little",
        )
        row, member = np.divmod(np.flatnonzero(bits.view(bool)), len(self.members))
        line = probes[has_candidates][row]
        other = self.members[member]
        is_candidate = (
            (other < line)
            & (lengths[line] - lengths[other] <= max_edits[line])
            & (labels[other] != labels[line])
        )
        return np.column_stack([line[is_candidate], other[is_candidate]])


def find_tile_links(percent: int, tile: pa.Table) -> pa.Table:
    """Return enough component pairs (`left`, `right`) to connect all similar lines in a tile.

    A tile holds the normalized `line`, its `length` and its `component` for one or two length bands (`band`). With one
    band, all lines are compared with each other. With two, only pairs across the bands are compared.
    """
    normalized_lines = tile["line"]
    bands = tile["band"].to_numpy()
    order = np.lexsort([tile["length"].to_numpy(), bands])
    labels = tile["component"].to_numpy()[order]
    links = []
    for longer, shorter in _iter_candidate_pairs(
        _Lines.of(normalized_lines, order, percent),
        int((bands < bands.max()).sum()),
        labels,
    ):
        if labels[longer] != labels[shorter]:
            longer_text = normalized_lines[order[longer]].as_py()
            shorter_text = normalized_lines[order[shorter]].as_py()
            if is_within_edit_distance(
                longer_text, shorter_text, max_edit_distance(len(longer_text), percent)
            ):
                links.append((labels[longer], labels[shorter]))
                labels[labels == labels[longer]] = labels[shorter]
    left, right = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"left": left, "right": right})


def _iter_candidate_pairs(
    lines: _Lines, split: int, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs with different labels. Unless `split` is 0, each pair has one line on either side of it."""
    min_match_lengths = lines.lengths - lines.allowed
    for longer in _group_by_length(lines.lengths, split):
        grid = _AlignmentGrid(lines, longer[-1])
        segments = None
        candidates = np.arange(
            np.searchsorted(lines.lengths, min_match_lengths[longer[0]]),
            split or longer[-1],
        )
        capacity = min(INDEX_LINES, -(-MAX_INDEX_CHARS // grid.columns))
        for shorter in _batches(candidates, capacity // 64 * 64 or capacity):
            probes = longer[
                (longer > shorter[0])
                & (min_match_lengths[longer] <= lines.lengths[shorter[-1]])
            ]
            index = _SegmentIndex(grid, shorter)
            batch_size = max(1, STEP_CELLS // index.cells)
            if grid.columns <= _MAX_SEGMENTED_LENGTH:
                segments = index.rare_pieces(longer) if segments is None else segments
                has_candidates = np.zeros(len(labels), bool)
                for batch in _batches(probes, batch_size):
                    has_candidates[
                        index.open_pairs(
                            batch, index.missed(segments[batch - longer[0]]), labels
                        )[:, 0]
                    ] = True
                probes = np.flatnonzero(has_candidates)
            for batch in _batches(probes, batch_size):
                yield from zip(
                    *index.open_pairs(batch, index.certain_edits(batch), labels).T
                )
            # Free this index so it is not held in memory while the next one is built.
            del index


def _group_by_length(lengths: np.ndarray, start: int) -> Iterator[np.ndarray]:
    """Split the lines from `start` onwards into runs of similar length."""
    while start < len(lengths):
        stop = np.searchsorted(lengths, lengths[start] * 5 // 4, "right")
        yield np.arange(start, stop)
        start = stop


def _batches(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _optimal_segmentation(
    grid: _AlignmentGrid, probes: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Segment lines for the highest total score. Return, by column and line, the width of the segment ending there.

    A skipped character has width 1. While totals are compared, their lowest three bits hold the last segment's width.
    """
    steps = np.array([1, *grid.widths])
    # The rows past the last column stay 0, and negative indices read them as the rows before the first column.
    totals = np.zeros((grid.columns + steps[-1], len(probes)), np.int32)
    widths = np.empty((grid.columns, len(probes)), np.uint8)
    for columns in grid.slabs(-(-4 * STEP_CELLS // len(probes))):
        gains = np.ones((len(columns), len(steps), len(probes)), np.int32)
        for step_index, rows in enumerate(grid.whole_rows(probes, columns), 1):
            gains[:, step_index] = scores.take(rows) << 3 | int(steps[step_index])
        for column, gain in enumerate(gains, columns[0, 0]):
            best = (totals[column - steps] + gain).max(axis=0)
            totals[column], widths[column] = best & ~7, best & 7
    next_end = np.full(len(probes), grid.columns - 1, np.int32)
    for column in reversed(range(grid.columns)):
        widths[column] *= next_end == column
        next_end -= widths[column]
    return widths


def _more_than(
    limits: np.ndarray, planes: Iterable[np.ndarray], n_words: int, dtype: np.dtype
) -> np.ndarray:
    """Return a mask of the bits set in more bit planes than their row's limit. Overwrites the planes.

    Each bit has a bit-sliced counter, initialized to overflow just past the limit. Each digit is a carry-save adder
    that collects three planes before summing them and propagating the carry.
    """
    zeros = np.zeros((len(limits), n_words), dtype)
    digits = [
        [np.where(limits[:, None] >> bit & 1, zeros, ~zeros)]
        for bit in range(int(limits.max()).bit_length())
    ]
    overflow = zeros.copy()

    def add(plane: np.ndarray, start_digit: int) -> None:
        for digit in digits[start_digit:]:
            if len(digit) == 1:
                digit.append(plane)
                return
            # The carry is the inverse of the sum where the three bits differ, and equal to it otherwise.
            carry, total = digit
            total ^= carry
            carry ^= plane
            carry |= total
            total ^= plane
            carry ^= total
            digit[:], plane = [total], carry
        np.bitwise_or(overflow, plane, out=overflow)

    for plane in planes:
        add(plane, 0)
    for bit in range(len(digits)):
        add(zeros.copy(), bit)
    return overflow
