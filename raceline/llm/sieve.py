"""A size-bounded, single-hash Bloom filter that removes most unmatched rows before a join's shuffle.

It has no false negatives and a few false positives. Once it reaches its maximum size, adding hashes only raises the
false positive rate and lets more rows through to the join, so results are never affected.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceline.llm.arrays import flatten_list_array, to_list_array, lengths_to_offsets

MAX_BITS = 1 << 27


class Sieve(NamedTuple):
    """A bitmap indexed by the low bits of a hash. `cells` holds a power-of-two number of 64-bit words."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_col: str, bits_per_row: int = 32) -> "Sieve":
        """Build the filter from a column of 64-bit hashes. Only the aggregated bitmap is collected to the driver."""
        n_bits = min(MAX_BITS, 1 << (bits_per_row * (df.count() + 2)).bit_length())
        cells = np.zeros(n_bits // 64, np.int64)
        bit_masks = df.selectExpr(
            f"shiftright({hash_col}, 6) & {len(cells) - 1}",
            f"shiftleft(1L, int({hash_col} & 63))",
        )
        nonzero_cells = (
            bit_masks.toDF("cell", "bit")
            .groupBy("cell")
            .agg(F.bit_or("bit").alias("bits"))
            .toArrow()
        )
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.cells[hashes >> 6 & (len(self.cells) - 1)] >> (hashes & 63) & 1
        ).astype(bool)

    def passing(self, hash_lists: Column) -> Column:
        """Keep only the hashes in each array that pass the filter."""

        def filter_hashes(column: pa.Array) -> pa.Array:
            hashes, offsets = flatten_list_array(column)
            mask = self.passes(hashes)
            return to_list_array(lengths_to_offsets(mask)[offsets], hashes[mask])

        return F.arrow_udf(filter_hashes, "array<long>")(hash_lists)

    def sift(self, df: DataFrame, hash_col: Column | str) -> DataFrame:
        """Return the rows whose hash passes the filter."""
        return self.split(df, hash_col)[0]

    def split(
        self, df: DataFrame, hash_col: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows that pass the filter and the rows that do not. Only the hash column is sent to Python."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.passes(hashes.to_numpy()))

        passes_filter = F.arrow_udf(might_contain, "boolean")(hash_col)
        return df.where(passes_filter), df.where(~passes_filter)
