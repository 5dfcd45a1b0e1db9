"""Score texts with a byte-level context-tree weighting (CTW) model and a word unigram baseline.

Both models grow with the corpus, so neither is broadcast. Instead, documents are split into blocks of bounded size.
Each block emits its distinct n-grams and words with their training counts. The counts are aggregated into the models,
which are joined back to the block keys so that each block receives only the values needed to score its documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from raceline.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    segment_sums,
    to_utf8_buffers,
)
from raceline.llm.context_tree import gram_log_probabilities
from raceline.llm.frames import materialize, limit_arrow_batch_size, workspace

DEFAULT_CONTEXT_DEPTH = 4
# N-grams and words share one key space: n-gram keys are non-negative and word keys are negative hashes.
MAX_CONTEXT_DEPTH = 6
END_OF_TEXT_KEY = -1
# These two bytes never occur in UTF-8. One pads the context before a text and the other marks the end of the text.
BEFORE_TEXT, END_OF_TEXT = 0xFE, 0xFF
# A block is flushed once it reaches this many bytes or this many distinct keys.
BLOCK_BYTES = 64 << 20
BLOCK_KEYS = 1 << 20

# A block id holds the source task's partition id in the high bits and a per-task sequence number in the low bits.
_TASK_SHIFT = 32
_SIGN_BIT = np.uint64(1 << 63)
_BLOCKS_SCHEMA = "block long, documents binary, key long, count long"
_SCORES_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def score_texts(
    docs_df: DataFrame, held_out: Column, depth: int = DEFAULT_CONTEXT_DEPTH
) -> DataFrame:
    """Train both models on the rows where `held_out` is false or null, then score every row.

    A-Z are lower-cased. Returns one row per input row, with its `doc_id` and `held_out` plus:

    - `score`: the log10 probability of the text's bytes and end marker under CTW with a context of `depth` bytes.
      `bits_per_byte` is the corresponding code length, counting the end marker as one byte.
    - `base_score`: the log10 probability of its `n_tokens` tokens under a unigram model with add-one smoothing.
      Tokens are the words split on ASCII whitespace plus one end marker. `n_known` of them occur among the
      `train_tokens` training tokens.

    Null text is treated as empty, so only its end marker is scored. Texts are never truncated. Duplicate rows are
    each counted, ids may be null, and other columns are ignored. With no training rows, every byte costs eight bits.
    Empty input returns an empty result.
    """
    if not 0 <= depth <= MAX_CONTEXT_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_CONTEXT_DEPTH}")
    input_df = docs_df.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    limit_arrow_batch_size(docs_df.sparkSession)
    with workspace(docs_df.sparkSession, "language-model") as save:
        blocks_df = save(
            input_df.mapInArrow(partial(_split_into_blocks, depth), _BLOCKS_SCHEMA),
            "blocks",
        )
        block_keys_df = blocks_df.where(F.col("key").isNotNull())
        counts_df = save(
            block_keys_df.groupBy("key").agg(F.sum("count").alias("count")), "counts"
        )
        word_counts_df = counts_df.where((F.col("key") < 0) & (F.col("count") > 0))
        n_tokens, n_distinct = word_counts_df.select(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()

        ngram_log_probs_df = gram_log_probabilities(
            counts_df.where(F.col("key") >= 0), depth, save
        )
        model_df = save(
            ngram_log_probs_df.union(
                word_counts_df.select("key", F.col("count").cast("double"))
            ),
            "model",
        )
        model_values_df = materialize(
            block_keys_df.select("block", "key").join(model_df, "key"), "model-values"
        )
        doc_blocks_df = materialize(
            blocks_df.where(F.col("key").isNull()).select("block", "documents"),
            "document-blocks",
        )

    # Hash partitioning so few, large groups would cause skew, so partition the blocks by their source task instead.
    task_id = F.shiftright("block", _TASK_SHIFT).cast("int")
    n_partitions = 1 + (doc_blocks_df.agg(F.max(task_id)).first()[0] or 0)
    partitioned_dfs = (
        df.withColumn("task", task_id).repartitionById(n_partitions, "task")
        for df in (doc_blocks_df, model_values_df)
    )
    cogrouped = GroupedData.cogroup(
        *(df.groupBy("task", "block") for df in partitioned_dfs)
    )
    schema = f"{input_df.drop('text').schema.toDDL()}, {_SCORES_SCHEMA}".replace(
        " NOT NULL", ""
    )
    return cogrouped.applyInArrow(
        partial(_score_block, depth, n_tokens, n_distinct), schema
    )


class _KeyCounter:
    """Accumulate counts per key, merging the buffered partial counts once they exceed a size threshold."""

    def __init__(self):
        self.keys = [np.zeros(0, np.int64)]
        self.counts = [np.zeros(0)]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        distinct_keys, indices = _dictionary_encode(keys)
        self.keys.append(distinct_keys)
        self.counts.append(np.bincount(indices, counts, len(distinct_keys)))
        if sum(map(len, self.keys[1:])) > BLOCK_KEYS // 2:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, indices = np.unique(np.concatenate(self.keys), return_inverse=True)
        self.keys, self.counts = [keys], [
            np.bincount(indices, np.concatenate(self.counts), len(keys))
        ]
        return keys, self.counts[0].astype(np.int64)

    def is_full(self) -> bool:
        return len(self.keys[0]) >= BLOCK_KEYS


def _split_into_blocks(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row per compressed chunk of documents, followed by one row per distinct key."""
    block = TaskContext.get().partitionId() << _TASK_SHIFT
    counter = _KeyCounter()
    block_size = 0
    for chunk in iter_chunks(batches):
        is_training = ~chunk["held_out"].to_numpy(zero_copy_only=False)
        for keys, offsets in (
            _byte_ngram_keys(chunk["text"], depth),
            _word_token_keys(chunk["text"]),
        ):
            counter.add(keys, np.repeat(is_training, np.diff(offsets)))
        nulls = pa.nulls(1, pa.int64())
        yield pa.record_batch(
            {
                "block": [block],
                "documents": [_compress(chunk)],
                "key": nulls,
                "count": nulls,
            }
        )
        block_size += chunk.nbytes
        if block_size >= BLOCK_BYTES or counter.is_full():
            yield from _build_key_count_batches(block, counter)
            block = block + 1
            counter = _KeyCounter()
            block_size = 0
    yield from _build_key_count_batches(block, counter)


def _build_key_count_batches(block: int, counter: _KeyCounter) -> list[pa.RecordBatch]:
    keys, counts = counter.merge()
    nulls = pa.nulls(len(keys), pa.binary())
    table = pa.table(
        {
            "block": np.full(len(keys), block),
            "documents": nulls,
            "key": keys,
            "count": counts,
        }
    )
    return table.to_batches(1 << 16)


def _score_block(
    depth: int, n_tokens: int, n_distinct: int, documents: pa.Table, answers: pa.Table
) -> pa.Table:
    sorted_model = answers.select(["key", "value"]).sort_by("key")
    model_keys = sorted_model["key"].to_numpy()
    model_values = sorted_model["value"].to_numpy()

    def lookup_values(keys: np.ndarray) -> np.ndarray:
        distinct_keys, indices = _dictionary_encode(keys)
        positions = np.minimum(
            np.searchsorted(model_keys, distinct_keys), len(model_keys) - 1
        )
        return np.where(
            model_keys[positions] == distinct_keys, model_values[positions], 0
        )[indices]

    scored_batches = []
    for compressed_chunk in documents["documents"]:
        chunk = pa.ipc.open_stream(compressed_chunk.as_buffer()).read_next_batch()
        (ngrams, ngram_offsets), (tokens, token_offsets) = _byte_ngram_keys(
            chunk["text"], depth
        ), _word_token_keys(chunk["text"])
        counts = lookup_values(tokens)
        score = segment_sums(lookup_values(ngrams), ngram_offsets)
        columns = {
            "doc_id": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "n_tokens": np.diff(token_offsets),
            "n_known": segment_sums(counts > 0, token_offsets),
            "train_tokens": np.full(len(chunk), n_tokens),
            "base_score": segment_sums(
                np.log10((counts + 1) / (n_tokens + n_distinct + 1)), token_offsets
            ),
            "score": score,
            "bits_per_byte": -score / math.log10(2) / np.diff(ngram_offsets),
        }
        scored_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(scored_batches)


def _byte_ngram_keys(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key for every byte and end marker, and the per-text offsets."""
    data, offsets = to_utf8_buffers(texts)
    symbols = np.insert(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets[1:], END_OF_TEXT
    )
    lengths = np.diff(offsets) + 1
    offsets = lengths_to_offsets(lengths)
    ngrams = np.zeros((len(symbols), 8), np.uint8)
    ngrams[:, 0] = symbols
    for lag in range(1, depth + 1):
        ngrams[lag:, lag] = symbols[:-lag]
        ngrams[concat_ranges(offsets[:-1], np.minimum(lengths, lag)), lag] = BEFORE_TEXT
    return ngrams.view("<i8")[:, 0], offsets


def _word_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token key for every word and end marker, and the per-text offsets."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    keys = (words.hashes() | _SIGN_BIT).view(np.int64)
    return np.insert(keys, words.offsets[1:], END_OF_TEXT_KEY), lengths_to_offsets(
        np.diff(words.offsets) + 1
    )


def _dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _compress(chunk: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
        writer.write_batch(chunk)
    return sink.getvalue().to_pybytes()
