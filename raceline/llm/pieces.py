"""Encode texts as SentencePiece ids and decode them again. Neither direction requires a shuffle."""

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from raceline.llm.arrays import flatten_list_array, segment_sums
from raceline.llm.frames import limit_arrow_batch_size, map_texts
from raceline.llm.unigram import Piece, UnigramModel

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_ENCODED_COLUMNS = {"ids": "array<int>", "n_tokens": "long", "n_fallback": "long"}


@functools.cache
def load_model(path: str | None = None) -> UnigramModel:
    """Load the pieces and scores of a SentencePiece model file, by default from the `TOKENIZER_DIR` directory.

    Only the driver needs the file. Scores are treated as log scores regardless of the model type. A BPE model's scores
    are negative merge ranks, so the resulting ids are valid and decode to the same text, but may differ from BPE's own.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a model file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_MODEL_FILE}"
        )
    processor = SentencePieceProcessor(
        model_file=path
        or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL_FILE)
    )
    special_kinds = [
        ("byte", processor.is_byte),
        ("unknown", processor.is_unknown),
        ("control", processor.is_control),
    ]

    def load_piece(piece_id: int) -> Piece:
        kind = next(
            (kind for kind, predicate in special_kinds if predicate(piece_id)),
            "control" if processor.is_unused(piece_id) else "normal",
        )
        return Piece(
            processor.id_to_piece(piece_id), processor.get_score(piece_id), kind
        )

    return UnigramModel(map(load_piece, range(processor.get_piece_size())))


def encode_texts(
    docs: DataFrame, model: UnigramModel, verify: bool = False
) -> DataFrame:
    """Replace `text` with its piece `ids`, their count `n_tokens`, and the byte or unknown piece count `n_fallback`.

    With `verify`, the ids are decoded again and `round_trip` indicates whether the result equals the original text.

    A null text gives null ids and an empty text an empty array; both have counts of 0. Texts are never truncated, and
    ties between segmentations go to the one with the longer last piece. Rows are encoded independently, including
    duplicates. Other columns pass through unless they share an output column's name. Empty input gives an empty result.
    """
    columns = _ENCODED_COLUMNS | ({"round_trip": "boolean"} if verify else {})

    def encode(texts: pa.Array) -> dict:
        encoded = model.encode(texts)
        ids, offsets = flatten_list_array(encoded)
        result = {
            "ids": encoded,
            "n_tokens": np.diff(offsets),
            "n_fallback": segment_sums(model.is_fallback[ids], offsets),
        }
        if verify:
            result["round_trip"] = pc.equal(model.decode(encoded), texts).fill_null(
                True
            )
        return result

    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return map_texts(docs.drop(*columns), encode, schema)


def decode_texts(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing column of that name.

    Null `ids` give a null text. Control pieces produce no text, and a null or out-of-vocabulary id decodes as the
    unknown piece.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.withColumn("text", F.arrow_udf(decode, "string")("ids"))
