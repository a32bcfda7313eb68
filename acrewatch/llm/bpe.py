"""Byte-level BPE encoding and decoding for a DataFrame of documents.

The vocabulary is read once and broadcast; there is no shuffle. Token ids are packed into one binary value per
document as little-endian unsigned 32-bit integers, readable with ``np.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatch.llm.arrays import RaggedArray
from acrewatch.llm.frames import text_or_empty, with_computed_columns
from acrewatch.llm.prefix_bpe import Encoder

_BATCH_BYTES = 3 << 20


def encode(docs_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize each ``text`` in full and add ``ids`` and ``n_tokens``, replacing columns with those names.

    Null and empty texts produce no tokens. Special token strings are treated as ordinary text. Rows are
    independent, so duplicate rows and null ids pass through, and empty input produces empty output.
    """
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(texts):
        ids = broadcast_encoder.value.encode(texts)
        return ids.to_binary(), ids.lengths

    return with_computed_columns(
        docs_df,
        text_or_empty(),
        encode_batch,
        "ids binary, n_tokens long",
        _BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ids give empty bytes; an unknown id raises an error."""
    broadcast_encoder = encoded_df.sparkSession.sparkContext.broadcast(encoder)

    def decode_batch(ids):
        return (
            broadcast_encoder.value.decode(
                RaggedArray.from_binary(ids, "<u4")
            ).to_binary(),
        )

    return with_computed_columns(
        encoded_df, F.col("ids"), decode_batch, "decoded binary", _BATCH_BYTES
    )


def encode_and_decode(docs_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def round_trip_batch(texts):
        ids = broadcast_encoder.value.encode(texts)
        return (
            ids.to_binary(),
            ids.lengths,
            broadcast_encoder.value.decode(ids).to_binary(),
        )

    return with_computed_columns(
        docs_df,
        text_or_empty(),
        round_trip_batch,
        "ids binary, n_tokens long, decoded binary",
        _BATCH_BYTES,
    )
