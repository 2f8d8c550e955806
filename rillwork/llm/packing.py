"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are feature-hashed into a vector and projected to a low-dimensional space. Documents are sorted
along a Hilbert curve through that space, concatenated and split into sequences, so only the final sequence needs
padding. No pairwise comparisons are needed, and the token ids are shuffled once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from rillwork.llm import ragged
from rillwork.llm.hilbert import hilbert_keys
from rillwork.llm.ordering import with_offsets
from rillwork.llm.texts import let, splitmix64, split_batches, to_valid_utf8
from rillwork.llm.tokens import get_encoder, broadcast_tokenizer
from rillwork.session import materialize

_NUM_FEATURES = 512
_ID_BYTES = 4


def pack_documents(
    docs_df: DataFrame,
    end_id: int,
    length: int = 1024,
    tokenizer: str | None = None,
    n_dims: int = 6,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill ``length``-token sequences.

    Each row has ``doc_id``, ``start`` (the piece's token offset in its document), ``length``, ``ids`` (little-endian
    uint32), ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` within the sequence, and ``curve_key``.

    Null or empty text yields only ``end_id``, and long text spans multiple sequences. Documents with the same key, such
    as duplicates, are ordered by ``doc_id``, nulls first. The result is independent of the input partitioning.
    """
    if length < 1 or not 2 <= n_dims <= 16:
        raise ValueError(
            "the length must be positive, and there must be 2 to 16 dimensions"
        )
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer_broadcast)
        for batch in split_batches(batches):
            ids, bounds = encoder.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": compute_curve_keys(ids, bounds, n_dims),
                    "doc_tokens": np.diff(bounds),
                    "ids": ragged.to_binary(ids, bounds).cast(pa.binary()),
                }
            )

    texts_df = docs_df.select("doc_id", to_valid_utf8().alias("text"))
    schema = f"doc_id {texts_df.schema[0].dataType.simpleString()}, curve_key long, doc_tokens long, ids binary"
    encoded_df = texts_df.mapInArrow(encode_batches, schema)
    # Break ties between rows that share an id, so that even exact duplicates can be split across tasks.
    tiebreakers = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    materialized_df = materialize(
        encoded_df.withColumns(tiebreakers), compression="zstd"
    )
    offsets_df = with_offsets(
        materialized_df, ["curve_key", "doc_id", *tiebreakers], "doc_tokens"
    )
    exploded_pieces = inline(
        let(col("ids"), lambda ids: _split_into_pieces(ids, length))
    )
    pieces_df = offsets_df.select("doc_id", "doc_tokens", "curve_key", exploded_pieces)
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, length: int = 1024
) -> DataFrame:
    """Return padded ``ids``, ``n_tokens``, and the pieces' ``doc_ids`` and ``offsets`` for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped_df.select(
        "sequence_id",
        rpad(ids, _ID_BYTES * length, lit(pad_id.to_bytes(_ID_BYTES, "little"))).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def compute_curve_keys(ids: np.ndarray, bounds: np.ndarray, n_dims: int) -> np.ndarray:
    """Compute each document's Hilbert curve index, which depends only on that document's token ids."""
    token_to_feature = (
        splitmix64(np.arange(int(ids.max()) + 1)) % _NUM_FEATURES
    ).astype(np.int16)
    flat_indices = ragged.parent_indices(bounds) * _NUM_FEATURES + token_to_feature[ids]
    counts = np.bincount(
        flat_indices, minlength=(len(bounds) - 1) * _NUM_FEATURES
    ).reshape(-1, _NUM_FEATURES)
    # Square roots keep frequent tokens from dominating. Rounding to integers makes the sums order-independent.
    vectors = np.rint(16 * np.sqrt(counts))
    # Each projection has equally many +1 and -1 entries, which cancels any component common to all features.
    permutations = (
        splitmix64(np.arange(_NUM_FEATURES * n_dims))
        .reshape(_NUM_FEATURES, n_dims)
        .argsort(axis=0)
    )
    points = (
        vectors
        @ np.where(permutations % 2, 1.0, -1.0)
        / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    bits_per_dim = 63 // n_dims
    return hilbert_keys(
        np.rint((np.tanh(points) + 1) / 2 * ((1 << bits_per_dim) - 1)), bits_per_dim
    )


def _split_into_pieces(ids: Column, length: int) -> Column:
    doc_start = col("offset")
    doc_end = col("offset") + col("doc_tokens")

    def build_piece(sequence_id: Column) -> Column:
        start = greatest(doc_start, sequence_id * length)
        end = least(doc_end, (sequence_id + 1) * length)
        byte_pos = (_ID_BYTES * (start - doc_start) + 1).cast("int")
        n_bytes = (_ID_BYTES * (end - start)).cast("int")
        return struct(
            (start - doc_start).alias("start"),
            (end - start).alias("length"),
            substring(ids, byte_pos, n_bytes).alias("ids"),
            sequence_id.alias("sequence_id"),
            (start - sequence_id * length).alias("offset"),
        )

    return transform(
        expr(f"sequence(offset div {length}, (offset + doc_tokens - 1) div {length})"),
        build_piece,
    )
