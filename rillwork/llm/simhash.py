"""Near-duplicate detection by SimHash, with the pigeonring filter (Qin and Xiao, VLDB 2018).

Each fingerprint is split into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. Chains with a threshold
below one bit must match exactly, so they serve as join keys. Longer chains prune the candidate pairs, which are then
verified against the full Hamming distance.

Fingerprints are deduplicated first. Buckets that are still too large for pairwise comparison are split recursively: the
bits outside the bucket key form a new ring, and the same filter is applied. No matching pair is missed, even under skew.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rillwork.llm import ragged
from rillwork.llm.components import connected_components
from rillwork.llm.texts import (
    let,
    lower_ascii,
    split_batches,
    to_valid_utf8,
    unique_column_name,
    split_on_whitespace,
)
from rillwork.session import materialize

_BITS = 64
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the signed 64-bit SimHash of each document.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are lowercased, and repeated
    shingles count each time. A text shorter than ``shingle_words`` is one shingle, and one with no words hashes to zero.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return when(size(words) > 0, hashes)

    def compute_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, bounds = ragged.from_lists(batch["hashes"])
            bin_offsets = ragged.parent_indices(bounds) << 8
            byte_lanes = hashes.to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8).T
            histograms = (
                np.bincount(bin_offsets + lane, minlength=len(batch) << 8).reshape(
                    -1, 256
                )
                for lane in byte_lanes
            )
            bit_counts = np.hstack(
                [histogram @ _BYTE_TO_BITS for histogram in histograms]
            )
            fingerprints = np.packbits(
                2 * bit_counts > np.diff(bounds)[:, None], bitorder="little"
            ).view("<i8")
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    hashed = docs.select(
        "doc_id",
        let(split_on_whitespace(lower_ascii(to_valid_utf8())), hash_shingles).alias(
            "hashes"
        ),
    )
    return hashed.mapInArrow(
        compute_simhash,
        StructType([hashed.schema["doc_id"]]).add("fingerprint", "long"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum id in the connected component, or null if all its ids are null. Null and empty texts are grouped as usual.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = materialize(_assign_components(fingerprints, max_distance))
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest ``doc_id``, nulls last."""
    key_col = unique_column_name(docs, "identity")
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("content")
    )
    components = _assign_components(
        compute_fingerprints(
            docs.select(row_key.alias("doc_id"), "text"), shingle_words
        ),
        max_distance,
    )
    # Join on a JSON string: Spark would cast a struct join key, which would shuffle the documents a second time.
    canonical_keys = components.filter("fingerprint = root").select(
        to_json("least").alias(key_col)
    )
    return (
        docs.withColumn(key_col, to_json(row_key))
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col)
        .drop(key_col)
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 256
) -> DataFrame:
    """Return the pairs ``a < b`` of ``fingerprint`` values within ``max_distance`` bits. Pairs may be repeated.

    Buckets larger than ``max_bucket_size`` are split before comparison, unless too few bits remain to form a ring,
    which also bounds the bucket size. ``fingerprints`` must be deduplicated and should be materialized.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("the distance must be from 0 to 7 bits")
    n_segments = 2 * max_distance + 1
    n_key_segments = min(2, n_segments)
    # ``bits`` is the fingerprint permuted by ``route``. The high bits are the key; the low ``free_bits`` form a ring.
    candidates = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS bits", "0L AS route"
    )
    free_bits, pair_dfs = _BITS, []
    while True:
        ring_bits, free_bits = (
            free_bits,
            free_bits - n_key_segments * free_bits // n_segments,
        )
        rotations = array(
            *(
                _rotate_left(col("bits"), ring_bits, start * ring_bits // n_segments)
                for start in range(n_segments)
            )
        )
        rotated = candidates.select(
            "fingerprint", "route", posexplode(rotations).alias("start", "bits")
        )
        keyed = rotated.select(
            "fingerprint",
            "bits",
            (col("route") * n_segments + col("start")).alias("route"),
            shiftrightunsigned("bits", free_bits).alias("key"),
        )
        bucket_sizes = materialize(
            keyed.groupBy("route", "key").count().filter("count > 1")
        )
        # Materialize the result so that Spark can split this join's skewed partitions.
        candidates = materialize(keyed.join(bucket_sizes, ["route", "key"]))
        is_oversized = col("count") > (
            max_bucket_size if free_bits >= n_segments else 1 << free_bits
        )
        pair_dfs.append(
            _find_pairs_in_buckets(
                candidates.filter(~is_oversized), ring_bits, n_segments, max_distance
            )
        )
        candidates = candidates.filter(is_oversized)
        if candidates.isEmpty():
            return reduce(DataFrame.unionAll, pair_dfs)


def _rotate_left(bits: Column, ring_bits: int, shift: int) -> Column:
    """Rotate the lowest ``ring_bits`` bits left by ``shift``, leaving the higher bits unchanged."""
    if shift == 0:
        return bits
    mask = -1 if ring_bits == _BITS else (1 << ring_bits) - 1
    low_bits = bits.bitwiseAND(mask)
    rotated = shiftleft(low_bits, shift).bitwiseOR(
        shiftrightunsigned(low_bits, ring_bits - shift)
    )
    return bits.bitwiseAND(~mask).bitwiseOR(rotated.bitwiseAND(mask))


def _find_pairs_in_buckets(
    candidates: DataFrame, ring_bits: int, n_segments: int, max_distance: int
) -> DataFrame:
    """Self-join each bucket, keeping pairs within each prefix chain's threshold and within ``max_distance`` overall."""
    diff_bits = col("a.bits").bitwiseXOR(col("b.bits"))
    condition = expr(
        "a.route = b.route AND a.key = b.key AND a.fingerprint < b.fingerprint"
    )
    for chain_length in range(3, n_segments):
        chain_diff = shiftrightunsigned(
            diff_bits, ring_bits - chain_length * ring_bits // n_segments
        )
        condition &= bit_count(chain_diff) <= chain_length * max_distance // n_segments
    pairs = candidates.alias("a").join(
        candidates.alias("b"), condition & (bit_count(diff_bits) <= max_distance)
    )
    return pairs.select(
        col("a.fingerprint").alias("a"), col("b.fingerprint").alias("b")
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's minimum fingerprint (``root``) and ``doc_id`` (``least``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("own"))
    )
    roots = connected_components(
        find_hamming_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_ids = materialize(
        with_roots.groupBy("root")
        .agg(F.min("own").alias("least"), count("*").alias("n"))
        .filter("n > 1")
    )
    return with_roots.join(min_ids, "root", "left").select(
        "fingerprint", "root", coalesce("least", "own").alias("least")
    )
