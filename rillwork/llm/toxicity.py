"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013).

Features indicate the presence of hashed unigrams, bigrams and skip-grams. Each has its own learning rate, and the L1
penalty leaves most weights at exactly zero, so the model is small. Scoring takes a single pass with no shuffle.

A few words can make a long text toxic, so they must outweigh thousands of other features. Each feature is therefore
scaled by its log-count ratio between toxic and clean examples (Wang and Manning, ACL 2012). Features without a positive
log-count ratio are dropped, which also prevents benign padding from masking toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from rillwork.llm import ragged
from rillwork.llm.ordering import with_offsets
from rillwork.llm.texts import (
    ALPHANUMERIC,
    hash_words,
    splitmix64,
    split_batches,
    split_words,
    to_valid_utf8,
)
from rillwork.session import materialized

# Feature value by word gap (0 is a unigram). Word pairs are numerous and mostly occur once, so they are downweighted.
_FEATURE_VALUES = {0: 1.0, 1: 0.5, 2: 0.25, 3: 0.25}
_MODEL_SCHEMA = (
    "hash_bits long, bias double, features array<bigint>, weights array<double>"
)
_MAX_MARGIN = 35.0


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` apply once per epoch. ``smoothing`` is added to a feature's class counts before taking their ratio.
    There are ``2 ** hash_bits`` features, which bounds the size of the broadcast model. FTRL is sequential, so a single
    task trains on a sample of the labeled documents, selected by hash and capped at ``max_examples`` documents and
    ``max_sample_bytes`` of text.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    smoothing: float = 20.0
    epochs: int = 4
    hash_bits: int = 23
    max_examples: int = 20_000
    max_sample_bytes: int = 64 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model holding the nonzero ``weights`` and their indices in ``features``."""

    hash_bits: int
    bias: float
    features: np.ndarray
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls.from_row(spark.read.parquet(path).first())

    @classmethod
    def from_row(cls, row: Row) -> "ToxicityModel":
        return cls(
            row.hash_bits,
            row.bias,
            np.array(row.features, np.int64),
            np.array(row.weights),
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a row in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Null labels and ids are ignored, and examples are deduplicated by text and label. Class weights are balanced.
    If either class has no examples, the returned model classifies every text as non-toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    # The limit keeps the labels small enough to broadcast.
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(config.max_examples)
    )
    labeled_docs = docs.select("doc_id", to_valid_utf8().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = labeled_docs.select("text", "toxic").distinct()
    hashed_examples = examples.withColumns(
        {"draw": xxhash64("text", "toxic"), "size": octet_length("text")}
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_features, is_toxic = [], []
        for batch in split_batches(batches):
            doc_features += _distinct_features(batch["text"], config.hash_bits)
            is_toxic += batch["toxic"].to_pylist()
        model = fit_ftrl(doc_features, np.array(is_toxic, bool), config)
        yield pa.record_batch({name: [value] for name, value in vars(model).items()})

    with materialized(hashed_examples) as materialized_examples:
        sample = with_offsets(materialized_examples, ["draw"], "size").filter(
            col("offset") < config.max_sample_bytes
        )
        model_rows = (
            sample.repartition(1)
            .sortWithinPartitions("draw")
            .mapInArrow(fit_partition, _MODEL_SCHEMA)
            .collect()
        )
    return (
        ToxicityModel.from_row(model_rows[0])
        if model_rows
        else fit_ftrl([], np.zeros(0, bool), config)
    )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. A text with no words is scored using only the bias."""
    model_broadcast = SparkSession.active().sparkContext.broadcast(
        (model.features, model.weights)
    )
    hash_bits, bias = model.hash_bits, model.bias

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights = model_broadcast.value
        has_weight = np.zeros(1 << hash_bits, bool)
        has_weight[features] = True
        for texts in split_batches(batches):
            packed_keys = [
                doc_indices[has_weight[ids]] << 32 | ids[has_weight[ids]]
                for doc_indices, ids in _features(texts, hash_bits)
            ]
            distinct_keys = ragged.distinct(np.concatenate(packed_keys))
            matched_weights = weights[
                np.searchsorted(features, distinct_keys & 0xFFFFFFFF)
            ]
            yield pa.array(
                _sigmoid(
                    bias + np.bincount(distinct_keys >> 32, matched_weights, len(texts))
                )
            )

    return score(coalesce(text, lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for every row."""
    return docs.select("doc_id", toxicity(to_valid_utf8(), model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(toxicity(to_valid_utf8(), model) < threshold)


def fit_ftrl(
    doc_features: list[np.ndarray], is_toxic: np.ndarray, config: FtrlConfig
) -> ToxicityModel:
    """Fit a model with FTRL-Proximal, given an array of distinct feature ids for each example."""
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            config.hash_bits, -_MAX_MARGIN, np.zeros(0, np.int64), np.zeros(0)
        )
    class_freq = np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    sample_weights = class_freq.max() / class_freq
    # The bias is appended as an unregularized feature that is present in every example.
    scales = np.append(
        _log_count_ratios(doc_features, is_toxic, 1 / class_freq, config), np.float32(1)
    )
    bias_index = len(scales) - 1
    z, grad_sq_sums = np.zeros((2, len(scales)), np.float32)

    def compute_weights(
        z: np.ndarray, grad_norms: np.ndarray, epoch: int
    ) -> np.ndarray:
        inverse_lr = (config.beta + grad_norms) / config.alpha
        weights = (np.clip(z, -config.l1 * epoch, config.l1 * epoch) - z) / (
            inverse_lr + config.l2 * epoch
        )
        weights[-1] = -z[-1] / inverse_lr[-1]
        return weights

    for epoch in range(1, config.epochs + 1):
        for i in np.random.default_rng(epoch).permutation(len(doc_features)):
            features = np.append(
                doc_features[i][scales[doc_features[i]] > 0], bias_index
            )
            values = scales[features]
            old_z = z[features]
            old_sq_sums = grad_sq_sums[features]
            grad_norms = np.sqrt(old_sq_sums)
            weights = compute_weights(old_z, grad_norms, epoch)
            gradient = (
                float(sample_weights[i] * (_sigmoid(weights @ values) - is_toxic[i]))
                * values
            )
            grad_sq_sums[features] = new_sq_sums = old_sq_sums + gradient * gradient
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_sq_sums) - grad_norms) / config.alpha * weights
            )

    active = np.append(
        np.flatnonzero(np.abs(z[:-1]) > config.l1 * config.epochs), bias_index
    )
    weights = (
        compute_weights(z[active], np.sqrt(grad_sq_sums[active]), config.epochs)
        * scales[active]
    ).astype(np.float64)
    return ToxicityModel(
        config.hash_bits, float(weights[-1]), active[:-1], weights[:-1]
    )


def _log_count_ratios(
    doc_features: list[np.ndarray],
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    config: FtrlConfig,
) -> np.ndarray:
    """Return each feature's log ratio of weighted toxic to clean counts, clipped at zero and scaled by gap."""
    clean, toxic = np.full((2, 1 << config.hash_bits), config.smoothing, np.float32)
    for features, label, weight in zip(doc_features, is_toxic, sample_weights.tolist()):
        (toxic if label else clean)[features] += weight
    ratios = np.log(
        np.maximum(np.divide(toxic, clean, out=toxic), 1, out=toxic), out=toxic
    )
    return (
        ratios.reshape(-1, len(_FEATURE_VALUES))
        * np.array([*_FEATURE_VALUES.values()], np.float32)
    ).ravel()


def _features(
    texts: pa.Array, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document indices and feature ids of all occurrences, per gap. An id's two lowest bits encode its gap."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = hash_words(pc.utf8_lower(words.distinct.cast(pa.large_string())))
    doc_indices = ragged.parent_indices(words.bounds)
    left_hashes = hashes[words.codes]
    right_hashes = splitmix64(hashes).view(np.int64)[words.codes]
    mask = (1 << hash_bits) - 4
    yield doc_indices, left_hashes & mask
    for gap in list(_FEATURE_VALUES)[1:]:
        same_doc = doc_indices[gap:] == doc_indices[:-gap]
        yield doc_indices[gap:][same_doc], (left_hashes[:-gap] + right_hashes[gap:])[
            same_doc
        ] & mask | gap


def _distinct_features(texts: pa.Array, hash_bits: int) -> list[np.ndarray]:
    distinct_keys = ragged.distinct(
        np.concatenate(
            [
                doc_indices << 32 | ids
                for doc_indices, ids in _features(texts, hash_bits)
            ]
        )
    )
    return np.split(
        distinct_keys.astype(np.int32),
        np.searchsorted(distinct_keys, np.arange(1, len(texts)) << 32),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -_MAX_MARGIN, _MAX_MARGIN)))
