"""Train an n-gram language model on a whole corpus, and score texts with it.

The model uses interpolated absolute discounting down to add-one smoothed unigrams. No word or n-gram is pruned. The
n-grams are stored in a sharded Elias-Fano trie (:mod:`rillwork.llm.ngram_trie`). Tasks build the shards, write them to
a shared folder and memory-map them. Only shard metadata is collected to the driver.

To balance the shards, each word is assigned a key range as long as its count, and the key space is split into equal
partitions. An n-gram's key falls in its first word's range, at an offset given by the hash of its second word. A rare
word therefore shares one shard with adjacent word ids, while a frequent word spans as many shards as it needs. N-grams
with the same first two words go to the same shard, but are deduplicated before and after the shuffle.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from rillwork.llm import ngram_runs, ngram_trie, ragged
from rillwork.llm.array_files import is_mounted, map_arrays, write_arrays
from rillwork.llm.texts import splitmix64, split_batches
from rillwork.llm.vocabulary import (
    Decoder,
    Frequencies,
    Vocabulary,
    build_vocabulary,
    prepare_tokens,
)
from rillwork.session import create_workspace
from rillwork.sources.files import Folder

# Per-task limits on bytes opened from a mounted folder (whose pages the OS shares and evicts) and from a remote one.
MAX_MAPPED_BYTES = 8 << 30
MAX_FETCHED_BYTES = 256 << 20
# Limits the broadcast shard list to a few tens of megabytes.
MAX_SHARDS = 1 << 19

# Runs grow about sixfold when decoded, so they use a smaller batch size in bytes than text does.
_RUN_BYTES = 1 << 20
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` holds a file name per shard, or None for an empty shard.

    ``edge_words`` holds the first and last word of every shard. These boundary words may span several shards, so each
    is paired with its number of distinct successors across all shards.
    """

    vocabulary: Vocabulary
    order: int
    discount: float
    shard_tokens: int
    shards: list[str | None]
    shard_bytes: int
    edge_words: list[tuple[int, int]]

    @property
    def train_tokens(self) -> int:
        return Frequencies(self.vocabulary.frequencies).n_tokens


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.75,
    shard_tokens: int = 1_200_000,
    max_mapped_bytes: int | None = None,
) -> NgramModel:
    """Train on every token of ``docs`` and save the model to ``folder``, which must be new.

    Without a folder, the model is kept until the application ends. Duplicate texts count each time. Empty input gives
    a model in which every word is out of vocabulary. ``shard_tokens`` limits a task's memory while it builds a shard,
    at about 200 bytes per token. It is increased if the corpus would otherwise need more than ``MAX_SHARDS`` shards.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be 2 or more, and the discount between 0 and 1"
        )
    spark = docs.sparkSession
    model_folder = Folder(spark, folder or create_workspace(spark))
    uri = model_folder.uri
    vocabulary = build_vocabulary(docs, uri)
    tokens, decode = prepare_tokens(
        docs, vocabulary, _resolve_max_mapped_bytes(uri, max_mapped_bytes)
    )
    frequencies_bc = spark.sparkContext.broadcast(vocabulary.frequencies)
    end_id = vocabulary.end_id
    n_tokens = Frequencies(vocabulary.frequencies).n_tokens
    shard_tokens = max(shard_tokens, n_tokens // MAX_SHARDS + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Frequencies(frequencies_bc.value)
        for batch in split_batches(batches):
            paths = _build_ngram_paths(
                *decode(batch["tokens"]), order, end_id, frequencies.n_words
            )
            paths, counts = ngram_trie.count_paths(
                paths, np.ones(paths.shape[1], np.int64)
            )
            shard_ids = _assign_shards(paths, frequencies, shard_tokens)
            yield pa.record_batch(
                ngram_runs.encode(np.vstack([paths, counts]), shard_ids)
            )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, runs, n_unmerged = None, [], 0
        for batch in split_batches(batches, _RUN_BYTES):
            shard = batch["shard"][0].as_py()
            runs.append(ngram_runs.decode(batch["run"], order + 1)[0])
            n_unmerged += runs[-1].shape[1]
            if n_unmerged > max(2 * shard_tokens, runs[0].shape[1]):
                runs = [np.vstack(_merge_runs(runs))]
                n_unmerged = 0
        if shard is None:
            return
        frequencies = Frequencies(frequencies_bc.value)
        paths, counts = _merge_runs(runs)
        first_word, last_word = paths[0, [0, -1]].tolist()
        edge_words = [
            [word, len(np.unique(paths[1, paths[0] == word]))]
            for word in {first_word, last_word}
        ]
        root_counts = frequencies.counts(np.arange(first_word, last_word + 1))
        arrays = ngram_trie.build_trie(
            paths, counts, root_counts, frequencies.n_words, discount
        )
        name, size = write_arrays(f"{uri}/ngrams", f"{shard:06}", arrays)
        yield pa.record_batch(
            {"shard": [shard], "name": [name], "size": [size], "edges": [edge_words]}
        )

    shards = [None] * (n_tokens // shard_tokens + 1)
    runs = tokens.select("tokens").mapInArrow(count_ngrams, ngram_runs.RUN_SCHEMA)
    by_shard = runs.repartitionById(len(shards), col("shard"))
    files = by_shard.mapInArrow(
        build_shard, "shard long, name string, size long, edges array<array<bigint>>"
    ).collect()
    successor_counts = Counter()
    for file in files:
        shards[file.shard] = file.name
        successor_counts.update(dict(file.edges))
    shard_bytes = sum(file.size for file in files)
    model = NgramModel(
        vocabulary,
        order,
        discount,
        shard_tokens,
        shards,
        shard_bytes,
        sorted(successor_counts.items()),
    )
    model_folder.create_text("model.json", json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> NgramModel:
    model_folder = Folder(spark, folder)
    fields = json.loads(model_folder.read_text("model.json"))
    fields["vocabulary"]["folder"] = model_folder.uri
    return _model_from_dict(fields)


def score_texts(
    docs: DataFrame, model: NgramModel, max_mapped_bytes: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the log10 probability of the text's words and end token, and ``base_score`` is the same using unigrams
    only. ``n_known`` counts the tokens seen in training. A null or empty text has only the end token.

    If the model fits in ``max_mapped_bytes``, every task memory-maps it and nothing is shuffled. Otherwise each batch's
    distinct n-grams are shuffled by shard, and a task opens one shard at a time. The scores are the same either way.
    """
    max_bytes = _resolve_max_mapped_bytes(model.vocabulary.folder, max_mapped_bytes)
    tokens, decode = prepare_tokens(docs, model.vocabulary, max_bytes)
    model_bc = docs.sparkSession.sparkContext.broadcast(asdict(model))
    fits = model.vocabulary.file_bytes + model.shard_bytes <= max_bytes
    return (
        _score_map_side(tokens, decode, model_bc)
        if fits
        else _score_by_shard(tokens, decode, model_bc, model.order)
    )


def _score_map_side(
    tokens: DataFrame, decode: Decoder, model_bc: Broadcast
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _ModelReader(model_bc.value, open_shards=None)
        for batch in split_batches(batches):
            ids, bounds = decode(batch["tokens"])
            scores = reader.scores(
                ids, bounds, *reader.look_up(reader.paths(ids, bounds))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"]} | scores)

    return tokens.mapInArrow(
        score_batches, f"doc_id {dict(tokens.dtypes)['doc_id']}, {_SCORE_SCHEMA}"
    )


def _score_by_shard(
    tokens: DataFrame, decode: Decoder, model_bc: Broadcast, order: int
) -> DataFrame:
    """Score texts by shuffling their n-gram lookups to the model's shards.

    Each block of texts sends one query row per shard and gets back one result row with the n-grams in the same order.
    N-grams are deduplicated within a block. A block has no more results than tokens, so the task that combines them
    needs about as much memory as one that scores map-side.
    """

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _ModelReader(model_bc.value, open_shards=0)
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            paths, _ = ngram_trie.distinct_paths(
                reader.paths(*_get_block_token_ids(block))
            )
            runs = ngram_runs.encode(paths, reader.shard_of(paths))
            yield pa.record_batch(
                {"block": pa.repeat(block["block"][0], len(runs["run"]))} | runs
            )

    def lookup_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _ModelReader(model_bc.value, open_shards=1)
        for batch in split_batches(batches, _RUN_BYTES):
            paths, bounds = ngram_runs.decode(batch["run"], order)
            terms = np.vstack(reader.look_up(paths))
            packed_terms = ragged.to_binary(terms.T.ravel(), bounds * len(terms)).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "shard": batch["shard"],
                    "terms": packed_terms,
                }
            )

    def score_block(blocks: pa.Table, results: pa.Table) -> pa.Table:
        reader = _ModelReader(model_bc.value, open_shards=0)
        block = blocks.combine_chunks().to_batches()[0]
        ids, bounds = _get_block_token_ids(block)
        paths, inverse = ngram_trie.distinct_paths(reader.paths(ids, bounds))
        result_indices = np.empty(paths.shape[1], np.int64)
        result_indices[ngram_runs.argsort_by_shard(reader.shard_of(paths))] = np.arange(
            len(result_indices)
        )
        packed_terms, _ = ragged.from_binary(
            results.sort_by("shard")["terms"].combine_chunks()
        )
        terms = (
            packed_terms.view(np.float32)
            .reshape(len(result_indices), -1)
            .take(result_indices[inverse], axis=0)
            .T
        )
        return pa.table(
            {"doc_id": block["doc_ids"].flatten()}
            | reader.scores(ids, bounds, *np.split(terms, 2))
        )

    blocks = _materialize_blocks(tokens, decode)
    # Rebalancing splits a shard's queries across tasks when a very frequent bigram causes skew.
    queries = (
        blocks.drop("doc_ids")
        .mapInArrow(build_queries, f"block long, {ngram_runs.RUN_SCHEMA}")
        .hint("rebalance", "shard")
    )
    results = queries.sortWithinPartitions("shard").mapInArrow(
        lookup_ngrams, "block long, shard int, terms binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(results.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, f"doc_id {dict(tokens.dtypes)['doc_id']}, {_SCORE_SCHEMA}"
    )


def _materialize_blocks(tokens: DataFrame, decode: Decoder) -> DataFrame:
    """Pack each batch of texts into a row with a block id, and materialize it so task retries send the same queries."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, bounds = decode(batch["tokens"])
            run = ngram_runs.encode(
                np.vstack([ragged.parent_indices(bounds), ids]), np.zeros_like(ids)
            )["run"]
            yield pa.record_batch(
                {
                    "doc_ids": ragged.to_lists(
                        batch["doc_id"], np.array([0, len(batch)])
                    ),
                    "ids": run,
                }
            )

    blocks = tokens.mapInArrow(
        pack_blocks, f"doc_ids array<{dict(tokens.dtypes)['doc_id']}>, ids binary"
    )
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    path = create_workspace(tokens.sparkSession)
    # Keep row groups small: Spark reads thousands of rows from a group at once, and each of these rows is megabytes.
    blocks.write.option("parquet.block.row.count.limit", 8).parquet(
        f"{path}/blocks", compression="zstd"
    )
    return tokens.sparkSession.read.schema(blocks.schema).parquet(f"{path}/blocks")


def _get_block_token_ids(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    (doc_indices, ids), _ = ngram_runs.decode(block["ids"], 2)
    return ids, ragged.lengths_to_bounds(np.bincount(doc_indices))


class _ModelReader:
    """Task-local model reader. Keeps an LRU cache of ``open_shards`` memory-mapped shards, unbounded if None."""

    def __init__(self, fields: dict, open_shards: int | None):
        self._model = model = _model_from_dict(fields)
        self._frequencies = Frequencies(model.vocabulary.frequencies)
        self._edge_words, successor_counts = (
            np.array(model.edge_words, np.int64).reshape(-1, 2).T
        )
        self._edge_backoff = (
            model.discount
            * successor_counts
            / self._frequencies.counts(self._edge_words)
        )
        self._open: Callable[[str], dict] = lru_cache(open_shards)(map_arrays)

    def paths(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _build_ngram_paths(
            ids,
            bounds,
            self._model.order,
            self._model.vocabulary.end_id,
            self._frequencies.n_words,
        )

    def shard_of(self, paths: np.ndarray) -> np.ndarray:
        return _assign_shards(paths, self._frequencies, self._model.shard_tokens)

    def scores(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        probability: np.ndarray,
        backoff: np.ndarray,
    ) -> dict:
        """Compute the ``_SCORE_SCHEMA`` columns for a batch of texts from the :meth:`look_up` results for its paths."""
        frequencies = self._frequencies
        unigram = (frequencies.counts(ids) + 1) / (
            frequencies.n_tokens + frequencies.n_words + 1
        )
        interpolated = unigram.copy()
        for lag in range(min(len(probability), len(ids))):
            end = len(ids) - lag
            interpolated[lag:] = (
                probability[lag, :end] + backoff[lag, :end] * interpolated[lag:]
            )
        return {
            "n_tokens": np.diff(bounds),
            "n_known": ragged.sums(
                (ids < frequencies.n_words).astype(np.int64), bounds
            ),
            "base_score": ragged.sums(np.log10(unigram), bounds),
            "score": ragged.sums(np.log10(interpolated), bounds),
        }

    def look_up(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run :func:`rillwork.llm.ngram_trie.lookup_paths` across shards; return probabilities and backoff weights."""
        sort_order = np.argsort(paths[0] << 24 | paths[1] & 0xFFFFFF)
        # Use ``take`` and assign row by row, because NumPy is several times slower at indexing matrix columns.
        paths = paths.take(sort_order, axis=1)
        probability = np.zeros(paths[1:].shape, np.float32)
        backoff = np.ones(paths[1:].shape, np.float32)
        for shard, indices in ragged.groups(self.shard_of(paths)):
            if name := self._model.shards[shard]:
                arrays = self._open(f"{self._model.vocabulary.folder}/ngrams/{name}")
                out_indices = sort_order[indices]
                results = ngram_trie.lookup_paths(arrays, paths.take(indices, axis=1))
                for row, values in zip(
                    [*probability, *backoff], [*results[0], *results[1]]
                ):
                    row[out_indices] = values
        starts, ends = (
            np.searchsorted(paths[0], self._edge_words, side)
            for side in ("left", "right")
        )
        backoff[0][sort_order[ragged.concat_ranges(starts, ends - starts)]] = np.repeat(
            self._edge_backoff, ends - starts
        )
        return probability, backoff


def _model_from_dict(fields: dict) -> NgramModel:
    return NgramModel(**fields | {"vocabulary": Vocabulary(**fields["vocabulary"])})


def _resolve_max_mapped_bytes(folder: str, override: int | None) -> int:
    if override is not None:
        return override
    return MAX_MAPPED_BYTES if is_mounted(folder) else MAX_FETCHED_BYTES


def _build_ngram_paths(
    ids: np.ndarray, bounds: np.ndarray, order: int, end_id: int, pad_id: int
) -> np.ndarray:
    """Build one trie path per token: the previous token, the token itself and the following tokens in the same text.

    The end token also serves as the start token.
    """
    paths = np.empty((order, len(ids)), np.int64)
    paths[0, 1:], paths[1] = ids[:-1], ids
    paths[0, bounds[:-1]] = end_id
    for level in range(2, order):
        paths[level, :-1] = paths[level - 1, 1:]
        paths[level, bounds[1:] - 1] = pad_id
    return paths


def _assign_shards(
    paths: np.ndarray, frequencies: Frequencies, shard_tokens: int
) -> np.ndarray:
    is_run_start = ragged.run_start_mask(paths[0])
    words = paths[0][is_run_start]
    word_indices = np.cumsum(is_run_start) - 1
    offsets = (splitmix64(paths[1]) >> 1).view(np.int64) % np.maximum(
        frequencies.counts(words), 1
    )[word_indices]
    return (frequencies.tokens_before(words)[word_indices] + offsets) // shard_tokens


def _merge_runs(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct paths in ``runs`` with their counts. Clears the list before aggregating to free memory."""
    table = np.hstack(runs)
    runs.clear()
    return ngram_trie.count_paths(table[:-1], table[-1])
