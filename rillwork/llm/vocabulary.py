"""Corpus vocabulary that maps each word to a dense id, in descending order of frequency.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. Words are
identified by a 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
)

from rillwork.llm import ragged
from rillwork.llm.array_files import map_arrays, write_arrays
from rillwork.llm.ordering import with_offsets
from rillwork.llm.texts import hash_words, split_batches, split_words, to_valid_utf8
from rillwork.session import materialize, materialized

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = pa.array([b""], pa.large_binary())
_WORDS_PER_FILE = 1 << 20

Decoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Vocabulary:
    """Storage location and word frequencies of a vocabulary.

    ``frequencies`` holds (count, number of words with that count) pairs in id order. For a corpus of N tokens, the
    distinct counts sum to at most N, so there are at most sqrt(2 N) pairs.
    """

    folder: str
    files: list[str]
    file_bytes: int
    frequencies: list[tuple[int, int]]
    end_id: int


class Frequencies:
    """Word counts indexed by word id. The id ``n_words`` is reserved for out-of-vocabulary words."""

    def __init__(self, frequencies: list[tuple[int, int]]):
        counts, num_words = np.array(frequencies, np.int64).reshape(-1, 2).T
        self._counts = np.append(counts, 0)
        self._first_ids = ragged.lengths_to_bounds(num_words)
        self._tokens_before = ragged.lengths_to_bounds(counts * num_words)
        self.n_words, self.n_tokens = int(self._first_ids[-1]), int(
            self._tokens_before[-1]
        )

    def counts(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._first_ids, ids, "right") - 1]

    def tokens_before(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each id, the cumulative count of all words with a smaller id."""
        run_index = np.searchsorted(self._first_ids, ids, "right") - 1
        return (
            self._tokens_before[run_index]
            + (ids - self._first_ids[run_index]) * self._counts[run_index]
        )


def build_vocabulary(docs: DataFrame, folder: str) -> Vocabulary:
    """Count tokens, assign their ids, and write them under ``folder`` as a Parquet table and memory-mappable files."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, codes, _ = _tokens(batch["text"])
            yield pa.record_batch(
                {"word": hashes, "n": np.bincount(codes, minlength=len(hashes))}
            )

    def write_shard(key: tuple, words: pa.Table) -> pa.Table:
        words = words.sort_by("word")
        arrays = {name: words[name].to_numpy() for name in ("word", "word_id")}
        name, size = write_arrays(f"{folder}/words", f"{key[0].as_py():06}", arrays)
        return pa.table({"part": [key[0].as_py()], "name": [name], "size": [size]})

    partial_counts = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        count_tokens, "word long, n long"
    )
    with materialized(
        partial_counts.groupBy("word").agg((-F.sum("n")).alias("rarity"))
    ) as word_counts:
        ranked = with_offsets(
            word_counts.withColumn("one", lit(1)), ["rarity", "word"], "one"
        )
        ranked.select("word", col("offset").alias("word_id")).write.parquet(
            f"{folder}/word-table"
        )
        frequencies = [
            (-rarity, num_words)
            for rarity, num_words in sorted(
                word_counts.groupBy("rarity").count().collect()
            )
        ]

    word_table = _read_word_table(docs, folder)
    n_files = Frequencies(frequencies).n_words // _WORDS_PER_FILE + 1
    shards = word_table.withColumn("part", pmod("word", lit(n_files))).groupBy("part")
    files = sorted(
        shards.applyInArrow(write_shard, "part long, name string, size long").collect()
    )
    end_token_rows = word_table.filter(
        col("word") == int(hash_words(_END_TOKEN)[0])
    ).collect()
    end_id = end_token_rows[0].word_id if end_token_rows else 0
    return Vocabulary(
        folder,
        [file.name for file in files],
        sum(file.size for file in files),
        frequencies,
        end_id,
    )


def prepare_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_mapped_bytes: int
) -> tuple[DataFrame, Decoder]:
    """Return a DataFrame of ``doc_id`` and ``tokens``, and a decoder from a batch of ``tokens`` to ids and bounds.

    If the vocabulary fits in ``max_mapped_bytes``, ``tokens`` remains text and the decoder looks up the ids in the
    memory-mapped files. A larger vocabulary is joined to the distinct words of each document.
    """
    texts = docs.select("doc_id", to_valid_utf8().alias("tokens"))
    unknown_id = Frequencies(vocabulary.frequencies).n_words
    if vocabulary.file_bytes > max_mapped_bytes:
        return (
            _join_ids(texts, _read_word_table(docs, vocabulary.folder), unknown_id),
            _flatten_ids,
        )
    uris = [f"{vocabulary.folder}/words/{name}" for name in vocabulary.files]

    def lookup_ids(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, codes, bounds = _tokens(batch)
        ids = np.full(len(hashes), unknown_id)
        sort_order = np.argsort(hashes)
        for shard_id, members in (
            ragged.groups(hashes[sort_order] % len(uris)) if uris else ()
        ):
            shard = map_arrays(uris[shard_id])
            indices = sort_order[members]
            positions = np.minimum(
                np.searchsorted(shard["word"], hashes[indices]), len(shard["word"]) - 1
            )
            ids[indices] = np.where(
                shard["word"][positions] == hashes[indices],
                shard["word_id"][positions],
                unknown_id,
            )
        return ids[codes], bounds

    return texts, lookup_ids


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into those hashes, and the bounds of each text."""
    words = split_words(texts)
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return (
        hash_words(pa.concat_arrays([words.distinct, _END_TOKEN])),
        codes,
        words.bounds + np.arange(len(words.bounds)),
    )


def _read_word_table(docs: DataFrame, folder: str) -> DataFrame:
    return docs.sparkSession.read.schema("word long, word_id long").parquet(
        f"{folder}/word-table"
    )


def _join_ids(texts: DataFrame, word_table: DataFrame, unknown_id: int) -> DataFrame:
    """Join tokens to their ids. Both sides are materialized so Spark can split partitions skewed by frequent words."""

    @arrow_udf("words array<bigint>, codes array<int>")
    def dictionary_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            hashes, codes, bounds = _tokens(batch)
            doc_indices = ragged.parent_indices(bounds)
            pairs, pair_indices = np.unique(
                doc_indices * len(hashes) + codes, return_inverse=True
            )
            doc_offsets = np.searchsorted(pairs, np.arange(len(bounds)) * len(hashes))
            words = ragged.to_lists(hashes[pairs % len(hashes)], doc_offsets)
            local_codes = ragged.to_lists(
                (pair_indices - doc_offsets[doc_indices]).astype(np.int32), bounds
            )
            yield pa.StructArray.from_arrays([words, local_codes], ["words", "codes"])

    encoded = texts.select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        dictionary_encode("tokens").alias("index"),
    )
    indexed = materialize(encoded.select("doc_id", "row", "index.*"))
    doc_words = indexed.select("row", posexplode("words").alias("code", "word")).join(
        word_table, "word", "left"
    )
    entries = sort_array(
        collect_list(struct("code", coalesce("word_id", lit(unknown_id)).alias("id")))
    )
    joined = indexed.join(
        doc_words.groupBy("row").agg(entries["id"].alias("ids")), "row"
    )
    return joined.select(
        "doc_id", transform("codes", lambda code: col("ids")[code]).alias("tokens")
    )


def _flatten_ids(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = ragged.from_lists(batch)
    return ids.to_numpy(), bounds
