"""Text normalization, word splitting and hashing utilities for Spark columns and Arrow batches."""

import json
import re
import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    translate,
)
from pyspark.sql.types import DataType

from rillwork.llm import ragged

# Regex classes of word characters, applied after ASCII letters have been lowercased.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

# Approximate amount of text a task processes at once, which bounds the size of its arrays.
BATCH_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = ord(" ")

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def to_valid_utf8(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{NON_SPACE}+"), 0)


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal that is sent to the JVM in one call, whereas ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``, unless a size is already configured.

    Spark's default batches can be 16 times larger, and several copies of each are held off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        # Leave headroom, since Spark closes a batch only after it exceeds the limit.
        spark.conf.set(_ARROW_BATCH_SETTING, BATCH_BYTES * 15 // 16)


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition an input of a few small files to use all cores instead of one. Return other inputs unchanged."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        BATCH_BYTES < size_bytes < 2 * BATCH_BYTES * parallelism
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism)
    return docs


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_batches(
    batches: Iterable[Batch], limit: int = BATCH_BYTES
) -> Iterator[Batch]:
    """Split the input into non-empty batches of at most ``limit`` bytes. A single-row batch may exceed the limit."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > limit:
            step = -(-len(batch) // (batch.nbytes // limit + 1))
            yield from split_batches(
                (batch.slice(start, step) for start in range(0, len(batch), step)),
                limit,
            )
        elif len(batch):
            yield batch
    # Workers are reused across tasks, and their memory pools would otherwise retain their peak allocation.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    distinct: pa.Array
    codes: np.ndarray  # Index of each word in ``distinct``.
    bounds: np.ndarray  # Word offsets delimiting each text.
    starts: np.ndarray  # Byte offset of each word from the start of the batch.
    ends: np.ndarray


def split_words(texts: pa.Array, char_class: str = NON_SPACE) -> WordBatch:
    """Lowercase ASCII letters and extract runs of ``char_class``, which must match all non-ASCII characters."""
    data, text_bounds = ragged.from_binary(texts)
    translation_table = re.sub(
        f"(?s)(?!{char_class}).".encode(), b" ", bytes(range(256)).lower()
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    starts, ends = ragged.find_runs(in_word, text_bounds)
    encoded = ragged.to_binary(
        data[in_word], ragged.lengths_to_bounds(ends - starts)
    ).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_bounds),
        starts,
        ends,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to unsigned 64-bit integers using the SplitMix64 finalizer."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def replace_spans(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span with ``replacement``, merging overlapping or adjacent spans."""
    parts, prev_end = [], 0
    for start, end in sorted(spans):
        if start > prev_end or not parts:
            parts.append(text[prev_end:start])
        prev_end = max(prev_end, end)
    return replacement.join([*parts, text[prev_end:]])
