"""Detect n-gram overlap between a corpus and benchmark items, and remove the matching spans or documents.

Words are runs of letters and digits, with A-Z lowercased. Every n-gram of ``window`` words in an item is indexed. A
shorter item with at least one word is indexed as a single n-gram. The n-gram hashes are broadcast, tasks scan their
documents with a sliding window, and hash matches are verified word by word. The corpus is not shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rillwork.llm import ragged
from rillwork.llm.ordering import with_offsets
from rillwork.llm.texts import (
    ALPHANUMERIC,
    WordBatch,
    replace_spans,
    split_batches,
    split_words,
    to_valid_utf8,
    unique_column_name,
)
from rillwork.session import materialize

_SPANS_SCHEMA = (
    "array<struct<first_word:bigint, end_word:bigint, start:bigint, end:bigint>>"
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    max_broadcast_bytes: int = 8 << 20,
    into: str = "contamination",
) -> DataFrame:
    """Add a struct column ``into`` to ``docs``, replacing any existing column of that name. Its fields are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram;
    - ``spans``: the maximal runs of matched words, as word and code point offsets with exclusive ends;
    - ``item_ids``: the ids of the items with a matching n-gram, sorted as strings;
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of all words, matched.

    ``benchmark`` has ``item_id`` and ``text`` columns. Rows with the same id count as one item, and a null id is
    treated as an empty string. Null and empty texts have no words and are never flagged, and an empty benchmark flags
    nothing. A benchmark larger than ``max_broadcast_bytes`` is split at item boundaries into chunks of about that
    size, and the corpus is scanned once per chunk.
    """
    if window < 1:
        raise ValueError("a window needs one word at least")
    state_col = unique_column_name(docs, "so_far")
    matches_col = unique_column_name(docs, "found")
    initial_state = struct(
        array().cast(_SPANS_SCHEMA).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    marked_df = docs.withColumn(state_col, initial_state)
    for chunk_idx, chunk in enumerate(
        _iter_benchmark_chunks(benchmark, max_broadcast_bytes)
    ):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_index(chunk, window)
        )
        # Materialize between scans so that a task holds only one chunk's index in memory.
        marked_df = (materialize(marked_df) if chunk_idx else marked_df).withColumn(
            matches_col, _scan(broadcast_index, col(state_col).spans)
        )
        item_ids = array_union(col(state_col).item_ids, col(matches_col).item_ids)
        marked_df = marked_df.withColumn(
            state_col, col(matches_col).withField("item_ids", item_ids)
        ).drop(matches_col)

    result = col(state_col)
    is_contaminated = (result.n_hit > 0) & (
        100 * result.n_hit >= min_percent * result.n_words
    )
    result = result.withField("item_ids", sort_array(result.item_ids)).withField(
        "contaminated", is_contaminated
    )
    return marked_df.withColumn(into, result).drop(state_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that :func:`mark_contamination` flags as contaminated and return the rest unchanged."""
    result_col = unique_column_name(docs, "contamination")
    return (
        mark_contamination(docs, benchmark, into=result_col, **options)
        .filter(~col(result_col).contaminated)
        .drop(result_col)
    )


def redact_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, replacement: str = "", **options
) -> DataFrame:
    """Replace each span found by :func:`mark_contamination` with ``replacement``. Keep all rows and preserve nulls."""

    @arrow_udf("string")
    def redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        ranges = (
            [(span["start"], span["end"]) for span in doc_spans]
            for doc_spans in spans.to_pylist()
        )
        return pa.array(
            [
                replace_spans(*pair, replacement)
                for pair in zip(texts.to_pylist(), ranges)
            ],
            pa.string(),
        )

    result_col = unique_column_name(docs, "contamination")
    redacted_text = when(
        col(result_col).n_hit > 0, redact_spans(to_valid_utf8(), col(result_col).spans)
    ).otherwise(col("text"))
    return (
        mark_contamination(docs, benchmark, into=result_col, **options)
        .withColumn("text", redacted_text)
        .drop(result_col)
    )


def _iter_benchmark_chunks(benchmark: DataFrame, limit: int) -> Iterator[pa.Table]:
    items_df = benchmark.select(
        to_valid_utf8("item_id").alias("item_id"), to_valid_utf8().alias("text")
    )
    items_df = items_df.withColumn(
        "size", octet_length("item_id") + octet_length("text")
    ).filter("text != ''")
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= limit:
        yield items_df.toArrow()
        return
    hashed_df = materialize(items_df.withColumn("hash", xxhash64("item_id", "text")))
    offsets_df = materialize(with_offsets(hashed_df, ["hash"], "size"))
    for start in range(0, total_bytes, limit):
        yield offsets_df.filter(
            col("offset").between(start, start + limit - 1)
        ).toArrow()


def _build_index(items: pa.Table, window: int) -> dict:
    """Tokenize the items and build an inverted index from n-grams to items, grouped by length and sorted by hash."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
    word_counts = np.diff(words.bounds)
    ngram_lengths = np.minimum(word_counts, window)
    ngram_tables = {}
    for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
        ngram_counts = np.where(ngram_lengths == length, word_counts - length + 1, 0)
        starts = ragged.concat_ranges(words.bounds[:-1], ngram_counts)
        ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, length)[starts]
        _, unique_indices, inverse_indices = np.unique(
            ngrams.view(f"V{ngrams[0].nbytes}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        postings = np.unique(
            inverse_indices << 32
            | np.repeat(encoded_ids.indices.to_numpy(), ngram_counts)
        )
        hashes = _hash_windows(words.codes, starts[unique_indices], length)
        hash_order = np.argsort(hashes)
        ngram_tables[length] = {
            "hashes": hashes[hash_order],
            "starts": starts[unique_indices][hash_order],
            "first_holder": np.searchsorted(postings >> 32, hash_order),
            "n_holders": np.bincount(postings >> 32)[hash_order],
            "holders": postings.astype(np.int32),
        }
    return {
        "words": words.distinct,
        "codes": words.codes,
        "item_ids": encoded_ids.dictionary,
        "windows": ngram_tables,
    }


def _scan(broadcast_index: Broadcast, previous_spans: Column) -> Column:
    """Match each text against one broadcast index and merge the matches with the spans from previous indexes."""

    @arrow_udf(
        f"n_words bigint, n_hit bigint, spans {_SPANS_SCHEMA}, item_ids array<string>"
    )
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = broadcast_index.value
        for batch in split_batches(
            pa.record_batch(list(columns), names=["text", "spans"])
            for columns in batches
        ):
            words = split_words(batch["text"], ALPHANUMERIC)
            word_to_doc = ragged.parent_indices(words.bounds)
            is_matched = np.zeros(len(words.codes), bool)
            flat_spans, span_bounds = ragged.from_lists(batch["spans"])
            span_starts, span_ends = (
                flat_spans.field(name).to_numpy() for name in ("first_word", "end_word")
            )
            is_matched[
                ragged.concat_ranges(
                    words.bounds[ragged.parent_indices(span_bounds)] + span_starts,
                    span_ends - span_starts,
                )
            ] = True

            doc_item_pairs = [np.zeros(0, np.int64)]
            for length, positions, ngram_indices in _find_window_matches(
                index, words, word_to_doc
            ):
                for offset in range(length):
                    is_matched[positions + offset] = True
                table = index["windows"][length]
                doc_ngram_pairs = np.unique(
                    word_to_doc[positions] << 32 | ngram_indices
                )
                item_counts = table["n_holders"][doc_ngram_pairs & 0xFFFFFFFF]
                item_indices = table["holders"][
                    ragged.concat_ranges(
                        table["first_holder"][doc_ngram_pairs & 0xFFFFFFFF], item_counts
                    )
                ]
                doc_item_pairs.append(
                    np.repeat(doc_ngram_pairs >> 32, item_counts) << 32 | item_indices
                )
            doc_item_pairs = np.unique(np.concatenate(doc_item_pairs))
            item_bounds = np.searchsorted(
                doc_item_pairs >> 32, np.arange(len(words.bounds))
            )
            fields = {
                "n_words": np.diff(words.bounds),
                "n_hit": np.bincount(word_to_doc[is_matched], minlength=len(batch)),
                "spans": _find_matched_spans(
                    batch["text"], words, word_to_doc, is_matched
                ),
                "item_ids": ragged.to_lists(
                    index["item_ids"].take(doc_item_pairs & 0xFFFFFFFF), item_bounds
                ),
            }
            yield pa.record_batch(fields).to_struct_array()

    return scan(to_valid_utf8(), previous_spans)


def _hash_windows(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + codes[starts + offset].astype(np.uint64)) * _MULTIPLIER
    return hashes


def _find_window_matches(
    index: dict, words: WordBatch, word_to_doc: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length with the word positions of its matches and the index entries they match."""
    codes = (
        pc.index_in(words.distinct, index["words"])
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    # A match can't cross a document boundary or include a word outside the benchmark vocabulary.
    all_positions = np.arange(len(codes))
    stop_positions = np.where(codes < 0, all_positions, words.bounds[1:][word_to_doc])
    max_lengths = np.minimum.accumulate(stop_positions[::-1])[::-1] - all_positions
    for length, table in index["windows"].items():
        positions = np.flatnonzero(max_lengths >= length)
        hashes = _hash_windows(codes, positions, length)
        candidate_starts = np.searchsorted(table["hashes"], hashes)
        candidate_counts = (
            np.searchsorted(table["hashes"], hashes, "right") - candidate_starts
        )
        positions = np.repeat(positions, candidate_counts)
        ngram_indices = ragged.concat_ranges(candidate_starts, candidate_counts)
        for offset in range(length):
            is_equal = (
                codes[positions + offset]
                == index["codes"][table["starts"][ngram_indices] + offset]
            )
            positions = positions[is_equal]
            ngram_indices = ngram_indices[is_equal]
        yield length, positions, ngram_indices


def _find_matched_spans(
    texts: pa.Array, words: WordBatch, word_to_doc: np.ndarray, is_matched: np.ndarray
) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    span_starts, span_ends = ragged.find_runs(is_matched, words.bounds)
    doc_indices = word_to_doc[span_starts]
    text_bytes, text_bounds = ragged.from_binary(texts)
    continuation_offsets = np.flatnonzero(text_bytes >> 6 == 2)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    fields = {
        "first_word": span_starts - words.bounds[doc_indices],
        "end_word": span_ends - words.bounds[doc_indices],
        "start": to_code_point_offsets(words.starts[span_starts])
        - to_code_point_offsets(text_bounds[doc_indices]),
        "end": to_code_point_offsets(words.ends[span_ends - 1])
        - to_code_point_offsets(text_bounds[doc_indices]),
    }
    return ragged.to_lists(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(span_starts, words.bounds),
    )
