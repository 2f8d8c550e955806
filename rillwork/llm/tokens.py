"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rillwork.llm import ragged

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 512
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MAYBE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def default_tokenizer() -> str:
    """Return the path of the default byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Read a tokenizer from a local file and broadcast it to the executors for :func:`get_encoder`."""
    tokenizer_json = Path(path or default_tokenizer()).read_text(encoding="utf-8")
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return spark.sparkContext.broadcast(
        {
            "arguments": (
                tokenizer_json,
                token_lengths,
                _is_plain_byte_level_bpe(tokenizer_json),
            )
        }
    )


def get_encoder(tokenizer_broadcast: Broadcast) -> "Encoder":
    """Return this worker's encoder, cached in the worker's copy of the broadcast value for reuse across tasks."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = Encoder(
            *tokenizer_broadcast.value["arguments"]
        )
    return tokenizer_broadcast.value["encoder"]


class Encoder:
    """Batch text encoder that matches ``tokenizers`` output without added special tokens, truncation or padding.

    A byte-level BPE never merges a word with the whitespace that follows it. For such tokenizers, texts are split at
    those boundaries and token ids are cached per word. Only cache misses are tokenized, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, token_lengths: np.ndarray, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_lengths
        self._by_word = by_word
        self.n_ids = len(token_lengths)
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian uint32) and their bounds, with ``end_id`` after each text."""
        ids, bounds = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_arrays = [
            np.array(encode([text])[0].ids, "<u4") for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.zeros(0, "<u4"), *id_arrays]
        ), ragged.lengths_to_bounds(np.fromiter(map(len, id_arrays), np.int64))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = ragged.from_binary(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = ragged.to_binary(data, word_bounds).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        lengths = np.diff(self._bounds)[cache_indices]
        ids = self._ids[ragged.concat_ranges(self._bounds[cache_indices], lengths)]
        return (
            ids,
            ragged.lengths_to_bounds(lengths)[
                np.searchsorted(word_bounds, text_bounds)
            ],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, tokenizing and caching any that are missing."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > _CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]
        # Look up cached words in the batch so that the hash table is built on the smaller side.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))

        # The tokenizer is faster on long inputs, so concatenate words wherever it would split them again anyway.
        data, bounds = ragged.from_binary(new_words)
        is_chunk_boundary = ~_word_end_mask(data)[bounds] | (
            np.arange(len(bounds)) % _WORDS_PER_CALL == 0
        )
        ids, _ = self._encode_whole(
            ragged.to_binary(data, bounds[is_chunk_boundary]).cast(pa.large_string())
        )
        token_ends = np.cumsum(self._token_bytes[ids])
        word_ends = bounds[1:]
        if not np.array_equal(token_ends[-1:], word_ends[-1:]):
            raise ValueError(
                "the tokenizer is byte-level, but its tokens don't cover every byte of the text"
            )
        self._bounds = np.append(
            self._bounds,
            len(self._ids) + np.searchsorted(token_ends, word_ends, "right"),
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), np.append(
            self._ids, ids
        )
        return cache_indices


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces and line feeds known to follow non-whitespace."""
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    is_end = np.zeros(len(data) + 1, bool)
    is_end[space_offsets] = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_MAYBE_SPACE[data[space_offsets - 2]]
    )
    return is_end


def _is_plain_byte_level_bpe(text: str) -> bool:
    """Return whether the JSON defines a plain byte-level BPE, where each token character represents one input byte."""
    config = json.loads(text)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_plain_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and all(
            "!" <= char <= "~" for char in token["content"]
        )

    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(is_plain_token, config.get("added_tokens", ())))
    )
