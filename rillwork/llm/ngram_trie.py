"""One shard of an n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, SIGIR 2017).

A *path* is a sequence of consecutive word ids. The first level is a dense range of ids. Each subsequent level has two
monotone sequences: ``pointers`` holds the start offset of each parent's children, and ``words`` holds each child's id
offset by the last value of the previous context. To look up a child, add its id to that base and run a successor
search. Probabilities are smoothed with absolute discounting and quantised to one byte each.
"""

from collections.abc import Mapping

import numpy as np

from rillwork.llm import elias_fano, ragged
from rillwork.llm.elias_fano import EliasFano

_QUANTISATION_LEVELS = 256


def count_paths(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate paths, given as one array per level, summing the counts of duplicates."""
    order, is_first = _argsort_paths(paths)
    run_starts = np.flatnonzero(is_first)
    return paths.take(order[run_starts], axis=1), np.add.reduceat(
        counts[order], run_starts
    )


def distinct_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct paths in ascending order and the index of each input path among them."""
    order, is_first = _argsort_paths(paths)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return paths.take(order[is_first], axis=1), inverse


def build_trie(
    paths: np.ndarray,
    counts: np.ndarray,
    root_counts: np.ndarray,
    pad_id: int,
    discount: float,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from sorted, distinct ``paths``. A path ends before its first ``pad_id``.

    ``root_counts`` holds the corpus-wide context count of every id from the first path's root to the last path's root.
    """
    arrays = {"first_root": paths[0, :1]}
    parents = paths[0] - paths[0, 0]
    context_counts = root_counts
    for level in range(1, len(paths)):
        is_active = paths[level] != pad_id
        paths = paths.compress(is_active, axis=1)
        counts = counts[is_active]
        parents = parents[is_active]
        is_first = ragged.run_start_mask(parents) | ragged.run_start_mask(paths[level])
        starts = np.flatnonzero(is_first)
        node_counts = np.add.reduceat(counts, starts)
        node_parents = parents[starts]
        deltas = paths[level, starts] + 1

        n_children = np.bincount(node_parents, minlength=len(context_counts))
        pointers = ragged.lengths_to_bounds(n_children)
        bases = ragged.lengths_to_bounds(
            np.where(n_children > 0, np.append(0, deltas)[pointers[1:]], 0)
        )
        arrays |= elias_fano.encode(f"{level}.pointers", pointers)
        arrays |= elias_fano.encode(
            f"{level}.words", np.append(0, bases[node_parents] + deltas)
        )
        arrays |= _quantise(
            f"{level}.probability",
            (node_counts - discount) / context_counts[node_parents],
        )
        arrays |= _quantise(
            f"{level}.backoff",
            np.where(n_children > 0, discount * n_children / context_counts, 1),
        )
        parents = np.cumsum(is_first) - 1
        context_counts = node_counts
    return arrays


def lookup_paths(
    arrays: Mapping[str, np.ndarray], paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's discounted word probability and context backoff weight at every level after the first.

    A missing n-gram has probability 0, and a missing context has weight 1. Lookups are fastest on sorted paths.
    """
    probability = np.zeros(paths[1:].shape, np.float32)
    backoff = np.ones(paths[1:].shape, np.float32)
    nodes = paths[0] - arrays["first_root"][0]
    active_indices = np.flatnonzero(
        (nodes >= 0) & (nodes < len(arrays["1.backoff.codes"]))
    )
    nodes = nodes[active_indices]
    for level in range(1, len(paths)):
        pointers = EliasFano(arrays, f"{level}.pointers")
        words = EliasFano(arrays, f"{level}.words")
        backoff[level - 1][active_indices] = _dequantise(
            arrays, f"{level}.backoff", nodes
        )
        is_first = ragged.run_start_mask(nodes)
        contexts = nodes[is_first]
        context_indices = np.cumsum(is_first) - 1
        bases = words.take(pointers.take(contexts))
        last_children = pointers.take(contexts + 1)
        targets = bases[context_indices] + paths[level][active_indices] + 1
        is_first = ragged.run_start_mask(targets)
        children, is_match = words.successor(targets[is_first])
        children = np.where(is_match, children, len(words))[np.cumsum(is_first) - 1]
        is_found = children <= last_children[context_indices]
        active_indices = active_indices[is_found]
        nodes = children[is_found] - 1
        probability[level - 1][active_indices] = _dequantise(
            arrays, f"{level}.probability", nodes
        )
    return probability, backoff


def _argsort_paths(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the paths and a mask of each path's first occurrence in sorted order."""
    sort_key = paths[0]
    for words in paths[1:]:
        radix = int(words.max()) + 1
        if (int(sort_key.max()) + 1) * radix >= 1 << 63:
            sort_key = np.unique(sort_key, return_inverse=True)[1]
        sort_key = sort_key * radix + words
    order = np.argsort(sort_key)
    return order, ragged.run_start_mask(sort_key[order])


def _quantise(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Quantise values <= 1 into log-spaced bins. Each bin decodes to its mean, preserving the sum; 1 stays exact."""
    neg_logs = -np.log(values)
    codes = np.ceil(
        neg_logs / neg_logs.max(initial=1) * (_QUANTISATION_LEVELS - 1)
    ).astype(np.uint8)
    means = np.bincount(codes, values, _QUANTISATION_LEVELS) / np.maximum(
        np.bincount(codes, minlength=_QUANTISATION_LEVELS), 1
    )
    return {f"{name}.codes": codes, f"{name}.means": means.astype(np.float32)}


def _dequantise(
    arrays: Mapping[str, np.ndarray], name: str, nodes: np.ndarray
) -> np.ndarray:
    return arrays[f"{name}.means"][arrays[f"{name}.codes"][nodes]]
