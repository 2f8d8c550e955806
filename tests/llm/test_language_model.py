import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillwork.llm import ngram_runs
from rillwork.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from rillwork.session import default_settings
from tests.llm.support import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows

HELD_OUT_DOCS = [
    (100 + seed, generate_text(100 + seed, 60, vocabulary=900)) for seed in range(10)
] + [(200, "all words unknown")]


def reference_scores(training_rows, rows, order, discount=0.75):
    """Score ``rows`` with a dictionary-based n-gram model using interpolated absolute discounting, without quantisation."""
    counts_by_context = defaultdict(Counter)
    for _, text in training_rows:
        tokens = ["", *words(lower(text)), ""]
        for end in range(1, len(tokens)):
            for start in range(max(0, end - order + 1), end + 1):
                counts_by_context[tuple(tokens[start:end])][tokens[end]] += 1
    unigrams = counts_by_context[()]
    totals = {context: counts.total() for context, counts in counts_by_context.items()}
    for doc_id, text in rows:
        tokens, unigram_score, ngram_score = ["", *words(lower(text)), ""], 0.0, 0.0
        for end, token in enumerate(tokens[1:], 1):
            prob = (unigrams[token] + 1) / (totals[()] + len(unigrams) + 1)
            unigram_score += math.log10(prob)
            for context in (
                tuple(tokens[end - size : end])
                for size in range(1, min(order - 1, end) + 1)
            ):
                if counts := counts_by_context.get(context):
                    prob = (
                        max(counts[token] - discount, 0) + discount * len(counts) * prob
                    ) / totals[context]
            ngram_score += math.log10(prob)
        yield doc_id, len(tokens) - 1, sum(
            token in unigrams for token in tokens[1:]
        ), unigram_score, ngram_score


def assert_close_to_reference(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), row[1]))
        for rows in (actual, expected)
    )
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=2e-3, abs=0.03
    )


@pytest.mark.parametrize("order, shard_tokens", [(2, 10**6), (3, 1500), (4, 9000)])
def test_scores_match_reference_model(spark, order, shard_tokens):
    model = train_language_model(
        documents(spark, make_edge_case_rows()), order=order, shard_tokens=shard_tokens
    )
    scores = collect_sorted_rows(
        score_texts(documents(spark, make_edge_case_rows() + HELD_OUT_DOCS), model)
    )
    assert_close_to_reference(
        scores,
        reference_scores(
            make_edge_case_rows(), make_edge_case_rows() + HELD_OUT_DOCS, order
        ),
    )


def test_shuffle_fallback_matches_memory_mapped_scores(spark, tmp_path):
    train_language_model(
        documents(spark, make_edge_case_rows()),
        str(tmp_path / "model"),
        shard_tokens=5000,
        max_mapped_bytes=0,
    )
    model = load_language_model(spark, str(tmp_path / "model"))
    docs_df = documents(spark, make_edge_case_rows() + HELD_OUT_DOCS)
    shuffle_scores = collect_sorted_rows(
        score_texts(docs_df, model, max_mapped_bytes=0)
    )
    assert_same_rows(shuffle_scores, collect_sorted_rows(score_texts(docs_df, model)))
    assert_close_to_reference(
        shuffle_scores,
        reference_scores(
            make_edge_case_rows(), make_edge_case_rows() + HELD_OUT_DOCS, 3
        ),
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        small_batch_scores = collect_sorted_rows(
            score_texts(docs_df, model, max_mapped_bytes=model.vocabulary.file_bytes)
        )
    assert_same_rows(small_batch_scores, shuffle_scores)


@pytest.mark.parametrize(
    "n_columns, n_shards", [(1, 1), (500, 1), (500, 7), (500, 100_000)]
)
def test_ngram_runs_round_trip_with_full_or_partial_decoding(n_columns, n_shards):
    rng = np.random.default_rng(n_shards)
    table = rng.integers(0, 1 << 50, (4, n_columns)) >> rng.integers(
        0, 51, (4, n_columns)
    )
    table[0].sort()
    shards = rng.integers(0, n_shards, n_columns)
    runs = ngram_runs.encode(table, shards)
    for start in (0, len(runs["run"]) // 2):
        decoded, bounds = ngram_runs.decode(runs["run"][start:], len(table))
        expected = [table[:, shards == shard] for shard in np.unique(shards)[start:]]
        np.testing.assert_equal(np.split(decoded, bounds[1:-1], axis=1), expected)


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    model = train_language_model(
        documents(spark, [(n, f"the cat {n} sat on the mat") for n in range(20)])
    )
    docs_df = documents(
        spark, [(1, "the cat sat on the mat"), (2, "mat the on sat cat the")]
    )
    (*_, fluent_unigram_score, fluent_score), (
        *_,
        permuted_unigram_score,
        permuted_score,
    ) = collect_sorted_rows(score_texts(docs_df, model))
    assert fluent_unigram_score == pytest.approx(permuted_unigram_score)
    assert permuted_score < fluent_unigram_score < fluent_score


@pytest.mark.parametrize("max_mapped_bytes", [None, -1])
def test_empty_tables(spark, max_mapped_bytes):
    model = train_language_model(documents(spark, []))
    assert model.train_tokens == 0
    scores_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), model, max_mapped_bytes
    )
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert (
        collect_sorted_rows(score_texts(documents(spark, []), model, max_mapped_bytes))
        == []
    )
