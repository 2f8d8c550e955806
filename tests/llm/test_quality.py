import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rillwork.llm import robust_covariance
from rillwork.llm.quality import evaluate_quality, text_statistics
from rillwork.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    robust_distances,
)
from rillwork.llm.texts import to_valid_utf8
from tests.llm.support import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, collect_sorted_rows


def test_statistics_match_brute_force(spark):
    def compute_reference_statistics(text):
        tokens = words(text)
        lines = [line for line in text.split("\n") if words(line)]
        ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text))
        return (
            len(tokens),
            sum(map(len, tokens)),
            n_symbols,
            len(lines),
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )

    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(["a ", "a\n", "#🙂 ", " \n"], k=n)))
        for n in range(120)
    ]
    stats_df = documents(spark, rows).select(
        "doc_id", text_statistics(to_valid_utf8()).alias("counts")
    )
    assert_same_rows(
        collect_sorted_rows(stats_df),
        [(doc_id, compute_reference_statistics(text or "")) for doc_id, text in rows],
    )


def test_chi_square_matches_tabulated_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_cdf(3.8415, 1) == pytest.approx(0.95, abs=1e-4)


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_robust_distances_match_multi_start_mcd_reference(
    spark, monkeypatch, max_broadcast
):
    def squared_mahalanobis(points, subset, consistency_factor=1.0):
        centred = points - points[subset].mean(axis=0)
        return np.sum(
            centred
            @ np.linalg.inv(consistency_factor * np.cov(points[subset].T, bias=True))
            * centred,
            axis=1,
        )

    def compute_reference_distances(points):
        subsets = [rng.choice(len(points), 6, replace=False) for _ in range(20)]
        for _ in range(25):
            subsets = [
                np.argsort(squared_mahalanobis(points, subset))[: len(points) * 3 // 4]
                for subset in subsets
            ]
        best_subset = min(
            subsets, key=lambda subset: np.linalg.det(np.cov(points[subset].T))
        )
        return np.sqrt(
            squared_mahalanobis(
                points,
                best_subset,
                0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5),
            )
        )

    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_ESTIMATES", max_broadcast)
    rng = np.random.default_rng(0)
    # 20% of each cohort is a tight cluster of outliers, which the classical covariance estimate would mask.
    samples = [
        np.vstack([rng.normal(size=(1600, 3)), rng.normal(6, 0.5, (400, 3))])
        for _ in range(2)
    ]
    cohorts = [
        samples[0],
        samples[1] @ np.array([[2, 1, 0], [0, 1, 1], [0, 0, 3]]) + 50,
    ]
    pdf = pd.DataFrame(np.vstack(cohorts), columns=["x0", "x1", "x2"]).reset_index()
    points_df = spark.createDataFrame(pdf.assign(cohort=pdf.index // 2000)).coalesce(2)
    distances = np.array(
        collect_sorted_rows(
            robust_distances(points_df, points_df, [1e-3] * 3), "index", "distance"
        )
    )[:, 1]
    assert distances == pytest.approx(
        np.concatenate([compute_reference_distances(cohort) for cohort in cohorts]),
        rel=0.06,
        abs=0.06,
    )
    assert distances.reshape(2, -1)[:, 1600:].min() > 5


def test_evaluates_document_quality_per_cohort(spark):
    def generate_long_words(seed):
        return generate_text(seed, 80 + seed, "donaudampfschiff", 10**6)

    clean_rows = [
        (n, generate_text(n, 80 + n, vocabulary=10**6), "en", "news") for n in range(80)
    ]
    clean_rows += [(100 + n, generate_long_words(n), "de", None) for n in range(60)]
    # Cohorts too small for their own estimates fall back to the language-level or corpus-level estimate.
    clean_rows += [
        (200, generate_long_words(70), "de", "rare"),
        (None, generate_long_words(71), "de", "rare"),
        clean_rows[0],
    ]
    outlier_rows = [
        (300, generate_long_words(1), "en", "news"),
        (301, clean_rows[0][1], "de", "rare"),
        (302, clean_rows[1][1].replace(" ", "### "), "en", "news"),
        (303, clean_rows[2][1].replace(" ", " | "), None, None),
    ]
    failed_rows = [
        (400, None, "en", "news"),
        (401, "", None, None),
        (402, "a b c " * 30, "en", "news"),
    ]
    quality_df = evaluate_quality(
        documents(spark, clean_rows + outlier_rows + failed_rows, "lang", "source")
    )
    cases = (
        (clean_rows, False, True),
        (outlier_rows, False, False),
        (failed_rows, True, False),
    )
    expected = [(row[0], *flags) for rows, *flags in cases for row in rows]
    assert_same_rows(
        collect_sorted_rows(quality_df, "doc_id", "base_failed", "kept"), expected
    )


@pytest.mark.parametrize("copies", [0, 3, 60])
def test_keeps_all_documents_in_empty_small_or_zero_variance_corpus(spark, copies):
    docs_df = documents(
        spark,
        [(n, generate_text(0, 50), "en", "news") for n in range(copies)],
        "lang",
        "source",
    )
    assert collect_sorted_rows(evaluate_quality(docs_df), "kept") == [(True,)] * copies
