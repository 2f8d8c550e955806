import re

import numpy as np
import pytest

from rillwork.llm import decontamination
from rillwork.llm.decontamination import (
    redact_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

QUESTION = " ".join(f"q{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION[:60]),
    (10, "w1 w1 w2"),
    (None, "below ZERO"),
    *enumerate(EDGE_CASE_TEXTS, 100),
]
ROWS = [
    *make_edge_case_rows(),
    (500, f"é🙂 {QUESTION.upper().replace(' ', ', ')}! and {QUESTION}"),
    (501, " ".join(QUESTION.split()[:12])),
    (502, " ".join(QUESTION.split()[12:])),
    (503, f"{generate_text(1, 380, 'v')} {QUESTION}"),
    (504, f"{generate_text(1, 381, 'v')} {QUESTION}"),
]


def benchmark(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def reference_report(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(tokens)


def report(spark, rows, items, **options):
    marked_df = mark_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    return collect_sorted_rows(
        marked_df.select("doc_id", "contamination.*").drop("spans")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 2000])
def test_contamination_matches_brute_force_with_single_or_multiple_scans(
    spark, max_broadcast_bytes
):
    assert_same_rows(
        report(spark, ROWS, BENCHMARK_ITEMS, max_broadcast_bytes=max_broadcast_bytes),
        [*reference_report(ROWS, BENCHMARK_ITEMS)],
    )


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    assert_same_rows(
        report(spark, ROWS, BENCHMARK_ITEMS), [*reference_report(ROWS, BENCHMARK_ITEMS)]
    )


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    docs_df = documents(spark, ROWS[-5:])
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("doc_id IN (501, 502, 504)")
    )


def test_redacts_spans_at_code_point_offsets(spark):
    redacted_df = redact_contaminated_spans(
        documents(spark, [ROWS[-5], (1, None), (2, "clean")]),
        benchmark(spark, BENCHMARK_ITEMS),
        "…",
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, None),
        (2, "clean"),
        (500, "é🙂 …! and …"),
    ]


def test_empty_tables(spark):
    assert report(spark, [], BENCHMARK_ITEMS) == []
    assert report(spark, [(1, QUESTION), (2, None)], []) == [
        (1, 20, 0, [], False),
        (2, 0, 0, [], False),
    ]
