"""The toxic terms here are synthetic test data."""

import random

import numpy as np
import pytest

from rillwork.llm.toxicity import (
    FtrlConfig,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import create_df, collect_sorted_rows

SMALL_FTRL = FtrlConfig(hash_bits=20)


def example(seed: int) -> tuple[str, int]:
    """Generate a (text, label) pair.

    Toxic texts contain a toxic unigram, bigram or skip-gram. Clean texts contain a neutral word, or the bigram or
    skip-gram in reverse order.
    """
    rng = random.Random(seed)
    toxic_phrase, clean_phrase = rng.choice(
        [
            ("Grobnak!", "table"),
            ("go rot", "rot go"),
            (f"you z{seed} toad", f"toad z{seed} you"),
        ]
    )
    is_toxic = rng.random() < 0.25
    return (
        f"{generate_text(seed, rng.randint(5, 80))} {toxic_phrase if is_toxic else clean_phrase} {generate_text(-seed - 10**6, 20)}",
        int(is_toxic),
    )


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(1000 + n, example(n)[0]) for n in range(1500)] + make_edge_case_rows()
    )
    label_rows = [(1000 + n, example(n)[1]) for n in range(1500)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (99_999, 1),
    ]
    return train_toxicity(docs, labels(spark, label_rows), SMALL_FTRL)


def test_model_is_sparse_and_accurate_on_held_out_texts(spark, model):
    scores = collect_sorted_rows(
        score_toxicity(
            documents(spark, [(n, example(n)[0]) for n in range(2000, 2400)]), model
        )
    )
    assert np.mean([(score >= 0.5) == example(n)[1] for n, score in scores]) > 0.98
    assert len(model.weights) < 200


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(
        spark,
        [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
        + [(777, "GROBNAK")],
    )
    assert all(
        0 <= score <= 1 for _, score in collect_sorted_rows(score_toxicity(docs, model))
    )
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 777")
    )


def test_detects_toxic_term_in_long_document(spark, model):
    assert (
        drop_toxic(
            documents(spark, [(1, f"{generate_text(0, 30_000)} grobnak")]), model
        ).count()
        == 0
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    np.testing.assert_equal(
        vars(ToxicityModel.load(spark, str(tmp_path / "model"))), vars(model)
    )


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_drops_no_rows_when_training_labels_lack_a_class(spark, known):
    docs = documents(spark, [(1, "anything"), (2, None)])
    assert (
        drop_toxic(docs, train_toxicity(docs, labels(spark, known), SMALL_FTRL)).count()
        == 2
    )


def test_empty_input(spark, model):
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []
