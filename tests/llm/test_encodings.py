"""Test the array data structures used in Spark tasks against naive reference implementations."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillwork.llm import bits, elias_fano
from rillwork.llm.array_files import map_arrays, write_arrays
from rillwork.llm.hilbert import hilbert_keys
from rillwork.llm.ordering import with_offsets
from rillwork.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    replace_spans,
    split_batches,
    split_words,
)
from tests.llm.support import lower

fast_settings = settings(deadline=None, max_examples=60, database=None)


@pytest.mark.parametrize("width", [0, 1, 7, 15, 16, 17, 33, 56])
def test_bit_packing_round_trips_with_random_access(width):
    rng = np.random.default_rng(width)
    values = rng.integers(0, 1 << width, 40_001)
    positions = rng.permutation(40_001)
    packed = bits.pack(values, width)
    assert len(packed) == -(-40_001 * width // 8) + len(bits.PADDING)
    assert np.array_equal(bits.take(packed, width, positions), values[positions])


def test_pack_rejects_value_exceeding_bit_width():
    assert [bits.min_bit_width(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="doesn't fit"):
        bits.pack(np.array([8]), 3)


@fast_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**11), min_size=1, max_size=300))
def test_elias_fano_matches_uncompressed_array(gaps):
    values = np.cumsum(gaps)
    sequence = elias_fano.EliasFano(elias_fano.encode("it", values), "it")
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 10**15]]
    )
    positions, is_exact_match = sequence.successor(targets)
    assert np.array_equal(sequence.take(np.arange(len(sequence))), values)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_exact_match, np.isin(targets, values))


def test_elias_fano_overhead_is_under_five_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert (
        8
        * sum(array.nbytes for array in elias_fano.encode("it", values).values())
        / len(values)
        < 10 + 5
    )


@pytest.mark.parametrize("dimensions, width", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, width):
    cells = np.array(list(itertools.product(range(1 << width), repeat=dimensions)))
    keys = hilbert_keys(cells, width)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@fast_settings
@given(
    st.lists(st.text("aZ9 \n\t\0_.é漢🙂\u00a0"), max_size=6),
    st.sampled_from([NON_SPACE, ALPHANUMERIC]),
)
def test_batch_tokenization_matches_per_text_regex(texts, char_class):
    tokenized = split_words(pa.array(["before", *texts])[1:], char_class)
    tokens = [
        word.decode() for word in tokenized.distinct.take(tokenized.codes).to_pylist()
    ]
    tokens_per_text = [
        tokens[start:end] for start, end in itertools.pairwise(tokenized.bounds)
    ]
    assert tokens_per_text == [
        re.findall(f"{char_class}+", lower(text)) for text in texts
    ]


def test_batches_respect_size_limit_except_for_single_oversized_row():
    texts = pa.array(["x" * size for size in [10] * 50 + [5000] + [300] * 20])
    batches = list(split_batches([texts, texts[:0]], limit=1000))
    assert pa.concat_arrays(batches) == texts
    assert all(len(batch) == 1 or 0 < batch.nbytes <= 1000 for batch in batches)


def test_replace_spans_merges_overlapping_and_adjacent_spans():
    assert (
        replace_spans("abcdefgh", [(5, 6), (0, 2), (1, 3), (3, 4), (7, 8)], "_")
        == "_e_g_"
    )
    assert replace_spans("abc", [], "_") == "abc"


def test_array_files_round_trip_and_have_unique_names(tmp_path):
    arrays = {
        "odd": np.arange(3, dtype=np.uint8),
        "none": np.zeros(0),
        "wide": np.arange(5),
    }
    output_dir = f"file:{tmp_path}/with space"
    (name, size), (other_name, _) = write_arrays(
        output_dir, "part", arrays
    ), write_arrays(output_dir, "part", arrays)
    assert (
        name != other_name and size == (tmp_path / "with space" / name).stat().st_size
    )
    assert all(
        np.array_equal(array, arrays[key])
        for key, array in map_arrays(f"{output_dir}/{name}").items()
    )


def test_with_offsets_splits_hot_key_and_shuffles_once(spark):
    df = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS key", "id", "id % 7 AS weight"
    )
    offsets_df = with_offsets(df, ["key", "id"], "weight").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    pdf = offsets_df.toPandas().sort_values(["key", "id"], na_position="first")
    assert pdf.offset.tolist() == (pdf.weight.cumsum() - pdf.weight).tolist()
    assert pdf.task.value_counts().max() < 6000 / 5
    assert (
        offsets_df._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .toString()
        .count("Exchange")
        == 1
    )
