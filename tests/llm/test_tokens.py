"""Test that token files and packed sequences contain exactly the token IDs the tokenizer produces."""

import os
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillwork.llm import tokens
from rillwork.llm.packing import assemble_sequences, pack_documents
from rillwork.llm.token_files import TokenShard, read_token_files, write_token_files
from rillwork.llm.tokens import default_tokenizer, get_encoder, broadcast_tokenizer
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"ab1.'é漢🙂 \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000",
    " ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.fixture(scope="module")
def encoder(spark):
    return get_encoder(broadcast_tokenizer(spark, None))


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, max_examples=400, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode(text, 7) for text in texts
    ]


def test_encoding_matches_tokenizer_when_cache_is_full(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 500)
    for text in (generate_text(seed, 100) for seed in range(20)):
        assert encoder.encode(pa.array([text]), 7)[0].tolist() == encode(text, 7)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  Words, twice.\nSome words"
    ids, _ = get_encoder(broadcast_tokenizer(spark, path)).encode(pa.array([text]), 0)
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        0,
    ]


@pytest.mark.parametrize("end_id, width", [(2, 16), (70_000, 17)])
def test_token_files_round_trip_in_order(spark, encode, tmp_path, end_id, width):
    rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0], row[1])
    )
    expected = [encode(text, end_id) for _, text in rows]
    manifest = write_token_files(
        documents(spark, make_edge_case_rows()), str(tmp_path), end_id
    ).collect()
    # Simulate a partial file left by a failed task.
    (tmp_path / "tokens-000000-0000-unfinished.bin").write_bytes(b"RILL")

    stored = (
        read_token_files(spark, str(tmp_path)).toArrow().sort_by("start").to_pydict()
    )
    assert stored["doc_id"] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(ids) for ids in stored["ids"]] == expected
    assert stored["start"] == [0, *accumulate(stored["n_tokens"])][:-1]
    assert {TokenShard(f"{tmp_path}/{entry.file}").width for entry in manifest} == {
        width
    }
    total_bytes = sum((tmp_path / entry.file).stat().st_size for entry in manifest)
    assert total_bytes < 1.03 * sum(map(len, expected)) * width / 8
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), end_id)


def test_shard_supports_random_access_and_detects_corruption(spark, encode, tmp_path):
    text = generate_text(1, 12_000)
    (entry,) = write_token_files(
        documents(spark, [(8, text)]), str(tmp_path), 2
    ).collect()
    shard = TokenShard(f"{tmp_path}/{entry.file}")
    ids = encode(text, 2)
    assert shard.document(8).tolist() == ids
    assert shard.read(8190, 16_390).tolist() == ids[8190:16_390]
    with pytest.raises(KeyError):
        shard.document(9)

    # Corrupt a copy of the shard by flipping one bit in its last block.
    content = bytearray((tmp_path / entry.file).read_bytes())
    content[-40] ^= 1
    (tmp_path / "damaged.bin").write_bytes(content)
    corrupt_shard = TokenShard(f"{tmp_path}/damaged.bin")
    assert corrupt_shard.read(0, 100).tolist() == ids[:100]
    with pytest.raises(ValueError, match="damaged"):
        corrupt_shard.document(8)


def test_writer_rolls_over_when_shard_is_full(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    docs = documents(spark, [(n, "the same words") for n in range(40)])
    assert write_token_files(docs, str(tmp_path), 2, shard_tokens=20).count() >= 8
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    ) == [(n, 4 * n) for n in range(40)]


def test_packs_each_token_once_and_pads_only_last_sequence(spark, encode):
    packed_df = pack_documents(
        documents(spark, make_edge_case_rows()), end_id=0, length=128
    )
    position, rebuilt_docs = 0, []
    for segment in sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (
            divmod(position, 128) == (segment.sequence_id, segment.offset)
            and segment.offset + segment.length <= 128
        )
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (
            rebuilt_docs[-1][0] == segment.doc_id
            and len(rebuilt_docs[-1][2]) == segment.start
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(segment.ids))
        position += segment.length
    expected = [
        (doc_id, len(ids), ids)
        for doc_id, text in make_edge_case_rows()
        for ids in [encode(text, 0)]
    ]
    assert sorted(rebuilt_docs, key=repr) == sorted(expected, key=repr)

    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, pad_id=9, length=128), "sequence_id", "ids"
    )
    token_stream = [token for _, _, ids in rebuilt_docs for token in ids]
    assert [
        token for _, ids in sequences for token in unpack_token_ids(ids)
    ] == token_stream + [9] * (-len(token_stream) % 128)


def test_packing_clusters_by_topic_regardless_of_partitioning(spark):
    topics = ["apple", "Zürich", "kernel_", "ocean-"]
    rows = [(n, generate_text(n, 150, topics[n % 4])) for n in range(200)]
    packed_df = pack_documents(documents(spark, rows), end_id=0)
    topic_ids = [
        doc_id % 4
        for *_, doc_id in collect_sorted_rows(
            packed_df.filter("start = 0"), "sequence_id", "offset", "doc_id"
        )
    ]
    assert sum(
        previous == current for previous, current in pairwise(topic_ids)
    ) > 0.85 * len(rows)
    assert collect_sorted_rows(
        pack_documents(documents(spark, rows[::-1]).repartition(2), end_id=0)
    ) == collect_sorted_rows(packed_df)


def test_packing_spreads_duplicates_across_partitions(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "one and the same row")] * 3000), end_id=0
    )
    rows_per_partition = Counter(
        collect_sorted_rows(packed_df.selectExpr("spark_partition_id()"))
    )
    assert max(rows_per_partition.values()) < 3000 / 4
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length


def test_empty_input(spark, tmp_path):
    assert pack_documents(documents(spark, []), end_id=0).count() == 0
    assert write_token_files(documents(spark, []), str(tmp_path), 2).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
