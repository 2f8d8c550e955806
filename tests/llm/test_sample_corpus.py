"""Test each report against a SQL or pure Python reference, using the full sample corpus plus edge-case rows."""

import hashlib
import re
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rillwork.llm import expected, queries
from rillwork.llm.tokens import default_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS
from tests.llm.test_simhash import (
    distance,
    reference_fingerprint,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_sorted_rows

# These URLs and credentials are fake test data.
EDGE_CASE_URLS = [
    None,
    "",
    "plain",
    "x://",
    "HTTP://A.Example.NET/en/?a://b",
    "a://ÄB.org/fr/\n#x",
    "a://xorg/fr/",
    "a://net",
]
EDGE_CASE_SECRETS = [
    "🙂 API_KEY = 'token=short' PASSWD:" + "ab" * 16,
    "secret=short AKIA" + "X" * 11 + " AKIA" + "7" * 32,
]
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.fixture(scope="module")
def corpus(sample_logs, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_SECRETS, 1)
        ],
        "pages": [
            {"page_id": -n, "url": url} for n, url in enumerate(EDGE_CASE_URLS, 1)
        ],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{sample_logs}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    rows = collect_sorted_rows(
        pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
    )
    return {doc_id: text or "" for doc_id, text in sorted(rows)}


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    encodings = Tokenizer.from_file(default_tokenizer()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "report, statement",
    [
        pytest.param(
            queries.language_model_scores, expected.UNIGRAM_SCORES, id="unigram scores"
        ),
        pytest.param(
            queries.quality_verdicts, expected.TEXT_STATISTICS, id="text statistics"
        ),
        pytest.param(queries.url_verdicts, expected.URL_VERDICTS, id="url rulings"),
    ],
)
def test_report_matches_reference_sql(spark, corpus, report, statement):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "pages"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected_table = pa.table(connection.sql(statement))
    assert_same_rows(
        collect_sorted_rows(report(spark, corpus), *expected_table.column_names),
        collect_sorted_rows(expected_table),
    )


def test_secret_counts_and_digests(spark, corpus, texts):
    expected_rows = []
    for doc_id, text in texts.items():
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected_rows.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(
        collect_sorted_rows(queries.secret_findings(spark, corpus).drop("spans")),
        expected_rows,
    )


def test_fingerprints_and_connected_components(spark, corpus, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    expected_rows = [
        (doc_id, f"{fingerprint % 2**64:016x}", min(components[doc_id]))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.simhash_components(spark, corpus)), expected_rows
    )


def test_stored_tokens(spark, corpus, token_ids):
    offsets = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    expected_rows = [
        (doc_id, offset, len(ids) + 1, checksum([*ids, 2]))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]
    assert_same_rows(
        collect_sorted_rows(queries.stored_token_digests(spark, corpus)), expected_rows
    )


def test_packing_includes_every_token_once_and_fills_all_but_last_sequence(
    spark, corpus, token_ids
):
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, corpus).orderBy("sequence_id", "offset").collect()
    ):
        ids = [*token_ids[piece.doc_id], 0]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()}
    *full_lengths, last_length = sequence_lengths.values()
    assert set(full_lengths) == {1024} and last_length <= 1024
