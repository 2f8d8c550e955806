"""End-to-end tests for the reports and the corpus pipeline."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rillwork.llm import queries
from rillwork.llm.expected import CONTAMINATION_REPORT
from rillwork.session import materialize
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def write_tables(spark, data_dir: Path, rows, labels, benchmark_items) -> str:
    docs_df = documents(spark, rows, "lang", "source").withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_contamination_report_matches_reference_sql(spark, sample_logs):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_logs}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(CONTAMINATION_REPORT))
    report_df = queries.contamination_report(spark, sample_logs)
    assert report_df.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_same_rows(collect_sorted_rows(report_df), collect_sorted_rows(expected))


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = collect_sorted_rows(
        scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.85
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The toxic word and the password are fake test data.
    clean_rows = [(n, generate_text(n, 60, vocabulary=10**6)) for n in range(150)]
    toxic_rows = [
        (200 + n, f"{generate_text(200 + n, 60, vocabulary=10**6)} grobnak")
        for n in range(50)
    ]
    question = generate_text(900, 30, "q")
    dirty_rows = [
        (300, clean_rows[5][1]),
        clean_rows[6],
        (301, f"{clean_rows[7][1]} {question}"),
        (302, "my password: made-up-1 ok"),
    ]
    rows = [
        *clean_rows,
        *toxic_rows,
        *dirty_rows,
        (303, None),
        (304, ""),
        (None, "no id"),
    ]
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in clean_rows + toxic_rows[:40]
    ]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, question)])

    docs_df = queries.read_table(spark, data_dir, "documents")
    expected_ids = [doc_id for doc_id, _ in rows]
    schema = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(200, 250), [300, 6, 304], [301], []]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == schema
        assert_same_rows(
            collect_sorted_rows(docs_df, "doc_id"),
            [(doc_id,) for doc_id in expected_ids],
        )
    assert collect_sorted_rows(docs_df.filter("doc_id > 300"), "text", "n_chars") == [
        (None, None),
        ("my password: <SECRET> ok", 24),
    ]
    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert_same_rows(
        collect_sorted_rows(packed_df.filter("start = 0"), "doc_id"),
        [(doc_id,) for doc_id in expected_ids],
    )


@pytest.mark.parametrize("rows, n_pieces", [([], 0), ([(1, None), (2, None)], 1)])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, rows, n_pieces):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [], [])).count()
        == n_pieces
    )
