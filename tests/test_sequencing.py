"""Verify that results are independent of how logs are split into files and that out-of-order files are detected."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rillwork.operators.errors import BadRecordError, OnError
from rillwork.plans.orders import customers, matching
from rillwork.sources.files import Folder
from rillwork.sources.logs import log_path
from rillwork.streaming.job import JobConfig
from tests.catalog import CASES
from tests.support import Source, at, read_job_output, collect_sorted_rows

ALIGNED_CASES = [
    case for case in CASES if len(case.streams) > 1 and case.order == "record_ts"
]
BATCH_SPLIT_CASES = [
    (case, counts)
    for case in ALIGNED_CASES
    for counts in [(2, 3, 1), (3, 2, 1), (1, 3, 1)]
]
BATCH_SPLIT_CASES += [
    (case, (3, 1, 1)) for case in ALIGNED_CASES if "score_events" in case.streams
]


def in_uneven_batches(spark, case, counts, stored, folder):
    """Run the job on logs that are sorted by timestamp and split into files independently.

    The job reads one file per log in each micro-batch and is restarted once.
    """
    source = Source(folder / "input")
    for log_name, num_files in zip(case.streams, counts):
        records = (
            pq.read_table(log_path(stored, log_name)).sort_by("record_ts").to_pylist()
        )
        for i in range(num_files):
            source.append(
                log_name,
                records[
                    i * len(records) // num_files : (i + 1) * len(records) // num_files
                ],
            )
    early_stop_config = JobConfig.under(str(folder), files_per_batch=1)
    early_stop_config.stop.set()
    case.job(spark, source.path, early_stop_config)
    return case.job(spark, source.path, JobConfig.under(str(folder), files_per_batch=1))


@pytest.fixture(scope="module")
def uneven_results(request, spark, sample_logs, tmp_path_factory):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_logs_cut_unevenly
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            split: pool.submit(
                in_uneven_batches,
                spark.newSession(),
                *split,
                sample_logs,
                tmp_path_factory.mktemp("job")
            )
            for split in (
                (params["case"], params["counts"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("case", "counts"), BATCH_SPLIT_CASES, ids=str)
def test_logs_cut_unevenly(case, counts, uneven_results, sample_logs):
    case.check(uneven_results[case, counts].result(), sample_logs)


def test_order_matches_unread_payments_after_empty_file_and_job_failure(
    spark, source, config, monkeypatch
):
    def failing_create_text(folder, name, text):
        if folder.path.endswith("open-left") and name.startswith(
            "commit_id=000000000003"
        ):
            raise OSError("the job died")
        original_create_text(folder, name, text)

    config = replace(config, files_per_batch=1)
    original_create_text = Folder.create_text
    source.append(
        "order_events", [{"order_id": "a"}, {"order_id": "b", "record_ts": at(9000)}]
    )
    for records in (
        [],
        [{"order_id": "a", "record_ts": at(600)}],
        [{"order_id": "a", "record_ts": at(600)}],
    ):
        source.append("payment_events", records)
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="the job died"):
        patcher.setattr(Folder, "create_text", failing_create_text)
        matching.publish_payment_status(spark, source.path, config)
    source.append("payment_events", [{"order_id": "b", "record_ts": at(9001)}])
    result_df = matching.publish_payment_status(spark, source.path, config)
    assert collect_sorted_rows(result_df, "order_id", "payment_seq") == [
        ("a", 1),
        ("a", 2),
        ("b", 3),
    ]


def test_out_of_order_file_fails_job_unless_policy_is_skip(spark, source, config):
    source.append("order_events", [{"seq": 5, "customer_id": "c"}])
    customers.publish_customer_summaries(spark, source.path, config)
    source.append(
        "order_events", [{"seq": 4, "customer_id": "c"}, {"seq": 6, "customer_id": "c"}]
    )
    with pytest.raises(BadRecordError, match="record 4 was rejected: out_of_order"):
        customers.publish_customer_summaries(spark, source.path, config)

    summary_df = customers.publish_customer_summaries(
        spark, source.path, replace(config, on_disorder=OnError.SKIP)
    )
    assert collect_sorted_rows(summary_df, "seq", "order_count") == [(5, 1), (6, 2)]
    assert collect_sorted_rows(
        read_job_output(spark, config, "out-of-order"), "seq"
    ) == [(4,)]


def test_rejects_kafka_source_with_max_offsets_per_trigger(spark):
    with pytest.raises(ValueError, match="maxOffsetsPerTrigger"):
        matching.publish_payment_status(
            spark, "kafka://nowhere:9092?maxOffsetsPerTrigger=5"
        )
