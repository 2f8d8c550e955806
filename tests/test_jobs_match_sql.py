"""Verify that every job matches its reference SQL on sample, edge-case and empty logs, and across restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from rillwork.sources.logs import replay
from rillwork.streaming.job import JobConfig
from tests.catalog import CASES
from tests.support import TINY_LIMITS


def in_one_run(spark, case, stored, folder):
    return case.job(spark, stored)


def under_strain(spark, case, stored, folder):
    """Run the job with limits that force hot-key splitting and table compaction, restarting streaming jobs twice."""
    for key, value in TINY_LIMITS.items():
        spark.conf.set(key, value)
    if not case.streams:
        return case.job(spark, stored)
    source_path = f"{folder}/input"
    config = JobConfig.under(str(folder))
    if case.tables:
        list(replay(spark, stored, source_path, case.tables, parts=1))
    for _ in replay(
        spark, stored, source_path, case.streams, parts=3, order=case.order
    ):
        result = case.job(spark, source_path, config)
    return result


@pytest.fixture(scope="module")
def start_jobs(request, spark, tmp_path_factory):
    """Yield a function that submits a job for each selected case of a test.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_jobs(test_func, run_job, stored):
        cases = [
            item.callspec.params["case"]
            for item in request.session.items
            if item.function is test_func
        ]
        jobs = {
            case: partial(
                run_job,
                spark.newSession(),
                case,
                stored,
                tmp_path_factory.mktemp("job"),
            )
            for case in cases
        }
        return {case: pool.submit(job) for case, job in jobs.items()}

    yield submit_jobs
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(start_jobs, sample_logs):
    return start_jobs(test_sample_logs, in_one_run, sample_logs)


@pytest.fixture(scope="module")
def odd_results(start_jobs, odd_logs):
    return start_jobs(test_odd_logs_with_hot_keys_and_restarts, under_strain, odd_logs)


@pytest.fixture(scope="module")
def empty_results(start_jobs, empty_logs):
    return start_jobs(test_logs_without_records, in_one_run, empty_logs)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_sample_logs(case, sample_results, sample_logs):
    case.check(sample_results[case].result(), sample_logs)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_odd_logs_with_hot_keys_and_restarts(case, odd_results, odd_logs):
    case.check(odd_results[case].result(), odd_logs)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_logs_without_records(case, empty_results, empty_logs):
    case.check(empty_results[case].result(), empty_logs, may_be_empty=True)
