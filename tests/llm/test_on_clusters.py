"""Test behaviour that matters on a cluster: physical query plans and recovery from task failures."""

import pytest
from pyspark import TaskContext

from rillwork.llm import (
    array_files,
    language_model,
    licenses,
    quality,
    robust_covariance,
    token_files,
    vocabulary,
)
from rillwork.llm.decontamination import drop_contaminated
from rillwork.llm.secrets import redact_secrets
from rillwork.llm.simhash import drop_near_duplicates
from rillwork.session import default_settings, materialize
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lose_first_attempts(monkeypatch):
    """A function that enables fault injection: each task's first attempt then fails right after writing a file."""

    def write_and_fail_once(*args):
        result = original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")
        return result

    def inject_failures():
        for module in (token_files, language_model, vocabulary):
            monkeypatch.setattr(module, "write_arrays", write_and_fail_once)

    original_write = array_files.write_arrays
    return inject_failures


def test_task_retries_do_not_change_stored_tokens(spark, tmp_path, lose_first_attempts):
    def write_and_read_tokens(name):
        token_files.write_token_files(
            documents(spark, make_edge_case_rows()[:3]), str(tmp_path / name), end_id=2
        )
        return collect_sorted_rows(
            token_files.read_token_files(spark, str(tmp_path / name))
        )

    baseline = write_and_read_tokens("calm")
    lose_first_attempts()
    assert write_and_read_tokens("rough") == baseline
    assert len(list(tmp_path.glob("rough/*.bin"))) == 2 * len(
        list(tmp_path.glob("calm/*.bin"))
    )


def test_task_retries_do_not_change_scores(spark, lose_first_attempts):
    def train_and_score():
        docs_df = documents(spark, make_edge_case_rows())
        return collect_sorted_rows(
            language_model.score_texts(
                docs_df,
                language_model.train_language_model(docs_df, shard_tokens=20_000),
            )
        )

    baseline = train_and_score()
    lose_first_attempts()
    assert_same_rows(train_and_score(), baseline)


def test_text_scans_run_in_single_pass_without_shuffle(spark):
    docs_df = materialize(documents(spark, make_edge_case_rows()))
    benchmark_df = create_df(spark, "item_id bigint, text string", [(1, "one")])
    for plan in map(
        plan_of, (drop_contaminated(docs_df, benchmark_df), redact_secrets(docs_df))
    ):
        assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_drop_near_duplicates_shuffles_each_join_side_once(spark):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            drop_near_duplicates(
                materialize(documents(spark, make_edge_case_rows()).repartition(2))
            )
        )
    assert (
        sum("Exchange" in line and "identity" in line for line in plan.splitlines())
        == 2
    )


def test_quality_and_license_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch
):
    def capture_plan_and_materialize(rows):
        plans.append(plan_of(rows))
        return materialize(rows)

    plans = []
    for module in (quality, robust_covariance, licenses):
        monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
    docs_df = materialize(
        documents(spark, make_edge_case_rows(), "lang", "source", "path")
    )
    capture_plan_and_materialize(quality.evaluate_quality(docs_df))
    capture_plan_and_materialize(licenses.scan_licenses(docs_df))
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
