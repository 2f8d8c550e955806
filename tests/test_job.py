"""How streaming jobs start, stop and recover."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from rillwork.functions.times import MILLISECOND
from rillwork.operators.totals import count_rows
from rillwork.plans.games import minutes
from rillwork.plans.orders import customers
from rillwork.plans.topics import greeting
from rillwork.session import get_shared_folder
from rillwork.sources.files import Folder
from rillwork.sources.tables import Table
from rillwork.streaming.job import Job
from rillwork.streaming.ordered import running_totals
from tests.support import assert_matches_sql, at, collect_sorted_rows, wait_until


def append_score_batch(source, part: int):
    source.append(
        "order_events", [{"customer_id": "c", "amount": 2.0, "status": "COMPLETED"}]
    )
    source.append(
        "game_scores",
        [
            {"game_key": "g", "score": 1, "record_ts": at(45 * part + n)}
            for n in range(2)
        ],
    )


@pytest.mark.parametrize(
    ("job", "dies_at"),
    [
        (customers.keep_customer_summaries, "customer-summaries"),
        (customers.publish_customer_summaries, "customer-summaries-topic"),
        (minutes.publish_final_minutes, "open-minutes"),
    ],
)
def test_a_job_that_dies_around_a_commit_counts_nothing_twice(
    spark, source, config, monkeypatch, job, dies_at
):
    create_text = Folder.create_text

    def die(folder, name, text):
        is_fatal = folder.path.endswith(dies_at)
        if after_commit or not is_fatal:
            create_text(folder, name, text)
        if is_fatal:
            raise OSError("the job died")

    append_score_batch(source, 0)
    job(spark, source.path, config)
    append_score_batch(source, 1)
    for after_commit in (False, True):
        with monkeypatch.context() as patched, pytest.raises(
            OSError, match="the job died"
        ):
            patched.setattr(Folder, "create_text", die)
            job(spark, source.path, config)
    append_score_batch(source, 2)
    assert_matches_sql(job(spark, source.path, config), source.path, job.__name__)


def test_tasks_that_die_while_writing_and_a_lost_cache_add_nothing_twice(
    spark, source, config
):
    def die_at_the_end(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    def step(batch):
        store = batch.store("counts", ["customer_id"])
        updates = running_totals(
            batch.inputs["orders"], store, {"orders": count_rows()}
        )
        spark.catalog.clearCache()
        batch.table("updates").append(
            updates.mapInArrow(die_at_the_end, updates.schema)
        )

    job = Job(spark, source.path, config)
    for _ in range(2):
        source.append("order_events", [{"customer_id": "c"}] * 3)
        job.each_batch({"orders": job.stream("order_events")}, "updates", step)
    assert collect_sorted_rows(job.table("updates").read(), "seq", "orders") == [
        (count, count) for count in range(1, 7)
    ]


def test_streams_of_one_batch_must_agree_on_column_types(spark, source):
    job = Job(spark, source.path)
    with pytest.raises(ValueError, match="one type"):
        job.each_batch(
            {log: job.stream(log) for log in ("score_events", "game_scores")},
            "scores",
            print,
        )


def test_one_run_may_take_its_input_in_many_batches(spark, source, config):
    for part in range(5):
        append_score_batch(source, part)
    result = minutes.publish_final_minutes(
        spark, source.path, replace(config, files_per_batch=1)
    )

    assert_matches_sql(result, source.path, "publish_final_minutes")
    assert len(list(Path(config.output, "final-totals").iterdir())) == 5
    assert len(list(Path(config.state, "open-minutes").iterdir())) == 2


def test_a_job_that_began_without_input_takes_it_up_later(spark, source, config):
    assert customers.publish_customer_summaries(spark, source.path, config).count() == 0
    append_score_batch(source, 0)
    assert customers.publish_customer_summaries(spark, source.path, config).count() == 1


def test_a_following_job_runs_until_it_is_stopped(spark, source, config):
    config = replace(config, follow=100 * MILLISECOND)
    published = Table(spark, f"{config.output}/customer-summaries-topic")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            customers.publish_customer_summaries, spark, source.path, config
        )
        try:
            for part in range(2):
                append_score_batch(source, part)
                wait_until(
                    lambda: published.exists() and published.read().count() > part
                )
            assert not running.done()
        finally:
            config.stop.set()
    assert collect_sorted_rows(running.result(), "order_count") == [(1,), (2,)]
    assert not spark.streams.active


def test_an_output_is_not_continued_from_other_state(spark, source, config):
    source.append("topic_lines", [{"topic": "users", "line": "Ida"}])
    greeting.greet_users(spark, source.path, config)
    with pytest.raises(ValueError, match="other state"):
        greeting.greet_users(
            spark, source.path, replace(config, state=f"{config.state}-new")
        )


def test_a_job_leaves_the_settings_of_its_session_alone(spark, source):
    before = spark.conf.getAll
    append_score_batch(source, 0)
    customers.keep_customer_summaries(spark, source.path)
    assert spark.conf.getAll == before


def test_a_cluster_must_name_its_shared_folder():
    def session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session({}))
