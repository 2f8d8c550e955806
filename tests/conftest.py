import os

import pytest

from rillwork.session import default_settings, get_session
from rillwork.streaming.job import JobConfig
from tests.odd_logs import write_edge_case_logs
from tests.support import (
    TINY_LIMITS,
    Source,
    query_logs,
    collect_sorted_rows,
    write_lines,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session that retries failed tasks once. Its non-UTC time zone exposes jobs that wrongly assume UTC."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # On tiny inputs, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = get_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_logs():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_logs(tmp_path_factory):
    source = Source(tmp_path_factory.mktemp("odd"))
    write_edge_case_logs(source)
    return source.path


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory):
    return Source(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(scope="session")
def sample_files(sample_logs, tmp_path_factory):
    """A directory of text files with the sample topic lines, each prefixed with its sequence number."""
    files_dir = tmp_path_factory.mktemp("files")
    query = "SELECT topic, list(seq || chr(9) || line) FROM topic_lines GROUP BY topic"
    for topic, lines in collect_sorted_rows(query_logs(sample_logs, query)):
        write_lines(files_dir, topic, lines)
    return str(files_dir)


@pytest.fixture
def source(tmp_path):
    """An empty source that tests can append records to."""
    return Source(tmp_path / "input")


@pytest.fixture
def config(tmp_path):
    return JobConfig.under(str(tmp_path))


@pytest.fixture
def tiny_limits(spark):
    with default_settings(spark, TINY_LIMITS):
        yield
