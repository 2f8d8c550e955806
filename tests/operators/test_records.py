from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from rillwork.functions.times import MINUTE
from rillwork.operators import records
from rillwork.operators.clock import TumblingWindow
from rillwork.operators.intervals import JoinRange
from rillwork.operators.probes import Probes
from rillwork.operators.windows import fetch_windows
from rillwork.sources.logs import stream_log
from tests.support import at, create_df, collect_sorted_rows


def test_branches_are_disjoint_and_unmatched_rows_go_only_to_default(spark):
    numbers_df = create_df(spark, "n bigint", [(20,), (5,), (-1,), (None,)])
    conditions = {"big": col("n") > 10, "positive": col("n") > 0}

    def collect_branches(**options):
        return {
            name: collect_sorted_rows(df)
            for name, df in records.branch(numbers_df, conditions, **options).items()
        }

    assert collect_branches(prefix="n-") == {"n-big": [(20,)], "n-positive": [(5,)]}
    assert collect_branches(default="rest")["rest"] == [(None,), (-1,)]


def test_fetch_windows_uses_inclusive_bounds_and_omits_empty_windows(spark):
    windows_df = create_df(
        spark,
        "key string, window_start timestamp",
        [("a", at(0)), ("a", at(120)), ("b", at(0))],
    )
    ranges = [("a", at(0), at(120)), ("b", at(0.001), at(500)), ("c", at(0), at(500))]
    requests_df = create_df(
        spark, "key string, from_ts timestamp, to_ts timestamp", ranges
    )
    assert collect_sorted_rows(fetch_windows(windows_df, "key", requests_df)) == [
        ("a", at(0)),
        ("a", at(120)),
    ]


def test_streaming_probe_reports_metrics_per_batch(spark, source, tmp_path):
    source.append("players", [{}, {}])
    observed_df = Probes(printed=["seen"]).peek(
        stream_log(spark, source.path, "players"), "seen"
    )
    query = (
        observed_df.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=str(tmp_path / "c"))
    )
    query.awaitTermination()
    assert query.recentProgress[0].observedMetrics["seen"].record_count == 2


def test_rejects_invalid_windows_and_join_ranges():
    with pytest.raises(ValueError):
        TumblingWindow(timedelta(0))
    with pytest.raises(ValueError):
        JoinRange(before=-MINUTE, after=MINUTE)
