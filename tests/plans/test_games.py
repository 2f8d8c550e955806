import json
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from rillwork.functions.times import DAY, MINUTE, SECOND
from rillwork.operators.errors import BadRecordError, OnError
from rillwork.plans.games import (
    activity,
    corrections,
    enrichment,
    files,
    leaderboards,
    minutes,
    players,
)
from rillwork.sources.tables import KeyedTable, Table, read_output
from tests.support import (
    NUMBERED_FORMAT,
    START,
    assert_matches_sql,
    at,
    run_reference_sql,
    read_job_output,
    query_logs,
    collect_sorted_rows,
    wait_until,
    write_lines,
)

START_MILLIS = 1_741_046_400_000


def score(player_id, product_id, points, seconds=10):
    return {
        "player_id": player_id,
        "product_id": product_id,
        "score": points,
        "record_ts": at(seconds),
    }


def player(key, name, seconds=0):
    return {
        "player_id": key,
        "name": name,
        "tombstone": name is None,
        "record_ts": at(seconds),
    }


def make_score_event(seconds, points, key="lobby", **fields):
    return {
        "game_key": key,
        "game_name": "Darts",
        "score": points,
        "record_ts": at(seconds),
        **fields,
    }


@pytest.fixture
def arcade(source):
    source.append("players", [player(1, "Ida"), player(2, "Joe")])
    source.append(
        "products",
        [{"product_id": 7, "name": "Darts"}, {"product_id": 8, "name": "Pool"}],
    )
    return source


def test_leaderboard_keeps_top_three_distinct_scores_with_point_in_time_names(
    spark, arcade, config
):
    arcade.append(
        "score_events",
        [
            score(1, 7, 50),
            score(2, 7, 50),
            score(1, 7, 20),
            score(2, 7, 10),
            score(9, 7, 99),
        ],
    )
    leaderboards.keep_leaderboards(spark, arcade.path, config)
    arcade.append("players", [player(1, "Ida B", 20), player(2, None, 20)])
    arcade.append(
        "score_events",
        [score(1, 7, 30, 20), score(2, 7, 90, 20), score(1, 7, None, 20)],
    )
    leaderboards_df = leaderboards.keep_leaderboards(spark, arcade.path, config)

    assert collect_sorted_rows(leaderboards_df, "place", "score", "player_name") == [
        (1, 50.0, "Ida"),
        (2, 30.0, "Ida B"),
        (3, 20.0, "Ida"),
    ]
    assert collect_sorted_rows(
        read_job_output(spark, config, "quarantine"), "seq", "reason"
    ) == [(8, "missing_score")]
    assert collect_sorted_rows(
        leaderboards.lookup_leaderboards(leaderboards_df, [7, 8])
    ) == [
        (7, True, "Darts", [(1, "Ida", 50.0), (1, "Ida B", 30.0), (1, "Ida", 20.0)]),
        (8, False, None, None),
    ]


def test_late_score_uses_point_in_time_name_and_wins_tie_by_event_time(
    spark, arcade, config
):
    arcade.append(
        "players",
        [player(1, "Ida B", 20), player(1, "Ida C", 100), player(1, None, 110)],
    )
    arcade.append("score_events", [score(2, 7, points, 120) for points in (30, 40, 50)])
    leaderboards.keep_leaderboards(spark, arcade.path, config)
    arcade.append("players", [player(1, "Ida D", 165)])
    arcade.append(
        "score_events", [score(1, 7, 30, 60), score(1, 7, 29, 60), score(1, 7, 99, 115)]
    )
    leaderboards_df = leaderboards.keep_leaderboards(spark, arcade.path, config)

    assert collect_sorted_rows(leaderboards_df, "place", "player_name") == [
        (1, "Joe"),
        (2, "Joe"),
        (3, "Ida B"),
    ]
    versions_df = read_output(spark, f"{config.state}/player-versions")
    assert collect_sorted_rows(versions_df.filter("player_id = 1"), "record_ts") == [
        (at(n),) for n in (0, 20, 100, 110, 165)
    ]


def test_leaderboard_job_resumes_after_failure_by_skipping_bad_record(
    spark, arcade, config
):
    arcade.append("score_events", [score(1, 7, 50), score(None, 7, 60)])
    with pytest.raises(
        BadRecordError, match="record 2 was rejected: missing_player_id"
    ):
        leaderboards.keep_leaderboards(
            spark, arcade.path, config, on_error=OnError.FAIL
        )
    assert collect_sorted_rows(
        leaderboards.keep_leaderboards(spark, arcade.path, config), "score"
    ) == [(50.0,)]


def test_leaderboards_from_sample_files_match_reference_sql(
    spark, sample_files, sample_logs
):
    leaderboards_df = files.leaderboards_from_files(
        spark, sample_files, files=NUMBERED_FORMAT
    )
    assert_matches_sql(leaderboards_df, sample_logs, "leaderboards_from_files")


def test_leaderboards_from_plain_files_are_overwritten_on_rerun(
    spark, tmp_path, config
):
    def make_score_line(player_id, points):
        return json.dumps({"player_id": player_id, "product_id": 7, "score": points})

    input_dir = tmp_path / "files"
    # The last three player lines are intentionally malformed.
    write_lines(
        input_dir,
        "players",
        ['1|{"name": "I|da"}', '2|{"name": "Joe"}', '1|{"id": "x"}', "|{}", "3"],
    )
    write_lines(input_dir, "products", ['7|{"id": 7, "name": "Darts"}'])
    write_lines(
        input_dir,
        "score-events",
        [
            make_score_line(2, 5),
            make_score_line(1, 5),
            make_score_line(1, 4),
            make_score_line(1, None),
            "",
        ],
    )
    leaderboards_df = files.leaderboards_from_files(spark, str(input_dir), config)
    assert collect_sorted_rows(leaderboards_df, "place", "player_name") == [
        (1, "Joe"),
        (2, "I|da"),
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            read_job_output(spark, config, "quarantine"), "reason"
        )
    ]
    assert reasons == ["corrupt", "corrupt", "missing_score", "no_key", "no_key"]

    write_lines(input_dir, "players", ["2|"])
    leaderboards_df = files.leaderboards_from_files(spark, str(input_dir), config)
    assert collect_sorted_rows(leaderboards_df, "place", "player_name") == [
        (1, "I|da"),
        (2, "I|da"),
    ]


def test_score_joins_player_version_as_of_event_time(spark, source):
    source.append(
        "players",
        [
            player(1, "new", 30),
            player(1, "typo", 10),
            player(1, "old", 10),
            player(1, None, 50),
        ],
    )
    source.append(
        "score_events", [score(1, 7, 0, seconds) for seconds in (9.999, 10, 30, 50)]
    )
    enriched_df = enrichment.scores_with_player_versions(spark, source.path)
    assert collect_sorted_rows(enriched_df, "seq", "player_name") == [
        (1, None),
        (2, "old"),
        (3, "new"),
        (4, None),
    ]


def test_lookups_accept_custom_join_type_and_join_key(spark, arcade):
    arcade.append("score_events", [score(1, 6, 0), score(9, 7, 0)])
    left_joined_df = enrichment.add_player_names(spark, arcade.path, how="left")
    assert collect_sorted_rows(left_joined_df, "seq", "player_name") == [
        (1, "Ida"),
        (2, None),
    ]
    custom_key_df = enrichment.add_game_names(
        spark, arcade.path, by=col("product_id") + 1
    )
    assert collect_sorted_rows(
        custom_key_df, "record_key", "product_id", "game_name"
    ) == [("1", 6, "Darts"), ("9", 7, "Pool")]


@pytest.mark.parametrize(
    ("how", "keys"), [("inner", [2]), ("left", [1, 2]), ("outer", [1, 2, 3])]
)
def test_table_join_types(spark, arcade, how, keys):
    counters = [(1, 5), (1, None), (2, 5), (3, 5)]
    arcade.append(
        "player_counters",
        [{"player_id": key, "counter": counter} for key, counter in counters],
    )
    assert [
        key
        for (key,) in collect_sorted_rows(
            players.players_with_counters(spark, arcade.path, how=how), "player_id"
        )
    ] == keys


@pytest.mark.parametrize(
    ("how", "deleted"), [("inner", [True, False, True]), ("left", [False, False, True])]
)
def test_player_view_is_marked_deleted_when_join_yields_no_row(
    spark, source, how, deleted
):
    source.append("players", [player(1, "Ida"), {**player(1, None, 20), "seq": 3}])
    source.append(
        "player_counters",
        [{"seq": 2, "player_id": 1, "counter": 5, "record_ts": at(10)}],
    )
    views_df = players.publish_player_views(spark, source.path, how=how)
    assert collect_sorted_rows(views_df, "seq", "deleted") == list(
        enumerate(deleted, 1)
    )


def test_late_updates_are_detected_per_player(spark, source, config):
    batches = [
        [player(1, "New", 20)],
        [player(1, "Old", 10), player(2, "Bo", 5)],
        [player(1, "Older", 15)],
    ]
    for batch in [*batches, [player(1, "Same time", 20)]]:
        source.append("players", batch)
        views_df = players.publish_player_views(spark, source.path, config)
    assert collect_sorted_rows(views_df, "seq", "name") == [
        (1, "New"),
        (3, "Bo"),
        (5, "Same time"),
    ]
    assert collect_sorted_rows(
        read_job_output(spark, config, "late"), "seq", "players.row.name"
    ) == [(2, "Old"), (4, "Older")]


def test_stream_table_join_reflects_player_insert_update_and_delete(
    spark, source, config
):
    for seconds, name in ((5, "Ida"), (15, "Ida B"), (25, None)):
        source.append("players", [player(1, name, seconds)])
        source.append(
            "score_events", [score(1, 7, 1, seconds - 1), score(1, 7, 1, seconds)]
        )
        enriched_df = enrichment.follow_player_names(
            spark, source.path, config, keep_unknown=True
        )
    assert [
        name for _, name in collect_sorted_rows(enriched_df, "seq", "player_name")
    ] == [None, "Ida", "Ida", "Ida B", "Ida B", None]


def test_fan_out_table_keeps_only_latest_non_deleted_counters(spark, source, config):
    for updates in ([(1, 10), (1, 20), (2, 5)], [(1, 30), (2, None), (None, 9)]):
        source.append(
            "player_counters",
            [{"player_id": key, "counter": counter} for key, counter in updates],
        )
        published_df = players.fan_out_counters(spark, source.path, config)
    counts_df = published_df.groupBy("destination").count()
    assert collect_sorted_rows(counts_df) == [
        ("k-table-output-topic", 5),
        ("stream-output-topic", 6),
    ]
    assert collect_sorted_rows(
        read_job_output(spark, config, "latest-counters"), "player_id", "counter"
    ) == [(1, 30)]


def test_compaction_is_idempotent(spark, source, config):
    source.append(
        "player_counters",
        [{"player_id": 1, "counter": counter} for counter in (1, 2, None)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            players.compact_counters(spark, source.path, config)
        ) == [(1, 3, START, None, 2)]


def test_updates_are_buffered_per_key_and_very_late_update_is_emitted_immediately(
    spark, source
):
    updates = [(1, 0), (1, 29.999), (2, 30), (1, 31), (3, -100), (2, 60)]
    source.append(
        "player_counters",
        [{"player_id": key, "record_ts": at(seconds)} for key, seconds in updates],
    )
    emitted_df = players.thin_counter_updates(spark, source.path)
    assert collect_sorted_rows(emitted_df, "player_id", "first_seq", "last_seq") == [
        (1, 1, 2),
        (2, 3, 6),
        (3, 5, 5),
    ]


@pytest.mark.parametrize(
    ("clock", "partition", "totals"),
    [(79.999, 0, [4, 6]), (80, 0, [4]), (80, 1, [4, 6])],
)
def test_any_key_in_same_partition_closes_window_after_grace_period(
    spark, source, config, clock, partition, totals
):
    source.append(
        "game_scores",
        [
            make_score_event(30, 4),
            make_score_event(clock, 1, key=None, log_partition=partition),
            make_score_event(40, 2),
        ],
    )
    updates_df = minutes.publish_minute_updates(spark, source.path, config)

    assert collect_sorted_rows(updates_df, "window_key", "total_score") == [
        (f"lobby@{START_MILLIS}", total) for total in totals
    ]
    stored_df = read_job_output(spark, config, "minute-totals")
    assert collect_sorted_rows(
        stored_df, "game_key", "window_start", "total_score"
    ) == [("lobby", START, totals[-1])]


def test_final_total_is_emitted_once_on_window_close(spark, source, config):
    source.append("game_scores", [make_score_event(50, 1), make_score_event(10, 2)])
    assert (
        collect_sorted_rows(minutes.publish_final_minutes(spark, source.path, config))
        == []
    )
    for batch in (
        [make_score_event(59.999, 4), make_score_event(80, 0, key="other")],
        [make_score_event(5, 8)],
    ):
        source.append("game_scores", batch)
        final_totals_df = minutes.publish_final_minutes(spark, source.path, config)
        assert collect_sorted_rows(final_totals_df) == [
            (0, f"lobby@{START_MILLIS}", "Darts", 7)
        ]


def test_hopping_windows_accept_custom_size_and_advance(spark, source):
    source.append("score_events", [score(1, 7, 2, seconds=40)])
    windows_df = activity.keep_hopping_totals(
        spark, source.path, size=MINUTE, advance=30 * SECOND
    )
    assert collect_sorted_rows(windows_df, "window_start", "window_end") == [
        (at(0), at(60)),
        (at(30), at(90)),
    ]


def test_late_score_merges_two_sessions(spark, source, config):
    source.append(
        "score_events", [score(1, 7, 1, seconds) for seconds in (0, 120, 180.001)]
    )
    assert (
        activity.keep_player_sessions(spark, source.path, config, gap=MINUTE).count()
        == 3
    )
    source.append("score_events", [score(1, 7, None, 60)])
    sessions_df = activity.keep_player_sessions(spark, source.path, config, gap=MINUTE)
    assert collect_sorted_rows(sessions_df) == [
        (1, at(0), at(120), 3, 2.0),
        (1, at(180.001), at(180.001), 1, 1.0),
    ]


def test_late_score_merges_into_session_started_hours_earlier(
    spark, source, config, tiny_limits
):
    for hours in ([2, 2.5, 3], [3.5, 4, 4.5, 5], [1.5], [4.4]):
        source.append("score_events", [score(1, 7, 1, 3600 * hour) for hour in hours])
        sessions_df = activity.keep_player_sessions(
            spark, source.path, config, gap=30 * MINUTE
        )
    assert collect_sorted_rows(sessions_df) == [(1, at(5400), at(18_000), 9, 9.0)]


def test_score_arriving_years_late_uses_point_in_time_name(spark, arcade, config):
    arcade.append(
        "players",
        [
            player(1, name, days * DAY.total_seconds())
            for name, days in (("B", 400), ("C", 800))
        ],
    )
    enrichment.follow_player_names(spark, arcade.path, config)
    arcade.append("score_events", [score(1, 7, 5)])
    assert collect_sorted_rows(
        enrichment.follow_player_names(spark, arcade.path, config), "player_name"
    ) == [("Ida",)]


def test_game_inserts_updates_and_deletes_apply_without_restart(spark, source, config):
    config = replace(config, follow=SECOND / 10)
    output_table = Table(spark, f"{config.output}/scores-with-games")
    updates = [[(7, "Darts")], [(7, "Darts II"), (8, "Pool")], [(7, None)]]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(enrichment.follow_game_names, spark, source.path, config)
        try:
            for games, expected_count in zip(updates, (1, 3, 4)):
                source.append(
                    "products",
                    [
                        {"product_id": key, "name": name, "tombstone": not name}
                        for key, name in games
                    ],
                )
                source.append("score_events", [score(1, 7, 1), score(1, 8, 1)])
                wait_until(
                    lambda: future.done()
                    or output_table.exists()
                    and output_table.read().count() >= expected_count
                )
        finally:
            config.stop.set()
    assert collect_sorted_rows(future.result(), "seq", "game_name") == [
        (1, "Darts"),
        (3, "Darts II"),
        (4, "Pool"),
        (6, "Pool"),
    ]


def test_late_records_split_and_merge_player_history_intervals(spark, source, config):
    def append_and_collect_history(*records):
        source.append("players", [player(1, *record) for record in records])
        return collect_sorted_rows(
            players.keep_player_history(spark, source.path, config).drop("player_id")
        )

    merged_intervals = [(at(0), at(50), "Ida", "delete"), (at(60), None, "Ida", None)]
    assert (
        append_and_collect_history(("Ida", 0), ("Ida", 30), (None, 50), ("Ida", 60))
        == merged_intervals
    )
    split_intervals = [
        (at(0), at(10), "Ida", "update"),
        (at(10), at(30), "Ada", "update"),
        (at(30), at(50), "Ida", "delete"),
    ]
    assert append_and_collect_history(("Ada", 10)) == [
        *split_intervals,
        merged_intervals[1],
    ]
    for seconds, expected_names in ((10, [("Ada",)]), (50, [])):
        snapshot_df = players.get_players_as_of(
            spark, source.path, config, moment=at(seconds).replace(tzinfo=UTC)
        )
        assert collect_sorted_rows(snapshot_df, "name") == expected_names
    assert append_and_collect_history(("Ida", 10)) == merged_intervals


def test_interrupted_or_repeated_repair_does_not_double_count_scores(
    spark, source, config, monkeypatch
):
    def fail_upsert(*_):
        raise OSError("the repair died")

    source.append(
        "game_scores",
        [
            make_score_event(10, 1),
            make_score_event(80, 100),
            make_score_event(20, 2),
            make_score_event(-30, None),
        ],
    )
    corrections.maintain_live_totals(spark, source.path, config)
    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="the repair died"
    ):
        patched.setattr(KeyedTable, "upsert", fail_upsert)
        corrections.repair_totals(spark, source.path, config)
    for batch in ([make_score_event(30, 4)], [make_score_event(81, 100)]):
        source.append("game_scores", batch)
        totals_df = corrections.keep_corrected_totals(spark, source.path, config)

    assert collect_sorted_rows(totals_df.drop("game_key")) == [
        (at(-60), 0, 1, 0),
        (at(0), 1, 2, 7),
        (at(60), 200, 0, 200),
    ]
    corrections_df = read_job_output(spark, config, corrections.CORRECTIONS).select(
        "window_start", "old_total", "new_total"
    )
    assert collect_sorted_rows(corrections_df) == [
        (at(-60), 0, 0),
        (at(0), 1, 3),
        (at(0), 3, 7),
    ]


def test_dropped_scores_are_written_to_late_output_with_all_fields(
    spark, source, config
):
    source.append(
        "game_scores",
        [make_score_event(seconds, 5) for seconds in (50, 40, 79, 30, 80, 59)],
    )
    arrivals_df = minutes.classify_arrivals(spark, source.path, config)
    verdicts = [
        verdict for _, verdict in collect_sorted_rows(arrivals_df, "seq", "verdict")
    ]
    assert verdicts == [
        "in_order",
        "out_of_order",
        "in_order",
        "in_grace",
        "in_order",
        "dropped",
    ]
    assert collect_sorted_rows(read_job_output(spark, config, "late-scores")) == [
        (6, 0, at(59), "lobby", "Darts", 5)
    ]


def test_tied_best_scores_share_a_rank(spark, source):
    source.append(
        "score_events",
        [
            score(*args)
            for args in ((1, 7, 5), (1, 7, 9), (2, 7, 9), (3, 7, 8), (3, 8, 1))
        ],
    )
    assert collect_sorted_rows(
        leaderboards.player_standings(spark, source.path),
        "product_id",
        "player_id",
        "rank",
    ) == [
        (7, 1, 1),
        (7, 2, 1),
        (7, 3, 3),
        (8, 3, 1),
    ]


def test_moving_average_is_published_once_and_late_scores_go_to_late_output(
    spark, source, config
):
    for batch in (
        [(1, 0), (2, 60), (9, 70)],
        [(6, 60), (0, 70.001)],
        [(4, 0), (4, 60)],
    ):
        source.append("score_events", [score(1, 7, *args) for args in batch])
        windows_df = activity.publish_moving_averages(
            spark, source.path, config, size=MINUTE, grace=10 * SECOND
        )
    assert collect_sorted_rows(windows_df) == [(7, at(0), at(60), 3, 3.0)]
    assert collect_sorted_rows(read_job_output(spark, config, "late"), "seq") == [
        (6,),
        (7,),
    ]


def test_session_is_published_once_on_close(spark, source, config):
    for batch, expected_count in (
        ([(1, 0), (1, 60), (2, 119)], 0),
        ([(2, 121)], 1),
        ([(1, 30), (2, 122)], 1),
    ):
        source.append(
            "score_events", [score(key, 7, 2, seconds) for key, seconds in batch]
        )
        sessions_df = activity.publish_closed_sessions(
            spark, source.path, config, gap=MINUTE, grace=0 * SECOND
        )
        assert (
            collect_sorted_rows(sessions_df)
            == [(1, at(0), at(60), 2, 4.0)] * expected_count
        )


def test_windows_and_sessions_include_pre_epoch_scores(spark, source):
    pre_epoch_ts = datetime(1969, 7, 20, 20, 17)
    source.append(
        "score_events", [{**score(1, 7, 2), "record_ts": pre_epoch_ts}, score(2, 8, 1)]
    )
    windows_df = activity.keep_hopping_totals(spark, source.path).filter(
        "product_id = 7"
    )
    assert collect_sorted_rows(windows_df, "window_start") == [
        (pre_epoch_ts + n * MINUTE,) for n in range(-4, 1)
    ]
    assert collect_sorted_rows(
        activity.publish_closed_sessions(spark, source.path)
    ) == [(1, pre_epoch_ts, pre_epoch_ts, 1, 2.0)]


def test_active_player_estimates_count_each_player_once_across_restarts(
    spark, source, config
):
    for first_id in (0, 2000):
        events = [score(key, 7, None) for key in range(first_id, first_id + 4000)]
        source.append("score_events", [*events, score(1, 8, 1, -1)])
        estimates_df = activity.maintain_active_player_estimates(
            spark, source.path, config
        )
    exact_counts = collect_sorted_rows(
        run_reference_sql(source.path, "exact_active_players")
    )
    assert collect_sorted_rows(estimates_df) == [
        (*group, pytest.approx(distinct_count, rel=0.03))
        for *group, distinct_count in exact_counts
    ]


def test_percentiles_are_observed_scores_within_rank_tolerance(spark, sample_logs):
    query = "SELECT product_id, list(score ORDER BY score) FROM score_events WHERE score IS NOT NULL GROUP BY 1"
    scores = {
        product: values
        for product, values in collect_sorted_rows(query_logs(sample_logs, query))
        if product is not None
    }
    estimates = collect_sorted_rows(activity.score_percentiles(spark, sample_logs))

    assert [row[:2] for row in estimates] == [
        (product, len(values)) for product, values in scores.items()
    ]
    for product, count, *percentiles in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(scores[product], value) + 1
            max_rank = bisect_right(scores[product], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
