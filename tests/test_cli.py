import json
import os
import re
import signal
import threading
from pathlib import Path

import pytest

from rillwork import cli
from rillwork.sources.tables import read_output
from tests.catalog import CASES
from tests.support import iso_timestamp, collect_sorted_rows, wait_until


@pytest.fixture
def run(spark, source, tmp_path):
    return lambda job, *options: cli.main(
        [job, "--input", source.path, "--output", f"{tmp_path}/out", *options]
    )


def test_every_job_has_a_command_with_help(capsys):
    jobs = cli.discover_jobs()
    parser = cli.build_parser()
    assert {case.job for case in CASES} <= set(jobs.values())
    for name in jobs:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert "--rule.windows.grace" in capsys.readouterr().out


def test_jobs_doc_lists_every_command():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `([a-z-]+)` \|", jobs_doc, re.MULTILINE)) == sorted(
        cli.discover_jobs()
    )


def test_nested_parameters_are_passed_to_job(spark, source, tmp_path, run):
    source.append(
        "pulse_events",
        [
            {"patient_id": "a", "event_time": iso_timestamp(seconds)}
            for seconds in (1, 2, 11)
        ],
    )
    source.append(
        "body_temp_events",
        [{"patient_id": "a", "event_time": iso_timestamp(3), "temperature": 38.5}],
    )
    assert (
        run(
            "backfill-alerts",
            "--rule.high-pulse",
            "2",
            "--rule.fever",
            "38",
            "--rule.windows.size",
            "10s",
        )
        == 0
    )
    assert collect_sorted_rows(
        read_output(spark, f"{tmp_path}/out/alerts-by-day"), "heart_rate"
    ) == [(2,)]


def test_report_is_written_and_printed(spark, source, tmp_path, run, capsys):
    source.append("players", [{"player_id": 1, "name": "Ida"}])
    assert run("current-players", "--show", "5") == 0
    assert "Ida" in capsys.readouterr().out
    assert collect_sorted_rows(
        read_output(spark, f"{tmp_path}/out/report"), "name"
    ) == [("Ida",)]


def test_mapping_option_is_parsed_as_json(spark, source, tmp_path, run):
    source.append("tweets", [{"payload": '{"Id": 5}'}])
    assert run("ingest-tweets", "--columns", '{"Id": "tweet_id"}') == 0
    assert collect_sorted_rows(
        read_output(spark, f"{tmp_path}/out/tweets"), "tweet_id"
    ) == [(5,)]


def test_query_filters_sorts_and_counts_output(source, tmp_path, run, capsys):
    def run_query(*options):
        exit_code = cli.main(["query", f"{tmp_path}/out/current_orders", *options])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    for records in (
        [{"order_id": key, "status": "PENDING"} for key in "abc"],
        [
            {"order_id": "a", "status": "COMPLETED"},
            {"order_id": "b", "tombstone": True},
        ],
    ):
        source.append("order_events", records)
        assert run("keep-current-orders") == 0

    assert run_query("--where", "order_id = 'a'") == (
        0,
        [{"order_id": "a", "seq": 4, "status": "COMPLETED"}],
    )
    assert run_query("--where", "order_id = 'b'") == (1, [])
    assert run_query("--order-by", "seq", "--limit", "1") == (
        0,
        [{"order_id": "c", "seq": 3, "status": "PENDING"}],
    )
    assert run_query("--count") == (0, [2])


def test_each_batch_is_logged_once(source, run, caplog):
    for names in (["Ida"], ["Joe", "Kim"]):
        source.append(
            "topic_lines", [{"topic": "users", "line": name} for name in names]
        )
    assert run("greet-users", "--files-per-batch", "1") == 0
    log_messages = [
        message.partition(" in ")[0]
        for message in caplog.messages
        if message.startswith("greetings")
    ]
    assert log_messages == [
        "greetings: batch 0 read 1 rows",
        "greetings: batch 1 read 2 rows",
    ]


def test_superseded_versions_are_listed_but_not_deleted(tmp_path, run, capsys):
    assert [run("current-players") for _ in range(3)] == [0, 0, 0]
    assert cli.main(["superseded", f"{tmp_path}/out/report"]) == 0
    oldest_version, _, _ = sorted((tmp_path / "out/report").iterdir())
    assert capsys.readouterr().out.splitlines() == [str(oldest_version)]


def test_job_resumes_after_output_compaction(spark, source, tmp_path, run):
    path = f"{tmp_path}/out/player-changes"
    for name in ("Ida", "Ida B", "Ida C"):
        source.append("players", [{"player_id": 1, "name": name}])
        assert run("publish-player-changes") == 0
        if name == "Ida B":
            assert cli.main(["compact", path]) == 0
    changes = read_output(spark, path)
    assert collect_sorted_rows(changes, "seq", "old_name") == [
        (1, None),
        (2, "Ida"),
        (3, "Ida B"),
    ]
    assert len(changes.inputFiles()) == 2


def test_invalid_record_prints_error_and_exits_nonzero(source, run, capsys):
    source.append("score_events", [{}])
    assert run("export-scores", "--on-error", "fail") == 1
    assert "record 1 was rejected" in capsys.readouterr().err


def test_invalid_path_or_column_prints_one_line_error(tmp_path, run, capsys):
    assert (
        cli.main(["query", f"{tmp_path}/nothing"])
        == run("filter-records", "--condition", "nope > 1")
        == 2
    )
    path_error, column_error = [
        line
        for line in capsys.readouterr().err.splitlines()
        if line.startswith("error: ")
    ]
    assert "nothing has been written" in path_error and "`nope`" in column_error


def test_sigterm_gracefully_stops_job_in_follow_mode(spark, source, tmp_path, run):
    def send_sigterm():
        wait_until((tmp_path / "out/_state/checkpoints/greetings/offsets/0").exists)
        os.kill(os.getpid(), signal.SIGTERM)

    source.append("topic_lines", [{"topic": "users", "line": "Ida"}])
    threading.Thread(target=send_sigterm).start()
    assert run("greet-users", "--follow", "100ms") == 0
    assert collect_sorted_rows(
        read_output(spark, f"{tmp_path}/out/greetings"), "greeting"
    ) == [("Hello Ida!",)]
