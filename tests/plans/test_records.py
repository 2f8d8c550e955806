import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length

from rillwork.operators.errors import BadRecordError, OnError, try_udf
from rillwork.plans.records import ingest, mapping, routing, totals
from tests.support import assert_matches_sql, read_job_output, collect_sorted_rows


def model(key=None, **fields):
    return {"record_key": key, "payload": json.dumps(fields)}


def test_filter_keeps_only_values_above_the_threshold(spark, source):
    source.append(
        "model_records", [model("k", int_field=value) for value in (8, 10, 11, None)]
    )
    assert collect_sorted_rows(
        mapping.filter_records(spark, source.path), "int_field"
    ) == [(11,)]


def test_filter_accepts_custom_condition_and_preserves_payload(spark, source, config):
    records = [
        model("a", my_enum_field="TWO", extra=[1]),
        model("b", my_enum_field="ONE"),
    ]
    source.append("model_records", records)
    mapping.filter_records(
        spark, source.path, config, condition=col("my_enum_field") == "TWO"
    )
    assert collect_sorted_rows(
        read_job_output(spark, config, mapping.OUTPUT_TOPIC), "record_key", "payload"
    ) == [("a", records[0]["payload"])]


def test_mapping_changes_key_and_type(spark, source):
    source.append(
        "model_records", [model("k", name="kettle", int_field=4, double_field=0.5)]
    )
    assert collect_sorted_rows(mapping.enrich_records(spark, source.path)) == [
        (1, "k_enriched", "enriched-data", 4.5)
    ]
    assert collect_sorted_rows(mapping.rewrite_values(spark, source.path)) == [
        (1, "k", "KETTLE", 8)
    ]
    custom_mapped_df = mapping.enrich_records(
        spark, source.path, key=col("name"), value={"letters": length("name")}
    )
    assert collect_sorted_rows(custom_mapped_df) == [(1, "kettle", 6)]


def test_key_by_word_preserves_word_order_and_skips_blank_names(spark, source):
    source.append(
        "model_records",
        [model("k", name=name) for name in (" Ida\tMay  ida ", "", " \n", None)],
    )
    assert collect_sorted_rows(mapping.key_by_word(spark, source.path)) == [
        (1, 0, "ida", "Ida"),
        (1, 1, "may", "May"),
        (1, 2, "ida", "ida"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        mapping.filter_records,
        mapping.enrich_records,
        mapping.rewrite_values,
        mapping.key_by_name,
        mapping.split_names,
        mapping.key_by_word,
    ],
)
def test_stateless_job_matches_reference_sql_in_streaming_mode(spark, odd_logs, job):
    assert_matches_sql(job(spark, odd_logs, streaming=True), odd_logs, job.__name__)


def test_record_is_routed_to_first_matching_branch(spark, source, config):
    source.append(
        "model_records", [model(int_field=value) for value in (500, 50, 5, None)]
    )
    conditions = {"huge": col("int_field") > 100, "large": col("int_field") > 10}
    result_df = routing.branch_by_name(
        spark, source.path, config, conditions=conditions
    )
    expected_branches = ["huge", "large", "default", "default"]
    assert collect_sorted_rows(result_df, "seq", "destination") == [
        (seq, f"output-topic-{branch}")
        for seq, branch in enumerate(expected_branches, 1)
    ]
    partition_dirs = {path.name for path in Path(config.output).glob("branches/to=*")}
    assert partition_dirs == {
        f"to=output-topic-{branch}" for branch in expected_branches
    }


def test_each_key_gets_distinct_partition_directory_under_output_path(
    spark, source, config
):
    keys = [
        "Avia",
        "avia",
        "../../up",
        "/",
        "..",
        "a=b",
        "a%3Db",
        "Île",
        "x" * 999,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    source.append("model_records", [model(key) for key in [*keys, None, "", " \t"]])
    result_df = routing.route_by_country(spark, source.path, config)

    assert [
        row[1] for row in collect_sorted_rows(result_df, "seq", "destination")
    ] == keys + ["unknown-country"] * 3
    partition_dirs = {
        path.parent for path in Path(config.output).parent.rglob("part-*.parquet")
    }
    assert {directory.parent for directory in partition_dirs} == {
        Path(config.output, "countries")
    }
    assert (
        len({directory.name.lower() for directory in partition_dirs}) == len(keys) + 1
    )


def test_ingest_stores_map_column_and_quarantines_corrupt_records(
    spark, source, config
):
    # The second payload is intentionally truncated.
    source.append(
        "model_records",
        [model(string_integer_map={"b": 2, "a": 1}), {"payload": '{"name'}, {}],
    )
    result_df = ingest.ingest_models(spark, source.path, config)

    assert collect_sorted_rows(result_df, "seq", "tombstone", "map_entries") == [
        (1, False, [("a", 1), ("b", 2)]),
        (3, True, None),
    ]
    assert (
        dict(read_job_output(spark, config, "models").dtypes)["string_integer_map"]
        == "map<string,int>"
    )
    assert collect_sorted_rows(
        read_job_output(spark, config, "quarantine"), "seq", "payload", "reason"
    ) == [(2, '{"name', "corrupt")]


def test_fail_policy_raises_only_on_corrupt_records(spark, source, config):
    source.append("model_records", [model(), {"payload": None}])
    result_df = ingest.screen_records(spark, source.path, config, on_error=OnError.FAIL)
    assert collect_sorted_rows(result_df, "seq", "outcome") == [
        (1, "ok"),
        (2, "tombstone"),
    ]

    source.append("model_records", [model(int_field="many"), model(int_field=0.5)])
    with pytest.raises(BadRecordError, match="record 3 was rejected: corrupt"):
        ingest.screen_records(spark, source.path, config, on_error=OnError.FAIL)
    assert read_job_output(spark, config, "passed").count() == 2


def test_python_udf_errors_are_isolated_per_row(spark, source, config):
    source.append("model_records", [model(int_field=value) for value in (4, 0, 2)])
    transform = try_udf(lambda divisor: 8 // divisor, "int")("int_field")
    result_df = ingest.transform_records(
        spark, source.path, config, transform=transform, result="share"
    )

    assert collect_sorted_rows(result_df, "seq", "share") == [(1, 2), (2, None), (3, 4)]
    ((seq, reason),) = collect_sorted_rows(
        read_job_output(spark, config, "failures"), "seq", "reason"
    )
    assert seq == 2 and reason.startswith("ZeroDivisionError")
    with pytest.raises(BadRecordError, match="record 2"):
        ingest.transform_records(
            spark, source.path, transform=transform, on_error=OnError.FAIL
        )


def test_count_is_published_whenever_it_changes(spark, source, config):
    for keys in ("abb", "b"):
        source.append("model_records", [model(key) for key in keys])
        result_df = totals.count_by_key(spark, source.path, config)
    assert collect_sorted_rows(result_df) == [("a", 1), ("b", 3)]
    assert collect_sorted_rows(read_job_output(spark, config, "counts")) == [
        ("a", 1),
        ("b", 2),
        ("b", 3),
    ]


def test_running_sum_is_emitted_per_record_and_single_null_stays_null(spark, source):
    values = [("Ida", 1.5), (None, None), ("Ida", 2.0), ("UNKNOWN", None), ("", 7.0)]
    source.append(
        "model_records",
        [model(name=name, double_field=number) for name, number in values],
    )
    assert collect_sorted_rows(totals.sum_by_name(spark, source.path)) == [
        (1, "Ida", "Ida", 1.5),
        (2, "UNKNOWN", None, None),
        (3, "Ida", "Ida", 3.5),
        (4, "UNKNOWN", None, 0.0),
        (5, "", "", 7.0),
    ]
