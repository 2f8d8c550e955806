from datetime import date, datetime

from pyspark.sql.functions import lit, struct

from rillwork.functions import text, times
from tests.support import create_df, collect_sorted_rows


def assert_function_results(spark, function, cases: dict):
    """Assert that ``function`` maps each key of ``cases`` to its expected value."""
    input_df = create_df(spark, "seq bigint, value string", list(enumerate(cases)))
    results = collect_sorted_rows(
        input_df.select("seq", function("value").alias("result"))
    )
    assert dict(zip(cases, [result for _, result in results])) == cases


def test_parse_instant_accepts_only_valid_timestamps_with_timezone(spark):
    malformed = [
        "",
        "2025-03-04T01:02:03",
        "2025-03-04 01:02:03Z",
        "2025-02-29T00:00:00Z",
        "2025-03-04T24:00:00Z",
    ]
    malformed += [
        "2025-03-04T01:02:60Z",
        "2025-03-04T01:02:03.Z",
        "2025-03-04T01:02:03Z\n",
        "1741046400000",
        None,
    ]
    well_formed = {
        "2024-02-29T01:02:03Z": datetime(2024, 2, 29, 1, 2, 3),
        "2025-03-04T01:02:03.5-03:30": datetime(2025, 3, 4, 4, 32, 3, 500_000),
        "1970-01-01T00:59:59.999999999+01:00": datetime(
            1969, 12, 31, 23, 59, 59, 999_000
        ),
    }
    assert_function_results(
        spark, times.parse_instant, well_formed | dict.fromkeys(malformed)
    )


def test_window_starts_and_dates_round_down_before_and_after_unix_epoch(spark):
    def get_window_key_and_date(column):
        instant = times.parse_instant(column)
        start = times.window_start(instant, times.MINUTE)
        return struct(times.window_key(lit("k"), start), times.utc_date(instant))

    cases = {
        "1969-12-31T23:59:59.999Z": ("k@-60000", date(1969, 12, 31)),
        "1970-01-01T00:00:00Z": ("k@0", date(1970, 1, 1)),
        "1970-01-01T00:01:59.999Z": ("k@60000", date(1970, 1, 1)),
    }
    assert_function_results(spark, get_window_key_and_date, cases)


def test_tokens_preserves_empty_strings_and_words_drops_them(spark):
    assert_function_results(
        spark,
        text.tokens,
        {" #A  b,\tc ": ["", "a", "", "b,\tc", ""], "": [""], None: None},
    )
    assert_function_results(
        spark, text.words, {" A \x0b b c\r\n": ["A", "b c"], "": []}
    )


def test_hashtags_match_only_at_token_start(spark):
    assert_function_results(
        spark,
        text.hashtags,
        {"#Up a#b ## #u#p x\t#c #d\n#e": ["up", "d\ne"], "none": []},
    )


def test_non_breaking_spaces_are_not_blank(spark):
    assert_function_results(
        spark,
        text.is_blank,
        {None: True, "": True, " \t\n ": True, " ": False, " a": False},
    )
