"""Build leaderboards directly from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from rillwork.operators.errors import OnError, missing_value_reason, handle_bad_records
from rillwork.operators.lookups import lookup_join
from rillwork.operators.ranking import top_scores
from rillwork.operators.records import KEY_COL, merge
from rillwork.operators.tables import TOMBSTONE_COL, build_snapshot
from rillwork.plans.games.leaderboards import (
    LEADERBOARD_COLUMNS,
    LEADERBOARD_SIZE,
    LEADERBOARD_TABLE,
    SCORE_FIELDS,
)
from rillwork.session import cached, materialize
from rillwork.sources.keyed_json import corruption_reason, decode
from rillwork.sources.lines import LineFormat, decode_keyed_lines
from rillwork.streaming.job import Job, JobConfig

_ID_NAME_SCHEMA = "id bigint, name string"
_SCORE_SCHEMA = "player_id bigint, product_id bigint, score double"


def leaderboards_from_files(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    files: LineFormat = LineFormat(),
    places: int = LEADERBOARD_SIZE,
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Build the boards from the text files of the topics ``players``, ``products`` and ``score-events``.

    Players and products are ``key|JSON`` lines, of which each key's last one counts, and an empty payload
    deletes the key. Scores are bare JSON. Lines that can't be used go to ``quarantine``.
    """
    job = Job(spark, source, config)
    validated = merge(
        _validate_name_records(files.read(spark, source, "players", "products")),
        _validate_score_records(files.read(spark, source, "score-events")),
        fill=True,
    )
    with cached(validated) as lines:
        valid = handle_bad_records(
            lines,
            col("problem"),
            job.table("quarantine").replace,
            on_error,
            ["seq", "topic", "line"],
        )
        scores = valid.filter(col("topic") == "score-events").select(
            "seq", *SCORE_FIELDS
        )
        for topic, join_key, name_col in (
            ("products", "product_id", "game_name"),
            ("players", "player_id", "player_name"),
        ):
            names = build_snapshot(
                valid.filter(col("topic") == topic), KEY_COL, ["name"]
            ).withColumnRenamed("name", name_col)
            scores = lookup_join(
                scores, materialize(names), KEY_COL, by=col(join_key).cast("string")
            )
        return job.publish(
            top_scores(scores, ["product_id"], "score", places).select(
                *LEADERBOARD_COLUMNS
            ),
            LEADERBOARD_TABLE,
        )


def _validate_name_records(lines: DataFrame) -> DataFrame:
    outcome = col("outcome")
    return decode_keyed_lines(lines, _ID_NAME_SCHEMA).select(
        *lines.columns,
        KEY_COL,
        "value.name",
        (outcome == "empty").alias(TOMBSTONE_COL),
        when(outcome.isin("no_key", "corrupt"), outcome).alias("problem"),
    )


def _validate_score_records(lines: DataFrame) -> DataFrame:
    decoded = decode(lines, _SCORE_SCHEMA, "line").select(
        *lines.columns, "outcome", "value.*"
    )
    return decoded.withColumn(
        "problem", coalesce(corruption_reason(), missing_value_reason(*SCORE_FIELDS))
    ).drop("outcome")
