"""Enrich scores with player and game attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillwork.functions import ColumnOrName
from rillwork.operators.lookups import asof_join, lookup_join
from rillwork.operators.records import KEY_COL, filter_not_null, select_key
from rillwork.plans.games.players import get_current_names
from rillwork.sources.logs import read_log
from rillwork.streaming import changes
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.sequencing import each_aligned_batch


def add_player_names(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    how: str = "inner"
) -> DataFrame:
    """Append each score, keyed by player, with the player's name as of job start.

    Scores for unknown players are dropped unless ``how`` is ``left``.
    """
    job = Job(spark, source, config)
    players = get_current_names(job.read("players"), "player_id")
    enriched = lookup_join(job.stream("score_events"), players, "player_id", how=how)
    published = job.publish(select_key(enriched, "player_id"), "scores-with-players")
    return published.select("seq", "player_id", "product_id", "score", "player_name")


def add_game_names(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    by: ColumnOrName = "product_id"
) -> DataFrame:
    """Append each score with its game name, using ``by`` as the join key. Scores stay keyed by player.

    The lookup uses a snapshot of the games at job start, and scores for unknown or deleted games are dropped. As
    long as the games table is small, Spark broadcasts it and the stream isn't shuffled. The output is
    ``scores-with-games``.
    """
    job = Job(spark, source, config)
    games = get_current_names(job.read("products"), "product_id")
    enriched = lookup_join(
        select_key(job.stream("score_events"), "player_id"), games, "product_id", by
    )
    return job.publish(enriched, "scores-with-games").select(
        "seq", KEY_COL, "product_id", "score", "game_name"
    )


def follow_game_names(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    by: ColumnOrName = "product_id"
) -> DataFrame:
    """Append each score joined to a continuously updated games table, using ``by`` as the join key.

    Unlike :func:`add_game_names`, this needs no restart for added, renamed or deleted games. Each batch first applies
    all available game updates, so the join uses the latest loaded state, not the state at the score's event time.
    Scores for unknown games are dropped, and rows in ``scores-with-games`` are never updated.
    """
    topic = "scores-with-games"

    def process_batch(batch: MicroBatch) -> None:
        game_store = batch.store("games", ["product_id"], version="seq")
        changes.apply_updates(batch.inputs["products"], game_store, ["seq", "name"])
        current_games = game_store.read().withColumnsRenamed(
            {"seq": "product_seq", "name": "game_name"}
        )
        enriched = lookup_join(
            batch.inputs["scores"], batch.materialize(current_games), "product_id", by
        )
        batch.table(topic).append(select_key(enriched, "player_id"))

    job = Job(spark, source, config)
    # Spark polls the sources in this order, so any game delivered before a score is visible to that score's batch.
    job.each_batch(
        {
            "scores": job.stream("score_events"),
            "products": job.stream("products", whole=True),
        },
        topic,
        process_batch,
    )
    return (
        job.table(topic)
        .read()
        .select("seq", "player_id", "product_id", "score", "product_seq", "game_name")
    )


def follow_player_names(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    keep_unknown: bool = False
) -> DataFrame:
    """Append each score, keyed by player, with the player's name as of the score's event time.

    Unlike :func:`add_player_names`, this picks up sign-ups, renames and deletes while it runs. Scores whose player
    didn't exist at event time are dropped unless ``keep_unknown`` is set. Scores are never dropped for being late.
    """
    topic = "scores-with-players"

    def process_batch(batch: MicroBatch) -> None:
        scores = batch.inputs["score_events"]
        players = batch.inputs["players"]
        joined = changes.asof_join(
            batch, scores, players, "player_id", ["name"], "player"
        )
        if not keep_unknown:
            joined = filter_not_null(joined, "player")
        enriched = joined.withColumn("player_name", col("player.name")).drop("player")
        batch.table(topic).append(select_key(enriched, "player_id"))

    job = Job(spark, source, config)
    each_aligned_batch(job, ["score_events", "players"], topic, process_batch)
    return (
        job.table(topic)
        .read()
        .select("seq", "player_id", "product_id", "score", "player_name")
    )


def scores_with_player_versions(spark: SparkSession, source: str) -> DataFrame:
    """Return every score with the player version that was valid at its event time, if any.

    Joining to the current snapshot instead would apply later names to old scores and drop deleted players' scores.
    With the as-of join, ``matched`` is false only before a sign-up, after a delete, and for unknown players.
    """
    scores = read_log(spark, source, "score_events").select(
        "seq", "record_ts", "player_id", "score"
    )
    return asof_join(
        scores,
        read_log(spark, source, "players"),
        "player_id",
        ["seq", "name"],
        "player",
    ).select(
        "seq",
        "player_id",
        "score",
        col("player").isNotNull().alias("matched"),
        col("player.seq").alias("player_seq"),
        col("player.name").alias("player_name"),
    )
