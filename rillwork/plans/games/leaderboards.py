"""Per-game leaderboards.

A leaderboard holds a game's top distinct scores. Ties keep only the earliest record, so duplicate deliveries have
no effect. A player may hold several places.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by

from rillwork.functions.times import utc_date
from rillwork.operators.errors import OnError, missing_value_reason, handle_bad_records
from rillwork.operators.lookups import lookup_join
from rillwork.operators.ranking import (
    collect_ranked_list,
    top_distinct_scores,
    score_ranks,
    top_scores,
)
from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.tables import build_snapshot
from rillwork.plans.games.players import add_tombstone_flag, get_current_names
from rillwork.session import materialize
from rillwork.sources.logs import read_log
from rillwork.streaming import changes, ordered
from rillwork.streaming.job import Job, JobConfig, MicroBatch
from rillwork.streaming.sequencing import each_aligned_batch, each_ordered_batch

LEADERBOARD_TABLE = "leader-boards"
LEADERBOARD_SIZE = 3
LEADERBOARD_KEYS = ("product_id", "place")
LEADERBOARD_COLUMNS = (
    *LEADERBOARD_KEYS,
    "score",
    "player_id",
    "player_name",
    "game_name",
)
SCORE_FIELDS = ("player_id", "product_id", "score")


def keep_leaderboards(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    places: int = LEADERBOARD_SIZE,
    on_error: OnError = OnError.SKIP,
) -> DataFrame:
    """Maintain the ``leader-boards`` table from the score, player and product streams.

    Regardless of lateness, each score is joined to the player and game names as of its event time, and is dropped
    if either didn't exist then. Later renames and deletes don't affect existing entries. Scores with missing fields
    are written to ``quarantine``.
    """

    def process_batch(batch: MicroBatch) -> None:
        leaderboards = batch.keyed_table(LEADERBOARD_TABLE, LEADERBOARD_KEYS)
        quarantine = batch.table("quarantine").append
        scores = handle_bad_records(
            batch.inputs["score_events"],
            missing_value_reason(*SCORE_FIELDS),
            quarantine,
            on_error,
        )
        scores = ordered.filter_top_k_candidates(
            batch,
            scores.select("seq", "record_ts", *SCORE_FIELDS),
            leaderboards,
            "score",
            places,
        )
        # Join players first: their history is the large one, and that join rescans the scores to slice them.
        for log, join_key, alias in (
            ("players", "player_id", "player"),
            ("products", "product_id", "game"),
        ):
            joined = changes.asof_join(
                batch, scores, batch.inputs[log], join_key, ["name"], alias
            )
            scores = (
                filter_not_null(joined, alias)
                .withColumn(f"{alias}_name", col(alias)["name"])
                .drop(alias)
            )
        ordered.update_leaderboards(
            batch, scores, leaderboards, "score", places, ["record_ts", "seq"]
        )

    job = Job(spark, source, config, on_error)
    each_aligned_batch(
        job, ["score_events", "players", "products"], LEADERBOARD_TABLE, process_batch
    )
    return (
        job.keyed_table(LEADERBOARD_TABLE, LEADERBOARD_KEYS)
        .read()
        .select(*LEADERBOARD_COLUMNS)
    )


def announce_high_scores(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    places: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Append an announcement for every score that enters its game's leaderboard, with the score it displaces.

    ``announcements`` feeds notifications such as "new record". Scores are processed in arrival order. A score
    already on the leaderboard is ignored, so duplicate deliveries produce no announcement.
    """

    def process_batch(batch: MicroBatch) -> None:
        entries = ordered.get_new_leaderboard_entries(
            batch, batch.rows, batch.store("boards", LEADERBOARD_KEYS), "score", places
        )
        batch.table("announcements").append(entries)

    job = Job(spark, source, config)
    scores = filter_not_null(job.stream("score_events"), *SCORE_FIELDS).select(
        "seq", "product_id", "player_id", "score"
    )
    each_ordered_batch(job, scores, "announcements", process_batch)
    return job.table("announcements").read()


def lookup_leaderboards(
    leaderboards: DataFrame, requests: DataFrame | Sequence[int]
) -> DataFrame:
    """Look up leaderboards for ``requests``: a DataFrame with a ``product_id`` column, or a short list of IDs.

    Each result has the game's name and its ``entries`` in rank order, or ``found`` set to false. A list of IDs is
    pushed down as a filter on the stored files.
    """
    if not isinstance(requests, DataFrame):
        leaderboards = leaderboards.filter(col("product_id").isin(*requests))
        ids = explode(lit(list(requests)).cast("array<bigint>"))
        requests = leaderboards.sparkSession.range(1).select(ids.alias("product_id"))
    entries_by_game = leaderboards.groupBy("product_id").agg(
        min_by("game_name", "place").alias("game_name"),
        collect_ranked_list(["player_id", "player_name", "score"]).alias("entries"),
    )
    results = requests.select("product_id").join(entries_by_game, "product_id", "left")
    return results.select(
        "product_id", col("entries").isNotNull().alias("found"), "game_name", "entries"
    )


def rebuild_leaderboards(
    spark: SparkSession,
    source: str,
    config: JobConfig | None = None,
    *,
    places: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Rebuild the stored leaderboards from the current players and games, and look up every known game.

    Use this to remove deleted players from the leaderboards and refresh all names. It overwrites ``leader-boards``
    and returns the result of :func:`lookup_leaderboards` for every game ID in the product or score log.
    """
    job = Job(spark, source, config)
    scores = job.read("score_events")
    products = job.read("products")
    enriched = lookup_join(
        scores.select("seq", *SCORE_FIELDS),
        get_current_names(products, "product_id"),
        "product_id",
    )
    enriched = lookup_join(
        enriched, get_current_names(job.read("players"), "player_id"), "player_id"
    )
    leaderboards = job.publish(
        top_scores(enriched, ["product_id"], "score", places).select(
            *LEADERBOARD_COLUMNS
        ),
        LEADERBOARD_TABLE,
    )
    product_ids = merge(products.select("product_id"), scores.select("product_id"))
    return lookup_leaderboards(
        leaderboards, filter_not_null(product_ids, "product_id").distinct()
    )


def daily_leaderboards(
    spark: SparkSession, source: str, *, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each game's top scores per UTC day, with every current player who reached one of them.

    The all-time leaderboard keeps only the first player to reach a score. Here tied players share a place, so that
    daily prizes are fair. ``first_seq`` identifies the record in which a player first reached the score.
    """
    scores = filter_not_null(read_log(spark, source, "score_events"), *SCORE_FIELDS)
    players = get_current_names(read_log(spark, source, "players"), "player_id")
    enriched = lookup_join(scores, players, "player_id").withColumn(
        "score_date", utc_date("record_ts")
    )
    daily_top_scores = materialize(
        top_distinct_scores(enriched, ["product_id", "score_date"], "score", places)
    )
    return (
        enriched.join(daily_top_scores, ["product_id", "score_date", "score"])
        .groupBy(
            "product_id", "score_date", "place", "player_id", "player_name", "score"
        )
        .agg(F.min("seq").alias("first_seq"))
    )


def player_standings(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's best score per game and its exact rank among all players' best scores in that game.

    Unlike a leaderboard, this ranks every player. Tied players share a rank.
    """
    scores = filter_not_null(read_log(spark, source, "score_events"), *SCORE_FIELDS)
    best_scores = materialize(
        scores.groupBy("product_id", "player_id").agg(
            F.max("score").alias("best_score")
        )
    )
    counts = materialize(best_scores.groupBy("product_id", "best_score").count())
    ranks = materialize(score_ranks(counts, ["product_id"], "best_score"))
    return best_scores.join(ranks, ["product_id", "best_score"]).select(
        *best_scores.columns, "rank"
    )


def count_store_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return exact key counts for the player, product and counter tables, and the number of games with a leaderboard.

    Each key is counted once, unless its latest record is a tombstone. Use this to reconcile the tables maintained
    by the streaming jobs against their logs.
    """
    players = materialize(
        build_snapshot(read_log(spark, source, "players"), "player_id")
    )
    products = build_snapshot(read_log(spark, source, "products"), "product_id")
    scores = filter_not_null(read_log(spark, source, "score_events"), *SCORE_FIELDS)
    scored_products = (
        scores.join(players, "player_id", "left_semi").select("product_id").distinct()
    )
    stores = {
        "players": players,
        "products": products,
        "counters": build_snapshot(
            add_tombstone_flag(read_log(spark, source, "player_counters")), "player_id"
        ),
        LEADERBOARD_TABLE: products.join(scored_products, "product_id", "left_semi"),
    }
    entry_count = count("*").alias("entry_count")
    return merge(
        *[
            keys.agg(lit(name).alias("store"), entry_count)
            for name, keys in stores.items()
        ]
    )
