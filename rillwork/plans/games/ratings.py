"""Player skill ratings, normalized across games with different score scales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, exp, lit, ln

from rillwork.operators.records import filter_not_null
from rillwork.session import cached, materialize
from rillwork.sources.logs import read_log


def rate_players(spark: SparkSession, source: str, *, passes: int = 10) -> DataFrame:
    """Rate each player by their typical score as a multiple of the game's baseline, where about 1 is average.

    The log score is modeled as the game's level plus the player's skill and fitted by alternating least squares:
    each pass fits the levels given the skills, then the skills given the levels. Skills are regularized with one
    average pseudo-observation per player, so a single outlier score doesn't top the ranking.
    """
    if passes < 1:
        raise ValueError("rating players takes at least one pass")
    scores = filter_not_null(
        read_log(spark, source, "score_events"), "player_id", "product_id"
    ).filter(col("score") > 0)
    # Pre-aggregate to one row per player and game, so very active players don't cause data skew in the passes. The
    # rows stay partitioned by player, and each pass shuffles only partial sums per game.
    agg_exprs = [count("*").alias("plays"), F.sum(ln("score")).alias("log_sum")]
    by_player = (
        scores.groupBy("player_id", "product_id")
        .agg(*agg_exprs)
        .repartition("player_id")
    )
    with cached(by_player.sortWithinPartitions("player_id")) as player_game_stats:
        fitted = player_game_stats.withColumn("skill", lit(0.0))
        for _ in range(passes):
            fitted = _with_skills(
                player_game_stats.join(materialize(_fit_levels(fitted)), "product_id")
            )
        rating = exp(any_value("skill")).alias("rating")
        return materialize(
            fitted.groupBy("player_id").agg(F.sum("plays").alias("play_count"), rating)
        )


def _fit_levels(player_game_stats: DataFrame) -> DataFrame:
    residual = F.sum(col("log_sum") - col("plays") * col("skill"))
    return player_game_stats.groupBy("product_id").agg(
        (residual / F.sum("plays")).alias("level")
    )


def _with_skills(player_game_stats: DataFrame) -> DataFrame:
    player_window = Window.partitionBy("player_id")
    residual = F.sum(col("log_sum") - col("plays") * col("level")).over(player_window)
    return player_game_stats.withColumn(
        "skill", residual / (F.sum("plays").over(player_window) + 1)
    )
