"""Catalog of jobs that can be verified against reference SQL, and how to split each job's input into batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rillwork.operators.language import SCORE_COLUMNS
from rillwork.plans.games import (
    activity,
    corrections,
    enrichment,
    leaderboards,
    minutes,
    players,
    ratings,
)
from rillwork.plans.orders import conversion, customers, matching, payments, views
from rillwork.plans.records import ingest as record_ingest
from rillwork.plans.records import mapping, routing, totals
from rillwork.plans.topics import archive, export, greeting, statistics
from rillwork.plans.tweets import ingest as tweet_ingest
from rillwork.plans.tweets import languages, sentiment, trends
from rillwork.plans.vitals import alerts, pulses, temperatures
from rillwork.plans.vitals import ingest as vitals_ingest
from tests.support import assert_matches_sql


class JobCase(NamedTuple):
    """A job under test, with its streaming inputs (``streams``, sorted by ``order``) and static inputs (``tables``).

    ``sql`` names the reference query and defaults to the job name. ``unchecked`` lists columns that SQL can't compute.
    """

    job: Callable[..., DataFrame]
    streams: tuple[str, ...] = ()
    order: str = "seq"
    tables: tuple[str, ...] = ()
    sql: str | None = None
    unchecked: tuple[str, ...] = ()

    def __str__(self) -> str:
        return self.job.__name__

    def check(
        self, result_df: DataFrame, source: str, may_be_empty: bool = False
    ) -> None:
        assert_matches_sql(
            result_df.drop(*self.unchecked),
            source,
            self.sql or self.job.__name__,
            may_be_empty,
        )


MODELS = ("model_records",)
TWEETS = ("tweets",)
SCORE_EVENTS = ("score_events",)
GAME_SCORES = ("game_scores",)
PLAYERS = ("players",)
PRODUCTS = ("products",)
COUNTERS = ("player_counters",)
PULSES = ("pulse_events",)
READINGS = ("body_temp_events",)
ORDERS = ("order_events",)
PAYMENTS = ("payment_events",)

CASES = [
    JobCase(greeting.greet_users, ("topic_lines",)),
    JobCase(archive.archive_topic, PULSES),
    JobCase(export.publish_orders, sql="order_records", unchecked=("payload",)),
    JobCase(export.export_scores),
    JobCase(export.key_scores_by_player),
    JobCase(statistics.find_hot_keys),
    JobCase(statistics.check_partitions),
    JobCase(mapping.filter_records),
    JobCase(mapping.enrich_records),
    JobCase(mapping.rewrite_values),
    JobCase(mapping.key_by_name),
    JobCase(mapping.split_names),
    JobCase(mapping.key_by_word),
    JobCase(routing.branch_by_name, MODELS),
    JobCase(routing.route_by_country, MODELS),
    JobCase(routing.merge_topics, MODELS),
    JobCase(record_ingest.ingest_models),
    JobCase(record_ingest.screen_records),
    JobCase(record_ingest.transform_records),
    JobCase(totals.count_by_key, MODELS),
    JobCase(totals.sum_by_name, MODELS),
    JobCase(tweet_ingest.ingest_tweets),
    JobCase(languages.split_by_language),
    JobCase(languages.translate_tweets),
    JobCase(languages.trace_non_english),
    JobCase(sentiment.score_entities, sql="tweet_entities", unchecked=SCORE_COLUMNS),
    JobCase(
        sentiment.publish_crypto_sentiment,
        TWEETS,
        sql="currency_mentions",
        unchecked=SCORE_COLUMNS,
    ),
    JobCase(trends.count_mentions_hourly, TWEETS),
    JobCase(trends.trending_hashtags),
    JobCase(
        leaderboards.keep_leaderboards, SCORE_EVENTS + PLAYERS + PRODUCTS, "record_ts"
    ),
    JobCase(leaderboards.announce_high_scores, SCORE_EVENTS),
    JobCase(leaderboards.rebuild_leaderboards),
    JobCase(leaderboards.daily_leaderboards),
    JobCase(leaderboards.player_standings),
    JobCase(leaderboards.count_store_entries),
    JobCase(players.current_players),
    JobCase(players.publish_player_changes, PLAYERS),
    JobCase(players.keep_player_history, PLAYERS),
    JobCase(players.keep_player_counts, PLAYERS),
    JobCase(players.fan_out_counters, COUNTERS),
    JobCase(players.compact_counters, COUNTERS),
    JobCase(players.thin_counter_updates, COUNTERS),
    JobCase(players.players_with_counters),
    JobCase(players.publish_player_views, PLAYERS + COUNTERS, "record_ts"),
    JobCase(enrichment.add_player_names, SCORE_EVENTS, tables=PLAYERS),
    JobCase(enrichment.add_game_names, SCORE_EVENTS, tables=PRODUCTS),
    JobCase(enrichment.follow_player_names, SCORE_EVENTS + PLAYERS, "record_ts"),
    JobCase(enrichment.scores_with_player_versions),
    JobCase(minutes.publish_minute_updates, GAME_SCORES),
    JobCase(minutes.publish_final_minutes, GAME_SCORES),
    JobCase(corrections.keep_corrected_totals, GAME_SCORES),
    JobCase(minutes.keep_season_totals, GAME_SCORES),
    JobCase(minutes.fetch_last_active_hour),
    JobCase(minutes.classify_arrivals),
    JobCase(minutes.compare_grace_periods),
    JobCase(activity.keep_hopping_totals, SCORE_EVENTS, "record_ts"),
    JobCase(activity.keep_player_sessions, SCORE_EVENTS),
    JobCase(activity.publish_closed_sessions, SCORE_EVENTS, "record_ts"),
    JobCase(activity.moving_average_scores),
    JobCase(activity.publish_moving_averages, SCORE_EVENTS, "record_ts"),
    JobCase(ratings.rate_players),
    JobCase(alerts.monitor_patients, PULSES + READINGS),
    JobCase(alerts.backfill_alerts),
    JobCase(pulses.pulse_event_times),
    JobCase(pulses.closed_pulse_counts),
    JobCase(pulses.compare_time_domains),
    JobCase(pulses.high_pulse_episodes),
    JobCase(temperatures.smooth_temperatures, READINGS),
    JobCase(temperatures.flag_temperature_jumps),
    JobCase(vitals_ingest.recover_pulses),
    JobCase(matching.publish_payment_status, ORDERS + PAYMENTS, "record_ts"),
    JobCase(matching.reconcile_payments, ORDERS + PAYMENTS, "record_ts"),
    JobCase(matching.pair_timely_events),
    JobCase(matching.publish_live_pairs, ORDERS + PAYMENTS, "record_ts"),
    JobCase(matching.check_payment_order),
    JobCase(matching.order_timelines),
    JobCase(conversion.match_first_payments, ORDERS + PAYMENTS, "record_ts"),
    JobCase(conversion.conversion_funnel),
    JobCase(conversion.compare_payment_deadlines),
    JobCase(payments.validate_payments, PAYMENTS),
    JobCase(payments.invalid_payment_rate),
    JobCase(customers.keep_customer_summaries, ORDERS),
    JobCase(customers.publish_customer_summaries, ORDERS),
    JobCase(customers.keep_customer_holdings, ORDERS),
    JobCase(customers.build_customer_view),
    JobCase(views.keep_current_orders, ORDERS, "record_ts"),
    JobCase(views.keep_payments_with_orders, ORDERS + PAYMENTS),
    JobCase(views.keep_hourly_sales, ORDERS),
    JobCase(views.status_count_history),
]

STREAMING_CASES = [case for case in CASES if case.streams]
