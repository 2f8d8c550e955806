"""Schemas of the input logs.

``seq`` is a record's position in its log and increases with arrival order. ``log_partition`` is its
topic partition and ``record_ts`` its timestamp. A ``tombstone`` is a record without a value.
"""

_ENVELOPE_SCHEMA = "seq bigint, log_partition int, record_ts timestamp"

SCHEMAS = {
    "pulse_events": f"{_ENVELOPE_SCHEMA}, patient_id string, event_time string",
    "body_temp_events": f"{_ENVELOPE_SCHEMA}, patient_id string, event_time string, temperature double, unit string",
    "score_events": f"{_ENVELOPE_SCHEMA}, player_id bigint, product_id bigint, score double",
    "players": f"{_ENVELOPE_SCHEMA}, player_id bigint, name string, tombstone boolean",
    "products": f"{_ENVELOPE_SCHEMA}, product_id bigint, name string, tombstone boolean",
    "player_counters": f"{_ENVELOPE_SCHEMA}, player_id bigint, counter bigint",
    "game_scores": f"{_ENVELOPE_SCHEMA}, game_key string, game_name string, score int",
    "order_events": (
        f"{_ENVELOPE_SCHEMA}, order_id string, customer_id string, amount double, status string, tombstone boolean"
    ),
    "payment_events": (
        f"{_ENVELOPE_SCHEMA}, payment_id string, order_id string, amount double, status string, method string, "
        "tombstone boolean"
    ),
    "tweets": f"{_ENVELOPE_SCHEMA}, record_key binary, payload string, sentiment_label int",
    "model_records": f"{_ENVELOPE_SCHEMA}, topic string, record_key string, payload string",
    "topic_lines": "seq bigint, topic string, line string",
}
