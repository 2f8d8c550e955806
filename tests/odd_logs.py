"""Generate small synthetic logs with a high rate of edge cases.

One hot key accounts for over a third of each log. Timestamps fall at coarse intervals, with up to a millisecond of
jitter, so ties and window boundary cases are common. The logs include late, duplicate and mispartitioned records,
as well as missing values. The malformed payloads and timestamps are deliberate.
"""

import json
import random
from datetime import timedelta

from tests.support import Source, at, iso_timestamp

_NAMES = [
    None,
    "",
    " ",
    "UNKNOWN",
    "Ada",
    "ada lo",
    "Ada\tLo  Mi",
    "Émile",
    "Bo\n",
    "z ",
    "Straße",
    "a b",
    "7|x",
]
_COUNTRIES = [
    None,
    "",
    " \t",
    " ",
    " ",
    "Avia",
    "avia",
    "Avia ",
    "../up",
    "a=b/c",
    "Île",
    "007",
    "x" * 300,
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    '{"name":',
    "retry",
    "{}",
]
_INVALID_TIMESTAMPS = [
    None,
    None,
    "",
    "soon",
    "2025-03-04 00:00:07.250",
    "1741046407250",
    "2025-02-30T00:00:00Z",
    "2025-03-04T00:00:07",
]
_WORDS = [
    "Bitcoin",
    "#bitcoin",
    "bit#coin",
    "bitcoin,",
    "ETHEREUM",
    "",
    "#",
    "##Up",
    "#up!",
    "#é",
    "a#b",
    "x\tbitcoin",
    "so",
]


def write_edge_case_logs(source: Source, seed: int = 0) -> None:
    """Append one file to every log."""
    generator = _RecordGenerator(random.Random(seed))
    for log_name, make_record, count, interval_seconds in (
        ("pulse_events", generator.pulse, 2400, 0.1),
        ("body_temp_events", generator.reading, 150, 2.5),
        ("score_events", generator.score, 300, 10),
        ("players", lambda _: generator.named("player_id"), 60, 50),
        ("products", lambda _: generator.named("product_id"), 40, 70),
        ("player_counters", generator.counter, 300, 2.5),
        ("game_scores", generator.game_score, 300, 2.5),
        ("order_events", generator.order, 150, 30),
        ("payment_events", generator.payment, 150, 30),
        ("tweets", generator.tweet, 120, 300),
        ("model_records", generator.model, 150, 10),
    ):
        source.append(log_name, generator.log(make_record, count, interval_seconds))
    lines = [
        {"topic": topic, "line": name or ""}
        for name in _NAMES
        for topic in ("users", "Users")
    ]
    source.append("topic_lines", lines)


class _RecordGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def log(self, make_record, count: int, interval_seconds: float) -> list[dict]:
        records = []
        for index in range(count):
            if records and self.rarely():
                records.append(self.pick(records[-10:]))
                continue
            lag = self.pick([0] * 12 + [5, 15, 20, 30, 60, 70, 80, 360])
            seconds = (
                index // 2 * 2 * interval_seconds
                - lag
                + self.pick([0, 0, 0, 0, -0.001, 0.001])
            )
            records.append(
                {
                    "log_partition": self.pick([0] * 6 + [1, 7]),
                    "record_ts": at(seconds),
                    **make_record(seconds),
                }
            )
        return records

    def rarely(self) -> bool:
        return self.chance.random() < 0.08

    def key(self, max_key: int) -> int | None:
        return (
            None if self.rarely() else self.pick([0, self.chance.randint(0, max_key)])
        )

    def text_key(self, max_key: int) -> str | None:
        key = self.key(max_key)
        return {None: None, 1: ""}.get(key, f"k{key}")

    def pulse(self, seconds: float) -> dict:
        zoned_timestamp = (
            at(seconds) + timedelta(hours=5, minutes=30, microseconds=750)
        ).isoformat() + "+05:30"
        event_time = (
            self.pick(_INVALID_TIMESTAMPS)
            if self.rarely()
            else self.pick(
                [iso_timestamp(seconds), iso_timestamp(seconds), zoned_timestamp]
            )
        )
        return {
            "patient_id": self.pick(["k0", self.text_key(2)]),
            "event_time": event_time,
        }

    def reading(self, seconds: float) -> dict:
        temperature = self.pick([None, 98.5, 98.5, 100.0, 100.4, 100.5, 103.0, 999.9])
        return {
            **self.pulse(seconds),
            "temperature": temperature,
            "unit": self.pick(["F", "F", "F", "C", None]),
        }

    def score(self, seconds: float) -> dict:
        score = self.pick(
            [
                None,
                0.0,
                -5.0,
                50.0,
                50.0,
                float(self.chance.randint(1, 90)),
                seconds // 100,
            ]
        )
        return {"player_id": self.key(12), "product_id": self.key(5), "score": score}

    def named(self, key: str) -> dict:
        return {
            key: self.key(6),
            "name": self.pick(_NAMES),
            "tombstone": self.chance.random() < 0.2,
        }

    def counter(self, _: float) -> dict:
        return {"player_id": self.key(8), "counter": self.pick([None, 0, 1, 2, 2**40])}

    def game_score(self, _: float) -> dict:
        return {
            "game_key": self.text_key(4),
            "game_name": self.pick(_NAMES),
            "score": self.pick([None, -3, 8, 2**31 - 1]),
        }

    def order(self, _: float) -> dict:
        return {
            "order_id": self.text_key(30),
            "customer_id": self.pick(["UNKNOWN", self.text_key(25), self.text_key(25)]),
            "amount": self.pick([None, -4.5, 0.1, 19.99, 1e-8, 1e9]),
            "status": self.pick(
                [None, "UNKNOWN", "COMPLETED", "COMPLETED", "completed", "PENDING"]
            ),
            "tombstone": self.rarely(),
        }

    def payment(self, _: float) -> dict:
        return {
            "payment_id": self.text_key(60),
            "order_id": self.text_key(30),
            "amount": self.pick([None, 0.1, 19.99]),
            "status": self.pick(
                [None, "SUCCESS", "SUCCESS", "success", "FAILED", "PENDING"]
            ),
            "method": self.pick([None, "", 'CARD "x"']),
            "tombstone": self.rarely(),
        }

    def tweet(self, seconds: float) -> dict:
        created_at_ms = 1_741_046_400_000 + int(seconds * 1000)
        fields = {
            "CreatedAt": [created_at_ms] * 12 + [0, -1, 2**62, "today"],
            "Id": [self.chance.getrandbits(63)] * 12 + [-5, 2**63, 1.5],
            "Lang": ["en", "en", "en", "EN", "de", ""],
            "Retweet": [False] * 8 + [True, {"Of": 1}],
            "Text": [
                " ".join(self.chance.choices(_WORDS, k=self.chance.randint(0, 7)))
            ],
            "User": [{"Id": "1"}],
            "id": ["other"],
        }
        return {
            "payload": self.payload(fields),
            "sentiment_label": self.pick([None, 0, 1, 2]),
        }

    def model(self, _: float) -> dict:
        fields = {
            "name": ["Ada"] * 7 + _NAMES,
            "int_field": [10, 11, 2**30, -(2**30), 2**31 - 1] * 4
            + [2**31, 2.5, "many"],
            "double_field": [0.25, -3, 1e-7] * 6 + [[1.5]],
            "boolean_field": [True, False] * 10 + [1],
            "my_enum_field": ["ONE", "one", "FOUR"],
            "string_list": [[], ["b", None, "b"]] * 10 + [{"a": 1}],
            "string_integer_map": [{}, {"b": 1, "a": None, "É": 2}] * 10 + [{"a": "x"}],
            "nested": [{}, {"nested_text": "", "nested_int": 1, "more": 2}] * 10
            + [4, {"nested_int": 1.5}],
        }
        topic = self.pick(["input-topic-1", "input-topic-2", "other"])
        return {
            "topic": topic,
            "record_key": self.pick(["Avia"] * 6 + _COUNTRIES),
            "payload": self.payload(fields),
        }

    def payload(self, fields: dict[str, list]) -> str | None:
        if self.rarely():
            return self.pick(_MALFORMED_PAYLOADS)
        values = {
            name: None if self.chance.random() < 0.03 else self.pick(options)
            for name, options in fields.items()
        }
        return json.dumps(
            {
                name: value
                for name, value in values.items()
                if self.chance.random() > 0.03
            }
        )
