"""A small synthetic dataset with many ties, nulls, hot keys and malformed strings."""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.rows import START, check, event, incident, job, message
from tidewatch import schemas
from tidewatch.analysis.rules import CLASSES

TABLES = ["hub", "Hub", "größe", "a'b%s", *[f"t{n}" for n in range(14)]]
# Synthetic payloads that are deliberately malformed.
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[{}]",
    "{'a':1}",
    '{"a":1,}',
    '{"a":',
    '{"a":1} x',
    '{"a":NaN}',
    "7",
]


class EdgeCaseDataGenerator:
    """Generates random rows for each input table, with a third of the rows on one hot key."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in schemas.INPUT_TABLES}

    def pick(self, *choices):
        return self.random.choice(choices)

    def skewed(self, hot_key, *other_keys):
        return hot_key if self.random.random() < 1 / 3 else self.pick(*other_keys)

    def time(self) -> datetime:
        """Return a timestamp on or just off a coarse grid, to exercise boundary conditions."""
        day = self.pick(-31, -30, -2, -1, 0, 0, 1, 2, 7, 8, 14, 19, 22, 28, 29, 30)
        jitter = self.pick(0, 0, 0, 1, -1)
        minutes = self.pick(0, 30, 60, 90, 720, 1425)
        return START + timedelta(days=day, minutes=minutes, microseconds=jitter)

    def iso(self):
        time = self.time()
        rare = [
            None,
            time.isoformat()[:10],
            "2024-02-30T00:00:00Z",
            "1706745600",
            1e13,
            True,
            {},
        ]
        common = [
            time.isoformat(),
            int(time.timestamp()),
            "2024-02-02T03:00:00.123456789+05:30",
        ]
        return self.pick(*rare) if self.random.random() < 0.15 else self.pick(*common)

    def properties(self) -> dict:
        amounts = [
            10,
            10,
            10.0,
            "10.00",
            0.005,
            -0.005,
            19.995,
            "12,50",
            "n/a",
            None,
            True,
            [1],
        ]
        sampled = {
            "order_amount": self.pick(*amounts),
            "payment_amount": self.pick(*amounts),
            "country": self.pick("de", " DE ", "fr", "", None, 7),
            "payment_method": self.pick("card", " Card", "", None, 1),
            "transaction_id": self.skewed("x", None, 5, *"abcdefghijklmnop"),
            "product_id": self.skewed("p", None, 3, *"ABCDEFGHIJKLMNé"),
            "category": self.pick("toys", "toys", None),
            "note": self.pick('quote " and \\ slash', {"nested": [1.5, None]}, "{}"),
        }
        return {
            name: value for name, value in sampled.items() if self.random.random() < 0.9
        }

    def user(self):
        return self.skewed("guest", None, "", "Ann", *[f"u{n}" for n in range(12)])

    def raw_events(self) -> list[dict]:
        rows = []
        for index in range(700):
            time = self.time()
            lag = timedelta(minutes=self.pick(0, 0, 0, 30, 60, -60, 1440, 1470, 4000))
            pre_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
            row = event(
                self.pick(None, *schemas.EVENT_TYPES, *schemas.EVENT_TYPES),
                self.user(),
                self.pick(None, pre_epoch, *[time] * 20),
                self.properties(),
                event_id=f"stored{index}",
                schema_version=self.pick(None, "", "1.00", *["1.0"] * 9),
                ingested_at=time + lag,
            )
            if self.random.random() < 0.05:
                row["properties_json"] = self.pick('"{}"', *MALFORMED_JSON)
            rows.append(row)
        return rows

    def log(self, count: int, make_payload, make_key) -> list[dict]:
        rows, time = [], START + timedelta(days=29)
        for index in range(count):
            time += timedelta(minutes=self.pick(0, 0, 2, 60, 240))
            body = (
                self.pick(*MALFORMED_JSON)
                if self.random.random() < 0.1
                else make_payload()
            )
            rows.append(message(7 * index, body, make_key(), time))
        self.random.shuffle(rows)
        return rows

    def event_messages(self) -> list[dict]:
        def make_payload() -> dict:
            number = self.random.randrange(120)
            ids = [None, "hot", f"stored{number}", number, *[f"new{number}"] * 9]
            return {
                "event_id": self.pick(*ids),
                "event_type": self.pick(
                    None, "order_placed", "PING", *schemas.EVENT_TYPES * 4
                ),
                "timestamp": self.iso(),
                "user_id": self.pick(42, False, ["a"], "u" * 256, *[self.user()] * 20),
                "schema_version": self.pick(None, "1.0", "2.0", "{", "v" * 50),
                "properties": self.pick(None, "{}", *[self.properties()] * 20),
            }

        return self.log(
            300, make_payload, lambda: self.skewed("kiosk", None, *map(str, range(150)))
        )

    def check_messages(self) -> list[dict]:
        def make_payload() -> dict:
            return {
                "check_id": self.pick(None, "same", 1),
                "table_name": self.skewed("hub", None, "NULL_RATE", *TABLES[:4]),
                "check_type": self.skewed(
                    "NULL_RATE", None, "null_rate", *schemas.CHECK_TYPES
                ),
                "status": self.pick(None, "PASSED", "WARNING", *["FAILED"] * 8),
                "timestamp": self.iso(),
                "details": self.pick(None, {}, {"b": 1.0, "a": None}),
                "actual_value": self.pick(
                    None, 3, 50, 50, "50.5", "NaN", "Infinity", "high", 20
                ),
            }

        return self.log(250, make_payload, lambda: None)

    def incident_id(self) -> str:
        return self.skewed("i1", *[f"i{n}" for n in range(140, 170)])

    def incident_messages(self) -> list[dict]:
        def make_payload() -> dict:
            return {
                "incident_id": self.pick(None, *[self.incident_id()] * 20),
                "severity": self.pick(None, "HIGH", "HIGH", "LOW"),
                "status": self.pick(None, "open", *["OPEN"] * 6, "RESOLVED"),
                "detected_at": self.iso(),
                "resolved_at": self.pick(None, self.iso()),
                "classification": self.pick(None, "X", 5),
                "affected_components": self.pick(
                    None, [], ["a", None, 1, "[b"], ["a"], ["b"], [[]]
                ),
                "metadata": self.pick(None, {"n": 3}),
            }

        return self.log(200, make_payload, lambda: None)

    def row_counts(self) -> list[dict]:
        sizes = [0, 0, 49, 50, 100, 100, 125, 126, 150, 151]
        rows = [
            (self.skewed(*TABLES), self.pick(*sizes), self.time()) for _ in range(200)
        ]
        return [dict(zip(schemas.ROW_COUNTS.names, row)) for row in rows + rows[:30]]

    def check_log(self) -> list[dict]:
        numbers = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            0.125,
            1.005,
            50.0,
            50.001,
            7.0,
        ]
        details = [
            '{"b":50.0,"a":"x\\"y","é":null,"B":true}',
            "{}",
            '{"n":3}',
            *MALFORMED_JSON[:6],
        ]
        return [
            check(
                3 * index,
                self.pick("FAILED", "FAILED", "FAILED", "PASSED", "WARNING"),
                self.skewed(*TABLES[:5]),
                self.skewed("NULL_RATE", *schemas.CHECK_TYPES),
                check_id=f"c{self.random.randrange(600)}",
                checked_at=self.time(),
                details=self.pick(*details),
                threshold=self.pick(*numbers),
                actual_value=self.pick(*numbers),
            )
            for index in range(300)
        ]

    def incidents(self) -> list[dict]:
        return [
            incident(
                f"i{index}",
                severity=self.pick(None, *schemas.SEVERITIES[:2]),
                status=self.pick(None, "RESOLVED", *schemas.INCIDENT_STATUSES),
                detected_at=self.pick(None, *[self.time()] * 12),
                resolved_at=self.pick(None, self.time(), self.time()),
                classification=self.skewed(CLASSES[0], None, "", *CLASSES[:2]),
                affected_components=self.pick(
                    None,
                    [],
                    *[[self.skewed(*TABLES), self.pick(None, "a,b", *TABLES)]] * 8,
                ),
                root_cause_explanation=self.pick(
                    None, "", "two words", "Line one\nand é; two"
                ),
                recommended_remediations=self.pick(None, [], ["x;y", None, "x;y"]),
                metadata=self.pick(None, '{"a": 1}', "[1]"),
                resolution_notes=self.pick(None, "", "fixed"),
                created_at=self.time(),
                updated_at=self.time(),
            )
            for index in range(150)
        ]

    def resolution_requests(self) -> list[dict]:
        return [
            {
                "incident_id": self.incident_id(),
                "resolution": self.pick(None, "", " b", "a", "é"),
                "requested_at": START
                + timedelta(days=29, hours=self.random.randrange(0, 240, 20)),
            }
            for _ in range(60)
        ]

    def model_replies(self) -> list[dict]:
        texts = [
            *[None, 7, "", " \t\n", " ", '""', "'", 'Category: "x"', " 'straße' "],
            *[
                CLASSES[1].lower(),
                "1. - Restart the job\r\n2) Too short\n• Keep this bullet",
            ],
        ]

        def make_response_body() -> str | None:
            choices = {"choices": [{"message": {"content": self.pick(*texts)}}, 1]}
            blocks = {"content": [{"text": self.pick(*texts)}]}
            formats = [
                choices,
                blocks,
                choices | blocks,
                {"choices": [], "content": "[1]"},
            ]
            return self.pick(self.pick(*MALFORMED_JSON), *map(json.dumps, formats))

        return [
            {
                "call_id": 2 * index,
                "table_name": self.skewed(*TABLES[:5]),
                "check_type": self.pick(*schemas.CHECK_TYPES),
                "task": self.pick("classification", "root_cause", "remediation"),
                "reply": make_response_body(),
                "called_at": self.time(),
            }
            for index in range(250)
        ]

    def lineage_nodes(self) -> list[dict]:
        return [
            {
                "node_name": self.pick("unused", *TABLES),
                "node_label": self.pick("Table", "Table", "Job"),
                "node_type": self.pick("raw", "batch"),
                "declared_at": self.time(),
            }
            for _ in range(50)
        ]

    def lineage_edges(self) -> list[dict]:
        edges = (
            job("loop", ["t0"], ["t0"])
            + job("apart", ["x"], ["y"])
            + job("back", ["y"], ["x"])
        )
        for name in TABLES:
            inputs = [self.skewed(*TABLES) for _ in range(self.pick(0, 1, 2, 2))]
            edges += job(
                name, inputs, self.random.sample(TABLES[1:], self.pick(0, 1, 1, 2))
            )
        edges += [
            edge | {"src_label": "Check", "rel": "MONITORS"} for edge in edges[::4]
        ]
        return [edge | {"declared_at": self.time()} for edge in edges + edges[:8]]
