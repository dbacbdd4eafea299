"""Small input tables of edge cases: nulls, duplicates, hot keys, type mismatches and malformed text.

All data is synthetic, and the malformed values are intentional.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from urllib.parse import quote_plus

from tallylake.schemas import STATUSES, TRANSACTION_TYPES
from tests.support import (
    digest,
    encoded,
    envelope,
    make_notification,
    object_key,
    transaction,
)

YEAR_START = datetime(2024, 1, 1, tzinfo=UTC)
DAYS = (
    "2023-12-31",
    "2024-01-31",
    "2024-02-29",
    "2024-03-31",
    "2024-04-30",
    "2024-05-30",
    "2024-10-01",
    "2024-12-31",
)

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "null",
    "0",
    "Müller",
    "\U0001f600",
    "～",
    'a"b\\c',
    "x\ny",
    "a b",
    "%41+",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2024-02-30T00:00:00Z",
    "2024-13-01T00:00:00Z",
    " 2024-03-31T10:00:00Z",
    "2024-3-1T10:00:00Z",
    "31.03.2024",
    "2024-03-31",
    "2024-03-31 10:00:00",
    "2024-03-31T10:00:00",
    "2024-03-31T24:00:00Z",
    "2024-03-31T10:00:60Z",
    "2024-03-31T10:00:00Z\n",
    "2024-03-31T10:00:00+0100",
    "2024-03-31T10:00:00.Z",
    "２０２４-03-31T10:00:00Z",
    "1969-12-31T23:59:59Z",
    "1500-06-01T00:00:00Z",
    "9998-12-31T00:00:00Z",
)
EDGE_CASE_AMOUNTS = (None, 0, 2**53 + 1, -(2**53) - 1)
INVALID_EVENT_BODIES = (
    "",
    " ",
    "null",
    "[]",
    '[{"transactionId": "listed"}]',
    "7",
    '"text"',
    "plain text",
    "{'a': 1}",
    "{}",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    events = generator.events(900)
    lines = generator.bronze_lines(60)
    envelopes = [generator.envelope() for _ in range(300)]
    return {
        "transaction_events": events,
        "webhook_payloads": generator.payloads(300),
        "queue_messages": generator.messages(envelopes),
        "delivery_records": generator.records(envelopes),
        "bronze_lines": lines,
        "file_notifications": generator.notices(
            sorted({line["objectKey"] for line in lines})
        ),
        "host_metrics": generator.metrics(600),
        "field_rules": [
            {"ruleSet": name, "rulesJson": rules_json}
            for name, rules_json in RULE_SETS.items()
        ],
        "category_labels": generator.labels(events),
        "erasure_requests": [
            {
                "erasureId": erasure_id,
                "customerId": customer_id,
                "requestedAt": YEAR_START,
            }
            for erasure_id, customer_id in enumerate(
                ["c1", "c1", "c2", "C3", "Müller", 'a"b\\c', "unknown", "", None]
            )
        ],
    }


RULE_SETS = {
    "empty": "{}",
    "strict": '{"$.isInternal": "partition-key", "$.settledAt": "partition-key", "$.accountId": "hash"}',
    "wide": '{"$.transactionId": "hash", "$.isInternal": "hash", "$.accountid": "drop", "$.device": "drop"}',
    "unset": None,
    "list": '["$.accountId"]',
    "nested": '{"$.device.kind": "drop"}',
    "no_action": '{"$.accountId": ["hash"]}',
    "line_break": '{"$.accountId\\n": "hash"}',
}


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, default, alternatives, share=0.08):
        return self.choice(alternatives) if self.random() < share else default

    def identifier(self, prefix: str, cardinality: int):
        """Return a random ID, skewed so that about a third of the values are a single hot key."""
        return self.sometimes(
            prefix + str(self.sometimes(self.randrange(cardinality), [0], share=0.33)),
            EDGE_CASE_STRINGS,
        )

    def moment(self) -> datetime:
        boundaries = [
            datetime(2024, 10, 1, tzinfo=UTC),
            datetime(2024, 12, 31, tzinfo=UTC),
        ]
        timestamp = self.sometimes(
            YEAR_START + timedelta(hours=self.randrange(370 * 24)), boundaries
        )
        return timestamp - timedelta(microseconds=self.randrange(2))

    def event_time(self):
        time_of_day = f"{self.choice(['00', '23'])}:{self.randrange(0, 60, 5):02d}:{self.choice(['00', '00', '01.999'])}"
        return self.sometimes(
            f"{self.choice(DAYS)}T{time_of_day}{self.choice(['Z', 'Z', '+05:30', '-08:00'])}",
            EDGE_CASE_TIMESTAMPS,
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
        return self.sample(rows, len(rows))

    def transaction(self) -> dict:
        return transaction(
            self.identifier("t", 700),
            accountId=self.identifier("a", 25),
            customerId=self.sometimes(
                self.identifier("c", 2000), [None, "c1", "c2"], share=0.6
            ),
            occurredAt=self.event_time(),
            settledAt=self.event_time(),
            amountCents=self.sometimes(
                self.choice([-100, -100, -110, -120, -130, -90000, 100, 5000]),
                EDGE_CASE_AMOUNTS,
            ),
            currency=self.sometimes("EUR", [None, "eur", "GBP"], share=0.2),
            balanceAfterCents=self.sometimes(
                self.randrange(-3, 3) * 100, EDGE_CASE_AMOUNTS
            ),
            balanceCurrency=self.sometimes("EUR", [None, "GBP"]),
            description=self.sometimes("rent", [*EDGE_CASE_STRINGS, "long " * 6000]),
            transactionType=self.sometimes(
                self.choice(TRANSACTION_TYPES), [*EDGE_CASE_STRINGS, "cash"]
            ),
            status=self.sometimes(self.choice(STATUSES), [None, "", "SETTLED"]),
            accountBic=self.choice(["TESTDE2A", "TESTNL2B", None]),
            counterpartyName=self.sometimes(
                "Fennel Foods",
                [*EDGE_CASE_STRINGS, "FENNEL FOO", "TILL*Fennel Foods"],
                share=0.3,
            ),
            counterpartyIban=self.sometimes(
                self.identifier("XX0", 4), ["xx00", "XX 00", "XX0ä", "xx0Ä"]
            ),
            bankReference=self.choice([None, "", "NONREF", f"r{self.randrange(60)}"]),
            eventId=self.sometimes("e", EDGE_CASE_STRINGS),
            isInternal=self.choice([True, False, None]),
        )

    def transfer(self, transfer_id: int) -> list[dict]:
        shared_fields = {
            "bankReference": f"transfer{transfer_id}",
            "isInternal": True,
            "occurredAt": self.event_time(),
        }
        cents = self.randrange(1, 5000)
        return [
            transaction(
                f"leg{transfer_id}{sign}",
                accountId=f"p{self.randrange(20)}",
                amountCents=sign * cents,
                **shared_fields,
            )
            | {"customerId": f"owner{self.randrange(400)}"}
            for sign in (-1, 1)
        ]

    def events(self, count: int) -> list[dict]:
        transactions = [self.transaction() for _ in range(count)] + [
            leg for n in range(60) for leg in self.transfer(n)
        ]
        transactions += self.choices(transactions, k=count // 10)
        seq_numbers = self.sample(range(-count, 10 * count), len(transactions))
        return self.repeated(
            [
                {"messageSeq": seq, "receivedAt": self.moment()} | row
                for seq, row in zip(seq_numbers, transactions)
            ]
        )

    def body(self, hashed: bool = False) -> str:
        fields = self.transaction()
        if hashed and self.random() < 0.9:
            fields |= {
                name: digest(str(fields[name]))
                for name in ("accountId", "customerId", "counterpartyIban")
            }
            fields |= dict.fromkeys(
                ["description", "counterpartyName", "bankReference"]
            )
        schema_drift_values = {
            "transactionId": [0, 7, "7", False, True, "false", 2**63],
            "accountId": [12, True],
            "occurredAt": [20240331, False],
            "amountCents": ["12", 1.5, 12.0, 2**63, True, [1]],
            "balanceAfterCents": ["", {"cents": 1}],
            "isInternal": ["true", 1],
            "channel": ["app", 3, None],
            "device": [
                {"kind": "phone"},
                {"Kind": "phone"},
                {"kind": 1},
                "phone",
                [{"kind": "phone"}],
            ],
            "fxRate": [1.0825, 2, "1.1", 1e-7],
            "AccountId": ["other case"],
            "note.x": ["a@b.example", "@b", "ä@b"],
        }
        fields |= {
            name: self.choice(options)
            for name, options in schema_drift_values.items()
            if self.random() < 0.07
        }
        fields = {name: value for name, value in fields.items() if self.random() > 0.03}
        text = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        return self.sometimes(
            text,
            [*INVALID_EVENT_BODIES, text[:-1], text[:40], f" \t{text}\r"],
            share=0.12,
        )

    def envelope(self) -> str:
        body = self.body()
        text = envelope(body, self.identifier("m", 400))
        invalid_envelopes = [
            *INVALID_EVENT_BODIES,
            text[:-1],
            body,
            '{"Message": null}',
            '{"Message": {"transactionId": "nested"}}',
        ]
        return self.sometimes(text, invalid_envelopes, share=0.12)

    def payloads(self, count: int) -> list[dict]:
        return [
            {
                "requestId": request_id,
                "receivedAt": self.moment(),
                "body": self.sometimes(self.body(), [None], share=0.02),
            }
            for request_id in self.sample(range(-count, count), count)
        ]

    def messages(self, envelopes: list[str]) -> list[dict]:
        bodies = self.choices(envelopes, k=len(envelopes))
        return self.repeated(
            [
                {"queueSeq": seq, "sentAt": self.moment(), "body": body}
                for seq, body in enumerate(bodies)
            ]
        )

    def records(self, envelopes: list[str]) -> list[dict]:
        return [
            {
                "recordId": f"r{seq}",
                "approximateArrivalTimestamp": self.randrange(-3, 9) * 1_800_000
                - self.randrange(2),
                "data": self.sometimes(
                    data,
                    [
                        "",
                        "====",
                        "%%%%",
                        data[:-1],
                        data[:40],
                        data + "\n",
                        f" {data}   ",
                    ],
                ),
            }
            for seq, data in enumerate(
                map(encoded, self.choices(envelopes, k=len(envelopes)))
            )
        ]

    def bronze_lines(self, num_files: int) -> list[dict]:
        lines = []
        for file_index in range(num_files):
            name = f"{self.choice(['f', 'a b', 'a+b', '100%', '_f', '.f', 'sub/f', 'day=99/f', 'ü'])}{file_index}.json"
            key = object_key(self.choice([*DAYS, "2024-02-30", "0000-00-00"]), name)
            key = self.sometimes(
                key,
                [
                    f"errors/{key}",
                    f"events/unsorted/{name}",
                    object_key("2024-3-1", name),
                ],
            )
            file_metadata = {
                "objectKey": key,
                "writtenAt": YEAR_START + timedelta(hours=12 * self.randrange(30)),
            }
            num_lines = 150 if file_index == 0 else self.randrange(1, 10)
            lines += [
                file_metadata | {"lineNo": index + 1, "line": self.body(hashed=True)}
                for index in range(num_lines)
            ]
        return self.sample(lines, len(lines))

    def notices(self, keys: list[str]) -> list[dict]:
        edge_case_keys = [
            None,
            5,
            "",
            "%zz",
            "events/x.json",
            "day=01/month=02/year=2025",
            object_key("2024-07-07", "%FF"),
        ]

        def make_body() -> str:
            notified_keys = [
                self.sometimes(quote_plus(key, "/"), edge_case_keys, share=0.2)
                for key in self.choices(keys, k=2)
            ]
            return self.sometimes(
                make_notification(0, *notified_keys)["body"],
                [*INVALID_EVENT_BODIES, '{"Records": []}', '{"Records": [1]}'],
                0.2,
            )

        return self.repeated(
            [
                {"noticeSeq": seq, "sentAt": self.moment(), "body": make_body()}
                for seq in range(len(keys))
            ]
        )

    def metrics(self, count: int) -> list[dict]:
        edge_case_values = [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            -3.0,
            1e300,
        ]
        samples = [
            {
                "sampleSeq": seq,
                "instanceId": self.choice(["host", "host", "Host", "", "h2", "h3"]),
                "sampledAt": datetime.fromtimestamp(self.randrange(-60, 120) * 60, UTC),
                "cpuPercent": self.sometimes(
                    self.choice([0.0, 2.5, 4.75, 5.0, 5.25, 7.5]), edge_case_values
                ),
            }
            for seq in range(count)
        ]
        return self.repeated(samples)

    def labels(self, events: list[dict]) -> list[dict]:
        ids = [
            event["transactionId"] or "unknown" for event in self.sample(events, 400)
        ]
        return [
            {
                "transactionId": transaction_id,
                "category": self.choice(["rent", "dining", "", None]),
            }
            for transaction_id in ids
        ]
