"""Generate small test tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted JSON and CSV. Values are drawn from short lists, so
ties, duplicates and boundary values are common. Each table is skewed, with a third of its rows on one hot key.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from quoteloom import tables
from tests.support.model import MARKET_AMOUNTS
from tests.support.tables import at, write_table

SOURCES = ["market", "market", "csv", "rss_feed", "otc_desk", "Market", "", "b:ü"]
IDS = [
    *(f"coin-{n}" for n in range(40)),
    "Coin-1",
    " coin-1",
    "",
    "é",
    "\U0001f4c8" * 25,
    "\uff5e",
    "1:a",
]
SYMBOLS = [
    "QUVX",
    "quvx",
    " QUVX\t",
    "QUVX\u00a0",
    "NEWS",
    "",
    " ",
    "\u2003éx",
    "ÉX",
    "\uff5e",
    "\U0001f4c8",
    "ZELM",
]
SYMBOLS += [a + b for a in "ABCDE" for b in ["", "A", "B", "AB", "BA"]]
NAMES = [
    None,
    "",
    " ",
    "Quorvex",
    "QUORVEX ",
    "Quorvexian",
    "$QUVX up; quorvex's c++ (beta) day",
    "a.b axb",
]
NAMES += ["éQUVX quvx2", "Zelm Gold", *(f"Asset {n}" for n in range(150))]
PRICES = [
    None,
    *"0 -1 0.00000001 1 1.05 1.05000001 1.5 0.5 2 3 1000 999999999999.99999999".split(),
]
CAPS = [None, "0", "-5.50", "0.50", "1.50", "100", "100", "1" + "0" * 27 + ".25"]
DURATIONS = [
    None,
    "0",
    "0.05",
    "0.10",
    "-1",
    "1",
    "2",
    "2.01",
    "4",
    "16",
    "32.04",
    "99999999.99",
]
COUNTS = [None, 0, 0, -3, 1, 16, 25, 50, 100, 150, 151, 2000, 3001, 2**31 - 1]
LATENCIES = [None, "0", "-1", "5", "5.01", "100", "10000", "10000.01"]
LOG_SECONDS = [0, 59.999999, 60, *range(0, 40_000, 450)]
ERRORS = [
    None,
    "",
    "Timeout after 30s",
    " TIMEOUT\tafter  7s\r\nstack",
    "\nlate",
    "HTTP 503 ٣\u00a0",
]

AMOUNT_JSON_VALUES = ["1.5", "42", "-3.25", "7.9e-05", '"12.5"', "123456.789"] * 8 + [
    *(
        "null",
        "0",
        "-0.0",
        "0e5",
        '"+0"',
        '"0e99"',
        "3e-10",
        "4e13",
        "1E2",
        "1e400",
        '"1e-400"',
        '"1e-99999999"',
    ),
    *(
        '" 2.5\\t"',
        '"\\u00a07"',
        '"+.5"',
        '"5."',
        '"."',
        '""',
        '"NaN"',
        '"inf"',
        '"5d"',
        '"1,000"',
        '"1_0"',
        '"0x1"',
    ),
    *(
        '"1e"',
        '"--1"',
        '"1\\n2"',
        '"1e99999999999"',
        "true",
        "[1]",
        '{"usd":1}',
        "0.000000005",
        "-0.000000015",
    ),
    *(
        "0.005",
        "999999.99995",
        "999999.99994",
        "999999999999.999999995",
        "1234567890123456789012345678.125",
    ),
]
TIMESTAMP_STRINGS = ["2025-03-09T02:30:00Z", "2025-03-09T10:00:00.123Z"] * 12 + [
    *(
        "2025-03-09",
        "2025-03-09 02:30:00",
        "2025-03-09T10:00:00+05:30",
        "2025-03-09T23:59:59.999999-00:30",
    ),
    *(
        "2025-03-09T10:00:00+23:59",
        "2025/03/09 02:30:00",
        "03/09/2025 02:30:00",
        "2024-02-29",
        "2025-02-29",
    ),
    *(
        "",
        "10:30",
        "2025",
        "2025-3-9",
        " 2025-03-09",
        "2025-03-09\n",
        "2025-03-09T10:00",
        "2025-03-09Z",
        "now",
    ),
    *(
        "2025-03-09T24:00:00Z",
        "2025-03-09T10:00:60Z",
        "2025-03-09T10:00:00.1234567Z",
        "2025-03-09T10:00:00+24:00",
    ),
    *("2025-03-09T10:00:00+0530", "13/13/2025 00:00:00", "0000-01-01", "2025/03/09"),
]
NON_STRING_JSON_VALUES = [
    "null",
    "17",
    "-4",
    "123456789012345678901234",
    "1.5",
    "true",
    '["a"]',
    '{"id":"inner"}',
]
NON_OBJECT_JSON_VALUES = [
    "null",
    "17",
    '"withheld"',
    "[]",
    '[{"id":"a"}]',
    '"{\\"id\\":\\"a\\"}"',
]
EXTRA_FIELD_NAMES = ["logo", "rank", "é", "～", "\U0001f4c8", 'a"b', "a.b"]
RENAMED_FIELDS = {
    "current_price": ["currentPrice", "CURRENT_PRICE", "price"],
    "market_cap": ["marketCap", "market_cap_usd", "market_cap_eur"],
    "total_volume": ["volume", "TotalVolume"],
    "last_updated": ["lastUpdated", "updated_last"],
    "symbol": ["Symbol", "symbols", "sym"],
    "id": ["ID", "_id"],
}


def write_tables(folder: Path, seed: int = 7) -> None:
    generator = _EdgeCaseGenerator(seed)
    coins = generator.coins()
    for table, rows in [
        (tables.COINS, coins),
        (tables.COIN_UPDATES, generator.with_copies(generator.updates())),
        (tables.ENTITIES, generator.entities(len(coins))),
        (tables.KNOWN_SYMBOLS, _KNOWN_SYMBOLS),
        (tables.RUNS, generator.runs()),
        (tables.DRIFT_LOG, generator.drift_log()),
        (tables.SERVICE_LOGS, generator.with_copies(generator.service_logs())),
        (tables.RAW_RECORDS, generator.raw_records()),
        (tables.MARKET_PAGES, generator.with_copies(generator.market_pages())),
        (tables.CSV_FILES, generator.with_copies(generator.csv_files())),
        (tables.NEWS_POLLS, generator.with_copies(generator.news_polls())),
        (tables.CHECKPOINTS, generator.checkpoints()),
    ]:
        write_table(folder, table, generator.sample(rows, len(rows)))


_KNOWN_SYMBOLS = [
    {
        "symbol": "QUVX",
        "name": "Quorvex",
        "variants": ["quorvex", "QUVX", "quvx", None, ""],
    },
    {"symbol": "ZELM", "name": "Zelmarin", "variants": ["zelm gold", "zelm"]},
    {
        "symbol": "AB",
        "name": "Signs",
        "variants": ["c++", "(beta)", "a.b", "$", "$quvx", "\\e"],
    },
    {"symbol": "BA", "name": "", "variants": []},
]


class _EdgeCaseGenerator(Random):
    def hot(self, values: list):
        """Simulate a hot key: return the first value with probability 1/3, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def time(self):
        day = self.choice(
            [
                "01-15",
                "02-01",
                "02-28",
                "03-01",
                "03-09",
                "03-11",
                "03-12",
                "03-24",
                "03-30",
                "03-31",
            ]
        )
        return at(f"2025-{day}") + timedelta(
            seconds=self.choice([0, 0, -1e-6, 1e-6, 3600, 3600.5, -3600, 40_000])
        )

    def run_id(self) -> str:
        return self.hot([f"run-{n}" for n in range(0, 420, 7)])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )

    def coin_values(self) -> dict:
        return {
            "symbol": self.hot(SYMBOLS),
            "name": self.choice(NAMES[:10] if self.random() < 0.6 else NAMES),
            "current_price": self.choice(PRICES),
            "market_cap": self.choice(CAPS),
            "volume_24h": self.choice(CAPS),
            "price_change_24h": self.choice([None, "-1.5"]),
            "last_updated": self.time(),
        }

    def coins(self) -> list[dict]:
        keys = sorted({(self.choice(SOURCES), self.choice(IDS)) for _ in range(400)})
        return [
            {
                "coin_id": coin_id,
                "source": source,
                "external_id": external_id,
                **self.coin_values(),
            }
            | {"created_at": self.time(), "updated_at": self.time()}
            for coin_id, (source, external_id) in enumerate(
                self.sample(keys, len(keys))
            )
        ]

    def updates(self) -> list[dict]:
        rows = []
        for index in range(700):
            is_hot = self.random() < 1 / 3
            source, external_id = (
                ("market", IDS[0])
                if is_hot
                else (self.choice([*SOURCES, "new"]), self.choice(IDS))
            )
            stable_identity = (
                {"symbol": "QUVX", "name": None}
                if is_hot and self.random() < 0.9
                else {}
            )
            rows.append(
                {
                    "update_id": index - 5,
                    "run_id": self.run_id(),
                    "source": source,
                    "external_id": external_id,
                }
                | {**self.coin_values(), **stable_identity, "ingested_at": self.time()}
            )
        return [
            *rows,
            rows[-1]
            | {
                "update_id": 10**12,
                "source": "joined_late",
                "ingested_at": at("2025-03-20"),
            },
        ]

    def entities(self, coin_count: int) -> list[dict]:
        symbols = sorted(
            {symbol.upper().strip() for symbol in SYMBOLS} - {"ZELM", "BA", "C", "EA"}
            | {"UNUSED"}
        )
        return [
            {
                "entity_id": entity_id,
                "canonical_symbol": symbol,
                "canonical_name": self.choice(
                    ["Alpha", " alpha", "Alpine", "Alphas", "lp", " "]
                ),
                "entity_type": self.choice([None, "cryptocurrency"]),
                "primary_source": self.choice(SOURCES),
                "primary_coin_id": self.choice(
                    [None, 10**6, 3, *self.sample(range(coin_count), 5)]
                ),
                "created_at": self.time(),
                "updated_at": self.time(),
            }
            for entity_id, symbol in enumerate(symbols)
        ]

    def runs(self) -> list[dict]:
        rows = [
            {
                "run_id": f"run-{index}",
                "source": self.hot(SOURCES),
                "status": self.choice(
                    ["success"] * 5 + ["failed", "failed", "started", "Success", ""]
                ),
                "records_processed": self.choice(COUNTS),
                "records_failed": self.choice([None, 0, 2]),
                "duration_seconds": self.choice(DURATIONS),
                "error_message": self.choice(ERRORS),
                "started_at": self.time(),
                "completed_at": self.choice([None, self.time(), self.time()]),
            }
            for index in range(400)
        ]
        late_success = {
            "status": "success",
            "started_at": at("2025-03-20"),
            "completed_at": at("2025-03-20T00:30"),
        }
        return [
            *rows,
            {
                "run_id": "never",
                "source": "never_succeeded",
                "status": "failed",
                "started_at": at("2025-01-02"),
            },
            {"run_id": "late", "source": "succeeded_late", **late_success},
        ]

    def drift_log(self) -> list[dict]:
        array_values = [None, [], ["b", "a", None]]
        rows = [
            {
                "drift_id": drift_id,
                "source": self.hot(SOURCES),
                "run_id": self.choice([None, self.run_id()]),
                "schema_name": "market_schema",
                "confidence_score": self.choice(
                    [None, "0", "0.125", "0.799", "0.8", "1"]
                ),
                **{
                    name: self.choice(array_values)
                    for name in ("missing_fields", "extra_fields", "warnings")
                },
                "detected_at": self.time(),
            }
            for drift_id in range(300)
        ]
        return [
            *rows,
            {
                "drift_id": -1,
                "source": "unscored",
                "schema_name": "",
                "detected_at": at("2025-01-01"),
            },
        ]

    def service_logs(self) -> list[dict]:
        return [
            {
                "log_id": log_id,
                "logged_at": at("2025-03-09T05:00")
                + timedelta(seconds=self.hot(LOG_SECONDS)),
                "event": self.choice(
                    [
                        "request_completed",
                        "request_completed",
                        "source_call",
                        "source_throttled",
                    ]
                ),
                "path": self.hot(["/data", "/Data", "/data/", "unknown", "", None]),
                "status_code": self.choice([200] * 30 + [None, 0, 499, 500, 599, 600]),
                "latency_ms": self.choice([*LATENCIES, self.randrange(900)]),
                "source": self.choice(["market", "rss_feed", "csv", None]),
                "run_id": self.choice([None, self.run_id()]),
            }
            for log_id in range(1500)
        ]

    def text_json(self, values: list) -> str:
        if self.random() < 0.04:
            return self.choice(NON_STRING_JSON_VALUES)
        return json.dumps(self.hot(values), ensure_ascii=self.random() < 0.5)

    def object_json(self, fields: dict[str, str]) -> str:
        drop_rate = self.choice([0, 0, 0, 0, 0, 0.1, 0.7])
        entries = [
            f"{json.dumps(name)}: {value}"
            for name, value in fields.items()
            if self.random() >= drop_rate
        ]
        return "{" + ",".join(self.sample(entries, len(entries))) + "}"

    def coin_json(self, amount_fields: list[str], time_field: str) -> dict[str, str]:
        string_fields = {
            "id": IDS,
            "symbol": SYMBOLS,
            "name": NAMES[1:10],
            time_field: TIMESTAMP_STRINGS,
        }
        return {
            name: self.text_json(values) for name, values in string_fields.items()
        } | {name: self.choice(AMOUNT_JSON_VALUES) for name in amount_fields}

    def market_json(self) -> str:
        if self.random() < 0.04:
            return self.choice(NON_OBJECT_JSON_VALUES)
        fields = self.coin_json(MARKET_AMOUNTS, "last_updated")
        for old_name in self.sample(
            sorted(RENAMED_FIELDS), self.choice([0, 0, 0, 0, 1, 2])
        ):
            value = fields.pop(old_name)
            fields |= dict.fromkeys(
                self.sample(RENAMED_FIELDS[old_name], self.choice([1, 1, 2])), value
            )
        for extra_name in self.sample(EXTRA_FIELD_NAMES, self.choice([0, 0, 0, 2, 3])):
            fields[extra_name] = self.choice(NON_STRING_JSON_VALUES)
        return self.object_json(fields)

    def csv_json(self) -> str:
        fields = self.coin_json(
            ["price", "market_cap", "volume_24h", "price_change_24h"], "timestamp"
        )
        return self.object_json(
            fields | self.choice([{}] * 9 + [{"null": '["x"]'}, {"null": "null"}])
        )

    def news_json(self) -> str:
        if self.random() < 0.04:
            return self.choice(NON_OBJECT_JSON_VALUES)
        authors = [
            '[{"name":"A"},{"name":"A","url":1}]',
            "[]",
            "null",
            '[{"name":""}]',
        ] * 5
        authors += [
            '[{"name":1}]',
            "[null]",
            '["A"]',
            '{"name":"A"}',
            '"A"',
            '[{"name":"A"},{}]',
            '[{"Name":"A"}]',
        ]
        string_fields = {
            "id": ["n1", "n2", "n3", "n4", "n5", "", "N1"],
            "url": ["https://news.example/a", ""],
            "title": ["\U0001f4c8" * 120, " padded ", ""],
            "date_published": TIMESTAMP_STRINGS,
            "content_text": ["é" * 600, "", None, "short"],
            "content_html": ["<p>}</p>", None],
            "image": ["", None, "https://news.example/a.png"],
        }
        fields = {
            name: self.text_json(values) for name, values in string_fields.items()
        }
        return self.object_json(fields | {"authors": self.choice(authors)})

    def otc_json(self) -> str:
        quote = self.choice(
            [f'{{"mid":{self.choice(AMOUNT_JSON_VALUES)}}}'] * 6
            + ["{}", "null", "5", '[{"mid":1}]']
        )
        string_fields = {"id": IDS, "ticker": SYMBOLS, "as_at": TIMESTAMP_STRINGS}
        return self.object_json(
            {name: self.text_json(values) for name, values in string_fields.items()}
            | {"quote": quote}
        )

    def maybe_corrupted(self, text: str) -> str:
        corrupted = [
            text[:-1],
            text + " x",
            text + "]",
            text + text,
            text + ",1",
            text.replace('"', "'"),
            "",
            "<html>",
        ]
        return (
            self.choice(corrupted + [f" {text}\n"] * 4)
            if self.random() < 0.12
            else text
        )

    def raw_records(self) -> list[dict]:
        generators = dict(
            market=self.market_json,
            csv=self.csv_json,
            rss_feed=self.news_json,
            otc_desk=self.otc_json,
        )
        rows = []
        for raw_id in range(1500):
            source = self.hot([*generators, "Market"])
            payload = self.maybe_corrupted(generators[source.lower()]())
            rows.append(
                {
                    "raw_id": raw_id,
                    "run_id": self.run_id(),
                    "source": source,
                    "external_id": "noted",
                }
                | {"raw_json": payload, "ingested_at": self.time()}
            )
        return rows

    def polls(self, feed_prefix: str) -> list[dict]:
        feeds = [f"{feed_prefix}-{n}" for n in range(7)]
        polls = {(self.hot(feeds), self.randrange(48)) for _ in range(70)}
        return [
            {"feed": feed, "polled_at": at("2025-03-31") + timedelta(hours=hour)}
            for feed, hour in sorted(polls)
        ]

    def answer(self, body: str) -> dict:
        status = self.choice([200] * 14 + [None, 500])
        return {
            "http_status": status,
            "body": None if self.random() < 0.03 else self.maybe_corrupted(body),
        }

    def market_pages(self) -> list[dict]:
        rows = []
        for poll in self.polls("list"):
            for page in self.choice(
                [[1], [1, 2], [1, 2, 3], range(1, 9), [2], [1, 3], [0, 1, 2], [-1]]
            ):
                for attempt in self.choice([[1], [1], [1, 2], [1, 3]]):
                    records = ",".join(
                        self.market_json() for _ in range(self.randrange(5))
                    )
                    body = self.choice(
                        [f"[{records}]"] * 15 + ['{"notice":"later"}', "null"]
                    )
                    rows.append(
                        {**poll, "page": page, "attempt": attempt, **self.answer(body)}
                    )
        return rows

    def csv_line(self, header: list[str]) -> str:
        names = ["A", "", 'say "hi", twice', "two\r\n\nlines", '"']
        values = {
            "id": IDS,
            "symbol": SYMBOLS,
            "name": names,
            "timestamp": TIMESTAMP_STRINGS,
        }
        cells = [
            self.hot(values.get(name, ["1.5"] * 20 + ["", "0", " 2 ", "1,000", "x"]))
            for name in header
        ]
        cells = self.choice(
            [cells] * 10 + [cells[:-1], cells[:2], [*cells, ""], [*cells, "a", "b"]]
        )
        needs_quotes = [
            any(char in cell for char in ',"\n') or self.random() < 0.1
            for cell in cells
        ]
        return ",".join(
            '"' + cell.replace('"', '""') + '"' if quote else cell
            for cell, quote in zip(cells, needs_quotes)
        )

    def csv_files(self) -> list[dict]:
        headers = [
            [
                "id",
                "symbol",
                "name",
                "price",
                "market_cap",
                "volume_24h",
                "price_change_24h",
                "timestamp",
            ],
            ["timestamp", "name", "symbol", "id", "desk", "price"],
            ["id", "symbol", "name", "Price", "timestamp"],
            ["symbol", " id", "name", "timestamp"],
        ]
        lines_by_feed, rows = {}, []
        for poll in self.polls("file"):
            header = headers[int(poll["feed"][-1]) % len(headers)]
            lines = lines_by_feed.setdefault(poll["feed"], [",".join(header)])
            lines += [
                self.choice([self.csv_line(header)] * 6 + [""])
                for _ in range(self.randrange(5))
            ]
            line_end = self.choice(["\n", "\r\n"])
            content = line_end.join(lines)
            corrupted = [
                None,
                "",
                lines[0],
                line_end.join(lines[:3]),
                line_end + content,
            ]
            rows.append(
                {
                    **poll,
                    "content": self.choice(
                        [content, content + line_end] * 6 + corrupted
                    ),
                }
            )
        return rows

    def news_polls(self) -> list[dict]:
        rows = []
        for poll in self.polls("news"):
            items = ",".join(self.news_json() for _ in range(self.randrange(6)))
            body = self.choice(
                [f'{{"items":[{items}]}}'] * 20
                + ["{}", '{"items":null}', '{"items":{}}', f"[{items}]"]
            )
            rows.append({**poll, **self.answer(body)})
        return rows

    def checkpoints(self) -> list[dict]:
        cursors = {
            ("list", "market"): ["2025-03-30T00:00:00.000000+00:00", None],
            ("file", "csv"): ["002", "9" * 18, "9" * 19, "3\n", None],
            ("news", "rss_feed"): ["n1", "n2", "", None, "gone"],
        }
        rows = [
            {"feed": f"{feed_prefix}-{index}", "source": source, "last_cursor": cursor}
            for (feed_prefix, source), values in cursors.items()
            for index, cursor in enumerate(values)
        ]
        rows += [
            {"feed": "file-5", "source": "rss_feed", "last_cursor": "4"},
            {"feed": "idle", "source": "unpolled"},
        ]
        return [
            row
            | {
                "status": self.choice([None, "success", "failed", "running"]),
                "records_processed": self.choice(COUNTS),
            }
            | {
                "last_successful_run": self.choice([None, self.time()]),
                "updated_at": self.time(),
            }
            for row in rows
        ]
