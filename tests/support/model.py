"""Sequential reference implementation of parsing, validation, schema drift and ingestion, used to verify the jobs."""

import csv
import io
import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from difflib import SequenceMatcher
from fractions import Fraction

from quoteloom import tables
from tests.support.tables import read_rows

MARKET_AMOUNTS = [
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
]
EXPECTED_FIELDS = {"id", "symbol", "name", *MARKET_AMOUNTS, "last_updated"}
TIME_FIELDS = {
    "market": "last_updated",
    "csv": "timestamp",
    "rss_feed": "date_published",
    "otc_desk": "as_at",
}
POLLED_SOURCES = ("market", "csv", "rss_feed")

_AMOUNT_TYPES = {
    "current_price": (20, 8),
    "market_cap": (30, 2),
    "volume_24h": (30, 2),
    "price_change_24h": (10, 4),
}
_AMOUNT_FIELDS = {
    "market": MARKET_AMOUNTS,
    "csv": ["price", "market_cap", "volume_24h", "price_change_24h"],
}
MALFORMED = object()


def group_by(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def parse(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def get_string_field(record, name: str) -> str | None:
    value = record.get(name) if isinstance(record, dict) else None
    return value if isinstance(value, str) else None


def get_field_names(record) -> list[str]:
    return sorted(record) if isinstance(record, dict) else []


def parse_time(text: str | None, source: str) -> datetime | None:
    iso_pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    slash_formats = {r"\d{4}/\d\d/\d\d": "%Y/%m/%d", r"\d\d/\d\d/\d{4}": "%m/%d/%Y"}
    try:
        if re.fullmatch(iso_pattern, text or "", re.ASCII) and text[11:13] != "24":
            timestamp = datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        for pattern, date_format in slash_formats.items():
            if source != "rss_feed" and re.fullmatch(
                pattern + r" \d\d:\d\d:\d\d", text or "", re.ASCII
            ):
                return datetime.strptime(text, date_format + " %H:%M:%S").replace(
                    tzinfo=UTC
                )
    except ValueError:
        pass
    return None


def parse_amount(value, column: str):
    """Return the amount rounded to the column's scale, None if null or zero, or MALFORMED if invalid or too large."""
    if value is None:
        return None
    text = str(value).strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return MALFORMED
    number, (precision, scale) = Decimal(text), _AMOUNT_TYPES[column]
    if not number:
        return None
    rounded = number.quantize(
        Decimal(1).scaleb(-scale), context=Context(precision, ROUND_HALF_UP, traps=[])
    )
    return MALFORMED if rounded.is_nan() else rounded


def validate(source: str, record) -> tuple[dict | None, list[str]]:
    """Return (record in the unified schema, []) if valid, otherwise (None, invalid field names)."""
    if not isinstance(record, dict):
        return None, ["$"]
    invalid_fields = set()

    def require_string(name: str) -> str:
        if get_string_field(record, name) is None:
            invalid_fields.add(name)
        return get_string_field(record, name) or ""

    def validate_amount(name: str, value, column: str):
        parsed = parse_amount(value, column)
        if parsed is MALFORMED:
            invalid_fields.add(name)
        return parsed

    coin = {"source": source, "external_id": require_string("id")}
    coin["last_updated"] = parse_time(
        get_string_field(record, TIME_FIELDS[source]), source
    )
    if coin["last_updated"] is None:
        invalid_fields.add(TIME_FIELDS[source])
    if source == "rss_feed":
        require_string("url")
        coin |= {
            "symbol": "NEWS",
            "name": require_string("title")[:100],
            **dict.fromkeys(_AMOUNT_TYPES, Decimal(0)),
        }
        optional_fields = ("content_text", "content_html", "image")
        invalid_fields.update(
            name
            for name in optional_fields
            if not isinstance(record.get(name), str | None)
        )
        authors = record.get("authors")
        all_named = isinstance(authors, list) and all(
            get_string_field(author, "name") is not None for author in authors
        )
        if authors is not None and not all_named:
            invalid_fields.add("authors")
    elif source == "otc_desk":
        mid_price = (
            record["quote"].get("mid")
            if isinstance(record.get("quote"), dict)
            else None
        )
        coin |= {
            "symbol": require_string("ticker").upper(),
            "name": None,
            **dict.fromkeys(_AMOUNT_TYPES),
        }
        coin["current_price"] = validate_amount("quote", mid_price, "current_price")
    else:
        coin |= {
            "symbol": require_string("symbol").upper(),
            "name": require_string("name"),
        }
        for column, name in zip(_AMOUNT_TYPES, _AMOUNT_FIELDS[source]):
            coin[column] = validate_amount(name, record.get(name), column)
        if source == "csv" and "null" in record:
            invalid_fields.add("null")
    return (None, sorted(invalid_fields)) if invalid_fields else (coin, [])


def archive(data_dir: str, *sources: str) -> list[dict]:
    """Return raw rows with a parsed ``record``. Given sources, filter to them and add ``coin`` and ``bad_fields``."""
    rows = [
        row
        for row in read_rows(data_dir, tables.RAW_RECORDS)
        if not sources or row["source"] in sources
    ]
    for row in rows:
        row["record"] = parse(row["raw_json"])
        row["field_set"] = ",".join(get_field_names(row["record"]))
        if sources:
            row["coin"], row["bad_fields"] = validate(row["source"], row["record"])
    return rows


def round_half_even(number: Fraction, scale: int) -> Decimal:
    """Round half to even, returning exactly ``scale`` decimal places."""
    return Decimal(f"{round(number * 10**scale)}e-{scale}")


@dataclass
class Drift:
    """Schema drift detected in a single market record."""

    missing: list[str]
    extra: list[str]
    renames: dict[str, tuple[str, Fraction]]

    @classmethod
    def of(cls, record) -> "Drift":
        names = set(get_field_names(record))
        missing = sorted(EXPECTED_FIELDS - names)
        extra = sorted(names - EXPECTED_FIELDS)
        renames = {}
        for name in missing:
            scores = {
                candidate: similarity(name.lower(), candidate.lower())
                for candidate in extra
            }
            best_match = max(scores, key=scores.get, default=None)
            if best_match is not None and scores[best_match] >= Fraction(7, 10):
                renames[name] = (best_match, scores[best_match])
        return cls(missing, extra, renames)

    @property
    def confidence(self) -> Decimal:
        return Decimal(8 - len(self.missing) + len(self.renames)) / 8

    @property
    def warnings(self) -> list[str]:
        missing_count = len(self.missing)
        extra_count = len(self.extra)
        messages = []
        if missing_count > 4:
            messages.append(
                f"High missing field ratio: {missing_count * 12.5}% ({missing_count}/8 fields missing)"
            )
        if extra_count > 2:
            messages.append(
                f"High new field ratio: {extra_count * 12.5}% ({extra_count} unexpected fields)"
            )
        for name, (new_name, score) in self.renames.items():
            messages.append(
                f"Possible field rename: '{name}' → '{new_name}' (confidence: {round_half_even(score * 100, 1)}%)"
            )
        return messages


def similarity(left: str, right: str) -> Fraction:
    blocks = SequenceMatcher(None, left, right, autojunk=False).get_matching_blocks()
    return Fraction(2 * sum(block.size for block in blocks), len(left) + len(right))


@dataclass
class Poll:
    """A single feed poll. ``records`` holds all fetched records and ``batch`` holds only the new ones."""

    source: str
    feed: str
    polled_at: datetime
    failed: bool = False
    records: list = field(default_factory=list)
    batch: list = field(default_factory=list)
    cursor_before: int | str | None = None
    cursor_after: int | str | None = None
    pages: list[list] = field(default_factory=list)
    attempts: dict[int, set] = field(default_factory=dict)

    @property
    def key(self) -> dict:
        return {"feed": self.feed, "polled_at": self.polled_at}


def market_polls(data_dir: str) -> list[Poll]:
    polls = []
    for (feed, polled_at), rows in group_by(
        read_rows(data_dir, tables.MARKET_PAGES), "feed", "polled_at"
    ).items():
        poll = Poll(
            "market",
            feed,
            polled_at,
            cursor_after=polled_at.isoformat(timespec="microseconds"),
        )
        bodies = {}
        for row in sorted(rows, key=lambda row: row["attempt"]):
            poll.attempts.setdefault(row["page"], set()).add(row["attempt"])
            bodies[row["page"]] = (
                parse(row["body"]) if row["http_status"] == 200 else MALFORMED
            )
        while isinstance(bodies.get(len(poll.pages) + 1), list):
            poll.pages.append(bodies[len(poll.pages) + 1])
        poll.failed = bodies.get(1, MALFORMED) is MALFORMED
        poll.records = poll.batch = [record for page in poll.pages for record in page]
        polls.append(poll)
    return polls


def csv_polls(data_dir: str) -> list[Poll]:
    stored_cursors = _stored_cursors(data_dir, "csv")
    cursors = {
        feed: int(text)
        for feed, text in stored_cursors.items()
        if re.fullmatch("[0-9]{1,18}", text)
    }
    polls = []
    for feed, polled_at, row in _distinct_polls(data_dir, tables.CSV_FILES):
        content = io.StringIO((row["content"] or "").lstrip("\r\n"), newline="")
        records = list(csv.DictReader(content, restkey="null"))
        offset = cursors.get(feed, 0)
        cursors[feed] = max(offset, len(records))
        polls.append(
            Poll(
                "csv",
                feed,
                polled_at,
                False,
                records,
                records[offset:],
                offset,
                cursors[feed],
            )
        )
    return polls


def news_polls(data_dir: str) -> list[Poll]:
    cursors = _stored_cursors(data_dir, "rss_feed")
    polls = []
    for feed, polled_at, row in _distinct_polls(data_dir, tables.NEWS_POLLS):
        document = parse(row["body"]) if row["http_status"] == 200 else MALFORMED
        is_valid = isinstance(document, dict) and isinstance(
            document.get("items", []), list
        )
        poll = Poll(
            "rss_feed",
            feed,
            polled_at,
            not is_valid,
            document.get("items", []) if is_valid else [],
        )
        poll.cursor_before = cursors.get(feed, "")
        for item in poll.records:
            if (
                poll.cursor_before
                and get_string_field(item, "id") == poll.cursor_before
            ):
                break
            poll.batch.append(item)
        if poll.batch:
            cursors[feed] = get_string_field(poll.batch[0], "id") or ""
        poll.cursor_after = cursors.get(feed, "")
        polls.append(poll)
    return polls


def all_polls(data_dir: str) -> list[Poll]:
    polls = market_polls(data_dir) + csv_polls(data_dir) + news_polls(data_dir)
    return sorted(
        polls,
        key=lambda poll: (poll.polled_at, POLLED_SOURCES.index(poll.source), poll.feed),
    )


def valid_coins(poll: Poll) -> list[dict]:
    return [
        coin
        for coin, _ in (validate(poll.source, record) for record in poll.batch)
        if coin
    ]


def checkpoints_after(data_dir: str, events: list) -> list[dict]:
    """Return the checkpoints after applying events in order. Each is a poll to commit or a failed source's name."""
    state_columns = (
        "status",
        "last_cursor",
        "last_successful_run",
        "records_processed",
    )
    checkpoints = {
        (row["source"], row["feed"]): {name: row[name] for name in state_columns}
        | {"raw_rows": 0}
        for row in read_rows(data_dir, tables.CHECKPOINTS)
    }
    for event in events:
        if isinstance(event, str):
            checkpoints.update(
                {
                    key: state | {"status": "failed"}
                    for key, state in checkpoints.items()
                    if key[0] == event
                }
            )
        elif event.failed or event.batch:
            state = checkpoints.setdefault(
                (event.source, event.feed),
                dict.fromkeys(state_columns) | {"raw_rows": 0},
            )
            success_values = (
                "success",
                str(event.cursor_after),
                event.polled_at,
                len(valid_coins(event)),
            )
            state.update(
                {"status": "failed"}
                if event.failed
                else zip(state_columns, success_values)
            )
            state["raw_rows"] += len(event.batch)
    return [
        {"source": source, "feed": feed} | state
        for (source, feed), state in checkpoints.items()
    ]


def coins_after_ingestion(data_dir: str) -> list[dict]:
    coins = {
        (row["source"], row["external_id"]): row
        for row in read_rows(data_dir, tables.COINS)
    }
    for poll in all_polls(data_dir):
        for coin in valid_coins(poll):
            stored_coin = coins.setdefault(
                (poll.source, coin["external_id"]), {"created_at": poll.polled_at}
            )
            stored_coin.update(coin, updated_at=poll.polled_at)
    return [
        {name: value for name, value in coin.items() if name != "coin_id"}
        for coin in coins.values()
    ]


def _distinct_polls(
    data_dir: str, table: tables.Table
) -> list[tuple[str, datetime, dict]]:
    rows_by_poll = group_by(read_rows(data_dir, table), "feed", "polled_at")
    return [(*poll_key, rows_by_poll[poll_key][0]) for poll_key in sorted(rows_by_poll)]


def _stored_cursors(data_dir: str, source: str) -> dict[str, str]:
    rows = read_rows(data_dir, tables.CHECKPOINTS)
    return {
        row["feed"]: row["last_cursor"] or "" for row in rows if row["source"] == source
    }


def find_components_bfs(edges: list[tuple]) -> dict:
    """Map each node to (smallest node in its connected component, distance from that node)."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited = {}
    for root in sorted(neighbours):
        queue = [] if root in visited else [root]
        visited.setdefault(root, (root, 0))
        for node in queue:
            for neighbour in neighbours[node] - visited.keys():
                visited[neighbour] = (root, visited[node][1] + 1)
                queue.append(neighbour)
    return visited
