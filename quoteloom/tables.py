"""Names, schemas and keys of the tables that the library reads and maintains."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MARKET = "market"
CSV = "csv"
NEWS = "rss_feed"
PRIMARY_SOURCE = MARKET

STARTED = "started"
SUCCESS = "success"
FAILED = "failed"

COIN_KEY = ("source", "external_id")
POLL_KEY = ("feed", "polled_at")

AMOUNT_COLUMNS = {
    "current_price": "decimal(20,8)",
    "market_cap": "decimal(30,2)",
    "volume_24h": "decimal(30,2)",
    "price_change_24h": "decimal(10,4)",
}
# Coin columns that are overwritten on every upsert.
COIN_VALUE_COLUMNS = {
    "symbol": "string",
    "name": "string",
    **AMOUNT_COLUMNS,
    "last_updated": "timestamp",
}
UNIFIED_COIN_SCHEMA = {
    "source": "string",
    "external_id": "string",
    **COIN_VALUE_COLUMNS,
}


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types and upsert key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def only(self, *names: str) -> Table:
        """Return a copy of the definition projected to the key and the given columns."""
        selected_columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name in (*self.key, *names)
        }
        return Table(self.name, selected_columns, self.key)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy of the definition with extra columns, which are read as null from files that lack them."""
        return Table(self.name, {**self.columns, **columns}, self.key)


MARKET_PAGES = Table(
    "market_pages",
    {
        "feed": "string",
        "polled_at": "timestamp",
        "page": "int",
        "attempt": "int",
        "http_status": "int",
        "body": "string",
    },
)

CSV_FILES = Table(
    "csv_files", {"feed": "string", "polled_at": "timestamp", "content": "string"}
)

NEWS_POLLS = Table(
    "news_polls",
    {
        "feed": "string",
        "polled_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
)

CHECKPOINTS = Table(
    "etl_checkpoints",
    {
        "feed": "string",
        "source": "string",
        "last_cursor": "string",
        "last_successful_run": "timestamp",
        "records_processed": "int",
        "status": "string",
        "error_message": "string",
        "updated_at": "timestamp",
    },
    key=("source", "feed"),
)

RAW_RECORDS = Table(
    "raw_coin_data",
    {
        "raw_id": "bigint",
        "run_id": "string",
        "source": "string",
        "external_id": "string",
        "raw_json": "string",
        "ingested_at": "timestamp",
    },
)

# Manually entered records with free-form timestamps.
MANUAL_ENTRIES = Table("raw_hand_entries", RAW_RECORDS.columns)

COIN_UPDATES = Table(
    "coin_updates",
    {
        "update_id": "bigint",
        "run_id": "string",
        **UNIFIED_COIN_SCHEMA,
        "ingested_at": "timestamp",
    },
)

COINS = Table(
    "coins",
    {
        "coin_id": "bigint",
        **UNIFIED_COIN_SCHEMA,
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=COIN_KEY,
)

# Base snapshot of the coins table for the update log, used when the log has already been merged.
COINS_BEFORE_UPDATES = Table("coins_before_updates", COINS.columns, COIN_KEY)

ENTITIES = Table(
    "master_entities",
    {
        "entity_id": "bigint",
        "canonical_symbol": "string",
        "canonical_name": "string",
        "entity_type": "string",
        "primary_source": "string",
        "primary_coin_id": "bigint",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("canonical_symbol",),
)

MAPPINGS = Table(
    "entity_mappings",
    {
        "source": "string",
        "external_id": "string",
        "canonical_symbol": "string",
        "is_primary": "int",
        "confidence": "decimal(5,3)",
    },
    key=COIN_KEY,
)

KNOWN_SYMBOLS = Table(
    "known_symbols", {"symbol": "string", "name": "string", "variants": "array<string>"}
)

RUNS = Table(
    "etl_runs",
    {
        "run_id": "string",
        "source": "string",
        "status": "string",
        "records_processed": "int",
        "records_failed": "int",
        "duration_seconds": "decimal(10,2)",
        "started_at": "timestamp",
        "completed_at": "timestamp",
        "error_message": "string",
    },
)

DRIFT_LOG = Table(
    "schema_drift_logs",
    {
        "drift_id": "bigint",
        "source": "string",
        "run_id": "string",
        "schema_name": "string",
        "confidence_score": "decimal(5,3)",
        "missing_fields": "array<string>",
        "extra_fields": "array<string>",
        "fuzzy_matches": "string",
        "warnings": "array<string>",
        "detected_at": "timestamp",
    },
)

QUARANTINE = Table(
    "quarantine",
    {
        "raw_id": "bigint",
        "source": "string",
        "run_id": "string",
        "external_id": "string",
        "bad_fields": "array<string>",
        "raw_json": "string",
    },
)

SERVICE_LOGS = Table(
    "service_logs",
    {
        "log_id": "bigint",
        "logged_at": "timestamp",
        "event": "string",
        "request_id": "string",
        "method": "string",
        "path": "string",
        "status_code": "int",
        "latency_ms": "decimal(10,2)",
        "source": "string",
        "run_id": "string",
    },
)

# API calls made by backfill jobs, which share rate limits with the pollers.
BACKFILL_LOGS = Table(
    "backfill_logs",
    {
        "log_id": "bigint",
        "logged_at": "timestamp",
        "event": "string",
        "source": "string",
        "run_id": "string",
    },
)
