"""Streaming alerts. Late-arriving rows are still processed and can raise or clear an alert."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit
from pyspark.sql.streaming import StreamingQuery

from quoteloom.coins.prices import QUOTE_ORDER, filter_priced
from quoteloom.drift.layouts import (
    DEFAULT_POLICY,
    DriftPolicy,
    with_field_differences,
    with_fields,
)
from quoteloom.entities.resolution import with_canonical_symbol
from quoteloom.functions.numbers import exceeds_share, ratio, relative_change
from quoteloom.functions.times import utc_day
from quoteloom.monitoring.service_logs import get_completed_requests
from quoteloom.operators.latest import first_per_key, last_per_key
from quoteloom.storage.warehouse import Snapshot, Transaction, Warehouse
from quoteloom.streaming.sink import deduplicate_stream, start_stream
from quoteloom.streaming.windows import (
    WINDOW_BOUNDS,
    merge_window_totals,
    assign_windows,
)
from quoteloom.tables import AMOUNT_COLUMNS, MARKET, Table

_PRICE = AMOUNT_COLUMNS["current_price"]

NEW_FIELD_ALERTS = Table(
    "new_field_alerts",
    {
        "field": "string",
        "first_seen": "timestamp",
        "first_run_id": "string",
        "last_seen": "timestamp",
        "records": "bigint",
    },
    key=("field",),
)

# All windows are stored so that later rows can be added to their counts. ``active`` flags those that are alerting.
ERROR_RATE_ALERTS = Table(
    "error_rate_alerts",
    {
        **WINDOW_BOUNDS,
        "requests": "bigint",
        "errors": "bigint",
        "error_rate": "double",
        "active": "boolean",
    },
    key=tuple(WINDOW_BOUNDS),
)

CLOSING_PRICES = Table(
    "closing_prices",
    {
        "canonical_symbol": "string",
        "day": "date",
        "source": "string",
        "current_price": _PRICE,
    },
    key=("canonical_symbol", "day", "source"),
)

DIVERGENCE_ALERTS = Table(
    "divergence_alerts",
    {
        "canonical_symbol": "string",
        "day": "date",
        "source_count": "bigint",
        "min_price": _PRICE,
        "max_price": _PRICE,
        "spread": "double",
        "active": "boolean",
    },
    key=("canonical_symbol", "day"),
)


def get_active_alerts(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the alerts that have been raised and not cleared."""
    return snapshot.read(table).filter("active").drop("active")


def start_new_field_alerts(
    raw_records: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    source: str = MARKET,
    policy: DriftPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain ``NEW_FIELD_ALERTS`` with each unexpected field from ``source`` and its first occurrence."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(NEW_FIELD_ALERTS, batch_df)

    records = with_field_differences(
        with_fields(raw_records.filter(col("source") == source)), policy
    )
    new_fields = first_per_key(
        records.select(
            explode("extra_fields").alias("field"), "ingested_at", "raw_id", "run_id"
        ),
        ["field"],
        ["ingested_at", "raw_id"],
        [col("ingested_at").alias("first_seen"), col("run_id").alias("first_run_id")],
        F.max("ingested_at").alias("last_seen"),
        count("*").alias("records"),
    )
    return start_stream(
        new_fields, warehouse, NEW_FIELD_ALERTS.name, write_batch, interval
    )


def start_error_rate_alerts(
    logs: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    max_error_rate: float = 0.05,
    min_requests: int = 10,
) -> StreamingQuery:
    """Maintain ``ERROR_RATE_ALERTS`` over one-hour windows that slide every 15 minutes."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        deltas = assign_windows(
            batch_df, "logged_at", timedelta(hours=1), timedelta(minutes=15)
        ).select(
            *WINDOW_BOUNDS,
            lit(1).alias("requests"),
            col("is_error").cast("int").alias("errors")
        )
        totals = merge_window_totals(
            transaction.read(ERROR_RATE_ALERTS),
            deltas,
            {"requests": F.sum, "errors": F.sum},
        )
        requests = col("requests")
        errors = col("errors")
        is_active = (requests >= min_requests) & exceeds_share(
            errors, requests, max_error_rate
        )
        alerts = totals.withColumns(
            {"error_rate": ratio(errors, requests), "active": is_active}
        )
        transaction.upsert(ERROR_RATE_ALERTS, alerts)

    is_error = coalesce(col("status_code").between(500, 599), lit(False))
    events = get_completed_requests(logs).select(
        "log_id", "logged_at", is_error.alias("is_error")
    )
    return start_stream(
        deduplicate_stream(events),
        warehouse,
        ERROR_RATE_ALERTS.name,
        write_batch,
        interval,
    )


def start_divergence_alerts(
    updates: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    max_spread: float = 0.05,
) -> StreamingQuery:
    """Maintain ``DIVERGENCE_ALERTS``, flagging days when an entity's cross-source spread exceeds ``max_spread``.

    The stream tracks each source's closing price. Only days with updated prices are re-evaluated.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        updated_prices = transaction.upsert(CLOSING_PRICES, batch_df)
        min_price = F.min("current_price")
        max_price = F.max("current_price")
        alerts = (
            transaction.read(
                CLOSING_PRICES, updated_prices.select(*DIVERGENCE_ALERTS.key)
            )
            .groupBy(*DIVERGENCE_ALERTS.key)
            .agg(
                count("*").alias("source_count"),
                min_price.alias("min_price"),
                max_price.alias("max_price"),
                relative_change(max_price, min_price).alias("spread"),
                exceeds_share(max_price - min_price, min_price, max_spread).alias(
                    "active"
                ),
            )
        )
        transaction.upsert(DIVERGENCE_ALERTS, alerts)

    quotes = with_canonical_symbol(filter_priced(updates)).withColumn(
        "day", utc_day("last_updated")
    )
    closing_prices = last_per_key(
        quotes, CLOSING_PRICES.key, QUOTE_ORDER, ["current_price"]
    )
    return start_stream(
        closing_prices, warehouse, DIVERGENCE_ALERTS.name, write_batch, interval
    )
