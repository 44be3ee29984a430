"""Tables maintained from the stream of normalized records, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom import defaults
from quoteloom.coins.timeline import UPDATE_ORDER
from quoteloom.functions.text import surrogate_id
from quoteloom.functions.times import to_micros, micros_between
from quoteloom.operators.latest import last_per_key
from quoteloom.storage.scratch import materialize
from quoteloom.storage.warehouse import Transaction, Warehouse
from quoteloom.streaming.sink import deduplicate_stream, start_stream
from quoteloom.streaming.windows import (
    WINDOW_BOUNDS,
    merge_window_totals,
    assign_windows,
)
from quoteloom.tables import (
    COIN_KEY,
    COIN_VALUE_COLUMNS,
    COINS,
    UNIFIED_COIN_SCHEMA,
    Table,
)

# The coins table plus metadata for out-of-order upserts: the ID of the update that supplied the coin's values,
# and whether the stream created the coin, in which case an earlier update can still backdate ``created_at``.
STREAMED_COINS = COINS.with_columns(
    last_update_id="bigint", created_by_stream="boolean"
)

DISTINCT_RECORDS = Table("distinct_records", UNIFIED_COIN_SCHEMA)

INGEST_VOLUME = Table(
    "ingest_volume",
    {
        "source": "string",
        **WINDOW_BOUNDS,
        "updates": "bigint",
        "unpriced": "bigint",
        "delayed": "bigint",
        "newest_update": "timestamp",
    },
    key=("source", *WINDOW_BOUNDS),
)


def start_coin_upserts(
    updates: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Upsert each coin's latest update by ingestion time into ``STREAMED_COINS``, which holds all the state."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        audit_cols = [
            col("ingested_at").alias("updated_at"),
            col("update_id").alias("last_update_id"),
        ]
        first_ingested_at = F.min("ingested_at").alias("created_at")
        latest = last_per_key(
            batch_df,
            COIN_KEY,
            UPDATE_ORDER,
            [*COIN_VALUE_COLUMNS, *audit_cols],
            first_ingested_at,
        )
        incoming = materialize(latest).withColumn("created_by_stream", lit(True))
        existing = transaction.read(STREAMED_COINS, incoming.select(*COIN_KEY))

        pre_stream_created_at = F.min(
            when(isnull("created_by_stream"), col("created_at"))
        )
        merged = last_per_key(
            existing.unionByName(incoming, allowMissingColumns=True),
            COIN_KEY,
            [col("last_update_id").isNotNull(), "updated_at", "last_update_id"],
            [*COIN_VALUE_COLUMNS, "updated_at", "last_update_id"],
            coalesce(F.min("coin_id"), surrogate_id(*COIN_KEY)).alias("coin_id"),
            coalesce(pre_stream_created_at, F.min("created_at")).alias("created_at"),
            when(pre_stream_created_at.isNull(), True).alias("created_by_stream"),
        )
        transaction.upsert(STREAMED_COINS, merged)

    return start_stream(updates, warehouse, "coin_upserts", write_batch, interval)


def start_deduplication(
    updates: DataFrame, warehouse: Warehouse, interval: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate records by content and append each first occurrence to ``DISTINCT_RECORDS``."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(DISTINCT_RECORDS, batch_df)

    records = deduplicate_stream(updates.select(*UNIFIED_COIN_SCHEMA))
    return start_stream(
        records, warehouse, DISTINCT_RECORDS.name, write_batch, interval
    )


def start_volume_tracking(
    updates: DataFrame,
    warehouse: Warehouse,
    interval: timedelta | None = None,
    max_delay: timedelta = defaults.POLL_INTERVAL,
) -> StreamingQuery:
    """Maintain ``INGEST_VOLUME`` with total, unpriced and delayed update counts per source and UTC day."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        deltas = assign_windows(batch_df, "ingested_at", timedelta(days=1)).select(
            *INGEST_VOLUME.key,
            lit(1).alias("updates"),
            col("unpriced").cast("int"),
            (micros_between("last_updated", "ingested_at") > to_micros(max_delay))
            .cast("int")
            .alias("delayed"),
            col("last_updated").alias("newest_update"),
        )
        agg_funcs = {
            "updates": F.sum,
            "unpriced": F.sum,
            "delayed": F.sum,
            "newest_update": F.max,
        }
        transaction.upsert(
            INGEST_VOLUME,
            merge_window_totals(transaction.read(INGEST_VOLUME), deltas, agg_funcs),
        )

    is_unpriced = isnull("current_price").alias("unpriced")
    events = updates.select(
        "update_id", "source", "ingested_at", "last_updated", is_unpriced
    )
    return start_stream(
        deduplicate_stream(events), warehouse, INGEST_VOLUME.name, write_batch, interval
    )
