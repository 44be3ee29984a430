"""Timeline of each coin's stored row followed by its updates, used as the input for historical queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quoteloom.tables import UNIFIED_COIN_SCHEMA

# Sort key for updates in ingestion order.
UPDATE_ORDER = ("ingested_at", "update_id")
# Sort key for timelines: the stored row comes first regardless of its timestamp, then updates in ingestion order.
TIMELINE_ORDER = ("is_update", *UPDATE_ORDER)


def build_timeline(coins: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored coins and updates in the update schema, distinguished by an ``is_update`` flag.

    Stored rows use ``updated_at`` as ``ingested_at`` and have a null ``run_id``. Updates have a null ``created_at``.
    """
    stored_coins = coins.select(
        *UNIFIED_COIN_SCHEMA,
        "created_at",
        col("updated_at").alias("ingested_at"),
        col("coin_id").alias("update_id"),
        lit(False).alias("is_update"),
    )
    return stored_coins.unionByName(
        updates.withColumn("is_update", lit(True)), allowMissingColumns=True
    )
