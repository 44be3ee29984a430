"""Exactly-once streaming sink for the warehouse."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from quoteloom.storage.scratch import temporary_steps
from quoteloom.storage.warehouse import Transaction, Warehouse

# Late rows are never dropped, so there is no watermark to bound the state. Keep it on disk with RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that runs ``write_batch`` in one transaction per micro-batch.

    With an ``interval`` the query runs until stopped; otherwise it ends after processing all available data.
    Progress is checkpointed in the warehouse under ``stream_name``. The batch ID is committed atomically with
    the table changes, so batches that Spark replays after a restart are detected and not written again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        transaction = warehouse.begin()
        if batch_id <= transaction.last_batch(stream_name):
            # Evaluate the replayed batch anyway, or stateful operators will not commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_steps(warehouse.spark):
            write_batch(transaction, batch_df)
        transaction.record_batch(stream_name, batch_id)
        transaction.commit()

    with _temporary_conf_defaults(stream.sparkSession, _STATE_SETTINGS):
        return start_foreach_batch(
            stream, warehouse, stream_name, commit_batch, interval
        )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    handle_batch: Callable[[DataFrame, int], None],
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query in update mode. ``handle_batch`` must be idempotent to tolerate replays."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
        .foreachBatch(handle_batch)
    )
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. Queries started in the block keep their own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
