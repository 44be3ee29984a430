"""Routing of raw records to either the unified table or the quarantine table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quoteloom.storage.warehouse import Transaction
from quoteloom.tables import QUARANTINE, UNIFIED_COIN_SCHEMA, Table
from quoteloom.validation.formats import RecordFormat
from quoteloom.validation.records import (
    ACCEPTED,
    REJECTED,
    flatten_coin,
    has_format,
    is_valid,
    validate_records,
    verdict,
)

UNIFIED_RECORDS = Table(
    "unified_records",
    {
        "raw_id": "bigint",
        "run_id": "string",
        **UNIFIED_COIN_SCHEMA,
        "ingested_at": "timestamp",
    },
)


def route_records(
    transaction: Transaction, raw_df: DataFrame, formats: Sequence[RecordFormat]
) -> DataFrame:
    """Validate ``raw_df`` and write the unified and quarantine tables in a single pass. Return the valid records.

    In both tables, existing rows for the sources in ``formats`` are overwritten; other sources are preserved.
    """
    validated_df = flatten_coin(validate_records(raw_df, formats)).withColumn(
        "raw_json", when(~is_valid(), col("raw_json"))
    )
    staged = transaction.stage("validated_records", validated_df, verdict())
    for table, partition in ((UNIFIED_RECORDS, ACCEPTED), (QUARANTINE, REJECTED)):
        _delete_source_rows(transaction, table, formats)
        transaction.append_staged(table, staged, partition)
    return staged.part(ACCEPTED).drop("part", "bad_fields", "raw_json")


def quarantine_records(
    transaction: Transaction, raw_df: DataFrame, formats: Sequence[RecordFormat]
) -> DataFrame:
    """Like ``route_records``, but write and return only the invalid records."""
    _delete_source_rows(transaction, QUARANTINE, formats)
    return transaction.append(
        QUARANTINE, validate_records(raw_df, formats).filter(~is_valid())
    )


def _delete_source_rows(
    transaction: Transaction, table: Table, formats: Sequence[RecordFormat]
) -> None:
    if transaction.has(table):
        transaction.replace(table, transaction.read(table).filter(~has_format(formats)))
