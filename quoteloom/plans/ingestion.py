"""Ingest each source's pending polls in a separate transaction.

Each attempt is first recorded as started. The pending polls are then read from the stored cursors, validated and
staged in a single write. The staged files back the raw archive, the update log (accepted records) and the
quarantine (rejected records). The remaining tables are derived from the narrow columns of those files:

    staged records --+-- drift log
                     +-- coins -- entity mappings
                     +-- master entities
                     +-- checkpoints
                     +-- runs

Nothing is visible until the transaction commits, so records and cursors are updated atomically. If any step fails,
only the failure is committed. Cost scales with batch size: stored tables are scanned for the batch's source and
keys, and are never rewritten.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from quoteloom.coins.upsert import apply_updates
from quoteloom.drift.layouts import DEFAULT_POLICY, DriftPolicy
from quoteloom.drift.reports import DRIFT_ENTRIES, build_log_entries
from quoteloom.entities.merging import ALIASES, resolve_symbol_aliases
from quoteloom.entities.resolution import (
    ENTITY_KEY,
    create_entities_from_ingested,
    with_mapping_columns,
    with_canonical_symbol,
)
from quoteloom.functions.documents import field_names
from quoteloom.operators.concurrency import run_concurrently
from quoteloom.plans import ledger
from quoteloom.plans.faults import (
    COMMIT,
    ENTITY_STEP,
    READ,
    InjectedFault,
    WorkerStopped,
)
from quoteloom.plans.ledger import ATTEMPTS, FEED_CHECKPOINTS, POLL_RUNS, Attempt
from quoteloom.sources.connectors import CONNECTORS, Connector
from quoteloom.sources.deliveries import RAW_ARCHIVE, build_deliveries
from quoteloom.sources.stored import bootstrap_tables
from quoteloom.storage.scratch import materialize, materialize_counting, temporary_steps
from quoteloom.storage.warehouse import (
    Snapshot,
    StagedRows,
    Transaction,
    Warehouse,
    empty_table,
)
from quoteloom.tables import (
    CHECKPOINTS,
    COIN_KEY,
    COIN_UPDATES,
    COIN_VALUE_COLUMNS,
    COINS,
    COINS_BEFORE_UPDATES,
    ENTITIES,
    FAILED,
    KNOWN_SYMBOLS,
    MAPPINGS,
    QUARANTINE,
    STARTED,
    SUCCESS,
    Table,
)
from quoteloom.validation.records import (
    ACCEPTED,
    REJECTED,
    flatten_coin,
    validate_documents,
    verdict,
)

logger = logging.getLogger(__name__)

# The state an ingestion starts from. A new warehouse bootstraps these tables from existing data or leaves them empty.
STATE_TABLES = (CHECKPOINTS, COINS, ENTITIES, KNOWN_SYMBOLS)
OUTPUT_TABLES = (
    RAW_ARCHIVE,
    COIN_UPDATES,
    QUARANTINE,
    DRIFT_ENTRIES,
    MAPPINGS,
    POLL_RUNS,
    ATTEMPTS,
)

# Order by poll time first so that the result does not depend on batch boundaries.
_ARRIVAL_ORDER = ("ingested_at", "feed", "ordinal")
_WITHOUT_RECORD = "without_record"

# The only columns a batch needs from the stored coins and entities.
_COIN_IDENTITIES = COINS.only(
    *(name for name in COINS.columns if name not in COIN_VALUE_COLUMNS)
)
_ENTITY_KEYS = ENTITIES.only(*ENTITY_KEY)

# A supplier reads a landing table in any number of batches and calls the handler once per batch.
BatchHandler = Callable[[DataFrame], None]
BatchSupplier = Callable[[Table, BatchHandler], None]


def single_batch_supplier(reader: Callable[[Table], DataFrame]) -> BatchSupplier:
    """Return a supplier that passes the output of ``reader`` to the handler as a single batch."""
    return lambda table, handler: handler(reader(table))


def open_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open the target warehouse, bootstrapping a new one from the state tables in ``data_dir``."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        bootstrap_tables(transaction, data_dir, *STATE_TABLES)
        if not transaction.has(COINS_BEFORE_UPDATES):
            transaction.keep_version(COINS, under=COINS_BEFORE_UPDATES)
        transaction.declare(*OUTPUT_TABLES)
    return warehouse


class SourceError(RuntimeError):
    """Raised when one or more sources fail to ingest. The failures are recorded and the polls remain pending."""

    def __init__(self, errors: Mapping[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{source}: {error}" for source, error in errors.items())
        )
        self.errors = dict(errors)


@dataclass(frozen=True)
class Ingestion:
    """An ingestion pipeline, configured with ordered connectors, a drift policy, a clock and any faults to inject.

    With ``overlap_sources``, sources run concurrently and wait for the previous source only to create entities and
    to commit. The result is the same.
    """

    connectors: Sequence[Connector] = CONNECTORS
    drift_policy: DriftPolicy = DEFAULT_POLICY
    overlap_sources: bool = False
    clock: Callable[[], datetime] = lambda: datetime.now(UTC)
    faults: Sequence[InjectedFault] = ()

    def run(
        self, warehouse: Warehouse, supplier: BatchSupplier
    ) -> dict[str, Exception]:
        """Ingest every source, skipping polls that are already committed, and return any errors keyed by source.

        A source that raises does not stop the others. It gets a failed run record and its checkpoints are marked
        as failed.
        """
        futures = {}
        previous = None
        initial_snapshot = warehouse.snapshot()
        with temporary_steps(warehouse.spark), ThreadPoolExecutor(
            len(self.connectors)
        ) as pool:
            for connector in self.connectors:
                source_ingestion = _SourceIngestion(
                    self, warehouse, initial_snapshot, connector, previous
                )
                thread_target = inheritable_thread_target(warehouse.spark)(
                    source_ingestion.attend
                )
                previous = futures[connector.source] = pool.submit(
                    thread_target, supplier
                )
        return {
            source: error
            for source, future in futures.items()
            if (error := future.result())
        }


class _SourceIngestion:
    """Ingests one source, with one attempt per batch, or a single empty attempt if no batch is supplied."""

    def __init__(
        self,
        settings: Ingestion,
        warehouse: Warehouse,
        snapshot: Snapshot,
        connector: Connector,
        previous: Future | None,
    ) -> None:
        self._settings = settings
        self._warehouse = warehouse
        self._connector = connector
        self._previous = previous
        self._outset = snapshot
        self._is_own = col("source") == connector.source
        self._attempt: Attempt | None = None
        self._started_record = ""

    def attend(self, supplier: BatchSupplier) -> Exception | None:
        if not self._settings.overlap_sources:
            self._wait_for_turn()
        self._start()
        try:
            supplier(self._connector.landing, self._ingest)
            if self._attempt:
                self._succeed(self._warehouse.begin())
        except WorkerStopped:
            raise
        except Exception as error:
            logger.exception("Could not ingest source %s", self._connector.source)
            self._fail(f"{type(error).__name__}: {error}")
            return error
        finally:
            self._wait_for_turn()
        return None

    def _ingest(self, landing_df: DataFrame) -> None:
        self._start()
        self._before(READ)
        transaction = self._warehouse.begin()
        pending_polls = ledger.get_pending_polls(
            landing_df, transaction.read(POLL_RUNS), self._connector.source
        )
        if pending_polls is None:
            self._succeed(transaction)
            return
        staged = self._stage(transaction, pending_polls)
        updates = staged.part(ACCEPTED)
        materialize_steps = [
            partial(materialize, ledger.build_poll_runs(staged.rows)),
            partial(materialize, self._stored_coins(transaction, updates)),
            partial(
                materialize_counting, self._unclaimed_symbols(transaction, updates)
            ),
        ]
        runs, stored_coins, (new_symbols, new_symbol_count) = run_concurrently(
            transaction.spark, materialize_steps
        )
        if new_symbol_count == 0:
            # The optimizer cannot tell that a file is empty and would still scan the other side of each join.
            new_symbols = new_symbols.limit(0)
        write_steps = [
            partial(self._upsert_coins, transaction, updates, stored_coins),
            partial(
                self._found_entities, transaction, updates, stored_coins, new_symbols
            ),
            partial(self._advance_checkpoints, transaction, runs),
        ]
        if self._connector.source in self._settings.drift_policy.expected_fields:
            write_steps.append(partial(self._log_drift, transaction, staged))
        run_concurrently(transaction.spark, write_steps)
        self._succeed(transaction, runs)

    def _stage(self, transaction: Transaction, landing_df: DataFrame) -> StagedRows:
        """Split payloads into records, validate them, extract their field names and stage the result."""
        deliveries = build_deliveries(
            self._connector.fetch(landing_df, transaction.read(CHECKPOINTS))
        )
        validated = validate_documents(deliveries, [self._connector.format])
        fields = when(
            self._settings.drift_policy.is_registered(), field_names("document")
        )
        records = flatten_coin(
            validated.withColumns({"fields": fields, "update_id": col("raw_id")})
        )
        partition = when(col("ordinal").isNull(), _WITHOUT_RECORD).otherwise(verdict())
        staged = transaction.stage(
            f"deliveries/{self._connector.source}", records, partition
        )
        transaction.append_staged(RAW_ARCHIVE, staged, ACCEPTED, REJECTED)
        transaction.append_staged(COIN_UPDATES, staged, ACCEPTED)
        transaction.append_staged(QUARANTINE, staged, REJECTED)
        return staged

    def _stored_coins(self, transaction: Transaction, updates: DataFrame) -> DataFrame:
        """Read the ids and timestamps of the stored coins being updated, skipping the values to be overwritten."""
        # Spark infers this filter for only some uses of the keys. Applying it explicitly lets them all share one scan.
        keys = updates.filter(self._is_own).select(*COIN_KEY)
        return transaction.read(_COIN_IDENTITIES, keys).filter(self._is_own)

    def _unclaimed_symbols(
        self, transaction: Transaction, updates: DataFrame
    ) -> DataFrame:
        """Return each incoming ``canonical_symbol`` that has no entity in the initial snapshot."""
        canonicalized = with_canonical_symbol(
            _resolve_symbol_aliases(updates, transaction)
        )
        # Every accepted record has a symbol, but the explicit null filter lets both uses below share one scan.
        symbols = (
            canonicalized.filter(isnotnull("canonical_symbol"))
            .select(*ENTITY_KEY)
            .distinct()
        )
        # Rebalance the matches so that no task holds the sort buffers of both the lookup and the next join.
        existing = self._outset.read(_ENTITY_KEYS, symbols).hint(
            "rebalance", *ENTITY_KEY
        )
        return symbols.join(existing, ENTITY_KEY, "left_anti")

    def _advance_checkpoints(self, transaction: Transaction, runs: DataFrame) -> None:
        stored = transaction.read(FEED_CHECKPOINTS).filter(self._is_own)
        updated = ledger.advance_checkpoints(
            stored, runs, self._settings.clock(), self._connector.cursor_counts_rows
        )
        transaction.upsert(FEED_CHECKPOINTS, updated)

    def _log_drift(self, transaction: Transaction, staged: StagedRows) -> None:
        transaction.append(
            DRIFT_ENTRIES,
            build_log_entries(
                staged.part(ACCEPTED, REJECTED), self._settings.drift_policy
            ),
        )

    def _upsert_coins(
        self, transaction: Transaction, updates: DataFrame, stored_coins: DataFrame
    ) -> None:
        """Upsert the latest record for each coin, along with its entity mapping."""
        stored_coins = empty_table(transaction.spark, COINS).unionByName(
            stored_coins, allowMissingColumns=True
        )
        upserted = transaction.upsert(
            COINS, apply_updates(stored_coins, updates, _ARRIVAL_ORDER)
        )
        transaction.upsert(
            MAPPINGS,
            with_mapping_columns(_resolve_symbol_aliases(upserted, transaction)),
        )

    def _found_entities(
        self,
        transaction: Transaction,
        updates: DataFrame,
        coins: DataFrame,
        new_symbols: DataFrame,
    ) -> None:
        """Create an entity for each of ``new_symbols``. Only the updates for those symbols need sorting.

        The entity comes from the earliest poll across all sources, regardless of batch boundaries. This step therefore
        waits for the preceding sources and overwrites their new entities where this source saw the symbol earlier.
        """
        self._wait_for_turn()
        self._before(ENTITY_STEP)
        updates = with_canonical_symbol(
            _resolve_symbol_aliases(updates, transaction)
        ).join(new_symbols, ENTITY_KEY, "left_semi")
        existing = empty_table(transaction.spark, ENTITIES)
        known_symbols = self._outset.read(KNOWN_SYMBOLS)
        new_entities = create_entities_from_ingested(
            updates, _ARRIVAL_ORDER, coins, existing, known_symbols
        )
        if self._previous:
            committed = self._warehouse.snapshot().written_since(self._outset, ENTITIES)
            committed = committed.select(
                col("canonical_symbol").alias("taken"),
                col("created_at").alias("taken_at"),
            )
            already_exists = (col("canonical_symbol") == col("taken")) & (
                col("created_at") >= col("taken_at")
            )
            new_entities = new_entities.join(committed, already_exists, "left_anti")
        transaction.upsert(ENTITIES, new_entities)

    def _start(self) -> None:
        """Record a new attempt as started, unless one is already in progress."""
        if self._attempt is None:
            attempt = Attempt(self._connector.source, self._settings.clock())
            transaction = self._warehouse.begin()
            self._started_record = transaction.write(
                ATTEMPTS, attempt.record(transaction.spark, STARTED, None)
            )
            for table in (ATTEMPTS, POLL_RUNS):
                transaction.attach(table, self._started_record)
            transaction.merge()
            self._attempt = attempt

    def _succeed(self, transaction: Transaction, runs: DataFrame | None = None) -> None:
        completed_at = self._settings.clock()
        writes = [
            partial(
                transaction.append,
                ATTEMPTS,
                self._attempt.record(transaction.spark, SUCCESS, completed_at),
            )
        ]
        if runs is not None:
            writes.append(
                partial(
                    transaction.append,
                    POLL_RUNS,
                    self._attempt.timed(runs, completed_at),
                )
            )
        run_concurrently(transaction.spark, writes)
        self._wait_for_turn()
        # An injected fault must fire even if its step was skipped because there were no pending polls.
        self._before(READ, ENTITY_STEP, COMMIT)
        self._finish(transaction)

    def _fail(self, error: str) -> None:
        self._start()
        transaction = self._warehouse.begin()
        completed_at = self._settings.clock()
        record = transaction.write(
            ATTEMPTS,
            self._attempt.record(transaction.spark, FAILED, completed_at, error),
        )
        for table in (ATTEMPTS, POLL_RUNS):
            transaction.attach(table, record)
        try:
            stored = transaction.read(FEED_CHECKPOINTS).filter(self._is_own)
            transaction.upsert(
                FEED_CHECKPOINTS,
                ledger.mark_checkpoints_failed(stored, error, completed_at),
            )
        except Exception:
            logger.exception(
                "Could not mark the checkpoints of source %s as failed",
                self._connector.source,
            )
        self._finish(transaction)

    def _finish(self, transaction: Transaction) -> None:
        for table in (ATTEMPTS, POLL_RUNS):
            transaction.detach(table, self._started_record)
        transaction.merge()
        self._attempt = None

    def _wait_for_turn(self) -> None:
        if self._previous:
            self._previous.result()

    def _before(self, *steps: str) -> None:
        for fault in self._settings.faults:
            if fault.source == self._connector.source and fault.step in steps:
                fault.strike()


def _resolve_symbol_aliases(records: DataFrame, transaction: Transaction) -> DataFrame:
    return (
        resolve_symbol_aliases(records, transaction.read(ALIASES))
        if transaction.has(ALIASES)
        else records
    )
