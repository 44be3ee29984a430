"""Parquet tables with atomic multi-table transactions.

Every change is written to a new directory, and nothing is overwritten or deleted. A commit is a small,
versioned manifest listing each table's directories. Readers use the latest commit, so partial output from
a failed job is never visible and earlier versions remain readable.

Upserts are merge-on-read: only changed rows are written, as overlays. Readers apply them to the table's
base until the ``compact_tables`` job compacts them into a new base.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, split, split_part

from quoteloom.operators.latest import last_per_key
from quoteloom.storage.files import SharedFileSystem
from quoteloom.storage.scratch import new_scratch_path
from quoteloom.tables import Table


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


class CommitConflict(RuntimeError):
    """Raised when another writer committed first. The transaction has no visible effect and can be retried."""


@dataclass
class Commit:
    """Manifest of the directories for each table and text document, and each stream's last committed batch ID."""

    version: int = 0
    bases: dict[str, list[str]] = field(default_factory=dict)
    overlays: dict[str, list[str]] = field(default_factory=dict)
    documents: dict[str, str] = field(default_factory=dict)
    stream_batches: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """Single-writer table store under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        root = root or new_scratch_path(spark, "warehouse")
        self.spark = spark
        self.files = SharedFileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.merge_lock = Lock()
        self.merged_versions: set[int] = set()

    def commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def latest_version(self) -> int:
        """Return the latest commit version, or 0 if there is none. Versions are contiguous, allowing binary search."""
        low, high = 0, 1
        while self.files.exists(self.commit_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(self.commit_file(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables as of ``version``, defaulting to the latest commit."""
        return Snapshot(self, self._load(version))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        return Transaction(self, self._load(None))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it on exit, unless the block raises."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the new version of a table and read it back."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    def _load(self, version: int | None) -> Commit:
        version = self.latest_version() if version is None else version
        return (
            Commit(**json.loads(self.files.read_text(self.commit_file(version))))
            if version
            else Commit()
        )


class Snapshot:
    """A consistent view of all tables."""

    def __init__(self, warehouse: Warehouse, state: Commit) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self._state = state

    def has(self, table: Table) -> bool:
        return table.name in self._state.bases

    def last_batch(self, stream_name: str) -> int:
        return self._state.stream_batches.get(stream_name, -1)

    def document_folder(self, name: str) -> str:
        """Return the directory containing the current version of a text document."""
        return self._state.documents[name]

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally semi-joined to ``keys``, which must contain only key columns.

        The filter is applied before overlays are merged, so with few keys a large table is scanned but never
        shuffled. A table that was never written reads as empty.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if keys is None
                else df.join(keys.distinct(), keys.columns, "left_semi")
            )

        base = filter_by_keys(self._scan(table, self._state.bases.get(table.name, [])))
        overlay_paths = self._state.overlays.get(table.name)
        if not overlay_paths:
            return base
        overlay_names = split(
            lit("/".join(path.rpartition("/")[2] for path in overlay_paths)), "/"
        )
        overlay_index = array_position(
            overlay_names, split_part("_metadata.file_path", lit("/"), lit(-2))
        )
        changes = filter_by_keys(
            self._scan(table, overlay_paths).withColumn("_layer", overlay_index)
        )
        unchanged = base.join(changes, list(table.key), "left_anti")
        if len(overlay_paths) > 1:
            value_cols = [name for name in table.columns if name not in table.key]
            changes = last_per_key(changes, table.key, ["_layer"], value_cols)
        return changes.select(*table.columns).unionByName(unchanged)

    def written_since(self, earlier_snapshot: Snapshot, table: Table) -> DataFrame:
        """Return all rows appended or upserted since ``earlier_snapshot``."""
        earlier_paths = set(earlier_snapshot._folders(table))
        return self._scan(
            table, [path for path in self._folders(table) if path not in earlier_paths]
        )

    def as_stored(self, table: Table) -> Table:
        """Return the table definition merged with its file schemas, so a rewrite preserves columns added by jobs.

        Staged partitions are excluded because their extra columns belong to the other tables that share them.
        """
        paths = [
            path
            for path in self._folders(table)
            if not path.rpartition("/")[2].startswith("part=")
        ]
        stored_dtypes = (
            dict(self.spark.read.option("mergeSchema", True).parquet(*paths).dtypes)
            if paths
            else {}
        )
        return table.with_columns(**(stored_dtypes | dict(table.columns)))

    def _folders(self, table: Table) -> list[str]:
        return self._state.bases.get(table.name, []) + self._state.overlays.get(
            table.name, []
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, table)
        )


@dataclass(frozen=True)
class StagedRows:
    """Rows written in a single pass, partitioned by ``part``, and not yet attached to a table."""

    rows: DataFrame
    folders: Mapping[str, str]

    def part(self, *names: str) -> DataFrame:
        return self.rows.filter(col("part").isin(*names))


class Transaction(Snapshot):
    """A set of changes committed atomically. A transaction can read its own uncommitted writes.

    ``append``, ``replace`` and ``upsert`` return the written rows, read back from storage. Different tables
    may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, state: Commit) -> None:
        super().__init__(warehouse, state)
        self._origin = deepcopy(state)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        path = self.write(table, df)
        self.attach(table, path)
        return self._scan(table, [path])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self._state.bases[table.name] = [self.write(table, df)]
        self._state.overlays.pop(table.name, None)
        return self.read(table)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert or replace whole rows by the table's key. Keys must be unique in ``df``."""
        if not self._state.bases.get(table.name):
            return self.append(table, df)
        path = self.write(table, df)
        self._state.overlays.setdefault(table.name, []).append(path)
        return self._scan(table, [path])

    def write(self, table: Table, df: DataFrame) -> str:
        """Cast ``df`` to the table's schema, write it to a new, unattached directory and return the path."""
        path = self._new_folder(table.name)
        cast_exprs = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
        df.selectExpr(*cast_exprs).write.parquet(path)
        return path

    def attach(self, table: Table, *paths: str) -> None:
        """Add existing Parquet files to a table in place, without copying them."""
        self._state.bases.setdefault(table.name, []).extend(paths)

    def detach(self, table: Table, path: str) -> None:
        """Remove an attached directory from a table. Its files are retained for earlier versions."""
        self._state.bases[table.name].remove(path)

    def keep_version(self, table: Table, under: Table) -> None:
        """Shallow-clone the current version of ``table`` as the table ``under``, without copying data."""
        for paths_by_table in (self._state.bases, self._state.overlays):
            paths_by_table[under.name] = list(paths_by_table.get(table.name, []))

    def declare(self, *tables: Table) -> None:
        """Register tables so that readers see them even if no data has been written."""
        for table in tables:
            self.attach(table)

    def stage(self, prefix: str, df: DataFrame, partition_expr: Column) -> StagedRows:
        """Stage rows shared by several tables. ``partition_expr`` must yield low-cardinality, path-safe values."""
        staging_dir = self._new_folder(prefix)
        staging_df = df.withColumn("part", partition_expr)
        staging_df.write.partitionBy("part").parquet(staging_dir)
        dir_names = (
            name
            for name in self._warehouse.files.list_names(staging_dir)
            if name.startswith("part=")
        )
        partition_paths = {
            name.removeprefix("part="): f"{staging_dir}/{name}" for name in dir_names
        }
        return StagedRows(
            self.spark.read.schema(staging_df.schema).parquet(staging_dir),
            partition_paths,
        )

    def append_staged(self, table: Table, staged: StagedRows, *partitions: str) -> None:
        """Attach staged partitions to a table, which reads only its own columns from them."""
        self.attach(
            table,
            *(
                staged.folders[partition]
                for partition in partitions
                if partition in staged.folders
            ),
        )

    def replace_document(
        self, name: str, lines: DataFrame, order: str, text: str
    ) -> None:
        """Write a short report as a single text file, one line per row."""
        path = self._new_folder(name)
        lines.coalesce(1).sortWithinPartitions(order).select(text).write.text(path)
        self._state.documents[name] = path

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        self._state.stream_batches[stream_name] = batch_id

    def commit(self) -> None:
        version = self._state.version + 1
        commit_json = json.dumps({**asdict(self._state), "version": version}, indent=1)
        try:
            self._warehouse.files.publish_text(
                self._warehouse.commit_file(version), commit_json
            )
        except FileExistsError as error:
            raise CommitConflict(
                f"version {version} of {self._warehouse.root} exists already"
            ) from error

    def merge(self) -> None:
        """Rebase onto commits merged by other threads, then commit. The threads must have written disjoint rows."""
        with self._warehouse.merge_lock:
            latest = self._warehouse.snapshot()._state
            if not self._warehouse.merged_versions.issuperset(
                range(self._origin.version + 1, latest.version + 1)
            ):
                raise CommitConflict(
                    f"another writer has changed {self._warehouse.root}"
                )
            _rebase_changes(self._origin.bases, self._state.bases, latest.bases)
            _rebase_changes(
                self._origin.overlays, self._state.overlays, latest.overlays
            )
            self._state = latest
            self.commit()
            self._warehouse.merged_versions.add(latest.version + 1)

    def _new_folder(self, prefix: str) -> str:
        return (
            f"{self._warehouse.root}/{prefix}/v{self._state.version + 1}-{uuid4().hex}"
        )


def _rebase_changes(
    before: dict[str, list[str]],
    after: dict[str, list[str]],
    latest: dict[str, list[str]],
) -> None:
    """Apply the path additions and removals between ``before`` and ``after`` to ``latest``, in place."""
    for name, paths in after.items():
        old_paths, new_paths = set(before.get(name, [])), set(paths)
        retained_paths = [
            path
            for path in latest.get(name, [])
            if path in new_paths or path not in old_paths
        ]
        latest[name] = retained_paths + [
            path for path in paths if path not in old_paths
        ]
