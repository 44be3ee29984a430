"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

Tables are range-partitioned by hash into shards, one file each. Most entries have the same counts as many others, in
which case the shard dictionary-encodes its rows and stores the row index in the low bits of each hash (following
Pauls and Klein, 2011). This gives a false positive rate of about one in a billion for absent hashes.

Large shards have a prefix index with the start offset of each two-byte prefix. Entries can then omit those bytes, and
a lookup touches only one or two cache lines.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Rows are dictionary-encoded when there are at least this many entries per distinct row.
_ENTRIES_PER_SHARED_ROW = 16
_INDEX_BYTES = 2

# Returns the row for each hash, or all zeros if the hash is not in the table.
Lookup = Callable[[np.ndarray], np.ndarray]


class _Shard(NamedTuple):
    """Prefix index, entries and rows of one shard file. The top ``index_bits`` bits of each entry are undefined."""

    index_bits: np.uint64
    starts: np.ndarray
    entries: np.ndarray
    rows: np.ndarray

    def search(self, hashes: np.ndarray) -> np.ndarray:
        is_dict_encoded = len(self.rows) < self.starts[-1]
        mask = _row_number_mask(self.rows) if is_dict_encoded else np.uint64(0)
        positions, ends = self._first_not_below(hashes & ~mask)
        candidates = self.entries[positions]
        found = (positions < ends) & (
            ((candidates ^ hashes) & ~mask) << self.index_bits == 0
        )
        row_indices = (
            (candidates & mask).astype(np.intp) if is_dict_encoded else positions
        )
        return self.rows.take(row_indices * found, axis=0) * found[:, None]

    def _first_not_below(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's lower-bound position and the end offset of the entries with its prefix."""
        if not self.index_bits:
            return np.searchsorted(self.entries[:-1], hashes), self.starts[1:]
        prefixes = _leading_bits(hashes, self.index_bits)
        suffixes = hashes << self.index_bits
        last_below, last = (
            self.starts[prefixes + offset].astype(np.intp) - 1 for offset in (0, 1)
        )
        for power in reversed(range(int((last - last_below).max()).bit_length())):
            probe = np.minimum(last_below + 2**power, last)
            last_below += (probe - last_below) * (
                self.entries[probe] << self.index_bits < suffixes
            )
        return last_below + 1, last + 1


@dataclass(frozen=True)
class HashTable:
    """Table metadata: location, column and shard counts, and the non-empty shards (only those have a file)."""

    folder: str
    columns: int
    shards: int
    filled: list[int]

    def lookup(self, spark: SparkSession, copy_to_executors: bool = False) -> Lookup:
        """Return a lookup function for use in Spark tasks.

        A table on a mounted file system is memory-mapped in place unless ``copy_to_executors`` is set. For any other
        storage, Spark first copies it to each executor.
        """
        use_local_copy = copy_to_executors or not self.folder.startswith("file:")
        if use_local_copy:
            spark.sparkContext.addFile(self.folder, recursive=True)
        return partial(self._look_up, use_local_copy)

    def _look_up(self, use_local_copy: bool, hashes: np.ndarray) -> np.ndarray:
        folder = (
            SparkFiles.get(self.folder.rpartition("/")[2])
            if use_local_copy
            else self.folder.removeprefix("file:")
        )
        shards = _mmap_shards(folder, tuple(self.filled), self.columns)
        hashes, inverse = np.unique(hashes, return_inverse=True)
        rows = np.zeros((len(hashes), self.columns), np.uint64)
        for shard, span in shard_spans(hashes, self.shards):
            if shard in shards:
                rows[span] = shards[shard].search(
                    _rescale_hashes(hashes[span], shard, self.shards)
                )
        return rows.take(inverse, axis=0)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a uint64 matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes ^= column
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * _ODD_MULTIPLIER


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max()))


def shard_spans(sorted_hashes: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Split ``sorted_hashes`` by shard and return (shard, slice) pairs, omitting empty slices."""
    starts = np.searchsorted(
        sorted_hashes, np.arange(shards, dtype=np.uint64) * _shard_width(shards)
    )
    ends = np.append(starts[1:], len(sorted_hashes))
    return [
        (shard, slice(starts[shard], ends[shard]))
        for shard in np.flatnonzero(ends > starts).tolist()
    ]


def write_shard(
    folder: str, shard: int, shards: int, sorted_hashes: np.ndarray, rows: np.ndarray
) -> None:
    """Write a shard to a unique temp file and rename it, so failed or retried tasks never leave a partial shard."""
    entries = _rescale_hashes(sorted_hashes, shard, shards)
    unique_row_hashes, row_indices = np.unique(hash_rows(rows), return_inverse=True)
    if len(unique_row_hashes) * _ENTRIES_PER_SHARED_ROW <= len(rows):
        unique_indices = np.empty(len(unique_row_hashes), np.intp)
        unique_indices[row_indices] = np.arange(len(rows))
        rows = rows[unique_indices]
        entries = entries & ~_row_number_mask(rows) | row_indices.astype(np.uint64)
    index_bytes = _INDEX_BYTES if len(entries) > 4 * 256**_INDEX_BYTES else 0
    starts = np.searchsorted(
        _leading_bits(entries, np.uint64(8 * index_bytes)),
        np.arange(256**index_bytes + 1),
    )
    suffix_bytes = (
        entries.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 - index_bytes]
    )
    # Pad so that every entry, plus one past the end, can be read as eight bytes.
    padded = np.pad(suffix_bytes.ravel(), (0, 8))
    arrays = {
        "starts": downcast_counts(starts),
        "entries": padded,
        "rows": downcast_counts(rows).ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )

    fs, path = FileSystem.from_uri(_shard_path(folder.removeprefix("file:"), shard))
    temp_path = f"{path}.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, path)


@lru_cache(maxsize=8)
def _mmap_shards(
    folder: str, shards: tuple[int, ...], columns: int
) -> dict[int, _Shard]:
    """Memory-map the shard files. The OS shares their pages between workers on the same machine."""

    def open_shard(shard: int) -> _Shard:
        with pa.memory_map(_shard_path(folder, shard)) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        starts, padded, rows = (column.values.to_numpy() for column in batch.columns)
        index_bits = (len(starts) - 1).bit_length() - 1
        entries = np.ndarray(
            int(starts[-1]) + 1, "<u8", padded, strides=8 - index_bits // 8
        )
        return _Shard(np.uint64(index_bits), starts, entries, rows.reshape(-1, columns))

    return {shard: open_shard(shard) for shard in shards}


def _leading_bits(hashes: np.ndarray, bits: np.uint64) -> np.ndarray:
    return (hashes >> np.uint64(64) - bits).astype(np.intp)


def _row_number_mask(rows: np.ndarray) -> np.uint64:
    return np.uint64(2 ** (len(rows) - 1).bit_length() - 1)


def _shard_width(shards: int) -> np.uint64:
    return np.uint64(min(-(-(2**64) // shards), 2**64 - 1))


def _rescale_hashes(hashes: np.ndarray, shard: int, shards: int) -> np.ndarray:
    """Rescale a shard's hashes to the full 64-bit range, preserving order, so no bits are wasted on the shard id."""
    return (hashes - np.uint64(shard) * _shard_width(shards)) * np.uint64(shards)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:05d}.arrow"
