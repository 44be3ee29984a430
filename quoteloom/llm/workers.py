"""Helpers for running Python functions over DataFrame rows with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from quoteloom.storage.files import SharedFileSystem
from quoteloom.storage.scratch import new_scratch_path

CHUNK_BYTES = 2**20
# The executor and its worker each hold several copies of a batch. This limit applies unless the session overrides it.
BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


class WorkerState[T]:
    """Per-worker state, such as a tokenizer and its cache, initialized lazily from broadcast arguments.

    The state is reused across tasks, and Spark releases it with the broadcast when the worker runs a task that does
    not use it. A module-level cache would live as long as the worker, so memory would accumulate across job steps.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *args: object
    ) -> None:
        self._recipe = spark.sparkContext.broadcast(_LazyState(factory, args))

    @property
    def value(self) -> T:
        return self._recipe.value.built


class _LazyState[T]:
    def __init__(self, factory: Callable[..., T], args: tuple) -> None:
        self._build, self._arguments = factory, args

    @cached_property
    def built(self) -> T:
        state = self._build(*self._arguments)
        _release_freed_memory()
        return state


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, replacing null with empty bytes."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[dict | list[tuple]]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches. It may yield lists of rows or dictionaries of columns."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in transform(batches):
            if result:
                columns = (
                    result
                    if isinstance(result, dict)
                    else dict(zip(arrow_schema.names, zip(*result)))
                )
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, transform: Callable[[list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to chunks of rows, each holding about one megabyte of the ``text`` column."""
    return map_batches(
        df,
        lambda batches: (list(transform(rows)) for rows in iter_row_chunks(batches)),
        schema,
    )


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[list[bytes]], list],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that takes a list of UTF-8 texts and returns one result per text."""
    _prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(batch_fn(texts[chunk].to_pylist()), arrow_type)
            for chunk in get_chunk_slices(texts, chunk_bytes)
        ]
        _release_freed_memory()
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return lambda text: process_texts(to_utf8_bytes(text))


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[tuple]]:
    """Yield lists of row tuples, each holding about ``chunk_bytes`` of the ``text`` column."""
    for batch in batches:
        for chunk in get_chunk_slices(batch["text"], chunk_bytes):
            yield list(zip(*(column[chunk].to_pylist() for column in batch.columns)))


def get_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split an array into chunks, each exceeding ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)[
        1
    ].tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def _release_freed_memory() -> None:
    """Return unused memory to the OS.

    The Arrow and system allocators retain freed memory, so a worker would otherwise stay at its peak memory usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the package to the workers once per application, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        directories = [("quoteloom", resources.files("quoteloom"))]
        for prefix, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{prefix}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
    path = f"{new_scratch_path(spark, 'code')}.zip"
    fs = SharedFileSystem(spark, path)
    fs.publish(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))
    _contexts_with_package.add(spark.sparkContext)
