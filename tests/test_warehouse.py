"""Tests for atomic commits, upserts and scratch storage."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from quoteloom.operators.concurrency import run_concurrently
from quoteloom.sources.stored import bootstrap_tables, read_table
from quoteloom.storage.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    new_scratch_path,
    temporary_steps,
)
from quoteloom.storage.warehouse import CommitConflict, Warehouse
from quoteloom.tables import Table
from tests.support.tables import create_dataframe, read_rows, write_table

STOCK = Table("stock", {"item": "string", "amount": "int"}, key=("item",))
ORDERS = Table("orders", STOCK.columns)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


def stock(spark, **amounts):
    return create_dataframe(
        spark,
        STOCK,
        [{"item": item, "amount": amount} for item, amount in amounts.items()],
    )


def read_table_as_dict(source, table=STOCK) -> dict:
    rows = source.read(table).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_multi_table_writes_are_visible_only_after_commit(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(STOCK, stock(spark, a=1))
        transaction.append(ORDERS, stock(spark, b=2))
        assert read_table_as_dict(transaction) == {"a": 1}
        assert (
            read_table_as_dict(warehouse) == read_table_as_dict(warehouse, ORDERS) == {}
        )
    assert (read_table_as_dict(warehouse), read_table_as_dict(warehouse, ORDERS)) == (
        {"a": 1},
        {"b": 2},
    )


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.publish(STOCK, stock(spark, a=1))
    amount = when(col("id") < 99, 1).otherwise(raise_error("executor lost"))
    with pytest.raises(PySparkException, match="executor lost"):
        warehouse.publish(
            STOCK,
            spark.range(100).select(col("id").alias("item"), amount.alias("amount")),
        )
    assert read_table_as_dict(warehouse) == {"a": 1}

    warehouse.publish(STOCK, stock(spark, b=2))
    assert (
        read_table_as_dict(warehouse.snapshot(1)),
        read_table_as_dict(warehouse),
    ) == ({"a": 1}, {"b": 2})


def test_upsert_writes_only_changed_rows(spark, warehouse):
    base_files = set(
        warehouse.publish(STOCK, stock(spark, kept=0, changing=0)).inputFiles()
    )
    expected = {"kept": 0}
    for step in range(11):
        changes = {"changing": step or None, f"new{step}": step}
        with warehouse.transaction() as transaction:
            assert transaction.upsert(STOCK, stock(spark, **changes)).count() == 2
        expected |= changes
        assert read_table_as_dict(warehouse) == expected
        assert base_files <= set(warehouse.read(STOCK).inputFiles())
    assert warehouse.latest_version() == 12


def test_second_concurrent_commit_raises_conflict(spark, warehouse):
    first = warehouse.begin()
    second = warehouse.begin()
    first.append(STOCK, stock(spark, a=1))
    second.append(STOCK, stock(spark, b=2))
    first.commit()
    with pytest.raises(CommitConflict):
        second.commit()
    assert read_table_as_dict(warehouse) == {"a": 1}


def test_concurrent_transactions_merge_only_within_same_writer(spark, warehouse):
    warehouse.publish(STOCK, stock(spark, a=0, b=0))
    first = warehouse.begin()
    second = warehouse.begin()
    external = Warehouse(spark, warehouse.root).begin()
    first.upsert(STOCK, stock(spark, a=1))
    second.upsert(STOCK, stock(spark, b=2))
    first.merge()
    second.merge()
    with pytest.raises(CommitConflict):
        external.merge()
    assert read_table_as_dict(warehouse) == {"a": 1, "b": 2}


def test_writes_to_bootstrapped_tables_do_not_modify_source(spark, warehouse, tmp_path):
    write_table(tmp_path, STOCK, [{"item": "a", "amount": 1}])
    with warehouse.transaction() as transaction:
        bootstrap_tables(transaction, str(tmp_path), STOCK, ORDERS)
        transaction.upsert(STOCK, stock(spark, a=2))
        transaction.replace(STOCK, transaction.read(STOCK))
    assert read_rows(tmp_path, STOCK) == [{"item": "a", "amount": 1}]

    with Warehouse(spark).transaction() as clone:
        bootstrap_tables(clone, warehouse.root, STOCK, ORDERS)
    assert (read_table_as_dict(clone), read_table_as_dict(clone, ORDERS)) == (
        {"a": 2},
        {},
    )


def test_read_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stock"):
        read_table(spark, str(tmp_path), STOCK)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_deletes_only_files_from_its_scope_and_worker_threads(spark):
    outer_df = materialize(spark.range(1))
    with temporary_steps(spark):
        scoped_dfs = [
            materialize(spark.range(1)),
            *run_concurrently(spark, [partial(materialize, spark.range(1))]),
        ]
    dfs = [outer_df, *scoped_dfs, materialize(spark.range(1))]
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in dfs
    ] == [True, False, False, True]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = Mock(conf={"spark.sql.warehouse.dir": "file:/here"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_scratch_path(mock_spark, "step")
