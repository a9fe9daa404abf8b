"""Tests for warehouse transactions, table maintenance and scratch storage."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import collect_sorted_rows
from trastienda.errors import (
    ConcurrentCommit,
    ConstraintViolation,
    InputError,
    WarehouseError,
)
from trastienda.plans.quality.checks import audit_warehouse
from trastienda.plans.upkeep.columns import append_with_new_column
from trastienda.plans.upkeep.compaction import compact
from trastienda.plans.upkeep.tables import replace_lookup_table
from trastienda.schemas.model import ID, Field, Table
from trastienda.schemas.stored import COLORS, COMBINED_LOOKUPS
from trastienda.session import run_concurrently
from trastienda.sources.scratch import materialize, make_scratch_path, scratch_scope
from trastienda.sources.warehouse import Warehouse, read_stored

HEADS = Table("heads", Field("id", ID))
TAILS = Table("tails", Field("id", ID))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_transaction_is_atomic(spark, warehouse):
    with pytest.raises(RuntimeError), warehouse.transaction() as transaction:
        transaction.append(HEADS, spark.range(5))
        raise RuntimeError
    with warehouse.transaction() as transaction:
        transaction.append(HEADS, spark.range(2))
        transaction.append(TAILS, spark.range(3))
        transaction.note("done", True)
        assert reopen_warehouse(warehouse).read(HEADS).isEmpty()
    reopened = reopen_warehouse(warehouse)
    assert (reopened.read(HEADS).count(), reopened.read(TAILS).count()) == (2, 3)
    assert reopened.notes == {"done": True}


def test_reads_are_snapshot_isolated_and_ids_are_not_reused(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append(HEADS, spark.range(10))
    snapshot_df = warehouse.read(HEADS)
    with warehouse.transaction() as transaction:
        transaction.replace(HEADS, snapshot_df.filter("id < 3"))
    assert (snapshot_df.count(), warehouse.read(HEADS).count()) == (10, 3)
    assert reopen_warehouse(warehouse).last_id(HEADS) == 9


def test_conflicting_commit_fails(spark, warehouse):
    with reopen_warehouse(warehouse).transaction() as transaction:
        transaction.append(HEADS, spark.range(1))
    with pytest.raises(ConcurrentCommit), warehouse.transaction() as transaction:
        transaction.append(HEADS, spark.range(5))
    assert reopen_warehouse(warehouse).read(HEADS).count() == 1


def test_concurrent_writes_to_different_tables_succeed(spark, warehouse):
    def write_batches(name: str) -> None:
        writer = reopen_warehouse(warehouse)
        for batch_id in range(3):
            with writer.transaction() as transaction:
                transaction.append(Table(name, *HEADS.fields), spark.range(1))
                transaction.note(name, batch_id)

    run_concurrently(spark, *(partial(write_batches, name) for name in "abcd"))
    warehouse.catch_up()
    assert warehouse.notes == dict.fromkeys("abcd", 2)
    assert [warehouse.read(Table(name, *HEADS.fields)).count() for name in "abcd"] == [
        3
    ] * 4


def test_referenced_lookup_row_cannot_be_removed(warehouse, shop, tmp_path):
    warehouse.inherit(shop())
    colors_path = tmp_path / "colores.csv"
    colors_path.write_text("id,nombre\n2,Rojo\n")
    with pytest.raises(ConstraintViolation, match="in_use:variantes.color_id"):
        replace_lookup_table(str(colors_path), COLORS, warehouse)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(COLORS), "nombre") == [
        ("Azul",)
    ]


def test_audit_counts_violations_per_constraint(spark, warehouse, shop):
    lines = [{}, {"venta_id": 9}, {"venta_id": 9, "cantidad": 0}]
    warehouse.inherit(shop(ventas_detalle=lines, clientes=[{}, {"nombre": "N" * 101}]))
    assert collect_sorted_rows(audit_warehouse(spark, warehouse.root)) == [
        ("clientes", "oversized:nombre", 1, 2),
        ("clientes", "repeated:dni", 1, 1),
        ("ventas_detalle", "invalid:cantidad", 1, 3),
        ("ventas_detalle", "unknown:venta_id", 2, 2),
    ]


def test_combined_lookups_match_snapshot(spark, warehouse, shop):
    snapshot_dir = shop()
    combined_df = warehouse.inherit(snapshot_dir).read(COMBINED_LOOKUPS)
    expected = collect_sorted_rows(read_stored(spark, snapshot_dir, COMBINED_LOOKUPS))
    assert collect_sorted_rows(combined_df, *COMBINED_LOOKUPS.columns) == expected


def test_opening_missing_warehouse_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError):
        Warehouse.existing(spark, str(tmp_path))


def test_latest_patch_applies_before_and_after_compaction(spark, warehouse):
    table = Table("values", Field("id", ID), Field("value", ID))
    with warehouse.transaction() as transaction:
        transaction.append(table, spark.range(3).withColumn("value", F.lit(0)))
    for value in (1, 2):
        with warehouse.transaction() as transaction:
            transaction.patch(
                table, spark.range(value, 4).withColumn("value", F.lit(value))
            )
    expected = [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(table)) == expected
    compact(warehouse, table)
    assert (
        collect_sorted_rows(warehouse.read(table)) == expected
        and not warehouse.contents(table).patches
    )


def test_added_column_rewrites_no_files_and_survives_compaction(spark, warehouse):
    with warehouse.transaction() as transaction:
        old_files = transaction.append(HEADS, spark.range(1)).rows.inputFiles()
    new_df = spark.range(1, 2).withColumn("promotion", F.lit(7))
    result_df = append_with_new_column(warehouse, HEADS, Field("promotion", ID), new_df)
    assert collect_sorted_rows(result_df) == [(0, None), (1, 7)]
    assert set(old_files) < set(result_df.inputFiles())
    compact(reopen_warehouse(warehouse), HEADS)
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(HEADS)) == [
        (0, None),
        (1, 7),
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    for start in (4, 0, 2):
        with warehouse.transaction() as transaction:
            transaction.append(HEADS, spark.range(start, start + 2))
    compact(warehouse, HEADS)
    assert [row.id for row in warehouse.read(HEADS).collect()] == list(range(6))
    assert len(warehouse.read(HEADS).inputFiles()) == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        path = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
