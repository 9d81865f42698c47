from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from tallyroom.plans.shop.queries import flatten_shop_orders
from tallyroom.plans.warehouse import create_and_describe_tables
from tallyroom.schemas import ORDER_LINES, TARGETS
from tallyroom.sources import files
from tallyroom.sources.journal import Journal, publish_version, replacing
from tallyroom.sources.scratch import materialize, scratch_scope, get_shared_folder
from tallyroom.sources.tables import read_table
from tests.support import assert_same_rows, collect_tuples


def test_reads_skip_uncommitted_journal_entries(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.read_latest("rows", "id bigint").isEmpty()
    publish_version(spark.range(1), journal.folder, "rows")
    with pytest.raises(ZeroDivisionError), journal.new_entry() as pending_entry:
        pending_entry.write("rows", spark.range(10, 12))
        raise ZeroDivisionError
    assert [entry.number for entry in journal.stopped()] == [2]
    assert collect_tuples(journal.read_latest("rows", "id bigint")) == [(0,)]

    publish_version(spark.range(5, 6), journal.folder, "rows")
    assert collect_tuples(journal.read_latest("rows", "id bigint")) == [(5,)]
    assert_same_rows(journal.read_all("rows", "id bigint"), [(0,), (5,)])


def test_publish_preserves_unrelated_files_and_earlier_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_version_df = publish_version(spark.range(1), str(tmp_path), "rows")
    publish_version(spark.range(2), str(tmp_path), "rows")
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert first_version_df.count() == 1


def test_filesystem_calls_per_run_stay_constant_as_journal_grows(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    call_counts = []
    for _ in range(12):
        with patch.object(
            files, "_resolve", wraps=files._resolve
        ) as resolve_spy, journal.new_entry():
            journal.latest(), journal.entries(), journal.stopped()
        call_counts.append(resolve_spy.call_count)
    assert len(set(call_counts)) == 1


def test_rerun_overwrites_table_only_on_success(
    spark, awkward_dir, empty_dir, tmp_path
):
    row_count = flatten_shop_orders(spark, awkward_dir, str(tmp_path)).count()
    with pytest.raises(ZeroDivisionError), replacing(
        spark, str(tmp_path), "order_lines"
    ) as staging_dir:
        spark.range(1).write.parquet(staging_dir)
        raise ZeroDivisionError
    assert pq.read_table(tmp_path / "order_lines").num_rows == row_count > 0

    flatten_shop_orders(spark, empty_dir, str(tmp_path))
    assert pq.read_table(tmp_path / "order_lines").num_rows == 0
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).isEmpty()


def test_refuses_to_overwrite_user_created_directory(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    with pytest.raises(FileExistsError), replacing(spark, str(tmp_path), "rows"):
        pass


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        path = materialize(spark.range(3)).inputFiles()[0]
        assert files.qualify_path(spark, path).startswith(
            files.qualify_path(spark, get_shared_folder(spark))
        )
    assert not files.exists(spark, path)
    assert outer_scope_df.count() == 3


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_created_tables_report_columns_constraints_and_row_counts(spark, data_dir):
    column_metadata = create_and_describe_tables(spark, data_dir).collect()
    tables = [ORDER_LINES, *(target.table for target in TARGETS)]
    assert_same_rows(
        [
            (row.table_name, row.column_name, row.ordinal, row.row_count)
            for row in column_metadata
        ],
        [
            (
                table.name,
                column,
                ordinal,
                pq.read_table(f"{data_dir}/{table.name}.parquet").num_rows,
            )
            for table in tables
            for ordinal, column in enumerate(table.columns, 1)
        ],
    )

    def get_shop_metadata(field: str) -> dict:
        rows = [row for row in column_metadata if row.table_name != "order_lines"]
        return {
            f"{row.table_name.removeprefix('shop_')}.{row.column_name}": row[field]
            for row in rows
            if row[field]
        }

    assert all(
        row.is_nullable and not row.key_kind
        for row in column_metadata
        if row.table_name == "order_lines"
    )
    assert set(get_shop_metadata("is_nullable")) == {
        "customers.is_premium",
        "order_items.discount_pct",
    }
    assert get_shop_metadata("data_type")["orders.status"] == "varchar(20)"
    assert get_shop_metadata("default_value") == {
        "customers.is_premium": "false",
        "products.stock_qty": "0",
        "orders.status": "Pending",
        "order_items.discount_pct": "0.00",
    }
    pk_cols = [
        "customers.customer_id",
        "products.product_id",
        "orders.order_id",
        "order_items.item_id",
    ]
    idx_cols = [
        "customers.city",
        "customers.state",
        "products.category",
        "orders.order_date",
        "orders.status",
    ]
    fk_cols = ["orders.customer_id", "order_items.order_id", "order_items.product_id"]
    expected = {
        **dict.fromkeys(pk_cols, "PRI"),
        "customers.email": "UNI",
        **dict.fromkeys(idx_cols + fk_cols, "MUL"),
    }
    assert get_shop_metadata("key_kind") == expected
