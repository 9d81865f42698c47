"""Test the sales table audit and star schema build. Order lines written here are synthetic."""

from tallyroom.plans.sales.audit import audit_lines
from tallyroom.plans.sales.queries import build_sales_star
from tallyroom.plans.sales.sql import LOAD_SALES_FILES
from tallyroom.plans.sales.star import DIMENSIONS
from tallyroom.schemas import ORDER_LINES
from tests.awkward import write_sales_file
from tests.support import assert_matches_sql


def test_star_schema_preserves_all_lines_with_one_surrogate_key_per_member(
    spark, data_dir
):
    lines = build_sales_star(spark, data_dir)
    columns = ", ".join(ORDER_LINES.columns)
    expected_sql = f"SELECT 1 AS run_no, * FROM order_lines UNION ALL SELECT 2, {columns} FROM ({LOAD_SALES_FILES})"
    assert_matches_sql(
        lines.select("run_no", *ORDER_LINES.columns), expected_sql, data_dir
    )
    rows = lines.collect()
    for dimension, attributes in DIMENSIONS.items():
        pairs = {
            (row[f"{dimension}_key"], tuple(row[column] for column in attributes))
            for row in rows
        }
        assert (
            len(pairs)
            == len({key for key, _ in pairs} - {None})
            == len({member for _, member in pairs})
        )
