"""Test the shop loads against a Python reference implementation that applies statements sequentially."""

from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, current_date, lit

from tallyroom.plans.shop import loading, queries, reports
from tallyroom.plans.shop.tables import (
    fill_submission_defaults,
    read_shop,
    read_submissions,
)
from tallyroom.schemas import ORDERS_TARGET, PRODUCTS_TARGET, PRODUCTS, TARGETS
from tallyroom.sources.journal import Journal
from tests.support import (
    assert_same_rows,
    counting_jobs,
    make_dataframe,
    get_physical_plan,
    stopping_before_finish,
)

LOAD_DATE = date(2025, 1, 15)
DEFAULTS = {"is_premium": False, "stock_qty": 0, "status": "Pending", "discount_pct": 0}
MAX_LENGTHS = {
    **dict.fromkeys(
        ["first_name", "last_name", "city", "state", "category", "brand"], 50
    ),
    **dict.fromkeys(["email", "product_name"], 100),
}
CHECK_CONSTRAINTS = {
    "unit_price": lambda price: 0 < price < 10**8,
    "stock_qty": lambda stock: stock >= 0,
    "status": lambda status: status in ("Pending", "Shipped", "Delivered", "Cancelled"),
    "total_amount": lambda total: 0 <= total < 10**10,
    "quantity": lambda quantity: quantity > 0,
    "discount_pct": lambda percent: 0 <= percent <= 100,
}


def is_valid(column: str, value: object) -> bool:
    if value is None:
        return column in ("is_premium", "discount_pct")
    return (
        len(value) <= MAX_LENGTHS[column]
        if column in MAX_LENGTHS
        else CHECK_CONSTRAINTS.get(column, lambda _: True)(value)
    )


def unique_key_values(row: dict, key: str) -> list[tuple]:
    return [
        (key, row[key]),
        *([("email", row["email"].lower())] if row.get("email") is not None else []),
    ]


def simulate_sequential_load(
    data_dir: str, targets=TARGETS
) -> tuple[dict[str, list[dict]], dict[tuple, tuple[int, set]]]:
    """Apply the statements for ``targets``; return the tables and each statement's row count and invalid columns."""
    tables = {
        t.name: pq.read_table(f"{data_dir}/{t.table.name}.parquet").to_pylist()
        for t in TARGETS
    }
    existing_keys = {
        value
        for t in TARGETS
        for row in tables[t.name]
        for value in unique_key_values(row, t.table.key)
    }
    validation_results = {}
    for target in targets:
        columns, key = target.table.columns, target.table.key
        statements = defaultdict(list)
        for row in pq.read_table(f"{data_dir}/{target.log_name}.parquet").to_pylist():
            defaults = dict(DEFAULTS) if row["use_default"] else {}
            if row.get("use_today"):
                defaults["order_date"] = LOAD_DATE
            statements[row["statement_id"]].append({**row, **defaults})
        for statement_id, rows in sorted(statements.items()):
            key_counts = Counter(
                value for row in rows for value in unique_key_values(row, key)
            )
            cells = [(column, row[column]) for row in rows for column in columns]
            violations = {
                column for column, value in cells if not is_valid(column, value)
            }
            foreign_keys = {
                (column, value)
                for column, value in cells
                if column.endswith("_id") and column != key
            }
            violations |= {column for column, _ in foreign_keys - existing_keys}
            violations |= {
                value[0]
                for value, count in key_counts.items()
                if count > 1 or value in existing_keys
            }
            validation_results[target.name, statement_id] = len(rows), violations
            if not violations:
                existing_keys.update(key_counts)
                tables[target.name] += rows
    return tables, validation_results


def as_tuples(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(map(row.get, columns)) for row in rows]


@pytest.mark.parametrize(
    ("query", "target"),
    [
        (queries.append_products_validated, PRODUCTS_TARGET),
        (queries.append_orders_validated, ORDERS_TARGET),
    ],
    ids=["products", "orders"],
)
def test_validated_append_matches_sequential_load_and_is_idempotent(
    spark, data_dir, tmp_path, query, target
):
    tables, validation_results = simulate_sequential_load(data_dir, [target])
    expected = as_tuples(tables[target.name], [*target.table.columns, "statement_id"])
    assert_same_rows(query(spark, data_dir, str(tmp_path)), expected)

    rejected = Journal(spark, str(tmp_path)).latest().read("rejected").collect()
    assert {row.statement_id for row in rejected} == {
        key[1] for key, (_, violations) in validation_results.items() if violations
    }
    assert all(row.reason for row in rejected)
    assert_same_rows(query(spark, data_dir, str(tmp_path)), expected)


def test_summary_matches_loaded_tables(spark, data_dir, tmp_path):
    tables, validation_results = simulate_sequential_load(data_dir)
    customers, products, orders, items = tables.values()
    expected = [("table_rows", name, len(rows)) for name, rows in tables.items()]
    for status in {order["status"] for order in orders}:
        totals = [
            order["total_amount"] for order in orders if order["status"] == status
        ]
        expected += [
            ("status_orders", status, len(totals)),
            ("status_revenue", status, sum(totals)),
        ]
    for category in {product["category"] for product in products}:
        prices = [
            product["unit_price"]
            for product in products
            if product["category"] == category
        ]
        price_stats = {
            "avg_price": mean(prices),
            "max_price": max(prices),
            "min_price": min(prices),
        }
        expected += [(report, category, value) for report, value in price_stats.items()]
    tier_counts = Counter(
        (
            "Budget"
            if p["unit_price"] < 1000
            else "Premium" if p["unit_price"] > 3000 else "Mid-Range"
        )
        for p in products
    )
    expected += [
        ("price_tier", tier, tier_counts[tier])
        for tier in ("Budget", "Mid-Range", "Premium")
    ]

    customer_ids = {c["customer_id"] for c in customers}
    buyer_ids = {o["customer_id"] for o in orders}
    order_ids = {o["order_id"] for o in orders}
    product_ids = {p["product_id"] for p in products}
    inner_join_count = sum(o["customer_id"] in customer_ids for o in orders)
    extract_counts = {
        "delivered": sum(o["status"] == "Delivered" for o in orders),
        "electronics": sum(
            p["category"] == "Electronics" and p["unit_price"] > 2000 for p in products
        ),
        "joined": sum(
            c["state"] == "Maharashtra" and c["join_date"].year == 2024
            for c in customers
        ),
        "august": sum(
            date(2024, 8, 10) <= o["order_date"] <= date(2024, 8, 25)
            and o["status"] != "Cancelled"
            for o in orders
        ),
        "inner": inner_join_count,
        "left": inner_join_count + len(customer_ids - buyer_ids),
        "right": len(orders),
        "items": sum(
            i["order_id"] in order_ids and i["product_id"] in product_ids for i in items
        ),
    }
    expected += [
        ("extract_rows", label, count) for label, count in extract_counts.items()
    ]

    summary = queries.shop_load_and_report(spark, data_dir, str(tmp_path))
    assert_same_rows(
        summary, [(report, label, float(value)) for report, label, value in expected]
    )
    rejected = Journal(spark, str(tmp_path)).latest().read("rejected_statements")
    assert rejected.count() == sum(
        bool(violations) for _, violations in validation_results.values()
    )


def test_reports_on_large_tables_join_customers_to_orders_once(
    spark, awkward_dir, as_if_large, tmp_path
):
    shop = read_shop(spark, awkward_dir)
    with counting_jobs(spark) as get_job_count, Journal(
        spark, str(tmp_path)
    ).new_entry() as run:
        report_dfs = reports.customer_order_reports(shop.customers, shop.orders)
        assert not any("Join" in get_physical_plan(df) for df in report_dfs.values())
        written_dfs = run.write_all(report_dfs)
    assert get_job_count() <= 12
    for name, df in written_dfs.items():
        assert_same_rows(df, getattr(reports, name)(shop.customers, shop.orders))


def test_load_date_defaults_to_current_date(spark):
    order = make_dataframe(
        spark, ORDERS_TARGET.log.schema, [{"use_default": False, "use_today": True}]
    )
    assert (
        fill_submission_defaults(order, ORDERS_TARGET)
        .select(col("order_date") == current_date())
        .first()[0]
    )
    assert (
        fill_submission_defaults(order, ORDERS_TARGET, LOAD_DATE).first().order_date
        == LOAD_DATE
    )


def test_upsert_products_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    existing = read_shop(spark, awkward_dir).products
    submitted = read_submissions(spark, awkward_dir).products
    output_dir = str(tmp_path)
    journal = Journal(spark, str(tmp_path))
    loading.upsert_products(existing, submitted.limit(0), output_dir)
    with stopping_before_finish():
        loading.upsert_products(existing, submitted, output_dir)
    assert_same_rows(journal.read_latest("products", PRODUCTS.schema), existing)

    merged = loading.upsert_products(existing, submitted, output_dir)
    assert {row.action for row in merged.collect()} == {"kept", "updated", "inserted"}
    assert not journal.latest().read("invalid").isEmpty()
    assert_same_rows(
        loading.upsert_products(existing, submitted, output_dir),
        merged.withColumn("action", lit("kept")),
    )
