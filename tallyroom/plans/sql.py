"""DuckDB reference SQL for reports spanning sales and shop, run against views named after the tables."""

from tallyroom.plans.sales.sql import exact_sum, money_sum


def _folded(text: str) -> str:
    return f"lower(strip_accents({text}))"


def _grouped_report_sql(
    key: str, measure: str, value: str, k: int | None = None, having: str = "true"
) -> str:
    return f"""(SELECT '{key}' AS report, min({key}) AS label, '{measure}' AS measure, {value}::DOUBLE AS value
        FROM order_lines GROUP BY {_folded(key)} HAVING {having}
        ORDER BY value DESC NULLS LAST, label NULLS FIRST LIMIT {k or "ALL"})"""


def _extract_count_sql(
    table: str, name: str, text: str, condition: str = "true"
) -> str:
    return f"""SELECT 'extract', '{text}', 'rows', count(*)::DOUBLE FROM {table}
        WHERE {_folded(name)} = lower('{text}') AND {condition}"""


_HIGH_SALES_LOW_PROFIT = (
    f"{exact_sum('sales')} > 10000 AND {exact_sum('profit')} < 1000"
)

REPORTS_ANY_SPELLING = " UNION ALL ".join(
    [
        _grouped_report_sql("category", "lines", "count(*)"),
        _grouped_report_sql("category", "revenue", money_sum("sales")),
        _grouped_report_sql("category", "profit", money_sum("profit"), 5),
        _grouped_report_sql(
            "region", "customers", f"count(DISTINCT {_folded('customer_id')})"
        ),
        _grouped_report_sql("segment", "profit", money_sum("profit")),
        _grouped_report_sql("product_name", "revenue", money_sum("sales"), 3),
        _grouped_report_sql(
            "customer_name", "orders", f"count(DISTINCT {_folded('order_id')})", 10
        ),
        _grouped_report_sql("customer_name", "profit", money_sum("profit"), 10),
        _grouped_report_sql(
            "city", "revenue", money_sum("sales"), having=_HIGH_SALES_LOW_PROFIT
        ),
        _grouped_report_sql(
            "city", "profit", money_sum("profit"), having=_HIGH_SALES_LOW_PROFIT
        ),
        _extract_count_sql("order_lines", "ship_mode", "First Class"),
        _extract_count_sql("shop_orders", "status", "Delivered"),
        _extract_count_sql(
            "shop_products", "category", "Electronics", "unit_price > 2000"
        ),
        _extract_count_sql(
            "shop_customers", "state", "Maharashtra", "year(join_date) = 2024"
        ),
    ]
)
