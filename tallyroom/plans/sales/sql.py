"""DuckDB SQL equivalents of the sales queries, run against views named after the tables."""

from tallyroom.functions.text import WINDOWS_1252_UPPER
from tallyroom.schemas import ORDER_LINES
from tallyroom.sources.sql import split_fields_sql, cast_field_sql

_COLUMNS = ", ".join(ORDER_LINES.columns)


def exact_sum(amount: str) -> str:
    """Build SQL for a decimal sum. Casting via VARCHAR rounds a double by its printed value, not its binary value."""
    return f"sum({amount}::VARCHAR::DECIMAL(34, 4))"


def money_sum(amount: str) -> str:
    """Build SQL for the exact sum, rounded to cents."""
    return f"round({exact_sum(amount)}, 2)::DOUBLE"


def _ranking_sql(
    totals_sql: str, measure: str, label: str, k: int | None = None
) -> str:
    return f"""SELECT *, row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {label} NULLS FIRST)::INT AS rank_no
        FROM ({totals_sql}) {f"QUALIFY rank_no <= {k}" if k else ""}"""


def _profit_ranking_sql(label: str, k: int | None = None) -> str:
    totals_sql = f"SELECT {label}, {money_sum('profit')} AS total_profit FROM order_lines GROUP BY ALL"
    return _ranking_sql(totals_sql, "total_profit", label, k)


LINES_IN_DATE_RANGE = "SELECT * FROM order_lines WHERE order_date >= '2016-01-01' AND order_date <= '2017-01-01'"

FIRST_CLASS_SHIPMENTS = "SELECT order_id, order_date, ship_mode FROM order_lines WHERE ship_mode = 'First Class'"

NEGATIVE_SALES_LINES = "SELECT * FROM order_lines WHERE sales < 0"

DUPLICATE_ROW_ID_AUDIT = """
SELECT coalesce(sum(uses), 0)::BIGINT AS total_rows, count(row_id) AS unique_rows,
    total_rows - unique_rows AS duplicate_rows
FROM (SELECT row_id, count(*) AS uses FROM order_lines GROUP BY ALL)"""

CATEGORY_SALES_STATS = """
SELECT category, count(*) AS line_count, fsum(sales) AS total_sales, favg(sales) AS avg_sales,
    max(sales) AS highest_sale, min(sales) AS lowest_sale
FROM order_lines GROUP BY ALL"""

CUSTOMERS_PER_REGION = """
SELECT region, count(customer_id) AS unique_customers
FROM (SELECT DISTINCT region, customer_id FROM order_lines) GROUP BY ALL"""

PROFIT_BY_SEGMENT = _profit_ranking_sql("segment")

TOP_CATEGORIES_BY_PROFIT = _profit_ranking_sql("category", 5)

TOP_CUSTOMERS_BY_PROFIT = _profit_ranking_sql("customer_name", 10)

TOP_PRODUCTS_BY_REVENUE = _ranking_sql(
    f"SELECT product_name, {money_sum('sales')} AS revenue FROM order_lines GROUP BY ALL",
    "revenue",
    "product_name",
    3,
)

REVENUE_BY_MONTH_NAME = _ranking_sql(
    f"SELECT strftime(order_date, '%B') AS month_name, {money_sum('sales')} AS revenue FROM order_lines GROUP BY ALL",
    "revenue",
    "month_name",
)

TOP_CUSTOMERS_BY_ORDERS = _ranking_sql(
    "SELECT customer_name, count(DISTINCT order_id) AS orders_count FROM order_lines GROUP BY ALL",
    "orders_count",
    "customer_name",
    10,
)

HIGH_SALES_LOW_PROFIT_CITIES = _ranking_sql(
    f"""SELECT city, {money_sum("sales")} AS revenue, {money_sum("profit")} AS total_profit FROM order_lines
    GROUP BY ALL HAVING {exact_sum("sales")} > 10000 AND {exact_sum("profit")} < 1000""",
    "revenue",
    "city",
)

CITY_SALES_ANY_SPELLING = f"""
SELECT min(city) AS city, count(DISTINCT city) AS spelling_count, count(*) AS line_count,
    {money_sum("sales")} AS revenue, {money_sum("profit")} AS total_profit
FROM order_lines GROUP BY lower(strip_accents(city))"""

MONTHLY_REVENUE_TREND = f"""
WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start,
        count(DISTINCT order_id) AS orders_count, {money_sum("sales")} AS revenue
    FROM order_lines WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT m.*, a.revenue AS previous_month_revenue, b.revenue AS previous_year_revenue
FROM months m
LEFT JOIN months a ON a.category IS NOT DISTINCT FROM m.category AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.category IS NOT DISTINCT FROM m.category AND b.month_start = m.month_start - INTERVAL 1 YEAR"""

TOP_PRODUCTS_PER_REGION = f"""
SELECT region, order_year, row_number() OVER best::INT AS rank_no, product_name, revenue
FROM (SELECT region, year(order_date)::INT AS order_year, product_name, {money_sum("sales")} AS revenue
    FROM order_lines GROUP BY ALL)
WINDOW best AS (PARTITION BY region, order_year ORDER BY revenue DESC NULLS LAST, product_name NULLS FIRST)
QUALIFY rank_no <= 3"""

PROFIT_BY_DISCOUNT_BAND = f"""
SELECT category,
    CASE WHEN discount IS NULL OR discount > -0.01 AND discount <= 0 THEN 'No Sale'
        WHEN discount > 0 AND discount <= 0.2 THEN 'Limited Offer'
        WHEN discount > 0.2 AND discount <= 0.5 THEN 'Special Offer'
        WHEN discount > 0.5 AND discount <= 1 THEN 'Mega Sale' END AS sale,
    count(*) AS line_count, count(*) FILTER (profit < 0) AS loss_lines,
    {money_sum("sales")} AS revenue, {money_sum("profit")} AS total_profit
FROM order_lines GROUP BY ALL"""

CUSTOMER_NAMESAKES = f"""
SELECT customer_name, customer_id, count(*) OVER (PARTITION BY customer_name) AS ids_with_name,
    count(DISTINCT order_id) AS orders_count, {money_sum("profit")} AS total_profit
FROM order_lines WHERE customer_name IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_name, customer_id QUALIFY ids_with_name > 1"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE namings AS (SELECT DISTINCT product_id, product_name FROM order_lines WHERE product_id IS NOT NULL),
reaches(product_id, other) AS (
    SELECT product_id, product_id FROM namings
    UNION
    SELECT r.product_id, b.product_id
    FROM reaches r JOIN namings a ON a.product_id = r.other JOIN namings b USING (product_name)),
members AS (SELECT product_id, min(other) AS group_id FROM reaches GROUP BY ALL),
totals AS (
    SELECT group_id, count(DISTINCT product_id) AS id_count, count(DISTINCT product_name) AS name_count,
        {money_sum("sales")} AS group_revenue
    FROM order_lines JOIN members USING (product_id) GROUP BY ALL)
SELECT * FROM members JOIN totals USING (group_id)"""

DEDUP_ORDER_LINES = f"""
SELECT {_COLUMNS}, count(*) AS copies, row_id IS NOT NULL AND count(*) OVER (PARTITION BY row_id) > 1 AS conflict
FROM order_lines GROUP BY {_COLUMNS}"""

_UPPER_CODE_POINTS = [ord(char) for char in WINDOWS_1252_UPPER.values()]

_DECODED = f"""regexp_replace(coalesce(array_to_string(list_transform(
    list_transform(regexp_extract_all(hex(content), '..'), lambda h: ('0x' || h)::INT),
    lambda b: chr(CASE WHEN b BETWEEN 128 AND 159 THEN {_UPPER_CODE_POINTS}[b - 127] ELSE b END)), ''), ''),
    '\\r\\z', '')"""

_CELLS = {
    field: f"nullif(cells[{position}], '')"
    for position, field in enumerate(ORDER_LINES.fields, 1)
}
_TYPED_CELLS = ", ".join(
    f"{cast_field_sql(cell, field.type)} AS {field.name}"
    for field, cell in _CELLS.items()
)
_PARSE_ERROR_CASES = " ".join(
    f"WHEN {cell} IS NOT NULL AND {f.name} IS NULL THEN '{f.name}'"
    for f, cell in _CELLS.items()
)

CHECKED_LINES = f"""
SELECT *, CASE WHEN len(cells) = 21 THEN CASE {_PARSE_ERROR_CASES} END END AS column_name,
    CASE WHEN len(cells) IS DISTINCT FROM 21 THEN 'fields' WHEN column_name IN ('order_date', 'ship_date') THEN 'date'
        WHEN column_name IS NOT NULL THEN 'number' END AS reason
FROM (SELECT *, {_TYPED_CELLS} FROM (
    SELECT *, {split_fields_sql("line")} AS cells FROM (SELECT *, {_DECODED} AS line FROM sales_csv WHERE line_no <> 0)))"""

QUARANTINE_SALES_LINES = f"""
SELECT file_id, line_no, reason, column_name, content FROM ({CHECKED_LINES}) WHERE reason IS NOT NULL"""

CHECK_SALES_FILES = f"""
WITH faults AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS bad_lines FROM ({QUARANTINE_SALES_LINES})
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id))
SELECT file_id, if(bad_lines IS NULL, 'loaded', 'rejected') AS status, data_lines,
    coalesce(bad_lines, 0) AS malformed_lines, line_no AS first_bad_line, reason, column_name, content
FROM (SELECT file_id, count(*) FILTER (line_no <> 0) AS data_lines FROM sales_csv GROUP BY ALL)
LEFT JOIN faults USING (file_id)"""

LOAD_SALES_FILES = f"""
SELECT file_id, line_no, {_COLUMNS} FROM ({CHECKED_LINES}) QUALIFY count(reason) OVER (PARTITION BY file_id) = 0"""

MERGE_SALES_CORRECTIONS = f"""
WITH winners AS MATERIALIZED (
    SELECT {_COLUMNS} FROM ({LOAD_SALES_FILES}) WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT *, 'kept' AS action FROM order_lines ANTI JOIN winners USING (row_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN order_lines USING (row_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN order_lines USING (row_id)"""

_REPORT_METRICS = (
    ("category", "category", "lines", "line_count", CATEGORY_SALES_STATS),
    ("category", "category", "total_sales", "total_sales", CATEGORY_SALES_STATS),
    ("category", "category", "avg_sales", "avg_sales", CATEGORY_SALES_STATS),
    ("category", "category", "max_sales", "highest_sale", CATEGORY_SALES_STATS),
    ("category", "category", "min_sales", "lowest_sale", CATEGORY_SALES_STATS),
    ("category", "category", "profit", "total_profit", TOP_CATEGORIES_BY_PROFIT),
    ("region", "region", "customers", "unique_customers", CUSTOMERS_PER_REGION),
    ("segment", "segment", "profit", "total_profit", PROFIT_BY_SEGMENT),
    ("product_name", "product_name", "revenue", "revenue", TOP_PRODUCTS_BY_REVENUE),
    ("month", "month_name", "revenue", "revenue", REVENUE_BY_MONTH_NAME),
    (
        "customer_name",
        "customer_name",
        "orders",
        "orders_count",
        TOP_CUSTOMERS_BY_ORDERS,
    ),
    (
        "customer_name",
        "customer_name",
        "profit",
        "total_profit",
        TOP_CUSTOMERS_BY_PROFIT,
    ),
    ("city", "city", "revenue", "revenue", HIGH_SALES_LOW_PROFIT_CITIES),
    ("city", "city", "profit", "total_profit", HIGH_SALES_LOW_PROFIT_CITIES),
    ("audit", "'all'", "lines", "total_rows", DUPLICATE_ROW_ID_AUDIT),
    ("audit", "'all'", "negative_lines", "count(*)", NEGATIVE_SALES_LINES),
    ("audit", "'all'", "unique_rows", "unique_rows", DUPLICATE_ROW_ID_AUDIT),
    ("audit", "'all'", "duplicate_rows", "duplicate_rows", DUPLICATE_ROW_ID_AUDIT),
)

SALES_LOAD_AND_REPORT = f"WITH order_lines AS MATERIALIZED ({LOAD_SALES_FILES}) " + " UNION ALL ".join(
    f"SELECT '{report}' AS report, {label} AS label, '{measure}' AS measure, {value}::DOUBLE AS value FROM ({subquery})"
    for report, label, measure, value, subquery in _REPORT_METRICS
)


def _audit_check_sql(
    rule: str, name: str, failure_condition: str, rows: str = "order_lines"
) -> str:
    """Build SQL that counts checked and failed rows. Rows where ``failure_condition`` is null are not counted."""
    return f"""SELECT '{rule}' AS rule, '{name}' AS column_name, count(fails) AS checked_rows,
        count(*) FILTER (fails) AS failed_rows FROM (SELECT {failure_condition} AS fails FROM {rows})"""


def _conflict_check_sql(name: str, key: str) -> str:
    most_frequent_sql = f"""SELECT {key}, {name} AS usual FROM order_lines WHERE {name} IS NOT NULL GROUP BY {key}, {name}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {name}) = 1"""
    return _audit_check_sql(
        "conflict",
        name,
        f"{name} <> usual",
        f"order_lines JOIN ({most_frequent_sql}) USING ({key})",
    )


AUDIT_SALES_QUALITY = " UNION ALL ".join(
    [
        *(
            _audit_check_sql("missing", name, f"{name} IS NULL")
            for name in ORDER_LINES.columns
        ),
        _audit_check_sql("range", "sales", "sales < 0"),
        _audit_check_sql("range", "quantity", "quantity < 1"),
        _audit_check_sql("range", "discount", "discount < 0 OR discount > 1"),
        _audit_check_sql("range", "ship_date", "ship_date < order_date"),
        _audit_check_sql(
            "repeated",
            "row_id",
            "count(*) OVER (PARTITION BY row_id) > 1",
            "order_lines WHERE row_id NOT NULL",
        ),
        _conflict_check_sql("order_date", "order_id"),
        _conflict_check_sql("customer_id", "order_id"),
        _conflict_check_sql("customer_name", "customer_id"),
        _conflict_check_sql("product_name", "product_id"),
    ]
)
