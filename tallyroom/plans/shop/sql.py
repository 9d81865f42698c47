"""DuckDB reference SQL for the shop queries, run against views named after the tables."""

_PRICE_TIER = (
    "if(unit_price < 1000, 'Budget', if(unit_price <= 3000, 'Mid-Range', 'Premium'))"
)

_ITEMS = """(SELECT *, quantity * unit_price::DECIMAL(24, 2) AS gross,
    gross * (100 - coalesce(discount_pct, 0)) * 0.01 AS net FROM shop_order_items)"""

# Submitted rows per target, with column defaults and the replay date filled in.
INSERTS_WITH_DEFAULTS = {
    "customers": "(SELECT * REPLACE (if(use_default, false, is_premium) AS is_premium) FROM customer_inserts)",
    "products": "(SELECT * REPLACE (if(use_default, 0, stock_qty) AS stock_qty) FROM product_inserts)",
    "orders": """(SELECT * REPLACE (if(use_default, 'Pending', status) AS status,
        if(use_today, DATE '2025-01-15', order_date) AS order_date) FROM order_inserts)""",
    "order_items": "(SELECT * REPLACE (if(use_default, 0, discount_pct) AS discount_pct) FROM item_inserts)",
}


def _cell_violations_sql(
    target: str, column: str, violation_condition: str, extra_columns: str = ""
) -> str:
    return f"""SELECT '{target}' AS target, entry_id, '{column}' AS column_name, statement_id, {extra_columns}
        FROM {INSERTS_WITH_DEFAULTS[target]} WHERE {violation_condition}"""


ALL_CUSTOMERS = "SELECT * FROM shop_customers"

CUSTOMER_DIRECTORY = "SELECT first_name, last_name, city FROM shop_customers"

CUSTOMERS_JOINED_IN_YEAR = "SELECT * FROM shop_customers WHERE state = 'Maharashtra' AND year(join_date) = 2024"

PRODUCT_CATEGORIES = "SELECT DISTINCT category FROM shop_products"

COSTLY_ELECTRONICS = (
    "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)

CATEGORY_PRICE_STATS = """
SELECT category, avg(unit_price) AS avg_unit_price, max(unit_price) AS most_expensive, min(unit_price) AS cheapest
FROM shop_products GROUP BY ALL"""

HIGH_PRICED_CATEGORIES = "SELECT category FROM shop_products GROUP BY ALL HAVING sum(unit_price) > 2000 * count(*)"

PRODUCT_PRICE_TIERS = f"SELECT product_id, product_name, unit_price, {_PRICE_TIER} AS price_tier FROM shop_products"

DELIVERED_ORDERS = "SELECT * FROM shop_orders WHERE status = 'Delivered'"

ORDERS_IN_PERIOD_NOT_CANCELLED = """
SELECT * FROM shop_orders WHERE order_date >= '2024-08-10' AND order_date <= '2024-08-25' AND status <> 'Cancelled'"""

ORDER_DELIVERY_TOTALS = """
SELECT count(order_id) AS order_count, sum((status = 'Delivered')::INT)::BIGINT AS delivered_orders,
    sum((status <> 'Delivered')::INT)::BIGINT AS not_delivered_orders,
    (sum(total_amount) FILTER (status = 'Delivered'))::DECIMAL(22, 2) AS delivered_revenue
FROM shop_orders"""

ORDER_STATUS_SUMMARY = """
SELECT status, count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS revenue,
    row_number() OVER (ORDER BY revenue DESC, status)::INT AS rank_no
FROM shop_orders GROUP BY status"""

ORDERS_WITH_CUSTOMER_NAMES = """
SELECT order_id, order_date, first_name, last_name, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)"""

CUSTOMERS_WITH_ANY_ORDERS = """
SELECT customer_id, first_name, last_name, order_id, order_date, status
FROM shop_customers LEFT JOIN shop_orders USING (customer_id)"""

EXPORT_CUSTOMERS_AND_ORDERS = """
SELECT * FROM shop_customers
LEFT JOIN (SELECT * RENAME (customer_id AS order_customer_id) FROM shop_orders) ON customer_id = order_customer_id"""

SUBMITTED_ORDERS_WITH_ANY_CUSTOMER = """
SELECT entry_id, shop_customers.*, order_id, order_inserts.customer_id AS order_customer_id, order_date, status,
    total_amount
FROM order_inserts LEFT JOIN shop_customers ON shop_customers.customer_id = order_inserts.customer_id"""

ORDER_ITEM_DETAILS = """
SELECT item_id, order_id, product_name, quantity, shop_order_items.unit_price, discount_pct
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)"""

FLATTEN_SHOP_ORDERS = f"""
SELECT item_id, order_id, order_date, status, customer_id, first_name || ' ' || last_name AS customer_name,
    city, state, product_id, product_name, category, quantity, round(net, 2)::DECIMAL(28, 2) AS net_amount
FROM {_ITEMS} LEFT JOIN shop_orders USING (order_id) LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN shop_products USING (product_id)"""

RECONCILE_ORDER_TOTALS = f"""
SELECT order_id, count(item_id) AS item_count, total_amount,
    coalesce(sum(gross), 0)::DECIMAL(28, 2) AS gross_amount,
    coalesce(round(sum(net), 2), 0)::DECIMAL(28, 2) AS net_amount,
    (total_amount - net_amount)::DECIMAL(28, 2) AS difference
FROM shop_orders LEFT JOIN {_ITEMS} USING (order_id) GROUP BY order_id, total_amount HAVING difference <> 0"""

REVENUE_BY_STATE_AND_TIER = f"""
SELECT state, category, price_tier, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS units,
    round(sum(net), 2)::DECIMAL(28, 2) AS net_revenue
FROM {_ITEMS} JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
JOIN (SELECT product_id, category, {_PRICE_TIER} AS price_tier FROM shop_products) USING (product_id)
WHERE status = 'Delivered' GROUP BY ALL"""

CUSTOMER_VALUE_RANKING = """
SELECT customer_id, count(order_id) AS order_count, count(*) FILTER (status = 'Delivered') AS delivered_orders,
    coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0)::DECIMAL(22, 2) AS delivered_revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    rank() OVER (ORDER BY delivered_revenue DESC) AS rank_no
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY customer_id"""

FREQUENT_PRODUCT_SETS = """
WITH members AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
support AS (SELECT greatest(5, count(DISTINCT order_id) * 0.0005) FROM members),
pairs AS (
    SELECT order_id, [s.product_id, m.product_id] AS items
    FROM members s JOIN members m USING (order_id) WHERE m.product_id > s.product_id
    QUALIFY count(*) OVER (PARTITION BY items) >= (FROM support)),
triples AS (
    SELECT order_id, s.items || [product_id] AS items
    FROM pairs s JOIN members USING (order_id) WHERE product_id > s.items[2]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= (FROM support)),
quadruples AS (
    SELECT order_id, s.items || [product_id] AS items
    FROM triples s JOIN members USING (order_id) WHERE product_id > s.items[3]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= (FROM support))
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    len(items)::INT AS set_size, count(*) AS order_count
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY ALL"""

UPSERT_PRODUCTS = f"""
WITH winners AS (
    SELECT product_id, product_name, category, brand, unit_price::DECIMAL(10, 2) AS unit_price, stock_qty
    FROM {INSERTS_WITH_DEFAULTS["products"]}
    WHERE product_id IS NOT NULL AND length(product_name) <= 100 AND length(category) <= 50 AND length(brand) <= 50
        AND unit_price > 0 AND unit_price < 100000000 AND stock_qty >= 0
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY product_id)),
changes AS (FROM winners EXCEPT FROM shop_products)
SELECT *, 'kept' AS action FROM shop_products ANTI JOIN changes USING (product_id)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN shop_products USING (product_id)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN shop_products USING (product_id)"""

WRITE_SHOP_CLUSTERED = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value,
        count(*) AS row_count, min({key}) AS min_id, max({key}) AS max_id FROM {table} GROUP BY {column}"""
    for table, key, columns in (
        ("shop_customers", "customer_id", ["city", "state"]),
        ("shop_products", "product_id", ["category"]),
        ("shop_orders", "order_id", ["order_date", "status"]),
    )
    for column in columns
)

APPLY_INSERT_DEFAULTS = " UNION ALL BY NAME ".join(
    f"SELECT '{target}' AS target, entry_id, {columns} FROM {INSERTS_WITH_DEFAULTS[target]}"
    for target, columns in zip(
        INSERTS_WITH_DEFAULTS,
        ("is_premium", "stock_qty", "status, order_date", "discount_pct"),
    )
)

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""SELECT '{target}' AS target, key_value, count(*) FILTER (is_stored) AS stored_rows,
        count(*) FILTER (NOT is_stored) AS submitted_rows
    FROM (SELECT {key} AS key_value, true AS is_stored FROM shop_{target}
        UNION ALL SELECT {key}, false FROM {INSERTS_WITH_DEFAULTS[target]})
    GROUP BY key_value HAVING count(*) > 1 OR key_value IS NULL"""
    for target, key in zip(
        INSERTS_WITH_DEFAULTS, ("customer_id", "product_id", "order_id", "item_id")
    )
)

CHECK_UNIQUE_EMAILS = """
SELECT lower(address) AS email, count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS submitted_rows, count(DISTINCT customer_id) AS customer_count
FROM (SELECT email AS address, customer_id, true AS is_stored FROM shop_customers
    UNION ALL SELECT email, customer_id, false FROM customer_inserts)
WHERE address IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_REQUIRED_VALUES = " UNION ALL ".join(
    _cell_violations_sql(target, column, f"{column} IS NULL")
    for target, columns in (
        ("customers", "customer_id first_name last_name email city state join_date"),
        ("products", "product_id product_name category brand unit_price stock_qty"),
        ("orders", "order_id customer_id order_date status total_amount"),
        ("order_items", "item_id order_id product_id quantity unit_price"),
    )
    for column in columns.split()
)

CHECK_VALUE_RANGES = " UNION ALL ".join(
    _cell_violations_sql(
        target,
        column,
        f"{column} {violation_condition}",
        f"{column}::DECIMAL(18, 2) AS value",
    )
    for target, column, violation_condition in (
        ("products", "unit_price", "<= 0"),
        ("products", "stock_qty", "< 0"),
        ("orders", "total_amount", "< 0"),
        ("order_items", "quantity", "<= 0"),
        ("order_items", "unit_price", "<= 0"),
        ("order_items", "discount_pct", "NOT BETWEEN 0 AND 100"),
    )
)

_CHARACTERS = "length({})"
_DIGITS = "length(trunc(abs({}))::VARCHAR)"

CHECK_TYPE_BOUNDS = " UNION ALL ".join(
    _cell_violations_sql(
        target,
        column,
        "size > allowed_size",
        f"{size_template.format(column)}::INT AS size, {limit} AS allowed_size",
    )
    for target, columns, size_template, limit in (
        ("customers", "first_name last_name city state", _CHARACTERS, 50),
        ("customers", "email", _CHARACTERS, 100),
        ("products", "product_name", _CHARACTERS, 100),
        ("products", "category brand", _CHARACTERS, 50),
        ("products", "unit_price", _DIGITS, 8),
        ("orders", "status", _CHARACTERS, 20),
        ("orders", "total_amount", _DIGITS, 10),
        ("order_items", "unit_price", _DIGITS, 8),
        ("order_items", "discount_pct", _DIGITS, 3),
    )
    for column in columns.split()
)

CHECK_ALLOWED_STATUS = """
SELECT entry_id, statement_id, order_id, status FROM order_inserts
WHERE NOT use_default AND status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    _cell_violations_sql(
        target,
        key,
        f"""{key} IS NOT NULL AND {key} NOT IN (
            SELECT {key} FROM shop_{parent} UNION SELECT {key} FROM {INSERTS_WITH_DEFAULTS[parent]} WHERE {key} IS NOT NULL)""",
        f"{key} AS missing_id",
    )
    for target, key, parent in (
        ("orders", "customer_id", "customers"),
        ("order_items", "order_id", "orders"),
        ("order_items", "product_id", "products"),
    )
)
