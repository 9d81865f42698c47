"""Retail table schemas: product listings, denormalized order lines and a four-table shop model."""

from dataclasses import dataclass
from decimal import Decimal

from tallyroom.spec import Field, Table

# Columns of a crawled product page, in source CSV order.
LISTING_FIELDS = (
    Field("product_id", "bigint"),
    Field("title", "string"),
    Field("rating", "double"),
    Field("ratings_count", "bigint"),
    Field("discount", "double"),
    Field("seller_name", "string"),
    Field("seller_information", "string"),
    Field("variations", "string"),
    Field("what_customers_said", "string"),
)

LISTINGS = Table(
    "listings",
    (Field("row_no", "bigint", required=True), *LISTING_FIELDS),
    key="row_no",
)

# Columns of an order line, in source CSV order.
ORDER_LINES = Table(
    "order_lines",
    (
        Field("row_id", "bigint"),
        Field("order_id", "string"),
        Field("order_date", "date"),
        Field("ship_date", "date"),
        Field("ship_mode", "string"),
        Field("customer_id", "string"),
        Field("customer_name", "string"),
        Field("segment", "string"),
        Field("country", "string"),
        Field("city", "string"),
        Field("state", "string"),
        Field("postal_code", "int"),
        Field("region", "string"),
        Field("product_id", "string"),
        Field("category", "string"),
        Field("sub_category", "string"),
        Field("product_name", "string"),
        Field("sales", "double"),
        Field("quantity", "int"),
        Field("discount", "double"),
        Field("profit", "double"),
    ),
)

# Order lines as stored by the loaders, with lineage columns for the source file and line number.
LINE_ORIGIN = (Field("file_id", "bigint"), Field("line_no", "bigint"))
LOADED_LINES = Table("loaded_lines", (*LINE_ORIGIN, *ORDER_LINES.fields))

# Allowed values for an order's status.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")

CUSTOMERS = Table(
    "shop_customers",
    (
        Field("customer_id", "bigint", required=True),
        Field("first_name", "string", required=True, max_length=50),
        Field("last_name", "string", required=True, max_length=50),
        Field(
            "email", "string", required=True, max_length=100, unique_ignoring_case=True
        ),
        Field("city", "string", required=True, max_length=50),
        Field("state", "string", required=True, max_length=50),
        Field("join_date", "date", required=True),
        Field("is_premium", "boolean", default=False),
    ),
    key="customer_id",
    indexed=("state", "city"),
)

PRODUCTS = Table(
    "shop_products",
    (
        Field("product_id", "bigint", required=True),
        Field("product_name", "string", required=True, max_length=100),
        Field("category", "string", required=True, max_length=50),
        Field("brand", "string", required=True, max_length=50),
        Field("unit_price", "decimal(10,2)", required=True, check="unit_price > 0"),
        Field("stock_qty", "int", required=True, default=0, check="stock_qty >= 0"),
    ),
    key="product_id",
    indexed=("category",),
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", "bigint", required=True),
        Field("customer_id", "bigint", required=True, parent=CUSTOMERS),
        Field("order_date", "date", required=True),
        Field(
            "status",
            "string",
            required=True,
            max_length=20,
            default="Pending",
            allowed=ORDER_STATUSES,
        ),
        Field(
            "total_amount", "decimal(12,2)", required=True, check="total_amount >= 0"
        ),
    ),
    key="order_id",
    indexed=("status", "order_date"),
)

ORDER_ITEMS = Table(
    "shop_order_items",
    (
        Field("item_id", "bigint", required=True),
        Field("order_id", "bigint", required=True, parent=ORDERS),
        Field("product_id", "bigint", required=True, parent=PRODUCTS),
        Field("quantity", "int", required=True, check="quantity > 0"),
        Field("unit_price", "decimal(10,2)", required=True, check="unit_price > 0"),
        Field(
            "discount_pct",
            "decimal(5,2)",
            default=Decimal("0.00"),
            check="discount_pct BETWEEN 0 AND 100",
        ),
    ),
    key="item_id",
)


@dataclass(frozen=True)
class InsertTarget:
    """A shop table targeted by insert statements. ``dated`` is the column that can be set to the current date."""

    name: str
    table: Table
    log_name: str
    dated: str | None = None

    @property
    def log(self) -> Table:
        """The insert log table: the target's columns with constraints removed and decimal types widened."""
        submitted_fields = [
            Field(field.name, "decimal(18,2)" if field.max_whole_digits else field.type)
            for field in self.table.fields
        ]
        flags = ["use_default", "use_today"] if self.dated else ["use_default"]
        return Table(
            self.log_name,
            (
                Field("entry_id", "bigint", required=True),
                Field("statement_id", "bigint", required=True),
                *submitted_fields,
                *(Field(flag, "boolean", required=True) for flag in flags),
            ),
            key="entry_id",
        )


CUSTOMERS_TARGET = InsertTarget("customers", CUSTOMERS, "customer_inserts")
PRODUCTS_TARGET = InsertTarget("products", PRODUCTS, "product_inserts")
ORDERS_TARGET = InsertTarget("orders", ORDERS, "order_inserts", dated="order_date")
ORDER_ITEMS_TARGET = InsertTarget("order_items", ORDER_ITEMS, "item_inserts")

# In foreign key dependency order: parent tables before child tables.
TARGETS = (CUSTOMERS_TARGET, PRODUCTS_TARGET, ORDERS_TARGET, ORDER_ITEMS_TARGET)
