"""Report settings: date ranges, filter values, thresholds and top-k limits."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from tallyroom.operators.spelling import Collation


@dataclass(frozen=True)
class ReportSettings:
    spelling: Collation = Collation.EXACT

    # Sales reports.
    first_day: date = date(2016, 1, 1)
    last_day: date = date(2017, 1, 1)
    ship_mode: str = "First Class"
    top_products: int = 3
    top_categories: int = 5
    top_customers: int = 10
    sales_above: Decimal = Decimal(10000)
    profit_below: Decimal = Decimal(1000)

    # Shop reports.
    first_order_day: date = date(2024, 8, 10)
    last_order_day: date = date(2024, 8, 25)
    status: str = "Delivered"
    category: str = "Electronics"
    price_above: Decimal = Decimal(2000)
    state: str = "Maharashtra"
    join_year: int = 2024


DEFAULT_REPORT_SETTINGS = ReportSettings()
