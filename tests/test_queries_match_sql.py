"""Compare every query expressible in SQL with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from tallyroom.plans import reporting
from tallyroom.plans import sql as reporting_sql
from tallyroom.plans.listings import queries as listing_queries
from tallyroom.plans.listings import sql as listing_sql
from tallyroom.plans.sales import queries as sales_queries
from tallyroom.plans.sales import sql as sales_sql
from tallyroom.plans.shop import queries as shop_queries
from tallyroom.plans.shop import sql as shop_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    name.lower(): (getattr(queries, name.lower()), statement)
    for queries, sql in [
        (listing_queries, listing_sql),
        (sales_queries, sales_sql),
        (shop_queries, shop_sql),
        (reporting, reporting_sql),
    ]
    for name, statement in vars(sql).items()
    if name.isupper() and hasattr(queries, name.lower())
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a function that runs the selected comparisons and caches the results per data directory.

    Queries run concurrently because a single query leaves most cores idle.
    """
    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def compare(name: str, data_dir: str) -> None:
        query, statement = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), statement, data_dir)

    @cache
    def compare_all(data_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(compare, name, data_dir)
                for name in sorted(selected_names)
            }

    return compare_all


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, data_dir, name):
    comparisons(data_dir)[name].result()
