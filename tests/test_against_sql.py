"""Every query with restating SQL returns the same rows as that SQL run by DuckDB,
on the small tables and on the copy with nulls, repeats and odd rows."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_dir
from tests.sqlcheck import compare

# (plans module, module holding its restating SQL)
MODULES = [
    ("ledger", "ledger_sql"),
    ("catalog", "catalog_sql"),
    ("listings", "listings_sql"),
    ("shipping", "shipping_sql"),
    ("money", "money_sql"),
    ("quality", "quality_sql"),
    ("profit", "profit_sql"),
]
# Queries whose new rows get generated ids: compared without the id column.
WITHOUT_ID = {"load_product_batches", "sync_sku_master"}


def _cases():
    for plans_name, sql_name in MODULES:
        sql_module = importlib.import_module(f"sellerlake.plans.{sql_name}")
        plans = importlib.import_module(f"sellerlake.plans.{plans_name}")
        for const in dir(sql_module):
            if const.isupper() and not const.startswith("_") and not const.endswith("_CTE"):
                query = const.lower()
                if hasattr(plans, query):
                    yield pytest.param(plans, query, getattr(sql_module, const), id=query)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plans,query,sql", list(_cases()))
def test_query_matches_restating_sql(spark, folder, plans, query, sql):
    base = data_dir(folder)
    df = getattr(plans, query)(spark, base)
    if query in WITHOUT_ID:
        df = df.drop("id")
    assert compare(df, base, sql) == []
