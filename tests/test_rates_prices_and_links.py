"""Rates in force, recommended prices, merged duplicates and links found for listings, on small rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from sellerlake import jobs
from sellerlake.operators import catalog as C
from sellerlake.operators import listings as LI
from sellerlake.operators import profit as P
from sellerlake.schemas import table_schema
from tests.conftest import data_dir

NOW = "2026-01-01T00:00:00"


def _table(spark, name, rows):
    """Rows of a declared table from dictionaries; what they leave out is NULL."""
    schema = spark.createDataFrame([], table_schema(name)).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def test_recommended_prices(spark):
    listings = _table(spark, "listings", [
        {"id": "own", "product_id": "p", "country_code": "US", "fulfillment_type": "FBM", "listing_price": Decimal("25")},
        {"id": "fba", "product_id": "p", "country_code": "US", "listing_price": Decimal("0")},
        {"id": "dear", "product_id": "q", "country_code": "US", "listing_price": Decimal("25")},
        {"id": "no rate", "product_id": "p", "country_code": "UK", "listing_price": Decimal("25")}])
    products = _table(spark, "products", [{"id": "p", "category": "a", "base_cost": Decimal("10")},
                                          {"id": "q", "category": "b", "base_cost": Decimal("10")}])
    shares = spark.createDataFrame([("a", "US", 20.0, 5.0, None), ("b", "US", 70.0, None, None), ("a", "UK", 20.0, 0.0, 0.0)],
                                   "category string, marketplace_code string, selling_fee_percent double, "
                                   "fba_fee_percent double, vat_percent double")
    configs = _table(spark, "marketplace_profit_configs", [{"marketplace_code": "US", "currency": "USD"},
                                                           {"marketplace_code": "UK", "currency": "GBP"}])
    rates = spark.createDataFrame([("USD", Decimal("1")), ("GBP", Decimal("0"))], "currency_code string, rate_to_usd decimal(18,8)")
    got = {r["id"]: (r["fee_percent"], r["margin_percent"], r["target_price"] and round(r["target_price"], 6))
           for r in P.recommend_prices(listings, products, shares, configs, rates).collect()}
    assert got == {"own": (20.0, 40.0, 20.0), "fba": (25.0, None, round(10 / 0.45, 6)), "dear": (70.0, -10.0, None),
                   "no rate": (20.0, None, None)}


def test_duplicates_merge_into_the_oldest_and_merging_again_changes_nothing(spark):
    products = _table(spark, "products", [
        {"id": "1", "name": "LAMP ", "base_cost": Decimal("5"), "created_at": None, "category": "late"},
        {"id": "2", "name": "Lamp", "created_at": _at(1), "category": ""},
        {"id": "3", "name": "lamp", "created_at": _at(2), "base_cost": Decimal("0"), "size": Decimal("2")},
        {"id": "4", "name": " "}, {"id": "5", "name": " "}, {"id": "6", "name": "Rug"}])
    merged, merges = C.merge_duplicates(products, NOW)
    rows = {r["id"]: r for r in merged.collect()}
    assert {i: r["merged"] for i, r in rows.items()} == {"2": 2, "4": 0, "5": 0, "6": 0}
    assert (rows["2"]["name"], rows["2"]["category"], rows["2"]["base_cost"], rows["2"]["size"]) == ("Lamp", "", 0, 2)
    assert {tuple(r) for r in merges.collect()} == {("1", "2"), ("3", "2")}
    again, none = C.merge_duplicates(merged.drop("merged"), "2027-01-01T00:00:00")
    assert none.count() == 0 and again.drop("merged").exceptAll(merged.drop("merged")).count() == 0


def test_first_kind_of_evidence_decides_and_repeated_keys_are_left_out(spark):
    key = {"marketplace_id": "m", "country_code": "US"}
    listings = _table(spark, "listings", [
        {"id": "a", "product_id": "p1", "sku": "S1", "asin": "A1", **key}, {"id": "b", "product_id": "p2", "sku": "S2", "asin": "A1", **key},
        {"id": "c", "product_id": "gone", "sku": "S3", **key},
        {"id": "repeats", "sku": "S1", "asin": "A1", **key}, {"id": "twice", "sku": "S3", "asin": "A1", **key},
        {"id": "first", "sku": "S4", **key}, {"id": "second", "sku": "S4", **key}, {"id": "blank", "sku": "", "asin": "", **key},
        {"id": "elsewhere", "sku": "S1", "marketplace_id": None, "country_code": "US"}])
    products = _table(spark, "products", [{"id": "p1", "product_sku": ""}, {"id": "p2"}, {"id": "p3", "product_sku": "I4"}])
    master = _table(spark, "sku_master", [{"id": "1", "sku": "S4", "internal_sku": "I4", "country_code": "US"},
                                          {"id": "2", "sku": "S4", "internal_sku": "I4", "country_code": "UK"},
                                          {"id": "3", "sku": "", "internal_sku": "I4"}, {"id": "4", "sku": "S3", "internal_sku": ""}])
    links = LI.find_products(listings, products, master)
    assert {tuple(r) for r in links.collect()} == {
        ("repeats", "sku", 1, "p1"), ("twice", "asin", 2, None), ("first", "internal_sku", 1, "p3"),
        ("second", "internal_sku", 1, "p3"), ("blank", None, 0, None), ("elsewhere", "sku", 1, "p1")}
    nxt, refused = LI.set_products(listings, links, NOW)
    assert {r["id"] for r in refused.collect()} == {"repeats", "second"}
    found = {r["id"]: r["product_id"] for r in nxt.collect()}
    assert found == {"a": "p1", "b": "p2", "c": "gone", "repeats": None, "twice": None, "first": "p3", "second": None,
                     "blank": None, "elsewhere": "p1"}


def test_jobs_write_whole_tables(spark, scratch_dir):
    base, out = data_dir("odd"), os.path.join(scratch_dir, "links-and-prices")
    table = lambda name: os.path.join(base, f"{name}.parquet")
    counts = lambda report: {r["table_name"]: r["rows"] for r in report.collect()}
    listings = spark.read.parquet(table("listings"))
    linked = counts(jobs.link_listings(spark, table("listings"), table("products"), table("sku_master"), f"{out}/links", NOW))
    assert linked["listings"] == listings.count() and linked["links"] == listings.where("product_id IS NULL").count()
    merged = counts(jobs.merge_duplicate_products(spark, table("products"), table("listings"), table("cost_profiles"),
                                                  f"{out}/merged", NOW))
    assert merged["products"] + merged["merged_products"] == spark.read.parquet(table("products")).count()
    assert merged["listings"] == listings.count()
    assert jobs.recommend_prices(spark, base, f"{out}/prices").first()["listings"] == listings.count()
    report = jobs.convert_ledger(spark, base, f"{out}/dollars").collect()
    assert sum(r["rows"] for r in report) == spark.read.parquet(f"{out}/dollars").count() > 0
