"""Hand-made cases for catalogue, listing, SKU-master, shipping, expense and
exchange-rate rules.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from sellerlake.operators import catalog as C
from sellerlake.schemas import table_schema

NOW = "2026-07-01T00:00:00"
T0 = dt.datetime(2026, 1, 1)


def _df(spark, table, rows):
    fields = [c.strip().split(" ", 1) for c in _split(table_schema(table))]

    def value(row, name, dtype):
        v = row.get(name)
        if v is not None and dtype.startswith("decimal"):
            return decimal.Decimal(str(v))
        return v
    return spark.createDataFrame([tuple(value(r, n, t) for n, t in fields) for r in rows], table_schema(table))


def _split(ddl):
    out, depth, cur = [], 0, ""
    for ch in ddl + ",":
        depth += ch in "<(" and 1 or 0
        depth -= ch in ">)" and 1 or 0
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    return out


def test_dedupe_keeps_last_untrimmed_spelling(spark):
    rows = _df(spark, "product_rows", [
        {"batch_id": 1, "position": 0, "name": "Lamp", "base_cost": 5.0},
        {"batch_id": 1, "position": 1, "name": "\t lamp "},
        {"batch_id": 1, "position": 2, "name": " "},
        {"batch_id": 1, "position": 3, "name": None},
    ])
    got = C.dedupe_batches(rows).collect()
    assert [(r["name"], r["base_cost"], r["name_key"]) for r in got] == [("\t lamp ", None, "lamp")]


def test_merge_replaces_category_and_patches_cost(spark):
    products = _df(spark, "products", [{"id": "p1", "name": "Lamp", "category": "A", "base_cost": 5,
                                        "source": "manual", "created_at": T0, "updated_at": T0}])
    batch = C.dedupe_batches(_df(spark, "product_rows", [
        {"batch_id": 1, "position": 0, "name": "Lamp"},
        {"batch_id": 2, "position": 0, "name": "lamp", "base_cost": 1.23456, "source": ""},
    ]))
    got = {r["name"]: r for r in C.merge_products(products, batch, NOW).collect()}
    assert got["Lamp"]["category"] is None and float(got["Lamp"]["base_cost"]) == 5
    assert got["Lamp"]["source"] == "manual" and got["Lamp"]["id"] == "p1"
    assert got["lamp"]["source"] == "csv" and float(got["lamp"]["base_cost"]) == 1.2346
    assert got["lamp"]["created_at"] == dt.datetime(2026, 7, 1)


def test_profile_wins_column_by_column(spark):
    products = _df(spark, "products", [{"id": "p", "name": "n", "base_cost": 9, "weight": 2,
                                        "cost_profile_id": "c"}])
    profiles = _df(spark, "cost_profiles", [{"id": "c", "name": "prof", "base_cost": 0}])
    r = C.effective_products(products, profiles).collect()[0]
    assert float(r["base_cost"]) == 0 and float(r["weight"]) == 2 and r["cost_source"] == "profile"


def test_match_exact_first_and_literal_backslash(spark):
    products = _df(spark, "products", [{"id": "1", "name": "A lamp"}, {"id": "2", "name": "Lamp"},
                                       {"id": "3", "name": "back\\slash"}, {"id": "4", "name": "lamp_x"}])
    terms = spark.createDataFrame([("lamp",), ("k\\s",), ("p_",)], "term string")
    got = [(r["term"], r["rank"], r["name"]) for r in
           C.match_products(terms, products).orderBy("term", "rank").collect()]
    assert got == [("k\\s", 1, "back\\slash"), ("lamp", 1, "Lamp"), ("lamp", 2, "A lamp"),
                   ("lamp", 3, "lamp_x"), ("p_", 1, "lamp_x")]
    search = [r["name"] for r in C.search_products(terms.where("term = 'lamp'"), products)
              .orderBy("rank").collect()]
    assert search == ["A lamp", "Lamp", "lamp_x"]


def test_short_and_wildcard_terms(spark):
    names = ["b", "ab", "%", "__", "Abc", "c%", None, "bcd"]
    products = _df(spark, "products", [{"id": str(i), "name": n} for i, n in enumerate(names)])
    terms = spark.createDataFrame([("b",), ("%",), ("__",), ("B_",), ("a%c",), ("____",)], "term string")
    found = {}
    for r in C.match_products(terms, products, k=3).orderBy("term", "rank").collect():
        found.setdefault(r["term"], []).append(r["name"])
    assert found == {"b": ["b", "Abc", "ab"], "%": ["%", "Abc", "__"], "__": ["__", "Abc", "ab"],
                     "B_": ["Abc", "bcd"], "a%c": ["Abc"]}


def test_linking_through_a_hot_sku_and_chains(spark):
    rows = [{"id": f"l{i}", "product_id": f"p{i}", "country_code": "US", "sku": "HOT"} for i in range(50)]
    rows += [{"id": "c1", "product_id": "q1", "country_code": "US", "sku": "s1"},
             {"id": "c2", "product_id": "q2", "country_code": "US", "sku": "s1", "asin": "a1"},
             {"id": "c3", "product_id": "q3", "country_code": "US", "sku": "s2", "asin": "a1"},
             {"id": "c4", "product_id": "q4", "country_code": "US", "sku": "s2"},
             {"id": "c5", "product_id": "alone", "country_code": "US", "sku": ""}]
    from sellerlake.operators.listings import link_products
    got = {r["product_id"]: (r["group_id"], r["group_size"]) for r in
           link_products(_df(spark, "listings", rows)).collect()}
    assert got["p7"] == ("p0", 50) and got["q4"] == ("q1", 4) and "alone" not in got


def test_category_default_margins(spark):
    from sellerlake.operators.upkeep import merge_keyed
    target = spark.createDataFrame([], "id string, marketplace_id string, country_code string, category string, "
                                      "fulfillment_type string, column_defaults string, target_margin decimal(5,2), "
                                      "created_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame([("m", "US", "A", "FBA", None, 0.0, 1), ("m", "US", "B", "FBA", '{"x":1}', None, 1)],
                                  "marketplace_id string, country_code string, category string, "
                                  "fulfillment_type string, column_defaults string, target_margin double, seq int")
    nxt, _ = merge_keyed(target, batch, ["marketplace_id", "country_code", "category", "fulfillment_type"],
                         replace=["column_defaults", "target_margin"],
                         defaults={"column_defaults": "{}", "target_margin": 30}, now=NOW)
    got = {r["category"]: (r["column_defaults"], float(r["target_margin"])) for r in nxt.collect()}
    assert got == {"A": ("{}", 0.0), "B": ('{"x":1}', 30.0)}
