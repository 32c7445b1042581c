"""Keyed merges equal a row-by-row model; updates, inserts, schema conformance,
field normalisation and listing-file import.  All rows are made up for the test."""

from __future__ import annotations

import os
import random
import uuid

from pyspark.sql import functions as F

from sellerlake.operators import listings as LI
from sellerlake.operators import upkeep as U

NOW = "2026-07-01T00:00:00"
SCHEMA = "id string, k string, a int, b int, c int, created_at timestamp_ntz, updated_at timestamp_ntz"


def _model(stored, batch):
    """Apply batch rows one by one: a replaced, b patched, c insert-only."""
    table = {r[1]: dict(zip(["id", "k", "a", "b", "c"], r[:5])) for r in stored}
    for k, a, b, c, _ in sorted(batch, key=lambda r: r[4]):
        if k not in table:
            table[k] = {"id": None, "k": k, "a": a, "b": b, "c": c}
        else:
            row = table[k]
            row["a"] = a
            row["b"] = b if b is not None else row["b"]
    return {k: (v["a"], v["b"], v["c"]) for k, v in table.items()}


def test_merge_keyed_matches_row_by_row_model(spark):
    rng = random.Random(7)
    for trial in range(3):
        stored = [(f"id{i}", f"k{i}", rng.choice([None, 1, 2]), rng.choice([None, 3]), i, None, None)
                  for i in range(6)]
        batch = [(f"k{rng.randrange(9)}", rng.choice([None, 5, 6]), rng.choice([None, 7, 8]),
                  rng.choice([None, 9]), seq) for seq in range(25)]
        target = spark.createDataFrame(stored, SCHEMA)
        b = spark.createDataFrame(batch, "k string, a int, b int, c int, seq int")
        nxt, outcome = U.merge_keyed(target, b, ["k"], replace=["a"], patch=["b"], insert_only=["c"], now=NOW)
        got = {r["k"]: (r["a"], r["b"], r["c"]) for r in nxt.collect()}
        assert got == _model(stored, batch)
        # Splitting the batch into two loads in order gives the same table.
        first, second = b.where("seq < 12"), b.where("seq >= 12")
        step, _ = U.merge_keyed(target, first, ["k"], replace=["a"], patch=["b"], insert_only=["c"], now=NOW)
        two, _ = U.merge_keyed(step, second, ["k"], replace=["a"], patch=["b"], insert_only=["c"], now=NOW)
        assert {r["k"]: (r["a"], r["b"], r["c"]) for r in two.collect()} == got
        touched = {r["k"] for r in outcome.collect()}
        assert touched == {r[0] for r in batch}


def test_update_rows_reports_unknown_ids(spark):
    target = spark.createDataFrame([("1", "x", 1, 1, 1, None, None)], SCHEMA)
    changes = spark.createDataFrame([("1", None, 5, 1), ("2", 3, 3, 1)], "id string, a int, b int, seq int")
    nxt, unknown = U.update_rows(target, changes, patch=["a"], replace=["b"], now=NOW)
    row = nxt.collect()[0]
    assert (row["a"], row["b"], row["c"]) == (1, 5, 1)
    assert [r[0] for r in unknown.collect()] == ["2"]


def test_append_rows_rejects_duplicates_and_defaults(spark):
    target = spark.createDataFrame([("1", "x", 1, 1, 1, None, None)], SCHEMA)
    rows = spark.createDataFrame([("x", 1), ("y", 2), ("y", 3), ("z", 4)], "k string, seq int")
    nxt, rejected, log = U.append_rows(target, rows, ["k"], defaults={"c": 0}, now=NOW)
    assert sorted(r["k"] for r in nxt.collect()) == ["x", "y", "z"]
    assert {r["k"]: r["reason"] for r in rejected.collect()} == {"x": "duplicate key", "y": "duplicate key in batch"}
    assert tuple(log.collect()[0])[1:] == (2, 2)
    assert {r["k"]: r["c"] for r in nxt.collect()}["z"] == 0


def test_conform_schema_renames_and_adds(spark):
    old = spark.createDataFrame([("1", "{}")], "id string, column_values string")
    out = U.conform_schema(old, "category_column_defaults")
    row = out.collect()[0]
    assert row["column_defaults"] == "{}" and float(row["target_margin"]) == 30
    both = spark.createDataFrame([("1", "{}", '{"a":1}')], "id string, column_values string, column_defaults string")
    assert U.conform_schema(both, "category_column_defaults").collect()[0]["column_defaults"] == '{"a":1}'
    listing = U.conform_schema(spark.createDataFrame([("1", "US")], "id string, country_code string"), "listings")
    assert listing.collect()[0]["status"] == "active"


def test_normalize_fields(spark):
    df = spark.createDataFrame([("", "b", "0", 0), (None, "b", None, 4)],
                               "short_name string, shortName string, tax_rate string, taxRate int")
    out = U.normalize_fields(df, {"short_name": ("dflt", True), "tax_rate": ("9", False)}).collect()
    assert [(r["short_name"], int(r["tax_rate"])) for r in out] == [("b", 0), ("b", 4)]


def test_import_listing_file_by_header_and_position(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"files-{uuid.uuid4().hex}")
    os.makedirs(folder)
    with open(os.path.join(folder, "export.tsv"), "w", encoding="utf-8") as fh:
        fh.write("seller-sku\tprice\textra\nA1\t9.99\tz\n\t5\tz\nB2\t\tz\n")
    template = {"delimiter": "\t", "has_header_row": True,
                "columns": [{"header": "seller-sku", "maps_to": "sku", "required": True},
                            {"header": "price", "maps_to": "listing_price", "required": False}]}
    valid, rejected = LI.import_listing_files(spark, folder, template)
    assert sorted((r["sku"], r["listing_price"]) for r in valid.collect()) == [("A1", "9.99"), ("B2", None)]
    assert [r["missing_fields"] for r in rejected.collect()] == [["sku"]]
    no_header = dict(template, has_header_row=False)
    valid2, _ = LI.import_listing_files(spark, folder, no_header)
    assert valid2.where(F.col("sku") == "A1").count() == 1


def test_each_listing_file_maps_by_its_own_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"files-{uuid.uuid4().hex}")
    os.makedirs(folder)
    for name, text in [("a.csv", "sku,price\nA1,1\n"), ("b.csv", "price,note,sku\n2,\"x, y\",B1\n"), ("c.csv", "price\n3\n"),
                       ("d.csv", "")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    columns = [{"header": "sku", "maps_to": "sku", "required": True}, {"header": "price", "maps_to": "listing_price"}]
    valid, rejected = LI.import_listing_files(spark, folder, {"columns": columns})
    assert sorted((r["sku"], r["listing_price"]) for r in valid.collect()) == [("A1", "1"), ("B1", "2")]
    assert [(r["listing_price"], r["missing_fields"]) for r in rejected.collect()] == [("3", ["sku"])]


def test_full_refresh_counts_the_new_rows(spark):
    tables = {"a": spark.range(3), "b": spark.range(4), "c": spark.range(5)}
    after, report = U.replace_tables(tables, ["a", "b"], {"b": spark.range(2)})
    assert {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in report.collect()} == {
        "a": (3, 0), "b": (4, 2), "c": (5, 5)}
    assert after["b"].count() == 2


def test_listing_statistics_and_templates(spark):
    marketplaces = spark.createDataFrame([("m1", "Market", "MK", None)], "id string, name string, short_name string, icon string")
    listings = spark.createDataFrame([("p1", "m1"), ("p1", "m1"), (None, None), ("p2", "gone")],
                                     "product_id string, marketplace_id string")
    stats = LI.listing_stats(listings, marketplaces).first()
    assert tuple(stats) == (4, 2, 2, {"MK": 2, "Unknown": 2})
    templates = spark.createDataFrame([("1", "b", "m1", False), ("2", "c", None, True), ("3", "a", "m1", False)],
                                      "id string, name string, marketplace_id string, is_default boolean")
    rows = LI.templates_with_marketplace(templates, marketplaces).orderBy("position").collect()
    assert [(r["id"], r["marketplace_name"]) for r in rows] == [("2", None), ("3", "Market"), ("1", "Market")]


def test_listing_values_update_all_or_insert(spark):
    listings = spark.createDataFrame(
        [("l1", "p", "m", "US", "{}", "FBA", "s1", None, None, "active", None, None),
         ("l2", "p", "m", "US", "{}", "FBA", "s2", None, None, "active", None, None)],
        "id string, product_id string, marketplace_id string, country_code string, column_values string, "
        "fulfillment_type string, sku string, asin string, listing_price decimal(10,2), status string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame([("p", "m", "US", '{"x":1}', "FBM", 1), ("q", "m", "DE", '{"y":2}', None, 1)],
                                  "product_id string, marketplace_id string, country_code string, "
                                  "column_values string, fulfillment_type string, seq int")
    nxt, outcome = LI.merge_listing_values(listings, batch, NOW)
    rows = {r["id"]: r for r in nxt.collect()}
    assert rows["l1"]["column_values"] == '{"x":1}' and rows["l2"]["fulfillment_type"] == "FBM"
    new = [r for r in rows.values() if r["product_id"] == "q"]
    assert len(new) == 1 and new[0]["sku"] is None
    assert {r["product_id"]: r["outcome"] for r in outcome.collect()} == {"p": "updated", "q": "inserted"}


def test_lookup_split_report_delete_export(spark):
    rates = spark.createDataFrame([("EUR", 1.1, "a"), ("GBP", 1.3, "b")], "currency_code string, rate double, id string")
    keys = spark.createDataFrame([("eur",), ("xyz",)], "currency_code string")
    got = {r["currency_code"]: (r["found"], r["rate"]) for r in
           U.lookup_keys(keys, rates, ["currency_code"], upper=["currency_code"]).collect()}
    assert got == {"EUR": (True, 1.1), "XYZ": (False, None)}
    ok, bad = U.split_valid(spark.createDataFrame([("a", ""), ("b", "x")], "sku string, marketplace string"),
                            ["sku", "marketplace"])
    assert ok.count() == 1 and bad.collect()[0]["reject_reason"] == "missing marketplace"
    outcomes = spark.createDataFrame([("inserted",), ("updated",), ("updated",)], "outcome string")
    assert tuple(U.merge_report(outcomes, bad).collect()[0]) == (1, 2, 0, 1, 4)
    tmpl = spark.createDataFrame([("1", True), ("2", False), ("3", False)], "id string, is_system boolean")
    kept, n = U.delete_rows(tmpl, spark.createDataFrame([("1",), ("2",)], "id string"), ["id"],
                            protect=F.col("is_system"))
    assert sorted(r["id"] for r in kept.collect()) == ["1", "3"] and n.collect()[0][0] == 1
    routes = spark.createDataFrame([("r2", "B"), ("r1", "A"), ("r3", None)], "id string, name string")
    assert [r["id"] for r in U.sorted_export(routes, "shipping_routes").orderBy("position").collect()] == \
        ["r1", "r2", "r3"]


def test_positions_are_exact_with_a_hot_leading_key(spark):
    from pyspark.sql import Window
    from sellerlake.operators.common import with_position
    # A third of the rows share the leading sort key.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")))
        .alias("k"), F.col("id"))
    ranked = with_position(df, [F.col("k").asc(), F.col("id").desc()])
    expected = df.withColumn("want", F.row_number().over(Window.orderBy(F.col("k").asc(), F.col("id").desc())))
    joined = ranked.join(expected, ["k", "id"])
    assert joined.where(F.col("position") != F.col("want")).count() == 0
    assert ranked.count() == 30000
