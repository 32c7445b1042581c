"""Searches, pages and checks move and hold little however large their tables are."""

from __future__ import annotations

import datetime as dt
import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from sellerlake.operators import catalog as C
from sellerlake.plans import ledger as P
from sellerlake.schemas import table_schema

T0 = dt.datetime(2026, 1, 1)


def _plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


def _inputs(plan: str, node: str) -> list[str]:
    """What each ``node`` of a formatted plan reads."""
    return re.findall(rf"^\(\d+\) {node}.*\nInput(?: \[\d+\])?: (.*)$", plan, re.M)


def test_name_search_broadcasts_no_row_per_product(spark, tmp_path):
    made = spark.createDataFrame([(str(i), f"Lamp {i:04}") for i in range(300)], "id string, name string").selectExpr(
        "id", "name", "'c' AS category", "CAST(1 AS decimal(12,4)) AS base_cost", "CAST(1 AS decimal(10,4)) AS size")
    made.write.parquet(f"{tmp_path}/products")
    products = spark.read.parquet(f"{tmp_path}/products")
    terms = spark.createDataFrame([("lamp 0007",), ("AMP 001",), ("p%29_",), ("none",)], "term string")
    for search in (C.match_products, C.search_products):
        found = search(terms, products, k=10)
        sent = _inputs(_plan(found), "BroadcastExchange")
        assert not [columns for columns in sent if re.search(r"\bid#", columns)]
        counts = {r["term"]: r["count"] for r in found.groupBy("term").count().collect()}
        assert counts == {"lamp 0007": 1, "AMP 001": 10, "p%29_": 10}


def test_name_search_builds_no_table_in_the_driver(spark):
    products = spark.createDataFrame([("1", "Oak Lamp"), ("2", "Lamp"), ("3", "Rug")], "id string, name string").selectExpr(
        "id", "name", "'c' AS category", "CAST(1 AS decimal(12,4)) AS base_cost", "CAST(1 AS decimal(10,4)) AS size")
    found = C.search_products(spark.createDataFrame([("lamp",), ("r_g",), ("none",)], "term string"), products)
    assert sorted((r["term"], r["rank"], r["id"]) for r in found.collect()) == [("lamp", 1, "2"), ("lamp", 2, "1"), ("r_g", 1, "3")]
    assert "BroadcastExchange" not in _plan(found)


def _ledger_folder(spark, folder, rows: list[dict]) -> str:
    schema = spark.createDataFrame([], table_schema("ledger_rows")).schema
    made = [tuple({"received_at": T0, **r}.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(made, schema).write.parquet(f"{folder}/ledger_rows.parquet")
    return str(folder)


def test_ledger_page_folds_only_its_own_transactions_whole(spark, tmp_path):
    base = _ledger_folder(spark, tmp_path, [
        {"upload_id": u, "position": i, "transaction_id": t, "transaction_date": d, "description": f"{t}{u}"}
        for u, i, t, d in [(1, 0, "a", "2026-01-01T12:00:00Z"), (1, 1, "b", None), (2, 0, "a", "2026-02-01T12:00:00Z"),
                           (2, 1, "c", "2026-01-05T12:00:00Z"), (2, 2, None, None)]])
    page = P.ledger_page(spark, base)
    assert [(r["position"], r["id"], r["description"], r["total_count"]) for r in page.orderBy("position").collect()] == [
        (1, "b", "b1", 3), (2, "a", "a2", 3), (3, "c", "c2", 3)]
    # In the plan's order, from the scan up: whole rows are first limited to the page's ids.
    plan = _plan(page)
    limited, folded = plan.find("Join type: LeftSemi"), plan.find("partial_max_by(struct(file_name")
    assert 0 < limited < folded


def test_copies_are_compared_without_moving_whole_rows(spark, tmp_path):
    same = {"description": "x", "sku": None, "total": 0.0}
    copies = [[same, same], [same, {**same, "total": -0.0}], [same, {**same, "total": None}],
              [same, {**same, "description": None, "sku": "x"}], [same]]
    base = _ledger_folder(spark, tmp_path, [{"upload_id": 1, "position": i, **c} for i, cs in enumerate(copies) for c in cs])
    found = P.duplicate_deliveries(spark, base)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 2, True), (1, 1, 2, True), (1, 2, 2, False), (1, 3, 2, False)]
    # A struct would hold a whole row.
    assert "struct(" not in _plan(found)
