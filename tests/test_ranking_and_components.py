"""Exact ranks and connected components on inputs that need several passes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sellerlake.operators.common import with_position
from sellerlake.operators.components import connected_components
from sellerlake.operators.listings import link_products


@pytest.mark.parametrize("partitions", [8, 200])
def test_positions_are_exact_with_extra_columns(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(0, 300_000, 1, 16).select(
            "id", (F.hash("id") % 1000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
        ranked = with_position(rows, [F.col("k").asc(), F.col("id").desc()])
        got = ranked.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(got) == (300_000, 1, 300_000)
        top = ranked.where("position <= 3").orderBy("position").select("k", "id").collect()
        assert top == rows.orderBy("k", F.desc("id")).select("k", "id").limit(3).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_components_of_chain_star_and_loops(spark):
    # A chain whose ids do not run along it, a star, a self-loop and a NULL end.
    chain = [(i * 37 % 401, (i + 1) * 37 % 401) for i in range(400)]
    star = [(1000 + i, 999) for i in range(50)]
    edges = spark.createDataFrame(chain + star + [(5000, 5000), (5001, None)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {i: 0 for i in range(1, 401)} | {1000 + i: 999 for i in range(50)}


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_products_linked_through_a_long_chain_form_one_group(spark):
    # Made-up listings: product i shares a SKU with i+1, with a second low id far along the chain.
    name = lambda i: f"p{(i * 7) % 400:04d}"
    rows = [(name(i), f"sku{j}", None) for i in range(400) for j in (i, i + 1)]
    got = link_products(spark.createDataFrame(rows, "product_id string, sku string, asin string"))
    assert got.select("group_id", "group_size").distinct().collect() == [("p0000", 400)]
    assert got.count() == 400
