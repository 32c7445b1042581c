"""Jobs that write category fees, delete marketplaces and page the ledger; limits of sums and numbers."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from sellerlake import jobs
from sellerlake.operators import profit as P
from sellerlake.operators.upkeep import merge_report
from sellerlake.plans.ledger import ledger
from sellerlake.schemas import table_schema
from sellerlake.sources import read_table
from tests.conftest import data_dir

NOW = "2026-07-01 00:00:00"


def test_category_expenses_are_upserted(spark, scratch_dir):
    run = os.path.join(scratch_dir, uuid.uuid4().hex)
    base = data_dir("sf0.001")
    first = jobs.store_category_expenses(spark, base, f"{run}/a", NOW)
    assert first.count() and {r["outcome"] for r in first.collect()} == {"inserted"}
    stored = spark.read.parquet(f"{run}/a").withColumn("ads_percent", F.lit(7).cast("decimal(6,4)"))
    stored.write.parquet(f"{run}/b")
    again = jobs.store_category_expenses(spark, base, f"{run}/c", NOW, expenses=f"{run}/b")
    assert {r["outcome"] for r in again.collect()} == {"updated"}
    found = spark.read.parquet(f"{run}/c")
    assert found.count() == first.count() and found.where("platform = 'amazon' AND ads_percent = 7").count() == first.count()


def test_fees_too_large_to_store_are_reported(spark):
    batch = spark.createDataFrame([("a", 100.0, 12.5), ("b", None, 1.0)],
                                  "category string, selling_fee_percent double, vat_percent double")
    shares = batch.withColumns({"marketplace_code": F.lit("UK"), "sample_size": F.lit(1), "period_start": F.lit(None).cast("date"),
                                "period_end": F.lit(None).cast("date")})
    nxt, outcomes = P.store_fee_shares(spark.createDataFrame([], table_schema("category_expenses")), shares, NOW)
    assert {r["category"]: r["unfit"] for r in outcomes.collect()} == {"a": ["selling_fee_percent"], "b": []}
    assert {r["category"]: r["vat_percent"] for r in nxt.collect()} == {"a": Decimal("12.5"), "b": Decimal(1)}


def test_deleting_marketplaces_writes_all_tables(spark, scratch_dir):
    run = os.path.join(scratch_dir, uuid.uuid4().hex)
    base = data_dir("odd")
    gone = read_table(spark, base, "marketplaces").limit(1).select("id")
    gone.write.parquet(f"{run}/ids")
    refs = read_table(spark, base, "marketplaces").select(F.col("id").alias("marketplace_id"))
    refs.unionByName(spark.createDataFrame([(None,)], "marketplace_id string")).write.parquet(f"{run}/refs")
    report = jobs.delete_marketplaces(spark, f"{run}/ids", f"{base}/marketplaces.parquet", f"{base}/listings.parquet",
                                      f"{run}/refs", f"{run}/refs", f"{run}/out")
    for r in report.collect():
        left = spark.read.parquet(f"{run}/out/{r['table_name']}.parquet")
        assert left.count() == r["rows_before"] - r["rows_deleted"]
        column = "id" if r["table_name"] == "marketplaces" else "marketplace_id"
        assert left.join(gone, left[column] == gone["id"], "left_semi").count() == 0
    assert report.count() == 4


def test_sums_of_large_amounts_are_exact(spark):
    rows = spark.range(300).select(
        F.lit("s").alias("sku"), F.lit("US").alias("marketplace_code"), F.lit(dt.date(2026, 1, 5)).alias("date_only"),
        F.lit("Order").alias("type"), F.lit("Seller").alias("fulfillment"), F.lit(1).alias("quantity"),
        F.lit(Decimal("90000000000000.0001")).cast("decimal(18,4)").alias("total"))
    facts = spark.createDataFrame([("s", "US", Decimal(1))], "sku string, marketplace_code string, cost decimal(12,4)")
    rates = spark.createDataFrame([("US", Decimal("1.00000001"))], "marketplace_code string, rate decimal(13,8)")
    got = P.profit_by_sku(rows, facts, rates).first()
    assert got["net_proceeds"] == (300 * Decimal("90000000000000.0001") * Decimal("1.00000001")).quantize(Decimal("0.0001"))


def test_load_reports_count_each_group_alone(spark):
    outcomes = spark.createDataFrame([("a", "inserted"), ("b", "updated")], "source string, outcome string")
    rejected = spark.createDataFrame([("a",)] * 5 + [("c",)], "source string")
    got = {r["source"]: tuple(r)[1:] for r in merge_report(outcomes, rejected, ["source"]).collect()}
    assert got == {"a": (1, 0, 0, 5, 6), "b": (0, 1, 0, 0, 1), "c": (0, 0, 0, 1, 1)}
