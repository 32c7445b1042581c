"""Streams equal their batch twins across restarts; jobs write readable,
month-partitioned tables; plans stay on built-in expressions."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from sellerlake import jobs
from sellerlake.operators import catalog as C
from sellerlake.operators import ledger as L
from sellerlake.sources import read_table
from sellerlake.streaming import catalog as SC
from sellerlake.streaming import money as SM
from tests.conftest import data_dir


def _split_copy(spark, scratch, table, parts, order):
    """Write ``table`` as ``parts`` files in arrival order, to feed a stream."""
    folder = os.path.join(scratch, f"{table}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    df = read_table(spark, data_dir("sf0.01"), table)
    bucket = F.ntile(parts).over(Window.orderBy(*order))
    for i in range(1, parts + 1):
        written = os.path.join(scratch, f"{table}-part-{uuid.uuid4().hex}")
        (df.withColumn("__b", bucket).where(F.col("__b") == i).drop("__b")
         .coalesce(1).write.parquet(written))
        (data_file,) = [f for f in os.listdir(written) if f.endswith(".parquet")]
        os.rename(os.path.join(written, data_file), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _files(folder):
    return sorted(os.path.join(folder, d) for d in os.listdir(folder))


def test_ingest_job_writes_month_partitions_and_prunes(spark, scratch_dir):
    base = data_dir("sf0.01")
    run = os.path.join(scratch_dir, f"ingest-{uuid.uuid4().hex}")
    report = jobs.ingest_transactions(spark, f"{base}/ledger_rows.parquet", f"{run}/ledger", f"{run}/quarantine")
    totals = report.agg(F.sum("inserted"), F.sum("rejected")).collect()[0]
    written = jobs.read_ledger(spark, f"{run}/ledger")
    assert "month" in written.columns and written.count() == totals[0]
    assert spark.read.parquet(f"{run}/quarantine").count() == totals[1]
    june = L.filter_transactions(written, "2025-06-01", "2025-06-30", "UK")
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1][:300]
    assert "PushedFilters" in plan
    # Re-loading the same uploads on top of the written ledger inserts nothing new.
    again = jobs.update_ledger(spark, f"{base}/ledger_rows.parquet", f"{run}/ledger", f"{run}/q2")
    assert again.agg(F.sum("inserted")).collect()[0][0] == 0
    assert jobs.read_ledger(spark, f"{run}/ledger").count() == totals[0]


def test_ledger_fold_does_not_depend_on_partitioning(spark):
    rows = read_table(spark, data_dir("odd"), "ledger_rows")
    a = L.build_ledger(rows)
    b = L.build_ledger(rows.repartition(17, "sku"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_command_line_jobs(spark, scratch_dir, capsys):
    base = data_dir("sf0.001")
    run = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex}")
    jobs.main(["ingest-transactions", "--uploads", f"{base}/ledger_rows.parquet", "--output", f"{run}/ledger",
               "--quarantine", f"{run}/rejected"])
    jobs.main(["retract-files", "--ledger", f"{run}/ledger", "--file-names", "a.csv", "b.csv",
               "--output", f"{run}/ledger2"])
    jobs.main(["load-products", "--batches", f"{base}/product_rows.parquet", "--products",
               f"{base}/products.parquet", "--output", f"{run}/products", "--now", "2026-07-01T00:00:00"])
    jobs.main(["stream-rates", "--source", base, "--output", f"{run}/rates", "--checkpoint", f"{run}/ck",
               "--file-glob", "fx_quotes.parquet"])
    printed = capsys.readouterr().out.strip().splitlines()
    assert any('"removed"' in line for line in printed)
    assert spark.read.parquet(f"{run}/products").count() > 0
    assert jobs.read_ledger(spark, f"{run}/ledger2").count() > 0
    from sellerlake.streaming.money import current_rates
    assert current_rates(spark, f"{run}/rates").where("currency_code = 'USD'").count() == 1


def test_small_dimensions_are_broadcast_and_filters_reach_the_scan(spark):
    from sellerlake.plans import listings as PL
    base = data_dir("sf0.01")
    plan = PL.listings_with_marketplace(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    rows = read_table(spark, base, "ledger_rows").where(F.col("marketplace_code") == "UK").select("transaction_id")
    scan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(marketplace_code), EqualTo(marketplace_code,UK)]" in scan
    assert "ReadSchema: struct<transaction_id:string,marketplace_code:string>" in scan


def test_incremental_ingest_rewrites_only_affected_months(spark, scratch_dir):
    base = data_dir("odd")
    run = os.path.join(scratch_dir, f"inc-{uuid.uuid4().hex}")
    rows = read_table(spark, base, "ledger_rows")
    cut = rows.select(F.max("received_at")).first()[0] - __import__("datetime").timedelta(days=120)
    rows.where(F.col("received_at") < cut).write.parquet(f"{run}/first")
    rows.where(F.col("received_at") >= cut).write.parquet(f"{run}/second")
    jobs.ingest_transactions(spark, f"{run}/first", f"{run}/v1", f"{run}/q1")
    report = jobs.update_ledger(spark, f"{run}/second", f"{run}/v1", f"{run}/q2")
    got = jobs.read_ledger(spark, f"{run}/v1").drop("month")
    want = L.build_ledger(rows)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.where(F.col("date_only").isNull()).count() == want.where(F.col("date_only").isNull()).count() > 0
    first_ids = L.build_ledger(rows.where(F.col("received_at") < cut)).count()
    assert report.agg(F.sum("inserted")).collect()[0][0] == want.count() - first_ids


def test_expense_stream_compacts_and_stays_order_independent(spark, scratch_dir):
    from sellerlake.plans.money import import_expense_reports
    staged = _split_copy(spark, scratch_dir, "expense_reports", 4, ["received_at", "report_id"])
    source = os.path.join(scratch_dir, f"incoming-{uuid.uuid4().hex}")
    os.makedirs(source)
    out, ck = os.path.join(scratch_dir, f"out-{uuid.uuid4().hex}"), os.path.join(scratch_dir, f"ck-{uuid.uuid4().hex}")
    parts = _files(staged)
    # Newest reports first and compacted, then the older ones arrive.
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    SM.start_expense_stream(spark, source, out, ck, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(out, "base", "version=1"))
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    SM.start_expense_stream(spark, source, out, ck, max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = SM.current_expenses(spark, out)
    want = import_expense_reports(spark, data_dir("sf0.01"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_listing_stream_compacts_and_stays_order_independent(spark, scratch_dir):
    from sellerlake.plans.listings import load_listing_batches
    from sellerlake.streaming import catalog as SC
    base = data_dir("sf0.01")
    staged = _split_copy(spark, scratch_dir, "listing_rows", 4, ["batch_id", "position"])
    source = os.path.join(scratch_dir, f"incoming-{uuid.uuid4().hex}")
    os.makedirs(source)
    out, ck = os.path.join(scratch_dir, f"out-{uuid.uuid4().hex}"), os.path.join(scratch_dir, f"ck-{uuid.uuid4().hex}")
    products, marketplaces = read_table(spark, base, "products"), read_table(spark, base, "marketplaces")
    parts = _files(staged)
    for p in parts[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    SC.start_listing_stream(spark, source, out, ck, products, marketplaces, max_files_per_trigger=1,
                            compact_every=2).awaitTermination()
    for p in parts[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    SC.start_listing_stream(spark, source, out, ck, products, marketplaces, max_files_per_trigger=1,
                            compact_every=2).awaitTermination()
    _, got = SC.current_listing_outcome(spark, out, read_table(spark, base, "listings"), "2026-07-01T00:00:00")
    want = load_listing_batches(spark, base)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert SC.failed_listing_rows(spark, out).count() == \
        read_table(spark, base, "listing_rows").count() - \
        __import__("sellerlake.plans.listings", fromlist=["x"]).validate_listing_rows(spark, base).where("valid").count()


def test_batch_jobs_write_their_tables(spark, scratch_dir):
    base = data_dir("sf0.001")
    run = os.path.join(scratch_dir, f"jobs-{uuid.uuid4().hex}")
    now = "2026-07-01T00:00:00"
    def t(name):
        return f"{base}/{name}.parquet"
    listing = jobs.load_listings(spark, t("listing_rows"), t("listings"), t("products"), t("marketplaces"),
                                 f"{run}/listings", now).collect()[0]
    assert listing["created"] + listing["updated"] + listing["failed"] > 0
    sync = jobs.sync_sku_master(spark, t("sku_master"), t("listings"), t("products"), f"{run}/master", now)
    row = sync.collect()[0]
    assert row["total"] >= row["with_cost"] and spark.read.parquet(f"{run}/master").count() > 0
    jobs.import_expenses(spark, t("expense_reports"), f"{run}/expenses", f"{run}/rejected").collect()
    jobs.import_expenses(spark, t("expense_reports"), f"{run}/expenses2", f"{run}/rejected2",
                         expenses=f"{run}/expenses").collect()
    assert spark.read.parquet(f"{run}/expenses2").count() == spark.read.parquet(f"{run}/expenses").count()
    jobs.refresh_rates(spark, t("fx_quotes"), f"{run}/rates").collect()
    assert spark.read.parquet(f"{run}/rates").where("currency_code = 'USD'").count() == 1
    jobs.build_rate_cards(spark, t("carrier_rates"), t("shipping_routes"), f"{run}/cards").collect()
    assert spark.read.parquet(f"{run}/cards/map").count() == 1
    added = jobs.register_missing_skus(spark, t("ledger_rows"), t("sku_master"), f"{run}/master2", now).collect()[0]
    assert spark.read.parquet(f"{run}/master2").count() == read_table(spark, base, "sku_master").count() + added["added"]


def test_product_stream_compacts_and_stays_order_independent(spark, scratch_dir):
    base = data_dir("odd")
    run = os.path.join(scratch_dir, f"products-{uuid.uuid4().hex}")
    rows, products = read_table(spark, base, "product_rows"), read_table(spark, base, "products")
    # Load batches are torn apart, and later rows arrive first.
    for part in (2, 0, 3, 1):
        rows.where(F.pmod(F.xxhash64("position"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{run}/in")
        SC.start_product_stream(spark, f"{run}/in", f"{run}/out", f"{run}/ck", compact_every=2).awaitTermination()
    assert len(os.listdir(f"{run}/out/base")) == 2
    got = SC.current_products(spark, f"{run}/out", products, "2026-07-01T00:00:00")
    want = C.merge_products(products, C.dedupe_batches(rows), "2026-07-01T00:00:00")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
