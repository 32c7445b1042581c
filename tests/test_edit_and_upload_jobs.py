"""Jobs that load JSON uploads, replay edits and report profit write what the queries return."""

from __future__ import annotations

import os

from sellerlake import jobs
from sellerlake.plans import edits, ledger, profit
from sellerlake.sources import read_table, table_path
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


def test_json_upload_job(spark, scratch_dir):
    base, out = data_dir("odd"), f"{scratch_dir}/json-uploads"
    report = jobs.ingest_json_uploads(spark, table_path(base, "upload_bodies"), f"{out}/ledger", f"{out}/refused").collect()
    written = spark.read.parquet(f"{out}/ledger")
    expected = ledger.ingest_json_uploads(spark, base)
    assert rows(written.select(*expected.columns)) == rows(expected)
    assert sum(r.inserted for r in report) == written.count()
    assert sum(r.rejected for r in report) == spark.read.parquet(f"{out}/refused").count()


def test_replay_job(spark, scratch_dir):
    base, out = data_dir("sf0.01"), f"{scratch_dir}/replayed"
    jobs.replay_edits(spark, base, out)
    new = lambda name: spark.read.parquet(table_path(out, name))
    products, profiles, listings = new("products"), new("cost_profiles"), new("listings")
    assert products.count() == edits.replay_product_edits(spark, base).count()
    ids = {r.id for r in products.collect()}
    before = {r.id for r in read_table(spark, base, "products").collect()}
    assert ids < before
    assert not {r.product_id for r in listings.collect()} & (before - ids)
    assert not {r.product_id for r in profiles.collect()} & (before - ids)
    old = {r.id for r in read_table(spark, base, "cost_profiles").collect()}
    assert not {r.cost_profile_id for r in products.collect()} & (old - {r.id for r in profiles.collect()})
    assert new("failed_requests").where("reason is null").count() == 0


def test_profit_job(spark, scratch_dir):
    base, out = data_dir("odd"), f"{scratch_dir}/profit"
    jobs.report_profit(spark, base, out)
    assert rows(spark.read.parquet(out)) == rows(profit.profit_by_marketplace_month(spark, base))


def test_listing_stream_command_compacts(spark, scratch_dir):
    base, out = data_dir("odd"), f"{scratch_dir}/listing-command"
    jobs.run_stream(spark, "stream-listings", base, f"{out}/listings", f"{out}/checkpoint", file_glob="listing_rows.parquet",
                    products=table_path(base, "products"), marketplaces=table_path(base, "marketplaces"), compact_every=1)
    assert os.listdir(f"{out}/listings/base")
