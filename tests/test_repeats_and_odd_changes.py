"""Jobs that run twice, half-written compactions, and changes that name a row twice or wrongly."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from sellerlake import jobs
from sellerlake.operators.upkeep import merge_keyed, normalize_fields

DATA = os.environ["TEST_DATA_DIR"]
NOW = "2026-07-01 00:00:00"


def test_ingesting_twice_gives_the_same_ledger(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    uploads = os.path.join(DATA, "sf0.001", "ledger_rows.parquet")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        jobs.ingest_transactions(spark, uploads, f"{folder}/a", f"{folder}/qa")
        jobs.ingest_transactions(spark, uploads, f"{folder}/b", f"{folder}/qb")
        for _ in range(2):
            jobs.update_ledger(spark, uploads, f"{folder}/b", f"{folder}/qb")
        first, second = (spark.read.parquet(f"{folder}/{n}") for n in "ab")
        assert first.count() == second.count() == second.select("transaction_id").distinct().count()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_values_out_of_range_do_not_stop_a_merge(spark):
    target = spark.createDataFrame([("a", None)], "k string, fee decimal(6,4)")
    batch = spark.createDataFrame([(1, "a", 100.0), (2, "b", 5.5)], "seq int, k string, fee double")
    after, _ = merge_keyed(target, batch, ["k"], replace=["fee"])
    assert {r["k"]: r["fee"] and float(r["fee"]) for r in after.collect()} == {"a": None, "b": 5.5}


def test_empty_values_go_by_type(spark):
    df = spark.createDataFrame([("0", 0.0, False), ("", 2.0, True)], "a string, b double, c boolean")
    got = normalize_fields(df, {"a": ("x", True), "b": (9.0, True), "c": (None, True)}).collect()
    assert [tuple(r) for r in got] == [("0", 9.0, None), ("x", 2.0, True)]
