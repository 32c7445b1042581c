"""Searching by a stored name index gives what cutting up every name gives."""

from __future__ import annotations

import io
import os
import re
import tempfile
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from sellerlake import jobs
from sellerlake.operators import catalog as C
from sellerlake.sources.name_index import open_name_index, update_name_index
from tests.conftest import data_dir


def test_indexed_search_follows_new_renamed_and_deleted_products(spark):
    products = spark.read.parquet(os.path.join(data_dir("sf0.001"), "products.parquet"))
    index = os.path.join(tempfile.mkdtemp(prefix="names-"), "index")
    first, rest = products.where(F.xxhash64("id") % 3 != 0), products.where(F.xxhash64("id") % 3 == 0)
    assert update_name_index(spark, first, index).first()[0] == first.count()
    renamed = products.withColumn("name", F.when(F.xxhash64("id") % 3 == 1, F.concat(F.lit("Zq "), "name")).otherwise(F.col("name")))
    assert update_name_index(spark, renamed, index).first()[0] > rest.count()
    assert update_name_index(spark, renamed, index).first()[0] == 0
    present = renamed.where(F.xxhash64("id") % 5 != 0)
    words = products.select(F.explode(F.split("name", " ")).alias("term")).distinct()
    terms = words.union(spark.createDataFrame([("zq",), ("Z_ %",), ("%",), ("a",), ("\\",), ("not there",)], "term string")).distinct()
    for search in (C.search_products, C.match_products):
        want = {tuple(r) for r in search(terms, present).collect()}
        assert want and {tuple(r) for r in search(terms, present, lookup=open_name_index(spark, index)).collect()} == want


def test_search_opens_only_the_folders_of_its_terms(spark):
    products = spark.createDataFrame([("1", "Lamp"), ("2", "Rug"), ("3", None)], "id string, name string")
    index = os.path.join(tempfile.mkdtemp(prefix="names-"), "index")
    update_name_index(spark, products, index)
    found = open_name_index(spark, index)(spark.createDataFrame([("amp",)], "__g string"))
    assert [tuple(r) for r in found.collect()] == [("1", "amp")]
    with redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*folder", plan.getvalue())


def test_search_job_uses_the_index(spark):
    base, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="names-")
    products = os.path.join(base, "products.parquet")
    stored = spark.read.parquet(products)
    assert jobs.index_names(spark, products, f"{out}/index").first()["indexed"] == stored.count()
    stored.select(F.col("name").alias("term")).write.parquet(f"{out}/terms")
    report = jobs.search_names(spark, f"{out}/terms", products, f"{out}/index", f"{out}/found").first()
    assert report["terms_found"] == stored.select("name").distinct().count()
