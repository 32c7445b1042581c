"""A stored index from parts of product names to products, for name search.

``<index>/parts`` holds the parts of each name in folders by hash, so a search
opens only the folders of its terms.  ``<index>/names`` holds the names that
were indexed.  Both only grow: a search checks the products' present names, so
entries of deleted and renamed products find nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.operators.catalog import PartLookup, name_parts
from sellerlake.operators.common import cut_lineage
from sellerlake.streaming.common import path_exists

#: Folders that the parts are spread over.
FOLDERS = 256


def _folder(part: Column) -> Column:
    return F.pmod(F.xxhash64(part), F.lit(FOLDERS)).cast("int")


def update_name_index(spark: SparkSession, products: DataFrame, index: str) -> DataFrame:
    """Add the products that are new or have another name since the last update; returns their number.

    An update that stopped half-way can be repeated: names are noted last, and
    a search counts entries written twice once.
    """
    names = products.select("id", "name")
    if path_exists(spark, f"{index}/names"):
        names = names.join(spark.read.parquet(f"{index}/names"), ["id", "name"], "left_anti")
    names = cut_lineage(names)
    # Ranges, so that a part of very many names is written by several tasks.
    (name_parts(names).withColumn("folder", _folder(F.col("__g"))).repartitionByRange("folder", "__g", "id")
     .withColumnRenamed("__g", "part").write.mode("append").partitionBy("folder").parquet(f"{index}/parts"))
    names.write.mode("append").parquet(f"{index}/names")
    return names.agg(F.count(F.lit(1)).alias("indexed"))


def open_name_index(spark: SparkSession, index: str) -> PartLookup:
    """The index as a lookup for :func:`~sellerlake.operators.catalog.search_products` and ``match_products``."""
    def lookup(wanted: DataFrame) -> DataFrame:
        # At most FOLDERS numbers.
        folders = [r[0] for r in wanted.select(_folder(F.col("__g"))).distinct().collect()]
        entries = spark.read.parquet(f"{index}/parts").where(F.col("folder").isin(folders))
        named = entries.select("id", F.col("part").alias("__g"))
        return named.join(wanted, "__g", "left_semi").distinct().select("id", "__g")
    return lookup
