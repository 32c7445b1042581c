"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet,
and all but the last return documents with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import decontaminate, exact_dedup, quality, queries, simhash
from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import shared_folder


#: Column that tells rows apart while a stage decides: ids can be missing, or shared by different texts.
ROW = "__row"


def with_row(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, ordered by id with NULL last; only rows that are equal throughout share one."""
    # Maps have no hash of their own.
    columns = [F.to_json(f.name) if "map<" in f.dataType.simpleString() else f.name for f in docs.schema]
    return docs.withColumn(ROW, F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.sha2(text_or_empty().cast("binary"), 256).alias("text"),
        F.xxhash64(*columns).alias("columns")))


def keep(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``rows`` that are among ``chosen``."""
    return rows.join(chosen.select(ROW).distinct().hint("shuffle_hash"), ROW, "left_semi").select(*rows.columns)


def keep_once(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The same, with one row of those that are equal throughout."""
    return keep(rows, chosen).dropDuplicates([ROW])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rows = with_row(docs)
    judged = quality.document_quality(rows, queries.quality_labels(spark, sf_dir), carried=[ROW])
    return keep(rows, judged.where("kept")).drop(ROW)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows = with_row(docs)
    return keep_once(rows, exact_dedup.exact_duplicates(rows, id_col=ROW).where("kept")).drop(ROW)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = with_row(docs)
    found = simhash.near_duplicates(rows, shingle=4, radius=4, id_col=ROW)
    return keep_once(rows, found.where(F.col(ROW) == F.col("component_id"))).drop(ROW)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining token in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_content),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stages' outputs go to the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
