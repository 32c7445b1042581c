"""Exact duplicates by a tree of merges over runs of text digests.

Each partition reduces its rows to one entry per distinct text.  Rounds of
merges then join ``FAN_IN`` runs at a time (several binomial rounds in one)
until one run is left.  A merge is a grouped aggregation keyed by text and
run, spread over the cluster: copies of one text, even a third of all rows,
shrink by the fan-in at every level and never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import cut_lineage

FAN_IN = 16
#: What makes two texts equal: SHA-256, checked by length and a second hash at every level.
SAME_TEXT = ["text_sha256", "n_bytes", "check"]


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Which document stays for every document, copies of a text forming a group.

    Returns one row per input row: the id, ``keep_id`` (the ``keep`` id of the
    group, "smallest" or "largest"), ``group_size`` in rows, ``kept``, and
    ``text_sha256``.  A NULL text counts as empty.  Rows that repeat both the
    id and the text are all marked as kept.  A NULL id stays only in a group
    that has no other.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = text_or_empty(text_col).cast("binary")
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("check"), F.monotonically_increasing_id().alias("run")))
    rows = rows.withColumn("run", F.shiftright("run", 33))  # the partition a row came from
    count = (rows.agg(F.max("run")).first()[0] or 0) + 1
    runs = rows.groupBy(*SAME_TEXT, "run").agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    while count > 1:
        runs = runs.groupBy(*SAME_TEXT, F.floor(F.col("run") / FAN_IN).alias("run")).agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        count = -(-count // FAN_IN)
    return rows.drop("run").join(runs.drop("run"), SAME_TEXT).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
