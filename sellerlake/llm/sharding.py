"""Deal documents into shards that all have the corpus's mixture of sources.

Within each source the rows are shuffled by a seeded hash and ranked.  A row's
fractional rank, (rank - 1/2) / rows of its source, says how far through its
source it stands.  Sorted by fractional rank, every stretch of the corpus
holds each source in proportion, so cutting it into equal parts gives shards
with the same mixture and row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.common import cut_lineage, with_position


def interleaved_shards(rows: DataFrame, shards: int, source_col: str = "source", id_col: str = "doc_id",
                       seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    Rows without a source form a source of their own.  Rows equal in source
    and id may swap places; everything else follows from the seed.  With fewer
    rows than shards some shards stay empty.  Ranks come from sorted range
    partitions, so one source may hold most rows.
    """
    keyed = rows.withColumn("__order", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = cut_lineage(with_position(keyed, [F.col(source_col), F.col("__order"), F.col(id_col)], "__rank", "long"))
    sources = ranked.groupBy(F.col(source_col).alias("__source")).agg(
        F.min("__rank").alias("__first"), F.count(F.lit(1)).alias("__n"))
    share = (F.col("__rank") - F.col("__first") + 0.5) / F.col("__n")
    mixed = with_position(
        ranked.join(sources, F.col(source_col).eqNullSafe(F.col("__source"))).withColumn("__share", share),
        [F.col("__share"), F.col("__order"), F.col("__rank")], "__at", "long")
    total = ranked.count()
    return (mixed.withColumn("__at", F.col("__at") - 1)
            .withColumn("shard", F.expr(f"cast(__at * {shards} div {max(total, 1)} as int)"))
            # A shard starts at the first place that the division gives to it.
            .withColumn("slot", F.expr(f"__at - (shard * {total}L + {shards - 1}) div {shards}"))
            .select(*rows.columns, "shard", "slot"))
