"""Building blocks shared by the operators: keyed folds and distributed ranking.

Folds use ``max_by``/``min_by`` in a grouped aggregate instead of a
``row_number`` window: the aggregate combines rows map-side before the
shuffle, so a key that holds a third of all rows is reduced to one row per
task before it moves, where a window would send every row of it to one task.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                 first: bool = False) -> DataFrame:
    """The whole row with the greatest (or, with ``first``, least) ``order`` per key.

    NULL key parts group together.  Rows tied on ``order`` must be identical.
    """
    values = [c for c in df.columns if c not in keys]
    pick = F.min_by if first else F.max_by
    folded = df.groupBy(*keys).agg(
        pick(F.struct(*values), F.struct(*[_col(o) for o in order])).alias("__row"))
    return folded.select(*keys, *[F.col("__row")[c].alias(c) for c in values])


def patch_value(column: str, order: Column) -> Column:
    """Aggregate: the last non-NULL value of ``column`` in ``order``."""
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), order))


def replace_value(column: str, order: Column) -> Column:
    """Aggregate: the last value of ``column`` in ``order``, even NULL."""
    return F.max_by(F.col(column), order)


def first_value(column: str, order: Column) -> Column:
    """Aggregate: the first value of ``column`` in ``order``, even NULL."""
    return F.min_by(F.col(column), order)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Add the 1-based rank of each row in ``order`` without a single-task window.

    The rows are sorted once across range partitions and written to the
    checkpoint folder with their place inside their partition, so every later
    read sees the same partitions.  A row's rank is that place plus the number
    of rows in the partitions before it (one small row per partition).
    ``order`` must be a total order (end with a unique key) so the numbering
    is deterministic.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33)
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    index = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("__part", part).join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__offset") + index + 1).cast(dtype))
            .drop("__part", "__place", "__offset"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group; Spark limits each group map-side first."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def count_column(df: DataFrame, name: str) -> Column:
    """A scalar-subquery column holding ``df``'s row count."""
    return df.select(F.count(F.lit(1))).scalar().alias(name)


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, named by ``spark.checkpoint.dir``.

    A session that runs inside one process gets a temporary folder when it
    names none; on a cluster a missing setting is an error, because executors
    cannot read each other's local disks.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="sellerlake-")
        sc.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
