"""Scan stored tables with their declared schemas, and persist results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerlake.schemas import table_schema


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_files(base_dir: str, name: str) -> str:
    """The same location for a stream, whether the table is one file or a folder of files.

    Spark's file streams take a single file only by a pattern, so this is one
    that fits nothing else.
    """
    return f"{base_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections push down."""
    return spark.read.schema(table_schema(name)).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, only_these: bool = False, laid_out: bool = False) -> None:
    """Persist a result as Parquet.

    ``partition_by`` lays the table out for its common filters; ``sort_within``
    clusters rows inside each file so Parquet min/max statistics can skip row
    groups.  Rows are range-partitioned on the partition and sort columns
    together, so each task writes a few large files for a narrow key range and
    a hot partition value (one busy month) is still split across many tasks.
    The whole table is replaced or, with ``only_these``, the partitions that
    ``df`` has rows for.  With ``laid_out``, ``df`` is read from files written
    in this way, which are copied without moving rows between tasks.
    """
    out = df
    if laid_out:
        sort_within = [*(partition_by or []), *(sort_within or [])]
    elif partition_by:
        out = out.repartitionByRange(*partition_by, *(sort_within or []))
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_these else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
