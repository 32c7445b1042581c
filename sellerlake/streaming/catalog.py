"""Catalogue and listing load batches as streams.

A micro-batch writes its de-duplicated (catalogue) or validated (listing)
rows to ``<output>/log/micro_batch=N``; the catalogue or listing outcome is the
batch job's merge applied to the whole log, so a load batch split across
micro-batches, a replay or a restart gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlake.operators import catalog as C
from sellerlake.operators import listings as LI
from sellerlake.schemas import TABLE_DDL
from sellerlake.operators.common import last_per_key
from sellerlake.streaming.common import batch_folder, compact_log, file_stream, log_since_base, read_log, start

LISTING_LOG_SCHEMA = TABLE_DDL["listing_rows"] + ", reason string, valid boolean"


def _name_winners(rows: DataFrame) -> DataFrame:
    return C.dedupe_batches(rows).drop("name_key")


def start_product_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Log each micro-batch's winners per (load batch, name key).

    With ``compact_every`` = k, every k-th micro-batch folds these winners into
    a base version.  They stay apart per load batch, because the rest of a load
    batch may still arrive and bring a later row of the same name.
    """
    def process(df: DataFrame, batch_id: int) -> None:
        _name_winners(df).write.mode("overwrite").parquet(batch_folder(f"{output}/log", batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_log(spark, output, TABLE_DDL["product_rows"], batch_id, _name_winners)
    stream = file_stream(spark, source, "product_rows", file_glob, max_files_per_trigger)
    return start(stream, process, checkpoint, available_now=available_now)


def current_products(spark: SparkSession, output: str, products: DataFrame, now: str) -> DataFrame:
    """The catalogue after applying every logged load batch to ``products``."""
    rows = log_since_base(spark, output, TABLE_DDL["product_rows"])
    return products if rows is None else C.merge_products(products, C.dedupe_batches(rows), now)


def _valid_winners(rows: DataFrame) -> DataFrame:
    """The last valid row per listing key by (batch_id, position), ordering kept."""
    return last_per_key(rows.where(F.col("valid")), LI.LISTING_KEY, ["batch_id", "position"])


def start_listing_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         products: DataFrame, marketplaces: DataFrame, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Validate each micro-batch against products and marketplaces and log it;
    failed rows stay in the log with their reason.  With ``compact_every`` =
    k, every k-th micro-batch folds the valid rows into a base version (the
    fold orders by (batch_id, position), so late files still apply in order)."""
    def process(df: DataFrame, batch_id: int) -> None:
        LI.validate_listing_rows(df, products, marketplaces).write.mode("overwrite").parquet(
            batch_folder(f"{output}/log", batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_log(spark, output, LISTING_LOG_SCHEMA, batch_id, _valid_winners)
    stream = file_stream(spark, source, "listing_rows", file_glob, max_files_per_trigger)
    return start(stream, process, checkpoint, available_now=available_now)


def current_listing_outcome(spark: SparkSession, output: str, listings: DataFrame,
                            now: str) -> tuple[DataFrame, DataFrame]:
    """The next listings table and per-key outcome from the compacted base and
    the rows logged since."""
    rows = log_since_base(spark, output, LISTING_LOG_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], LISTING_LOG_SCHEMA)
    return LI.merge_listings(listings, rows, now)


def failed_listing_rows(spark: SparkSession, output: str) -> DataFrame | None:
    log = read_log(spark, f"{output}/log", LISTING_LOG_SCHEMA)
    return None if log is None else log.where(~F.col("valid"))
