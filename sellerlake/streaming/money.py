"""Expense reports and exchange-rate snapshots as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerlake.functions.fx import RATE_TYPE
from sellerlake.operators import expenses as E
from sellerlake.operators import rates as R
from sellerlake.operators.common import last_per_key
from sellerlake.schemas import EXPENSE_KEY, EXPENSE_MEASURES
from sellerlake.streaming.common import batch_folder, compact_log, file_stream, log_since_base, read_log, start

ENTRY_SCHEMA = (
    "report_id bigint, received_at timestamp_ntz, marketplace_code string, fulfillment_type string, "
    "period_start date, period_end date, "
    + ", ".join(f"{c} {t}" for _, c, t in EXPENSE_MEASURES)
    + ", source_file string"
)
FLAG_SCHEMA = "report_id bigint, received_at timestamp_ntz, accepted boolean"


def _latest_entries(rows: DataFrame) -> DataFrame:
    """One entry per expense key: the last by (received_at, report_id), with
    those ordering columns kept."""
    return last_per_key(rows, EXPENSE_KEY, ["received_at", "report_id"])


def start_expense_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Flatten each micro-batch's reports; entries go to ``<output>/log`` and
    every report's acceptance flag to ``<output>/reports`` (rejected ones are
    recorded there with ``accepted`` false).  With ``compact_every`` = k,
    every k-th micro-batch folds the log into a base version; since the fold
    orders by (received_at, report_id), a report arriving late still loses
    to newer ones already compacted."""
    def process(df: DataFrame, batch_id: int) -> None:
        cached = df.persist()
        entries, flags = E.flatten_reports(cached)
        entries.write.mode("overwrite").parquet(batch_folder(f"{output}/log", batch_id))
        flags.write.mode("overwrite").parquet(batch_folder(f"{output}/reports", batch_id))
        cached.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_log(spark, output, ENTRY_SCHEMA, batch_id, _latest_entries)
    stream = file_stream(spark, source, "expense_reports", file_glob, max_files_per_trigger)
    return start(stream, process, checkpoint, available_now=available_now)


def current_expenses(spark: SparkSession, output: str) -> DataFrame:
    """The expense table from the compacted base and the batches since."""
    rows = log_since_base(spark, output, ENTRY_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], ENTRY_SCHEMA)
    return E.import_reports(None, rows)


def start_rate_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the newest rate per currency in streaming state.

    The state holds one row per currency (at most 21); each micro-batch's
    complete result replaces ``<output>/rates``.  Ordering by (fetched_at,
    snapshot_id) inside the aggregate makes a snapshot that arrives late
    still lose to a newer one already applied.
    """
    stream = file_stream(spark, source, "fx_quotes", file_glob, max_files_per_trigger)
    newest = R.invert_quotes(stream, dedupe=False).groupBy("currency_code").agg(
        F.max_by(F.struct("rate_to_usd", "fetched_at"), F.struct("fetched_at", "snapshot_id")).alias("r"))

    def process(df: DataFrame, batch_id: int) -> None:
        (df.select("currency_code", F.col("r.rate_to_usd").cast(RATE_TYPE).alias("rate_to_usd"),
                   F.lit(R.RATE_SOURCE).alias("source"), F.col("r.fetched_at").alias("fetched_at"))
         .write.mode("overwrite").parquet(batch_folder(f"{output}/rates", batch_id)))
    return start(newest, process, checkpoint, available_now=available_now, output_mode="complete")


RATES_SCHEMA = "currency_code string, rate_to_usd decimal(18,8), source string, fetched_at timestamp_ntz, micro_batch bigint"


def current_rates(spark: SparkSession, output: str) -> DataFrame:
    snapshots = read_log(spark, f"{output}/rates", RATES_SCHEMA)
    if snapshots is None:
        return spark.createDataFrame([], RATES_SCHEMA).drop("micro_batch")
    newest = snapshots.select(F.max("micro_batch")).scalar()
    return snapshots.where(F.col("micro_batch") == newest).drop("micro_batch")
