"""Structured Streaming jobs: uploads and feeds applied as they arrive.

Every job reads a folder of Parquet files as a file stream with the declared
schema, and writes each micro-batch's contribution to its own folder named by
the batch id (``<output>/log/micro_batch=N``), replacing that folder when a
batch is replayed.  The current table is the same fold the batch jobs use,
applied to the log, so the result does not depend on how files were cut into
micro-batches and survives restarts from the checkpoint.  No watermark is set:
late rows of any age are applied.
"""
