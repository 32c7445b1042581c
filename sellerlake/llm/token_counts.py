"""Token counts kept in a cache that is keyed by content and tokenizer.

A text is known by the SHA-256 of its UTF-8 bytes, a tokenizer by the SHA-256
of its file and the library's version.  Counting joins the documents to the
cache, encodes one copy of each text that it lacks, appends those counts, and
reads every document's count from the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm.chunks import TEXTS_AT_A_TIME, Chunks, load_tokenizer
from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import cut_lineage

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file and library version."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\0" + file.read()).hexdigest()


def read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    """(content, n_tokens) stored for one tokenizer; empty before the first run."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs may have added the same text.
    return rows.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_each(texts: list[str], tokenizer, known: Chunks) -> list[int]:
    """Token counts for a tokenizer that reads a word together with the one space before it."""
    cut = [t.split(" ") for t in texts]
    known.learn(c[1:] for c in cut)
    # The first chunk has no space before it.
    first = [len(e) for e in tokenizer.encode_batch_fast([c[0] for c in cut], add_special_tokens=False)]
    counts = []
    for text, chunks, n in zip(texts, cut, first):
        rest = [known.known[c] for c in chunks[1:]]
        if None in rest or chunks[0][-1:].isspace() or not chunks[0] and rest:
            n = len(tokenizer.encode(text, add_special_tokens=False))  # white space beside the space
        else:
            n += sum(rest)
        counts.append(n)
    return counts


def spaced_chunk_counts(tokenizer) -> Chunks:
    """Counts of chunks after a space; None where other white space touches that space."""
    def encode(chunks: list[str]):
        found = tokenizer.encode_batch_fast([f" {c}" for c in chunks], add_special_tokens=False)
        return [None if not c or c[0].isspace() or c[-1].isspace() else len(e) for c, e in zip(chunks, found)]

    return Chunks(encode)


def token_counter(path: str):
    """Column function: tokens of a text under the byte-level BPE tokenizer at ``path``."""
    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(path)
        known = spaced_chunk_counts(tokenizer)
        for texts in parts:
            counts = [n for i in range(0, len(texts), TEXTS_AT_A_TIME)
                      for n in count_each(list(texts[i:i + TEXTS_AT_A_TIME]), tokenizer, known)]
            yield pd.Series(counts, dtype="int64")

    return count


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, content digest), one row per input row.

    A NULL text counts as empty.  Copies of a text are encoded once, however
    many there are.  A lost run leaves at most counts that are right and are
    used by the next.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer_path)
    text = text_or_empty(text_col)
    content = F.sha2(text.cast("binary"), 256)
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), content.alias("content"),
                                   F.octet_length(text).cast("long").alias("n_bytes")))
    # One row stands for all copies of a text; only slim rows are grouped.
    missing = (rows.groupBy("content").agg(F.min("id").alias("id"))
               .join(read_cache(spark, cache_path, version), "content", "left_anti"))
    texts = docs.select(F.col(id_col).alias("own_id"), content.alias("own_content"), text.alias("text"))
    misses = texts.join(missing.hint("shuffle_hash"), (F.col("own_content") == F.col("content"))
                        & F.col("own_id").eqNullSafe(F.col("id")))
    (misses.select("content", F.lit(version).alias("tokenizer"), token_counter(tokenizer_path)("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_path))
    # Stored apart from its grouping, the join may split the rows of a text with many copies.
    counts = cut_lineage(read_cache(spark, cache_path, version))
    return rows.join(counts, "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens", "content")
