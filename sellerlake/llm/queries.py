"""The operators applied to whole tables in a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.llm import (decontaminate, exact_dedup, licenses, packing, quality, secrets, sharding, simhash,
                            token_counts, url_filter, vector_codes)
from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import cut_lineage, shared_folder
from sellerlake.sources.tables import table_path

SEQUENCE_TOKENS = 4096
DOCUMENT_TOKENS = 1024
END_OF_DOCUMENT = 1
SHARDS = 24


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(parts: Column | str) -> Column:
    return F.array_join(parts, ",")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named or quoted in every document, and where their names stand."""
    found = licenses.license_matches(read(spark, base_dir, "documents"), licenses.PHRASES + licenses.TEMPLATES)
    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["start"])
    labels = lambda matches: _joined(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand inside ten-word windows of benchmark items."""
    found = decontaminate.contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(_joined("items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the newest (largest id) document with the same text."""
    return exact_dedup.exact_duplicates(read(spark, base_dir, "documents"), keep="largest")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document.  A source owns one repository per language."""
    found = secrets.secret_spans(read(spark, base_dir, "documents"), secrets.PATTERNS, ["source", "lang"], "source")
    base = F.filter("spans", lambda s: s["base"])
    text = lambda spans: _joined(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(base), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the host rule that says so."""
    judged = url_filter.judge_urls(read(spark, base_dir, "pages"), url_filter.HOST_RULES + url_filter.TEXT_RULES)
    by_text = F.col("rule").startswith("*")
    return judged.select("page_id", "host", "path", F.when(~by_text, F.col("rule")).alias("rule"), "verdict",
                         F.when(by_text, F.col("rule")).alias("text_rule"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, with a cache that starts empty in a folder of this run."""
    counts = token_counts.token_counts(read(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                       f"{shared_folder(spark)}/token-counts-{uuid.uuid4().hex}")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > DOCUMENT_TOKENS).alias("over_limit"))


def quality_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judged documents: good ones are of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return read(spark, base_dir, "labels").select(F.col("doc_id").alias("id"), good.alias("good"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score, and whether a filter keeps it."""
    return quality.document_quality(read(spark, base_dir, "documents"), quality_labels(spark, base_dir))


def document_pieces(docs: DataFrame) -> DataFrame:
    """Every document's token ids, cut to the length of a training sequence."""
    return packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, END_OF_DOCUMENT)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every document's pieces, with their token ids and their place in training sequences."""
    return packing.pack(document_pieces(docs), SEQUENCE_TOKENS, ["doc_id", "piece"])


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 4096 tokens, with a checksum of each piece's token ids."""
    # The result needs no ids, so they are not moved to their sequences.
    pieces = document_pieces(read(spark, base_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, SEQUENCE_TOKENS, ["doc_id", "piece"])


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of equal row counts and mixture of sources."""
    text = text_or_empty().cast("binary")
    rows = read(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in up to four bits."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, what it loses, and what all embeddings of the same label lose."""
    vectors = read(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.fit_codebooks(vectors, parts=8, entries=16, rounds=6)
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    coded = cut_lineage(vector_codes.encode(vectors, books))
    # Stored apart from its grouping, the join may split the rows of a frequent label.
    labels = cut_lineage(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
