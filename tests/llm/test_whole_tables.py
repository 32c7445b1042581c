"""Queries over whole tables, and the pipeline from documents to sequences."""

from __future__ import annotations

import os
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sellerlake.llm import queries
from sellerlake.llm.chunks import load_tokenizer

DATA = os.environ["TEST_DATA_DIR"]
PER_DOCUMENT = [queries.license_scan, queries.benchmark_overlap, queries.duplicate_texts, queries.secret_scan,
                queries.document_token_counts, queries.document_quality, queries.document_shards,
                queries.near_duplicate_documents]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query", PER_DOCUMENT)
def test_one_row_per_document(spark, query, folder):
    docs = spark.read.parquet(os.path.join(DATA, folder, "documents.parquet"))
    got = query(spark, os.path.join(DATA, folder)).select("doc_id")
    assert got.exceptAll(docs.select("doc_id")).count() == 0 and got.count() == docs.count()


def test_pipeline_keeps_columns_and_every_token(spark):
    folder = os.path.join(DATA, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    extra = docs.withColumn("id", F.lit("x")).withColumn("text_sha256", F.lit(1)).withColumn("length", F.lit(2))
    extra = extra.withColumn("facts", F.create_map(F.lit("pages"), F.lit(3)))
    before = extra.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = extra.columns
        extra = stage(spark, extra, folder).checkpoint()
        assert extra.columns == columns and 0 < extra.count() <= before
        before = extra.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, extra, folder)
    assert packed.select("doc_id").distinct().count() == extra.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, folder).count() == packed.count()


def test_pipeline_ends_with_the_tokens_of_every_document(spark):
    folder = os.path.join(DATA, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    tokenizer = load_tokenizer(queries.tokenizer_file("word_bpe_49k.json"))
    ids, sequences = defaultdict(list), defaultdict(dict)
    for r in corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect():
        piece = struct.unpack(f"<{r['length']}I", r["ids"])
        ids[r["doc_id"]] += piece
        sequences[r["sequence_id"]].update(enumerate(piece, r["offset"]))
    assert ids and all(found == tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [queries.END_OF_DOCUMENT]
                       for i, found in ids.items())
    assert all(sorted(s) == list(range(len(s))) and len(s) <= queries.SEQUENCE_TOKENS for s in sequences.values())
    assert sum(map(len, sequences.values())) == sum(map(len, ids.values()))


def test_stages_decide_per_row(spark, tmp_path):
    def kept(stage, rows):
        docs = spark.createDataFrame([(*r, "s", None) for r in rows], "doc_id long, text string, source string, lang string")
        return Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, str(tmp_path)).collect())

    assert kept(corpus_pipeline.distinct_texts, [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c"), (None, "c"),
                                                 (3, None), (3, "")]) - Counter([(3, None), (3, "")]) \
        == Counter([(1, "a"), (2, "b"), (None, "c")])
    assert kept(corpus_pipeline.distinct_content, [(1, "one two three four"), (1, "one two three four"), (2, "One two three four"),
                                                   (2, "five six seven eight"), (None, "ONE two three four")]) \
        == Counter([(1, "one two three four"), (2, "five six seven eight")])
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    good = [(i, f"plain words {i}") for i in range(40)]
    assert kept(corpus_pipeline.good_quality, good + [(i, f"junk words {i}") for i in range(40, 80)] + [(0, "junk words")]) \
        == Counter(good)


def test_pipeline_of_an_empty_table(spark):
    folder = os.path.join(DATA, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
