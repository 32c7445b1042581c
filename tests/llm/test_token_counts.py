"""Token counts equal the tokenizer's own, and the cache saves repeated work."""

from __future__ import annotations

import os
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerlake.llm import token_counts as tc
from sellerlake.llm.chunks import load_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "a\nb c", "x y z", "<|endoftext|>",
       "a <|endoftext|> b", "a<|endoftext|>b's it's", "Ünïcode – “quotes” 中文 字", "\x1c a \x85b", "don't  stop\t now" * 50]
TOKENIZER = load_tokenizer(PATH)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sl 1  \n\t é中.!<|>endoftext"), max_size=40), min_size=1, max_size=5))
def test_chunked_counts_equal_whole_texts(texts):
    got = tc.count_each(texts, TOKENIZER, tc.spaced_chunk_counts(TOKENIZER))
    assert got == [len(TOKENIZER.encode(t, add_special_tokens=False)) for t in texts]


def test_counts_and_cache(spark, scratch_dir):
    cache = os.path.join(scratch_dir, f"cache-{uuid.uuid4().hex}")
    docs = spark.createDataFrame(list(enumerate(ODD + ODD[:6])), "doc_id long, text string").withColumn("id", F.lit("x"))
    first = tc.token_counts(docs, PATH, cache)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in first.collect()}
    assert got == {i: (len((t or "").encode()), len(TOKENIZER.encode(t or "", add_special_tokens=False)))
                   for i, t in enumerate(ODD + ODD[:6])}
    assert spark.read.parquet(cache).count() == len({t or "" for t in ODD})
    more = docs.union(spark.createDataFrame([(None, "new", "x"), (None, "new", "x")], docs.schema))
    assert tc.token_counts(more, PATH, cache).where("n_tokens = 1 and doc_id is null").count() == 2
    stored = spark.read.parquet(cache)
    assert stored.groupBy("content").count().count() == len({t or "" for t in ODD}) + 1
    assert tc.token_counts(docs.limit(0), PATH, cache).count() == 0
