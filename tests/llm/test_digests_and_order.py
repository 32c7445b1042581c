"""Exact duplicates, shards and packed sequences against plain computations and their own laws."""

from __future__ import annotations

import ctypes
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerlake.llm import exact_dedup, packing, sharding
from sellerlake.llm.chunks import load_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(spark, keep, best):
    texts = [None, "", "a", "A", "a ", "x" * 70_000] + ["hot"] * 200 + [f"t{i % 90}" for i in range(300)]
    random.Random(1).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("run", F.lit("clash"))
    docs = docs.repartition(40)  # more runs than one merge takes
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    want = {i: (best(groups[t or ""]), len(groups[t or ""]), best(groups[t or ""]) == i,
                hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}
    got = exact_dedup.exact_duplicates(docs, keep).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(texts)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids_stay_whole(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = Counter(tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == {(1, 1, 3, True): 2, (None, 1, 3, False): 1, (None, None, 1, True): 1}


@pytest.mark.parametrize("rows", [0, 5, 24, 1000])
def test_shards_keep_counts_and_mixture(spark, rows):
    source = lambda i: "big" if i % 3 == 0 else None if i % 50 == 1 else f"s{i % 7}"
    table = spark.createDataFrame([(i, source(i)) for i in range(rows)], "doc_id long, source string")
    got = sharding.interleaved_shards(table, 24).collect()
    shards = defaultdict(list)
    for r in got:
        shards[r["shard"]].append(r)
    assert sorted(r["doc_id"] for r in got) == list(range(rows))
    assert set(shards) <= set(range(24))
    sizes = [len(shards[s]) for s in range(24)]
    assert max(sizes) - min(sizes) <= 1
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    for name, n in Counter(source(i) for i in range(rows)).items():
        for s in range(24):
            assert abs(sum(r["source"] == name for r in shards[s]) - n / 24) < 2


def test_packed_sequences_hold_every_token_once(spark):
    tokenizer = load_tokenizer(TOKENIZER)
    rng = random.Random(4)
    texts = [None, "", " \n", "<|endoftext|> a<|startoftext|>", "Ünï　code\xa0x's Áb", "word " * 5000]
    texts += [" ".join(rng.choices(["the", "Kinder,", "añ\to", "x.y", "42!"], k=rng.choice([3, 30, 60, 90, 500])))
              for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("clash"))
    packed = packing.pack(packing.token_pieces(docs, TOKENIZER, 128, 1), 128, ["doc_id", "piece"])
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r["start"] * 4 == len(ids[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        ids[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        whole = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert ids[i] == b"".join(n.to_bytes(4, "little") for n in whole)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.02 * -(-sum(len(x) for x in ids.values()) // 4 // 128) + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), TOKENIZER, 128, 1), 128, ["doc_id"]).count() == 0


def test_workers_keep_no_free_memory_after_packing(spark):
    @F.udf("long")
    def free_megabytes(_):
        def held():
            with open("/proc/self/smaps_rollup") as file:
                return sum(int(line.split()[1]) for line in file if line.startswith("Pss_Anon")) // 1024

        before = held()
        ctypes.CDLL(None).malloc_trim(0)
        return before - held()

    # Made-up words, most of them new to the worker.
    words = F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", i), F.lit(60_000))))
    docs = spark.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    packing.token_pieces(docs, TOKENIZER, 4096, 1).write.format("noop").mode("overwrite").save()
    assert spark.range(0, 1, 1, 1).select(free_megabytes("id")).first()[0] < 25


@settings(max_examples=60, deadline=None)
@example("İ<")
@example("\u0958.")
@given(st.text(st.sampled_from("ab'sLRE 1  \n\t éİΣK\u0301\u0331中.,!<|>…endoftext"), max_size=40))
def test_chunked_ids_equal_the_whole_text(text):
    ids_of, chunks = packing.encoder(TOKENIZER), packing.chunks_of(text.encode())
    ids_of.learn([chunks])
    whole = load_tokenizer(TOKENIZER).encode(text, add_special_tokens=False).ids if text else []
    assert b"".join(ids_of.known[c] for c in chunks) == b"".join(n.to_bytes(4, "little") for n in whole)


@pytest.mark.parametrize("counts", [{4096: 7}, {1: 5}, {1000: 9}, {2049: 4, 2047: 4}, {3000: 5, 1000: 3, 96: 1}, {1365: 3000, 7: 11}])
def test_plans_reach_the_fewest_sequences(counts):
    want = {4096: 7, 1: 1, 1000: 3, 2049: 4, 3000: 5, 1365: 1001}[max(counts) if 1365 not in counts else 1365]
    assert sum(times for _, times in packing.configurations(counts, 4096)) <= want
    held = Counter()
    for picked, times in packing.configurations(counts, 4096):
        assert sum(length * n for length, n in picked.items()) <= 4096
        held.update({length: n * times for length, n in picked.items()})
    assert held == counts
