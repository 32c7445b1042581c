"""Benchmark overlap against a plain search, on made-up words."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sellerlake.llm import decontaminate


def plain(text, items, size=10):
    low = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                               "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    words, hit, found = low(text), set(), set()
    for item, body in items:
        w = low(body)
        for window in [w[i:i + size] for i in range(max(1, len(w) - size + 1))] if w else []:
            for s in range(len(words) - len(window) + 1):
                if words[s:s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def cases():
    rng = random.Random(11)
    some = lambda n: " ".join(rng.choices(["a", "b", "The", "ünd", "Ç", "x1"] + [f"w{i}" for i in range(60)], k=n))
    items = [(i, some(rng.choice([1, 3, 10, 11, 30]))) for i in range(25)]
    items += [(90, None), (91, ""), (92, " -- "), (93, items[3][1]), (93, items[3][1]), (None, some(12)), (94, "a a a a")]
    docs = [None, "", "...", "a a a a a", some(3000)]
    for _ in range(60):
        passage = rng.choice(items)[1] or ""
        docs.append(f"{some(rng.randint(0, 30))}, {passage.upper() if passage.isascii() else passage}! {some(5)}")
    return items, docs + docs[:10]


def test_overlap_equals_plain_search(spark, monkeypatch):
    items, texts = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("overlap", F.lit(1))
    want = {i: plain(t, items) for i, t in enumerate(texts)}
    for block in (1 << 20, 150):  # one index, and several in turn
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"])
               for r in decontaminate.contamination(docs, bench).collect()}
        assert got == want
    kept = decontaminate.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["overlap"]) for r in kept.collect()} == {(i, 1) for i, w in want.items() if not w[1]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(docs, none).first()["n_hit"] == 0
    assert decontaminate.contamination(docs.limit(0), none).count() == 0
