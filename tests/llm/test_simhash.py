"""SimHash groups against a plain all-pairs computation."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sellerlake.llm import simhash


def plain_fingerprint(text: str | None, n: int = 4) -> int:
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(values: dict[int, int], radius: int) -> dict[int, int]:
    """The smallest key reachable from each key, by repeated search."""
    left, out = set(values), {}
    while left:
        todo = [min(left)]
        name = todo[0]
        left.discard(name)
        while todo:
            k = todo.pop()
            out[k] = name
            near = {x for x in left if (values[x] ^ values[k]).bit_count() <= radius}
            left -= near
            todo += near
    return out


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeÉß　", k=rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 3, 4, 5, 40, 600]))) for _ in range(120)]
    near = []
    for t in texts[:40]:
        words = t.split(" ")
        near += [" ".join(words[:i] + [word()] + words[i + 1:]) for i in (0, len(words) // 2)]
    rows = [None, "", " \n\t", "ONE two", "one TWO", "a\x0bb\x0cc d e", *texts, *near, *texts[:30]]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("fp", F.lit("clash"))
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df).collect()}
    want = {i: plain_fingerprint(t) for i, t in enumerate(rows)}
    assert {i: r["fp"] % (1 << 64) for i, r in got.items()} == want
    assert {i: r["component_id"] for i, r in got.items()} == groups(want, 4)


@pytest.mark.parametrize("shard_size", [4096, 30])
def test_links_in_dense_and_sparse_balls(spark, monkeypatch, shard_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    values = {rng.getrandbits(64) for _ in range(300)}
    for _ in range(500):  # near copies of one text, up to 12 bits away
        v = centre
        for b in rng.sample(range(64), rng.randint(0, 12)):
            v ^= 1 << b
        values.add(v)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 4)
    got = {r["node"]: r["component"] for r in links.collect()}
    assert {v: got.get(v, v) for v in values} == groups({v: v % (1 << 64) for v in values}, 4)


def test_tree_search_equals_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(-2**62, 2**62, 40)
    values = np.unique(np.concatenate([base ^ (1 << rng.integers(0, 60)) ^ (1 << rng.integers(0, 60)) for _ in range(30)]))
    for radius in (2, 4):
        parent = {int(v): int(v) for v in values}
        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v
        for a, b in simhash.shard_links(values, radius):
            assert (a ^ b).bit_count() <= radius or ((a ^ b) % (1 << 64)).bit_count() <= radius
            x, y = sorted((root(a), root(b)))
            assert x != y
            parent[y] = x
        want = groups({int(v): int(v) % (1 << 64) for v in values}, radius)
        assert {v: root(v) for v in parent} == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
