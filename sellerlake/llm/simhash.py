"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Two fingerprints that differ in at most ``r`` bits agree on at least
``blocks - r`` of any ``blocks`` equal cuts of their bits.  So fingerprints
are dealt to shards by every choice of that many cuts, and each linked pair
meets in some shard.  Inside a shard a BK-tree keyed by Hamming distance finds
the links, following only edges within the radius.  The result is exact.

Shards travel by shuffle instead of broadcast, so no task or driver ever holds
the fingerprints of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import cut_lineage
from sellerlake.operators.components import connected_components

HASH_SEED = 42
#: A shard of more fingerprints is compared piece by piece, each pair of pieces on its own.
SHARD_SIZE = 4096
#: Node sets up to this size are compared directly.
LEAF = 48

# For each byte value, one 64-bit word whose eight bytes are that value's bits.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), map(b" ".join, grams)), np.uint64)
    bits = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    # Byte counters hold up to 255, so sum that many rows at a time.
    sums = np.add.reduceat(bits, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column | str, shingle: int) -> Column:
    """SimHash column over shingles of ``shingle`` words (runs of anything but ASCII white space)."""
    @F.pandas_udf("long")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text_or_empty(text).cast("binary"))


class _Shard:
    """Links among one shard's fingerprints; ``group`` numbers what is linked so far."""

    def __init__(self, values: np.ndarray, radius: int):
        self.values, self.radius = values.view(np.uint64), radius  # bits are counted on unsigned numbers
        self.group = np.arange(len(values))
        self.links: list[tuple[int, int]] = []

    def join(self, one: int, others: np.ndarray) -> None:
        """Link ``one`` to those of ``others`` not yet in its group."""
        for other in others:
            mine, theirs = self.group[one], self.group[other]
            if mine != theirs:
                self.links.append((one, other))
                self.group[self.group == theirs] = mine

    def distance(self, one: int, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.values[others] ^ self.values[one])

    def tree(self, members: np.ndarray):
        """(root, children by distance), or the members themselves when few."""
        if len(members) <= LEAF:
            return members
        root, rest = members[0], members[1:]
        away = self.distance(root, rest)
        self.join(root, rest[away <= self.radius])
        return members, {int(d): self.tree(rest[away == d]) for d in np.unique(away)}

    def search(self, node, queries: np.ndarray) -> None:
        """Link every query to the tree's members within the radius."""
        members = node[0] if isinstance(node, tuple) else node
        groups = self.group[members]
        if (groups == groups[0]).all():  # nothing new for queries of the same group
            queries = queries[self.group[queries] != groups[0]]
        if not len(queries):
            return
        if not isinstance(node, tuple):
            near = np.bitwise_count(self.values[queries][:, None] ^ self.values[members]) <= self.radius
            near &= self.group[queries][:, None] != groups
            for q in np.flatnonzero(near.any(axis=1)):
                self.join(queries[q], members[near[q]])
            return
        away = self.distance(members[0], queries)
        for q in queries[away <= self.radius]:
            self.join(members[0], np.array([q]))
        for d, child in node[1].items():
            self.search(child, queries[np.abs(away.astype(np.int16) - d) <= self.radius])


def shard_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever lies within ``radius`` bits, at most one fewer than there are values."""
    values = np.array(values, dtype=np.int64)
    shard, everyone = _Shard(values, radius), np.arange(len(values))
    shard.search(shard.tree(everyone), everyone)
    return [(int(values[a]), int(values[b])) for a, b in shard.links]


def _blocks(count: int, radius: int) -> int:
    """Cuts of the 64 bits that leave about two thousand fingerprints to a shard."""
    blocks = radius + 1
    while count >> (64 * (blocks - radius) // blocks) > 2000 and blocks < 16:
        blocks += 1
    return blocks


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """(node, component) for the distinct fingerprints ``fp`` with another one within ``radius`` bits."""
    count = _blocks(prints.count(), radius)
    edges = [64 * i // count for i in range(count + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(count), count - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("cut", "bits"))
    # Large shards (many near copies of one text) go to pairs of pieces.
    large = (dealt.groupBy("cut", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SHARD_SIZE)
             .select("cut", "bits", F.ceil(F.col("n") * 2 / SHARD_SIZE).alias("pieces")))
    piece = F.pmod(F.xxhash64("fp"), F.col("pieces"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1),
                        lambda other: F.struct(F.least(piece, other).alias("x"), F.greatest(piece, other).alias("y")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y")))
    shards = (dealt.join(large, ["cut", "bits"], "left")
              .select("fp", "cut", "bits", F.explode(F.coalesce(pairs, whole)).alias("pair"))
              .groupBy("cut", "bits", "pair").agg(F.collect_list("fp").alias("members"))
              .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(members: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in shard_links(m, radius)] for m in members])

    return connected_components(shards.select(F.explode(links("members")).alias("e")).select("e.*"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fp`` (signed 64-bit fingerprint)
    and ``component_id``, the smallest id in its group (its own when alone).
    A NULL text counts as empty; texts without words share fingerprint 0 and
    so form a group.  Repeated rows each come back.  A NULL id is never a
    component's name unless the group has no other.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprints(text_col, shingle).alias("fp")))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    linked = linked_fingerprints(distinct.select("fp"), radius)
    named = (distinct.join(linked, F.col("fp") == F.col("node"), "left")
             .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(of_print, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
