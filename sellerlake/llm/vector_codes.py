"""Compress vectors to short codes: each part of a vector becomes the number of the nearest codebook entry.

Codebooks are fitted by rounds over all vectors in whole-number arithmetic, so
the result doesn't depend on how rows are partitioned.  The nearest entry is
found by Orchard's method: every entry lists the others by their distance from
it.  A search walks the list of the best entry so far, moves to the list of
each better one, and ends where entries lie more than twice as far from the
best entry as the vector does, because none of them can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Larger whole numbers count as this one, so that no sum of squares overflows.
LARGEST = 1 << 25

#: One codebook per part, each an array of entries by components.
Codebooks = list[np.ndarray]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(flat * SCALE, -LARGEST, LARGEST)).astype(np.int64).reshape(len(vectors), -1)


def nearest(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest entry, the first of equally near ones, and its squared distance."""
    apart = ((book[:, None] - book[None]) ** 2).sum(2)
    neighbours = np.argsort(apart, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - book[0]) ** 2).sum(1)
    visited = np.zeros((len(vectors), len(book)), bool)
    visited[:, 0] = True
    at = np.zeros(len(vectors), np.int64)  # place in the best entry's list
    open_now = np.arange(len(vectors))
    while len(open_now):
        entry = neighbours[best[open_now], at[open_now]]
        near = apart[best[open_now], entry] <= 4 * distance[open_now]
        open_now, entry = open_now[near], entry[near]
        at[open_now] += 1
        new = ~visited[open_now, entry]
        rows, entry = open_now[new], entry[new]
        visited[rows, entry] = True
        found = ((vectors[rows] - book[entry]) ** 2).sum(1)
        better = (found < distance[rows]) | (found == distance[rows]) & (entry < best[rows])
        rows = rows[better]
        best[rows], distance[rows], at[rows] = entry[better], found[better], 0
        open_now = open_now[at[open_now] < len(book)]
    return best, distance


def cuts(size: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equally long if ``parts`` divides its size."""
    return [slice(size * i // parts, size * (i + 1) // parts) for i in range(parts)]


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> Codebooks:
    """Codebooks for all usable vectors that are as long as the one with the smallest id.

    The first entries are the parts of the vectors with the smallest ids.  In
    each round an entry becomes the mean, rounded down, of the parts nearest to
    it; entries that are nearest to none stay.  Only sums per entry reach the
    driver.  Without vectors there are no codebooks.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    order = [F.col("id").asc_nulls_last(), "vector"]
    first = rows.orderBy(*order).first()
    if first is None or not first["vector"]:
        return []
    size = len(first["vector"])
    rows = rows.where(F.size("vector") == size)
    start = whole_numbers(pa.array([r["vector"] for r in rows.orderBy(*order).limit(entries).collect()]))
    books = [start[:, cut] for cut in cuts(size, parts)]
    for _ in range(rounds):
        books = _moved(rows.select("vector"), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]  # the last column counts
        for batch in batches:
            if batch.num_rows:
                whole = whole_numbers(batch.column(0))
                for cut, book, total in zip(cuts(whole.shape[1], len(books)), books, sums):
                    entry, _ = nearest(whole[:, cut], book)
                    for e in np.unique(entry):
                        chosen = whole[entry == e, cut]
                        total[e] += np.append(chosen.sum(0), len(chosen))
        for part, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_pydict({"part": np.full(len(used), part), "entry": used,
                                              "sums": list(total[used])})

    partial = vectors.mapInArrow(add_up, "part long, entry long, sums array<long>")
    totals = (partial.select("part", "entry", F.posexplode("sums").alias("place", "sum"))
              .groupBy("part", "entry", "place").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect())
    sums = {(r["part"], r["entry"], r["place"]): int(r["sum"]) for r in totals}
    moved = [book.copy() for book in books]
    for (part, entry, place), total in sums.items():
        if place < moved[part].shape[1]:
            moved[part][entry, place] = total // sums[part, entry, moved[part].shape[1]]
    return moved


def encode(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """The rows with usable vectors, with ``code`` (two hexadecimal digits per
    part) and ``error`` (squared distance from the entries) in place of the vector.

    Both are NULL for a vector whose length is not that of the codebooks.
    """
    size = sum(book.shape[1] for book in books)
    rows = vectors.where(usable(F.col(vector_col)))
    others = [c for c in rows.columns if c != vector_col]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch.column(batch.num_columns - 1))
            found = [nearest(whole[:, cut], book) for cut, book in zip(cuts(size, len(books)), books)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(distance for _, distance in found))], [*batch.schema.names[:-1], "code", "error"])

    unlike = rows.where(F.size(vector_col) != size).select(
        *others, F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if not books:
        return unlike
    alike = rows.where(F.size(vector_col) == size).select(*others, vector_col)
    return alike.mapInArrow(search, unlike.schema).union(unlike)
