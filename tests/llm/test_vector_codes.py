"""Vector codes against a search of all entries, and their handling of odd rows."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sellerlake.llm import vector_codes



@settings(max_examples=100, deadline=None)
@given(st.integers(1, 20), st.integers(1, 3), st.integers(0, 1000))
def test_search_finds_the_first_nearest_entry(entries, size, seed):
    random = np.random.default_rng(seed)
    book, vectors = random.integers(-4, 5, (entries, size)), random.integers(-6, 7, (50, size))
    distances = ((vectors[:, None] - book[None]) ** 2).sum(2)
    entry, distance = vector_codes.nearest(vectors, book)
    assert (entry == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def plain_codes(vectors, parts, entries, rounds):
    whole = np.floor(np.array(vectors, float) * 4096).astype(int)
    codes, books = [], []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        assign = lambda: ((part[:, None] - book[None]) ** 2).sum(2).argmin(1)
        for _ in range(rounds):
            entry = assign()
            for e in set(entry):
                book[e] = part[entry == e].sum(0) // (entry == e).sum()
        codes.append(assign())
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], books


def test_codes_of_odd_rows(spark):
    random = np.random.default_rng(3)
    good = [[float(x) for x in row] for row in random.normal(size=(60, 8))]
    good[5] = good[4]
    rows = [(i, v, "own") for i, v in enumerate(good)]
    odd = [(100, None, "x"), (101, [None] + [0.0] * 7, "x"), (102, [float("nan")] * 8, "x"), (103, [float("-inf")] * 8, "x"),
           (104, [1.0, 2.0], "short"), (105, [], "none")]
    table = spark.createDataFrame(odd + rows[::-1], "vec_id long, embedding array<double>, code_of string").repartition(5)
    books = vector_codes.fit_codebooks(table, parts=4, entries=6, rounds=3)
    codes, want = plain_codes(good, 4, 6, 3)
    assert all((a == b).all() for a, b in zip(books, want))
    found = {r["vec_id"]: r for r in vector_codes.encode(table, books).collect()}
    assert [found[i]["code"] for i in range(60)] == codes and found[0]["code_of"] == "own"
    assert set(found) == {*range(60), 104, 105} and found[104]["code"] is None and found[105]["error"] is None


def test_extreme_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.5, 0.25]), (None, [0.5, 0.25])], "vec_id long, embedding array<double>")
    books = vector_codes.fit_codebooks(table, parts=2, entries=2)
    assert [r["error"] for r in vector_codes.encode(table, books).orderBy("vec_id").collect()] == [0, 0, 0]
    empty = table.limit(0)
    assert vector_codes.encode(empty, vector_codes.fit_codebooks(empty)).count() == 0
