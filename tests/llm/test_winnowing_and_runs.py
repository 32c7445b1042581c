"""Fingerprints and repeated runs against plain definitions of both."""

import random

from pyspark.sql import functions as F

from sellerlake.llm import periodic_runs, winnowing


def test_marks_are_rightmost_minima_of_each_window(spark):
    random.seed(5)
    texts = [" ".join(random.choice(["a", "b", "cc", "é"]) for _ in range(n)) for n in [*range(20), 60, 200]]
    texts += [" \t\n ", "漢字かな交じり文の例です", "x\x0b y  z", "same " * 40]
    rows = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    words = rows.withColumn("words", winnowing.spaced_words(F.col("text")))
    grams = words.withColumn("grams", F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0))), lambda i: (
        F.xxhash64(*[F.xxhash64(F.get("words", i + j)) if j == 0 else F.when(i + j < F.size("words"), F.xxhash64(F.get("words", i + j)))
                     for j in range(3)]).bitwiseAND(F.lit((1 << 63) - 1)))))
    found = {r["doc_id"]: r["marks"] for r in winnowing.fingerprints(rows, k=3, window=5).collect()}
    for r in grams.collect():
        count = len(r["words"])
        codes = [g >> 31 for g in r["grams"]][:max(count - 2, 1)] if count else []
        want = []
        for start in range(max(len(codes) - 4, 1) if codes else 0):
            window = codes[start:start + 5]
            place = start + max(i for i, c in enumerate(window) if c == min(window))
            if (place, codes[place]) not in want:
                want.append((place, codes[place]))
        assert [(m["place"], m["hash"]) for m in found[r["doc_id"]]] == want
    assert len(found[len(texts) - 3]) > 1  # scripts without spaces have marks too


def test_long_common_passages_share_a_mark(spark):
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    random.seed(6)
    pairs = []
    for i in range(60):
        passage = [word() for _ in range(winnowing.GRAM_WORDS + winnowing.WINDOW_GRAMS - 1)]
        sides = [" ".join([word() for _ in range(random.randint(0, 30))] + passage + [word() for _ in range(random.randint(0, 30))])
                 for _ in range(2)]
        pairs.append((i, *sides, word() + " " + word()))
    rows = spark.createDataFrame(pairs + [(-1, None, "", "x")], "doc_id long, a string, b string, c string")
    for name in "abc":
        rows = winnowing.with_marks(rows, F.coalesce(name, F.lit("")), f"marks_{name}")
    near = rows.select("doc_id", *[winnowing.likeness(F.col(f"marks_{x}"), F.col(f"marks_{y}")).alias(x + y)
                                   for x, y in ("ab", "aa", "ac")]).collect()
    assert all(r["aa"] == 1 and (0 < r["ab"] < 1 and r["ac"] == 0 if r["doc_id"] >= 0 else r["ab"] == 1) for r in near)


def plain_runs(words):
    """Every longest stretch with smallest period q and at least 24 and 3q words, by trying all periods."""
    runs = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if len(part) >= max(24, 3 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                runs.append((i, len(part), q))
            i = j + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods(spark):
    random.seed(7)
    texts = []
    for _ in range(400):
        words = []
        while len(words) < random.choice([0, 20, 120]):
            period = random.choices("abcd"[:random.randint(1, 4)], k=random.randint(1, 14))
            words += (period * 60)[:random.randint(1, 60)]
        texts.append(words)
    rows = [(i, " ".join(t), "own") for i, t in enumerate(texts)]
    rows += [(-1, None, "own"), (-2, " \n", "own"), (-3, "a\tb " * 5000, "own"), (-3, "a\tb " * 5000, "own")]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    got = {r["doc_id"]: r for r in found.withColumn("best", periodic_runs.longest_repetition(F.col("runs"))).collect()}
    assert found.count() == len(rows) and got[-1]["collapsed"] == got[-2]["collapsed"] == "" and not got[-1]["runs"]
    assert [tuple(r) for r in got[-3]["runs"]] == [(0, 10000, 2)] and got[-3]["collapsed"] == "a b"
    for i, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (tuple(got[i]["best"]) if best else got[i]["best"]) == best
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
