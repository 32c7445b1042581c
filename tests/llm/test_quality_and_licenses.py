"""The classifier on held-out documents, and license matches against a plain search."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sellerlake.llm import licenses, quality

DATA = os.environ["TEST_DATA_DIR"]


def test_classifier_on_held_out_documents(spark):
    read = lambda name: spark.read.parquet(os.path.join(DATA, "sf0.1", f"{name}.parquet"))
    labels = read("labels").select(F.col("doc_id").alias("id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    seen = labels.where(F.col("id") % 4 != 0)
    scores = quality.document_quality(read("documents"), seen)
    held = scores.join(labels.where(F.col("id") % 4 == 0), F.col("doc_id") == F.col("id"))
    got = {(r["good"], r["kept"]): r["count"] for r in held.groupBy("good", "kept").count().collect()}
    assert got[(True, True)] / (got[(True, True)] + got.get((True, False), 0)) > 0.98
    assert got[(False, False)] / (got[(False, False)] + got.get((False, True), 0)) > 0.93


def test_sites_shift_undecided_documents_and_odd_rows_stay(spark):
    # Made-up documents: site "low" is all junk, "fine" is not; two documents say nothing themselves.
    rows = [(i, "junk ## spam" if i % 2 else "plain words", "low" if i % 2 else "fine", "en") for i in range(400)]
    rows += [(1000, "?", "low", "en"), (1001, "?", "fine", "en"), (1002, None, None, None), (1002, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("p", F.lit("x"))
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(300)] + [(None, True), (5000, None)], "id long, good boolean")
    got = {r["doc_id"]: r for r in quality.document_quality(docs, labels).collect()}
    assert all(got[i]["kept"] == (i % 2 == 0) for i in range(400))
    assert got[1000]["score"] < got[1001]["score"]
    assert quality.document_quality(docs, labels).count() == len(rows)
    assert quality.document_quality(docs, labels.limit(0)).where("kept").count() == len(rows)
    assert quality.document_quality(docs.limit(0), labels).count() == 0


def test_priors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    rows = [(s, c, float(np.clip(rng.normal(0.5 + 0.1 * (s % 4), 0.15), 0, 1))) for s in range(12) for c in range(3)
            for _ in range(rng.integers(1, 30))]
    sections = spark.createDataFrame(rows, "site long, section long, p double").groupBy("site", "section").agg(
        F.count("p").alias("n"), F.sum("p").alias("good"), F.sum(F.col("p") ** 2).alias("squares"))
    site = lambda s: np.array([p for a, _, p in rows if a == s])
    section = lambda s, c: np.array([p for a, b, p in rows if (a, b) == (s, c)])
    groups = {(s, c): section(s, c) for s, c, _ in rows}
    every = np.array([p for _, _, p in rows])
    noise = sum(((g - g.mean()) ** 2).sum() for g in groups.values()) / (len(every) - len(groups))
    sites = [site(s) for s in range(12)]
    by_site = sum(len(g) * (g.mean() - every.mean()) ** 2 for g in sites)
    by_section = sum(len(g) * (g.mean() - site(s).mean()) ** 2 for (s, _), g in groups.items())
    site_spread = (by_site - 11 * noise) / (len(every) - sum(len(g) ** 2 for g in sites) / len(every))
    section_spread = (by_section - (len(groups) - 12) * noise) / (
        len(every) - sum(len(g) ** 2 / len(site(s)) for (s, _), g in groups.items()))
    want = [every.mean(), noise / site_spread, noise / section_spread if section_spread > 0 else quality.STRONGEST]
    assert np.allclose(quality.prior_weights(sections), want)


def test_sites_of_one_document_say_nothing(spark):
    sections = spark.range(20_000).select(
        F.col("id").alias("site"), F.lit("en").alias("section"), F.lit(1).alias("n"), F.rand(3).alias("good"))
    mean, site, section = quality.prior_weights(sections.withColumn("squares", F.col("good") ** 2))
    assert abs(mean - 0.5) < 0.02 and site == section == quality.STRONGEST


def plain(text, templates, threshold):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = set()
    for t in templates:
        w = t.words.split()
        if t.phrase:
            found |= {(t.label, True, s, s + len(w)) for s in range(len(words)) if words[s:s + len(w)] == w}
        else:
            for b in range(0, len(words), len(w)):
                if len(set(words[b:b + 2 * len(w)]) & set(w)) >= threshold * len(set(w)) - 1e-9:
                    found.add((t.label, False, b, min(b + 2 * len(w), len(words))))
    return len(words), found


def test_license_matches_equal_a_plain_search(spark):
    rng = random.Random(2)
    vocabulary = sorted({w for t in licenses.TEMPLATES for w in t.words.split()}) + ["é", "MIT", "x1"]
    templates = licenses.PHRASES + licenses.TEMPLATES + [licenses.Template("twice", "go go license", True)]
    texts = [None, "", "MIT License", "x mit\nlicense mit-license", "go go go license", "Κmit license"]
    for _ in range(80):
        body = rng.choice(templates).words.split()
        for _ in range(rng.randint(0, 4)):
            body[rng.randrange(len(body))] = rng.choice(vocabulary)
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30)) + body + rng.choices(vocabulary, k=9)))
    texts.append("word " * 20_000 + "apache license")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("clash"))
    got = {r["doc_id"]: (r["n_words"], {(m["label"], m["phrase"], m["start"], m["end"]) for m in r["matches"]})
           for r in licenses.license_matches(docs, templates).collect()}
    assert got == {i: plain(t, templates, 0.8) for i, t in enumerate(texts)}
    assert licenses.license_matches(docs.limit(0), templates).count() == 0
