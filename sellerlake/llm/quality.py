"""Keep good documents: a text classifier whose prior comes from the site.

A logistic regression on hashed text features gives each document's evidence.
It is fitted on the driver from a bounded sample of labelled documents.  The
share of good documents per site, and per section of a site, is estimated over
all documents and shrunk level by level: sections towards their site, sites
towards the corpus.  How strongly follows from how much the shares differ.
A document's score joins its evidence with the shrunk share of its section.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import cut_lineage

#: Labelled documents used for fitting, at most.
SAMPLE = 10_000
FEATURE_BITS = 18
#: Least likelihood ratio statistic of a feature that speaks against a document.
EVIDENCE = 8.0
#: Documents that a prior is worth at most, where groups don't differ more than by chance.
STRONGEST = 1e6
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def features(text: bytes) -> np.ndarray:
    """Hashed features: words, their first letters, the signs after them, and
    how much of the text repeats, shouts or varies."""
    tokens = text.split()
    found = set()
    for token in set(tokens):
        word = token.strip(PUNCTUATION).lower()
        found |= {b"word " + word, b"stem " + word[:5], b"signs " + token[len(token.rstrip(PUNCTUATION)):]}
    if tokens:
        repeated = sum(map(bytes.__eq__, tokens, tokens[1:]))
        for name, part in (("repeated", repeated), ("capitals", sum(map(bytes.isupper, tokens))),
                           ("distinct", len(set(tokens)))):
            found.add(f"{name} {10 * part // len(tokens)}".encode())
    return np.unique(np.fromiter((zlib.crc32(f) >> (32 - FEATURE_BITS) for f in found), np.int32, len(found)))


def likelihood_ratio(a: np.ndarray, b: np.ndarray, in_a: int, in_b: int) -> np.ndarray:
    """G statistic of each feature's counts in two classes of ``in_a`` and ``in_b`` documents."""
    def fit(count, total, rate):
        with np.errstate(divide="ignore", invalid="ignore"):
            return (np.where(count > 0, count * np.log(rate), 0)
                    + np.where(count < total, (total - count) * np.log1p(-rate), 0))

    both = (a + b) / (in_a + in_b)
    return 2 * (fit(a, in_a, a / in_a) + fit(b, in_b, b / in_b) - fit(a, in_a, both) - fit(b, in_b, both))


def fit_weights(sizes: np.ndarray, flat: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of features that speak against a document, and the intercept.

    ``flat`` holds the features of all documents in a row, ``sizes`` how many
    each has.  With one class only there is nothing to learn: every document
    then counts as good.
    """
    weights, row = np.zeros(1 << FEATURE_BITS), np.repeat(np.arange(len(sizes)), sizes)
    n_good, n_bad = int(good.sum()), int((~good).sum())
    if not n_good or not n_bad:
        return weights, 1.0
    ok = np.bincount(flat[good[row]], minlength=len(weights))
    bad = np.bincount(flat[~good[row]], minlength=len(weights))
    used = (bad / n_bad > ok / n_good) & (likelihood_ratio(bad, ok, n_bad, n_good) > EVIDENCE)
    code = np.cumsum(used) - 1
    row, flat = row[used[flat]], code[flat[used[flat]]]
    w, bias, step_w, step_b = np.zeros(used.sum()), 0.0, np.full(used.sum(), 1e-8), 1e-8
    for _ in range(300):  # full-batch AdaGrad
        score = np.bincount(row, w[flat], len(good)) + bias
        error = (1 / (1 + np.exp(-score)) - good) / len(good)
        slope = np.bincount(flat, error[row], len(w)) + 1e-5 * w
        step_w += slope ** 2
        step_b += error.sum() ** 2
        w -= 0.3 * slope / np.sqrt(step_w)
        bias -= 0.3 * error.sum() / np.sqrt(step_b)
    weights[used] = w
    return weights, float(bias)


def text_evidence(docs: DataFrame, labels: DataFrame, id_col: str, text: Column) -> Column:
    """Log odds that a text is good, by a classifier fitted on up to ``SAMPLE`` labelled documents."""
    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    known = (labels.where(F.col("good").isNotNull() & F.col("id").isNotNull())
             .orderBy(F.xxhash64("id"), "id", "good").limit(SAMPLE))
    sample = (docs.select(F.col(id_col).alias("id"), text.alias("text")).join(F.broadcast(known), "id")
              .select("good", hashed("text").alias("features")).toArrow())
    lists = sample.column("features").combine_chunks()
    weights, bias = fit_weights(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
                                lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                                sample.column("good").to_numpy().astype(bool))

    @F.pandas_udf("double")
    def evidence(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([bias + weights[features(t)].sum() for t in texts], dtype="float64")

    return evidence(text)


def shrinkage(noise: float, between: float, groups: int, informed: float) -> float:
    """How many documents the prior of a group is worth: the variance of single
    documents over that of the groups' true means.

    ``between`` is the sum of squares of the groups' means around what they are
    shrunk to, ``groups`` their degrees of freedom and ``informed`` the number of
    documents that tell them apart.  Chance alone gives a sum of ``groups * noise``;
    only what exceeds it shows that groups differ.
    """
    spread = (between - groups * noise) / informed if informed > 0 else 0.0
    return min(max(noise / spread, 1e-3), STRONGEST) if spread > 0 and noise > 0 else STRONGEST


def prior_weights(sections: DataFrame) -> tuple[float, float, float]:
    """Mean share of good documents, and the documents that the priors of a site and of a section are worth.

    ``sections`` has per ``site`` and ``section`` the number of documents ``n``
    and the sums of their chances, ``good``, and of the squares of these, ``squares``.
    """
    sites = sections.groupBy("site").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("squares").alias("squares"), F.count(F.lit(1)).alias("m"),
        F.sum(F.col("good") ** 2 / F.col("n")).alias("by_section"), (F.sum(F.col("n") ** 2) / F.sum("n")).alias("lumps"))
    row = sites.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in {
        "n": F.col("n"), "good": F.col("good"), "squares": F.col("squares"), "sections": F.col("m"), "sites": F.lit(1),
        "by_section": F.col("by_section"), "lumps": F.col("lumps"), "by_site": F.col("good") ** 2 / F.col("n"),
        "site_lumps": F.col("n") ** 2}.items()]).first()
    if not row["n"]:
        return 0.5, STRONGEST, STRONGEST
    mean = row["good"] / row["n"]
    alone = row["n"] == row["sections"]  # then nothing tells noise from differences, and it all counts as noise
    noise = mean * (1 - mean) if alone else max(row["squares"] - row["by_section"], 0.0) / (row["n"] - row["sections"])
    site = shrinkage(noise, row["by_site"] - row["n"] * mean ** 2, row["sites"] - 1, row["n"] - row["site_lumps"] / row["n"])
    section = shrinkage(noise, row["by_section"] - row["by_site"], row["sections"] - row["sites"], row["n"] - row["lumps"])
    return min(max(mean, 1e-6), 1 - 1e-6), site, section


def document_quality(docs: DataFrame, labels: DataFrame, site_col: str = "source", section_col: str = "lang",
                     id_col: str = "doc_id", text_col: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """One row per input row: id, ``evidence`` (log odds from the text),
    ``prior`` (the section's shrunk share of good documents), ``score`` (the
    probability that the document is good) and ``kept`` (score of 0.5 or more),
    then the ``carried`` columns of ``docs``.

    ``labels`` has ``id`` and a boolean ``good``.  A NULL text counts as
    empty; rows without a site or section form a group of their own.  A
    document doesn't count towards the shares of its own site and section.
    """
    text = text_or_empty(text_col).cast("binary")
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(section_col).alias("section"),
        text_evidence(docs, labels, id_col, text).alias("evidence"), *carried))
    rows = rows.withColumn("p", 1 / (1 + F.exp(-F.col("evidence"))))
    p = F.col("p")
    sections = cut_lineage(rows.groupBy("site", "section").agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("good"), F.sum(p * p).alias("squares")))
    mean, site_weight, section_weight = prior_weights(sections)
    sites = sections.groupBy(F.col("site").alias("of")).agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    priors = (sections.join(sites, F.col("site").eqNullSafe(F.col("of")))
              .select(F.col("site").alias("s1"), F.col("section").alias("s2"), "n", "good", "site_n", "site_good"))
    share = (F.col("site_good") - p + site_weight * mean) / (F.col("site_n") - 1 + site_weight)
    prior = (F.col("good") - p + section_weight * share) / (F.col("n") - 1 + section_weight)
    log_odds = lambda x: F.log(x / (1 - x))
    bounded = F.least(F.greatest(F.col("prior"), F.lit(1e-6)), F.lit(1 - 1e-6))
    score = 1 / (1 + F.exp(-(F.col("evidence") - log_odds(F.lit(mean)) + log_odds(bounded))))
    return (rows.join(priors, F.col("site").eqNullSafe(F.col("s1")) & F.col("section").eqNullSafe(F.col("s2")))
            .withColumn("prior", prior).withColumn("score", score)
            .select(F.col("id").alias(id_col), "evidence", "prior", "score", (F.col("score") >= 0.5).alias("kept"), *carried))
