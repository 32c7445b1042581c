"""Find license texts in documents by an exact containment join with templates.

A template's words are put in order of rarity over the corpus.  A text block
that holds enough of them must hold one of the rarest few (the prefix), so
only places of those words are looked at.  A block must also have enough words
left, and is then compared with the template exactly.  Short phrases are
templates too: all their words are needed, and must stand next to each other.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import words_column


class Template(NamedTuple):
    """Words that show a license; ``phrase`` means that they must be consecutive."""

    label: str
    words: str
    phrase: bool = False


PHRASES = [Template("mit", "mit license", True), Template("apache", "apache license", True),
           Template("gpl", "general public license", True)]
TEMPLATES = [
    Template("all-rights-reserved", "all rights reserved"),
    Template("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance "
                       "with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc", "this work is licensed under a creative commons attribution license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl", "subject to the terms of the mozilla public license"),
]


def _strings(words) -> Column:
    return F.array(*map(F.lit, words))


def _needed(template: Template, threshold: float) -> int:
    """Distinct words of the template that a block must hold."""
    distinct = len(set(template.words.split()))
    return distinct if template.phrase else math.ceil(threshold * distinct - 1e-9)


def _prefix(template: Template, frequency: dict[str, int], threshold: float) -> list[str]:
    """The rarest words, one of which is in every block that holds enough."""
    distinct = sorted(set(template.words.split()), key=lambda w: (frequency.get(w, 0), w))
    return distinct[:len(distinct) - _needed(template, threshold) + 1]


def _found(template: Template, prefix: list[str], needed: int) -> Column:
    """Matches of one template, from columns ``words`` and ``anchors`` (places of prefix words)."""
    words = template.words.split()
    distinct = sorted(set(words))
    anchors = F.filter("anchors", lambda i: F.get("words", i).isin(prefix))

    def match(start: Column, end: Column, share: Column) -> Column:
        return F.struct(F.lit(template.label).alias("label"), F.lit(template.phrase).alias("phrase"),
                        start.cast("long").alias("start"), end.cast("long").alias("end"), share.alias("share"))

    if template.phrase:
        starts = F.filter(F.transform(anchors, lambda i: i - words.index(prefix[0])), lambda s: (s >= 0))
        same = F.filter(starts, lambda s: F.slice("words", s + 1, len(words)) == _strings(words))
        return F.transform(same, lambda s: match(s, s + len(words), F.lit(1.0)))
    # Blocks of twice the template's length at every length: any run as long as the template lies in one.
    size = len(words)
    blocks = F.array_distinct(F.flatten(F.transform(anchors, lambda i: F.array(
        F.greatest(F.floor(i / size) - 1, F.lit(0)), F.floor(i / size)))))
    long_enough = F.filter(blocks, lambda b: F.size("words") - b * size >= needed)
    held = F.transform(long_enough, lambda b: match(
        b * size, F.least(b * size + 2 * size, F.size("words")),
        F.size(F.array_intersect(F.slice("words", (b * size + 1).cast("int"), 2 * size), _strings(distinct)))
        / F.lit(float(len(distinct)))))
    return F.filter(held, lambda m: m["share"] >= needed / len(distinct) - 1e-9)


def license_matches(docs: DataFrame, templates: list[Template], threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_words``, and ``matches`` with each
    match's label, whether it is a phrase, its word span (end exclusive) and
    the share of the template's distinct words that it holds.

    A NULL text has no words.  Templates are few and travel inside the plan.
    """
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    worded = docs.select(F.col(id_col).alias("id"), words_column(text_col).alias("words"))
    counts = worded.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("w")).groupBy("w").count()
    frequency = {r["w"]: r["count"] for r in counts.collect()}
    prefixes = [_prefix(t, frequency, threshold) for t in templates]
    rare = sorted(set().union(*prefixes))
    anchors = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i)))
    matches = F.when(F.size("anchors") > 0, F.concat(*[
        _found(t, prefix, _needed(t, threshold)) for t, prefix in zip(templates, prefixes)]))
    return (worded.withColumn("anchors", F.when(F.arrays_overlap("words", _strings(rare)), anchors))
            .select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                    F.coalesce(matches, F.array().cast("array<struct<label:string,phrase:boolean,start:bigint,"
                                                       "end:bigint,share:double>>")).alias("matches")))
