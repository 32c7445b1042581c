"""Find stretches of text that repeat themselves, and collapse them to one period.

A word of a stretch that repeats a period at least ``REPEATS`` times occurs in
it as often.  So within a segment of text, words that occur less often part the
segment, and what is left is parted again until nothing changes.  Ordinary text
falls apart in a few rounds.  The segments that survive are scanned for lags:
at doubling lengths, each place is compared with the nearest earlier place from
which the same words follow.  Where that distance stays the same from word to
word, it is the period of a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import text_or_empty

#: A run holds at least so many words and so many periods.
LEAST_WORDS, REPEATS = 24, 3
#: Texts whose words are looked at together.
TEXTS_AT_A_TIME = 256

FOUND = "n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed binary"


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal combinations of ``keys``, from 0 on."""
    result = np.zeros(len(keys[0]), np.int64)
    for key in keys:
        _, key = np.unique(key, return_inverse=True)
        _, result = np.unique(result * (len(key) + 1) + key, return_inverse=True)
    return result


def surviving_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in a run, and the segment of each."""
    place = np.arange(len(words))
    while len(place):
        pair = ranks(segment, words[place])
        kept = np.bincount(pair)[pair] >= REPEATS
        left, old = place[kept], segment[kept]
        parted = np.ones(len(left), bool)
        parted[1:] = (np.diff(left) > 1) | (np.diff(old) != 0)
        new = np.cumsum(parted) - 1
        long = np.bincount(new)[new] >= LEAST_WORDS if len(new) else np.zeros(0, bool)
        if kept.all() and long.all():
            break
        place, segment = left[long], new[long]
    return place, segment


def scan_lags(words: np.ndarray, place: np.ndarray, segment: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in the segments, by start and period.

    A run of period q holds a place from which at least q of its words follow
    and before which lie another q.  As q is the smallest period, the nearest
    earlier copy of those words is exactly q words back.
    """
    runs, size = [], 1
    same = ranks(segment, words[place])  # equal where the same ``size`` words of the segment follow
    at = np.arange(len(place))
    end = np.searchsorted(segment, segment, side="right")
    while len(at):
        order = np.argsort(same, kind="stable")
        lag = np.zeros(len(at), np.int64)
        again = np.diff(same[order]) == 0
        lag[order[1:][again]] = (at[order[1:]] - at[order[:-1]])[again]
        # Periods up to half of ``size`` were found before.
        found = np.flatnonzero((lag > size // 2) & (lag <= size))
        if len(found):
            fresh = np.ones(len(found), bool)
            fresh[1:] = (np.diff(at[found]) != 1) | (np.diff(lag[found]) != 0)
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], len(found)) - 1
            period = lag[found[first]]
            length = at[found[last]] - at[found[first]] + size + period
            good = length >= np.maximum(LEAST_WORDS, REPEATS * period)
            runs += zip((place[at[found[first]]] - period)[good].tolist(), length[good].tolist(), period[good].tolist())
        # Twice as many words follow a place if they end within its segment.
        code = np.full(len(place), -1, np.int64)
        code[at] = same
        at = at[at + 2 * size <= end[at]]
        same = ranks(code[at], code[at + size]) if len(at) else at
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_runs(texts: list[bytes]) -> Iterator[tuple]:
    """Per text: number of words, the runs' starts, lengths and periods, and the collapsed text."""
    cut = [text.split() for text in texts]
    number = {word: i for i, word in enumerate(set().union(*cut))}
    words = np.fromiter((number[word] for part in cut for word in part), np.int64, sum(map(len, cut)))
    sizes = np.array([len(part) for part in cut])
    offsets = np.cumsum(sizes) - sizes
    place, segment = surviving_segments(words, np.repeat(np.arange(len(cut)), sizes))
    per_text: dict[int, list] = {}
    for start, length, period in scan_lags(words, place, segment):
        text = int(np.searchsorted(offsets, start, side="right")) - 1
        per_text.setdefault(text, []).append((start - int(offsets[text]), length, period))
    for i, part in enumerate(cut):
        runs = per_text.get(i, [])
        kept = np.ones(len(part), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        starts, lengths, periods = zip(*runs) if runs else ([], [], [])
        yield len(part), list(starts), list(lengths), list(periods), b" ".join(compress(part, kept) if runs else part)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, runs, collapsed), one row per input row; nothing is shuffled.

    Words lie between white space (ASCII).  ``runs`` holds every longest stretch
    of words with smallest period q whose length is at least ``LEAST_WORDS`` and
    ``REPEATS`` times q, as (start, length, period) in words, by start and then
    period.  ``collapsed`` is the text without the words that come after any
    run's first period, joined by single spaces.  A NULL text has no words.
    """
    @F.pandas_udf(FOUND)
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = [row for i in range(0, len(texts), TEXTS_AT_A_TIME)
                    for row in find_runs(list(texts[i:i + TEXTS_AT_A_TIME]))]
            yield pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "periods", "collapsed"])

    found = docs.select(F.col(id_col).alias("id"), find(text_or_empty(text_col).cast("binary")).alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                        F.col("found.periods").alias("period"))
    return found.select(F.col("id").alias(id_col), "found.n_words", runs.alias("runs"),
                        F.col("found.collapsed").cast("string").alias("collapsed"))


def longest_repetition(runs: Column) -> Column:
    """The run with most periods, of equal ones the first in order; NULL without runs."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)),
                       lambda best, run: F.when(more(run, best), run).otherwise(best))
