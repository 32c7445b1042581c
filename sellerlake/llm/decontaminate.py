"""Find benchmark passages inside documents by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words.  A window must
occur whole, so its shortest sufficient prefix in rarity order is one word:
the word that the fewest documents hold.  Neighbouring windows mostly share it
and are indexed as one.  Documents look up only such words; the windows' places
around the word give their bounds in the document, and the words there are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import text_or_empty, words_column, words_of
from sellerlake.operators.common import cut_lineage

#: Benchmark words whose index one pass over the documents carries to every task (about 100 MB).
BLOCK_WORDS = 1 << 20
#: Column that holds what was found while documents keep their own columns.
FOUND = "__overlap"

OVERLAP = "n_words long, starts array<long>, ends array<long>, items array<string>"


class Anchor(NamedTuple):
    """Windows of an item that share their rarest word."""

    words: list[bytes]
    place: int  # of the rarest word in the item
    first: int  # where the first of the windows starts
    end: int  # where the last one ends
    size: int
    items: list[str]


def build_index(texts: Iterable[tuple[list[str], bytes]], frequency: dict[bytes, int], size: int) -> dict[bytes, list[Anchor]]:
    """Anchors by their rarest word, for texts with the ids of their items.

    A window has ``size`` words, or all words of a text that has fewer.
    """
    index: dict[bytes, list[Anchor]] = {}
    same = {word: word for word in frequency}  # one object per distinct word
    for items, text in texts:
        words = [same.setdefault(word, word) for word in words_of(text)]
        rarity = [(frequency.get(word, 0), word) for word in words]
        width = min(size, len(words))
        places = [min(range(i, i + width), key=rarity.__getitem__) for i in range(len(words) - width + 1)] if words else []
        for place, starts in groupby(range(len(places)), places.__getitem__):
            starts = list(starts)
            index.setdefault(words[place], []).append(
                Anchor(words, place, starts[0], starts[-1] + width, width, items))
    return index


def find_windows(words: list[bytes], index: dict[bytes, list[Anchor]]) -> tuple[list[tuple[int, int]], set[str]]:
    """Places of all indexed windows in ``words``, and the items they belong to."""
    spans, items = [], set()
    if not index.keys().isdisjoint(words):
        for i, word in enumerate(words):
            for anchor in index.get(word, ()):
                shift = i - anchor.place  # from places in the item to places in the document
                start, end = anchor.place, anchor.place + 1
                least, most = max(anchor.first, -shift), min(anchor.end, len(words) - shift)
                while start > least and anchor.words[start - 1] == words[start - 1 + shift]:
                    start -= 1
                while end < most and anchor.words[end] == words[end + shift]:
                    end += 1
                if end - start >= anchor.size:
                    spans.append((start + shift, end + shift))
                    items.update(anchor.items)
    return spans, items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans in order that cover the same places."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def with_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """Add ``FOUND`` to every row: word count, disjoint word spans of the
    benchmark windows found (end exclusive), and the sorted ids of their items.

    A NULL text has no words, a NULL item id counts as the empty id, and repeated
    items count once.  Rows keep their order and partitions: nothing is shuffled.
    A benchmark of more than ``BLOCK_WORDS`` is searched block by block, with the
    documents' state written in between, so a task holds one index at a time.
    """
    items = cut_lineage(
        benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"), text_or_empty("text").alias("text"))
        .groupBy("text").agg(F.collect_set("id").alias("ids")))
    blocks = 1 + (items.agg(F.sum(F.size(words_column("text")))).first()[0] or 0) // BLOCK_WORDS
    text = text_or_empty(text_col).cast("binary")
    for number in range(blocks):
        block = [(r["ids"], r["text"].encode()) for r in
                 items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()]
        index = build_index(block, word_frequency(docs, text, {w for _, t in block for w in words_of(t)}), window)
        if number:
            docs = cut_lineage(docs)
        docs = docs.withColumn(FOUND, _search(index)(text, *([F.col(FOUND)] if number else [])))
    return docs


def word_frequency(docs: DataFrame, text, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs."""
    @F.pandas_udf("array<binary>")
    def known(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([list(vocabulary.intersection(words_of(t))) for t in texts])

    counts = docs.select(F.explode(known(text)).alias("word")).groupBy("word").count().collect()
    return {bytes(r["word"]): r["count"] for r in counts}


def _search(index: dict):
    def search(texts: pd.Series, before: pd.DataFrame | None = None) -> pd.DataFrame:
        rows = []
        for i, text in enumerate(texts):
            words = words_of(text)
            spans, items = find_windows(words, index)
            if before is not None:
                spans += zip(before["starts"][i], before["ends"][i])
                items |= set(before["items"][i])
            merged = merge_spans(spans)
            rows.append((len(words), [s for s, _ in merged], [e for _, e in merged], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    def one(texts: pd.Series) -> pd.DataFrame:
        return search(texts)

    def two(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        return search(texts, before)

    return lambda *columns: F.pandas_udf(one if len(columns) == 1 else two, OVERLAP)(*columns)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found."""
    found = with_overlap(docs, benchmark, window).select("doc_id", f"{FOUND}.*")
    hit = F.aggregate(F.zip_with("starts", "ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda a, n: a + n)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "items", "starts", "ends")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    found = with_overlap(docs, benchmark, window)
    return found.where(F.size(f"{FOUND}.starts") == 0).select(*docs.columns)
