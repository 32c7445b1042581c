"""Fingerprints of documents by winnowing, with built-in functions only.

Every run of ``k`` consecutive words (a k-gram) has a hash that is combined
from those of its words.  Of every ``window`` consecutive k-grams the least
hash is marked, the rightmost one if it stands there more than once.  So two
texts that share a passage of ``k + window - 1`` words always share a mark, and
no mark is shared without a common run of ``k`` words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import text_or_empty

GRAM_WORDS = 5
WINDOW_GRAMS = 8

SPACES = r"[\x20\x09-\x0D]+"
#: Scripts from U+2E80 on write words without spaces between them, so each letter counts as a word.
UNSPACED = r"[\x{2E80}-\x{10FFFF}]"

#: A mark is one number, the upper 32 bits a hash and the lower 31 bits LAST less a place: its order is
#: that of hashes, and then from right to left.
LAST = (1 << 31) - 1


def spaced_words(text: Column) -> Column:
    """Words between white space."""
    pieces = F.when(text.rlike(UNSPACED), F.split(text, f"{SPACES}|(?<={UNSPACED})|(?={UNSPACED})"))
    return F.array_remove(pieces.otherwise(F.split(text, SPACES)), "")


def with_marks(rows: DataFrame, text: Column, name: str = "marks", k: int = GRAM_WORDS,
               window: int = WINDOW_GRAMS) -> DataFrame:
    """Add the marks of ``text`` in text order, as numbers; see ``places`` and ``hashes``.

    A text of fewer than ``k`` words is one k-gram, and one of fewer than
    ``window`` k-grams is one window.  Without words there are no marks.
    """
    def gram(word: Column, at: Column) -> Column:
        code = F.xxhash64(word, *[F.get(name, at + i) for i in range(1, k)])
        return code.bitwiseOR(F.lit(LAST)).bitwiseAND(F.lit((1 << 63) - 1)) - at

    def whole(short: int) -> Column:
        # The last places have too few neighbours, unless there is no other.
        return F.slice(name, 1, F.greatest(F.size(name) - short, F.lit(1)))

    # Each step is a projection of its own, so what it reads several times is computed once.
    rows = rows.withColumn(name, F.transform(spaced_words(text), lambda word: F.xxhash64(word)))
    rows = rows.withColumn(name, F.transform(name, gram)).withColumn(name, whole(k - 1))
    reach = 1
    while reach < window:  # minima of 2, 4, 8... neighbours, at last of two such ranges that cover the window
        step = min(reach, window - reach)
        rows = rows.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.size(name)), lambda a, b: F.least(a, b)))
        reach += step
    return rows.withColumn(name, F.array_distinct(whole(window - 1)))


def places(found: Column) -> Column:
    """Number of the word, from 0, at which each mark's k-gram starts."""
    return F.transform(found, lambda m: (F.lit(LAST) - m.bitwiseAND(F.lit(LAST))).cast("int"))


def hashes(found: Column) -> Column:
    """The 32-bit hash of each mark, without its place."""
    return F.transform(found, lambda m: F.shiftright(m, 31))


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' distinct hashes that both have, 0 to 1; 1 for two without any."""
    every = F.size(F.array_union(hashes(a), hashes(b)))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(hashes(a), hashes(b))) / every)


def as_text(found: Column) -> Column:
    """A fingerprint as text: its marks as decimal numbers, comma-joined."""
    return F.array_join(found.cast("array<string>"), ",")


def fingerprints(docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW_GRAMS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, marks) with each mark's ``place`` and ``hash``, one row per input row.  A NULL text is empty."""
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = with_marks(texts, F.col("text"), "marks", k, window)
    return found.select(F.col("id").alias(id_col), F.arrays_zip(
        places(F.col("marks")).alias("place"), hashes(F.col("marks")).alias("hash")).alias("marks"))
