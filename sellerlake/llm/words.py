"""Splitting text into words, on whole UTF-8 texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII characters that separate words once A-Z are lower-cased: all but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, empty when NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: digits, a-z (A-Z lower-cased) and every non-ASCII character."""
    return text.translate(_WORD_BYTES).split()


def words_column(text: Column | str = "text") -> Column:
    """The same words as a column of strings, with built-in functions."""
    lower = F.translate(text_or_empty(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")
