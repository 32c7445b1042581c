"""Text rules: Unicode trimming, emptiness and literal-safe LIKE patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab, line breaks, space,
# next line, no-break space, ogham space, the U+2000 block of spaces, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space).  Spark's trim() removes only the ASCII space.
UNICODE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def unicode_trim(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(
        text, rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def is_blank(text: Column) -> Column:
    """NULL or the empty string."""
    return text.isNull() | (text == "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def like_contains_pattern(term: Column) -> Column:
    """``'%' + term + '%'`` for LIKE with ``\\`` as the escape character.

    ``%`` and ``_`` inside the term stay wildcards, while a backslash in the
    term matches itself (Spark rejects a stray escape character).
    """
    return F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def camel_case(name: str) -> str:
    """``short_name`` as ``shortName``."""
    head, *rest = name.split("_")
    return head + "".join(p.capitalize() for p in rest)
