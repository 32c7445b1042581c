"""Judge urls by pattern rules that are indexed by their rarest literal word.

Every rule is stored under the one of its literal words that the fewest urls
hold.  A url's words fetch the rules stored under them, and only those rules
run their regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.common import cut_lineage


class Rule(NamedTuple):
    """``pattern`` is a host and path ("example.com/de/", fitting subdomains and
    longer paths), or, starting with "*", text anywhere in the url with "*" for
    any characters.  Host rules go before text rules, then longer before shorter."""

    pattern: str
    verdict: str


HOST_RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
              Rule("org/fr/", "allow")]
#: Text rules for pages that carry no prose worth keeping.
TEXT_RULES = [Rule("*/casino/", "block"), Rule("*/porn/", "block"), Rule("*/wp-login.php", "block"),
              Rule("*/cart/checkout/", "block"), Rule("*?sessionid=", "block")]
WORD = "[a-z0-9]+"


def rule_regex(pattern: str) -> str:
    """The expression that a rule runs on host, path and the rest of the url."""
    literal = "".join(".*" if c == "*" else re.escape(c) for c in pattern.lstrip("*"))
    return f"(?s){literal}" if pattern.startswith("*") else rf"^(?:[^/?#]*\.)?{literal}"


def rule_words(pattern: str) -> list[str]:
    """Literal words that every fitting url holds whole; "" for a rule without any."""
    inner = "*" + pattern.lstrip("*") if pattern.startswith("*") else "." + pattern
    found = re.findall(rf"(?<![a-z0-9*]){WORD}(?![a-z0-9*]|$)", inner.lower())
    return sorted(set(found)) or [""]


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule`` (the pattern that
    decides, NULL for none) and ``verdict``.

    The host lies between the first "://" and "/", "?", "#" or the end, with
    A-Z lower-cased; the path goes on to "?", "#" or the end.  A url that is
    NULL or lacks "://" has neither and gets the default.
    """
    spark = pages.sparkSession
    start = F.instr(url_col, "://")
    rest = F.when(start > 0, F.substr(F.col(url_col), start + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = cut_lineage(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host.alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        F.regexp_extract(rest, r"^[^?#]*([\s\S]*)", 1).alias("tail")))
    address = F.concat("host", "path", "tail")
    words = F.array_distinct(F.concat(F.regexp_extract_all(F.lower(address), F.lit(WORD), F.lit(0)), F.array(F.lit(""))))
    worded = rows.where(F.col("host") != "").select("row", address.alias("address"), F.explode(words).alias("word"))

    table = spark.createDataFrame(
        [(r.pattern, r.verdict, rule_regex(r.pattern), not r.pattern.startswith("*"), w)
         for r in rules for w in rule_words(r.pattern)],
        "rule string, verdict string, regex string, by_host boolean, word string")
    frequency = worded.join(table.select("word").distinct(), "word").groupBy("word").count()
    index = (table.join(frequency, "word", "left").groupBy("rule", "verdict", "regex", "by_host")
             .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))

    fitting = worded.join(index, "word").where(F.expr("address rlike regex"))
    rank = F.struct("by_host", F.char_length("rule").alias("length"), "rule", "verdict")
    best = fitting.groupBy(F.col("row").alias("of")).agg(F.max(rank).alias("best"))
    return rows.join(best, F.col("row") == F.col("of"), "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
