"""Find credentials in texts and tell live-looking ones from copied examples.

Patterns propose candidates, and every candidate is reported.  Each one's hash
is counted over the whole corpus: a value looks live when one owner holds all
the distinct texts that it stands in, and no more than ``FEW_OWNERS`` hold it.
Else it is an example that people copy.  So a document that was copied to a few
other owners doesn't turn its credentials into examples, while a file that
everybody has does.  Hashes are reduced to distinct (value, text, repository,
owner) rows before they are counted, and the counts are stored, so that the join
with them can split the rows of a value that is everywhere.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import cut_lineage


#: More owners than this only share a value that is an example.
FEW_OWNERS = 10


class Pattern(NamedTuple):
    """A kind of secret: its expression, the group that holds the value, and the value's least length.

    ``base`` patterns are general ones; others know the forms that issuers give their tokens.
    """

    kind: str
    regex: str
    group: int
    least: int
    base: bool = True


PATTERNS = [
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
    Pattern("issued", r"\b(?:gh[pousr]_|xox[abprs]-|sk-|glpat-|eyJ)[A-Za-z0-9_.-]+", 0, 20, base=False),
]
SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint,base:boolean,value:string>>"


def _spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Leftmost matches that don't overlap, in code points, with the value's hash."""
    regex = F.lit(pattern.regex)
    # Text between matches and the matches themselves add up to each match's place.
    parts = F.arrays_zip(F.split(text, pattern.regex, -1).alias("gap"),
                         F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, regex, F.lit(pattern.group)).alias("value"))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(pattern.kind).alias("kind"),
                        end.alias("end"), F.lit(pattern.base).alias("base"), F.sha2(part["value"], 256).alias("value"))
        kept = F.when(F.char_length(part["value"]) >= pattern.least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    # The last part is the text after the last match.
    matched = F.filter(parts, lambda p: p["match"].isNotNull())
    return F.when(text.rlike(pattern.regex), F.aggregate(matched, nothing, add)["spans"]).otherwise(F.array().cast(SPAN))


def secret_spans(docs: DataFrame, patterns: list[Pattern], repository: list[str], owner: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans`` in text order, each with its
    kind, place (code points, end exclusive), ``base`` and ``live``, and how many
    ``repositories`` and ``owners`` hold its value.

    ``repository`` names the columns that tell repositories apart, ``owner``
    the column of their owner; NULL is a value like any other.  A NULL text is
    empty.
    """
    names = F.struct(*[F.col(c) for c in repository])
    text = text_or_empty(text_col)
    found = F.concat(*[_spans(text, p, i) for i, p in enumerate(patterns)])
    rows = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.xxhash64(F.to_json(names)).alias("repository"), F.xxhash64(F.col(owner).cast("string")).alias("owner"),
        F.xxhash64(text).alias("text"), found.alias("spans")))
    candidates = rows.select("row", "text", "repository", "owner", F.explode("spans").alias("span"))
    holders = candidates.select(F.col("span.value").alias("value"), "text", "repository", "owner").distinct()
    texts = holders.select("value", "text").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("texts"))
    held = holders.groupBy("value", "owner").agg(F.count_distinct("text").alias("held"),
                                                 F.count_distinct("repository").alias("repositories"))
    frequency = held.groupBy("value").agg(F.sum("repositories").alias("repositories"),
                                          F.count(F.lit(1)).alias("owners"), F.max("held").alias("most_held"))
    live = (F.col("most_held") == F.col("texts")) & (F.col("owners") <= FEW_OWNERS)
    counts = cut_lineage(frequency.join(texts, "value").select("value", "repositories", "owners", live.alias("live")))
    judged = (candidates.withColumn("value", F.col("span.value")).join(counts, "value")
              .select("row", "span", "repositories", "owners", "live"))
    per_row = judged.groupBy(F.col("row").alias("of")).agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.rank", "span.kind", "span.end", "span.base", "live", "repositories", "owners"))).alias("judged"))
    empty = F.array().cast(per_row.schema["judged"].dataType)
    return (rows.select("row", "id").join(per_row, F.col("row") == F.col("of"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("judged", empty).alias("spans")))
