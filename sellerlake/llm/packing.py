"""Pack tokenized documents into as few training sequences as possible.

The driver sees only the histogram of piece lengths, at most one entry per
length.  A configuration is a multiset of lengths that fits one sequence.  The
configuration program (cover every length's pieces with the fewest
configurations) is solved by multiplicative weights: a knapsack dynamic
program prices configurations under the current weights, each pass takes whole
multiples of the best ones, and weights shift to the lengths that lag behind.
What rounding leaves over is packed by best fit.  Spark then hands out the
places: pieces of one length are interchangeable, so their rank decides.
"""

from __future__ import annotations

import string
import struct
import unicodedata
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.chunks import TEXTS_AT_A_TIME, Chunks, load_tokenizer, release_free_memory
from sellerlake.llm.words import text_or_empty
from sellerlake.operators.common import shared_folder, with_position

#: Passes of the weights over the configuration program.
PASSES = 8
PLAN = "length long, first long, last long, copies long, sequence long, start_token long"


#: Signs that end a word for every tokenizer of this kind.
SIGNS = string.punctuation.encode()


def byte_letters() -> dict[int, int]:
    """The letters by which byte-level tokenizers write bytes: printable Latin-1
    bytes stand for themselves, the others for the letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def stays_word(text: str) -> bool:
    """Whether ``text`` is letters alone once normalised and in lower case: some
    letters, such as İ, then end in a mark, which belongs to the signs after it."""
    return unicodedata.normalize("NFC", text).lower().isalpha()


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def encoder(path: str) -> Chunks:
    """Token ids, as little-endian 32-bit numbers, of chunks between white space,
    for tokenizers that lower-case and split words from signs.

    A Python worker runs many tasks and keeps what it has learnt."""
    tokenizer, letters = load_tokenizer(path), byte_letters()

    def encode_parts(parts: list[bytes]) -> list[bytes]:
        found, rest = {}, []
        tokenize = tokenizer.model.tokenize
        for part in parts:
            # One plain word: the steps before the model only lower-case it and write it byte by byte.
            if part.isalpha():
                written = part.lower().decode()
            else:
                word = part.decode("utf-8", "replace")
                if not word.isalpha() or max(word) > "\xff":
                    rest.append((part, word))
                    continue
                written = word.lower().encode().decode("latin-1").translate(letters)
            found[part] = packed([t.id for t in tokenize(written)])
        for (part, _), e in zip(rest, tokenizer.encode_batch_fast([w for _, w in rest], add_special_tokens=False)):
            found[part] = packed(e.ids)
        return [found[p] for p in parts]

    parts = Chunks(encode_parts)

    def encode(chunks: list[bytes]) -> list[bytes]:
        # Words are followed by many different signs, so both are learnt apart.
        words = [chunk.rstrip(SIGNS) for chunk in chunks]
        words = [word if word.isalpha() or not word.isascii() and stays_word(word.decode("utf-8", "replace")) else chunk
                 for word, chunk in zip(words, chunks)]
        signs = [chunk[len(word):] for word, chunk in zip(words, chunks)]
        parts.learn((words, signs))
        ids = parts.known
        return [ids[word] + ids[sign] if sign else ids[word] for word, sign in zip(words, signs)]

    return Chunks(encode)


def chunks_of(text: bytes) -> list[bytes]:
    """The parts of a text between white space, A-Z in lower case where no special token can be meant."""
    return (text if b"<|" in text else text.lower()).split()


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids): each document's tokens and ``end_id``,
    cut every ``capacity`` tokens; ``ids`` holds little-endian 32-bit numbers.

    For tokenizers that drop white space and case.  A NULL text counts as empty and
    gives one piece with ``end_id`` alone.
    """
    @F.pandas_udf("array<binary>")
    def pieces(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of, step = encoder(tokenizer_path), 4 * capacity
        end = struct.pack("<I", end_id)
        for texts in parts:
            # Small results, so that neither this worker nor its writer holds the tokens of a whole Arrow batch.
            for i in range(0, len(texts), TEXTS_AT_A_TIME):
                cut, out = [chunks_of(t) for t in texts[i:i + TEXTS_AT_A_TIME]], []
                ids_of.learn(cut)
                for chunks in cut:
                    ids = b"".join(map(ids_of.known.__getitem__, chunks)) + end
                    out.append([ids[k:k + step] for k in range(0, len(ids), step)])
                yield pd.Series(out)
            texts = cut = out = None
            release_free_memory()

    cut = docs.select(F.col(id_col).alias(id_col),
                      F.posexplode(pieces(text_or_empty(text_col).cast("binary"))).alias("piece", "ids"))
    return cut.select(id_col, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                      (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def price(weights: np.ndarray) -> tuple[list[int], list[int]]:
    """Knapsack over every room up to the capacity, ``weights[n]`` being what a
    piece of length n adds: a length in the multiset of greatest weight that
    fits (0 for none), and the room left beside it."""
    size = len(weights)
    best, piece, rest = np.zeros(size), [0] * size, [0] * size
    for room in range(1, size):
        values = best[room - 1::-1] + weights[1:room + 1]
        top = int(values.argmax())
        if values[top] > best[room - 1]:
            best[room], piece[room], rest[room] = values[top], top + 1, room - top - 1
        else:
            best[room], piece[room], rest[room] = best[room - 1], piece[room - 1], rest[room - 1]
    return piece, rest


def configurations(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Whole multiples of configurations that hold every piece of ``counts``."""
    total = np.zeros(capacity + 1, dtype=np.int64)
    total[list(counts)] = list(counts.values())
    left, present = total.copy(), total > 0
    weights = np.where(present, np.arange(capacity + 1) / capacity, 0.0)
    for done in range(1, PASSES + 1):
        piece, rest = price(weights)
        # Demand that may be met by the end of this pass.
        open_now = (left - total + total * done // PASSES).tolist()
        for largest in sorted(counts, reverse=True):
            picked, room = Counter([largest]), capacity - largest
            while piece[room]:
                picked[piece[room]] += 1
                room = rest[room]
            times = min(open_now[length] // n for length, n in picked.items())
            if times > 0:
                for length, n in picked.items():
                    open_now[length] -= times * n
                    left[length] -= times * n
                yield dict(picked), times
        if present.any():
            lag = left[present] / total[present] - left.sum() / total.sum()
            weights[present] = np.flatnonzero(present) / capacity * np.exp(lag)
    yield from best_fit({n: int(left[n]) for n in counts if left[n]}, capacity)


def best_fit(left: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Largest piece first, then always the largest that still fits."""
    lengths = sorted(left)
    while lengths:
        picked, room = Counter(), capacity
        at = len(lengths)
        while room and (at := bisect_right(lengths, room, 0, at)):
            length = lengths[at - 1]
            n = min(left[length], room // length)
            picked[length] = n
            room -= n * length
            at -= 1
        times = min(left[length] // n for length, n in picked.items())
        for length, n in picked.items():
            left[length] -= times * n
            if not left[length]:
                lengths.remove(length)
        yield dict(picked), times


def sequence_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces ranked by length: ranks ``first`` to ``last`` take
    ``copies`` places each in consecutive sequences, from token ``start`` on."""
    rank, ranks = 0, {}
    for length in sorted(counts):
        ranks[length] = rank
        rank += counts[length]
    plan, sequence = [], 0
    for picked, times in configurations(counts, capacity):
        start = 0
        for length, copies in picked.items():
            first = ranks[length]
            ranks[length] += times * copies
            plan.append((length, first, ranks[length] - 1, copies, sequence, start))
            start += copies * length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int, tie_breakers: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The plan that is broadcast has a few rows per distinct length, so at most
    some tens of thousands however large the corpus is.  Pieces are stored
    compressed, and only their lengths and ``tie_breakers`` are sorted: the
    tokens are several times the size of the stored texts.
    """
    spark = pieces.sparkSession
    folder = f"{shared_folder(spark)}/pieces-{uuid.uuid4().hex}"
    numbered = pieces.withColumn("__piece", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(numbered.schema).parquet(folder)
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    plan = spark.createDataFrame(sequence_plan(counts, capacity), PLAN)
    order = ["length", *tie_breakers, "__piece"]
    ranked = with_position(stored.select(*order), [F.col(c) for c in order], "__rank", "long")
    placed = ranked.withColumn("__rank", F.col("__rank") - 1).join(
        F.broadcast(plan.withColumnRenamed("length", "__length")),
        (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("first"), F.col("last")))
    places = placed.select("__piece", F.expr("sequence + (__rank - first) div copies").alias("sequence_id"),
                           F.expr("start_token + (__rank - first) % copies * length").alias("offset"))
    return stored.join(places.hint("shuffle_hash"), "__piece").select(*pieces.columns, "sequence_id", "offset")
