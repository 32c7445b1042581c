"""Tokenize long streams of text quickly: encode each distinct chunk of text once.

A tokenizer's pre-tokenizer never joins what white space parts, so a text's
tokens are those of its chunks.  Chunks repeat far more than texts do; a worker
keeps the tokens of the chunks it has seen lately, up to a bound.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable

import pyarrow as pa

#: Chunks whose tokens one worker remembers, besides those of the texts at hand (about 100 MB).
REMEMBERED = 500_000
#: Texts that are cut into chunks at a time, so that a worker never holds the chunks of a whole Arrow batch.
TEXTS_AT_A_TIME = 256


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def release_free_memory() -> None:
    """Give memory that is free inside this process back to the system.

    What a worker remembers lies between what it has freed, so the C library
    would keep both for as long as the worker lives, through later queries too.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc have none
    if trim:
        trim(0)


class Chunks:
    """What ``encode`` gives for each chunk, in ``known`` once ``learn`` has been told of it.

    When half the bound is reached, what is known becomes the older half, and
    chunks that are still in use move back from there.
    """

    def __init__(self, encode: Callable[[list], Iterable]):
        self.encode = encode
        self.known: dict = {}
        self.older: dict = {}

    def learn(self, texts: Iterable[Iterable]) -> None:
        wanted = set().union(*texts)
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        new = wanted.difference(self.known)
        kept = {c: self.older[c] for c in new if c in self.older}
        self.known.update(kept)
        new.difference_update(kept)
        if new:
            order = list(new)
            self.known.update(zip(order, self.encode(order)))
