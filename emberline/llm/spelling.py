"""Spelling variants: words one edit apart, each led to the common form it most likely stands for.

Comparing every word with every other is out of reach for a large vocabulary.
So the letters are hashed to a few symbols, and each word asks for all reduced
words within one edit of its own.  One edit between two words is at most one
edit between their reduced forms, so no near word is missed; how near two words
really are is decided on their letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import kept

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 9
KEYS_A_ROW = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``n``.

    Words are runs of Latin letters; A to Z count as a to z, letters with
    accents stay as they are.  Those of fewer than ``shortest`` letters or
    fewer than ``fewest`` occurrences are left out.  A null text has no words.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))).alias("word"))
    exact = found.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    folded = exact.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return folded.filter(F.col("n") >= fewest)


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    power = np.full(size, _BASE, np.uint64)
    power[0] = 1
    return np.multiply.accumulate(power)


def _reduced(word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A word's symbols (1 to SYMBOLS), the powers of the base, and the hash of each prefix of the reduced word."""
    symbols = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    power = _powers(1 << (len(symbols) + 2).bit_length())[: len(symbols) + 1]
    prefix = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * power[:-1], out=prefix[1:])
    return symbols, power, prefix


def reduced_hash(word: str) -> int:
    """A hash of the word's reduced form."""
    return int(_reduced(word)[2][-1:].view(np.int64)[0])


def neighbourhood(word: str) -> np.ndarray:
    """Hashes of the reduced word and of all words over the symbols that are one edit from it."""
    symbols, power, prefix = _reduced(word)
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    whole, base = prefix[-1], np.uint64(_BASE)
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    deleted = prefix[:-1] + (whole - prefix[1:]) * inverse
    replaced = whole + (every[:, None] - symbols) * power[:-1]
    inserted = prefix + every[:, None] * power + (whole - prefix) * base
    return np.unique(np.concatenate([deleted, replaced.ravel(), inserted.ravel(), prefix[-1:]])).view(np.int64)


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbourhood of each word, in rows of bounded size."""
    def batch(ids: list[int], keys: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, keys)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], ["id", "keys"])

    for rows in batches:
        ids: list[int] = []
        keys: list[np.ndarray] = []
        size = 0
        for i, word in zip(rows["id"].to_pylist(), rows["word"].to_pylist(), strict=True):
            near = neighbourhood(word)
            for at in range(0, len(near), KEYS_A_ROW):
                ids.append(i)
                keys.append(near[at: at + KEYS_A_ROW])
                size += len(keys[-1])
                if size >= 4 * KEYS_A_ROW:
                    yield batch(ids, keys)
                    ids, keys, size = [], [], 0
        if ids:
            yield batch(ids, keys)


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        keys = pa.array([reduced_hash(word) for word in rows["word"].to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([rows["id"], keys], ["id", "key"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter, in both directions.

    ``words`` has ``id``, ``word`` and ``n``; the result has ``id`` and the
    other word's ``near_id``, ``near`` and ``near_n``.
    """
    asked = words.select("id", "word").mapInArrow(_asked, "id long, keys array<long>").select("id", F.explode("keys").alias("key"))
    own = words.select("id", "word").mapInArrow(_own, "id long, key long").select(F.col("id").alias("near_id"), "key")
    pairs = asked.join(own, "key").filter("id != near_id").select("id", "near_id")
    other = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    spelled = pairs.join(other, "near_id").join(words.select("id", "word"), "id")
    return spelled.filter(F.levenshtein("word", "near", 1) == 1).select("id", "near_id", "near", "near_n")


def variants(words: DataFrame, times: float = 5) -> DataFrame:
    """The common form and the root of each word of a vocabulary.

    ``words`` has distinct words (``word``) and their counts (``n``); rows
    without a word are left out.  A word's ``form`` is its most frequent near
    word (of equals the first in code-point order), if that is at least
    ``times`` as frequent as the word, else null.  ``root`` is where the forms
    of forms end, the word itself if it has none.  ``n_near`` counts the near
    words and ``form_n`` is how often the form occurs.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variant")
    words = kept(words.filter("word is not null").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    best = near_words(words).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_id")).alias("best"))
    taken = -F.col("best.less") >= F.col("n") * times
    led = kept(words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n"),
        F.when(taken, F.col("best.near_id")).otherwise(F.col("id")).alias("root_id")), "word-forms")
    # Each step to a form multiplies the count, which bounds the chains; each round doubles the steps taken.
    least, most = led.agg(F.min("n"), F.max("n")).first()
    longest = math.log(max(most or 1, 1) / max(least or 1, 1), times) + 1
    roots = led.select("id", "root_id")
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        roots = kept(roots.join(further, "root_id").select("id", F.col("next_id").alias("root_id")), "word-roots")
    named = roots.join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return led.join(named, "id").select("word", "form", "root", "n", "n_near", "form_n")
