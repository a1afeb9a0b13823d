"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

A text is halved until its parts are short, the parts are encoded, and
neighbours are joined up the tree.  Only a window around each seam is encoded
anew.  The window grows until both its ends are settled places: white space
right after a letter, digit or punctuation mark.  The split pattern has no
match that crosses such a place and none that looks further than it, so the
ids outside the window are final, and the result equals encoding the text at
one go.  Decoding concatenates the parts' bytes up the tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SETTLED = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])[ \n]")
LEAF_CHARS = 16_384
LEAF_IDS = 65_536
FIRST_WINDOW = 128


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(ranks: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank on each line."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode_tree(text: str, encode: Callable[[str], list[int]], leaf: int = LEAF_CHARS) -> list[int]:
    """The ids of ``text``, equal to ``encode(text)``."""

    def reduce(low: int, high: int) -> list[int]:
        if high - low <= leaf:
            return encode(text[low:high])
        seam = (low + high) // 2
        return join(reduce(low, seam), reduce(seam, high), low, seam, high)

    def join(left: list[int], right: list[int], low: int, seam: int, high: int) -> list[int]:
        size = FIRST_WINDOW
        while True:
            near = max(low, seam - size)
            start = max((m.start() for m in SETTLED.finditer(text, near + 1, seam)), default=None)
            if start is not None or near == low:
                break
            size *= 2
        start = low if start is None else start
        place = SETTLED.search(text, seam, high)
        stop = place.start() if place else high
        kept_left = len(left) - len(encode(text[start:seam]))
        return left[:kept_left] + encode(text[start:stop]) + right[len(encode(text[seam:stop])):]

    return reduce(0, len(text))


def decode_tree(ids: np.ndarray, decode: Callable[[list[int]], bytes], leaf: int = LEAF_IDS) -> bytes:
    """The bytes of ``ids``: those of the first half, then those of the second."""
    if len(ids) <= leaf:
        return decode(ids.tolist())
    half = len(ids) // 2
    return decode_tree(ids[:half], decode, leaf) + decode_tree(ids[half:], decode, leaf)


def encoded(text: Column, ranks: str) -> Column:
    """The token ids of a text column as array<int>; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        of = encoding(ranks).encode_ordinary
        parts = [np.array(encode_tree(x.as_py() or "", of), np.int32) for x in texts]
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts]))

    return encode(text)


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that an array<int> column of token ids stands for; null ids give none."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        of = encoding(ranks).decode_bytes
        return pa.array([decode_tree(x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32), of)
                         for x in column], pa.binary())

    return decode(ids)


def encode_and_decode(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded``, the bytes they decode to, to each row of ``docs``.

    Rows keep their number and order.  A null or empty text gets no ids.
    Existing columns of these two names are replaced.
    """
    return (docs.withColumn("token_ids", encoded(F.col(text), ranks))
            .withColumn("decoded", decoded(F.col("token_ids"), ranks)))
