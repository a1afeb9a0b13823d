"""Document fingerprints that hold every shingle hash below a fixed threshold, or else the least one.

A shingle is five consecutive words.  Its 64-bit hash is kept when it lies in
the lowest ``KEPT_SHARE`` of all hashes, whatever the document, so a long
document has a long fingerprint, the fingerprint of two texts together is the
union of theirs, and containment is estimated without bias even between very
unequal documents.  A short text of which no hash is that low keeps its least
one, which stays in a union, so that it still differs from other texts.
"""

from __future__ import annotations

import base64
import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.words import text_slices

SHINGLE_WORDS = 5
KEPT_SHARE = 0.25


def sketches(texts: pa.Array, share: float = KEPT_SHARE) -> list[np.ndarray]:
    """The sorted hashes kept of each text.

    A text of which no hash lies in the share keeps its least one, so that
    only a text without words has no hashes.  A text of fewer than five words
    is one shingle.
    """
    most, out = np.uint64(int(share * 2**64) - 1), []
    for _, _, words in text_slices(texts):
        hashes = words.hashes()
        shingles, at = words.ngrams(hashes, SHINGLE_WORDS)
        row = np.searchsorted(words.first, at, "right") - 1
        few = shingles <= most
        start = np.flatnonzero(np.diff(row, prepend=-1))
        if len(start):
            least = np.minimum.reduceat(shingles, start)
            few |= shingles == np.repeat(np.maximum(least, most), np.diff(np.append(start, len(row))))
        shingles, row = shingles[few], row[few]
        ends = np.searchsorted(row, np.arange(len(words.first)))
        for i, count in enumerate(np.diff(words.first)):
            if count >= SHINGLE_WORDS:
                out.append(np.unique(shingles[ends[i]: ends[i + 1]]))
            else:
                own = hashes[words.first[i]: words.first[i + 1]]
                out.append(np.array([hash_of_few(own)] if count else [], np.uint64))
    return out


def hash_of_few(words: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(words.tobytes(), digest_size=8).digest(), "little")


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of two documents taken together."""
    return np.union1d(a, b)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of a's shingles that b has too; of an empty fingerprint, 1 in another empty one, else 0."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else float(not len(b))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of all shingles of both that both have; two empty fingerprints are alike."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def as_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def compare(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Add ``fingerprint``, and ``<other>_fingerprint`` and ``<other>_likeness`` for each other text column.

    Likeness is the estimated share of the shingles of both texts that both
    have, from 0 to 1.  A null text is empty.  Equal texts have equal
    fingerprints.  Columns of these names are replaced.
    """
    names = ["fingerprint", *[f"{x}_{kind}" for x in others for kind in ("fingerprint", "likeness")]]
    kinds = ", ".join(f"{n}: {'double' if n.endswith('_likeness') else 'string'}" for n in names)

    @F.arrow_udf(f"struct<{kinds}>")
    def sketch(own: pa.Array, *rest: pa.Array) -> pa.Array:
        first = sketches(own)
        columns = [pa.array(map(as_text, first), pa.string())]
        for column in rest:
            found = sketches(column)
            columns += [pa.array(map(as_text, found), pa.string()),
                        pa.array([likeness(a, b) for a, b in zip(first, found, strict=True)], pa.float64())]
        return pa.StructArray.from_arrays(columns, names)

    return docs.drop(*names).select(F.struct("*").alias("row"), sketch(text, *others).alias("sketch")).select("row.*", "sketch.*")
