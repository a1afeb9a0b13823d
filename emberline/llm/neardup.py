"""Groups of near-duplicate documents, by consistent weighted sampling over TF-IDF shingles.

A document is a weighted set of its five-word shingles.  A shingle weighs its
count times the mean inverse document frequency of its words.  Improved
consistent weighted sampling draws shingles so that two documents draw the
same one as often as their weighted Jaccard similarity; draws are banded, and
documents that share a band meet in a bucket.  Each bucket is first compared
with its most central member, which joins most copies.  Texts of different
groups are then compared wherever they could still be near each other: two
texts can only reach the similarity if they share one of the rarest shingles
that make up the first fifth of their weight, and if what follows it weighs
enough.  So no link between groups is missed, and texts that have no more than
a common passage in common are never compared.
Links are verified by the weighted Jaccard similarity itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.words import Words, mix, text_slices
from emberline.operators.graph import connected_components
from emberline.operators.windows import number_within
from emberline.session import batch_bytes, kept

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS = 9, 3
CELLS = 1 << 16
SLICE_BYTES = 1 << 18
ROUNDING = 0.01  # more than the stored weights lose by rounding
RARITY_CELLS = 1 << 18


# ---------------------------------------------------------------- weights

def word_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of words, from all rows of ``docs`` (a column ``text``), between 1 and 2.

    Frequencies are counted in ``CELLS`` cells that words share by their hash,
    so the table has one size for any corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            total[CELLS] += len(batch)
            for _, _, words in text_slices(batch.column(0)):
                row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
                total[:CELLS] += np.bincount(np.unique(row * CELLS + _cell(words.hashes(True))) % CELLS, minlength=CELLS)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    found = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CELLS + 1)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    rows = total[CELLS] + 1
    return (1 + np.log(rows / (total[:CELLS] + 1)) / max(np.log(rows), 1)).clip(1, 2).astype(np.float32)


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def weighted_shingles(words: Words, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of every distinct shingle, sorted by text number and hash.

    A text of fewer than five words is one shingle.
    """
    hashes = words.hashes(True)
    shingles, at = words.ngrams(hashes, SHINGLE_WORDS)
    total = np.concatenate([[0], np.cumsum(weights[_cell(hashes)], dtype=np.float64)])
    mean = (total[at + SHINGLE_WORDS] - total[at]) / SHINGLE_WORDS
    row = np.searchsorted(words.first, at, "right") - 1
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        own = [hashlib.blake2b(hashes[words.first[i]: words.first[i + 1]].tobytes(), digest_size=8).digest() for i in short]
        row, shingles = np.concatenate([row, short]), np.concatenate([shingles, np.frombuffer(b"".join(own), np.uint64)])
        mean = np.concatenate([mean, np.ones(len(short))])
    order = np.lexsort((shingles, row))
    row, shingles, mean = row[order], shingles[order], mean[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(row)))
    return row[first], shingles[first], (mean[first] * times).astype(np.float32)


# ---------------------------------------------------------------- sampling

@lru_cache(maxsize=1)
def _gamma() -> tuple[np.ndarray, np.ndarray]:
    """65,536 equally likely values of the gamma distribution of shape 2, and their logarithms."""
    x = np.concatenate([np.geomspace(1e-5, 0.1, 20_000), np.linspace(0.1, 30, 200_000)[1:]])
    value = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - np.exp(-x) * (1 + x), x)
    return value.astype(np.float32), np.log(value).astype(np.float32)


def band_values(texts: int, row: np.ndarray, shingles: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each text a value per band; equal values mean equal draws.  Texts without shingles have zeros."""
    out = np.zeros((texts, BANDS), np.uint64)
    if not len(row):
        return out
    gamma, log_gamma = _gamma()
    start = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    mine, size, log_weight = row[start], np.diff(np.append(start, len(row))), np.log(weight)
    low = np.uint64(0xFFFF)
    for draw in range(BANDS * DRAWS):
        x = (shingles ^ np.uint64((0x9E3779B97F4A7C15 * (draw + 1)) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(31)
        x *= np.uint64(0x94D049BB133111EB)
        r, log_c = gamma[x >> np.uint64(48)], log_gamma[(x >> np.uint64(32)) & low]
        beta = ((x >> np.uint64(16)) & low).astype(np.float32) / np.float32(65536)
        step = np.floor(log_weight / r + beta)
        score = log_c - r * (step - beta + 1)
        best = np.flatnonzero(score == np.repeat(np.minimum.reduceat(score, start), size))
        best = best[np.searchsorted(best, start)]
        band = draw // DRAWS
        out[mine, band] = mix(out[mine, band] * np.uint64(31) + (shingles[best] ^ mix(step[best].astype(np.int64).view(np.uint64) + np.uint64(draw))))
    return out


# ---------------------------------------------------------------- similarity

def weighted_jaccard(a: np.ndarray, a_weight: np.ndarray, b: np.ndarray, b_weight: np.ndarray) -> float:
    """The weight both sets share over the weight of their union; the sets are sorted."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = float(np.minimum(a_weight[i], b_weight[j]).sum())
    whole = float(a_weight.sum()) + float(b_weight.sum()) - common
    return common / whole if whole else 1.0


def _pack(shingles: np.ndarray, weight: np.ndarray) -> bytes:
    return shingles.astype("<u8").tobytes() + weight.astype("<f4").tobytes()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = len(packed) // 12
    return np.frombuffer(packed, "<u8", size), np.frombuffer(packed, "<f4", size, size * 8)


def similarity(a: str, b: str) -> Column:
    """The weighted Jaccard similarity of two columns of packed sets."""
    @F.arrow_udf("double")
    def compare(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([weighted_jaccard(*_unpack(i.as_py()), *_unpack(j.as_py())) for i, j in zip(x, y, strict=True)],
                        pa.float64())

    return compare(a, b)


# ---------------------------------------------------------------- candidates between groups

def _rarity(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle, counted in ``RARITY_CELLS`` cells that shingles share by their hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CELLS, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(_rarity_cell(_unpack(packed.as_py())[0]), minlength=RARITY_CELLS)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    found = sets.select("packed").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(RARITY_CELLS, np.int64)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def _rarity_cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(RARITY_CELLS)).astype(np.int64)


def rare_prefix(shingles: np.ndarray, weight: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set, and the weight of each together with all that are less rare.

    The first shingle that two sets share, in this order, is among those
    returned for both of them if their similarity is ``SIMILARITY`` or more.
    """
    order = np.lexsort((shingles, rarity[_rarity_cell(shingles)]))
    rest = np.cumsum(weight[order][::-1], dtype=np.float64)[::-1]
    size = int(np.count_nonzero(rest >= SIMILARITY * rest[:1] * (1 - 1e-6)))
    return shingles[order[:size]], rest[:size]


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """Each set's rarest shingles (:func:`rare_prefix`) with its ``weight`` and each shingle's ``rest``."""
    rarity = _rarity(sets)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                found = [rare_prefix(*_unpack(x.as_py()), rarity) for x in part.column(1)]
                row = pa.array(np.repeat(np.arange(len(part)), [len(x) for x, _ in found]))
                rest = np.concatenate([x for _, x in found])
                whole = np.repeat([x[0] if len(x) else 0.0 for _, x in found], [len(x) for _, x in found])
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(row), pa.array(np.concatenate([x for x, _ in found]).view(np.int64)),
                    pa.array(rest), pa.array(whole)], ["content", "shingle", "rest", "weight"])

    return kept(sets.select("content", "packed").mapInArrow(
        prefixes, "content string, shingle long, rest double, weight double"), "rare-shingles")


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in df.columns if c != "shingle"])


def _near(x: str, y: str) -> Column:
    """What two sets share weighs no more than the lighter rest, and must be a part of both weights together."""
    least = (SIMILARITY / (1 + SIMILARITY)) * (1 - 1e-6)
    return F.least(f"{x}_rest", f"{y}_rest") >= least * (F.col(f"{x}_weight") + F.col(f"{y}_weight"))


def _groups_to_compare(rows: DataFrame) -> DataFrame:
    """Pairs of groups with members that may be near-duplicates, for each shingle that says so, and a likely pair of members."""
    group = rows.groupBy("shingle", "component").agg(
        F.max("rest").alias("rest"), F.min("weight").alias("weight"), F.max_by("content", F.struct(F.col("rest") / F.col("weight"), "content")).alias("content"))
    return _side(group, "one").join(_side(group, "other"), "shingle").filter("one_component < other_component").filter(_near("one", "other"))


def _likely_pairs(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """One pair of texts ``a``, ``b`` for each pair of groups ``one``, ``other`` that may have near-duplicates in common."""
    found = _groups_to_compare(rare.join(classes, "content"))
    return found.groupBy(F.col("one_component").alias("one"), F.col("other_component").alias("other")).agg(
        F.min(F.struct("one_content", "other_content")).alias("pair")).select(
        F.col("pair.one_content").alias("a"), F.col("pair.other_content").alias("b"), "one", "other")


def _pairs_between_groups(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of texts in different groups that may be near-duplicates; no near-duplicates are left out."""
    rows = kept(rare.join(classes, "content"), "rare-shingles-of-groups")
    groups = _groups_to_compare(rows).select("shingle", F.col("one_component").alias("a_component"), F.col("other_component").alias("b_component"))
    return (groups.join(_side(rows, "a"), ["shingle", "a_component"]).join(_side(rows, "b"), ["shingle", "b_component"])
            .filter(_near("a", "b")).select("a_content", "b_content", "a_component", "b_component")
            .toDF("a", "b", "one", "other").distinct())


# ---------------------------------------------------------------- groups

def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text: ``content`` (its MD5), ``class_content`` (that of its group) and
    ``class_id`` (the group's least document id, null only if none has one).

    Texts count as near-duplicates from a weighted Jaccard similarity of 0.8
    on; groups are connected through them.  Null and empty texts are one
    group.  Case and white space are ignored in comparing.
    """
    with batch_bytes(docs.sparkSession):
        return _classes(docs, doc_id, text)


def _classes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    weights = word_weights(rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words in text_slices(batch.column(2), SLICE_BYTES):
                row, shingles, weight = weighted_shingles(words, weights)
                bands = band_values(stop - first, row, shingles, weight)
                total = np.bincount(row, weight, stop - first).astype(np.float64)  # without shingles it counts in integers
                at = pa.array(np.arange(stop - first + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], batch.column(1)[first:stop], pa.ListArray.from_arrays(at, pa.array(bands.view(np.int64).ravel())), pa.array(total)],
                                                       ["doc_id", "content", "bands", "weight"])

    signed = rows.select("doc_id", F.md5(F.col("text").cast("binary")).alias("content"), "text").mapInArrow(
        sign, "doc_id long, content string, bands array<long>, weight double")
    texts = kept(signed.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("weight").alias("weight")), "signatures")
    member = texts.select("content", "weight", F.posexplode("bands").alias("band", "value")).filter("value != 0")
    size = member.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    member = kept(member.join(size, ["band", "value"]), "bucket-members")
    central = member.groupBy("content").agg(F.sum("size").alias("rank"))
    member = kept(number_within(member.join(central, "content").select("band", "value", "content", "rank", "weight"), ["band", "value"],
                                [F.col("rank").desc(), "content"], "place"), "ranked-members")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, words in text_slices(batch.column(1), SLICE_BYTES):
                row, shingles, weight = weighted_shingles(words, weights)
                at = np.searchsorted(row, np.arange(stop - first + 1))
                packed = [_pack(shingles[a:b], weight[a:b]) for a, b in zip(at, at[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:stop], pa.array(packed, pa.binary())], ["content", "packed"])

    wanted = central.join(texts.select("content", "doc_id"), "content").select(F.col("content").alias("wanted"), F.col("doc_id").alias("holder"))
    sets = kept(rows.withColumn("content", F.md5(F.col("text").cast("binary"))).join(
        wanted, (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
        .select("content", "text").mapInArrow(pack, "content string, packed binary").dropDuplicates(["content"]), "shingle-sets")

    classes = kept(member.select("content").distinct().withColumn("component", F.col("content")), "texts-met")
    pivot = member.filter("place = 1").select("band", "value", F.col("content").alias("pivot"), F.col("weight").alias("pivot_weight"))
    # sets can't be more alike than the lighter one's share of the heavier one's weight
    central_pairs = member.join(pivot, ["band", "value"]).filter("content != pivot").filter(
        F.least("weight", "pivot_weight") >= (SIMILARITY - ROUNDING) * F.greatest("weight", "pivot_weight")).select(
        F.least("content", "pivot").alias("a"), F.greatest("content", "pivot").alias("b")).distinct()
    classes = _joined(classes, central_pairs.select("a", "b", F.col("a").alias("one"), F.col("b").alias("other")), sets)
    # One pair for each pair of groups joins most that belong together, so that few large groups are left to compare.
    rare = _rare_shingles(sets)
    classes = _joined(classes, _likely_pairs(rare, classes), sets)
    classes = _joined(classes, _pairs_between_groups(rare, classes), sets)
    grouped = texts.select("content", "doc_id").join(classes, "content", "left").select(
        "content", "doc_id", F.coalesce("component", "content").alias("component"))
    least = grouped.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")).alias("least"))
    return grouped.join(least, "component").select(
        grouped["content"], F.col("least.content").alias("class_content"), F.col("least.doc_id").alias("class_id"))


def _joined(classes: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``classes`` after joining the groups ``one`` and ``other`` of every pair ``a``, ``b`` that is similar enough."""
    sides = [sets.select(F.col("content").alias(x), F.col("packed").alias(f"{x}_set")) for x in "ab"]
    links = kept(pairs.join(sides[0], "a").join(sides[1], "b").withColumn("similarity", similarity("a_set", "b_set"))
                 .filter(F.col("similarity") >= SIMILARITY).select(F.col("one").alias("src"), F.col("other").alias("dst")).distinct(), "links")
    joined = connected_components(classes.select("component").distinct(), links, "component")
    return kept(classes.join(joined.toDF("old", "new"), F.col("component") == F.col("old")).select(
        "content", F.col("new").alias("component")), "components")


def _content(text: str) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def with_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``class_id`` of ``near_duplicate_classes`` to each row; a column of this name is replaced."""
    docs = docs.drop("class_id")
    classes = kept(near_duplicate_classes(docs, doc_id, text), "near-duplicates")
    return docs.select(F.struct("*").alias("row"), _content(text).alias("content")).join(classes, "content").select("row.*", "class_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: that of the least id, and of its repeated rows any one.

    Rows meet under one key of text and id, so that they are moved once and
    the copies of a text don't end up in one task.
    """
    def copy(content: Column, at: Column) -> Column:
        return F.concat_ws(":", content, at.cast("long").cast("string")).alias("copy")

    first = kept(near_duplicate_classes(docs, doc_id, text).filter("content = class_content")
                 .select(copy(F.col("content"), F.col("class_id"))), "first-of-groups")
    return (docs.select(F.struct("*").alias("row"), copy(_content(text), F.col(doc_id)))
            .join(first, "copy", "left_semi").dropDuplicates(["copy"]).select("row.*"))
