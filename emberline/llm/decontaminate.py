"""Finds benchmark passages in training texts, also where some of their words were replaced.

Both sides are hashed at every token under spaced seeds: masks that take six
tokens of a run of nine and skip the rest.  Equal hashes join, and the tokens
around each hit are compared in place.  A document is contaminated where 13
tokens in a row agree with a benchmark item in at least 11.  The two masks are
chosen so that any 13 tokens with two of them replaced still share a seed.
Everything is done with DataFrame functions.  As long as the benchmark's seeds
are few enough to be sent to all executors, no text is moved.  Otherwise seeds
meet in a shuffle that carries only the document and the place, and the tokens
around hits are fetched from the documents in parts of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.session import kept

MASKS = ((0, 1, 2, 5, 7, 8), (0, 2, 3, 4, 7, 8))
SPAN = 9
WINDOW = 13
LEAST_EQUAL = 11
AROUND = WINDOW - SPAN
SENT_SEEDS = 500_000
PART = 256


def _tokens(text: Column, pad: int) -> Column:
    """Hashes of the lower-case runs of letters and digits, with ``AROUND`` times ``pad`` before and after them."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    edge = F.array_repeat(F.lit(pad).cast("long"), AROUND)
    return F.concat(edge, F.transform(words, lambda w: F.xxhash64(w)), edge)


def _seeds(tokens: Column) -> Column:
    """The hashes of every run of nine tokens under the first mask, then those under the second."""
    last = F.size(tokens) - 2 * AROUND - SPAN

    def under(mask: tuple[int, ...]) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *[F.get(tokens, i + (AROUND + k)) for k in mask], F.lit(MASKS.index(mask))))

    return F.when(last >= 0, F.concat(*[under(m) for m in MASKS])).otherwise(F.array().cast("array<long>"))


def _seeded(rows: DataFrame, text: str, pad: int, *keep: Column) -> DataFrame:
    """``seed`` and ``near``, the 17 tokens around it, for every seed of every text."""
    # posexplode would bring a filter on the array's size, and with it all of these expressions once more
    return (rows.select(*keep, _tokens(F.col(text), pad).alias("tokens")).withColumn("seeds", _seeds(F.col("tokens")))
            .select("*", F.posexplode_outer("seeds").alias("at", "seed"))
            .withColumn("at", F.expr("at % (size(seeds) div 2)")).drop("seeds"))


def _near() -> Column:
    return F.slice("tokens", F.col("at") + 1, SPAN + 2 * AROUND)


def _parts(docs: DataFrame) -> DataFrame:
    """Each document's tokens, cut so that those around place ``at`` lie whole in part ``at div PART``."""
    tokens = docs.select(content_of(docs).alias("content"), _tokens(F.col("text"), 0).alias("all"))
    cut = F.transform(F.sequence(F.lit(0), F.floor(F.size("all") / PART).cast("int")),
                      lambda i: F.slice("all", i * PART + 1, PART + SPAN + 2 * AROUND))
    return (tokens.select("content", F.posexplode_outer(cut).alias("part", "tokens"))
            .dropDuplicates(["content", "part"]))


def _hits(docs: DataFrame, seeds: DataFrame, sent: bool) -> DataFrame:
    """``first_token``, ``near`` and ``item_near`` for every seed that a document and an item share."""
    rows = _seeded(docs, "text", 0, F.col("doc_id"), content_of(docs).alias("content"))
    if sent:
        found = rows.join(F.broadcast(seeds), "seed").withColumn("near", _near())
    else:
        found = (rows.select("doc_id", "content", "at", "seed").join(seeds, "seed")
                 .withColumn("part", F.expr(f"at div {PART}").cast("int")).join(_parts(docs), ["content", "part"])
                 .withColumn("near", F.slice("tokens", F.col("at") % PART + 1, SPAN + 2 * AROUND)))
    return found.select("doc_id", "content", "item_id", F.col("at").alias("first_token"), "near", "item_near")


def overlaps(docs: DataFrame, benchmark: DataFrame, sent_seeds: int = SENT_SEEDS) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``.  Returns
    doc_id, ``content`` (a hash of id and text, which tells documents of one
    id apart), item_id, ``equal_tokens`` (the most of 13 that agree) and
    ``first_token`` (where the first seed of a passage lies).  What lies
    beyond the end of a text agrees with nothing, so texts of fewer than 11
    tokens and null texts share nothing.  Up to ``sent_seeds`` seeds of the
    benchmark are sent to all executors; the result doesn't depend on it.
    """
    seeds = kept(_seeded(benchmark.dropDuplicates(["item_id", "text"]), "text", 1, F.col("item_id"))
                 .select("item_id", "seed", _near().alias("item_near")).distinct(), "benchmark-seeds")
    found = _hits(docs, seeds, seeds.count() <= sent_seeds)
    same = F.zip_with("near", "item_near", lambda a, b: (a == b).cast("int"))
    most = F.array_max(F.transform(F.sequence(F.lit(1), F.lit(AROUND + 1)), lambda i: F.aggregate(
        F.slice("same", i, WINDOW), F.lit(0), lambda total, x: total + x)))
    return (found.withColumn("same", same).withColumn("equal_tokens", most)
            .groupBy("doc_id", "content", "item_id").agg(
                F.max("equal_tokens").alias("equal_tokens"),
                F.min(F.when(F.col("equal_tokens") >= LEAST_EQUAL, F.col("first_token"))).alias("first_token"))
            .filter(F.col("equal_tokens") >= LEAST_EQUAL))


def content_of(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a passage with a benchmark item; other rows and columns stay as they are."""
    found = kept(overlaps(docs, benchmark).select(F.col("content").alias("found")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), content_of(docs).alias("content"))
    return rows.join(found, F.col("content") == F.col("found"), "left_anti").select("row.*")
