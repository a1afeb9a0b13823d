"""The language of a text, from all that is known about it.

The likelihood of the text under each language comes from a model of byte
trigrams.  Bayes' rule joins it with the declared language (of the markup or
the record) and with a prior for the host.  Host priors are counts of declared
languages, smoothed towards those of the address suffix, which are smoothed
towards those of the whole corpus.  Noise, in which all trigrams are as
likely, competes with the languages; what it explains best is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.words import text_slices
from emberline.session import kept

CELLS = 1 << 14
SAMPLE_ROWS = 20_000
LEAST_ROWS = 10
TEXT_WEIGHT = 60
DECLARED_RIGHT = 0.9
NOISE_PRIOR = 1e-4
SMOOTHING = 20.0
LEAST_CONFIDENCE = 0.5


def _cells(data: np.ndarray) -> np.ndarray:
    """A cell number for the trigram that starts at each byte but the last two, ignoring case and kinds of space."""
    low = np.where((data >= 65) & (data <= 90), data | 32, data)
    low = np.where(low < 32, 32, low).astype(np.uint32)
    gram = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    return ((gram * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """``weights[l, c]`` is how much more likely language l makes trigram cell c than noise does, as a logarithm."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The log-likelihood ratio of each language to noise for each text, as of ``TEXT_WEIGHT`` trigrams at most.

        Trigrams of one text depend on each other, so a long text counts no
        more than that many independent ones.  Texts under three bytes say
        nothing.
        """
        out = np.zeros((len(texts), len(self.languages)))
        for first, stop, words in text_slices(texts):
            if len(words.data) < 3:
                continue
            cells, at = _cells(words.data), words.text_at
            count = np.maximum(np.diff(at) - 2, 0)
            low, high = np.minimum(at[:-1], len(cells)), np.minimum(np.maximum(at[1:] - 2, at[:-1]), len(cells))
            for i, weight in enumerate(self.weights):
                total = np.concatenate([[0], np.cumsum(weight[cells], dtype=np.float64)])
                out[first:stop, i] = (total[high] - total[low]) * np.minimum(1, TEXT_WEIGHT / np.maximum(count, 1))
        return out


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """Learn the trigrams of each label from a random sample of about ``sample_rows`` of its rows (all, if there are fewer).

    A label with ``LEAST_ROWS`` rows or more is learned, however many rows others have.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    known = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_ROWS).collect()
    sample = rows.sampleBy("label", {x.label: min(1.0, sample_rows / x.n) for x in known}, 7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for name in set(labels):
                mine = batch.column(0).filter(pa.array(labels == name))
                held = total.setdefault(name, np.zeros(CELLS, np.int64))
                for _, _, words in text_slices(mine):
                    if len(words.data) > 2:
                        held += np.bincount(_cells(words.data), minlength=CELLS)
        for name, held in total.items():
            cell = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cell)), pa.array(cell), pa.array(held[cell])],
                                             ["label", "cell", "n"])

    counts = sample.mapInArrow(count, "label string, cell long, n long").groupBy("label", "cell").agg(F.sum("n").alias("n"))
    held = {x.label: np.zeros(CELLS) for x in known}
    for row in counts.collect():
        held[row.label][row.cell] = row.n
    names = tuple(sorted(held))
    seen = np.array([held[x] for x in names]).reshape(len(names), CELLS) + 0.5
    return TextModel(names, np.log(seen / seen.sum(1, keepdims=True) * CELLS).astype(np.float32))


def _shares(counts: list[Column], parent: list[Column]) -> list[Column]:
    total = sum(counts, F.lit(0.0))
    return [(c + SMOOTHING * p) / (total + SMOOTHING) for c, p in zip(counts, parent, strict=True)]


def host_priors(docs: DataFrame, languages: tuple[str, ...], declared: Column, host: Column, suffix: Column) -> DataFrame:
    """``prior_host``, ``prior_suffix`` and ``prior``, an array of each language's share in the order of ``languages``."""
    named = [F.sum((declared == x).cast("long")).alias(f"n{i}") for i, x in enumerate(languages)]
    names = [f"n{i}" for i in range(len(languages))]
    hosts = docs.groupBy(host.alias("prior_host"), suffix.alias("prior_suffix")).agg(*named)
    suffixes = hosts.groupBy(F.col("prior_suffix").alias("of")).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(f"s{n}") for n in names])
    whole = suffixes.agg(*[F.coalesce(F.sum(f"s{n}"), F.lit(0)).alias(n) for n in names]).first()
    total = sum(whole) + len(languages)
    by_suffix = _shares([F.col(f"s{n}") for n in names], [F.lit((n + 1) / total) for n in whole])
    suffixes = suffixes.select("of", *[p.alias(f"p{n}") for p, n in zip(by_suffix, names, strict=True)])
    counts = [F.coalesce(F.col(n), F.lit(0)) for n in names]
    return hosts.join(suffixes, F.col("prior_suffix").eqNullSafe(F.col("of"))).select(
        "prior_host", "prior_suffix", F.array(*_shares(counts, [F.col(f"p{n}") for n in names])).alias("prior"))


def identify(docs: DataFrame, model: TextModel, text: str = "text", declared: str | None = None,
             host: str | None = None, suffix: str | None = None) -> DataFrame:
    """Add ``language``, ``confidence`` (its probability) and ``accepted`` to each row of ``docs``.

    Evidence that is null or has no column says nothing.  A text that noise
    explains best, an empty one, and one without a language of probability
    0.5 or more is not accepted; with no learned language nothing is.  Columns
    of these three names are replaced.  Host priors are written first: where
    they are small, Spark then knows it and moves them instead of the texts.
    """
    added, langs = ["language", "confidence", "accepted"], model.languages
    docs = docs.drop(*added)
    if not langs:
        return docs.select("*", F.lit(None).cast("string").alias(added[0]), F.lit(0.0).alias(added[1]), F.lit(False).alias(added[2]))

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        found = model.evidence(texts)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(langs), found.ravel())

    said, at, end = (F.col(x).cast("string") if x else F.lit(None).cast("string") for x in (declared, host, suffix))
    priors = kept(host_priors(docs, langs, said, at, end), "host-priors")
    rows = docs.select(F.struct("*").alias("row"), said.alias("said"), at.alias("at"), end.alias("end")).join(
        priors, F.col("at").eqNullSafe(F.col("prior_host")) & F.col("end").eqNullSafe(F.col("prior_suffix"))).select(
        "row", "prior", "said", evidence(F.col("row")[text]).alias("evidence"))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(langs) - 1)
    scores = [F.get("evidence", F.lit(i)) + F.log(F.get("prior", F.lit(i))) + F.when(
        F.col("said").isin(*langs), F.when(F.col("said") == x, math.log(DECLARED_RIGHT)).otherwise(math.log(wrong)))
        .otherwise(0.0) for i, x in enumerate(langs)]
    rows = rows.withColumn("scores", F.array(*scores, F.lit(math.log(NOISE_PRIOR))))
    best = F.array_max("scores")
    rows = rows.withColumn("confidence", 1 / F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - best)))
    language = F.element_at(F.array(*map(F.lit, langs), F.lit(None)), F.array_position("scores", best).cast("int"))
    words = F.trim(F.coalesce(F.col("row")[text], F.lit(""))) != ""
    return (rows.withColumn("language", F.when(words, language))
            .withColumn("accepted", F.col("language").isNotNull() & (F.col("confidence") >= LEAST_CONFIDENCE))
            .select("row.*", *added))


def page_evidence(url: Column, html: Column) -> dict[str, Column]:
    """What a web page says of its language, by name: ``text``, ``declared``, ``host`` and ``suffix``.

    The text is what stands outside tags, scripts, styles, comments and
    navigation.  The declared language is the main part of the ``lang`` of the
    html tag.  What the page doesn't say is null.
    """
    hidden = r"(?is)<!--.*?-->|<(script|style|nav|header|footer|aside)\b.*?</\1\s*>|<[^>]*>"
    found = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return {"text": F.regexp_replace(html, hidden, " "), "declared": F.nullif(found, F.lit("")),
            "host": F.nullif(host, F.lit("")), "suffix": F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit(""))}


def identify_pages(pages: DataFrame, model: TextModel, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``language``, ``confidence`` and ``accepted`` to web pages, from text, markup, address suffix and host.

    Other columns stay as they are; see ``identify`` for what is accepted.
    """
    pages = pages.drop("language", "confidence", "accepted")
    said = page_evidence(F.col(url), F.col(html))
    rows = pages.select(F.struct("*").alias("page"), *[c.alias(name) for name, c in said.items()])
    return identify(rows, model, declared="declared", host="host", suffix="suffix").select(
        "page.*", "language", "confidence", "accepted")
