"""Removes passages that repeat elsewhere in the corpus, found by repeated-phrase automata.

A window is 20 consecutive words, keyed by the least hash of the eight-word
phrases in it, so equal windows have equal keys.  First, the phrases that
several documents share are found from narrow rows.  Recurring windows are
then confirmed by hashes of the windows under those phrases alone, while
repeats within one document are found where the document is.  Last, for each
slice of the corpus, an Aho-Corasick automaton is compiled from the windows
that mark out its recurring passages, and the slice's documents are streamed
through it.  Every occurrence it locates that isn't the first in the corpus is
removed.  An automaton holds the passages of one slice only, so memory stays
bounded and the work grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.words import Words, mix, text_slices

WINDOW = 20
PHRASE = 8
SLICE_BYTES = 1 << 19
NO_ID = -(1 << 63)
COMMON = 1000  # the windows under a phrase of more documents are dealt out one by one
PHRASES = "phrase long, doc long, tie int"
RUNS = "phrase long, doc long, tie int, at int, windows binary"
REPEATS = "doc long, tie int, at int, size int, first_doc long, first_tie int, first_at int"
CLEANED = "n_words long, n_removed long, kept string"


def keyed_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each window, its first word, and the hash of its least phrase."""
    hashes = words.hashes()
    windows, at = words.ngrams(hashes, WINDOW)
    phrases, phrase_at = words.ngrams(hashes, PHRASE)
    place = np.uint64((1 << 24) - 1)
    least = np.full(len(hashes) + WINDOW, ~np.uint64(0))
    least[phrase_at] = (phrases & ~place) | (phrase_at.astype(np.uint64) & place)  # of equal phrases, the first counts
    width = WINDOW - PHRASE + 1
    size = 1
    while size * 2 <= width:
        least[:-size] = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[at], least[at + width - size])
    full = np.zeros(len(hashes), np.uint64)
    full[phrase_at] = phrases
    return windows, at, full[at + ((least - at.astype(np.uint64)) & place).astype(np.int64)]


def first_equal(row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, the index of the first equal one in the same row."""
    key = values + mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    out = np.empty(len(key), np.int64)
    out[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return out


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least phrases of each text's windows, each once."""
    for batch in batches:
        doc, tie = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for first, _, words in text_slices(batch.column(2)):
            _, at, phrase = keyed_windows(words)
            row = np.searchsorted(words.first, at, "right") - 1
            new = np.ones(len(at), bool)
            new[1:] = (phrase[1:] != phrase[:-1]) | (row[1:] != row[:-1])
            phrase, row = phrase[new], row[new]
            once = first_equal(row, phrase) == np.arange(len(row))
            phrase, row = phrase[once], row[once] + first
            yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(doc[row]), pa.array(tie[row])], ["phrase", "doc", "tie"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows under shared phrases that are the first of their kind in their text, in runs of one phrase."""
    for batch in batches:
        doc, tie = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for first, stop, words in text_slices(batch.column(2)):
            shared, common = (np.unique(batch.column(i).slice(first, stop - first).flatten().to_numpy(zero_copy_only=False).astype(np.int64))
                              .view(np.uint64) for i in (3, 4))
            windows, at, key = keyed_windows(words)
            some = np.isin(key, shared)
            windows, at, key = windows[some], at[some], key[some]
            row = np.searchsorted(words.first, at, "right") - 1
            once = first_equal(row, windows) == np.arange(len(row))
            windows, at, key, row = windows[once], at[once], key[once], row[once]
            key = np.where(np.isin(key, common), windows, key)
            new = np.ones(len(at), bool)
            new[1:] = (key[1:] != key[:-1]) | (np.diff(at) != 1)
            begin = np.flatnonzero(new)
            held = pa.Array.from_buffers(pa.binary(), len(begin), [
                None, pa.py_buffer((np.append(begin, len(at)) * 8).astype(np.int32).tobytes()), pa.py_buffer(windows.tobytes())])
            row = row[begin]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[begin].view(np.int64)), pa.array(doc[first + row]), pa.array(tie[first + row]),
                 pa.array((at[begin] - words.first[row]).astype(np.int32)), held], ["phrase", "doc", "tie", "at", "windows"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that start earlier elsewhere, as stretches; the input is sorted by phrase, document and place.

    What is held from batch to batch are the first occurrences under the last
    phrase, not its rows.
    """
    carried = [np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32, np.uint64)]
    for batch in batches:
        phrase = batch.column(0).to_numpy()
        edge = np.flatnonzero(np.diff(phrase)) + 1
        size = np.diff(np.concatenate([[0], edge, [len(phrase)]]))
        several = np.repeat(size > 1, size)
        several |= phrase == phrase[-1]
        if len(carried[0]):
            several |= phrase == carried[0][0]
        some = batch.filter(pa.array(several))
        phrase, doc, tie, at = (some.column(i).to_numpy() for i in range(4))
        binary = some.column(4)
        offsets = np.frombuffer(binary.buffers()[1], np.int32, len(binary) + 1, binary.offset * 4)
        count = np.diff(offsets) // 8
        window = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0]: offsets[-1]].view(np.uint64)
        row = np.repeat(np.arange(len(phrase)), count)
        place = at[row] + np.arange(len(row), dtype=np.int32) - np.repeat(np.cumsum(count) - count, count).astype(np.int32)
        mine = [phrase[row], doc[row], tie[row], place, window]
        old = len(carried[0])
        phrase, doc, tie, place, window = (np.concatenate(x) for x in zip(carried, mine, strict=True))
        _, first, which = np.unique(window, return_index=True, return_inverse=True)
        origin = first[which]
        later = (doc != doc[origin]) | (tie != tie[origin]) | (place != place[origin])
        later[:old] = False
        hit = np.flatnonzero(later)
        if len(hit):
            there = origin[hit]
            new = np.ones(len(hit), bool)
            new[1:] = ((np.diff(hit) != 1) | (np.diff(place[hit]) != 1) | (np.diff(place[there]) != 1)
                       | (doc[hit[1:]] != doc[hit[:-1]]) | (doc[there[1:]] != doc[there[:-1]]) | (tie[there[1:]] != tie[there[:-1]]))
            begin = np.flatnonzero(new)
            a, b = hit[begin], there[begin]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[a]), pa.array(tie[a]), pa.array(place[a]),
                 pa.array(np.diff(np.append(begin, len(hit))).astype(np.int32)), pa.array(doc[b]), pa.array(tie[b]), pa.array(place[b])],
                ["doc", "tie", "at", "size", "first_doc", "first_tie", "first_at"])
        last = np.sort(first[phrase[first] == phrase[-1]])
        carried = [x[last] for x in (phrase, doc, tie, place, window)]


def marking_windows(name: tuple[int, int], same: np.ndarray, repeats: list[dict] | None) -> dict[int, tuple[int, int, int]]:
    """Windows that cover a text's recurring passages, each with its first occurrence in the corpus.

    ``same[i]`` is the text's first window equal to window i, ``repeats`` are
    stretches of such first windows that start earlier in other texts.  Of
    every stretch that also hangs together at its first occurrence, the first
    window, the last, and every twentieth between are taken.
    """
    doc, tie = np.full(len(same), name[0], np.int64), np.full(len(same), name[1], np.int64)
    place = np.arange(len(same))
    for r in repeats or ():
        here = slice(r["at"], r["at"] + r["size"])
        doc[here], tie[here] = r["first_doc"], r["first_tie"]
        place[here] = np.arange(r["first_at"], r["first_at"] + r["size"])
    doc, tie, place = doc[same], tie[same], place[same]
    later = np.flatnonzero((doc != name[0]) | (tie != name[1]) | (place != np.arange(len(same))))
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) != 1) | (np.diff(place[later]) != 1) | (np.diff(doc[later]) != 0) | (np.diff(tie[later]) != 0)
    begin = np.flatnonzero(new)
    marks = [i for a, b in zip(later[begin].tolist(), later[np.append(begin[1:], len(later)) - 1].tolist(), strict=True)
             for i in (*range(a, b, WINDOW), b)] if len(later) else []
    return {i: (int(doc[i]), int(tie[i]), int(place[i])) for i in marks}


def _cleaned(names: list[tuple[int, int]], words: Words, repeats: list[list[dict] | None]) -> list[str]:
    """The words kept of each text, joined by one space."""
    raw = words.data.tobytes().decode("latin-1")  # one character per byte, which the automaton can take
    start, end, first = words.start.tolist(), words.end.tolist(), words.first.tolist()
    windows, at = words.ngrams(words.hashes(), WINDOW)
    same = first_equal(np.searchsorted(words.first, at, "right") - 1, windows)
    bounds = np.searchsorted(at, words.first)
    within = np.append(0, np.cumsum(same != np.arange(len(same))))[bounds]
    automaton, spread = ahocorasick.Automaton(), {}
    for i, found in enumerate(repeats):
        if found or within[i] < within[i + 1]:
            own = [raw[a:b] for a, b in zip(start[first[i]: first[i + 1]], end[first[i]: first[i + 1]], strict=True)]
            text = f" {' '.join(own)} "
            stop = np.cumsum([len(x) + 1 for x in own])
            spread[i] = own, text, stop
            for mark, origin in marking_windows(names[i], same[bounds[i]: bounds[i + 1]] - bounds[i], found).items():
                automaton.add_word(text[stop[mark] - len(own[mark]) - 1: stop[mark + WINDOW - 1] + 1], origin)
    if len(automaton):
        automaton.make_automaton()
    out = []
    for i in range(len(repeats)):
        if i not in spread or not len(automaton):
            own = [raw[a:b] for a, b in zip(start[first[i]: first[i + 1]], end[first[i]: first[i + 1]], strict=True)]
            out.append(" ".join(own).encode("latin-1").decode())
            continue
        own, text, stop = spread[i]
        change = np.zeros(len(own) + 1, np.int32)
        located = list(automaton.iter(text))
        for place, (_, origin) in zip((np.searchsorted(stop, [x[0] for x in located]) - WINDOW + 1).tolist(), located, strict=True):
            if (*names[i], place) > origin:
                change[place] += 1
                change[place + WINDOW] -= 1
        keep = np.cumsum(change)[:-1] == 0
        out.append(" ".join([x for x, k in zip(own, keep.tolist(), strict=True) if k]).encode("latin-1").decode())
    return out


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` to each row of ``docs``.

    ``kept`` has the words that no repeated window covers, joined by one
    space.  A window is repeated if the same words also start earlier: in a
    document of a smaller id, or earlier in the same one.  All windows are
    judged on the input.  Null ids come first, documents of one id are ordered
    by a hash of their texts, and rows of the same id and text count as one
    document.  A null text has no words.  Columns of these three names are
    replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept")
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    tie = F.hash(F.col(text))
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), tie.alias("tie"))
    phrases = docs.select(doc.alias("doc"), tie.alias("tie"), F.col(text).alias("text")).mapInArrow(_phrases, PHRASES)
    shared = (phrases.withColumn("docs", F.count("*").over(Window.partitionBy("phrase"))).filter("docs > 1")
              .groupBy(F.col("doc").alias("shared_doc"), F.col("tie").alias("shared_tie"))
              .agg(F.collect_list("phrase").alias("shared"), F.collect_list(F.when(F.col("docs") > COMMON, F.col("phrase"))).alias("common")))
    whole = F.element_at(F.array("row"), 1)  # takes all columns, so that this join and the last one share one shuffle of the rows
    runs = (rows.join(shared, (F.col("doc") == F.col("shared_doc")) & (F.col("tie") == F.col("shared_tie")))
            .select("doc", "tie", whole[text].alias("text"), "shared", "common").mapInArrow(_runs, RUNS))
    repeats = (runs.repartition("phrase").sortWithinPartitions("phrase", "doc", "tie", "at").mapInArrow(_repeats, REPEATS)
               .groupBy(F.col("doc").alias("repeat_doc"), F.col("tie").alias("repeat_tie"))
               .agg(F.collect_list(F.struct("at", "size", "first_doc", "first_tie", "first_at")).alias("repeats")))

    @F.arrow_udf(f"struct<{CLEANED.replace(' long', ':long').replace(' string', ':string')}>")
    def clean(names: pa.Array, ties: pa.Array, texts: pa.Array, found: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for first, stop, words in text_slices(texts, SLICE_BYTES):
            own = list(zip(names[first:stop].to_pylist(), ties[first:stop].to_pylist(), strict=True))
            left = _cleaned(own, words, found[first:stop].to_pylist())
            count = np.diff(words.first)
            total.append(count)
            removed.append(count - [x.count(" ") + 1 if x else 0 for x in left])
            kept += left
        join = lambda x: pa.array(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64))
        return pa.StructArray.from_arrays([join(total), join(removed), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    clean = clean.asNondeterministic()  # or a filter on its columns would clean each text once more, in a second worker
    found = rows.join(repeats, (F.col("doc") == F.col("repeat_doc")) & (F.col("tie") == F.col("repeat_tie")), "left")
    return found.select("row", clean("doc", "tie", F.col("row")[text], "repeats").alias("cleaned")).select("row.*", "cleaned.*")
