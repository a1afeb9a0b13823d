"""Token files with direct access to every token.

Ids are stored as directly addressable codes.  Each id is split into chunks
of eight bits.  Level 0 holds every id's lowest chunk, the next level the
next chunk of the ids that have one, and so on.  Each level has a bitmap that
says which of its entries go on, and a directory of the ones before every
block of 512 bits, so an entry's place in the next level is a count of ones.
Any token is read with a few small reads and no other token is decoded.

A corpus is a folder of such files in ascending order of the document ids,
with an index table of the files.  Each file also lists its documents and
where they start.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberline.llm.storage import create, new_folder, store_of
from emberline.llm.words import span_hashes, text_slices
from emberline.session import kept

MAGIC = b"tokens01"
BLOCK = 512
FILE_TOKENS = 4_000_000
INDEX = "part int, seq int, path string, docs long, tokens long"
DOCUMENT = "doc_id long, start long, token_bytes binary"


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# ---------------------------------------------------------------- encoding

class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces it has met.

    A piece is a word with the white space before it.  A byte-level BPE with
    the usual split pattern never merges over the place where white space
    follows another character, so the ids of a text are those of its pieces,
    one after the other.  The memory is bounded: a piece may take the place of
    another, and all are dropped when their ids fill the pool.
    """

    def __init__(self, path: str, slots: int = 1 << 21, pool: int = 1 << 24):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.mask, self.limit = np.uint64(slots - 1), pool
        self.forget()

    def forget(self) -> None:
        slots = int(self.mask) + 1
        self.key, self.at, self.size = np.zeros(slots, np.uint64), np.zeros(slots, np.int64), np.zeros(slots, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def encode(self, words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, and where each text's ids start (and the last one's end)."""
        end = np.union1d(words.end[~after_wide_space(words.data, words.end)], words.text_at[1:])
        end = end[end > 0]
        start = np.concatenate([[0], end[:-1]]).astype(np.int64)
        key = span_hashes(words.data, start, end) | np.uint64(1)
        slot = ((key >> np.uint64(20)) & self.mask).astype(np.int64)
        at, size = self.at[slot], self.size[slot]
        new = np.flatnonzero(self.key[slot] != key)
        if len(new):
            at[new], size[new] = self.learn(words.data, start, end, key, slot, new)
        first = np.cumsum(size) - size
        ids = self.ids[np.repeat(at - first, size) + np.arange(int(size.sum()))]
        if self.used > self.limit:
            self.forget()
        total = np.concatenate([first, [len(ids)]])
        return ids, total[np.searchsorted(end, words.text_at, "right")]

    def learn(self, data, start, end, key, slot, new) -> tuple[np.ndarray, np.ndarray]:
        _, one, which = np.unique(key[new], return_index=True, return_inverse=True)
        one = new[one]
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int32, len(found))
        need = self.used + int(size.sum())
        if need > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(need, len(self.ids)), np.uint32)])
        self.ids[self.used:need] = np.fromiter((i for x in found for i in x), np.uint32, need - self.used)
        at = self.used + np.cumsum(size) - size
        self.used = need
        self.key[slot[one]], self.at[slot[one]], self.size[slot[one]] = key[one], at, size
        return at[which], size[which]


def after_wide_space(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the character before ``end`` counts as white space although it doesn't end a word here."""
    a, b, c = (data[np.maximum(end - k, 0)] for k in (1, 2, 3))
    return ((a >= 0x1C) & (a <= 0x1F)
            | (b == 0xC2) & ((a == 0x85) | (a == 0xA0))
            | (c == 0xE1) & (b == 0x9A) & (a == 0x80)
            | (c == 0xE2) & (b == 0x80) & ((a >= 0x80) & (a <= 0x8A) | np.isin(a, [0xA8, 0xA9, 0xAF]))
            | (c == 0xE2) & (b == 0x81) & (a == 0x9F)
            | (c == 0xE3) & (b == 0x80) & (a == 0x80))


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


# ---------------------------------------------------------------- the file format

def write_tokens(out, ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> None:
    """Write one file: a header, the documents and their starts, and the levels of the ids.

    A missing document id is stored as the smallest long.
    """
    sections, rest = [doc_ids.astype("<i8"), starts.astype("<i8")], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.bitwise_count(np.concatenate([bits, np.zeros(-len(bits) % (BLOCK // 8), np.uint8)]))
        rank = np.concatenate([[0], np.cumsum(ones.reshape(-1, BLOCK // 8).sum(1, dtype=np.int64))])
        sections += [(rest & 255).astype(np.uint8), bits, rank.astype("<i8")]
        if not more.any():
            break
        rest = rest[more] >> 8
    head = json.dumps({"tokens": len(ids), "docs": len(doc_ids), "sizes": [x.nbytes for x in sections]}).encode()
    out.write(MAGIC + len(head).to_bytes(4, "little") + head)
    for section in sections:
        out.write(section.tobytes())


class TokenFile:
    """Reads a token file in place; ``file`` is open for reading at any position."""

    def __init__(self, file):
        self.file = file
        head = file.read(len(MAGIC) + 4)
        if head[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        size = int.from_bytes(head[len(MAGIC):], "little")
        about = json.loads(file.read(size))
        self.tokens, self.docs = about["tokens"], about["docs"]
        self.size = about["sizes"]
        self.at = (len(head) + size + np.cumsum([0, *self.size])).tolist()

    def _read(self, section: int, kind: str, first: int = 0, count: int | None = None) -> np.ndarray:
        width = np.dtype(kind).itemsize
        self.file.seek(self.at[section] + first * width)
        return np.frombuffer(self.file.read(self.size[section] if count is None else count * width), kind)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The document ids, and where each document starts (and the last one ends)."""
        return self._read(0, "<i8"), self._read(1, "<i8")

    def token(self, i: int) -> int:
        """The id at position ``i``, by one entry, one bitmap block and one count for each level."""
        value = level = 0
        while True:
            chunk, bits, rank = (2 + 3 * level + k for k in range(3))
            value |= int(self._read(chunk, "u1", i, 1)[0]) << (8 * level)
            block = i // BLOCK
            near = np.unpackbits(self._read(bits, "u1", block * BLOCK // 8, min(BLOCK // 8, self.size[bits] - block * BLOCK // 8)), bitorder="little")
            if not near[i % BLOCK]:
                return value
            i = int(self._read(rank, "<i8", block, 1)[0]) + int(near[: i % BLOCK].sum())
            level += 1

    def all(self) -> np.ndarray:
        """Every id in order."""
        out, who = np.zeros(self.tokens, np.uint32), np.arange(self.tokens)
        for level in range((len(self.size) - 2) // 3):
            out[who] |= self._read(2 + 3 * level, "u1").astype(np.uint32) << np.uint32(8 * level)
            who = who[np.unpackbits(self._read(3 + 3 * level, "u1"), count=len(who), bitorder="little").view(bool)]
        return out


# ---------------------------------------------------------------- corpora

def write_corpus(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, end each document with ``end_id``, and write token files in ascending order of ``doc_id``.

    Returns the index: one row per file with its place in the order, its path
    and the tokens before it (``start``).  A null text counts as empty, a null
    id comes first, and documents of the same id follow each other in an order
    set by their texts.  A task that runs twice writes two files, but the
    index names one of them only.
    """
    folder, null_id = new_folder(docs.sparkSession, "tokens"), -(1 << 63)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, held, size = TaskContext.get().partitionId(), 0, [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{seq:04d}-{uuid.uuid4().hex[:12]}.tokens"
            ids, lengths = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
            names = np.concatenate([x[2] for x in held])
            with create(path) as out:
                write_tokens(out, ids, names, np.concatenate([[0], np.cumsum(lengths)]))
            row = {"part": part, "seq": seq, "path": path, "docs": len(names), "tokens": len(ids)}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("path", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64())]))

        for batch in batches:
            names = batch.column(0).fill_null(null_id).to_numpy(zero_copy_only=False)
            for first, stop, words in text_slices(batch.column(1)):
                ids, at = encoder(tokenizer).encode(words)
                held.append((np.insert(ids, at[1:], end_id), np.diff(at) + 1, names[first:stop]))
                size += len(held[-1][0])
                if size >= FILE_TOKENS:
                    yield flush()
                    seq, held, size = seq + 1, [], 0
        if held:
            yield flush()

    order = [F.col("id").asc_nulls_first(), F.col("tie")]
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    files = kept(rows.mapInArrow(write, INDEX), "token-files")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_corpus(index: DataFrame) -> DataFrame:
    """One row per document of an indexed corpus: ``doc_id``, ``start`` (the tokens before it) and
    ``token_bytes``, its ids as unsigned 32-bit little-endian integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = store_of(row["path"])
                with store.open_input_file(path) as file:
                    tokens = TokenFile(file)
                    (names, at), ids = tokens.documents(), tokens.all()
                raw = pa.py_buffer(ids.astype("<u4").tobytes())
                for first in range(0, len(names), 2000):
                    stop = min(first + 2000, len(names))
                    some = pa.Array.from_buffers(pa.binary(), stop - first, [None, pa.py_buffer((at[first: stop + 1] * 4).astype(np.int32).tobytes()), raw])
                    name = names[first:stop]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name, mask=name == -(1 << 63)), pa.array(at[first:stop] + row["start"]), some],
                        ["doc_id", "start", "token_bytes"])

    files = max(1, index.count())
    return index.select("path", "start").repartition(files, "path").mapInArrow(read, DOCUMENT)
