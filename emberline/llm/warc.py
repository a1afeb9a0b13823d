"""Web archives written from, and read into, a table of payload chunks.

A payload is a run of rows of record id and chunk number, none larger than
``CHUNK_BYTES``.  Writing and reading handle one chunk at a time and carry
the SHA-1 of the payload so far, so memory does not follow the size of a
record.  Archives are WARC/1.1 with one gzip member per record.  Among
records with the same payload only one stores it; the others are revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.storage import create, new_folder, store_of
from emberline.session import kept

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 27
INDEX = "path string, records long, stored_bytes long"
CHUNKS = ("record_id long, record_type string, uri string, refers_to long, payload_bytes long, chunk_no int, "
          "chunk binary, digest string, last boolean")
NAME = "urn:record:"


def payload_chunks(records: DataFrame, shared_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of ``records`` (record_id, uri, payload as binary), ready for writing.

    Of records with equal payloads of at least ``shared_bytes`` bytes, that
    with the largest id stores the payload, and the others refer to it.  A
    null payload is empty.  Records that share that largest id all store it,
    as do those without an id when no other record has the payload.
    """
    records = records.select(
        "record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    shared = (records.filter(F.col("payload_bytes") >= shared_bytes).groupBy(F.col("digest").alias("same"))
              .agg(F.max("record_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    held = records.join(shared, F.col("digest") == F.col("same"), "left").withColumn(
        "refers_to", F.when(~F.col("record_id").eqNullSafe(F.col("holder")), F.col("holder")))
    size = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    last = F.greatest(F.lit(0), F.floor((size - 1) / chunk_bytes)).cast("int")
    return (held.withColumn("last_chunk", last)
            .select("*", F.explode(F.sequence(F.lit(0), "last_chunk")).alias("chunk_no"))
            .select("record_id", "uri", "digest", "payload_bytes", "refers_to", "chunk_no", F.when(
                F.col("refers_to").isNull(),
                F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)))
                .otherwise(F.lit(b"")).alias("chunk"),
                (F.col("chunk_no") == F.col("last_chunk")).alias("last")))


def _heads(row: dict, date: str) -> bytes:
    """The record's own header and that of the HTTP response in it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{NAME}{'' if row['record_id'] is None else row['record_id']}>", f"WARC-Date: {date}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    if row["uri"] is not None:
        lines.append("WARC-Target-URI: " + quote(row["uri"], safe="".join(map(chr, range(33, 127)))))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{NAME}{row['refers_to']}>"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, date: str) -> DataFrame:
    """Write the rows of ``payload_chunks`` as archives in a new shared folder and return the index of the files.

    The chunks of a record follow each other, as ``payload_chunks`` leaves
    them.  ``date`` is the capture time for the headers.  A task that runs
    twice leaves a file that the index doesn't name.  A payload that doesn't
    match its digest ends the job.
    """
    folder = new_folder(chunks.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = packer = digest = None
        records = stored = 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    out, records, stored = create(path), 0, 0
                if row["chunk_no"] == 0:
                    packer, digest = zlib.compressobj(6, zlib.DEFLATED, 31), hashlib.sha1()
                    stored += out.write(packer.compress(_heads(row, date))) or 0
                digest.update(row["chunk"])
                stored += out.write(packer.compress(row["chunk"])) or 0
                if row["last"]:
                    if row["refers_to"] is None and digest.hexdigest() != row["digest"]:
                        raise ValueError(f"record {row['record_id']}: the payload doesn't match its digest")
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    records += 1
                    if out.tell() >= ARCHIVE_BYTES:
                        yield _index_row(path, records, out)
                        out = None
        if out is not None:
            yield _index_row(path, records, out)

    return kept(chunks.mapInArrow(write, INDEX), "archive-index")


def _index_row(path: str, records: int, out) -> pa.RecordBatch:
    size = out.tell()
    out.close()
    return pa.RecordBatch.from_pydict({"path": [path], "records": [records], "stored_bytes": [size]})


def _lines(file) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; the first line is under the empty name."""
    found = {"": file.readline().decode().strip()}
    while line := file.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_chunks(file, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunk rows of one archive, read from a stream."""
    def name(value: str | None) -> int | None:
        value = (value or "").strip("<>").removeprefix(NAME)
        return int(value) if value else None

    while (head := _lines(file))[""]:
        http = _lines(file)
        row = {"record_id": name(head["warc-record-id"]), "record_type": head["warc-type"],
               "uri": head.get("warc-target-uri"), "refers_to": name(head.get("warc-refers-to")), "chunk_no": 0}
        left, digest, done = int(http["content-length"]), hashlib.sha1(), 0
        if row["record_type"] == "revisit":
            known = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield row | {"payload_bytes": left, "chunk": b"", "digest": known, "last": True}
        else:
            while True:
                chunk = file.read(min(left, chunk_bytes))
                digest.update(chunk)
                left, done = left - len(chunk), done + len(chunk)
                if left and not chunk:
                    raise EOFError(f"record {row['record_id']} is cut short")
                yield row | {"payload_bytes": done, "chunk": chunk, "digest": digest.hexdigest(), "last": not left}
                if not left:
                    break
                row = row | {"chunk_no": row["chunk_no"] + 1}
        file.read(4)


def read_archives(index: DataFrame) -> DataFrame:
    """The chunk table of the indexed archives.

    ``digest`` and ``payload_bytes`` cover the payload up to and with this
    chunk, so the row marked ``last`` has those of the whole payload.  A
    revisit is one row with an empty chunk and the figures of the payload it
    refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        kinds = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("uri", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("chunk_no", pa.int32()),
                           ("chunk", pa.binary()), ("digest", pa.string()), ("last", pa.bool_())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, path = store_of(path)
                with store.open_input_stream(path) as raw, gzip.GzipFile(fileobj=io.BufferedReader(raw)) as file:
                    for row in read_chunks(file):
                        held.append(row)
                        size += len(row["chunk"])
                        if size >= 4 * CHUNK_BYTES or len(held) >= 5000:
                            yield pa.RecordBatch.from_pylist(held, kinds)
                            held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, kinds)

    return index.select("path").repartition(max(1, index.count()), "path").mapInArrow(read, CHUNKS)
