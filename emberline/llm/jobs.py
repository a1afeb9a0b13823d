"""Corpus jobs over a folder of tables, each a function of the session and the folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import bpe, chat, decontaminate, language, lattice, neardup, passages, prefixes, shards, tokenstore, warc
from emberline.session import kept
from emberline.sources.tables import read_table

END_OF_TEXT = 2
DIGESTS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list where each document lies in them."""
    index = tokenstore.write_corpus(read_table(spark, folder, "documents"), tokenstore.tokenizer_file(), END_OF_TEXT)
    return tokenstore.read_corpus(index).select(
        "doc_id", "start", F.expr("octet_length(token_bytes) div 4").cast("long").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage with a benchmark item, with the item."""
    return decontaminate.overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("content")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations for training, store them, and describe what the stored form holds."""
    chats = chat.read_chats(kept(chat.format_chats(turns), "chats"))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    trained = F.concat_ws("", "trained")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    index = warc.write_archives(warc.payload_chunks(pages), "2024-01-01T00:00:00Z")
    return warc.read_archives(index).filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 16 shards with the same mixture of sources and equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.interleave(rows, 16, seed=20).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode the ids, and give digests of both."""
    docs = bpe.encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), bpe.rank_file())
    return docs.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = read_table(spark, folder, "documents")
    return language.identify(docs, language.fit(docs), declared="lang", host="source").select(
        "doc_id", "language", "confidence", "accepted", F.col("lang").alias("declared"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup, address suffix and host; texts are judged as documents are."""
    model = language.fit(read_table(spark, folder, "documents"))
    return language.identify_pages(read_table(spark, folder, "pages"), model).select("page_id", "language", "confidence", "accepted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one (or place) has too."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return passages.without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return neardup.with_classes(docs).select("doc_id", "class_id")


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, for rows sorted by node; only the running digest is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *at, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(DIGESTS.names, row, strict=True)) for row in rows], DIGESTS)


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """The prefix tree of conversations; each node with a digest of the ids that end there."""
    nodes, ends = prefixes.prefix_tree(turns)
    digests = (ends.select("node", "depth", "conv_id").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
               .mapInArrow(_id_digests, "conv_id long, depth long, ends_sha256 string"))
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        *nodes.columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates of the same label every embedding has, and the group it belongs to."""
    return lattice.link_vectors(read_table(spark, folder, "embeddings")).select("vec_id", "n_links", "component_id", "kept")
