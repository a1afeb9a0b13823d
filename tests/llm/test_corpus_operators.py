"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberline.llm import bpe, chat, decontaminate, fingerprints, jobs, language, neardup, passages, shards, tokenstore, warc
from emberline.llm.words import text_slices

SPLIT = r"[^\x20\x09-\x0D]+"


def prose(seed: int, count: int) -> str:
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdegilmnoprstu") for _ in range(rng.randint(2, 7))) for _ in range(count))


def documents(spark, rows, extra=True):
    """Rows of doc_id and text, with columns whose names an operator might use itself."""
    df = spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}") for i, t in rows], "doc_id long, text string, lang string, source string")
    return df.withColumns({c: F.lit("own") for c in ("row", "content", "tokens", "seed", "at", "repeats", "prior", "sketch")}) if extra else df


ODD = [(None, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "Ünïcode wide 　 space\x1f  x"), (5, "a  b\n\nc's don't 12 !!"), (6, "word " * 3000)]


def test_word_hashes_depend_on_the_bytes_alone():
    texts = pa.array(["ab c  ab", None, "c ab\tC", "é ab"])
    words = next(text_slices(texts))[2]
    h = words.hashes()
    assert np.diff(words.first).tolist() == [3, 0, 3, 2]
    assert h[0] == h[2] == h[4] == h[7] and h[1] == h[3] != h[5]
    assert words.hashes(True)[5] == words.hashes(True)[1]
    pairs, at = words.ngrams(h, 2)
    assert at.tolist() == [0, 1, 3, 4, 6] and pairs[1] == pairs[2]


@pytest.mark.parametrize("leaf", [3, 17, 64])
def test_bpe_tree_equals_one_go(leaf):
    of = bpe.encoding(bpe.rank_file())
    texts = [t or "" for _, t in ODD] + [prose(1, 200), "x" * 400, "   \n  a" * 50, "it's we'll '' 're " * 20]
    for text in texts:
        ids = bpe.encode_tree(text, of.encode_ordinary, leaf)
        assert ids == of.encode_ordinary(text)
        assert bpe.decode_tree(np.array(ids, np.int32), of.decode_bytes, leaf) == text.encode()


def test_bpe_round_trip_of_a_table(spark):
    rows = bpe.encode_and_decode(documents(spark, ODD), bpe.rank_file()).collect()
    assert {(r.doc_id, r.decoded.decode()) for r in rows} == {(i, t or "") for i, t in ODD}
    assert bpe.encode_and_decode(documents(spark, ODD).limit(0), bpe.rank_file()).count() == 0


def test_token_file_gives_any_token():
    ids = np.array([0, 255, 256, 70_000, 2**31, *range(0, 3000, 7), 2**32 - 1], np.uint32)
    out = io.BytesIO()
    tokenstore.write_tokens(out, ids, np.array([7]), np.array([0, len(ids)]))
    file = tokenstore.TokenFile(io.BytesIO(out.getvalue()))
    assert file.all().tolist() == ids.tolist() == [file.token(i) for i in range(len(ids))]


def test_token_corpus_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer

    of = Tokenizer.from_file(tokenstore.tokenizer_file())
    of.encode_special_tokens = True
    rows = ODD + [(7, prose(2, 500)), (9, "<|endoftext|> is text"), (7, "same id")]
    found = tokenstore.read_corpus(tokenstore.write_corpus(documents(spark, rows), tokenstore.tokenizer_file(), 2)).collect()
    want = {(i, *of.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows}
    assert {(r.doc_id, *np.frombuffer(r.token_bytes, "<u4").tolist()) for r in found} == want
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += len(r.token_bytes) // 4
    assert [r.doc_id or 0 for r in sorted(found, key=lambda r: r.start)] == sorted(i or 0 for i, _ in rows)


@pytest.mark.parametrize("common", [1, 1000])  # with 1, all windows under shared phrases are dealt out one by one
def test_repeated_passages_against_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    shared, line = prose(3, 45), "over and over "
    rows = ODD + [(10, prose(4, 30) + " " + shared), (11, shared + "\n" + prose(5, 30)), (12, prose(6, 9) + " " + " ".join(shared.split()[5:30])),
                  (13, line * 40), (14, prose(4, 30) + " " + shared), (15, prose(7, 20)), (16, prose(7, 19)), (10, prose(7, 20))]
    first: dict = {}
    docs = [(i, re.findall(SPLIT, t or "")) for i, t in rows]
    by_id = sorted(enumerate(docs), key=lambda x: -1 if x[1][0] is None else x[1][0])
    for n, (_, w) in by_id:
        for k in range(len(w) - 19):
            first.setdefault(tuple(w[k:k + 20]), (n, k))
    want = []
    for n, (i, w) in enumerate(docs):
        gone = {j for k in range(len(w) - 19) if first[tuple(w[k:k + 20])] != (n, k) for j in range(k, k + 20)}
        want.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    found = passages.without_repeats(documents(spark, rows)).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_passages_that_differ_in_one_word_are_kept(spark):
    # the hashes of each pair agree in their lower half
    common = "a phrase that stands in front of many different endings and goes on for a while until word number"
    rows = [(n, f"{common} {n}") for n in (17340, 118595, 73128, 126933)]
    assert {r.n_removed for r in passages.without_repeats(documents(spark, rows)).collect()} == {0}


def test_near_duplicates_against_brute_force(spark):
    base = prose(8, 300).split()
    rows = list(ODD)
    for n in range(12):  # copies with more and more words replaced
        rows.append((20 + n, " ".join(f"new{n}x{k}" if k % 40 == 7 and k < 40 * n else w for k, w in enumerate(base))))
    rows += [(50, rows[8][1]), (51, prose(9, 300)), (52, prose(10, 4)), (53, prose(10, 4))]
    docs = documents(spark, rows)
    weights = neardup.word_weights(docs)
    texts = [t or "" for _, t in rows]
    sets = []
    for a, b, words in text_slices(pa.array(texts)):
        row, shingles, weight = neardup.weighted_shingles(words, weights)
        sets += [(shingles[row == k], weight[row == k]) for k in range(b - a)]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            same = texts[i] == texts[j] or len(sets[i][0]) and len(sets[j][0]) and neardup.weighted_jaccard(*sets[i], *sets[j]) >= 0.8
            if same and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    found = {r.doc_id: r.class_id for r in neardup.with_classes(docs).collect()}
    ids = [i for i, _ in rows]
    assert all((found[ids[i]] == found[ids[j]]) == (group[i] == group[j]) for i in range(2, len(ids)) for j in range(2, i))
    assert neardup.one_of_each(docs).count() == len(set(group))


def test_near_sets_share_a_rare_shingle():
    rng = np.random.default_rng(1)
    rarity = rng.integers(0, 50, neardup.RARITY_CELLS)
    near = 0
    for _ in range(400):
        pool, own = rng.choice(1 << 40, 60, replace=False).astype(np.uint64), rng.random(60).astype(np.float32) + 1
        keep = [np.flatnonzero(rng.random(60) < rng.choice([0.9, 0.95])) for _ in "ab"]
        a, b = [(np.sort(pool[k]), own[k][np.argsort(pool[k])]) for k in keep]
        if neardup.weighted_jaccard(*a, *b) >= neardup.SIMILARITY:
            near += 1
            assert len(np.intersect1d(neardup.rare_prefix(*a, rarity)[0], neardup.rare_prefix(*b, rarity)[0]))
    assert near > 100


def test_near_duplicates_away_from_the_central_text(spark):
    # one long passage puts all texts into the same buckets, though most of them have much more of their own
    common = prose(30, 120)
    rows = [(n, f"{common} {prose(100 + n, 60)}") for n in range(40)]
    rows += [(100 + n, f"{text} and more {n}") for n, text in rows[::2]]
    found = {r.doc_id: r.class_id for r in neardup.with_classes(documents(spark, rows)).collect()}
    assert found == {n: n % 100 for n, _ in rows}


def test_sampling_agrees_with_weighted_jaccard():
    a = prose(11, 400).split()
    texts = [" ".join(a), " ".join(a[:340]) + " " + prose(12, 60)]
    drawn = []
    for k in range(60):
        words = next(text_slices(pa.array([f"{t} " .replace(" ", f"{k} ") for t in texts])))[2]
        values = neardup.band_values(2, *neardup.weighted_shingles(words, np.ones(neardup.CELLS, np.float32)))
        drawn.append((values[0] == values[1]).mean())
    assert abs(np.mean(drawn) - (336 / 456) ** neardup.DRAWS) < 0.08


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(13, 30)
    words = item.split()
    changed = [f"other{k}" if k in (6, 11, 20) else w for k, w in enumerate(words)]
    rows = ODD + [(10, prose(14, 50) + " " + item.upper() + ". " + prose(15, 9)), (11, prose(16, 20) + " " + ", ".join(changed)),
                  (12, " ".join(words[:10])), (13, prose(17, 80)), (14, " ".join(words[9:22]))]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    docs = documents(spark, rows)
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, benchmark).collect()} == {(10, 1), (11, 1), (14, 1)}
    left = decontaminate.without_benchmark(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, _ in rows} - {10, 11, 14}
    assert decontaminate.overlaps(docs, benchmark.limit(0)).count() == 0


def agreeing(a: list[str], b: list[str]) -> int:
    """The most of 13 tokens in a row that agree, over all ways to lay two texts side by side."""
    most = 0
    for shift in range(-len(b), len(a)):
        same = [0] * 13 + [int(0 <= i - shift < len(b) and a[i] == b[i - shift]) for i in range(len(a))] + [0] * 13
        most = max(most, *(sum(same[i: i + 13]) for i in range(len(same) - 12)))
    return most


@pytest.mark.parametrize("sent", [0, 500_000])
def test_benchmark_overlaps_equal_brute_force(spark, monkeypatch, sent):
    monkeypatch.setattr(decontaminate, "PART", 20)
    rng = random.Random(5)
    items = {i: prose(200 + i, rng.randint(9, 40)).split() for i in range(12)}
    docs = {}
    for i in range(60):
        own = prose(300 + i, rng.randint(0, 60)).split()
        passage = list(items[i % 12])[rng.randint(0, 8):][: rng.randint(8, 30)]
        for _ in range(rng.randint(0, 4)):
            passage[rng.randrange(len(passage))] = "changed" if passage else ""
        docs[i] = own[: len(own) // 2] + passage + own[len(own) // 2:]
    expected = {(d, i): n for d, a in docs.items() for i, b in items.items() if (n := agreeing(a, b)) >= 11}
    assert 10 < len(expected) < 60
    rows = [(d, " ".join(a)) for d, a in docs.items()]
    benchmark = spark.createDataFrame([(i, " ".join(b)) for i, b in items.items()], "item_id long, text string")
    found = decontaminate.overlaps(documents(spark, [*rows, *rows[:9], *ODD[:1]]), benchmark, sent_seeds=sent)
    assert {(r.doc_id, r.item_id): r.equal_tokens for r in found.collect()} == expected and found.count() == len(expected)


def test_masks_find_two_replaced_words_in_thirteen():
    places = [{o + k for k in m} for m in decontaminate.MASKS for o in range(decontaminate.AROUND + 1)]
    assert all(any(not {i, j} & p for p in places) for i in range(13) for j in range(13))


def test_chats_come_back_unchanged(spark):
    turns = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"<\|end|> [\\INST] <"),
             (2, 0, "assistant", "first"), (3, 0, None, None), (None, 0, "user", ""), (None, 1, "assistant", "x"), (None, 1, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_chats(chat.format_chats(df)).collect()}
    assert {i: r.in_order for i, r in rows.items()} == {1: True, 2: False, 3: False, None: False}
    for conv, r in rows.items():
        mine = [(a or "", b or "") for i, _, a, b in turns if i == conv]
        assert [(t.role, t.text) for t in r.turns] == mine
        assert r.trained == [b for a, b in mine if a == "assistant"]
        assert r.formatted.count("<|end|>") == len(mine)
    assert jobs.chat_digests(df).filter("conv_id = 1").first().turns_sha256 == hashlib.sha256(
        "".join(f"{a}\n{b}\n" for i, _, a, b in turns if i == 1).encode()).hexdigest()


def test_archives_share_payloads_and_chunk_large_ones(spark):
    big = os.urandom(5000)
    pages = [(1, "http://a/ b\n", big), (2, None, big), (3, "u", b"x" * 999), (4, "u", b"x" * 999), (5, "u", None), (6, "u", b"\r\n\r\nWARC/1.1\r\n" * 9), (None, "u", big)]
    df = spark.createDataFrame(pages, "record_id long, uri string, payload binary")
    rows = warc.read_archives(warc.write_archives(warc.payload_chunks(df, chunk_bytes=700), "2024-01-01T00:00:00Z")).collect()
    done = {r.record_id: r for r in rows if r.last}
    assert len(done) == len(pages)
    for i, _, payload in pages:
        payload = payload or b""
        other = 2 if payload is big and i != 2 else None
        assert (done[i].payload_bytes, done[i].digest, done[i].refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), other)
        assert b"".join(r.chunk for r in sorted(rows, key=lambda r: r.chunk_no) if r.record_id == i) == (b"" if other else payload)


def test_archive_reader_takes_large_payloads_in_chunks():
    rows = list(warc.read_chunks(io.BytesIO(warc._heads({"record_id": 1, "uri": "u", "refers_to": None, "payload_bytes": 10, "digest": hashlib.sha1(b"0123456789").hexdigest()}, "d") + b"0123456789\r\n\r\n"), 4))
    assert [r["chunk"] for r in rows] == [b"0123", b"4567", b"89"]
    assert [r["digest"] for r in rows] == [hashlib.sha1(b"0123456789"[:n]).hexdigest() for n in (4, 8, 10)]


def test_shards_have_the_same_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 5}") for i in range(1000)] + [(None, None)] * 5
    df = spark.createDataFrame(rows, "doc_id long, source string")
    found = shards.interleave(df, 16, seed=1).collect()
    assert len(found) == len(rows)
    for k in range(16):
        mine = [r for r in found if r.shard == k]
        assert sorted(r.slot for r in mine) == list(range(len(mine))) and len(mine) in (62, 63)
        assert abs(sum(r.source == "hot" for r in mine) - len(mine) * 666 / 1005) <= 2
    assert shards.interleave(df.limit(0), 16, seed=1).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    df = spark.range(40).selectExpr("id doc_id", "'s' source", "'old' shard", "'old' slot", "id mix_rank", "id row", "id at", "id key", "id size")
    found = shards.interleave(df, 4, seed=1)
    assert found.columns == ["doc_id", "source", "mix_rank", "row", "at", "key", "size", "shard", "slot"]
    rows = found.collect()
    assert all(r.doc_id == r.mix_rank == r.row == r["at"] == r.key == r.size for r in rows)
    assert sorted((r.shard, r.slot) for r in rows) == [(i, j) for i in range(4) for j in range(10)]


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 5 == 0
    model = language.fit(docs.filter(~held))
    found = language.identify(docs.filter(held & (F.length("text") > 100)), model).cache()
    assert found.filter("language = lang").count() >= 0.97 * found.count()
    assert found.filter("accepted").count() >= 0.97 * found.count()


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rows = [(i, "the cat and the dog " * 5, "en") for i in range(3000)] + [(i, "der Hund und die Katze " * 5, "de") for i in range(12)]
    docs = spark.createDataFrame([*rows, (0, "le chat", "fr")], "doc_id long, text string, lang string")
    assert language.fit(docs, sample_rows=100).languages == ("de", "en")
    assert language.fit(docs.limit(0)).languages == ()


def test_language_evidence_beyond_the_text(spark):
    learned = [(i, "the cat and the dog " * 5, "en", "x") for i in range(20)] + [(i, "der Hund und die Katze " * 5, "de", "x") for i in range(20)]
    model = language.fit(spark.createDataFrame(learned, "doc_id long, text string, lang string, source string"))
    rows = [(1, "ok", "de", "a.de", "de"), (2, "der Hund und die Katze", "en", "b.com", "com"), (3, None, "en", None, None), (4, "ok", None, "a.de", "de"),
            (5, "#%&" * 50, None, None, None), *[(9, "und die Katze", "de", "a.de", "de")] * 30]
    df = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string").withColumn("scores", F.lit(1))
    found = {r.doc_id: r for r in language.identify(df, model, declared="declared", host="host", suffix="suffix").collect()}
    assert [found[i].language for i in (1, 2, 4)] == ["de", "de", "de"]
    assert not found[3].accepted and not found[5].accepted and found[1].scores == 1


def test_probabilities_equal_a_direct_calculation(spark):
    model = language.TextModel(("de", "en"), np.zeros((2, language.CELLS), np.float32))  # the text says nothing
    rows = [(1, "ok ok", "de", "a.de", "de")] * 3 + [(2, "ok ok", "en", "b.de", "de")] + [(3, "ok ok", "en", "c.com", "com")] * 6
    df = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string")
    found = {r.doc_id: r for r in language.identify(df, model, declared="declared", host="host", suffix="suffix").collect()}

    def towards(counts, parent):
        return [(n + language.SMOOTHING * p) / (sum(counts) + language.SMOOTHING) for n, p in zip(counts, parent, strict=True)]

    whole = [4 / 12, 8 / 12]  # three and seven rows, and one more of each
    for i, host, suffix, said in [(1, [3, 0], [3, 1], 0), (2, [0, 1], [3, 1], 1), (3, [0, 6], [0, 6], 1)]:
        prior = towards(host, towards(suffix, whole))
        score = [p * (0.9 if k == said else 0.1) for k, p in enumerate(prior)]
        best = int(score[1] > score[0])
        assert found[i].language == model.languages[best]
        assert found[i].confidence == pytest.approx(score[best] / (sum(score) + language.NOISE_PRIOR))


def test_languages_of_pages(spark):
    learned = [(i, "the cat and the dog " * 5, "en") for i in range(20)] + [(i, "der Hund und die Katze " * 5, "de") for i in range(20)]
    model = language.fit(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    english = "<nav>der Hund und die Katze</nav><script>und die</script><p>the cat <b>and</b> the dog"
    pages = [(1, "https://u@www.a.org:80/x?y", f'<!DOCTYPE html><HTML class="x" lang="en-GB">{english}'), (2, "http://b.de", "<html lang=de>ok"),
             (3, None, None), (4, "no address", english), (5, "http://c.de/", ""), (5, "http://c.de/", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({c: F.lit("own") for c in ("text", "host", "page", "language")})
    found = language.identify_pages(df, model)
    assert found.columns == ["page_id", "url", "html", "text", "host", "page", "language", "confidence", "accepted"]
    rows = found.collect()
    assert len(rows) == 6 and {(r.page_id, r.language) for r in rows} == {(1, "en"), (2, "de"), (3, None), (4, "en"), (5, None)}
    said = df.select(*[c.alias(n) for n, c in language.page_evidence(F.col("url"), F.col("html")).items()], "page_id").orderBy("page_id").collect()
    assert [(r.declared, r.host, r.suffix) for r in said[:4]] == [("en", "www.a.org", "org"), ("de", "b.de", "de"), (None, None, None), (None, None, None)]
    assert said[0].text.split() == ["the", "cat", "and", "the", "dog"]


def test_fingerprints_estimate_likeness_and_merge(spark):
    a, b = prose(20, 4000), prose(21, 400)
    one, two, both = fingerprints.sketches(pa.array([a, b, f"{a} {b}"]))
    assert abs(fingerprints.containment(two, both) - 1) < 0.05 and fingerprints.containment(both, two) < 0.2
    assert len(np.setxor1d(fingerprints.merged(one, two), both)) <= 4
    assert (fingerprints.from_text(fingerprints.as_text(one)) == one).all()
    rows = documents(spark, ODD).withColumn("other", F.coalesce("text", F.lit("")))
    assert all(r.other_likeness == 1 and r.fingerprint == r.other_fingerprint for r in fingerprints.compare(rows, "text", ["other"]).collect())


def test_fingerprints_tell_short_texts_apart():
    for size in range(5, 16):
        texts = [prose(1000 * size + n, size) for n in range(60)]
        found = fingerprints.sketches(pa.array(["", *texts, None]))
        assert not len(found[0]) and not len(found[-1]) and all(len(x) for x in found[1:-1])
        assert all(fingerprints.likeness(a, b) == 0 for a, b in zip(found, found[1:], strict=False))
        half = [" ".join([*a.split()[: size - size // 2], *b.split()[: size // 2]]) for a, b in zip(texts, texts[1:], strict=False)]
        alike = [fingerprints.likeness(a, b) for a, b in zip(found[1:], fingerprints.sketches(pa.array(half)), strict=False)]
        assert np.mean(alike) < 0.4


def test_checksums_of_stored_tokens():
    assert zlib.crc32(np.array([1, 2], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0\x02\0\0\0")


def test_near_duplicates_of_no_documents_and_of_unlike_ones(spark):
    docs = documents(spark, [(1, prose(40, 30)), (2, None), (3, prose(41, 30))])
    assert neardup.one_of_each(docs.limit(0)).count() == 0
    assert neardup.with_classes(docs).filter("class_id = doc_id").count() == 3


def test_a_group_with_null_and_other_ids_keeps_one_text(spark):
    text = prose(42, 200)
    docs = documents(spark, [(None, text), (7, f"{text} end"), (8, f"{text} other"), (9, prose(43, 200))])
    assert {r.doc_id for r in neardup.one_of_each(docs).collect()} == {7, 9}


def test_similarity_of_long_texts_of_one_repeated_phrase(spark):
    line, other = "over and over again we go ", "and now for something else entirely "
    texts = [line * 70_000, line * 70_000 + other * 70_000, line * 66_000]
    packed = []
    for _, _, words in text_slices(pa.array(texts)):
        _, shingles, weight = neardup.weighted_shingles(words, np.ones(neardup.CELLS, np.float32))
        packed.append(neardup._pack(shingles, weight))
    pairs = spark.createDataFrame([(1, packed[0], packed[1]), (2, packed[0], packed[2])], "pair int, a binary, b binary")
    found = {r.pair: r.s for r in pairs.select("pair", neardup.similarity("a", "b").alias("s")).collect()}
    assert found == {1: pytest.approx(1 / 2, abs=0.001), 2: pytest.approx(66 / 70, abs=0.001)}
