"""The corpus pipeline over small tables written here: each stage's decisions take effect, and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, count: int) -> str:
    """Made-up words, drawn from one vocabulary so that they count as one language."""
    rng = random.Random(seed)
    words = ["".join(random.Random(i).choice("abdegilmnoprstu") for _ in range(3 + i % 6)) for i in range(3000)]
    return " ".join(rng.choice(words) for _ in range(count))


def tables(spark, folder, docs, items):
    """Declared languages are what the pipeline learns from, so junk has none."""
    rows = [(i, text, None if "#" in (text or "") else "en", "web", len(text or "")) for i, text in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [(i, prose(i, 150)) for i in range(30)]
    passage, item = prose(90, 60), prose(91, 40)
    copies = [(40, clean[3][1]), (41, clean[4][1] + " more")]
    sharing = [(50, f"{prose(50, 100)} {passage}"), (51, f"{prose(51, 100)} {passage} {prose(52, 100)}")]
    leaked = [(60, f"{prose(60, 100)} {item} {prose(61, 80)}")]
    odd = [(70, None), (71, ""), (72, "#%&@" * 60), (None, prose(73, 150))]
    folder = tables(spark, tmp_path, [*clean, *copies, *sharing, *leaked, *odd], [(1, item), (2, None)])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    kept = set(rows)
    assert len(kept & {3, 40}) == 1 and len(kept & {4, 41}) == 1
    assert kept - {3, 4, 40, 41} == {None, 50, 51, *range(30)} - {3, 4}
    assert all(rows[i].text == text and len(rows[i].token_ids) for i, text in clean if i in kept)
    assert rows[50].text == sharing[0][1]
    assert rows[51].text == f"{prose(51, 100)} {prose(52, 100)}" and rows[51].n_chars == len(rows[51].text)


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    folder = tables(spark, tmp_path, [(i, prose(i, 80)) for i in range(12)], [(1, prose(99, 20))])
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "'own' row", "'own' content", "'own' language")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


@pytest.mark.parametrize("docs", [[], [(1, None), (1, None)]])
def test_nothing_to_keep(spark, tmp_path, docs):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, docs, [])).count() == 0


def test_each_text_is_cleaned_once(spark, tmp_path):
    folder = tables(spark, tmp_path, [(i, prose(i, 80)) for i in range(3)], [])
    kept = corpus_pipeline.passages_once(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
