"""Spelling variants, vector links and the prefix tree against brute force, on small rows made up here."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from emberline.llm import lattice, neardup, prefixes, spelling


def edits(a: str, b: str) -> int:
    """Edit distance, by the textbook."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Grüße grüße GRÜßE x", None, "", "d'Abbaye abbaye-Abbaye9abbaye", "Éclair éclair " * 3000, "aaaaaaa" * 900]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    got = {r.word: r.n for r in spelling.count_words(docs, shortest=5, fewest=1).collect()}
    assert got == {"grüße": 2, "grÜße": 1, "abbaye": 4, "Éclair": 3000, "éclair": 3000, "aaaaaaa" * 900: 1}
    assert spelling.count_words(docs.limit(0)).count() == 0


def test_neighbourhood_holds_every_word_one_edit_away():
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choice("abcéß日") for _ in range(rng.randint(1, 9)))
        at, letter = rng.randrange(len(word)), rng.choice("abcéß日z")
        near = set(spelling.neighbourhood(word).tolist())
        for other in (word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:], word[:at] + letter + word[at:]):
            assert spelling.reduced_hash(other) in near


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    known = {"".join(rng.choice("abcdeé") for _ in range(rng.randint(4, 6))): rng.choice([5, 7, 30, 200, 1000, 6000]) for _ in range(250)}
    known |= {"long" * 9000: 900, "long" * 9000 + "x": 5, "ties": 5, "tiesa": 25, "tiesb": 25}
    short = {w: n for w, n in known.items() if len(w) < 99}
    near = {a: [b for b in short if a != b and abs(len(a) - len(b)) < 2 and edits(a, b) == 1] for a in short}
    near |= {"long" * 9000: ["long" * 9000 + "x"], "long" * 9000 + "x": ["long" * 9000]}
    best = {w: min(near[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: b if b and known[b] >= 5 * known[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    words = spark.createDataFrame([*known.items(), (None, 9)], "word string, n long")
    got = {tuple(r) for r in spelling.variants(words).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), form[w] and known[form[w]]) for w, n in known.items()}
    assert form["ties"] == "tiesa"
    assert spelling.variants(words.limit(0)).count() == 0


@pytest.mark.parametrize("dim", [2, 8, 20, 64, 300])
def test_near_vectors_share_a_cell(dim):
    rng = np.random.default_rng(dim)
    a = rng.normal(size=(2000, dim))
    a /= np.linalg.norm(a, axis=1)[:, None]
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(1)[:, None] * a
    b = 0.98 * a + math.sqrt(1 - 0.98**2) * side / np.linalg.norm(side, axis=1)[:, None]
    seed = np.zeros(len(a), np.uint64)
    shared = {*zip(*(x.tolist() for x in lattice.cells(a, seed)))} & {*zip(*(x.tolist() for x in lattice.cells(b, seed)))}
    assert len({row for row, _ in shared}) >= 0.99 * len(a)


def test_nearest_lattice_point():
    points = np.array([p for p in itertools.product((-1, -0.5, 0, 0.5, 1), repeat=8)
                       if len({x % 1 for x in p}) == 1 and sum(p) % 2 == 0])
    x = np.random.default_rng(0).uniform(-0.4, 0.4, (200, 8))
    best = ((x[:, None] - points) ** 2).sum(2).min(1)
    assert np.allclose(((x - lattice.nearest_point(x)) ** 2).sum(1), best)


def vectors(spark, monkeypatch):
    """Copies, near copies around a few centres, chains, lone vectors and odd rows, made up here."""
    monkeypatch.setattr(lattice, "SMALL", 6)
    monkeypatch.setattr(lattice, "BLOCK", 20)
    rng = np.random.default_rng(7)
    rows = []
    for label in (0, 1):
        for _ in range(6):
            centre = rng.normal(size=24)
            rows += [((centre + rng.normal(size=24) * rng.choice([0, 0.05, 0.12, 0.2])).tolist(), label) for _ in range(25)]
        rows += [(rng.normal(size=24).tolist(), label) for _ in range(30)]
        turn = [0.15 * i for i in range(20)]
        rows += [([math.cos(t) * 1e30, math.sin(t) * 1e30], label) for t in turn]
    rows += [(rows[0][0], 1), (rows[0][0], None), (None, 0), ([], 0), ([0.0] * 24, 0), ([0.0] * 24, 0), ([1.0, None], 0), ([1.0, None], 0),
             ([math.nan, 1.0], 0), ([math.inf, 1.0], 0), ([math.inf, 1.0], 0), ([-1.0], 1), ([-2.0], 1), ([3.0], 1)]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    rows = [(i, v, g, "own", -1) for i, (v, g) in zip(ids, rows, strict=True)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string, n_links int")


def test_links_equal_brute_force(spark, monkeypatch):
    df = vectors(spark, monkeypatch)
    rows = df.collect()
    unit = {r.vec_id: np.array(r.embedding, float) for r in rows
            if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    unit = {i: v / np.abs(v).max() for i, v in unit.items()}
    label = {r.vec_id: r.label for r in rows}
    links = defaultdict(set)
    for a, b in itertools.combinations(unit, 2):
        x, y = unit[a], unit[b]
        if label[a] == label[b] and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.98:
            links[a].add(b)
            links[b].add(a)
    low = {r.vec_id: r.vec_id for r in rows}
    while (new := {i: min([low[i], *(low[j] for j in links[i])]) for i in low}) != low:
        low = new
    got = lattice.link_vectors(df)
    assert got.columns == ["vec_id", "embedding", "label", "node", "n_links", "component_id", "kept"]
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got.collect()} == {(i, len(links[i]), low[i], low[i] == i) for i in low}


def test_links_of_repeated_and_null_ids(spark):
    rows = [(5, [1.0, 2.0], 1), (5, [1.0, 2.0], 1), (None, [2.0, 4.0], 1), (9, [1.0, 2.0], 1), (None, None, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(x is None or x for x in r[-3:]) for r in lattice.link_vectors(df).collect())
    assert got == [(0, True, False), (3, 5, False), (3, 5, False), (3, 5, True), (3, 5, True)]
    assert lattice.link_vectors(df.limit(0)).count() == 0


def tree(turns: list[tuple]) -> tuple[set, set]:
    """The prefix tree by brute force."""
    convs = defaultdict(list)
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        if conv is not None:
            convs[conv] += [] if (turn, role, text) == (None, None, None) else [(role or "", text or "")]
    nodes = defaultdict(list)
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            nodes[tuple(said[:depth])].append(conv)
    children = Counter(path[:-1] for path in nodes if path)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        words = len(re.findall(prefixes.WORD, path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += words * (len(members) - 1)
    return ({(min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in nodes.items()},
            {(c, min(nodes[tuple(said)]), len(said)) for c, said in convs.items()})


@pytest.mark.parametrize("width", [1, 3, 8])
def test_prefix_tree_equals_brute_force(spark, width):
    rng = random.Random(11)
    turns = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["yes", "", None, "a  b\n\tc's d"]))
             for c in range(2, 40) for t in rng.sample([None, *range(9)], rng.randint(1, 5))]
    shared = [(t, "user", f"turn {t}") for t in range(12)]  # long beginnings, made up for the test
    turns += [(c, *t) for c in (50, 51, 52, 53) for t in shared[: 12 - c % 3]]
    turns += [(53, 20 + t, "user", "alone") for t in range(14)]
    turns += [(60, None, None, None), (61, None, None, None), (None, 1, "user", "nobody's")]
    df = spark.createDataFrame([(*t, "own", 1) for t in turns], "conv_id long, turn long, role string, text string, path string, depth int")
    nodes, ends = prefixes.prefix_tree(df, width)
    want, want_ends = tree(turns)
    assert {tuple(r) for r in nodes.collect()} == want
    assert {tuple(r) for r in ends.collect()} == want_ends
    assert nodes.count() == len(want)


def test_prefix_tree_without_rows(spark):
    nodes, ends = prefixes.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0


def test_near_duplicates_reach_workers_in_small_batches(spark, monkeypatch):
    name, keep, seen = "spark.sql.execution.arrow.maxBytesPerBatch", neardup.kept, []
    before = spark.conf.get(name)
    monkeypatch.setattr(neardup, "kept", lambda df, folder: (seen.append(spark.conf.get(name)), keep(df, folder))[1])
    docs = spark.createDataFrame([(1, "a few words of one text"), (2, "A few words of one text"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in neardup.near_duplicate_classes(docs).join(docs.withColumn("content", neardup._content("text")), "content").collect()}
    assert found == {1: 1, 2: 1, 3: 3} and spark.conf.get(name) == before
    assert seen and all(int(n) <= 4 << 20 for n in seen)
