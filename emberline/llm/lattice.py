"""Near-duplicate vectors: links between all vectors of a small angle, and the groups they form.

Vectors are projected to random 8-dimensional subspaces, one for each table,
and each projection is decoded to the nearest point of the E8 lattice, the
densest one there.  A vector also enters the neighbouring cells that lie
within ``reach`` of it, so that two near vectors on both sides of a border
meet as well.  Vectors that share a cell and whose sign sketches agree are
brought together; only their cosine in double precision decides on a link.

No step lists the pairs of a large group of near copies.  In a cell one of
them stands for those around it, and links are then counted in blocks of
vectors, which are dealt over all tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.words import mix
from emberline.operators.graph import connected_components
from emberline.session import kept

TABLES, CELL, REACH = 8, 0.96, 0.16  # cell size and reach are in units of one coordinate's typical size
BITS, SMALL, BLOCK = 256, 32, 1000
MEMBERS = pa.schema([("cell", pa.int64()), ("node", pa.int64()), ("sketch", pa.binary(BITS // 8)), ("radius", pa.int32()),
                     ("other", pa.int64())])
LINKS = pa.schema([("src", pa.int64()), ("dst", pa.int64())])
COUNTS = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("low", pa.int64())])


@lru_cache(maxsize=1)
def _steps() -> tuple[np.ndarray, np.ndarray]:
    """The lattice's vectors of length 2 or less, as directions, and half their lengths."""
    whole = np.array(list(itertools.product((-2, -1, 0, 1, 2), repeat=8)), np.float64)
    half = np.array(list(itertools.product((-1.5, -0.5, 0.5, 1.5), repeat=8)))
    points = np.concatenate([whole, half])
    square = (points**2).sum(1)
    points = points[(square > 0) & (square <= 4) & (points.sum(1) % 2 == 0)]
    return points, np.sqrt((points**2).sum(1)) / 2


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point next to each row: whole or half coordinates whose sum is even."""
    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(y[odd] - near[odd]).argmax(1)
        near[odd, worst] += np.where(y[odd, worst] >= near[odd, worst], 1, -1)
        return near
    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


@lru_cache(maxsize=4)
def _projections(dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Orthonormal directions for each table (dim x 8, padded with zeros), an offset for each, and the sketch's directions."""
    rng = np.random.default_rng(dim)
    width = min(8, dim)
    frames: list[np.ndarray] = []
    while len(frames) < TABLES:
        basis = np.linalg.qr(rng.normal(size=(dim, min(dim, 8 * TABLES))))[0]
        frames += [np.pad(basis[:, at: at + width], ((0, 0), (0, 8 - width))) for at in range(0, basis.shape[1] - width + 1, width)]
    return np.stack(frames[:TABLES]), rng.random((TABLES, 8)), rng.normal(size=(dim, BITS))


def cells(vectors: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells that unit vectors enter: row numbers and cell keys.  Vectors of different seeds share none."""
    dim = vectors.shape[1]
    frames, offsets, _ = _projections(dim)
    steps, halves = _steps()
    size = CELL / np.sqrt(dim)
    weight = mix(np.arange(1, 9 + TABLES, dtype=np.uint64))
    rows, keys = [], []
    for table in range(TABLES):
        at = vectors @ frames[table] / size + offsets[table]
        home = nearest_point(at)
        near, step = np.nonzero((at - home) @ (steps / (2 * halves[:, None])).T + REACH / CELL >= halves)
        row = np.concatenate([np.arange(len(at)), near])
        point = (2 * np.concatenate([home, home[near] + steps[step]])).astype(np.int64).view(np.uint64)
        rows.append(row)
        keys.append(mix((point * weight[:8]).sum(1, dtype=np.uint64) + seed[row] + weight[8 + table]).view(np.int64))
    return np.concatenate(rows), np.concatenate(keys)


def sketches(vectors: np.ndarray) -> np.ndarray:
    """The sides of random planes that each vector lies on, as packed bits."""
    return np.packbits(vectors @ _projections(vectors.shape[1])[2] > 0, axis=1)


def sketch_limit(least: float) -> int:
    """Bits in which two vectors of that cosine differ, with six standard deviations to spare."""
    share = np.arccos(least) / np.pi
    return int(np.ceil(BITS * share + 6 * np.sqrt(BITS * share * (1 - share)) + 1))


def _unit(lists: pa.Array, dim: int) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat**2).sum(1, keepdims=True))


class _Cells:
    """Rows of some cells, sorted by cell: a node's sketch and the radius (in bits) of those it stands for."""

    def __init__(self, cell, node, sketch, radius):
        self.cell, self.node, self.sketch, self.radius = cell, node, sketch, radius

    def take(self, at) -> _Cells:
        return _Cells(self.cell[at], self.node[at], self.sketch[at], self.radius[at])

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, self.cell[1:] != self.cell[:-1]]) if len(self.cell) else np.zeros(0, np.int64)
        return starts, np.diff(np.r_[starts, len(self.cell)])

    def far(self, a, b) -> np.ndarray:
        return np.bitwise_count(self.sketch[a] ^ self.sketch[b]).sum(-1, dtype=np.int64)

    def pairs(self, limit: int) -> list[np.ndarray]:
        """Links of the pairs in small cells."""
        out = []
        for step in range(1, SMALL):
            a = np.flatnonzero(self.cell[step:] == self.cell[:-step])
            if not len(a):
                break
            a = a[self.far(a, a + step) <= limit + self.radius[a] + self.radius[a + step]]
            out.append(np.stack([self.node[a], self.node[a + step]], 1))
        return out

    def condense(self, limit: int) -> tuple[_Cells, list[np.ndarray]]:
        """One cell in which no node is near another any more, and links that keep together what was near.

        A node takes over those within ``limit`` bits.  Whatever was near one
        of them is within that many bits more of the node itself and gets a
        link to it, so that no chain of near nodes is broken.
        """
        rest, stay, links = np.arange(len(self.node)), [], []
        radius = self.radius.copy()
        while len(rest):
            first, rest = rest[0], rest[1:]
            far = self.far(rest, first)
            taken = far <= limit
            radius[first] = max(radius[first], (far + radius[rest])[taken].max(initial=0))
            near = rest[taken | (far <= limit + radius[first] + radius[rest])]
            links.append(np.stack([np.full(len(near), self.node[first]), self.node[near]], 1))
            stay.append(first)
            rest = rest[~taken]
        out = self.take(np.array(stay, np.int64))
        out.radius = radius[stay]
        return out, links


def _condensed(rows: _Cells, limit: int) -> tuple[list[_Cells], list[np.ndarray]]:
    """Condense large cells; those of up to SMALL rows stay as they are."""
    starts, sizes = rows.sizes()
    large = sizes > SMALL
    out, links = [rows.take(np.repeat(~large, sizes))], []
    for start, size in zip(starts[large], sizes[large], strict=True):
        few, found = rows.take(slice(start, start + size)).condense(limit)
        out.append(few)
        links += found
    return out, links


def _enter_cells(limit: int):
    """Rows of vectors to rows of cells; in cells with many near copies some stand for the others (``other``: a link)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                dims = np.diff(batch["vector"].offsets.to_numpy())
                for dim in np.unique(dims):
                    some = batch.filter(pa.array(dims == dim))
                    vectors = _unit(some["vector"], int(dim))
                    row, cell = cells(vectors, mix(some["bucket"].to_numpy().view(np.uint64)))
                    order = np.argsort(cell, kind="stable")
                    row, cell = row[order], cell[order]
                    found = _Cells(cell, some["node"].to_numpy()[row], sketches(vectors)[row], np.zeros(len(row), np.int64))
                    groups, links = _condensed(found, limit)
                    for g in groups:
                        bits = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BITS // 8), len(g.node), [None, pa.py_buffer(g.sketch.tobytes())])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(g.cell), pa.array(g.node), bits.cast(pa.binary()), pa.array(g.radius, pa.int32()),
                             pa.nulls(len(g.node), pa.int64())], MEMBERS.names)
                    if links:
                        a, b = np.concatenate(links).T
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(mix(a.view(np.uint64)).view(np.int64)), pa.array(a), pa.nulls(len(a), pa.binary()),
                             pa.nulls(len(a), pa.int32()), pa.array(b)], MEMBERS.names)
    return run


def _link_cells(limit: int):
    """Rows sorted by cell to links between nodes that may be near."""
    def out(links: list[np.ndarray]) -> pa.RecordBatch:
        a, b = np.concatenate([np.zeros((0, 2), np.int64), *links]).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=LINKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: _Cells | None = None
        for batch in batches:
            given = pa.compute.is_valid(batch["other"])
            links = batch.filter(given)
            yield pa.RecordBatch.from_arrays([links["node"], links["other"]], schema=LINKS)
            rows = batch.filter(pa.compute.invert(given))
            if not len(rows):
                continue
            bits = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, BITS // 8)
            new = _Cells(rows["cell"].to_numpy(), rows["node"].to_numpy(), bits, rows["radius"].to_numpy().astype(np.int64))
            if held is not None:
                new = _Cells(*(np.concatenate([getattr(held, c), getattr(new, c)]) for c in ("cell", "node", "sketch", "radius")))
            groups, links = _condensed(new, limit)
            # The last cell may go on in the next batch; what stands for its rows so far is held back.
            last = new.cell[-1]
            held = next(g for g in reversed(groups) if len(g.cell) and g.cell[-1] == last)
            held = held.take(held.cell == last)
            yield out([*links, *groups[0].pairs(limit)])
    return run


def _sorted_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """The rows of each key in turn, for rows sorted by key."""
    held: list[pa.RecordBatch] = []
    at = None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in key], 1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(batch)] if len(batch) else []
        for start, end in itertools.pairwise(edges):
            if held and tuple(keys[start]) != at:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            at = tuple(keys[start])
    if held:
        yield pa.Table.from_batches(held)


def _lowest(linked: np.ndarray) -> np.ndarray:
    """The smallest row number of each row's component."""
    low = np.arange(len(linked))
    while True:
        new = np.where(linked, low, len(low)).min(1, initial=len(low))
        new = np.minimum(low, new)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _count_links(least: float):
    """For each pair of blocks, how many vectors each vector is linked with, and a link that leads to all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.RecordBatch] = []
        for group in _sorted_groups(batches, ["part", "left", "right"]):
            group = group.combine_chunks().to_batches()[0]
            vectors = _unit(group["vector"], len(group["vector"][0]))
            block, node, copies = group["block"].to_numpy(), group["node"].to_numpy(), group["copies"].to_numpy()
            linked = vectors @ vectors.T >= least
            if group["left"][0].as_py() != group["right"][0].as_py():
                linked &= block[:, None] != block
            else:
                np.fill_diagonal(linked, False)
            found.append(pa.RecordBatch.from_arrays([
                pa.array(node), pa.array(linked @ copies), pa.array(node[_lowest(linked)])], schema=COUNTS))
            if len(found) == 1000:
                yield pa.Table.from_batches(found).combine_chunks().to_batches()[0]
                found = []
        yield from found
    return run


def link_vectors(df: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector: str = "embedding", within: str = "label") -> DataFrame:
    """Adds each vector's number of links, its component's smallest id, and whether that is its own.

    Vectors are linked if their cosine is ``least`` or more, their ``within``
    is equal and not null, and they have as many components.  Vectors that are
    null, empty or zero, or hold null or non-finite components, have no links.
    ``n_links`` counts other rows, so that equal vectors are linked with each
    other and rows of one id count singly.  ``component_id`` is the smallest id
    reachable by links, and the row's own without links; null ids are passed
    over.  ``kept`` tells rows whose id is their component's.  Columns of these
    three names are replaced; all others stay.

    Each link is found unless all tables part the two vectors and no third one
    joins them; at a cosine of 0.98 that is fewer than one pair in a thousand.
    """
    names = [c for c in df.columns if c not in ("n_links", "component_id", "kept")]
    fit = F.col("group").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("own"), F.col(id_col).alias("id"), F.col(vector).alias("vector"),
                     F.col(within).alias("group")).withColumn("fit", F.coalesce(fit, F.lit(False)))
    # Equal vectors share a node: two hashes of 64 bits tell all others apart.
    content = [F.when(F.col("fit"), F.xxhash64(*c)) for c in (("group", "vector"), ("vector", "group"))]
    rows = rows.withColumns({"a": content[0], "b": content[1]})
    nodes = kept(rows.filter("fit").groupBy("a", "b").agg(
        F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.any_value(F.struct("vector", "group")).alias("any"))
        .select("a", "b", "least_id", "copies", F.col("any.vector").alias("vector"),
                F.xxhash64("any.group").alias("bucket"), F.monotonically_increasing_id().alias("node")), "vectors")
    limit = sketch_limit(least)
    entered = nodes.select("node", "bucket", "vector").mapInArrow(_enter_cells(limit), "cell long, node long, sketch binary, radius int, other long")
    links = entered.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells(limit), "src long, dst long")
    links = kept(links.distinct(), "vector-candidates")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    parts = kept(connected_components(ends, links, "node"), "vector-parts")
    sizes = parts.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (parts.join(sizes, "component").join(nodes.select("node", "copies", "vector"), "node")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("component").alias("part"), F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right"),
                     "block", "node", "copies", "vector"))
    pairs = ["part", "left", "right"]
    counted = kept(dealt.repartition(*pairs).sortWithinPartitions(*pairs).mapInArrow(_count_links(least), "node long, links long, low long"),
                   "vector-links")
    joined = connected_components(ends, counted.select(F.col("node").alias("src"), F.col("low").alias("dst")), "node")
    known = (nodes.select("a", "b", "node", "least_id", "copies").join(counted.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    known = kept(known, "vector-classes")
    lowest = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = known.join(lowest, "component").select("a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    found = rows.select("own", "id", "fit", "a", "b").join(known, ["a", "b"], "left")
    component = F.when(F.col("fit"), F.col("component_id")).otherwise(F.col("id"))
    return found.select("own.*", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
