"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share a path from the root, so
that training or serving can handle a shared beginning once.  A node is a
distinct sequence of first turns.  It is named by its depth and the smallest
id of the conversations that begin with it.

Turns become ids in positional columns, and one ROLLUP over the columns
aggregates all beginnings together.  It takes ``width`` turns; conversations
that still share a node after that go on in a further block of columns, keyed
by that node.  One that is alone at its node needs no further grouping: the
rest of it is a chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.windows import number_within
from emberline.session import kept

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
WORD = r"[^\x20\x09-\x0D]+"


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation (from 1), id and word count; place 0 for a conversation without turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(F.xxhash64(role, text).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    none = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", F.when(~none, said).alias("said"))
    real = number_within(rows.filter("said is not null"), ["conv_id"], ["turn", "said"], "place")
    return kept(real.select("conv_id", "place", "said").unionByName(
        rows.filter("said is null").select("conv_id", F.lit(0).cast("long").alias("place"), "said")), "turn-ids")


def _path(first: int, width: int):
    """Aggregates the turns of one block of columns, in order."""
    inside = F.col("place").between(first + 1, first + width)
    return F.transform(F.sort_array(F.collect_list(F.when(inside, F.struct("place", "said")))), lambda x: x["said"]).alias("path")


def _rollup(rows: DataFrame, width: int, measures: str) -> DataFrame:
    """Aggregates ``rows`` over all beginnings of ``path`` below each ``top``."""
    names = ", ".join(f"turn_{k}" for k in range(width))
    wide = rows.select("*", *[F.get("path", F.lit(k)).alias(f"turn_{k}") for k in range(width)])
    found = rows.sparkSession.sql(
        f"SELECT top, array_compact(array({names})) AS path, {width} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{wide}} GROUP BY top, ROLLUP ({names})", wide=wide)
    return found.filter("size(path) = level")  # a path that ended earlier has no node at this level


def _blocks(turns: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """The nodes of each block of columns, where each conversation ends, and which go on alone from where."""
    convs = kept(turns.groupBy("conv_id").agg(F.max("place").alias("n_turns"), _path(0, width)), "conversations")
    open_ = convs.withColumn("top", F.lit(convs.agg(F.min("conv_id")).first()[0]).cast("long"))
    blocks, ends, alone, first = [], [], [], 0
    while True:
        nodes = kept(_rollup(open_, width, "min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest"), "prefix-block")
        blocks.append(nodes)
        last = nodes.select("top", "path", F.col("conv_id").alias("node"), "n_convs")
        placed = kept(open_.join(last, ["top", "path"]).select("conv_id", "n_turns", "node", "n_convs"), "prefix-members")
        first += width
        ends.append(placed.filter(F.col("n_turns") <= first).select("conv_id", "node", F.col("n_turns").alias("depth")))
        alone.append(placed.filter((F.col("n_turns") > first) & (F.col("n_convs") == 1))
                     .select("conv_id", "n_turns", F.lit(first).alias("from")))
        more = placed.filter((F.col("n_turns") > first) & (F.col("n_convs") > 1)).select("conv_id", "n_turns", F.col("node").alias("top"))
        if more.isEmpty():
            return blocks, reduce(DataFrame.unionByName, ends), reduce(DataFrame.unionByName, alone)
        block = turns.filter(F.col("place").between(first + 1, first + width)).groupBy("conv_id").agg(_path(first, width))
        open_ = kept(more.join(block, "conv_id"), "conversations")


def prefix_tree(turns: DataFrame, width: int = 8) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by ``turn``, null first; a null role or text is empty.  Two turns
    are equal if role and text are.  A row of which only ``conv_id`` is set
    names a conversation that may have no turns; rows without ``conv_id`` are
    left out.  A table without conversations has no nodes.

    Nodes have ``conv_id`` (their smallest member) and ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, and of the
    subtree ``n_leaves`` and ``saved_tokens``: the words that needn't be
    handled again because conversations share them.  Ends have ``conv_id``,
    ``node`` (the node's ``conv_id``) and ``depth``.
    """
    ids = _numbered(turns)
    blocks, ends, alone = _blocks(ids, width)
    done, below = [], None
    for number, nodes in reversed(list(enumerate(blocks))):
        ended = F.col("longest") == F.col("level") + number * width
        single = (F.col("level") == width) & (F.col("n_convs") == 1)
        words = F.when(F.col("level") > 0, F.element_at("path", -1)["words"]).otherwise(0)
        worth = nodes.filter(ended | single | (F.col("n_convs") > 1)).select(
            "top", "path", "level", "conv_id", "n_convs", F.when(ended | single, 1).otherwise(0).alias("leaves"),
            ((F.col("n_convs") - 1) * words).alias("saved"))
        if below is not None:
            further = below.filter("level = 0").select(F.col("top").alias("conv_id"), F.lit(width).alias("level"), F.col("n_leaves").alias("more_leaves"),
                                                       F.col("saved_tokens").alias("more_saved"))
            worth = worth.join(further, ["conv_id", "level"], "left").withColumns({
                "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))})
        below = kept(_rollup(worth, width, "min(conv_id) AS conv_id, max(n_convs) AS n_convs, sum(leaves) AS n_leaves, "
                                           "sum(saved) AS saved_tokens"), "prefix-sums")
        parents = below.select("top", F.col("path").alias("before"), F.col("conv_id").alias("parent"))
        deep = (below.filter("level > 1").withColumn("before", F.slice("path", 1, F.size("path") - 1))
                .join(parents, ["top", "before"]).select(*below.columns, "parent"))
        high = below.filter("level = 1" if number else "level <= 1").withColumn("parent", F.when(F.col("level") == 1, F.col("top")))
        done.append(deep.unionByName(high).select(
            "conv_id", (F.col("level") + number * width).cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
            "n_convs", "n_leaves", "saved_tokens"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    chains = ids.filter(F.col("place") > width).join(alone, "conv_id").filter(F.col("place") > F.col("from")).select(
        "conv_id", F.col("place").alias("depth"), F.col("conv_id").alias("parent_conv_id"),
        one.alias("n_convs"), one.alias("n_leaves"), none.alias("saved_tokens"))
    nodes = kept(reduce(DataFrame.unionByName, [*done, chains]), "prefix-nodes")
    children = (nodes.filter("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", none))
    lone_ends = alone.select("conv_id", F.col("conv_id").alias("node"), F.col("n_turns").alias("depth"))
    return nodes.select(*NODE_COLUMNS), ends.unionByName(lone_ends)
