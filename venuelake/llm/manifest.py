"""A Merkle tree over a table: one root names the whole, and a short proof places any row in it.

Every three consecutive nodes become the digest of their joined digests.  Each aligned block of
``BLOCK`` nodes keeps a level of its part of the tree as one string of digests, so parents are
hashes of fixed-width pieces and a node's siblings the text on either side of it.  The roots of
the blocks are the nodes of the next, much smaller pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelake.llm.small_tables import broadcast_if_small
from venuelake.session import scratch_path

WIDTH = 64  # characters of a digest
BRANCH = 3
LEVELS = 5  # that a block covers
BLOCK = BRANCH ** LEVELS
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined texts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, the place of a node in its tree, and ``size``, the number of nodes there.

    A global sort deals even a very large tree to many tasks; a row's place follows from its
    place in its task and the rows of the tree in earlier tasks.
    """
    rows = _stored(nodes.orderBy("tree", *order).withColumn("row", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    runs = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    runs = runs.withColumns({"size": F.sum("n").over(tree), "end": F.sum("n").over(tree.orderBy("task"))})
    return (rows.join(runs, ["tree", "task"]).withColumn("at", F.col("row") - F.col("first") + F.col("end") - F.col("n"))
            .drop("row", "task", "first", "n", "end"))


def _parents(level: Column) -> Column:
    """The next level above a string of digests."""
    run = BRANCH * WIDTH
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / run).cast("int"))
    return F.array_join(F.transform(runs, lambda r: digest(F.substring(level, r * run + 1, F.lit(run)))), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes with the levels of their part of the tree; levels above its root are null."""
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "digest", "data"))).alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join(F.col("nodes.digest"), ""))
    for i in range(LEVELS):
        level = F.col(f"level{i}")
        unfinished = (F.length(level) > WIDTH) | (F.col("size") > BLOCK)
        blocks = blocks.withColumn(f"level{i + 1}", F.when(unfinished, _parents(level)))
    return blocks


def _siblings(at: Column) -> Column:
    """The digests before and after a node in its run, on each level of its block."""
    out = []
    for i in range(LEVELS):
        level, node = F.col(f"level{i}"), F.floor(at % BLOCK / BRANCH ** i).cast("int")
        place = node % BRANCH
        out.append(F.when(F.col(f"level{i + 1}").isNotNull(), F.struct(
            F.substring(level, (node - place) * WIDTH + 1, place * WIDTH).alias("before"),
            F.substring(level, (node + 1) * WIDTH + 1, (BRANCH - 1 - place) * WIDTH).alias("after"))))
    return F.array_compact(F.array(*out)).cast(PATH)


def _paths(nodes: DataFrame, forest: bool) -> DataFrame:
    """Nodes (``tree``, ``at``, ``size``, ``digest``, ``data``) with ``path``, ``subroot`` and ``root``.

    ``forest``: the roots of the trees, in the order of their names, are the nodes of one more tree.
    """
    blocks = _stored(_blocks(nodes), "tree-blocks")
    top = F.coalesce(*[F.col(f"level{i}") for i in range(LEVELS, -1, -1)])
    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
                         top.alias("digest"), F.lit(None).cast("string").alias("data"))
    if (tops.agg(F.max("size")).first()[0] or 1) > 1:
        above = _paths(tops, forest)
    elif forest:
        roots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("data"), "digest")
        above = _paths(_numbered(roots, ["data"]), False).select(
            F.col("data").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    else:
        above = tops.select("tree", "at", F.array().cast(PATH).alias("path"), F.col("digest").alias("subroot"),
                            F.col("digest").alias("root"))
    above = broadcast_if_small(above.select("tree", F.col("at").alias("block"), F.col("path").alias("upper"), "subroot", "root").checkpoint())
    placed = F.transform("nodes", lambda n: F.struct(n["at"].alias("at"), n["digest"].alias("digest"), n["data"].alias("data"),
                                                     _siblings(n["at"]).alias("path")))
    return (blocks.join(above, ["tree", "block"])
            .select("tree", "upper", "subroot", "root", F.explode(placed).alias("n"))
            .select("tree", "n.at", "n.digest", "n.data", F.concat("n.path", "upper").alias("path"), "subroot", "root"))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``path``, ``subroot`` and ``root``; columns of these names are replaced.

    Each value of ``group`` has a tree of its rows' ``leaf`` digests in the order of ``order``, nulls
    first; the roots of these trees, null first and then in byte order, form the tree above.  Rows
    that agree in ``order`` follow their leaves.  A tree of one node is that node.  An empty table
    has no root and gives no rows.
    """
    rows = rows.drop("path", "subroot", "root")
    # Null sorts before every name, and no name equals it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.col(order).alias("key"),
                        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("data"))
    return _paths(_numbered(nodes, ["key", "digest"]).drop("key"), True).select("data.*", "path", "subroot", "root")
