"""Graph jobs: visitor identity stitching (connected components) and venue PageRank.

Both are iterative.  Each round is a handful of joins and aggregates, and the
working table is checkpointed to the session's checkpoint folder every few
rounds so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.functions.ranking import global_row_number
from venuelake.operators.sessions import co_view_counts


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node) of every node of an undirected graph.

    ``edges`` has columns ``a`` and ``b`` of any one orderable type; a self-loop
    ``(n, n)`` adds an isolated node.  Uses the alternating large-star / small-star
    rounds of Kiveris et al. (2014) until every node has one parent and no parent has
    one itself, a logarithmic number of rounds; each round aggregates per node and
    joins back, so a node with many neighbours is reduced by partial aggregation
    rather than collected.  Returns ``node, label``.
    """
    def canonical(df: DataFrame, x: str, y: str) -> DataFrame:
        return (df.where(F.col(x) != F.col(y))
                .select(F.least(x, y).alias("u"), F.greatest(x, y).alias("v")).distinct())

    def undirected(df: DataFrame) -> DataFrame:
        return df.unionByName(df.select(F.col("v").alias("u"), F.col("u").alias("v")))

    edges = _cut(edges.select("a", "b").distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    e = _cut(canonical(edges, "a", "b"))
    while True:
        roles = e.select(F.explode(F.array(
            F.struct(F.col("u").alias("node"), F.lit(0).alias("child")),
            F.struct(F.col("v").alias("node"), F.lit(1).alias("child")))).alias("r")).select("r.*")
        tangled = roles.groupBy("node").agg(F.sum("child").alias("parents"), F.min("child").alias("leaf"))
        if tangled.where("parents > 1 or (parents = 1 and leaf = 0)").isEmpty():
            break
        # Large star: each larger neighbour of u links to the smallest node around u.
        both = undirected(e)
        low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = canonical(both.where(F.col("v") > F.col("u")).join(low, "u")
                          .select(F.col("v").alias("x"), F.col("m").alias("y")), "x", "y")
        # Small star: u and its smaller neighbours link to the smallest of them.
        smaller = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
        low = smaller.groupBy("u").agg(F.min("v").alias("m"))
        linked = (smaller.join(low, "u").select(F.col("v").alias("x"), "m")
                  .unionByName(low.select(F.col("u").alias("x"), "m")))
        e = _cut(canonical(linked, "x", "m"))
    labels = e.select(F.col("v").alias("node"), F.col("u").alias("label"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def visitor_identity_graph(page_views: DataFrame) -> DataFrame:
    """Identities: connected components of signed-in users and browser sessions.

    Rows with both a user and a non-empty session link them; rows with only a
    session add the session as a node.  ``identity_id`` is the smallest user
    id of the component (null without users); ``component_size`` its node count.
    """
    session = F.when(F.col("session_id") != "", F.col("session_id"))
    rows = page_views.select("user_id", session.alias("sid")).where(F.col("sid").isNotNull())
    user_node = F.concat(F.lit("u:"), F.col("user_id").cast("string"))
    session_node = F.concat(F.lit("s:"), F.col("sid"))
    edges = (rows.select(F.when(F.col("user_id").isNotNull(), user_node)
                         .otherwise(session_node).alias("a"),
                         session_node.alias("b"))
             .distinct())
    labels = connected_components(edges)
    is_user = F.col("node").startswith("u:")
    nodes = labels.select(
        F.when(is_user, F.lit("user")).otherwise(F.lit("session")).alias("node_type"),
        F.col("node").substr(3, 1 << 30).alias("node"),
        F.when(is_user, F.col("node").substr(3, 1 << 30).cast("bigint")).alias("_uid"),
        "label")
    components = nodes.groupBy("label").agg(F.min("_uid").alias("identity_id"),
                                            F.count(F.lit(1)).alias("component_size"))
    return (nodes.join(components, "label")
            .select("node_type", "node", "identity_id", "component_size"))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 400, block: int = 20, symmetric: bool = False) -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, w``; nodes are the edge sources.

    score(b) = (1 - d) / V + d * sum over a of score(a) * w(a, b) / W(a).
    Runs ``block`` lazy steps between checkpoints and stops once the largest
    relative change of a block's last step falls below ``tol``.  If every edge has an equal
    one in the other direction (``symmetric``), Chebyshev's method reaches the same scores in
    about a third of the steps.  Returns ``node, score``.
    """
    out_weight = _cut(edges.groupBy("src").agg(F.sum("w").alias("_W")))
    n, total = out_weight.agg(F.count(F.lit(1)), F.sum("_W")).first()
    if n == 0:
        return out_weight.select(F.col("src").alias("node"), F.lit(None).cast("double").alias("score"))
    # An edge of no weight from each node to itself carries its last two scores to the next step.
    norm = _cut(edges.join(out_weight, "src").join(out_weight.select(F.col("src").alias("dst")), "dst", "left_semi")
                .select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
                .unionByName(out_weight.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p"))))
    base = (1.0 - damping) / n

    def step(score: DataFrame, pull: float) -> DataFrame:
        own = F.col("dst") == F.col("src")
        new = F.lit(base) + F.lit(damping) * F.col("_c")
        return (norm.join(score.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("p") * F.col("score")).alias("_c"), F.max(F.when(own, F.col("score"))).alias("_last"),
                     F.max(F.when(own, F.col("before"))).alias("_before"))
                .select("node", (F.col("_before") + F.lit(pull) * (new - F.col("_before"))).alias("score"),
                        F.col("_last").alias("before")))

    # Start from the weight share of each node: on a symmetric graph that is the
    # walk's stationary distribution without teleports, close to the fixed point.
    share = F.col("_W") / F.lit(total)
    score = out_weight.select(F.col("src").alias("node"), share.alias("score"), share.alias("before"))
    pull = 1.0
    for done in range(1, max_iter + 1):
        score = step(score, pull)
        if symmetric:
            pull = 1 / (1 - damping ** 2 * (pull / 4 if done > 1 else 1 / 2))
        if done % block == 0 or done == max_iter:
            score = _cut(score)
            change = score.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
            if change < tol:
                break
    return score.select("node", "score")


def venue_co_view_rank(venues: DataFrame, page_views: DataFrame) -> DataFrame:
    """Venues ranked by weighted PageRank of the co-view graph (all co-viewed pairs)."""
    pairs = _cut(co_view_counts(venues, page_views).select(
        F.col("venue_a").alias("src"), F.col("venue_b").alias("dst"),
        F.col("sessions").cast("double").alias("w")))
    scores = weighted_pagerank(pairs, symmetric=True).select(F.col("node").alias("venue_id"), "score")
    return global_row_number(scores, [F.desc("score"), F.asc("venue_id")])
