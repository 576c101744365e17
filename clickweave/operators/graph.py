"""Graph jobs on the event data: user identity stitching (connected
components) and page importance (PageRank), both iterated as joins and
aggregates, with lineage cut through the shared checkpoint folder."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.ordering import dense_position
from clickweave.session import cut_lineage


def session_links(cleaned: DataFrame, max_users: int = 10) -> tuple[DataFrame, DataFrame]:
    """(users, edges) of the user graph: two users are linked when a session
    id is shared by both and by at most ``max_users`` users in total.

    Each linking session contributes a star -- every member to the
    session's smallest user -- so a session of k users adds k-1 edges, never
    all k*(k-1)/2 pairs; stars have the same components.
    """
    known = cleaned.where(F.col("user_id").isNotNull())
    users = known.select(F.col("user_id").alias("id")).distinct()
    pairs = known.where(F.col("session_id").isNotNull()).select("session_id", "user_id").distinct()
    sizes = pairs.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("_hub"))
    linking = sizes.where((F.col("_n") >= 2) & (F.col("_n") <= max_users))
    star = pairs.join(linking, on="session_id").where(F.col("user_id") != F.col("_hub"))
    edges = star.select(F.col("user_id").alias("src"), F.col("_hub").alias("dst"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return users, both


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component.  ``vertices``: column
    ``id``; ``edges``: columns ``src``, ``dst`` in both directions.

    Each round joins every vertex to its smallest neighbour, or to where that one
    goes, and then contracts the graph: edges run between joined vertices, once
    each, and edges inside one vanish.  It ends when no edge is left, so even a
    dense component soon has few edges.  Each round's tables are checkpointed.
    """
    labels = cut_lineage(vertices.select("id", F.col("id").alias("label")))
    edges = cut_lineage(edges.select("src", "dst").where("src != dst").distinct())
    while not edges.isEmpty():
        up = edges.groupBy("src").agg(F.min("dst").alias("_low")).select("src", F.least("src", "_low").alias("up"))
        further = up.select(F.col("src").alias("up"), F.col("up").alias("_further"))
        moves = cut_lineage(up.join(further, "up").select("src", F.col("_further").alias("up")))
        labels = cut_lineage(
            labels.join(moves.withColumnRenamed("src", "label"), "label", "left").select(
                "id", F.coalesce("up", "label").alias("label")
            )
        )
        edges = cut_lineage(
            edges.join(moves, "src")
            .select(F.col("up").alias("_src"), "dst")
            .join(moves.select(F.col("src").alias("dst"), "up"), "dst")
            .where("_src != up")
            .select(F.col("_src").alias("src"), F.col("up").alias("dst"))
            .distinct()
        )
    return labels


def user_identity_components(cleaned: DataFrame, max_users: int = 10) -> DataFrame:
    """Per user: the component's smallest user id and the component size."""
    users, edges = session_links(cleaned, max_users)
    labels = connected_components(users, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="label").select(
        F.col("id").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )


def page_rank(
    transitions: DataFrame, damping: float = 0.85, tol: float = 1e-12, check_every: int = 5
) -> DataFrame:
    """PageRank of the page navigation graph (input: page_transitions).

    Nodes are all pages in the transitions; edges exclude self-moves and are
    weighted by their counts; pages without out-edges spread their rank
    evenly.  Power iteration until no page's rank changes by more than ``tol`` of itself.
    """
    spark = transitions.sparkSession
    nodes = cut_lineage(
        transitions.select(F.col("from_page").alias("page"))
        .unionByName(transitions.select(F.col("to_page").alias("page")))
        .distinct()
    )
    n = nodes.count()
    moves = transitions.where(F.col("from_page") != F.col("to_page"))
    out = moves.groupBy("from_page").agg(F.sum("transitions").alias("_out"))
    edges = cut_lineage(
        moves.join(out, on="from_page").select(
            F.col("from_page").alias("src"),
            F.col("to_page").alias("dst"),
            (F.col("transitions") / F.col("_out")).alias("_share"),
        )
    )
    has_out = cut_lineage(out.select(F.col("from_page").alias("page")).withColumn("_has_out", F.lit(True)))
    rank = cut_lineage(nodes.withColumn("rank", F.lit(1.0 / max(1, n))))
    for i in itertools.count(1):
        dangling = (
            rank.join(has_out, on="page", how="left_anti").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).collect()[0][0]
        )
        contrib = (
            edges.join(rank.withColumnRenamed("page", "src"), on="src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
            .withColumnRenamed("dst", "page")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(contrib, on="page", how="left").select(
            "page", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
        )
        new = cut_lineage(new)
        if i % check_every == 0:
            delta = (
                new.join(rank.withColumnRenamed("rank", "_old"), on="page")
                .agg(F.coalesce(F.max(F.abs(F.col("rank") / F.col("_old") - 1)), F.lit(0.0)))
                .collect()[0][0]
            )
            rank = new
            if delta < tol:
                break
        else:
            rank = new
    # Positions by rank descending: split by a coarse, order-compatible
    # bucket of the rank so no single task orders every page.
    ordered = rank.withColumn("_all", F.lit(0))
    bucket = F.floor(-F.log10(F.col("rank")) * F.lit(1000.0))
    pos = dense_position(ordered, ["_all"], [F.col("rank").desc(), F.col("page").asc()], bucket, "pos")
    return pos.select("page", "rank", F.col("pos").cast("int").alias("pos"))
