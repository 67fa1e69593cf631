"""Graph algorithms on DataFrames.

Every iteration is checkpointed to shared storage, so a lost executor costs at most one iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.frames import union_batches
from channelhouse.operators.skew import salted_join, make_salted_joiner
from channelhouse.scratch import materialize, rolling_table
from channelhouse.session import session_setting, compute_num_tasks

MAX_BROADCAST_NODES = 100_000
_EDGES_PER_TASK = 1_000_000
_STEPS_PER_PLAN = 16


def trace_roots(links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links, one per node, to ``(node, root, depth)`` rows.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of n links takes
    about log2(n) joins. Nodes whose chain leads into a cycle have no root and are excluded.
    """
    pending = materialize(
        links.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("arrived"),
        )
    )
    resolved, n_links = [], pending.count()
    while True:
        next_hops = union_batches(pending, *resolved).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("onward"),
        )
        updated = materialize(
            _left_join(pending, next_hops, "root", n_links).select(
                "node",
                F.coalesce("onward.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
                F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("not arrived")
        n_resolved, n_nodes = updated.agg(F.count_if("arrived"), F.count("*")).first()
        # Depths are contiguous, so if an iteration resolves no node, no later iteration will.
        if n_resolved in (0, n_nodes):
            return union_batches(*resolved).drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of undirected ``(a, b)`` edges as ``(node, component)``.

    Each component is labeled by its minimum node, which gets no row of its own. Uses the
    alternating large-star/small-star algorithm of Kiveris et al. (2014), whose iteration count is
    logarithmic in the size of the graph.
    """
    links = materialize(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    # Neither step adds links, so the initial count is an upper bound for all later tables.
    n_links = links.count()
    n_tasks = compute_num_tasks(edges.sparkSession, n_links, _EDGES_PER_TASK)
    while n_links and not _is_star_forest(links):
        for star_step in (_large_star, _small_star):
            links = materialize(star_step(links, n_links).distinct().coalesce(n_tasks))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _left_join(
    left: DataFrame, right: DataFrame, key: str, max_right_rows: int
) -> DataFrame:
    """Left join, broadcasting by row count since compression makes stored size misleading."""
    if max_right_rows <= MAX_BROADCAST_NODES:
        return left.join(F.broadcast(right), key, "left")
    return salted_join(left, right.hint("merge"), [key])


def _with_min_neighbor(links: DataFrame, join_key: str, n_links: int) -> DataFrame:
    min_neighbors = links.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return _left_join(links, min_neighbors, join_key, n_links)


def _large_star(links: DataFrame, n_links: int) -> DataFrame:
    """Replace each link's lower endpoint with that endpoint's minimum neighbor, if smaller."""
    joined = _with_min_neighbor(links, "low", n_links)
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(links: DataFrame, n_links: int) -> DataFrame:
    """Link each node and all its smaller neighbors to its minimum neighbor."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = _with_min_neighbor(links, "high", n_links)
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has exactly one link."""
    endpoints = links.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False))
    )
    by_node = endpoints.toDF("node", "links_down").groupBy("node")
    has_extra_links = (F.bool_or("links_down") & (F.count("*") > 1)).alias("unsettled")
    return by_node.agg(has_extra_links).filter("unsettled").count() == 0


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank of ``(node)`` rows over materialized ``(source, target, share)`` edges.

    Each source's shares must sum to 1, and dangling nodes distribute their rank evenly. Ranks are
    then proportional to a score of 1 plus ``damping`` times the node's incoming contributions.
    Each iteration joins that single score to the edges, until the scores converge.

    Several iterations are batched into one query plan, where they reuse a single shuffle of the
    edges. Each batch is materialized and checked for convergence, so neither the plan nor the
    scratch space grows with the number of iterations.
    """
    spark = nodes.sparkSession
    # A row with a null source gives each node its base score of 1.
    in_edges = union_batches(edges, nodes.select(F.col("node").alias("target")))
    in_edges = in_edges.withColumn("node", F.coalesce("source", "target"))
    join_scores = make_salted_joiner(in_edges, ["node"])
    contribution = F.coalesce(damping * F.col("share") * F.col("score"), F.lit(1.0))

    def run_iterations(scores: DataFrame) -> DataFrame:
        for _ in range(_STEPS_PER_PLAN):
            joined = join_scores(scores.hint("shuffle_hash"))
            scores = (
                joined.groupBy("target").agg(F.sum(contribution)).toDF("node", "score")
            )
        return scores

    scores, total = nodes.select("node", F.lit(1.0).alias("score")), 0.0
    n_partitions = math.ceil((in_edges.count() + 1) / _EDGES_PER_TASK)
    with (
        # All sizes are known up front, so AQE re-planning after each shuffle would gain nothing.
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", str(n_partitions)),
        rolling_table() as checkpoint,
    ):
        while True:
            scores, prev_total = checkpoint(run_iterations(scores)), total
            total = scores.agg(F.sum("score")).first()[0] or 0.0
            # Scores never decrease, so the change in their sum equals the L1 norm of the update.
            if total - prev_total <= tolerance * total:
                return materialize(
                    scores.select("node", (F.col("score") / total).alias("rank"))
                )
