"""Graph algorithms on edge tables. Each iteration is a join followed by an aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from adtally.functions.measures import sum_columns
from adtally.operators.sizing import (
    BROADCAST_LIMIT_BYTES,
    with_join_hint,
    repartition_by_size,
    estimate_table_bytes,
)
from adtally.sources.tables import local_table
from adtally.workspace import cached, checkpoint_periodically, materialize

# ID of the virtual node that represents all dangling nodes (those with no outgoing weight).
_DANGLING_NODE_ID = -1


def compute_pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute weighted PageRank for the graph (``source``, ``target``, ``weight``).

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``; the scores sum to 1. Dangling
    nodes distribute their score uniformly across all nodes. Iterations use numeric node IDs.
    """
    edges = materialize(edges)
    endpoints = expr("stack(2, target, weight, 0L, source, 0L, weight)")
    nodes = materialize(
        edges.select(endpoints.alias("node", "weight_in", "weight_out"))
        .groupBy("node")
        .agg(*sum_columns("weight_in", "weight_out"))
        .withColumn("id", monotonically_increasing_id())
    )
    node_stats = nodes.agg(
        count("*"), count_if(col("weight_out") == 0), estimate_table_bytes()
    )
    n_nodes, n_dangling, n_bytes = node_stats.first()
    uniform_score = 1 / max(n_nodes, 1)
    can_broadcast = n_bytes <= broadcast_limit

    scores = nodes.select("id", lit(uniform_score).alias("score"))
    dangling_node = local_table(
        nodes.sparkSession,
        [(_DANGLING_NODE_ID, n_dangling * uniform_score)],
        scores.schema,
    )
    scores = scores.union(dangling_node)
    transitions = materialize(
        _compute_transition_probabilities(edges, nodes, even_scores=scores)
    )
    if can_broadcast:
        # Partition by target so iterations need no shuffle. In-degree is bounded by the node count.
        transitions = repartition_by_size(transitions, "target", edges.count())
    teleport_mass = when(col("id") == _DANGLING_NODE_ID, 1 - damping).otherwise(0)
    contribution = (col("score") * damping + teleport_mass) * col("share")
    with cached(transitions):
        for remaining_iterations in reversed(range(iterations)):
            updated_scores = (
                transitions.join(with_join_hint(scores, can_broadcast), "id")
                .groupBy(col("target").alias("id"))
                .agg(F.sum(contribution).alias("score"))
            )
            scores = checkpoint_periodically(updated_scores, remaining_iterations)
    scored_nodes = nodes.join(with_join_hint(scores, can_broadcast), "id")
    return scored_nodes.select("node", "weight_in", "weight_out", "score")


def _compute_transition_probabilities(
    edges: DataFrame, nodes: DataFrame, even_scores: DataFrame
) -> DataFrame:
    """Compute the transition probability (``share``) from each node ``id`` to each ``target``.

    Dangling nodes are lumped into one virtual node, as in Ipsen and Selee, "PageRank Computation,
    with Special Attention to Dangling Nodes" (2007). It accumulates their incoming score and
    redistributes it uniformly with the teleportation mass, so iterations need no global sum.
    """
    sources = nodes.select(col("node").alias("source"), "id", "weight_out")
    targets = nodes.selectExpr(
        "node AS target", "id AS target_id", "weight_out = 0 AS is_dead_end"
    )
    transitions = (
        edges.filter(col("weight") > 0)
        .join(sources, "source")
        .join(targets, "target")
        .withColumn("share", col("weight") / col("weight_out"))
    )
    transitions_to_dangling = (
        transitions.filter("is_dead_end").groupBy("id").agg(*sum_columns("share"))
    )
    return (
        transitions.select("id", col("target_id").alias("target"), "share")
        .union(transitions_to_dangling.select("id", lit(_DANGLING_NODE_ID), "share"))
        .union(even_scores.select(lit(_DANGLING_NODE_ID), "id", "score"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the graph (``a``, ``b``) with the smallest node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node. Long
    chains shrink geometrically, and the number of edges never grows. Self-loops are ignored.
    """
    high, low = col("high"), col("low")
    canonical_edges = materialize(
        edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .filter(high != low)
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(_small_star(_large_star(canonical_edges)))
    members = canonical_edges.select(
        explode(array(high, low)).alias("node"), low.alias("component")
    )
    return members.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours.

    Both sides of the join are materialized so Spark can split skewed partitions from large stars.
    """
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return edges.join(materialize(min_neighbours), "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        expr("stack(2, high, true, low, false)").alias("node", "is_high")
    )
    is_internal = (bool_or("is_high") & (count("*") > 1)).alias("is_inner")
    return endpoints.groupBy("node").agg(is_internal).filter("is_inner").isEmpty()
