"""Iterative graph algorithms.

Node attributes are aggregated and materialized before being joined to the edges, using a lookup that
avoids shuffling the edges of the highest-degree nodes. Each iteration checkpoints to a scratch table
and frees the previous iteration's tables, so a lost executor costs at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    try_divide,
    when,
)

from shortbook.operators.joins import (
    broadcast_if_small,
    counted_lookup,
    apply_bloom_filter,
    skew_aware_join,
    with_group_aggregates,
)
from shortbook.scratch import IterationScratchSpace, materialize


def build_group_edges(members: DataFrame, node_col: str, *group_cols: str) -> DataFrame:
    """Build edges (`a`, `b`) that link each node to its group's minimum node, rather than linking all pairs."""
    members = members.dropna(subset=list(group_cols))
    groups = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("b"), count("*").alias("row_count")
    )
    multi_member_groups = materialize(groups.filter(col("row_count") > 1), "groups")
    return (
        counted_lookup(members, multi_member_groups, group_cols)
        .select(col(node_col).alias("a"), "b")
        .filter(col("a") != col("b"))
    )


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """For each `node`, find its `lowest` smaller neighbour and count the neighbours `below` and `above` it."""
    endpoints = array(
        struct(col("high").alias("node"), col("low").alias("lower")),
        struct(col("low").alias("node"), lit(None).alias("lower")),
    )
    lower_count = count("lower")
    aggregates = (
        F.min("lower").alias("lowest"),
        lower_count.alias("below"),
        (count("*") - lower_count).alias("above"),
    )
    return materialize(
        edges.select(inline(endpoints)).groupBy("node").agg(*aggregates),
        "neighbourhoods",
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    low_endpoints = neighbourhoods.filter("above > 0").selectExpr(
        "node AS low", "lowest", "above AS row_count"
    )
    return counted_lookup(edges, low_endpoints, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    high_endpoints = neighbourhoods.filter("below > 1").selectExpr(
        "node AS high", "lowest", "below AS row_count"
    )
    high = when(col("low") != col("lowest"), col("low")).otherwise(col("high"))
    low = coalesce("lowest", "low")
    return counted_lookup(edges, high_endpoints, "high").select(
        high.alias("high"), low.alias("low")
    )


def connected_components(
    nodes: DataFrame, node_col: str, input_edges: DataFrame
) -> DataFrame:
    """Add `component`: the minimum node reachable from `node_col` over the undirected `input_edges` (`a`, `b`).

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), skipping any that would be a no-op. They shorten paths geometrically and never add edges.
    """
    oriented_edges = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = oriented_edges.filter(col("high") != col("low"))
    neighbourhoods = None
    star_op = None
    scratch = IterationScratchSpace(nodes.sparkSession)
    while True:
        with scratch.step():
            edges = materialize(
                (star_op(edges, neighbourhoods) if star_op else edges).distinct(),
                "edges",
            )
            neighbourhoods = _summarize_neighbourhoods(edges)
        needs_large_star, needs_small_star = neighbourhoods.selectExpr(
            "bool_or(below > 0 AND above > 0)", "bool_or(below > 1)"
        ).first()
        if not needs_large_star and not needs_small_star:
            break
        star_op = (
            _large_star
            if needs_large_star and not (needs_small_star and star_op is _large_star)
            else _small_star
        )
    roots = edges.select(col("high").alias(node_col), col("low").alias("component"))
    return nodes.join(broadcast_if_small(roots), node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def with_degrees(edges: DataFrame, *node_cols: str) -> DataFrame:
    """Add `<node_col>_degree`, the edge count per node, to the materialized `edges` for each of `node_cols`."""
    result = edges
    for node_col in node_cols:
        degrees = materialize(
            edges.groupBy(node_col).agg(count("*").alias("row_count")), "degrees"
        )
        result = counted_lookup(
            result, degrees.withColumn(f"{node_col}_degree", col("row_count")), node_col
        )
    return result


def page_rank(
    senders: DataFrame,
    receivers: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in `senders`, on a graph defined by hubs. Scores sum to 1.

    Both DataFrames hold distinct (`node`, `hub`) rows, and every receiver must also be a sender. Each sender
    of a hub has an edge to every other node that receives from it. Contributions are summed per hub and
    distributed to its receivers, minus each node's own contribution, so the edges are never materialized.

    A dangling node (one with no outgoing edges) spreads its score over all nodes. Each score is therefore the
    amount `received` along edges plus a uniform base score: the remaining probability mass, divided evenly.

    During iteration, nodes and hubs are keyed by the ID of their first row, which is more compact than the name.
    """
    receivers = apply_bloom_filter(receivers, senders, ["hub"])
    roles = senders.withColumn("sends", lit(True)).unionByName(
        receivers.withColumn("sends", lit(False))
    )
    sends = bool_or("sends").alias("sends")
    receives = count_if(~col("sends")).alias("receives")
    roles = roles.groupBy("node", "hub").agg(sends, receives)
    roles = materialize(
        roles.withColumn("number", monotonically_increasing_id()), "roles"
    )
    hub_aggregates = (
        F.sum("receives").alias("audience"),
        bool_or("sends").alias("is_fed"),
        F.min("number").alias("first"),
    )
    roles = (
        with_group_aggregates(roles, "hub", *hub_aggregates)
        .filter("is_fed")
        .withColumn("hub", col("first"))
    )
    roles = materialize(roles.drop("first").withColumnRenamed("node", "name"), "roles")

    has_other_receivers = col("audience") > col("receives")
    nodes = (
        roles.filter("sends")
        .groupBy("name")
        .agg(
            F.min("number").alias("node"),
            F.sum(col("audience") - col("receives")).alias("edges"),
            count_if(has_other_receivers & (col("receives") > 0)).alias("echoes"),
            count_if(has_other_receivers).alias("row_count"),
        )
    )
    node_lookup = materialize(nodes, "nodes")
    active_roles = roles.filter(has_other_receivers | (col("receives") > 0))
    roles_with_ids = counted_lookup(
        active_roles, node_lookup.select("name", "node", "row_count"), "name"
    )
    roles = materialize(
        roles_with_ids.select("node", "hub", "sends", "receives", "audience"), "roles"
    )
    sender_roles = roles.filter(col("sends") & has_other_receivers)
    receiver_roles = roles.filter("receives > 0")

    nodes = node_lookup.drop("name").withColumn("received", lit(0.0))
    num_nodes = max(nodes.count(), 1)
    base_score = 1 / num_nodes
    scratch = IterationScratchSpace(nodes.sparkSession)
    for _ in range(iterations):
        edge_contrib = coalesce(
            try_divide(damping * (col("received") + base_score), "edges"), lit(0.0)
        )
        with scratch.step():
            outgoing = counted_lookup(
                sender_roles,
                nodes.select("node", "row_count", edge_contrib.alias("sent")),
                "node",
            )
            hub_totals = outgoing.groupBy("hub").agg(
                F.sum("sent").alias("sent"), F.max("audience").alias("row_count")
            )
            incoming = counted_lookup(
                receiver_roles, materialize(hub_totals, "hubs"), "hub"
            )
            node_totals = incoming.groupBy("node").agg(F.sum("sent").alias("gathered"))
            received = coalesce("gathered", lit(0.0)) - col("echoes") * edge_contrib
            updated = (
                nodes.join(node_totals, "node", "left")
                .withColumn("received", received)
                .drop("gathered")
            )
            nodes = materialize(updated, "scores")
        base_score = (1 - (nodes.agg(F.sum("received")).first()[0] or 0.0)) / num_nodes
    named_nodes = nodes.join(node_lookup.select("node", "name").hint("merge"), "node")
    return named_nodes.select(
        col("name").alias("node"), (col("received") + base_score).alias("score")
    )


def bipartite_core(
    edges: DataFrame, left_col: str, right_col: str, min_degree: int
) -> DataFrame:
    """Return the k-core: the largest edge set in which every node on either side has at least `min_degree` edges.

    Lower-degree nodes are pruned until none remain, with no iteration limit. The edges are materialized
    once. Each iteration follows only the edges of newly pruned nodes and decrements their neighbours' degrees.
    """

    def build_node_key(node_col: str) -> Column:
        return struct(
            *(
                when(lit(node_col == name), col(name)).alias(name)
                for name in (left_col, right_col)
            )
        )

    edges = materialize(edges, "edges")
    both_directions = stack(
        lit(2),
        build_node_key(left_col),
        build_node_key(right_col),
        build_node_key(right_col),
        build_node_key(left_col),
    )
    directed_edges = edges.select(both_directions.alias("node", "neighbour"))
    scratch = IterationScratchSpace(edges.sparkSession)
    with scratch.step():
        degrees = materialize(
            directed_edges.groupBy("node").agg(count("*").alias("degree")), "degrees"
        )
    while not (pruned_nodes := degrees.filter(col("degree") < min_degree)).isEmpty():
        pruned_edges = skew_aware_join(
            directed_edges, pruned_nodes.select("node"), "node", "left_semi"
        )
        decrements = pruned_edges.groupBy(col("neighbour").alias("node")).agg(
            count("*").alias("lost")
        )
        remaining_nodes = degrees.filter(col("degree") >= min_degree).join(
            decrements, "node", "left"
        )
        with scratch.step():
            degrees = materialize(
                remaining_nodes.selectExpr(
                    "node", "degree - coalesce(lost, 0) AS degree"
                ),
                "degrees",
            )
    for node_col in left_col, right_col:
        edges = skew_aware_join(
            edges,
            degrees.select(col("node")[node_col].alias(node_col)).dropna(),
            node_col,
            "left_semi",
        )
    return edges
