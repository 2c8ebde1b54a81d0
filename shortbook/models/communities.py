"""Community detection for holders that short the same securities.

Holders and securities are both assigned community labels to increase the bipartite modularity of
Barber (2007): the fraction of holdings within a community, minus the fraction expected by chance.
Labels propagate along holder-security edges, so holder pairs are never generated, and the
expected-value term discounts securities that everybody shorts.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, struct, xxhash64

from shortbook.functions.numbers import TOLERANCE
from shortbook.operators.graphs import with_degrees
from shortbook.operators.joins import counted_lookup, with_group_aggregates
from shortbook.scratch import IterationScratchSpace, materialize

# Broadcasts go through the driver and each iteration runs nine lookups, so use much lower broadcast limits than usual.
_iterative_lookup = partial(counted_lookup, busiest_keys=1_000, most_bytes=256 * 1024)


class Communities(NamedTuple):
    """Community assignments (`holder`, `label`, `degree`) and their modularity."""

    members: DataFrame
    modularity: float


def with_labels(
    holdings: DataFrame,
    node_col: str,
    node_labels: DataFrame,
    output_col: str = "label",
) -> DataFrame:
    """Add a label to each holding by joining the materialized `node_labels` on `node_col`."""
    labels = node_labels.select(
        node_col, col("label").alias(output_col), col("degree").alias("row_count")
    )
    return _iterative_lookup(holdings, labels, node_col)


def with_volumes(df: DataFrame, node_labels: DataFrame) -> DataFrame:
    """Add the `volume` of each row's `label`: the total degree of the nodes with that label."""
    volumes = materialize(
        node_labels.groupBy("label").agg(F.sum("degree").alias("volume")), "volumes"
    )
    return _iterative_lookup(
        df, volumes.withColumn("row_count", col("volume")), "label"
    )


def _select_best_labels(
    holdings: DataFrame, node_col: str, neighbour_labels: DataFrame, num_edges: int
) -> DataFrame:
    """For each node in `node_col`, select the neighbouring label with the highest modularity `gain`."""
    (neighbour_col,) = {"holder", "isin"} - {node_col}
    label_counts = (
        with_labels(holdings, neighbour_col, neighbour_labels)
        .groupBy(node_col, f"{node_col}_degree", "label")
        .count()
    )
    gain = col("count") - col(f"{node_col}_degree") * (col("volume") / num_edges)
    best_labels = (
        with_volumes(label_counts, neighbour_labels)
        .groupBy(node_col, col(f"{node_col}_degree").alias("degree"))
        .agg(F.max(struct(gain.alias("gain"), "label")).alias("best"))
    )
    return materialize(
        best_labels.select(node_col, "degree", "best.*"), f"{node_col}-labels"
    )


def _compute_community_totals(holders: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute `totals` per `label`: holder degrees `of_holders`, security degrees `in_securities` and their sum `size`."""
    degrees = holders.withColumnRenamed("degree", "of_holders").unionByName(
        securities.withColumnRenamed("degree", "in_securities"),
        allowMissingColumns=True,
    )
    degree_sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("of_holders", "in_securities")
    ]
    size = (col("of_holders") + col("in_securities")).alias("size")
    totals = struct(size, "label", "of_holders", "in_securities")
    return materialize(
        degrees.groupBy("label")
        .agg(*degree_sums)
        .select("label", totals.alias("totals"), size),
        "totals",
    )


def _merge_labels(
    holdings: DataFrame, holders: DataFrame, securities: DataFrame, num_edges: int
) -> DataFrame:
    """Return the security labels after merging each community into its best candidate, if that one is larger.

    Single-node moves alone get stuck in a fragmented local optimum, where no individual move improves modularity.
    """
    community_edges = (
        with_labels(
            with_labels(holdings, "holder", holders, "a"), "isin", securities, "b"
        )
        .filter(col("a") != col("b"))
        .select(stack(lit(2), "a", "b", "b", "a").alias("label", "partner"))
        .groupBy("label", "partner")
        .count()
    )
    totals = _compute_community_totals(holders, securities)
    source = col("own")
    target = col("other")
    expected_edges = source.of_holders * (
        target.in_securities / num_edges
    ) + target.of_holders * (source.in_securities / num_edges)
    candidate = struct(
        (col("count") - expected_edges).alias("gain"),
        (target > source).alias("is_larger"),
        "partner",
    )
    for join_key, totals_col in ("label", "own"), ("partner", "other"):
        community_edges = _iterative_lookup(
            community_edges, totals.toDF(join_key, totals_col, "row_count"), join_key
        )
    merges = (
        community_edges.groupBy("label")
        .agg(F.max(candidate).alias("best"), F.max("own.size").alias("row_count"))
        .filter((col("best.gain") > 0) & col("best.is_larger"))
    )
    merged = _iterative_lookup(securities, materialize(merges, "moves"), "label")
    return materialize(
        merged.select(
            "isin", "degree", coalesce("best.partner", "label").alias("label")
        ),
        "merged",
    )


def find_communities(holdings: DataFrame) -> Communities:
    """Detect holder communities from distinct (`holder`, `isin`) rows, iterating until modularity stops improving."""
    holdings = materialize(
        with_degrees(materialize(holdings, "pairs"), "holder", "isin"), "holdings"
    )
    num_edges = max(holdings.count(), 1)
    initial_labels = holdings.select(
        "holder",
        col("holder_degree").alias("degree"),
        xxhash64("holder").alias("label"),
    )
    scratch = IterationScratchSpace(holdings.sparkSession)
    with scratch.step():
        best = Communities(
            materialize(initial_labels.distinct(), "holder-labels"), -1.0
        )
    while True:
        with scratch.step():
            securities = _select_best_labels(holdings, "isin", best.members, num_edges)
            members = _select_best_labels(
                holdings,
                "holder",
                _merge_labels(holdings, best.members, securities, num_edges),
                num_edges,
            )
            modularity = (members.agg(F.sum("gain")).first()[0] or 0.0) / num_edges
            if modularity < best.modularity + TOLERANCE:
                return best._replace(members=materialize(best.members, "communities"))
        best = Communities(members, modularity)


def describe_communities(members: DataFrame) -> DataFrame:
    """Return each holder with its community, named after the highest-degree member, and the community size."""
    top_holder = F.min(struct(-col("degree"), "holder"))["holder"]
    return with_group_aggregates(
        members,
        "label",
        top_holder.alias("community"),
        count("*").alias("community_size"),
    ).select("holder", "community", "community_size", col("degree").alias("isin_count"))
