"""Leader-follower analysis of short openings. `openings` has the columns `holder`, `isin` and `opened_on`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from shortbook.operators.graphs import page_rank
from shortbook.operators.joins import tiled_join
from shortbook.operators.positions import SERIES_KEY
from shortbook.scratch import materialize

FOLLOW_WINDOW_DAYS = 7


def _with_follow_window(openings: DataFrame, window_days: int) -> DataFrame:
    """Add `reach`: the number of days until the holder's next opening in the security, capped at `window_days`."""
    days_to_next = datediff(
        lead("opened_on").over(Window.partitionBy(*SERIES_KEY).orderBy("opened_on")),
        "opened_on",
    )
    return materialize(
        openings.withColumn("reach", least(days_to_next, lit(window_days))), "openings"
    )


def _get_leaders_and_followers(openings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return leaders for each day of their follow window and followers on their opening day, keyed by `isin` and `day`."""
    leaders = openings.withColumn("lag", explode(sequence(lit(1), "reach"))).select(
        "isin",
        date_add("opened_on", "lag").alias("day"),
        col("holder").alias("leader"),
        "lag",
    )
    return leaders, openings.select(
        "isin", col("opened_on").alias("day"), col("holder").alias("follower")
    )


def _aggregate_follower_pairs(openings: DataFrame) -> DataFrame:
    leaders, followers = _get_leaders_and_followers(openings)
    return (
        tiled_join(leaders, followers, ["isin", "day"])
        .filter(col("leader") != col("follower"))
        .groupBy("leader", "follower")
        .agg(
            count("*").alias("follow_count"),
            count_distinct("isin").alias("isin_count"),
            avg("lag").alias("mean_lag_days"),
        )
    )


def find_follower_pairs(
    openings: DataFrame, window_days: int = FOLLOW_WINDOW_DAYS
) -> DataFrame:
    """Compute how often and how soon a follower shorted the same security 1 to `window_days` days after a leader.

    The range join is expressed as an equi-join on the follower's opening day, so no out-of-range
    pairs are generated and then filtered out.
    """
    return _aggregate_follower_pairs(_with_follow_window(openings, window_days))


def rank_holders_by_influence(
    openings: DataFrame, window_days: int = FOLLOW_WINDOW_DAYS
) -> DataFrame:
    """Compute each holder's follower count and PageRank `score` in the follower-to-leader graph.

    Scores propagate through (`isin`, `day`) hubs. Holder pairs are generated only once, to count followers.
    """
    openings = _with_follow_window(openings, window_days)
    leaders, followers = _get_leaders_and_followers(openings)
    hub = struct("isin", "day").alias("hub")
    scores = page_rank(
        senders=followers.select(col("follower").alias("node"), hub),
        receivers=leaders.select(col("leader").alias("node"), hub),
    )
    pairs_by_leader = _aggregate_follower_pairs(openings).groupBy(
        col("leader").alias("node")
    )
    follower_counts = pairs_by_leader.agg(count("*").alias("follower_count"))
    return (
        scores.join(follower_counts, "node", "left")
        .fillna({"follower_count": 0})
        .withColumnRenamed("node", "holder")
    )
