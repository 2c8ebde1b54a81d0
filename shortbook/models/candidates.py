"""Predict which securities a holder will short next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, row_number, sequence

from shortbook.models.communities import find_communities, with_labels, with_volumes
from shortbook.operators.joins import (
    skew_aware_join,
    anti_join_stored,
    get_shuffle_partitions,
)
from shortbook.operators.numbering import add_sequential_ids, add_group_row_numbers
from shortbook.operators.positions import SERIES_KEY
from shortbook.scratch import materialize

# Weight of a security's market-wide popularity; the remainder applies to its popularity in the holder's community.
MARKET_WEIGHT = 0.5


class CandidateModel:
    """Ranks securities for each holder in `history`, the distinct (`holder`, `isin`) pairs seen so far.

    For a holder with n securities, the top k candidates are among the first n + k entries of the
    community and market rankings. Reading only those entries gives the exact top k without
    cross-joining holders and securities.
    """

    def __init__(self, history: DataFrame, top: int = 10):
        self.history = history
        self.top = top
        shares = history.groupBy("isin").agg(
            (count("*") / max(history.count(), 1)).alias("share")
        )
        self.market = add_sequential_ids(
            shares, [desc("share"), "isin"], "place", last=-1
        )

    def by_popularity(self) -> DataFrame:
        """Return each holder's most widely shorted candidates, as a popularity baseline."""
        holders = self.history.groupBy("holder").agg(count("*").alias("degree"))
        return self._best(
            self.leading_entries(
                holders, self.market.withColumnRenamed("share", "score")
            )
        )

    def by_community(self) -> DataFrame:
        """Rank each holder's candidates by a weighted average of their share of shorts in its community and the market."""
        members = find_communities(self.history).members
        market_score = MARKET_WEIGHT * col("share")
        community_score = (1 - MARKET_WEIGHT) * col("count") / col("volume")
        counts = with_volumes(
            with_labels(self.history, "holder", members)
            .groupBy("label", "isin")
            .count(),
            members,
        )
        scored = skew_aware_join(counts, self.market, "isin").withColumn(
            "score", community_score + market_score
        )
        ranked = add_group_row_numbers(
            scored.select("label", "isin", "score"), "label", [desc("score"), "isin"]
        )
        community_candidates = self.leading_entries(members, ranked, "label")
        market_candidates = self.leading_entries(
            members, self.market.withColumn("score", market_score)
        )
        return self._best(community_candidates.union(market_candidates))

    def leading_entries(
        self, holders: DataFrame, ranking: DataFrame, *group_cols: str
    ) -> DataFrame:
        """For each holder, return the `isin` and `score` of the first `degree` + `top` entries in its group's `ranking`.

        Every holder needs the top ranks, which makes them hot keys, so the lookup uses a skew-aware join.
        """
        rank_limit = (holders.agg(F.max("degree")).first()[0] or 0) + self.top
        top_ranked = ranking.filter(col("place") < rank_limit)
        entries = materialize(
            top_ranked.select(*group_cols, "place", "isin", "score"), "entries"
        )
        repartitioned = holders.repartition(get_shuffle_partitions(holders), "holder")
        holder_ranks = repartitioned.withColumn(
            "place", explode(sequence(lit(0), col("degree") + self.top - 1))
        )
        return skew_aware_join(
            holder_ranks, entries, [*group_cols, "place"], "inner"
        ).select(*SERIES_KEY, "score")

    def _best(self, entries: DataFrame) -> DataFrame:
        unseen_entries = anti_join_stored(entries, self.history, SERIES_KEY)
        candidates = unseen_entries.groupBy(*SERIES_KEY).agg(
            F.max("score").alias("score")
        )
        rank = row_number().over(
            Window.partitionBy("holder").orderBy(desc("score"), "isin")
        )
        return candidates.select("holder", rank.alias("place"), "isin", "score").filter(
            col("place") <= self.top
        )


def count_hits(candidates: DataFrame, holdout: DataFrame) -> int:
    """Count the predicted pairs that opened a short in `holdout`, which is not broadcast however well it compresses."""
    return candidates.join(holdout.hint("merge"), list(SERIES_KEY), "left_semi").count()
