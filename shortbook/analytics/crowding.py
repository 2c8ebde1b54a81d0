"""Overlap and similarity between holders that are short the same securities.

`holdings` has one row per `holder` and `isin`. The data is skewed: a crowded security can have a
large share of all holders, so a naive self-join on `isin` is avoided.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least, struct

from shortbook.functions.numbers import TOLERANCE
from shortbook.operators.graphs import bipartite_core, with_degrees
from shortbook.operators.joins import skew_aware_join, tiled_join
from shortbook.operators.numbering import add_group_row_numbers
from shortbook.operators.positions import SERIES_KEY
from shortbook.scratch import materialize


def _expand_holding_pairs(
    crowded_holdings: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Pair each crowded holding with every `other` security of the same holder that has multiple holders."""
    other_holdings = holdings.filter(col("isin_degree") > 1).select(
        "holder", col("isin").alias("other")
    )
    return tiled_join(crowded_holdings, other_holdings, ["holder"]).filter(
        col("isin") != col("other")
    )


def _find_high_overlap_securities(holding_pairs: DataFrame) -> DataFrame:
    """Return securities for which the average pair of holders shares more than one other security."""
    group_size = col("count").cast("double")
    degree = F.max("isin_degree").cast("double")
    pair_counts = holding_pairs.groupBy("isin", "isin_degree", "other").count()
    securities = pair_counts.groupBy("isin").agg(
        (F.sum(group_size * (group_size - 1)) > degree * degree).alias("is_tight")
    )
    return materialize(securities.filter("is_tight").select("isin"), "tightly-knit")


def _find_shared_holdings(holdings: DataFrame) -> DataFrame:
    """Return (`isin`, `a`, `b`) holding pairs, complete for all holder pairs that share at least two securities.

    Each holding is expanded from its lower-degree endpoint, as in the four-cycle search of Chiba and
    Nishizeki (1985). If the security's degree is at most the holder's, the holding is joined directly
    on `isin`. Otherwise it is paired with each of the holder's other securities and joined on both,
    so every match shares at least two. The direct join is still used where the two-security join
    would produce more rows.
    """
    holdings = materialize(with_degrees(holdings, *SERIES_KEY), "holdings")
    holding_struct = struct(
        "holder",
        *(name for name in holdings.columns if name not in (*SERIES_KEY, "isin_degree"))
    )
    is_crowded = col("isin_degree") > col("holder_degree")
    crowded = holdings.filter(is_crowded)
    high_overlap = _find_high_overlap_securities(
        _expand_holding_pairs(crowded.select(*SERIES_KEY, "isin_degree"), holdings)
    )
    direct_holdings = holdings.filter(~is_crowded).unionByName(
        skew_aware_join(crowded, high_overlap, "isin", "left_semi")
    )
    holding_pairs = materialize(
        _expand_holding_pairs(
            skew_aware_join(crowded, high_overlap, "isin", "left_anti"), holdings
        ),
        "double-holdings",
    )

    def join_holdings(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        joined = tiled_join(
            left.select(*join_keys, holding_struct.alias("a")),
            right.select(*join_keys, holding_struct.alias("b")),
            join_keys,
        )
        return joined.select("isin", "a", "b")

    holder_a = col("a.holder")
    holder_b = col("b.holder")
    return (
        join_holdings(direct_holdings, holdings, "isin")
        .filter(holder_a != holder_b)
        .union(
            join_holdings(holding_pairs, holding_pairs, "isin", "other").filter(
                holder_a < holder_b
            )
        )
        .select("isin", least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def holder_overlap(open_positions: DataFrame) -> DataFrame:
    """Compute overlap metrics for all pairs of holders that share at least two securities."""
    holdings = materialize(
        open_positions.select(*SERIES_KEY, "position"), "open-positions"
    )
    shared_count = count("*")
    union_count = F.max(col("a.holder_degree") + col("b.holder_degree")) - shared_count
    pairs = _find_shared_holdings(holdings).groupBy(
        col("a.holder").alias("holder_a"), col("b.holder").alias("holder_b")
    )
    overlaps = pairs.agg(
        shared_count.alias("shared_count"),
        (shared_count / union_count).alias("jaccard"),
        F.sum(least("a.position", "b.position")).alias("shared_position"),
    )
    return overlaps.filter(col("shared_count") >= 2)


def similar_holders(
    holdings: DataFrame, threshold: float = 0.5, min_size: int = 3
) -> DataFrame:
    """Return pairs of holders with at least `min_size` securities each and a Jaccard similarity of at least `threshold`.

    Uses prefix filtering: a holder that must share n securities to qualify still shares two after its
    n - 2 most crowded ones are dropped. Candidates are generated from these prefixes and verified against
    the full sets. The result is exact and, unlike MinHash, a crowded security does not create a skewed bucket.
    """
    if 2 * min_size * threshold / (1 + threshold) <= 1:
        raise ValueError(
            "threshold and min_size must together require at least two shared securities"
        )
    eligible = with_degrees(materialize(holdings, "holdings"), *SERIES_KEY).filter(
        col("holder_degree") >= min_size
    )
    ranked = add_group_row_numbers(
        eligible.drop("holder_degree"), "holder", ["isin_degree", "isin"]
    )
    ranked = materialize(
        ranked.select(*SERIES_KEY, "place", col("group_size").alias("size")),
        "ranked-holdings",
    )

    size = col("size")
    min_overlap = ceil(
        greatest(size * threshold, (size + min_size) * threshold / (1 + threshold))
        - TOLERANCE
    )
    prefixes = ranked.filter(col("place") < size - min_overlap + 2).drop("place")
    smaller, larger = (
        select_fn(struct("a.size", "a.holder"), struct("b.size", "b.holder"))
        for select_fn in (least, greatest)
    )
    candidates = (
        _find_shared_holdings(prefixes)
        .groupBy(smaller.alias("smaller"), larger.alias("larger"))
        .count()
        .filter(
            (col("count") >= 2)
            & (col("smaller.size") / col("larger.size") >= threshold)
        )
        .select(
            col("smaller.holder").alias("holder"),
            col("larger.holder").alias("partner"),
            (col("smaller.size") + col("larger.size")).alias("sizes"),
        )
    )
    partner_holdings = ranked.select(col("holder").alias("partner"), "isin")
    shared_count = count("*")
    return (
        tiled_join(
            materialize(candidates, "candidates"),
            ranked.select(*SERIES_KEY),
            ["holder"],
        )
        .join(partner_holdings, ["partner", "isin"], "left_semi")
        .groupBy(
            least("holder", "partner").alias("holder_a"),
            greatest("holder", "partner").alias("holder_b"),
        )
        .agg(
            shared_count.alias("shared_count"),
            (shared_count / (F.max("sizes") - shared_count)).alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
    )


def find_crowded_core(open_positions: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the open positions in the k-core of the bipartite holder-security graph, with k = `min_degree`."""
    core = bipartite_core(
        open_positions.select(*SERIES_KEY, "position"), *SERIES_KEY, min_degree
    )
    return with_degrees(core, *SERIES_KEY).select(
        *SERIES_KEY, "position", "holder_degree", "isin_degree"
    )
