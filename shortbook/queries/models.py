"""Queries that fit models. Evaluation metrics are written to `run_measures` and the Python log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shortbook.analytics.episodes import get_episode_openings
from shortbook.models import covering
from shortbook.models.candidates import CandidateModel, count_hits
from shortbook.models.communities import describe_communities, find_communities
from shortbook.models.logistic import evaluate_predictions
from shortbook.models.name_matching import evaluate_name_matching, score_name_pairs
from shortbook.models.styles import cluster_holder_styles
from shortbook.operators.positions import SERIES_KEY
from shortbook.queries.common import (
    HOLDOUT_START,
    REPORT_END,
    build_initial_load,
    create_scratch_warehouse,
)
from shortbook.scratch import materialize
from shortbook.session import run_concurrently
from shortbook.sources.feeds import read_feed


def holder_match_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Train a holder name matching model on labelled pairs and score the newer holdout pairs."""
    scored_df = score_name_pairs(read_feed(spark, data_dir, "name_reviews"), cutoff)
    create_scratch_warehouse(spark).report(
        "name-matching", evaluate_name_matching(scored_df)
    )
    return scored_df.select("review_id", "score", "is_match")


def covering_forecast(
    spark: SparkSession,
    data_dir: str,
    end: date = REPORT_END,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the probability that a holder's next disclosure on an open position reduces it."""
    forecast_df = covering.forecast_covering(
        build_initial_load(spark, data_dir, end).spans, cutoff
    )
    create_scratch_warehouse(spark).report(
        "covering-forecast",
        evaluate_predictions(forecast_df, "probability", "next_covering"),
    )
    return forecast_df


def holder_style_clusters(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Cluster holders into four styles by the frequency, breadth and size of their short positions."""
    return cluster_holder_styles(build_initial_load(spark, data_dir, end).spans)


def holder_communities(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Group all holders that have opened a short into communities that tend to short the same securities."""
    communities = find_communities(
        get_episode_openings(build_initial_load(spark, data_dir, end).spans)
        .select(*SERIES_KEY)
        .distinct()
    )
    create_scratch_warehouse(spark).report(
        "communities", {"modularity": communities.modularity}
    )
    return describe_communities(communities.members)


def next_short_candidates(
    spark: SparkSession,
    data_dir: str,
    end: date = REPORT_END,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict the ten securities each holder is most likely to short next, training on data before `cutoff`."""
    openings_df = get_episode_openings(build_initial_load(spark, data_dir, end).spans)
    pairs_df = materialize(
        openings_df.groupBy(*SERIES_KEY).agg(
            (F.min("opened_on") < cutoff).alias("is_history")
        ),
        "pairs",
    )
    model = CandidateModel(pairs_df.filter("is_history").select(*SERIES_KEY))
    holdout_df = pairs_df.filter(~col("is_history"))
    candidates_df, baseline_hits = run_concurrently(
        spark,
        lambda: materialize(model.by_community(), "candidates"),
        lambda: count_hits(model.by_popularity(), holdout_df),
    )
    create_scratch_warehouse(spark).report(
        "candidates",
        {
            "hits": count_hits(candidates_df, holdout_df),
            "popularity_hits": baseline_hits,
        },
    )
    return candidates_df
