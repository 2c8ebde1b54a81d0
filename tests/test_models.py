"""Tests for model quality on holdout data and for data leakage. Hand-built rows are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from shortbook.models.candidates import MARKET_WEIGHT, CandidateModel
from shortbook.models.communities import describe_communities, find_communities
from shortbook.models.covering import forecast_covering
from shortbook.models.logistic import fit_logistic_regression, evaluate_predictions
from shortbook.models.name_matching import evaluate_name_matching, score_name_pairs
from shortbook.models.styles import cluster_holder_styles
from shortbook.queries import models
from shortbook.queries.common import HOLDOUT_START
from shortbook.sources.feeds import read_feed
from tests.comparing import assert_same_rows
from tests.made_up import make_df


def test_name_matching_outperforms_name_key_baseline(spark, medium_dir):
    metrics = evaluate_name_matching(
        score_name_pairs(read_feed(spark, medium_dir, "name_reviews"), HOLDOUT_START)
    )
    assert metrics["roc_auc"] > 0.95
    assert metrics["accuracy"] > metrics["name_key_accuracy"] + 0.1


@pytest.mark.parametrize(("rows", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_logistic_regression_predicts_constant_for_empty_or_single_class_data(
    spark, rows, expected
):
    probability = fit_logistic_regression(
        make_df(spark, "signal int, label int", rows), ["signal"], "label"
    )
    assert spark.range(1).select(probability).first()[0] == expected


def test_covering_forecast_exceeds_auc_threshold_on_holdout(spark, medium_dir):
    forecast_df = models.covering_forecast(spark, medium_dir)
    assert (
        evaluate_predictions(forecast_df, "probability", "next_covering")["roc_auc"]
        > 0.7
    )


@pytest.mark.parametrize(
    "positions", [[0.5] * 3, [0.5, 0.5, 0.9], [0.5] * 200 + [0.51, 0.52, 40.0]]
)
def test_style_clustering_with_few_distinct_points_assigns_one_cluster_each(
    spark, positions
):
    rows = [
        (f"H{n}", "DE1", date(2013, 1, 1), position)
        for n, position in enumerate(positions)
    ]
    result_df = cluster_holder_styles(
        make_df(spark, "holder string, isin string, date date, position double", rows)
    )
    assert {(row.cluster, row.median_position) for row in result_df.collect()} == set(
        enumerate(sorted(set(positions)))
    )


def test_style_clustering_raises_when_no_seed_succeeds(spark, monkeypatch):
    monkeypatch.setattr("shortbook.models.styles.SEEDS", ())
    rows = [(f"H{n}", "DE1", date(2013, 1, 1), float(n)) for n in (1, 2)]
    with pytest.raises(RuntimeError, match="filled all 2 clusters"):
        cluster_holder_styles(
            make_df(
                spark, "holder string, isin string, date date, position double", rows
            )
        )


@pytest.fixture(scope="module")
def sectors():
    """Return portfolios for three holder groups that share only one security, plus a holder of nearly all securities."""
    rng = random.Random(4)
    portfolios = {
        f"{sector}{i:02}": {
            "ALL",
            *(f"{sector}-{isin}" for isin in rng.sample(range(8), 4)),
        }
        for sector in "ABC"
        for i in range(15)
    }
    return portfolios | {
        "Z": {f"{sector}-{isin}" for sector in "ABC" for isin in range(7)}
    }


def make_holdings_df(spark, portfolios):
    return make_df(
        spark,
        "holder string, isin string",
        [(holder, isin) for holder in portfolios for isin in portfolios[holder]],
    )


def test_community_detection_recovers_sector_groups(spark, sectors):
    communities = find_communities(make_holdings_df(spark, sectors))
    actual = describe_communities(communities.members).collect()
    assert sorted(row.holder for row in actual) == sorted(sectors)
    assert (
        len({(row.holder[0], row.community) for row in actual if row.holder != "Z"})
        == 3
    )
    assert sorted({row.community: row.community_size for row in actual}.values()) == [
        15,
        15,
        16,
    ]
    assert communities.modularity > 0.4


def test_holder_overlap_is_higher_within_communities_than_across(
    spark, medium_dir, definitions
):
    portfolios = defaultdict(set)
    for row in definitions(medium_dir).rows("position_episodes"):
        portfolios[row["holder"]].add(row["isin"])
    community_by_holder = {
        row.holder: row.community
        for row in models.holder_communities(spark, medium_dir).collect()
    }
    overlaps = defaultdict(list)
    for holder_a in portfolios:
        for holder_b in portfolios.keys() - {holder_a}:
            overlaps[
                community_by_holder[holder_a] == community_by_holder[holder_b]
            ].append(len(portfolios[holder_a] & portfolios[holder_b]))
    assert community_by_holder.keys() == portfolios.keys()
    assert np.mean(overlaps[True]) > 3 * np.mean(overlaps[False])


def test_candidates_match_brute_force_scoring(spark, sectors):
    history_df = make_holdings_df(spark, sectors)
    label_by_holder = {
        row.holder: row.label for row in find_communities(history_df).members.collect()
    }
    market_counts = Counter(isin for isins in sectors.values() for isin in isins)
    expected = []
    for holder, held_isins in sorted(sectors.items()):
        peer_counts = Counter(
            isin
            for peer in sectors
            if label_by_holder[peer] == label_by_holder[holder]
            for isin in sectors[peer]
        )
        scores = {
            isin: (1 - MARKET_WEIGHT) * peer_counts[isin] / peer_counts.total()
            + MARKET_WEIGHT * (market_counts[isin] / market_counts.total())
            for isin in market_counts.keys() - held_isins
        }
        top_candidates = sorted((-score, isin) for isin, score in scores.items())[:10]
        expected += [
            (holder, rank, isin, -score)
            for rank, (score, isin) in enumerate(top_candidates, 1)
        ]
    schema = "holder string, place int, isin string, score double"
    assert_same_rows(
        CandidateModel(history_df).by_community(), make_df(spark, schema, expected)
    )


def test_candidates_outperform_popularity_baseline_on_holdout(
    spark, medium_dir, definitions, caplog
):
    history, holdout_pairs = defaultdict(set), set()
    for row in definitions(medium_dir).rows("position_episodes"):
        if row["opened_on"] < HOLDOUT_START:
            history[row["holder"]].add(row["isin"])
        else:
            holdout_pairs.add((row["holder"], row["isin"]))
    holder_counts = Counter(isin for isins in history.values() for isin in isins)
    ranked_isins = sorted(holder_counts, key=lambda isin: (-holder_counts[isin], isin))
    unheld_isins = {
        holder: [isin for isin in ranked_isins if isin not in held_isins]
        for holder, held_isins in history.items()
    }
    baseline_pairs = {
        (holder, isin) for holder, isins in unheld_isins.items() for isin in isins[:10]
    }

    with caplog.at_level("INFO", "shortbook"):
        predicted_pairs = {
            (row.holder, row.isin)
            for row in models.next_short_candidates(spark, medium_dir).collect()
        }
    assert len(predicted_pairs) == len(baseline_pairs)
    assert len(predicted_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)
    assert (
        f"'hits': {len(predicted_pairs & holdout_pairs)}, 'popularity_hits': {len(baseline_pairs & holdout_pairs)}"
        in caplog.text
    )
