"""Tests for parsing, name resolution and deduplication. All names and identifiers are synthetic."""

from datetime import date

import pytest

from shortbook.analytics.quality import find_suspicious_name_merges
from shortbook.operators.cleaning import parse_disclosures, get_rejected_disclosures
from shortbook.operators.holders import build_holder_name_map
from shortbook.plans.derivation import IncrementalLoad
from shortbook.plans.inputs import Feeds
from shortbook.queries import disclosures
from shortbook.warehouse.layouts import HOLDERS
from tests.made_up import make_filing, make_df


def get_resolved_names(spark, counts, **options):
    name_counts_df = make_df(
        spark, "org_name string, row_count bigint", list(counts.items())
    )
    return {
        row.resolved_name
        for row in build_holder_name_map(name_counts_df, **options).collect()
    }


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({"Gamma One": 3, "Gamma Two": 2}, {"Gamma One", "Gamma Two"}),
        ({"Gamma One": 3, "Gamma Two": 2, "Gamma Twoo": 1}, {"Gamma One"}),
        ({"Omega A": 2, "OMEGA A": 2, "Omega B": 3, "Omega C": 1}, {"Omega B"}),
        ({"Sigma B": 1, "Sigma A": 1}, {"Sigma A"}),
        ({"Beta Societe": 2, "BETA SOCIETE": 2}, {"BETA SOCIETE"}),
        ({"AB": 1, "ABC": 4}, {"AB", "ABC"}),
    ],
)
def test_resolves_variants_to_canonical_names(spark, counts, expected):
    assert get_resolved_names(spark, counts) == expected


def test_prefix_rule_can_be_disabled(spark):
    counts = {"Gamma One": 3, "GAMMA ONE": 1, "Gamma Two": 1}
    assert get_resolved_names(spark, counts, prefix_rule=False) == {
        "Gamma One",
        "Gamma Two",
    }


def test_flags_merged_names_differing_by_more_than_typo_and_legal_form(spark):
    counts = {
        "Gamma One Ltd.": 9,
        "Gamma Onne Limited": 1,
        "Gamma Partners": 3,
        "GAMMA PARTNERS": 2,
        "Other": 1,
    }
    name_map_df = build_holder_name_map(
        make_df(spark, "org_name string, row_count bigint", list(counts.items()))
    )
    assert find_suspicious_name_merges(name_map_df).collect() == [
        ("Gamma Partners", "Gamma One Ltd.", 5, 6)
    ]


def test_incremental_load_matches_existing_keys_without_merging_new_variants(spark):
    names = (
        "alpha capital lp",
        "ALPHA CAPITAL LP",
        "Alpha Capitol LP",
        "Delta Fund",
        "DELTA FUND",
    )
    raw_df = make_df(
        spark,
        "disclosures",
        [make_filing(name, "DE1", "0,5", date(2020, 1, 9)) for name in names],
    )
    existing_rows = [
        (4, "Alpha Capital, L.P.", "alphacapitallp"),
        (9, "ALPHA CAPITAL LP", "alphacapitallp"),
    ]
    holders_df = make_df(
        spark, "id_holder bigint, org_name string, clr_name string", existing_rows
    )
    incremental_load = IncrementalLoad(
        Feeds(spark, {"disclosures": raw_df}.get),
        date(2020, 1, 10),
        {HOLDERS: holders_df},
        date(2020, 1, 8),
    )

    assert {
        row.org_name: tuple(row[1:])
        for row in incremental_load.names.filter("match_kind <> 'new'").collect()
    } == {
        "alpha capital lp": ("key", 4, "Alpha Capital, L.P."),
        "ALPHA CAPITAL LP": ("exact", 9, "ALPHA CAPITAL LP"),
    }
    assert sorted(incremental_load.new_holders.collect()) == [
        (10, "Alpha Capitol LP", "alphacapitollp", "alpha"),
        (11, "DELTA FUND", "deltafund", "delta"),
        (12, "Delta Fund", "deltafund", "delta"),
    ]
