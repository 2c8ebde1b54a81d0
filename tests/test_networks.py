"""Tests comparing graph algorithms and pair searches with brute-force results on synthetic graphs and names."""

import random
from datetime import date
from itertools import combinations

import pytest

from shortbook.analytics.crowding import (
    find_crowded_core,
    holder_overlap,
    similar_holders,
)
from shortbook.analytics.identity import cluster_holder_names, match_across_scripts
from shortbook.operators.graphs import connected_components
from shortbook.operators.holders import count_raw_spellings
from shortbook.queries import networks
from tests.made_up import make_filing, make_df, write_feeds

HOLDING_SCHEMA = "holder string, isin string, position double"


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def key_of(name):
    return "".join(char for char in name.lower() if char not in ",. ")


def are_linked(left, right):
    if left == right or min(len(left), len(right)) < 8:
        return left == right
    first_mismatch = next(
        i for i in range(len(left) + 1) if left[i : i + 1] != right[i : i + 1]
    )
    left, right = left[first_mismatch:], right[first_mismatch:]
    return (
        left[1:] == right[1:]
        or left[1:] == right
        or left == right[1:]
        or left[1::-1] + left[2:] == right
    )


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(
    spark, as_if_large
):
    nodes = random.Random(1).sample(range(700), 700)
    edges = (
        list(zip(nodes[:399], nodes[1:400], strict=True))
        + [(node, nodes[400]) for node in nodes[400:650]] * 2
    )
    nodes_df = make_df(spark, "id int", [(node,) for node in nodes])
    result_df = connected_components(
        nodes_df, "id", make_df(spark, "a int, b int", edges)
    )
    assert sorted(result_df.collect()) == sorted(
        (node, min(component))
        for node, component in reference_components(nodes, edges).items()
    )


def test_name_clustering_links_all_single_edit_types(spark):
    rng = random.Random(2)
    long_name = "very long " * 150
    names = {
        "".join(rng.choices("ab\U0001f600", (5, 5, 2), k=rng.randint(7, 10)))
        for _ in range(260)
    }
    names |= {
        long_name + "end",
        long_name + "edn",
        "x" + long_name + "end",
        long_name + "other",
    }
    names |= {
        "ABC",
        "a.b.c",
        "ABD",
        "...",
        "Капитал Фонд",
        "Кпаитал Фонд",
        "qrstuvwxyz",
        "rstuvwxyzq",
        "qtsruvwxyz",
    }
    clusters = reference_components(
        names,
        [pair for pair in combinations(names, 2) if are_linked(*map(key_of, pair))],
    )
    result_df = cluster_holder_names(
        make_df(spark, "holder string", [(name,) for name in names])
    )
    expected = [
        (name, key_of(name), min(cluster), len(cluster))
        for name, cluster in clusters.items()
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.fixture(scope="module")
def books():
    """Return securities by holder, including a widely held security, diversified holders and a dense cluster."""
    rng = random.Random(3)
    weights = [1 / (rank + 1) for rank in range(30)]
    portfolios = {
        f"H{n:03}": set(rng.choices(range(30), weights, k=rng.randint(1, 12)))
        for n in range(120)
    }
    portfolios |= {f"Circle {n}": {0, *rng.sample(range(30, 37), 5)} for n in range(20)}
    return portfolios | {"Broad": set(range(25)), "Broad too": set(range(8, 30))}


@pytest.fixture
def holdings(spark, books):
    return make_df(
        spark,
        HOLDING_SCHEMA,
        [
            (holder, f"I{isin}", len(holder) / 10)
            for holder in books
            for isin in books[holder]
        ],
    )


def brute_force_overlaps(books):
    for a, b in combinations(sorted(books), 2):
        shared_count = len(books[a] & books[b])
        yield a, b, shared_count, shared_count / len(books[a] | books[b])


def test_holder_overlap_finds_all_pairs_sharing_at_least_two_securities(
    holdings, books, as_if_large
):
    actual = sorted(holder_overlap(holdings).collect())
    assert [row[:4] for row in actual] == [
        pair for pair in brute_force_overlaps(books) if pair[2] >= 2
    ]
    assert [row[4] for row in actual] == pytest.approx(
        [shared_count * min(len(a), len(b)) / 10 for a, b, shared_count, *_ in actual]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_similar_holders_matches_brute_force(holdings, books, threshold):
    eligible_portfolios = {
        holder: isins for holder, isins in books.items() if len(isins) >= 3
    }
    result_df = similar_holders(holdings.drop("position"), threshold)
    assert sorted(result_df.collect()) == [
        pair
        for pair in brute_force_overlaps(eligible_portfolios)
        if pair[3] >= threshold
    ]


def test_crowded_core_handles_cascading_node_removal(spark):
    core_rows = [
        (f"H{holder}", f"I{isin}", 1.0) for holder in range(3) for isin in range(3)
    ]
    chain_rows = [
        (f"H{holder}", f"I{holder - offset}", 1.0)
        for holder in range(3, 8)
        for offset in range(3)
    ]
    assert sorted(
        find_crowded_core(
            make_df(spark, HOLDING_SCHEMA, core_rows + chain_rows)
        ).collect()
    ) == [(*row, 3, 3) for row in core_rows]


def test_non_latin_names_match_their_latin_spellings(spark):
    expected = {
        "Жуков Капитал": ("Zhukov Kapital", "ZHUKOV KAPITAL"),
        "ZHUKOV KAPITAL": ("ZHUKOV KAPITAL", "ZHUKOV KAPITAL"),
        "Müller 資本": ("Muller ziben", "Muller Zi Ben"),
        "Müller Zi Ben": ("Muller Zi Ben", "Muller Zi Ben"),
        "Δέλτα": ("Delta", None),
        "한국": ("hangug", None),
        "\U00013000 Fund \U0001f600": ("U13000 Fund ", None),
    }
    result_df = match_across_scripts(
        count_raw_spellings(
            make_df(spark, "raw_name string", [(name,) for name in expected])
        )
    )
    assert {
        row.raw_name: (row.ascii_name, row.latin_name) for row in result_df.collect()
    } == expected


def test_transliteration_is_context_sensitive(spark, tmp_path):
    expected = {
        "キャピタル": "kyapitaru",
        "きゃひ\u309aたる": "kyapitaru",
        "ニッポン": "nippon",
        "भारत": "bharata",
        "Ευρώπη": "Europe",
        "ΘΕΟΣ": "THEOS",
        "ЖУКОВ": "ZHUKOV",
        "БОРЩ Ж. Жук": "BORSHCH Zh. Zhuk",
    }
    data_dir = write_feeds(
        tmp_path,
        disclosures=[
            make_filing(name, "DE1", "1", date(2013, 1, 2)) for name in expected
        ],
    )
    assert (
        dict(
            row[:2]
            for row in networks.transliterate_all_scripts(spark, data_dir).collect()
        )
        == expected
    )


def test_foreign_holders_match_most_frequent_latin_spelling(spark, tmp_path):
    expected = {
        "Самялев Капитал": "Samialev Kapital",
        "Дежяхев Холдинг": "Deschjachew Cholding",
        "Συμμετοχές": "Summetokhes",
        "Ήβη Κεφάλαια": "Ivi Kefalaia",
        "シャ クレジット": "Sya Kurezitto",
        "ミハケク ストック": None,
    }
    names = [
        *expected,
        *filter(None, expected.values()),
        "Samialev Kapital",
        "SAMIALEV KAPITAL",
    ]
    data_dir = write_feeds(
        tmp_path,
        foreign_disclosures=[
            make_filing(name, "DE1", "1", date(2013, 1, 2)) for name in names
        ],
    )
    actual = (
        networks.foreign_holder_matches(spark, data_dir)
        .filter("transliterated")
        .collect()
    )
    assert {row.raw_name: row.latin_name for row in actual} == expected
