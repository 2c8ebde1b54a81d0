"""Entity resolution: group name variants by holder and ISINs by company."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    substring,
    when,
    xxhash64,
)

from shortbook.functions.names import name_key
from shortbook.operators.graphs import (
    connected_components,
    build_group_edges,
    with_degrees,
)
from shortbook.operators.holders import canonical_by_key, count_normalized_spellings
from shortbook.operators.issuers import lookup_tickers
from shortbook.operators.joins import (
    counted_lookup,
    skew_aware_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from shortbook.operators.numbering import add_sequential_ids
from shortbook.operators.transliteration import ALTERNATE_ROMANIZATIONS, transliterate
from shortbook.scratch import materialize

# For shorter name keys, a single edit too often matches a different firm.
MIN_TYPO_LENGTH = 8


def _edit_variant(key: Column, edit: Column) -> Column:
    """Apply `edit` to `key`: 0 leaves it unchanged, n deletes the n-th character, and -n swaps it with the next."""
    return (
        when(edit > 0, overlay(key, lit(""), edit, 1))
        .when(edit < 0, overlay(key, reverse(substring(key, -edit, 2)), -edit, 2))
        .otherwise(key)
    )


def _build_typo_edges(keys: DataFrame) -> DataFrame:
    """Build edges between the `id`s of keys that are one insertion, deletion, substitution or transposition apart.

    Two keys match if one is an edit variant of the other, or if they are equal after deleting the
    character at the same index, so no pairwise comparison is needed. Variants are matched by hash
    first to keep long names out of the shuffle; the few matches are then verified on the full text.
    """
    key, edit = col("clr_name"), col("edit")
    all_edits = sequence(1 - length(key), length(key))
    edits = keys.repartition(get_shuffle_partitions(keys), "id").withColumn(
        "edit", explode(all_edits)
    )
    is_redundant_swap = (edit < 0) & (
        substring(key, -edit, 1) <= substring(key, 1 - edit, 1)
    )
    hashed = edits.filter(~is_redundant_swap).select(
        "id", "edit", xxhash64(_edit_variant(key, edit)).alias("hash")
    )
    hashed = materialize(hashed, "variants")

    aggregates = count("*").alias("row_count"), (F.min("id") < F.max("id")).alias(
        "is_shared"
    )
    shared_hashes = materialize(
        hashed.groupBy("hash").agg(*aggregates).filter("is_shared"), "shared-hashes"
    )
    candidates = (
        counted_lookup(hashed, shared_hashes, "hash")
        .filter("is_shared")
        .join(keys, "id")
    )
    variants = materialize(
        candidates.select("id", "edit", _edit_variant(key, edit).alias("text")),
        "shared-variants",
    )

    original_keys = variants.filter(edit == 0).select(col("id").alias("b"), "text")
    variant_to_key_edges = (
        variants.filter(edit != 0)
        .join(original_keys, "text")
        .select(col("id").alias("a"), "b")
    )
    return variant_to_key_edges.union(
        build_group_edges(variants.filter(edit > 0), "id", "edit", "text")
    )


def cluster_holder_names(
    holders: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Cluster distinct holders by equal name keys and transitive typo matches, adding each cluster's minimum name and size."""
    names = materialize(
        holders.select("holder")
        .distinct()
        .withColumn("clr_name", name_key(col("holder"))),
        "names",
    )
    key_stats = names.groupBy("clr_name").agg(
        F.min("holder").alias("lowest"), count("*").alias("holders")
    )
    keys = add_sequential_ids(key_stats, ["clr_name"], "id")
    edges = _build_typo_edges(
        keys.filter(length("clr_name") >= min_length).select("id", "clr_name")
    )
    components = materialize(connected_components(keys, "id", edges), "linked-keys")
    aggregates = F.min("lowest").alias("cluster_name"), F.sum("holders").alias(
        "cluster_size"
    )
    clustered = with_group_aggregates(
        components, "component", *aggregates
    ).withColumnRenamed("holders", "row_count")
    cluster_lookup = materialize(
        clustered.select("clr_name", "row_count", "cluster_name", "cluster_size"),
        "clusters",
    )
    return counted_lookup(names, cluster_lookup, "clr_name").select(
        "holder", "clr_name", "cluster_name", "cluster_size"
    )


def group_security_families(disclosures: DataFrame, directory: DataFrame) -> DataFrame:
    """Group disclosed ISINs into families linked by ticker or issuer name, adding each family's minimum ISIN and size."""
    issuer_names = disclosures.select("isin", "issuer").distinct()
    issuer_keys = materialize(
        issuer_names.select("isin", name_key(col("issuer")).alias("issuer_key")),
        "issuer-keys",
    )
    securities = lookup_tickers(issuer_keys.select("isin").distinct(), directory)
    name_edges = build_group_edges(
        issuer_keys.filter(col("issuer_key") != ""), "isin", "issuer_key"
    )
    ticker_edges = build_group_edges(
        securities.dropna(subset="ticker"), "isin", "ticker"
    )
    families = connected_components(
        issuer_keys.select("isin").distinct(), "isin", name_edges.union(ticker_edges)
    )
    with_sizes = with_degrees(materialize(families, "families"), "component")
    return with_sizes.select("isin", "component", "component_degree").toDF(
        "isin", "family_isin", "family_size"
    )


def match_across_scripts(spellings: DataFrame) -> DataFrame:
    """Transliterate each raw spelling to ASCII and match it to the most frequent Latin spelling with the same name key.

    If there is no match, fall back to the keys of the alternate romanizations, in order.
    """
    romanized = spellings.join(
        transliterate(spellings, "org_name"), "org_name"
    ).withColumns(
        {
            "clr_name": name_key(col("ascii_name")),
            "transliterated": col("ascii_name") != col("org_name"),
        }
    )
    romanized = materialize(romanized, "ascii-names")
    latin_names = materialize(
        canonical_by_key(
            count_normalized_spellings(romanized.filter(~col("transliterated")))
        ),
        "latin-names",
    )
    alternate_keys = (
        name_key(get("other_names", i)) for i in range(len(ALTERNATE_ROMANIZATIONS))
    )
    matched = romanized.withColumn("latin_name", lit(None))
    for key in col("clr_name"), *alternate_keys:
        joined = skew_aware_join(
            matched.withColumn("key", key),
            latin_names.selectExpr("clr_name AS key", "key_name"),
            "key",
        )
        matched = joined.withColumn(
            "latin_name", coalesce("latin_name", "key_name")
        ).drop("key_name")
    return matched.select(
        "raw_name",
        "ascii_name",
        "clr_name",
        "transliterated",
        "latin_name",
        "row_count",
    )
