"""Entity resolution for holder names.

All matching runs on distinct spellings. The disclosures themselves are scanned twice: once to
count the spellings and once to apply the resolved names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from shortbook.functions.names import fold_name, name_key, name_keys
from shortbook.operators.cleaning import is_blank
from shortbook.operators.joins import (
    counted_lookup,
    skew_aware_join,
    sparse_lookup_join,
)
from shortbook.scratch import materialize


def select_raw_names(raw_df: DataFrame) -> DataFrame:
    """Select every non-blank holder name as `raw_name`, including names on invalid rows."""
    return raw_df.filter(~is_blank("positionsinhaber")).select(
        col("positionsinhaber").alias("raw_name")
    )


def count_raw_spellings(df: DataFrame) -> DataFrame:
    """Return each distinct `raw_name` with its `row_count` and its normalized form `org_name`."""
    counts = df.groupBy("raw_name").agg(count("*").alias("row_count"))
    return counts.withColumn("org_name", fold_name(col("raw_name")))


def count_normalized_spellings(spellings: DataFrame) -> DataFrame:
    """Return each distinct normalized spelling with its match keys and row count, including duplicate rows."""
    return (
        spellings.groupBy("org_name")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumns(name_keys("org_name"))
    )


def _most_frequent_spelling() -> Column:
    """Select a group's most frequent spelling, breaking ties by ascending code-point order."""
    return F.min(struct(-col("row_count"), "org_name"))["org_name"]


def canonical_by_key(counts: DataFrame) -> DataFrame:
    """Return the canonical spelling `key_name` and the number of `spellings` for each `clr_name`."""
    return counts.groupBy("clr_name").agg(
        _most_frequent_spelling().alias("key_name"), count("*").alias("spellings")
    )


def canonical_by_prefix(counts: DataFrame) -> DataFrame:
    """Return the canonical `prefix_name` for each `cut_name` with multiple `spellings`, at least one used only once."""
    has_singleton_variant = (count("*") > 1) & (F.min("row_count") == 1)
    canonical_name = when(has_singleton_variant, _most_frequent_spelling()).alias(
        "prefix_name"
    )
    return (
        counts.groupBy("cut_name")
        .agg(canonical_name, count("*").alias("spellings"))
        .filter(isnotnull("prefix_name"))
    )


def build_holder_name_map(spellings: DataFrame, prefix_rule: bool = True) -> DataFrame:
    """Map each normalized spelling to the `resolved_name` it is stored under in an initial load.

    The prefix rule maps a whole block to one name, even if unrelated firms share the prefix, so it can be
    disabled. Blocks can be very large, so the canonical names are materialized and then joined back.
    """
    counts = count_normalized_spellings(spellings)
    by_key = canonical_by_key(counts).filter("spellings > 1")
    by_prefix = canonical_by_prefix(counts)
    canonical_names = by_key.unionByName(
        by_prefix.filter(lit(prefix_rule)), allowMissingColumns=True
    )
    canonical_names = materialize(
        canonical_names.withColumnRenamed("spellings", "row_count"), "winning-spellings"
    )
    for join_key, canonical_col in ("clr_name", "key_name"), (
        "cut_name",
        "prefix_name",
    ):
        counts = counted_lookup(
            counts,
            canonical_names.select(join_key, canonical_col, "row_count").dropna(),
            join_key,
        )
    name_map = counts.withColumn("key_name", coalesce("key_name", "org_name"))
    return name_map.withColumn("resolved_name", coalesce("prefix_name", "key_name"))


def match_known_holders(
    spellings: DataFrame, holders: DataFrame, seniority: str = "id_holder"
) -> DataFrame:
    """Match each normalized spelling against `holders`, returning `match_kind`, `id_holder` and `resolved_name`.

    `match_kind` is `exact` if the names match, `key` if only the name keys match, and `new` otherwise. Ties
    between matches of the same kind are broken by the lowest value in the `seniority` column, then the lowest name.

    `holders` has about as many keys as there are spellings, or more, so it is never replicated to salt a hot key.
    """
    first_registered = F.min(
        struct(col(seniority).alias("seniority"), "org_name", "id_holder")
    )
    by_name = holders.groupBy("org_name").agg(first_registered.alias("exact"))
    by_key = holders.groupBy("clr_name").agg(first_registered.alias("key"))
    names = (
        spellings.select("org_name")
        .distinct()
        .withColumn("clr_name", name_key(col("org_name")))
    )
    key_counts = names.groupBy("clr_name").agg(count("*").alias("row_count"))
    known_keys = materialize(by_key.join(key_counts, "clr_name"), "holder-keys")
    match = coalesce("exact", "key")
    match_kind = (
        when(col("exact").isNotNull(), "exact")
        .when(col("key").isNotNull(), "key")
        .otherwise("new")
    )
    return counted_lookup(
        names.join(by_name, "org_name", "left"), known_keys, "clr_name"
    ).select(
        "org_name",
        match_kind.alias("match_kind"),
        match["id_holder"].alias("id_holder"),
        coalesce(match["org_name"], "org_name").alias("resolved_name"),
    )


def apply_holder_merges(names: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each `resolved_name` that matches an `org_name` in the materialized `merges` with its `new_name`."""
    merge_map = merges.select(col("org_name").alias("resolved_name"), "new_name")
    merged = skew_aware_join(names, merge_map, "resolved_name").withColumn(
        "resolved_name", coalesce("new_name", "resolved_name")
    )
    return merged.select(*names.columns)


def find_unregistered_holders(names: DataFrame, holders: DataFrame) -> DataFrame:
    """Return the `org_name` values missing from `holders`, with their match keys."""
    return (
        names.select("org_name")
        .join(holders, "org_name", "left_anti")
        .withColumns(name_keys("org_name"))
    )


def apply_name_map(
    parsed_df: DataFrame, spellings: DataFrame, names: DataFrame
) -> DataFrame:
    """Set every row's `holder` to the `resolved_name` of its spelling. Only spellings that change are looked up."""
    resolved = spellings.join(
        names.select("org_name", col("resolved_name").alias("holder")), "org_name"
    )
    changed = resolved.filter(col("holder") != col("raw_name"))
    name_map = materialize(
        changed.select("raw_name", "row_count", "holder"), "name-map"
    )
    renamed = sparse_lookup_join(parsed_df.drop("holder"), name_map, "raw_name")
    return renamed.withColumn("holder", coalesce("holder", "raw_name"))
