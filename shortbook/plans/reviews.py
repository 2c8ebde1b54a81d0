"""Apply manual reviews of holder name matches to a loaded warehouse.

Merges are logged first and the holders table is updated last. A merged holder that is still in the
holders table therefore indicates pending work, from either a new review or an interrupted run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from shortbook.functions.names import fold_name
from shortbook.operators.cleaning import RECORD_COLUMNS
from shortbook.operators.graphs import connected_components
from shortbook.operators.holders import apply_holder_merges
from shortbook.operators.joins import skew_aware_join, with_group_aggregates
from shortbook.operators.positions import (
    build_position_spans,
    average_daily_positions,
    repartition_and_explode_spans,
)
from shortbook.plans import loads
from shortbook.plans.statistics import rebuild_statistics
from shortbook.scratch import materialize, scratch_scope
from shortbook.session import run_concurrently
from shortbook.warehouse.constraints import require_valid
from shortbook.warehouse.layouts import (
    CORRECTIONS,
    HOLDER_MERGES,
    HOLDERS,
    POSITIONS,
    RECORDS,
)
from shortbook.warehouse.store import Warehouse


def _get_resolved_spellings(warehouse: Warehouse) -> DataFrame:
    """Map every `org_name` spelling known to the warehouse to its current `resolved_name`."""
    merges = warehouse[HOLDER_MERGES].read()
    registered = (
        warehouse[HOLDERS].read().select("org_name").union(merges.select("org_name"))
    )
    renamed = warehouse[CORRECTIONS].read().filter(isnotnull("old_name"))
    precedence = when(col("rule") == "name_prefix", 1).otherwise(2)
    candidates = registered.select(
        "org_name", lit(0).alias("precedence"), col("org_name").alias("name")
    ).union(renamed.select("old_name", precedence, "new_name"))
    resolved_name = F.min(struct("precedence", "name"))["name"].alias("resolved_name")
    return materialize(
        apply_holder_merges(candidates.groupBy("org_name").agg(resolved_name), merges),
        "spellings",
    )


def _build_merge_edges(reviews: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return the holder pairs (`a`, `b`) that a majority of their reviews label as the same firm."""
    valid_reviews = reviews.filter(col("same_holder").isin(0, 1))
    votes = valid_reviews.groupBy("name_a", "name_b").agg(
        F.sum(2 * col("same_holder") - 1).alias("votes")
    )
    for side in "ab":
        normalized = votes.withColumn("org_name", fold_name(col(f"name_{side}")))
        votes = skew_aware_join(
            normalized,
            spellings.withColumnRenamed("resolved_name", side),
            "org_name",
            "inner",
        )
    pairs = votes.groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(
        pairs.agg(F.sum("votes").alias("votes")).filter("votes > 0 AND a <> b"), "links"
    )


def _log_merges(warehouse: Warehouse, reviews: DataFrame) -> None:
    """Upsert each merged holder and its `new_name` into the merge log, repointing earlier merges to the new survivor."""
    edges = _build_merge_edges(reviews, _get_resolved_spellings(warehouse))
    if edges.isEmpty():
        return
    vertices = edges.select(explode(array("a", "b")).alias("holder")).distinct()
    vertices_with_counts = vertices.join(
        warehouse[RECORDS].read().groupBy("holder").count(), "holder", "left"
    ).fillna({"count": 0})
    components = materialize(
        connected_components(vertices_with_counts, "holder", edges), "groups"
    )
    survivor = F.min(struct(-col("count"), "holder"))["holder"].alias("survivor")
    merge_map = with_group_aggregates(components, "component", survivor).filter(
        "holder <> survivor"
    )
    merge_map = materialize(
        merge_map.select(col("holder").alias("new_name"), "survivor"), "moves"
    )

    merge_log = warehouse[HOLDER_MERGES]
    all_holders = (
        warehouse[HOLDERS]
        .read()
        .withColumn("new_name", col("org_name"))
        .unionByName(merge_log.read())
    )
    merge_log.upsert(
        skew_aware_join(all_holders, merge_map, "new_name", "inner")
        .withColumn("new_name", col("survivor"))
        .drop("survivor")
    )


def _restate_merged_holders(warehouse: Warehouse) -> None:
    """Reassign the records of merged holders that are still registered, and rebuild the survivors' positions."""
    holders = warehouse[HOLDERS].read()
    pending_merges = materialize(
        warehouse[HOLDER_MERGES].read().join(holders, "org_name", "left_semi"),
        "absorbed",
    )
    if pending_merges.isEmpty():
        return
    affected_holders = pending_merges.select(
        explode(array("org_name", "new_name")).alias("holder"), "new_name"
    )
    affected_holders = materialize(affected_holders.distinct(), "members")

    renamed = skew_aware_join(
        warehouse[RECORDS].read(), affected_holders, "holder", "inner"
    ).withColumn("holder", col("new_name"))
    deduplicated = renamed.groupBy(*RECORD_COLUMNS).agg(
        F.min(struct("id_record", "update_time")).alias("first")
    )
    records = materialize(
        deduplicated.select(*RECORD_COLUMNS, "first.*"), "merged-records"
    )
    spans = build_position_spans(average_daily_positions(records), warehouse.mark())
    restated = {RECORDS: records, POSITIONS: repartition_and_explode_spans(spans)}
    require_valid(restated)

    for spec, restated_df in restated.items():
        unaffected_df = skew_aware_join(
            warehouse[spec].read(), affected_holders, "holder", "left_anti"
        )
        warehouse[spec].replace(unaffected_df.unionByName(restated_df))
    rebuild_statistics(warehouse)
    warehouse[HOLDERS].replace(holders.join(pending_merges, "org_name", "left_anti"))


def merge_reviewed_holders(warehouse_dir: str, reviews: DataFrame) -> Warehouse:
    """Merge the holders that `reviews` (`name_a`, `name_b`, `same_holder`) link, directly or transitively.

    Each group takes the name and ID of the member with the most records; ties go to the name that sorts
    first. Reviews of unknown spellings are ignored. Merged names are logged in `holder_merges`, which
    later incremental loads apply. Reapplying the same reviews is a no-op.
    """
    warehouse = Warehouse(reviews.sparkSession, warehouse_dir)
    loads.require_load_finished(warehouse)
    if warehouse[POSITIONS].has(loads.IMPORTED_LABEL):
        raise ValueError(
            f"{warehouse_dir} took over positions without their records, and cannot restate them"
        )
    with scratch_scope(warehouse.spark):
        _log_merges(warehouse, reviews)
        _restate_merged_holders(warehouse)
    return warehouse


def compute_holder_totals(warehouse: Warehouse) -> DataFrame:
    """Return each registered holder with its merge group size, record count and position totals."""
    holders, merges, records, positions = run_concurrently(
        warehouse.spark,
        *(
            warehouse[spec].read
            for spec in (HOLDERS, HOLDER_MERGES, RECORDS, POSITIONS)
        ),
    )
    position_totals = positions.groupBy("holder").agg(
        count("*").alias("position_days"),
        F.sum("position").alias("position_sum"),
        F.sum("increase").alias("increases"),
        F.sum("covering").alias("coverings"),
    )
    member_counts = merges.groupBy(col("new_name").alias("holder")).agg(
        (count("*") + 1).alias("member_count")
    )
    return (
        holders.select(col("org_name").alias("holder"), "id_holder")
        .join(member_counts, "holder", "left")
        .join(
            records.groupBy("holder").agg(count("*").alias("record_count")),
            "holder",
            "left",
        )
        .join(position_totals, "holder", "left")
        .fillna({"member_count": 1})
        .fillna(0)
    )
