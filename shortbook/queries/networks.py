"""Queries for holder network analysis and entity resolution of holder names and ISINs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shortbook.analytics import crowding, herding, identity
from shortbook.analytics.episodes import get_episode_openings
from shortbook.operators.holders import select_raw_names, count_raw_spellings
from shortbook.operators.positions import SERIES_KEY
from shortbook.queries.common import REPORT_END, build_initial_load
from shortbook.queries.short_interest import open_positions_as_of
from shortbook.scratch import materialize
from shortbook.sources.feeds import read_feed


def holder_overlap(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find pairs of holders that are short at least two of the same securities as of `end`."""
    return crowding.holder_overlap(open_positions_as_of(spark, data_dir, end))


def crowded_core(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find the densely connected holders and securities through which forced covering could spread."""
    return crowding.find_crowded_core(open_positions_as_of(spark, data_dir, end))


def similar_holders(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Find holders that shorted similar securities over their full history, such as sister or copycat funds."""
    openings_df = get_episode_openings(build_initial_load(spark, data_dir, end).spans)
    return crowding.similar_holders(openings_df.select(*SERIES_KEY).distinct())


def follower_pairs(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Detect herding by finding holders that open a short within a week after another holder."""
    return herding.find_follower_pairs(
        get_episode_openings(build_initial_load(spark, data_dir, end).spans)
    )


def holder_influence_rank(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Rank holders by how much others follow their position openings, directly and indirectly."""
    return herding.rank_holders_by_influence(
        get_episode_openings(build_initial_load(spark, data_dir, end).spans)
    )


def holder_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster holder names that are transitively linked by a single edit anywhere in the name."""
    spellings_df = count_raw_spellings(
        select_raw_names(read_feed(spark, data_dir, "disclosures"))
    )
    return identity.cluster_holder_names(
        spellings_df.withColumnRenamed("org_name", "holder")
    )


def security_families(
    spark: SparkSession, data_dir: str, end: date = REPORT_END
) -> DataFrame:
    """Group ISINs by company across identifier changes, renames and typos."""
    load = build_initial_load(spark, data_dir, end)
    return identity.group_security_families(load.parsed, load.directory)


def _match_holders_across_scripts(raw_df: DataFrame) -> DataFrame:
    return identity.match_across_scripts(
        materialize(count_raw_spellings(select_raw_names(raw_df)), "spellings")
    )


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate holder names from any script to ASCII and match them to Latin-script names."""
    return _match_holders_across_scripts(read_feed(spark, data_dir, "disclosures"))


def foreign_holder_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match foreign holders' native-script names to the Latin-script names they also file under."""
    return _match_holders_across_scripts(
        read_feed(spark, data_dir, "foreign_disclosures")
    )
