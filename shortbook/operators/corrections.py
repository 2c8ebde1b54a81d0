"""Audit log of the corrections made during cleaning, for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def build_rename_log(names: DataFrame, rule: str, new_name_col: str) -> DataFrame:
    """Return one log row for each `org_name` that differs from the value in `new_name_col`."""
    changed = names.filter(col("org_name") != col(new_name_col))
    return changed.select(lit(rule), "org_name", new_name_col).toDF(
        "rule", "old_name", "new_name"
    )


def build_correction_audit(parsed_df: DataFrame, renames: DataFrame) -> DataFrame:
    """Union `renames` with one `percent` row per repaired disclosure, including duplicates."""
    repairs = parsed_df.filter("repaired").select(
        lit("percent").alias("rule"),
        col("written_position").alias("old_position"),
        col("position").alias("new_position"),
        "isin",
        "date",
    )
    return renames.unionByName(repairs, allowMissingColumns=True)
