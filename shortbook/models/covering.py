"""Forecast whether a holder's next report on an open position will reduce it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lag, lead, lit

from shortbook.models.logistic import fit_logistic_regression
from shortbook.operators.positions import PANEL_KEY, series_window, is_position_open
from shortbook.scratch import materialize

# The disclosure threshold is 0.5%, so a position near that level has little room to be reported lower.
LOW_POSITION_LEVELS = (0.5, 0.52, 0.55, 0.6)


def _build_features() -> dict[str, Column]:
    """Build point-in-time features as of each observation date, with no look-ahead."""
    position = col("position")
    previous = col("previous_position")
    days_since_previous = datediff("date", lag("date").over(series_window()))
    return {
        "just_covered": col("covering") == 1,
        "just_increased": col("increase") == 1,
        "covered_before": lag("covering").over(series_window()) == 1,
        "just_opened": previous.isNull() | (previous <= 0),
        "jumped": (previous > 0) & (position > 2 * previous),
        "dropped": position < previous / 2,
        "after_a_week": days_since_previous > 7,
        "after_a_month": days_since_previous > 30,
        **{
            f"low_level_{i}": position <= level
            for i, level in enumerate(LOW_POSITION_LEVELS)
        },
    }


def forecast_covering(observations: DataFrame, cutoff: date) -> DataFrame:
    """For each open observation on or after `cutoff`, predict the `probability` that the next one is a covering.

    The model is trained only on outcomes known before `cutoff`. `next_covering` holds the actual outcome.
    """
    features = {
        name: coalesce(feature.cast("int"), lit(0))
        for name, feature in _build_features().items()
    }
    outcome_cols = {
        f"next_{name}": lead(name).over(series_window())
        for name in ("covering", "date")
    }
    examples = (
        observations.withColumns(features | outcome_cols)
        .filter(is_position_open())
        .select(*PANEL_KEY, *features, *outcome_cols)
    )
    examples = materialize(examples, "covering-examples")
    probability = fit_logistic_regression(
        examples.filter(col("next_date") < cutoff), list(features), "next_covering"
    )
    return examples.filter(col("date") >= cutoff).select(
        *PANEL_KEY, "next_covering", probability.alias("probability")
    )
