"""Predict whether two names refer to the same firm, using a classifier trained on labelled name pairs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    avg,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    size,
    struct,
    try_divide,
)

from shortbook.functions.names import fold_name, name_key, name_stem, name_words
from shortbook.models.logistic import fit_logistic_regression, evaluate_predictions
from shortbook.operators.joins import get_shuffle_partitions
from shortbook.scratch import materialize

# Names beyond this edit distance are treated as equally dissimilar.
MAX_EDIT_DISTANCE = 8


def _normalized_forms(name: Column) -> Column:
    return struct(
        name_key(name).alias("key"),
        name_words(name).alias("words"),
        name_stem(name).alias("stem"),
    )


def _capped_edit_distance(left: Column, right: Column) -> Column:
    return coalesce(
        nullif(levenshtein(left, right, MAX_EDIT_DISTANCE), lit(-1)),
        lit(MAX_EDIT_DISTANCE),
    )


def _rounded_ratio(numerator: Column, denominator: Column) -> Column:
    return F.round(coalesce(try_divide(numerator, denominator), lit(0.0)), 1)


def _similarity_features(a: Column, b: Column) -> dict[str, Column]:
    """Build similarity features from two names' normalized forms. All features are symmetric in `a` and `b`."""
    min_stem_length = least(length(a.stem), length(b.stem))
    max_key_length = greatest(length(a.key), length(b.key))
    first_word_a, first_word_b = (
        coalesce(get(name.words, 0), lit("")) for name in (a, b)
    )
    return {
        "same_key": (a.key == b.key).cast("int"),
        "stem_edits": _capped_edit_distance(a.stem, b.stem),
        "overlap_edits": _capped_edit_distance(
            F.left(a.stem, min_stem_length), F.left(b.stem, min_stem_length)
        ),
        "first_word_edits": _capped_edit_distance(first_word_a, first_word_b),
        "edited_share": _rounded_ratio(levenshtein(a.key, b.key), max_key_length),
        "shared_words": _rounded_ratio(
            size(array_intersect(a.words, b.words)), size(array_union(a.words, b.words))
        ),
    }


def score_name_pairs(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled pairs queued before `cutoff` and return the later pairs with `score` and `is_match`."""
    features = _similarity_features(col("a"), col("b"))
    features_df = (
        reviews.repartition(get_shuffle_partitions(reviews), "review_id")
        .withColumns({name: fold_name(col(name)) for name in ("name_a", "name_b")})
        .withColumns(
            {
                "a": _normalized_forms(col("name_a")),
                "b": _normalized_forms(col("name_b")),
            }
        )
        .withColumns(features)
    )
    features_df = materialize(
        features_df.select("review_id", "queued_on", "same_holder", *features),
        "name-features",
    )
    is_before_cutoff = col("queued_on") < cutoff
    train_df = features_df.filter(is_before_cutoff & col("same_holder").isin(0, 1))
    score = fit_logistic_regression(train_df, list(features), "same_holder")
    return (
        features_df.filter(~is_before_cutoff)
        .withColumn("score", score)
        .withColumn("is_match", col("score") >= 0.5)
    )


def evaluate_name_matching(predictions: DataFrame) -> dict[str, float | None]:
    """Return metrics on the held-out labels, plus the baseline accuracy of comparing name keys alone."""
    labelled = predictions.filter(col("same_holder").isin(0, 1))
    baseline_accuracy = labelled.agg(
        avg((col("same_key") == col("same_holder")).cast("int"))
    ).first()[0]
    return {
        **evaluate_predictions(labelled, "score", "same_holder"),
        "name_key_accuracy": baseline_accuracy,
    }
