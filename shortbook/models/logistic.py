"""Training and evaluation of logistic regression on low-cardinality features."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit

from shortbook.scratch import materialize

REGULARIZATION = 1e-3


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model and return the probability that the binary label is 1, as an expression over `feature_cols`.

    Identical examples are aggregated into weighted rows, so the full data is scanned once regardless of the
    number of iterations. Single-class or empty training data yields a Laplace-smoothed constant.
    """
    weighted_examples = examples.groupBy(*feature_cols, label_col).agg(
        F.count("*").alias("weight")
    )
    weighted_examples = materialize(
        weighted_examples.orderBy(*feature_cols, label_col), "examples"
    )
    class_counts = dict(
        weighted_examples.groupBy(label_col).agg(F.sum("weight")).collect()
    )
    if len(class_counts) < 2:
        return lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))

    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(weighted_examples)
    model = LogisticRegression(
        labelCol=label_col, weightCol="weight", regParam=REGULARIZATION
    ).fit(assembled)
    terms = (
        float(coef) * col(name)
        for name, coef in zip(feature_cols, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-reduce(add, terms, lit(model.intercept))))


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the labelled row count, the accuracy at a 0.5 threshold, and the ROC AUC if both classes are present."""
    labelled = predictions.select(probability_col, label_col).dropna()
    is_correct = ((col(probability_col) >= 0.5) == (col(label_col) == 1)).cast("int")
    count, accuracy, has_both_classes = labelled.agg(
        F.count("*"), avg(is_correct), F.min(label_col) < F.max(label_col)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    )
    return {
        "labelled_rows": count,
        "accuracy": accuracy,
        "roc_auc": evaluator.evaluate(labelled) if has_both_classes else None,
    }
