"""Predict which order lines will lose money, using features available before their profit is known."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, rint, when

from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import materialize
from tallyroom.sources.tables import literal_dataframe

_FEATURE_COLUMNS = [
    "discount_depth",
    "discount_step",
    "category",
    "sub_category",
    "region",
]

# A pseudocount of 0.5 per class keeps both classes present, however imbalanced or small the training data is.
_PRIOR_COUNTS = [{"is_loss": label, "lines": 0.5} for label in (0.0, 1.0)]


def predict_losses(order_lines: DataFrame, output: str, scored_from: date) -> DataFrame:
    """Train on lines ordered before ``scored_from`` and return loss probabilities for lines from that date onward.

    Write the ``model``, the ``scores`` produced by the saved model, and their ``error`` to the run folder. The error
    is reported alongside that of a baseline that always predicts the historical loss rate.
    """
    with Journal(order_lines.sparkSession, output).new_entry() as run:
        train_counts = count_outcomes(
            order_lines.filter(col("order_date") < scored_from)
        )
        train(train_counts).save(run.path("model"))

        predictions = score(
            PipelineModel.load(run.path("model")),
            order_lines.filter(col("order_date") >= scored_from),
        )
        scores = run.write(
            "scores",
            predictions.select(
                "row_id", "order_id", "product_id", _is_loss(), "loss_probability"
            ),
        )
        base_rate = train_counts.agg(
            F.sum(col("is_loss") * col("lines")) / F.sum("lines")
        ).first()[0]
        run.write("error", _compute_mean_squared_errors(scores, base_rate))
    return scores


def count_outcomes(order_lines: DataFrame) -> DataFrame:
    """Count order lines for each combination of features and label.

    Training with these counts as weights gives the same model as training on the raw lines, with only one scan of them.
    """
    labeled = _with_features(order_lines.filter(isnotnull("profit"))).withColumn(
        "is_loss", _is_loss().cast("double")
    )
    counts = labeled.groupBy(*_FEATURE_COLUMNS, "is_loss").agg(
        count("*").cast("double").alias("lines")
    )
    prior = literal_dataframe(
        order_lines.sparkSession, "is_loss double, lines double", _PRIOR_COUNTS
    )
    return materialize(
        counts.unionByName(prior, allowMissingColumns=True).sortWithinPartitions(
            *counts.columns
        )
    )


def train(outcome_counts: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of ``count_outcomes``. Feature hashing handles null and unseen values."""
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=1 << 12
    )
    regression = LogisticRegression(
        labelCol="is_loss", weightCol="lines", regParam=1e-3, maxIter=12
    )
    return Pipeline(stages=[hasher, regression]).fit(outcome_counts)


def score(model: PipelineModel, order_lines: DataFrame) -> DataFrame:
    """Add ``loss_probability`` to each order line. The ``profit`` column is not used and may be absent."""
    predictions = model.transform(_with_features(order_lines))
    return predictions.select(
        *order_lines.columns,
        vector_to_array("probability")[1].alias("loss_probability")
    )


def _with_features(order_lines: DataFrame) -> DataFrame:
    """Add the discount features. A discount outside [0, 1] was entered in another unit and is treated as unknown."""
    valid_discount = when(col("discount").between(0, 1), col("discount"))
    discount_bucket = coalesce(
        rint(valid_discount * 20).cast("int").cast("string"), lit("unknown")
    )
    return order_lines.withColumns(
        {
            "discount_depth": rint(valid_discount * 100) / 100,
            "discount_step": discount_bucket,
        }
    )


def _is_loss() -> Column:
    return (col("profit") < 0).alias("is_loss")


def _compute_mean_squared_errors(scores: DataFrame, base_rate: float) -> DataFrame:
    label = col("is_loss").cast("double")
    return scores.agg(
        count(label).alias("lines"),
        avg((col("loss_probability") - label) ** 2).alias("mean_squared_error"),
        avg((base_rate - label) ** 2).alias("baseline_error"),
    )
