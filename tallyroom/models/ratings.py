"""Impute missing ratings from review text, listing attributes and the seller.

A ridge regression is fitted on review text, rating count and discount. Seller cardinality is too high for
one coefficient per seller, so seller effects are computed by averaging the residuals per seller. Products are
split into folds and predicted out of fold, so neither a listing's own rating nor a duplicate's can leak into
its prediction.
"""

from functools import partial

from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    sqrt,
    stddev_pop,
    trim,
    when,
)

from tallyroom.operators.cleaning import nan_to_null
from tallyroom.operators.joins import lookup_join
from tallyroom.session import run_concurrently
from tallyroom.sources.journal import Journal
from tallyroom.sources.scratch import materialize
from tallyroom.sources.tables import literal_dataframe

LOWEST, HIGHEST = 1.0, 5.0
NUM_FOLDS = 4
NUM_HASH_FEATURES = 512

# A seller with this many rated listings has their mean residual shrunk by half.
SELLER_SHRINKAGE = 2


def impute_ratings(listings: DataFrame, output_path: str) -> DataFrame:
    """Write and return each listing's actual, predicted and filled rating, and write the ``error`` metrics."""
    with Journal(listings.sparkSession, output_path).new_entry() as run:
        predictions = estimate_ratings(listings)
        imputed = run.write(
            "ratings",
            predictions.withColumn(
                "filled_rating", coalesce("rating", "predicted_rating")
            ),
        )
        error_metrics = imputed.filter(_is_rated()).agg(
            count("*").alias("rated_listings"),
            sqrt(avg((col("predicted_rating") - col("rating")) ** 2)).alias(
                "root_mean_squared_error"
            ),
            stddev_pop("rating").alias("baseline_error"),
        )
        run.write("error", error_metrics)
    return imputed


def estimate_ratings(listings: DataFrame) -> DataFrame:
    """Return each ``row_no`` with its ``rating`` and a ``predicted_rating`` fitted without its product's ratings."""
    spark = listings.sparkSession
    # A synthetic mid-scale listing outside all folds ensures that no training set is empty.
    prior = literal_dataframe(
        spark,
        "rating double, fold int",
        [{"rating": (LOWEST + HIGHEST) / 2, "fold": -1}],
    )
    with_folds = nan_to_null(listings).withColumn("fold", _assign_fold())
    examples = materialize(
        _with_features(with_folds.unionByName(prior, allowMissingColumns=True))
    )

    scored = examples.filter(col("fold") >= 0)
    for model in run_concurrently(
        spark,
        [partial(_fit_excluding_fold, examples, fold) for fold in range(NUM_FOLDS)],
    ):
        scored = model.transform(scored)
    fold_predictions = array(*(f"without_{fold}" for fold in range(NUM_FOLDS))).alias(
        "estimates"
    )
    scored = scored.select("row_no", "rating", "seller", "fold", fold_predictions)

    by_seller = scored.filter(_is_rated() & isnotnull("seller")).groupBy("seller")
    seller_effects = by_seller.agg(
        array(*map(_out_of_fold_seller_effect, range(NUM_FOLDS))).alias("surpluses")
    )
    prediction = get("estimates", "fold") + coalesce(get("surpluses", "fold"), lit(0.0))
    clipped = least(greatest(prediction, lit(LOWEST)), lit(HIGHEST)).alias(
        "predicted_rating"
    )
    return lookup_join(scored, seller_effects, "seller", "left").select(
        "row_no", "rating", clipped
    )


def _is_rated() -> Column:
    return col("rating").between(LOWEST, HIGHEST)


def _assign_fold() -> Column:
    """Assign folds by product id, falling back to title so that duplicates without an id also share a fold."""
    product_key = coalesce(
        col("product_id").cast("string"), "title", col("row_no").cast("string")
    )
    return pmod(F.hash(product_key), lit(NUM_FOLDS))


def _with_features(listings: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(
        lower(coalesce("what_customers_said", lit(""))), lit(r"\p{L}+"), 0
    )
    numeric_features = {
        "popularity": log1p(greatest("ratings_count", lit(0))),
        "markdown": when(
            col("discount").between(0, 100), col("discount") / 100
        ).otherwise(0.0),
    }
    df = listings.withColumns(
        {"words": tokens, "seller": lower(trim("seller_name")), **numeric_features}
    )
    for stage in (
        HashingTF(
            inputCol="words", outputCol="word_counts", numFeatures=NUM_HASH_FEATURES
        ),
        Normalizer(inputCol="word_counts", outputCol="word_shares", p=1.0),
        VectorAssembler(
            inputCols=["word_shares", *numeric_features], outputCol="features"
        ),
    ):
        df = stage.transform(df)
    return df.select("row_no", "rating", "seller", "fold", "features")


def _fit_excluding_fold(examples: DataFrame, fold: int) -> LinearRegressionModel:
    regression = LinearRegression(
        labelCol="rating",
        predictionCol=f"without_{fold}",
        regParam=0.05,
        solver="normal",
    )
    return regression.fit(examples.filter(_is_rated() & (col("fold") != fold)))


def _out_of_fold_seller_effect(fold: int) -> Column:
    residual = when(col("fold") != fold, col("rating") - col("estimates")[fold])
    return F.sum(residual) / (count(residual) + SELLER_SHRINKAGE)
