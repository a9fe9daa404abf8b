"""Customer repurchase prediction with logistic regression."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.schemas.stored import SALE_HEADERS
from trastienda.sources.scratch import materialize, make_scratch_path
from trastienda.sources.tables import Tables

_RECENT_WINDOWS_DAYS = (90, 365)
_FEATURE_COUNT = 3 + len(_RECENT_WINDOWS_DAYS)
_REG_PARAM = 0.001


def build_customer_features(
    headers: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build `features` and the `bought_again` label for each customer with a sale before `cutoff`.

    The features are log-transformed and use only sales before `cutoff`: days since the last sale,
    days since the first sale, total sale count, and sale count in each recent window.
    """
    days_ago = F.col("days_ago")
    sale_age = F.when(days_ago > 0, days_ago)
    recent_counts = [
        F.count_if(sale_age <= window_days) for window_days in _RECENT_WINDOWS_DAYS
    ]
    features = F.array(
        *map(
            F.log1p,
            [F.min(sale_age), F.max(sale_age), F.count(sale_age), *recent_counts],
        )
    )
    return (
        headers.withColumn(
            "days_ago", F.datediff(F.lit(cutoff), F.to_date("fecha_hora"))
        )
        .filter(days_ago > -horizon_days)
        .groupBy(F.col("cliente_id").alias("customer_id"))
        .agg(
            F.count(sale_age).alias("prior_tickets"),
            F.bool_or(days_ago <= 0).alias("bought_again"),
            features.alias("features"),
        )
        .filter("prior_tickets > 0")
    )


def fit_repurchase(
    headers: DataFrame, cutoff: date, horizon_days: int
) -> LogisticRegressionModel:
    """Fit the model on labels from the last full horizon before `cutoff` to avoid data leakage."""
    examples = build_customer_features(
        headers, cutoff - timedelta(horizon_days), horizon_days
    )
    # Add one all-zero example per class as a prior, so the prediction is 0.5 with no history and
    # never reaches 0 or 1 when the history has only one class.
    prior = headers.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), _FEATURE_COUNT).alias("features"),
        (F.col("id") == 1).alias("bought_again"),
    )
    training = materialize(examples.select(*prior.columns)).unionByName(prior)
    return LogisticRegression(regParam=_REG_PARAM).fit(
        training.select(
            array_to_vector("features").alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
    )


def score_repurchase(
    model: LogisticRegressionModel, customer_features: DataFrame
) -> DataFrame:
    """Score the output of `build_customer_features`, replacing `features` with `probability`.

    The model is applied as a column expression, which avoids building vectors and serializing the
    model to executors.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = (
        sum(F.col("features")[i] * weight for i, weight in weights) + model.intercept
    )
    probability = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return customer_features.withColumn("probability", probability).drop("features")


def predict_repurchase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Return each customer's repurchase probability within the horizon, with the actual outcome.

    The fitted model is saved to `output_dir`, which must not already exist.
    """
    headers = Tables(spark, data_dir).read(SALE_HEADERS)
    model = fit_repurchase(headers, cutoff, horizon_days)
    model.save(output_dir or make_scratch_path(spark, "repurchase"))
    return score_repurchase(
        model, build_customer_features(headers, cutoff, horizon_days)
    )
