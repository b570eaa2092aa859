"""Predict repeat purchases or rentals with logistic regression on recency and frequency."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize

HORIZON_DAYS = 90

# Keeps coefficients finite when a feature is constant or the classes are perfectly separable.
L2_PENALTY = 1e-4

# Round scores so that floating-point summation order does not affect the output.
SCORE_DECIMALS = 6

_RECENT_PERIODS = (30, 90, 180)
_MEASURES = [
    "recency_days",
    "tenure_days",
    "past_transactions",
    "visits_missed",
    *(f"last_{days}_days" for days in _RECENT_PERIODS),
]
_FEATURES = [f"log_{name}" for name in _MEASURES]


def count_daily_transactions(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count `transactions` per known customer and date, and materialize the result for reuse."""
    dated_transactions = transactions.filter(F.col("tdate").isNotNull())
    daily_counts = dated_transactions.groupBy("customer_id", "tdate").agg(
        F.count("*").alias("transactions")
    )
    return materialize(daily_counts.join(customers, "customer_id", "left_semi"))


def train(visits: DataFrame, today: date, model_path: str) -> None:
    """Train on the latest complete horizon as of `today` and save the model to a new directory."""
    training_df = _build_features_and_labels(
        visits, today - timedelta(days=HORIZON_DAYS)
    ).select(*_FEATURES, F.col("came_back").cast("double").alias("label"))
    # Add one all-zero example per class so the model can be fitted even with too little history.
    prior = visits.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0).alias(name) for name in _FEATURES),
        F.col("id").cast("double").alias("label"),
    )
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        GeneralizedLinearRegression(family="binomial", regParam=L2_PENALTY),
    ]
    Pipeline(stages=stages).fit(materialize(training_df.union(prior))).save(model_path)


def score(visits: DataFrame, today: date, model_path: str) -> DataFrame:
    """Predict each customer's probability of returning within the horizon, with the true label."""
    predictions = PipelineModel.load(model_path).transform(
        _build_features_and_labels(visits, today)
    )
    return_score = F.round("prediction", SCORE_DECIMALS).alias("return_score")
    passthrough_columns = (
        "customer_id",
        "past_transactions",
        "recency_days",
        "came_back",
    )
    return predictions.select(*passthrough_columns, return_score)


def _build_features_and_labels(visits: DataFrame, today: date) -> DataFrame:
    """Build features from visits up to `today` and labels from visits in the following horizon."""
    age = F.datediff(F.lit(today), "tdate")

    def count_transactions(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("transactions")).otherwise(0))

    customers = visits.groupBy("customer_id").agg(
        count_transactions(age >= 0).alias("past_transactions"),
        F.min(F.when(age >= 0, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        *(
            count_transactions(age.between(0, n - 1)).alias(f"last_{n}_days")
            for n in _RECENT_PERIODS
        ),
        F.bool_or(age.between(-HORIZON_DAYS, -1)).alias("came_back"),
    )
    active_days = (
        F.least(F.col("tenure_days") - F.col("recency_days"), F.lit(365)) + HORIZON_DAYS
    )
    visits_missed = F.col("recency_days") * F.col("past_transactions") / active_days
    return (
        customers.filter(F.col("past_transactions") > 0)
        .withColumn("visits_missed", visits_missed)
        .withColumns({f"log_{name}": F.log1p(name) for name in _MEASURES})
    )
