"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.money import total
from starforge.session import materialize

RFM_COLUMNS = ("recency_days", "num_transactions", "revenue")


def compute_rfm(facts: DataFrame, today: date) -> DataFrame:
    """Compute each customer's recency in days, distinct `tid` count and revenue as of `today`."""
    return (
        facts.filter(F.col("tdate") <= today)
        .groupBy("customer_id", "tid")
        .agg(F.max("tdate").alias("tdate"), F.sum("cents").alias("cents"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(today), F.max("tdate")).alias("recency_days"),
            F.count("*").alias("num_transactions"),
            total().alias("revenue"),
        )
    )


def assign_segments(rfm: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add `segment_no` using k-means on standardised log features; segment 1 spends the most.

    The log transform prevents a few very large accounts from forming their own clusters.
    """
    customers = materialize(rfm)
    if customers.isEmpty():
        return customers.withColumn("segment_no", F.lit(1))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    features_df = customers.withColumn("point", array_to_vector(F.array(*log_features)))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    centroid_spend = [centroid[-1] for centroid in model.stages[-1].clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster: -centroid_spend[cluster]
    )
    segment_no = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers.columns, segment_no.alias("segment_no")
    )
