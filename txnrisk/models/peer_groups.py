"""Clustering of accounts by payment behaviour, with each account's distance from its cluster centroid."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    sqrt,
    stddev_pop,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.definitions import is_round_amount
from txnrisk.detection.payments import select_successful_payments, add_watchlist_flag
from txnrisk.functions.columns import sum_of
from txnrisk.models import behaviour
from txnrisk.sources.scratch import materialize

# A feature with a smaller standard deviation is constant apart from floating-point error.
_MIN_STDDEV = 1e-12
_MAX_ITERATIONS = 40
_TOLERANCE = 1e-2


def build_account_features(
    txns: DataFrame, merchants: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Aggregate payments per account: log count, mean log amount, and watchlisted, round-amount and night shares."""

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    payments = add_watchlist_flag(
        select_successful_payments(txns).filter("amount > 0"), merchants
    )
    return payments.groupBy("account_id").agg(
        log(count("*")).alias("log_count"),
        avg(behaviour.log_amount()).alias("mean_log_amount"),
        share(col("on_watchlist")).alias("watchlist_share"),
        share(is_round_amount(config)).alias("round_share"),
        share(behaviour.is_night()).alias("night_share"),
    )


def assign_peer_groups(
    features: DataFrame, num_groups: int = 8, seed: int = 1
) -> DataFrame:
    """Add each account's `peer_group`, from k-means on standardised features, and `peer_distance` to its centroid."""
    features = materialize(features, "habits")
    feature_names = features.drop("account_id").columns
    means, stddevs = features.agg(
        array(*map(avg, feature_names)), array(*map(stddev_pop, feature_names))
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(feature_names, means, stddevs, strict=True)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_cols:
        return features.withColumns({"peer_group": lit(0), "peer_distance": lit(0.0)})

    points = features.withColumn("features", array_to_vector(array(*scaled_cols)))
    kmeans = KMeans(
        k=num_groups,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="peer_group",
    )
    clustered = kmeans.fit(points).transform(points)
    centroids = clustered.groupBy("peer_group").agg(
        array(*map(avg, scaled_cols)).alias("centre")
    )
    distance = sqrt(
        sum_of((value - col("centre")[i]) ** 2 for i, value in enumerate(scaled_cols))
    )
    with_centroids = clustered.join(broadcast(centroids), "peer_group")
    return with_centroids.select(
        *features.columns, "peer_group", distance.alias("peer_distance")
    )
