"""Monitors that reconcile stored flags and the arrival check against full scoring, and track score drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lit,
    log,
    trunc,
    when,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.arrival import (
    build_arrival_rules,
    arrival_score,
    fails_arrival_check,
)
from txnrisk.detection.scoring import is_high_risk, risk_features, score_transactions
from txnrisk.functions.clock import utc_day
from txnrisk.functions.columns import sum_of

# Inclusive lower bound of each total risk score band.
SCORE_BANDS = {"zero_count": 0, "low_count": 1, "medium_count": 40, "high_count": 80}


def reconcile_stored_flags(
    scored: DataFrame, flags: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Compare the stored and current scores of every flagged or high-risk payment, since flags are never updated."""
    stored_scores = flags.groupBy("transaction_id").agg(
        F.count("*").alias("stored_flags"), F.max("risk_score").alias("stored_score")
    )
    current_scores = scored.select(
        "transaction_id", col("total_risk_score").alias("current_score")
    )
    is_unflagged = isnull("stored_score")
    meets_threshold = coalesce(is_high_risk(config, "current_score"), lit(False))
    finding = (
        when(is_unflagged, "missing")
        .when(~meets_threshold, "unsupported")
        .when(col("stored_score") < col("current_score"), "understated")
        .when(col("stored_score") > col("current_score"), "overstated")
        .otherwise("agrees")
    )
    comparison = stored_scores.join(current_scores, "transaction_id", "full").filter(
        ~is_unflagged | meets_threshold
    )
    return comparison.fillna(0, "stored_flags").withColumn("finding", finding)


def insert_check_coverage(
    txns: DataFrame, merchants: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Count the payments flagged per day by the arrival check, by full scoring or by both.

    `understated` counts payments flagged by both whose arrival score is lower than their full score. The arrival check
    would flag them first and flags are never updated, so the lower score would be permanent.
    """
    scored = score_transactions(
        risk_features(txns, merchants, config, build_arrival_rules(config)), config
    )
    arrival_hit = fails_arrival_check(config)
    full_scoring_hit = is_high_risk(config)
    return scored.groupBy(utc_day("txn_time").alias("txn_day")).agg(
        F.count("*").alias("payments"),
        count_if(arrival_hit & full_scoring_hit).alias("caught_by_both"),
        count_if(arrival_hit & ~full_scoring_hit).alias("light_only"),
        count_if(full_scoring_hit & ~arrival_hit).alias("full_only"),
        count_if(
            arrival_hit
            & full_scoring_hit
            & (col("total_risk_score") > arrival_score(config))
        ).alias("understated"),
    )


def score_drift_by_month(scored: DataFrame) -> DataFrame:
    """Compute monthly payment counts for `SCORE_BANDS` and the population stability index against the previous month.

    Additive smoothing of 0.5 per band keeps the index finite when a band is empty.
    """
    band = coalesce(
        *(
            when(col("total_risk_score") >= lower_bound, name)
            for name, lower_bound in reversed(SCORE_BANDS.items())
        )
    )
    monthly_counts = scored.groupBy(
        trunc(utc_day("txn_time"), "month").alias("txn_month")
    ).agg(*(count_if(band == name).alias(name) for name in SCORE_BANDS))
    smoothed_counts = [col(name) + 0.5 for name in SCORE_BANDS]
    shares = [count / sum_of(smoothed_counts) for count in smoothed_counts]
    previous_shares = [lag(share).over(Window.orderBy("txn_month")) for share in shares]
    return monthly_counts.withColumn(
        "stability_index",
        sum_of(
            (p - q) * log(p / q) for p, q in zip(shares, previous_shares, strict=True)
        ),
    )
