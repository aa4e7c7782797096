"""Backtests of rule hit counts and precision under current and alternative settings."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sha2,
    size,
    split,
    struct,
    try_divide,
    when,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection import definitions
from txnrisk.detection.definitions import (
    AMOUNT_ANOMALY,
    LABEL_SEPARATOR,
    LABELS,
    VELOCITY_ABUSE,
    add_rule_features,
)
from txnrisk.detection.payments import TIME_ORDER, successful
from txnrisk.detection.scoring import exclude_flagged, is_high_risk
from txnrisk.functions.clock import micros_between
from txnrisk.functions.numbers import money_mean, money_total
from txnrisk.operators.ranking import top_n_per_key
from txnrisk.operators.timeline import (
    PrecedingRowsSum,
    TimeRangeSum,
    with_window_features,
)
from txnrisk.reports.casework import flag_verdicts
from txnrisk.sources.scratch import materialize
from txnrisk.sources.tables import create_literal_df

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def rule_overlap(
    scored: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Count the payments and accounts that trigger both rules of each pair, including each rule paired with itself.

    Of those payments, `high_risk` counts the ones that reach the flag threshold and `exclusive` the ones that trigger
    no other rule.
    """
    pairs = list(combinations_with_replacement(LABELS, 2))
    exploded_pairs = inline(
        array(
            *(struct(lit(a).alias("rule_a"), lit(b).alias("rule_b")) for a, b in pairs)
        )
    )
    hits = scored.filter("total_risk_score > 0").withColumn(
        "labels", split("rules_triggered", LABEL_SEPARATOR)
    )
    pair_hits = hits.select(
        "account_id", "total_risk_score", "labels", exploded_pairs
    ).filter(
        array_contains("labels", col("rule_a"))
        & array_contains("labels", col("rule_b"))
    )
    counts = pair_hits.groupBy("rule_a", "rule_b").agg(
        *_payment_and_account_counts(),
        count_if(is_high_risk(config)).alias("high_risk"),
        count_if(
            size("labels") == when(col("rule_a") == col("rule_b"), 1).otherwise(2)
        ).alias("exclusive"),
    )
    grid = create_literal_df(scored.sparkSession, pairs, "rule_a string, rule_b string")
    return grid.join(counts, grid.columns, "left").fillna(0)


def threshold_sweep(
    scored: DataFrame, verdicts: DataFrame, thresholds: Sequence[int] = range(5, 101, 5)
) -> DataFrame:
    """Compute alert volume, and precision and recall on known verdicts, for each positive flag threshold."""
    known_verdicts = verdicts.filter("verdict IS NOT NULL")
    total_score = col("total_risk_score")
    threshold = col("threshold")
    # Threshold 0 captures all confirmed fraud, which is the denominator for recall.
    candidates = scored.join(known_verdicts, "transaction_id", "left").filter(
        (total_score >= min(thresholds)) | col("verdict")
    )
    alerts = candidates.withColumn("threshold", explode(lit([0, *thresholds]))).filter(
        total_score >= threshold
    )
    counts = alerts.groupBy("threshold").agg(
        *_payment_and_account_counts(),
        money_total("amount").alias("total_amount"),
        *_verdict_counts(),
    )
    grid = create_literal_df(
        scored.sparkSession, ((value,) for value in (0, *thresholds)), "threshold int"
    )
    recall = try_divide(
        "confirmed", first("confirmed").over(Window.orderBy("threshold"))
    )
    filled_counts = grid.join(counts, "threshold", "left").fillna(0)
    return filled_counts.withColumns(
        {"fraud_precision": _precision(), "fraud_recall": recall}
    ).filter(threshold > 0)


def rule_parameter_sweep(
    txns: DataFrame,
    velocity_minutes: Sequence[int] = (5, 10, 30),
    velocity_counts: Sequence[int] = (3, 5, 8),
    amount_lookbacks: Sequence[int] = (10, 30, 100),
    amount_factors: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count the payments and accounts that trigger the velocity and amount rules at each setting, in a single pass."""
    amount = col("amount")
    window_features = {}
    means = {}
    rule_conditions = {}
    for minutes, max_count in product(velocity_minutes, velocity_counts):
        window_features[f"within_{minutes}"] = TimeRangeSum(
            lit(1), timedelta(minutes=minutes)
        )
        rule_conditions[VELOCITY_ABUSE, minutes, max_count] = (
            col(f"within_{minutes}") > max_count
        )
    for lookback, factor in product(amount_lookbacks, amount_factors):
        window_features |= {
            f"total_{lookback}": PrecedingRowsSum(amount, lookback),
            f"count_{lookback}": PrecedingRowsSum(lit(1), lookback),
        }
        means[f"mean_{lookback}"] = money_mean(
            col(f"total_{lookback}"), col(f"count_{lookback}")
        )
        rule_conditions[AMOUNT_ANOMALY, lookback, factor] = (
            amount > col(f"mean_{lookback}") * factor
        )

    payments = successful(txns).select("account_id", "amount", *TIME_ORDER)
    features = with_window_features(
        payments, ["account_id"], TIME_ORDER, window_features
    ).withColumns(means)
    hits = features.select(
        "account_id",
        posexplode(array(*rule_conditions.values())).alias("setting", "hit"),
    ).filter("hit")
    counts = hits.groupBy("setting").agg(*_payment_and_account_counts())
    indexed_settings = (
        (index, *setting) for index, setting in enumerate(rule_conditions)
    )
    grid = create_literal_df(
        txns.sparkSession,
        indexed_settings,
        "setting int, rule_name string, lookback int, cutoff int",
    )
    return grid.join(counts, "setting", "left").drop("setting").fillna(0)


def rule_precision(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the flag count and precision of each rule label on stored flags, using each flag's latest verdict."""
    labels = array_remove(array_distinct(split("rule_triggered", LABEL_SEPARATOR)), "")
    rule_verdicts = flags.join(flag_verdicts(reviews), "flag_id", "left").withColumn(
        "rule_label", explode(labels)
    )
    counts = rule_verdicts.groupBy("rule_label").agg(
        count("*").alias("flags"), *_verdict_counts()
    )
    return counts.withColumn("fraud_precision", _precision())


def rule_input_quantiles(
    txns: DataFrame,
    accounts: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Estimate quantiles of amount, ten-minute payment count and time since the previous payment, per account type."""
    payments = successful(txns).select("account_id", "amount", *TIME_ORDER)
    features = add_rule_features(
        payments, [definitions.velocity(config), definitions.dormancy(config)]
    )
    measures = {
        "amount": col("amount").cast("double"),
        "txn_count_10m": col("txn_count_10m").cast("double"),
        "gap_seconds": micros_between("prev_txn_time", "txn_time") / 1e6,
    }
    enriched = features.withColumns(measures).join(
        accounts.select("account_id", "account_type"), "account_id"
    )
    unpivoted = enriched.unpivot(
        "account_type", list(measures), "measure_name", "value"
    ).filter("value IS NOT NULL")
    quantiles = unpivoted.groupBy("account_type", "measure_name").agg(
        count("*").alias("value_count"),
        percentile_approx(
            "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("percentile_no", "quantile_value")
    return quantiles.select("*", exploded_quantiles).select(
        "account_type", "measure_name", "percentile_no", "value_count", "quantile_value"
    )


def below_threshold_sample(
    scored: DataFrame,
    flags: DataFrame,
    per_score: int = 50,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Draw a deterministic sample of unflagged, below-threshold payments, stratified by score, to find false negatives.

    Each stratum contributes the payments with the lowest SHA-256 hash of their ID. `sample_weight` is the number of
    payments that each sampled row represents.
    """
    unflagged = exclude_flagged(scored.filter(~is_high_risk(config)), flags)
    columns = ["transaction_id", "account_id", "total_risk_score", "rules_triggered"]
    candidates = materialize(unflagged.select(*columns), "candidates")
    strata = candidates.groupBy("total_risk_score").agg(
        count("*").alias("stratum_size")
    )
    sampled = top_n_per_key(
        candidates, "total_risk_score", [sha2("transaction_id", 256)], per_score
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_score))
    return sampled.join(strata, "total_risk_score").select(
        *columns, "stratum_size", weight.alias("sample_weight")
    )


def _payment_and_account_counts() -> list[Column]:
    return [
        count("*").alias("payments"),
        count_distinct("account_id").alias("accounts"),
    ]


def _verdict_counts() -> list[Column]:
    return [
        count_if("verdict").alias("confirmed"),
        count_if(~col("verdict")).alias("cleared"),
    ]


def _precision() -> Column:
    return try_divide("confirmed", col("confirmed") + col("cleared"))
