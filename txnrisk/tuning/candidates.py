"""Frequent itemset mining over frauds that score below the flag threshold, to suggest new rules."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    col,
    concat,
    count,
    count_if,
    explode,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.definitions import LABELS, add_rule_features
from txnrisk.detection.payments import PAYMENT_COLUMNS, busy_accounts, successful
from txnrisk.detection.scoring import (
    SCORE_COLUMNS,
    is_high_risk,
    score_transactions,
    build_scoring_rules,
)
from txnrisk.functions.clock import to_micros, micros_between
from txnrisk.models.behaviour import is_night
from txnrisk.operators.joins import broadcast_if_small
from txnrisk.reports.losses import with_fraud_label
from txnrisk.sources.scratch import materialize

_CATEGORICAL_FEATURES = ("category", "account_type", "txn_type", "location_country")


def mine_rule_candidates(
    txns: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    chargebacks: DataFrame,
    min_frauds: int = 5,
    min_support: Decimal = Decimal("0.01"),
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Find feature itemsets that occur in at least `min_frauds`, and a `min_support` fraction, of below-threshold frauds.

    Each row holds the itemset (`traits`), the counts of matching below-threshold `payments` and `frauds`, and the `lift`
    over the baseline fraud rate. Payments are pre-aggregated by their full feature set, which has low cardinality. A
    payment has at most a dozen features, so all subsets of each set can then be enumerated.
    """
    merchant_lookup = broadcast_if_small(
        merchants.select(
            "merchant_id", "category", col("is_flagged").alias("on_watchlist")
        )
    )
    payments = successful(txns).select(*PAYMENT_COLUMNS, "txn_type", "location_country")
    payments = payments.join(merchant_lookup, "merchant_id", "left")
    scored = score_transactions(
        add_rule_features(payments, build_scoring_rules(config), busy_accounts(txns)),
        config,
    )
    below_threshold = scored.filter(~is_high_risk(config)).join(
        accounts.select("account_id", "account_type"), "account_id", "left"
    )
    labeled = with_fraud_label(
        below_threshold.select(
            "transaction_id", _build_feature_array(config).alias("traits")
        ),
        chargebacks,
    )
    feature_set_counts = labeled.groupBy("traits").agg(
        count("*").alias("payments"), count_if("is_fraud").alias("frauds")
    )
    feature_set_counts = materialize(feature_set_counts, "trait-profiles")

    aggregations = [F.sum(name).alias(name) for name in ("payments", "frauds")]
    total_payments, total_frauds = (
        total or 0 for total in feature_set_counts.agg(*aggregations).first()
    )
    is_frequent = col("frauds") >= max(min_frauds, min_support * total_frauds)
    # Apriori pruning: an infrequent item is in no frequent itemset. At most 12 / `min_support` items are collected.
    frequent_item_counts = (
        feature_set_counts.withColumn("trait", explode("traits"))
        .groupBy("trait")
        .agg(*aggregations)
        .filter(is_frequent)
    )
    frequent_items = lit([row.trait for row in frequent_item_counts.collect()]).cast(
        "array<string>"
    )
    pruned_counts = feature_set_counts.groupBy(
        array_intersect("traits", frequent_items).alias("traits")
    ).agg(*aggregations)

    bit_masks = sequence(lit(1), F.pow(2, size("traits")).cast("int") - 1)
    with_masks = pruned_counts.filter(size("traits") > 0).withColumn(
        "choice", explode(bit_masks)
    )
    subset = F.filter("traits", lambda _, index: getbit("choice", index) == 1)
    frequent_itemsets = (
        with_masks.groupBy(subset.alias("traits"))
        .agg(*aggregations)
        .filter(is_frequent)
    )
    lift = (
        col("frauds")
        / col("payments")
        / try_divide(lit(total_frauds), lit(total_payments))
    )
    return frequent_itemsets.select(
        array_join("traits", " & ").alias("traits"),
        "payments",
        "frauds",
        lift.alias("lift"),
    )


def _build_feature_array(config: RiskConfig) -> Column:
    features = [
        *(
            when(col(score_col) > 0, label)
            for score_col, label in zip(SCORE_COLUMNS, LABELS, strict=True)
        ),
        when(is_night(), "night"),
        when(
            micros_between("prev_txn_time", "txn_time")
            <= to_micros(config.velocity_span),
            "rapid",
        ),
        *(concat(lit(f"{name}="), name) for name in _CATEGORICAL_FEATURES),
    ]
    return sort_array(array_compact(array(*features)))
