"""Unsupervised anomaly detection for payments that trigger no rule.

The model is a histogram-based outlier score (HBOS) with one histogram per feature. A feature's surprisal measures, in
bits, how much rarer the payment's bin is than the most frequent bin, and a payment's score is the sum over its
features. Unlike distance-based methods, it handles categorical features and heavy tails, and it identifies the feature
that contributed most.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
    width_bucket,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.definitions import is_round_amount
from txnrisk.detection.payments import successful
from txnrisk.functions.clock import utc_hour
from txnrisk.functions.columns import sum_of
from txnrisk.models import behaviour
from txnrisk.operators.numbering import assign_row_numbers
from txnrisk.sources.schemas import ACCOUNTS, MERCHANTS, TXNS, Field
from txnrisk.sources.scratch import materialize

# Bins per histogram. The first and last bins hold out-of-range values.
_NUM_BINS = 32


def detect_anomalous_payments(
    txns: DataFrame,
    accounts: DataFrame,
    merchants: DataFrame,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Return successful payments with risk score 0, with `anomaly_score`, `main_reason` and a 1-based `anomaly_rank`.

    The histograms are fitted on all successful payments, separately for each account type.
    """
    enriched = behaviour.build_payment_features(successful(txns), merchants, config)
    enriched = enriched.join(
        accounts.select("account_id", "account_type"), "account_id", "left"
    )
    cell_offset = _category_index(ACCOUNTS.field("account_type")) * _NUM_BINS
    features = _binned_features(config)
    output_cols = ["transaction_id", "account_id", "txn_time", "amount"]
    cell_cols = [
        (cell_offset + bin_index).alias(name) for name, bin_index in features.items()
    ]
    binned = materialize(
        enriched.select(*output_cols, "total_risk_score", *cell_cols), "binned-payments"
    )

    surprisals = {
        name: _lookup_surprisal(table, name)
        for name, table in _fit_surprisal_tables(binned, list(features)).items()
    }
    candidates = binned.filter("total_risk_score = 0").withColumns(surprisals)
    top_feature = greatest(
        *(
            struct(col(name).alias("bits"), lit(name).alias("trait"))
            for name in features
        )
    )
    scores = candidates.select(
        *output_cols,
        F.round(sum_of(map(col, features)), 6).alias("anomaly_score"),
        top_feature["trait"].alias("main_reason"),
    )
    return assign_row_numbers(
        scores.orderBy(desc("anomaly_score"), "transaction_id"), "anomaly_rank"
    )


def _binned_features(config: RiskConfig) -> dict[str, Column]:
    """Return each feature's bin index. It is null, giving zero surprisal, when the required history is missing."""
    category_field = MERCHANTS.field("category")
    watchlist_offset = when(col("on_watchlist"), len(category_field.allowed)).otherwise(
        0
    )
    return {
        "amount_size": _bin_index(behaviour.log_amount(), 0, 16),
        "amount_against_habit": _bin_index(behaviour.log_amount_ratio(), -4, 4),
        "pause": _bin_index(behaviour.log_seconds_since_previous(), 0, 18),
        "pace": least("txn_count_10m", lit(_NUM_BINS - 1)).cast("int"),
        "hour": utc_hour("txn_time"),
        "merchant": _category_index(category_field) + watchlist_offset,
        "payment_type": _category_index(TXNS.field("txn_type")),
        "city_change": (col("location_city") != col("prev_city")).cast("int"),
        "round_amount": is_round_amount(config).cast("int"),
        "device": col("has_device").cast("int"),
    }


def _bin_index(value: Column, low: float, high: float) -> Column:
    return width_bucket(value, lit(low), lit(high), _NUM_BINS - 2).cast("int")


def _category_index(field: Field) -> Column:
    return coalesce(
        array_position(lit(list(field.allowed)), col(field.name)), lit(0)
    ).cast("int")


def _fit_surprisal_tables(
    binned: DataFrame, feature_names: list[str]
) -> dict[str, dict[int, float]]:
    """Return the surprisal in bits per feature and histogram cell. Each account type has at most `_NUM_BINS` cells."""
    counts = (
        binned.unpivot([], feature_names, "trait", "cell")
        .dropna()
        .groupBy("trait", "cell")
        .count()
        .collect()
    )
    max_counts: dict[tuple[str, int], int] = defaultdict(int)
    for feature, cell, count in counts:
        max_counts[feature, cell // _NUM_BINS] = max(
            max_counts[feature, cell // _NUM_BINS], count
        )
    surprisals: dict[str, dict[int, float]] = {feature: {} for feature in feature_names}
    for feature, cell, count in counts:
        surprisals[feature][cell] = math.log2(
            max_counts[feature, cell // _NUM_BINS] / count
        )
    return surprisals


def _lookup_surprisal(table: dict[int, float], cell_col: str) -> Column:
    values = ", ".join(
        f"{table.get(i, 0.0)!r}D" for i in range(max(table, default=0) + 1)
    )
    return coalesce(get(expr(f"array({values})"), cell_col), lit(0.0))
