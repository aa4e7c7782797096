"""Rule definitions shared by the standalone queries, risk scoring and the arrival check."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from txnrisk.config import RiskConfig
from txnrisk.detection.payments import TIME_ORDER
from txnrisk.functions.clock import MICROSECOND, to_micros, micros_between
from txnrisk.functions.numbers import cents, money_mean
from txnrisk.operators.slicing import HotKeys
from txnrisk.operators.timeline import (
    WindowFeature,
    LastNonNull,
    PrecedingRowsSum,
    Shifted,
    TimeRangeSum,
    with_window_features,
)

# Rule labels, in the order they are listed on a fraud flag.
VELOCITY_ABUSE = "VELOCITY ABUSE"
AMOUNT_ANOMALY = "AMOUNT ANOMALY"
GEOGRAPHIC_IMPOSSIBILITY = "GEOGRAPHIC IMPOSSIBILITY"
FLAGGED_MERCHANT_REPEAT = "FLAGGED MERCHANT REPEAT"
DORMANT_ACCOUNT_SPIKE = "DORMANT ACCOUNT SPIKE"
ROUND_AMOUNT_CLUSTERING = "ROUND AMOUNT CLUSTERING"
LABELS = (
    VELOCITY_ABUSE,
    AMOUNT_ANOMALY,
    GEOGRAPHIC_IMPOSSIBILITY,
    FLAGGED_MERCHANT_REPEAT,
    DORMANT_ACCOUNT_SPIKE,
    ROUND_AMOUNT_CLUSTERING,
)
LABEL_SEPARATOR = ", "


@dataclass(frozen=True)
class Rule:
    """A fraud rule that evaluates a payment against its account's history.

    `figures` are window features over the history, `features` are derived from them, and `fires` is the trigger
    condition. Payments outside `scope` neither contribute nor trigger, so standalone runs drop them before the shuffle.
    """

    label: str
    points: int
    figures: dict[str, WindowFeature]
    fires: Column
    features: dict[str, Column] = field(default_factory=dict)
    scope: Column = field(default_factory=lambda: lit(True))

    @property
    def score(self) -> Column:
        return when(self.fires, self.points).otherwise(0)


def add_rule_features(
    payments: DataFrame,
    rules: Sequence[Rule],
    hot_keys: HotKeys | None = None,
    owner: str = "account_id",
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Add the window and derived features required by `rules` in a single pass, partitioned by `owner`."""
    window_features = {
        name: feature for rule in rules for name, feature in rule.figures.items()
    }
    derived_features = {
        name: feature for rule in rules for name, feature in rule.features.items()
    }
    temp_cols = [name for name in window_features if name.startswith("_")]
    return (
        with_window_features(payments, [owner], order, window_features, hot_keys)
        .withColumns(derived_features)
        .drop(*temp_cols)
    )


def format_triggered_rules(scores: dict[str, Column]) -> Column:
    """Concatenate the labels with a positive score, returning an empty string if there are none."""
    return concat_ws(
        LABEL_SEPARATOR, *(when(score > 0, label) for label, score in scores.items())
    )


def is_round_amount(config: RiskConfig) -> Column:
    return cents("amount") % (100 * config.round_unit) == 0


def velocity(config: RiskConfig) -> Rule:
    return Rule(
        VELOCITY_ABUSE,
        config.velocity_points,
        figures={"txn_count_10m": TimeRangeSum(lit(1), config.velocity_span)},
        fires=col("txn_count_10m") > config.velocity_max_count,
    )


def amount_over_recent_payments(config: RiskConfig) -> Rule:
    return Rule(
        AMOUNT_ANOMALY,
        config.amount_points,
        figures={
            "_recent_total": PrecedingRowsSum(col("amount"), config.amount_lookback),
            "_recent_count": PrecedingRowsSum(lit(1), config.amount_lookback),
        },
        features={
            "avg_amount_30_txns": money_mean(col("_recent_total"), col("_recent_count"))
        },
        fires=col("amount") > col("avg_amount_30_txns") * config.amount_factor,
    )


def amount_over_recent_days(config: RiskConfig) -> Rule:
    return Rule(
        AMOUNT_ANOMALY,
        config.amount_points,
        figures={
            "_span_total": TimeRangeSum(
                col("amount"), config.amount_span, ahead=-MICROSECOND
            ),
            "_span_count": TimeRangeSum(lit(1), config.amount_span, ahead=-MICROSECOND),
        },
        features={"avg_amount_30d": money_mean(col("_span_total"), col("_span_count"))},
        fires=col("amount") > col("avg_amount_30d") * config.amount_factor,
    )


def travel_from_last_known_city(config: RiskConfig) -> Rule:
    has_location = col("location_city").isNotNull()
    return Rule(
        GEOGRAPHIC_IMPOSSIBILITY,
        config.travel_points,
        figures={
            "last_known_city": LastNonNull(col("location_city")),
            "last_located_time": LastNonNull(when(has_location, col("txn_time"))),
        },
        fires=_is_impossible_travel("last_known_city", "last_located_time", config),
        scope=has_location,
    )


def travel_from_previous_payment(config: RiskConfig) -> Rule:
    return Rule(
        GEOGRAPHIC_IMPOSSIBILITY,
        config.travel_points,
        figures={
            "prev_city": Shifted(col("location_city"), -1),
            "prev_txn_time": Shifted(col("txn_time"), -1),
        },
        fires=_is_impossible_travel("prev_city", "prev_txn_time", config),
    )


def watchlist_repeat(
    config: RiskConfig,
    listed: str = "on_watchlist",
    count: str = "flagged_txn_count_7d",
) -> Rule:
    """Build the watchlist rule. `listed` names the watchlist indicator column and `count` the output count column."""
    return Rule(
        FLAGGED_MERCHANT_REPEAT,
        config.watchlist_points,
        figures={count: TimeRangeSum(when(col(listed), 1), config.watchlist_span)},
        features={count: when(col(listed), col(count))},
        fires=col(count) > config.watchlist_max_count,
        scope=col(listed),
    )


def dormancy(config: RiskConfig) -> Rule:
    gap_micros = micros_between("prev_txn_time", "txn_time")
    return Rule(
        DORMANT_ACCOUNT_SPIKE,
        config.dormancy_points,
        figures={"prev_txn_time": Shifted(col("txn_time"), -1)},
        fires=(gap_micros > to_micros(config.dormancy_gap))
        & (col("amount") > config.dormancy_amount),
    )


def round_amounts(config: RiskConfig) -> Rule:
    is_round = is_round_amount(config)
    return Rule(
        ROUND_AMOUNT_CLUSTERING,
        config.round_points,
        figures={
            "round_txn_count_24h": TimeRangeSum(when(is_round, 1), config.round_span)
        },
        features={"round_txn_count_24h": when(is_round, col("round_txn_count_24h"))},
        fires=col("round_txn_count_24h") >= config.round_min_count,
        scope=is_round,
    )


def _is_impossible_travel(
    prev_city_col: str, prev_time_col: str, config: RiskConfig
) -> Column:
    within_window = micros_between(prev_time_col, "txn_time") <= to_micros(
        config.travel_span
    )
    return within_window & (col("location_city") != col(prev_city_col))
