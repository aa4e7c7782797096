"""Six synthetic fraud scenarios, one per rule, that can be injected into any ledger."""

from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.definitions import add_rule_features
from txnrisk.detection.payments import (
    busy_accounts,
    select_successful_payments,
    add_watchlist_flag,
)
from txnrisk.detection.scoring import score_transactions, build_scoring_rules
from txnrisk.functions.clock import DAY, HOUR, MINUTE, timestamp_literal, to_micros
from txnrisk.functions.keys import deterministic_uuid
from txnrisk.functions.numbers import MONEY_TYPE
from txnrisk.quality.defaults import apply_defaults
from txnrisk.sources.schemas import TXNS
from txnrisk.sources.tables import create_literal_df


class ScenarioPayment(NamedTuple):
    """A synthetic payment with a transaction time of `now - ago`."""

    ago: timedelta
    amount: int
    away: bool = False
    on_watchlist: bool = False


DORMANCY_SCENARIO = 4
DORMANCY_PERIOD = 65 * DAY

# Payments by scenario ID. IDs follow the order of the rules that the scenarios are designed to trigger.
SCENARIOS = {
    0: [ScenarioPayment(5 * DAY - n * MINUTE, 50) for n in range(1, 8)],
    1: [
        *(ScenarioPayment((10 + n) * DAY, 100) for n in range(1, 6)),
        ScenarioPayment(10 * DAY, 5_000),
    ],
    2: [
        ScenarioPayment(15 * DAY, 500),
        ScenarioPayment(15 * DAY - 10 * MINUTE, 600, away=True),
    ],
    3: [ScenarioPayment((20 - n) * DAY, 100, on_watchlist=True) for n in range(1, 5)],
    4: [ScenarioPayment(DORMANCY_PERIOD, 50), ScenarioPayment(DAY, 15_000)],
    5: [ScenarioPayment(25 * DAY - 2 * n * HOUR, 2_000) for n in range(1, 5)],
}

# (city, country) of the injected ledger rows.
HOME_LOCATION = ("Mumbai", "India")
FOREIGN_LOCATION = ("New York", "USA")


def assign_scenarios(accounts: DataFrame) -> DataFrame:
    """Assign one scenario to each account, using its ID modulo the number of scenarios."""
    return accounts.select(
        "account_id",
        pmod("account_id", lit(len(SCENARIOS))).cast("int").alias("scenario"),
    )


def inject_scenarios(
    txns: DataFrame,
    assignments: DataFrame,
    now: datetime,
    merchant_id: int | None,
    watchlisted_merchant_id: int,
) -> DataFrame:
    """Return the ledger with the payments of each `(account_id, scenario)` assignment injected as successful debits."""
    is_foreign = col("away")
    synthetic_payments = _build_synthetic_payments(assignments, now).withColumns(
        {
            "merchant_id": when(col("on_watchlist"), watchlisted_merchant_id)
            .otherwise(merchant_id)
            .cast("long"),
            "location_city": when(is_foreign, FOREIGN_LOCATION[0]).otherwise(
                HOME_LOCATION[0]
            ),
            "location_country": when(is_foreign, FOREIGN_LOCATION[1]).otherwise(
                HOME_LOCATION[1]
            ),
            "txn_type": lit("debit"),
            "status": lit("success"),
        }
    )
    return _simulate_dormancy(txns, assignments, now).unionByName(
        apply_defaults(synthetic_payments, TXNS).select(*TXNS.columns)
    )


def backtest_scenarios(
    txns: DataFrame,
    merchants: DataFrame,
    assignments: DataFrame,
    now: datetime,
    cities: tuple[str, str] = ("A", "B"),
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> DataFrame:
    """Score each synthetic payment in the context of its account's real history.

    Synthetic payments have no real merchant and use the first of the two placeholder `cities`, or the second if `away`
    is set. They sort after real payments with the same timestamp.
    """
    real_payments = add_watchlist_flag(
        _simulate_dormancy(select_successful_payments(txns), assignments, now),
        merchants,
    ).withColumn("planted", lit(False))
    synthetic_payments = _build_synthetic_payments(assignments, now).withColumns(
        {
            "location_city": when(col("away"), cities[1]).otherwise(cities[0]),
            "planted": lit(True),
        }
    )
    payments = real_payments.unionByName(
        synthetic_payments.drop("away"), allowMissingColumns=True
    )
    order_cols = ["txn_time", "planted", "transaction_id"]
    features = add_rule_features(
        payments, build_scoring_rules(config), busy_accounts(txns), order=order_cols
    )
    return score_transactions(features.filter("planted"), config).select(
        "account_id",
        "txn_time",
        "scenario",
        "amount",
        "total_risk_score",
        "rules_triggered",
    )


def _build_synthetic_payments(assignments: DataFrame, now: datetime) -> DataFrame:
    payment_templates = create_literal_df(
        assignments.sparkSession,
        (
            (
                scenario,
                to_micros(payment.ago),
                Decimal(payment.amount),
                payment.away,
                payment.on_watchlist,
            )
            for scenario, payments in SCENARIOS.items()
            for payment in payments
        ),
        f"scenario int, ago bigint, amount {MONEY_TYPE}, away boolean, on_watchlist boolean",
    )
    txn_micros = unix_micros(timestamp_literal(now)) - col("ago")
    derived_cols = {
        "txn_time": timestamp_micros(txn_micros),
        "transaction_id": deterministic_uuid("account_id", "scenario", txn_micros),
    }
    return (
        assignments.join(broadcast(payment_templates), "scenario")
        .withColumns(derived_cols)
        .drop("ago")
    )


def _simulate_dormancy(
    txns: DataFrame, assignments: DataFrame, now: datetime
) -> DataFrame:
    """Drop transactions after `now - DORMANCY_PERIOD` for accounts assigned the dormancy scenario."""
    dormant_accounts = assignments.filter(col("scenario") == DORMANCY_SCENARIO).select(
        col("account_id").alias("sleeper")
    )
    is_recent_activity = (col("account_id") == col("sleeper")) & (
        col("txn_time") > timestamp_literal(now - DORMANCY_PERIOD)
    )
    return txns.join(dormant_accounts, is_recent_activity, "left_anti")
