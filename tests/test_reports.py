from datetime import UTC, date, datetime
from decimal import Decimal

from txnrisk.reports import flags as flag_reports
from txnrisk.reports import queries
from txnrisk.reports.customers import customer_risk_profile
from txnrisk.sources.schemas import ACCOUNTS, CUSTOMERS, FRAUD_FLAGS, TXNS

from .helpers import NOW, MICROSECOND, create_df, collect_by_key, payment, records


def test_average_risk_score_rounds_half_up(spark):
    flags_df = create_df(
        spark,
        FRAUD_FLAGS,
        [{"risk_score": score, "flagged_at": NOW} for score in [40] * 193 + [41] * 7],
    )
    assert flag_reports.daily_fraud_trend(
        flags_df
    ).first().daily_avg_risk_score == Decimal("40.04")


def test_daily_trend_uses_row_based_window_over_utc_days_and_lists_nulls_first(spark):
    midnight = datetime(2024, 2, 1, tzinfo=UTC)
    times = [
        datetime(1969, 12, 31, 12, tzinfo=UTC),
        *[midnight - MICROSECOND] * 3,
        midnight,
        None,
    ]
    flags_df = create_df(
        spark, FRAUD_FLAGS, [{"risk_score": 1, "flagged_at": time} for time in times]
    )
    trend_df = flag_reports.daily_fraud_trend(flags_df)
    assert [
        (row["flag_day"], str(row["rolling_7d_avg_flags"])) for row in records(trend_df)
    ] == [
        (None, "1.50"),
        (date(2024, 2, 1), "1.67"),
        (date(2024, 1, 31), "2.00"),
        (date(1969, 12, 31), "1.00"),
    ]


def test_risk_levels_at_threshold_boundaries(spark):
    cases = {
        (0, 0): "LOW",
        (20, 39): "LOW",
        (19, 39): "MEDIUM",
        (20, 40): "MEDIUM",
        (10, 79): "MEDIUM",
    }
    cases |= {(9, 0): "HIGH", (50, 80): "HIGH"}
    accounts, txns, flags = [], [], []
    for account_id, (num_payments, score) in enumerate(cases):
        accounts.append(
            {"account_id": account_id, "customer_id": str((num_payments, score))}
        )
        txns += [
            payment(f"{account_id}.{n}", account=account_id)
            for n in range(num_payments)
        ]
        flags.append(
            {
                "transaction_id": f"{account_id}.0",
                "rule_triggered": "any",
                "risk_score": score,
            }
        )
    customers = [*accounts, {"customer_id": "without an account"}]
    tables = {CUSTOMERS: customers, ACCOUNTS: accounts, TXNS: txns, FRAUD_FLAGS: flags}
    profile_df = customer_risk_profile(
        *(create_df(spark, table, rows) for table, rows in tables.items())
    )
    assert collect_by_key(profile_df, "customer_id", "risk_level") == {
        str(case): level for case, level in cases.items()
    }


def test_ranked_reports_are_sorted_descending(spark, sample_bank):
    sort_columns = {
        queries.high_risk_transactions: "risk_score",
        queries.fraud_by_merchant_category: "total_flags",
    }
    for report, column in sort_columns.items():
        values = [row[column] for row in records(report(spark, sample_bank))]
        assert values == sorted(values, reverse=True)
