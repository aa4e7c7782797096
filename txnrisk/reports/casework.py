"""Case management reports: review queue, alert cases, supporting evidence, backlog and verdicts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    when,
)

from txnrisk.detection.payments import TIME_ORDER, select_successful_payments
from txnrisk.functions.clock import DAY, utc_day
from txnrisk.functions.numbers import money_total
from txnrisk.operators.joins import skew_join, bloom_filter_join
from txnrisk.operators.sessions import sessionize_buckets, session_bucket
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.operators.slicing import find_hot_keys
from txnrisk.operators.timeline import (
    LastNonNull,
    RunningAggregate,
    with_window_features,
)

EVIDENCE_COLUMNS = (
    "transaction_id",
    "txn_time",
    "amount",
    "merchant_id",
    "location_city",
)


def review_queue(flags: DataFrame) -> DataFrame:
    """Return open flags, where `reviewed` is false. Flags with a null `reviewed` are excluded."""
    open_flags = flags.filter(~col("reviewed"))
    return open_flags.select(
        "flag_id", "transaction_id", "rule_triggered", "risk_score", "flagged_at"
    )


def alert_cases(
    flags: DataFrame, txns: DataFrame, accounts: DataFrame, gap: timedelta = DAY
) -> DataFrame:
    """Sessionize each customer's open flags into cases, splitting where payments are more than `gap` apart."""
    # The minimum of this struct is the highest score, with ties broken by the oldest flag.
    priority = struct((-col("risk_score")).alias("rank"), "flag_id")
    by_payment = review_queue(flags).groupBy("transaction_id")
    flagged = by_payment.agg(count("*").alias("flags"), F.min(priority).alias("lead"))
    payments = (
        bloom_filter_join(flagged, txns, "transaction_id")
        .join(accounts, "account_id")
        .select(
            "customer_id",
            "account_id",
            "txn_time",
            "amount",
            "flags",
            "lead",
            session_bucket("txn_time", gap),
        )
    )
    payments = materialize_if_large(payments, "flagged-payments")
    events = payments.select("customer_id", "txn_time", col("txn_time").alias("until"))
    cases = sessionize_buckets(events, "customer_id", "txn_time", "until", gap).drop(
        "txn_time", "until"
    )
    return (
        skew_join(payments, cases, ["customer_id", "cell"])
        .groupBy("customer_id", col("session_start").alias("case_start"))
        .agg(
            F.max("txn_time").alias("case_end"),
            F.sum("flags").alias("flags"),
            count("*").alias("payments"),
            count_distinct("account_id").alias("accounts"),
            money_total("amount").alias("total_amount"),
            (-F.min("lead")["rank"]).alias("top_score"),
            F.min("lead")["flag_id"].alias("lead_flag_id"),
        )
    )


def flag_evidence(
    flags: DataFrame, txns: DataFrame, num_payments: int = 5
) -> DataFrame:
    """For each open flag, return the account's last `num_payments` successful payments before the flagged one.

    Flags are unioned into each account's timeline, sorted just before their own payment. Payments are assigned
    round-robin to `num_payments` slots, like a ring buffer, so at any flag row the last non-null value of each slot
    is one of the preceding payments.
    """
    flag_rows = bloom_filter_join(review_queue(flags), txns, "transaction_id").select(
        "flag_id", "account_id", *TIME_ORDER
    )
    rows = select_successful_payments(txns).unionByName(
        materialize_if_large(flag_rows, "open-flags"), allowMissingColumns=True
    )
    rows = rows.withColumns(
        {"is_payment": isnull("flag_id"), "flag_id": coalesce("flag_id", lit(0))}
    )
    order_by = [*TIME_ORDER, "is_payment", "flag_id"]
    hot_keys = find_hot_keys(rows, ["account_id"])

    is_payment = col("is_payment")
    position = col("place")
    rows = with_window_features(
        rows,
        ["account_id"],
        order_by,
        {"place": RunningAggregate(F.sum, is_payment.cast("int"))},
        hot_keys,
    )
    slots = {
        f"slot_{n}": LastNonNull(
            when(
                is_payment & (position % num_payments == n),
                struct("place", *EVIDENCE_COLUMNS),
            )
        )
        for n in range(num_payments)
    }
    flag_slots = with_window_features(
        rows, ["account_id"], order_by, slots, hot_keys
    ).filter(~is_payment)
    preceding = flag_slots.select(
        "flag_id", position.alias("flag_place"), inline(array(*slots))
    ).filter(position.isNotNull())
    steps_back = (col("flag_place") - position + 1).cast("int")
    return preceding.select(
        "flag_id", steps_back.alias("steps_back"), *EVIDENCE_COLUMNS
    )


def review_backlog_by_day(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count flags opened, closed and still open per calendar day. A flag closes at its first completed review."""
    first_reviews = (
        reviews.filter("reviewed")
        .groupBy("flag_id")
        .agg(F.min("reviewed_at").alias("closed_at"))
    )
    dated_flags = flags.filter("flagged_at IS NOT NULL").join(
        first_reviews, "flag_id", "left"
    )
    close_time = when(isnotnull("closed_at"), greatest("flagged_at", "closed_at"))
    events = dated_flags.select(
        posexplode(array("flagged_at", close_time)).alias("closes", "at")
    ).dropna()
    daily_counts = events.groupBy(utc_day("at").alias("day")).agg(
        F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed")
    )
    # The data is now one row per day with events; each row's backlog is forward-filled over the following gap.
    day_window = Window.orderBy("day")
    range_end = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    date_ranges = daily_counts.withColumns(
        {
            "until": range_end,
            "backlog": F.sum(col("opened") - col("closed")).over(day_window),
        }
    )
    is_event_day = col("backlog_day") == col("day")
    return date_ranges.withColumn(
        "backlog_day", explode(sequence("day", "until"))
    ).select(
        "backlog_day",
        *(
            when(is_event_day, col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "backlog",
    )


def flag_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each reviewed flag's latest `review_id` and its fraud `verdict`, which is null if the review gave none."""
    return reviews.groupBy("flag_id").agg(
        F.max("review_id").alias("review_id"),
        _from_latest_review("is_fraud").alias("verdict"),
    )


def payment_verdicts(flags: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each flagged payment with the `verdict` of the latest review across its flags, or null."""
    flags_with_verdicts = flags.join(flag_verdicts(reviews), "flag_id", "left")
    return flags_with_verdicts.groupBy("transaction_id").agg(
        _from_latest_review("verdict").alias("verdict")
    )


def _from_latest_review(column: str) -> Column:
    return max_by(column, "review_id")
