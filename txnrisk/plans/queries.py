"""Dry runs of the batch jobs: each runs on a scratch copy of the input tables and returns the stored result."""

from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from txnrisk.functions.clock import timestamp_literal
from txnrisk.operators.joins import union_all
from txnrisk.period import RANGE_END, RANGE_START, RUN_TIME, SUMMARY_BUILT_AT
from txnrisk.plans import (
    auditing,
    drill,
    erasure,
    intake,
    layout,
    merges,
    nightly,
    scan,
    scores,
    setup,
    summaries,
)
from txnrisk.plans.views import register_views, release_flagged_payments, report_totals
from txnrisk.reports.customers import account_activity, daily_account_totals
from txnrisk.session import clone_session
from txnrisk.sources import schemas
from txnrisk.sources.scratch import materialize, scratch_folder
from txnrisk.sources.store import Store
from txnrisk.sources.tables import read_table

_NEW_FLAG_COLUMNS = (
    "transaction_id",
    "flag_id",
    "rule_triggered",
    "risk_score",
    "flagged_at",
)


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven tables into a new store, register its SQL views, and return row and null counts per column."""
    store = Store(spark, scratch_folder(spark, "store"))
    with store.change() as change:
        setup.create_tables(change)
        setup.load_tables(change, data_dir)
    register_views(store)
    return setup.profile_store(store)


def load_master_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sign-up feed and return the outcome of each line."""
    feed = read_table(spark, data_dir, schemas.MASTER_FEED)
    load_log = intake.load_master_feed(Store.working_copy(spark, data_dir), feed)
    return load_log.select("line_id", "target_table", "outcome")


def load_txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment feed and return the rows inserted into the ledger."""
    return intake.load_txn_feed(
        Store.working_copy(spark, data_dir),
        read_table(spark, data_dir, schemas.TXN_FEED),
    )


def risk_engine_flags(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score every successful payment and return the newly inserted flags."""
    return scan.flag_high_risk(Store.working_copy(spark, data_dir), run_time).select(
        *_NEW_FLAG_COLUMNS
    )


def fraud_scan(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the batch scan, which excludes reviewed payments, and return the newly inserted flags."""
    result = scan.run_fraud_scan(Store.working_copy(spark, data_dir), run_time)
    result.raise_if_failed()
    return result.flags.select(*_NEW_FLAG_COLUMNS)


def fraud_scan_recovery(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a failed scan, a retry and a rerun, and return their log entries."""
    return drill.run_recovery_drill(Store.working_copy(spark, data_dir), run_time)


def refresh_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the summary of flags by month and merchant category."""
    return summaries.refresh_fraud_summary(Store.working_copy(spark, data_dir))


def incremental_fraud_summary(
    spark: SparkSession, data_dir: str, built_at: datetime = SUMMARY_BUILT_AT
) -> DataFrame:
    """Aggregate flags raised before `built_at`, merge in later ones, and return each group with its merge action."""
    store = Store.working_copy(spark, data_dir)
    summary = summaries.MONTHLY_TOTALS
    flags = store.read(schemas.FRAUD_FLAGS)
    is_new = col("flagged_at") >= timestamp_literal(built_at)
    summary.fold_in(store, flags.filter(~is_new | isnull("flagged_at")))
    before = summary.read(store)
    summary.fold_in(store, flags.filter(is_new))
    return summary.compare(before, summary.read(store))


def nightly_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the review, ingestion, scan and refresh steps in order, and return the resulting summary."""
    store = Store.working_copy(spark, data_dir)
    return nightly.nightly_run(
        store, data_dir, scratch_folder(spark, "progress"), run_time
    )


def all_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the hits of all six standalone rules."""
    return scores.store_rule_hits(Store.working_copy(spark, data_dir))


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the ledger, apply the payment feed, and return the inserted or updated scores."""
    store = Store.working_copy(spark, data_dir)
    scores.store_scores(store)
    score_changes = scores.update_scores(
        store, read_table(spark, data_dir, schemas.TXN_FEED)
    )
    new_score = col("total_risk_score").alias("new_score")
    return score_changes.select(
        "transaction_id", "account_id", "old_score", new_score, "rules_triggered"
    )


def write_account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the successful payments by account and time, and return each account's activity from that table."""
    store = Store.working_copy(spark, data_dir)
    layout.write_account_timeline(store)
    return union_all(map(account_activity, layout.payments_by_account(store)))


def transactions_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Partition the ledger by day and return the payments from `start` (inclusive) to `end` (exclusive)."""
    store = Store.working_copy(spark, data_dir)
    layout.write_daily_ledger(store)
    return layout.transactions_between(store, start, end)


def maintain_ledger_layouts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the ledger layouts, run a load, purge and scan, and return daily account totals read from the layouts."""
    store = Store.working_copy(spark, data_dir)
    layout.arrange_ledger(store)
    intake.load_txn_feed(store, read_table(spark, data_dir, schemas.TXN_FEED))
    erasure.purge_transactions(
        store, read_table(spark, data_dir, schemas.DELETE_REQUESTS)
    )
    result = scan.run_fraud_scan(store, run_time)
    result.raise_if_failed()
    flagged = result.flags.join(store.read(layout.PAYMENTS_BY_ID), "transaction_id")
    return daily_account_totals(
        store.read(schemas.TXNS), union_all(layout.payments_by_account(store)), flagged
    )


def live_report_views(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Register the report views once and return their totals initially and after a scan, purge, erasure and refresh."""
    # Temp views are session-scoped, so other work in the caller's session could replace them between stages.
    spark = clone_session(spark)
    store = Store.working_copy(spark, data_dir)
    requests = read_table(spark, data_dir, schemas.DELETE_REQUESTS)
    register_views(store)
    stages = [
        lambda: summaries.refresh_fraud_summary(store),
        lambda: scan.run_fraud_scan(store, run_time).raise_if_failed(),
        lambda: erasure.purge_transactions(store, requests),
        lambda: erasure.delete_customers(store, requests),
        lambda: summaries.refresh_fraud_summary(store),
    ]
    totals = []
    with ExitStack() as cache_stack:
        cache_stack.callback(release_flagged_payments, spark)
        for stage_no, stage in enumerate(stages):
            stage()
            stage_totals = report_totals(spark, cached_in=cache_stack)
            totals.append(
                materialize(
                    stage_totals.select(lit(stage_no).alias("stage_no"), "*"), "totals"
                )
            )
    return union_all(totals)


def purge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the purge requests and report the deleted and retained data per account."""
    store = Store.working_copy(spark, data_dir)
    before = store.snapshot()
    erasure.purge_transactions(
        store, read_table(spark, data_dir, schemas.DELETE_REQUESTS)
    )
    return erasure.purge_report(before, store.snapshot())


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer erasure requests and return the outcome of each."""
    requests = read_table(spark, data_dir, schemas.DELETE_REQUESTS)
    return erasure.delete_customers(Store.working_copy(spark, data_dir), requests)


def merge_flag_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the analysts' reviews into the flag table and return the updated table."""
    store = Store.working_copy(spark, data_dir)
    merges.merge_flag_reviews(store, read_table(spark, data_dir, schemas.FLAG_REVIEWS))
    return store.read(schemas.FRAUD_FLAGS)


def merge_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the accounts table and return the updated table."""
    store = Store.working_copy(spark, data_dir)
    merges.merge_account_changes(
        store, read_table(spark, data_dir, schemas.ACCOUNT_CHANGES)
    )
    return store.read(schemas.ACCOUNTS)


def apply_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the valid account changes, audit the updates, and return the accounts with their new audit entries."""
    store = Store.working_copy(spark, data_dir)
    auditing.apply_account_changes(
        store, read_table(spark, data_dir, schemas.ACCOUNT_CHANGES)
    )
    return auditing.accounts_with_audit_entries(store)
