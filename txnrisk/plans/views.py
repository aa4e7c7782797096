"""Automatically refreshed SQL temp views over the store's tables and reports."""

import logging
import threading
from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.functions.numbers import money_total
from txnrisk.operators.joins import union_all
from txnrisk.plans.layout import PAYMENTS_BY_ID
from txnrisk.plans.summaries import FRAUD_SUMMARY
from txnrisk.reports import flags as flag_reports
from txnrisk.reports.customers import customer_risk_profile
from txnrisk.sources.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FRAUD_FLAGS,
    MERCHANTS,
    STORED_TABLES,
    TXNS,
)
from txnrisk.sources.store import Store

# Report name -> (view name, SQL expression for the flag count per row, score column).
REPORTS = {
    "high_risk_transactions": ("v_high_risk_transactions", "1", "risk_score"),
    "fraud_by_merchant_category": (
        "v_fraud_by_merchant_category",
        "total_flags",
        "average_risk_score",
    ),
    "customer_risk_profile": (
        "v_customer_risk_profile",
        "total_flagged_transactions",
        "highest_risk_score",
    ),
    "daily_fraud_trend": (
        "v_daily_fraud_trend",
        "daily_flag_count",
        "daily_avg_risk_score",
    ),
    "refresh_fraud_summary": ("mv_fraud_summary", "total_flags", "average_risk_score"),
}

# Reports that are invalidated together. Each group is aggregated in one query plan to reuse scans and shuffles.
_REPORT_GROUPS = (
    ("high_risk_transactions", "customer_risk_profile"),
    ("fraud_by_merchant_category", "daily_fraud_trend"),
    ("refresh_fraud_summary",),
)

_FLAGGED_PAYMENTS_VIEW = "_flagged_payments"

logger = logging.getLogger(__name__)


class StoreViews:
    """A session's temp views over one store: one named after each table, plus the views in `REPORTS`."""

    def __init__(self, store: Store, config: RiskConfig):
        self._store, self._config = store, config
        self._entries: dict[str, dict | None] = {}
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.Lock()

    @property
    def names(self) -> list[str]:
        return [*self._tables, *(view for view, *_ in REPORTS.values())]

    def refresh(self) -> None:
        """Update the views to the latest snapshot. File listing is repeated only for tables that have changed."""
        with self._lock:
            snapshot = self._store.snapshot()
            tables = STORED_TABLES | {FRAUD_SUMMARY.name: FRAUD_SUMMARY}
            tables |= {
                name: snapshot.table(name).unbucketed for name in snapshot.tables
            }
            entries = {name: snapshot.tables.get(name) for name in tables}
            for name in self._tables.keys() - tables.keys():
                self._store.spark.catalog.dropTempView(name)
                del self._tables[name]
            changed = [
                name
                for name in tables
                if name not in self._entries or entries[name] != self._entries[name]
            ]
            for name in changed:
                self._tables[name] = snapshot.read(tables[name])
                self._tables[name].createOrReplaceTempView(name)
            if TXNS.name in changed or FRAUD_FLAGS.name in changed:
                self._share_flagged_payments()
            if entries != self._entries:
                for (view, *_), report_df in zip(
                    REPORTS.values(), self._reports(), strict=True
                ):
                    report_df.createOrReplaceTempView(view)
            self._entries = entries

    def _payments(self) -> DataFrame:
        """Project the ledger to the columns the summary job reads, so that job also hits the flagged payments cache."""
        return self._tables[TXNS.name].select(*PAYMENTS_BY_ID.columns)

    def _share_flagged_payments(self) -> None:
        """Lazily cache the flagged payments on executor disk. The first report read populates the cache."""
        spark = self._store.spark
        release_flagged_payments(spark)
        flagged = flag_reports.flagged_payments(
            self._tables[FRAUD_FLAGS.name], self._payments()
        )
        flagged.createOrReplaceTempView(_FLAGGED_PAYMENTS_VIEW)
        spark.catalog.cacheTable(_FLAGGED_PAYMENTS_VIEW, StorageLevel.DISK_ONLY)

    def _reports(self) -> list[DataFrame]:
        customers, accounts, merchants, flags = (
            self._tables[table.name]
            for table in (CUSTOMERS, ACCOUNTS, MERCHANTS, FRAUD_FLAGS)
        )
        txns = self._payments()
        flagged = flag_reports.flagged_payments(flags, txns)
        return [
            flag_reports.high_risk_transactions(
                flags, txns, accounts, customers, merchants, self._config, flagged
            ),
            flag_reports.fraud_by_merchant_category(flags, txns, merchants),
            customer_risk_profile(customers, accounts, txns, flags),
            flag_reports.daily_fraud_trend(flags),
            self._tables[FRAUD_SUMMARY.name],
        ]


def register_views(
    store: Store, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> StoreViews:
    """Register all tables, the four reports and the stored summary as temp views, replacing any other store's.

    The views refresh automatically after each commit by a job or stream in this process. Changes from other
    processes become visible after the next such commit, or after calling `refresh`.
    """
    views = StoreViews(store, config)
    views.refresh()

    def refresh_on_commit() -> None:
        # The job has already committed, so an unreadable view must not make it appear to have failed.
        try:
            views.refresh()
        except AnalysisException as error:
            logger.warning("the views of %s are out of date: %s", store.root, error)

    store.watch(f"views of session {id(store.spark)}", refresh_on_commit)
    return views


def release_flagged_payments(spark: SparkSession) -> None:
    """Release the disk cache shared by the session's report views. Their results are unaffected."""
    spark.catalog.dropTempView(_FLAGGED_PAYMENTS_VIEW)


def report_totals(spark: SparkSession, cached_in: ExitStack | None = None) -> DataFrame:
    """Return the current control totals for each report view: `report_rows`, `flag_total` and `score_total`.

    If `cached_in` is given, the totals are cached until that stack closes and reused while their views are unchanged.
    """
    group_totals = [
        union_all(_view_totals(spark, report) for report in group)
        for group in _REPORT_GROUPS
    ]
    if cached_in is not None:
        for totals in group_totals:
            cached_in.callback(totals.cache().unpersist)
    # The select stops Spark from flattening the nested unions, which would cause cache misses for the groups.
    return union_all(totals.select("*") for totals in group_totals)


def _view_totals(spark: SparkSession, report: str) -> DataFrame:
    view, flag_count_expr, score_column = REPORTS[report]
    return spark.table(view).agg(
        lit(report).alias("report_name"),
        count("*").alias("report_rows"),
        coalesce(F.sum(expr(flag_count_expr)), lit(0)).alias("flag_total"),
        money_total(score_column).alias("score_total"),
    )
