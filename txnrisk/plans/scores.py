"""Persist rule hits and risk scores."""

from pyspark.sql import DataFrame

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.payments import PAYMENT_COLUMNS, new_payments
from txnrisk.detection.rescoring import get_rescore_start_times, rescore
from txnrisk.detection.rules import HIT_COLUMNS, find_all_rule_hits
from txnrisk.detection.scoring import score_ledger
from txnrisk.operators.joins import union_all
from txnrisk.plans.layout import payments_by_account, payments_by_id
from txnrisk.sources.schemas import MERCHANTS, TXNS, Layout, Table, unconstrained_fields
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Writable

RULE_HITS = Table(
    "rule_hits",
    ("transaction_id", "rule_triggered"),
    TXNS.pick(*HIT_COLUMNS) + unconstrained_fields(rule_triggered="string"),
)

# Scores are denormalized with their input columns, so rescoring needs no join to the ledger.
RISK_SCORES = Table(
    "risk_scores",
    TXNS.key,
    TXNS.pick(*PAYMENT_COLUMNS)
    + unconstrained_fields(total_risk_score="int", rules_triggered="string"),
    Layout("txn_time", folder_days=7),
)
SCORE_CHANGES = Table(
    "score_changes", (), RISK_SCORES.fields + unconstrained_fields(old_score="int")
)


def store_rule_hits(
    store: Writable, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Overwrite the table of standalone rule hits and return it as stored."""
    with store.change() as change:
        hits = [
            find_all_rule_hits(part, change.read(MERCHANTS), config)
            for part in payments_by_account(change)
        ]
        return change.replace(RULE_HITS, union_all(hits))


def store_scores(
    store: Writable, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Score the full ledger, overwrite the score table and return it as stored."""
    with store.change() as change:
        scores = [
            score_ledger(part, change.read(MERCHANTS), config)
            for part in payments_by_account(change)
        ]
        return change.replace(RISK_SCORES, union_all(scores))


def update_scores(
    store: Writable, feed: DataFrame, config: RiskConfig = DEFAULT_RISK_CONFIG
) -> DataFrame:
    """Upsert scores for the feed's new payments and for existing payments whose triggered rules change as a result.

    Returns the rows appended to the change log, including `old_score`, which is null for a new payment. Only the
    affected weekly partitions are rewritten.
    """
    with store.change() as change:
        scores = change.read(RISK_SCORES)
        existing_ids = scores.select("transaction_id").union(
            payments_by_id(change).select("transaction_id")
        )
        new_txns = materialize(
            new_payments(feed, existing_ids).select(*PAYMENT_COLUMNS), "new-payments"
        )
        old_scores = scores.withColumnsRenamed(
            {"total_risk_score": "old_score", "rules_triggered": "old_rules"}
        )
        rescored = rescore(
            union_all([old_scores, new_txns]),
            get_rescore_start_times(new_txns),
            change.read(MERCHANTS),
            config,
        )
        score_changes = change.append(
            SCORE_CHANGES, rescored.filter("rules_triggered IS DISTINCT FROM old_rules")
        )
        change.upsert(RISK_SCORES, score_changes)
        return score_changes
