"""Audit log queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.audit import history
from txnrisk.sources.schemas import ACCOUNTS, AUDIT_LOG, TXNS
from txnrisk.sources.tables import read_table, read_tables


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level account changes with the old value, new value and author."""
    return history.audit_field_changes(read_table(spark, data_dir, AUDIT_LOG))


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each audited account with its validity interval."""
    return history.account_version_history(read_table(spark, data_dir, AUDIT_LOG))


def audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account changes that have no audit entry."""
    return history.audit_chain_breaks(
        *read_tables(spark, data_dir, AUDIT_LOG, ACCOUNTS)
    )


def payments_on_inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that succeeded while their account was inactive."""
    return history.payments_on_inactive_accounts(
        *read_tables(spark, data_dir, TXNS, AUDIT_LOG, ACCOUNTS)
    )
