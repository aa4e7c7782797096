"""Entry points that run the network analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.networks import devices, propagation
from txnrisk.reports.casework import payment_verdicts
from txnrisk.sources.schemas import FLAG_REVIEWS, FRAUD_FLAGS, MERCHANTS, TXNS
from txnrisk.sources.tables import read_tables


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rings of accounts that share devices, with each ring's size and number of flagged accounts."""
    return devices.device_rings(*read_tables(spark, data_dir, TXNS, FRAUD_FLAGS))


def hops_from_confirmed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distance from confirmed fraud, in shared-device hops."""
    txns, flags, reviews = read_tables(spark, data_dir, TXNS, FRAUD_FLAGS, FLAG_REVIEWS)
    return devices.hops_from_confirmed_fraud(txns, payment_verdicts(flags, reviews))


def watchlist_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score propagated from watchlisted merchants to each account and merchant."""
    return propagation.watchlist_risk_propagation(
        *read_tables(spark, data_dir, TXNS, MERCHANTS)
    )
