"""Graph analyses of accounts linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from txnrisk.operators.graph import connected_components_from_links, nearest_sources
from txnrisk.operators.joins import skew_join, bloom_filter_join
from txnrisk.operators.sizing import materialize_if_large


def device_links(txns: DataFrame) -> DataFrame:
    """Return distinct account (`node`) and device (`via`) pairs from payments of any status, ignoring empty device ids."""
    return (
        txns.filter("device_id != ''")
        .select("account_id", "device_id")
        .distinct()
        .toDF("node", "via")
    )


def device_rings(txns: DataFrame, flags: DataFrame) -> DataFrame:
    """Assign each paying account to a ring: its shared-device connected component, labelled by the lowest account id."""
    components = connected_components_from_links(
        materialize_if_large(device_links(txns), "device-links")
    ).toDF("account_id", "component")
    flagged_accounts = _accounts_for_payments(txns, flags).withColumn(
        "flagged", lit(True)
    )
    members = (
        txns.select("account_id").distinct().join(components, "account_id", "left")
    )
    members = members.withColumn("component", coalesce("component", "account_id")).join(
        flagged_accounts, "account_id", "left"
    )
    members = materialize_if_large(members, "ring-members")
    rings = members.groupBy("component").agg(
        F.min("account_id").alias("ring_id"),
        count("*").alias("ring_size"),
        count("flagged").alias("ring_flagged_accounts"),
    )
    return skew_join(members, rings, "component").drop("component", "flagged")


def hops_from_confirmed_fraud(txns: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each account's shared-device hop count to the nearest account with confirmed fraud, if one is reachable."""
    sources = _accounts_for_payments(txns, verdicts.filter("verdict")).toDF("node")
    return nearest_sources(device_links(txns), sources).toDF(
        "account_id", "hops", "nearest_source_id"
    )


def _accounts_for_payments(txns: DataFrame, payments: DataFrame) -> DataFrame:
    return (
        bloom_filter_join(payments.select("transaction_id"), txns, "transaction_id")
        .select("account_id")
        .distinct()
    )
