"""Risk propagation from watchlisted merchants over the account-merchant payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from txnrisk.detection.payments import successful
from txnrisk.operators.joins import skew_join
from txnrisk.sources.scratch import materialize

# Truncate lineage at this interval to keep query plans short and limit recomputation after an executor loss.
_ITERATIONS_PER_CHECKPOINT = 5


def watchlist_risk_propagation(
    txns: DataFrame, merchants: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a `risk` score from 0 to 1 for every account and merchant with a successful payment.

    Watchlisted merchants are fixed at 1 and the others start at 0. Each iteration sets an account's risk to the mean
    merchant risk over its payments, then a merchant's risk to `damping` times the mean account risk over its payments.
    """
    if iterations < 1:
        raise ValueError("risk needs at least one pass to spread")
    watchlist_status = merchants.select(
        "merchant_id", col("is_flagged").eqNullSafe(True).alias("listed")
    )
    payment_counts = (
        successful(txns)
        .groupBy("account_id", "merchant_id")
        .agg(count("*").alias("payments"))
    )
    edges = materialize(
        payment_counts.join(watchlist_status, "merchant_id"), "payment-graph"
    )
    mean_risk = F.sum(col("payments") * col("risk")) / F.sum("payments")

    def compute_account_risk(scored_edges: DataFrame) -> DataFrame:
        return scored_edges.groupBy("account_id").agg(mean_risk.alias("risk"))

    def compute_merchant_risk(account_risk: DataFrame) -> DataFrame:
        risk = when(bool_or("listed"), 1.0).otherwise(damping * mean_risk)
        return (
            skew_join(edges, account_risk, "account_id")
            .groupBy("merchant_id")
            .agg(risk.alias("risk"))
        )

    account_risk = compute_account_risk(
        edges.withColumn("risk", col("listed").cast("double"))
    )
    for iteration in range(2, iterations + 1):
        account_risk = compute_account_risk(
            skew_join(edges, compute_merchant_risk(account_risk), "merchant_id")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            account_risk = materialize(account_risk, "account-risk")

    merchant_risk = compute_merchant_risk(account_risk)
    nodes = account_risk.select(lit("account"), "*").union(
        merchant_risk.select(lit("merchant"), "*")
    )
    return nodes.toDF("node_type", "node_id", "risk")
