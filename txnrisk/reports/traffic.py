"""Heavy-hitter detection for payment traffic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from txnrisk.operators.frequent import frequent_values

ENTITY_COLUMNS = ("account_id", "merchant_id", "device_id", "ip_address")


def busiest_entities(
    txns: DataFrame, min_share: float = 0.002, error_share: float = 0.0001
) -> DataFrame:
    """Return every account, merchant, device and IP address with more than `min_share` of all payments (any status).

    `payments` may undercount by up to `error_share` of all payments, and entities within that margin of the threshold
    may also be included.
    """
    counts = frequent_values(txns.select(*ENTITY_COLUMNS), error_share).toDF(
        "entity_type", "entity_key", "payments"
    )
    total_count = txns.agg(count("*")).scalar()
    return counts.filter(
        (col("entity_key") != "")
        & (col("payments") > total_count * (min_share - error_share))
    )
