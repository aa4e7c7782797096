"""Synthetic bank data of any size, for demos and load tests.

Every random value is a hash of the row ID and the seed, so the data does not depend on partitioning or task retries.
"""

from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    format_string,
    get,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from txnrisk.functions.clock import DAY, timestamp_literal, to_micros, utc_day
from txnrisk.functions.keys import deterministic_uuid
from txnrisk.sources.schemas import ACCOUNTS, CUSTOMERS, MERCHANTS, TXNS, Table

# Percentage of accounts of each type.
ACCOUNT_TYPE_SHARES = {"savings": 60, "current": 36, "wallet": 4}

# Merchants are generated in blocks of 35: the count per category, in order, and the watchlisted positions (1-based).
MERCHANT_CATEGORY_SHARES = {
    "gambling": 5,
    "food": 10,
    "electronics": 10,
    "travel": 5,
    "utility": 5,
}
WATCHLISTED_POSITIONS = (2, 4)

_ROWS_PER_PARTITION = 2_000_000


@dataclass(frozen=True)
class Sizes:
    """Row counts per table."""

    customers: int = 55
    accounts: int = 85
    merchants: int = 35
    txns: int = 500

    def times(self, factor: int) -> "Sizes":
        return Sizes(*(size * factor for size in astuple(self)))


def generate_dimensions(
    spark: SparkSession, sizes: Sizes, now: datetime, seed: int = 0
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Generate customers aged 18 to 67, their accounts, and merchants."""
    row_id = col("id")
    customer_exprs = {
        "customer_id": _uuid(seed, CUSTOMERS, row_id),
        "full_name": format_string("Customer %d", row_id),
        "email": format_string("customer%d@example.com", row_id),
        "phone": format_string("555-%04d", row_id),
        "date_of_birth": add_months(
            utc_day(timestamp_literal(now)),
            (-12 * (18 + _random_int(seed, "age", 50))).cast("int"),
        ),
        "kyc_verified": _random_int(seed, "verified", 10) > 0,
        "created_at": _before(now, _random_int(seed, "created", 365) * to_micros(DAY)),
    }
    account_exprs = {
        "account_id": row_id,
        "customer_id": _uuid(
            seed, CUSTOMERS, 1 + _random_int(seed, "owner", sizes.customers)
        ),
        "account_type": _weighted_choice(
            ACCOUNT_TYPE_SHARES, _random_int(seed, "type", 100)
        ),
        "balance": 1_000 + _random_int(seed, "balance", 100_000),
        "opened_at": _before(now, _random_int(seed, "opened", 300) * to_micros(DAY)),
    }
    block_offset = (row_id - 1) % sum(MERCHANT_CATEGORY_SHARES.values())
    merchant_exprs = {
        "merchant_id": row_id,
        "merchant_name": format_string("Merchant %d", row_id),
        "category": _weighted_choice(MERCHANT_CATEGORY_SHARES, block_offset),
        "city": _weighted_choice(
            {"Mumbai": 1, "Delhi": 1}, _random_int(seed, "city", 2)
        ),
        "country": lit("India"),
        "is_flagged": (block_offset + 1).isin(*WATCHLISTED_POSITIONS),
    }
    return (
        _rows(spark, CUSTOMERS, sizes.customers, customer_exprs),
        _rows(spark, ACCOUNTS, sizes.accounts, account_exprs),
        _rows(spark, MERCHANTS, sizes.merchants, merchant_exprs),
    )


def generate_transactions(
    spark: SparkSession, sizes: Sizes, now: datetime, seed: int = 0
) -> DataFrame:
    """Generate successful debits of 100 to 5,100 in Mumbai, uniform over accounts, merchants and the last 90 days."""
    txn_exprs = {
        "transaction_id": _uuid(seed, TXNS, col("id")),
        "account_id": 1 + _random_int(seed, "payer", sizes.accounts),
        "merchant_id": 1 + _random_int(seed, "payee", sizes.merchants),
        "amount": 100 + _random_int(seed, "cents", 500_001).cast("decimal(15,0)") / 100,
        "txn_time": _before(now, _random_int(seed, "time", to_micros(90 * DAY))),
        "txn_type": lit("debit"),
        "location_city": lit("Mumbai"),
        "location_country": lit("India"),
        "status": lit("success"),
    }
    return _rows(spark, TXNS, sizes.txns, txn_exprs)


def _rows(
    spark: SparkSession, table: Table, num_rows: int, exprs: dict[str, Column]
) -> DataFrame:
    """Generate rows by evaluating `exprs` for `id` 1 to `num_rows`. Columns without an expression use their default."""
    ids = spark.range(
        1, num_rows + 1, numPartitions=1 + num_rows // _ROWS_PER_PARTITION
    )
    columns = [
        exprs[f.name] if f.name in exprs else lit(f.default) for f in table.fields
    ]
    return ids.select(
        *(
            c.cast(f.type).alias(f.name)
            for c, f in zip(columns, table.fields, strict=True)
        )
    )


def _random_int(seed: int, salt: str, upper_bound: int) -> Column:
    """Return a deterministic pseudorandom integer from 0 to `upper_bound - 1`."""
    return pmod(xxhash64(lit(f"{seed}:{salt}"), "id"), lit(upper_bound))


def _weighted_choice(weights: dict[str, int], index: Column) -> Column:
    return get(
        lit([value for value, weight in weights.items() for _ in range(weight)]),
        index.cast("int"),
    )


def _uuid(seed: int, table: Table, row_id: Column) -> Column:
    return deterministic_uuid(lit(f"{seed}:{table.name}"), row_id)


def _before(now: datetime, elapsed_micros: Column) -> Column:
    return timestamp_micros(unix_micros(timestamp_literal(now)) - elapsed_micros)
