"""Table and feed definitions: columns, types, defaults and constraints."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from enum import Enum, auto

from txnrisk.functions.numbers import MONEY_TYPE


class GeneratedDefault(Enum):
    """Column defaults that are generated at insert time."""

    NOW = auto()
    USER = auto()
    UUID = auto()
    SERIAL = auto()


@dataclass(frozen=True)
class Field:
    """A column definition with its constraints.

    `parent` makes it a foreign key to the same-named column of that table. `minimum` and `maximum` are inclusive.
    """

    name: str
    type: str
    required: bool = False
    unique: bool = False
    default: GeneratedDefault | Decimal | str | bool | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    minimum: Decimal | int | None = None
    maximum: Decimal | int | None = None
    parent: str | None = None

    @property
    def is_generated_key(self) -> bool:
        return self.default in (GeneratedDefault.UUID, GeneratedDefault.SERIAL)


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: `folder_days`-day partitions on the `dated_by` column, or sorted `buckets`."""

    dated_by: str | None = None
    folder_days: int = 1
    bucket_by: str | None = None
    then_by: Sequence[str] = ()
    buckets: int = 1


@dataclass(frozen=True)
class Table:
    """The schema, key and layout of a table or feed."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    layout: Layout = Layout()

    @property
    def unbucketed(self) -> "Table":
        """This definition without bucketing, for readers that do not benefit from it."""
        return replace(self, layout=replace(self.layout, bucket_by=None))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields (all by default), keeping their types but dropping their constraints."""
        return unconstrained_fields(
            **{name: self.field(name).type for name in names or self.columns}
        )


def unconstrained_fields(**types: str) -> tuple[Field, ...]:
    """Build fields without constraints from `name=type` pairs."""
    return tuple(Field(name, sql_type) for name, sql_type in types.items())


CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", "string", required=True, default=GeneratedDefault.UUID),
        Field("full_name", "string", required=True, max_length=255),
        Field("email", "string", required=True, unique=True, max_length=255),
        Field("phone", "string", max_length=50),
        Field("date_of_birth", "date"),
        Field("kyc_verified", "boolean", default=False),
        Field("created_at", "timestamp", default=GeneratedDefault.NOW),
    ),
)

ACCOUNTS = Table(
    "accounts",
    key=("account_id",),
    fields=(
        Field("account_id", "bigint", required=True, default=GeneratedDefault.SERIAL),
        Field("customer_id", "string", required=True, parent="customers"),
        Field(
            "account_type",
            "string",
            required=True,
            allowed=("savings", "current", "wallet"),
        ),
        Field("balance", MONEY_TYPE, required=True, default=Decimal("0.00"), minimum=0),
        Field("currency", "string", default="INR", max_length=3),
        Field("is_active", "boolean", default=True),
        Field("opened_at", "timestamp", default=GeneratedDefault.NOW),
    ),
)

MERCHANTS = Table(
    "merchants",
    key=("merchant_id",),
    fields=(
        Field("merchant_id", "bigint", required=True, default=GeneratedDefault.SERIAL),
        Field("merchant_name", "string", required=True, max_length=255),
        Field(
            "category",
            "string",
            required=True,
            allowed=("food", "electronics", "gambling", "travel", "utility"),
        ),
        Field("city", "string", max_length=100),
        Field("country", "string", max_length=100),
        Field("is_flagged", "boolean", default=False),
    ),
)

TXNS = Table(
    "txns",
    key=("transaction_id",),
    fields=(
        Field("transaction_id", "string", required=True, default=GeneratedDefault.UUID),
        Field("account_id", "bigint", required=True, parent="accounts"),
        Field("merchant_id", "bigint", parent="merchants"),
        Field("amount", MONEY_TYPE, required=True, minimum=Decimal("0.01")),
        Field("currency", "string", default="INR", max_length=3),
        Field("txn_time", "timestamp", required=True, default=GeneratedDefault.NOW),
        Field(
            "txn_type", "string", required=True, allowed=("debit", "credit", "reversal")
        ),
        Field("device_id", "string", max_length=100),
        Field("ip_address", "string"),
        Field("location_city", "string", max_length=100),
        Field("location_country", "string", max_length=100),
        Field(
            "status",
            "string",
            required=True,
            allowed=("success", "failed", "pending", "reversed"),
        ),
    ),
    layout=Layout(dated_by="txn_time"),
)

FRAUD_FLAGS = Table(
    "fraud_flags",
    key=("flag_id",),
    fields=(
        Field("flag_id", "bigint", required=True, default=GeneratedDefault.SERIAL),
        Field("transaction_id", "string", required=True, parent="txns"),
        # No length limit, because the riskiest payments have the longest lists of rule labels.
        Field("rule_triggered", "string", required=True),
        Field("risk_score", "int", required=True, minimum=0, maximum=100),
        Field("flagged_at", "timestamp", default=GeneratedDefault.NOW),
        Field("reviewed", "boolean", default=False),
        Field("reviewer_notes", "string"),
    ),
    layout=Layout(dated_by="flagged_at", folder_days=7),
)

AUDIT_LOG = Table(
    "audit_log",
    key=("log_id",),
    fields=(
        Field("log_id", "bigint", required=True, default=GeneratedDefault.SERIAL),
        Field("table_name", "string", required=True, max_length=100),
        Field(
            "operation", "string", required=True, allowed=("INSERT", "UPDATE", "DELETE")
        ),
        Field("record_id", "string", required=True, max_length=100),
        Field("changed_at", "timestamp", default=GeneratedDefault.NOW),
        Field("changed_by", "string", default=GeneratedDefault.USER, max_length=100),
        Field("old_data", "string"),
        Field("new_data", "string"),
    ),
)

SCAN_LOG = Table(
    "scan_log",
    key=("scan_id",),
    fields=(
        Field("scan_id", "bigint", required=True, default=GeneratedDefault.SERIAL),
        Field("scan_start", "timestamp"),
        Field("scan_end", "timestamp"),
        # 64-bit, since the first scan of a very large ledger can raise billions of flags.
        # Files that store this column as a 32-bit int are still readable.
        Field("rows_inserted", "bigint"),
        Field("status", "string"),
        Field("error_message", "string"),
    ),
)

STORED_TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        ACCOUNTS,
        MERCHANTS,
        TXNS,
        FRAUD_FLAGS,
        AUDIT_LOG,
        SCAN_LOG,
    )
}

# Feeds are unvalidated and delivered at least once; rows with the same key are exact duplicates.

TXN_FEED = Table(
    "txn_feed",
    key=("statement_id", "row_no"),
    fields=unconstrained_fields(
        statement_id="bigint", row_no="int", received_at="timestamp"
    )
    + TXNS.pick(),
)

MASTER_FEED = Table(
    "master_feed",
    key=("line_id",),
    fields=unconstrained_fields(
        line_id="bigint",
        received_at="timestamp",
        target_table="string",
        payload="string",
    ),
)

ACCOUNT_DETAIL_FIELDS = tuple(
    field for field in ACCOUNTS.fields if field.name not in ACCOUNTS.key
)
_ACCOUNT_ROW_TYPE = f"struct<{', '.join(f'{field.name}: {field.type}' for field in ACCOUNT_DETAIL_FIELDS)}>"

ACCOUNT_CHANGES = Table(
    "account_changes",
    key=("change_id",),
    fields=unconstrained_fields(
        change_id="bigint",
        account_id="bigint",
        op="string",
        changed_at="timestamp",
        changed_by="string",
        old_row=_ACCOUNT_ROW_TYPE,
        new_row=_ACCOUNT_ROW_TYPE,
    ),
)

FLAG_REVIEWS = Table(
    "flag_reviews",
    key=("review_id",),
    fields=unconstrained_fields(
        review_id="bigint",
        flag_id="bigint",
        reviewed_at="timestamp",
        reviewer="string",
        reviewed="boolean",
        reviewer_notes="string",
        is_fraud="boolean",
    ),
)

DELETE_REQUESTS = Table(
    "delete_requests",
    key=("request_id",),
    fields=unconstrained_fields(
        request_id="bigint",
        requested_at="timestamp",
        kind="string",
        customer_id="string",
        account_id="bigint",
        after_time="timestamp",
    ),
)

# External sources: a card gateway's log of all payment attempts, and cardholder chargebacks.

CARD_ATTEMPTS = Table("card_attempts", TXNS.key, TXNS.pick())

CHARGEBACKS = Table(
    "chargebacks",
    key=("chargeback_id",),
    fields=unconstrained_fields(
        chargeback_id="bigint",
        transaction_id="string",
        raised_at="timestamp",
        reason="string",
    ),
)
