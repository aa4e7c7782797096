"""Tests for sign-up parsing and validation. All payloads, including the malformed ones, are synthetic."""

import uuid
from datetime import UTC, datetime
from decimal import Decimal

from txnrisk.quality.signups import check_signups, valid_signups
from txnrisk.sources.schemas import ACCOUNTS, CUSTOMERS, MASTER_FEED

from .helpers import NOW, create_df, collect_by_key


def feed(spark, table, payloads):
    common_fields = {"received_at": NOW, "target_table": table.name}
    rows = [
        common_fields | {"line_id": n, "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return create_df(spark, MASTER_FEED, rows)


def parse_signup_field(spark, field_name, raw_values):
    """Map each raw JSON value of an account field to its parsed value, or to the violation if it is rejected."""
    feed_df = feed(
        spark,
        ACCOUNTS,
        [
            f'{{"customer_id": "c", "account_type": "wallet", "{field_name}": {raw}}}'
            for raw in raw_values
        ],
    )
    results = collect_by_key(
        valid_signups(feed_df, ACCOUNTS), "line_id", field_name
    ) | collect_by_key(check_signups(feed_df), "line_id", "violation")
    return {raw: results[n] for n, raw in enumerate(raw_values)}


def test_balance_parsing_and_validation(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-0.004": 0,
        "-0.005": "range",
        "2.5e2": 250,
        "9999999999999.994": Decimal("9999999999999.99"),
        "9999999999999.995": "range",
        "1e400": "range",
        '"12"': "type",
        "true": "type",
        '{"a": 1, "a": 2}': "type",
        "null": "required",
        '1, "balance": 2': 2,
        "NaN": "unreadable",
        "01": "unreadable",
        "1}, {": "unreadable",
        "1}]": "unreadable",
        "1}] junk {": "unreadable",
        '1}, {"_seal": ""}] {': "unreadable",
        '1, "_seal": [{}]': 1,
    }
    assert parse_signup_field(spark, "balance", list(expected)) == expected


def test_timestamp_parsing_and_validation(spark):
    noon = datetime(2025, 7, 1, 12, tzinfo=UTC)
    expected = {
        '"2025-07-01T12:00:00Z"': noon,
        '"2025-07-01T17:30+05:30"': noon,
        '"2025-07-01T09:00:00-0300"': noon,
        '"2025-07-01T14:00:00,5+02"': noon.replace(microsecond=500_000),
        "null": None,
        '"2025-07-01T12:00:00"': "type",
        '"2025-07-01"': "type",
        '"2025-02-30T12:00:00Z"': "type",
        '"2025-07-01T25:00:00Z"': "type",
        '"2025-07-01T12:00:00Z\\n"': "type",
        "1751371200": "type",
    }
    assert parse_signup_field(spark, "opened_at", list(expected)) == expected


def test_generated_ids_are_unique_deterministic_uuids(spark):
    feed_df = feed(spark, CUSTOMERS, ['{"full_name": "N", "email": "e"}'] * 200)
    ids = collect_by_key(valid_signups(feed_df, CUSTOMERS), "line_id", "customer_id")
    assert (
        len(
            {str(uuid.UUID(customer_id, version=4)) for customer_id in ids.values()}
            & set(ids.values())
        )
        == 200
    )
    assert (
        collect_by_key(
            valid_signups(feed_df.union(feed_df).repartition(7), CUSTOMERS),
            "line_id",
            "customer_id",
        )
        == ids
    )


def test_provided_id_is_preserved_and_null_id_is_rejected(spark):
    payloads = [
        f'{{"customer_id": {raw_id}, "full_name": "N", "email": "e"}}'
        for raw_id in ('"Mine"', "null")
    ]
    customers = valid_signups(feed(spark, CUSTOMERS, payloads), CUSTOMERS)
    assert collect_by_key(customers, "customer_id", "given_id") == {"Mine": "Mine"}
