"""Generate a small banking dataset of edge cases. All data, including corrupted text, is synthetic.

Timestamps and amounts are sampled from a few discrete values, so ties and values exactly at rule thresholds are common.
Feeds contain duplicate rows and keys, optional columns contain nulls, some foreign keys are orphaned, and the data is
skewed so that one account has a third of the rows.
"""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

from txnrisk.sources import schemas

from .helpers import DAY, HOUR, MINUTE, MICROSECOND, write_parquet_file

TABLES = [
    *schemas.STORED_TABLES.values(),
    schemas.TXN_FEED,
    schemas.MASTER_FEED,
    schemas.ACCOUNT_CHANGES,
    schemas.FLAG_REVIEWS,
    schemas.DELETE_REQUESTS,
    schemas.CARD_ATTEMPTS,
    schemas.CHARGEBACKS,
]

CUTOFF_TIME = datetime(2025, 7, 1, tzinfo=UTC)
HOT_ACCOUNT_ID = 2**40 + 3
ACCOUNT_IDS = [HOT_ACCOUNT_ID, -7, 0, *range(1, 18)]
CUSTOMER_IDS = [f"c{n}" for n in range(12)]
AMOUNTS = [
    "1",
    "1",
    "2",
    "4",
    "100",
    "300",
    "300.01",
    "1000",
    "1000",
    "2000",
    "1000.01",
    "10000",
    "10000.01",
    "90000",
]
CITIES = ["Pune"] * 8 + [
    "pune",
    "Pune ",
    "",
    None,
    None,
    "Malmö",
    "Malmö",
    "\U0001f3d9" * 100,
]
LABELS = [
    "VELOCITY ABUSE",
    "AMOUNT ANOMALY, VELOCITY ABUSE",
    "a, , a,  a,b",
    "",
    "ｚ",
    "\U0001f6a9",
]


def write_edge_case_dataset(output_dir, seed):
    tables = _EdgeCaseGenerator(seed).tables()
    for table in TABLES:
        write_parquet_file(
            output_dir / f"{table.name}.parquet", table, tables[table.name]
        )


def write_empty_dataset(output_dir):
    for table in TABLES:
        write_parquet_file(output_dir / f"{table.name}.parquet", table, [])


class _EdgeCaseGenerator(random.Random):
    def tables(self):
        return {
            "customers": [
                {"customer_id": c, "full_name": "Same Name", "email": f"{c}@x.test"}
                for c in CUSTOMER_IDS
            ],
            "accounts": [
                {"account_id": n} | self.account()
                for n in ACCOUNT_IDS[:-1] + [500, 501, 502]
            ],
            "merchants": [self.merchant(n) for n in range(9)],
            "txns": [
                self.payment(f"t{n:04d}", self.past())
                for n in self.sample(range(9000), 700)
            ]
            + [self.payment(f"f{n}", self.past()) for n in range(120)]
            + list(self.extreme_payments()),
            "fraud_flags": [self.flag(n * 3) for n in range(150)],
            "audit_log": [self.audit_entry(n * 2) for n in range(160)],
            "scan_log": [
                {"scan_id": 5, "status": "FAILED", "error_message": "two\nlines"}
            ],
            "txn_feed": self.redelivered(
                row for n in range(170) for row in self.statement(n)
            ),
            "master_feed": self.redelivered(self.signup(n) for n in range(400)),
            "account_changes": self.redelivered(
                self.account_change(n) for n in range(90)
            ),
            "flag_reviews": self.redelivered(self.review(n) for n in range(170)),
            "delete_requests": self.redelivered(
                self.delete_request(n) for n in range(40)
            ),
            "card_attempts": [self.attempt(f"{'fa'[n % 2]}{n}") for n in range(500)],
            "chargebacks": self.redelivered(self.chargeback(n) for n in range(110)),
        }

    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives, share=0.1):
        return self.choice(alternatives) if self.random() < share else default

    def redelivered(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def near(self, timestamp):
        return (
            timestamp
            + self.one(0, 0, 1, 2, 5, 10, 10, 30, 40) * MINUTE
            + self.one(0, 0, 0, 1, -1) * MICROSECOND
        )

    def past(self):
        return self.near(
            CUTOFF_TIME
            - self.one(175, 174, 167, 112.5, 107, 65, 47, 42, 29, 29, 1, 0) * DAY
        )

    def payer(self):
        return self.mostly(
            self.choice(ACCOUNT_IDS[: self.one(4, 20)]), HOT_ACCOUNT_ID, share=0.25
        )

    def account(self):
        return {
            "customer_id": self.one(*CUSTOMER_IDS[:9], "c0", "c0", "c0"),
            "account_type": self.one("savings", "current", "wallet"),
            "balance": Decimal(self.one("0", "7.50", "9999999999999.99")),
            "currency": self.mostly("INR", None, ""),
            "is_active": self.one(True, True, False, None),
            "opened_at": self.one(None, CUTOFF_TIME - 400 * DAY + MICROSECOND),
        }

    def merchant(self, merchant_id):
        category = self.one("food", "gambling", "travel")
        is_flagged = (True, False, None)[merchant_id % 3]
        return {
            "merchant_id": merchant_id,
            "merchant_name": "Shop",
            "category": category,
            "is_flagged": is_flagged,
        }

    def payment(self, name, txn_time):
        return {
            "transaction_id": name,
            "account_id": self.payer(),
            "merchant_id": self.mostly(self.randrange(8), None, None, None, 77),
            "amount": Decimal(self.choice(AMOUNTS)),
            "currency": self.one("INR", None),
            "txn_time": txn_time,
            "txn_type": self.one("debit", "credit", "reversal"),
            "device_id": self.mostly(
                self.one(None, ""), *(f"d{n}" for n in range(30)), share=0.05
            ),
            "ip_address": self.one(None, "", "192.0.2.1", "2001:db8::1"),
            "location_city": self.choice(CITIES),
            "status": self.mostly("success", "failed", "pending", "reversed"),
        }

    def extreme_payments(self):
        """Yield maximum-amount debits: three duplicate charges, plus two accounts idle for exactly and just over 60 days."""
        debit = {
            "merchant_id": 1,
            "currency": None,
            "txn_type": "debit",
            "status": "success",
        }
        max_txn = (
            self.payment("", CUTOFF_TIME)
            | debit
            | {"amount": Decimal("9999999999999.99")}
        )
        ages = [
            (500, 60 * DAY),
            (500, 120 * DAY),
            (501, 60 * DAY + MICROSECOND),
            (501, 120 * DAY + 2 * MICROSECOND),
        ]
        for n, (account_id, age) in enumerate(ages + [(HOT_ACCOUNT_ID, 107 * DAY)] * 3):
            yield max_txn | {
                "transaction_id": f"x{n}",
                "account_id": account_id,
                "txn_time": CUTOFF_TIME - age,
            }

    def flag(self, flag_id):
        return {
            "flag_id": flag_id,
            "transaction_id": f"f{self.randrange(124)}",
            "rule_triggered": self.choice(LABELS),
            "risk_score": self.one(0, 39, 40, 41, 45, 55, 80, 100),
            "flagged_at": self.mostly(self.past(), None),
            "reviewed": self.one(True, False, False, None),
            "reviewer_notes": self.one(None, " kept\n"),
        }

    def statement(self, index):
        received_at = (
            CUTOFF_TIME
            + (index // 30) * DAY
            + index * MINUTE
            + self.mostly(0, -30, 30, share=0.03) * HOUR
        )
        for row_no in range(self.one(1, 1, 2, 5)):
            txn_time = self.near(
                CUTOFF_TIME
                + (index // 30 - self.mostly(0, 1, 2, 3, 30, -1, share=0.3)) * DAY
            )
            txn_id = self.mostly(
                f"n{index}.{row_no}",
                "f1",
                f"n{self.randrange(index + 1)}.{self.one(0, 1)}",
                "again",
            )
            invalid_fields = self.mostly(
                {},
                *({column: None} for column in schemas.TXNS.columns),
                {"amount": Decimal(0)},
                {"amount": Decimal(-5)},
                {"status": "Success"},
                {"txn_type": ""},
                {"currency": "INR "},
                {"location_city": "x" * 101},
            )
            metadata = {
                "statement_id": 2**35 + index * 7,
                "row_no": row_no,
                "received_at": received_at,
            }
            burst = {
                "account_id": 502,
                "txn_time": self.near(CUTOFF_TIME),
                "amount": Decimal(self.mostly(1, 90, share=0.2)),
            }
            yield metadata | self.payment(txn_id, txn_time) | self.mostly(
                {}, burst, share=0.3
            ) | invalid_fields

    def signup(self, index):
        target = self.one("customers", "customers", "accounts", "merchants")
        timestamp = self.mostly(
            "2025-07-01T10:00:00.000001+05:30",
            "2025-07-01T10:00:00Z",
            "2025-07-01T10:00:00",
            "now",
        )
        fields = {
            "customer_id": self.mostly(f"new{self.randrange(90)}", "c1", "C1"),
            "account_id": 12,
            "full_name": self.mostly(
                'A "quoted" 名', "", "\U0001f600" * 255, "x" * 256
            ),
            "email": self.mostly(
                f"{self.randrange(300)}@x.test", "c2@x.test", "C2@x.test"
            ),
            "phone": "555-0100",
            "date_of_birth": self.mostly(
                "2000-02-29", "2001-02-29", "2000-2-9", "2000-02-29T00:00:00Z"
            ),
            "kyc_verified": True,
            "created_at": timestamp,
            "account_type": self.mostly("wallet", "Wallet", "loan"),
            "balance": self.mostly(
                12.5,
                0,
                1.005,
                -0.004,
                -0.005,
                10**13,
                9999999999999.99,
                1e30,
                share=0.4,
            ),
            "currency": self.mostly("USD", "", "EURO"),
            "is_active": False,
            "opened_at": timestamp,
            "merchant_name": "Stall",
            "category": self.mostly("food", "FOOD"),
            "is_flagged": True,
        }
        target = self.mostly(target, None, "Accounts", share=0.03)
        return {
            "line_id": index - 5,
            "received_at": CUTOFF_TIME + index * MICROSECOND,
            "target_table": target,
        } | {"payload": self.damaged_json(fields)}

    def damaged_json(self, fields):
        payload = {
            name: self.mostly(
                value, None, None, "12", "true", 1, False, [value], {"a": 1}, share=0.05
            )
            for name, value in self.sample(sorted(fields.items()), len(fields))
            if self.random() > 0.08
        }
        text = json.dumps(
            payload, indent=self.one(None, 1), ensure_ascii=self.one(True, False)
        )
        return self.mostly(
            text,
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            f" {text}\n",
            "{}",
            "{'a': 1}",
        )

    def audit_entry(self, log_id):
        def generate_row_image():
            fields = {
                "customer_id": "c0",
                "account_type": self.mostly("savings", "wallet"),
                "balance": self.mostly(7.5, 7, 0, 10**14, 7.505, share=0.3),
                "currency": "INR",
                "is_active": self.one(True, False),
                "opened_at": "2024-01-01T00:00:00+00:00",
            }
            return self.damaged_json(fields)

        return {
            "log_id": log_id,
            "table_name": self.mostly("accounts", "merchants", "Accounts"),
            "operation": self.mostly("UPDATE", "INSERT", "DELETE"),
            "record_id": self.mostly(str(self.payer()), "01", " 2", "x"),
            "changed_at": self.mostly(self.past(), None),
            "changed_by": self.one(None, "ops"),
            "old_data": generate_row_image(),
            "new_data": generate_row_image(),
        }

    def account_change(self, change_id):
        old_row = self.account()
        return {
            "change_id": change_id,
            "account_id": self.mostly(self.payer(), 900, 901),
            "op": self.mostly("UPDATE", "INSERT", "DELETE", "update", share=0.3),
            "changed_at": self.near(CUTOFF_TIME + self.randrange(6) * DAY),
            "changed_by": self.one(None, "ops"),
            "old_row": self.mostly(old_row, None),
            "new_row": self.one(
                old_row,
                old_row | {"balance": Decimal(1)},
                self.account(),
                self.account(),
                None,
                {},
            ),
        }

    def review(self, review_id):
        return {
            "review_id": review_id,
            "flag_id": self.mostly(
                self.randrange(150) * 3, 0, 0, 448, 449, 450, share=0.25
            ),
            "reviewed_at": self.past(),
            "reviewed": self.one(True, True, False, None),
            "reviewer_notes": self.one(None, "", "\tseen "),
            "is_fraud": self.one(True, False, False, False, False, None),
        }

    def delete_request(self, request_id):
        return {
            "request_id": request_id,
            "requested_at": CUTOFF_TIME,
            "kind": self.one("customer", "customer", "purge", "Purge"),
            "customer_id": self.one(*CUSTOMER_IDS, None, "C1"),
            "account_id": self.mostly(self.payer(), None, 999),
            "after_time": self.mostly(self.past(), None),
        }

    def attempt(self, name):
        return self.payment(name, self.past()) | {
            "status": self.mostly("failed", "success", "pending", "Failed")
        }

    def chargeback(self, chargeback_id):
        return {
            "chargeback_id": chargeback_id,
            "transaction_id": self.mostly(f"f{self.randrange(124)}", None, "x4"),
            "raised_at": self.past(),
            "reason": self.mostly(
                "fraud", None, "Fraud", "fraud ", "duplicate", share=0.3
            ),
        }
