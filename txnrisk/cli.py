"""Run a batch job on a store, start a stream, or run a named query."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from txnrisk.catalog import discover_named_queries
from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.functions.clock import as_utc
from txnrisk.plans import erasure, inserts, intake, layout, scan, scores, setup, views
from txnrisk.plans.auditing import apply_account_changes
from txnrisk.plans.merges import merge_account_changes, merge_flag_reviews
from txnrisk.plans.nightly import nightly_run
from txnrisk.plans.summaries import refresh_fraud_summary
from txnrisk.session import build_session
from txnrisk.sources.schemas import (
    ACCOUNT_CHANGES,
    DELETE_REQUESTS,
    FLAG_REVIEWS,
    FRAUD_FLAGS,
    MASTER_FEED,
    STORED_TABLES,
    TXN_FEED,
    TXNS,
    Table,
)
from txnrisk.sources.store import Store, StoreError
from txnrisk.sources.synthetic import Sizes
from txnrisk.sources.tables import (
    MissingColumns,
    read_parquet,
    require_columns,
    stream_parquet,
    table_path,
)
from txnrisk.streaming.account_audit import stream_account_audit
from txnrisk.streaming.bounded_check import stream_bounded_insert_check
from txnrisk.streaming.dashboards import (
    stream_category_trend,
    stream_feed_health,
    stream_review_queue,
)
from txnrisk.streaming.incidents import (
    stream_payment_bursts,
    stream_payments_after_account_change,
)
from txnrisk.streaming.insert_check import stream_insert_check
from txnrisk.streaming.risk_scores import stream_risk_scores
from txnrisk.streaming.runner import StreamConfig


class Job(NamedTuple):
    run: Callable
    feeds: list[Table]
    purpose: str

    @property
    def applies_rules(self) -> bool:
        return "config" in inspect.signature(self.run).parameters


BATCH_JOBS = {
    "load-signups": Job(
        intake.load_master_feed,
        [MASTER_FEED],
        "Load JSON sign-ups, logging each in signup_log.",
    ),
    "load-payments": Job(
        intake.load_txn_feed,
        [TXN_FEED],
        "Load payment statements, logging each in statement_log.",
    ),
    "merge-reviews": Job(
        merge_flag_reviews,
        [FLAG_REVIEWS],
        "Merge analysts' decisions into fraud_flags.",
    ),
    "merge-accounts": Job(
        merge_account_changes,
        [ACCOUNT_CHANGES],
        "Take over each account's last change, unchecked.",
    ),
    "apply-changes": Job(
        apply_account_changes,
        [ACCOUNT_CHANGES],
        "Check, apply and audit changes to accounts.",
    ),
    "purge": Job(
        erasure.purge_transactions,
        [DELETE_REQUESTS],
        "Delete requested payments with their flags.",
    ),
    "erase-customers": Job(
        erasure.delete_customers,
        [DELETE_REQUESTS],
        "Erase customers, logging in erasure_log.",
    ),
    "refresh-summary": Job(
        refresh_fraud_summary, [], "Rebuild the monthly fraud_summary."
    ),
    "store-rule-hits": Job(
        scores.store_rule_hits,
        [],
        "Store the hits of the standalone rules as rule_hits.",
    ),
    "store-scores": Job(
        scores.store_scores, [], "Store every payment's score as risk_scores."
    ),
    "update-scores": Job(
        scores.update_scores, [TXN_FEED], "Update risk_scores for new payments."
    ),
    "arrange": Job(
        layout.arrange_ledger,
        [],
        "Keep the ledger also by account and by id, which the jobs then read.",
    ),
}
STREAMS = {
    "stream-payments": Job(
        stream_insert_check, [TXN_FEED], "Store and check payments as they arrive."
    ),
    "stream-bounded-check": Job(
        stream_bounded_insert_check,
        [TXN_FEED],
        "Keep checked_payments, from a short memory.",
    ),
    "stream-audit": Job(
        stream_account_audit, [ACCOUNT_CHANGES], "Append account updates to audit_log."
    ),
    "stream-scores": Job(
        stream_risk_scores,
        [TXNS],
        "Keep high_risk_payments current under all six rules.",
    ),
    "stream-trend": Job(
        stream_category_trend,
        [FRAUD_FLAGS],
        "Keep daily flag totals in category_trend.",
    ),
    "stream-queue": Job(
        stream_review_queue,
        [FRAUD_FLAGS, FLAG_REVIEWS],
        "Keep the open flags in live_queue.",
    ),
    "stream-feed-health": Job(
        stream_feed_health,
        [TXN_FEED],
        "Keep hourly figures of the feed in feed_health.",
    ),
    "stream-bursts": Job(
        stream_payment_bursts, [TXN_FEED], "Gather rapid payments into payment_runs."
    ),
    "stream-takeovers": Job(
        stream_payments_after_account_change,
        [TXN_FEED, ACCOUNT_CHANGES],
        "Keep the matches in payments_after_change.",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(build_session(f"txnrisk {arguments.command}"), arguments)
    except (
        AnalysisException,
        MissingColumns,
        StoreError,
        inserts.ConstraintViolation,
        scan.ScanFailed,
    ) as error:
        print(f"txnrisk {arguments.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_create(spark: SparkSession, arguments: Namespace) -> None:
    """Create or replace a store: empty, loaded from input tables, or seeded with synthetic data."""
    with Store(spark, arguments.store).change() as change:
        setup.create_tables(change)
        if arguments.input:
            for table in STORED_TABLES.values():
                require_columns(spark, table, table_path(arguments.input, table))
            setup.load_tables(change, arguments.input)
        elif arguments.invent:
            setup.seed_store(change, Sizes().times(arguments.invent), arguments.at)


def _run_insert(spark: SparkSession, arguments: Namespace) -> None:
    """Insert Parquet rows as one statement, with defaults and constraints. Payments also get the arrival check."""
    store = Store.open(spark, arguments.store)
    rows = spark.read.parquet(arguments.rows)
    if arguments.table == TXNS.name:
        inserts.insert_transactions(store, rows, arguments.at, arguments.rules)
    else:
        inserts.append_rows(store, STORED_TABLES[arguments.table], rows, arguments.at)


def _run_flag(spark: SparkSession, arguments: Namespace) -> None:
    """Flag every unflagged high-risk payment, keeping reviewed payments in the scoring history."""
    flags = scan.flag_high_risk(
        Store.open(spark, arguments.store), arguments.at, arguments.rules
    )
    print(f"{flags.count()} new flags")


def _run_scan(spark: SparkSession, arguments: Namespace) -> None:
    """Run and log the batch scan."""
    result = scan.run_fraud_scan(
        Store.open(spark, arguments.store), arguments.at, arguments.rules
    )
    print(
        f"scan {result.record.scan_id}: {result.record.status}, {result.record.rows_inserted} new flags"
    )
    result.raise_if_failed()


def _run_nightly(spark: SparkSession, arguments: Namespace) -> None:
    """Merge reviews, ingest payments, scan and refresh the summary. To resume, pass the same --at again."""
    nightly_run(
        Store.open(spark, arguments.store),
        arguments.feeds,
        arguments.progress,
        arguments.at,
        arguments.rules,
    )


def _run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL statement over the store's tables and report views."""
    views.register_views(Store.open(spark, arguments.store), arguments.rules)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query on a directory of input tables without modifying them."""
    _write_or_show(
        discover_named_queries()[arguments.name](spark, arguments.input), arguments
    )


def _run_batch_job(spark: SparkSession, arguments: Namespace) -> None:
    job = BATCH_JOBS[arguments.command]
    store = Store.open(spark, arguments.store)
    paths = {feed: getattr(arguments, feed.name) for feed in job.feeds}
    for feed, path in paths.items():
        require_columns(spark, feed, path)
    job.run(
        store,
        *(read_parquet(spark, feed, path) for feed, path in paths.items()),
        **_get_config_kwargs(arguments),
    )


def _run_stream(spark: SparkSession, arguments: Namespace) -> None:
    job = STREAMS[arguments.command]
    store = Store.open(spark, arguments.store)
    paths = {feed: getattr(arguments, feed.name) for feed in job.feeds}
    sources = [
        stream_parquet(spark, feed, path, arguments.files_per_batch)
        for feed, path in paths.items()
    ]
    job.run(
        *sources,
        store,
        StreamConfig(arguments.progress, arguments.interval),
        **_get_config_kwargs(arguments),
    ).awaitTermination()


def _get_config_kwargs(arguments: Namespace) -> dict[str, RiskConfig]:
    return {"config": arguments.rules} if "rules" in arguments else {}


def _write_or_show(rows: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    store_args, time_args, rules_args, output_args, stream_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store_args.add_argument("store", help="the store's root folder")
    time_args.add_argument(
        "--at",
        type=timestamp,
        default=datetime.now(UTC),
        help="run time in ISO 8601; now by default",
    )
    rules_args.add_argument(
        "--rules",
        type=rules_file,
        default=DEFAULT_RISK_CONFIG,
        help="TOML file of limits and points to change",
    )
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if there is no --output",
    )
    stream_args.add_argument(
        "--progress", required=True, help="the stream's checkpoint folder"
    )
    stream_args.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '30 seconds'",
    )
    stream_args.add_argument(
        "--files-per-batch", type=int, help="by default a batch takes all waiting files"
    )

    def add_command(
        name: str,
        handler: Callable,
        *parents: argparse.ArgumentParser,
        help_text: str = "",
    ) -> argparse.ArgumentParser:
        help_text = help_text or handler.__doc__
        command = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        command.set_defaults(run=handler)
        return command

    source_group = add_command(
        "create", _run_create, store_args, time_args
    ).add_mutually_exclusive_group()
    source_group.add_argument(
        "--input", help="folder that holds the seven tables as <name>.parquet"
    )
    source_group.add_argument(
        "--invent", type=int, metavar="SCALE", help="generate SCALE times 500 payments"
    )
    insert_parser = add_command(
        "insert", _run_insert, store_args, time_args, rules_args
    )
    insert_parser.add_argument("table", choices=STORED_TABLES)
    insert_parser.add_argument("rows", help="Parquet file or folder")
    add_command("flag", _run_flag, store_args, time_args, rules_args)
    add_command("scan", _run_scan, store_args, time_args, rules_args)
    nightly_parser = add_command("nightly", _run_nightly, store_args, rules_args)
    nightly_parser.add_argument(
        "feeds", help="folder that holds flag_reviews.parquet and txn_feed.parquet"
    )
    nightly_parser.add_argument(
        "--progress", required=True, help="the payment stream's checkpoint folder"
    )
    nightly_parser.add_argument(
        "--at", type=timestamp, required=True, help="run time in ISO 8601"
    )
    for jobs, handler, parents in (
        (BATCH_JOBS, _run_batch_job, [store_args]),
        (STREAMS, _run_stream, [store_args, stream_args]),
    ):
        for name, job in jobs.items():
            command = add_command(
                name,
                handler,
                *parents,
                *([rules_args] if job.applies_rules else []),
                help_text=job.purpose,
            )
            for feed in job.feeds:
                command.add_argument(feed.name, help="Parquet file or folder")
    add_command("sql", _run_sql, store_args, rules_args, output_args).add_argument(
        "statement"
    )
    query_parser = add_command("query", _run_query, output_args)
    query_parser.add_argument(
        "name",
        choices=discover_named_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "input", help="folder that holds the tables and feeds as <name>.parquet"
    )
    return parser


def timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def rules_file(path: str) -> RiskConfig:
    try:
        return RiskConfig.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
