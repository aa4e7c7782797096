"""Tests for the store state that batch jobs produce on success, failure and rerun."""

from datetime import UTC, datetime
from itertools import takewhile

import pytest
from pyspark.sql.functions import col, lit

from txnrisk.detection.scoring import score_ledger
from txnrisk.operators import joins
from txnrisk.operators.joins import union_all
from txnrisk.operators.sizing import GROUP_ROWS_SETTING
from txnrisk.period import RANGE_END, RANGE_START, RUN_TIME
from txnrisk.plans import (
    drill,
    erasure,
    inserts,
    intake,
    layout,
    merges,
    nightly,
    scan,
    scores,
    setup,
    summaries,
)
from txnrisk.plans.auditing import (
    CHANGE_LOG,
    SUPERSEDED_REASON,
    accounts_with_audit_entries,
    apply_account_changes,
)
from txnrisk.plans.inserts import ConstraintViolation, append_rows
from txnrisk.plans.views import register_views
from txnrisk.sources import schemas
from txnrisk.sources.folders import Folder
from txnrisk.sources.schemas import (
    ACCOUNTS,
    AUDIT_LOG,
    CUSTOMERS,
    FRAUD_FLAGS,
    MERCHANTS,
    SCAN_LOG,
    TXNS,
)
from txnrisk.sources.store import Store
from txnrisk.sources.tables import read_table

from .event_log import recorded
from .helpers import (
    DAY,
    MINUTE,
    NOW,
    InjectedFailure,
    row_multiset,
    fail_after_write,
    get_executed_plan,
    create_df,
    collect_by_key,
    nothing_small,
    payment,
    records,
    settings,
    write_parquet_file,
)
from .plain_results import assert_matches_reference, run_reference_query


@pytest.fixture
def store(spark, awkward_bank):
    return Store.working_copy(spark, awkward_bank)


@pytest.fixture
def given(spark, awkward_bank):
    return lambda table: read_table(spark, awkward_bank, table)


def snapshot_tables(store, *tables):
    return [row_multiset(store.read(table)) for table in tables]


def test_created_tables_are_empty_and_loaded_tables_match_input(
    spark, store, given, awkward_bank
):
    summaries.refresh_fraud_summary(store)
    setup.create_tables(store)
    assert set(store.snapshot().tables) == set(schemas.STORED_TABLES)
    assert not any(snapshot_tables(store, *schemas.STORED_TABLES.values()))

    setup.load_tables(store, awkward_bank)
    assert all(
        row_multiset(store.read(table)) == row_multiset(given(table))
        for table in schemas.STORED_TABLES.values()
    )


def test_sql_views_match_reference_reports(spark, store, awkward_bank):
    summaries.refresh_fraud_summary(store)
    views = [name for name in register_views(store).names if name.startswith("v_")]
    assert len(views) == 4
    for view in views:
        assert_matches_reference(
            spark.sql(f"SELECT * FROM {view}"),
            awkward_bank,
            f"reports/{view.removeprefix('v_')}",
        )
    assert_matches_reference(
        spark.table("mv_fraud_summary"), awkward_bank, "reports/monthly_fraud_summary"
    )


def test_insert_applies_defaults_and_preserves_explicit_nulls(spark, store):
    rows = [
        {"customer_id": "c1", "account_type": "wallet", "currency": currency}
        for currency in (None, "USD")
    ]
    input_df = create_df(
        spark, "customer_id string, account_type string, currency string", rows
    )
    next_id = max(collect_by_key(store.read(ACCOUNTS), "account_id", "balance")) + 1
    inserted_df = append_rows(store, ACCOUNTS, input_df, NOW)
    assert collect_by_key(
        inserted_df, "account_id", "balance", "currency", "is_active", "opened_at"
    ) == {
        next_id: (0, None, True, NOW),
        next_id + 1: (0, "USD", True, NOW),
    }


def test_insert_generates_uuids_and_records_user(spark, store):
    customers_df = spark.range(50).select(
        lit("Name").alias("full_name"), col("id").cast("string").alias("email")
    )
    assert (
        len(
            collect_by_key(
                append_rows(store, CUSTOMERS, customers_df), "customer_id", "email"
            )
        )
        == 50
    )
    audit_df = spark.sql(
        "SELECT 'merchants' AS table_name, 'DELETE' AS operation, '4' AS record_id"
    )
    assert (
        append_rows(store, AUDIT_LOG, audit_df, user="ops").first().changed_by == "ops"
    )


@pytest.mark.parametrize(
    ("table", "query", "problem"),
    [
        (CUSTOMERS, "SELECT 'N' AS full_name, 'c1@x.test' AS email", "repeated email"),
        (
            CUSTOMERS,
            "SELECT 'N' AS full_name, 'twice' AS email FROM range(2)",
            "repeated email",
        ),
        (
            CUSTOMERS,
            "SELECT 'c1' AS customer_id, 'N' AS full_name, 'e' AS email",
            "repeated customer_id",
        ),
        (CUSTOMERS, "SELECT 'N' AS full_name", "required"),
        (CUSTOMERS, "SELECT repeat('n', 256) AS full_name, 'e' AS email", "length"),
        (
            ACCOUNTS,
            "SELECT 'c1' AS customer_id, 'wallet' AS account_type, id - 1 AS balance FROM range(3)",
            "range",
        ),
        (
            ACCOUNTS,
            "SELECT 'c1' AS customer_id, 'wallet' AS account_type, 1e13 AS balance",
            "type",
        ),
        (ACCOUNTS, "SELECT 'c1' AS customer_id, 'loan' AS account_type", "list"),
        (
            ACCOUNTS,
            "SELECT 'nobody' AS customer_id, 'wallet' AS account_type",
            "unknown customer_id",
        ),
        (
            FRAUD_FLAGS,
            "SELECT 'f1' AS transaction_id, '' AS rule_triggered, 101 AS risk_score",
            "range",
        ),
        (
            FRAUD_FLAGS,
            "SELECT '' AS transaction_id, '' AS rule_triggered, 0 AS risk_score",
            "unknown transaction_id",
        ),
    ],
)
def test_constraint_violation_rejects_entire_insert(
    spark, store, table, query, problem
):
    version = store.snapshot().version
    with pytest.raises(ConstraintViolation, match=problem):
        append_rows(store, table, spark.sql(query))
    assert store.snapshot().version == version


def test_inserted_payments_are_stored_and_checked_for_fraud(spark, store):
    burst_rows = [
        payment(f"burst{n}", n * MINUTE, 1000 if n == 5 else 100, merchant_id=None)
        for n in range(6)
    ]
    initial_count = store.read(TXNS).count()
    inserts.insert_transactions(store, create_df(spark, TXNS, burst_rows[:3]), NOW)
    flags_df = inserts.insert_transactions(
        store, create_df(spark, TXNS, burst_rows[3:]), NOW
    )
    assert collect_by_key(flags_df, "transaction_id", "risk_score", "reviewed") == {
        "burst5": (45, False)
    }
    assert store.read(TXNS).count() == initial_count + 6


def test_txn_feed_load_is_independent_of_batching(store, given, awkward_bank):
    feed_df = given(schemas.TXN_FEED)
    for max_statement_id in (2**35 + 300, 2**35 + 800, 2**36):
        intake.load_txn_feed(
            store, feed_df.filter(col("statement_id") <= max_statement_id)
        )
    assert intake.load_txn_feed(store, feed_df).isEmpty()
    num_accepted = assert_matches_reference(
        store.read(TXNS).exceptAll(given(TXNS)), awkward_bank, "plans/appended_payments"
    )

    rejected_df = intake.rejected_statements(store)
    assert rejected_df.select(*feed_df.columns).exceptAll(feed_df).isEmpty()
    assert rejected_df.count() == feed_df.distinct().count() - num_accepted
    reason_types = {
        reason.rpartition(": ")[2] for (reason,) in row_multiset(rejected_df, "reason")
    }
    assert reason_types >= {"required", "orphan", "already stored", "duplicate"}


def test_late_rows_of_split_statement_are_logged_as_rejected(spark, store):
    rows = [
        payment(f"part{n}", statement_id=1, row_no=n, received_at=NOW) for n in range(2)
    ]
    assert (
        intake.load_txn_feed(
            store, create_df(spark, schemas.TXN_FEED, rows[:1])
        ).count()
        == 1
    )
    for _ in range(2):
        assert intake.load_txn_feed(
            store, create_df(spark, schemas.TXN_FEED, rows)
        ).isEmpty()
    assert collect_by_key(
        intake.rejected_statements(store), "transaction_id", "reason"
    ) == {"part1": intake.LATE_ARRIVAL_REASON}


def test_master_feed_load_is_independent_of_batching(store, given, awkward_bank):
    feed_df = given(schemas.MASTER_FEED)
    intake.load_master_feed(store, feed_df.filter("line_id < 200"))
    intake.load_master_feed(store, feed_df)
    assert intake.load_master_feed(store, feed_df).isEmpty()

    log_df = store.read(intake.SIGNUP_LOG)
    assert_matches_reference(log_df, awkward_bank, "plans/signup_outcomes")
    assert log_df.filter("(outcome = 'stored') != (reason IS NULL)").isEmpty()
    outcome_counts = row_multiset(log_df, "target_table", "outcome")
    assert {outcome for _, outcome in outcome_counts} == {
        "unreadable",
        "invalid",
        "duplicate",
        "orphan",
        "stored",
    }
    for table in (CUSTOMERS, ACCOUNTS, MERCHANTS):
        keys_before, keys_after = (
            set(collect_by_key(df, *table.key, *table.key))
            for df in (given(table), store.read(table))
        )
        assert (
            len(keys_after) == len(keys_before) + outcome_counts[table.name, "stored"]
        )
        assert table is CUSTOMERS or min(keys_after - keys_before) > max(keys_before)


@pytest.mark.parametrize(
    "job", [scan.flag_high_risk, lambda *args: scan.run_fraud_scan(*args).flags]
)
def test_flagging_is_append_only_and_idempotent(store, given, job):
    new_flags_df = job(store, RUN_TIME)
    reviews_by_id = collect_by_key(
        new_flags_df, "flag_id", "reviewed", "reviewer_notes"
    )
    assert min(reviews_by_id) > max(
        collect_by_key(given(FRAUD_FLAGS), "flag_id", "reviewed")
    )
    assert set(reviews_by_id.values()) == {(False, None)}
    assert job(store, RUN_TIME).isEmpty()
    assert row_multiset(store.read(FRAUD_FLAGS)) == row_multiset(
        given(FRAUD_FLAGS)
    ) + row_multiset(new_flags_df)


def test_scan_log_records_failure_retry_and_rerun(store, given, awkward_bank):
    num_new = len(run_reference_query(awkward_bank, "plans/scan_flags")[1])
    num_existing = given(FRAUD_FLAGS).count()
    runs_df = drill.run_recovery_drill(store, RUN_TIME)
    assert collect_by_key(
        runs_df, "run_no", "scan_id", "status", "rows_inserted", "flags_after"
    ) == {
        1: (6, "FAILED", 0, num_existing),
        2: (7, "SUCCESS", num_new, num_existing + num_new),
        3: (8, "SUCCESS", 0, num_existing + num_new),
    }
    for run in records(runs_df):
        assert run["scan_start"] <= run["scan_end"]
        assert bool(run["error_message"]) == (run["run_no"] == 1)
    assert store.read(SCAN_LOG).count() == 4


def test_scan_logs_read_failure_without_raising(store, tmp_path):
    with store.change() as change:
        change.attach(MERCHANTS, [Folder(str(tmp_path / "lost"))])
    record = scan.run_fraud_scan(store).record
    assert (record.status, record.rows_inserted) == ("FAILED", 0)
    assert (
        "lost"
        in collect_by_key(store.read(SCAN_LOG), "scan_id", "error_message")[
            record.scan_id
        ]
    )


@pytest.mark.parametrize(
    ("job", "feed", "tables"),
    [
        (intake.load_txn_feed, schemas.TXN_FEED, [intake.STATEMENT_LOG, TXNS]),
        (merges.merge_flag_reviews, schemas.FLAG_REVIEWS, [FRAUD_FLAGS]),
        (merges.merge_account_changes, schemas.ACCOUNT_CHANGES, [ACCOUNTS]),
        (apply_account_changes, schemas.ACCOUNT_CHANGES, [ACCOUNTS, AUDIT_LOG]),
        (erasure.purge_transactions, schemas.DELETE_REQUESTS, [FRAUD_FLAGS, TXNS]),
        (erasure.delete_customers, schemas.DELETE_REQUESTS, [ACCOUNTS, CUSTOMERS]),
    ],
)
def test_job_is_atomic_and_idempotent(store, given, job, feed, tables):
    before = snapshot_tables(store, *tables)
    with fail_after_write(tables[-1]), pytest.raises(InjectedFailure):
        job(store, given(feed))
    assert snapshot_tables(store, *tables) == before
    job(store, given(feed))
    after = snapshot_tables(store, *tables)
    job(store, given(feed))
    assert before != after == snapshot_tables(store, *tables)


def test_purge_cascades_to_flags_and_flag_ids_are_not_reused(spark, store, given):
    erasure.purge_where(store, col("location_city") != "")
    assert set(row_multiset(store.read(TXNS), "location_city")) == {("",), (None,)}
    purged_df = given(TXNS).exceptAll(store.read(TXNS))
    assert row_multiset(store.read(FRAUD_FLAGS)) == row_multiset(
        given(FRAUD_FLAGS).join(purged_df, "transaction_id", "left_anti"),
        *FRAUD_FLAGS.columns,
    )

    retained_id = store.read(TXNS).first().transaction_id
    flag_df = spark.sql(
        "SELECT :id AS transaction_id, 'by hand' AS rule_triggered, 50 AS risk_score",
        {"id": retained_id},
    )
    assert (
        append_rows(store, FRAUD_FLAGS, flag_df).first().flag_id
        == max(row_multiset(given(FRAUD_FLAGS), "flag_id"))[0] + 1
    )


def test_customer_deletion_cascades_to_accounts(spark, sample_bank):
    store = Store.working_copy(spark, sample_bank)
    before = store.snapshot()
    outcomes_df = erasure.delete_customers(
        store, read_table(spark, sample_bank, schemas.DELETE_REQUESTS)
    )
    deleted_outcomes_df = outcomes_df.filter("outcome = 'deleted'")
    removed_dfs = [
        before.read(table).exceptAll(store.read(table))
        for table in (CUSTOMERS, ACCOUNTS)
    ]
    assert row_multiset(removed_dfs[0], "customer_id") == row_multiset(
        deleted_outcomes_df, "customer_id"
    )
    reported_counts = row_multiset(
        deleted_outcomes_df.filter("accounts_deleted > 0"),
        "customer_id",
        "accounts_deleted",
    )
    assert (
        row_multiset(removed_dfs[1].groupBy("customer_id").count()) == reported_counts
    )
    assert not removed_dfs[1].isEmpty()
    assert store.read(TXNS).join(removed_dfs[1], "account_id").isEmpty()


def test_summary_with_duplicate_keys_is_not_published(store, monkeypatch):
    published_df = summaries.refresh_fraud_summary(store)
    monkeypatch.setattr(
        summaries, "monthly_fraud_summary", lambda *_: published_df.union(published_df)
    )
    with pytest.raises(ConstraintViolation):
        summaries.refresh_fraud_summary(store)
    assert row_multiset(store.read(summaries.FRAUD_SUMMARY)) == row_multiset(
        published_df
    )


def test_overlapping_incremental_updates_match_full_rebuild(store, given, awkward_bank):
    for predicate in ("flag_id < 300", "flag_id > 100", "true"):
        summaries.MONTHLY_TOTALS.fold_in(store, given(FRAUD_FLAGS).filter(predicate))
    assert_matches_reference(
        summaries.MONTHLY_TOTALS.read(store),
        awkward_bank,
        "reports/monthly_fraud_summary",
    )


def test_incremental_scores_match_full_recompute(store, given, group_limit):
    scores.store_scores(store)
    scores.update_scores(store, given(schemas.TXN_FEED))
    assert scores.update_scores(store, given(schemas.TXN_FEED)).isEmpty()
    scores_df = store.read(scores.RISK_SCORES)
    recomputed_df = score_ledger(
        scores_df.withColumn("status", lit("success")), given(MERCHANTS)
    )
    assert row_multiset(scores_df) == row_multiset(recomputed_df, *scores_df.columns)


def test_timeline_contains_successful_payments_and_is_overwritten_on_rerun(
    store, given, group_limit
):
    layout.write_account_timeline(store, buckets=3)
    layout.write_account_timeline(store, buckets=4)
    assert row_multiset(union_all(layout.payments_by_account(store))) == row_multiset(
        given(TXNS).filter("status = 'success'")
    )


def test_timeline_scoring_avoids_shuffle_after_catalog_entry_is_dropped(
    spark, store, given
):
    existing_tables = {table.name for table in spark.catalog.listTables()}
    layout.write_account_timeline(store)
    row_count = layout.payments_by_account(store)[0].count()
    (table_name,) = {
        table.name for table in spark.catalog.listTables()
    } - existing_tables
    assert (
        f"{row_count} rows"
        in spark.sql(f"DESCRIBE EXTENDED {table_name}")
        .filter("col_name = 'Statistics'")
        .first()
        .data_type
    )
    spark.sql(f"DROP TABLE {table_name}")
    (timeline_df,) = layout.payments_by_account(store)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        score_ledger(timeline_df, given(MERCHANTS))
    )


def test_time_ranges_prune_partitions_and_have_no_gaps_or_overlap(store, given):
    layout.write_daily_ledger(store)
    scanned_dirs = {
        file.rpartition("/")[0]
        for file in layout.transactions_between(
            store, RANGE_START, RANGE_END
        ).inputFiles()
    }
    days = {time.date() for (time,) in row_multiset(given(TXNS), "txn_time")}
    assert (
        0
        < len(scanned_dirs)
        == sum(RANGE_START.date() <= day <= RANGE_END.date() for day in days)
        < len(days)
    )
    start = datetime(2020, 1, 1, tzinfo=UTC)
    end = datetime(2030, 1, 1, tzinfo=UTC)
    earlier_df = layout.transactions_between(store, start, RANGE_START)
    later_df = layout.transactions_between(store, RANGE_START, end)
    assert row_multiset(earlier_df) + row_multiset(later_df) == row_multiset(
        given(TXNS)
    )
    times = [row["txn_time"] for row in records(later_df)]
    assert times == sorted(times, reverse=True)
    assert times[-1] == RANGE_START
    assert (
        records(layout.transactions_between(store, RANGE_START, end, limit=3))
        == records(later_df)[:3]
    )


@pytest.mark.parametrize(
    "stop_at", [TXNS, SCAN_LOG, summaries.FRAUD_SUMMARY], ids=lambda table: table.name
)
def test_nightly_run_resumes_after_failure(store, awkward_bank, tmp_path, stop_at):
    with fail_after_write(stop_at), pytest.raises(Exception, match="interrupted"):
        nightly.nightly_run(store, awkward_bank, str(tmp_path), RUN_TIME)
    assert store.read(summaries.FRAUD_SUMMARY).isEmpty()
    summary_df = nightly.nightly_run(store, awkward_bank, str(tmp_path), RUN_TIME)
    assert_matches_reference(summary_df, awkward_bank, "plans/nightly_summary")
    assert (
        store.read(FRAUD_FLAGS)
        .filter("flag_id > 447 AND reviewed IS DISTINCT FROM false")
        .isEmpty()
    )


def test_feed_file_overwritten_between_nightly_runs_is_loaded_both_times(
    store, given, awkward_bank, tmp_path
):
    feed_df = given(schemas.TXN_FEED)
    feed_dir = tmp_path / "feeds"
    write_parquet_file(feed_dir / "flag_reviews.parquet", schemas.FLAG_REVIEWS, [])
    for day_offset, operator in enumerate(["<=", ">"]):
        write_parquet_file(
            feed_dir / "txn_feed.parquet",
            schemas.TXN_FEED,
            feed_df.filter(f"statement_id {operator} {2**35 + 600}").toArrow(),
        )
        nightly.nightly_run(
            store,
            str(feed_dir),
            str(tmp_path / "progress"),
            RUN_TIME + day_offset * DAY,
        )
    assert_matches_reference(
        store.read(TXNS).exceptAll(given(TXNS)), awkward_bank, "plans/appended_payments"
    )


@pytest.mark.parametrize("limit", [1000, 7, 1])
def test_rejected_statement_does_not_block_later_statements_sharing_its_ids(
    spark, store, limit
):
    statements = [[f"c{n}", f"c{n + 1}"] for n in range(8)] + [
        ["x", "x", "y"],
        ["y"],
        ["y", "z"],
        ["z", "c8"],
        ["z"],
    ]
    rows = [
        payment(txn_id, statement_id=s, row_no=r)
        for s, txn_ids in enumerate(statements)
        for r, txn_id in enumerate(txn_ids)
    ]
    with settings(spark, {GROUP_ROWS_SETTING: limit}):
        intake.load_txn_feed(store, create_df(spark, schemas.TXN_FEED, rows))
    assert {
        stmt_id
        for (stmt_id,) in row_multiset(
            intake.rejected_statements(store), "statement_id"
        )
    } == {1, 3, 5, 7, 8, 10, 12}


@pytest.mark.parametrize(
    ("merge", "feed", "table", "statement"),
    [
        (
            merges.merge_flag_reviews,
            schemas.FLAG_REVIEWS,
            FRAUD_FLAGS,
            "plans/reviewed_flags",
        ),
        (
            merges.merge_account_changes,
            schemas.ACCOUNT_CHANGES,
            ACCOUNTS,
            "plans/merged_accounts",
        ),
    ],
)
def test_late_arriving_change_does_not_overwrite_newer_change(
    store, given, awkward_bank, merge, feed, table, statement
):
    for operator in (">=", "<"):
        merge(store, given(feed).filter(f"{feed.key[0]} {operator} 60"))
    assert_matches_reference(store.read(table), awkward_bank, statement)


def test_account_changes_apply_incrementally_and_log_skip_reasons(
    store, given, awkward_bank
):
    changes_df = given(schemas.ACCOUNT_CHANGES)
    apply_account_changes(store, changes_df.filter("change_id < 40"))
    late_change_df = (
        store.read(CHANGE_LOG)
        .filter("reason IS NULL")
        .orderBy("change_id")
        .limit(1)
        .drop("reason")
    )
    apply_account_changes(
        store, changes_df.union(late_change_df.withColumn("change_id", lit(-1)))
    )
    assert_matches_reference(
        accounts_with_audit_entries(store),
        awkward_bank,
        "plans/applied_account_changes",
    )
    reasons = collect_by_key(store.read(CHANGE_LOG), "change_id", "reason")
    assert len(reasons) == 91 and reasons[-1] == SUPERSEDED_REASON
    assert {
        "op: list",
        "new_row: required",
        "account_id: has payments",
        "account_id: duplicate",
    } < set(reasons.values())


def test_views_reflect_commits_from_any_store_instance(spark, store):
    def count_view_rows():
        return [
            spark.table(view).count()
            for view in ("v_high_risk_transactions", "mv_fraud_summary")
        ]

    register_views(store)
    initial_count, _ = count_view_rows()
    new_flags_df = scan.run_fraud_scan(Store.open(spark, store.root), RUN_TIME).flags
    added_count = (
        new_flags_df.join(store.read(TXNS), "transaction_id")
        .join(store.read(ACCOUNTS), "account_id")
        .count()
    )
    assert added_count and count_view_rows() == [initial_count + added_count, 0]
    assert summaries.refresh_fraud_summary(store).count() == count_view_rows()[1] > 0


def test_layouts_stay_in_sync_and_purge_removes_ids_from_all_tables(
    store, given, group_limit
):
    def assert_layouts_match_ledger():
        ledger_df = store.read(TXNS)
        assert row_multiset(
            union_all(layout.payments_by_account(store))
        ) == row_multiset(ledger_df.filter("status = 'success'"))
        assert row_multiset(store.read(layout.PAYMENTS_BY_ID)) == row_multiset(
            ledger_df, *layout.PAYMENTS_BY_ID.columns
        )
        assert None not in {folder.day for folder in store.snapshot().folders(TXNS)}
        return set(row_multiset(ledger_df, "transaction_id"))

    layout.arrange_ledger(store)
    loaded_ids = set(
        row_multiset(
            intake.load_txn_feed(store, given(schemas.TXN_FEED)), "transaction_id"
        )
    )
    scores.store_scores(store)
    with fail_after_write(layout.PAYMENTS_BY_ID), pytest.raises(InjectedFailure):
        erasure.purge_transactions(store, given(schemas.DELETE_REQUESTS))
    ids_before = assert_layouts_match_ledger()
    erasure.purge_transactions(store, given(schemas.DELETE_REQUESTS))
    assert intake.load_txn_feed(store, given(schemas.TXN_FEED)).isEmpty()

    purged_ids = ids_before - assert_layouts_match_ledger()
    snapshot = store.snapshot()
    tables_with_txn_id = [
        table
        for table in map(snapshot.table, snapshot.tables)
        if "transaction_id" in table.columns
    ]
    assert len(tables_with_txn_id) == 7 and purged_ids & loaded_ids
    assert not any(
        purged_ids & set(row_multiset(snapshot.read(table), "transaction_id"))
        for table in tables_with_txn_id
    )


@pytest.mark.parametrize("arranged", [False, True])
def test_scan_with_reviews_exceeding_broadcast_limit(
    spark, store, awkward_bank, tmp_path, monkeypatch, arranged, group_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    if arranged:
        layout.arrange_ledger(store)
    with nothing_small(spark), recorded(spark, tmp_path / "log") as metrics:
        result = scan.run_fraud_scan(store, RUN_TIME)
    result.raise_if_failed()
    assert_matches_reference(result.flags, awkward_bank, "plans/scan_flags")
    if arranged:
        assert not any(
            "txns" in node.get("metadata", {}).get("Location", "")
            for node, _ in metrics.nodes()
        )
        for table, operator in (
            (".account_timeline", "Window"),
            (".payments_by_id", "Join"),
        ):
            paths = [
                ancestors
                for node, ancestors in metrics.nodes()
                if table in node["nodeName"] and operator in str(ancestors)
            ]
            assert paths and not any(
                "Exchange" in takewhile(lambda name, op=operator: op not in name, path)
                for path in paths
            )
            assert not any(
                "Window" in str(path).partition("'Exchange'")[2]
                for path in paths
                if operator == "Window"
            )


def test_score_update_rewrites_only_affected_weekly_partitions(spark, store):
    scores.store_scores(store)
    folders_before = store.snapshot().folders(scores.RISK_SCORES)
    new_payment = payment("new", RUN_TIME - 13 * DAY - NOW, statement_id=1, row_no=1)
    assert (
        scores.update_scores(
            store, create_df(spark, schemas.TXN_FEED, [new_payment])
        ).count()
        == 1
    )
    assert len(folders_before) > 5 and set(folders_before) - set(
        store.snapshot().folders(scores.RISK_SCORES)
    ) == {folders_before[-1]}
