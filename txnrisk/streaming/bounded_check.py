"""Arrival check that uses a bounded history instead of the full ledger, at the cost of quarantining very late payments.

The history is a table rather than keyed streaming state, which would hold a full month of a hot account in one row.
Only the transaction IDs, which must be retained indefinitely, are in keyed state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txnrisk.config import DEFAULT_RISK_CONFIG, RiskConfig
from txnrisk.detection.arrival import (
    HISTORY_COLUMNS,
    compute_arrival_features,
    fails_arrival_check,
    max_lookback_micros,
)
from txnrisk.detection.payments import successful
from txnrisk.functions.clock import DAY, to_micros
from txnrisk.functions.numbers import MONEY_MEAN_TYPE
from txnrisk.operators.joins import skew_join, union_all
from txnrisk.operators.timeline import RunningAggregate, with_window_features
from txnrisk.sources.files import ManagedFolder
from txnrisk.sources.schemas import TXN_FEED, TXNS, Table, unconstrained_fields
from txnrisk.sources.scratch import materialize
from txnrisk.sources.store import Change, Store
from txnrisk.streaming.runner import StreamConfig, start_payment_stream

CHECKED_PAYMENTS = Table(
    "checked_payments",
    TXNS.key,
    unconstrained_fields(
        transaction_id="string",
        txn_count_10m="bigint",
        avg_amount_30d=MONEY_MEAN_TYPE,
        outcome="string",
    ),
)
LATE_PAYMENTS = Table("late_payments", TXNS.key, TXN_FEED.pick())
CHECK_HISTORY = Table("check_memory", (), TXNS.pick(*HISTORY_COLUMNS))

# Both in epoch microseconds: the latest arrival time so far, and the cutoff before which history has been pruned.
_CLOCK_MARKER = "bounded_check:clock"
_HORIZON_MARKER = "bounded_check:horizon"
_INITIAL_IDS_MARKER = "bounded_check:inherited_ids"


def stream_bounded_insert_check(
    feed: DataFrame,
    store: Store,
    progress: StreamConfig,
    lateness: timedelta = 2 * DAY,
    config: RiskConfig = DEFAULT_RISK_CONFIG,
) -> StreamingQuery:
    """Record each new payment in `CHECKED_PAYMENTS` as 'flagged', 'clear' or 'late', with its two arrival features.

    The feed must deliver complete statements in `statement_id` order. A payment is late, and goes to `LATE_PAYMENTS`
    instead of `CHECK_HISTORY`, if its `txn_time` is more than `lateness` before the latest arrival as of its statement.
    The ledger is read only on the first run, to bootstrap the known IDs and the recent payment history.
    """
    retention_micros = to_micros(lateness) + max_lookback_micros(config)

    def process_batch(
        change: Change, batch: DataFrame, new_payments: DataFrame
    ) -> None:
        arrival_micros = unix_micros("received_at")
        first_arrival, last_arrival = batch.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        if first_arrival is None:
            return
        if change.mark(_CLOCK_MARKER) is None:
            _prune_history(
                change, successful(change.read(TXNS)), first_arrival - retention_micros
            )
        clock = change.mark(_CLOCK_MARKER, first_arrival)

        new_payments = skew_join(
            new_payments, _statement_clocks(batch, clock), "statement_id"
        )
        is_late = unix_micros("txn_time") < col("clock") - to_micros(lateness)
        new_payments = materialize(
            new_payments.withColumn("is_late", is_late), "new-payments"
        )
        late_payments = new_payments.filter("is_late")
        on_time_payments = new_payments.filter("NOT is_late")

        outcome = when(fails_arrival_check(config), "flagged").otherwise("clear")
        checked = compute_arrival_features(
            on_time_payments, change.read(CHECK_HISTORY), config
        ).withColumn("outcome", outcome)
        late_outcomes = late_payments.select(
            "transaction_id", lit("late").alias("outcome")
        )
        change.append(CHECKED_PAYMENTS, union_all([checked, late_outcomes]))
        change.append(LATE_PAYMENTS, late_payments)
        change.set_mark(_CLOCK_MARKER, max(clock, last_arrival))
        _append_history(
            change,
            on_time_payments,
            horizon=change.mark(_CLOCK_MARKER) - retention_micros,
        )

    return start_payment_stream(
        feed, store, progress, process_batch, known=_initial_ids_stream(store, progress)
    )


def _initial_ids_stream(store: Store, progress: StreamConfig) -> DataFrame:
    """Stream the ledger's transaction IDs as of the first run, to seed the deduplication state in the first batch."""
    if (folder := store.snapshot().marks.get(_INITIAL_IDS_MARKER)) is None:
        folder = ManagedFolder(
            store.spark, progress.folder, "inherited-ids"
        ).qualified()
        with store.change() as change:
            change.read(TXNS).select("transaction_id").write.parquet(folder)
            change.set_mark(_INITIAL_IDS_MARKER, folder)
    return store.spark.readStream.schema("transaction_id string").parquet(folder)


def _append_history(change: Change, payments: DataFrame, horizon: int) -> None:
    """Append payments to the history. Pruning rewrites the table, so it is deferred until a full day has expired."""
    if horizon - change.mark(_HORIZON_MARKER) >= to_micros(DAY):
        _prune_history(
            change,
            change.read(CHECK_HISTORY).union(payments.select(*CHECK_HISTORY.columns)),
            horizon,
        )
    else:
        change.append(CHECK_HISTORY, payments)


def _prune_history(change: Change, payments: DataFrame, horizon: int) -> None:
    change.replace(
        CHECK_HISTORY,
        payments.filter(col("txn_time") >= timestamp_micros(lit(horizon))),
    )
    change.set_mark(_HORIZON_MARKER, horizon)


def _statement_clocks(batch: DataFrame, previous_clock: int) -> DataFrame:
    """Return each statement's `clock`: the maximum arrival time of all feed rows up to and including that statement."""
    arrivals = batch.groupBy("statement_id").agg(
        F.max(unix_micros("received_at")).alias("arrived")
    )
    running_max = RunningAggregate(F.max, greatest("arrived", lit(previous_clock)))
    # Use a constant partition key for the whole feed. Like any hot key, it is split when a batch has many statements.
    keyed_arrivals = arrivals.withColumn("feed", lit(0))
    return with_window_features(
        keyed_arrivals, ["feed"], ["statement_id"], {"clock": running_max}
    ).select("statement_id", "clock")
