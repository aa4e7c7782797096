"""Materialized flag summaries, maintained by full refresh or by incrementally merging new flags."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from txnrisk.functions.columns import all_of
from txnrisk.functions.numbers import MONEY_TOTAL_TYPE, SCORE_MEAN_TYPE
from txnrisk.operators.joins import prefilter_history, anti_join_history, union_all
from txnrisk.operators.sizing import materialize_if_large
from txnrisk.plans.inserts import require_no_violations
from txnrisk.plans.layout import payments_by_id
from txnrisk.quality.constraints import check_unique
from txnrisk.reports.flags import (
    by_month_and_category,
    flag_totals,
    monthly_fraud_summary,
    with_average_score,
)
from txnrisk.sources.schemas import (
    FRAUD_FLAGS,
    MERCHANTS,
    Field,
    Table,
    unconstrained_fields,
)
from txnrisk.sources.store import Writable

_MONTH_AND_CATEGORY_FIELDS = unconstrained_fields(
    month="timestamp", merchant_category="string"
)
_COUNT_AND_AMOUNT_FIELDS = unconstrained_fields(
    total_flags="bigint", total_flagged_amount=MONEY_TOTAL_TYPE
)
_SUM_FIELDS = _COUNT_AND_AMOUNT_FIELDS + unconstrained_fields(score_total="bigint")

FRAUD_SUMMARY = Table(
    "fraud_summary",
    key=("month", "merchant_category"),
    fields=_MONTH_AND_CATEGORY_FIELDS
    + _COUNT_AND_AMOUNT_FIELDS
    + unconstrained_fields(average_risk_score=SCORE_MEAN_TYPE),
)


def refresh_fraud_summary(store: Writable) -> DataFrame:
    """Rebuild the monthly summary and return it as stored. Readers see the old version until validation passes."""
    with store.change() as change:
        aggregated = monthly_fraud_summary(
            change.read(FRAUD_FLAGS), payments_by_id(change), change.read(MERCHANTS)
        )
        summary = change.replace(FRAUD_SUMMARY, aggregated)
        require_no_violations(
            check_unique(summary, FRAUD_SUMMARY.key),
            "the summary repeats a month and category",
        )
        return summary


@dataclass(frozen=True)
class IncrementalSummary:
    """Incrementally maintained flag totals per group. Tracks processed flag IDs to avoid double counting."""

    name: str
    dimensions: tuple[Field, ...]
    group_by: Callable[[], Sequence[Column | str]]

    @property
    def totals(self) -> Table:
        return Table(
            self.name,
            tuple(field.name for field in self.dimensions),
            self.dimensions + _SUM_FIELDS,
        )

    @property
    def counted(self) -> Table:
        return Table(f"{self.name}_flags", FRAUD_FLAGS.key, FRAUD_FLAGS.pick("flag_id"))

    def fold_in(self, store: Writable, flags: DataFrame) -> None:
        """Merge unprocessed flags into their groups' totals, leaving other groups unchanged."""
        sum_columns = [field.name for field in _SUM_FIELDS]
        with store.change() as change:
            new_flags = anti_join_history(change.read(self.counted), flags, "flag_id")
            new_flags = materialize_if_large(
                new_flags.select(
                    "flag_id", "transaction_id", "risk_score", "flagged_at"
                ).distinct(),
                "new-flags",
            )
            payments = prefilter_history(
                payments_by_id(change), new_flags, "transaction_id"
            )
            delta_totals = flag_totals(
                new_flags, payments, change.read(MERCHANTS), self.group_by()
            )
            grouped = union_all([delta_totals, change.read(self.totals)]).groupBy(
                *self.totals.key
            )
            change.replace(
                self.totals,
                grouped.agg(*(F.sum(name).alias(name) for name in sum_columns)),
            )
            change.append(self.counted, new_flags)

    def read(self, store: Writable) -> DataFrame:
        return with_average_score(store.read(self.totals))

    def compare(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Return `after` with each group's `merge_action` relative to `before`: 'inserted', 'updated' or 'kept'."""
        join_condition = all_of(
            col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
            for name in self.totals.key
        )
        old_count = col("old.total_flags")
        new_count = col("new.total_flags")
        action = (
            when(old_count.isNull(), "inserted")
            .when(old_count == new_count, "kept")
            .otherwise("updated")
        )
        joined = after.alias("new").join(before.alias("old"), join_condition, "left")
        return joined.select("new.*", action.alias("merge_action"))


MONTHLY_TOTALS = IncrementalSummary(
    "monthly_totals", _MONTH_AND_CATEGORY_FIELDS, by_month_and_category
)
