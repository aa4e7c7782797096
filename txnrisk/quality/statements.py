"""Validate the payment feed's insert statements before loading. Each is accepted or rejected atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, struct

from txnrisk.operators.claims import CLAIM_COLUMNS, resolve_claims
from txnrisk.operators.graph import connected_components_from_links
from txnrisk.operators.joins import (
    skew_join,
    prefilter_history,
    anti_join_history,
    union_all,
)
from txnrisk.operators.sizing import max_group_rows
from txnrisk.quality.constraints import first_violation, row_violations
from txnrisk.sources.schemas import TXNS
from txnrisk.sources.scratch import materialize

ACCEPTED = "accepted"
INVALID = "invalid"
DUPLICATE = "duplicate"


def resolve_statement_outcomes(
    feed: DataFrame, txns: DataFrame, accounts: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add the statement's `outcome` and rejection `reason`, if any, to each row of a deduplicated feed.

    A statement is 'invalid' if any row violates a constraint, references an unknown account or merchant, or has an id
    that is already stored or repeated within the statement. It is a 'duplicate' if an earlier accepted statement in
    this feed has one of its ids. Rejected statements never block later ones, so the set of accepted statements does
    not depend on how they are batched into loads.
    """
    candidates = _candidate_violation_rows(feed, txns)
    by_statement_and_id = candidates.groupBy("statement_id", "transaction_id")
    id_counts = by_statement_and_id.agg(
        F.max("row_no").alias("row_no"), count("*").alias("n")
    )
    violations = [
        candidates.filter("fault IS NOT NULL"),
        _label_fault(
            anti_join_history(accounts, feed.dropna(subset="account_id"), "account_id"),
            "account_id: orphan",
        ),
        _label_fault(
            anti_join_history(
                merchants, feed.dropna(subset="merchant_id"), "merchant_id"
            ),
            "merchant_id: orphan",
        ),
        _label_fault(candidates.filter("stored"), "transaction_id: already stored"),
        _label_fault(id_counts.filter("n > 1"), "transaction_id: duplicate"),
    ]
    invalid = materialize(
        _rejections(union_all(violations), INVALID), "invalid-statements"
    )

    conflicts = _find_conflicting_claims(
        candidates.select(*CLAIM_COLUMNS).join(invalid, "statement_id", "left_anti")
    )
    duplicates = _rejections(
        _label_fault(conflicts, "transaction_id: duplicate"), DUPLICATE
    )
    return feed.join(invalid.union(duplicates), "statement_id", "left").fillna(
        {"outcome": ACCEPTED}
    )


def _candidate_violation_rows(feed: DataFrame, txns: DataFrame) -> DataFrame:
    """Return rows with an invalid value (`fault`), or an id that is already `stored` or `repeated` within the feed.

    Only these rows can violate a constraint or conflict on an id, so those checks avoid scanning the whole feed.
    """
    stored_ids = prefilter_history(
        txns.select("transaction_id"), feed, "transaction_id"
    )
    repeated_ids = (
        feed.groupBy("transaction_id")
        .agg((count("*") > 1).alias("repeated"))
        .filter("repeated")
    )
    rows = feed.select(
        *CLAIM_COLUMNS, first_violation(row_violations(TXNS)).alias("fault")
    )
    rows = rows.join(
        stored_ids.withColumn("stored", lit(True)), "transaction_id", "left"
    )
    rows = skew_join(rows, repeated_ids, "transaction_id", "left")
    return materialize(
        rows.filter("fault IS NOT NULL OR stored OR repeated"), "suspect-rows"
    )


def _find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return a conflicting row for each statement that shares an id with an earlier accepted statement.

    Statements connected by shared ids are resolved sequentially in one task, which handles chains of any length.
    For components too large for one task, the earliest claims are resolved sequentially, and any statement that is
    first for all its ids is also accepted. Statements conflicting with those are rejected; the rest go to the next
    iteration.
    """
    max_rows = max_group_rows(claims.sparkSession)
    rejected = []
    while True:
        id_stats = claims.groupBy("transaction_id").agg(
            F.min("statement_id").alias("first"), count("*").alias("n")
        )
        claims = materialize(
            skew_join(claims, id_stats.filter("n > 1"), "transaction_id"),
            "contested-claims",
        )
        if claims.count() <= max_rows:
            return union_all(
                [
                    *rejected,
                    _materialize_rejected_claims(
                        claims.withColumn("component", lit(0))
                    ),
                ]
            )

        component_claims = _with_claim_components(claims, max_rows)
        rejected.append(_materialize_rejected_claims(component_claims.filter("fits")))
        claims = component_claims.filter("NOT fits")
        cutoff_id = (
            claims.orderBy("statement_id")
            .limit(max_rows + 1)
            .agg(F.max("statement_id"))
            .first()[0]
        )
        if cutoff_id is None:
            return union_all(rejected)

        accepted_prefix = resolve_claims(
            claims.filter(col("statement_id") < cutoff_id)
        ).filter("row_no IS NULL")
        earliest = (
            claims.groupBy("statement_id")
            .agg(F.min("first").alias("first"))
            .filter("first = statement_id")
        )
        accepted = materialize(
            earliest.select("statement_id").union(
                accepted_prefix.select("statement_id")
            ),
            "winners",
        )
        accepted_txn_ids = claims.join(accepted, "statement_id", "left_semi").select(
            "transaction_id"
        )
        remaining = claims.select(*CLAIM_COLUMNS).join(
            accepted, "statement_id", "left_anti"
        )
        rejected.append(
            materialize(
                remaining.join(accepted_txn_ids, "transaction_id", "left_semi"),
                "beaten-claims",
            )
        )
        claims = remaining.join(rejected[-1], "statement_id", "left_anti")


def _with_claim_components(claims: DataFrame, max_rows: int) -> DataFrame:
    """Add the connected `component` of each conflicting claim's statement, and whether it `fits` in one task."""
    components = connected_components_from_links(
        claims.selectExpr("statement_id AS node", "transaction_id AS via")
    )
    labeled = skew_join(
        claims, components.withColumnRenamed("node", "statement_id"), "statement_id"
    )
    size_checks = labeled.groupBy("component").agg(
        (count("*") <= max_rows).alias("fits")
    )
    return materialize(skew_join(labeled, size_checks, "component"), "claim-components")


def _materialize_rejected_claims(claims: DataFrame) -> DataFrame:
    return materialize(
        resolve_claims(claims).filter("row_no IS NOT NULL"), "beaten-claims"
    )


def _label_fault(rows: DataFrame, fault: str) -> DataFrame:
    return rows.select("statement_id", "row_no", lit(fault).alias("fault"))


def _rejections(violations: DataFrame, outcome: str) -> DataFrame:
    """Return one row per statement with violations, reporting its first violation as the reason."""
    first = F.min(struct("row_no", "fault"))
    reason = format_string("row %d, %s", first["row_no"], first["fault"])
    return violations.groupBy("statement_id").agg(
        lit(outcome).alias("outcome"), reason.alias("reason")
    )
