"""Sequential, per-partition conflict resolution for statements that claim the same transaction ids."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.operators.batches import iter_complete_groups

CLAIM_COLUMNS = ("statement_id", "row_no", "transaction_id")


def resolve_claims(claims: DataFrame) -> DataFrame:
    """Each `statement_id` and the first `row_no` whose id an earlier winner has taken, which is null if it wins.

    Statements that share an id must share their `component`, and a component's claims must fit one task.
    """
    sorted_claims = (
        claims.select("component", *CLAIM_COLUMNS)
        .repartition("component")
        .sortWithinPartitions("component", *CLAIM_COLUMNS)
    )
    return sorted_claims.mapInArrow(
        _resolve_component_claims, "statement_id bigint, row_no int"
    )


def _resolve_component_claims(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for claims in iter_complete_groups(batches, ["component"]):
        claimed_ids = set()
        statement_ids = []
        first_conflict_rows = []
        for statement_id, rows in groupby(
            zip(*(claims[name].to_pylist() for name in CLAIM_COLUMNS), strict=True),
            itemgetter(0),
        ):
            row_no_by_id = {
                transaction_id: row_no for _, row_no, transaction_id in rows
            }
            conflicting_ids = claimed_ids.intersection(row_no_by_id)
            if not conflicting_ids:
                claimed_ids.update(row_no_by_id)
            statement_ids.append(statement_id)
            first_conflict_rows.append(
                min(map(row_no_by_id.get, conflicting_ids), default=None)
            )
        columns = {
            "statement_id": pa.array(statement_ids, pa.int64()),
            "row_no": pa.array(first_conflict_rows, pa.int32()),
        }
        yield pa.record_batch(columns)
