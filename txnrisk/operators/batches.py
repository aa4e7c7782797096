"""Helpers for rechunking a partition's Arrow record batches for NumPy processing."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rechunk `batches` into tables of at most `rows` rows."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows >= rows:
            yield table.slice(0, rows)
            table = table.slice(rows)
        buffered = [remainder for remainder in table.to_batches() if remainder.num_rows]
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield tables of one or more complete groups, never splitting a group. Input must be sorted by non-null `keys`."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(group_starts(batch, keys)[-1]) if batch.num_rows else 0
        if last_group_start:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        if batch.num_rows:
            buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def group_starts(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each row's group. `rows` must be sorted by `keys`."""
    is_group_start = np.zeros(rows.num_rows, dtype=bool)
    for key in keys:
        is_group_start[1:] |= np.asarray(
            pc.not_equal(rows[key][1:], rows[key][:-1]), dtype=bool
        )
    return np.maximum.accumulate(np.where(is_group_start, np.arange(rows.num_rows), 0))
