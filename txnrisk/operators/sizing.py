"""Per-task size limits and input size estimates, used to skip large-data optimizations for small DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.scratch import materialize

GROUP_ROWS_SETTING = "spark.txnrisk.maxGroupRows"
DEFAULT_GROUP_ROWS = 250_000

# Approximate on-disk size of a compressed ledger row.
_BYTES_PER_ROW = 40

_MIN_BYTES_PER_TASK = 256 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key to process as one group. This affects speed and memory, never results."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def is_small(rows: DataFrame) -> bool:
    """Return whether every input of `rows` is within `max_group_rows`, estimated from file sizes without running a job."""
    return input_bytes(rows) <= max_group_rows(rows.sparkSession) * _BYTES_PER_ROW


def materialize_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage for reuse, unless recomputing them is cheaper. `rows` must be deterministic."""
    return rows if is_small(rows) else materialize(rows, label)


def spread(rows: DataFrame, max_bytes: int = _ROW_GROUP_BYTES) -> DataFrame:
    """Repartition `rows` before expensive per-row work if the input is small enough that a single task might read it."""
    size_bytes = input_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= max_bytes
        else rows
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest input in the logical plan of `rows`."""
    return max(int(str(leaf.stats().sizeInBytes())) for leaf in _plan_leaves(rows))


def input_buckets(rows: DataFrame) -> int | None:
    """Return the number of buckets if `rows` is read from a single bucketed table, otherwise None."""
    leaf, *other_leaves = _plan_leaves(rows)
    if (
        other_leaves
        or leaf.nodeName() != "LogicalRelation"
        or leaf.catalogTable().isEmpty()
    ):
        return None
    bucket_spec = leaf.catalogTable().get().bucketSpec()
    return bucket_spec.get().numBuckets() if bucket_spec.isDefined() else None


def _plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(n) for n in range(leaves.size())]
