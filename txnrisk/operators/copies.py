"""Streaming deduplication using Spark's keyed state, with no limit on how late a duplicate can arrive.

A micro-batch only accesses the state for its own keys, so its cost does not grow with the stream's history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit, spark_partition_id

from txnrisk.operators.joins import skew_join, union_all
from txnrisk.sources.scratch import materialize


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows. All copies of a row shuffle to one task, so each input partition is deduplicated first."""
    return (
        stream.withColumn("_reader", spark_partition_id())
        .dropDuplicates()
        .drop("_reader")
        .dropDuplicates()
    )


@dataclass(frozen=True)
class KeyOccurrenceCounter:
    """Running count per `key` of rows matching `counted`. A key is new if all its occurrences are in the current batch."""

    key: str
    counted: Column

    def track(
        self, stream: DataFrame, known_keys: DataFrame | None = None
    ) -> DataFrame:
        """Union the stream with its per-key counts; run in update mode. Keys in the `known_keys` stream are not new."""
        key_streams = [
            stream.filter(self.counted).select(self.key, lit(True).alias("_live"))
        ]
        key_streams += [] if known_keys is None else [known_keys.select(self.key)]
        counts = (
            union_all(key_streams)
            .groupBy(self.key)
            .agg(count("*").alias("_sightings"), F.max("_live").alias("_live"))
        )
        return union_all([stream, counts.filter("_live").drop("_live")])

    def split(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a micro-batch of the tracked stream into all its data rows and the counted rows with a new key."""
        batch = materialize(batch, "batch")
        data_rows = batch.filter("_sightings IS NULL").drop("_sightings")
        grouped = batch.filter(isnotnull("_sightings") | self.counted).groupBy(self.key)
        prior_counts = grouped.agg(
            F.sum(coalesce("_sightings", lit(-1))).alias("earlier")
        )
        return data_rows, skew_join(
            data_rows.filter(self.counted),
            prior_counts.filter("earlier = 0"),
            self.key,
            "left_semi",
        )
