"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many passes as its target requires, and split into fixed-size
blocks. Schedule slots are mapped to van der Corput points, which are assigned to sources by cumulative target. A
source's n-th slot gets its n-th block, so any contiguous range of slots approximates the overall mix proportions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    element_at,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from txnrisk.functions.columns import sum_of
from txnrisk.llm.frames import (
    document_key,
    pack_rows_with_key,
    select_texts,
    unpack_rows,
    int_div,
)
from txnrisk.llm.words import WORD_PATTERN
from txnrisk.sources.scratch import materialize

# Ranks and running totals are computed over 2^_RANGE_BITS ranges per source to avoid one large window partition.
_RANGE_BITS = 14


@dataclass(frozen=True)
class MixBudget:
    """Limits the mix to `share` times the corpus word count, using each document at most `max_passes` times."""

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan for `docs`, with their word counts (`sizes`) and the segments assigned to each slot (`pieces`)."""

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the segments to read in `slot` and `offset` order, each `n_words` long starting at `first_word`."""
        segment_cols = [
            "origin.source",
            "key.doc_id",
            "pass_no",
            "first_word",
            "n_words",
        ]
        return self.pieces.select("slot", "offset", *segment_cols)

    def usage(self) -> DataFrame:
        """Return each input row's `size` and number of words `taken`, with its source's `source_size` and `target`."""
        words_taken = self.pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        usage_df = self.sizes.join(words_taken, "row_no", "left").fillna({"taken": 0})
        return usage_df.select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return one row per document and `pass_no`, with its first `slot` and its text truncated to `taken` words."""
        doc_passes = self.pieces.groupBy("row_no", "key", "origin", "size", "pass_no")
        doc_passes = doc_passes.agg(
            F.min("slot").alias("slot"), F.sum("n_words").alias("taken")
        )
        rows = (
            pack_rows_with_key(self.docs)
            .withColumn("origin", _null_safe_source_key("row.source"))
            .dropDuplicates(["key", "origin"])
        )
        text = col("row.text")
        remainder = element_at(
            split(text, WORD_PATTERN, (col("taken") + 1).cast("int")), -1
        )
        truncated = when(
            col("taken") < col("size"), left(text, length(text) - length(remainder))
        ).otherwise(text)
        schedule_cols = {name: col(name) for name in ("slot", "pass_no", "taken")}
        return unpack_rows(
            rows.join(doc_passes, ["key", "origin"]), text=truncated, **schedule_cols
        )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` by cycling through `weights`, in code point order with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(weights)), index % len(weights)))
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> MixPlan:
    """Plan a weighted mix of `docs` by their `source` column, using the per-source `weight` in `weights`.

    Sizes are word counts; null texts have size zero and are never selected. Targets are proportional to the weights
    but capped at `max_passes` times the source size, with the excess redistributed to the other sources. Each source
    contributes its target rounded to the nearest word. A null source is treated like any other, and sources without a
    positive weight contribute nothing. Rows with null or duplicate ids count as separate documents. The result is
    deterministic regardless of input partitioning. Long documents span several blocks, and each source's last block is
    truncated. Other columns are ignored, and empty input produces an empty mix.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    word_counts = select_texts(docs, "source").select(
        document_key(), _null_safe_source_key("source"), size
    )
    word_counts = materialize(
        word_counts.withColumn("row_no", monotonically_increasing_id()), "sizes"
    )
    sources = materialize(
        _compute_source_targets(word_counts, weights, budget), "sources"
    )
    sizes = word_counts.join(sources, "origin")
    return MixPlan(
        docs,
        sizes,
        _split_into_blocks(sizes, budget).join(
            _assign_slots(sources), ["source_no", "block"]
        ),
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source column in a struct so that null sources match in joins."""
    return struct(source_col).cast("struct<source: string>").alias("origin")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return one row per source with its `target`, its `quota` in whole words, and its point range (one per block)."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )

    # Water-filling: sources saturate in order of capacity per weight. Each source's level assumes that all earlier ones
    # are saturated and the rest share the remaining budget; the maximum level is the one that allocates all words.
    capacity = col("source_size") * budget.max_passes
    weight = col("weight")
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(asc_nulls_last(capacity / weight), "origin")
    remaining_words = F.sum("source_size").over(global_window) * budget.share - (
        F.sum(capacity).over(fill_window) - capacity
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(desc_nulls_first(capacity / weight), desc("origin"))
    )
    levels = sources.withColumn("level", remaining_words / remaining_weight)
    target = when(
        weight.isNotNull(), least(capacity, weight * F.max("level").over(global_window))
    ).otherwise(0.0)
    quotas = levels.withColumn("target", target).withColumn(
        "quota", F.round("target").cast("long")
    )

    num_blocks = int_div(col("quota") + budget.block_words - 1, budget.block_words)
    source_no, end = (
        expr.over(Window.orderBy("origin"))
        for expr in (row_number(), F.sum(num_blocks))
    )
    numbered = quotas.withColumns(
        {"source_no": source_no, "first_point": end - num_blocks, "end_point": end}
    )
    return numbered.drop("weight", "level")


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to every `block` of each source.

    The first 2^n van der Corput points, scaled by 2^n, are the bit-reversed slot numbers. They form a permutation, so
    each source gets exactly one slot per block. Slots whose point is beyond the last source's range stay empty.
    """
    bits = max((sources.agg(F.max("end_point")).first()[0] or 0) - 1, 1).bit_length()
    bucket_shift = max(bits - _RANGE_BITS, 0)
    slot = col("id")
    first = col("first_point")
    end = col("end_point")
    point = sum_of(
        shiftleft(shiftright(slot, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    points = sources.sparkSession.range(2**bits).select(
        slot.alias("slot"), point.alias("point")
    )

    buckets = explode(
        sequence(shiftright(first, bucket_shift), shiftright(end - 1, bucket_shift))
    ).alias("stretch")
    ranges = sources.filter(first < end).select("source_no", first, end, buckets)
    joined = points.withColumn("stretch", shiftright("point", bucket_shift)).join(
        ranges, "stretch"
    )
    slots = joined.filter(col("point").between(first, end - 1)).select(
        "source_no", "slot", lit(1).alias("size")
    )
    ranked = _add_start_offset(
        slots.withColumn("range", shiftright("slot", bucket_shift)), ["slot"]
    )
    return ranked.select("source_no", col("start").alias("block"), "slot")


def _split_into_blocks(sizes: DataFrame, budget: MixBudget) -> DataFrame:
    """Shuffle each source's documents once per pass and split them into segments at `block` boundaries."""
    passes = sequence(lit(1), ceil(col("quota") / col("source_size")).cast("int"))
    doc_passes = sizes.filter("size > 0 AND quota > 0").withColumn(
        "pass_no", explode(passes)
    )
    hash_bucket = shiftrightunsigned(
        xxhash64(lit(budget.seed), "pass_no", "key"), 64 - _RANGE_BITS
    )
    bucketed = doc_passes.withColumn(
        "range", shiftleft(col("pass_no").cast("long"), _RANGE_BITS) + hash_bucket
    )
    projected = bucketed.select(
        "source_no", "range", "pass_no", "key", "row_no", "origin", "size", "quota"
    )
    with_offsets = _add_start_offset(
        projected, [xxhash64("range", "key"), "key", "row_no"]
    ).filter("start < quota")

    block_size = budget.block_words
    start = col("start")
    end = least(start + col("size"), "quota")
    segments = with_offsets.withColumn(
        "block",
        explode(sequence(int_div(start, block_size), int_div(end - 1, block_size))),
    )
    low = greatest(start, col("block") * block_size)
    high = least(end, (col("block") + 1) * block_size)
    return segments.withColumns(
        {"offset": low % block_size, "first_word": low - start, "n_words": high - low}
    )


def _add_start_offset(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `start`, the exclusive running total of `size` per source, ordered by `range` and then `order_by`."""
    totals = rows.groupBy("source_no", "range").agg(F.sum("size").alias("size"))
    range_start = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("range")
    ) - col("size")
    joined = rows.join(
        totals.select("source_no", "range", range_start.alias("start")),
        ["source_no", "range"],
    )
    offset_in_range = F.sum("size").over(
        Window.partitionBy("source_no", "range").orderBy(*order_by)
    ) - col("size")
    return joined.withColumn("start", col("start") + offset_in_range)
