"""Remove exact and near-duplicate lines with a segment-partitioned edit-distance join, without Python UDFs.

Each line is split into `max_edits + 1` segments, so by the pigeonhole principle a near-duplicate contains at least one
of them unchanged and at nearly the same offset. Segments are indexed by length band and segment number, and each line
probes the index with the few substrings that could match. The join first finds candidates using hashes only, then
verifies them against the line text. Short lines allow only one edit, so they are split into halves and indexed by
exact length.

A segment shared by many distinct lines, such as a template prefix, is a hot key. Its lines are subdivided by
character-class hashes, which separate lines that differ substantially elsewhere. Buckets that are still too large are
salted into tiles, which can run in separate tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_size,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    get,
    inline,
    least,
    left,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from txnrisk.functions.columns import optimizer_barrier
from txnrisk.llm.edit_distance import (
    MAX_EDITS,
    parity_sketch,
    char_class_hashes,
    within_edit_distance,
)
from txnrisk.llm.frames import let, unpack_rows, int_div
from txnrisk.operators.joins import skew_join, prefilter_history
from txnrisk.operators.ranking import top_n_per_key
from txnrisk.sources.scratch import materialize

_LINE_KEY_COLUMNS = ["doc_id", "line_no"]
# Number of characters by which each segment grows from one length band to the next.
_BAND_STEP = 4


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if they are equal, or if both have at least `min_length` characters and are within `max_edits` edits.

    Shorter lines are more likely to be similar by chance, so they may differ by at most one edit, and only if both
    have at least `short_length` characters. `max_bucket_lines` limits how many indexed lines a task holds per segment.
    It never affects the result.
    """

    max_edits: int = 2
    min_length: int = 24
    max_bucket_lines: int = 2000
    short_length: int = 12

    def __post_init__(self):
        if not 0 <= self.max_edits <= MAX_EDITS or self.min_length < self.band_width:
            raise ValueError(
                f"max_edits must be 0 to {MAX_EDITS}, and min_length {_BAND_STEP} or more per segment"
            )

    @property
    def band_width(self) -> int:
        return _BAND_STEP * (self.max_edits + 1)

    @property
    def shortest(self) -> int:
        """Minimum length of the lines included in the edit-distance join."""
        return (
            min(self.short_length, self.min_length)
            if self.max_edits
            else self.min_length
        )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove lines that match an earlier line from `text`, and add `n_lines` (the original count) and `n_removed`.

    Lines are split on line feeds and ordered by `doc_id` and position, and the first occurrence is kept. Blank lines
    are always kept. A null text stays null and has zero lines. Rows with a null id are left unchanged and never cause
    other lines to be removed. Rows that share an id are treated as one document: a line is removed only if it would be
    removed from all of them. Lines are compared in full regardless of length. Existing `n_lines` and `n_removed`
    columns are overwritten, and empty input produces empty output.
    """
    return unpack_rows(
        _remove_duplicate_lines(docs, config),
        **{name: col(name) for name in ("text", "n_lines", "n_removed")},
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Like `dedup_lines`, but omit the counts and drop documents whose non-blank lines were all removed."""
    remaining_docs = _remove_duplicate_lines(docs, config).filter(
        (col("n_removed") == 0) | col("kept").isNotNull()
    )
    return unpack_rows(remaining_docs, text=col("text"))


def _remove_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    lines = docs_with_id.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(_is_non_blank(col("line")))
    line_hashes = lines.select(
        *_LINE_KEY_COLUMNS,
        xxhash64("line").alias("hash"),
        xxhash64(lit(1), "line").alias("rehash"),
    )
    distinct_lines = materialize(
        top_n_per_key(line_hashes, ["hash", "rehash"], _LINE_KEY_COLUMNS).drop(
            "rehash"
        ),
        "lines",
    )
    # Materialize first, or the optimizer would push the exact-duplicate filter down from the few hits to all probes.
    hits = materialize(_find_segment_hits(lines, config), "hits").join(
        distinct_lines, _LINE_KEY_COLUMNS, "left_semi"
    )
    segment_flags = hits.groupBy("segment").agg(
        (count_if("own") > config.max_bucket_lines).alias("crowded")
    )
    hot_segments = materialize(segment_flags.filter("crowded"), "crowded")

    # Wrapping the row in an array blocks column pruning, so the line lookup and the text rewrite reuse one shuffle.
    wrapped_row = array(struct("*")).alias("sealed")
    row = element_at("sealed", 1)
    corpus = docs_with_id.select("doc_id", wrapped_row).repartition("doc_id")
    hits = hits.join(hot_segments, "segment", "left")
    join_sides = _build_index_and_probes(
        _join_hits_to_lines(hits, corpus.select("doc_id", row["text"].alias("text"))),
        config,
    )
    if hot_segments.isEmpty():
        near_duplicates = _find_near_duplicates(*join_sides, config)
    else:
        non_hot_duplicates = _find_near_duplicates(
            *(side.filter("crowded IS NULL") for side in join_sides), config
        )
        near_duplicates = non_hot_duplicates.union(
            _find_near_duplicates_tiled(
                _split_hot_segments(hits.filter("crowded"), docs_with_id, config),
                config,
            )
        )
    retained_lines = distinct_lines.join(
        near_duplicates, [*_LINE_KEY_COLUMNS, "hash"], "left_anti"
    )
    retained_by_doc = retained_lines.groupBy("doc_id").agg(
        collect_set("line_no").alias("kept")
    )
    docs_without_id = docs.filter("doc_id IS NULL").select("doc_id", wrapped_row)
    annotated_docs = corpus.join(retained_by_doc, "doc_id", "left").unionByName(
        docs_without_id, allowMissingColumns=True
    )
    return _rebuild_texts(annotated_docs, row)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _segment_hashes(
    config: LineMatchConfig, band: Column, shifted: bool
) -> dict[tuple[int, int], Column]:
    """Return the segment hashes of `line` for a length band, keyed by segment number and shift.

    Leading segments are anchored at the start of the line and the rest at the end. Leftover characters belong to the
    middle segment and are not hashed. There is always an unchanged segment with no more edits than segments on each
    side of it, which bounds how far a probe must shift.
    """
    width = band * _BAND_STEP
    last_segment = config.max_edits
    hashes = {}
    for segment_no in range(last_segment + 1):
        start = (
            segment_no * width
            if 2 * segment_no <= last_segment
            else col("length") - (last_segment + 1 - segment_no) * width
        )
        max_shift = min(segment_no, last_segment - segment_no) if shifted else 0
        for shift in range(-max_shift, max_shift + 1):
            hashes[segment_no, shift] = xxhash64(
                band, lit(segment_no), substr("line", start + shift + 1, width)
            )
    return hashes


def _length_band(config: LineMatchConfig, length_offset: int = 0) -> Column:
    return int_div(col("length") + length_offset, config.band_width).cast("int")


def _prefix_suffix_hashes(length: Column) -> Column:
    """Hash the prefix and suffix of `line`, sized as the two halves of a line of `length` characters."""
    prefix_length = int_div(length, 2).cast("int")
    parts = left("line", prefix_length), right("line", length - prefix_length)
    return array(*(xxhash64(-length, lit(i), part) for i, part in enumerate(parts)))


def _select_by_length(
    config: LineMatchConfig, if_long: Column, if_short: Column
) -> Column:
    """Select an array by line length. A line of exactly `min_length` gets both, since it may match a shorter line."""
    length = col("length")
    match_short_lines = config.shortest < config.min_length
    return concat(
        when(length >= config.min_length, if_long).otherwise(array()),
        when((length <= config.min_length) & match_short_lines, if_short).otherwise(
            array()
        ),
    )


def _index_segments(config: LineMatchConfig) -> Column:
    segments = array(
        *_segment_hashes(config, _length_band(config), shifted=False).values()
    )
    return _select_by_length(config, segments, _prefix_suffix_hashes(col("length")))


def _find_segment_hits(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the probes, by line key, that match a `segment` of a different line.

    `own` is true if the probing line is itself indexed under that segment.
    """
    lines = lines.withColumn("length", optimizer_barrier(F.length("line"))).filter(
        col("length") >= config.shortest
    )
    hashed = lines.withColumn("hash", xxhash64("line"))
    entries = hashed.select("hash", explode(_index_segments(config)).alias("segment"))
    index = entries.groupBy("segment").agg(
        (F.min("hash") != F.max("hash")).alias("shared")
    )

    # Short lines use one band per length, with the negated length as the band id.
    band, length = col("band"), col("length")
    long_bands = sequence(
        _length_band(config, -config.max_edits), _length_band(config, config.max_edits)
    )
    short_bands = sequence(-least(length + 1, lit(config.min_length)), 1 - length)
    substring_hashes = _segment_hashes(config, band, shifted=True)
    unshifted = [i for i, (_, shift) in enumerate(substring_hashes) if not shift]
    probe_hashes = when(band < 0, _prefix_suffix_hashes(-band)).otherwise(
        array(*substring_hashes.values())
    )
    probes = lines.withColumn(
        "band", explode(_select_by_length(config, long_bands, short_bands))
    ).select(
        *_LINE_KEY_COLUMNS,
        "band",
        "length",
        posexplode(probe_hashes).alias("probe", "segment"),
    )
    is_own = (
        (band == -length)
        | (band == _length_band(config)) & col("probe").isin(unshifted)
    ).alias("own")
    return (
        skew_join(
            probes.select(*_LINE_KEY_COLUMNS, "segment", is_own), index, "segment"
        )
        .filter("shared OR NOT own")
        .drop("shared")
    )


def _join_hits_to_lines(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate `line` with its `hits`: the matched segments and their hot-key flag, `crowded`."""
    by_line = hits.groupBy(*_LINE_KEY_COLUMNS).agg(
        collect_set(struct("segment", "crowded")).alias("hits")
    )
    by_document = by_line.groupBy("doc_id").agg(
        collect_list(struct("line_no", "hits")).alias("suspects")
    )

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "suspects",
            lambda candidate: candidate.withField(
                "line", get(lines, candidate.line_no)
            ),
        )

    return texts.join(by_document, "doc_id").select(
        "doc_id", inline(let(split("text", "\n"), attach_line_text))
    )


def _build_index_and_probes(
    candidates: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the index side (one row per line and own segment) and the probe side (one row per line and hit)."""
    features = struct(
        F.length("line").alias("length"), parity_sketch(col("line")).alias("sketch")
    )
    lines = candidates.select("*", inline(array(features))).filter(
        col("length") >= config.shortest
    )
    is_hot = try_element_at(map_from_entries("hits"), "segment")
    index = lines.withColumn("segment", explode(_index_segments(config))).withColumn(
        "crowded", is_hot
    )
    return index.drop("hits"), lines.select("*", inline("hits")).drop("hits")


def _split_hot_segments(
    hits: DataFrame, docs: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the lines for hot-key `hits`, subdividing each `segment` by character-class hash.

    Rows where `own` is true form the index side of the join.
    """
    doc_ids = materialize(hits.select("doc_id").distinct(), "holders")
    texts = prefilter_history(docs.select("doc_id", "text"), doc_ids, "doc_id")
    _, probes = _build_index_and_probes(_join_hits_to_lines(hits, texts), config)
    is_own = array_contains(_index_segments(config), col("segment")).alias("own")
    refined_keys = transform(
        char_class_hashes(col("line"), config.max_edits),
        lambda class_hash: xxhash64("segment", class_hash),
    )
    lines = materialize(
        probes.select(
            *_LINE_KEY_COLUMNS, "line", "sketch", is_own, refined_keys.alias("segment")
        ),
        "crowded-lines",
    )
    return lines.withColumn("segment", explode("segment"))


def _find_near_duplicates_tiled(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Run `_find_near_duplicates`, salting segments that are too large for one task into tiles.

    Each line is indexed in one tile and probes that tile first. In a cluster of near-duplicates this matches almost
    every line, so only the unmatched remainder is replicated to probe all tiles.
    """
    num_tiles = ceil(count_if("own") / config.max_bucket_lines).alias("tiles")
    oversized_segments = materialize(
        lines.groupBy("segment").agg(num_tiles).filter("tiles > 1"), "overfull"
    )
    lines = lines.join(oversized_segments, "segment", "left").fillna({"tiles": 1})
    salted_key = xxhash64("segment", "tile")
    salted_lines = lines.withColumn(
        "tile", pmod(xxhash64("segment", "line"), "tiles")
    ).withColumn("segment", salted_key)
    index = salted_lines.filter("own")
    matched = materialize(_find_near_duplicates(index, salted_lines, config), "settled")

    unmatched = (
        lines.filter("tiles > 1")
        .withColumn("hash", xxhash64("line"))
        .join(matched, matched.columns, "anti")
    )
    replicated = unmatched.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    return matched.union(
        _find_near_duplicates(
            index, replicated.withColumn("segment", salted_key), config
        )
    )


def _find_near_duplicates(
    index: DataFrame, probes: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the probe lines within the allowed edit distance of an earlier indexed line.

    The semi join stops at each probe's first match, so matching pairs are never materialized.
    """
    compare_cols = [*_LINE_KEY_COLUMNS, "segment", "sketch", "line"]
    earlier = {name: col(f"earlier_{name}") for name in compare_cols}
    differing_bits = bit_count(col("sketch").bitwiseXOR(earlier["sketch"]))
    both_long = least(F.length("line"), F.length(earlier["line"])) >= config.min_length
    within_one_edit = (differing_bits <= 2) & within_edit_distance(
        col("line"), earlier["line"], 1
    )
    join_condition = (
        (col("segment") == earlier["segment"])
        & (array(*map(earlier.get, _LINE_KEY_COLUMNS)) < array(*_LINE_KEY_COLUMNS))
        & (differing_bits <= 2 * config.max_edits)
        & when(
            both_long,
            within_edit_distance(col("line"), earlier["line"], config.max_edits),
        ).otherwise(within_one_edit)
    )
    index = index.select(*(col(name).alias(f"earlier_{name}") for name in compare_cols))
    near_duplicates = probes.select(*compare_cols).join(
        index.hint("merge"), join_condition, "left_semi"
    )
    return near_duplicates.select(*_LINE_KEY_COLUMNS, xxhash64("line").alias("hash"))


def _rebuild_texts(annotated_docs: DataFrame, row: Column) -> DataFrame:
    """Rebuild each text from its `kept` line numbers and the lines exempt from deduplication."""
    lines = col("lines")
    line_nos = transform(lines, lambda _, line_no: line_no)
    exempt_line_nos = F.filter(
        line_nos,
        lambda line_no: col("doc_id").isNull() | ~_is_non_blank(lines[line_no]),
    )
    retained_line_nos = sort_array(
        array_union(exempt_line_nos, coalesce("kept", exempt_line_nos))
    )
    remaining = array_compact(
        transform(retained_line_nos, lambda line_no: get(lines, line_no))
    )
    split_docs = annotated_docs.withColumn(
        "lines", optimizer_barrier(split(row["text"], "\n"))
    ).withColumn("remaining", remaining)
    n_before, n_after = (
        coalesce(array_size(name), lit(0)).cast("long")
        for name in ("lines", "remaining")
    )
    text = array_join("remaining", "\n").alias("text")
    return split_docs.select(
        row.alias("row"),
        "kept",
        text,
        n_before.alias("n_lines"),
        (n_before - n_after).alias("n_removed"),
    )
