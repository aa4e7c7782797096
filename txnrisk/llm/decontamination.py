"""Detect benchmark contamination in training documents using one FM-index per shard. The corpus is never shuffled."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
)

from txnrisk.llm.arrays import counts_to_offsets, expand_group_indices
from txnrisk.llm.fm_index import NO_SYMBOL, FmIndex
from txnrisk.llm.frames import repartition_if_small, unpack_rows
from txnrisk.llm.spans import replace_spans
from txnrisk.llm.words import (
    ALPHANUMERIC_CLASSES,
    TokenizedTexts,
    sharded_udf,
    split_words,
)
from txnrisk.sources.files import Location
from txnrisk.sources.scratch import scratch_folder

_SPAN_FIELDS = ("first_word", "n_words", "start", "end")
_MATCHES_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: int, n_words: int, start: int, end: int>>>"
)
_BLOCK_SCHEMA = (
    "spellings array<binary>, words array<int>, item_ids array<array<string>>"
)
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for n-gram contamination detection.

    A word is a hit if it is part of an n-gram of `window_words` words that also occurs in a benchmark item. A document
    is contaminated if at least one in every `words_per_hit` of its words is a hit.

    Each index covers about `shard_bytes` of documents. Benchmark n-grams are written to the checkpoint folder in
    blocks of about `block_bytes`, which each shard reads sequentially with PyArrow. Neither size affects the result.
    """

    window_words: int = 13
    words_per_hit: int = 20
    shard_bytes: int = 3 * 2**20
    block_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class _NgramBlock:
    """A block of distinct n-grams, as rows of indices into the `spellings` vocabulary, with the item IDs of each."""

    spellings: pa.Array
    words: np.ndarray
    item_ids: pa.ListArray


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add `n_words`, `n_hit`, `contaminated`, the matching `item_ids` as sorted strings, and the `spans` to remove.

    `benchmark` has the columns `item_id` and `text`. Words are runs of digits, letters and non-ASCII characters, with
    A-Z lowercased. An item shorter than `window_words` forms a single n-gram; null text or text without words has none.
    Overlapping and adjacent hits are merged into spans, each with `first_word`, `n_words`, and `start` and `end`
    offsets in code points. Item IDs are deduplicated, and items with a null ID produce hits but are not listed. Each
    row of `docs` is evaluated independently on its full text. Input columns with the same name as an output column are
    overwritten. Empty input produces an empty result.
    """
    return unpack_rows(
        _search_documents(docs, benchmark, rule), **_contamination_columns(rule)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Filter out the rows that `find_contamination` marks as contaminated, leaving the rest unchanged."""
    return (
        _search_documents(docs, benchmark, rule)
        .filter(~_contamination_columns(rule)["contaminated"])
        .select("row.*")
    )


def remove_contaminated_spans(text: Column, spans: Column) -> Column:
    """Remove the `spans` returned by `find_contamination` from `text`."""
    return replace_spans(
        text, transform(spans, lambda span: span.withField("replacement", lit("")))
    )


def _contamination_columns(rule: ContaminationRule) -> dict[str, Column]:
    word_count = col("found.n_words")
    hit_count = aggregate(
        "found.spans", lit(0).cast("long"), lambda acc, span: acc + span.n_words
    )
    return {
        "n_words": word_count,
        "n_hit": hit_count,
        "contaminated": (hit_count > 0)
        & (hit_count * rule.words_per_hit >= word_count),
        "item_ids": sort_array(array_distinct(array_compact("found.item_ids"))),
        "spans": col("found.spans"),
    }


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each input row as the struct `row`, with its matches across all benchmark blocks as `found`."""
    search_udf = sharded_udf(
        partial(_search_shard, _write_benchmark_blocks(benchmark, rule)),
        _MATCHES_SCHEMA,
        rule.shard_bytes,
    )
    return (
        repartition_if_small(docs)
        .select(struct("*").alias("row"))
        .withColumn("found", search_udf("row.text"))
    )


def _write_benchmark_blocks(benchmark: DataFrame, rule: ContaminationRule) -> list[str]:
    """Partition the benchmark's distinct n-grams into blocks, write one file per block, and return the file URIs."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter("text != ''")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 0
    )
    num_blocks = total_bytes * rule.window_words // rule.block_bytes + 1
    extract_ngrams = partial(_extract_ngrams, window_words=rule.window_words)
    ngrams = items.repartition(num_blocks).mapInArrow(
        extract_ngrams, "phrase binary, item_id string"
    )
    distinct_ngrams = ngrams.groupBy("phrase").agg(
        collect_set("item_id").alias("item_ids")
    )
    blocks = distinct_ngrams.repartition(num_blocks).mapInArrow(
        _encode_block, _BLOCK_SCHEMA
    )

    folder = Location(
        benchmark.sparkSession, scratch_folder(benchmark.sparkSession, "windows")
    )
    blocks.write.option("maxRecordsPerFile", 1).parquet(folder.path)
    uri = quote(folder.qualified(), safe="/:@").replace("s3a://", "s3://")
    return [f"{uri}/{name}" for name in folder.children() if name.endswith(".parquet")]


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield every n-gram of every item as a `phrase`, in which each word is followed by a space."""
    for batch in batches:
        words = split_words(batch["text"], ALPHANUMERIC_CLASSES)
        item_indices, ngram_starts = expand_group_indices(
            np.minimum(words.counts, np.maximum(words.counts - window_words + 1, 1))
        )
        lengths = np.minimum(words.counts[item_indices], window_words)
        ngram_indices, offsets = expand_group_indices(lengths)
        tokens = words.spellings().take(
            (words.firsts[item_indices] + ngram_starts)[ngram_indices] + offsets
        )
        ngrams = pa.LargeListArray.from_arrays(counts_to_offsets(lengths), tokens)
        phrases = pc.binary_join(ngrams, pa.scalar(b"", tokens.type)).cast(pa.binary())
        yield pa.record_batch(
            {"phrase": phrases, "item_id": batch["item_id"].take(item_indices)}
        )


def _encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's n-grams into a single row, dictionary-encoding their words for the search."""
    if batches := [batch for batch in batches if batch.num_rows]:
        ngrams = pa.Table.from_batches(batches)
        words = split_words(ngrams["phrase"].combine_chunks(), ALPHANUMERIC_CLASSES)
        encoded = words.spellings().dictionary_encode()
        word_ids = np.full((ngrams.num_rows, words.counts.max()), NO_SYMBOL, np.int32)
        word_ids[expand_group_indices(words.counts)] = encoded.indices.to_numpy()
        fields = (
            encoded.dictionary.cast(pa.binary()),
            pa.array(word_ids.ravel()),
            ngrams["item_ids"].combine_chunks(),
        )
        row = [pa.ListArray.from_arrays([0, len(field)], field) for field in fields]
        yield pa.record_batch(row, names=["spellings", "words", "item_ids"])


def _read_benchmark_blocks(uris: list[str]) -> Iterator[_NgramBlock]:
    for filesystem, path in map(FileSystem.from_uri, uris):
        with filesystem.open_input_file(path) as source:
            block = pq.ParquetFile(source).read(use_threads=False)
        # An empty partition may still have produced a file.
        if block.num_rows:
            vocabulary, word_ids, item_ids = (
                column.combine_chunks().flatten() for column in block.columns
            )
            yield _NgramBlock(
                vocabulary.cast(pa.large_binary()),
                word_ids.to_numpy().reshape(len(item_ids), -1),
                item_ids,
            )


def _search_shard(blocks: list[str], texts: pa.Array) -> pa.StructArray:
    """Index the texts once, search for each block's n-grams in turn, and merge the matches."""
    words = split_words(texts, ALPHANUMERIC_CLASSES)
    encoded = words.spellings().dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD,
            words.firsts[1:],
            _BETWEEN_DOCUMENTS,
        )
    )

    hits = [np.empty((2, 0), np.int64)]
    item_doc_indices = [np.empty(0, np.int64)]
    item_id_chunks = [pa.array([], pa.string())]
    for block in _read_benchmark_blocks(blocks):
        ngram_indices, doc_indices, word_starts = _find_occurrences(
            block, words, encoded.dictionary, index
        )
        hits.append(
            np.stack(
                [word_starts, (block.words[ngram_indices] != NO_SYMBOL).sum(axis=1)]
            )
        )
        doc_indices, ngram_indices = np.divmod(
            np.unique(doc_indices * len(block.words) + ngram_indices), len(block.words)
        )
        matched_item_ids = block.item_ids.take(ngram_indices)
        item_doc_indices.append(
            doc_indices[matched_item_ids.value_parent_indices().to_numpy()]
        )
        item_id_chunks.append(matched_item_ids.flatten().cast(pa.string()))

    spans = _merge_spans(words, *np.hstack(hits))
    item_doc_indices = np.concatenate(item_doc_indices)
    item_ids = _to_list_array(
        item_doc_indices,
        pa.concat_arrays(item_id_chunks).take(np.argsort(item_doc_indices)),
        len(texts),
    )
    return pa.StructArray.from_arrays(
        [words.counts, item_ids, spans], ["n_words", "item_ids", "spans"]
    )


def _find_occurrences(
    block: _NgramBlock, words: TokenizedTexts, vocabulary: pa.Array, index: FmIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram, document and first-word index of each match in a shard with the given `vocabulary`."""
    symbols = (
        pc.index_in(block.spellings, vocabulary).fill_null(-_FIRST_WORD).to_numpy()
        + _FIRST_WORD
    )
    phrases = np.append(symbols, NO_SYMBOL).astype(np.int32)[block.words]
    in_vocab_indices = np.flatnonzero(phrases.all(axis=1))
    match_indices, positions = index.find(phrases[in_vocab_indices])
    doc_indices = (
        np.searchsorted(
            words.firsts + np.arange(len(words.firsts)), positions, side="right"
        )
        - 1
    )
    return in_vocab_indices[match_indices], doc_indices, positions - doc_indices


def _merge_spans(
    words: TokenizedTexts, word_starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    order = np.argsort(word_starts)
    word_starts, max_ends = word_starts[order], np.maximum.accumulate(
        (word_starts + lengths)[order]
    )
    doc_indices = np.searchsorted(words.firsts, word_starts, side="right") - 1
    is_span_start = (word_starts > np.append(-1, max_ends[:-1])) | (
        np.diff(doc_indices, prepend=-1) != 0
    )
    word_starts = word_starts[is_span_start]
    word_ends = max_ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]

    utf8_continuation_offsets = np.flatnonzero(words.data >> 6 == 0b10)
    byte_offsets = np.stack(
        [
            words.text_starts[doc_indices],
            words.starts[word_starts],
            words.ends[word_ends - 1],
        ]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(
        utf8_continuation_offsets, byte_offsets
    )
    fields = np.stack(
        [
            word_starts - words.firsts[doc_indices],
            word_ends - word_starts,
            start - doc_start,
            end - doc_start,
        ]
    ).astype(np.int32)
    return _to_list_array(
        doc_indices,
        pa.StructArray.from_arrays(list(fields), _SPAN_FIELDS),
        len(words.counts),
    )


def _to_list_array(
    doc_indices: np.ndarray, values_by_doc: pa.Array, num_docs: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(doc_indices, minlength=num_docs)), values_by_doc
    )
