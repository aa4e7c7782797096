import hashlib
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, udf

from txnrisk.llm import queries
from txnrisk.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from txnrisk.llm.fm_index import NO_SYMBOL, FmIndex, build_suffix_array

from ..helpers import row_multiset, get_executed_plan, collect_by_key, records
from .corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_zipf_text,
    add_extra_columns,
    tokenize,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOL_LISTS = st.lists(st.sampled_from([1, 2, 3, 70_000]), max_size=150)


def brute_force_contamination(rows, items, ngram_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    stats = Counter()
    for doc_id, text in rows:
        words = tokenize(text, WORD_PATTERN)
        hits = set()
        ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    ids |= matched_ids - {None}
        stats[
            doc_id,
            len(words),
            len(hits),
            ",".join(sorted(map(str, ids))),
            20 * len(hits) >= max(len(words), 1),
        ] += 1
    return stats


@settings(deadline=None)
@given(SYMBOL_LISTS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None)
@given(
    SYMBOL_LISTS,
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4), max_size=8),
)
def test_fm_index_finds_all_occurrences(symbols, phrases):
    symbols = [*symbols, 3]
    padded = np.array(
        [phrase + [NO_SYMBOL] * (4 - len(phrase)) for phrase in phrases], int
    ).reshape(-1, 4)
    expected = [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert (
        sorted(zip(*FmIndex(np.array(symbols)).find(padded), strict=True)) == expected
    )


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(4, shard_bytes=900, block_bytes=700)],
    ids=str,
)
def test_contamination_matches_brute_force(spark, rule):
    rng = random.Random(1)
    items = [
        *enumerate(
            generate_zipf_text(rng, size, 30)
            for size in (3, 5, 12, 13, 14, 40, 40, 40, 40, 40, 40)
        )
    ]
    items += [
        (10, items[10][1]),
        (20, items[5][1]),
        (None, "lazy DOG"),
        (21, None),
        (22, "?!"),
        (23, "Été"),
        (3, "word"),
    ]

    def sample_excerpt():
        words = rng.choice(items[:11])[1].split()
        return rng.choice([" ", ", ", "_\n"]).join(
            words[rng.choice([0, 0, 1, 20]) :][: rng.randint(10, 30)]
        )

    texts = [
        f"{sample_excerpt()} {generate_zipf_text(rng, rng.choice([0, 5, 600]), 30)} {sample_excerpt().upper()}"
        for _ in range(80)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *texts,
                generate_zipf_text(rng, 100_000) + " " + items[6][1],
                "word " * 5000,
            ],
            start=10,
        ),
    ]
    docs = add_extra_columns(documents(spark, rows), "n_hit", "found", "row", "spans")
    result_df = find_contamination(
        docs, documents(spark, items, BENCHMARK_SCHEMA), rule
    ).filter("row = 'mine' AND found = 'mine'")
    actual = row_multiset(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        array_join("item_ids", ","),
        "contaminated",
    )
    assert actual == brute_force_contamination(rows, items, rule.window_words)


def test_sample_corpus_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    rows = row_multiset(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids.split(",")) if ids else 0,
            hashlib.sha256(ids.encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, ids, is_contaminated in brute_force_contamination(
            rows, row_multiset(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
        )
    )
    assert (
        row_multiset(queries.benchmark_contamination(spark, sf_dir).drop("spans"))
        == expected
    )
    assert any(is_contaminated for *_, is_contaminated in expected)


def test_spans_merge_within_but_not_across_documents(spark):
    docs = documents(spark, ["\U0001f600 é: A b, c d; x a b", "c d a", "b"]).coalesce(1)
    result_df = find_contamination(
        docs, documents(spark, ["a b", "c d"], BENCHMARK_SCHEMA)
    )
    spans = {
        n: [tuple(span.values()) for span in spans]
        for n, spans in collect_by_key(result_df, "doc_id", "spans").items()
    }
    assert spans == {0: [(2, 4, 5, 13), (7, 2, 17, 20)], 1: [(0, 2, 0, 3)], 2: []}
    cleaned_df = result_df.withColumn(
        "cut", remove_contaminated_spans(col("text"), col("spans"))
    )
    assert collect_by_key(cleaned_df, "doc_id", "cut") == {
        0: "\U0001f600 é: ; x ",
        1: " a",
        2: "b",
    }


def test_drops_at_five_percent_overlap_and_preserves_other_rows_without_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (8, "leak" + " x" * 20)]
    docs = add_extra_columns(
        documents(spark, [*rows, (9, "leak" + " x" * 19)]), "contaminated"
    )
    clean_df = drop_contaminated(docs, documents(spark, ["leak"], BENCHMARK_SCHEMA))
    assert row_multiset(clean_df) == Counter((*row, "mine", "mine") for row in rows)
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_multi_block_benchmark_is_not_collected_and_corpus_is_read_once(spark):
    rng = random.Random(2)
    read_count = spark.sparkContext.accumulator(0)
    items = [*enumerate(generate_zipf_text(rng, 20) for _ in range(12))]
    count_reads_udf = udf(
        lambda text: read_count.add(1) or text, "string"
    ).asNondeterministic()
    docs = documents(spark, items).withColumn("text", count_reads_udf("text"))
    with mock.patch.object(
        type(docs), "toArrow", side_effect=AssertionError("the benchmark was collected")
    ):
        result_df = find_contamination(
            docs,
            documents(spark, items, BENCHMARK_SCHEMA),
            ContaminationRule(block_bytes=1000),
        )
    assert read_count.value == 0
    actual = row_multiset(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        array_join("item_ids", ","),
        "contaminated",
    )
    assert actual == brute_force_contamination(
        items, items
    ) and read_count.value == len(items)


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        documents(spark, EDGE_CASE_ROWS), documents(spark, [], BENCHMARK_SCHEMA)
    )
    assert [(row["n_hit"], row["item_ids"]) for row in records(result_df)] == [
        (0, [])
    ] * len(EDGE_CASE_ROWS)
    assert not find_contamination(
        documents(spark, []), documents(spark, ["leak"], BENCHMARK_SCHEMA)
    ).collect()
