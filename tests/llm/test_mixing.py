import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from txnrisk.llm import queries
from txnrisk.llm.mixing import MixBudget, assign_cyclic_weights, mix_sources

from ..helpers import row_multiset, collect_by_key, records
from .corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_zipf_text,
    add_extra_columns,
    tokenize,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    """Allocate words using cyclic weights 5, 2 and 1, capping each source at three passes and redistributing the excess."""
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        if not (
            capped := [
                source
                for source, weight in uncapped_weights.items()
                if weight * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }


def assert_source_usage(usage_df, rows):
    assert row_multiset(usage_df, "doc_id", "size", "source") == Counter(
        (doc_id, len(tokenize(text)), source) for doc_id, text, source in rows
    )
    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    usage_rows = records(usage_df)
    for row in usage_rows:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    for row in usage_rows:
        passes = row["target"] / max(row["source_size"], 1)
        assert (row["source_size"], row["target"]) == pytest.approx(
            (sizes[row["source"]], targets[row["source"]])
        )
        assert (
            int(passes) * row["size"]
            <= row["taken"]
            <= min(int(passes) + 1, 3) * row["size"]
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["big"] * 30 + ["Z", "a", "a", "é", "\U0001f600", "～", "", None]
    generated = [
        (n, generate_zipf_text(rng, rng.randint(1, 150)), rng.choice(sources))
        for n in range(10, 300)
    ]
    return [
        *generated,
        *((*row, "odd") for row in EDGE_CASE_ROWS),
        (8, None, "silent"),
        (9, generate_zipf_text(rng, 30_000), "big"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = add_extra_columns(
        documents(spark, rows, SOURCE_DOCS_SCHEMA),
        "size",
        "taken",
        "key",
        "origin",
        "row",
    )
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), MixBudget(block_words=50)
    )


def test_source_usage_matches_targets(mix, rows):
    assert_source_usage(mix.usage(), rows)


def test_sample_corpus_usage_matches_targets(spark, data_root):
    rows = row_multiset(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"),
        "doc_id",
        "text",
        "source",
    )
    assert_source_usage(queries.source_mix(spark, f"{data_root}/sf0.01"), rows)


def test_schedule_has_fixed_size_blocks_and_proportional_prefixes(mix):
    block_sizes = Counter()
    for segment in sorted(
        records(mix.schedule()),
        key=lambda segment: (segment["slot"], segment["offset"]),
    ):
        assert segment["offset"] == block_sizes[segment["slot"], segment["source"]]
        block_sizes[segment["slot"], segment["source"]] += segment["n_words"]
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes) > 1000
    for source, num_blocks in Counter(source for _, source in block_sizes).items():
        assert set(
            [
                size
                for (_, block_source), size in block_sizes.items()
                if block_source == source
            ][:-1]
        ) <= {50}
        running_counts = accumulate(
            block_source == source for _, block_source in block_sizes
        )
        assert (
            max(
                abs(count - num_blocks * n / len(block_sizes))
                for n, count in enumerate(running_counts, start=1)
            )
            < 6
        )


def test_mixed_corpus_contains_sampled_words(mix, rows):
    mixed_rows = records(mix.documents())
    texts_by_id = defaultdict(list)
    for doc_id, text, _ in rows:
        texts_by_id[doc_id].append(text or "")
    assert sum(doc["taken"] for doc in mixed_rows) == sum(
        row["taken"] for row in records(mix.usage())
    )
    for doc in mixed_rows:
        assert (
            len(tokenize(doc["text"])) == doc["taken"] > 0
            and doc["size"] == doc["a.b"] == "mine"
        )
        assert any(text.startswith(doc["text"]) for text in texts_by_id[doc["doc_id"]])


def test_schedule_depends_on_seed_but_not_row_order_or_partitioning(spark, mix, rows):
    docs = documents(spark, rows[::-1], SOURCE_DOCS_SCHEMA).repartition(7)
    same_seed, other_seed = (
        mix_sources(
            docs, assign_cyclic_weights(docs, (5, 2, 1)), MixBudget(1, 3, 50, seed)
        )
        for seed in (0, 1)
    )
    assert (
        row_multiset(mix.schedule())
        == row_multiset(same_seed.schedule())
        != row_multiset(other_seed.schedule())
    )


@pytest.mark.parametrize(
    ("share", "expected"),
    [(0.25, [6, 2, 0, 0]), (0.75, [16, 8, 0, 0]), (5, [16, 16, 0, 0])],
)
def test_explicit_weights_and_custom_budgets(spark, share, expected):
    docs = documents(
        spark,
        [(n, "w " * 8, source) for n, source in enumerate(["a", None, "c", "d"])],
        SOURCE_DOCS_SCHEMA,
    )
    weights_df = documents(
        spark, [("a", 3.0), (None, 1.0), ("c", 0.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    usage_df = mix_sources(docs, weights_df, MixBudget(share, max_passes=2)).usage()
    assert collect_by_key(usage_df, "doc_id", "taken") == dict(enumerate(expected))


@pytest.mark.parametrize("wordless", [[], [(1, None, "a"), (2, " ", None)]])
def test_handles_empty_or_blank_corpus(spark, wordless):
    docs = documents(spark, wordless, SOURCE_DOCS_SCHEMA)
    mix = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert (
        row_multiset(mix.usage(), "target", "taken")
        == Counter((0, 0) for _ in wordless)
        and mix.documents().isEmpty()
    )
