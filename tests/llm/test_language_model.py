import math
import random
import zlib
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit

from txnrisk.llm import language_model, queries
from txnrisk.llm.language_model import PitmanYorConfig, score_texts
from txnrisk.llm.parcels import concat_field, pack_messages, unpack_messages
from txnrisk.llm.seating import sample_table_counts

from ..helpers import row_multiset, get_executed_plan, collect_by_key, records
from .corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_zipf_text,
    add_extra_columns,
    tokenize,
)

END = None
FAST_SAMPLING_PARAMS = {"burn_in": 1, "samples": 2}


def table_count_probabilities(customers, weight, discount):
    """Return the probabilities of 1, 2, ... tables in a Chinese restaurant process, adding one customer at a time."""
    log_weights = np.zeros(1)
    for num_seated in range(1, customers):
        log_existing_table = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            [*log_existing_table, -np.inf], [-np.inf, *(log_weights + math.log(weight))]
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def compute_unigram_stats(rows, is_held_out):
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*tokenize(text), END]
    )
    train_tokens, stats = counts.total(), Counter()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), END]]
        score = sum(
            math.log10((count + 1) / (train_tokens + len(counts) + 1))
            for count in token_counts
        )
        stats[
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            train_tokens,
            round(score, 3),
        ] += 1
    return stats


def collect_base_columns(rows):
    return Counter(
        (*list(row.values())[:5], round(row["base_score"], 3)) for row in rows
    )


def test_table_count_probabilities_match_manual_calculation():
    weights = np.array([(1 - 0.5) * (2 - 0.5), 3 * (1 - 0.5) * 2, 2**2])
    assert table_count_probabilities(3, 2, 0.5) == pytest.approx(
        weights / weights.sum()
    )


@pytest.mark.parametrize("customers", [2, 3, 17, 128, 129, 1500])
@pytest.mark.parametrize("weight", [1e-9, 0.3, 8, 400, 1e7])
@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_sampled_table_counts_match_exact_distribution(customers, weight, discount):
    samples = sample_table_counts(
        np.full(10_000, customers),
        np.full(10_000, weight),
        discount,
        np.random.default_rng(0),
    )
    probs = table_count_probabilities(customers, weight, discount)
    table_counts = np.arange(1, customers + 1)
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - probs @ table_counts) ** 2)
    tolerance = 0.05 if customers <= 128 else 0.25
    assert samples.min() >= 1 and samples.max() <= customers
    assert (samples.mean(), samples.std()) == pytest.approx(
        (mean, std), abs=tolerance * std + 0.02
    )


@pytest.mark.parametrize("group_bytes", [2**20, 60_000])
def test_counts_and_base_scores_for_edge_cases_and_long_text(spark, group_bytes):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        (5, "END end"),
        *enumerate(
            (generate_zipf_text(rng, size) for size in (60_000, 50, 900, 40)), start=10
        ),
    ]
    docs = add_extra_columns(
        documents(spark, rows), "score", "held_out", "to", "payload"
    )
    actual = records(
        score_texts(
            docs,
            col("doc_id").isin(3, 11, 2**62),
            PitmanYorConfig(group_bytes=group_bytes, **FAST_SAMPLING_PARAMS),
        )
    )
    assert collect_base_columns(actual) == compute_unigram_stats(
        rows, lambda doc_id: doc_id in (3, 11, 2**62)
    )
    assert all(
        row["perplexity"] == pytest.approx(10 ** (-row["score"] / row["n_tokens"]))
        for row in actual
    )


def test_scores_match_manual_calculation_for_singleton_counts(spark):
    config = PitmanYorConfig(
        discount=0.5,
        strength=1,
        parent_discount=0.25,
        parent_strength=2,
        **FAST_SAMPLING_PARAMS,
    )
    p_unknown = (2 + 3 * 0.25) / 4 / (2 + 3)
    p_known = (1 - 0.25) / (2 + 3) + p_unknown
    p_seen = (0.5 + 1.5 * p_known) / 2
    p_unseen = 1.5 * p_known / 2
    scores = score_texts(
        documents(spark, ["a b", "b a", "a z"]), col("doc_id") > 0, config
    )
    expected = [p_seen**3, p_unseen**3, p_seen * (1.5 * p_unknown / 2) * p_known]
    assert collect_by_key(scores, "doc_id", "score") == pytest.approx(
        dict(enumerate(map(math.log10, expected)))
    )


def test_probabilities_sum_to_one_per_context_across_partitions():
    train_texts = [
        generate_zipf_text(random.Random(n), 300, vocabulary=12) for n in range(20)
    ]
    tokens = [*{word for text in train_texts for word in text.split()}, "unknown", ""]
    texts = [
        *train_texts,
        *(f"{context} {word}" for context in tokens for word in tokens),
    ]
    docs = pa.record_batch(
        {
            "doc_id": [0] * len(texts),
            "text": texts,
            "held_out": [t not in train_texts for t in texts],
        }
    )
    sampler = language_model._Sampler(
        PitmanYorConfig(**FAST_SAMPLING_PARAMS), cells=5, desks=2
    )

    def apply_cogrouped(step, state, messages):
        keys = set(state["to"].to_pylist())
        return pa.concat_tables(
            step(key, *(t.filter(pc.field("to") == key) for t in (state, messages)))
            for key in keys
        )

    bigrams = pack_messages(-1, sampler._bigram_parcels(-1, docs)).filter(
        pc.field("to") >= 0
    )
    initial_state = apply_cogrouped(sampler.list_words, bigrams, bigrams[:0])
    words = initial_state.filter(pc.field("to") < 0)
    bigram_counts = initial_state.filter(pc.field("to") >= 0)
    totals = [apply_cogrouped(partial(sampler.add_up, 0), words, words[:0])]
    for sweep in (1, 2, 3):
        totals.append(
            apply_cogrouped(
                partial(sampler.add_up, sweep),
                words,
                apply_cogrouped(sampler.reseat, bigram_counts, totals[-1]),
            )
        )
    scores = concat_field(
        unpack_messages(
            apply_cogrouped(sampler.predict, bigrams, pa.concat_tables(totals[1:]))
        )[1],
        "scores",
    )
    _, contexts = np.unique(
        concat_field(unpack_messages(bigrams)[1], "contexts").tobytes().split(),
        return_inverse=True,
    )
    assert np.bincount(contexts, 10.0**scores) == pytest.approx(
        [1] * len(tokens), abs=1e-5
    )


def test_perplexity_approaches_source_markov_chain(spark):
    rng = random.Random(2)

    def generate_markov_text():
        state = rng.randrange(50)
        return " ".join(
            f"w{(state := (state * 7 + rng.choice([1, 2, 3])) % 50)}"
            for _ in range(400)
        )

    docs = documents(spark, [generate_markov_text() for _ in range(60)])
    config = PitmanYorConfig(group_bytes=20_000)
    scores = score_texts(docs, col("doc_id") < 5, config)
    assert all(
        2.95 < value < 3.3
        for value in collect_by_key(
            scores.filter("held_out"), "doc_id", "perplexity"
        ).values()
    )
    assert row_multiset(scores) == row_multiset(
        score_texts(docs, col("doc_id") < 5, config)
    )


def test_sample_corpus_held_out_scores_beat_unigram_baseline_with_one_shuffle(
    spark, data_root
):
    rows = list(
        row_multiset(
            spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"),
            "doc_id",
            "text",
        )
    )
    scores = queries.language_model_scores(spark, f"{data_root}/sf0.01")
    assert get_executed_plan(scores).count("MapInArrow cut_shards") == 1
    actual = records(scores)
    assert collect_base_columns(actual) == compute_unigram_stats(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    gains = [
        (row["score"] - row["base_score"]) / row["n_tokens"]
        for row in actual
        if row["held_out"]
    ]
    assert np.median(gains) > 0.05


def test_predicts_frequent_phrase_in_skewed_corpus(spark):
    texts = [
        f"{generate_zipf_text(random.Random(n), 400)} {'buy now ' * 100}"
        for n in range(30)
    ] + ["buy now " * n for n in (1, 2, 3)]
    scores = collect_by_key(
        score_texts(
            documents(spark, texts),
            col("doc_id") >= 30,
            PitmanYorConfig(**FAST_SAMPLING_PARAMS),
        ),
        "doc_id",
        "score",
    )
    assert all(
        -0.03 < longer - shorter < 0
        for shorter, longer in pairwise(scores[n] for n in (30, 31, 32))
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained_scores = score_texts(
        documents(spark, EDGE_CASE_ROWS),
        lit(True),
        PitmanYorConfig(**FAST_SAMPLING_PARAMS),
    )
    assert row_multiset(
        untrained_scores, "n_known", "train_tokens", "base_score", "score"
    ) == {(0, 0, 0, 0): len(EDGE_CASE_ROWS)}
    assert score_texts(
        documents(spark, []), lit(False), PitmanYorConfig(**FAST_SAMPLING_PARAMS)
    ).isEmpty()
