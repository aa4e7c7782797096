import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from txnrisk.llm import queries
from txnrisk.llm.learning import sigmoid
from txnrisk.llm.quality import (
    fit_mlp,
    fit_quality_model,
    fit_temperature,
    drop_low_quality_documents,
    score_quality,
)
from txnrisk.llm.word_vectors import train_word_vectors, pool_word_vectors

from ..helpers import row_multiset, collect_by_key, records
from .corpus import EDGE_CASE_ROWS, documents, generate_zipf_text, add_extra_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(count, seed):
    """Generate clean texts at even indices and synthetically corrupted texts at odd indices."""
    rng = random.Random(seed)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: f"{text[:6]} " * 40,
    ]
    texts = [generate_zipf_text(rng, rng.randint(30, 120)) for _ in range(count)]
    return [
        rng.choice(corruptions)(text) if index % 2 else text
        for index, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = documents(spark, [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    return fit_quality_model(
        documents(spark, generate_labelled_texts(200, seed=1)), labels_df
    )


def test_classifies_unseen_texts(spark, model):
    predicted = collect_by_key(
        score_quality(documents(spark, generate_labelled_texts(100, seed=2)), model),
        "doc_id",
        "predicted",
    )
    assert predicted == {n: 1 - n % 2 for n in range(100)}


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    scores_df = queries.quality_scores(spark, f"{data_root}/sf0.01").filter("held_out")
    rows = records(
        scores_df.join(
            spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id"
        )
    )
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) >= 0.97
    assert np.mean([(row["score"] - row["quality"]) ** 2 for row in rows]) <= 0.03


def test_words_with_same_context_get_same_vector(spark):
    docs = documents(
        spark,
        [
            "we feed cats each day",
            "we feed dogs each day",
            "a red lorry went by",
            "lonely",
        ],
    )
    vectors = train_word_vectors(docs.repartition(3))
    cats, dogs, lorry, lonely = pool_word_vectors(
        vectors, pa.array(["cats", "dogs", "lorry", "lonely"])
    )[:, : vectors.shape[1]]
    assert (
        cats @ dogs == pytest.approx(1) and abs(cats @ lorry) < 0.5 and not lonely.any()
    )
    assert (vectors == train_word_vectors(docs.coalesce(1))).all()


def test_mlp_learns_non_linearly_separable_data():
    features = np.random.default_rng(0).choice([-1.0, 1.0], (200, 2))
    labels = features[:, 0] == features[:, 1]
    assert (
        (fit_mlp(features, labels * 1.0, 16, seed=0).probabilities(features) > 0.5)
        == labels
    ).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)) * 1.0
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_end_of_long_text_affects_prediction(spark, model):
    clean_prefix = generate_zipf_text(random.Random(3), 100)
    scored_df = score_quality(
        documents(spark, [clean_prefix, clean_prefix + " ### spam" * 400_000]), model
    )
    assert collect_by_key(scored_df, "doc_id", "predicted") == {0: 1, 1: 0}


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs = add_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "predicted", "row"
    )
    rows = records(score_quality(docs, model))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert (
        len({round(row["score"], 9) for row in rows if not (row["text"] or "").strip()})
        == 1
    )
    expected = Counter(
        (row["doc_id"], row["text"], *["mine"] * 4) for row in rows if row["predicted"]
    )
    assert row_multiset(drop_low_quality_documents(docs, model)) == expected


def test_score_defaults_to_one_half_without_valid_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs, documents(spark, [(1, None), (None, 1), (3, 7), (99, 0)], LABELS_SCHEMA)
    )
    assert set(row_multiset(score_quality(docs, model), "score", "predicted")) == {
        (0.5, 1)
    }


def test_conflicting_labels_are_averaged(spark):
    docs = documents(spark, ["the only text"])
    model = fit_quality_model(
        docs, documents(spark, [(0, 1), (0, 1), (0, 1), (0, 0)], LABELS_SCHEMA)
    )
    assert collect_by_key(score_quality(docs, model), "doc_id", "score")[
        0
    ] == pytest.approx(0.75, abs=0.02)


def test_handles_empty_corpus(spark):
    docs = documents(spark, [])
    assert score_quality(
        docs, fit_quality_model(docs, documents(spark, [], LABELS_SCHEMA))
    ).isEmpty()
