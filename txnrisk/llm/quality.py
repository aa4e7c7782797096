"""Document quality classifier: pooled random-indexing word vectors and a two-layer MLP with temperature scaling."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct

from txnrisk.llm.frames import Shared, repartition_if_small, select_texts
from txnrisk.llm.learning import bounded_sample, minimise_with_adam, sigmoid
from txnrisk.llm.word_vectors import train_word_vectors, pool_word_vectors, pooled_width
from txnrisk.llm.words import sharded_udf

_TRAINING_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(features)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and classifier used for scoring. The vector table's shape fixes the model size (4 MB by default)."""

    vectors: np.ndarray
    network: MlpClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all of `docs`, and the classifier on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `quality` columns, with 1 for good and 0 for bad. Other values and null ids are ignored,
    and multiple labels for one id are averaged. Every fifth example is held out for temperature calibration. With no
    examples, the model scores every text 0.5.
    """
    vectors = train_word_vectors(docs)
    valid_labels = labels.select("doc_id", col("quality").cast("double")).filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("target")),
        ["doc_id"],
        max_examples,
    )
    features_udf = sharded_udf(partial(_pool_embeddings, vectors), "array<float>")
    labelled_df = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    features_df = labelled_df.select(
        "doc_id", "target", features_udf("text").alias("features")
    )
    examples = bounded_sample(
        features_df, ["doc_id", "features"], max_examples
    ).toArrow()

    inputs = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, pooled_width(vectors))
    )
    targets = examples["target"].to_numpy()
    is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
    network = fit_mlp(inputs[~is_holdout], targets[~is_holdout], hidden_units, seed)
    temperature = fit_temperature(
        network.forward(inputs[is_holdout])[-1], targets[is_holdout]
    )
    return QualityModel(vectors, replace(network, temperature=temperature))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, and `predicted`, 1 if `score` >= 0.5, else 0.

    Scores depend only on the text, so rows with null or duplicate ids are scored normally. Null, empty and blank texts
    are scored as a zero vector. Existing columns with these two names are overwritten; empty input gives empty output.
    """
    shared_model = Shared(docs.sparkSession, model)

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            shared_model.value.network.probabilities(
                pool_word_vectors(shared_model.value.vectors, texts)
            )
        )

    scored = repartition_if_small(docs).withColumn(
        "score", sharded_udf(predict_proba, "double")("text")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that `score_quality` predicts to be high quality, with their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.filter("predicted = 1").select("row.*")


def fit_mlp(
    features: np.ndarray, targets: np.ndarray, hidden_units: int, seed: int
) -> MlpClassifier:
    rng = np.random.default_rng(seed)
    num_examples, num_features = features.shape
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not num_examples:
        return MlpClassifier(np.zeros(num_features), np.ones(num_features), *weights)
    network = MlpClassifier(
        features.mean(axis=0), features.std(axis=0) + 1e-2, *weights
    )

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(num_examples, size=min(num_examples, _BATCH_SIZE))
        inputs, hidden, logits = network.forward(features[batch])
        errors = (sigmoid(logits) - targets[batch]) / len(batch)
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + _WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            errors @ hidden + _WEIGHT_DECAY * network.output_weights,
            errors.sum(keepdims=True),
        ]

    minimise_with_adam(weights, compute_gradients, _TRAINING_STEPS, _LEARNING_RATE)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss. Label smoothing prevents overconfidence on small samples."""
    if not len(targets):
        return 1.0
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + 2)
    scaled_logits = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - smoothed_targets * scaled_logits).sum(
                    axis=1
                )
            )
        ]
    )


def _pool_embeddings(vectors: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.array(list(pool_word_vectors(vectors, texts)), pa.list_(pa.float32()))
