"""URL classification by explicit rules, falling back to logistic regression on hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    translate,
    when,
)

from txnrisk.llm.arrays import hash_spans, expand_group_indices
from txnrisk.llm.learning import bounded_sample, minimise_with_adam, sigmoid
from txnrisk.llm.words import buffers, sharded_udf

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_BUCKETS_PER_PART = 2**15
_TRAINING_STEPS = 100
_LEARNING_RATE = 0.2
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights for the host and path n-gram hash buckets, followed by the bias (about 0.5 MB)."""

    weights: np.ndarray

    def block_probabilities(
        self, addresses: pa.Array, host_lengths: pa.Array
    ) -> pa.Array:
        return pa.array(
            sigmoid(_NgramMatrix(addresses, host_lengths).logits(self.weights))
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the longest matching `rule` and its `verdict` (null if none match).

    The host follows the first `://` and has A-Z lowercased. A null URL, or one without `://`, has an empty host and
    path. Ties between rules of equal length go to the first one listed.
    """
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_name = rule_name.when(is_match, rule.name)
        verdict = verdict.when(is_match, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def fit_url_model(labelled: DataFrame, max_examples: int = 5000) -> UrlModel:
    """Train on up to `max_examples` distinct `url` and `verdict` rows, ignoring verdicts other than allow and block.

    With no training examples, the model predicts 0.5 for every URL.
    """
    valid = labelled.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "url", (col("verdict") == BLOCK).alias("bad")
    )
    distinct = apply_rules(valid, ()).select(*_model_inputs(), "bad").distinct()
    examples = bounded_sample(distinct, distinct.columns, max_examples).toArrow()
    weights = np.zeros(2 * _BUCKETS_PER_PART + 1)
    if examples.num_rows:
        addresses, host_lengths, is_blocked = (
            column.combine_chunks() for column in examples.columns
        )
        ngrams = _NgramMatrix(addresses, host_lengths)
        targets = is_blocked.to_numpy(zero_copy_only=False)

        def compute_gradients() -> list[np.ndarray]:
            errors = (sigmoid(ngrams.logits(weights)) - targets) / len(targets)
            bucket_gradients = np.bincount(
                ngrams.buckets, (errors * ngrams.scales)[ngrams.urls], len(weights) - 1
            )
            return [np.append(bucket_gradients, errors.sum()) + _L2_PENALTY * weights]

        minimise_with_adam(
            [weights], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE
        )
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Run `apply_rules` and add the model's `block_probability`. Unmatched URLs are blocked above 0.5, else allowed.

    Classification depends only on the URL, so nulls and duplicates in other columns have no effect. URLs are not
    truncated. Existing columns named like the five added ones are overwritten, and empty input gives empty output.
    """
    probability = sharded_udf(model.block_probabilities, "double", shard_bytes=2**19)(
        *_model_inputs()
    )
    scored = apply_rules(pages, rules).withColumn("block_probability", probability)
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _model_inputs() -> list[Column]:
    """Return the host and path wrapped in `#` markers (which neither can contain), and the host length."""
    return [
        concat(lit("#"), "host", "path", lit("#")).alias("address"),
        length("host").alias("host_length"),
    ]


class _NgramMatrix:
    """A sparse matrix of hashed URL n-grams. N-grams starting in the host and in the path use separate buckets."""

    def __init__(self, addresses: pa.Array, host_lengths: pa.Array):
        data, offsets = buffers(addresses)
        char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        url_starts = np.searchsorted(char_offsets, offsets)
        ngram_counts = np.maximum(
            np.diff(url_starts)[:, None] - np.array(_NGRAM_LENGTHS) + 1, 0
        )
        group_ids, positions = expand_group_indices(ngram_counts.ravel())
        self.urls, length_ids = np.divmod(group_ids, len(_NGRAM_LENGTHS))
        starts = url_starts[self.urls] + positions
        hashes = hash_spans(
            data,
            char_offsets[starts],
            char_offsets[starts + np.array(_NGRAM_LENGTHS)[length_ids]],
        )
        in_path = positions > host_lengths.to_numpy()[self.urls]
        self.buckets = (hashes % _BUCKETS_PER_PART).astype(
            np.int64
        ) + in_path * _BUCKETS_PER_PART
        self.scales = np.maximum(ngram_counts.sum(axis=1), 1) ** -0.5

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.urls, weights[self.buckets], len(self.scales))
            * self.scales
            + weights[-1]
        )
