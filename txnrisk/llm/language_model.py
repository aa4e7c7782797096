"""Score texts with a hierarchical Pitman-Yor bigram model, fitted by Gibbs sampling over the whole corpus.

In the Chinese restaurant process representation, each context word has a restaurant whose dishes are the words that
follow it. Each table contributes one customer to a shared parent restaurant, whose base distribution is uniform over
the vocabulary plus one unknown word.

No single task holds the model. Spark shuffles messages between three kinds of groups, whose number grows with the
corpus:

- A *shard* is a batch of documents. It pre-aggregates its bigram counts, so frequent phrases do not become hot keys.
- A *cell* is a partition of the bigrams. Given each restaurant's new-table weight and each word's parent probability,
  bigrams are conditionally independent, so all cells resample their table counts in parallel.
- An *aggregator* (`desk` in identifiers) is a partition of the vocabulary. It sums its words' table counts across
  cells, then resamples the parent restaurant and those weights.

Finally, the cells average the predictions of the sweeps after burn-in and return them to the shards, which sum the log
probabilities per document.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from txnrisk.functions.columns import optimizer_barrier
from txnrisk.llm.arrays import counts_to_offsets, splitmix64
from txnrisk.llm.frames import select_texts
from txnrisk.llm.parcels import (
    MESSAGE_SCHEMA,
    Arrays,
    concat_field,
    pack_messages,
    unpack_messages,
)
from txnrisk.llm.seating import sample_table_counts
from txnrisk.llm.words import (
    buffers,
    tokens_from_buffer,
    hash_tokens,
    shards,
    split_words,
)
from txnrisk.operators.joins import union_all

# Marks the end of a text and is also the context of its first word. It cannot collide with a lowercased token.
_END_TOKEN = b"END "
_NUM_STRIPES = 8
_CELLS_PER_AGGREGATOR = 4
_MIN_BYTES_PER_CELL = 2**19
# How a cell uses a token in either bigram position: not at all, for scoring only, or also for sampling (count > 1).
_UNUSED, _SCORED, _SEATED = range(3)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class PitmanYorConfig:
    """Pitman-Yor hyperparameters and the number of Gibbs sweeps to discard (`burn_in`) and average (`samples`).

    `group_bytes` is the target text size per shard and per cell. A task needs about twenty times that much memory;
    larger groups produce fewer, larger messages.
    """

    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    group_bytes: int = 12 * 2**20

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


def score_texts(
    docs: DataFrame, held_out: Column, config: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, and score the full text of every row.

    Texts are split on whitespace, A-Z is lowercased, and an end token is appended; a null or empty text has only the
    end token. Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10
    probabilities `base_score` (add-one smoothed unigrams) and `score` (this model), and the model's `perplexity`.

    Rows with null or duplicate ids are treated like any other. With no training rows, every token is unknown and
    scores are 0. Sampling is deterministic for a given seed and input partitioning. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_cells = max(
        total_bytes // config.group_bytes + 1,
        min(parallelism, total_bytes // _MIN_BYTES_PER_CELL),
    )
    sampler = _Sampler(config, num_cells, num_cells // _CELLS_PER_AGGREGATOR + 1)

    def shuffle(messages: DataFrame) -> DataFrame:
        return messages.repartition(num_cells, "to")

    # Sort so that a retried task produces the same shards. All later steps reuse this single shuffle of the corpus.
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    documents, bigrams = _split_by_destination(
        shuffle(sorted_texts.mapInArrow(sampler.cut_shards, MESSAGE_SCHEMA))
    )
    empty_df = docs.sparkSession.range(0).selectExpr(
        "id AS to", "id AS sender", "binary('') AS payload"
    )
    words, cell_state = _split_by_destination(
        shuffle(_cogroup_apply(bigrams, empty_df, sampler.list_words))
    )
    totals = [shuffle(_cogroup_apply(words, empty_df, partial(sampler.add_up, 0)))]
    for sweep in range(1, config.burn_in + config.samples + 1):
        table_counts = shuffle(_cogroup_apply(cell_state, totals[-1], sampler.reseat))
        totals.append(
            shuffle(_cogroup_apply(words, table_counts, partial(sampler.add_up, sweep)))
        )
    predictions = shuffle(
        _cogroup_apply(bigrams, union_all(totals[config.burn_in :]), sampler.predict)
    )
    scores = _cogroup_apply(documents, predictions, _score_documents, _SCORES_SCHEMA)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _split_by_destination(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split one shuffle's output into messages for shards or aggregators (negative ids) and messages for cells."""
    flagged = messages.withColumn("for_cell", optimizer_barrier(col("to") >= 0))
    return flagged.filter("NOT for_cell").drop("for_cell"), flagged.filter(
        "for_cell"
    ).drop("for_cell")


def _cogroup_apply(
    state: DataFrame,
    incoming: DataFrame,
    func: Callable[..., pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Cogroup by destination and call `func` with each group's id, its static state and its incoming messages."""

    def apply_group(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        return func(key[0].as_py(), left, right)

    return (
        state.groupBy("to")
        .cogroup(incoming.groupBy("to"))
        .applyInArrow(apply_group, schema)
    )


class _BigramCell:
    """The distinct bigrams in a cell's messages, as `context` and `word` indices into its vocabulary, `spellings`."""

    def __init__(self, messages: pa.Table, desks: int):
        self.shards, payloads = unpack_messages(messages)
        self.shard_bounds = counts_to_offsets(
            [len(arrays["counts"]) for arrays in payloads]
        )
        encoded = tokens_from_buffer(
            np.append(
                concat_field(payloads, "contexts"), concat_field(payloads, "words")
            )
        ).dictionary_encode()
        aggregator_ids = (hash_tokens(encoded.dictionary) >> 32).astype(
            np.int64
        ) % desks
        order = np.argsort(aggregator_ids, kind="stable")
        self.spellings = encoded.dictionary.take(order)
        self.desk_bounds = counts_to_offsets(
            np.bincount(aggregator_ids, minlength=desks)
        )
        contexts, words = _invert_permutation(order)[
            encoded.indices.to_numpy()
        ].reshape(2, -1)
        bigrams, self.requested = np.unique(
            contexts * len(aggregator_ids) + words, return_inverse=True
        )
        self.context, self.word = np.divmod(bigrams, len(aggregator_ids))
        self.customers = _sum_by_group(
            self.requested, concat_field(payloads, "counts"), len(bigrams)
        )

    @property
    def dishes(self) -> Arrays:
        return {"context": self.context, "word": self.word, "customers": self.customers}

    def by_spelling(self, token_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return _sum_by_group(token_ids, values, len(self.spellings))

    def uses(self, token_ids: np.ndarray) -> np.ndarray:
        usage = np.full(len(self.spellings), _UNUSED)
        usage[token_ids] = _SCORED
        usage[token_ids[self.customers > 1]] = _SEATED
        return usage


@dataclass(frozen=True)
class _Sampler:
    """The sampler steps that run on executors. Each is a pure function of its input messages."""

    model: PitmanYorConfig
    cells: int
    desks: int

    def cut_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = (
            batch[part]
            for batch in batches
            for part in shards(batch["text"], self.model.group_bytes)
        )
        for shard_index, docs in enumerate(
            shard_batches, start=TaskContext.get().partitionId() << 32
        ):
            yield from pack_messages(
                ~shard_index, self._bigram_parcels(~shard_index, docs)
            ).to_batches()

    def list_words(self, cell_id: int, bigrams: pa.Table, _: pa.Table) -> pa.Table:
        """Send a cell's vocabulary to the aggregators. All later messages between them use the same word order.

        For the sweeps, the cell keeps only bigrams with a count above one, plus per-word table counts for singletons.
        """
        cell = _BigramCell(bigrams, self.desks)
        data, offsets = buffers(cell.spellings)
        word_stats = {
            "counts": cell.by_spelling(cell.word, cell.customers),
            "as_context": cell.uses(cell.context),
            "as_word": cell.uses(cell.word),
        }
        parts = zip(
            _split_arrays(word_stats, cell.desk_bounds),
            _split_arrays({"spellings": data}, offsets[cell.desk_bounds]),
            strict=True,
        )
        state = {
            name: values[cell.customers > 1] for name, values in cell.dishes.items()
        } | {
            "opened": cell.by_spelling(cell.context, cell.customers == 1),
            "sent_up": cell.by_spelling(cell.word, cell.customers == 1),
            "desk_bounds": cell.desk_bounds,
        }
        return pack_messages(
            cell_id,
            [
                (cell_id, state),
                *_route_to_aggregators(stats | tokens for stats, tokens in parts),
            ],
        )

    def reseat(self, cell_id: int, cell_state: pa.Table, totals: pa.Table) -> pa.Table:
        """Run one Gibbs sweep over a cell.

        Sends the aggregators the cell's table counts and the parent's new-table weight, which is the same in all cells.
        """
        (state,), incoming = unpack_messages(cell_state)[1], unpack_messages(totals)[1]
        tables = self._seating(cell_id, state, incoming)
        table_counts = {
            name: state[name] + _sum_by_group(state[role], tables, len(state[name]))
            for name, role in (("opened", "context"), ("sent_up", "word"))
        }
        discount = self.model.parent_discount
        rng = self._random(0, incoming[0]["sweep"][0])
        new_table_weight = discount * rng.gamma(
            self.model.parent_strength / discount
            + _sum_field(incoming, "all_parent_tables")
        )
        shared = {
            "parent_opening": np.array(
                [new_table_weight / (_sum_field(incoming, "vocabulary") + 1)]
            )
        }
        return pack_messages(
            cell_id,
            _route_to_aggregators(
                part | shared
                for part in _split_arrays(table_counts, state["desk_bounds"])
            ),
        )

    def add_up(
        self, sweep: int, aggregator_id: int, words: pa.Table, table_counts: pa.Table
    ) -> pa.Table:
        """Sum an aggregator's table counts after a sweep and sample the weights for the next one.

        Before the first sweep, table counts are initialized from a power law.
        """
        config, (cell_ids, word_lists), (_, incoming) = (
            self.model,
            unpack_messages(words),
            unpack_messages(table_counts),
        )
        encoded = tokens_from_buffer(
            concat_field(word_lists, "spellings")
        ).dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        counts = _sum_by_group(
            token_ids, concat_field(word_lists, "counts"), vocab_size
        )
        context_tables, parent_customers = (
            (
                _sum_by_group(token_ids, concat_field(incoming, name), vocab_size)
                if incoming
                else np.ceil(counts**config.discount).astype(np.int64)
            )
            for name in ("opened", "sent_up")
        )
        rng = self._random(1, sweep, ~aggregator_id)
        parent_new_table_weight = incoming[0]["parent_opening"][0] if incoming else 0.0
        parent_tables = sample_table_counts(
            parent_customers,
            np.full(vocab_size, parent_new_table_weight),
            config.parent_discount,
            rng,
        )
        new_table_weights = config.discount * rng.gamma(
            config.strength / config.discount + context_tables
        )
        word_weights = rng.gamma(
            parent_customers
            - config.parent_discount * parent_tables
            + parent_new_table_weight * (counts > 0)
        )

        # Zero out the values a cell does not need so that they take no space in the shuffle.
        context_usage = concat_field(word_lists, "as_context")
        word_usage = concat_field(word_lists, "as_word")
        replies = {
            "openings": (
                new_table_weights[token_ids] * (context_usage == _SEATED)
            ).astype(np.float32),
            "shares": (word_weights[token_ids] * (word_usage == _SEATED)).astype(
                np.float32
            ),
        }
        if sweep == config.burn_in:
            replies["counts"] = counts[token_ids]
        elif sweep > config.burn_in:
            replies["opened"] = context_tables[token_ids] * (context_usage != _UNUSED)
            replies["sent_up"] = parent_customers[token_ids] * (word_usage != _UNUSED)
            replies["parent_tables"] = parent_tables[token_ids] * (
                word_usage != _UNUSED
            )
        fields_to_sum = {
            "sweep": sweep,
            "vocabulary": counts > 0,
            "tokens": counts,
            "all_shares": word_weights,
            "all_sent_up": parent_customers,
            "all_parent_tables": parent_tables,
        }
        shared = {
            name: np.atleast_1d(np.sum(values))
            for name, values in fields_to_sum.items()
        }
        parts = _split_arrays(
            replies, counts_to_offsets([len(arrays["counts"]) for arrays in word_lists])
        )
        return pack_messages(
            sweep * self.desks + ~aggregator_id,
            zip(cell_ids, (part | shared for part in parts), strict=True),
        )

    def predict(self, cell_id: int, bigrams: pa.Table, totals: pa.Table) -> pa.Table:
        """Send each shard the log10 mean probability of its bigrams, recomputing each sample from its seed."""
        config, cell, (_, incoming) = (
            self.model,
            _BigramCell(bigrams, self.desks),
            unpack_messages(totals),
        )
        sweeps = [
            incoming[start : start + self.desks]
            for start in range(0, len(incoming), self.desks)
        ]
        counts = concat_field(sweeps[0], "counts")
        vocab_size = _sum_field(sweeps[0], "vocabulary")
        mean_probs = np.zeros(len(cell.customers))
        for before, after in pairwise(sweeps):
            parent_backoff = (
                config.parent_strength
                + config.parent_discount * _sum_field(after, "all_parent_tables")
            )
            parent_discounted = concat_field(
                after, "sent_up"
            ) - config.parent_discount * concat_field(after, "parent_tables")
            parent_probs = (parent_discounted + parent_backoff / (vocab_size + 1)) / (
                config.parent_strength + _sum_field(after, "all_sent_up")
            )
            discounted = cell.customers - config.discount * self._seating(
                cell_id, cell.dishes, before
            )
            backoff = (
                config.strength
                + config.discount * concat_field(after, "opened")[cell.context]
            )
            mean_probs += (
                (discounted + backoff * parent_probs[cell.word])
                / (config.strength + counts[cell.context])
                / config.samples
            )
        scores = np.log10(mean_probs).astype(np.float32)
        predictions = {
            "scores": scores[cell.requested],
            "counts": counts[cell.word][cell.requested],
        }
        shared = {"corpus": np.array([_sum_field(sweeps[0], "tokens"), vocab_size])}
        return pack_messages(
            cell_id,
            zip(
                cell.shards,
                (
                    part | shared
                    for part in _split_arrays(predictions, cell.shard_bounds)
                ),
                strict=True,
            ),
        )

    def _bigram_parcels(
        self, shard_id: int, docs: pa.RecordBatch
    ) -> Iterator[tuple[int, Arrays]]:
        """Yield each cell's bigrams and training counts, then a bigram-to-document index for the shard itself."""
        words = split_words(docs["text"])
        encoded = words.spellings().dictionary_encode()
        vocab = pa.concat_arrays(
            [encoded.dictionary, pa.array([_END_TOKEN], encoded.dictionary.type)]
        )
        tokens = np.insert(
            encoded.indices.to_numpy(), words.firsts[1:], len(vocab) - 1
        ).astype(np.int64)
        doc_indices = np.repeat(np.arange(len(docs)), words.counts + 1)
        del words, encoded
        bigrams, bigram_ids = np.unique(
            np.roll(tokens, 1) * len(vocab) + tokens, return_inverse=True
        )
        cell_ids = self._cells_of(
            *hash_tokens(vocab)[np.stack(np.divmod(bigrams, len(vocab)))]
        )
        order = np.argsort(cell_ids, kind="stable")
        bigram_ids = _invert_permutation(order)[bigram_ids]
        held_out = docs["held_out"].to_numpy(zero_copy_only=False)
        counts = _sum_by_group(bigram_ids, ~held_out[doc_indices], len(bigrams))
        used_cells, sizes = np.unique(cell_ids, return_counts=True)
        for cell_id, (start, end) in zip(
            used_cells.tolist(), pairwise(counts_to_offsets(sizes)), strict=True
        ):
            ids_by_role = np.divmod(bigrams[order[start:end]], len(vocab))
            contexts, next_words = (
                buffers(vocab.take(token_ids))[0] for token_ids in ids_by_role
            )
            yield cell_id, {
                "contexts": contexts,
                "words": next_words,
                "counts": counts[start:end],
            }
        yield shard_id, {
            "ids": docs["doc_id"]
            .cast(pa.int64())
            .fill_null(0)
            .to_numpy()
            .view(np.uint64),
            "no_id": docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
            "held_out": held_out,
            "occurrences": np.bincount(bigram_ids),
            "owners": np.sort(bigram_ids * len(docs) + doc_indices) % len(docs),
        }

    def _cells_of(
        self, context_hashes: np.ndarray, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Assign bigrams to cells. A 2D grid limits each word to a subset of cells; each block is hash-partitioned."""
        blocks = (
            context_hashes % _NUM_STRIPES * _NUM_STRIPES + word_hashes % _NUM_STRIPES
        )
        positions = blocks << 24 | splitmix64(context_hashes * 3 + word_hashes) >> 40
        return (positions * self.cells // (_NUM_STRIPES**2 << 24)).astype(
            np.min_scalar_type(self.cells)
        )

    def _seating(
        self, cell_id: int, bigrams: Arrays, totals: list[Arrays]
    ) -> np.ndarray:
        parent_probs = concat_field(totals, "shares") / max(
            _sum_field(totals, "all_shares"), np.finfo(float).tiny
        )
        weights = (
            concat_field(totals, "openings")[bigrams["context"]]
            * parent_probs[bigrams["word"]]
        )
        rng = self._random(2, totals[0]["sweep"][0], cell_id)
        return sample_table_counts(
            bigrams["customers"], weights, self.model.discount, rng
        )

    def _random(self, *stream: int) -> np.random.Generator:
        return np.random.default_rng([self.model.seed, *stream])


def _score_documents(_: int, documents: pa.Table, answers: pa.Table) -> pa.Table:
    (shard,), predictions = unpack_messages(documents)[1], unpack_messages(answers)[1]
    (train_tokens, vocab_size), counts = predictions[0]["corpus"], concat_field(
        predictions, "counts"
    )

    def sum_by_document(bigram_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            shard["owners"], np.repeat(bigram_values, shard["occurrences"])
        )

    return pa.table(
        {
            "doc_id": pa.array(shard["ids"].view(np.int64), mask=shard["no_id"]),
            "held_out": shard["held_out"],
            "n_tokens": np.bincount(shard["owners"]),
            "n_known": sum_by_document(counts > 0).astype(np.int64),
            "train_tokens": np.full(len(shard["ids"]), train_tokens),
            "base_score": sum_by_document(
                np.log10((counts + 1) / (train_tokens + vocab_size + 1))
            ),
            "score": sum_by_document(concat_field(predictions, "scores")),
        }
    )


def _route_to_aggregators(payloads: Iterable[Arrays]) -> Iterator[tuple[int, Arrays]]:
    return (
        (~aggregator_index, arrays) for aggregator_index, arrays in enumerate(payloads)
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def _sum_field(payloads: list[Arrays], name: str) -> np.number:
    return concat_field(payloads, name).sum()


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _split_arrays(arrays: Arrays, offsets: np.ndarray) -> Iterator[Arrays]:
    return (
        {name: values[start:end] for name, values in arrays.items()}
        for start, end in pairwise(offsets.tolist())
    )
