"""Token counts for a unigram tokenizer, computed by Viterbi search without materialising the tokens."""

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from txnrisk.llm.frames import Shared, repartition_if_small

SPACE_MARK = "▁"

# No piece spans a word and the spaces after it, so each word can be segmented independently.
_WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """A unigram tokenizer's pieces and their log-probabilities.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte; otherwise consecutive unknown
    characters count as one token. Texts are normalised by the SentencePiece model in `normalizer` if given, or else by
    prepending a space and replacing every space with `SPACE_MARK`.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    def __post_init__(self):
        if not self.scores or not all(map(_WORD.fullmatch, self.scores)):
            raise ValueError(
                "a vocabulary needs pieces, and none may reach across the start of a word"
            )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model file. A bare file name is resolved against `TOKENIZER_DIR`.

        A BPE model stores ranks instead of log-probabilities. These are converted using Zipf's law and rounded to
        multiples of 1/16 so that sums and ties are exact. The resulting counts are those of a unigram tokenizer with
        the same pieces, not those of the BPE merges.
        """
        model_proto = Path(
            os.environ.get("TOKENIZER_DIR", "") if Path(path).name == path else "", path
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = dict(
            zip(
                processor.id_to_piece(piece_ids),
                processor.get_score(piece_ids),
                strict=True,
            )
        )
        if all(score.is_integer() for score in scores.values()):
            ranked = list(
                enumerate(sorted(scores, key=scores.get, reverse=True), start=1)
            )
            harmonic_sum = sum(1 / rank for rank, _ in ranked)
            scores = {
                piece: -round(16 * math.log(rank * harmonic_sum)) / 16
                for rank, piece in ranked
            }
        return cls(
            scores, any(map(processor.is_byte, range(len(processor)))), model_proto
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add `n_tokens`, the number of pieces in the full text's most probable segmentation, excluding special tokens.

    At every position, ties are broken in favour of the longer last piece, as in SentencePiece. Null and empty texts
    have zero tokens. Rows are counted independently, regardless of id. An existing `n_tokens` column is overwritten,
    and empty input gives empty output.
    """
    shared_vocabulary = Shared(docs.sparkSession, vocabulary)

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared_vocabulary.value)
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return repartition_if_small(docs).withColumn(
        "n_tokens", count_tokens_udf(col("text").cast("string"))
    )


class TokenCounter(dict):
    """A bounded cache of token counts by word. Counts are computed on a cache miss."""

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        self._byte_fallback = vocabulary.byte_fallback
        self._normalizer = vocabulary.normalizer and SentencePieceProcessor(
            model_proto=vocabulary.normalizer
        )
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        normalized = (
            self._normalizer.normalize(text)
            if self._normalizer
            else f" {text}".replace(" ", SPACE_MARK)
        )
        # If the space marker is itself out of vocabulary, a run of unknown characters can cross word boundaries.
        words = (
            _WORD.findall(normalized)
            if SPACE_MARK in self._alphabet
            else filter(None, [normalized])
        )
        return sum(map(self.__getitem__, words))

    def __missing__(self, word: str) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        count = self._search(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _search(self, word: str) -> int:
        """Run a Viterbi search, tracking the best score and its token count per position. Index -1 is the empty prefix.

        Matches are ordered by end position, longest first, and only a strictly higher score replaces an earlier match.
        """
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_unknown_end = None
        for end, (length, score, num_tokens) in self._matches(word):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                if not num_tokens:
                    num_tokens = last_unknown_end != end - 1
                    last_unknown_end = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + num_tokens,
                )
        return counts[-2]

    def _matches(self, word: str) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Return each match's last index, length, score and token count.

        A token count of zero marks an unknown character that merges with adjacent unknown characters.
        """
        if self._alphabet.issuperset(word):
            return self._pieces.iter(word)
        unknown_matches = [
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for end, character in enumerate(word)
            if character not in self._alphabet
        ]
        return iter(
            sorted(
                [*self._pieces.iter(word), *unknown_matches], key=lambda match: match[0]
            )
        )
