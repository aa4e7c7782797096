import os
import random
import struct
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from txnrisk.llm import queries
from txnrisk.llm.settings import TOKENIZER_FILE
from txnrisk.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens

from ..helpers import row_multiset, collect_by_key
from .corpus import EDGE_CASE_ROWS, documents, generate_zipf_text, add_extra_columns

NORMAL, UNKNOWN, BYTE = 1, 2, 6


def serialize_unigram_model(scores, byte_fallback):
    """Serialize the piece scores as a SentencePiece unigram model protobuf that preserves extra whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(f"<0x{n:02X}>", 0, BYTE) for n in range(256 * byte_fallback)),
    ]
    pieces += [encode_piece(text, score, NORMAL) for text, score in scores.items()]
    return b"".join(
        [
            *pieces,
            encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback])),
            encode_field(3, b"\x20\x00"),
        ]
    )


def build_sentencepiece_processor(vocabulary):
    return SentencePieceProcessor(
        model_proto=serialize_unigram_model(vocabulary.scores, vocabulary.byte_fallback)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(TOKENIZER_FILE)


@given(
    st.dictionaries(
        st.from_regex("▁{0,2}[ab]{0,3}", fullmatch=True).filter(bool),
        st.integers(-4, -1),
        min_size=1,
    ),
    st.booleans(),
    st.text("aab é\n", max_size=16),
)
def test_counts_match_sentencepiece_with_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary).count(text) == len(
        build_sentencepiece_processor(vocabulary).encode(text)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0}
    assert TokenCounter(UnigramVocabulary(scores)).count("abc") == 3


def test_sample_corpus_counts_match_sentencepiece(spark, data_root, vocabulary):
    texts = collect_by_key(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    expected = dict(
        zip(
            texts,
            map(
                len,
                build_sentencepiece_processor(vocabulary).encode(list(texts.values())),
            ),
            strict=True,
        )
    )
    assert (
        collect_by_key(
            queries.token_counts(spark, f"{data_root}/sf0.01"), "doc_id", "n_tokens"
        )
        == expected
    )

    bpe_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert sum(expected.values()) == pytest.approx(
        sum(map(len, bpe_tokenizer.encode(list(texts.values())))), rel=0.05
    )


def test_loading_unigram_model_preserves_scores(tmp_path):
    scores = {"▁": -1.5, "a": -2.25, "▁a": -7.0}
    (tmp_path / "own.model").write_bytes(
        serialize_unigram_model(scores, byte_fallback=False)
    )
    loaded = UnigramVocabulary.from_sentencepiece(str(tmp_path / "own.model"))
    assert (
        loaded.scores,
        loaded.byte_fallback,
        TokenCounter(loaded).count("a xyz"),
    ) == (scores, False, 4)


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(
    spark, vocabulary
):
    long_text = generate_zipf_text(random.Random(1), 20_000)
    rows = [
        *EDGE_CASE_ROWS,
        (8, long_text),
        (9, long_text.replace(" ", "")),
        (10, "<s> a  ▁b   </s><0x41> "),
    ]
    counts_df = count_tokens(
        add_extra_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    tokenizer = build_sentencepiece_processor(vocabulary)
    assert row_multiset(counts_df) == Counter(
        (doc_id, text, len(tokenizer.encode(text or "")), "mine")
        for doc_id, text in rows
    )


def test_handles_empty_corpus(spark, vocabulary):
    assert not count_tokens(documents(spark, []), vocabulary).collect()


def test_rejects_piece_spanning_word_boundary():
    with pytest.raises(ValueError, match="across"):
        UnigramVocabulary({"of▁the": -1.0})
