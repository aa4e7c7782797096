import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from txnrisk.llm import words

from .corpus import tokenize

TEXTS = st.lists(
    st.none() | st.text("aB1é_ \t\n\x00.\U0001f600", max_size=12), max_size=6
)
PATTERNS = {
    words.NON_WHITESPACE_CLASSES: words.WORD_PATTERN,
    words.ALPHANUMERIC_CLASSES: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    words.SPLIT_PUNCTUATION_CLASSES: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[_.\x00]+",
}


@pytest.mark.parametrize("classes", PATTERNS, ids=["spaces", "letters", "punctuation"])
@given(TEXTS)
def test_split_words_matches_reference_regex(classes, texts):
    result = words.split_words(pa.array(["skipped", *texts], pa.string())[1:], classes)
    expected = [tokenize(text, PATTERNS[classes]) for text in texts]
    tokens = [
        result.data[start:end].tobytes().decode()
        for start, end in zip(result.starts, result.ends, strict=True)
    ]
    assert tokens == [word for text in expected for word in text]
    assert result.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, result.hashes(), strict=True)))
        == len(set(tokens))
        == len(set(result.hashes()))
    )


@given(TEXTS)
def test_tokens_round_trip_through_buffer(texts):
    tokens = words.split_words(pa.array(texts, pa.string())).spellings()
    assert tokens.to_pylist() == [
        f"{word} ".encode() for text in texts for word in tokenize(text)
    ]
    assert words.tokens_from_buffer(words.buffers(tokens)[0]) == tokens


@given(TEXTS, st.integers(1, 30))
def test_shards_cover_every_text_once_and_have_bounded_size(texts, shard_bytes):
    shards = [
        texts[shard_slice]
        for shard_slice in words.shards(pa.array(texts, pa.string()), shard_bytes)
    ]
    assert [text for shard in shards for text in shard] == texts
    assert all(
        shard and len("".join(filter(None, shard[:-1])).encode()) <= shard_bytes
        for shard in shards
    )


def test_only_ascii_whitespace_separates_words():
    assert re.findall(words.WORD_PATTERN, "a\xa0b\x0bc\x1fd") == ["a\xa0b", "c\x1fd"]
    assert words.split_words(pa.array(["a\xa0b\x0bc\x1fd"])).counts.tolist() == [2]
