"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
import re

from ..helpers import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Covers null and duplicate IDs, a duplicate row, and null, empty, whitespace-only, single-word and non-ASCII texts.
EDGE_CASE_ROWS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (1, "The quick brown fox jumps over the lazy dog."),
    (1, "Another text under the same id"),
    (None, "A text without any id"),
    (None, None),
    (2, None),
    (3, ""),
    (4, " \t\r\n"),
    (-5, "word"),
    (2**62, "ÉTÉ été \U0001f600 naïve\xa0no-break \ufeff\x00 end"),
]


def documents(spark, rows, ddl=DOCS_SCHEMA):
    """Create a DataFrame from tuples, or from plain strings that are assigned sequential IDs starting at 0."""
    names = re.findall(r"(?:^|, )`?([\w.]+)`? ", ddl)
    tuples = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_df(spark, ddl, [dict(zip(names, row, strict=True)) for row in tuples])


def add_extra_columns(docs, *names):
    """Add the named columns and one with a dot in its name, all set to the literal 'mine'."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def generate_zipf_text(
    rng: random.Random, num_words: int, vocabulary: int = 500
) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    ranks = rng.choices(
        range(vocabulary), [1 / (rank + 1) for rank in range(vocabulary)], k=num_words
    )
    return " ".join(
        f"{rank * 2654435761 % 16**5:x}".translate(
            str.maketrans("0123456789", "ghiklmnopr")
        )
        for rank in ranks
    )


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, lower_ascii(text))


def runs_python(plan: str) -> bool:
    return bool(re.search("Python|Pandas|InArrow", plan))
