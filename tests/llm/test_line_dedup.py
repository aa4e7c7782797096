import random
import re
from collections import Counter
from unittest import mock

import duckdb
import pytest
from pyspark.sql.functions import bit_count, col, levenshtein

from txnrisk.llm import line_dedup
from txnrisk.llm.edit_distance import parity_sketch, within_edit_distance
from txnrisk.llm.line_dedup import LineMatchConfig, dedup_lines, drop_repeated_lines

from ..event_log import recorded
from ..helpers import row_multiset, get_executed_plan, collect_by_key, settings
from .corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_zipf_text,
    runs_python,
    add_extra_columns,
)

COPYRIGHT_NOTICE = "All rights reserved by the publisher, 2021"


def apply_random_edits(rng, text, num_edits, alphabet="abc"):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def brute_force_dedup(texts, config):
    """Deduplicate the lines of ASCII texts by comparing each line with all earlier lines."""
    lines = [line for text in texts for line in text.split("\n")]
    duplicate_positions = duckdb.sql(
        """
        WITH lines AS (SELECT unnest($lines) AS line, generate_subscripts($lines, 1) - 1 AS place)
        SELECT DISTINCT b.place FROM lines a JOIN lines b ON a.place < b.place
        WHERE trim(b.line) != '' AND (a.line = b.line
            OR least(length(a.line), length(b.line)) >= $length AND levenshtein(a.line, b.line) <= $edits
            OR least(length(a.line), length(b.line)) >= 12 AND levenshtein(a.line, b.line) <= least($edits, 1))
        """,
        params={"lines": lines, "length": config.min_length, "edits": config.max_edits},
    ).fetchall()
    keep_flags = iter(
        [(position,) not in duplicate_positions for position in range(len(lines))]
    )
    return [
        "\n".join([line for line in text.split("\n") if next(keep_flags)])
        for text in texts
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_edit_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abé\U0001f600"
    originals = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 8, 20, 90])))
        for _ in range(1500)
    ]
    rows = [
        (
            text,
            apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 2), alphabet),
        )
        for text in originals
    ]
    a, b = col("a"), col("b")
    comparison_df = documents(spark, rows, "a string, b string").select(
        within_edit_distance(a, b, max_edits).alias("found"),
        (levenshtein(a, b) <= max_edits).alias("expected"),
        (
            bit_count(parity_sketch(a).bitwiseXOR(parity_sketch(b)))
            <= 2 * levenshtein(a, b)
        ).alias("sound"),
    )
    assert set(row_multiset(comparison_df)) == {
        (True, True, True),
        (False, False, True),
    }


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(0, 4),
        LineMatchConfig(1, 8),
        LineMatchConfig(3, 16),
        LineMatchConfig(2, 12, 2),
    ],
    ids=str,
)
def test_deduplicated_texts_match_brute_force(spark, matching):
    rng = random.Random(matching.min_length)
    base_lines = [
        "".join(rng.choices("abc", k=length)) for length in (*range(2, 52, 2), 200)
    ] + ["a" * 36, "", " "]
    lines = (
        apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, matching.max_edits + 2)
        )
        for _ in iter(int, 1)
    )
    texts = [
        "\n".join(next(lines) for _ in range(rng.randint(1, 9))) for _ in range(110)
    ]
    actual = collect_by_key(
        dedup_lines(documents(spark, texts).repartition(5), matching), "doc_id", "text"
    )
    assert actual == dict(enumerate(brute_force_dedup(texts, matching)))


def test_removes_duplicate_lines_in_known_example(spark):
    texts = [
        f"Über uns\n{COPYRIGHT_NOTICE}\n\nyes",
        f"{COPYRIGHT_NOTICE.replace('2021', '2１3')}\nyet\n\nÜber uns",
        COPYRIGHT_NOTICE.replace("2021", "1999"),
        f"yes\n \n{COPYRIGHT_NOTICE}",
    ]
    docs = documents(spark, texts)
    assert collect_by_key(
        dedup_lines(docs), "doc_id", "text", "n_lines", "n_removed"
    ) == {
        0: (texts[0], 4, 0),
        1: (f"{COPYRIGHT_NOTICE.replace('2021', '2１3')}\nyet\n", 4, 1),
        2: (texts[2], 1, 0),
        3: (" ", 3, 2),
    }
    assert set(collect_by_key(drop_repeated_lines(docs), "doc_id", "text")) == {0, 1, 2}


@pytest.mark.parametrize("bucket_lines", [2000, 1])
def test_short_lines_match_within_one_edit(spark, bucket_lines):
    # Synthetic lines with intentional misspellings.
    originals = [
        "The anhely eran.",
        "twelve chars",
        "eleven char",
        "Twenty-four letters here",
        "A line of twenty-three.",
    ]
    near_duplicates = [
        "The, anhely eran.",
        "The anhely eram.",
        "twelve charz",
        originals[3][1:],
        f"{originals[4]}.",
    ]
    non_duplicates = [
        "The anhely ERan.",
        "eleven chaz",
        "eleven chars",
        originals[3][:-2],
    ]
    result_df = dedup_lines(
        documents(spark, originals + near_duplicates + non_duplicates),
        LineMatchConfig(max_bucket_lines=bucket_lines),
    )
    assert collect_by_key(result_df, "doc_id", "text") == dict(
        enumerate(originals + [""] * len(near_duplicates) + non_duplicates)
    )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, tmp_path):
    rng, shuffle_counts = random.Random(3), []
    for count in (300, 1200):
        texts = [
            f"Posted in the forum by {generate_zipf_text(rng, 9, 10**4)}"[:59]
            for _ in range(count)
        ]
        docs = documents(spark, [*texts, f"{texts[7][:20]}é{texts[7][21:-1]}"])
        with recorded(spark, tmp_path / str(count)) as metrics:
            modified_df = dedup_lines(
                docs, LineMatchConfig(max_bucket_lines=10)
            ).filter("n_removed > 0")
            assert list(collect_by_key(modified_df, "doc_id", "text")) == [count]
        shuffle_counts.append(metrics.rows_shuffled)
    assert shuffle_counts[1] < 4.5 * shuffle_counts[0]


def test_shuffle_scales_linearly_with_near_duplicate_cluster_size(spark, tmp_path):
    shuffle_counts = []
    for count in (300, 1200):
        docs = documents(
            spark,
            [
                f"{COPYRIGHT_NOTICE}, {chr(256 + n % 40)}{chr(256 + n // 40)}"
                for n in range(count)
            ],
        )
        with recorded(spark, tmp_path / str(count)) as metrics:
            assert list(
                collect_by_key(
                    drop_repeated_lines(docs, LineMatchConfig(max_bucket_lines=20)),
                    "doc_id",
                    "text",
                )
            ) == [0]
        shuffle_counts.append(metrics.rows_shuffled)
    assert shuffle_counts[1] < 4.5 * shuffle_counts[0]


def test_handles_very_long_lines_and_texts(spark):
    line = generate_zipf_text(random.Random(1), 30_000)
    texts = [
        line,
        f"é{line[1:-1]}",
        f"é{line[1:-2]}",
        "\n".join(f"{n % 20_000}" for n in range(50_000)),
    ]
    assert collect_by_key(
        dedup_lines(documents(spark, texts)), "doc_id", "n_removed"
    ) == {0: 0, 1: 1, 2: 1, 3: 30_000}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, COPYRIGHT_NOTICE),
        (None, COPYRIGHT_NOTICE),
        (7, COPYRIGHT_NOTICE),
        (8, COPYRIGHT_NOTICE),
        (8, "a line of its own"),
    ]
    docs = add_extra_columns(
        documents(spark, rows), "line", "kept", "row", "sealed", "n_lines"
    )
    assert row_multiset(drop_repeated_lines(docs)) == row_multiset(docs)
    expected = Counter(
        (*row, 0 if row[1] is None else row[1].count("\n") + 1, 0, "mine")
        for row in rows
    )
    assert (
        row_multiset(dedup_lines(docs), "doc_id", "text", "n_lines", "n_removed", "row")
        == expected
    )


def test_handles_empty_corpus(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_shuffles_corpus_once_and_uses_no_python_udfs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        mock.patch.object(
            line_dedup, "materialize", wraps=line_dedup.materialize
        ) as materialize_spy,
    ):
        plan = get_executed_plan(dedup_lines(docs))
    assert re.search(r"ReusedExchange \[doc_id#\d+L, sealed", plan)
    assert not any(
        map(
            runs_python,
            [
                plan,
                *(
                    get_executed_plan(call.args[0])
                    for call in materialize_spy.call_args_list
                ),
            ],
        )
    )


def test_rejects_min_length_too_small_for_max_edits():
    with pytest.raises(ValueError, match="min_length"):
        LineMatchConfig(max_edits=3, min_length=10)
