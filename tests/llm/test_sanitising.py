"""Tests for PII sanitisation. All addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from unittest import mock

import pytest

from txnrisk.llm import queries, sanitising
from txnrisk.llm.sanitising import DisclosurePolicy, find_revealing_terms, sanitise

from ..helpers import row_multiset, get_executed_plan, collect_by_key, records
from .corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_zipf_text,
    runs_python,
    add_extra_columns,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"a@.+- (01é\n_\U0001f600",
        "x@y.z",
        "256",
        "10.0.",
        "1.2.3.4",
        "0" * 7,
        CARD_NUMBER,
        "+1 (555) 010-9999",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    texts += [
        "a@b.c_d@e.f",
        "a@b.c+x@y.z",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "0000000000000000000001.2.3.4",
    ]
    actual = collect_by_key(
        sanitise(documents(spark, texts), DisclosurePolicy(generalise_from=2)),
        "doc_id",
        "spans",
    )
    assert actual == dict(enumerate(map(plain_spans, texts)))
    assert {span["kind"] for spans in actual.values() for span in spans} == set(
        REFERENCE_PATTERNS
    )


def test_sample_corpus_matches_reference_and_clean_texts_are_unchanged(
    spark, data_root
):
    texts = collect_by_key(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    rows = records(queries.personal_data(spark, f"{data_root}/sf0.01"))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        spans = plain_spans(texts[row["doc_id"]])
        formatted_spans = ["{kind}:{start}:{end}".format(**span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in REFERENCE_PATTERNS}
        ) == Counter(span["kind"] for span in spans)
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert (row["sanitised"] == texts[row["doc_id"]]) == (not spans)


@pytest.fixture(scope="module")
def letters(spark):
    """Build 1000 texts, four sharing an email address. 'Zorblat' occurs only in those, 'Quuxton' in 5, 'write' in 104."""
    rng = random.Random(2)
    texts = [f"Note{n}: write to Zorblat of Quuxton at z@example.org" for n in range(4)]
    texts += [
        "The fair in Quuxton, or quuxton",
        *["Copied: ask Fnord at f@example.org"] * 5,
    ]
    texts += [
        f"write to z of org at example {generate_zipf_text(rng, 5)}" for _ in range(100)
    ]
    return documents(
        spark, texts + [generate_zipf_text(rng, 5) for _ in range(1000 - len(texts))]
    )


def test_disclosure_is_mutual_information_over_information_content(letters):
    disclosures = collect_by_key(
        find_revealing_terms(letters, DisclosurePolicy(generalise_from=0)),
        "term",
        "disclosure",
    )
    assert disclosures["zorblat"] == pytest.approx(1)
    assert disclosures["quuxton"] == pytest.approx(
        math.log(1000 / 5) / math.log(1000 / 4)
    )
    assert disclosures["write"] == pytest.approx(
        math.log(1000 / 104) / math.log(1000 / 4)
    )
    assert not {"note0", "fnord"} & set(disclosures)


def test_duplicate_passages_do_not_dilute_disclosure(spark, letters):
    passage = "Note0: write to Zorblat of Quuxton at z@example.org"
    padding = " " * 200
    duplicates = [
        (2000 + n, f"{passage}{padding}{passage}{padding}page{n}") for n in range(20)
    ] + [(0, passage)] * 20
    disclosures = collect_by_key(
        find_revealing_terms(letters.unionByName(documents(spark, duplicates))),
        "term",
        "disclosure",
    )
    assert disclosures == pytest.approx(
        {"zorblat": 1, "quuxton": math.log(1040 / 5) / math.log(1040 / 4)}
    )


def test_only_terms_fully_inside_context_window_are_counted(spark):
    docs = documents(
        spark, [*(f"Before {n} z@b.c {n} Behind" for n in range(3)), *["z b c"] * 20]
    )
    for context_chars, expected in (
        (len("Before 0 ") - 1, set()),
        (len("Before 0 "), {"before", "behind"}),
    ):
        assert (
            set(
                collect_by_key(
                    find_revealing_terms(
                        docs, DisclosurePolicy(context_chars=context_chars)
                    ),
                    "term",
                    "term",
                )
            )
            == expected
        )


@pytest.mark.parametrize("signature", ["z@b.c", "z@b.c z@b.c"])
def test_occurrences_outside_context_window_count_towards_disclosure(spark, signature):
    # Synthetic texts: the name is next to the email address in three, and outside its context window in ten more.
    texts = [f"Zorblat{' ' * (1 if n < 3 else 200)}{n} {signature}" for n in range(13)]
    docs = documents(spark, texts + [" ".join(map(str, ["z b c", *range(13)]))] * 200)
    assert collect_by_key(
        find_revealing_terms(docs), "term", "disclosure"
    ) == pytest.approx({"zorblat": 1})
    actual = collect_by_key(
        sanitise(docs).filter("size(spans) > 0"), "doc_id", "sanitised"
    )
    assert {
        doc_id: text.split()[0] for doc_id, text in actual.items()
    } == dict.fromkeys(range(13), "<removed>")


@pytest.mark.parametrize("broadcast_limit", [10, 0])
def test_revealing_terms_are_generalised_or_removed_in_all_documents(
    letters, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(sanitising, "MAX_BROADCAST_KEYS", broadcast_limit)
    actual = collect_by_key(
        sanitise(letters).filter("size(spans) > 0"), "doc_id", "sanitised", "spans"
    )
    assert sorted(actual) == list(range(10))
    assert actual[0][0] == "<number>: write to <removed> of <name> at <email>"
    assert [tuple(span.values()) for span in actual[0][1]] == [
        ("generalised", 0, 5),
        ("removed", 16, 23),
        ("generalised", 27, 34),
        ("email", 38, 51),
    ]
    assert (actual[4][0], actual[5][0]) == (
        "The fair in <name>, or <word>",
        "<name>: <word> <name> at <email>",
    )


def test_terms_of_rare_or_duplicated_identifier_are_masked_only_in_its_documents(spark):
    # Names and addresses are synthetic.
    texts = [
        "to Once at a@b.c",
        "to Twice at b@b.c",
        "at Twice b@b.c",
        *["to Signed at c@b.c"] * 50,
    ]
    texts += ["to Shared at d@b.c", "Shared alone", f"Shared{' ' * 100}e@b.c"]
    docs = documents(spark, texts + ["to at a b c d e"] * 1000)
    actual = collect_by_key(
        sanitise(docs, DisclosurePolicy(generalise_from=0.8)).filter("size(spans) > 0"),
        "doc_id",
        "sanitised",
    )
    expected = dict.fromkeys(range(54), "to <name> at <email>")
    assert actual == expected | {
        2: "at <name> <email>",
        55: f"Shared{' ' * 100}<email>",
    }


def test_overlapping_identifiers_are_fully_masked(spark):
    texts = [
        "\ufeff\U0001f600 a@1.2.3.4.org é",
        "call +3056 9309 0259 04.",
        f"{CARD_NUMBER}@example.org!",
    ]
    actual = collect_by_key(sanitise(documents(spark, texts)), "doc_id", "sanitised")
    assert actual == {
        0: "\ufeff\U0001f600 <email> é",
        1: "call <phone>.",
        2: "<card><email>!",
    }


def test_handles_long_character_runs_and_many_identifiers(spark):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 250_000,
        "a@b" + ".c" * 100_000,
        "to 10.0.0.1, " * 10_000,
    ]
    span_counts_df = sanitise(documents(spark, texts)).selectExpr(
        "doc_id", "size(spans) AS spans"
    )
    assert collect_by_key(span_counts_df, "doc_id", "spans") == {
        0: 0,
        1: 0,
        2: 1,
        3: 10_000,
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    email_rows = [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]
    docs = add_extra_columns(
        documents(spark, EDGE_CASE_ROWS + email_rows),
        "spans",
        "key",
        "row",
        "term",
        "identifiers",
    )
    expected = Counter(
        (*row, "mine")
        for row in EDGE_CASE_ROWS + [(doc_id, "<email>") for doc_id, _ in email_rows]
    )
    assert row_multiset(sanitise(docs), "doc_id", "sanitised", "key") == expected


def test_identifier_in_every_document_has_no_revealing_terms(spark):
    assert find_revealing_terms(
        documents(spark, [f"text {n} by Zorblat a@b.c" for n in range(5)])
    ).isEmpty()


def test_handles_empty_corpus(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_plans_contain_no_python_udfs(letters):
    with mock.patch.object(
        sanitising, "materialize", wraps=sanitising.materialize
    ) as materialize_spy:
        dfs = [
            sanitise(letters),
            *(call.args[0] for call in materialize_spy.call_args_list),
        ]
    assert not any(runs_python(get_executed_plan(df)) for df in dfs)
