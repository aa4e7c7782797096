"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    forall,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from txnrisk.llm.frames import let
from txnrisk.llm.spans import find_matches


@dataclass(frozen=True)
class IdentifierPattern:
    """A regex `pattern`, a cheap prefilter regex (`clue`) that must also match, and a validator for each match."""

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]

    def find(self, text: Column) -> Column:
        valid = F.filter(
            find_matches(text, self.pattern), lambda match: self.is_valid(match.value)
        )
        return when(
            text.rlike(self.clue),
            transform(valid, lambda span: span.withField("kind", lit(self.kind))),
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        terms = transform(
            reversed_digits,
            lambda digit, i: digit + i % 2 * (digit - when(digit > 4, 9).otherwise(0)),
        )
        return aggregate(terms, lit(0), lambda total, term: total + term)

    return let(
        _extract_digits(value),
        lambda digits: when(length(digits).between(14, 19), luhn_sum(digits) % 10 == 0),
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent backtracking and recursion in
# Java's regex engine on long runs of characters.
IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    IdentifierPattern(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    IdentifierPattern(
        "card", r"[0-9][\x200-9-]{13}", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number
    ),
    IdentifierPattern(
        "phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number
    ),
)
IDENTIFIER_KINDS = tuple(identifier.kind for identifier in IDENTIFIER_PATTERNS)


def find_identifiers(text: Column) -> Column:
    """Return spans with `kind` and `value`. Each kind is matched independently, and invalid matches are dropped."""
    spans = flatten(
        array_compact(
            array(*(identifier.find(text) for identifier in IDENTIFIER_PATTERNS))
        )
    )
    return when(text.rlike("[0-9@]"), spans).otherwise(array())
