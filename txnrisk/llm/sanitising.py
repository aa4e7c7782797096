"""PII redaction of direct identifiers and the terms that reveal them, implemented without Python UDFs.

An entity that occurs in a fraction p of the documents has information content -log p. A term that tends to occur near
it reveals part of that, measured by their pointwise mutual information (PMI). The term's disclosure score is the PMI
divided by the information content: at 1, the term occurs only with the entity and effectively identifies it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from txnrisk.functions.columns import optimizer_barrier
from txnrisk.llm.frames import (
    document_key,
    repartition_if_small,
    select_texts,
    unpack_rows,
)
from txnrisk.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from txnrisk.llm.spans import find_matches, replace_spans, with_substring_extractor
from txnrisk.operators.joins import MAX_BROADCAST_KEYS, skew_join
from txnrisk.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_CHAR_CLASS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHAR_CLASS}]+"
_TERM_SEPARATOR_PATTERN = f"[^{_TERM_CHAR_CLASS}]+"
_MAX_BROADCAST_BYTES = 32 * 2**20
# Pseudo-count for smoothing low-support pairs: extra documents that contain the term, and the entity at its base rate.
_PRIOR_DOC_COUNT = 0.5


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure score thresholds for generalising and removing terms.

    A term is paired with an entity if it occurs within `context_chars` of it in any document. All documents containing
    both then count as co-occurrences, regardless of distance. Documents with the same terms around an entity are
    counted once, so duplicated passages neither inflate nor suppress disclosure scores.

    Every entity is scored. A term that reveals an entity in at least `min_support` documents is masked corpus-wide.
    Below that support, its score is smoothed and it is masked only in documents that contain the entity.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.97
    context_chars: int = 80
    min_support: int = 3


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each lower-case `term` that is masked corpus-wide, with its maximum `disclosure` over all identifiers."""
    total = docs.count()
    return _aggregate_supported_terms(
        _find_revealing_pairs(
            _find_cooccurrences(select_texts(docs), total, policy), total, policy
        )
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add `spans`, each with `kind`, `start` and `end`, and the `sanitised` text with those spans redacted.

    Identifiers are replaced with a placeholder for their kind, such as `<email>`. Revealing terms masked by the policy
    are generalised to `<name>`, `<number>` or `<word>`, or replaced with `<removed>`. Spans use code point offsets, are
    end-exclusive, and are sorted by start and then kind. Identifiers of different kinds may overlap. Null texts have no
    spans and stay null. All rows are returned, including those with null or duplicate ids, and texts are scanned in
    full. Existing columns with these two names are overwritten; empty input gives empty output.
    """
    disclosures = map_from_entries(collect_set(struct("term", "disclosure"))).alias(
        "disclosures"
    )
    terms_to_mask = _find_terms_to_mask(docs, policy).groupBy("key").agg(disclosures)

    # Temporarily rename input columns by position, since Spark would prune struct fields incorrectly across generators.
    column_aliases = {f"_{index}": name for index, name in enumerate(docs.columns)}
    joined = (
        repartition_if_small(docs)
        .select(document_key(), "*")
        .toDF("key", *column_aliases)
        .join(terms_to_mask, "key", "left")
    )
    row = struct(*(col(alias).alias(name) for alias, name in column_aliases.items()))
    text = row["text"].cast("string")
    with_identifiers = joined.withColumn(
        "identifiers", optimizer_barrier(find_identifiers(text))
    )
    identifier_spans = transform(
        "identifiers", lambda span: _sortable_span(span, span.kind, span.kind)
    )
    with_spans = with_identifiers.withColumn(
        "spans",
        optimizer_barrier(
            sort_array(concat(identifier_spans, _find_term_spans(text, policy)))
        ),
    )
    spans = transform(
        "spans",
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return unpack_rows(
        with_spans.withColumn("row", row),
        spans=spans,
        sanitised=replace_spans(text, col("spans")),
    )


def _find_terms_to_mask(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each `term` to mask per document `key`, with its maximum `disclosure`."""
    texts = select_texts(docs)
    total = docs.count()
    columns = ("key", "term", "disclosure")
    cooccurrences = _find_cooccurrences(texts, total, policy)
    pairs = materialize(_find_revealing_pairs(cooccurrences, total, policy), "pairs")
    doc_terms = texts.select(document_key(), "text").select("key", _explode_terms())
    global_terms = doc_terms.join(
        _broadcast_if_small(_aggregate_supported_terms(pairs)), "term"
    ).select(*columns)
    local_terms = cooccurrences.join(
        pairs.filter("NOT supported"), ["entity", "term"]
    ).select(*columns)
    return (
        global_terms.union(local_terms)
        .groupBy("key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _aggregate_supported_terms(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("supported")
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _find_revealing_pairs(
    cooccurrences: DataFrame, total: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return (`entity`, `term`) pairs that reach the `disclosure` threshold, marked `supported` from `min_support`."""
    agg_exprs = count_distinct("context").alias("with_both"), F.sum("repeats").alias(
        "copies"
    )
    pairs = cooccurrences.groupBy("entity", "term", "with_entity", "with_term").agg(
        *agg_exprs
    )
    disclosure = _disclosure_score(
        col("with_both"), col("copies"), total, policy
    ).alias("disclosure")
    scored = pairs.select(
        "entity",
        "term",
        disclosure,
        (col("with_both") >= policy.min_support).alias("supported"),
    )
    return scored.filter(col("disclosure") >= policy.generalise_from)


def _disclosure_score(
    joint_contexts: Column, joint_docs: Column, total: int, policy: DisclosurePolicy
) -> Column:
    """Score a term and entity that co-occur in `joint_contexts` contexts, across `joint_docs` of `total` documents."""
    entity_prob = col("with_entity") / total
    term_only_docs = greatest(col("with_term") - joint_docs, lit(0))
    prior = when(joint_contexts < policy.min_support, _PRIOR_DOC_COUNT).otherwise(0)
    information_content = -log(entity_prob)
    pmi = information_content + log(
        (joint_contexts + prior * entity_prob)
        / (joint_contexts + term_only_docs + prior)
    )
    return try_divide(pmi, information_content)


def _find_cooccurrences(
    texts: DataFrame, total: int, policy: DisclosurePolicy
) -> DataFrame:
    """Join each candidate pair to the `key`, `context` and `repeats` of every document containing both anywhere."""
    identifier_docs = materialize(
        _find_docs_with_identifiers(texts, policy.context_chars), "holders"
    )
    contexts = materialize(_extract_entity_contexts(identifier_docs), "contexts")
    candidates = materialize(
        _find_candidate_pairs(texts, contexts, total, policy), "candidates"
    )

    # Limit join fan-out by using the document's entities or the term's, whichever are fewer. Either set can be huge.
    doc_terms = identifier_docs.select(
        "key", size("mentions").alias("of_document"), explode("terms").alias("term")
    )
    doc_terms = skew_join(
        doc_terms, candidates.groupBy("term").agg(count("*").alias("of_term")), "term"
    ).distinct()
    by_document = doc_terms.filter("of_document <= of_term").join(
        contexts.select("key", "entity"), "key"
    )
    by_term = doc_terms.filter("of_document > of_term").join(
        candidates.select("term", "entity"), "term"
    )
    doc_pairs = by_document.unionByName(by_term).select("key", "entity", "term")
    cooccurrences = doc_pairs.join(contexts.drop("terms"), ["key", "entity"]).join(
        candidates, ["entity", "term"]
    )
    return materialize(cooccurrences, "meetings")


def _find_candidate_pairs(
    texts: DataFrame, contexts: DataFrame, total: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each `term` seen near an `entity`, with context count `with_entity` and document frequency `with_term`.

    Pairs are pruned if the term is too common to reach the threshold even if it occurred in all the entity's documents.
    """
    agg_exprs = count_distinct("context").alias("with_entity"), F.sum("repeats").alias(
        "copies"
    )
    entity_counts = contexts.groupBy("entity").agg(*agg_exprs)
    term_counts = (
        texts.select(_explode_terms())
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    pairs = contexts.select("entity", explode("terms").alias("term")).distinct()
    with_counts = skew_join(
        skew_join(pairs, entity_counts, "entity"), term_counts, "term"
    )
    upper_bound = _disclosure_score(col("with_entity"), col("copies"), total, policy)
    return with_counts.filter(upper_bound >= policy.generalise_from).drop("copies")


def _extract_terms() -> Column:
    return array_distinct(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0))


def _explode_terms() -> Column:
    return explode(_extract_terms()).alias("term")


def _find_docs_with_identifiers(texts: DataFrame, context_chars: int) -> DataFrame:
    """Return `key`, all `terms` and entity `mentions` (with terms within `context_chars`) for rows with identifiers."""

    def extract_mentions(substring: Callable[[Column, Column], Column]) -> Column:
        def build_mention(span: Column) -> Column:
            # Read one extra character on each side and drop the first and last tokens to exclude partial terms.
            start = greatest(span.start - context_chars, lit(0))
            tokens = split(
                lower(substring(start, span.end + context_chars + 2)),
                _TERM_SEPARATOR_PATTERN,
            )
            entity = concat_ws(":", span.kind, lower(span.value))
            terms = F.slice(tokens, 2, greatest(size(tokens) - 2, lit(0)))
            return struct(
                entity.alias("entity"),
                struct(span.start, terms.alias("terms")).alias("mention"),
            )

        return transform("identifiers", build_mention)

    with_identifiers = texts.withColumn(
        "identifiers", optimizer_barrier(find_identifiers(col("text")))
    )
    padded = concat(lit(" "), "text", lit(" "))
    mentions = with_substring_extractor(padded, extract_mentions).alias("mentions")
    return with_identifiers.filter(size("identifiers") > 0).select(
        document_key(), _extract_terms().alias("terms"), mentions
    )


def _extract_entity_contexts(identifier_docs: DataFrame) -> DataFrame:
    """Return the nearby `terms`, their hash (`context`) and the row count (`repeats`) per `key` and `entity`."""
    # Duplicate rows share a key, so their count is the ratio of total to distinct mentions.
    distinct_mentions = collect_set("mention")
    terms = sort_array(array_distinct(flatten(distinct_mentions["terms"]))).alias(
        "terms"
    )
    repeats = (count("*") / size(distinct_mentions)).cast("long").alias("repeats")
    by_document = (
        identifier_docs.select("key", inline("mentions"))
        .groupBy("key", "entity")
        .agg(terms, repeats)
    )
    return by_document.withColumn("context", xxhash64("terms"))


def _broadcast_if_small(terms: DataFrame) -> DataFrame:
    num_terms, num_bytes = terms.agg(count("*"), F.sum(octet_length("term"))).first()
    return (
        broadcast(terms)
        if num_terms <= MAX_BROADCAST_KEYS and (num_bytes or 0) <= _MAX_BROADCAST_BYTES
        else terms
    )


def _find_term_spans(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the spans of the row's revealing terms, excluding those contained in an identifier span."""

    def get_disclosure(term: Column) -> Column:
        return try_element_at("disclosures", lower(term.value))

    def should_mask(term: Column) -> Column:
        in_identifier = exists(
            "identifiers",
            lambda span: (span.start <= term.start) & (term.end <= span.end),
        )
        return get_disclosure(term).isNotNull() & ~in_identifier

    def build_masked_span(term: Column) -> Column:
        when_removed = when(get_disclosure(term) >= policy.remove_from, REMOVED)
        placeholder = when_removed.when(term.value.rlike(r"\p{N}"), "number").when(
            term.value.rlike(r"^\p{Lu}"), "name"
        )
        return _sortable_span(
            term, when_removed.otherwise(GENERALISED), placeholder.otherwise("word")
        )

    spans = transform(
        F.filter(find_matches(text, _TERM_PATTERN), should_mask), build_masked_span
    )
    return when(col("disclosures").isNotNull(), spans).otherwise(array())


def _sortable_span(span: Column, kind: Column, placeholder: Column) -> Column:
    """Build a span struct that sorts by start and then by kind precedence."""
    return struct(
        span.start.alias("start"),
        array_position(lit([*IDENTIFIER_KINDS, GENERALISED, REMOVED]), kind).alias(
            "precedence"
        ),
        span.end.alias("end"),
        kind.alias("kind"),
        concat(lit("<"), placeholder, lit(">")).alias("replacement"),
    )
