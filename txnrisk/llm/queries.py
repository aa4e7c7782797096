"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    to_json,
    transform,
)

from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.frames import read_corpus_table
from txnrisk.llm.identifiers import IDENTIFIER_KINDS
from txnrisk.llm.language_model import score_texts
from txnrisk.llm.line_dedup import dedup_lines
from txnrisk.llm.mixing import assign_cyclic_weights, mix_sources
from txnrisk.llm.neighbours import find_nearest_neighbours
from txnrisk.llm.quality import fit_quality_model, score_quality
from txnrisk.llm.sanitising import sanitise
from txnrisk.llm.settings import (
    QUERY_SAMPLE_INTERVAL,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    URL_RULES,
    is_language_model_holdout,
    is_quality_model_holdout,
)
from txnrisk.llm.simhash import near_duplicate_groups
from txnrisk.llm.token_counts import UnigramVocabulary, count_tokens
from txnrisk.llm.url_filter import apply_rules, fit_url_model, classify_urls


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. A third of the labels are held out to evaluate the classifier."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_quality(
        docs, fit_quality_model(docs, labels.filter(~is_quality_model_holdout()))
    )
    return scored.select(
        "doc_id", is_quality_model_holdout().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER_FILE
) -> DataFrame:
    """Return each document's unigram token count."""
    vocabulary = UnigramVocabulary.from_sentencepiece(tokenizer)
    return count_tokens(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines within edit distance 2 (1 for short lines) of an earlier line."""
    return dedup_lines(_read_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of their spans, all spans, and the sanitised text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "sanitised",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a language model trained on 6/7 of the corpus."""
    return score_texts(_read_texts(spark, data_dir), is_language_model_holdout())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document by the weighted source mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed. A model trained on the rule-matched URLs classifies the rest."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, fit_url_model(apply_rules(pages, URL_RULES))
    ).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: word counts, the count and hash of matched items, and their spans."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        to_json("spans").alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
