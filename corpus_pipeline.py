"""Build a training mix from raw documents: quality filtering, line and document deduplication, decontamination, mixing.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except the
last preserve the input columns. Edge-case rows are handled as documented by each stage's operator, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from txnrisk.llm.decontamination import drop_contaminated
from txnrisk.llm.frames import read_corpus_table
from txnrisk.llm.line_dedup import drop_repeated_lines
from txnrisk.llm.mixing import assign_cyclic_weights, mix_sources
from txnrisk.llm.quality import fit_quality_model, drop_low_quality_documents
from txnrisk.llm.settings import SOURCE_WEIGHTS, is_quality_model_holdout
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.session import build_session
from txnrisk.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in `sf_dir`. With no labels, nothing is dropped."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_quality_model_holdout()
    )
    return drop_low_quality_documents(
        docs, fit_quality_model(read_corpus_table(spark, sf_dir, "documents"), labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that duplicate an earlier line and drop documents with none left. Null and empty texts are kept."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Duplicate rows form one cluster, as do all texts with no words."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its `slot`, `pass_no` and `taken` word count.

    Documents with no words are dropped.
    """
    return _recompute_n_chars(
        mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input",
        help="folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input).write.parquet(
        arguments.output
    )
