import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, length, lit

import corpus_pipeline
from txnrisk.llm import queries
from txnrisk.sources.scratch import materialize

from ..helpers import row_multiset, collect_by_key, records
from .corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_zipf_text,
    add_extra_columns,
    tokenize,
)

FOOTER = "Subscribe to our newsletter for weekly offers"
JUNK, COPY, REWRAPPED, LEAK = 200, 201, 202, 203


def add_metadata_columns(docs):
    source = concat(lit("src"), col("doc_id") % 3)
    return docs.withColumns(
        {"lang": lit("en"), "source": source, "n_chars": length("text").cast("long")}
    )


def run_stages(spark, docs, data_dir):
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, data_dir), name))
    return outputs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of 60 clean texts, 40 synthetically corrupted texts and one document for each filter stage to drop."""
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    question = generate_zipf_text(rng, 40)
    clean_texts = [
        generate_zipf_text(rng, 150) + (f"\n{FOOTER}{n}" if n < 3 else "")
        for n in range(60)
    ]
    corrupted_texts = [
        generate_zipf_text(rng, 150).upper().replace(" ", "!! ") for _ in range(41)
    ]
    cases = {
        JUNK: corrupted_texts.pop(),
        COPY: clean_texts[5],
        REWRAPPED: clean_texts[6].replace(" ", "\n", 1).replace(" ", "  "),
    }
    cases[LEAK] = f"{generate_zipf_text(rng, 100)} {question}"
    tables = {
        "documents": add_metadata_columns(
            documents(
                spark, [*enumerate(clean_texts + corrupted_texts), *cases.items()]
            )
        ),
        "labels": documents(
            spark, [(n, int(n < 60)) for n in range(100)], "doc_id bigint, quality int"
        ),
        "benchmark": documents(spark, [question], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_its_target_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered_dfs, mixed_df = run_stages(spark, docs, folder)
    remaining_by_stage = [{COPY, REWRAPPED, LEAK}, {REWRAPPED, LEAK}, {LEAK}, set()]
    for output_df, remaining_ids in zip(filtered_dfs, remaining_by_stage, strict=True):
        assert output_df.dtypes == docs.dtypes and set(
            collect_by_key(output_df, "doc_id", "text")
        ) == {*range(60), *remaining_ids}

    before, after = (
        collect_by_key(df, "doc_id", "text") for df in (docs, filtered_dfs[-1])
    )
    assert after == {
        n: before[n].partition("\n")[0] if n in (1, 2) else before[n] for n in range(60)
    }
    word_counts = Counter()
    for row in records(mixed_df):
        assert row["n_chars"] == len(row["text"]) and after[row["doc_id"]].startswith(
            row["text"]
        )
        word_counts[row["source"]] += len(tokenize(row["text"]))
    total = sum(len(tokenize(text)) for text in after.values())
    assert word_counts == pytest.approx(
        {"src0": total * 5 / 8, "src1": total * 2 / 8, "src2": total / 8}, abs=0.5
    )
    assert row_multiset(corpus_pipeline.run(spark, folder)) == row_multiset(mixed_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, folder, name, stage
):
    rows = [
        *EDGE_CASE_ROWS,
        (7, generate_zipf_text(random.Random(2), 150)),
        (8, generate_zipf_text(random.Random(3), 100_000)),
    ]
    docs = add_extra_columns(
        add_metadata_columns(documents(spark, rows)),
        "score",
        "row",
        "key",
        "n_hit",
        "size",
    )
    output_df = stage(spark, docs, folder)
    assert output_df.dtypes[: len(docs.columns)] == docs.dtypes
    output_rows = row_multiset(
        output_df, "doc_id", "score", "row", "key", "n_hit", "size"
    )
    assert {row[1:] for row in output_rows} == {("mine",) * 5} and 7 in {
        row[0] for row in output_rows
    }
    assert not stage(spark, docs.limit(0), folder).collect()


def test_results_are_unchanged_after_shuffle_output_loss(spark, folder):
    """Collect each DataFrame, discard the executor's shuffle output and check that recomputation gives the same rows."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for query in (queries.language_model_scores, queries.source_mix):
        result_df = query(spark, folder)
        first_run = Counter(result_df.collect())
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert Counter(result_df.collect()) == first_run
