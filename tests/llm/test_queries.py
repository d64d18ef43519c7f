"""Tests for the built-in corpus queries and the pipeline, on sample and empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberlake.definitions import get_definition
from emberlake.llm import queries
from emberlake.llm.__main__ import QUERIES, main
from emberlake.llm.fixity import build_forest, find_corrupt_records
from emberlake.llm.tables import read_table
from emberlake.llm.warc import hash_records
from emberlake.scratch import materialize
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, records, rows, sample_folder, table


@pytest.fixture(scope="module")
def no_documents(sample, tmp_path_factory) -> str:
    """Return a directory of empty corpus tables with the sample schemas."""
    folder = tmp_path_factory.mktemp("no_documents")
    for name in ("documents", "benchmark", "labels", "embeddings"):
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["substring_dedup", "jaccard_components"])
def test_query_matches_reference_sql(spark, sample, name):
    assert_matches_sql(
        QUERIES[name](spark, sample), get_definition(name), sample, ["documents"]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_input(spark, no_documents, name):
    assert QUERIES[name](spark, no_documents).collect() == []


def test_empty_input_has_no_corrupt_records(spark):
    empty_df = table(spark, [], "replica string, archive string, content binary")
    assert (
        find_corrupt_records(
            build_forest(hash_records(empty_df)), "primary", ["mirror"]
        ).collect()
        == []
    )


def test_language_id_cli_classifies_held_out_documents(spark, sample, tmp_path):
    main(["language_id", sample, str(tmp_path / "out")], spark)
    held_out_df = spark.read.parquet(str(tmp_path / "out")).filter("held_out")
    predictions = records(
        held_out_df.join(read_table(spark, sample, "documents"), "doc_id")
    )
    assert (
        sum(row["lang"] == row["lang_pred"] for row in predictions)
        >= 0.98 * len(predictions)
        > 250
    )
    assert sum(row["rejected"] for row in predictions) <= 0.02 * len(predictions)


def test_domain_mixture_matches_target_weights(spark, sample):
    mixture = records(queries.domain_mixture(spark, sample))
    total_tokens = sum(row["rate"] * row["tokens"] for row in mixture)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        domain_tokens = sum(
            row["rate"] * row["tokens"] * row[f"p_{domain}"] for row in mixture
        )
        assert domain_tokens / total_tokens == pytest.approx(weight, abs=1e-3)


def test_each_pipeline_stage_takes_effect(spark):
    folder = sample_folder("sf0.001")
    documents = read_table(spark, folder, "documents")
    words = " ".join(
        text for (text,) in rows(documents.filter("lang = 'en'"), "text")
    ).split()
    base_text = " ".join(words[::97])
    other_text = " ".join(words[::89])
    benchmark_text = read_table(spark, folder, "benchmark").first()["text"]
    # Synthetic documents: gibberish, a near-duplicate and benchmark contamination.
    texts = [
        None,
        "",
        "zxqj vvkp wqqz " * 40,
        base_text,
        f"{base_text} the end",
        f"{other_text} {benchmark_text}",
    ]
    synthetic_df = table(
        spark, enumerate(texts, start=1000), "doc_id long, text string"
    )
    docs = with_clashing_columns(
        documents.unionByName(synthetic_df, allowMissingColumns=True)
    )

    ids_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = {doc_id for (doc_id,) in rows(docs, "doc_id")}
    assert [{n for n in ids if n >= 1000} for ids in ids_by_stage.values()][:3] == [
        {1003, 1004, 1005},
        {1003, 1005},
        {1003},
    ]
    assert len(ids_by_stage["language_id"]) >= 200
    assert (
        ids_by_stage["decontamination"]
        > ids_by_stage["mixing"]
        == ids_by_stage["sharding"]
    )
    shard_sizes = Counter(rows(docs, "shard")).values()
    assert (
        len(shard_sizes) == queries.SHARDS and max(shard_sizes) - min(shard_sizes) <= 1
    )
    assert docs.filter(F.col("key") == "extra").count() == len(ids_by_stage["sharding"])


def test_pipeline_returns_no_rows_for_empty_input(spark, no_documents):
    assert corpus_pipeline.run(spark, no_documents).collect() == []
