"""Performance tests for text similarity search. All texts are synthetic."""

from random import Random
from time import process_time

import pyarrow as pa
from pyspark.sql import functions as F

from emberlake.operators import neighbours
from tests.test_retrieval import reference_top_matches, search


def test_search_is_exact_and_fast_on_large_bucket_without_rare_words():
    rng = Random(3)
    vocabulary = [f"w{n}" for n in range(40)]
    num_queries = 3_000
    token_sets = [rng.sample(vocabulary, rng.randint(8, 16)) for _ in range(100_000)]
    texts = [
        (f"t{n}", "one", " ".join(words), n < num_queries)
        for n, words in enumerate(token_sets)
    ]
    ids, _, words, is_query = zip(*texts)
    sizes = list(map(len, token_sets))
    bucket = pa.table(
        {"id": ids, "kind": ids, "asks": is_query, "size": sizes, "words": words}
    )
    start_time = process_time()
    matches = neighbours._make_bucket_search(3, 8)(bucket).to_pylist()
    assert (process_time() - start_time) / num_queries < 0.002
    actual = sorted((row["kind"], row["match"], row["similarity"]) for row in matches)
    expected = reference_top_matches(texts[:3] + texts[num_queries:])
    assert [row for row in actual if row[0] in ids[:3]] == sorted(
        (query_id, match, score) for query_id, _, match, score in expected
    )


def test_keys_with_only_queries_or_only_candidates_return_no_matches(spark):
    keys = ("asked", "offered")
    texts = [
        (f"{key}{n}", key, f"disk w{n}", key == "asked")
        for key in keys
        for n in range(5)
    ]
    texts += [("question", "both", "disk full", True), ("text", "both", "full", False)]
    assert search(spark, texts, tile_texts=2) == [("question", 1, "text", 0.5)]


def test_hot_key_replication_across_buckets_is_bounded(spark):
    texts_df = spark.range(5_000).withColumns(
        {"group": F.lit(1), "asks": F.col("id") % 5 == 0}
    )
    assert neighbours._in_tiles(texts_df, tile_texts=1_000).count() < 3 * 5_000
