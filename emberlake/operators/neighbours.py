"""Exact top-k text similarity search for large batches of queries.

Identical word sets are deduplicated, so each is shuffled as one row and searched once. Skewed keys
are split into buckets of bounded size, and each bucket returns only its top matches per query, so
candidate pairs are never shuffled. Within a bucket, word overlap is counted for all texts at once
using bitmaps (Rinfret et al., "Bit-sliced index arithmetic", 2001).
"""

from collections.abc import Callable, Sequence
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import fingerprint
from emberlake.functions.text import distinct_words
from emberlake.operators.joins import prepare_lookup, join_groups, tiled_join
from emberlake.operators.partitions import spread, ensure_parallelism
from emberlake.operators.ranking import top_k
from emberlake.scratch import materialize

TEXTS_PER_BUCKET = 200_000
_TEXTS_PER_QUERY = 2
_FIRST_PROBE_POSTINGS = 8
_COLLAPSE_THRESHOLD = 500
_CACHED_WORDS = 2_048
_REUSED_WORDS = 32


def _make_bucket_search(count: int, first_probe: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-bucket search as a closure, so it runs on executors without this package.

    A set of texts is an integer bitmap whose highest bit is the shortest text with the smallest id.
    Per-text overlap counts are stored as ``bit_slices``, a list with one bitmap per binary digit.
    """

    def increment_counts(bit_slices: list[int], bitmap: int) -> list[int]:
        """Return the bit-sliced counts after adding one for each text in ``bitmap``."""
        sums = []
        for bit_slice in bit_slices:
            sums.append(bit_slice ^ bitmap if bitmap else bit_slice)
            bitmap &= bit_slice
        return [*sums, bitmap] if bitmap else sums

    def score_candidates(
        query_size: int, bit_slices: list[int], text_sizes: list[int]
    ) -> dict[int, float]:
        """Score the top texts by descending overlap, until no remaining text can rank as high."""
        scores, threshold = {}, 0.0
        # Each branch holds texts whose counts match above a bit position; None means all texts.
        branches = [(None, 0, 0, len(bit_slices))]
        while branches:
            bitmap, visited, overlap, bit_index = branches.pop()
            max_overlap = overlap + (1 << bit_index) - 1
            if not max_overlap or max_overlap / query_size < threshold:
                break
            if visited:
                bitmap = (bitmap or (1 << len(text_sizes)) - 1) ^ visited
            if bitmap == 0:
                continue
            for bit_index in reversed(range(bit_index)):
                if high_branch := (
                    bitmap & bit_slices[bit_index] if bitmap else bit_slices[bit_index]
                ):
                    branches.append((bitmap, high_branch, overlap, bit_index))
                    bitmap = high_branch
                    overlap = overlap + (1 << bit_index)
            for remaining in reversed(range(count if overlap else 0)):
                text_idx = bitmap.bit_length() - 1
                if (
                    not bitmap
                    or (
                        score := overlap / (query_size + text_sizes[text_idx] - overlap)
                    )
                    < threshold
                ):
                    break
                scores[text_idx] = score
                if remaining:
                    bitmap ^= 1 << text_idx
            if len(scores) >= count:
                threshold = sorted(scores.values())[-count]
        return scores

    def prune_corpus(corpus: pa.Table, queries: pa.Table) -> pa.Table:
        """Drop words that no query uses, then keep the first ``count`` of any equivalent texts."""
        corpus_words = pc.split_pattern(corpus["words"].combine_chunks(), " ")
        query_words = pc.list_flatten(pc.split_pattern(queries["words"], " ")).unique()
        is_query_word = pc.is_in(corpus_words.flatten(), query_words)
        prefix_counts = np.append(
            0, np.cumsum(is_query_word.to_numpy(zero_copy_only=False))
        )
        offsets = pa.array(prefix_counts[corpus_words.offsets.to_numpy()], pa.int32())
        words = pa.ListArray.from_arrays(
            offsets, corpus_words.flatten().filter(is_query_word)
        )
        texts = corpus.select(["id", "size"]).append_column(
            "words", pc.binary_join(words, " ")
        )
        texts = texts.sort_by([(name, "ascending") for name in ("size", "words", "id")])
        tail = texts[count:]
        differs = (
            pc.not_equal(tail[name], texts[name][: len(tail)])
            for name in ("size", "words")
        )
        return pa.concat_tables([texts[:count], tail.filter(pc.or_(*differs))])

    def build_inverted_index(
        words: pa.Array,
    ) -> tuple[dict[str, int], np.ndarray, list[int]]:
        """Return word ids (most frequent first), postings in id order, and each word's offset."""
        corpus_words = pc.split_pattern(words, " ")
        encoded = corpus_words.flatten().dictionary_encode()
        frequencies = np.bincount(encoded.indices.to_numpy())
        word_order = np.argsort(-frequencies, kind="stable")
        posting_order = np.argsort(np.argsort(word_order)[encoded.indices.to_numpy()])
        word_ids = {
            word: i
            for i, word in enumerate(encoded.dictionary.take(word_order).to_pylist())
        }
        postings = corpus_words.value_parent_indices().to_numpy()[posting_order]
        return word_ids, postings, [0, *np.cumsum(frequencies[word_order]).tolist()]

    def search_bucket(bucket: pa.Table) -> pa.Table:
        queries = bucket.filter(bucket["asks"])
        corpus = bucket.filter(pc.invert(bucket["asks"]))
        if len(corpus) > _COLLAPSE_THRESHOLD:
            corpus = prune_corpus(corpus, queries)
        corpus = corpus.sort_by([("size", "descending"), ("id", "descending")])
        ids, text_sizes, corpus_words = (
            corpus[name].to_pylist() for name in ("id", "size", "words")
        )
        word_ids, postings, offsets = build_inverted_index(
            corpus["words"].combine_chunks()
        )

        @lru_cache(_CACHED_WORDS)
        def get_posting_bitmap(word_id: int) -> int:
            has_word = np.zeros(len(ids), bool)
            has_word[postings[offsets[word_id] : offsets[word_id + 1]]] = True
            return int.from_bytes(
                np.packbits(has_word, bitorder="little").tobytes(), "little"
            )

        def plan_query(words: str) -> tuple[list[int], int, list[int], str]:
            """Return the word ids to count, the query size, rare-word postings, and ``words``."""
            frequent_words = sorted(
                word_ids[w] for w in words.split(" ") if w in word_ids
            )
            rare_postings = []
            while frequent_words:
                start, end = offsets[frequent_words[-1] : frequent_words[-1] + 2]
                if len(rare_postings) + end - start > first_probe:
                    break
                rare_postings += postings[start:end].tolist()
                frequent_words.pop()
            return frequent_words, words.count(" ") + 1, rare_postings, words

        # Sort so each query can reuse the counts for the prefix it shares with the previous one.
        plans = sorted(
            (*plan_query(w), i) for i, w in enumerate(queries["words"].to_pylist())
        )
        query_indices = []
        match_indices = []
        similarities = []
        prev_prefix = []
        prefix_cache = [[]]
        cached_key = None
        for frequent_words, query_size, rare_postings, words, query_idx in plans:
            if (frequent_words, query_size) != cached_key:
                prefix_len = len(commonprefix([prev_prefix, frequent_words]))
                prev_prefix, prefix_cache, bit_slices = (
                    frequent_words[:_REUSED_WORDS],
                    prefix_cache[: prefix_len + 1],
                    prefix_cache[prefix_len],
                )
                for word_id in frequent_words[prefix_len:]:
                    bit_slices = increment_counts(
                        bit_slices, get_posting_bitmap(word_id)
                    )
                    if len(prefix_cache) <= _REUSED_WORDS:
                        prefix_cache.append(bit_slices)
                cached_key = (frequent_words, query_size)
                cached_scores = score_candidates(query_size, bit_slices, text_sizes)
            query_words, scores = set(words.split(" ")), dict(cached_scores)
            for text_idx in set(rare_postings):
                overlap = len(
                    query_words.intersection(corpus_words[text_idx].split(" "))
                )
                scores[text_idx] = overlap / (
                    query_size + text_sizes[text_idx] - overlap
                )
            for text_idx in sorted(scores, key=lambda i: (-scores[i], ids[i]))[:count]:
                query_indices.append(query_idx)
                match_indices.append(text_idx)
                similarities.append(scores[text_idx])
        return pa.table(
            {
                "kind": queries["kind"].take(np.array(query_indices, int)),
                "match": corpus["id"].take(np.array(match_indices, int)),
                "similarity": np.array(similarities, float),
            }
        )

    return search_bucket


def _encode_word_sets(tokenized: DataFrame) -> DataFrame:
    """Encode ``words`` as a sorted, space-separated string and add the word count as ``size``."""
    encoded = F.array_join(F.sort_array("words"), " ")
    return tokenized.withColumns({"size": F.size("words"), "words": encoded})


def _in_tiles(word_sets: DataFrame, tile_texts: int) -> DataFrame:
    """Add ``row`` and ``column`` so each query-text pair in a group shares exactly one bucket."""
    is_query = F.col("asks")
    queries_per_bucket = max(tile_texts // _TEXTS_PER_QUERY, 1)
    grid_sizes = word_sets.groupBy("group").agg(
        F.ceil(F.count_if(is_query) / queries_per_bucket).alias("rows"),
        F.ceil(F.count_if(~is_query) / tile_texts).alias("columns"),
    )

    def assign_buckets(count: str, is_salted: Column) -> Column:
        max_bucket = F.greatest(count, F.lit(1)) - 1
        hash_bucket = F.array(F.pmod(F.xxhash64("id"), max_bucket + 1))
        return F.explode(
            F.when(is_salted, hash_bucket).otherwise(F.sequence(F.lit(0), max_bucket))
        )

    skewed_groups = prepare_lookup(grid_sizes.filter(F.greatest("rows", "columns") > 1))
    return (
        join_groups(word_sets, skewed_groups, ["group"], "left")
        .withColumn("row", assign_buckets("rows", is_query))
        .withColumn("column", assign_buckets("columns", ~is_query))
    )


def find_nearest_texts(
    texts: DataFrame,
    keys: Sequence[str],
    *,
    text: str,
    identity: str,
    is_question: str,
    count: int,
    tile_texts: int = TEXTS_PER_BUCKET,
    first_probe: int = _FIRST_PROBE_POSTINGS,
) -> DataFrame:
    """Return the top ``count`` matches per query among non-query texts with the same ``keys``.

    The result has the string ``identity`` of the query (``question``) and of its ``match``, the
    Jaccard ``similarity`` of their word sets, and ``match_rank``, with ties broken by ascending
    identity. A query has fewer matches only if fewer texts share a word with it. ``tile_texts``
    and ``first_probe`` affect performance only.
    """
    tokenized = ensure_parallelism(
        texts.select(identity, *keys, text, is_question), identity
    ).select(
        F.col(identity).alias("id"),
        F.col(is_question).alias("asks"),
        F.xxhash64(*keys).alias("group"),
        distinct_words(text).alias("words"),
    )
    word_sets = materialize(_encode_word_sets(tokenized)).filter(F.col("size") > 0)
    max_copies = F.when(F.col("asks"), 1).otherwise(count)
    ranked = top_k(word_sets, ["group", "asks", "words"], ["id"], count, "copy")
    query_fingerprint = F.when(F.col("asks"), fingerprint(["group", "words"])).alias(
        "kind"
    )
    deduplicated = ranked.filter(F.col("copy") <= max_copies).select(
        *word_sets.columns, query_fingerprint
    )

    bucket_keys = ["group", "row", "column"]
    scores = (
        spread(_in_tiles(materialize(deduplicated), tile_texts), *bucket_keys)
        .groupBy(*bucket_keys)
        .applyInArrow(
            _make_bucket_search(count, first_probe),
            "kind struct<high: long, low: long>, match string, similarity double",
        )
    )
    top_matches = top_k(
        scores, ["kind"], [F.desc("similarity"), "match"], count, "match_rank"
    )
    queries = word_sets.filter("asks").select(
        query_fingerprint, F.col("id").alias("question")
    )
    return tiled_join(queries, top_matches, ["kind"], "question", tile_texts).drop(
        "kind"
    )
