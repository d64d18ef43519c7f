"""Detect benchmark test items in training documents, including edited copies.

Rare word n-grams from the items serve as seeds. Joining on them pairs document passages with
items, and each candidate passage is aligned with its item using the Smith-Waterman algorithm, which
tolerates word substitutions, insertions and deletions. Every span of an item that is long enough to
count as a leak contains a seed, even if its words are common or many items share it.

Rarity is measured within the benchmark, never the corpus, so frequently leaked items are no harder
to detect and each document's result is independent of the other documents.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.llm.arrays import counts_to_run_ids, concat_ranges
from emberlake.llm.frames import select_texts_with_id, map_texts, salted_join
from emberlake.llm.texts import split_plain_words
from emberlake.operators.joins import prepare_lookup
from emberlake.scratch import materialize, materialize_with_metric

MATCH, MISMATCH, GAP = 2, -1, -1

_ALIGNMENT_COLUMNS = ("doc_id", "item_id", "score", "item_words", "start", "end")
_RARE_SEED_BITS = 22
_MAX_ITEMS_PER_DISTINCTIVE_SEED = 8
_MIN_SEEDS_PER_ITEM = 8
# Lower bound on the total word count, since a small benchmark makes every word look common.
_MIN_BENCHMARK_WORDS = 10_000
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 28


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, passage start and passage end of the best local word alignment.

    The scoring matrix is filled one row at a time. Each cell stores its score in the high 32 bits
    and its alignment's start position in the low 32 bits, so no traceback is needed.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << 32)
    row, best = initial_row, initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(row + (GAP << 32), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best >> 32).argmax())
    score, start = divmod(int(best[end]), 1 << 32)
    return score, start, end


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying an alignment as a leak.

    The required score is ``similarity`` times the score of an exact copy, clamped between the
    scores of ``min_words`` and ``enough_words`` matching words. An item with fewer than
    ``min_words`` words must match in full.
    """

    similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 20

    def needed_score(self, item_words: int) -> int:
        """Return the minimum score that counts as a leak for an item of this length."""
        words = min(
            max(self.similarity * item_words, self.min_words),
            self.enough_words,
            item_words,
        )
        return math.ceil(MATCH * words)

    def needed_words(self, item_words: int) -> int:
        """Return the minimum number of matching words required to reach :meth:`needed_score`."""
        return math.ceil(self.needed_score(item_words) / MATCH)


def _explode_item_words(
    items: pa.RecordBatch, seed_words: int, rule: LeakRule
) -> pa.RecordBatch:
    """Return one row per item word, with the seed starting there (null if too few words remain).

    ``leak_seeds`` is the number of seeds in the shortest span of the item that counts as a leak.
    """
    words = split_plain_words(items["text"])
    min_matches = np.fromiter(map(rule.needed_words, words.counts()), np.int64)
    starts = words.windows(seed_words)
    seeds = np.zeros_like(words.hashes)
    null_mask = np.ones(len(words.hashes), bool)
    seeds[starts], null_mask[starts] = words.window_hashes(starts, seed_words), False
    return pa.record_batch(
        {
            "wording": items["wording"].take(counts_to_run_ids(words.counts())),
            "item_position": concat_ranges(0, words.counts()),
            "word": words.hashes.view(np.int64),
            "seed": pa.array(seeds.view(np.int64), mask=null_mask),
            "leak_seeds": np.repeat(min_matches - seed_words + 1, words.counts()),
        }
    )


def _select_item_seeds(
    item_texts: DataFrame, seed_words: int, rule: LeakRule
) -> DataFrame:
    """Select rare seeds, each item's rarest seeds, and all seeds in otherwise uncovered spans.

    A seed is distinctive if it is rare and occurs in few items. A span that has no distinctive seed
    but is long enough to be a leak keeps all its seeds: a passage shared by many questions inflates
    its own word frequencies, yet must still be detected, even after edits.
    """
    schema = "wording string, item_position long, word long, seed long, leak_seeds long"
    explode_words = partial(_explode_item_words, seed_words=seed_words, rule=rule)
    words, num_words = materialize_with_metric(
        map_texts(item_texts, explode_words, schema), F.count("*")
    )
    surprisal = F.log2(max(num_words, _MIN_BENCHMARK_WORDS) / F.count("*")).alias(
        "bits"
    )
    item_count = F.count_distinct("wording").alias("items")
    item_window = Window.partitionBy("wording")
    position_window = item_window.orderBy("item_position")
    seed_window = position_window.rowsBetween(0, seed_words - 1)
    span_window = Window.partitionBy("wording", "stretch")
    rarity_window = item_window.orderBy("items", F.desc("bits"), "item_position")
    is_rare = F.col("bits") >= _RARE_SEED_BITS
    is_distinctive = is_rare & (F.col("items") <= _MAX_ITEMS_PER_DISTINCTIVE_SEED)
    in_uncovered_span = F.col("stretch_seeds") >= F.col("leak_seeds")
    scored_words = salted_join(
        words, words.groupBy("word").agg(surprisal), "word", "wording"
    )
    return (
        salted_join(
            scored_words,
            words.groupBy("seed").agg(item_count),
            "seed",
            "wording",
            "left",
        )
        .withColumn("bits", F.sum("bits").over(seed_window))
        .filter(F.col("seed").isNotNull())
        .withColumn("rank", F.row_number().over(rarity_window))
        .withColumn("stretch", F.count_if(is_distinctive).over(position_window))
        .withColumn("stretch_seeds", F.count_if(~is_distinctive).over(span_window))
        .filter(is_rare | in_uncovered_span | (F.col("rank") <= _MIN_SEEDS_PER_ITEM))
        .select("seed", "wording", "item_position")
    )


def _build_seed_filter(seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a seed bitmap capped at 32 MB. Beyond the cap, more seeds only add false positives."""
    num_bits = min(
        1 << (max(num_seeds, 1) * _FILTER_BITS_PER_SEED).bit_length(), _MAX_FILTER_BITS
    )
    bit_mask = F.expr("shiftleft(1L, cast(seed & 63 AS int))")
    word_index = F.shiftright(F.col("seed").bitwiseAND(num_bits - 1), 6).alias("word")
    nonzero_words = (
        seeds.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _find_candidate_hits(
    documents: pa.RecordBatch, seed_words: int, shared: Broadcast
) -> pa.RecordBatch:
    """Return the document n-grams that pass the seed filter."""
    words = split_plain_words(documents["text"])
    bitmap = shared.value
    starts = words.windows(seed_words)
    seeds = words.window_hashes(starts, seed_words).view(np.int64)
    hit_indices = np.flatnonzero(
        bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1
    )
    doc_indices = words.text_of(starts[hit_indices])
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_indices),
            "seed": seeds[hit_indices],
            "position": starts[hit_indices] - words.offsets[doc_indices],
        }
    )


def _best_alignment(
    item: np.ndarray, text: np.ndarray, starts: list[int], min_matches: int
) -> tuple[int, int, int]:
    """Return an item's best alignment around the start positions implied by its seed hits.

    An alignment with a positive score spans at most three times the item's length, which bounds
    the search windows. Windows containing fewer than ``min_matches`` of the item's words cannot be
    leaks and are skipped.
    """
    starts = np.sort(starts)
    lows = np.maximum(starts - 2 * len(item), 0)
    highs = starts + 3 * len(item)
    is_new_window = np.append(True, lows[1:] > highs[:-1])
    alignments = []
    for low, high in zip(lows[is_new_window], highs[np.roll(is_new_window, -1)]):
        window_words = set(text[low:high].tolist())
        if sum(word in window_words for word in item.tolist()) >= min_matches:
            score, start, end = align(item, text[low:high])
            alignments.append((score, low + start, low + end))
    return max(alignments, key=lambda alignment: alignment[0], default=(0, 0, 0))


def _verify_candidates(suspects: pa.RecordBatch, rule: LeakRule) -> pa.RecordBatch:
    """Align each document with its candidate items and return the matches that satisfy ``rule``."""
    words = split_plain_words(suspects["text"])
    leaks = []
    for row, candidates in enumerate(suspects["candidates"]):
        offset = words.offsets[row]
        origin = words.origins[row]
        text = words.hashes[offset : words.offsets[row + 1]]
        items = split_plain_words(candidates.values.field("text"))
        for candidate, item in zip(
            candidates.as_py(), np.split(items.hashes, items.offsets[1:])
        ):
            min_matches = rule.needed_words(len(item))
            score, start, end = _best_alignment(
                item, text, candidate["origins"], min_matches
            )
            if score >= rule.needed_score(len(item)):
                span = (
                    words.starts[offset + start] - origin,
                    words.ends[offset + end - 1] - origin,
                )
                doc_id = suspects["doc_id"][row].as_py()
                leaks.append((doc_id, candidate["item_id"], score, len(item), *span))
    columns = np.array(leaks, np.int64).reshape(-1, len(_ALIGNMENT_COLUMNS)).T
    return pa.record_batch(dict(zip(_ALIGNMENT_COLUMNS, columns)))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    seed_words: int = 3,
) -> DataFrame:
    """Return one row per document and benchmark item ``(item_id, text)`` leaked into it.

    Words are runs of letters and digits, matched ignoring case and punctuation. The output columns
    are ``doc_id``, ``item_id``, the best alignment's ``score``, ``item_words``, that alignment's
    ``start`` and ``end`` in the document (zero-based code points, end exclusive; earliest on ties),
    and ``similarity``, the score as a fraction of a perfect match.

    Texts are never truncated. Null or empty texts, texts shorter than a seed, and rows with a null
    id produce no matches. Duplicate rows in either input are reported once.
    """
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    items = items.withColumn("wording", F.md5("text"))
    seeds, num_seeds = materialize_with_metric(
        _select_item_seeds(
            items.select("wording", "text").distinct(), seed_words, rule
        ),
        F.count("*"),
    )

    broadcast_filter = spark.sparkContext.broadcast(
        _build_seed_filter(seeds, num_seeds)
    )
    find_hits = partial(
        _find_candidate_hits, seed_words=seed_words, shared=broadcast_filter
    )
    hits = materialize(
        map_texts(texts, find_hits, "doc_id long, seed long, position long")
    )
    passages = (
        salted_join(hits, seeds, "seed", "doc_id")
        .groupBy("doc_id", "wording")
        .agg(F.collect_set(F.col("position") - F.col("item_position")).alias("origins"))
    )
    candidates = (
        salted_join(passages, items, "wording", "doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "text", "origins")).alias("candidates"))
    )

    candidate_docs = texts.join(prepare_lookup(candidates), "doc_id")
    schema = ", ".join(f"{name} long" for name in _ALIGNMENT_COLUMNS)
    leaks = map_texts(
        candidate_docs, partial(_verify_candidates, rule=rule), schema
    ).distinct()
    return leaks.withColumn(
        "similarity", F.col("score") / (MATCH * F.col("item_words"))
    )
