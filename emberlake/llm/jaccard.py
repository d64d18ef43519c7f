"""An exact Jaccard self-join on word n-grams, by vertical partitioning.

The global order of the n-gram hashes is cut into fragments, and with it every set into segments. A
pair's overlap is counted in each fragment separately, and the partial counts are summed (Rong et
al., "Fast and scalable distributed set similarity joins for big data analytics", 2017).

Only pairs that could change the result are counted. Equal sets are joined once. A pair must share
one of its rarest n-grams and pass the position and bitmap filters, none of which loses a link. The
holders of such an n-gram are first compared with the most typical among them, which connects a
family of near copies with one pair for each member. The pairs that then still lie in different
components are counted in a second step.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.blocks import BLOCK_BYTES, Blocks
from emberlake.llm.components import smallest_reachable
from emberlake.llm.frames import (
    identified_texts,
    map_texts,
    only_documents,
    release_finished_steps,
    salted_join,
)
from emberlake.llm.shingles import BITMAP_WORDS, DIGESTS, PROFILES, Shingler
from emberlake.operators.joins import tiled_join
from emberlake.scratch import materialize, materialize_measuring

_TILE_ROWS = 1024


def _is_enough(overlap: Column, both_sizes: Column, threshold: Fraction) -> Column:
    """Whether overlap over union reaches the threshold, in whole numbers."""
    return (
        overlap * threshold.denominator >= (both_sizes - overlap) * threshold.numerator
    )


def _postings(profiles: DataFrame) -> DataFrame:
    """A row for each ``shingle`` of each prefix, with the number that ``remain`` from it on."""
    rows = profiles.select("*", F.posexplode("prefix").alias("position", "shingle"))
    remain = F.col("shared") - F.col("position")
    return rows.withColumn("remain", remain).drop(
        "prefix", "segments", "shared", "position"
    )


def _pairs_with_leaders(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair the holders of each prefix shingle with the most typical of them."""
    postings = _postings(profiles)
    leaders = (
        postings.groupBy("shingle")
        .agg(
            F.max(F.struct("typicality", "doc_id", "size", "remain")).alias("leader"),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") > 1)
    )
    both_sizes = F.col("size") + F.col("leader.size")
    return (
        salted_join(postings, leaders, "shingle", "doc_id")
        .filter(F.col("doc_id") != F.col("leader.doc_id"))
        .filter(_is_enough(F.least("remain", "leader.remain"), both_sizes, threshold))
        .select("doc_id", "leader.doc_id", both_sizes)
        .toDF("a", "b", "both_sizes")
    )


def _pairs_across(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs of profiles that could be linked and differ in their column ``component``.

    The holders of a shingle that lie in its leader's component never meet each other.
    """
    postings = _postings(profiles)
    contested = (
        postings.groupBy("shingle")
        .agg(
            F.max(F.struct("typicality", "doc_id", "component"))["component"].alias(
                "main"
            ),
            F.min("size").alias("least_size"),
            (F.min("component") < F.max("component")).alias("is_contested"),
        )
        .filter("is_contested")
    )
    holder = F.struct("doc_id", "size", "remain", "component", "bitmap")
    holders = materialize(
        salted_join(postings, contested, "shingle", "doc_id")
        .filter(
            _is_enough(F.col("remain"), F.col("size") + F.col("least_size"), threshold)
        )
        .select("shingle", "doc_id", "main", holder.alias("x"))
    )
    is_inside = F.col("x.component") == F.col("main")
    outsiders = holders.filter(~is_inside).select("shingle", F.col("x").alias("y"))

    both_sizes = F.col("x.size") + F.col("y.size")
    differing = sum(
        F.bit_count(F.col("x.bitmap")[word].bitwiseXOR(F.col("y.bitmap")[word]))
        for word in range(BITMAP_WORDS)
    )
    return (
        tiled_join(holders, outsiders, ["shingle"], "doc_id", _TILE_ROWS)
        .filter(is_inside | (F.col("x.component") < F.col("y.component")))
        .filter(_is_enough(F.least("x.remain", "y.remain"), both_sizes, threshold))
        .filter(
            _is_enough(F.shiftright(both_sizes - differing, 1), both_sizes, threshold)
        )
        .select("x.doc_id", "y.doc_id", both_sizes)
        .toDF("a", "b", "both_sizes")
    )


def _links_among(
    pairs: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count each pair's overlap in every fragment, and keep the pairs whose sum is enough."""
    pairs, count = materialize_measuring(pairs.distinct(), F.count("*"))
    if not count:
        return pairs.select("a", "b", F.lit(None).cast("double").alias("similarity"))

    ends = pairs.withColumns(
        {"pair": F.xxhash64("a", "b"), "doc_id": F.explode(F.array("a", "b"))}
    )
    sets = only_documents(profiles.select("doc_id", "segments"), ends)
    segments = salted_join(ends, sets, "doc_id", "pair").select(
        *pairs.columns, F.posexplode("segments").alias("fragment", "segment")
    )
    both_segments = F.collect_list("segment")
    overlap = F.col("overlap")
    both_sizes = F.col("both_sizes")
    return (
        segments.groupBy(*pairs.columns, "fragment")
        .agg(
            F.size(F.array_intersect(both_segments[0], both_segments[1])).alias(
                "partial_overlap"
            )
        )
        .groupBy(*pairs.columns)
        .agg(F.sum("partial_overlap").alias("overlap"))
        .filter(_is_enough(overlap, both_sizes, threshold))
        .select("a", "b", (overlap / (both_sizes - overlap)).alias("similarity"))
    )


class _Prepared(NamedTuple):
    """Each document's digest, the first ``node`` with each digest, and those nodes' profiles."""

    sets: DataFrame
    distinct: DataFrame
    profiles: DataFrame
    threshold: Fraction


def _prepare(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    fragments: int,
    block_bytes: int,
) -> _Prepared:
    if not 0 < threshold <= 1 or shingle_words < 1 or fragments < 1:
        raise ValueError(
            "Expected a threshold in (0, 1] and at least one word and one fragment"
        )
    exact = Fraction(threshold).limit_denominator(1_000_000)
    blocks = Blocks(documents, block_bytes)
    shingler = Shingler(shingle_words, exact, fragments, blocks.short_hash_mask())

    sets = materialize(
        map_texts(identified_texts(documents), shingler.digests, DIGESTS)
    )
    distinct = (
        sets.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    chosen = blocks.place(distinct.select(F.col("node").alias("doc_id")))
    counts = blocks.aggregate(shingler.occurrences, np.add.reduceat, chosen)
    profiles = materialize(blocks.map(shingler.profiles, PROFILES, chosen, counts))
    return _Prepared(sets, distinct, profiles, exact)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of ``threshold`` or more.

    Words lie between ASCII white space, with A to Z in lower case. A document's set holds its
    distinct runs of ``shingle_words`` words as 64-bit hashes; a shorter text is one shingle. Each
    input row gives ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that it reaches
    by links. A similarity exactly at the threshold is a link.

    A text that is null or has no words links with nothing. Rows that repeat each other under one id
    get the same result. Rows with a null id are left out. A task's memory follows ``block_bytes``
    plus the longest text.
    """
    sets, distinct, profiles, exact = _prepare(
        documents, shingle_words, threshold, fragments, block_bytes
    )
    release_finished_steps(documents.sparkSession)
    spokes = _links_among(_pairs_with_leaders(profiles, exact), profiles, exact)
    families = smallest_reachable(spokes)
    release_finished_steps(documents.sparkSession)
    labelled = profiles.join(families, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.withColumn("component", F.coalesce("component_id", "doc_id"))
    bridges = _links_among(_pairs_across(labelled, exact), profiles, exact)
    release_finished_steps(documents.sparkSession)
    components = smallest_reachable(bridges.select("a", "b").union(families))

    labels = distinct.join(components, "node", "left").select(
        "digest", F.coalesce("component_id", "node").alias("component_id")
    )
    return salted_join(sets, labels, "digest", "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The links behind :func:`near_duplicate_groups`, as ids ``a < b`` with their ``similarity``.

    Of documents with equal sets, the first stands for all: the others are paired with it alone. No
    link between different sets is left out, so where only the groups matter, those are cheaper.
    """
    sets, distinct, profiles, exact = _prepare(
        documents, shingle_words, threshold, fragments, block_bytes
    )
    candidates = _pairs_across(profiles.withColumn("component", F.col("doc_id")), exact)
    links = _links_among(candidates, profiles, exact)
    copies = salted_join(sets, distinct, "digest", "doc_id").filter(
        F.col("node") < F.col("doc_id")
    )
    return (
        links.select(F.least("a", "b"), F.greatest("a", "b"), "similarity")
        .union(copies.select("node", "doc_id", F.lit(1.0)))
        .distinct()
        .toDF("a", "b", "similarity")
    )
