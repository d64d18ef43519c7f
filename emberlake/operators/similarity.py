"""Jaccard similarity join on document token sets, without an all-pairs comparison.

Each document is represented by ``size``, its distinct token count, and ``shared``, its tokens that
also occur in other documents. Prefix filtering requires candidate pairs to share a rare token
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008), and a bitmap filter
prunes them inside the join (Sandes et al., "Bitmap filter", 2020).
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.text import word_hashes
from emberlake.operators.joins import prepare_lookup, join_groups, tiled_join
from emberlake.operators.partitions import ensure_parallelism
from emberlake.operators.running import add_running_totals
from emberlake.scratch import materialize, materialize_with_metric

_INITIAL_PROBE_SIZE = 4
_PROBE_GROWTH_FACTOR = 8
_SCREENED_NEIGHBOURS = 4_096


def with_shared_words(
    df: DataFrame, keys: Sequence[str], text: str, identity: str
) -> DataFrame:
    """Replace ``text`` with ``size`` and ``shared``, dropping rows that have no shared tokens.

    Tokens are shared only between rows with equal ``keys``. ``shared`` holds token hashes in
    ascending order of document frequency.
    """
    docs = materialize(
        ensure_parallelism(df, identity)
        .withColumns(
            {
                "_tokens": word_hashes(text, keys),
                "_doc": F.monotonically_increasing_id(),
            }
        )
        .drop(text)
    )
    postings = docs.select("_doc", F.explode("_tokens").alias("token"))
    token_counts = (
        postings.groupBy("token")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    shared_tokens = (
        join_groups(postings, prepare_lookup(token_counts), ["token"])
        .groupBy("_doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("uses", "token")))["token"].alias(
                "shared"
            )
        )
    )
    docs_with_size = docs.withColumn("size", F.size("_tokens")).drop("_tokens")
    return docs_with_size.join(shared_tokens, "_doc").drop("_doc")


def prefix_length(threshold: Fraction) -> Column:
    """Return the length of the ``shared`` prefix needed to find every match at ``threshold``.

    The result is less than 1 if the document has too few shared tokens to match any other.
    """
    min_overlap = F.ceil(
        F.col("size").cast("long") * threshold.numerator / threshold.denominator
    )
    return (F.size("shared") - min_overlap + 1).cast("int")


def _bitmap(hashes: str) -> Column:
    """Build a 64-bit bitmap, setting the bit indexed by the lowest six bits of each hash."""

    def set_bit(acc: Column, token_hash: Column) -> Column:
        bit_index = token_hash.bitwiseAND(63).cast("int")
        return acc.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    return F.aggregate(hashes, F.lit(0).cast("long"), set_bit)


def _explode_prefix_tokens(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix ``token``, with the ``outline`` signature used for pruning."""
    prefix = F.slice("shared", 1, F.greatest(prefix_length(threshold), F.lit(0)))
    signatures = docs.select(
        "place",
        F.col("size").cast("long"),
        F.size("shared").cast("long").alias("shared"),
        _bitmap("shared").alias("bitmap"),
        prefix.alias("prefix"),
    )
    return signatures.select(
        "*", F.posexplode("prefix").alias("position", "token")
    ).select(
        "token",
        "place",
        F.struct("size", "shared", "bitmap", "position").alias("outline"),
    )


def _can_meet_threshold(left: Column, right: Column, threshold: Fraction) -> Column:
    """Check whether the upper bound on a pair's Jaccard similarity meets ``threshold``.

    Assumes the current token is the pair's first common token, so the overlap is limited to the
    suffixes starting there. Each differing bitmap bit implies at least one token that occurs in
    only one of the two sets.
    """
    suffix_lengths = [side["shared"] - side["position"] for side in (left, right)]
    hamming = F.bit_count(left["bitmap"].bitwiseXOR(right["bitmap"]))
    overlap = F.least(
        *suffix_lengths, F.shiftright(left["shared"] + right["shared"] - hamming, 1)
    )
    union_size = left["size"] + right["size"] - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def filter_match_candidates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    text: str,
    identity: str,
    time: Column,
    reach: int,
    threshold: Fraction,
) -> DataFrame:
    """Drop rows that cannot match another with the same ``keys`` within ``reach`` of ``time``.

    Only sizes and bitmaps are compared, so tokens are never shuffled. Rows are bucketed by key and
    time. If a bucket is too large for pairwise comparison, all of its rows are kept.
    """
    signature_cols = {
        "_doc": F.monotonically_increasing_id(),
        "_size": F.size("_tokens").cast("long"),
        "_bitmap": _bitmap("_tokens"),
    }
    tokenized = ensure_parallelism(df, identity).withColumn(
        "_tokens", word_hashes(text, [])
    )
    docs = materialize(tokenized.withColumns(signature_cols).drop("_tokens")).filter(
        F.col("_size") > 0
    )

    def time_bucket(offset: int) -> Column:
        return F.floor((time + offset) / max(2 * reach, 1))

    def build_signature(prefix: str) -> Column:
        size = F.col(f"{prefix}_size")
        bitmap = F.col(f"{prefix}_bitmap").alias("bitmap")
        position = F.lit(0).alias("position")
        return F.struct(size.alias("size"), size.alias("shared"), bitmap, position)

    neighbours = docs.withColumn(
        "_period", F.explode(F.sequence(time_bucket(-reach), time_bucket(reach)))
    ).select(
        F.xxhash64(*keys, "_period").alias("_cell"),
        time.alias("_other_time"),
        *[F.col(name).alias(f"_other{name}") for name in signature_cols],
    )
    counts = neighbours.groupBy("_cell").count()
    hot_buckets = prepare_lookup(
        counts.filter(F.col("count") > _SCREENED_NEIGHBOURS).select("_cell")
    )
    non_skewed = neighbours.join(hot_buckets, "_cell", "left_anti").withColumnRenamed(
        "_cell", "_other_cell"
    )
    could_match = (
        (F.col("_cell") == F.col("_other_cell"))
        & (F.col("_doc") != F.col("_other_doc"))
        & (F.abs(time - F.col("_other_time")) <= reach)
        & _can_meet_threshold(build_signature(""), build_signature("_other"), threshold)
    )
    bucketed = docs.withColumn("_cell", F.xxhash64(*keys, time_bucket(0)))
    candidates = bucketed.join(hot_buckets, "_cell", "left_anti").join(
        non_skewed, could_match, "left_semi"
    )
    return candidates.unionByName(
        bucketed.join(hot_buckets, "_cell", "left_semi")
    ).select(*df.columns)


def _rank_postings(prefixes: DataFrame, reach: int) -> DataFrame:
    """Add each posting's time-ordered ``rank`` within its token and the ``next`` rank to probe."""
    is_posting = F.col("is_holder")
    events = prefixes.withColumn(
        "is_holder", F.explode(F.lit([False, True]))
    ).withColumn("time", F.col("place.time") - F.when(is_posting, 0).otherwise(reach))
    running_counts = add_running_totals(
        events,
        ["token"],
        ["time", "is_holder", "place"],
        {"seen": (F.sum, is_posting.cast("long"))},
    )
    return running_counts.groupBy(*prefixes.columns).agg(
        (F.max("seen") - 1).alias("rank"), F.min("seen").alias("next")
    )


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, probe_size: int, threshold: Fraction
) -> DataFrame:
    """Pair each probe with up to ``probe_size`` earlier postings, starting at rank ``next``.

    Keep the pairs that can meet the threshold (``promising``), plus the last pair of each probe
    that has postings left (``has_more``), so that the search can resume from there.
    """
    last_rank = F.least(F.col("next") + probe_size, F.col("rank")) - 1
    blocks = F.sequence(
        F.floor(F.col("next") / probe_size), F.floor(last_rank / probe_size)
    )
    posting_blocks = postings.select(
        "token",
        F.floor(F.col("rank") / probe_size).alias("block"),
        F.struct("place", "rank", "outline").alias("other"),
    )
    is_candidate = _can_meet_threshold(
        F.col("outline"), F.col("other.outline"), threshold
    )
    has_more = (F.col("other.rank") == last_rank) & (last_rank + 1 < F.col("rank"))
    return (
        tiled_join(
            probes.withColumn("block", F.explode(blocks)),
            posting_blocks,
            ["token", "block"],
            "place",
        )
        .filter(
            F.col("other.rank").between(F.col("next"), last_rank)
            & (is_candidate | has_more)
        )
        .withColumns(
            {"promising": is_candidate, "has_more": has_more, "next": last_rank + 1}
        )
    )


def _verify_candidate_pairs(
    candidates: DataFrame, docs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a ``match`` for each candidate pair whose Jaccard similarity meets ``threshold``."""
    pairs = candidates.filter("promising").select(
        "place", F.col("other.place").alias("earlier")
    )
    token_sets = docs.select("place", "size", "shared")
    earlier_token_sets = token_sets.toDF("earlier", "other_size", "other_shared")
    overlap = F.size(F.array_intersect("shared", "other_shared"))
    similarity = overlap / (F.col("size") + F.col("other_size") - overlap)
    return (
        tiled_join(pairs.distinct(), earlier_token_sets, ["earlier"], "place")
        .join(token_sets, "place")
        .filter(similarity >= float(threshold))
        .select(
            "place", F.struct("earlier", similarity.alias("similarity")).alias("match")
        )
    )


def find_earliest_similar(
    docs: DataFrame, reach: int, threshold: Fraction
) -> DataFrame:
    """Find each document's earliest preceding match within ``reach`` that meets ``threshold``.

    ``docs`` needs the columns from :func:`with_shared_words` and a unique ``place``, a struct whose
    first field is an integer ``time``. The result has ``place``, ``earlier`` and ``similarity``.

    Each document probes the earlier postings of its prefix tokens in time order, in exponentially
    growing batches, and stops once they are later than its earliest match so far. The search is
    exact, and a burst of similar documents needs only a few pairs each instead of all pairs.
    """
    postings = materialize(
        _rank_postings(_explode_prefix_tokens(docs, threshold), reach)
    )
    probes = postings.filter(F.col("next") < F.col("rank"))
    probe_size = _INITIAL_PROBE_SIZE
    earliest = None
    while True:
        candidates = materialize(
            _generate_candidate_pairs(probes, postings, probe_size, threshold)
        )
        matches = _verify_candidate_pairs(candidates, docs, threshold)
        matches = matches if earliest is None else matches.union(earliest)
        earliest = materialize(
            matches.groupBy("place").agg(F.min("match").alias("match"))
        )
        could_improve = F.isnull("match") | (
            F.col("other.place") < F.col("match.earlier")
        )
        pending = (
            candidates.filter("has_more")
            .join(earliest, "place", "left")
            .filter(could_improve)
        )
        probes, probe_count = materialize_with_metric(
            pending.select(*postings.columns), F.count("*")
        )
        if not probe_count:
            return earliest.select("place", "match.*")
        probe_size *= _PROBE_GROWTH_FACTOR
