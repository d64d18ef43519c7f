"""Predefined queries that run each corpus operator on the full tables in a directory."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.decontamination import find_leaks
from emberlake.llm.domains import fit_domains
from emberlake.llm.embeddings import group_near_duplicate_vectors
from emberlake.llm.frames import select_texts_with_id
from emberlake.llm.jaccard import group_near_duplicates
from emberlake.llm.language import fit_languages
from emberlake.llm.lines import remove_repeated_chunks
from emberlake.llm.mixing import sample_copy_count, fit_mixture
from emberlake.llm.secrets import CHARACTER_CLASSES, SECRET_PATTERNS, find_secrets
from emberlake.llm.sharding import assign_shards
from emberlake.llm.substrings import remove_repeated_passages
from emberlake.llm.tables import domain_labels, read_table

SHARDS = 16
DOMAIN_WEIGHTS = {"clean": 0.92, "noisy": 0.06, "toxic": 0.02}


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of 16 shards with balanced row counts, stratified by source.

    ``size`` is the text length in UTF-8 bytes (0 for null) plus a separator. ``law`` names the
    balancing criterion. ``grown_shard`` is null because adding a shard requires full resharding.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents containing verbatim or edited benchmark items, with the item and location."""
    return find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's posteriors, sampling rate and copy count for ``DOMAIN_WEIGHTS``."""
    documents = read_table(spark, sf_dir, "documents")
    classifier = fit_domains(documents, domain_labels(spark, sf_dir))
    mixture = fit_mixture(
        classifier.posteriors(documents), classifier.domains, DOMAIN_WEIGHTS
    )
    posteriors = dict.fromkeys(DOMAIN_WEIGHTS, F.lit(0.0)) | {
        name: F.col("posterior")[index] for index, name in enumerate(classifier.domains)
    }
    return mixture.rates.select(
        "doc_id",
        "tokens",
        *[posterior.alias(f"p_{name}") for name, posterior in posteriors.items()],
        "rate",
        sample_copy_count().alias("copies"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 13+ words; return per-document counts and a remaining-text hash."""
    deduped_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), min_words=13
    )
    normalized = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized, 256).alias("kept_sha256"),
        F.size("repeats").cast("long").alias("n_repeats"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    documents = read_table(spark, sf_dir, "documents")
    return group_near_duplicates(documents, shingle_words=4, threshold=0.85)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    prediction = fit_languages(documents.filter(~held_out)).identify(spark, "text")
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored_df.select("doc_id", "held_out", "verdict.*")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash the pattern matches.

    Pattern spans cover the whole regex match, so an assignment starts at its keyword.
    """
    documents = read_table(spark, sf_dir, "documents")
    patterns = [replace(rule, whole_match=True) for rule in SECRET_PATTERNS]
    kinds = [rule.kind for rule in (*SECRET_PATTERNS, *CHARACTER_CLASSES)]
    span = F.struct(
        "start",
        F.array_position(F.lit(kinds), F.col("kind")).alias("kind_order"),
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def collect_span_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    counts = {
        f"n_{rule.kind}": F.count_if(F.col("kind") == rule.kind)
        for rule in SECRET_PATTERNS
    }
    findings_df = (
        find_secrets(documents, patterns)
        .groupBy("doc_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            collect_span_labels(F.when(F.col("entropy").isNull(), span)).alias("base"),
            collect_span_labels(span).alias("spans"),
        )
    )
    return (
        select_texts_with_id(documents)
        .join(findings_df, "doc_id", "left")
        .fillna(dict.fromkeys(counts, 0) | {"base": "", "spans": ""})
        .select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links, duplicate group and keep flag at cosine threshold 0.9."""
    return group_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.9
    )


def line_chunk_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove multi-line chunks that occur earlier in the corpus from each document."""
    return remove_repeated_chunks(read_table(spark, sf_dir, "documents"))
