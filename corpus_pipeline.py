"""Pipeline that turns raw documents into training shards.

Each stage consumes the previous stage's output. ``sf_dir`` is the directory with the Parquet tables
``documents``, ``benchmark`` and ``labels``. Every stage preserves all input columns and returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.decontamination import find_leaks
from emberlake.llm.domains import fit_domains
from emberlake.llm.frames import anti_join_documents
from emberlake.llm.jaccard import group_near_duplicates
from emberlake.llm.language import fit_languages
from emberlake.llm.mixing import fit_mixture, resample
from emberlake.llm.queries import DOMAIN_WEIGHTS, SHARDS
from emberlake.llm.sharding import assign_shards
from emberlake.llm.tables import domain_labels, read_table
from emberlake.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop documents matching no language."""
    return docs.filter(~fit_languages(docs).identify(spark, "text")["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by 5-word shingle similarity and keep the first of each cluster."""
    clusters = group_near_duplicates(docs, shingle_words=5, threshold=0.8)
    return anti_join_documents(
        docs, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return anti_join_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target weights, without replacement."""
    classifier = fit_domains(docs, domain_labels(spark, sf_dir))
    posteriors = classifier.posteriors(docs)
    return resample(
        docs, fit_mixture(posteriors, classifier.domains, DOMAIN_WEIGHTS, max_rate=1)
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, stratifying the shards by source."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
