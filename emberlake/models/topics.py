"""Topic modelling of incident descriptions."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions.text import distinct_words
from emberlake.incidents import KEY
from emberlake.operators.partitions import ensure_parallelism
from emberlake.operators.ranking import top_k
from emberlake.scratch import materialize, materialize_with_metric
from emberlake.session import defaults

NUM_HASH_FEATURES = 1 << 15
WORDS_PER_LABEL = 5

# Target words per task. Spark sizes tasks by file size, but vectors are several times larger in
# memory than on disk.
TASK_WORDS = 6_000_000

# Descriptions start with the symptom and continue with generic remarks. Upweight the words of the
# first sentence by this factor so that frequent remarks do not dominate the topics.
FIRST_SENTENCE_WEIGHT = 3


def _weighted_words(text_col: str) -> Column:
    """Return each word once, or ``FIRST_SENTENCE_WEIGHT`` times if it is in the first sentence."""
    first_sentence_words = distinct_words(F.substring_index(text_col, ". ", 1))
    return F.concat(
        distinct_words(text_col),
        F.flatten(F.array_repeat(first_sentence_words, FIRST_SENTENCE_WEIGHT - 1)),
    )


def _label_topics(clustered: DataFrame, topics: int) -> list[str]:
    """Label each topic with its top words, ranked by frequency and exclusivity to the topic."""
    by_topic_word = clustered.select(
        "topic_no", F.explode("words").alias("word")
    ).groupBy("topic_no", "word")
    weight = F.col("count") * (
        F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    )
    weighted = by_topic_word.count().withColumn("weight", weight)
    top_words = top_k(
        weighted, ["topic_no"], [F.desc("weight"), "word"], WORDS_PER_LABEL, "rank"
    )
    ranked = sorted(top_words.select("rank", "topic_no", "word").collect())
    return [
        " ".join(word for _, topic_no, word in ranked if topic_no == topic)
        for topic in range(topics)
    ]


def discover_topics(incidents: DataFrame, topics: int = 24, seed: int = 1) -> DataFrame:
    """Return each incident's ``category``, ``topic_no`` and the ``topic_words`` for that topic.

    Topics are k-means clusters of hashed TF-IDF vectors using cosine distance, which works well for
    short texts. Words are not filtered by document frequency, so the topic is null only when the
    description has no words.
    """
    has_words = F.size("words") > 0
    tokenized, (doc_count, word_count) = materialize_with_metric(
        ensure_parallelism(incidents, KEY).select(
            KEY, "category", _weighted_words("description").alias("words")
        ),
        F.array(F.count_if(has_words), F.sum(F.size("words"))),
    )
    null_topic = {
        "topic_no": F.lit(None).cast("int"),
        "topic_words": F.lit(None).cast("string"),
    }
    empty_docs = tokenized.filter(~has_words).drop("words").withColumns(null_topic)
    if not doc_count:
        return empty_docs

    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    term_freqs = hashing_tf.transform(tokenized.filter(has_words))
    # Use ln(1 + N / n) instead of ln(N / n) so a word in every description keeps a non-zero weight.
    idf = Vectors.dense(
        np.logaddexp(0, IDF(inputCol="counts").fit(term_freqs).idf.toArray())
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf, inputCol="counts", outputCol="features"
    )
    num_tasks = math.ceil(word_count / TASK_WORDS)
    vectors = materialize(
        idf_scaler.transform(term_freqs).drop("counts"),
        math.ceil(doc_count / num_tasks),
    )

    spark = incidents.sparkSession
    min_partitions = max(num_tasks, spark.sparkContext.defaultParallelism)
    with defaults(spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}):
        model = KMeans(
            k=topics,
            seed=seed,
            maxIter=10,
            distanceMeasure="cosine",
            predictionCol="topic_no",
        ).fit(vectors)
    clustered = model.transform(vectors)
    label = F.get(F.lit(_label_topics(clustered, topics)), "topic_no").alias(
        "topic_words"
    )
    return clustered.select(KEY, "category", "topic_no", label).unionByName(empty_docs)
