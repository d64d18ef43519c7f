"""Bernoulli Naive Bayes domain classifier for documents, using only DataFrame operations."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.functions.rows import any_of
from emberlake.llm.frames import select_texts_with_id
from emberlake.scratch import materialize
from emberlake.sources.control import collect_control_rows

# Real tokens are never empty, so the empty string can represent the bias term added to every
# document: the log prior plus the log-likelihood of all vocabulary words being absent.
_BIAS_TOKEN = ""
_MIN_LIFT = 3
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text_column, F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def _explode_features(words: Column) -> Column:
    return F.explode_outer(F.array_append(F.array_distinct(words), _BIAS_TOKEN)).alias(
        "word"
    )


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: the ``domains`` and a table of each ``word``'s ``weights`` in that order."""

    domains: tuple[str, ...]
    weights: DataFrame

    def posteriors(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``tokens`` count and per-domain ``posterior``.

        Tokens are the words and punctuation runs in the full text; a null or empty text has none.
        Rows with the same id are treated as one document and their token counts are summed. Rows
        with a null id are dropped.
        """
        domain_indices = range(len(self.domains))
        is_bias = F.col("word") == _BIAS_TOKEN
        logits = [
            F.sum(F.col("weights")[i]) / F.count_if(is_bias) for i in domain_indices
        ]
        odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
        total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        return (
            select_texts_with_id(documents)
            .select("doc_id", _tokenize("text").alias("words"))
            .withColumn("tokens", F.size("words"))
            .select("doc_id", "tokens", _explode_features(F.col("words")))
            .join(F.broadcast(self.weights), "word", "left")
            .filter(is_bias | F.col("weights").isNotNull())
            .groupBy("doc_id")
            .agg(
                F.sum(F.when(is_bias, F.col("tokens"))).alias("tokens"),
                F.array(*logits).cast("array<double>").alias("logits"),
            )
            .withColumn("odds", odds)
            .select(
                "doc_id",
                "tokens",
                F.transform("odds", lambda x: x / total).alias("posterior"),
            )
        )


def _fit_word_weights(
    doc_freqs: DataFrame, class_sizes: list[int], vocabulary_size: int
) -> DataFrame:
    """Select words by the chi-square of their per-domain document frequencies and fit weights.

    A word must also be several times more frequent in one domain than outside it. Otherwise Naive
    Bayes would accumulate weak, correlated signals from common words and become overconfident.
    """
    num_docs = sum(class_sizes)
    domain_indices = range(len(class_sizes))
    counts = [F.col("holders")[i] for i in domain_indices]
    overall_rate = (sum(counts, F.lit(0)) + 0.5) / (num_docs + 1)
    deviations = [
        (counts[i] - overall_rate * class_sizes[i]) ** 2 / class_sizes[i]
        for i in domain_indices
    ]
    chi_square = sum(deviations, F.lit(0.0)) / (overall_rate * (1 - overall_rate))
    other_rates = [
        (sum(counts) - counts[i]) / max(num_docs - class_sizes[i], 1)
        for i in domain_indices
    ]
    is_distinctive = any_of(
        counts[i] / class_sizes[i] >= _MIN_LIFT * other_rates[i] for i in domain_indices
    )
    vocabulary = materialize(
        doc_freqs.filter(is_distinctive & (F.col("word") != _BIAS_TOKEN))
        .orderBy(chi_square.desc(), "word")
        .limit(vocabulary_size)
    )
    probs = [(counts[i] + overall_rate) / (class_sizes[i] + 1) for i in domain_indices]
    log_odds = [F.log(prob / (1 - prob)) for prob in probs]
    biases = [
        F.coalesce(F.sum(F.log1p(-probs[i])), F.lit(0.0))
        + math.log(class_sizes[i] / num_docs)
        for i in domain_indices
    ]

    def to_weight_array(weights: list[Column]) -> Column:
        return F.array(*weights).cast("array<double>").alias("weights")

    bias_row = vocabulary.agg(F.count("*"), to_weight_array(biases)).select(
        F.lit(_BIAS_TOKEN), "weights"
    )
    return vocabulary.select("word", to_weight_array(log_odds)).union(bias_row)


def fit_domains(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vocabulary_size: int = 200,
) -> DomainClassifier:
    """Train a classifier on the documents that have a ``domain`` in ``labels``, by ``doc_id``.

    At most ``max_examples`` are sampled, by hash of the id. Only the ``vocabulary_size`` most
    discriminative words get weights, which bounds the broadcast size. Null domains, labels without
    a matching document and duplicate labels are ignored.
    """
    texts = select_texts_with_id(documents)
    sample = materialize(
        labels.select(F.col("doc_id").cast("long"), F.col("domain").cast("string"))
        .dropna()
        .join(texts, "doc_id", "left_semi")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "domain")
        .limit(max_examples)
    )
    domains = sorted(
        name
        for (name,) in collect_control_rows(
            sample.select("domain").distinct(), "domains"
        )
    )
    counts = [F.count_if(F.col("domain") == name) for name in domains]
    doc_freqs = materialize(
        texts.join(F.broadcast(sample), "doc_id")
        .select("domain", _explode_features(_tokenize("text")))
        .groupBy("word")
        .agg(F.array(*counts).cast("array<long>").alias("holders"))
    )
    class_sizes = (
        doc_freqs.filter(F.col("word") == _BIAS_TOKEN).first()["holders"]
        if domains
        else []
    )
    return DomainClassifier(
        tuple(domains), _fit_word_weights(doc_freqs, class_sizes, vocabulary_size)
    )
