"""Language identification with one character language model per language.

Each text is assigned the language whose model has the lowest per-character cross-entropy. The
prediction is rejected if that value is much higher than on the language's held-out calibration
texts, as happens with gibberish and with languages absent from the training data.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm.frames import map_texts, share, use_small_batches
from emberlake.llm.kneser_ney import CharacterModel, CharStream, cross_entropies
from emberlake.llm.texts import Texts, iter_slices
from emberlake.operators.joins import prepare_lookup
from emberlake.scratch import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "evidence": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_PREDICTION_DDL = "lang_pred string, score double, cross_entropy double, evidence double, rejected boolean"
_CALIBRATION_FOLDS = 10
# Cap on a text's effective sample size, since its characters are not independent.
_MAX_EVIDENCE_CHARS = 100
# Added to the calibrated threshold; shrinks as more calibration texts exceed that threshold.
_SAFETY_MARGIN_BITS = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """The fitted models. A long text may exceed its language's ``usual_bits`` by ``tolerance``."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual_bits: np.ndarray
    tolerance: float = np.inf

    def _judge(self, texts: Texts) -> pa.StructArray:
        stream = CharStream(texts, self.order)
        bits = cross_entropies(stream, self.models)
        best_indices = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        evidence = stream.lengths / (stream.lengths + _MAX_EVIDENCE_CHARS)
        odds = np.exp2(
            (min_bits[:, None] - bits) * evidence[:, None] * _MAX_EVIDENCE_CHARS
        )
        rejected = (min_bits - self.usual_bits[best_indices]) * np.sqrt(
            evidence
        ) > self.tolerance
        labels = pa.array(self.languages, pa.string()).take(best_indices)
        columns = [labels, 1 / odds.sum(axis=1), min_bits, evidence, rejected]
        return pa.record_batch(columns, _PREDICTION_SCHEMA).to_struct_array()

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the prediction for the full, untruncated text.

        ``lang_pred`` is the most likely language, with ties broken by name, and ``score`` is its
        probability among the trained languages. ``cross_entropy`` is in bits per character.
        ``evidence`` grows from 0 towards 1 with text length, and short texts have a higher
        threshold for being ``rejected``. Null texts and texts without letters are rejected as
        ``und`` with score 0, as are all texts if no languages were trained.
        """
        defaults = (UNDETERMINED, 0.0, None, 0.0, True)
        undetermined = F.struct(*map(F.lit, defaults)).cast(
            f"struct<{_PREDICTION_DDL}>"
        )
        if not self.languages:
            return undetermined
        use_small_batches(spark)
        broadcast = share(spark, self)

        @F.arrow_udf(_PREDICTION_DDL)
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [broadcast.value._judge(texts[rows]) for rows in iter_slices(texts)]
            )

        return F.when(F.rlike(text, F.lit(r"\p{L}")), predict(text)).otherwise(
            undetermined
        )


def _count_ngrams(examples: pa.RecordBatch, order: int) -> pa.RecordBatch:
    """Count the n-grams in a batch by language and fold."""
    batches = []
    groups = (
        examples.select(["lang", "calibrates"])
        .to_pandas()
        .groupby(["lang", "calibrates"])
    )
    for row_indices in groups.indices.values():
        group = examples.take(row_indices)
        for ngrams, ngram_ids, _ in CharStream(group["text"], order).ngrams():
            packed = pa.array(
                ngrams.view(f"V{4 * order}").ravel().tolist(), pa.binary()
            )
            keys = {
                name: pa.repeat(group[name][0], len(ngrams))
                for name in ("lang", "calibrates")
            }
            batches.append(
                pa.record_batch(
                    keys | {"gram": packed, "count": np.bincount(ngram_ids)}
                )
            )
    return pa.concat_batches(batches)


def _prune_ngram_counts(counts: DataFrame, max_ngrams: int) -> pa.Table:
    """Prune each language to at most an equal share of ``max_ngrams`` and collect the counts.

    Counts are bucketed by ``level`` (eight buckets per doubling), so the cutoff is computed from a
    few hundred rows per language regardless of corpus size.
    """
    languages = counts.select("lang").distinct().count()
    counts = counts.withColumn("level", F.floor(8 * F.log2("count")))
    level_window = Window.partitionBy("lang").orderBy(F.desc("level"))
    cutoffs = (
        counts.groupBy("lang", "level")
        .agg(F.count("*").alias("ngrams"))
        .withColumn("ngrams", F.sum("ngrams").over(level_window))
        .where(F.col("ngrams") * languages <= max_ngrams)
        .groupBy("lang")
        .agg(F.min("level").alias("least"))
    )
    retained = (
        counts.join(prepare_lookup(cutoffs), "lang")
        .where(F.col("level") >= F.col("least"))
        .toArrow()
    )
    if len(pc.unique(retained["lang"])) < languages:
        raise ValueError(
            f"max_ngrams={max_ngrams} is too small for {languages} languages"
        )
    return retained


def _build_identifier(counts: pa.Table, column: str, order: int) -> LanguageIdentifier:
    """Build an uncalibrated identifier from one count column. It accepts any text with a letter."""
    observed = counts.filter(pc.greater(counts[column], 0))
    languages = sorted(pc.unique(observed["lang"]).to_pylist())
    models = []
    for language in languages:
        lang_counts = observed.filter(pc.equal(observed["lang"], language))
        ngrams = np.frombuffer(
            b"".join(lang_counts["gram"].to_numpy()), np.uint32
        ).reshape(-1, order)
        models.append(CharacterModel.estimate(ngrams, lang_counts[column].to_numpy()))
    return LanguageIdentifier(
        order, tuple(languages), tuple(models), np.zeros(len(models))
    )


def _calibrate(
    identifier: LanguageIdentifier, predictions: pa.Table, false_rejection_rate: float
) -> LanguageIdentifier:
    """Calibrate the rejection thresholds from predictions on held-out texts."""
    scores = predictions.to_pandas()
    medians = scores.groupby("lang_pred")["cross_entropy"].median()
    baseline = scores["lang_pred"].map(medians)
    excess = (scores["cross_entropy"] - baseline) * np.sqrt(scores["evidence"])
    margin = _SAFETY_MARGIN_BITS / (1 + len(excess) * false_rejection_rate)
    tolerance = excess.quantile(1 - false_rejection_rate, "higher") + margin
    median_bits = medians.reindex(identifier.languages, fill_value=np.inf).to_numpy()
    return replace(identifier, usual_bits=median_bits, tolerance=tolerance)


def fit_languages(
    labelled: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.002,
    max_ngrams: int = 2_000_000,
    calibration_rows: int = 50_000,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that contains a letter and has a non-null ``lang``.

    N-grams of ``order`` characters are counted over all these rows, including duplicates. The
    models are broadcast, so they keep at most the ``max_ngrams`` most frequent n-grams and back off
    for the rest.

    A tenth of the distinct texts, capped at ``calibration_rows``, is first scored by models trained
    without them. The threshold is set so that the fraction rejected is at most
    ``false_rejection_rate``. A language with no calibration texts is never rejected.
    """
    text_hash = F.xxhash64("text")
    examples = (
        labelled.select(F.col("lang").cast("string"), "text")
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("calibrates", F.pmod(text_hash, F.lit(_CALIBRATION_FOLDS)) == 0)
    )
    counts_schema = "lang string, calibrates boolean, gram binary, count long"
    training_count = F.when(F.col("calibrates"), 0).otherwise(F.col("count"))
    counts = _prune_ngram_counts(
        materialize(
            map_texts(examples, partial(_count_ngrams, order=order), counts_schema)
            .groupBy("lang", "gram")
            .agg(
                F.sum(training_count).alias("outside_fold"),
                F.sum("count").alias("count"),
            )
        ),
        max_ngrams,
    )
    identifier = _build_identifier(counts, "count", order)
    fold_model = _build_identifier(counts, "outside_fold", order)
    predictions = (
        examples.where(F.col("calibrates") & F.col("lang").isin(*fold_model.languages))
        .select(
            text_hash.alias("draw"),
            fold_model.identify(labelled.sparkSession, "text").alias("verdict"),
        )
        .select("draw", "verdict.*")
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(calibration_rows)
        .toArrow()
    )
    return (
        _calibrate(identifier, predictions, false_rejection_rate)
        if len(predictions)
        else identifier
    )
