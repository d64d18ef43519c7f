"""Tests for language identification, using synthetic languages."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from emberlake.llm import kneser_ney
from emberlake.llm.kneser_ney import CharacterModel, CharStream, cross_entropies
from emberlake.llm.language import fit_languages
from tests.llm.support import make_corpus, with_clashing_columns
from tests.support import rows, table

SYLLABLES = {
    "north": ["ka", "lu", "mi", "sto", "ren", "va"],
    "south": ["ak", "ul", "im", "tos", "ner", "vé"],
    "east": ["да", "не", "ко", "ли", "сто", "ра"],
}


def generate_text(rng: Random, syllables: list[str], num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def fit_character_model(text: str, order: int) -> CharacterModel:
    ((ngrams, ngram_indices, _),) = CharStream(pa.array([text]), order).ngrams()
    return CharacterModel.estimate(ngrams, np.bincount(ngram_indices))


def ngram_probability(model: CharacterModel, ngram: str) -> float:
    return 2 ** -model.bits(np.array([list(map(ord, ngram))], np.uint32))[0]


@pytest.mark.parametrize("context", ["ab", "zb", "zz"])
def test_conditional_probabilities_sum_to_one(context):
    model = fit_character_model("abracadabra abba cab", 3)
    seen_chars = "abcdr "
    unseen_mass = (0x110000 - len(seen_chars)) * ngram_probability(model, f"{context}q")
    assert unseen_mass + sum(
        ngram_probability(model, context + char) for char in seen_chars
    ) == pytest.approx(1)


def test_backoff_uses_continuation_counts():
    model = fit_character_model("qu " * 50 + "ae be ce", 2)
    assert ngram_probability(model, "ze") > 3 * ngram_probability(model, "zu")


def test_score_is_independent_of_batching_and_chunk_size(monkeypatch):
    models = [fit_character_model("abracadabra abba cab", 3)]
    texts = ["Abra, 12 cadabra!", None, "cab " * 9]
    unbatched = [
        cross_entropies(CharStream(pa.array([text], pa.string()), 3), models)
        for text in texts
    ]
    monkeypatch.setattr(kneser_ney, "_STRETCH_CHARS", 5)
    assert cross_entropies(CharStream(pa.array(texts), 3), models) == pytest.approx(
        np.vstack(unbatched)
    )


@pytest.mark.parametrize("max_ngrams", [400, 100_000])
def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, max_ngrams):
    rng = Random(1)
    samples = [
        (lang, generate_text(rng, SYLLABLES[lang], rng.randint(3, 60)))
        for lang in [*SYLLABLES] * 200
    ]
    train_rows = [
        *samples[:450],
        samples[0],
        (None, "kalu"),
        ("mute", None),
        ("mute", "123"),
    ]
    train_df = with_clashing_columns(
        table(spark, train_rows, "lang string, text string")
    )
    identifier = fit_languages(train_df, max_ngrams=max_ngrams)

    mostly_south = generate_text(rng, SYLLABLES["north"], 5_000) + generate_text(
        rng, SYLLABLES["south"], 90_000
    )
    edge_cases = [
        mostly_south,
        generate_text(rng, list("qwxzjph"), 40),
        "言語 判定 " * 20,
        None,
        "",
        "12 + 3?",
    ]
    corpus_df = make_corpus(
        spark, list(enumerate([text for _, text in samples[450:]] + edge_cases))
    )
    predictions_df = corpus_df.withColumn("verdict", identifier.identify(spark, "text"))
    fields = ("verdict.lang_pred", "verdict.rejected", "verdict.score")
    predictions = [row[1:] for row in rows(predictions_df, "doc_id", *fields)]
    assert [row[:2] for row in predictions[:150]] == [
        (lang, False) for lang, _ in samples[450:]
    ]
    assert predictions[150][0] == "south"
    assert [
        (lang in SYLLABLES, rejected) for lang, rejected, _ in predictions[151:153]
    ] == [(True, True)] * 2
    assert predictions[153:] == [("und", True, 0.0)] * 3
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert sum(len(model.orders[-1].grams) for model in identifier.models) <= max_ngrams
