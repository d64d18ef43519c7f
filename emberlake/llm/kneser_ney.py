"""Interpolated Kneser-Ney character models, stored in sorted arrays of n-gram hashes."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from emberlake.llm.arrays import GOLDEN_RATIO_64, run_sums
from emberlake.llm.texts import Texts, code_points

_SPACE = 0x20
_UNICODE_SIZE = 0x110000
_STRETCH_CHARS = 4_000_000


def _normalize_char(char: str) -> str:
    """Lowercase letters and marks; map the rest, which carry no language signal, to a space."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    return hashes


class CharStream:
    """Texts concatenated into one stream of lowercase words, each followed by a single space."""

    def __init__(self, texts: Texts, order: int):
        codes, text_offsets = code_points(texts, _normalize_char)
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        self.order = order
        self.lengths = run_sums(keep_mask, text_offsets)
        self.offsets = np.append(0, self.lengths.cumsum())
        self.codes = codes[keep_mask]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the n-grams ending at each character, in batches of bounded size.

        Each batch contains its distinct n-grams as rows of code points, the row index for each
        position, and each text's offset into those positions. Texts are left-padded with spaces.
        """
        context_length = self.order - 1
        padding = np.repeat(self.offsets[:-1], context_length)
        codes = np.insert(self.codes, padding, _SPACE)
        is_text = np.insert(np.ones(len(self.codes), bool), padding, False)
        n_processed = 0
        for start in range(context_length, len(codes), _STRETCH_CHARS):
            end = start + _STRETCH_CHARS
            ngrams = np.lib.stride_tricks.sliding_window_view(
                codes[start - context_length : end], self.order
            )
            positions = np.flatnonzero(is_text[start:end])
            ngram_ids, unique_hashes = pd.factorize(
                _hash_rows(ngrams)[positions], size_hint=1 << 16
            )
            unique_positions = np.empty(len(unique_hashes), np.int64)
            unique_positions[ngram_ids] = positions
            yield ngrams[unique_positions], ngram_ids, np.clip(
                self.offsets - n_processed, 0, len(ngram_ids)
            )
            n_processed += len(ngram_ids)


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


@dataclass(frozen=True)
class _Order:
    """Discounted probabilities and per-context backoff weights for one n-gram order."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "_Order":
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = (n_singletons + 3) / (n_singletons + 2 * n_doubletons + 4)
        contexts, context_ids = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        hashes = _hash_rows(ngrams)
        sort_indices = np.argsort(hashes)
        probabilities = (counts - discount) / totals[context_ids]
        backoffs = discount * np.bincount(context_ids) / totals
        return cls(
            hashes[sort_indices], probabilities[sort_indices], contexts, backoffs
        )


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram language model. ``orders`` starts with the unigrams."""

    orders: tuple[_Order, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a smoothed model to the counts of distinct n-grams, given as rows of code points.

        Lower orders use continuation counts: the number of distinct preceding characters.
        """
        orders = []
        while ngrams.shape[1]:
            orders.insert(0, _Order.estimate(ngrams, counts))
            suffixes = ngrams[:, 1:]
            _, first_indices, counts = np.unique(
                _hash_rows(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[first_indices]
        return cls(tuple(orders))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last character of each n-gram."""
        probability = np.full(len(ngrams), 1 / _UNICODE_SIZE)
        for length, order in enumerate(self.orders, start=1):
            ngram = _hash_rows(ngrams[:, -length:])
            context = _hash_rows(ngrams[:, -length:-1])
            probability *= _look_up(order.contexts, order.backoffs, context, 1.0)
            probability += _look_up(order.grams, order.probabilities, ngram, 0.0)
        return -np.log2(probability)


def cross_entropies(stream: CharStream, models: Sequence[CharacterModel]) -> np.ndarray:
    """Return the mean bits per character of each text (rows) under each model (columns)."""
    bits = np.zeros((len(stream.lengths), len(models)))
    for ngrams, ngram_ids, offsets in stream.ngrams():
        for column, model in enumerate(models):
            bits[:, column] += run_sums(model.bits(ngrams)[ngram_ids], offsets)
    return bits / np.maximum(stream.lengths, 1)[:, None]
