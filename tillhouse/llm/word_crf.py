"""A linear-chain conditional random field (CRF) for word-level language identification.

A word is a lowercased run of letters. Its features are its prefixes and suffixes, its byte n-grams,
the word itself and its entry in a lexicon of common words. Learned transition weights penalise
language switches, so short or ambiguous words tend to get the same label as their neighbours.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.support.arrays import (
    chain,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_binary_array,
)
from tillhouse.llm.support.hash_index import HashIndex
from tillhouse.llm.support.texts import CharacterClassifier, Spans, Texts, hash_bytes

FEATURE_BITS = 17

_AFFIX_BYTES = (2, 3, 4)
_NGRAM_BYTES = (2, 3)
_LEXICON_MIN_OCCURRENCES = 4
_LEXICON_PURITY = 0.9
_EXCERPTS_PER_CHAIN = 4
_EXCERPTS_PER_STEP = 128
_MIN_STEPS = 60
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.3


def extract_words(texts: Texts) -> Spans:
    """Tokenise the texts into lowercase words."""
    lowercased = Texts.of(
        pc.utf8_lower(to_binary_array(texts.data, texts.offsets).view(pa.string()))
    )
    return lowercased.runs(_get_letter_classifier().of_bytes(lowercased))


@cache
def _get_letter_classifier() -> CharacterClassifier:
    return CharacterClassifier(
        lambda character: unicodedata.category(character).startswith("L")
    )


class _Features(NamedTuple):
    """Hashed features. `codes` maps tokens to distinct words; `owners` maps features to them."""

    codes: np.ndarray
    owners: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class WordCrf:
    """A CRF that labels each word with a language.

    `weights` has one row per label. `entries` holds the value for each word in `lexicon`, followed
    by a default for out-of-vocabulary words.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: HashIndex
    entries: np.ndarray

    @classmethod
    def fit(cls, excerpts: pa.Array, labels: np.ndarray, label_count: int) -> Self:
        """Train on single-label excerpts by maximising the conditional likelihood with AdaGrad.

        Each step concatenates random excerpts into code-switched sequences. This provides
        word-level labels even though only whole documents were labelled.
        """
        model = cls(
            np.zeros((label_count, 1 << FEATURE_BITS), np.float32),
            np.zeros((label_count, label_count), np.float32),
            *_build_lexicon(extract_words(Texts.of(excerpts)), labels, label_count),
        )
        accumulators = np.ones_like(model.weights), np.ones_like(model.transitions)
        rng = np.random.default_rng(0)
        for _ in range(max(_MIN_STEPS, len(excerpts) // _EXCERPTS_PER_STEP)):
            batch_idx = rng.integers(len(excerpts), size=_EXCERPTS_PER_STEP)
            words = extract_words(Texts.of(excerpts.take(batch_idx)))
            model._step(
                words,
                labels[batch_idx][offsets_to_parent_indices(words.offsets)],
                *accumulators,
            )
        return model

    def marginals(self, words: Spans) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole text."""
        potentials = self._potentials(self._features(words))
        forward, backward = forward_backward(
            potentials, np.exp(self.transitions), words.offsets
        )
        forward *= backward
        return _normalise_rows(forward)

    def _features(self, words: Spans) -> _Features:
        hashes = words.hashes()
        codes, unique_idx = distinct(hashes)
        starts = words.starts[unique_idx]
        lengths = words.lengths[unique_idx]
        hashes = hashes[unique_idx]
        features = [hashes, self.entries[self.lexicon.find(hashes)]]
        for size in _AFFIX_BYTES:
            affix_lengths = np.minimum(lengths, size)
            features.append(hash_bytes(words.texts, starts, affix_lengths))
            features.append(
                hash_bytes(words.texts, starts + lengths - affix_lengths, affix_lengths)
            )
        word_ids = [np.arange(len(unique_idx))] * len(features)
        for size in _NGRAM_BYTES:
            counts = (lengths - size + 1).clip(0)
            features.append(
                words.texts.longs[ranges(starts, counts)] & (1 << 8 * size) - 1
            )
            word_ids.append(offsets_to_parent_indices(lengths_to_offsets(counts)))
        hashed = [
            chain(values, kind) >> 64 - FEATURE_BITS
            for kind, values in enumerate(features)
        ]
        return _Features(
            codes, np.concatenate(word_ids), np.concatenate(hashed).view(np.int64)
        )

    def _potentials(self, batch: _Features) -> np.ndarray:
        scores = np.stack(
            [np.bincount(batch.owners, row[batch.features]) for row in self.weights]
        )
        potentials = np.exp(scores - scores.max(axis=0)).T
        return np.ascontiguousarray(potentials.clip(1e-12), np.float32).take(
            batch.codes, axis=0
        )

    def _step(
        self,
        words: Spans,
        labels: np.ndarray,
        weight_accum: np.ndarray,
        transition_accum: np.ndarray,
    ) -> None:
        """Apply one AdaGrad update in place. The gradient is observed minus expected counts."""
        chain_offsets = words.offsets[::_EXCERPTS_PER_CHAIN]
        features = self._features(words)
        exp_transitions = np.exp(self.transitions)
        potentials = self._potentials(features)
        forward, backward = forward_backward(potentials, exp_transitions, chain_offsets)
        observed = np.eye(len(exp_transitions), dtype=np.float32)[labels]

        inverse_idx, unique_idx = distinct(features.features)
        active_features = features.features[unique_idx]
        for label, residual in enumerate(
            (observed - _normalise_rows(forward * backward)).T
        ):
            gradient = np.bincount(
                inverse_idx, np.bincount(features.codes, residual)[features.owners]
            )
            weight_accum[label, active_features] += gradient**2
            learning_rates = (
                _LEARNING_RATE / weight_accum[label, active_features] ** 0.5
            )
            self.weights[label, active_features] += learning_rates * gradient

        next_idx = np.setdiff1d(np.arange(len(labels)), chain_offsets)
        alpha = forward[next_idx - 1]
        weighted_beta = (potentials * backward)[next_idx]
        weighted_beta /= (alpha @ exp_transitions * weighted_beta).sum(
            axis=1, keepdims=True
        )
        gradient = (
            observed[next_idx - 1].T @ observed[next_idx]
            - alpha.T @ weighted_beta * exp_transitions
        )
        transition_accum += gradient**2
        self.transitions[:] += _TRANSITION_RATE * gradient / transition_accum**0.5


def forward_backward(
    potentials: np.ndarray, exp_transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute forward and backward messages for a batch of chains, up to a per-row scale factor.

    The chains are packed in time-major order, longest first, so each time step is one small matrix
    product.
    """
    lengths = np.diff(offsets)
    chain_ids = offsets_to_parent_indices(offsets)
    ranks = np.argsort(np.argsort(-lengths))
    time_steps = np.arange(len(chain_ids)) - offsets[chain_ids]
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_idx = step_offsets[time_steps] + ranks[chain_ids]
    packed = np.empty_like(potentials)
    packed[packed_idx] = potentials

    forward = packed.copy()
    backward = np.ones_like(packed)
    ones = np.ones_like(exp_transitions)
    bounds = step_offsets.tolist()
    step_pairs = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]
    for prev_step, next_step in step_pairs:
        message = forward[prev_step]
        forward[next_step] *= message.dot(exp_transitions) / message.dot(ones)
    for prev_step, next_step in reversed(step_pairs):
        message = backward[next_step] * packed[next_step]
        backward[prev_step] = message.dot(exp_transitions.T) / message.dot(ones)
    return forward.take(packed_idx, axis=0), backward.take(packed_idx, axis=0)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))


def _build_lexicon(
    words: Spans, labels: np.ndarray, label_count: int
) -> tuple[HashIndex, np.ndarray]:
    """Map each common word to its dominant label and whether it meets the purity threshold."""
    hashes, codes, totals = np.unique(
        words.hashes(), return_inverse=True, return_counts=True
    )
    is_common = totals >= _LEXICON_MIN_OCCURRENCES
    rows = is_common.cumsum()[codes] - 1
    columns = labels[offsets_to_parent_indices(words.offsets)]
    counts = np.zeros((np.count_nonzero(is_common), label_count))
    np.add.at(counts, (rows[is_common[codes]], columns[is_common[codes]]), 1)
    frequencies = counts / np.bincount(columns, minlength=label_count).clip(1)
    is_pure = frequencies.max(axis=1) >= _LEXICON_PURITY * frequencies.sum(axis=1)
    entries = np.append(1 + 2 * frequencies.argmax(axis=1) + is_pure, 0)
    return HashIndex.of_sorted(hashes[is_common]), entries.astype(np.uint64)
