"""Heuristic labelling functions for text quality, and a label model that estimates their reliability."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import cached_property

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import group_sums, hash64, concat_ranges, find_run_offsets
from spokehouse.llm.words import Words

JUNK, CLEAN, ABSTAIN = 0, 1, 2
# Ratios are unreliable on shorter texts, so all labelling functions abstain on them.
MIN_WORDS = 20


class ByteClass(IntFlag):
    """Character class of a byte. Non-ASCII bytes count as lowercase letters."""

    SMALL = auto()
    CAPITAL = auto()
    DIGIT = auto()
    PUNCTUATION = auto()
    SYMBOL = auto()


_ASCII_BYTE_CLASSES = {
    string.ascii_lowercase: ByteClass.SMALL,
    string.ascii_uppercase: ByteClass.CAPITAL,
    string.digits: ByteClass.DIGIT,
    ".,;:?'\"()-": ByteClass.PUNCTUATION,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for characters, byte_class in _ASCII_BYTE_CLASSES.items()
            if chr(byte) in characters
        ),
        ByteClass.SYMBOL,
    )
    for byte in range(128)
) + bytes([ByteClass.SMALL] * 128)


class TextStats(Words):
    """The words of a batch of texts, with the features used by the labelling functions and the scorer."""

    @cached_property
    def byte_kinds(self) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)

    @cached_property
    def kinds(self) -> np.ndarray:
        """Bitmask of the byte classes present in each word."""
        word_bounds = np.column_stack([self.starts, self.ends]).ravel()
        return np.bitwise_or.reduceat(
            np.append(self.byte_kinds, np.uint8(0)), word_bounds
        )[::2]

    @cached_property
    def stutters(self) -> np.ndarray:
        """Whether each word repeats the previous word in the same text."""
        word_keys = self._within_text(self.hashes, self.texts)
        return np.append(False, word_keys[1:] == word_keys[:-1])[: len(word_keys)]

    @cached_property
    def echoes(self) -> np.ndarray:
        """Whether each word starts a trigram that occurs earlier in the same text."""
        trigram_starts = concat_ranges(self.bounds[:-1], np.maximum(self.counts - 2, 0))
        trigram_keys = self._within_text(
            self.hash_runs(trigram_starts, 3), self.texts[trigram_starts]
        )
        order = np.argsort(trigram_keys)
        is_repeat = np.zeros(len(self.starts), bool)
        is_repeat[trigram_starts] = True
        is_repeat[
            np.minimum.reduceat(
                trigram_starts[order], find_run_offsets(trigram_keys[order])[:-1]
            )
        ] = False
        return is_repeat

    def has(self, byte_classes: ByteClass) -> np.ndarray:
        return self.kinds & int(byte_classes) > 0

    def word_share(self, word_mask: np.ndarray) -> np.ndarray:
        return group_sums(word_mask, self.bounds) / np.maximum(self.counts, 1)

    def byte_share(self, byte_class: ByteClass) -> np.ndarray:
        """Return the fraction of each text's non-whitespace bytes that belong to ``byte_class``."""
        positions = np.flatnonzero(
            (self.byte_kinds == int(byte_class)) & (self.data > 0x20)
        )
        sizes = group_sums(self.ends - self.starts, self.bounds)
        return np.diff(np.searchsorted(positions, self.byte_bounds)) / np.maximum(
            sizes, 1
        )

    def commonest_word_share(self) -> np.ndarray:
        text_word_keys, counts = np.unique(
            self.texts << 40 | (self.hashes >> 24).view(np.int64), return_counts=True
        )
        max_counts = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_counts, text_word_keys >> 40, counts)
        return max_counts / np.maximum(self.counts, 1)

    @staticmethod
    def _within_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        return hashes + hash64(text_indices)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes clean if a text's ``share`` is below ``clean_below``, junk if above ``junk_above``, else abstains."""

    name: str
    clean_below: float
    junk_above: float
    share: Callable[[TextStats], np.ndarray]

    def votes(self, stats: TextStats) -> np.ndarray:
        ratio = self.share(stats)
        conditions = [
            stats.counts < MIN_WORDS,
            ratio > self.junk_above,
            ratio < self.clean_below,
        ]
        return np.select(conditions, [ABSTAIN, JUNK, CLEAN], ABSTAIN).astype(np.int8)


_LETTER_MASK = ByteClass.SMALL | ByteClass.CAPITAL

LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", 0.02, 0.08, lambda stats: stats.byte_share(ByteClass.SYMBOL)
    ),
    LabellingFunction(
        "words_with_symbols",
        0.1,
        0.25,
        lambda stats: stats.word_share(stats.has(ByteClass.SYMBOL)),
    ),
    LabellingFunction(
        "words_without_letters",
        0.1,
        0.3,
        lambda stats: stats.word_share(~stats.has(_LETTER_MASK)),
    ),
    LabellingFunction(
        "digits", 0.1, 0.4, lambda stats: stats.byte_share(ByteClass.DIGIT)
    ),
    LabellingFunction(
        "capitals", 0.15, 0.4, lambda stats: stats.byte_share(ByteClass.CAPITAL)
    ),
    LabellingFunction(
        "words_without_small_letters",
        0.2,
        0.4,
        lambda stats: stats.word_share(~stats.has(ByteClass.SMALL)),
    ),
    LabellingFunction(
        "stuttered_words", 0.05, 0.25, lambda stats: stats.word_share(stats.stutters)
    ),
    LabellingFunction(
        "repeated_phrases", 0.2, 0.35, lambda stats: stats.word_share(stats.echoes)
    ),
    LabellingFunction("commonest_word", 0.12, 0.25, TextStats.commonest_word_share),
)


def build_label_matrix(
    texts: pa.Array, labelling_functions: tuple[LabellingFunction, ...]
) -> np.ndarray:
    """Return a matrix of votes with one row per text and one column per labelling function."""
    stats = TextStats(texts)
    return np.column_stack([lf.votes(stats) for lf in labelling_functions])


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote probabilities, as ``confusion[class, labelling function, vote]``.

    Abstentions are not treated as evidence for either class.
    """

    shares: np.ndarray
    confusion: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_steps: int = 200
    ) -> "LabelModel":
        """Fit the model with Dawid-Skene expectation-maximisation on distinct vote rows and their counts.

        A text is initially labelled junk if at least two labelling functions vote junk.
        """
        p_clean = np.where((votes == JUNK).sum(axis=1) < 2, 1.0, 0.0)
        # An extra pseudocount of 0.5 on correct votes keeps the classes distinct when one has no examples.
        pseudocounts = 0.05 + 0.5 * np.eye(2)[:, None, :]
        for _ in range(max_steps):
            class_counts = counts * np.stack([1 - p_clean, p_clean])
            vote_counts = (
                np.einsum("cr,rlv->clv", class_counts, _one_hot_votes(votes))
                + pseudocounts
            )
            priors = (class_counts.sum(axis=1) + 0.5) / (counts.sum() + 1)
            model = cls(priors, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            prev_p_clean = p_clean
            p_clean = model.posterior(votes)
            if np.allclose(prev_p_clean, p_clean, atol=1e-6):
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function when it does not abstain."""
        joint = self.shares[:, None, None] * self.confusion
        return (joint[JUNK, :, JUNK] + joint[CLEAN, :, CLEAN]) / joint.sum(axis=(0, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is clean, for each row of votes."""
        log_likelihood = np.einsum(
            "clv,rlv->cr", np.log(self.confusion), _one_hot_votes(votes)
        )
        log_junk, log_clean = np.log(self.shares)[:, None] + log_likelihood
        return sigmoid(log_clean - log_junk)


def _one_hot_votes(votes: np.ndarray) -> np.ndarray:
    return votes[:, :, None] == (JUNK, CLEAN)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
