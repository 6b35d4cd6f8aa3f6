"""A linear-chain conditional random field over words, in numpy.

Every word contributes hashed features: its affixes, its character n-grams and itself (the
lexicon). Their weights give one score per language; learned transition weights say how readily
the text switches from one language to another between neighbouring words.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

FEATURE_BITS = 18


def word_features(word: bytes) -> list[int]:
    """Hashed feature numbers of one word: prefixes, suffixes, byte trigrams and the whole word."""
    mask = (1 << FEATURE_BITS) - 1
    edged = b"^" + word + b"$"
    found = [crc32(word, 7) & mask]
    for size in (2, 3, 4):
        found.append(crc32(edged[:size], 11) & mask)
        found.append(crc32(edged[-size:], 13) & mask)
    found.extend(crc32(edged[i : i + 3], 17) & mask for i in range(len(edged) - 2))
    return found


def _feature_lists(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words' feature numbers end to end, and where each word's begin."""
    lists = [word_features(w) for w in words]
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter((f for found in lists for f in found), np.int64, int(sizes.sum()))
    return flat, np.cumsum(sizes) - sizes


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, switching: np.ndarray, pairs: np.ndarray | None = None
) -> np.ndarray:
    """Each word's probability of each label, given its whole sequence.

    ``potentials`` holds the words of all sequences end to end; ``lengths`` says how many belong to
    each (zero allowed). All sequences advance together, one word per step. Expected label pairs of
    neighbours are added to ``pairs`` when given.
    """
    posterior = np.empty_like(potentials)
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    live = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest + 1), side="right")
    state = np.ones((len(lengths), potentials.shape[1]), potentials.dtype)
    for t in range(longest):
        at = starts[: live[t]] + t
        state = state[: live[t]] @ switching if t else state[: live[t]]
        state = state * potentials[at]
        state /= state.sum(axis=1, keepdims=True)
        posterior[at] = state
    later = np.ones((len(lengths), potentials.shape[1]), potentials.dtype)
    for t in range(longest - 2, -1, -1):
        k = live[t + 1]
        at = starts[:k] + t
        ahead = potentials[at + 1] * later[:k]
        if pairs is not None:
            joint = posterior[at][:, :, None] * switching * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        ahead = ahead @ switching.T
        later[:k] = ahead / ahead.sum(axis=1, keepdims=True)
        posterior[at] *= later[:k]
    return posterior / posterior.sum(axis=1, keepdims=True)


def mixed_sequences(documents: list[list[bytes]], labels: list[int], span: int, length: int, seed: int):
    """Training sequences that switch language: spans of all documents, shuffled and laid end to end."""
    spans = [
        (words[i : i + span], label)
        for words, label in zip(documents, labels, strict=True)
        for i in range(0, len(words), span)
    ]
    order = np.random.default_rng(seed).permutation(len(spans))
    words = [w for i in order for w in spans[i][0]]
    truth = np.repeat([spans[i][1] for i in order], [len(spans[i][0]) for i in order]).astype(np.int64)
    lengths = np.full(-(-len(words) // length), length)
    if len(words) % length:
        lengths[-1] = len(words) % length
    return words, truth, lengths


def fit(
    documents: list[list[bytes]], labels: list[int], n_labels: int, epochs: int = 10, rate: float = 0.5,
    decay: float = 1e-3, span: int = 32, length: int = 64, seed: int = 5,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights (features x labels) and transition weights (labels x labels)."""
    weights = np.zeros((1 << FEATURE_BITS, n_labels), np.float32)
    switching = np.zeros((n_labels, n_labels), np.float32)
    words, truth, lengths = mixed_sequences(documents, labels, span, length, seed)
    if not words:
        return weights, switching
    numbers: dict[bytes, int] = {}
    inverse = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    flat, starts = _feature_lists(list(numbers))
    sizes = np.diff(np.append(starts, len(flat)))
    same = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.flatnonzero(same[1:] == same[:-1])
    observed = np.zeros((n_labels, n_labels))
    np.add.at(observed, (truth[inside], truth[inside + 1]), 1)
    seen, seen_pairs = np.full_like(weights, 1e-6), np.full_like(switching, 1e-6)
    for _ in range(epochs):
        scores = np.add.reduceat(weights[flat], starts, axis=0)
        pairs = np.zeros((n_labels, n_labels))
        wrong = forward_backward(_potentials(scores)[inverse], lengths, np.exp(switching), pairs)
        wrong[np.arange(len(truth)), truth] -= 1
        for label in range(n_labels):
            by_word = np.bincount(inverse, wrong[:, label], len(numbers))
            slope = np.bincount(flat, np.repeat(by_word, sizes), len(weights)) / len(words)
            slope += decay / len(words) * weights[:, label]
            seen[:, label] += slope**2
            weights[:, label] -= rate * slope / np.sqrt(seen[:, label])
        slope = (pairs - observed) / len(words)
        seen_pairs += slope**2
        switching -= rate * slope / np.sqrt(seen_pairs)
    return weights, switching


class WordScorer:
    """Language scores of words, computed once per distinct word and kept up to a fixed count."""

    def __init__(self, weights: np.ndarray, kept_words: int = 400_000):
        self.weights, self.kept_words = weights, kept_words
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.table = np.empty((1 << 14, self.weights.shape[1]), np.float32)

    def potentials(self, words: list[bytes]) -> np.ndarray:
        fresh = list(set(words).difference(self.rows))
        if len(self.rows) + len(fresh) > self.kept_words:
            self._forget()
            fresh = list(set(words))
        if fresh:
            first, last = len(self.rows), len(self.rows) + len(fresh)
            if last > len(self.table):
                self.table = np.concatenate([self.table[:first], np.empty((last, self.table.shape[1]), np.float32)])
            flat, starts = _feature_lists(fresh)
            self.table[first:last] = _potentials(np.add.reduceat(self.weights[flat], starts, axis=0))
            self.rows.update(zip(fresh, range(first, last), strict=True))
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]
