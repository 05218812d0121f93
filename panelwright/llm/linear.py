"""Hashed n-gram features, and linear models fitted to a sample of them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelwright.llm.texts import (
    TokenizedTexts,
    run_start_mask,
    iter_chunks,
    ngram_hashes,
    offsets,
)

# An occurrence is packed into 32 bits: the text's index in its chunk in the high bits, the feature in the low bits.
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# Maps each example's margin times its label (+1 or -1) to its loss and the derivative of that loss.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logistic_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, -agreement), -sigmoid(-agreement)


def squared_hinge_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hinge = np.maximum(1 - agreement, 0)
    return hinge**2, -2 * hinge


def character_ngrams(texts: list[bytes], widths: Iterable[int]) -> Iterator[np.ndarray]:
    """Yield the packed occurrences of UTF-8 byte n-grams for each width. Widths must be at most four bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in texts],
    )
    ngrams, current_width = data.astype(np.uint32), 1
    for width in sorted(widths):
        for offset in range(current_width, width):
            ngrams = ngrams[:-1] << 8 | data[offset:]
        current_width = width
        occurrences = (ngrams * np.uint32(0x9E3779B1)) >> (
            32 - FEATURE_BITS
        ) | text_bits[: len(ngrams)]
        yield occurrences[text_bits[: len(ngrams)] == text_bits[width - 1 :]]


def word_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, widths: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield the packed occurrences of word n-grams for each width."""
    for width in widths:
        text_indices, starts = words.windows(width)
        feature_indices = ngram_hashes(hashes, width)[starts] >> (64 - FEATURE_BITS)
        yield text_indices.astype(np.uint32) << FEATURE_BITS | feature_indices.astype(
            np.uint32
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """A CSR-style sparse matrix with one L2-normalised row per text. ``sizes`` holds each row's entry count."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(cls, occurrences: Iterable[np.ndarray], num_texts: int) -> FeatureMatrix:
        """Build a matrix whose entries are the square root of each feature's relative frequency in its text."""
        packed = np.sort(np.concatenate(list(occurrences)))
        run_starts = np.flatnonzero(run_start_mask(packed))
        row_bounds = np.searchsorted(
            packed[run_starts],
            np.arange(num_texts + 1, dtype=np.uint32) << FEATURE_BITS,
        )
        run_bounds = np.append(run_starts, len(packed))
        totals = np.repeat(
            np.diff(run_bounds[row_bounds]).astype(np.float32), np.diff(row_bounds)
        )
        return cls(
            np.diff(row_bounds),
            packed[run_starts] & (NUM_FEATURES - 1),
            np.sqrt(np.diff(run_bounds).astype(np.float32) / totals),
        )

    @classmethod
    def of_all(
        cls, texts: pa.Array, extract: Callable[[list[bytes]], FeatureMatrix]
    ) -> FeatureMatrix:
        parts = [extract(chunk) for _, chunk in iter_chunks(texts)] or [extract([])]
        return cls(
            *map(
                np.concatenate,
                zip(*((part.sizes, part.columns, part.values) for part in parts)),
            )
        )

    def take(self, row_mask: np.ndarray) -> FeatureMatrix:
        entry_mask = np.repeat(row_mask, self.sizes)
        return FeatureMatrix(
            self.sizes[row_mask], self.columns[entry_mask], self.values[entry_mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        terms = weights.astype(np.float32, copy=False).take(self.columns) * self.values
        products[is_nonempty] = np.add.reduceat(
            terms, offsets(self.sizes)[:-1][is_nonempty]
        )
        return products

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, num_columns
        )


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: FeatureMatrix,
        is_positive: np.ndarray,
        loss: Loss,
        penalty: float,
    ) -> LinearModel:
        """Minimise the total loss plus ``penalty`` times half the squared L2 norm of the weights and bias."""
        signs = np.where(is_positive, 1.0, -1.0)
        is_active = np.bincount(features.columns, minlength=NUM_FEATURES) > 0
        compact = FeatureMatrix(
            features.sizes,
            (np.cumsum(is_active) - 1)[features.columns],
            features.values,
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            losses, derivatives = loss(signs * (compact.times(params) + params[-1]))
            gradient = np.append(
                compact.transposed_times(signs * derivatives, len(params) - 1),
                signs @ derivatives,
            )
            return (
                losses.sum() + penalty / 2 * _dot(params, params),
                gradient + penalty * params,
            )

        solution = _minimise_lbfgs(objective, np.zeros(is_active.sum() + 1))
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[is_active] = solution[:-1]
        return cls(weights, float(solution[-1]))

    def margins(self, features: FeatureMatrix) -> np.ndarray:
        return features.times(self.weights) + self.bias


@dataclass(frozen=True)
class Calibration:
    """Platt scaling from a few raw scores per text to a probability (Platt, "Probabilistic Outputs for Support Vector
    Machines", 1999). It must be fitted on scores of texts held out from the scoring model's training set.
    """

    coefficients: np.ndarray
    loss: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
    ) -> Calibration:
        """Fit with label smoothing, so that the coefficients stay finite even if the classes are separable."""
        inputs = np.column_stack([scores, np.ones(len(scores))])
        targets = np.where(
            is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
        )
        weights = weights * len(weights) / max(weights.sum(), 1)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            margins = inputs @ params
            losses = np.logaddexp(0, margins) - targets * margins
            gradient = inputs.T @ (weights * (sigmoid(margins) - targets))
            return weights @ losses + 0.005 * params @ params, gradient + 0.01 * params

        solution = _minimise_lbfgs(
            objective, np.zeros(inputs.shape[1]), steps=200, tolerance=1e-9
        )
        return cls(solution, float(objective(solution)[0]))

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(
            (np.column_stack([scores, np.ones(len(scores))]) * self.coefficients).sum(
                axis=1
            )
        )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left, right))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int = 40,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimise a strictly convex objective using limited-memory BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=6)
    scale = 1 / max(_dot(gradient, gradient) ** 0.5, 1)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(param_delta, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for param_delta, grad_delta, curvature in history:
            direction += (
                alphas.pop() - _dot(grad_delta, direction) / curvature
            ) * param_delta

        expected_decrease = -_dot(gradient, direction)
        if expected_decrease <= 1e-12 or (
            history and expected_decrease <= tolerance * value
        ):
            break
        while (trial := objective(params + direction))[
            0
        ] > value - 1e-4 * expected_decrease and expected_decrease > 1e-12:
            direction = direction / 2
            expected_decrease = expected_decrease / 2
        grad_delta = trial[1] - gradient
        params, (value, gradient), curvature = (
            params + direction,
            trial,
            _dot(direction, grad_delta),
        )
        if curvature <= 0:
            break
        history.append((direction, grad_delta, curvature))
        scale = curvature / _dot(grad_delta, grad_delta)
    return params
