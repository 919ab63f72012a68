"""A small character-level CNN that classifies a candidate secret from its value and context."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from flockwise.kernels.ragged import row_sums
from flockwise.llm.kernels.secret_patterns import CONTEXT_CHARS, Finding

# A window holds the leading context, up to this many characters of the value, and some trailing context.
_VALUE_CHARS = 40
_AFTER_CHARS = 12
_WINDOW_CHARS = CONTEXT_CHARS + _VALUE_CHARS + _AFTER_CHARS
_KERNEL_CHARS = 5
_EMBEDDING_DIM = 16
_N_FILTERS = 40
_BATCH_SIZE = 64
_OTHER_CHAR = 127
# The first embedding dimensions are initialized as indicators for these character classes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "aeiouAEIOU",
)
_BEFORE, _VALUE, _AFTER = np.split(
    np.arange(_WINDOW_CHARS), [CONTEXT_CHARS, CONTEXT_CHARS + _VALUE_CHARS]
)


class Network(NamedTuple):
    """A CNN with an embedding, a convolution with ReLU, per-region pooling and a linear output layer."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Network:
        embedding = rng.normal(0, 0.4, (128, _EMBEDDING_DIM))[
            [ord(chr(code).lower()) for code in range(128)]
        ]
        embedding[:, : len(_CHAR_CLASSES)] = [
            [chr(code) in char_class for char_class in _CHAR_CLASSES]
            for code in range(128)
        ]
        kernel = rng.normal(
            0,
            (_KERNEL_CHARS * _EMBEDDING_DIM) ** -0.5,
            (_EMBEDDING_DIM * _KERNEL_CHARS, _N_FILTERS),
        )
        params = (
            embedding,
            kernel,
            np.zeros(_N_FILTERS),
            rng.normal(0, 0.1, (3, _N_FILTERS)),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return one logit per finding, averaged over its windows when a long value needs several."""
        windows, counts = encode_windows(findings)
        batch_logits = [
            self.forward(batch)[0]
            for batch in np.array_split(windows, len(windows) // 512 + 1)
        ]
        return row_sums(np.concatenate(batch_logits), counts, np.float64) / counts

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the logit of each window and the intermediate values needed by :meth:`gradients`."""
        embedded = self.embedding[_pad_windows(windows)]
        # One small matmul per window keeps BLAS from spawning threads on cores that are already busy.
        patches = sliding_window_view(embedded, _KERNEL_CHARS, axis=1).swapaxes(2, 3)
        patches = np.ascontiguousarray(patches).reshape(
            *windows.shape, len(self.kernel)
        )
        activations = np.maximum(patches @ self.kernel + self.kernel_bias, 0)
        # Max-pool the context regions and mean-pool the value.
        value_weights = (windows[:, _VALUE, None] > 0).astype(np.float32)
        value_weights /= np.maximum(value_weights.sum(axis=1, keepdims=True), 1)
        value_mean = (activations[:, _VALUE] * value_weights).sum(axis=1)
        regions = (
            activations[:, _BEFORE].max(axis=1),
            value_mean,
            activations[:, _AFTER].max(axis=1),
        )
        pooled = np.stack(regions, axis=1)
        return (
            (pooled * self.output).sum(axis=(1, 2)) + self.output_bias,
            patches,
            activations,
            value_weights,
            pooled,
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Return the gradient of the mean logistic loss for each parameter, as a :class:`Network`."""
        logits, patches, activations, value_weights, pooled = self.forward(windows)
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(
            activations.dtype
        )[:, None, None]
        grad_pooled = grad_logits * self.output
        grad_activations = np.zeros_like(activations)
        grad_activations[:, _VALUE] = grad_pooled[:, 1:2] * value_weights
        for region, positions in ((0, _BEFORE), (2, _AFTER)):
            max_positions = positions[
                activations[:, positions].argmax(axis=1, keepdims=True)
            ]
            np.put_along_axis(
                grad_activations,
                max_positions,
                grad_pooled[:, region : region + 1],
                axis=1,
            )
        grad_conv = grad_activations * (activations > 0)
        grad_patches = (grad_conv @ self.kernel.T).reshape(
            *windows.shape, _KERNEL_CHARS, _EMBEDDING_DIM
        )
        codes = _pad_windows(windows)
        grad_embedded = np.zeros((*codes.shape, _EMBEDDING_DIM), activations.dtype)
        for shift in range(_KERNEL_CHARS):
            grad_embedded[:, shift : shift + _WINDOW_CHARS] += grad_patches[:, :, shift]
        grad_by_code = [
            np.bincount(codes.ravel(), column, 128)
            for column in grad_embedded.reshape(-1, _EMBEDDING_DIM).T
        ]
        grad_kernel = (patches.mT @ grad_conv).sum(axis=0)
        grad_output = (grad_logits * pooled).sum(axis=0)
        return Network(
            np.transpose(grad_by_code),
            grad_kernel,
            grad_conv.sum(axis=(0, 1)),
            grad_output,
            grad_logits.sum(axis=(0, 1)),
        )


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling coefficients and a decision threshold for each kind of secret."""

    network: Network
    slope: float
    intercept: float
    thresholds: dict[str, float]
    other_threshold: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return sigmoid(self.slope * self.network.logits(findings) + self.intercept)

    def threshold(self, kind: str) -> float:
        return self.thresholds.get(kind, self.other_threshold)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def encode_windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return the character codes of windows that fully cover each value, and the window count per finding."""
    windows, counts = [], []
    for _, before, value, after in findings:
        before = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, "\0")
        after = after[:_AFTER_CHARS].ljust(_AFTER_CHARS, "\0")
        last_start = max(len(value) - _VALUE_CHARS, 0)
        starts = [*range(0, last_start, _VALUE_CHARS), last_start]
        windows += [
            before
            + value[start : start + _VALUE_CHARS].ljust(_VALUE_CHARS, "\0")
            + after
            for start in starts
        ]
        counts.append(len(starts))
    codes = np.minimum(
        np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32), _OTHER_CHAR
    )
    return codes.astype(np.uint8).reshape(-1, _WINDOW_CHARS), np.array(counts, np.int64)


def fit(
    findings: Sequence[Finding],
    labels: np.ndarray,
    recall: float,
    steps: int,
    seed: int,
) -> SecretModel:
    """Train on a stratified 75% split, then calibrate and choose thresholds on the holdout set."""
    rng = np.random.default_rng(seed)
    is_holdout = np.zeros(len(labels), bool)
    for label in (False, True):
        is_holdout[rng.permutation(np.flatnonzero(labels == label))[::4]] = True
    training, holdout = (
        [findings[i] for i in np.flatnonzero(mask)]
        for mask in (~is_holdout, is_holdout)
    )
    network = _train(training, labels[~is_holdout], steps, rng)

    logits = network.logits(holdout)
    is_secret = labels[is_holdout]
    slope, intercept = _fit_platt_scaling(logits, is_secret)
    secret_probs = sigmoid(slope * logits + intercept)[is_secret]
    kinds = np.array([finding.kind for finding in holdout])[is_secret]
    thresholds = {
        str(kind): _threshold_for_recall(secret_probs[kinds == kind], recall)
        for kind in np.unique(kinds)
    }
    return SecretModel(
        network,
        slope,
        intercept,
        thresholds,
        _threshold_for_recall(secret_probs, recall),
    )


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    return np.pad(windows, ((0, 0), (_KERNEL_CHARS // 2,) * 2))


def _train(
    findings: Sequence[Finding],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Network:
    """Train with Adam and linear learning rate decay. Each step samples a batch of findings, one window from each."""
    windows, counts = encode_windows(findings)
    window_offsets = counts.cumsum() - counts
    network = Network.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        indices = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = network.gradients(
            windows[window_offsets[indices] + rng.integers(counts[indices])],
            labels[indices],
        )
        learning_rate = (
            0.02
            * (1 - (step - 1) / steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels, using Newton's method with step halving."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs, coefs = np.column_stack([logits, np.ones(len(logits))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return float(
            (np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)).sum()
        )

    for _ in range(30):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        coefs = min((coefs - step / 2**halvings for halvings in range(6)), key=loss)
    return float(coefs[0]), float(coefs[1])


def _threshold_for_recall(secret_probs: np.ndarray, recall: float) -> float:
    """Return a threshold of 0.5, or lower if needed to reach ``recall`` on secrets with these probabilities."""
    max_false_negatives = max(math.floor((1 - recall) * (len(secret_probs) + 1)) - 1, 0)
    return min(float(np.sort(secret_probs)[max_false_negatives]), 0.5)
