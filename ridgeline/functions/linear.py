"""Softmax-regression arithmetic on NumPy blocks, used inside Spark tasks.

Parameters are one flat float64 vector: the 784 x 10 weight matrix in row-major order
(index ``10 * f + k`` weighs feature ``f`` for class ``k``), then the 10 biases. Losses use
log-sum-exp in double precision, so a huge logit gap gives a finite loss. Ties in the
arg-max go to the lowest class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

N_FEATURES = 784
N_CLASSES = 10
N_PARAMS = N_FEATURES * N_CLASSES + N_CLASSES


def pixel_matrix(column: pa.Array, width: int = N_FEATURES) -> np.ndarray:
    """An Arrow list column of pixel values as an ``(n, width)`` float64 matrix in 0..1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, width).astype(np.float64) / 255.0


def pixel_bytes(column: pa.Array, width: int = N_FEATURES) -> np.ndarray:
    """An Arrow list column of pixel values 0-255 as an ``(n, width)`` matrix of bytes."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, width).astype(np.uint8)


def split_params(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return theta[: N_FEATURES * N_CLASSES].reshape(N_FEATURES, N_CLASSES), theta[N_FEATURES * N_CLASSES:]


def logits(x: np.ndarray, theta: np.ndarray) -> np.ndarray:
    w, b = split_params(theta)
    return x @ w + b


def log_softmax(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row-wise log-probabilities and log-sum-exp, without overflow."""
    m = z.max(axis=1, keepdims=True)
    lse = m + np.log(np.exp(z - m).sum(axis=1, keepdims=True))
    return z - lse, lse[:, 0]


def first_argmax(z: np.ndarray) -> np.ndarray:
    """Index of the largest value per row; ``np.argmax`` already returns the first."""
    return np.argmax(z, axis=1)


def row_losses(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    logp, _ = log_softmax(z)
    return -logp[np.arange(len(y)), y]


def gradient_sum(x: np.ndarray, y: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, float]:
    """Sum over rows of the loss gradient (flat, like ``theta``) and the summed loss."""
    z = logits(x, theta)
    logp, _ = log_softmax(z)
    rows = np.arange(len(y))
    loss = float(-logp[rows, y].sum())
    d = np.exp(logp)
    d[rows, y] -= 1.0
    return np.concatenate([(x.T @ d).ravel(), d.sum(axis=0)]), loss


def shard_mean_gradient(theta: np.ndarray, x: np.ndarray, y: np.ndarray,
                        shard: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient of one synchronous data-parallel step, and the mean loss before it.

    The size-weighted mean of the shards' mean gradients, sum_s n_s * g_s / sum_s n_s,
    is the mean of the per-row gradients over all of the step's rows, so it is computed
    with one matrix product over all rows whatever the sharding.
    """
    g, loss = gradient_sum(x, y, theta)
    return g / len(y), loss / len(y)
