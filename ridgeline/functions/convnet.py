"""The small convolutional network (LeNet-style) on NumPy blocks, used inside Spark tasks.

Layers, on a 28x28x1 image scaled to 0..1:

* conv1: 5x5, 6 filters, stride 1, zero padding 2, tanh -> 28x28x6
* 2x2 average pool, stride 2 -> 14x14x6
* conv2: 5x5, 16 filters, no padding, tanh -> 10x10x16
* 5x5 average pool, stride 2, no padding (windows overlap) -> 3x3x16
* flatten in row, column, channel order -> 144
* dense 120 tanh, dense 84 tanh, dense 10 softmax

Convolutions are cross-correlations with kernels laid out (height, width, in, out); dense
kernels are (in, out). All parameters form one flat vector in the order of ``LAYOUT``,
each row-major over its shape (30,986 values).
"""

from __future__ import annotations

import numpy as np

from ridgeline.functions.linear import log_softmax

# Parameter names and shapes, in storage order.
LAYOUT = [
    ("conv1/kernel", (5, 5, 1, 6)), ("conv1/bias", (6,)),
    ("conv2/kernel", (5, 5, 6, 16)), ("conv2/bias", (16,)),
    ("dense1/kernel", (144, 120)), ("dense1/bias", (120,)),
    ("dense2/kernel", (120, 84)), ("dense2/bias", (84,)),
    ("dense3/kernel", (84, 10)), ("dense3/bias", (10,)),
]
SIZES = [int(np.prod(s)) for _, s in LAYOUT]
N_PARAMS = sum(SIZES)
OFFSETS = np.concatenate([[0], np.cumsum(SIZES)]).astype(int)
# Images computed together: their patches then fit the processor's cache.
TOGETHER = 8


def unpack(theta: np.ndarray) -> dict[str, np.ndarray]:
    return {name: theta[OFFSETS[i]:OFFSETS[i + 1]].reshape(shape)
            for i, (name, shape) in enumerate(LAYOUT)}


def pack(parts: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([parts[name].ravel() for name, _ in LAYOUT])


def glorot_uniform(seed: int) -> np.ndarray:
    """Glorot-uniform kernels and zero biases, from a seeded generator."""
    rng = np.random.default_rng(seed)
    parts = {}
    for name, shape in LAYOUT:
        if name.endswith("bias"):
            parts[name] = np.zeros(shape)
            continue
        if len(shape) == 4:
            receptive = shape[0] * shape[1]
            fan_in, fan_out = receptive * shape[2], receptive * shape[3]
        else:
            fan_in, fan_out = shape
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        parts[name] = rng.uniform(-limit, limit, size=shape)
    return pack(parts)


def _patches(x: np.ndarray, size: int) -> np.ndarray:
    """``(C, H, W, n)`` -> ``(5 * 5 * C, size * size * n)`` patches in (kh, kw, c) order."""
    out = np.empty((5, 5, x.shape[0], size, size, x.shape[3]))
    for i in range(5):
        for j in range(5):
            out[i, j] = x[:, i:i + size, j:j + size]
    return out.reshape(25 * x.shape[0], -1)


def forward(theta: np.ndarray, images: np.ndarray, keep: bool = False):
    """Logits for ``images`` of shape (n, 28, 28) in 0..1; with ``keep``, the activations.

    The convolutions keep the image as the last axis, so that patches are copied in long runs.
    """
    n = images.shape[0]
    if n > TOGETHER and not keep:
        return np.concatenate([forward(theta, images[i:i + TOGETHER]) for i in range(0, n, TOGETHER)])
    p = unpack(theta)
    x = np.zeros((1, 32, 32, n))
    x[0, 2:30, 2:30] = images.transpose(1, 2, 0)
    cols1 = _patches(x, 28)
    h1 = p["conv1/kernel"].reshape(25, 6).T @ cols1
    h1 += p["conv1/bias"][:, None]
    h1 = np.tanh(h1, out=h1).reshape(6, 28, 28, n)
    q1 = (h1[:, ::2, ::2] + h1[:, 1::2, ::2] + h1[:, ::2, 1::2] + h1[:, 1::2, 1::2]) / 4.0
    cols2 = _patches(q1, 10)
    h2 = p["conv2/kernel"].reshape(150, 16).T @ cols2
    h2 += p["conv2/bias"][:, None]
    h2 = np.tanh(h2, out=h2).reshape(16, 10, 10, n)
    rows = np.stack([h2[:, i:i + 5].sum(axis=1) for i in (0, 2, 4)])                        # 3,16,10,n
    q2 = np.stack([rows[:, :, j:j + 5].sum(axis=2) for j in (0, 2, 4)], axis=1) / 25.0      # 3,3,16,n
    flat = np.ascontiguousarray(q2.reshape(144, n).T)
    a1 = np.tanh(flat @ p["dense1/kernel"] + p["dense1/bias"])
    a2 = np.tanh(a1 @ p["dense2/kernel"] + p["dense2/bias"])
    z = a2 @ p["dense3/kernel"] + p["dense3/bias"]
    if not keep:
        return z
    return z, dict(cols1=cols1, h1=h1, cols2=cols2, h2=h2, flat=flat, a1=a1, a2=a2, p=p)


def gradient_sum(theta: np.ndarray, images: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Sum over rows of the gradient of ``-ln p_label`` (flat) and the summed loss."""
    n = images.shape[0]
    if n > TOGETHER:
        parts = [gradient_sum(theta, images[i:i + TOGETHER], labels[i:i + TOGETHER]) for i in range(0, n, TOGETHER)]
        return sum(g for g, _ in parts), sum(loss for _, loss in parts)
    z, a = forward(theta, images, keep=True)
    p = a["p"]
    logp, _ = log_softmax(z)
    rows = np.arange(n)
    loss = float(-logp[rows, labels].sum())
    dz = np.exp(logp)
    dz[rows, labels] -= 1.0
    g = {"dense3/kernel": a["a2"].T @ dz, "dense3/bias": dz.sum(axis=0)}
    d2 = (dz @ p["dense3/kernel"].T) * (1.0 - a["a2"] ** 2)
    g["dense2/kernel"] = a["a1"].T @ d2
    g["dense2/bias"] = d2.sum(axis=0)
    d1 = (d2 @ p["dense2/kernel"].T) * (1.0 - a["a1"] ** 2)
    g["dense1/kernel"] = a["flat"].T @ d1
    g["dense1/bias"] = d1.sum(axis=0)
    dq2 = (d1 @ p["dense1/kernel"].T).T.reshape(3, 3, 16, n) / 25.0
    dh2 = np.zeros((16, 10, 10, n))
    for i in range(3):
        for j in range(3):
            dh2[:, 2 * i:2 * i + 5, 2 * j:2 * j + 5] += dq2[i, j][:, None, None]
    dc2 = (dh2 * (1.0 - a["h2"] ** 2)).reshape(16, -1)
    g["conv2/kernel"] = a["cols2"] @ dc2.T
    g["conv2/bias"] = dc2.sum(axis=1)
    # Every kernel cell sends its share back to the inputs that it saw.
    shares = (p["conv2/kernel"].reshape(150, 16) @ dc2).reshape(5, 5, 6, 10, 10, n)
    dq1 = np.zeros((6, 14, 14, n))
    for i in range(5):
        for j in range(5):
            dq1[:, i:i + 10, j:j + 10] += shares[i, j]
    dq1 /= 4.0
    dc1 = 1.0 - a["h1"] ** 2
    dc1.reshape(6, 14, 2, 14, 2, n)[...] *= dq1[:, :, None, :, None]
    dc1 = dc1.reshape(6, -1)
    g["conv1/kernel"] = a["cols1"] @ dc1.T
    g["conv1/bias"] = dc1.sum(axis=1)
    return pack(g), loss


def shard_mean_gradient(theta: np.ndarray, images: np.ndarray, labels: np.ndarray,
                        shard: np.ndarray) -> tuple[np.ndarray, float]:
    """Size-weighted mean of the shards' mean gradients (the mean over all the step's
    rows), and the mean loss before the update."""
    g, loss = gradient_sum(theta, images, labels)
    return g / len(labels), loss / len(labels)
