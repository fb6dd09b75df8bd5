"""Nyström features of a kernel and the linear models fitted on them."""

from __future__ import annotations

import numpy as np


def projection(landmark_kernel: np.ndarray) -> np.ndarray:
    """Turns kernel values against the landmarks into features whose dot products approximate the kernel."""
    values, vectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    kept = values > values.max() * 1e-6
    return vectors[:, kept] / np.sqrt(values[kept])


def ridge(features: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """Weighted ridge regression of all target columns at once."""
    scaled = features * weight[:, None]
    return np.linalg.solve(features.T @ scaled + penalty * np.eye(features.shape[1]), scaled.T @ target)


def support_vector_machine(features: np.ndarray, sign: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Squared-hinge linear machine, by Newton steps on the rows inside the margin."""
    w = np.zeros(features.shape[1])
    for _ in range(50):
        inside = sign * (features @ w) < 1
        step = ridge(features[inside], sign[inside], weight[inside], penalty)
        if np.allclose(step, w, atol=1e-6):
            break
        w = 0.5 * (w + step)
    return w
