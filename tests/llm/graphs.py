"""Brute-force connected components for small graphs."""

from __future__ import annotations

import numpy as np


def min_reachable_nodes(adjacency: np.ndarray) -> list[int]:
    """Return the smallest node reachable from each node, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        propagated = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (propagated >= labels).all():
            return labels.tolist()
        labels = np.minimum(labels, propagated)
