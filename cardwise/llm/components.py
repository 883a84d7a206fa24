"""Connected components of small index arrays."""

from __future__ import annotations

import numpy as np


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked positions in place; a label is the first position of its group."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(hop := labels[labels], labels):
            labels[:] = hop
