"""Components of links between numbered nodes, within one task."""

from __future__ import annotations

import numpy as np


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component labels (smallest member) after linking left[i] with right[i].

    ``root`` labels the nodes 0..n-1 before; start with ``np.arange(n)``.
    """
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
