"""Groups of linked rows within what one task compares."""

from __future__ import annotations

import numpy as np


class LocalComponents:
    """Union of links among the ``n`` nodes that one task compares, kept as one label per node."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join nodes ``a[i]`` and ``b[i]``."""
        while True:
            x, y = self.label[a], self.label[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            high, low = np.maximum(x[apart], y[apart]), np.minimum(x[apart], y[apart])
            np.minimum.at(self.label, high, low)
            while (self.label[self.label] != self.label).any():
                self.label = self.label[self.label]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """(node, another node of its component), fewer than one link per node."""
        moved = np.flatnonzero(self.label != np.arange(len(self.label)))
        return moved, self.label[moved]
