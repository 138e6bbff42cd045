"""A wavelet matrix over a small alphabet of classes, with vectorised rank and select queries."""

from collections.abc import Iterable, Sequence

import numpy as np

from telegrid.llm.fm_index import BitVector


class WaveletMatrix:
    """A sequence of class IDs in ``[0, n_classes)``, stored as one bit vector per bit of the ID.

    Each level stores one bit of every element and stably partitions the elements for the next level, zeros first.
    """

    def __init__(self, classes: np.ndarray, n_classes: int) -> None:
        self._levels = []
        for bit in reversed(range((n_classes - 1).bit_length())):
            is_set = classes & (1 << bit) != 0
            self._levels.append((bit, BitVector(is_set)))
            if bit:
                classes = np.concatenate([classes[~is_set], classes[is_set]])
        self._class_starts = [
            self._follow(class_id, np.zeros(1, np.int64))
            for class_id in range(n_classes)
        ]

    def rank(self, classes: Iterable[int], positions: np.ndarray) -> np.ndarray:
        """Count the elements before each position that belong to any of ``classes``."""
        return sum(
            self._follow(class_id, positions) - self._class_starts[class_id]
            for class_id in classes
        )

    def select(
        self,
        classes: Sequence[int],
        counts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the first position ``p`` in each range where ``[start, p)`` has ``count`` elements of ``classes``.

        Uses binary search on ranks. Returns the end of the range if it has too few matching elements.
        """
        target_ranks = self.rank(classes, starts) + counts
        low = starts
        high = ends
        while (low < high).any():
            mid = (low + high) // 2
            reached = self.rank(classes, mid) >= target_ranks
            low = np.where(reached, low, np.minimum(mid + 1, high))
            high = np.where(reached, mid, high)
        return low

    def _follow(self, class_id: int, positions: np.ndarray) -> np.ndarray:
        """Map each position through all levels, following the bits of ``class_id``."""
        for bit, level in self._levels:
            n_ones = level.rank(positions)
            positions = (
                level.n_zeros + n_ones if class_id >> bit & 1 else positions - n_ones
            )
        return positions
