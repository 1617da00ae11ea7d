"""An inverted file (IVF) index over unit vectors, for finding similarity search candidates.

Each vector is assigned to the cells of its nearest pivots, so similar vectors almost always share a
cell. Pivots are sampled from the data, so cells are small in dense regions. No two pivots are
close, which keeps a near-duplicate cluster together regardless of its size.
"""

from dataclasses import dataclass

import numpy as np

MATMUL_BATCH_ROWS = 512


@dataclass(frozen=True)
class CellIndex:
    """Unit-vector pivots, ordered so that any prefix is also a valid index."""

    pivots: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, max_cosine: float) -> "CellIndex":
        """Select unit vectors whose similarity to every earlier pivot is at most ``max_cosine``."""
        pivots, n_pivots = np.empty_like(sample), 0
        for vector in sample:
            if (pivots[:n_pivots] @ vector).max(initial=-np.inf) <= max_cosine:
                pivots[n_pivots] = vector
                n_pivots += 1
        return cls(pivots[:n_pivots])

    def cells(self, vectors: np.ndarray, n_cells: int, n_probes: int) -> np.ndarray:
        """Return the sorted indices of each unit vector's ``n_probes`` nearest pivots.

        Only the first ``n_cells`` pivots are searched.
        """
        batches = np.split(
            vectors, range(MATMUL_BATCH_ROWS, len(vectors), MATMUL_BATCH_ROWS)
        )
        cosines = (batch @ self.pivots[:n_cells].T for batch in batches)
        return np.vstack(
            [np.sort(sims.argpartition(-n_probes)[:, -n_probes:]) for sims in cosines]
        )
