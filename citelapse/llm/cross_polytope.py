"""Multiprobe cross-polytope LSH for cosine similarity (Andoni et al., 2015).

Each hash rotates a vector and returns the index and sign of its largest-magnitude coordinate. The
rotation is approximated by three rounds of random sign flips and a fast Hadamard transform. A
table's bucket id combines several such hashes. Besides this home bucket, each vector also probes
the nearest alternative buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from citelapse.llm.hashing import mix64

MIN_WIDTH = 32
ROUNDS = 3
N_RUNNER_UP_PROBES = 4
BUCKETS_PER_VECTOR = 16
TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytope:
    """Parameters of an LSH index. Rotations are derived from the seed."""

    n_tables: int
    hashes_per_table: int
    n_probes: int = 8
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, dim: int, min_cosine: float, recall: float
    ) -> "CrossPolytope":
        """Choose enough hashes to limit false positives and enough tables to reach ``recall``.

        The per-table collision probability is estimated on random pairs at exactly ``min_cosine``.
        The rotations make it nearly independent of the data, and it is higher for closer pairs.
        """
        n_hashes = math.ceil(
            math.log(BUCKETS_PER_VECTOR * n_vectors, 2 * _padded_width(dim))
        )
        single_table = cls(1, n_hashes)
        left, orthogonal = np.random.default_rng(0).normal(
            size=(2, TRIAL_PAIRS, max(2, dim))
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        left_ids = single_table.buckets(left)
        right_ids = single_table.buckets(right)
        n_collisions = (
            probes_home_bucket(left_ids, right_ids)
            | probes_home_bucket(right_ids, left_ids)
        ).sum()
        collision_prob = (n_collisions + 1) / (TRIAL_PAIRS + 2)
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall, 1 - collision_prob))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return 64-bit bucket ids indexed by vector, table and probe. Probe 0 is the home bucket."""
        n_vectors, dim = vectors.shape
        columns = np.zeros((_padded_width(dim), n_vectors), np.float32)
        columns[:dim] = vectors.T
        shape = (self.n_tables, self.hashes_per_table, ROUNDS, len(columns), 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        tables = [
            self._probes(columns, rotations, index)
            for index, rotations in enumerate(signs)
        ]
        return np.stack(tables, axis=1).view(np.int64)

    def _probes(
        self, columns: np.ndarray, rotations: np.ndarray, table_index: int
    ) -> np.ndarray:
        """Return the buckets minimising the sum of squared gaps to each hash's largest coordinate."""
        n_vectors = columns.shape[1]
        bucket_ids, costs = np.full(
            (n_vectors, 1), table_index + 1, np.uint64
        ), np.zeros((n_vectors, 1))
        n_candidates = (
            N_RUNNER_UP_PROBES
            if N_RUNNER_UP_PROBES ** len(rotations) >= self.n_probes
            else self.n_probes
        )
        for rotation in rotations:
            rotated = columns
            for signs in rotation:
                rotated = hadamard(rotated * signs)
            axes = np.argsort(-np.abs(rotated.T), axis=1)[:, :n_candidates]
            values = np.take_along_axis(rotated.T, axes, axis=1)
            gaps = np.square(np.abs(values[:, :1]) - np.abs(values))
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            bucket_ids = (mix64(bucket_ids)[:, :, None] + vertices[:, None]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None]).reshape(n_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            bucket_ids, costs = (
                np.take_along_axis(array, best, axis=1) for array in (bucket_ids, costs)
            )
        return mix64(bucket_ids)


def probes_home_bucket(
    indexed_buckets: np.ndarray, query_buckets: np.ndarray
) -> np.ndarray:
    """Check, per pair and table, whether the query probes the indexed vector's home bucket."""
    return (query_buckets == indexed_buckets[:, :, :1]).any(axis=2)


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    for _ in range(len(columns).bit_length() - 1):
        even, odd = columns[::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns / math.sqrt(len(columns))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _padded_width(dim: int) -> int:
    return max(MIN_WIDTH, 1 << (dim - 1).bit_length())
