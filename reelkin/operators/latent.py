"""Dimensionality reduction of user profiles by truncated SVD.

Profiles are ``(user_id, buckets, weights)`` rows. The only driver-side state is a basis
with ``num_buckets`` rows, whose size does not depend on the number of users.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelkin.convergence import until_settled
from reelkin.functions.hashing import NUM_BUCKETS, SEED
from reelkin.operators.dense import (
    MAX_BROADCAST_VALUES,
    flat_values,
    sum_matrices,
    to_lists,
)

# Oversample the requested components by this factor so that they converge in a few passes.
OVERSAMPLING = 4


def _cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    user_idx = pc.list_parent_indices(batch["buckets"]).to_numpy()
    return user_idx, flat_values(batch["buckets"]), flat_values(batch["weights"])


def _multiply(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    dense: np.ndarray,
) -> np.ndarray:
    """Multiply a sparse COO matrix with `num_rows` rows by a dense matrix."""
    return np.stack(
        [np.bincount(rows, weights * vector[columns], num_rows) for vector in dense.T],
        axis=1,
        dtype=float,
    )


def _gram_product(profiles: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``P.T @ P @ basis`` for the profile matrix ``P`` in a single scan."""
    broadcast_basis = profiles.sparkSession.sparkContext.broadcast(basis)

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        user_idx, buckets, weights = _cells(batch)
        factors = _multiply(
            user_idx, buckets, weights, len(batch), broadcast_basis.value
        )
        return _multiply(
            buckets, user_idx, weights, len(broadcast_basis.value), factors
        )

    total = sum_matrices(profiles, multiply_batch, basis.shape)
    broadcast_basis.unpersist()
    return total


def top_singular_vectors(
    profiles: DataFrame,
    num_components: int,
    num_buckets: int = NUM_BUCKETS,
    tolerance: float = 0.01,
    max_passes: int = 100,
    seed: int = SEED,
) -> np.ndarray:
    """Return the top `num_components` right singular vectors as orthonormal columns, by descending energy.

    Iterates until a pass improves the captured energy by a relative amount of at most `tolerance`.
    """
    if num_buckets * num_components * OVERSAMPLING > MAX_BROADCAST_VALUES:
        raise ValueError(
            f"a basis of {num_components} directions over {num_buckets} buckets is too large to broadcast"
        )
    subspace = np.random.default_rng(seed).standard_normal(
        (num_buckets, num_components * OVERSAMPLING)
    )
    energy = 0.0
    for _ in until_settled("the leading directions", max_passes):
        basis = np.linalg.qr(subspace).Q
        subspace = _gram_product(profiles, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        energy, previous_energy = eigenvalues[-num_components:].sum(), energy
        if energy <= previous_energy * (1 + tolerance):
            break
    return basis @ eigenvectors[:, ::-1][:, :num_components]


def project(profiles: DataFrame, components: np.ndarray) -> DataFrame:
    """Project each profile onto the columns of `components`, returning ``(user_id, factors)``."""
    broadcast_components = profiles.sparkSession.sparkContext.broadcast(components)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = _multiply(*_cells(batch), len(batch), broadcast_components.value)
            yield pa.record_batch(
                {"user_id": batch["user_id"], "factors": to_lists(factors)}
            )

    return profiles.mapInArrow(project_batches, "user_id bigint, factors array<double>")
