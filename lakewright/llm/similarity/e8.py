"""E8 lattice decoding and multi-probe cell hashing."""

from itertools import combinations, product

import numpy as np

DIMENSION = 8


def _build_roots() -> np.ndarray:
    axes = np.eye(DIMENSION)
    integer_roots = [
        sign_a * a + sign_b * b
        for a, b in combinations(axes, 2)
        for sign_a, sign_b in product((1, -1), repeat=2)
    ]
    half_integer_roots = [
        signs for signs in product((0.5, -0.5), repeat=DIMENSION) if sum(signs) % 2 == 0
    ]
    return np.array([*integer_roots, *half_integer_roots])


# The 240 shortest lattice vectors. Each is the offset to the neighbour across one face of a Voronoi cell.
ROOTS = _build_roots()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points with an even coordinate sum (the D8 lattice).

    If rounding gives an odd sum, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_dims]
    )
    return rounded


def decode(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each row (Conway and Sloane, 1982)."""
    integer_points = _nearest_even(points)
    half_integer_points = _nearest_even(points - 0.5) + 0.5
    use_integer = np.square(points - integer_points).sum(axis=1) <= np.square(
        points - half_integer_points
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer_points, half_integer_points)


def probe_cells(points: np.ndarray, probes: int, multipliers: np.ndarray) -> np.ndarray:
    """Hash each point's cell and the ``probes`` neighbouring cells across its nearest faces.

    ``points`` has shape (rows, blocks, 8), and a cell is one lattice point per block. The hash is
    linear in the coordinates, with coefficients ``multipliers`` of shape (blocks, 8), so each
    neighbour's hash takes a single addition.
    """

    def to_integer_coords(lattice_points: np.ndarray) -> np.ndarray:
        return (2 * lattice_points).astype(np.int64).view(np.uint64)

    num_rows = len(points)
    flat_points = points.reshape(-1, DIMENSION)
    nearest = decode(flat_points)
    base_hashes = to_integer_coords(nearest).reshape(num_rows, -1) @ multipliers.ravel()
    hash_deltas = (multipliers @ to_integer_coords(ROOTS).T).ravel()
    face_scores = ((flat_points - nearest) @ ROOTS.T).reshape(num_rows, -1)
    cell_hashes = [base_hashes]
    for _ in range(probes):
        nearest_face = face_scores.argmax(axis=1)
        face_scores[np.arange(num_rows), nearest_face] = -np.inf
        cell_hashes.append(base_hashes + hash_deltas[nearest_face])
    return np.transpose(cell_hashes)
