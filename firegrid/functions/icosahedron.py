"""The 20 faces and 122 base cells of the H3 grid, derived from its icosahedron's orientation.

A face is a counter-clockwise triangle ``(I, J, K)``. Face coordinates are complex numbers in its
plane, with the vertices at ``2``, ``2 * ROTATION_120_DEG`` and ``2 * ROTATION_120_DEG ** 2``. The
base cells lie on the lattice ``i + j * ROTATION_120_DEG`` and are numbered from north to south.
All functions operate on arrays.
"""

from __future__ import annotations

import cmath
import itertools
import math

import numpy as np

# Icosahedron orientation defined by H3: latitude and longitude of the centre of the first face,
# and the bearing from there to that face's vertex I, in radians.
FIRST_FACE = (0.803582649718989942, 1.248397419617396099, 5.619958268523939882)

ROTATION_120_DEG = cmath.rect(1, math.tau / 3)
_AXES = ROTATION_120_DEG ** np.arange(3)
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_PENTAGON_DIRECTIONS = np.array([3, 5, 0, 1, 2])


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert latitudes and longitudes in radians to geocentric unit vectors."""
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def project_to_face(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Project each vector onto its nearest face and return the face index and coordinates."""
    face = (vectors @ _FACES.sum(axis=1).T).argmax(axis=-1)
    return face, _project_to_plane(face, vectors)


def barycentric_weights(coords: np.ndarray) -> np.ndarray:
    """Return the barycentric weight of each vertex, which is negative beyond the opposite edge."""
    return (1 + (coords[:, None] / _AXES).real) / 3


def project_to_sphere(face: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Invert :func:`project_to_face`; points beyond an edge wrap onto the adjacent face."""
    weights = barycentric_weights(coords)
    negative_weights = np.minimum(weights, 0)
    wrapped_weights = weights + _INVERSE_GOLDEN_RATIO**2 * (
        negative_weights.sum(axis=1, keepdims=True) - negative_weights
    )
    vectors = np.einsum("nc,ncx->nx", wrapped_weights, _FACES[face])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def snap_to_lattice(coords: np.ndarray) -> np.ndarray:
    """Round face coordinates to the nearest lattice point."""
    along_i, along_j, along_k = np.floor(2 * (coords[:, None] / _AXES).real).T
    return (
        np.rint((along_i - along_k) / 3)
        + np.rint((along_j - along_k) / 3) * ROTATION_120_DEG
    )


def direction_index(offset: np.ndarray) -> np.ndarray:
    """Return an offset's angle from the I axis in 60-degree steps, or -1 for a zero offset."""
    return np.where(
        np.abs(offset) < 1e-3, -1, np.rint(np.angle(offset) / math.tau * 6) % 6
    ).astype(int)


def base_cell(
    face: np.ndarray, point: np.ndarray, leading_direction: np.ndarray
) -> list[np.ndarray]:
    """Return the base cell at a lattice point and the rotation from this face to its home face.

    The five faces around a pentagon correspond to its five directions, so its rotation also
    depends on ``leading_direction``, the direction of the leading non-zero digit of the cell id.
    """
    base_cell_id = (project_to_sphere(face, point) @ _CENTRES.T).argmax(axis=-1)
    home_face = _HOME_FACES[base_cell_id]
    home_coords = _HOME_SPOTS[base_cell_id]
    normal = _CENTRES[base_cell_id]
    rotation = direction_index(
        _project_to_plane(home_face, project_to_sphere(face, point + 0.01))
        - home_coords
    )

    start, end = (
        np.cross(normal, _FACES[face_index].sum(axis=1))
        for face_index in (home_face, face)
    )
    angle = np.arctan2(
        (np.cross(start, end) * normal).sum(axis=1), (start * end).sum(axis=1)
    )
    sector = (
        np.rint(angle / math.tau * 5).astype(int)
        + (leading_direction - direction_index(-point) + 3) % 6
        - 3
    )
    return [
        base_cell_id,
        np.where(
            home_coords == 2,
            _PENTAGON_DIRECTIONS[sector % 5] - leading_direction,
            rotation,
        ),
    ]


def _project_to_plane(face: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    weights = np.einsum("nx,nxc->nc", vectors, np.linalg.inv(_FACES)[face])
    return 2 * (weights @ _AXES) / weights.sum(axis=1)


def _build_faces() -> np.ndarray:
    """Return the vertices of all faces: five around the top vertex, five below, ten antipodal."""
    lat, lon, bearing = FIRST_FACE
    centre = unit_vectors(lat, lon)
    east = unit_vectors(0.0, lon + math.pi / 2)
    top, *ring = (
        centre
        + 2
        * _INVERSE_GOLDEN_RATIO**2
        * (math.cos(b) * np.cross(centre, east) + math.sin(b) * east)
        for b in bearing - np.arange(3) * math.tau / 3
    )
    while len(ring) < 6:
        ring.append((top + ring[-1]) * _INVERSE_GOLDEN_RATIO - ring[-2])
    cap = [np.array([top, a, b]) for a, b in itertools.pairwise(ring)]
    band = [
        np.array([(a + b) * _INVERSE_GOLDEN_RATIO - top, b, a])
        for a, b in itertools.pairwise(ring)
    ]
    return np.array(
        [*cap, *band, *(-face[[0, 2, 1]] for face in [*cap[2:], *cap[:2], *band])]
    )


def _compute_home_faces() -> list[np.ndarray]:
    """Return each base cell's home face, its coordinates on that face and its centre vector.

    A face is the home face of its four interior cells and of some cells on its edges or vertex I.
    """
    cap = [1 + ROTATION_120_DEG, -1]
    band = [-ROTATION_120_DEG, 2]
    boundary_coords = [[*cap, 2], *[cap] * 4, *[band] * 5]
    boundary_coords += [np.conj(points) for points in boundary_coords]
    assignments = [
        (face, coords)
        for face, points in enumerate(boundary_coords)
        for coords in (0, *_AXES, *points)
    ]
    face, coords = map(np.array, zip(*assignments))
    centres = project_to_sphere(face, coords)
    return [values[np.argsort(-centres[:, 2])] for values in (face, coords, centres)]


_FACES = _build_faces()
_HOME_FACES, _HOME_SPOTS, _CENTRES = _compute_home_faces()
