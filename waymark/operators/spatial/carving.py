"""Compute the Voronoi cells of a batch of tiles by vectorized half-plane clipping.

Coordinates are integer micrometres. Predicates use floating point where it is safe and fall back to
exact integer arithmetic otherwise. Output vertices are also computed exactly, so adjacent cells get
identical vertices even when different tasks compute them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from waymark.functions.boxes import BOX_TYPE
from waymark.functions.outlines import RING_TYPE
from waymark.operators.spatial.plane import (
    flatten_point_lists,
    build_point_lists,
    expand_ranges,
)

CELL_SCHEMA = f"""
    municipality_code string, frame {BOX_TYPE}, tile double, seed_id bigint, x double, y double,
    ring {RING_TYPE}, cutters {RING_TYPE}"""

_UNITS_PER_M = 10**6
_CELL_BATCH_SIZE = 2_000
_CLIPS_PER_FILTER_PASS = 3
_INITIAL_SEARCH_RADIUS = 16 * _UNITS_PER_M
# A vertex is accurate to twelve digits if its terms are at most this many times their difference.
_MAX_CANCELLATION = 1e3


def carve_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a Voronoi cell for each of a row's ``cells`` by clipping its ``frame`` against its ``seeds``.

    A cell's ``cutters`` are the seeds that bound it, which are sufficient to recompute it.
    """
    for batch in batches:
        centres, cell_bounds = flatten_point_lists(batch["cells"])
        seeds, seed_bounds = flatten_point_lists(batch["seeds"])
        frames = np.column_stack([side.to_numpy() for side in batch["frame"].flatten()])
        rows, _ = expand_ranges(cell_bounds[:-1], cell_bounds[1:])
        seed_index = _SeedIndex(
            expand_ranges(seed_bounds[:-1], seed_bounds[1:])[0], _metres_to_units(seeds)
        )
        for start in range(0, len(rows), _CELL_BATCH_SIZE):
            chunk = slice(start, start + _CELL_BATCH_SIZE)
            cells = _Cells(
                _metres_to_units(centres[chunk]), _metres_to_units(frames[rows[chunk]])
            )
            cells.carve(seed_index, rows[chunk])
            tile_batch = batch.select(["municipality_code", "frame", "tile"]).take(
                rows[chunk]
            )
            cell_batch = pa.RecordBatch.from_struct_array(
                batch["cells"].flatten()[chunk]
            )
            columns = [
                *tile_batch.columns,
                cell_batch["seed_id"],
                cell_batch["x"],
                cell_batch["y"],
                *cells.shapes(),
            ]
            yield pa.record_batch(
                columns, [*tile_batch.column_names, "seed_id", *"xy", "ring", "cutters"]
            )


class _SeedIndex:
    """Range-search index over the seeds of all rows, sorted by row and then by x."""

    def __init__(self, rows: np.ndarray, seeds: np.ndarray):
        order = np.lexsort((seeds[:, 0], rows))
        self.seeds = seeds[order]
        self.keys = (rows + 1j * seeds[:, 0])[order]

    def around(
        self,
        rows: np.ndarray,
        centres: np.ndarray,
        min_radius: float,
        max_radii: np.ndarray,
    ):
        """Return the centre indices and offsets of the seeds between two radii of each centre, nearest first."""
        west, east = (
            rows + 1j * (centres[:, 0] + dx) for dx in (-max_radii, max_radii + 1)
        )
        centre_idx, seed_idx = expand_ranges(
            self.keys.searchsorted(west), self.keys.searchsorted(east)
        )
        in_y_range = (
            abs(self.seeds[:, 1][seed_idx] - centres[:, 1][centre_idx])
            <= max_radii[centre_idx]
        )
        centre_idx = centre_idx[in_y_range]
        seed_idx = seed_idx[in_y_range]
        offsets = self.seeds.take(seed_idx, axis=0) - centres.take(centre_idx, axis=0)
        distances = np.hypot(*offsets.T)
        matches = np.flatnonzero(
            (distances > min_radius) & (distances <= max_radii[centre_idx])
        )
        matches = matches[np.lexsort((distances[matches], centre_idx[matches]))]
        return centre_idx[matches], offsets[matches]


class _Cells:
    """Convex cells stored as one ordered table of sides, with each cell's seed as its origin.

    A side ``(a, b, e)`` is the line ``a*x + b*y = (a^2 + b^2) / 2 + e`` and starts at the matching vertex
    in ``corners``. For the bisector with the seed at offset ``(a, b)``, ``e`` is zero.
    """

    def __init__(self, centres: np.ndarray, frames: np.ndarray):
        self.centres = centres
        west, south, east, north = (frames - np.tile(centres, 2)).T
        normals = np.tile([(0, -2), (2, 0), (0, 2), (-2, 0)], (len(centres), 1))
        e_terms = 2 * np.column_stack((-south, east, north, -west)).ravel() - 2
        self.sides = np.column_stack((normals, e_terms))
        self.is_frame = np.ones(len(e_terms), bool)
        self.owners = np.repeat(np.arange(len(centres)), 4)
        corners = np.column_stack((west, south, east, south, east, north, west, north))
        self.corners = corners.reshape(-1, 2).astype(float)
        self.bounds = 4 * np.arange(len(centres) + 1)

    def carve(self, seed_index: _SeedIndex, rows: np.ndarray) -> None:
        """Clip the cells against seeds in an expanding radius until no farther seed can affect them."""
        min_radius = 0
        search_radius = _INITIAL_SEARCH_RADIUS
        while len(
            active_cells := np.flatnonzero(
                (cutoff_radii := self._reaches()) > min_radius
            )
        ):
            max_radii = np.minimum(cutoff_radii[active_cells], search_radius)
            cell_idx, offsets = seed_index.around(
                rows[active_cells], self.centres[active_cells], min_radius, max_radii
            )
            cell_idx, offsets = self._sifted(active_cells[cell_idx], offsets)
            while len(cell_idx):
                ranks = np.arange(len(cell_idx)) - np.searchsorted(cell_idx, cell_idx)
                for rank in range(min(_CLIPS_PER_FILTER_PASS, ranks.max() + 1)):
                    nearest = np.flatnonzero(ranks == rank)
                    self._cut(cell_idx[nearest], offsets[nearest])
                remaining = np.flatnonzero(ranks >= _CLIPS_PER_FILTER_PASS)
                cell_idx, offsets = self._sifted(
                    cell_idx[remaining], offsets.take(remaining, axis=0)
                )
            min_radius = search_radius
            search_radius = 3 * search_radius

    def shapes(self) -> tuple[pa.Array, pa.Array]:
        """Return the cells' rings and bounding seeds in metres. Each vertex is rounded only once."""
        x, y, w = self._exact_corners(np.arange(len(self.sides)))
        centres = self.centres[self.owners]
        vertices = (np.column_stack((x, y)) + centres * w[:, None]) / (
            w[:, None] * _UNITS_PER_M
        )
        bounding_seeds = (centres + self.sides[:, :2])[~self.is_frame] / _UNITS_PER_M
        counts = np.bincount(self.owners[~self.is_frame], minlength=len(self.centres))
        return build_point_lists(
            vertices.astype(float), np.diff(self.bounds)
        ), build_point_lists(bounding_seeds, counts)

    def _sifted(
        self, cell_idx: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter (cell, seed offset) pairs to those whose bisector may still clip the cell."""
        pair_idx, _, excess, error_bound = self._excess(cell_idx, offsets)
        candidates = np.flatnonzero(np.bincount(pair_idx[excess > -error_bound]))
        return cell_idx[candidates], offsets.take(candidates, axis=0)

    def _cut(self, cell_idx: np.ndarray, offsets: np.ndarray) -> None:
        """Clip each given cell to the half-plane that is no closer to its offset than to the origin."""
        pair_idx, side_idx, excess, error_bound = self._excess(cell_idx, offsets)
        ambiguous = np.flatnonzero(abs(excess) <= error_bound)
        (x, y, w), (a, b) = (
            self._exact_corners(side_idx[ambiguous]),
            offsets[pair_idx[ambiguous]].astype(object).T,
        )
        excess[ambiguous] = np.sign(2 * (a * x + b * y) - (a * a + b * b) * w)

        is_clipped = np.bincount(pair_idx[excess > 0], minlength=len(cell_idx)) > 0
        keep_mask = np.ones(len(self.sides), bool)
        keep_mask[side_idx] = (excess < 0) | ~is_clipped[pair_idx]
        # The side that re-enters the half-plane gets a new start vertex, and the new side is inserted before it.
        prev_idx = self._previous(side_idx)
        reentry_idx = prev_idx[keep_mask[side_idx] & ~keep_mask[prev_idx]]
        repeats = keep_mask.astype(int)
        repeats[reentry_idx] = 2
        positions = np.append(0, repeats.cumsum())
        new_idx, self.bounds = positions[reentry_idx], positions[self.bounds]
        self.sides, self.is_frame, self.owners, self.corners = (
            np.repeat(column, repeats, axis=0)
            for column in (self.sides, self.is_frame, self.owners, self.corners)
        )
        self.sides[new_idx, :2], self.sides[new_idx, 2], self.is_frame[new_idx] = (
            offsets[is_clipped],
            0,
            False,
        )
        changed_idx = np.concatenate((new_idx, new_idx + 1))
        self.corners[changed_idx] = self._near_corners(changed_idx)

    def _excess(
        self, cell_idx: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute each cell vertex's scaled signed distance beyond the bisector, with an error bound."""
        pair_idx, side_idx = expand_ranges(
            self.bounds[cell_idx], self.bounds[cell_idx + 1]
        )
        (a, b), (x, y) = (
            offsets.T.astype(float).take(pair_idx, axis=1),
            self.corners.take(side_idx, axis=0).T,
        )
        half_norm_sq = (a * a + b * b) / 2
        return (
            pair_idx,
            side_idx,
            a * x + b * y - half_norm_sq,
            1e-10 * (x * x + y * y + half_norm_sq),
        )

    def _near_corners(self, side_idx: np.ndarray) -> np.ndarray:
        """Approximate the vertices to twelve digits, relative to their distance from the seed.

        Exact integer arithmetic is used only where cancellation would lose more precision.
        """
        (a1, b1, e1), (a2, b2, e2) = (
            self.sides[idx].astype(float).T
            for idx in (self._previous(side_idx), side_idx)
        )
        c1 = a1 * a1 + b1 * b1 + 2 * e1
        c2 = a2 * a2 + b2 * b2 + 2 * e2
        plus = np.array((c1 * b2, a1 * c2, 2 * a1 * b2))
        minus = np.array((c2 * b1, a2 * c1, 2 * a2 * b1))
        x, y, w = plus - minus
        cancellation = abs(plus) + abs(minus) - _MAX_CANCELLATION * abs(plus - minus)
        imprecise = np.flatnonzero(
            (cancellation[0] + cancellation[1] >= 0) | (cancellation[2] >= 0)
        )
        x[imprecise], y[imprecise], w[imprecise] = self._exact_corners(
            side_idx[imprecise]
        )
        return np.column_stack((x / w, y / w))

    def _exact_corners(self, side_idx: np.ndarray) -> tuple[np.ndarray, ...]:
        """Intersect each side with the previous one, as ``(x / w, y / w)`` in arbitrary-precision integers."""
        (a1, b1, e1), (a2, b2, e2) = (
            self.sides[idx].astype(object).T
            for idx in (self._previous(side_idx), side_idx)
        )
        c1 = a1 * a1 + b1 * b1 + 2 * e1
        c2 = a2 * a2 + b2 * b2 + 2 * e2
        return c1 * b2 - c2 * b1, a1 * c2 - a2 * c1, 2 * (a1 * b2 - a2 * b1)

    def _previous(self, side_idx: np.ndarray) -> np.ndarray:
        cell_idx = self.owners[side_idx]
        return (
            np.where(
                side_idx == self.bounds[cell_idx], self.bounds[cell_idx + 1], side_idx
            )
            - 1
        )

    def _reaches(self) -> np.ndarray:
        """Return each cell's cutoff radius, beyond which no seed can clip it."""
        x, y = self.corners.T
        return np.ceil(
            2.000001 * np.sqrt(np.maximum.reduceat(x * x + y * y, self.bounds[:-1]))
        )


def _metres_to_units(metres: np.ndarray) -> np.ndarray:
    return np.rint(metres * _UNITS_PER_M).astype(np.int64)
