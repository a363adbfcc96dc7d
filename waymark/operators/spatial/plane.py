"""Vectorized NumPy geometry helpers for Arrow batches. Points are arrays of shape (n, 2)."""

import numpy as np
import pyarrow as pa


def flatten_point_lists(point_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of ``x``, ``y`` structs into one point array and return it with the list offsets."""
    structs = point_lists.flatten()
    sizes = point_lists.value_lengths().fill_null(0).to_numpy()
    points = np.column_stack([structs.field(axis).to_numpy() for axis in "xy"])
    return points, np.concatenate(([0], sizes.cumsum(dtype=np.int64)))


def build_point_lists(points: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Group consecutive points into Arrow lists of the given sizes."""
    structs = pa.StructArray.from_arrays(
        [points[:, 0].copy(), points[:, 1].copy()], names=["x", "y"]
    )
    offsets = pa.array(np.concatenate(([0], sizes.cumsum())), pa.int32())
    return pa.ListArray.from_arrays(offsets, structs)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, in order, into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - sizes.cumsum())[range_ids]


def firsts(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of each group's first element. Equal group ids must be contiguous."""
    return np.flatnonzero(np.diff(group_ids, prepend=-1))


def segment_distances(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to the corresponding segment."""
    direction, offset = ends - starts, points - starts
    fraction = (offset * direction).sum(-1) / np.maximum(
        (direction * direction).sum(-1), 1e-300
    )
    residual = offset - fraction.clip(0, 1)[..., None] * direction
    return np.hypot(residual[..., 0], residual[..., 1])


def crosses_east_ray(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each segment crosses the ray cast east from the corresponding point."""
    direction, offset = ends - starts, points - starts
    straddles_y = (starts[:, 1] > points[:, 1]) != (ends[:, 1] > points[:, 1])
    return straddles_y & (
        (direction[:, 0] * offset[:, 1] > direction[:, 1] * offset[:, 0])
        == (direction[:, 1] > 0)
    )
