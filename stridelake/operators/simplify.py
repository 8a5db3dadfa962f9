"""Douglas-Peucker simplification of recorded routes.

Each route is a single row, so no shuffle is needed. The algorithm is vectorised over all segments in an
Arrow batch and processes one recursion level at a time.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col

# Coordinates are compared in integer microdegrees; the default tolerance is about 11 metres.
UNITS_PER_DEGREE = 1_000_000
TOLERANCE_UNITS = 100

_OUTPUT_SCHEMA = "activity_id bigint, sample_no int, latitude double, longitude double"
_FLOAT_MARGIN = 1e-9

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify_routes(channels: DataFrame, tolerance: int = TOLERANCE_UNITS) -> DataFrame:
    """Return the samples needed to approximate each activity's route to within `tolerance` microdegrees."""
    routes = channels.select("activity_id", col("latlng.data").alias("pairs"))
    return routes.where(array_size("pairs") > 0).mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), _OUTPUT_SCHEMA
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        route_ids = pc.list_parent_indices(batch["pairs"]).to_numpy()
        sample_no = np.arange(len(route_ids)) - np.searchsorted(route_ids, route_ids)
        pairs = batch["pairs"].flatten()
        is_pair = pc.equal(pc.list_value_length(pairs), 2).fill_null(False)
        coords = (
            pairs.filter(is_pair)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, 2)
        )

        has_fix = np.isfinite(coords).all(axis=1) & coords.any(axis=1)
        fix_idx = np.flatnonzero(is_pair)[has_fix]
        coords = coords[has_fix]
        x, y = np.trunc(coords * UNITS_PER_DEGREE + np.copysign(0.5, coords)).T
        keep_mask = _douglas_peucker(route_ids[fix_idx], x, y, tolerance)
        yield pa.record_batch(
            {
                "activity_id": batch["activity_id"].take(route_ids[fix_idx[keep_mask]]),
                "sample_no": sample_no[fix_idx[keep_mask]].astype(np.int32),
                "latitude": coords[keep_mask, 0],
                "longitude": coords[keep_mask, 1],
            }
        )


def _douglas_peucker(
    route_ids: np.ndarray, x: np.ndarray, y: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return a boolean mask of the points to keep in the concatenated routes."""
    keep_mask = np.zeros(len(route_ids), dtype=bool)
    starts = np.flatnonzero(np.diff(route_ids, prepend=-1))
    ends = np.flatnonzero(np.diff(route_ids, append=-1))
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        farthest_idx, needs_split = _find_farthest_points(x, y, starts, ends, tolerance)
        split_idx = farthest_idx[needs_split]
        keep_mask[split_idx] = True
        starts = np.concatenate([starts[needs_split], split_idx])
        ends = np.concatenate([split_idx, ends[needs_split]])
    return keep_mask


def _find_farthest_points(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, ends: np.ndarray, tolerance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each segment's farthest interior point, and whether its distance exceeds `tolerance`.

    Floating-point distances select the few candidates near the maximum, which are then compared using exact
    integer arithmetic. Ties are broken by lowest index.
    """
    sizes = ends - starts - 1
    segment_ids = np.repeat(np.arange(len(starts)), sizes)
    offsets = np.cumsum(sizes) - sizes
    interior_idx = np.arange(len(segment_ids)) + (starts + 1 - offsets)[segment_ids]
    vectors = [
        axis[idx] - axis[starts][segment_ids]
        for idx in (ends[segment_ids], interior_idx)
        for axis in (x, y)
    ]
    approx, _ = _squared_distance_fraction(*vectors)
    is_candidate = ~(
        approx < np.maximum.reduceat(approx, offsets)[segment_ids] * (1 - _FLOAT_MARGIN)
    )

    segment_ids, interior_idx = segment_ids[is_candidate], interior_idx[is_candidate]
    exact, scale = _squared_distance_fraction(
        *(np.frompyfunc(int, 1, 1)(vector[is_candidate]) for vector in vectors)
    )
    offsets = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    maxima = np.maximum.reduceat(exact, offsets)
    farthest_idx = np.minimum.reduceat(
        np.where(exact == maxima[segment_ids], interior_idx, len(x)), offsets
    )
    return farthest_idx, maxima > scale[offsets] * tolerance**2


def _squared_distance_fraction(
    end_x: np.ndarray, end_y: np.ndarray, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance from (x, y) to the segment (0, 0)-(end_x, end_y) as (numerator, denominator)."""
    length_sq = end_x * end_x + end_y * end_y
    dot = x * end_x + y * end_y
    cross = x * end_y - y * end_x
    overshoot = np.maximum(np.maximum(-dot, dot - length_sq), 0)
    return np.where(
        length_sq == 0, x * x + y * y, cross * cross + overshoot * overshoot
    ), np.maximum(length_sq, 1)
