"""Point-in-polygon join used by the hierarchy, road anchoring and geocoding."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.operators.tiles import (
    CELL_COLUMNS,
    CELL_SIZE,
    POLYGON_BBOX_COLUMNS,
    TILE_CONTENT_COLUMNS,
    TileBatch,
    TiledAreas,
    tile_areas,
)


def containment_join(
    points: DataFrame,
    areas: DataFrame | TiledAreas,
    how: str = "inner",
    *,
    key: Sequence[str] = (),
    on: Sequence[str] = (),
) -> DataFrame:
    """Join points (``x``, ``y``) with the areas (``geom``) that strictly contain them.

    Points on a boundary or in a hole do not match. The result has the columns of both sides except
    ``geom``. The sides may share only the ``on`` columns, which act as additional equi-join keys.

    ``how`` is ``inner`` for matching pairs, ``left`` to keep unmatched points as well, or ``anti`` for
    unmatched points only. The last two require ``key``, the columns that identify a point.
    """
    if how not in ("inner", "left", "anti"):
        raise ValueError(f"how must be inner, left or anti, not {how!r}")
    if how != "inner" and not key:
        raise ValueError(f"a {how} containment join needs the key of the points")
    tiled = areas if isinstance(areas, TiledAreas) else tile_areas(areas)
    probes = (
        points
        if how == "inner"
        else points.select(*dict.fromkeys([*key, *on, "x", "y"]))
    )
    candidates = tiled.join(probes, _with_cell_index, on).filter(
        "x > _xmin AND x < _xmax AND y > _ymin AND y < _ymax"
    )
    candidates = candidates.drop(*CELL_COLUMNS, *POLYGON_BBOX_COLUMNS)
    pairs = candidates.mapInArrow(
        _filter_contained_points, candidates.drop(*TILE_CONTENT_COLUMNS).schema
    )
    if how == "inner":
        return pairs
    matches = pairs.drop(*(column for column in points.columns if column not in key))
    return points.join(matches, list(key), how)


def _with_cell_index(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {f"_c{axis}": F.expr(f"floor({axis} / {CELL_SIZE})") for axis in "xy"}
    )


def _filter_contained_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_inside = TileBatch(batch).contain(
            np.arange(len(batch)), batch["x"].to_numpy(), batch["y"].to_numpy()
        )
        yield batch.drop_columns(TILE_CONTENT_COLUMNS).filter(is_inside)
