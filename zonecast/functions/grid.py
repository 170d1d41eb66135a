"""Grid cells for density maps.

Coordinates are first snapped to 1e-8 degrees, so a value written with up to
eight decimals lands in the cell its written digits put it in: 41.88 with
0.01-degree cells is in cell 4188, although the nearest double is a hair below
41.88.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAP = 100_000_000


def cell_index(coordinate: Column, cell: float) -> Column:
    """Largest integer not above ``coordinate / cell`` on the written decimal value."""
    cell_units = round(cell * SNAP)
    if cell_units <= 0:
        raise ValueError("cell must be at least 1e-8 degrees")
    return F.floor(F.rint(coordinate * F.lit(float(SNAP))) / F.lit(float(cell_units)))


def cells(lat: Column, lon: Column, cell: float) -> list[Column]:
    """``cell_y`` and ``cell_x`` columns for a point."""
    return [cell_index(lat, cell).alias("cell_y"), cell_index(lon, cell).alias("cell_x")]
