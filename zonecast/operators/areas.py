"""Hot areas: neighbouring busy cells joined into areas of any shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions import grid
from zonecast.operators.zones import valid_coordinates

SCHEMA = "cell_y BIGINT, cell_x BIGINT, count BIGINT, area INT, area_count BIGINT"


def joined_areas(cells: dict[tuple[int, int], int]) -> list[tuple[int, int, int, int, int]]:
    """``cell_y, cell_x, count, area, area_count`` of each cell; cells that touch, at corners too, share an area.

    Areas are numbered from 1 by their count, the largest first, then by their smallest cell.
    """
    areas, left = [], set(cells)
    while left:
        area, edge = [], [left.pop()]
        while edge:
            y, x = edge.pop()
            area.append((y, x))
            near = {(y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            edge += near
        areas.append((-sum(cells[c] for c in area), min(area), area))
    return [(*c, cells[c], number, -total) for number, (total, _, area) in enumerate(sorted(areas), 1) for c in area]


def hot_areas(pickups: DataFrame, cell: float = 0.01, one_in: int = 500) -> DataFrame:
    """The cells that hold at least one in ``one_in`` pickups, joined into areas.

    Rows without usable coordinates and placeholders at (0, 0) are left out. Spark counts the
    cells; the busy ones, at most ``one_in`` by their definition, are joined at the driver.
    """
    placed = pickups.where(valid_coordinates(F.col("lat"), F.col("lon")) & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    counts = placed.select(*grid.cells(F.col("lat"), F.col("lon"), cell)).groupBy("cell_y", "cell_x").count().persist()
    try:
        total = counts.agg(F.sum("count")).first()[0] or 0
        busy = {(y, x): n for y, x, n in counts.where(F.col("count") * one_in >= total).collect()}
    finally:
        counts.unpersist()
    return pickups.sparkSession.createDataFrame(joined_areas(busy), SCHEMA)
