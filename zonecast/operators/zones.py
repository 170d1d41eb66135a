"""Zone assignment: nearest centre by squared Euclidean distance on raw degrees.

The centres of a model are few (k of them), so they travel inside the plan as
literal arrays. Scoring a row is then a projection that stays in whole-stage
code generation: k squared distances, their minimum and its first position,
which gives ties to the lowest zone id. No join, no shuffle and no Python runs
per row, in batch and in streaming alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas

INF = float("inf")


def _double(v: float) -> str:
    """A SQL double literal that parses back to exactly ``v``."""
    return f"({float(v)!r}D)"


def valid_coordinates(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present and finite (null, NaN and infinity fail)."""
    return (F.abs(lat) < F.lit(INF)) & (F.abs(lon) < F.lit(INF))


def invalid_reason(lat: Column, lon: Column) -> Column:
    """'null' when a coordinate is missing, 'not_finite' for NaN or infinity, else null."""
    return F.when(lat.isNull() | lon.isNull(), F.lit("null")).when(
        ~valid_coordinates(lat, lon), F.lit("not_finite")
    )


@dataclass(frozen=True)
class Centres:
    """The centres of a zone model, ordered by zone id."""

    cids: tuple[int, ...]
    lats: tuple[float, ...]
    lons: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.cids:
            raise ValueError("a zone model needs at least one centre")
        if len(set(self.cids)) != len(self.cids):
            raise ValueError("zone ids must be distinct")
        if list(self.cids) != sorted(self.cids):
            raise ValueError("centres must be ordered by zone id")
        for v in self.lats + self.lons:
            if v is None or not math.isfinite(v):
                raise ValueError("centre coordinates must be finite")

    @classmethod
    def of(cls, rows) -> "Centres":
        """From ``(cid, clat, clon)`` triples in any order."""
        rows = sorted((int(c), float(a), float(b)) for c, a, b in rows)
        return cls(tuple(r[0] for r in rows), tuple(r[1] for r in rows), tuple(r[2] for r in rows))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Centres":
        """From a ``cid, clat, clon`` table, which is the model itself: one row per zone."""
        rows = df.select("cid", "clat", "clon").collect()
        if any(v is None for r in rows for v in r):
            raise ValueError("centre table has nulls")
        return cls.of(rows)

    @classmethod
    def from_vectors(cls, vectors) -> "Centres":
        """From a model's list of centre vectors; the position is the zone id."""
        return cls.of((i, float(v[0]), float(v[1])) for i, v in enumerate(vectors))

    def __len__(self) -> int:
        return len(self.cids)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The centre table ``cid INT, clat DOUBLE, clon DOUBLE``."""
        return spark.createDataFrame(list(zip(self.cids, self.lats, self.lons)), schemas.CENTRE)

    def squared_distances(self, lat: str, lon: str) -> Column:
        """Array of squared distances from columns ``lat, lon`` to each centre, in zone id order.

        Written as one SQL expression so a plan with many centres is built in a
        single call; the arithmetic is the same ``(lat - clat)^2 + (lon - clon)^2``.
        """
        y, x = f"`{lat}`", f"`{lon}`"
        terms = [
            f"({y} - {_double(a)}) * ({y} - {_double(a)}) + ({x} - {_double(b)}) * ({x} - {_double(b)})"
            for a, b in zip(self.lats, self.lons)
        ]
        return F.expr(f"array({', '.join(terms)})")

    def cid_at(self, pos: str) -> Column:
        return F.expr(f"element_at(array({', '.join(str(int(c)) for c in self.cids)}), `{pos}`)")

    def lat_at(self, pos: str) -> Column:
        return F.expr(f"element_at(array({', '.join(_double(v) for v in self.lats)}), `{pos}`)")

    def lon_at(self, pos: str) -> Column:
        return F.expr(f"element_at(array({', '.join(_double(v) for v in self.lons)}), `{pos}`)")

    def centre_of(self, cid: Column) -> tuple[Column, Column]:
        """The centre of zone ``cid`` (null for an unknown id)."""
        lookup = F.create_map(
            *[x for c, a, b in zip(self.cids, self.lats, self.lons) for x in (F.lit(c), F.struct(F.lit(a), F.lit(b)))]
        )
        entry = F.try_element_at(lookup, cid.cast("int"))
        return entry["col1"], entry["col2"]


def nearest(df: DataFrame, centres: Centres, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Append ``_pos`` (1-based position of the nearest centre) and ``_d2`` (its squared distance).

    Rows must already have valid coordinates.
    """
    d2 = centres.squared_distances(lat, lon)
    return (
        df.withColumn("_d2s", d2)
        .withColumn("_d2", F.array_min("_d2s"))
        .withColumn("_pos", F.array_position("_d2s", F.col("_d2")).cast("int"))
        .drop("_d2s")
    )


def assign_zones(
    df: DataFrame,
    centres: Centres,
    out: str = "prediction",
    lat: str = "lat",
    lon: str = "lon",
    centre: bool = False,
    distance: bool = False,
    rejected: Observation | None = None,
) -> DataFrame:
    """Tag each row with its nearest centre's id in ``out``.

    Rows with a null, NaN or infinite coordinate are left out and never get a
    zone; pass an ``Observation`` as ``rejected`` to count them in the same scan.
    With ``centre`` the centre's ``clat`` and ``clon`` are added, with
    ``distance`` the squared distance ``d2``.
    """
    ok = valid_coordinates(F.col(lat), F.col(lon))
    if rejected is not None:
        df = df.observe(
            rejected,
            F.count(F.when(~ok | ok.isNull(), 1)).alias("rejected"),
            F.count(F.lit(1)).alias("rows"),
        )
    scored = nearest(df.where(ok), centres, lat, lon).withColumn(out, centres.cid_at("_pos"))
    if centre:
        scored = scored.withColumn("clat", centres.lat_at("_pos")).withColumn("clon", centres.lon_at("_pos"))
    if distance:
        scored = scored.withColumnRenamed("_d2", "d2")
    return scored.drop("_pos", "_d2")


def assignments(assigned: DataFrame) -> DataFrame:
    """The published assignment columns: the pickup and its zone id as ``cid``."""
    return assigned.select("dt", "lat", "lon", "base", F.col("prediction").alias("cid"))


def with_centres(df: DataFrame, centres: Centres) -> DataFrame:
    """Zone id first, then the pickup, then the zone's centre: the enriched record."""
    cols = [c for c in df.columns]
    return assign_zones(df, centres, out="cid", centre=True).select("cid", *cols, "clat", "clon")


def with_features(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Valid rows with ``features = [lat, lon]`` appended, unscaled."""
    return df.where(valid_coordinates(F.col(lat), F.col(lon))).withColumn(
        "features", F.array(F.col(lat), F.col(lon))
    )


def invalid_pickups(df: DataFrame) -> DataFrame:
    """The rows that cannot be zoned, with the reason."""
    reason = invalid_reason(F.col("lat"), F.col("lon"))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def centre_lookup(centres: DataFrame, cid: int) -> DataFrame:
    """The centre with id ``cid``; no row when absent."""
    return centres.where(F.col("cid") == F.lit(cid)).select(
        F.col("cid").cast("int").alias("cid"), "clat", "clon"
    )


def far_pickups(df: DataFrame, centres: Centres, radius: float = 0.25) -> DataFrame:
    """Rows farther than ``radius`` degrees from every centre, with the nearest one."""
    scored = assign_zones(df, centres, out="cid", distance=True)
    return (
        scored.withColumn("distance", F.sqrt("d2"))
        .where(F.col("distance") > F.lit(radius))
        .select("dt", "lat", "lon", "base", "cid", "distance")
    )


def zone_sums(points: DataFrame, centres: Centres, weight: str | None = None) -> DataFrame:
    """Per nearest zone: ``n`` rows, coordinate sums and the sum of squared distances.

    ``points`` holds valid ``lat, lon``; with ``weight`` each point stands for
    that many rows. Map-side partial aggregation keeps hot zones cheap.
    """
    w = F.col(weight) if weight else F.lit(1)
    scored = nearest(points, centres).withColumn("cid", centres.cid_at("_pos"))
    return scored.groupBy("cid").agg(
        F.sum(w).cast("long").alias("n"),
        F.sum(F.col("lat") * w).alias("sum_lat"),
        F.sum(F.col("lon") * w).alias("sum_lon"),
        F.sum(F.col("_d2") * w).alias("cost"),
    )


def zone_cost(df: DataFrame, centres: Centres) -> DataFrame:
    """Per zone with rows: ``n`` and the sum of squared distances to its centre."""
    points = df.where(valid_coordinates(F.col("lat"), F.col("lon"))).select("lat", "lon")
    return zone_sums(points, centres).select(F.col("cid").cast("int"), "n", "cost")


def evaluate(split: DataFrame, centres: Centres) -> DataFrame:
    """Each centre with the rows nearest to it and their squared distances, by ``part`` ('train' or 'test')."""
    points = split.where(valid_coordinates(F.col("lat"), F.col("lon"))).select("lat", "lon", "part")
    scored = nearest(points, centres).withColumn("cid", centres.cid_at("_pos"))
    sums = scored.groupBy("cid").agg(
        *[F.count(F.when(F.col("part") == p, 1)).alias(f"{p}_n") for p in ("train", "test")],
        *[F.sum(F.when(F.col("part") == p, F.col("_d2")).otherwise(0.0)).alias(f"{p}_cost") for p in ("train", "test")],
    )
    return centres.to_frame(split.sparkSession).join(sums, "cid", "left").fillna(0, ["train_n", "test_n", "train_cost", "test_cost"])


def recentre(df: DataFrame, centres: Centres, centre_table: DataFrame) -> DataFrame:
    """One Lloyd step: each centre moves to the mean of its rows; empty zones stay."""
    points = df.where(valid_coordinates(F.col("lat"), F.col("lon"))).select("lat", "lon")
    sums = zone_sums(points, centres).select(
        "cid", "n", (F.col("sum_lat") / F.col("n")).alias("mlat"), (F.col("sum_lon") / F.col("n")).alias("mlon")
    )
    # ``sums`` has at most one row per centre, so broadcasting it is bounded by k.
    return (
        centre_table.select(F.col("cid").cast("int").alias("cid"), "clat", "clon")
        .join(F.broadcast(sums), "cid", "left")
        .select(
            "cid",
            F.coalesce("mlat", "clat").alias("clat"),
            F.coalesce("mlon", "clon").alias("clon"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )
