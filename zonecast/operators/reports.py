"""Demand reports over assigned pickups (rows carrying a zone id in ``prediction``).

Every report is one hash aggregation with map-side partial counts, so a zone,
hour or base holding a large share of the rows costs one partial row per task,
not a hot reducer. Orders are applied to the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions import grid
from zonecast.functions.calendar import calendar_parts
from zonecast.operators.zones import Centres, assign_zones

ZONE = "prediction"


def calendar_counts(assigned: DataFrame) -> DataFrame:
    """Counts per calendar month, day, hour and zone; years merge.

    Ordered by day, hour and zone, with month only breaking ties, so months interleave.
    """
    return (
        assigned.select(*calendar_parts(F.col("dt")), ZONE)
        .groupBy("month", "day", "hour", ZONE)
        .agg(F.count(ZONE).alias("count"))
        .orderBy("day", "hour", ZONE, "month")
    )


def busiest_hours(assigned: DataFrame) -> DataFrame:
    """Counts per hour of day and zone, busiest first."""
    return (
        assigned.select(F.hour("dt").alias("hour"), ZONE)
        .groupBy("hour", ZONE)
        .agg(F.count(ZONE).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("hour"), ZONE)
    )


def top_hours(assigned: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest (hour, zone) pairs; a distributed top-k, no full sort."""
    return busiest_hours(assigned).limit(n)


def zone_counts(assigned: DataFrame) -> DataFrame:
    """Rows per zone."""
    return assigned.groupBy(ZONE).count()


ZONE_COUNTS_SQL = "SELECT prediction, count(prediction) AS count FROM {view} GROUP BY prediction"
HOURLY_TOTALS_SQL = "SELECT hour(dt) AS hr, count(prediction) AS ct FROM {view} GROUP BY hour(dt)"


def zone_counts_sql(assigned: DataFrame, view: str = "assigned_pickups") -> DataFrame:
    """Zone counts asked in SQL over a named session view of the assigned rows."""
    assigned.createOrReplaceTempView(view)
    return assigned.sparkSession.sql(ZONE_COUNTS_SQL.format(view=view))


def hourly_totals(assigned: DataFrame, view: str | None = None) -> DataFrame:
    """Zoned rows per hour of day, all zones together, grouping on an expression."""
    if view:
        assigned.createOrReplaceTempView(view)
        return assigned.sparkSession.sql(HOURLY_TOTALS_SQL.format(view=view))
    return assigned.groupBy(F.hour("dt").alias("hr")).agg(F.count(ZONE).alias("ct"))


def density_grid(points: DataFrame, cell: float = 0.01) -> DataFrame:
    """Rows per occupied grid cell of ``cell`` degrees."""
    return points.select(*grid.cells(F.col("lat"), F.col("lon"), cell)).groupBy("cell_y", "cell_x").count()


def hot_cells(points: DataFrame, cell: float = 0.01, n: int = 50) -> DataFrame:
    """The ``n`` densest cells with their 1-based rank (ties by cell_y, then cell_x)."""
    order = [F.desc("count"), F.asc("cell_y"), F.asc("cell_x")]
    top = density_grid(points, cell).orderBy(*order).limit(n)
    # The window sees only the ``n`` rows kept by the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "cell_y", "cell_x", "count")


def busiest_hour_per_zone(assigned: DataFrame) -> DataFrame:
    """Per zone: its busiest hour (ties to the lowest), that hour's count and the zone total."""
    per_hour = (
        assigned.where(F.col("dt").isNotNull())
        .groupBy(ZONE, F.hour("dt").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    best = F.max(F.struct(F.col("count"), (-F.col("hour")).alias("neg_hour")))
    return per_hour.groupBy(ZONE).agg(best.alias("best"), F.sum("count").alias("total")).select(
        ZONE, (-F.col("best.neg_hour")).alias("hour"), F.col("best.count").alias("count"), "total"
    )


def zone_hour_share(assigned: DataFrame) -> DataFrame:
    """Each zone's share of each hour's pickups."""
    counts = (
        assigned.where(F.col("dt").isNotNull())
        .groupBy(F.hour("dt").alias("hour"), ZONE)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # One total per hour of day: at most 24 rows, so broadcasting them is bounded.
    totals = counts.groupBy("hour").agg(F.sum("count").cast("long").alias("hour_total"))
    return counts.join(F.broadcast(totals), "hour").select(
        "hour", ZONE, "count", "hour_total", (F.col("count") / F.col("hour_total")).alias("share")
    )


def weekday_hour_counts(assigned: DataFrame) -> DataFrame:
    """Counts per day of week (1 = Sunday), hour and zone."""
    return (
        assigned.where(F.col("dt").isNotNull())
        .groupBy(F.dayofweek("dt").alias("weekday"), F.hour("dt").alias("hour"), ZONE)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_zone_counts(assigned: DataFrame) -> DataFrame:
    """Counts per calendar date and zone."""
    return assigned.groupBy(F.to_date("dt").alias("day"), ZONE).agg(F.count(F.lit(1)).alias("count"))


def base_zone_counts(assigned: DataFrame) -> DataFrame:
    """Counts per base code, exactly as stored, and zone."""
    return assigned.groupBy("base", ZONE).agg(F.count(F.lit(1)).alias("count"))


def base_month_counts(pickups: DataFrame) -> DataFrame:
    """Counts per base code, year and month, whatever the coordinates."""
    return pickups.groupBy("base", F.year("dt").alias("year"), F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("count")
    )


def monthly_zone_means(assigned: DataFrame) -> DataFrame:
    """Per year, month and zone: rows, mean position and its distance from the zone centre.

    ``assigned`` carries ``cid, clat, clon``.
    """
    return (
        assigned.where(F.col("dt").isNotNull())
        .groupBy(F.year("dt").alias("year"), F.month("dt").alias("month"), "cid", "clat", "clon")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"))
        .select(
            "year",
            "month",
            "cid",
            "n",
            "mean_lat",
            "mean_lon",
            F.sqrt(
                (F.col("mean_lat") - F.col("clat")) * (F.col("mean_lat") - F.col("clat"))
                + (F.col("mean_lon") - F.col("clon")) * (F.col("mean_lon") - F.col("clon"))
            ).alias("shift"),
        )
    )


def approx_zone_reach(assigned: DataFrame, cell: float = 0.001, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct cells per zone, by HyperLogLog++ sketches merged across tasks."""
    cell_id = F.struct(*grid.cells(F.col("lat"), F.col("lon"), cell))
    return assigned.groupBy("cid").agg(F.approx_count_distinct(cell_id, rsd).alias("cells"))


def distance_quantiles(assigned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: row count and approximate median and 90th percentile of the distance to its centre.

    ``assigned`` carries ``cid`` and the squared distance ``d2``. Quantile
    sketches are merged across tasks, so no zone is ever sorted in one place.
    """
    q = F.percentile_approx(F.sqrt("d2"), [0.5, 0.9], accuracy)
    return assigned.groupBy("cid").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "cid", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def late_backfill_counts(pickups: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose time lies outside ``[start, end)``, per year and month."""
    dt = F.col("dt")
    outside = dt.isNotNull() & ((dt < F.lit(start).cast("timestamp")) | (dt >= F.lit(end).cast("timestamp")))
    return pickups.where(outside).groupBy(F.year("dt").alias("year"), F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("count")
    )


def first_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows by dt, lat, lon and base, nulls first; a distributed top-k."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in ("dt", "lat", "lon", "base")]).limit(n)


def base_zone_share(assigned: DataFrame) -> DataFrame:
    """Each base's share of each zone's pickups: count, zone total and share."""
    counts = assigned.groupBy("base", ZONE).agg(F.count(F.lit(1)).alias("count"))
    # One total per zone: bounded by the number of centres, so broadcasting them is bounded.
    totals = counts.groupBy(ZONE).agg(F.sum("count").cast("long").alias("zone_total"))
    return counts.join(F.broadcast(totals), ZONE).select(
        "base", ZONE, "count", "zone_total", (F.col("count") / F.col("zone_total")).alias("share")
    )


def zone_drift(means: DataFrame, max_shift: float = 0.01, min_rows: int = 30) -> DataFrame:
    """Months in which a zone's mean position moved more than ``max_shift`` degrees from its centre.

    ``means`` is the result of ``monthly_zone_means``; months with fewer than
    ``min_rows`` pickups in the zone are too noisy to judge and left out.
    """
    return means.where((F.col("n") >= min_rows) & (F.col("shift") > max_shift)).select(
        "year", "month", "cid", "n", "shift"
    )


def base_first_zone(assigned: DataFrame) -> DataFrame:
    """Per base code: its earliest pickup (ties by position) and that pickup's zone.

    Rows first reduce to one per base and position by hashing; only those are compared.
    """
    places = assigned.where(F.col("dt").isNotNull()).groupBy("base", "lat", "lon", ZONE)
    first = F.min(F.struct("dt", "lat", "lon", ZONE))
    return (
        places.agg(F.min("dt").alias("dt"), F.count(F.lit(1)).alias("pickups"))
        .groupBy("base")
        .agg(first.alias("f"), F.sum("pickups").alias("pickups"))
        .select("base", F.col("f.dt").alias("first_dt"), F.col(f"f.{ZONE}").alias(ZONE), "pickups")
    )


def zone_hour_trend(assigned: DataFrame) -> DataFrame:
    """Per zone, hour of day and month: pickups and the change from the previous month with data.

    The window runs over the aggregated counts, whose groups hold one row per
    month, so no group grows with the data.
    """
    counts = (
        assigned.where(F.col("dt").isNotNull())
        .groupBy(F.year("dt").alias("year"), F.month("dt").alias("month"), F.hour("dt").alias("hour"), ZONE)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    previous = F.lag("count").over(Window.partitionBy(ZONE, "hour").orderBy("year", "month"))
    return counts.withColumn("change", F.col("count") - previous)


def base_hot_cells(points: DataFrame, cell: float = 0.01, n: int = 5) -> DataFrame:
    """Per base code, its ``n`` densest cells with their 1-based rank (ties by cell_y, then cell_x).

    Counts are aggregated per (base, cell) first; the ``row_number() <= n``
    filter is planned as a per-task group limit ahead of the shuffle, so a base
    with very many cells sends only its local top ``n`` rows per task.
    """
    counts = points.select("base", *grid.cells(F.col("lat"), F.col("lon"), cell)).groupBy("base", "cell_y", "cell_x").count()
    order = Window.partitionBy("base").orderBy(F.desc("count"), F.asc("cell_y"), F.asc("cell_x"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("base", "rank", "cell_y", "cell_x", "count")


def zone_weekend_share(assigned: DataFrame) -> DataFrame:
    """Per zone: weekend (Saturday, Sunday in UTC) and weekday pickups, and the weekend share."""
    weekend = F.dayofweek("dt").isin(1, 7)
    return (
        assigned.where(F.col("dt").isNotNull())
        .groupBy(ZONE)
        .agg(F.count(F.when(weekend, 1)).alias("weekend"), F.count(F.when(~weekend, 1)).alias("weekday"))
        .withColumn("weekend_share", F.col("weekend") / (F.col("weekend") + F.col("weekday")))
    )


LAGS_IN_DAYS = (7, 14, 21, 28)


def demand_forecast(pickups: DataFrame, centres: Centres, start: str, end: str, horizon_days: int = 7) -> DataFrame:
    """``cid, hour, actual, forecast`` for each zone and clock hour (UTC) from ``start`` to ``horizon_days`` after ``end``.

    ``actual`` counts the zone's pickups, 0 in quiet hours and null after ``end``. ``forecast`` is
    the mean of ``actual`` at the same hour of the four weeks before, null where one of them is
    missing, so past hours show how far off it would have been. The calendar comes from the
    zones and the period alone; only counts are joined to it.
    """
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    hour = F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(first, last + F.make_interval(days=F.lit(horizon_days)) - hour, hour)
    calendar = centres.to_frame(pickups.sparkSession).select("cid", F.explode(hours).alias("hour"))
    inside = pickups.where((F.col("dt") >= first) & (F.col("dt") < last))
    counts = assign_zones(inside, centres, out="cid").groupBy("cid", F.date_trunc("hour", "dt").alias("hour")).agg(F.count(F.lit(1)).alias("count"))
    actual = F.when(F.col("hour") < last, F.coalesce("count", F.lit(0)).cast("long"))
    known = calendar.join(counts, ["cid", "hour"], "left").select("cid", "hour", actual.alias("actual"))
    by_zone = Window.partitionBy("cid").orderBy("hour")
    before = [F.lag("actual", 24 * days).over(by_zone) for days in LAGS_IN_DAYS]
    return known.withColumn("forecast", sum(before[1:], before[0]) / F.lit(float(len(before))))


def demand_lift(live: DataFrame, assigned: DataFrame) -> DataFrame:
    """``hour, cid, count, share, usual, lift``: each zone's share of an hour's pickups against its usual share.

    ``live`` has ``count`` per clock ``hour`` and ``cid``; ``assigned`` holds past pickups with
    ``cid``. ``usual`` is the zone's share of those at the same hour of day, null if there
    are none, and ``lift`` is null where there is no usual share to compare with.
    """
    past = assigned.where(F.col("dt").isNotNull()).groupBy(F.hour("dt").alias("of_day"), "cid").agg(F.count(F.lit(1)).alias("n"))
    totals = past.groupBy("of_day").agg(F.sum("n").alias("total"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("hour"))
    shared = live.withColumn("share", share).withColumn("of_day", F.hour("hour"))
    known = shared.join(totals, "of_day", "left").join(past, ["of_day", "cid"], "left")
    usual = F.when(F.col("total").isNotNull(), F.coalesce("n", F.lit(0)) / F.col("total"))
    return known.withColumn("usual", usual).select("hour", "cid", "count", "share", "usual", (F.col("share") / F.nullif("usual", F.lit(0.0))).alias("lift"))
