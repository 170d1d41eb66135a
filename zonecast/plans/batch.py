"""Batch queries over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet table per name: ``ride_pickups``, ``pickup_lines``,
``pickup_messages``, ``enriched_messages``, ``zone_centres`` and
``movie_ratings``. Zone ids come from the saved model in ``zone_centres``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import as_text
from zonecast.functions import messages as msg
from zonecast.operators import areas, quality, reports, zones
from zonecast.session import pin_utc, workspace
from zonecast.sources import lines as line_io
from zonecast.sources.tables import (
    CENTRES,
    ENRICHED,
    LINES,
    MESSAGES,
    PICKUPS,
    RATINGS,
    read_centres,
    read_table,
)

# The months the pickup tables are expected to cover; earlier rows are back-fills.
PERIOD_START = "2026-03-01 00:00:00"
PERIOD_END = "2026-09-01 00:00:00"


def _pickups(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, folder, PICKUPS)


def _assigned(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Valid pickups tagged with their nearest saved centre."""
    pickups = _pickups(spark, folder)
    return zones.assign_zones(pickups, read_centres(spark, folder), **kw)


def assign_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid pickup with the id of its nearest saved zone centre.

    The rows left out go to a quarantine table with the reason.
    """
    left_out = zones.invalid_pickups(_pickups(spark, folder).select("dt", "lat", "lon", "base"))
    left_out.write.parquet(f"{workspace(spark, 'assign_zones')}/quarantine")
    return _assigned(spark, folder).select("dt", "lat", "lon", "base", "prediction")


def with_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid pickup with its zone id and zone centre, as the enriched feed carries them."""
    return zones.with_centres(_pickups(spark, folder).select("dt", "lat", "lon", "base"), read_centres(spark, folder))


def with_features(spark: SparkSession, folder: str) -> DataFrame:
    """Valid pickups with the ``[lat, lon]`` feature list used for fitting and scoring."""
    return zones.with_features(_pickups(spark, folder).select("dt", "lat", "lon", "base"))


def invalid_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups that cannot be zoned, with the reason, set aside before fitting or scoring."""
    return zones.invalid_pickups(_pickups(spark, folder)).select("dt", "lat", "lon", "base", "reason")


def far_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups more than 0.25 degrees from every centre."""
    return zones.far_pickups(_pickups(spark, folder), read_centres(spark, folder), radius=0.25)


def centre_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The centre of zone 7."""
    return zones.centre_lookup(read_table(spark, folder, CENTRES), 7)


def zone_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: rows and the sum of squared distances to the centre."""
    return zones.zone_cost(_pickups(spark, folder), read_centres(spark, folder))


def recentre(spark: SparkSession, folder: str) -> DataFrame:
    """One centre update from the saved model."""
    return zones.recentre(
        _pickups(spark, folder), read_centres(spark, folder), read_table(spark, folder, CENTRES)
    )


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per hour of day and zone, busiest first."""
    return reports.busiest_hours(_assigned(spark, folder))


def top_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 busiest (hour, zone) pairs."""
    return reports.top_hours(_assigned(spark, folder), 20)


def calendar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per calendar month, day, hour and zone."""
    return reports.calendar_counts(_assigned(spark, folder))


def zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone."""
    return reports.zone_counts(_assigned(spark, folder))


def zone_counts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Zone counts through SQL over the ``assigned_pickups`` session view."""
    return reports.zone_counts_sql(_assigned(spark, folder), "assigned_pickups")


def hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Zoned pickups per hour of day, through SQL over the ``assigned_pickups`` view."""
    return reports.hourly_totals(_assigned(spark, folder), view="assigned_pickups")


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per 0.01-degree cell."""
    return reports.density_grid(_valid(spark, folder), 0.01)


def density_grid_fine(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per 0.001-degree cell."""
    return reports.density_grid(_valid(spark, folder), 0.001)


def hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 densest 0.01-degree cells."""
    return reports.hot_cells(_valid(spark, folder), 0.01, 50)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return _pickups(spark, folder).where(zones.valid_coordinates(F.col("lat"), F.col("lon")))


def base_hot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 densest 0.01-degree cells of each base company."""
    return reports.base_hot_cells(_valid(spark, folder), 0.01, 5)


def busiest_hour_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's busiest hour of day."""
    return reports.busiest_hour_per_zone(_assigned(spark, folder))


def zone_hour_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's share of the pickups of each hour of day."""
    return reports.zone_hour_share(_assigned(spark, folder))


def weekday_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per day of week, hour and zone."""
    return reports.weekday_hour_counts(_assigned(spark, folder))


def daily_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per date and zone."""
    return reports.daily_zone_counts(_assigned(spark, folder))


def base_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per base company and zone."""
    return reports.base_zone_counts(_assigned(spark, folder))


def base_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per base company, year and month."""
    return reports.base_month_counts(_pickups(spark, folder))


def monthly_zone_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean position of each zone's pickups and its drift from the centre."""
    assigned = _assigned(spark, folder, out="cid", centre=True)
    return reports.monthly_zone_means(assigned)


def base_zone_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each base company's share of each zone's pickups."""
    return reports.base_zone_share(_assigned(spark, folder))


def base_first_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each base code's first pickup time and zone, with its number of pickups."""
    return reports.base_first_zone(_assigned(spark, folder))


def zone_hour_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone, hour of day and month, with the change from the zone-hour's previous month."""
    return reports.zone_hour_trend(_assigned(spark, folder))


def zone_weekend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's weekend and weekday pickups and its weekend share."""
    return reports.zone_weekend_share(_assigned(spark, folder))


def zone_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-months whose mean pickup position drifted over 0.01 degrees from the saved centre."""
    return reports.zone_drift(monthly_zone_means(spark, folder), max_shift=0.01, min_rows=30)


def approx_zone_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct 0.001-degree cells per zone."""
    return reports.approx_zone_reach(_assigned(spark, folder, out="cid"))


def distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile distance from the zone centre."""
    return reports.distance_quantiles(_assigned(spark, folder, out="cid", distance=True))


def late_backfill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Back-filled pickups outside the expected period, per year and month."""
    return reports.late_backfill_counts(_pickups(spark, folder), PERIOD_START, PERIOD_END)


def first_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 enriched pickups by time, latitude, longitude and base."""
    enriched = zones.with_centres(_pickups(spark, folder).select("dt", "lat", "lon", "base"), read_centres(spark, folder))
    return reports.first_rows(enriched, 20)


def typed_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups as records with the time as ``yyyy-MM-dd HH:mm:ss`` text."""
    return _pickups(spark, folder).select(as_text(F.col("dt")).alias("dt"), "lat", "lon", "base")


def pickup_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and nullability of each column of the pickup table."""
    fields = _pickups(spark, folder).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position INT, name STRING, type STRING, nullable BOOLEAN")


def repeated_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup rows occurring more than once, with their number of copies."""
    return quality.repeated_rows(_pickups(spark, folder))


def movie_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the rating records, selected with SQL over the ``movie_ratings`` view."""
    read_table(spark, folder, RATINGS).createOrReplaceTempView("movie_ratings")
    return spark.sql("SELECT name FROM movie_ratings")


# Export lines ------------------------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines read as headerless CSV with the fixed pickup schema."""
    pin_utc(spark)
    return line_io.csv_scan(read_table(spark, folder, LINES))


def parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines accepted by the strict ingestion, keyed by file and line number.

    Rejected lines are written, with file, line number, text and reason, to a
    quarantine table under the job folder.
    """
    pin_utc(spark)
    parsed = line_io.parse_lines(read_table(spark, folder, LINES))
    line_io.rejected(parsed).write.parquet(f"{workspace(spark, 'parse_lines')}/quarantine")
    return line_io.accepted(parsed)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, accepted, rejected and blank."""
    return quality.line_quality(read_table(spark, folder, LINES))


# Topic messages ----------------------------------------------------------------------


def resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Intake payloads sent at two or more offsets."""
    pin_utc(spark)
    return quality.resent_payloads(read_table(spark, folder, MESSAGES))


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: messages, timed messages, late messages and the largest lag."""
    pin_utc(spark)
    return quality.arrival_lag(read_table(spark, folder, MESSAGES))


def decode_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched payloads decoded into typed columns.

    Payloads that are not one complete JSON object are written, with topic,
    partition and offset, to a quarantine table under the job folder.
    """
    msgs = read_table(spark, folder, ENRICHED)
    decoded = msgs.select("topic", "partition", "offset", "value", msg.decode_enriched(F.col("value")).alias("m"))
    undecodable = decoded.where(~F.col("m.is_object")).select("topic", "partition", "offset", "value")
    undecodable.write.parquet(f"{workspace(spark, 'decode_enriched')}/quarantine")
    return decoded.where("m.is_object").select(
        "topic", "partition", "offset", *[f"m.{c}" for c in ("cid", "dt", "lat", "lon", "base", "clat", "clon")]
    )


def enrichment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per published zone: messages, agreement with the saved centres and stale centres."""
    return quality.enrichment_audit(read_table(spark, folder, ENRICHED), read_centres(spark, folder))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups per zone and clock hour of the period, with a forecast for each hour up to a week after it."""
    return reports.demand_forecast(_pickups(spark, folder), read_centres(spark, folder), PERIOD_START, PERIOD_END)


def hot_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Busy 0.01-degree cells, with at least one in 500 pickups, joined into areas where they touch."""
    return areas.hot_areas(_pickups(spark, folder))
