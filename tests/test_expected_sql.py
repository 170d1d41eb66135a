"""Each exact query equals its expected-result SQL run in DuckDB over the same tables."""

import pytest

from compare import duck, same_rows
from zonecast.plans import batch, expected_sql as X, jobs

CASES = {
    "assign_zones": (batch.assign_zones, X.ASSIGN_ZONES),
    "with_centres": (batch.with_centres, X.WITH_CENTRES),
    "with_features": (batch.with_features, X.WITH_FEATURES),
    "busiest_hours": (batch.busiest_hours, X.BUSIEST_HOURS),
    "top_hours": (batch.top_hours, X.TOP_HOURS),
    "calendar_counts": (batch.calendar_counts, X.CALENDAR_COUNTS),
    "zone_counts": (batch.zone_counts, X.ZONE_COUNTS),
    "zone_counts_sql": (batch.zone_counts_sql, X.ZONE_COUNTS),
    "hourly_totals": (batch.hourly_totals, X.HOURLY_TOTALS),
    "density_grid": (batch.density_grid, X.DENSITY_GRID),
    "density_grid_fine": (batch.density_grid_fine, X.DENSITY_GRID_FINE),
    "hot_cells": (batch.hot_cells, X.HOT_CELLS),
    "busiest_hour_per_zone": (batch.busiest_hour_per_zone, X.BUSIEST_HOUR_PER_ZONE),
    "zone_hour_share": (batch.zone_hour_share, X.ZONE_HOUR_SHARE),
    "weekday_hour_counts": (batch.weekday_hour_counts, X.WEEKDAY_HOUR_COUNTS),
    "daily_zone_counts": (batch.daily_zone_counts, X.DAILY_ZONE_COUNTS),
    "base_zone_counts": (batch.base_zone_counts, X.BASE_ZONE_COUNTS),
    "base_month_counts": (batch.base_month_counts, X.BASE_MONTH_COUNTS),
    "monthly_zone_means": (batch.monthly_zone_means, X.MONTHLY_ZONE_MEANS),
    "late_backfill_counts": (batch.late_backfill_counts, X.LATE_BACKFILL_COUNTS),
    "first_pickups": (batch.first_pickups, X.FIRST_PICKUPS),
    "typed_pickups": (batch.typed_pickups, X.TYPED_PICKUPS),
    "repeated_pickups": (batch.repeated_pickups, X.REPEATED_PICKUPS),
    "invalid_pickups": (batch.invalid_pickups, X.INVALID_PICKUPS),
    "far_pickups": (batch.far_pickups, X.FAR_PICKUPS),
    "zone_cost": (batch.zone_cost, X.ZONE_COST),
    "recentre": (batch.recentre, X.RECENTRE),
    "centre_lookup": (batch.centre_lookup, X.CENTRE_LOOKUP),
    "movie_names": (batch.movie_names, X.MOVIE_NAMES),
    "parse_lines": (batch.parse_lines, X.PARSED_LINES),
    "line_quality": (batch.line_quality, X.LINE_QUALITY),
    "resent_messages": (batch.resent_messages, X.RESENT_MESSAGES),
    "arrival_lag_report": (batch.arrival_lag_report, X.ARRIVAL_LAG_REPORT),
    "base_zone_share": (batch.base_zone_share, X.BASE_ZONE_SHARE),
    "zone_drift": (batch.zone_drift, X.ZONE_DRIFT),
    "pickup_schema": (batch.pickup_schema, X.PICKUP_SCHEMA),
    "base_first_zone": (batch.base_first_zone, X.BASE_FIRST_ZONE),
    "zone_hour_trend": (batch.zone_hour_trend, X.ZONE_HOUR_TREND),
    "base_hot_cells": (batch.base_hot_cells, X.BASE_HOT_CELLS),
    "zone_weekend_share": (batch.zone_weekend_share, X.ZONE_WEEKEND_SHARE),
    "zone_demand_forecast": (batch.zone_demand_forecast, X.ZONE_DEMAND_FORECAST),
    "hot_areas": (batch.hot_areas, X.HOT_AREAS),
    "load_pickup_files": (jobs.load_pickup_files, X.LOADED_PICKUPS),
    "rescore_enriched_feed": (jobs.rescore_enriched_feed, X.RESCORED_FEED),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, folder_name):
    import os

    from conftest import DATA_ROOT

    folder = os.path.join(DATA_ROOT, folder_name)
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    problem = same_rows(got, want, rel=1e-9)
    assert problem is None, f"{name} on {folder_name}: {problem}"
